"""Ingest daily JSON drops into typed, validated Parquet tables with Apache Spark."""

from daybook.feeds import PLAYS, USERS, feed_from_toml
from daybook.plans.ingest import LostColumns, ingest, ingest_feeds, land, refine, resume
from daybook.sources.drops import MissingDrop, export_drops
from daybook.sources.lake import Lake
from daybook.spec import (
    DimensionFeed,
    FactFeed,
    Rule,
    not_negative,
    positive,
    readable,
    required,
)

__all__ = [
    "PLAYS",
    "USERS",
    "DimensionFeed",
    "FactFeed",
    "Lake",
    "LostColumns",
    "MissingDrop",
    "Rule",
    "export_drops",
    "feed_from_toml",
    "ingest",
    "ingest_feeds",
    "land",
    "not_negative",
    "positive",
    "readable",
    "refine",
    "required",
    "resume",
]
