"""Graph analytics on listening data: linked accounts and title-to-title transitions."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.graph import connected_components, page_rank
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import with_lead
from daybook.operators.sessions import within_session_gap
from daybook.runtime import materialize


def group_linked_accounts(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared devices or email addresses.

    A group's id is its lowest ``user_id``. Email matching ignores surrounding spaces and ASCII case.
    Users who share an identifier are linked only to its lowest ``user_id``, not pairwise, so the edge
    count stays linear even for a device with millions of users.
    """
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    devices = facts.select(
        "user_id", F.lit("device").alias("kind"), F.col("device_id").alias("item")
    )
    emails = history.select(
        "user_id", F.lit("email").alias("kind"), normalized_email.alias("item")
    )
    identifiers = materialize(devices.unionByName(emails).distinct())

    valid_identifiers = identifiers.filter("item <> ''")
    min_user_ids = valid_identifiers.groupBy("kind", "item").agg(
        F.min("user_id").alias("target")
    )
    edges = lookup_join(
        valid_identifiers,
        min_user_ids,
        ["kind", "item"],
        "inner",
        spread_by=["user_id"],
    )
    components = connected_components(edges.selectExpr("user_id AS source", "target"))

    users = (
        identifiers.select("user_id")
        .distinct()
        .join(components, F.expr("user_id = node"), "left")
    )
    members = materialize(
        users.selectExpr("user_id", "coalesce(component, user_id) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        members, groups, ["component"], "inner", spread_by=["user_id"]
    ).drop("component")


def compute_title_pagerank(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each title's PageRank, treating every in-session transition to a different title as an edge."""
    order_by = ["played_at", "play_id", "snapshot_date"]
    plays = facts.filter("content_id IS NOT NULL").select(
        "user_id", "content_id", *order_by
    )
    plays_with_next = with_lead(
        plays,
        ["user_id"],
        order_by,
        {"next_title": "content_id", "next_at": "played_at"},
    )
    is_transition = (F.col("next_title") != F.col("content_id")) & within_session_gap(
        "played_at", "next_at"
    )
    # Plays without a transition are counted under a null target, so this table also lists every title.
    transitions = materialize(
        plays_with_next.groupBy(
            F.col("content_id").alias("source"),
            F.when(is_transition, F.col("next_title")).alias("target"),
        ).agg(F.count("*").alias("weight"))
    )
    titles = transitions.selectExpr("source AS node").distinct()
    return page_rank(
        titles, transitions.filter("target IS NOT NULL"), iterations
    ).withColumnRenamed("node", "content_id")
