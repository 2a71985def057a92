"""Predictions, recommendations and data quality rules learned from the feeds.

Models that are evaluated on future data hold out the last week of drops from training.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.days import Day, day_literal, shift_day
from daybook.feeds import PLAYS
from daybook.models.abuse import score_accounts
from daybook.models.inactivity import score_inactivity
from daybook.models.recommendations import recommend
from daybook.models.rule_mining import propose_rules, evaluate_rules
from daybook.models.segments import segment_listeners
from daybook.operators.validation import passing_rows
from daybook.queries.dataset import union_feed_reports, open_dataset
from daybook.spec import Feed

HOLDOUT_DAYS = 7

log = logging.getLogger(__name__)


def predict_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's predicted probability of no plays in the holdout week, with the actual outcome."""
    dataset = open_dataset(spark, data_dir)
    return score_inactivity(dataset.facts(), _get_training_cutoff(dataset.drops(PLAYS)))


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten titles per listener, excluding those they played before the holdout week."""
    dataset = open_dataset(spark, data_dir)
    return recommend(
        dataset.facts().filter(
            F.col("snapshot_date")
            <= day_literal(_get_training_cutoff(dataset.drops(PLAYS)))
        )
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by their time-of-day listening patterns."""
    return segment_listeners(open_dataset(spark, data_dir).facts())


def suspicious_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with plays for bot-like or fraudulent listening, and include the reasons."""
    dataset = open_dataset(spark, data_dir)
    return score_accounts(dataset.unique_plays(), dataset.history())


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest validation rules for both feeds, and report what each would reject in the training and holdout data.

    If a feed has no drops before the holdout week, the first half of its drops is used for training.
    """
    dataset = open_dataset(spark, data_dir)

    def suggest_feed_rules(feed: Feed) -> DataFrame:
        rows = passing_rows(dataset.bronze(feed), feed)
        drop_dates = dataset.drops(feed)
        cutoff = _get_training_cutoff(drop_dates)
        if drop_dates and cutoff < drop_dates[0]:
            cutoff = drop_dates[(len(drop_dates) - 1) // 2]
            log.warning(
                "%s has no week to hold out; learning from its drops up to %s",
                feed.name,
                cutoff,
            )
        is_holdout = F.col("snapshot_date") > day_literal(cutoff)
        return evaluate_rules(
            rows, propose_rules(rows.filter(~is_holdout), feed), is_holdout
        )

    return union_feed_reports(spark, suggest_feed_rules)


def _get_training_cutoff(drop_dates: list[Day]) -> Day | None:
    """Return the last day of the training period, or ``None`` if there are no drops."""
    return shift_day(drop_dates[-1], -HOLDOUT_DAYS) if drop_dates else None
