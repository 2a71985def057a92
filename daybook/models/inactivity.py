"""Predict which listeners will be inactive in the coming week.

Activity is measured by delivery date, since only that is known at prediction time. The model is trained
on every day at least a week before the cutoff, using each listener's features as of that day and whether
they returned as the label.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.days import Day, day_literal
from daybook.runtime import materialize

HORIZON_DAYS = 7

# Training and scoring use the same lookback window, regardless of how much history is available.
_HABIT_DAYS = 14
_FEATURES = (
    "log1p(idle_days)",
    "log1p(recent_days)",
    "log1p(habit_days)",
    "ln(known_days)",
    "least(idle_days, known_days) * habit_days / known_days",
)
_EXAMPLE_COLUMNS = ["inactive", "idle_days", "recent_days", "habit_days", "known_days"]
# Pseudo-observations of weight 1, encoding the prior that regular listeners return and idle ones do not.
_PRIOR_EXAMPLES = "(false, 0, 7, 14, 14), (false, 1, 2, 2, 3), (true, 13, 0, 1, 14), (true, 6, 1, 1, 7)"

log = logging.getLogger(__name__)


def build_daily_activity(
    deliveries: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Build features and the next-week ``inactive`` label for each listener and day since they were first seen.

    ``deliveries`` must be unique on ``user_id`` and ``snapshot_date``. A null ``start_date`` means no lower bound.
    """
    user_window = Window.partitionBy("user_id").orderBy(F.unix_date("snapshot_date"))
    active_days = deliveries.withColumns(
        {
            "first_seen": F.min("snapshot_date").over(user_window),
            "next_seen": F.lead("snapshot_date").over(user_window),
            "lately": F.collect_list("snapshot_date").over(
                user_window.rangeBetween(1 - _HABIT_DAYS, 0)
            ),
        }
    )
    start = F.greatest("snapshot_date", start_date)
    end = F.least(F.date_sub("next_seen", 1), end_date)
    return (
        active_days.filter(start <= end)
        .withColumn("day", F.explode(F.sequence(start, end)))
        .selectExpr(
            "user_id",
            f"coalesce(datediff(next_seen, day) > {HORIZON_DAYS}, true) AS inactive",
            "datediff(day, snapshot_date) AS idle_days",
            f"size(filter(lately, seen -> datediff(day, seen) < {HORIZON_DAYS})) AS recent_days",
            f"size(filter(lately, seen -> datediff(day, seen) < {_HABIT_DAYS})) AS habit_days",
            f"least(datediff(day, first_seen) + 1, {_HABIT_DAYS}) AS known_days",
        )
    )


def fit_inactivity_model(examples: DataFrame) -> Column:
    """Fit a logistic regression on ``build_daily_activity`` rows and return a probability expression over such rows.

    Identical rows are aggregated into one weighted example, so fitting costs the same at any scale. Four
    prior examples keep the fit well defined; a warning is logged if the real data does not contain both classes.
    """
    weighted = materialize(
        examples.groupBy(*_EXAMPLE_COLUMNS).count().orderBy(*_EXAMPLE_COLUMNS)
    )
    if weighted.select("inactive").distinct().count() < 2:
        log.warning(
            "the drops do not show both active and inactive weeks, so the scores rest on assumptions"
        )
    prior = examples.sparkSession.sql(f"SELECT *, 1L FROM VALUES {_PRIOR_EXAMPLES}")
    features = array_to_vector(F.array(*map(F.expr, _FEATURES))).alias("features")
    training = weighted.union(prior).select(
        features, F.expr("double(inactive) AS label"), "count"
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        training
    )
    terms = (
        float(weight) * F.expr(feature)
        for weight, feature in zip(model.coefficients, _FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def score_inactivity(facts: DataFrame, cutoff: Day | None) -> DataFrame:
    """Predict the probability that each listener known at ``cutoff`` has no plays delivered in the following week.

    Drops after the cutoff only supply the observed ``inactive`` label and never leak into ``score``.
    """
    deliveries = materialize(facts.select("user_id", "snapshot_date").distinct())
    as_of = day_literal(cutoff)
    score = fit_inactivity_model(
        build_daily_activity(
            deliveries, day_literal(None), F.date_sub(as_of, HORIZON_DAYS)
        )
    )
    return build_daily_activity(deliveries, as_of, as_of).select(
        "user_id", "inactive", "idle_days", score.alias("score")
    )
