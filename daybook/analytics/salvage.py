"""Find rejected plays that can be recovered by parsing known nonstandard timestamp and duration formats.

This is only a preview. Silver is always derived from Bronze by the validation rules, so a repair reaches
Silver only through a corrected source drop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import PLAYS
from daybook.functions.times import to_utc_date
from daybook.operators.validation import is_rejected
from daybook.spec import typed_name

# Repaired timestamps more than this many days before their snapshot, or after it, may be month-first and need review.
_PLAUSIBLE_DAYS = 27


@dataclass(frozen=True)
class RepairRule:
    """Repairs unparseable text in ``column`` that matches ``pattern`` using the Spark SQL expression ``value``."""

    name: str
    column: str
    pattern: str
    value: str


REPAIR_RULES = (
    RepairRule(
        "epoch seconds", "played_at", r"\d{10}", "timestamp_seconds(bigint(played_at))"
    ),
    RepairRule(
        "epoch milliseconds",
        "played_at",
        r"\d{13}",
        "timestamp_millis(bigint(played_at))",
    ),
    RepairRule(
        "day-first date",
        "played_at",
        r"\d\d/\d\d/\d{4} \d\d:\d\d",
        "try_cast(regexp_replace(played_at, '(..)/(..)/(....) (.*)', '$3-$2-$1T$4:00Z') AS timestamp)",
    ),
    RepairRule(
        "thousands separators",
        "ms_played",
        r"\d{1,3}(,\d{3})+",
        "try_cast(replace(ms_played, ',') AS bigint)",
    ),
    RepairRule(
        "unit suffix",
        "ms_played",
        r"\d+ms",
        "try_cast(replace(ms_played, 'ms') AS bigint)",
    ),
    RepairRule(
        "minutes and seconds",
        "ms_played",
        r"\d{1,3}:[0-5]\d",
        "(bigint(split_part(ms_played, ':', 1)) * 60 + bigint(split_part(ms_played, ':', 2))) * 1000",
    ),
    RepairRule(
        "decimal number",
        "ms_played",
        r"\d{1,9}(\.\d+)?(e\d)?",
        "bigint(round(double(ms_played)))",
    ),
)


def find_repairable_plays(quarantine: DataFrame) -> DataFrame:
    """Return rejected plays that pass validation after repair, with the repaired values and the ``repairs`` applied.

    A row is ``plausible`` unless its timestamp was repaired to a value outside the four weeks up to its snapshot date.
    """

    def build_match_sql(rule: RepairRule) -> str:
        return rf"{typed_name(rule.column)} IS NULL AND {rule.column} RLIKE r'^{rule.pattern}\z'"

    def build_repair_sql(column: str) -> str:
        cases = (
            f"WHEN {build_match_sql(rule)} THEN {rule.value}"
            for rule in REPAIR_RULES
            if rule.column == column
        )
        return f"CASE {' '.join(cases)} ELSE {typed_name(column)} END"

    repaired = quarantine.withColumns(
        {
            "repairs": F.concat_ws(
                ", ",
                *(
                    F.when(F.expr(build_match_sql(rule)), rule.name)
                    for rule in REPAIR_RULES
                ),
            ),
            "time_was_readable": F.isnotnull("played_at_c"),
            **{
                typed_name(rule.column): F.expr(build_repair_sql(rule.column))
                for rule in REPAIR_RULES
            },
        }
    )
    lag_days = F.datediff("snapshot_date", to_utc_date("played_at_c"))
    is_plausible = F.col("time_was_readable") | lag_days.between(0, _PLAUSIBLE_DAYS)
    return (
        repaired.filter(~is_rejected(PLAYS.enforced_rules))
        .withColumn("plausible", is_plausible)
        .selectExpr(
            "snapshot_date",
            "play_id",
            "user_id",
            "played_at",
            "ms_played",
            "played_at_c AS repaired_played_at",
            "ms_played_c AS repaired_ms_played",
            "repairs",
            "plausible",
        )
    )
