"""Propose validation rules by profiling historical drops.

Each proposal fits nearly all rows that pass the current rules, and its ``rule`` can be added to the feed as is.
Only bounded summaries are collected to the driver: frequent values, frequent formats and a few quantiles.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, permutations
from math import ceil, floor, isfinite

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daybook.operators.validation import is_rejected
from daybook.spec import Feed, Rule, required, typed_name

# Maximum share of historical rows that a proposal may reject.
TOLERANCE = 0.02

# Values or formats at least this frequent are always allowed. Rarer ones are allowed if needed for coverage.
_MIN_COMMON_SHARE = 0.002
# Values below this share, or seen only once, are treated as noise. This bounds the collected data at any scale.
_NOISE_SHARE = 0.0001
_RANGE_QUANTILES = (0.001, 0.999)
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")

# Format symbols and the regexes they represent, from the finest level to the coarsest.
_FORMAT_LEVELS = {
    "fine": {"9": "[0-9]+", "a": "[a-z]+", "A": "[A-Z]+"},
    "coarse": {"w": r"[\p{L}\p{M}0-9._+-]+"},
}


@dataclass(frozen=True)
class RuleProposal:
    column: str
    kind: str
    rule: Rule


def propose_rules(df: DataFrame, feed: Feed) -> list[RuleProposal]:
    """Infer presence, readability, range, order, allowed-value and format rules from historical ``passing_rows``.

    A string column gets an allowlist if frequent values cover nearly all of it, or else a format rule if frequent
    formats do. Identifiers (key columns and those named ``*_id``) have unbounded cardinality and get no allowlist.
    """
    column_stats = {
        name: stats
        for name, stats in _compute_column_stats(df, feed).asDict().items()
        if stats.filled
    }
    string_stats = {
        name: stats
        for name, stats in column_stats.items()
        if name not in feed.typed_columns
    }
    values = {
        (name, "value"): F.col(name)
        for name in string_stats
        if name not in feed.key and not name.endswith("_id")
    }
    formats = {
        (name, level): _format_pattern(name, level)
        for name in string_stats
        for level in _FORMAT_LEVELS
    }
    frequencies = _count_frequent_values(df, values | formats, string_stats)

    proposals = []
    for name, stats in column_stats.items():
        if name not in feed.required_columns and _meets_coverage(
            stats.filled, stats.rows
        ):
            proposals.append(RuleProposal(name, "presence", required(name)))
        if name in string_stats:
            value_proposals = list(
                _propose_allowed_values_rule(
                    name, frequencies[name, "value"], stats.filled
                )
            )
            proposals.extend(
                value_proposals or _propose_format_rule(name, frequencies, stats.filled)
            )
        else:
            proposals.extend(_propose_typed_rules(name, feed.columns[name], stats))
    return proposals


def evaluate_rules(
    df: DataFrame, proposals: Sequence[RuleProposal], is_recent: Column
) -> DataFrame:
    """Return one row per proposal with its reject rates on historical and recent ``passing_rows``.

    ``holds`` is true if the proposal also fits the recent rows, which serve as a holdout set.
    """

    def build_result_struct(proposal: RuleProposal) -> Column:
        rejected = is_rejected([proposal.rule]).cast("int")
        return F.struct(
            F.lit(proposal.column).alias("column_name"),
            F.lit(proposal.kind).alias("rule_kind"),
            F.lit(proposal.rule.reason).alias("reason"),
            F.lit(proposal.rule.fails_when).alias("fails_when"),
            F.avg(F.when(~is_recent, rejected)).alias("past_reject_rate"),
            F.avg(F.when(is_recent, rejected)).alias("recent_reject_rate"),
        )

    if not proposals:
        return evaluate_rules(
            df, [RuleProposal("", "", Rule("never", "false"))], is_recent
        ).limit(0)
    results = df.agg(
        F.array(*map(build_result_struct, proposals)).alias("outcomes")
    ).select(F.inline("outcomes"))
    return results.withColumn("holds", F.col("recent_reject_rate") <= TOLERANCE)


def _meets_coverage(covered: int, total: int) -> bool:
    return covered >= (1 - TOLERANCE) * total


def _range_measure_sql(name: str, data_type: str) -> str | None:
    """Return SQL for the value a range rule checks. Timestamps advance with each drop, so use their age in days."""
    typed_col = f"`{typed_name(name)}`"
    if data_type == "timestamp":
        return f"unix_date(snapshot_date) - floor(unix_seconds({typed_col}) / 86400)"
    return typed_col if data_type.startswith(_NUMERIC_TYPES) else None


def _precedes_sql(name: str, other: str) -> str:
    return f"`{typed_name(name)}` < `{typed_name(other)}`"


def _compute_column_stats(df: DataFrame, feed: Feed) -> Row:
    time_pairs = list(
        permutations(
            (
                name
                for name, data_type in feed.columns.items()
                if data_type == "timestamp"
            ),
            2,
        )
    )

    def build_stats_struct(name: str, data_type: str) -> Column:
        fields = [F.count("*").alias("rows"), F.count(name).alias("filled")]
        if name not in feed.typed_columns:
            return F.struct(*fields)
        if measure := _range_measure_sql(name, data_type):
            fields.append(
                F.percentile_approx(F.expr(measure), _RANGE_QUANTILES).alias("span")
            )
        shares = ", ".join(
            f"'{right}', avg(int({_precedes_sql(left, right)}))"
            for left, right in time_pairs
            if left == name
        )
        return F.struct(
            *fields,
            F.count(typed_name(name)).alias("readable"),
            F.expr(f"map({shares}) AS precedes"),
        )

    return df.agg(
        *(
            build_stats_struct(name, data_type).alias(name)
            for name, data_type in feed.columns.items()
        )
    ).first()


def _format_pattern(name: str, level: str) -> Column:
    """Replace each character-class run with its symbol: ``ab.12@c.de`` becomes ``a.9@a.a``, or ``w@w`` if coarse."""
    pattern = F.col(name)
    for symbol, regex in _FORMAT_LEVELS[level].items():
        pattern = F.regexp_replace(pattern, regex, symbol)
    return pattern


def _count_frequent_values(
    df: DataFrame,
    exprs: Mapping[tuple[str, str], Column],
    column_stats: Mapping[str, Row],
) -> Mapping[tuple[str, str], Counter[str]]:
    """Count the values of each labelled expression in one pass, dropping those below the noise threshold."""
    labels, counts = list(exprs), defaultdict(Counter)
    if exprs:
        exploded = df.select(
            F.posexplode(F.array(*exprs.values())).alias("place", "text")
        ).dropna()
        min_count = F.lit(
            [max(_NOISE_SHARE * column_stats[name].filled, 2.0) for name, _ in labels]
        )[F.col("place")]
        value_counts = exploded.groupBy("place", "text").count()
        for index, text, count in sorted(
            value_counts.filter(F.col("count") >= min_count).collect()
        ):
            counts[labels[index]][text] = count
    return counts


def _select_dominant_values(counts: Counter[str], non_null_count: int) -> list[str]:
    """Return the top values that reach the coverage target, plus similarly frequent ones; empty if it is not met."""
    ranked = [(text, count) for text, count in counts.most_common() if text.strip()]
    for (_, cutoff_count), covered in zip(
        ranked, accumulate(count for _, count in ranked)
    ):
        if _meets_coverage(covered, non_null_count):
            return [
                text
                for text, count in ranked
                if count >= min(cutoff_count / 2, _MIN_COMMON_SHARE * non_null_count)
            ]
    return []


def _propose_typed_rules(
    name: str, data_type: str, stats: Row
) -> Iterator[RuleProposal]:
    if stats.readable < stats.filled and _meets_coverage(stats.readable, stats.filled):
        parse_failed = f"`{name}` IS NOT NULL AND `{typed_name(name)}` IS NULL"
        yield RuleProposal(
            name, "readability", Rule(f"unreadable {name}", parse_failed)
        )
    if (
        (measure := _range_measure_sql(name, data_type))
        and stats.readable
        and all(map(isfinite, stats.span))
    ):
        # Widen each bound by half its magnitude to allow for drift.
        low, high = stats.span
        out_of_range = f"{measure} NOT BETWEEN {floor(low - abs(low) / 2)} AND {ceil(high + abs(high) / 2)}"
        yield RuleProposal(name, "range", Rule(f"{name} out of range", out_of_range))
    for other, share in sorted(stats.precedes.items()):
        if share is not None and share <= TOLERANCE:
            yield RuleProposal(
                name,
                "order",
                Rule(f"{name} before {other}", _precedes_sql(name, other)),
            )


def _propose_allowed_values_rule(
    name: str, counts: Counter[str], non_null_count: int
) -> Iterator[RuleProposal]:
    """Propose an allowlist of the dominant values, each in its most frequent spelling: ``DE`` but not ``de``."""
    spellings: dict[str, str] = {}
    for text, _ in counts.most_common():
        spellings.setdefault(text.strip().casefold(), text)
    if values := _select_dominant_values(
        Counter({text: counts[text] for text in spellings.values()}), non_null_count
    ):
        allowed = ", ".join(map(_quote_sql_literal, sorted(values)))
        yield RuleProposal(
            name,
            "allowed values",
            Rule(f"unknown {name}", f"`{name}` NOT IN ({allowed})"),
        )


def _propose_format_rule(
    name: str, frequencies: Mapping[tuple[str, str], Counter[str]], non_null_count: int
) -> Iterator[RuleProposal]:
    """Propose a regex rule from the dominant formats at the finest level that reaches the coverage target."""
    for level, regexes in _FORMAT_LEVELS.items():
        if formats := _select_dominant_values(frequencies[name, level], non_null_count):
            patterns = (
                "".join(regexes.get(symbol) or re.escape(symbol) for symbol in text)
                for text in formats
            )
            regex_literal = _quote_sql_literal(rf"^({'|'.join(patterns)})\z")
            yield RuleProposal(
                name,
                "format",
                Rule(f"malformed {name}", f"`{name}` NOT RLIKE {regex_literal}"),
            )
            return


def _quote_sql_literal(text: str) -> str:
    """Quote untrusted text as a SQL literal, preventing SQL injection and ``${variable}`` substitution."""
    return "'" + re.sub(r"(['\\{])", r"\\\1", text) + "'"
