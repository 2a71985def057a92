"""Type casting and validation of Bronze rows. None of these operations shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import parse_as
from daybook.spec import PROVENANCE_COLUMNS, REASON_SEPARATOR, Feed, Rule, typed_name


def with_typed_columns(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Add ``<name>_c`` for each typed column, holding its parsed value or null if parsing fails."""
    return bronze.select("*", *_parse_typed_columns(feed, feed.typed_columns))


def reject_reason(rules: Sequence[Rule]) -> Column:
    """Concatenate the reasons of all failed rules in declaration order. Valid rows get an empty string."""
    return F.concat_ws(
        REASON_SEPARATOR,
        *(F.when(F.expr(rule.fails_when), rule.reason) for rule in rules),
    )


def is_rejected(rules: Sequence[Rule]) -> Column:
    """Return whether a row fails any rule. The result is never null."""
    return F.expr(
        " OR ".join(f"(({rule.fails_when}) IS TRUE)" for rule in rules) or "false"
    )


def with_reject_reason(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Add the typed columns and ``reject_reason`` to every row."""
    return with_typed_columns(bronze, feed).withColumn(
        "reject_reason", reject_reason(feed.enforced_rules)
    )


def rejected_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows to quarantine, with raw text, typed columns and reject reasons. Duplicates are kept."""
    rejected = _with_typed_columns_for_filter(bronze, feed).filter(
        is_rejected(feed.enforced_rules)
    )
    projected = rejected.select(
        *(
            f"`{name}`"
            for name in [*bronze.columns, *map(typed_name, feed.typed_columns)]
        )
    )
    return projected.withColumn("reject_reason", reject_reason(feed.enforced_rules))


def passing_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that pass validation, with both the raw and typed columns available to rules."""
    return _with_typed_columns_for_filter(bronze, feed).filter(
        ~is_rejected(feed.enforced_rules)
    )


def _with_typed_columns_for_filter(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Add the typed columns ahead of a validation filter, avoiding repeated parsing.

    Predicate pushdown inlines projected expressions into the filter, so a valid row would be parsed once
    per rule and again for the output. A single-row generator blocks pushdown past the columns that rules
    reference. The remaining columns are parsed after the filter, and only if they are used.
    """
    conditions = " ".join(rule.fails_when for rule in feed.enforced_rules)
    rule_cols = [name for name in feed.typed_columns if typed_name(name) in conditions]
    other_cols = [name for name in feed.typed_columns if name not in rule_cols]
    if rule_cols:
        bronze = bronze.select(
            "*", F.inline(F.array(F.struct(*_parse_typed_columns(feed, rule_cols))))
        )
    return bronze.select("*", *_parse_typed_columns(feed, other_cols))


def valid_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows with typed values under the source column names, plus any provenance columns."""
    typed_cols = feed.typed_columns
    select_exprs = [
        f"`{typed_name(name)}` AS `{name}`" if name in typed_cols else f"`{name}`"
        for name in feed.columns
    ]
    provenance_cols = [name for name in PROVENANCE_COLUMNS if name in bronze.columns]
    return passing_rows(bronze, feed).selectExpr(*select_exprs, *provenance_cols)


def _parse_typed_columns(feed: Feed, columns: Iterable[str]) -> list[Column]:
    return [
        parse_as(name, feed.columns[name]).alias(typed_name(name)) for name in columns
    ]
