"""Pre-ingestion audits of raw JSON lines. The input has one ``raw_line`` per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.text import is_blank
from daybook.operators.validation import is_rejected, with_typed_columns
from daybook.sources.drops import JSON_OPTIONS
from daybook.spec import CORRUPT_RECORD, Feed

_LINE_STATUSES = ("blank", "corrupt", "valid", "rejected")
_JSON_TYPE_SQL = """CASE substring_index(schema_of_variant(value), '<', 1)
    WHEN 'STRING' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'VOID' THEN 'null'
    WHEN 'ARRAY' THEN 'array'
    WHEN 'OBJECT' THEN 'object'
    ELSE 'number'
END"""


def profile_json_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count lines per snapshot, top-level field and JSON type.

    ``declared`` marks fields in the feed's schema, and ``first_seen`` is the field's earliest snapshot date.
    """
    fields = lines.selectExpr(
        "snapshot_date",
        "explode_outer(try_cast(try_parse_json(raw_line) AS map<string, variant>)) AS (field_name, value)",
    )
    return (
        fields.filter("field_name IS NOT NULL")
        .groupBy(
            "snapshot_date", "field_name", F.expr(_JSON_TYPE_SQL).alias("json_type")
        )
        .agg(F.count("*").alias("line_count"))
        .withColumns(
            {
                "declared": F.col("field_name").isin(*feed.columns),
                "first_seen": F.min("snapshot_date").over(
                    Window.partitionBy("field_name")
                ),
            }
        )
    )


def audit_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count blank, corrupt, valid and rejected lines per snapshot and ``file_name``."""
    record = F.from_json("raw_line", feed.source_schema, JSON_OPTIONS)
    parsed = lines.select(
        "snapshot_date", "file_name", "line_id", "raw_line", F.inline(F.array(record))
    )
    status = (
        F.when(is_blank("raw_line"), "blank")
        .when(F.isnotnull(CORRUPT_RECORD), "corrupt")
        .when(is_rejected(feed.enforced_rules), "rejected")
        .otherwise("valid")
    )
    return (
        with_typed_columns(parsed, feed)
        .withColumn("_kind", status)
        .groupBy("snapshot_date", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.expr(f"count_if(_kind = '{name}') AS {name}_lines")
                for name in _LINE_STATUSES
            ),
            F.expr(
                "min(line_id) FILTER (WHERE _kind = 'corrupt') AS first_corrupt_line_id"
            ),
            F.expr("max(length(raw_line)) AS longest_line"),
        )
    )
