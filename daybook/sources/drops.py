"""Read and write drops: daily directories of JSON Lines files, ``<root>/<YYYY-MM-DD>/``, with string values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from daybook.days import Day, DayOrDays, day_literal, is_day, parse_days
from daybook.functions.text import format_as_string, is_blank
from daybook.runtime import bounded_tasks
from daybook.sources.files import Location, ManagedDirectory
from daybook.spec import CORRUPT_RECORD, Feed

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}

# By default a file stream skips files a week older than the newest one, which would lose late-arriving files.
STREAM_OPTIONS = {"maxFileAge": "36500d"}


class MissingDrop(FileNotFoundError):
    """Raised when no drop exists for a requested day."""


def list_drop_dates(spark: SparkSession, root: str) -> list[Day]:
    """Return the dates that have a drop under ``root``, in ascending order."""
    return [name for name in Location(spark, root).names() if is_day(name)]


def read_drops(
    spark: SparkSession,
    feed: Feed,
    root: str,
    days: DayOrDays,
    run_time: datetime | None = None,
) -> DataFrame:
    """Read the drops for ``days`` in a single scan, returning one Bronze row per non-blank line.

    Undeclared fields are ignored. A line that is not a JSON object yields nulls, with its raw text in
    ``_corrupt_record``. ``ingested_at`` is ``run_time``, defaulting to the current timestamp. A malformed
    or missing day raises before any data is read.
    """
    days = parse_days(days)
    if missing := sorted(set(days).difference(list_drop_dates(spark, root))):
        raise MissingDrop(
            f"no drop of {feed.name} under {root} for {', '.join(missing)}"
        )
    raw_df = (
        spark.read.schema(feed.source_schema)
        .options(**JSON_OPTIONS)
        .json([f"{root}/{day}" for day in days])
    )
    return _to_bronze(
        raw_df,
        feed,
        day_literal(days[0]) if len(days) == 1 else _date_from_file_path(),
        run_time,
    )


def stream_drops(
    spark: SparkSession,
    feed: Feed,
    root: str,
    run_time: datetime | None = None,
    **options: str,
) -> DataFrame:
    """Stream Bronze rows from files arriving in any drop under ``root``, parsed as in ``read_drops``.

    Directories whose names are not dates are skipped. ``options`` are passed to Spark's file source, for
    example ``maxBytesPerTrigger``.
    """
    reader = spark.readStream.schema(feed.source_schema).options(
        **JSON_OPTIONS | STREAM_OPTIONS | options
    )
    raw_df = reader.json(f"{root}/????-??-??")
    return _to_bronze(raw_df, feed, _date_from_file_path(), run_time).filter(
        "snapshot_date IS NOT NULL"
    )


def _date_from_file_path() -> Column:
    return F.expr(
        "try_cast(left(substring_index(_metadata.file_path, '/', -2), 10) AS date)"
    )


def _to_bronze(
    raw_df: DataFrame, feed: Feed, snapshot_date: Column, run_time: datetime | None
) -> DataFrame:
    # Spark can partially parse a malformed line. Null those fields so a corrupt row cannot pass validation.
    fields = [
        F.expr(f"if({CORRUPT_RECORD} IS NULL, `{name}`, NULL) AS `{name}`")
        for name in feed.columns
    ]
    bronze_df = raw_df.select(
        *fields,
        CORRUPT_RECORD,
        (F.lit(run_time) if run_time else F.current_timestamp()).alias("ingested_at"),
        F.col("_metadata.file_path").alias("source_file"),
        snapshot_date.alias("snapshot_date"),
    )
    # Spark skips most blank lines itself, but treats form feeds and vertical tabs as malformed JSON.
    # The filter also references the key because Spark disallows scanning only the corrupt record column.
    return bronze_df.filter(
        F.isnull(CORRUPT_RECORD) | F.isnotnull(feed.key[0]) | ~is_blank(CORRUPT_RECORD)
    )


def export_drops(df: DataFrame, root: str, days: DayOrDays = ()) -> list[Day]:
    """Export a flat table as string-valued drops readable by ``read_drops``, one per ``snapshot_date``.

    Previously exported days are overwritten, and any of ``days`` without rows is written as an empty drop.
    Returns the days written.
    """
    fields = [field for field in df.schema if field.name != "snapshot_date"]
    for field in fields:
        if isinstance(field.dataType, ArrayType | MapType | StructType | BinaryType):
            raise TypeError(
                f"column {field.name} is {field.dataType.simpleString()}, which has no text form"
            )
    string_columns = [
        format_as_string(field.name, field.dataType.simpleString()).alias(field.name)
        for field in fields
    ]
    records_df = df.select("snapshot_date", F.struct(*string_columns).alias("record"))
    days = parse_days(days)
    lines_df = records_df.withColumn("raw_line", F.to_json("record"))
    written_days = write_drops(lines_df, root)
    for day in set(days).difference(written_days):
        lines_df.select("raw_line").limit(0).write.mode("overwrite").text(
            f"{root}/{day}"
        )
    return sorted({*written_days, *days})


def write_drops(lines_df: DataFrame, root: str, *, append: bool = False) -> list[Day]:
    """Write each ``raw_line`` to the drop for its ``snapshot_date`` and return the days written.

    All days are written in one pass. Existing drops are overwritten unless ``append`` is set.
    """
    spark = lines_df.sparkSession
    target_dir = Location(spark, root)
    staging_dir = ManagedDirectory(target_dir, "_export")
    try:
        days_dir = staging_dir / "days"
        with bounded_tasks(spark):
            lines_df.select("snapshot_date", "raw_line").write.partitionBy(
                "snapshot_date"
            ).text(days_dir.path)
        days = [
            name.removeprefix("snapshot_date=")
            for name in days_dir.names()
            if "=" in name
        ]
        if not all(map(is_day, days)):
            raise ValueError("every row of a drop needs a snapshot_date")
        for day in days:
            partition_dir, drop_dir = (
                days_dir / f"snapshot_date={day}",
                target_dir / day,
            )
            if not drop_dir.exists():
                partition_dir.move_to(drop_dir)
            elif append:
                for file in partition_dir.visible():
                    file.move_to(drop_dir / file.name)
            else:
                spark.read.text(partition_dir.path).write.mode("overwrite").text(
                    drop_dir.path
                )
        return days
    finally:
        staging_dir.remove()
