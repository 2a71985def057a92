"""Helpers for building test data and comparing results."""

import atexit
import json
import os
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.feeds import PLAYS, USERS
from daybook.operators.facts import build_facts
from daybook.operators.history import build_history, kept_rows

LANDED_AT = datetime(2026, 3, 10, 2, tzinfo=UTC)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def data_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(day_of_month):
    """Return the date for the given day of March 2026."""
    return date(2026, 3, day_of_month)


def days(*days_of_month):
    """Return the given days of March 2026 as ISO date strings, the format that jobs accept and return."""
    return [str(day(day_of_month)) for day_of_month in days_of_month]


def parse_timestamp(text):
    """Parse an ISO timestamp for comparison with the naive UTC datetimes returned by ``collect_rows``."""
    return datetime.fromisoformat(text)


def make_play(play_id="p1", drop=1, **changes):
    """Build a valid synthetic Bronze play record."""
    played_at = f"{day(drop)}T10:00:00"
    defaults = {
        "user_id": "u1",
        "content_id": "c1",
        "device_id": "d1",
        "ms_played": "1000",
    }
    time_fields = {
        "played_at": played_at,
        "created_at": played_at,
        "snapshot_date": day(drop),
    }
    return {"play_id": play_id} | defaults | time_fields | changes


def generate_random_plays(count, seed=0):
    """Generate synthetic Bronze plays across three drops.

    The data is skewed, with half of the plays on one account. It includes duplicate IDs, invalid rows, and many
    timestamps that tie or are exactly 30 minutes apart.
    """
    rng = random.Random(seed)

    def random_timestamp():
        return (
            datetime(2026, 3, 1, 12) + timedelta(minutes=10 * rng.randrange(150))
        ).isoformat()

    return [
        make_play(
            rng.choice([None, "", *(f"p{i}" for i in range(count // 2))]),
            rng.randint(1, 3),
            user_id=rng.choice(["shared"] * 5 + ["u1", "u2", "U2", "", None]),
            content_id=rng.choice(["c1", "c2", "c3", "c4", "c5", "", None]),
            device_id=rng.choice(["d1", "d2", "", None]),
            played_at=random_timestamp(),
            created_at=rng.choice([random_timestamp(), None]),
            ms_played=rng.choice(
                ["1000", "600000", "600001", "7200000", "180000", "0", "junk"]
            ),
        )
        for _ in range(count)
    ]


def user(user_id="u1", drop=1, **changes):
    """Build a valid synthetic Bronze user record."""
    defaults = {
        "email": "a@example.com",
        "country": "SE",
        "plan_tier": "free",
        "created_at": "2026-01-01T08:00:00",
    }
    return {"user_id": user_id, "snapshot_date": day(drop)} | defaults | changes


def make_bronze_df(spark, feed, rows):
    defaults = {"ingested_at": LANDED_AT, "source_file": "batch.json"}
    records = [
        tuple((defaults | row).get(name) for name in feed.bronze_schema.names)
        for row in rows
    ]
    return make_df(spark, records, feed.bronze_schema)


def plays(spark, *rows):
    return make_bronze_df(spark, PLAYS, rows)


def users(spark, *rows):
    return make_bronze_df(spark, USERS, rows)


def make_facts_df(spark, *rows):
    return build_facts(plays(spark, *rows), PLAYS)


def make_history_df(spark, *rows):
    return build_history(kept_rows(users(spark, *rows), USERS), USERS)


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, which avoids Python workers and gives Spark size statistics."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_drop(source, drop, rows, name="batch.json"):
    """Write rows to a JSON Lines file in a drop. String rows are written verbatim."""
    folder = Path(source) / str(day(drop))
    folder.mkdir(parents=True, exist_ok=True)
    lines = [
        row if isinstance(row, str) else json.dumps(row, default=str) for row in rows
    ]
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def stop(*_, **__):
    raise SimulatedFailure


def get_file_mtimes(folder):
    """Return the modification time of each Parquet file under ``folder``, for detecting writes."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _normalize_and_sort(zip(*(column.to_pylist() for column in table.columns)))


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def fetch_sql_rows(sql, folder):
    return _normalize_and_sort(_get_database(folder).sql(sql).fetchall())


def assert_matches_sql(df, sql, folder):
    reference = _get_database(folder).sql(sql)
    assert df.columns == reference.columns
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in reference.types
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    actual = collect_rows(df)
    expected = _normalize_and_sort(reference.fetchall())
    if "double" in dict(df.dtypes).values():
        assert actual == [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in expected
        ]
    else:
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (unexpected.most_common(3), missing.most_common(3)) == ([], [])


@cache
def _get_database(folder):
    database = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        database.read_parquet(str(path)).create_view(path.stem)
    return database


atexit.register(_get_database.cache_clear)


def _normalize_and_sort(rows):
    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if getattr(value, "tzinfo", None)
            else value
        )

    return sorted(
        (tuple(map(to_naive_utc, row)) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )
