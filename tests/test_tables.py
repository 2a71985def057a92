"""Tests for table reads and writes, especially recovery from interrupted writes."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybook.runtime import materialize, session_settings, temporary_tables
from daybook.sources.schemas import SchemaMismatch, check_schema
from daybook.sources.tables import DailyTable, Table
from tests.helpers import (
    day,
    days,
    make_df,
    collect_rows,
    get_file_mtimes,
    collect_values,
)

SCHEMA = "n bigint, snapshot_date date"
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, tmp_path):
    unpartitioned_table = Table(spark, (tmp_path / "whole").as_uri(), SCHEMA)
    unpartitioned_table.rewrite(make_df(spark, [(1, day(1)), (2, day(2))], SCHEMA))
    return unpartitioned_table


@pytest.fixture
def daily(spark, tmp_path):
    partitioned_table = DailyTable(spark, str(tmp_path / "daily"), SCHEMA)
    partitioned_table.replace(
        make_df(spark, [(1, day(1)), (2, day(2)), (3, day(3))], SCHEMA)
    )
    return partitioned_table


def multiply_by_ten(df):
    return df.withColumn("n", F.col("n") * 10)


@pytest.mark.parametrize("kind", [Table, DailyTable])
def test_missing_table_reads_as_empty_with_declared_schema(spark, tmp_path, kind):
    df = kind(spark, str(tmp_path / "missing"), SCHEMA).read()
    assert (df.dtypes, df.count()) == ([("n", "bigint"), ("snapshot_date", "date")], 0)


def test_reading_corrupt_table_raises(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("made up for the test, and not Parquet")
    with pytest.raises(SPARK_ERRORS):
        Table(spark, str(tmp_path), SCHEMA).read().collect()


def test_in_place_rewrite_leaves_no_staging_files(spark, table, tmp_path):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.rewrite(multiply_by_ten(table.read()))
    assert collect_values(spark.read.parquet(table.path), "n") == [10, 20]
    assert get_file_mtimes(tmp_path) == get_file_mtimes(tmp_path / "whole")


def test_failed_rewrite_leaves_table_unchanged(table):
    with pytest.raises(SPARK_ERRORS):
        table.rewrite(
            table.read().withColumn(
                "n", F.expr("if(n = 2, raise_error('lost executor'), n)")
            )
        )
    assert (collect_values(table.read(), "n"), table.leftovers()) == ([1, 2], [])


def test_partial_output_is_ignored_and_next_rewrite_recovers(spark, table):
    table.stage(multiply_by_ten(table.read()))
    make_df(spark, [(10, day(1))], SCHEMA).write.parquet(table.path, mode="overwrite")

    reopened_table = Table(spark, table.path, SCHEMA)
    assert collect_values(reopened_table.read(), "n") == [10, 20]
    reopened_table.rewrite(multiply_by_ten(reopened_table.read()))
    assert collect_values(spark.read.parquet(table.path), "n") == [100, 200]


def test_staged_table_exists_when_target_directory_is_missing(spark, table, tmp_path):
    staged_table = Table(spark, str(tmp_path / "gone"), SCHEMA)
    staged_table.stage(table.read())
    assert not Path(staged_table.path).exists()
    assert staged_table.exists()
    assert collect_values(staged_table.read(), "n") == [1, 2]


def test_truncated_pending_marker_is_ignored(table, tmp_path):
    table.stage(multiply_by_ten(table.read()))
    marker_path = tmp_path / "_whole.pending"
    marker_path.write_text(marker_path.read_text()[:10])
    assert collect_values(table.read(), "n") == [1, 2]


def test_replace_clears_empty_target_partitions_and_preserves_others(spark, daily):
    mtimes_before = get_file_mtimes(f"{daily.path}/snapshot_date={day(3)}")
    daily.replace(make_df(spark, [(7, day(1))], SCHEMA), days(1, 2))
    assert collect_rows(spark.read.parquet(daily.path)) == [(3, day(3)), (7, day(1))]
    assert get_file_mtimes(f"{daily.path}/snapshot_date={day(3)}") == mtimes_before


def test_empty_table_supports_schema_inference(spark, tmp_path):
    empty_table = DailyTable(spark, str(tmp_path / "empty"), SCHEMA)
    empty_table.replace(make_df(spark, [], SCHEMA), days(1, 2))
    assert spark.read.parquet(empty_table.path).dtypes == [
        ("n", "bigint"),
        ("snapshot_date", "date"),
    ]


def test_interrupted_partition_rewrite_reads_as_complete(spark, daily):
    daily.stage(multiply_by_ten(daily.read(days(1))), days(1, 2))
    assert collect_values(daily.read(), "n") == [3, 10]
    assert collect_values(daily.read(days(2, 3)), "n") == [3]
    daily.publish()
    assert collect_values(spark.read.parquet(daily.path), "n") == [3, 10]


def test_read_prunes_partitions_by_date(daily):
    assert {Path(file).parent.name for file in daily.read(days(2, 9)).inputFiles()} == {
        f"snapshot_date={day(2)}"
    }


@pytest.mark.parametrize(
    "schema, complaint",
    [
        ("n bigint", "snapshot_date is missing"),
        ("n int, snapshot_date date", "n is int, declared bigint"),
        ("snapshot_date date, n bigint", "expected column n"),
        (f"{SCHEMA}, extra string", "extra is not declared"),
    ],
)
def test_schema_mismatch_error_names_the_column(spark, schema, complaint):
    with pytest.raises(SchemaMismatch, match=complaint):
        check_schema(
            make_df(spark, [], schema).schema,
            make_df(spark, [], SCHEMA).schema,
            "numbers",
        )


def test_materialize_uses_checkpoint_dir_and_temporary_tables_are_removed(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    mtimes_before = get_file_mtimes(checkpoint_dir)
    with temporary_tables(spark) as materialize_temp:
        assert materialize_temp(spark.range(3)).count() == 3
    assert get_file_mtimes(checkpoint_dir) == mtimes_before
