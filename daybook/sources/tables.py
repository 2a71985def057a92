"""Plain Parquet tables with crash-safe overwrites of the whole table or of individual date partitions.

Overwriting a table with rows derived from it loses data if the job fails midway. To avoid this,
``rewrite`` stages the new rows next to the table, records the staged copy in a marker file, and only
then overwrites. While the marker is set, readers use the staged copy, and the next writer completes
the overwrite. No atomic rename is needed, so this also works on object stores. Each table must have
only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from copy import copy
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.days import Day, in_days
from daybook.runtime import SCAN_BYTES, bounded_tasks
from daybook.sources.files import Location, ManagedDirectory
from daybook.sources.schemas import check_schema

_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # A row group is the smallest unit that a task can read.
    "parquet.block.size": str(SCAN_BYTES),
}


@dataclass(frozen=True)
class _StagedCopy:
    """Fully staged data that has not been published yet. A ``folder`` of ``None`` means no rows."""

    folder: str | None
    days: list[Day]


def _write_parquet(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: str | None = None,
    **options: str,
) -> None:
    with bounded_tasks(rows.sparkSession):
        rows.write.options(**_PARQUET_WRITE_OPTIONS, **options).parquet(
            path, mode, partition_by
        )


class Table:
    """An unpartitioned table that is overwritten in full."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Location(spark, path)
        self._parent = self._folder.parent
        self._staging_prefix = f"_{self._folder.name}.staged"
        self._note = self._parent / f"_{self._folder.name}.pending"

    def exists(self) -> bool:
        """Return whether the table was ever written, even if an interrupted rewrite removed its directory."""
        return self._folder.exists() or self._staged_copy() is not None

    def read(self) -> DataFrame:
        """Read the last committed state. A missing table reads as empty; other errors propagate."""
        if staged := self._staged_copy():
            return self._read_staged(staged)
        return self._scan(self.path) if self._folder.exists() else self.empty()

    def empty(self) -> DataFrame:
        return self._scan().limit(0)

    def with_stored_columns(self) -> Self:
        """Return a copy whose schema includes any extra stored columns, so that a rewrite preserves them."""
        self.publish()
        extended_table = copy(self)
        if self._folder.exists() and any(self._folder.visible()):
            extra_columns_df = self.spark.read.parquet(
                self.path, mergeSchema=True
            ).drop(*self.schema.names)
            extended_table.schema = StructType([*self.schema, *extra_columns_df.schema])
        return extended_table

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in schema order. Raise on a type mismatch instead of casting."""
        conformed_df = rows.select(*self.schema.names)
        check_schema(conformed_df.schema, self.schema, self.path)
        return conformed_df

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if self.exists():
            self._rewrite(rows, ())
        else:
            # The initial write cannot lose data, so skip staging. The table reads as empty until it completes.
            self._note_staged_copy(_StagedCopy(None, []))
            self._overwrite(self.conform(rows), ())
            self._note_staged_copy(None)

    def stage(self, rows: DataFrame, days: Sequence[Day] = ()) -> ManagedDirectory:
        """Stage ``rows`` (phase one of a rewrite). Once this returns, they are durably committed."""
        self.publish()
        staging_dir = ManagedDirectory(self._parent, self._staging_prefix)
        try:
            _write_parquet(self.conform(rows), (staging_dir / "rows").path, "append")
        except Exception:
            staging_dir.remove()
            raise
        self._note_staged_copy(_StagedCopy(staging_dir.name, list(days)))
        return staging_dir

    def publish(self) -> None:
        """Overwrite the table from the pending staged copy, if any (phase two of a rewrite)."""
        if staged := self._staged_copy():
            self._overwrite(self._read_staged(staged), staged.days)
            self._note_staged_copy(None)

    def leftovers(self) -> list[str]:
        """Return the paths of orphaned staging directories left by interrupted runs."""
        staged = self._staged_copy()
        names = [
            name
            for name in self._parent.names()
            if name.startswith(self._staging_prefix)
        ]
        return [
            (self._parent / name).path
            for name in names
            if not staged or name != staged.folder
        ]

    def _rewrite(self, rows: DataFrame, days: Sequence[Day]) -> None:
        staging_dir = self.stage(rows, days)
        self.publish()
        staging_dir.remove()

    def _overwrite(self, rows: DataFrame, days: Sequence[Day]) -> None:
        _write_parquet(rows, self.path, "overwrite")

    def _staged_copy(self) -> _StagedCopy | None:
        # An empty or truncated marker means the overwrite has either completed or not started.
        marker = self._note.read_json()
        return _StagedCopy(**marker) if marker else None

    def _note_staged_copy(self, staged: _StagedCopy | None) -> None:
        self._note.write_json(asdict(staged) if staged else None)

    def _read_staged(self, staged: _StagedCopy) -> DataFrame:
        return (
            self._scan((self._parent / staged.folder / "rows").path)
            if staged.folder
            else self.empty()
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


class DailyTable(Table):
    """A table partitioned by a date column. Writing some partitions leaves the others unchanged."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day_column: str = "snapshot_date",
    ) -> None:
        super().__init__(spark, path, schema)
        self.day_column = day_column

    def days(self) -> list[Day]:
        """Return the partition dates in ascending order, including those of empty partitions."""
        staged = self._staged_copy()
        return sorted({*self._folder_days(), *(staged.days if staged else ())})

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all), listing files in those partitions only."""
        requested_days = set(self.days() if days is None else days)
        if staged := self._staged_copy():
            staged_df = self._read_staged(staged).filter(
                in_days(requested_days, self.day_column)
            )
            return self._read_folders(
                requested_days.difference(staged.days)
            ).unionByName(staged_df)
        return self._read_folders(requested_days)

    def read_files(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read the given files or partition directories, relative to the table root."""
        if not relative_paths:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{path}" for path in relative_paths)
        ).select(*self.schema.names)

    def replace(
        self, rows: DataFrame, days: Sequence[Day] = (), *, regroup: bool = True
    ) -> None:
        """Overwrite every partition present in ``rows``, and truncate any of ``days`` absent from ``rows``.

        Use this for rows not derived from this table, where an interrupted write can simply be retried.
        ``regroup`` rebalances the rows into a few well-sized files per day, splitting large days. Disable
        it when each task already holds enough rows for a single day.
        """
        self.publish()
        self._overwrite(self.for_writing(rows, regroup), days)

    def rewrite(
        self, rows: DataFrame, days: Sequence[Day], *, regroup: bool = True
    ) -> None:
        """Overwrite the partitions for ``days``. ``rows`` may be derived from them and must fall within them."""
        if not set(days).isdisjoint(self.days()):
            self._rewrite(self.for_writing(rows, regroup), days)
        elif days:
            self.replace(rows, days, regroup=regroup)

    def clear(self, days: Iterable[Day]) -> None:
        """Truncate the existing partitions for ``days``."""
        self.publish()
        for day in set(days).intersection(self._folder_days()):
            self._clear(day)

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions. Retrying an interrupted append may create duplicates."""
        self.publish()
        _write_parquet(
            self.for_writing(rows, regroup=True), self.path, "append", self.day_column
        )

    def for_writing(self, rows: DataFrame, regroup: bool) -> DataFrame:
        """Conform ``rows`` to the schema and, if ``regroup`` is set, rebalance by the partition column."""
        conformed_df = self.conform(rows)
        return (
            conformed_df.hint("rebalance", self.day_column) if regroup else conformed_df
        )

    def _overwrite(self, rows: DataFrame, days: Sequence[Day]) -> None:
        # Dynamic partition overwrite skips days with no new rows. Detect them by checking for remaining old files.
        existing_days = set(days).intersection(self._folder_days())
        old_files = {
            day: next(Location(self.spark, self._day_path(day)).visible(), None)
            for day in existing_days
        }
        _write_parquet(
            rows,
            self.path,
            "overwrite",
            self.day_column,
            partitionOverwriteMode="dynamic",
        )
        for day, old_file in old_files.items():
            if old_file and old_file.exists():
                self._clear(day)
        if days and not self._folder_days():
            # Write one empty file so that readers can infer the schema of an empty table.
            self._clear(days[0])

    def _clear(self, day: Day) -> None:
        self.empty().drop(self.day_column).write.parquet(
            self._day_path(day), mode="overwrite"
        )

    def _read_folders(self, days: set[Day]) -> DataFrame:
        return self.read_files(
            [f"{self.day_column}={day}" for day in self._folder_days() if day in days]
        )

    def _folder_days(self) -> list[Day]:
        prefix = f"{self.day_column}="
        return [
            name.removeprefix(prefix)
            for name in self._folder.names()
            if name.startswith(prefix)
        ]

    def _day_path(self, day: Day) -> str:
        return f"{self.path}/{self.day_column}={day}"
