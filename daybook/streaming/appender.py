"""Exactly-once appends to plain Parquet tables.

Spark's built-in file sink tracks committed files in a metadata log, so no other writer can rewrite its
table, but the lake's tables must support corrections and erasure. Instead, each micro-batch is staged
and recorded in a manifest in the stream's progress directory, and its files are then moved into the
table. A batch replayed after a failure finds its manifest and only completes the remaining moves.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from daybook.sources.files import Location
from daybook.sources.tables import DailyTable

# On an object store a move is a copy, which is I/O-bound.
_CONCURRENT_MOVES = 32


def append_once(
    table: DailyTable,
    rows: DataFrame,
    progress: str,
    batch: int,
    *,
    regroup: bool = True,
) -> DataFrame:
    """Append ``rows`` to ``table`` idempotently, keyed on the micro-batch ID ``batch``.

    ``progress`` is a directory exclusive to this stream and table. Returns the same rows, read back from
    the appended files unless a batch job has rewritten those files since an earlier attempt.
    """
    progress_dir = Location(table.spark, progress)
    table_dir = Location(table.spark, table.path)
    staging_dir = progress_dir / "staged"
    manifest_file = progress_dir / "batch.json"
    manifest = manifest_file.read_json()
    if manifest is None or manifest["batch"] != batch:
        writer = table.for_writing(rows, regroup).write.partitionBy(table.day_column)
        writer.options(partitionOverwriteMode="static").parquet(
            staging_dir.path, mode="overwrite"
        )
        files = [
            f"{partition.name}/{file.name}"
            for partition in staging_dir.visible()
            for file in partition.visible()
        ]
        manifest = {"batch": batch, "files": files}
        manifest_file.write_json(manifest)
    else:
        # Force evaluation: a stateful query commits its state only when the batch is fully computed.
        rows.write.format("noop").mode("overwrite").save()

    def commit_file(relative_path: str) -> bool:
        staged_file = staging_dir / relative_path
        target_file = table_dir / relative_path
        if staged_file.exists() and not target_file.exists():
            staged_file.move_to(target_file)
        return target_file.exists()

    table.publish()
    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        files_present = list(pool.map(commit_file, manifest["files"]))
    return table.read_files(manifest["files"]) if all(files_present) else rows
