"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A single suffix array over all text would shuffle one row per byte, so suffixes are sharded by content instead.
Each window of text has an *anchor* (minimizer), the minimum hash of its fixed-length substrings, so equal windows
have equal anchors. Consecutive windows with the same anchor form a *segment*. All segments of an anchor are
shuffled to one task, which sorts their suffixes by bucket-pointer refinement. An anchor that occurs only once
cannot be part of a repeat, so for most of the text only hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from daybook.llm.support.arrays import (
    iter_chunk_ranges,
    sliding_uint64_view,
    flatten_bytes,
    reduce_windows,
    row_indices,
    run_bounds,
    window_hashes,
)
from daybook.llm.support.columns import (
    pack_row_struct,
    digest,
    unpack_row_struct,
    to_utf8,
    join_results_by_key,
)
from daybook.llm.support.tasks import Columns, map_batches, map_groups, working_tables
from daybook.operators.joins import lookup_join
from daybook.runtime import materialize

# Maximum total size of an anchor's distinct segments; larger groups are resharded.
MAX_ANCHOR_BYTES = 1 << 18

_GRAM_BYTES = 8
_PIECE_BYTES = 1 << 16
_SHARD_BYTES = 1 << 17
_SEGMENT_KEY = ["anchor", "content"]


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Mark every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences count, including overlapping ones within a text; matches never span texts. Adds or replaces
    these columns:

    * ``n_bytes`` and ``n_removed``: the text's length in UTF-8 bytes and the number of marked bytes;
    * ``removed_spans``: the maximal marked ranges, as byte offsets ``begin`` (inclusive) and ``end`` (exclusive);
    * ``kept_bytes``: the unmarked bytes.

    Every row is returned. Null text is treated as empty, and duplicate rows count as repeats of each other.
    ``id_col`` is only used to spread duplicates of a text across tasks, so it may be null or non-unique.
    """
    content = to_utf8(F.col("row")[text_col])
    spans = F.col("spans")
    results = {
        "n_bytes": F.length(content).cast("long"),
        "n_removed": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.begin,
        ),
        "removed_spans": spans,
        "kept_bytes": F.arrow_udf(_remove_spans_as_bytes, "binary")(content, spans),
    }
    return unpack_row_struct(_with_spans(docs, min_bytes, text_col, id_col), results)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Remove the spans marked by ``find_repeated_passages`` from each text.

    Characters split by a span boundary are also dropped. Every row is returned, and null text stays null.
    """
    text = F.col("row")[text_col]
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    cleaned = F.arrow_udf(_remove_spans_as_text, "string").asNondeterministic()(
        to_utf8(text), "spans"
    )
    return unpack_row_struct(
        _with_spans(docs, min_bytes, text_col, id_col),
        {text_col: F.when(text.isNotNull(), cleaned)},
    )


def _with_spans(
    docs: DataFrame, min_bytes: int, text_col: str, id_col: str
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    anchor_sizes = sorted(
        {max(min_bytes * 8 // 25, 1), max(min_bytes * 4 // 5, 1), min_bytes}
    )
    # Texts too short to contain a repeat get a shorter, id-based key, so empty texts do not become a hot key.
    content = to_utf8(text_col)
    fallback_key = F.unhex(F.hex(F.xxhash64(id_col)))
    key = F.when(F.length(content) >= min_bytes, digest(content)).otherwise(
        fallback_key
    )
    packed = pack_row_struct(docs, key=key, id=F.col(id_col))
    texts = packed.select(
        "key",
        to_utf8(F.col("row")[text_col]).alias("bytes"),
        F.lit(1).cast("long").alias("copies"),
    )
    joined = join_results_by_key(
        packed, _find_repeated_spans(texts, min_bytes, anchor_sizes), "rows"
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Return the merged ``spans`` of repeated windows and the number of ``rows`` for each ``key`` with repeats.

    Each row of ``texts`` represents ``copies`` occurrences of its ``bytes``. The segments of a skewed anchor, such
    as a common line in many different contexts, are processed recursively as separate texts with a longer anchor.
    The longest anchor is the whole window, at which point an anchor's segments are all alike.
    """
    with working_tables(texts.sparkSession) as materialize_temp:
        occurrences = materialize_temp(
            _split_into_segments(texts, window, anchor_sizes[0])
        )
        anchor_counts = occurrences.groupBy("anchor").agg(
            F.count("*").alias("cuts"), F.sum("copies").alias("copies")
        )
        repeated_anchors = materialize_temp(
            anchor_counts.filter("copies > 1").drop("copies")
        )
        occurrences = materialize_temp(
            lookup_join(
                occurrences,
                repeated_anchors,
                ["anchor"],
                "semi",
                ["lot"],
                key_size="cuts",
            )
        )

        segments = materialize_temp(
            occurrences.groupBy(*_SEGMENT_KEY).agg(
                F.sum("copies").alias("copies"),
                F.count("*").alias("cuts"),
                F.min(F.struct("key", "start", "length")).alias("source"),
            )
        )
        sizes = segments.groupBy("anchor").agg(
            F.count("*").alias("crowd"), F.sum("source.length").alias("bytes")
        )
        skewed_anchors = materialize_temp(
            sizes.filter(
                (F.col("bytes") > MAX_ANCHOR_BYTES) & F.lit(len(anchor_sizes) > 1)
            ).drop("bytes")
        )
        segments = _with_segment_bytes(
            lookup_join(
                segments,
                skewed_anchors,
                ["anchor"],
                "left",
                ["content"],
                key_size="crowd",
            ),
            texts,
        )

        if skewed_anchors.isEmpty():
            matches = _sort_suffixes(segments, window)
        else:
            segments = materialize_temp(segments)
            skewed_segments = segments.filter("crowd IS NOT NULL").withColumn(
                "key", digest("bytes")
            )
            skewed_matches = _find_repeated_spans(
                skewed_segments.select("key", "bytes", "copies"),
                window,
                anchor_sizes[1:],
            )
            matches = _sort_suffixes(segments.filter("crowd IS NULL"), window)
            matches = matches.unionByName(
                skewed_segments.join(skewed_matches, "key").select(matches.columns)
            )

        joined = lookup_join(
            occurrences,
            materialize_temp(matches),
            _SEGMENT_KEY,
            "inner",
            ["lot"],
            key_size="cuts",
        )
        spans = joined.select("key", "start", F.inline("spans"))
        return materialize(
            _merged(
                spans.selectExpr("key", "start + begin AS begin", "start + end AS end")
            )
        )


def _split_into_segments(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return one row per segment with its position, ``anchor`` and ``content`` hash.

    Long texts are first split into overlapping chunks. ``lot`` is the partition id, which joins use as a salt to
    spread the segments of a common passage.
    """
    offsets = F.explode(
        F.sequence(F.lit(0), F.length("bytes") - window, F.lit(_PIECE_BYTES))
    )
    chunks = (
        texts.filter(F.length("bytes") >= window)
        .withColumn("offset", offsets)
        .withColumn(
            "bytes",
            F.substring("bytes", F.col("offset") + 1, F.lit(_PIECE_BYTES + window - 1)),
        )
    )

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in iter_chunk_ranges(
                flatten_bytes(batch["bytes"])[1], _PIECE_BYTES
            ):
                yield _segment_batch(batch[start:end], window, anchor_bytes)

    schema = "key binary, copies long, start int, length int, anchor long, content long"
    return map_batches(chunks, segment_batches, schema).withColumn(
        "lot", F.spark_partition_id()
    )


def _segment_batch(chunks: pa.RecordBatch, window: int, anchor_bytes: int) -> Columns:
    data, bounds = flatten_bytes(chunks["bytes"])
    hashes = window_hashes(data, anchor_bytes)
    anchors = reduce_windows(hashes, window - anchor_bytes + 1, np.minimum)
    window_rows = _window_row_indices(bounds, window)[: len(anchors)]
    runs = run_bounds(anchors, window_rows)
    runs = np.union1d(runs, _find_periodic_splits(hashes, anchors, runs, window))

    within_row = window_rows[runs[:-1]] >= 0
    starts = runs[:-1][within_row]
    ends = runs[1:][within_row] + window - 1
    rows, view = window_rows[starts], memoryview(data)
    content_hashes = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        chunks["key"].take(rows),
        chunks["copies"].take(rows),
        chunks["offset"].to_numpy()[rows] + starts - bounds[rows],
        ends - starts,
        anchors[starts].view(np.int64),
        np.array(content_hashes, np.uint64).view(np.int64),
    )


def _find_periodic_splits(
    hashes: np.ndarray, anchors: np.ndarray, runs: np.ndarray, window: int
) -> np.ndarray:
    """Return extra split points where a run transitions from one occurrence of its anchor to the next.

    Keeps the first and last transition and about one per ``window`` bytes. A phrase repeated any number of times
    then yields only a few distinct segments, and a text with only internal repeats still emits its anchor twice.
    """
    transitions = 1 + np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & (anchors[:-1] == anchors[1:])
    )
    run_starts = runs[np.searchsorted(runs, transitions) - 1]
    sampled = run_bounds(run_starts, (transitions - run_starts) // window)[:-1]
    return transitions[np.append(sampled, run_bounds(run_starts)[1:] - 1)]


def _window_row_indices(bounds: np.ndarray, window: int) -> np.ndarray:
    """Return the row index of the window starting at each position, or -1 if it extends past the row's end."""
    num_rows = len(bounds) - 1
    rows = np.column_stack([np.arange(num_rows), np.full(num_rows, -1)])
    lengths = np.column_stack(
        [np.diff(bounds) - window + 1, np.full(num_rows, window - 1)]
    )
    return np.repeat(rows.ravel(), lengths.ravel())


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its ``source`` text, joining each text once for all its segments."""
    segment_cols = segments.drop("source").columns
    segments_by_text = segments.groupBy("source.key").agg(
        F.collect_list(F.struct(*segment_cols, "source.start", "source.length")).alias(
            "segments"
        )
    )
    joined = (
        texts.select("key", "bytes")
        .dropDuplicates(["key"])
        .join(segments_by_text, "key")
    )
    segment_bytes = F.expr("substring(bytes, start + 1, length)").alias("bytes")
    return joined.select("bytes", F.inline("segments")).select(
        *segment_cols, segment_bytes
    )


def _sort_suffixes(segments: DataFrame, window: int) -> DataFrame:
    schema = "anchor long, content long, cuts long, spans array<struct<begin: int, end: int>>"
    return map_groups(
        segments.drop("crowd"),
        ["anchor"],
        partial(_spans_by_shard, window=window),
        schema,
    )


def _spans_by_shard(
    segments: pa.RecordBatch, groups: np.ndarray, window: int
) -> Iterator[Columns]:
    for start, end in iter_chunk_ranges(
        flatten_bytes(segments["bytes"])[1][groups], _SHARD_BYTES
    ):
        shard = segments[groups[start] : groups[end]]
        data, bounds = flatten_bytes(shard["bytes"])
        window_rows = _window_row_indices(bounds, window)
        pointers = compute_bucket_pointers(data, window)
        occurrences = np.bincount(
            pointers, np.append(shard["copies"].to_numpy(), 0)[window_rows]
        )
        repeat_rows = np.where(occurrences[pointers] > 1, window_rows, -1)

        runs = run_bounds(repeat_rows)
        is_repeat = repeat_rows[runs[:-1]] >= 0
        begins = runs[:-1][is_repeat]
        ends = runs[1:][is_repeat] + window - 1
        rows = repeat_rows[begins]
        spans = pa.StructArray.from_arrays(
            [begins - bounds[rows], ends - bounds[rows]], ["begin", "end"]
        )
        row_bounds = run_bounds(rows)
        metadata = shard.select([*_SEGMENT_KEY, "cuts"]).take(rows[row_bounds[:-1]])
        yield *metadata.columns, pa.ListArray.from_arrays(row_bounds, spans)


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of ``data`` by their first ``depth`` bytes and return the start of each suffix's bucket.

    Suffixes are first bucketed by their leading q-gram. A bucket with multiple suffixes is refined by sorting on
    the pointers at a later offset. The previous pass has already updated those pointers, so each pass doubles
    the sorted prefix length. The bucket of a suffix shorter than ``depth`` is unspecified.
    """
    prefix_len = min(_GRAM_BYTES, depth)
    qgrams = sliding_uint64_view(np.pad(data, (0, 7))).astype(np.uint64) >> np.uint64(
        8 * (_GRAM_BYTES - prefix_len)
    )
    pointers = np.zeros(len(data) + depth, np.int64)
    positions = np.arange(len(data))
    _refine(pointers, positions, positions, qgrams, prefix_len, depth)
    return pointers[: len(data)]


def _refine(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    slots: np.ndarray,
    keys: np.ndarray,
    prefix_len: int,
    depth: int,
) -> None:
    """Sort ``suffixes`` into suffix array ``slots`` by ``keys`` covering ``prefix_len`` bytes, then recurse on ties."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    bucket_bounds = run_bounds(keys[order])
    bucket_ids = row_indices(bucket_bounds)
    pointers[suffixes] = slots[bucket_bounds[bucket_ids]]
    is_tied = (np.diff(bucket_bounds) > 1)[bucket_ids]
    if prefix_len < depth and is_tied.any():
        suffixes = suffixes[is_tied]
        offset = min(prefix_len, depth - prefix_len)
        keys = pointers[suffixes] * len(pointers) + pointers[suffixes + offset]
        _refine(pointers, suffixes, slots[is_tied], keys, prefix_len + offset, depth)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans. Spans from duplicate texts are deduplicated before partitioning by key."""
    distinct = spans.groupBy("key", "begin", "end").agg(F.count("*").alias("rows"))
    window_spec = Window.partitionBy("key").orderBy("begin", "end")
    starts_run = F.col("begin") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_id = distinct.withColumn("opens", starts_run).withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    runs = with_run_id.groupBy("key", "run").agg(
        F.struct(F.min("begin").alias("begin"), F.max("end").alias("end")).alias(
            "span"
        ),
        F.max("rows").alias("rows"),
    )
    return runs.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans"), F.max("rows").alias("rows")
    )


def _iter_retained_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed in zip(texts, spans.to_pylist()):
        content = text.as_py()
        begins, ends = [0, *(span["end"] for span in removed)], [
            *(span["begin"] for span in removed),
            len(content),
        ]
        yield [content[begin:end] for begin, end in zip(begins, ends)]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _iter_retained_parts(texts, spans)], pa.binary()
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = (
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_retained_parts(texts, spans)
    )
    return pa.array([text.encode() for text in cleaned], pa.string())
