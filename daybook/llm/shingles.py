"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many distinct shingles as words, and nearly all occur in a single document. One row per
shingle would be several times larger than the text, so shingles are shuffled as arrays: one row per batch of texts
and shard of the hash space. Only shingles that occur in multiple documents are exploded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from daybook.llm.support.arrays import (
    sizes_to_bounds,
    iter_chunk_ranges,
    flatten_bytes,
    flatten_values,
    to_list_array,
    positions_in_row,
    row_indices,
    run_bounds,
    window_hashes,
)
from daybook.llm.support.tasks import (
    Columns,
    MaterializeFn,
    repartition_round_robin,
    map_batches,
    map_each_group,
)
from daybook.operators.joins import lookup_join

# Approximate amount of text covered by one input batch or one shingle shard.
BATCH_BYTES = 8 << 20
MAX_IDF = 2.0

# Row indices within a batch must fit in 16 bits, so shorter texts count as this size when batching.
_MIN_TEXT_BYTES = BATCH_BYTES >> 14
_HASH_CHUNK_BYTES = 1 << 20
_BATCH_MANIFEST_FIELD = "roster array<struct<key: binary, shingles: long>>"


@dataclass(frozen=True)
class ShingleStats:
    """Corpus-wide shingle statistics.

    ``shared`` holds the document ``frequency`` of each ``shingle`` that occurs in multiple documents.
    ``texts`` holds, per ``key``, the sum of the text's term frequencies (``shingles``) and the number of its
    distinct shingles that occur in no other document (``lone``).
    """

    documents: int
    shared: DataFrame
    texts: DataFrame


def compute_term_frequencies(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, row index and term frequency of each row's distinct shingles, sorted by hash.

    Texts are lowercased and split on whitespace. A text with too few words yields one shingle. Term frequency is
    sublinear: 1 + floor(log2(count)). With raw counts, a spam phrase repeated hundreds of times would make all the
    unrelated texts that contain it look like near-duplicates.
    """
    chunks = iter_chunk_ranges(flatten_bytes(texts)[1], _HASH_CHUNK_BYTES)
    shingles, sizes = map(
        np.concatenate,
        zip(*(_hashes(texts[start:end], words_per_shingle) for start, end in chunks)),
    )
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    runs = run_bounds(shingles, rows).astype(np.int32)
    return (
        shingles[runs[:-1]],
        rows[runs[:-1]],
        np.frexp(np.diff(runs).astype(np.float32))[1],
    )


def _hashes(texts: pa.Array, words_per_shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in input order and the number of shingles per text."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string())))
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    words = (
        tokens.flatten().filter(is_nonempty).cast(pa.large_binary()).dictionary_encode()
    )
    word_rows = tokens.value_parent_indices().filter(is_nonempty).to_numpy()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    word_counts = np.bincount(word_rows, minlength=len(texts))
    offsets = sizes_to_bounds(np.maximum(word_counts, words_per_shingle))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[offsets[word_rows] + positions_in_row(sizes_to_bounds(word_counts))] = (
        hashes[words.indices.to_numpy()]
    )
    bounds = sizes_to_bounds(np.diff(offsets) - words_per_shingle + 1)
    return window_hashes(padded, words_per_shingle)[
        offsets[row_indices(bounds)] + positions_in_row(bounds)
    ], np.diff(bounds)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.maximum(np.diff(flatten_bytes(batch["text"])[1]), _MIN_TEXT_BYTES)
        yield from (
            batch[start:end]
            for start, end in iter_chunk_ranges(sizes_to_bounds(sizes), BATCH_BYTES)
        )


def compute_shingle_stats(
    texts: DataFrame, words_per_shingle: int, materialize: MaterializeFn
) -> ShingleStats:
    """Compute each shingle's document frequency over ``texts``, which has ``key`` and ``text`` columns."""
    num_docs, total_length = texts.agg(F.count("*"), F.sum(F.length("text"))).first()
    num_shards = (
        total_length or 0
    ) // BATCH_BYTES + texts.sparkSession.sparkContext.defaultParallelism

    def partition_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _partition_shingles(batch, words_per_shingle, num_shards)
            for batch in _split_batches(batches)
        )

    schema = f"shard int, batch binary, {_BATCH_MANIFEST_FIELD}, shingles array<long>, holders array<short>"
    partial_counts = repartition_round_robin(
        map_batches(texts.select("key", "text"), partition_batches, schema),
        "shard",
        num_shards,
    )
    schema = f"batch binary, {_BATCH_MANIFEST_FIELD}, lone array<short>, shared array<struct<shingle: long, frequency: long>>"
    counts = materialize(map_each_group(partial_counts, "shard", _count_shard, schema))
    per_text = map_each_group(
        counts.drop("shared"),
        "batch",
        _aggregate_batch_counts,
        "key binary, shingles long, lone long",
    )
    return ShingleStats(
        num_docs, materialize(counts.select(F.inline("shared"))), materialize(per_text)
    )


def _partition_shingles(
    texts: pa.RecordBatch, words_per_shingle: int, num_shards: int
) -> Columns:
    """Group the batch's distinct shingles into one row per shard, so each is shuffled only once per batch.

    ``holders`` stores the row index of the only text containing a shingle, or the negated document count if several
    do. The first output row also carries the batch manifest (``roster``), which maps row indices to text keys.
    """
    shingles, rows, tf = compute_term_frequencies(texts["text"], words_per_shingle)
    tf_sums = np.bincount(rows, tf, len(texts)).astype(np.int64)
    runs = run_bounds(shingles).astype(np.int32)
    shingles = shingles[runs[:-1]]
    row_or_count = np.where(np.diff(runs) == 1, rows[runs[:-1]], -np.diff(runs))
    shard_ids = (
        (shingles >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).view(np.int64)
    bounds = run_bounds(shard_ids)
    manifest = pa.StructArray.from_arrays(
        [texts["key"], pa.array(tf_sums)], ["key", "shingles"]
    )
    return (
        shard_ids[bounds[:-1]],
        [xxh3_128_digest(flatten_bytes(texts["key"])[0])] * (len(bounds) - 1),
        to_list_array(manifest, np.sign(bounds) * len(texts)),
        to_list_array(shingles.view(np.int64), bounds),
        to_list_array(row_or_count.astype(np.int16), bounds),
    )


def _count_shard(reports: pa.RecordBatch) -> Columns:
    """Merge a shard's partial counts, returning each batch's singleton row indices and each shared shingle once."""
    shingles, bounds = flatten_values(reports["shingles"])
    row_or_count, _ = flatten_values(reports["holders"])
    order = np.argsort(shingles)
    runs = run_bounds(shingles[order])[:-1]
    frequencies = np.zeros(len(shingles), np.int64)
    frequencies[order[runs]] = np.add.reduceat(
        np.maximum(-row_or_count, 1)[order], runs, dtype=np.int64
    )
    singletons = np.flatnonzero(frequencies == 1)
    shared = np.flatnonzero(frequencies > 1)
    shared_counts = pa.StructArray.from_arrays(
        [shingles[shared], frequencies[shared]], ["shingle", "frequency"]
    )
    return (
        reports["batch"],
        reports["roster"],
        to_list_array(row_or_count[singletons], np.searchsorted(singletons, bounds)),
        to_list_array(shared_counts, np.searchsorted(shared, bounds)),
    )


def _aggregate_batch_counts(answers: pa.RecordBatch) -> Columns:
    manifest = answers["roster"].flatten()
    singleton_counts = np.bincount(
        flatten_values(answers["lone"])[0], minlength=len(manifest)
    )
    return (
        manifest.field("key"),
        manifest.field("shingles"),
        singleton_counts[: len(manifest)],
    )


def compute_tfidf(
    texts: DataFrame, stats: ShingleStats, words_per_shingle: int
) -> DataFrame:
    """Compute the TF-IDF vector of each ``node``'s ``text``: shared ``terms``, ``lone_weight`` and total ``weight``.

    A shingle's weight is ``tf * idf``, where ``idf`` is 1 + log_N(N / frequency) for N documents. At any corpus
    size, a shingle found in every document therefore has half the weight of a singleton (one found in a single
    document), and a text duplicated thousands of times is still similar to its duplicates. Singletons cannot match
    another document, so only their total weight is kept.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_batches(batches):
            shingles, rows, tf = compute_term_frequencies(
                batch["text"], words_per_shingle
            )
            yield batch["node"].take(rows), shingles.view(np.int64), tf

    terms = map_batches(
        texts.select("node", "text"), count_terms, "node long, shingle long, tf int"
    )
    terms = lookup_join(
        terms, stats.shared, ["shingle"], "left", ["node"], key_size="frequency"
    )
    is_shared = F.col("frequency").isNotNull()
    weight = F.col("tf") * F.col("idf")
    idf = MAX_IDF - F.log(F.coalesce("frequency", F.lit(1))) / math.log(
        max(stats.documents, 2)
    )
    # Single-precision weights sum exactly in double precision, regardless of row order.
    return (
        terms.withColumn("idf", idf.cast("float").cast("double"))
        .repartition("node")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_shared, F.struct("shingle", "tf", "idf"))).alias(
                "terms"
            ),
            F.sum(F.when(is_shared, 0).otherwise(weight)).alias("lone_weight"),
            F.sum(weight).alias("weight"),
        )
    )
