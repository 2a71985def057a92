"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by document key.

Store layout::

    tokens-00000.bin   concatenated token ids in key order, little-endian, 16 bits wide if the vocabulary allows
    index-00000.bin    one index partition: its pilots, then per slot: fingerprint, offset, shard, length
    keys/              every key and occurrence, as Parquet
    manifest.json      the token id dtype and the size of each shard and index partition; written last

Fetching one document takes three reads regardless of store size: a pilot, a slot and the token ids.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from daybook.llm.support.arrays import (
    sizes_to_bounds,
    iter_chunk_ranges,
    flatten_bytes,
    run_bounds,
)
from daybook.llm.support.columns import to_utf8
from daybook.llm.support.storage import create_file, require_empty_folder, open_file
from daybook.llm.support.tasks import (
    CHUNK_SIZE,
    Columns,
    map_batches,
    map_each_group,
    working_tables,
)
from daybook.llm.support.tokens import (
    PACKED_ID_DTYPE,
    PieceCache,
    build_id_column,
    id_type,
)

KEYS_PER_PART = 1 << 20

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
_WORDS_PER_CALL = 32
_SEPARATOR = " ^ "
_WORD_END = -1
_SPACING_PROBE = " It's a\ttest,\n\n(of)\rwhite\vspace\f12 34 e \u0301x  ΟΔΟΣ Σ ' s "


class TextEncoder:
    """A wrapper around a ``tokenizers`` tokenizer that appends ``end_id`` to each text.

    If the tokenizer ignores whitespace between words, encodings are cached per distinct word. Special token
    strings are encoded as special tokens unless ``special_as_text`` is set.
    """

    def __init__(
        self, tokenizer_file: str, end_id: int, special_as_text: bool = False
    ) -> None:
        self._description = Path(tokenizer_file).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self.end_id = end_id
        self._largest_id = max(
            end_id, *Tokenizer.from_str(self._description).get_vocab().values()
        )
        self.id_dtype = "<u2" if self._largest_id < 1 << 16 else "<u4"

    def __getstate__(self) -> dict:
        """Exclude the tokenizer and cache from pickling, so each worker builds its own."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_words")
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @cached_property
    def _words(self) -> PieceCache | None:
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._encode(word)
        ]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        no_whitespace = all(
            token.content.split() == [token.content] for token in added_tokens
        )
        cacheable = (
            no_whitespace
            and per_word_ids == self._encode(_SPACING_PROBE)
            and len(self._encode(_SEPARATOR)) == 1
        )
        return PieceCache(self._largest_id) if cacheable else None

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited batches to amortize the tokenizer's per-call overhead.

        If a word itself contains the separator token, its batch falls back to encoding one word at a time.
        """
        word_list, (separator_id,) = words.to_numpy(
            zero_copy_only=False
        ).tolist(), self._encode(_SEPARATOR)
        id_chunks = [np.empty(0, int)]
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            ids = np.array(self._encode(_SEPARATOR.join([*batch, ""])))
            if np.count_nonzero(ids == separator_id) == len(batch):
                id_chunks.append(np.where(ids == separator_id, _WORD_END, ids))
            else:
                id_chunks.extend([*self._encode(word), _WORD_END] for word in batch)
        ids = np.concatenate(id_chunks)
        ends = np.flatnonzero(ids == _WORD_END)
        return np.delete(ids, ends).astype(PACKED_ID_DTYPE), np.append(
            0, ends - np.arange(len(ends))
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's bounds."""
        texts = texts.cast(pa.large_string())
        if self._words:
            words = pc.ascii_split_whitespace(texts)
            ids, word_bounds = self._words.ids(words.flatten(), self._encode_words)
            bounds = word_bounds[sizes_to_bounds(words.value_lengths().to_numpy())]
        else:
            encoded = [
                np.array(self._encode(text), PACKED_ID_DTYPE)
                for text in texts.to_pylist()
            ]
            ids = np.concatenate(encoded)
            bounds = sizes_to_bounds([len(text_ids) for text_ids in encoded])
        return np.insert(
            ids.astype(self.id_dtype), bounds[1:], self.end_id
        ), bounds + np.arange(len(bounds))


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenize each text without truncation and write it to an empty ``folder``, in ascending key order.

    Keys are integers or strings, and each key range becomes one shard. A null or empty text encodes to just the end
    id. Rows with duplicate keys, including null, are all stored, ordered by text hash and given a zero-based
    *occurrence* number; null keys sort last. Other columns are ignored, and empty input produces a store with no keys.
    """
    spark = docs.sparkSession
    target = require_empty_folder(docs.sparkSession, folder)
    rows = docs.select(F.col(key_col).alias("key"), to_utf8(text_col).alias("text"))
    # Sorting by source partition id lets range partitioning split a run of identical rows.
    rows = rows.withColumns({"tie": F.xxhash64("text"), "task": F.spark_partition_id()})
    order = [F.asc_nulls_last("key"), "tie", "task"]
    with working_tables(spark) as persist:
        locations = persist(
            _write_shards(
                rows.repartitionByRange(*order).sortWithinPartitions(*order),
                target.uri,
                encoder,
            )
        )
        shard_tokens = dict(locations.groupBy("shard").sum("n_tokens").collect())
        entries = persist(_with_occurrence_numbers(locations))
        entries.select("key", "occurrence").write.parquet((target / "keys").path)
        num_parts = max(
            len(shard_tokens), math.ceil(locations.count() / KEYS_PER_PART), 1
        )
        part_keys = dict(
            _write_index(
                _with_hashes(entries, num_parts).drop("key"), target.uri
            ).collect()
        )
    manifest = {
        "id_dtype": encoder.id_dtype,
        "end_id": encoder.end_id,
        "shard_tokens": [
            shard_tokens.get(shard, 0)
            for shard in range(max(shard_tokens, default=-1) + 1)
        ],
        "part_keys": [part_keys.get(part, 0) for part in range(num_parts)],
    }
    (target / "manifest.json").write_json(manifest)
    return TokenStore(target.uri)


def _write_shards(
    sorted_docs: DataFrame, folder: str, encoder: TextEncoder
) -> DataFrame:
    broadcast_encoder = sorted_docs.sparkSession.sparkContext.broadcast(encoder)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        offset = 0
        file = None
        with ExitStack() as stack:
            for batch in batches:
                file = file or stack.enter_context(
                    create_file(_shard_path(folder, shard))
                )
                for start, end in iter_chunk_ranges(
                    flatten_bytes(batch["text"])[1], CHUNK_SIZE
                ):
                    ids, bounds = broadcast_encoder.value.ids(batch["text"][start:end])
                    file.write(ids)
                    yield batch["key"][start:end], np.full(
                        end - start, shard
                    ), offset + bounds[:-1], np.diff(bounds)
                    offset += len(ids)

    schema = (
        f"key {dict(sorted_docs.dtypes)['key']}, shard int, offset long, n_tokens long"
    )
    return map_batches(sorted_docs, write_shard, schema)


def _with_occurrence_numbers(locations: DataFrame) -> DataFrame:
    """Add a zero-based ``occurrence`` per key. Only a shard's first key can also appear in earlier shards."""
    prior_shards = (
        Window.partitionBy("key")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = (
        locations.groupBy("key", "shard")
        .count()
        .withColumn("count", F.sum("count").over(prior_shards))
    )
    prior_counts = prior_counts.filter("count > 0").toDF(
        "first_key", "shard", "carried"
    )
    prior_count = F.when(F.col("key").eqNullSafe(F.col("first_key")), F.col("carried"))
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("key", "shard").orderBy("offset")) - 1
    )
    joined = locations.join(F.broadcast(prior_counts), "shard", "left")
    return joined.select(
        *locations.columns,
        (F.coalesce(prior_count, F.lit(0)) + rank_in_shard).alias("occurrence"),
    )


def _with_hashes(keys: DataFrame, num_parts: int) -> DataFrame:
    """Add ``hashes``, the SHA-256 of occurrence and key, and ``part``, the index partition it maps to."""
    hashes = F.sha2(F.concat_ws(":", "occurrence", "key"), 256)
    part = F.conv(F.substring(hashes, 1, 8), 16, 10).cast("long") % num_parts
    return keys.withColumns({"hashes": F.unhex(hashes), "part": part})


def _unpack_hash_words(hashes: np.ndarray | bytes) -> np.ndarray:
    """Return the last three 64-bit words of each SHA-256: two for the perfect hash, one for the fingerprint."""
    return np.frombuffer(hashes, "<u8").reshape(-1, 4).T[1:]


def _write_index(entries: DataFrame, folder: str) -> DataFrame:
    def write_part(batch: pa.RecordBatch) -> Columns:
        part = batch["part"][0].as_py()
        num_keys = len(batch)
        bucket_hashes, slot_hashes, fingerprints = _unpack_hash_words(
            flatten_bytes(batch["hashes"])[0]
        )
        pilots = find_pilots(bucket_hashes, slot_hashes)
        values = [
            fingerprints,
            *(batch[name].to_numpy() for name in _SLOT_DTYPE.names[1:]),
        ]
        slots = np.empty(num_keys, _SLOT_DTYPE)
        slots[
            compute_slots(
                slot_hashes, pilots[compute_buckets(bucket_hashes, num_keys)], num_keys
            )
        ] = np.rec.fromarrays(values, dtype=_SLOT_DTYPE)
        with create_file(_index_path(folder, part)) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return [part], [num_keys]

    return map_each_group(entries, "part", write_part, "part long, keys long")


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/tokens-{shard:05}.bin"


def _index_path(folder: str, part: int) -> str:
    return f"{folder}/index-{part:05}.bin"


class TokenStore:
    """A reader for a token store. Single-document lookups need no Spark session, so training jobs can use them."""

    def __init__(self, folder: str) -> None:
        with open_file(f"{folder}/manifest.json") as file:
            manifest = json.loads(file.read())
        self.folder = folder
        self._id_dtype = np.dtype(manifest["id_dtype"])
        self._shard_starts = sizes_to_bounds(manifest["shard_tokens"])
        self._part_keys = manifest["part_keys"]

    def get(self, key: int | str | None, occurrence: int = 0) -> np.ndarray | None:
        """Return one document's token ids, or None if the fingerprint check shows that the key is missing."""
        hashes = hashlib.sha256(
            (f"{occurrence}" if key is None else f"{occurrence}:{key}").encode()
        ).digest()
        part = int.from_bytes(hashes[:4]) % len(self._part_keys)
        if not (num_keys := self._part_keys[part]):
            return None
        bucket_hash, slot_hash, fingerprint = _unpack_hash_words(hashes)
        with open_file(_index_path(self.folder, part)) as index:
            pilot = np.frombuffer(
                index.read_at(
                    PILOT_DTYPE.itemsize,
                    PILOT_DTYPE.itemsize * compute_buckets(bucket_hash, num_keys)[0],
                ),
                PILOT_DTYPE,
            )
            slot_offset = (
                PILOT_DTYPE.itemsize * bucket_count(num_keys)
                + _SLOT_DTYPE.itemsize * compute_slots(slot_hash, pilot, num_keys)[0]
            )
            slot = np.frombuffer(
                index.read_at(_SLOT_DTYPE.itemsize, slot_offset), _SLOT_DTYPE
            )[0]
        if slot["fingerprint"] != fingerprint[0]:
            return None
        return self._read_ids(
            int(slot["shard"]), int(slot["offset"]), int(slot["n_tokens"])
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return every stored ``key`` and ``occurrence``."""
        return spark.read.parquet(f"{self.folder}/keys")

    def read(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Look up documents in the index and return ``key``, ``occurrence``, ``start``, ``n_tokens`` and ``ids``.

        ``keys`` needs a ``key`` column and may have an ``occurrence``; unmatched keys are dropped. ``start`` is the
        document's global token offset. ``ids`` is an array or, if ``packed``, binary little-endian uint32 values.
        """
        occurrence = F.col("occurrence") if "occurrence" in keys.columns else F.lit(0)
        lookup_keys = _with_hashes(
            keys.select("key", occurrence.cast("long").alias("occurrence")),
            len(self._part_keys),
        )
        base_schema = f"key {dict(keys.dtypes)['key']}, occurrence long, start long, n_tokens long"
        by_part = lookup_keys.repartition("part").sortWithinPartitions("part")
        locations = map_batches(by_part, self._locate, f"{base_schema}, shard int")
        by_shard = locations.repartition(
            len(self._shard_starts), "shard"
        ).sortWithinPartitions("start")
        return map_batches(
            by_shard,
            partial(self._fetch, packed=packed),
            f"{base_schema}, ids {id_type(packed)}",
        )

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        load_part = lru_cache(maxsize=1)(self._load_part)
        for batch in batches:
            parts = batch["part"].to_numpy()
            for start, end in pairwise(run_bounds(parts)):
                if num_keys := self._part_keys[parts[start]]:
                    lookup_keys, (pilots, slots) = batch[start:end], load_part(
                        parts[start]
                    )
                    bucket_hashes, slot_hashes, fingerprints = _unpack_hash_words(
                        flatten_bytes(lookup_keys["hashes"])[0]
                    )
                    slots = slots[
                        compute_slots(
                            slot_hashes,
                            pilots[compute_buckets(bucket_hashes, num_keys)],
                            num_keys,
                        )
                    ]
                    is_match = slots["fingerprint"] == fingerprints
                    matched = lookup_keys.filter(is_match)
                    slots = slots[is_match]
                    starts = self._shard_starts[slots["shard"]] + slots["offset"]
                    yield matched["key"], matched["occurrence"], starts, slots[
                        "n_tokens"
                    ].copy(), slots["shard"].copy()

    def _load_part(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        with open_file(_index_path(self.folder, part)) as index:
            pilots = np.frombuffer(
                index.read(PILOT_DTYPE.itemsize * bucket_count(self._part_keys[part])),
                PILOT_DTYPE,
            )
            return pilots, np.frombuffer(index.read(), _SLOT_DTYPE)

    def _fetch(
        self, batches: Iterable[pa.RecordBatch], packed: bool
    ) -> Iterator[Columns]:
        """Fetch token ids, coalescing adjacent documents into a single read."""
        for batch in batches:
            for chunk_start, chunk_end in iter_chunk_ranges(
                sizes_to_bounds(batch["n_tokens"].to_numpy()), CHUNK_SIZE
            ):
                docs = batch[chunk_start:chunk_end]
                shards, starts = docs["shard"].to_numpy(), docs["start"].to_numpy()
                bounds, offsets = (
                    sizes_to_bounds(docs["n_tokens"].to_numpy()),
                    starts - self._shard_starts[shards],
                )
                runs = pairwise(run_bounds(shards, starts - bounds[:-1]))
                ids = [
                    self._read_ids(
                        shards[start], offsets[start], bounds[end] - bounds[start]
                    )
                    for start, end in runs
                ]
                yield *docs.columns[:-1], build_id_column(
                    np.concatenate(ids), bounds, packed
                )

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        width = self._id_dtype.itemsize
        with open_file(_shard_path(self.folder, shard)) as file:
            return np.frombuffer(
                file.read_at(count * width, offset * width), self._id_dtype, count
            )
