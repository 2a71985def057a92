"""Skew-aware joins for large tables that may be dominated by a few hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.runtime import fits_broadcast

ROWS_PER_SALT = 20_000
MAX_SALTS = 4_096
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Maximum size, in 64-bit words, of the bitmap that is broadcast when the key set itself is too large.
BITMAP_WORDS = 1 << 21


def salt_count(row_count: Column) -> Column:
    """Return the number of salt buckets for a key with ``row_count`` rows."""
    return F.least(F.ceil(row_count / ROWS_PER_SALT), F.lit(MAX_SALTS))


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``_key_hash`` and salt count (``_salts``) of keys with too many rows for one task."""
    return _select_hot_keys(rows.groupBy(F.xxhash64(*key).alias("_key_hash")).count())


def _select_hot_keys(key_counts: DataFrame) -> DataFrame:
    return (
        key_counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", salt_count(F.col("count")).alias("_salts"))
    )


def scan_position() -> Column:
    """Return a ``spread_by`` expression that also distinguishes identical rows. Use it only before a shuffle.

    A retried task reads its files in the same order, whereas row order after a shuffle is nondeterministic.
    """
    return F.monotonically_increasing_id()


def _with_salt_counts(
    rows: DataFrame, key: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_salts``, the number of salt buckets for each row's key."""
    joined = rows.join(
        F.broadcast(hot_keys), F.xxhash64(*key) == F.col("_key_hash"), "left"
    )
    return joined.select(*rows.columns, F.coalesce("_salts", F.lit(1)).alias("_salts"))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    spread_by: Sequence[Column | str],
    condition: Column | None = None,
    key_size: str | None = None,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key. Supports ``inner``, ``left``, ``semi`` and ``anti``.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise hot keys, including null,
    are salted with a hash of ``spread_by``, and only their lookup rows are replicated across the salts.
    The join key must have the same type on both sides, and no other column names may overlap.

    Detecting hot keys takes an extra scan of ``rows``, unless ``key_size`` names a lookup column holding an
    upper bound on each key's row count. The lookup must then have one row per key. If ``rows`` is expensive to
    compute, pass ``counted_in`` to scan a cheaper DataFrame with similar key frequencies instead.
    """
    lookup_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup.columns if name not in key]
    )
    output_cols = [*rows.columns, *lookup_cols]
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    else:
        if key_size:
            hot = _select_hot_keys(
                lookup.select(
                    F.xxhash64(*key).alias("_key_hash"), F.col(key_size).alias("count")
                )
            )
        else:
            hot = find_hot_keys(rows if counted_in is None else counted_in, key)
        hashed = rows.withColumn("_spread", F.xxhash64(*spread_by))
        rows = _with_salt_counts(hashed, key, hot).withColumn(
            "_salt", F.pmod("_spread", "_salts")
        )
        lookup = _with_salt_counts(lookup, key, hot).selectExpr(
            "*", "explode(sequence(0, _salts - 1)) AS _salt"
        )
        key = [*key, "_salt"]
    lookup = lookup.withColumnsRenamed({name: f"_lookup_{name}" for name in key})
    keys_match = F.expr(" AND ".join(f"`{name}` = `_lookup_{name}`" for name in key))
    return rows.join(
        lookup, keys_match if condition is None else keys_match & condition, how
    ).select(*output_cols)


def join_version_as_of(
    events: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    time_col: str,
    attributes: Sequence[str],
    spread_by: Sequence[Column | str],
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Add the ``valid_from`` and ``attributes`` of the version valid at each event's ``time_col`` (as-of join).

    An event exactly on a version boundary gets the new version. Events with no matching version get nulls.
    ``spread_by`` and ``counted_in`` control the salting of hot keys, as in ``lookup_join``.
    """
    versions = history.select(*key, "valid_from", "valid_to", *attributes)
    in_effect = F.expr(
        f"valid_from <= `{time_col}` AND (valid_to IS NULL OR `{time_col}` < valid_to)"
    )
    return lookup_join(
        events, versions, key, "left", spread_by, in_effect, counted_in=counted_in
    ).drop("valid_to")


class KeyFilter:
    """Filters a large stored table by whether each row's key appears in a batch.

    Avoids a full shuffle by broadcasting the batch's keys or, if there are too many, a bitmap of them. Only rows
    that pass the bitmap are shuffled. Keys are compared by a null-safe 64-bit hash, so collisions can cause rare
    false positives. ``persist`` materializes the hashes, and ``spread_by`` salts hot keys in the stored table.
    With ``repeated``, only keys that are duplicated within the batch are matched.
    """

    def __init__(
        self,
        batch: DataFrame,
        key: Sequence[Column | str],
        persist: Callable[[DataFrame], DataFrame],
        spread_by: Sequence[Column | str] = (),
        repeated: bool = False,
    ) -> None:
        self._hash = F.xxhash64(*key)
        hashes = batch.select(self._hash.alias("_hash"))
        key_set = (
            hashes.groupBy("_hash").count().filter("count > 1").drop("count")
            if repeated
            else hashes.distinct()
        )
        self._hashes = persist(key_set)
        self._spread_by = spread_by

    def split(self, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return candidate matches and definite non-matches, without a shuffle. Equal keys fall on the same side."""
        if not fits_broadcast(self._hashes):
            return self._by_bitmap(stored, "semi"), self._by_bitmap(stored, "anti")
        hashes = F.broadcast(self._hashes)
        hash_matches = self._hash == F.col("_hash")
        return stored.join(hashes, hash_matches, "semi"), stored.join(
            hashes, hash_matches, "anti"
        )

    def matching(self, stored: DataFrame) -> DataFrame:
        return self._by_hash(
            stored if fits_broadcast(self._hashes) else self._by_bitmap(stored, "semi"),
            "semi",
        )

    def others(self, stored: DataFrame) -> DataFrame:
        if fits_broadcast(self._hashes):
            return self._by_hash(stored, "anti")
        return self._by_bitmap(stored, "anti").unionByName(
            self._by_hash(self._by_bitmap(stored, "semi"), "anti")
        )

    def _by_hash(self, stored: DataFrame, how: str) -> DataFrame:
        hashed = stored.withColumn("_hash", self._hash)
        if self._spread_by:
            return lookup_join(
                hashed, self._hashes, ["_hash"], how, self._spread_by
            ).drop("_hash")
        return hashed.join(self._hashes, "_hash", how).drop("_hash")

    def _by_bitmap(self, stored: DataFrame, how: str) -> DataFrame:
        def word_index(hash_col: Column) -> Column:
            return F.pmod(F.shiftright(hash_col, 6), F.lit(BITMAP_WORDS))

        def bit_mask(hash_col: Column) -> Column:
            return F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                hash_col.bitwiseAND(63).cast("int"),
            )

        hashed = F.col("_hash")
        bitmap = self._hashes.groupBy(word_index(hashed).alias("_word")).agg(
            F.bit_or(bit_mask(hashed)).alias("_bits")
        )
        is_set = (word_index(self._hash) == F.col("_word")) & (
            bit_mask(self._hash).bitwiseAND(F.col("_bits")) != 0
        )
        return stored.join(F.broadcast(bitmap), is_set, how)
