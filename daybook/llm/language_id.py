"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A text is assigned to the language whose tree encodes it in the fewest
bits. The model is static: scoring a text does not update its statistics.

An n-gram is a context plus the next byte, packed into one integer as a leading 1 (the length marker) and the bytes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.support.arrays import sliding_uint64_view, flatten_bytes, row_indices
from daybook.llm.support.columns import (
    pack_row_struct,
    unpack_row_struct,
    uniform,
    to_utf8,
)
from daybook.llm.support.tasks import CHUNK_SIZE, Columns, map_batches, map_column
from daybook.operators.dedup import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_ORDER = 6

_ROOT_CONTEXT = 1
_LENGTH_MARKERS = 256 ** np.arange(MAX_ORDER + 2, dtype=np.int64)
_BYTES_PER_COUNTING_TASK = 2 << 20
_STRETCH_BYTES = CHUNK_SIZE * 9 // 8

log = logging.getLogger(__name__)


def _without_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    length_marker = _LENGTH_MARKERS[
        np.searchsorted(_LENGTH_MARKERS, ngrams, side="right") - 2
    ]
    return ngrams & (length_marker - 1) | length_marker


class ContextTree:
    """PPM context tree for one language, using escape method C with exclusion.

    A context observed ``n`` times with ``d`` distinct next bytes assigns probability ``c / (n + d)`` to a byte seen
    ``c`` times, and escapes to the next shorter context with probability ``d / (n + d)``. After an escape, the
    counts of the excluded bytes are subtracted from ``n``. An escape from the empty context falls back to a uniform
    distribution over unseen bytes.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._nodes = pd.Index(np.append(ngrams, _ROOT_CONTEXT))
        root, num_nodes = len(ngrams), len(ngrams) + 1
        context_idx = self._nodes.get_indexer(ngrams >> 8)
        suffix_idx = self._nodes.get_indexer(_without_oldest_byte(ngrams))
        distinct_counts = np.bincount(context_idx, minlength=num_nodes)
        totals = np.bincount(context_idx, counts, num_nodes) + distinct_counts
        excluded_counts = np.bincount(
            context_idx, np.append(counts, 0)[suffix_idx], num_nodes
        )

        self._byte_bits = np.append(np.log2(totals[context_idx] / counts), 0)
        # Exclusion scales all probabilities in the shorter context equally, so it is included in the escape cost.
        # The extra last entry makes skipping an unseen context cost zero bits.
        self._escape_bits = np.zeros(num_nodes + 1)
        internal = np.flatnonzero(distinct_counts[:root])
        self._escape_bits[internal] = np.log2(
            totals[internal]
            / distinct_counts[internal]
            * (1 - excluded_counts[internal] / totals[suffix_idx[internal]])
        )
        self._escape_bits[root] = np.log2(
            totals[root] / distinct_counts[root] * max(256 - distinct_counts[root], 1)
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            nodes = self._nodes.get_indexer(ngrams)
            seen = nodes >= 0
            bits[pending[seen]] += self._byte_bits[nodes[seen]]
            pending, ngrams = pending[~seen], ngrams[~seen]
            bits[pending] += self._escape_bits[self._nodes.get_indexer(ngrams >> 8)]
            ngrams = _without_oldest_byte(ngrams)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text, with one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, ngrams in _iter_longest_ngrams(texts, self.order):
            codes, unique_ngrams = pd.factorize(ngrams)
            for language_idx, tree in enumerate(self.trees.values()):
                bits[:, language_idx] += np.bincount(
                    rows, tree.code_lengths(unique_ngrams)[codes], len(texts)
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        languages = pa.array(self.trees.keys()).take(bits.argmin(axis=1))
        uncompressed_bits = 8 * np.diff(flatten_bytes(texts)[1])
        scores = np.exp2(
            -np.logaddexp2.reduce(
                min_bits[:, None] - np.column_stack([bits, uncompressed_bits]), axis=1
            )
        )
        return pa.StructArray.from_arrays(
            [languages, scores, min_bits], ["language", "score", "bits"]
        )


def _iter_longest_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte's row index and the longest n-gram ending at that byte, in chunks of bounded size."""
    data, offsets = flatten_bytes(texts)
    byte_windows = sliding_uint64_view(np.pad(data, (7, 0)))
    for start in range(0, len(data), _STRETCH_BYTES):
        end = min(start + _STRETCH_BYTES, len(data))
        rows = row_indices(np.clip(offsets, start, end))
        length_marker = _LENGTH_MARKERS[
            np.minimum(np.arange(start + 1, end + 1) - offsets[rows], order + 1)
        ]
        yield rows, byte_windows[start:end] & (length_marker - 1) | length_marker


def fit_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    sample_bytes: int = 4_000_000,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Fit a PPM model for each language, with contexts of up to ``order`` bytes.

    Each language is trained on a hash-based sample of whole texts totalling about ``sample_bytes``; duplicate texts
    count once. The model keeps each language's most frequent n-grams, up to ``max_grams`` in total, which bounds
    the data collected and broadcast. Rows with a null language or with null or empty text are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    texts = labelled_docs.select(
        F.col(lang_col).cast("string").alias("language"),
        to_utf8(text_col).alias("text"),
    )
    texts = texts.where("language IS NOT NULL AND length(text) > 0").withColumn(
        "lot", uniform("text")
    )
    fraction = F.greatest(sample_bytes / F.sum(F.length("text")), F.min("lot"))
    sample_fractions = (
        texts.groupBy("language")
        .agg(fraction.alias("share"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(sample_fractions) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    sample = texts.join(
        F.broadcast(labelled_docs.sparkSession.createDataFrame(sample_fractions)),
        "language",
    ).where("lot <= share")

    # Each task emits nearly all of a language's n-grams, so coalesce the bounded sample into a few partitions.
    num_partitions = (
        len(sample_fractions) * sample_bytes // _BYTES_PER_COUNTING_TASK + 1
    )
    counts = _count_ngrams(
        sample.select("language", "text").distinct().coalesce(num_partitions), order
    )
    # Break ties by shorter n-gram first, so an n-gram is never kept without its context and its suffix.
    top_ngrams = top_per_key(
        counts,
        ["language"],
        ["count DESC", "gram"],
        max_grams // max(len(sample_fractions), 1),
        "rank",
    )
    trees = {
        language: ContextTree(ngrams["gram"].to_numpy(), ngrams["count"].to_numpy())
        for language, ngrams in top_ngrams.drop("rank")
        .toArrow()
        .to_pandas()
        .groupby("language")
    }
    return LanguageModel(order, trees)


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_longest_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for language in batch["language"].unique():
                for _, ngrams in _iter_longest_ngrams(
                    batch["text"].filter(pc.equal(batch["language"], language)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.repeat(language, len(unique_ngrams)), unique_ngrams, counts

    longest_ngrams = map_batches(
        texts, count_longest_ngrams, "language string, longest long, count long"
    )
    with_markers = longest_ngrams.withColumn(
        "lead", F.explode(F.lit(_LENGTH_MARKERS[1 : order + 2]))
    ).where("lead <= longest")
    ngram = F.expr("(longest & (lead - 1)) | lead").alias("gram")
    return with_markers.groupBy("language", ngram).agg(F.sum("count").alias("count"))


def _has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``code_bits`` (the text's code length in that language) without a shuffle.

    The score is the predicted language's probability, normalized over all trained languages and a baseline of 8 bits
    per byte, so text in an unknown script scores near 0. Ties are broken by language name. Texts that are null or
    contain no letters get ``und``, a score of 0 and null bits, as do all texts if the model is empty. Duplicate rows
    are preserved, and existing columns with the output names are overwritten.
    """
    if model.trees:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        schema = "language string, score double, bits double"
        prediction = map_column(
            docs.sparkSession,
            to_utf8(text_col),
            lambda texts: broadcast_model.value.predict(texts),
            schema,
        )
    else:
        prediction = F.lit(None).cast(
            "struct<language: string, score: double, bits: double>"
        )
    valid_prediction = F.when(F.col("has_letter"), F.col("guess"))
    output_columns = {
        "lang_pred": F.coalesce(valid_prediction["language"], F.lit(UNDETERMINED)),
        "score": F.coalesce(valid_prediction["score"], F.lit(0.0)),
        "code_bits": valid_prediction["bits"],
    }
    return unpack_row_struct(
        pack_row_struct(docs, has_letter=_has_letter(text_col), guess=prediction),
        output_columns,
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for a trained language.

    An empty model cannot distinguish languages, so it only filters out texts that contain no letters.
    """
    if not model.trees:
        log.warning("no language was learned; only texts without a letter are rejected")
        return docs.where(_has_letter(text_col))
    scored = identify_languages(pack_row_struct(docs, text=F.col(text_col)), model)
    return unpack_row_struct(
        scored.where(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        ),
        {},
    )
