"""Synthetic data for the corpus tests and naive reference implementations of the operators."""

import random
from collections import Counter

import numpy
import pyarrow.parquet

from tests.helpers import data_dir, make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "id",
    "node",
    "spans",
    "rows",
    "tie",
    "_salt",
    "_salts",
    "_key_hash",
    "a.b",
]


def generate_words(
    count, seed, syllables=("ka", "lo", "mi", "su", "té", "ran", "öv", "zi")
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(count, seed, **options):
    return " ".join(generate_words(count, seed, **options))


def replace_random_words(text, num_edits, seed):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, texts):
    return make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def preserves_conflicting_columns(df):
    return all(
        row[name] == "mine" for row in df.collect() for name in CONFLICTING_COLUMNS
    )


def table(scale, name):
    return pyarrow.parquet.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def find_component_ids(ids, edges):
    """Map each ID to the minimum ID in its connected component."""
    labels = {node: node for node in ids}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def find_repeated_spans(texts, window_size):
    """For each text, yield the maximal byte spans covered by windows that occur more than once in the corpus."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + window_size]
        for content in contents
        for i in range(len(content) - window_size + 1)
    )
    for content in contents:
        covered = numpy.zeros(len(content), int)
        for i in range(len(content) - window_size + 1):
            if window_counts[content[i : i + window_size]] > 1:
                covered[i : i + window_size] = 1
        bounds = numpy.flatnonzero(numpy.diff(covered, prepend=0, append=0)).tolist()
        yield list(zip(bounds[::2], bounds[1::2]))
