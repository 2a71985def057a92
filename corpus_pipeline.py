"""Corpus preprocessing pipeline: language filtering, deduplication, domain mixing and BPE tokenization.

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages except the last
preserve their input columns, including extra columns with any name. Texts are never truncated, every column is
nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.byte_bpe import encode_texts
from daybook.llm.language_id import fit_language_model, filter_by_language_score
from daybook.llm.mixing import resample_corpus
from daybook.llm.queries import (
    MIXTURE,
    load_byte_codec,
    train_mixture_classifier,
    read_table,
)
from daybook.llm.suffix_dedup import remove_repeated_passages
from daybook.llm.weighted_minhash import drop_near_duplicates
from daybook.runtime import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no corpus language with a probability above 0.5.

    The model is trained on rows with ``lang`` set. Every row, including duplicates, is scored on its text alone.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte passages, recompute ``n_chars``, and drop rows left with null or blank text."""
    deduplicated = remove_repeated_passages(docs)
    return deduplicated.filter(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target domain weights. If no row is labeled, every row is kept once."""
    return resample_corpus(
        docs,
        train_mixture_classifier(docs, read_table(spark, sf_dir, "labels")),
        MIXTURE,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``lang``, ``source``, ``n_tokens``, ``ids`` and byte ``offsets``.

    ``decoded_sha256`` is the digest of the bytes decoded from the token ids. Null text is treated as empty.
    """
    return encode_texts(docs, load_byte_codec(), decode=True).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "ids",
        "offsets",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_copies),
    ("passage_dedup", cut_repeated_passages),
    ("mixing", mix_domains),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
