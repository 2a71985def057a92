"""Queries that run the corpus operators on a folder of tables. Each query takes ``(spark, folder)``.

The folder holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations`` as Parquet. Queries
that produce text or token ids return digests instead, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.byte_bpe import BytePairCodec, encode_texts
from daybook.llm.chat import format_chats
from daybook.llm.embedding_dedup import find_near_duplicate_embeddings
from daybook.llm.language_id import fit_language_model, identify_languages
from daybook.llm.mixing import (
    DomainClassifier,
    Mixture,
    fit_domain_classifier,
    compute_sampling_rates,
)
from daybook.llm.nn_descent import build_graph, search
from daybook.llm.suffix_dedup import find_repeated_passages
from daybook.llm.support.tokens import resolve_vocabulary_path
from daybook.llm.token_store import TextEncoder, write_token_store
from daybook.llm.warc import PAGE_ID_FIELD, read_warc, resolve_revisits, write_warc
from daybook.llm.weighted_minhash import cluster_near_duplicates
from daybook.runtime import create_scratch_folder

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

LOW_QUALITY = "low_quality"
# Target fraction of tokens for each domain.
MIXTURE = Mixture({"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.05})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_byte_codec() -> BytePairCodec:
    return BytePairCodec.from_rank_file(resolve_vocabulary_path(BYTE_RANKS_FILE))


def train_mixture_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a classifier for the ``MIXTURE`` domains, labelling high-quality documents with their language."""
    labelled = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang").distinct(), "doc_id"
    )
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    return fit_domain_classifier(docs, labelled.withColumn("domain", domain))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's payload size, digest and revisit target."""
    warc_path = create_scratch_folder(spark, "warc").path
    write_warc(read_table(spark, folder, "pages"), warc_path)
    records = read_warc(spark, warc_path).select(
        F.col("fields")[PAGE_ID_FIELD].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_id",
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by duplicated 200-byte substrings, and a digest of the rest."""
    return find_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, load_byte_codec(), packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings, and find the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    neighbours = search(
        build_graph(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours.selectExpr(
        "query_id", "rank", "neighbour_id AS vec_id", "distance AS score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept after deduplication."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with the assistant's spans, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, folder, "conversations"))


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain probabilities and the sampling rate that makes the corpus match ``MIXTURE``."""
    docs = read_table(spark, folder, "documents")
    sampling_rates = compute_sampling_rates(
        docs,
        train_mixture_classifier(docs, read_table(spark, folder, "labels")),
        MIXTURE,
    )
    posterior_cols = (
        F.coalesce(F.col("posteriors")[domain], F.lit(0.0)).alias(f"p_{domain}")
        for domain in MIXTURE.weights
    )
    return sampling_rates.select(
        "doc_id", "source", "n_tokens", *posterior_cols, "rate", "copies"
    )


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write each document to a token store, read it back through the index, and return its offset and checksum."""
    encoder = TextEncoder(
        resolve_vocabulary_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    store = write_token_store(
        read_table(spark, folder, "documents"),
        create_scratch_folder(spark, "tokens").path,
        encoder,
    )
    records = store.read(store.keys(spark), packed=True)
    return records.selectExpr(
        "key AS doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's count of same-label matches (cosine similarity >= 0.93) and its connected component."""
    clustered = find_near_duplicate_embeddings(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")
