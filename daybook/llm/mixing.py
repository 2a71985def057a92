"""Mixing a corpus to target weights when documents belong to domains only in part, with built-in functions only.

A naive Bayes classifier, fitted on a table of labels, gives each text a posterior over the domains. Each text then
gets a sampling rate, fitted by projected gradient descent, such that the expected tokens of every domain match its
target. A *token* here is a word: a run of characters between blanks, tabs or line ends.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.support.columns import (
    pack_row_struct,
    unpack_row_struct,
    uniform,
    join_results_by_key,
)
from daybook.operators.dedup import top_per_key
from daybook.runtime import materialize, temporary_tables

MAX_DOMAINS = 64
# Words are hashed to this many features, which bounds the model that is broadcast.
NUM_FEATURES = 1 << 16

_SMOOTHING = 0.1
_MAX_STEPS = 300
_CHECKPOINT_INTERVAL = 10
_CONVERGENCE_TOLERANCE = 1e-3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainClassifier:
    """``priors`` by domain, and for each ``feature`` its ``log_likelihoods`` in that order."""

    priors: dict[str, float]
    likelihoods: DataFrame


@dataclass(frozen=True)
class Mixture:
    """The ``weights`` by which domains share ``total_tokens``: by default, the tokens that they have now.

    A text is used as often as the weights need, unless ``max_rate`` is given: such a bound can put the weight of a
    rare domain out of reach. A domain may miss its target by ``tolerance`` times the total.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError("weights cannot be negative")


def _words(text: Column | str) -> Column:
    """Never null. Splitting at one plain character needs no regular expression."""
    text = F.coalesce(text, F.lit(""))
    for space in "\n\r\t":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _hash_feature(word: str) -> Column:
    return F.when(
        F.col(word).isNotNull(), F.pmod(F.xxhash64(word), F.lit(NUM_FEATURES))
    ).alias("feature")


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domain_col: str = "domain",
    id_col: str = "doc_id",
    text_col: str = "text",
    docs_per_domain: int = 1_000,
) -> DomainClassifier:
    """Learn the words of each domain from at most ``docs_per_domain`` of its labelled ids, chosen by hash.

    ``labels`` gives ids of ``docs`` their domain, which may be any column: a source, a language, a quality grade.
    Labels with a null id or domain are ignored, a repeated label counts once, and an id with two domains teaches both.
    """
    known = labels.select(
        F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("domain")
    ).dropna()
    known = materialize(known.distinct())
    sizes = dict(
        known.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"{domain_col} has more than {MAX_DOMAINS} values")

    # A first cut by share keeps the ids of a large domain from meeting in one task.
    size = F.create_map(
        *(F.lit(part) for entry in sizes.items() for part in entry)
    ).cast("map<string, long>")
    likely = known.withColumn("lot", uniform("id") * size[F.col("domain")]).filter(
        f"lot < {2 * docs_per_domain + 20}"
    )
    chosen = top_per_key(likely, ["domain"], ["lot"], docs_per_domain, "rank")
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id"
    )
    words = sample.select("domain", F.explode(_words("text")).alias("word"))
    per_domain = F.array(
        *(F.count_if(F.col("domain") == domain) for domain in sizes)
    ).cast("array<long>")
    counts = materialize(
        words.groupBy(_hash_feature("word")).agg(per_domain.alias("counts"))
    )
    seen, *totals = counts.agg(
        F.count("*"), *(F.sum(F.col("counts")[no]) for no in range(len(sizes)))
    ).first()
    likelihoods = (
        F.log(
            (F.col("counts")[no] + _SMOOTHING)
            / ((total or 0) + _SMOOTHING * max(seen, 1))
        )
        for no, total in enumerate(totals)
    )
    return DomainClassifier(
        {domain: size / sum(sizes.values()) for domain, size in sizes.items()},
        counts.select("feature", F.array(*likelihoods).alias("log_likelihoods")),
    )


def compute_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the ``posteriors`` by domain, the sampling ``rate`` and a drawn number of ``copies``.

    The sum of rate times tokens times posterior gives each domain its share of the mixture. If rates within their
    bounds cannot do that, the least-squares fit is returned and a warning is logged. A weight that no text belongs
    to is left out, with a warning, and a domain without a weight is left free. If no weight remains, every rate is 1.
    ``copies`` is the rate rounded up or down by a hash of seed, id and text.

    Every row is returned. A null or empty text has no tokens and the priors as its posteriors. Equal texts have one
    rate, each row counting for itself; ids may be null or repeat. Columns with the added names are replaced.
    """
    results = {
        "n_tokens": F.col("tokens"),
        "posteriors": F.map_from_arrays(
            F.lit(list(classifier.priors)).cast("array<string>"), "posteriors"
        ),
        "rate": F.col("rate"),
        "copies": F.col("copies"),
    }
    return unpack_row_struct(
        _with_sampling_rates(docs, classifier, mixture, id_col, text_col), results
    )


def resample_corpus(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The mixed corpus: each row, unchanged, as many times as ``mixing_rates`` draws it."""
    rated = _with_sampling_rates(docs, classifier, mixture, id_col, text_col)
    return unpack_row_struct(
        rated.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))), {}
    )


def _with_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    id_col: str,
    text_col: str,
) -> DataFrame:
    rows = pack_row_struct(
        docs, id=F.col(id_col), key=F.xxhash64(F.coalesce(text_col, F.lit("")))
    )
    with temporary_tables(docs.sparkSession) as keep:
        texts = keep(
            _compute_posteriors(
                rows.select("key", F.col("row")[text_col].alias("text")), classifier
            )
        )
        rates = _fit_rates(texts, list(classifier.priors), mixture)
    copies = F.floor(F.col("rate") + uniform(F.lit(mixture.seed), "id", "key")).cast(
        "int"
    )
    return join_results_by_key(rows, rates, "rows").withColumn("copies", copies)


def _compute_posteriors(texts: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """For each ``key`` its ``rows``, ``tokens`` and ``posteriors``. A text's words are summed before any shuffle.

    Words are not independent, so the evidence of n words is divided by the root of n. Plain naive Bayes would be
    certain of nearly every text, even of one that is half in each of two domains.
    """
    numbers = range(len(classifier.priors))
    words = texts.select(
        "key", F.posexplode_outer(_words("text")).alias("place", "word")
    )
    features = words.select("key", "place", _hash_feature("word"))
    weighed = features.join(F.broadcast(classifier.likelihoods), "feature", "left")
    summed = weighed.groupBy("key").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("rows"),
        F.count("place").alias("words"),
        *(
            F.sum(F.col("log_likelihoods")[no]).alias(f"evidence_{no}")
            for no in numbers
        ),
    )
    damping = F.col("rows") * F.sqrt(F.greatest("tokens", F.lit(1)))
    scores = (
        math.log(prior) + F.coalesce(f"evidence_{no}", F.lit(0.0)) / damping
        for no, prior in enumerate(classifier.priors.values())
    )
    return (
        summed.withColumn("tokens", F.expr("words div rows"))
        .withColumn("scores", F.array(*scores).cast("array<double>"))
        .withColumn(
            "odds", F.expr("transform(scores, score -> exp(score - array_max(scores)))")
        )
        .withColumn(
            "all_odds", F.expr("aggregate(odds, 0d, (total, one) -> total + one)")
        )
        .selectExpr(
            "key",
            "rows",
            "tokens",
            "transform(odds, one -> one / all_odds) AS posteriors",
        )
    )


def _sum_expected_tokens(texts: DataFrame, numbers: Sequence[int]) -> dict[int, float]:
    sums = (
        F.sum(F.col("rate") * F.col("rows") * F.col("tokens") * F.col("posteriors")[no])
        for no in numbers
    )
    return {
        no: total or 0.0
        for no, total in zip(numbers, texts.agg(F.count("*"), *sums).first()[1:])
    }


def _fit_rates(texts: DataFrame, domains: Sequence[str], mixture: Mixture) -> DataFrame:
    """Add the ``rate``s that minimise the sum over domains of (expected - wanted tokens)² / present tokens.

    A step is one distributed sum per domain, after which every text moves against the errors of its domains and is
    clipped. With each text's gradient divided by its tokens the curvature is at most 1, so a full step is safe.
    """
    texts = texts.withColumn("rate", F.lit(1.0))
    targets = mixture.weights
    max_rate = mixture.max_rate
    present = _sum_expected_tokens(
        texts, [no for no, domain in enumerate(domains) if domain in targets]
    )
    present = {no: tokens for no, tokens in present.items() if tokens > 0}
    if missing := sorted(targets.keys() - {domains[no] for no in present}):
        log.warning("no text belongs to these target domains: %s", ", ".join(missing))
    if not (weights := sum(targets[domains[no]] for no in present)):
        return materialize(texts)
    total = (
        sum(present.values()) if mixture.total_tokens is None else mixture.total_tokens
    )
    wanted = {no: total * targets[domains[no]] / weights for no in present}

    def loss(expected: Mapping[int, float]) -> float:
        return sum((expected[no] - wanted[no]) ** 2 / present[no] for no in present)

    expected = present
    with temporary_tables(texts.sparkSession) as keep:
        for step in range(1, _MAX_STEPS + 1):
            gradient = sum(
                F.col("posteriors")[no] * ((expected[no] - wanted[no]) / present[no])
                for no in present
            )
            texts = texts.withColumn(
                "rate",
                F.least(
                    F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)
                ),
            )
            if step % _CHECKPOINT_INTERVAL == 0:
                texts = keep(texts)
            before, expected = loss(expected), _sum_expected_tokens(
                texts, list(present)
            )
            miss = max(abs(expected[no] - wanted[no]) for no in present)
            if (
                miss <= mixture.tolerance * total
                or abs(before - loss(expected)) <= _CONVERGENCE_TOLERANCE * before
            ):
                break
        if miss > mixture.tolerance * total:
            log.warning(
                "rates up to %g leave a domain %.0f tokens from its target",
                max_rate,
                miss,
            )
        return materialize(texts)
