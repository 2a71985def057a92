"""Tests for resampling synthetic domains to their target mixture weights."""

import numpy
import pytest

from daybook.llm.mixing import (
    Mixture,
    fit_domain_classifier,
    resample_corpus,
    compute_sampling_rates,
)
from daybook.llm.queries import (
    LOW_QUALITY,
    MIXTURE,
    train_mixture_classifier,
    domain_mixture,
    read_table,
)
from tests.helpers import data_dir, make_df, collect_rows, collect_values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, domain string"
# Texts range from purely the "cats" domain to purely "code", skewed towards "cats".
TEXTS = [
    " ".join(["cat"] * (i % 7 + 1) * (i % 5 > 0) + ["def"] * (i % 3))
    for i in range(200)
]


@pytest.fixture(scope="module")
def classifier(spark):
    training_df = documents(spark, ["cat cat\tcat\r\ndef", "def def def cat", None])
    labels = [(0, "cats"), (0, "cats"), (1, "code"), (2, None), (None, "ghost")]
    return fit_domain_classifier(training_df, make_df(spark, labels, LABEL_SCHEMA))


def compute_expected_tokens(rates_df):
    rows = rates_df.collect()
    return {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        for domain in rows[0].posteriors
    }


def test_posteriors_match_hand_computed_values(spark, classifier):
    docs = documents(spark, ["cat", "cat  def", "cat cat cat cat", "unseen", "", None])
    rates_df = compute_sampling_rates(docs, classifier, Mixture({})).selectExpr(
        "doc_id", "n_tokens", "posteriors.cats", "rate"
    )
    expected = [(1, 3.1 / 1.1), (2, 1), (4, (3.1 / 1.1) ** 2), (1, 1), (0, 1), (0, 1)]
    assert collect_rows(rates_df) == [
        (i, n_tokens, pytest.approx(odds / (1 + odds)), 1)
        for i, (n_tokens, odds) in enumerate(expected)
    ]


def test_expected_tokens_meet_targets_with_soft_domain_assignments(
    spark, classifier, at_either_size
):
    mixture = Mixture(
        {"cats": 1, "code": 1, "absent": 5}, total_tokens=400, tolerance=1e-3
    )
    rates_df = compute_sampling_rates(documents(spark, TEXTS), classifier, mixture)
    assert compute_expected_tokens(rates_df) == pytest.approx(
        {"cats": 200, "code": 200}, abs=0.4
    )
    rates = collect_values(rates_df, "rate")
    assert rates[0] == 0 and 1 < rates[-1] <= 4
    assert "Python" not in rates_df._jdf.queryExecution().executedPlan().toString()


def test_upsamples_rare_domain_to_target_share(spark, classifier, caplog):
    docs = documents(spark, ["cat " * 25] * 49 + ["def " * 25])
    mixture = Mixture({"cats": 0.86, "code": 0.14})
    expected_tokens = compute_expected_tokens(
        compute_sampling_rates(docs, classifier, mixture)
    )
    assert expected_tokens == pytest.approx(
        {"cats": 1_075, "code": 175}, abs=mixture.tolerance * 1_250
    )
    assert resample_corpus(docs, classifier, mixture).where("doc_id = 49").count() in (
        6,
        7,
    )
    assert "from its target" not in caplog.text


def test_logs_unreachable_targets(spark, classifier, caplog):
    rates_df = compute_sampling_rates(
        documents(spark, TEXTS),
        classifier,
        Mixture({"cats": 1, "code": 1}, 10**6, max_rate=2),
    )
    assert set(collect_values(rates_df, "rate")) == {2}
    assert "from its target" in caplog.text


def test_resampling_replicates_rows_unchanged_by_copy_count(spark, classifier):
    rows = [
        *enumerate(TEXTS[:40]),
        (1, TEXTS[1]),
        (None, "def " * 50_000),
        (None, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA), "rate")
    mixture = Mixture({"code": 1}, 120_000)
    copy_counts = collect_rows(
        compute_sampling_rates(docs, classifier, mixture), "doc_id", "text", "copies"
    )
    resampled_df = resample_corpus(docs.repartition(3), classifier, mixture)
    assert len(copy_counts) == len(rows)
    assert collect_rows(resampled_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, text, copies in copy_counts for _ in range(copies)
    ]
    assert resampled_df.columns == docs.columns and preserves_conflicting_columns(
        resampled_df
    )


def test_resampling_is_noop_without_labels_or_input_rows(spark, classifier):
    docs = documents(spark, ["cat", None])
    empty_classifier = fit_domain_classifier(docs, make_df(spark, [], LABEL_SCHEMA))
    assert collect_rows(
        resample_corpus(docs, empty_classifier, MIXTURE)
    ) == collect_rows(docs)
    assert (
        compute_sampling_rates(docs, empty_classifier, MIXTURE).first().posteriors == {}
    )
    assert (
        resample_corpus(
            documents(spark, []), classifier, Mixture({"cats": 1})
        ).collect()
        == []
    )


def test_query_expected_and_sampled_shares_match_weights_within_tolerance(spark):
    rates_pdf = domain_mixture(spark, data_dir("sf0.1")).toArrow().to_pandas()
    domain_tokens = (
        rates_pdf[[f"p_{domain}" for domain in MIXTURE.weights]].to_numpy()
        * rates_pdf[["n_tokens"]].to_numpy()
    )
    for column, tolerance in (("rate", 1e-3), ("copies", 0.02)):
        shares = rates_pdf[column].to_numpy() @ domain_tokens / domain_tokens.sum()
        assert shares == pytest.approx([*MIXTURE.weights.values()], abs=tolerance)


def test_classifier_accuracy_on_held_out_documents(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    rates_df = compute_sampling_rates(
        docs.where("doc_id % 4 = 0"),
        train_mixture_classifier(docs, labels.where("doc_id % 4 > 0")),
        MIXTURE,
    )
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in table("sf0.1", "labels")
    }
    held_out = [
        row for row in rates_df.drop("text").collect() if row.doc_id in quality_by_id
    ]
    true_domains = [
        row.lang if quality_by_id[row.doc_id] else LOW_QUALITY for row in held_out
    ]
    assert (
        numpy.mean(
            [
                row.posteriors[domain] > 0.5
                for row, domain in zip(held_out, true_domains)
            ]
        )
        >= 0.9
    )
