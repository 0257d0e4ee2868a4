import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from perigee.llm import quality_classifier as classifier
from tests.llm.corpora import (
    collect_multiset,
    documents,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
EXAMPLES_SCHEMA = "label int, statistics array<double>"


def make_mixed_quality_rows(ids: range) -> list[tuple]:
    return [
        (
            i,
            (
                generate_low_quality_text(i // 3, 60 + i % 200)
                if i % 3 == 0
                else generate_prose(i, 5 + i % 300)
            ),
        )
        for i in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 3 > 0)) for i in range(300)]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (4, 1), (5, 7)]
    docs = with_conflicting_columns(
        documents(spark, make_mixed_quality_rows(range(300)) + make_edge_case_rows())
    )
    return classifier.train(
        docs, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_filter_drops_unseen_low_quality_text_and_preserves_prose(spark, model):
    docs = with_conflicting_columns(
        documents(spark, make_mixed_quality_rows(range(1000, 1150)))
    )
    assert collect_multiset(
        classifier.filter_by_quality(docs, model, 0.7)
    ) == collect_multiset(docs.where("doc_id % 3 > 0"))


def test_scores_match_gaussian_posterior_probabilities(spark, model):
    def log_density(gaussian, features):
        centered = features - gaussian.mean
        mahalanobis_sq = centered @ np.linalg.solve(gaussian.covariance, centered)
        return -0.5 * (mahalanobis_sq + np.linalg.slogdet(gaussian.covariance)[1])

    features_df = documents(spark, make_edge_case_rows()).select(
        classifier.text_statistics().alias("at")
    )
    rows = features_df.withColumn("score", model.score(col("at"))).collect()
    assert len(rows) == len(make_edge_case_rows())
    for features, score in rows:
        log_odds = (
            log_density(model.good, features)
            - log_density(model.bad, features)
            + model.prior_log_odds
        )
        assert score == pytest.approx(0.5 + 0.5 * np.tanh(log_odds / 2), abs=1e-9)
    assert rows[0] == rows[1]


def test_separates_classes_that_differ_only_in_variance(spark):
    rng = np.random.default_rng(1)
    n_features = classifier.N_STATISTICS
    class_samples = [
        rng.normal(0, 3, (2000, n_features)),
        rng.normal(0, 1, (2000, n_features)),
    ]
    rows = [
        (label, features)
        for label, samples in enumerate(class_samples)
        for features in samples.tolist()
    ]
    examples = spark.createDataFrame(rows, EXAMPLES_SCHEMA)
    fitted_model = classifier.fit(examples, pooling=0, shrinkage=0)

    assert np.allclose(
        fitted_model.good.covariance, np.cov(class_samples[1].T), atol=0.05
    )
    is_correct = (fitted_model.score(col("statistics")) > 0.5) == (col("label") == 1)
    assert examples.where(is_correct).count() > 0.97 * len(rows)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([1, 1], 0.75), ([0, 1], 0.5)]
)
def test_uninformative_labels_yield_smoothed_prior(spark, labels, expected):
    features = [1.0] * classifier.N_STATISTICS
    fitted_model = classifier.fit(
        spark.createDataFrame([(label, features) for label in labels], EXAMPLES_SCHEMA)
    )
    assert spark.range(1).select(fitted_model.score(lit(features))).first()[
        0
    ] == pytest.approx(expected)
