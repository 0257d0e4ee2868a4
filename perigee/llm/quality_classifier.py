"""A quality classifier using regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over the statistics. Its covariance is shrunk towards the pooled one and
then towards a diagonal (Friedman, "Regularized Discriminant Analysis", 1989). Fitting is one
aggregation over all labelled rows, and scoring is a column expression.
"""

import math
import operator
import string
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from perigee.llm.documents import unused_column_name, with_label
from perigee.llm.texts import map_text_batches
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate ratios for typical prose, used as smoothing priors for short texts.
PROSE_RATIOS = {
    "characters_per_word": 5.5,
    "capitals_per_word": 0.15,
    "punctuation_per_word": 0.15,
    "symbols_per_word": 0.0,
    "short_word_share": 0.35,
    "letterless_word_share": 0.0,
    "doubled_word_share": 0.0,
    "repeated_pair_share": 0.0,
    "lines_per_word": 0.03,
}
SMOOTHING_WORDS = 20
# Added before the square root so that a single symbol in a long text barely affects the feature.
NOISE_FLOOR = 0.05
N_STATISTICS = 1 + len(PROSE_RATIOS)

_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = b".,;:'\"()-"
_SYMBOLS = string.punctuation.encode().translate(None, _PUNCTUATION)
_NON_LETTERS = (string.punctuation + string.digits).encode()
_SPACE_AND_CONTINUATION = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def text_statistics() -> Column:
    """Compute features for `text`: log length, then the square root of each ratio in `PROSE_RATIOS`."""
    return map_text_batches(
        lambda texts: list(map(_compute_statistics, texts)), "array<double>"
    )


def _compute_statistics(text: bytes) -> list[float]:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lengths = list(map(len, words))
    counts = {
        "characters_per_word": len(text) - count_occurrences(_SPACE_AND_CONTINUATION),
        "capitals_per_word": count_occurrences(_CAPITALS),
        "punctuation_per_word": count_occurrences(_PUNCTUATION),
        "symbols_per_word": count_occurrences(_SYMBOLS),
        "short_word_share": sum(map(lengths.count, (1, 2, 3))),
        "letterless_word_share": len(words)
        - len(text.translate(None, _NON_LETTERS).split()),
        "doubled_word_share": sum(map(operator.eq, words, words[1:])),
        "repeated_pair_share": len(words[1:]) - len(set(zip(words, words[1:]))),
        "lines_per_word": text.count(b"\n"),
    }
    smoothed = [
        (counts[name] + SMOOTHING_WORDS * prior) / (len(words) + SMOOTHING_WORDS)
        for name, prior in PROSE_RATIOS.items()
    ]
    return [
        math.log(len(words) + SMOOTHING_WORDS),
        *(math.sqrt(NOISE_FLOOR + r) for r in smoothed),
    ]


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution over the text statistics."""

    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: Column) -> Column:
        """Return the log density of a feature vector, up to a constant shared by all classes."""
        centred = [features[i] - mean for i, mean in enumerate(self.mean.tolist())]
        whitened = [
            reduce(operator.add, map(operator.mul, centred[: i + 1], row))
            for i, row in enumerate(np.linalg.inv(self.cholesky).tolist())
        ]
        mahalanobis = reduce(operator.add, [F.pow(value, 2) for value in whitened])
        return -0.5 * mahalanobis - float(np.log(np.diag(self.cholesky)).sum())


@dataclass(frozen=True)
class QualityModel:
    """The two class-conditional Gaussians and the prior log odds that a document is good."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, features: Column) -> Column:
        """Return the probability that a document is good, given its `text_statistics()` features."""
        log_odds = (
            self.good.log_density(features)
            - self.bad.log_density(features)
            + self.prior_log_odds
        )
        return 1 / (1 + exp(-log_odds))


def fit(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the model to all rows of `examples`, which has `statistics` and a `label` of 0 or 1.

    `pooling` is the weight of the pooled covariance, and is increased for a class with few examples.
    `shrinkage` is the weight of the overall variances. If either class has no examples, the model
    ignores the text and predicts the smoothed fraction of good examples (0.5 for empty input).
    """
    counts, sums, products = _moments(examples)
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        standard_normal = Gaussian(np.zeros(N_STATISTICS), np.eye(N_STATISTICS))
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    total = counts.sum()
    means = sums / counts[:, None]
    scatter_matrices = products - sums[:, :, None] * means[:, None, :]
    pooled_cov = scatter_matrices.sum(axis=0) / total
    variances = np.diag(products.sum(axis=0)) / total - (sums.sum(axis=0) / total) ** 2
    diagonal_cov = np.diag(np.maximum(variances, 1e-3))

    def fit_gaussian(label: int) -> Gaussian:
        class_weight = (1 - pooling) * counts[label] / (counts[label] + N_STATISTICS)
        blended_cov = (
            class_weight * scatter_matrices[label] / counts[label]
            + (1 - class_weight) * pooled_cov
        )
        return Gaussian(
            means[label], (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
        )

    return QualityModel(fit_gaussian(0), fit_gaussian(1), prior_log_odds)


def _moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the example count, feature sums and sum of feature outer products for each label."""
    terms = [lit(1.0), *(col("statistics")[i] for i in range(N_STATISTICS))]
    rows, columns = np.triu_indices(len(terms))
    totals = array(
        *[F.sum(terms[row] * terms[column]) for row, column in zip(rows, columns)]
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, values in (
        examples.groupBy("label").agg(totals.alias("totals")).collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = values
    return moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to the documents that have a `quality` of 0 or 1 in `labels`."""
    labelled = with_label(docs.select("doc_id", "text"), labels, "quality")
    return fit(labelled.select("label", text_statistics().alias("statistics")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged and without a shuffle.

    Each row is scored on its text alone; a null or empty text is treated as very short prose.
    """
    temp_col = unused_column_name(docs)
    features_df = docs.withColumn(temp_col, text_statistics())
    return features_df.where(model.score(col(temp_col)) >= threshold).drop(temp_col)
