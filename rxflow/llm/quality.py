"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector of transformed statistics. For both classes the labelled
documents give a mean and a covariance, which is shrunk towards the covariance of both classes
and towards a diagonal. A score compares the two log-densities, each a squared Mahalanobis
distance by the Cholesky factor of the class, which is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Statistics of a text, in the order of the vector.
STATISTICS = ("log_words", "word_length", "distinct_words", "upper_case", "digits", "marks", "symbols", "repeated_pairs")
#: Each text is taken to have so many distinct words of five plain letters besides its own, so
#: that one repeated line or one odd word does not mark a short text.
PRIOR_WORDS = 100
_UPPER, _DIGITS = bytes(range(0x41, 0x5B)), bytes(range(0x30, 0x3A))
_MARKS, _SYMBOLS = b"!?.,;:'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"


def statistics(text: Column) -> Column:
    """Transformed statistics of a text as array<double>, finite for every text.

    Shares are put on a square-root scale, which evens out their spread. A null text counts as
    empty.
    """

    @F.arrow_udf("array<double>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def share(data: bytes, kind: bytes) -> float:
            return ((len(data) - len(data.translate(None, kind))) / (len(data) + 5 * PRIOR_WORDS)) ** 0.5

        def one(value: str | None) -> list[float]:
            data = (value or "").encode()
            words = data.split()
            n = len(words)
            return [
                np.log1p(n),
                np.log((sum(map(len, words)) + 5 * PRIOR_WORDS) / (n + PRIOR_WORDS)),
                np.log(len(set(words)) + PRIOR_WORDS) - np.log(n + PRIOR_WORDS),
                share(data, _UPPER),
                share(data, _DIGITS),
                share(data, _MARKS),
                share(data, _SYMBOLS),
                (max(n - 1 - len(set(zip(words, words[1:]))), 0) / (n + PRIOR_WORDS)) ** 0.5,
            ]

        for batch in batches:
            yield pa.array([one(value.as_py()) for value in batch], pa.list_(pa.float64()))

    return measured(text)


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: for class 0 and 1 the prior's logarithm, the mean and the Cholesky factor."""

    log_prior: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = []
        for prior, mean, factor in zip(self.log_prior, self.means, self.factors):
            distance = (np.linalg.solve(factor, (x - mean).T) ** 2).sum(axis=0)
            density.append(prior - np.log(np.diag(factor)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(rows: DataFrame, vector: str, label: str, shrinkage: float = 0.1, ridge: float = 1e-3) -> Discriminant | None:
    """Fit on all rows with label 0 or 1; None if a class has no row.

    ``shrinkage`` is the weight of the pooled covariance in each class's own, ``ridge`` that of
    the unit matrix. Counts, sums and sums of products are added up in Spark: what reaches the
    driver has one row for each class, however many documents there are.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    x = F.col(vector)
    sums = rows.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("_class")).agg(
        F.count("*").alias("_n"),
        F.array(*(F.sum(x[i]) for i in range(size))).alias("_sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("_products"),
    )
    found = {row["_class"]: row for row in sums.collect()}
    if len(found) < 2:
        return None
    means, covariances, counts = [], [], []
    for kind in (0, 1):
        n, mean = found[kind]["_n"], np.array(found[kind]["_sums"]) / found[kind]["_n"]
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, found[kind]["_products"]):
            products[i, j] = products[j, i] = value / n
        counts.append(n)
        means.append(mean)
        covariances.append(products - np.outer(mean, mean))
    counts = np.array(counts, float)
    pooled = np.average(covariances, axis=0, weights=counts)
    factors = [
        np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled + ridge * np.eye(size)) for own in covariances
    ]
    return Discriminant(np.log(counts / counts.sum()), np.array(means), np.array(factors))


def score(vector: Column, model: Discriminant | None) -> Column:
    """Probability of class 1, from 0 to 1; without a model 1, so that nothing is rejected."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def scored(vectors: pa.Array) -> pa.Array:
        return pa.array(model.scores(vectors.flatten().to_numpy().reshape(len(vectors), -1)))

    return scored(vector)
