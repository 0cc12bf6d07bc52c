"""Document quality by regularised quadratic discriminant analysis.

Each document is described by a few transformed statistics of its whole text.
Each class of labelled documents gives a mean and a covariance, shrunk towards a
diagonal one, and a score compares the two log-densities at the document.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shares of the text's characters, by the characters that they count.
_CHARACTER_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'\"()-",
    "exclamations": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
STATISTICS = (*_CHARACTER_GROUPS, "words", "word_length", "repeated_words", "distinct_words")
_GROUP_OF_BYTE = np.zeros((256, len(_CHARACTER_GROUPS)))
for _i, _group in enumerate(_CHARACTER_GROUPS.values()):
    _GROUP_OF_BYTE[list(_group), _i] = 1


def text_statistics(text: bytes) -> list[float]:
    """The values named in ``STATISTICS``; all of them are finite for any text."""
    groups = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUP_OF_BYTE
    words = text.split()
    n = len(words) + 1
    repeated = sum(map(eq, words, words[1:]))
    return [
        *np.log(groups / (len(text) + 1) + 1e-3),
        np.log(n),
        np.log(len(text) + 1) - np.log(n),
        np.log(repeated / n + 1e-2),
        np.log(len(set(words)) + 1) / np.log(n + 1),
    ]


def statistics_column(text: Column) -> Column:
    """``text_statistics`` of each whole text (array of double); null counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return measure(text)


@dataclass(frozen=True)
class QualityModel:
    """Per class, 0 then 1: share of rows, mean, and inverse Cholesky factor of the covariance."""

    shares: tuple[float, float]
    means: tuple[np.ndarray, ...] = ()
    factors: tuple[np.ndarray, ...] = ()

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if not self.means:
            return np.full(len(statistics), self.shares[1])
        logs = [
            np.log(share) + np.log(np.diag(factor)).sum() - 0.5 * (((statistics - mean) @ factor.T) ** 2).sum(1)
            for share, mean, factor in zip(self.shares, self.means, self.factors)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", shrinkage: float = 0.2, ridge: float = 0.2,
    doc_id: str = "doc_id", text: str = "text",
) -> QualityModel:
    """Fit on every document that ``labels`` (doc_id, label 0 or 1) covers.

    Only sums of the statistics and of their products reach the driver, so the
    number of labelled rows is not limited. Each covariance is moved by ``shrinkage``
    towards its diagonal, and ``ridge`` is added to every variance, which keeps very
    short texts from looking unusual. Null labels are ignored. With one
    class only, every score is the share of class 1; without labels, 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), statistics_column(F.col(text)).alias("x")).join(known, "doc_id")
    size = len(STATISTICS)
    x = [F.col("x")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = rows.groupBy("label").agg(F.count("*"), *(F.avg(v) for v in x), *(F.avg(x[i] * x[j]) for i, j in pairs))
    found = {row[0]: row[1:] for row in sums.collect()}  # two rows
    total = sum(row[0] for row in found.values())
    if len(found) < 2:
        return QualityModel((0.5, 0.5) if not total else (float(0 in found), float(1 in found)))
    means, factors = [], []
    for k in (0, 1):
        mean = np.array(found[k][1 : size + 1])
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, found[k][size + 1 :]):
            products[i, j] = products[j, i] = value
        covariance = products - np.outer(mean, mean)
        spread = np.diag(np.diag(covariance))
        means.append(mean)
        factors.append(np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + ridge * np.eye(size))))
    return QualityModel((found[0][0] / total, found[1][0] / total), tuple(means), tuple(factors))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that each whole text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t.as_py() or b"") for t in texts.cast(pa.binary())]
        return pa.array(model.score(np.array(rows).reshape(-1, len(STATISTICS))), pa.float64())

    return score(text)
