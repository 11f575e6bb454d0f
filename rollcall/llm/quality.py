"""Score document quality with regularized quadratic discriminant analysis on text statistics.

Friedman, "Regularized discriminant analysis" (1989).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from rollcall.llm.arrays import distinct, find, owners, row_sums, sigmoid
from rollcall.llm.batches import (
    to_list_array,
    flatten_list_array,
    map_texts,
    text_bytes,
)
from rollcall.llm.labels import get_majority_labels
from rollcall.llm.staging import store
from rollcall.llm.stop_words import STOP_WORDS
from rollcall.llm.words import ALPHANUMERIC, Words

# Character classes whose relative frequency in a text is used as a feature.
_CHARACTER_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "punctuation": ".,;:",
    "exclamations": "!?",
    "line_breaks": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    "stop_words",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    *_CHARACTER_CLASSES,
)

_STOP_WORD_HASHES = distinct(
    Words.of(pa.array(sorted(STOP_WORDS)), ALPHANUMERIC).hashes
)
# Variance floor, so a statistic that is constant in training does not get infinite weight.
_MIN_VARIANCE = 1e-4


def _count_repeats(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    bits = len(counts).bit_length()
    keys = distinct(owners(counts).astype(np.uint64) << (64 - bits) | hashes >> bits)
    return counts - np.bincount(
        (keys >> (64 - bits)).astype(np.int64), minlength=len(counts)
    )


def _compute_statistics(texts: pa.Array) -> list[pa.Array]:
    """Compute ``STATISTICS`` per text, applying log1p to sizes and arcsine-sqrt to ratios."""
    encoded = text_bytes(texts)
    words = Words.of(texts, ALPHANUMERIC)
    n_words = np.maximum(words.counts, 1)
    repeats_previous = np.append(False, words.hashes[1:] == words.hashes[:-1])
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    word_counts = [
        row_sums(find(_STOP_WORD_HASHES, words.hashes) >= 0, words.offsets),
        _count_repeats(words.hashes, words.counts),
        row_sums(repeats_previous, words.offsets),
        _count_repeats(*words.shingles(3)),
    ]
    n_bytes = np.array([len(text) for text in encoded])
    character_counts = [
        n_bytes - [len(text.translate(None, char_class)) for text in encoded]
        for char_class in map(str.encode, _CHARACTER_CLASSES.values())
    ]
    sizes = [words.counts, row_sums(words.ends - words.starts, words.offsets) / n_words]
    ratios = np.vstack(
        [word_counts / n_words, character_counts / np.maximum(n_bytes, 1)]
    )
    features = np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])
    return [to_list_array(features.T.ravel(), np.full(len(texts), len(STATISTICS)))]


def compute_document_statistics(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and the transformed ``statistics`` of each row's full ``text``."""
    return map_texts(docs, _compute_statistics, "statistics array<double>", keep_cols)


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return flatten_list_array(statistics)[0].reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian; ``whitener`` is its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log-odds of label 1, and the class densities if both labels occur in training."""

    prior: float
    classes: tuple[_Gaussian, _Gaussian] | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
    ) -> "QualityModel":
        """Fit on all rows of ``statistics`` and ``label``, shuffling only partial sums.

        Each class covariance is shrunk toward the pooled covariance by ``pooling``, and then
        toward the diagonal matrix of overall variances by ``shrinkage``.
        """
        moments = _compute_class_moments(train_df)
        counts = moments[:, 0, 0]
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior, None)
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
        shrinkage_target = np.diag(np.maximum(variances, _MIN_VARIANCE / shrinkage))

        def build_gaussian(mean: np.ndarray, covariance: np.ndarray) -> _Gaussian:
            blended = (1 - pooling) * covariance + pooling * pooled
            factor = np.linalg.cholesky(
                (1 - shrinkage) * blended + shrinkage * shrinkage_target
            )
            return _Gaussian(mean, np.linalg.inv(factor))

        return cls(prior, tuple(map(build_gaussian, means, covariances)))

    def score(self, statistics: Column) -> Column:
        """Return the predicted probability of label 1."""

        @arrow_udf("double")
        def probability(rows: pa.Array) -> pa.Array:
            log_odds = np.full(len(rows), self.prior)
            if self.classes:
                log_p0, log_p1 = (
                    dist.log_density(_to_matrix(rows)) for dist in self.classes
                )
                log_odds += log_p1 - log_p0
            return pa.array(sigmoid(log_odds))

        return probability(statistics)


def _compute_class_moments(train_df: DataFrame) -> np.ndarray:
    """Sum the outer products ``z z'`` per label, where ``z`` is 1 followed by the statistics."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = np.insert(_to_matrix(batch["statistics"]), 0, 1.0, axis=1)
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "total": sums.ravel()[indices]})

    partial_sums = train_df.select("statistics", "label").mapInArrow(
        sum_partition, "cell long, total double"
    )
    moments = np.zeros(shape)
    for index, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[index] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def score_quality(
    docs: DataFrame, labels: DataFrame, label_column: str = "quality"
) -> DataFrame:
    """Train on the labeled documents, then return ``doc_id`` and ``score`` for every row.

    The score is the probability of label 1 and depends only on the text. Null text is treated as
    empty, and empty text has all-zero statistics. Duplicate rows are each scored and counted in
    training. Unless both labels occur, every score is the smoothed proportion of label 1, which
    is 0.5 when there are no labels. Texts are read once, in full, and never shuffled; other
    columns are not read.
    """
    stats_df = store(compute_document_statistics(docs), "statistics")
    model = QualityModel.fit(
        stats_df.join(get_majority_labels(labels, label_column), "doc_id")
    )
    return stats_df.select("doc_id", model.score(col("statistics")).alias("score"))
