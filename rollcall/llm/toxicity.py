"""A linear toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Wang and Manning, "Baselines and bigrams" (2012).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from rollcall.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    owners,
    run_starts,
    sigmoid,
)
from rollcall.llm.batches import (
    to_list_array,
    as_text,
    flatten_list_array,
    map_batches,
    map_texts,
    text_chunks,
)
from rollcall.llm.labels import get_majority_labels
from rollcall.llm.logistic import SparseRows, fit_logistic
from rollcall.llm.staging import join_narrow_table, store

_NGRAM_SIZES = range(4, 7)
_FEATURE_BITS = 21
_NUM_FEATURES = 1 << _FEATURE_BITS
_CHUNK_BYTES = 1 << 18
# Count vectors are split into this many slices, each summed by tree aggregation with this fan-in.
_NUM_SLICES = 256
_FAN_IN = 512

# Alphanumeric lookup by code point. Code points beyond the table, such as emoji, are treated as
# alphanumeric.
_IS_WORD_CHAR = np.array([*(chr(code).isalnum() for code in range(0x3040)), True])


def _count_ngrams(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[SparseRows, np.ndarray]:
    """Return hashed n-gram counts per text, filtered by ``feature_mask``, and the text lengths.

    Texts are lower-cased, and each run of non-alphanumeric characters is collapsed to one space.
    """
    lowered = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
    keep_mask = in_word | np.roll(in_word, 1)
    starts = counts_to_offsets([len(text) for text in lowered])[:-1]
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    code_points = np.where(in_word, code_points, ord(" "))[keep_mask].astype(np.uint64)
    text_indices = owners(lengths)

    hashes, keys = code_points, []
    for ngram_size in range(2, _NGRAM_SIZES.stop):
        hashes = (
            hashes[:-1] * GOLDEN_RATIO_64 + code_points[ngram_size - 1 :]
        ) * GOLDEN_RATIO_64
        if ngram_size in _NGRAM_SIZES:
            ngrams = (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
            is_valid = text_indices[: len(ngrams)] == text_indices[ngram_size - 1 :]
            if feature_mask is not None:
                is_valid &= feature_mask[ngrams]
            keys.append(
                text_indices[: len(ngrams)][is_valid] << _FEATURE_BITS
                | ngrams[is_valid]
            )
    sorted_keys = np.sort(np.concatenate(keys))
    key_starts = run_starts(sorted_keys)
    row = sorted_keys[key_starts] >> _FEATURE_BITS
    column = sorted_keys[key_starts] & (_NUM_FEATURES - 1)
    return (
        SparseRows(row, column, np.diff(key_starts, append=len(sorted_keys))),
        lengths,
    )


def _extract_features(
    texts: pa.Array, ratios: np.ndarray, feature_mask: np.ndarray
) -> SparseRows:
    """Compute ``sqrt(rate per 1,000 characters) * log-count ratio`` for each n-gram.

    The rate is damped for texts under a few hundred characters, where one word would dominate.
    """
    (row, column, count), lengths = _count_ngrams(texts, feature_mask)
    return SparseRows(
        row, column, np.sqrt(1000 * count / (lengths[row] + 200)) * ratios[column]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with a log-count ratio and a weight for each hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        sample_rows: int = 20_000,
        sample_bytes: int = 8 << 20,
        shrinkage: float = 2.5,
        penalty: float = 0.1,
    ) -> "ToxicityModel":
        """Fit the model on the full text of the labelled documents.

        Ratios are estimated from all labelled documents, then shrunk towards zero by ``shrinkage``
        standard errors to discount n-grams with little evidence. The logistic weights are fitted
        on a hash-based sample of at most ``sample_rows`` documents and ``sample_bytes`` of text.
        Each class gets half of both limits and is reweighted to its original proportion.

        With no labels, every score is 0. With a single class, every text is assigned that class.
        """
        texts = docs.select("doc_id", as_text("text")).fillna({"text": ""})
        labelled_df = join_narrow_table(
            texts, get_majority_labels(labels, label_column), "doc_id", "inner"
        )
        labelled_df = store(
            labelled_df.withColumn("bytes", octet_length("text")), "labelled"
        )
        ratios = _log_count_ratios(_count_ngrams_by_class(labelled_df), shrinkage)
        sample_df = _bounded_sample(labelled_df, sample_rows // 2, sample_bytes // 2)
        class_sizes = dict(labelled_df.groupBy("label").count().collect())
        return cls(ratios, *_fit_weights(sample_df, ratios, class_sizes, penalty))

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the probability of label 1, for each row.

        The score depends only on the full ``text``. Null or empty text is scored by the intercept
        alone. The model has a fixed size, and texts are not shuffled.
        """
        feature_mask = self.weights != 0

        def predict_proba(texts: pa.Array) -> list[np.ndarray]:
            row, column, value = _extract_features(texts, self.ratios, feature_mask)
            margins = np.bincount(row, value * self.weights[column], len(texts))
            return [sigmoid(margins + self.intercept)]

        return map_texts(
            docs, predict_proba, "score double", keep, chunk_bytes=_CHUNK_BYTES
        )


def _count_ngrams_by_class(labelled_df: DataFrame) -> np.ndarray:
    """Count each n-gram separately for labels 0 and 1.

    Per-document counts are scaled to ``1 + floor(log2(count))``, so that one repetitive text
    cannot outweigh many others.
    """
    schema = "slice long, counts array<long>"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_class = np.zeros(2 * _NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch["text"], _CHUNK_BYTES):
                (row, column, frequencies), _ = _count_ngrams(batch["text"][chunk])
                flat_indices = (
                    batch["label"][chunk].to_numpy()[row] * _NUM_FEATURES + column
                )
                np.add.at(
                    counts_by_class,
                    flat_indices,
                    np.frexp(frequencies)[1].astype(np.int64),
                )
        for slice_id, counts in enumerate(counts_by_class.reshape(_NUM_SLICES, -1)):
            if counts.any():
                yield pa.record_batch({"slice": [slice_id], "counts": [counts]})

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                flatten_list_array(batch["counts"])[0]
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield pa.record_batch({"slice": batch["slice"][:1], "counts": [total]})

    partial_counts_df = map_batches(
        labelled_df.select("text", "label"), count_partition, schema
    )
    branches_df = partial_counts_df.withColumn(
        "branch", floor(spark_partition_id() / _FAN_IN)
    )
    merged_df = branches_df.groupBy("slice", "branch").applyInArrow(sum_counts, schema)
    totals = merged_df.groupBy("slice").applyInArrow(sum_counts, schema).toArrow()
    counts_by_class = np.zeros(
        (_NUM_SLICES, 2 * _NUM_FEATURES // _NUM_SLICES), np.int64
    )
    for slice_id, counts in zip(totals["slice"].to_pylist(), totals["counts"]):
        counts_by_class[slice_id] = counts.values
    return counts_by_class.reshape(2, _NUM_FEATURES)


def _log_count_ratios(counts_by_class: np.ndarray, shrinkage: float) -> np.ndarray:
    """Compute ``log(p / q)`` per n-gram, soft-thresholded by ``shrinkage`` standard errors.

    ``p`` and ``q`` are the n-gram's relative frequencies in the toxic and clean classes. Each
    class is smoothed in proportion to its size, so an unseen n-gram has a ratio of zero.
    """
    totals = counts_by_class.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(_NUM_FEATURES, np.float32)

    def compute_slice_ratios(counts: np.ndarray) -> np.ndarray:
        smoothed = counts + 2 * totals / totals.sum()
        log_clean, log_toxic = np.log(smoothed / totals)
        threshold = shrinkage * np.sqrt((1 / smoothed).sum(axis=0))
        return np.float32(
            log_toxic
            - log_clean
            - np.clip(log_toxic - log_clean, -threshold, threshold)
        )

    return np.concatenate(
        [
            compute_slice_ratios(counts)
            for counts in np.hsplit(counts_by_class, _NUM_SLICES)
        ]
    )


def _bounded_sample(labelled_df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample documents in hash order, up to ``max_rows`` and ``max_bytes`` per class."""
    ranked_df = labelled_df.withColumn("rank", xxhash64("doc_id"))
    sizes_df = ranked_df.groupBy("label", "rank").agg(
        F.count("*").alias("rows"), F.sum("bytes")
    )
    sampled_ranks = []
    for label in (0, 1):
        remaining_rows = max_rows
        remaining_bytes = max_bytes
        candidates_df = (
            sizes_df.where(col("label") == label).orderBy("rank").limit(max_rows)
        )
        for _, rank, num_rows, num_bytes in candidates_df.collect():
            if num_rows <= remaining_rows and num_bytes <= remaining_bytes:
                remaining_rows = remaining_rows - num_rows
                remaining_bytes = remaining_bytes - num_bytes
                sampled_ranks.append(rank)
    ranks_df = labelled_df.sparkSession.createDataFrame(
        pa.table({"rank": pa.array(sampled_ranks, pa.int64())})
    )
    return ranked_df.join(broadcast(ranks_df), "rank", "left_semi")


def _fit_weights(
    sample_df: DataFrame,
    ratios: np.ndarray,
    class_sizes: dict[int, int],
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the model in a single task, collecting only the weights and intercept to the driver."""

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("rank")
        feature_mask = ratios != 0
        blocks = []
        for chunk in text_chunks(examples["text"], _CHUNK_BYTES):
            row, column, value = _extract_features(
                examples["text"][chunk], ratios, feature_mask
            )
            blocks.append(
                (np.int32(row + chunk.start), np.int32(column), np.float32(value))
            )
        features = SparseRows(*map(np.concatenate, zip(*blocks)))
        blocks.clear()
        targets = examples["label"].to_numpy()
        sampled_per_class = np.bincount(targets)
        sampling_rate = len(targets) / sum(class_sizes.values())
        sample_weights = np.array(
            [
                sampling_rate * class_sizes[label] / sampled_per_class[label]
                for label in targets
            ]
        )
        weights, intercept = fit_logistic(
            features, _NUM_FEATURES, targets, sample_weights, penalty
        )
        return pa.table({"weights": [np.float32(weights)], "intercept": [intercept]})

    single_group = sample_df.select(
        "rank", "text", "label", lit(0).alias("model")
    ).groupBy("model")
    fitted = single_group.applyInArrow(
        fit, "weights array<float>, intercept double"
    ).toArrow()
    if not len(fitted):
        return np.zeros_like(ratios), -np.inf
    return flatten_list_array(fitted["weights"])[0], fitted["intercept"][0].as_py()
