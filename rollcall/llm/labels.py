"""Resolve training labels by majority vote and define a holdout fold."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32


@dataclass(frozen=True)
class Fold:
    """A hash-based fold of the documents where ``crc32(str(doc_id)) % of == remainder``."""

    remainder: int
    of: int

    def holds(self) -> Column:
        """Return a predicate for fold membership, which is false when ``doc_id`` is null."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.of).eqNullSafe(self.remainder)


def get_majority_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return each ``doc_id`` with its majority value in ``label_column`` as ``label``.

    Values other than 0 and 1 are ignored, and documents with a tied vote are dropped.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(label_column).isin(0, 1)
    )
    positive_rates = (
        valid_labels.groupBy("doc_id")
        .agg(avg(label_column).alias("share"))
        .where("share != 0.5")
    )
    return positive_rates.select(
        "doc_id", (col("share") > 0.5).cast("int").alias("label")
    )
