"""Readers for the tables of a text corpus, stored as ``<name>.parquet`` in one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


@dataclass(frozen=True)
class Corpus:
    """Reads the tables of a corpus."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Text documents with the columns in ``DOCUMENT_COLUMNS``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """``quality`` and ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """``item_id`` and ``text`` of test items that must not leak into training."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """One ``embedding`` per ``vec_id``."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """``page_id``, ``url`` and raw ``html`` of web pages."""
        return self._read("pages")
