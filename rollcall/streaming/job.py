"""Base class for streaming jobs: file source, checkpointing and exactly-once output tables."""

from abc import ABC, abstractmethod
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.operators.copies import SMALL_BATCH_SETTINGS
from rollcall.schemas import RESPONSE
from rollcall.session import preferred_settings
from rollcall.sources.batch_table import BatchTable, Compactor

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State grows with the crawl, so keep it on disk in RocksDB rather than on the executor heap.
# With changelog checkpointing, each micro-batch uploads only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum input size per micro-batch when processing a backlog.
BATCH_BYTES = 4 << 30

# By default the file source skips files over a week older than the latest one it has seen.
_UNLIMITED_FILE_AGE = f"{1 << 62}ms"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    Restarting a job with the same folder resumes from the checkpoint.
    """

    source_schema = RESPONSE
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def start(
        self, source: str, batch_bytes: int = BATCH_BYTES, **trigger: Any
    ) -> StreamingQuery:
        """Start streaming existing and new Parquet files from a directory, file or glob.

        ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``processingTime="1 minute"``.
        """
        reader = self.spark.readStream.schema(self.source_schema)
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
        )
        stream = reader.parquet(_as_glob(source))
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with preferred_settings(
            self.spark, {**_STATE_SETTINGS, **SMALL_BATCH_SETTINGS}
        ):
            return writer.start()

    def catch_up(self, source: str, batch_bytes: int = BATCH_BYTES) -> Self:
        """Process all files that have arrived since the last checkpoint, then stop."""
        self.start(source, batch_bytes, availableNow=True).awaitTermination()
        return self

    def table(
        self, name: str, schema: StructType, compactor: Compactor | None = None
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, compactor)


def _as_glob(path: str) -> str:
    """Convert a Parquet file path to a glob, as the file source rejects plain single-file paths."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}" if name.endswith(".parquet") and parent else path
