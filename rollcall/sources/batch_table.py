"""An exactly-once Parquet streaming sink that writes one folder per micro-batch."""

from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.operators.latest import keep_latest
from rollcall.schemas import LONG, build_struct
from rollcall.sources.folders import read_folders
from rollcall.sources.storage import StagingFolder, Storage

#: Reduces a DataFrame with a ``batch`` id column to one row per key.
Compactor = Callable[[DataFrame], DataFrame]

BATCHES_PER_SNAPSHOT = 32


def keep_last_update(*keys: str) -> Compactor:
    """Return a compactor for aggregation updates that keeps the latest row per key by batch."""

    def compact(df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in (*keys, "batch"))
        return keep_latest(df, keys, ["batch"], *value_cols)

    return compact


class BatchTable:
    """A table stored as ``batch=<id>`` folders, plus ``_snapshots/batch=<id>`` with a compactor.

    A snapshot holds the compacted rows up to its batch, so a read opens one snapshot and fewer than
    ``BATCHES_PER_SNAPSHOT`` batches however long the stream has run. Folders written by this
    instance are deleted once they are two snapshots old. Superseded folders from before a restart
    are left in place but not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compactor: Compactor | None = None,
    ):
        self._spark = spark
        self._storage = Storage(spark)
        self._path = path
        self._snapshots = f"{path}/_snapshots"
        self._schema = schema
        self._fold = compactor
        self._generations: deque[list[StagingFolder]] = deque([[]])

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch idempotently.

        A replayed batch is still evaluated, because that is what commits its streaming state.
        """
        self._publish(df, self._path, batch_id)
        if self._fold and batch_id - self._last_snapshot() >= BATCHES_PER_SNAPSHOT:
            self._generations.append([])
            self._publish(self.read(), self._snapshots, batch_id)
            while len(self._generations) > 2:
                for superseded in self._generations.popleft():
                    superseded.discard()

    def next_batch(self) -> int:
        """Return the next batch id, for writers that do not track their own."""
        return max([self._last_snapshot(), *self._numbers(self._path)]) + 1

    def read(self) -> DataFrame:
        """Read all rows, applying the compactor if the table has one."""
        snapshot_id = self._last_snapshot()
        df = self._read(
            self._path, [n for n in self._numbers(self._path) if n > snapshot_id]
        )
        if snapshot_id >= 0:
            df = df.unionByName(self._read(self._snapshots, [snapshot_id]))
        return (self._fold(df) if self._fold else df).select(*self._schema.names)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._read(self._path, [batch_id]).drop("batch")

    def _publish(self, df: DataFrame, folder: str, batch_id: int) -> None:
        staging = StagingFolder(self._spark, folder)
        df.select(*self._schema.names).write.parquet(staging.path, mode="append")
        if self._storage.exists(f"{folder}/batch={batch_id}"):
            staging.discard()
            return
        staging.publish(f"batch={batch_id}")
        if self._fold:
            self._generations[-1].append(staging)

    def _numbers(self, folder: str) -> list[int]:
        return [
            int(name.removeprefix("batch=")) for name in self._storage.names_in(folder)
        ]

    def _last_snapshot(self) -> int:
        return max(self._numbers(self._snapshots), default=-1)

    def _read(self, folder: str, batch_ids: list[int]) -> DataFrame:
        schema = StructType([*self._schema, *build_struct(batch=LONG)])
        return read_folders(
            self._spark, [f"{folder}/batch={n}" for n in batch_ids], schema, folder
        )
