"""Read and write many small Parquet files on a file system mounted on every executor.

Hadoop sets up a job context for each file it opens and spawns a subprocess for each file and
folder it creates. That overhead dominates for files of a few hundred rows, so here Spark only
distributes the rows and file paths, and the tasks do the I/O with Arrow.
"""

import os
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.schemas import LONG, TEXT, build_struct
from rollcall.session import get_task_count
from rollcall.sources.storage import materialize, list_visible_names

Batches = Iterator[pa.RecordBatch]

_NAMES_PER_ROW = 256


def _group_consecutive(
    batches: Batches, column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(value, rows)`` for each run of equal values in ``column``, dropping that column."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        rows = batch.drop_columns([column])
        ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield value, rows.slice(start, end - start)


def write_files(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write ``df`` to ``<path>/<partition_col>=<value>`` folders.

    ``df`` must be sorted by ``partition_col`` within each Spark partition. Returns the partition
    value and row count (``found``) of each file. Files are renamed into place once complete and
    overwritten on task retry, so each task's input must be deterministic.
    """
    arrow_schema = to_arrow_schema(df.drop(partition_col).schema)

    def write_partition(batches: Batches) -> Batches:
        file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        attempt_id = uuid4().hex
        counts = {}
        for value, chunks in groupby(
            _group_consecutive(batches, partition_col), itemgetter(0)
        ):
            folder = f"{path}/{partition_col}={value}"
            os.makedirs(folder, exist_ok=True)
            with pa.OSFile(f"{folder}/.{attempt_id}", "wb") as file:
                with pq.ParquetWriter(file, arrow_schema, store_schema=False) as writer:
                    for _, chunk in chunks:
                        writer.write_batch(
                            chunk
                            if chunk.schema == arrow_schema
                            else chunk.cast(arrow_schema)
                        )
            os.replace(f"{folder}/.{attempt_id}", f"{folder}/{file_name}")
            with pa.OSFile(f"{folder}/{file_name}") as file:
                counts[value] = pq.read_metadata(file).num_rows
        if counts:
            yield pa.record_batch(
                {partition_col: list(counts), "found": list(counts.values())}
            )

    return materialize(
        df.mapInArrow(
            write_partition, build_struct(**{partition_col: TEXT}, found=LONG)
        ),
        "written",
    )


def _list_files_recursively(path: str) -> list[str]:
    if not os.path.isdir(path):
        return [path]
    return [
        file
        for name in list_visible_names(path)
        for file in _list_files_recursively(f"{path}/{name}")
    ]


def _list_files(batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            listings = (
                _list_files_recursively(f"{row['parent']}/{name}")
                for name in row["names"]
            )
            files = [file for listing in listings for file in listing]
            yield pa.record_batch({"file": pa.array(files, pa.string())})


def read_files(
    spark: SparkSession, entries: Mapping[str, Sequence[str]], schema: StructType
) -> DataFrame:
    """Recursively read the given entries of each parent folder, matching columns by name."""
    arrow_schema = to_arrow_schema(schema)
    num_tasks = get_task_count(spark)

    def read_partition(batches: Batches) -> Batches:
        parquet_format = ds.ParquetFileFormat(pre_buffer=False)
        for path in (path for batch in batches for path in batch["file"].to_pylist()):
            with pa.OSFile(path) as file:
                fragment = parquet_format.make_fragment(file)
                yield from fragment.to_batches(
                    arrow_schema, batch_size=1 << 14, use_threads=False
                )

    entry_rows = [
        {"parent": parent, "names": chunk}
        for parent, names in entries.items()
        for chunk in batched(names, _NAMES_PER_ROW)
    ]
    entries_df = spark.createDataFrame(pa.Table.from_pylist(entry_rows))
    files_df = entries_df.mapInArrow(_list_files, build_struct(file=TEXT))
    return files_df.repartition(num_tasks, "file").mapInArrow(read_partition, schema)
