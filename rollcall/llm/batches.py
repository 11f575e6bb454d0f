"""Apply vectorized kernels to a text column in chunks of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.llm.arrays import bounded_slices, counts_to_offsets

# Kernels use tens of bytes per byte of text, and are fastest when their data fits in the CPU cache.
CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Array], Sequence]


def as_text(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of at most ``chunk_bytes``. An oversized text gets its own."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row counts."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), counts


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused, so each would otherwise retain
    its peak allocation from earlier stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit that suits arbitrarily wide rows.

    Spark keeps several off-heap copies of each batch, which can be up to 64 MB by default. This
    sets a lower session-wide limit unless one is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(
        _BATCH_BYTES_CONFIG_KEY, conf.get(_BATCH_BYTES_CONFIG_KEY, None) or _BATCH_BYTES
    )

    def apply_with_cleanup(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply_with_cleanup, schema)


def map_texts(
    df: DataFrame,
    kernel: Kernel,
    kernel_ddl: str,
    keep: Sequence[str],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to a text column without a shuffle, returning one row per input row.

    The kernel takes a chunk of texts and returns one sequence per column in ``kernel_ddl``. The
    output has the ``keep`` columns followed by the kernel's, which replace any ``keep`` columns
    of the same name. Other columns are not read.
    """
    kernel_schema = StructType.fromDDL(kernel_ddl)
    arrow_types = to_arrow_schema(kernel_schema).types
    passthrough_cols = [
        name for name in keep if name.lower() not in kernel_schema.names
    ]
    schema = StructType(
        df.select(*passthrough_cols).schema.fields + kernel_schema.fields
    )
    output_names = schema.names

    def apply_kernel(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_chunks(batch[column], chunk_bytes):
                results = zip(kernel(batch[column][chunk]), arrow_types, strict=True)
                columns = [batch[name][chunk] for name in passthrough_cols]
                columns += [
                    pa.array(values, arrow_type) for values, arrow_type in results
                ]
                yield pa.record_batch(columns, output_names)

    other_cols = [name for name in passthrough_cols if name != column]
    return map_batches(df.select(*other_cols, as_text(column)), apply_kernel, schema)
