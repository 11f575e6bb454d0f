"""Map-side deduplication for streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Settings for a stream that deduplicates wide rows. A Python worker holds several copies of a
# batch in memory, and by default a batch can be up to 64 MB.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` in each Arrow batch of each task.

    Streaming ``dropDuplicates`` has no partial aggregation and shuffles every duplicate of a row
    to the same task. After this stateless pass, that task receives one row per key per batch.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_indices = pc.index_in(pc.unique(batch[key]), batch[key])
            yield (
                batch
                if len(first_indices) == batch.num_rows
                else batch.take(first_indices)
            )

    return df.mapInArrow(deduplicate, df.schema)
