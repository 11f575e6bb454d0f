"""Tests for the size of the Arrow batches a streaming job passes to Python workers."""

import pyarrow as pa

from rollcall.operators.copies import deduplicate_within_batches
from rollcall.streaming.job import StreamJob
from tests.support import body, call, column, write_tables


def test_arrow_batch_size_is_bounded_for_large_response_bodies(spark, tmp_path):
    def measure_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    class BatchSizes(StreamJob):
        def transform(self, stream_df):
            return deduplicate_within_batches(stream_df, "response_id").mapInArrow(
                measure_sizes, "size long"
            )

        def write(self, batch_df, batch_id):
            self.sizes = column(batch_df, "size")

    calls = [call(n, body([n], padding="x" * 20_000)) for n in range(1000)]
    source = f"{write_tables(tmp_path, responses=calls)}/responses.parquet"
    sizes = BatchSizes(spark, f"{tmp_path}/job").catch_up(source).sizes
    assert sum(sizes) > 20_000_000
    assert max(sizes) < 3_000_000
