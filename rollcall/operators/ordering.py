"""Running totals, row numbers and lag/lead over groups of any size.

A window function processes each group in a single task. Here a large group is range-partitioned
into slices, the window runs per slice, and each slice is then corrected with a one-row
summary of the surrounding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from rollcall.sources.storage import materialize

SLICE_COLUMN = "_slice"

# Maximum group size, in rows, that is processed by a single window task without slicing.
GROUP_LIMIT = 100_000

# Up to this threshold, Spark applies a rank limit both before and after the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def needs_slices(group_size: int | Column) -> bool | Column:
    """Return whether a group of this many rows is too large for a single window task."""
    return group_size > GROUP_LIMIT


def _assign_range_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add range partition ids and materialize them, since resampling would move the boundaries."""
    partitioned = df.repartitionByRange(*order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return materialize(partitioned, "slices")


def _cumulative_window(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def add_running_total(
    df: DataFrame, order: Sequence[str], output_column: str, value: Column
) -> tuple[DataFrame, int]:
    """Add a global running total of ``value``; return the DataFrame and the grand total.

    ``order`` must be unique. One sum per partition is collected to compute the slice offsets.
    """
    sliced = _assign_range_partitions(df, order)
    slice_sums = dict(sliced.groupBy(SLICE_COLUMN).agg(F.sum(value)).collect())
    ordered_sums = (
        slice_sums.get(index, 0) for index in range(max(slice_sums, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sums, initial=0))
    offset = expr(f"array({', '.join(f'{number}L' for number in offsets)})")[
        col(SLICE_COLUMN)
    ]
    local_sum = F.sum(value).over(
        _cumulative_window(Window.partitionBy(SLICE_COLUMN).orderBy(*order))
    )
    return (
        sliced.withColumn(output_column, offset + local_sum).drop(SLICE_COLUMN),
        offsets[-1],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys``, in an ``order`` that is unique within each group.

    Either ``table`` has no slice column and every group fits in one task, or its slice column is
    non-decreasing in the sort order.
    """

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_group_size: int | None = None,
    ) -> "OrderedGroups":
        """Create ordered groups, slicing them if any group is too large for one task.
        ``max_group_size`` is computed from the data unless the caller passes an upper bound.
        """
        if max_group_size is None:
            max_group_size = (
                df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
            )
        if needs_slices(max_group_size):
            df = _assign_range_partitions(df, [*keys, *order])
        return cls(df, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.table.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, table=self.table.where(condition))

    def with_position(self, output_column: str) -> "OrderedGroups":
        """Add a one-based row number within each group."""
        preceding_count = F.sum("_summary").over(
            _cumulative_window(self._across_slices, -1)
        )
        table, offset = self._with_carry(count(lit(1)), preceding_count)
        position = row_number().over(self._within) + coalesce(
            offset, lit(0).cast("long")
        )
        return self._finish(table, output_column, position)

    def with_neighbour(
        self, output_column: str, value: Column, offset: int
    ) -> "OrderedGroups":
        """Add the non-null ``value`` of the previous (``offset`` -1) or next (1) row, if any."""
        boundary_agg = max_by if offset < 0 else min_by
        summary = boundary_agg(value, struct(*self.order))
        adjacent_summary = lead("_summary", offset).over(self._across_slices)
        table, carry = self._with_carry(summary, adjacent_summary)
        local_value = lead(value, offset).over(self._within)
        return self._finish(table, output_column, coalesce(local_value, carry))

    @property
    def _parts(self) -> list[str]:
        return (
            [*self.keys, SLICE_COLUMN]
            if SLICE_COLUMN in self.table.columns
            else [*self.keys]
        )

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._parts).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def _with_carry(self, summary: Column, carry: Column) -> tuple[DataFrame, Column]:
        """Join each row to the value carried over from the other slices of its group."""
        if SLICE_COLUMN not in self.table.columns:
            return self.table, lit(None)
        carry_by_slice = (
            self.table.groupBy(*self._parts)
            .agg(summary.alias("_summary"))
            .select(*self._parts, carry.alias("_carry"))
            .where(col("_carry").isNotNull())
        )
        return self.table.join(carry_by_slice, self._parts, "left"), col("_carry")

    def _finish(
        self, table: DataFrame, output_column: str, value: Column
    ) -> "OrderedGroups":
        return replace(
            self, table=table.withColumn(output_column, value).drop("_carry")
        )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows, with a one-based row number in ``rank_column``.

    A small limit is pushed down before the shuffle; with a large one, oversized groups are sliced.
    """
    if limit <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn(rank_column, row_number().over(window))
    else:
        ranked = OrderedGroups.of(df, keys, order).with_position(rank_column).rows
    return ranked.where(col(rank_column) <= limit)
