"""Ordered window functions over groups of any size.

Each group is split into slices, such as clock hours, that are sorted in separate tasks. Only one or
two boundary rows per slice are brought together to propagate values across slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    lead,
    least,
    row_number,
    when,
)

from tippool.operators.skew.balance import spreads_evenly, choose_partition_count


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-resistant replacement for ``Window.partitionBy(*group).orderBy(*order)``.

    ``slice_by`` must be non-null and non-decreasing in ``order``. Pass ``None`` for a plain window.
    """

    group: Sequence[str]
    order: Sequence[Column | str]
    slice_by: Column | None

    def adapt_to(self, df: DataFrame) -> tuple["SlicedWindow", DataFrame]:
        """Disable slicing and repartition by the group keys if ``df`` has no hot keys."""
        num_partitions = choose_partition_count(df.sparkSession, df.count())
        if spreads_evenly(df, self.group, num_partitions):
            return replace(self, slice_by=None), df.repartition(
                num_partitions, *self.group
            )
        return self, df

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's ``value``, which must not be null; each group's last row gets null."""
        if self.slice_by is None:
            return df.withColumn(output_col, lead(value).over(self._ordered()))
        slice_window = self._ordered("slice")
        sliced = df.withColumn("slice", self.slice_by).withColumns(
            {
                output_col: lead(value).over(slice_window),
                "opens_slice": row_number().over(slice_window) == 1,
            }
        )
        boundary_window = self._across(col("opens_slice") | isnull(output_col))
        next_slice_value = lead(value).over(
            boundary_window.orderBy("slice", desc("opens_slice"))
        )
        return sliced.withColumn(
            output_col, coalesce(output_col, next_slice_value)
        ).drop("slice", "opens_slice")

    def with_preceding(
        self,
        df: DataFrame,
        output_col: str,
        agg_fn: Callable[[Column | str], Column],
        value: Column,
    ) -> DataFrame:
        """Add the ``F.min`` or ``F.max`` of ``value`` over all preceding rows of the group."""
        if self.slice_by is None:
            return df.withColumn(
                output_col, agg_fn(value).over(_preceding_rows(self._ordered()))
            )
        combine = {F.min: least, F.max: greatest}[agg_fn]
        slice_window = self._ordered("slice")
        full_slice_window = Window.partitionBy(*self.group, "slice")
        sliced = df.withColumn("slice", self.slice_by).withColumns(
            {
                output_col: agg_fn(value).over(_preceding_rows(slice_window)),
                "ends_slice": lead("slice").over(slice_window).isNull(),
            }
        )
        boundary_window = _preceding_rows(
            self._across(col("ends_slice")).orderBy("slice")
        )
        prefix_agg = when(
            col("ends_slice"), agg_fn(combine(output_col, value)).over(boundary_window)
        )
        return (
            sliced.withColumn("carried", prefix_agg)
            .withColumn(
                output_col,
                combine(output_col, agg_fn("carried").over(full_slice_window)),
            )
            .drop("slice", "ends_slice", "carried")
        )

    def _ordered(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.group, *extra_keys).orderBy(*self.order)

    def _across(self, is_boundary: Column) -> WindowSpec:
        """Return a window that partitions boundary rows by group, and other rows by slice too."""
        return Window.partitionBy(*self.group, when(~is_boundary, col("slice")))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
