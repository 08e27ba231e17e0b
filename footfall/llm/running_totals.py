"""Exclusive running totals, computed with two levels of windows so that no single task sorts an entire group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.llm.tables import store


def with_running_totals(
    df: DataFrame,
    group_col: str,
    cell: Column,
    order: Sequence[Column | str],
    **amounts: Column
) -> DataFrame:
    """Add a column per entry in ``amounts`` with its sum over the preceding rows that share the same ``group_col``.

    Rows are ordered by the bucket expression ``cell``, then by ``order``. One window runs within each bucket and one
    over the bucket totals, so with about sqrt(n) buckets for a group of n rows, a task handles only about sqrt(n) rows.
    """

    def sum_preceding(amount: Column, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    df = df.withColumn("_cell", cell)
    subtotals = df.groupBy(group_col, "_cell").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy(group_col).orderBy("_cell")
    bucket_window = Window.partitionBy(group_col, "_cell").orderBy(*order)
    bucket_offsets = subtotals.withColumns(
        {name: sum_preceding(F.col(name), group_window) for name in amounts}
    )
    totals = {
        name: F.col(name) + sum_preceding(amount, bucket_window)
        for name, amount in amounts.items()
    }
    return (
        df.join(bucket_offsets, [group_col, "_cell"]).withColumns(totals).drop("_cell")
    )


def with_global_running_totals(
    df: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add exclusive running totals over the whole table, using the range partitions of a global sort as buckets."""
    sorted_df = store(
        df.orderBy(*order).withColumns(
            {"_all": F.lit(0), "_range": F.spark_partition_id()}
        )
    )
    return with_running_totals(
        sorted_df, "_all", F.col("_range"), order, **amounts
    ).drop("_all", "_range")
