"""Joins against lookup tables with one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def look_up(
    rows: DataFrame,
    per_key: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same key, before or after the join, would
    prevent that. A no-op ``coalesce`` therefore hides the partitioning of both the lookup table and the output.
    """
    return rows.join(per_key.coalesce(_PARTITION_COUNT_UPPER_BOUND), on, how).coalesce(
        _PARTITION_COUNT_UPPER_BOUND
    )


def relabel(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the values of ``column`` using a two-column (old, new) ``mapping``. Unmatched rows are dropped."""
    return (
        rows.join(mapping.toDF(column, "_label"), column)
        .withColumn(column, F.col("_label"))
        .select(rows.columns)
    )
