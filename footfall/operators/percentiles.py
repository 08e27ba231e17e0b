"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BINS_PER_OCTAVE = 64


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group and one column per percentile p, holding the value at rank ceil(p*n/100).

    ``histogram`` gives the ``count`` of each finite, non-negative value of ``value_col`` per group; nulls are
    ignored. Spark's built-in exact percentile holds all of a group's distinct values in one task's memory. This
    counts narrow logarithmic bins first, then sorts only the bins that contain a target rank.
    """
    count = F.col("count")
    bin_index = F.coalesce(
        F.floor(F.log2(value_col) * _BINS_PER_OCTAVE), F.lit(-(2**31))
    )
    binned = histogram.filter(F.isnotnull(value_col)).withColumn("_bin", bin_index)

    group_window = Window.partitionBy(*keys)
    rank_in_bin = F.expr("(_percent * _size + 99) div 100") - F.col("_before")
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum(count).alias("count"))
        .withColumn("_before", F.sum(count).over(group_window.orderBy("_bin")) - count)
        .withColumn("_size", F.sum(count).over(group_window))
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .filter(rank_in_bin.between(1, count))
        .select(*keys, "_bin", "_percent", rank_in_bin.alias("_position"))
    )

    cumulative_count = F.sum(count).over(
        Window.partitionBy(*keys, "_bin", "_percent").orderBy(value_col)
    )
    return (
        binned.join(target_bins, [*keys, "_bin"])
        .withColumn("_reached", cumulative_count)
        .filter(F.col("_reached") >= F.col("_position"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_percent") == p, F.col(value_col))).alias(name)
                for name, p in percentiles.items()
            )
        )
    )
