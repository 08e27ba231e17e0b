"""Global ranking and top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.storage.scratch import materialize


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank_no"
) -> DataFrame:
    """Add a global, 1-based row number in ``order_by`` order.

    ``row_number`` over an unpartitioned window would sort everything in one task. This sorts in parallel,
    numbers the rows of each sorted partition, and offsets them by the row counts of the preceding partitions.
    """
    id_cols = {
        "_partition": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        numbered.groupBy("_partition").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_rank = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_rank - first_row_id
        next_rank += row_count
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_partition")]
    return numbered.withColumn(rank_col, F.col("_serial") + offset).drop(*id_cols)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank_no``.

    Spark also applies a small rank limit before the shuffle, so a large group is never collected in one task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)
