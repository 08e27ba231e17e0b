"""Split historical deliveries into batches by ``delivered_at`` for backfills and rebuilds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY_MS, floor_to, instant, iso_date, utc_date


def delivery_date() -> Column:
    """Return the UTC date on which a row was delivered to storage."""
    return utc_date(F.unix_millis("delivered_at"))


def is_late(allowed_ms: int) -> Column:
    """Check whether a request was delivered strictly more than ``allowed_ms`` after its event time."""
    return F.unix_micros("delivered_at") - F.unix_micros("ts") > allowed_ms * 1000


def split_by_delivery_date(df: DataFrame) -> list[tuple[str, DataFrame]]:
    """Return an (ISO date, DataFrame) pair for each delivery date, oldest first.

    Uses simple range predicates on ``delivered_at``, so a table stored in arrival order is scanned only once. A
    day may then span too few input splits to use all cores, in which case it is repartitioned.
    """
    delivered_at = F.col("delivered_at")
    cores = df.sparkSession.sparkContext.defaultParallelism
    day_partitions_df = df.select(
        floor_to(F.unix_millis(delivered_at), DAY_MS).alias("day"),
        F.spark_partition_id(),
    )
    deliveries = []
    for day, num_splits in sorted(
        day_partitions_df.distinct().groupBy("day").count().collect()
    ):
        day_df = df.filter(
            (delivered_at >= instant(day)) & (delivered_at < instant(day + DAY_MS))
        )
        deliveries.append(
            (
                iso_date(day),
                day_df.repartition(cores) if 2 * num_splits < cores else day_df,
            )
        )
    return deliveries
