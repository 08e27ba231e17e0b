"""As-of join: match each row to the nearest event with the same join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import floor_to


def join_as_of(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    tolerance: int,
    slice_width: int,
    forward: bool = False,
    allow_equal: bool = True,
) -> DataFrame:
    """Add a ``match`` column with the nearest preceding event (following, if ``forward``) within ``tolerance``.

    ``match`` is a struct of the event's non-key columns, or null. ``time`` must be an integer column in both
    inputs, and ``events`` must have at most one row per key and time.

    To avoid a range join, both inputs are unioned and sorted within partitions of key and time slice. A second
    window, over one row per slice, forward-fills the last event across slice boundaries.
    """
    event = F.struct(
        time, *(name for name in events.columns if name not in (*keys, time))
    )
    sort_key = -F.col(time) if forward else F.col(time)
    unioned = (
        left.unionByName(
            events.select(*keys, time, event.alias("_event")), allowMissingColumns=True
        )
        .withColumn("_clock", sort_key)
        .withColumn("_slice", floor_to("_clock", slice_width))
    )
    is_left_row = F.isnull("_event")

    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_events = (
        unioned.groupBy(*keys, "_slice")
        .agg(F.max_by("_event", F.when(~is_left_row, F.col("_clock"))).alias("_last"))
        .select(
            *keys,
            "_slice",
            F.last("_last", ignorenulls=True).over(prior_slices).alias("_carried"),
        )
    )

    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_clock", is_left_row if allow_equal else ~is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    nearest = F.coalesce("_nearby", "_carried")
    return (
        unioned.withColumn(
            "_nearby", F.last("_event", ignorenulls=True).over(slice_window)
        )
        .filter(is_left_row)
        .join(carryover_events.hint("merge"), [*keys, "_slice"])
        .select(
            *left.columns,
            F.when(F.abs(nearest[time] - F.col(time)) <= tolerance, nearest).alias(
                "match"
            ),
        )
    )
