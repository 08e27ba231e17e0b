"""Incrementally maintain the session table, its change feed and the client totals as new hits arrive.

Hits may arrive arbitrarily late, and processed hits are never reread. Sessions are partitioned by *end* date,
because a hit can only affect sessions that end after it or up to one gap before it. The store records the
earliest start date of each partition, so a merge prunes the partitions that its hits cannot affect, and
shuffles only the sessions of the clients in the batch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import date_partition
from footfall.operators.engagement import client_totals, rank_clients, ranking_cte
from footfall.operators.session_merge import to_change_feed, merge_sessions
from footfall.operators.sessions import (
    CLIENT_KEYS,
    SESSION_GAP_MS,
    hits_to_spans,
    sessionize,
    sessions_cte,
    merge_spans_by_bucket,
)
from footfall.sources.access_log import PARSED_LOG_CTE, log_hits, read_log_table
from footfall.sources.deliveries import delivery_date
from footfall.sources.requests import REQUEST_HITS_CTE, read_hits
from footfall.storage.scratch import materialize, materialize_and_measure, output_path
from footfall.storage.store import Batch, Store, Table

SESSION_KEY = ["client_ip", "start_ms"]

# Inclusive (start date, end date) pairs, formatted as partition keys.
DateRanges = Sequence[Sequence[str]]

SESSIONS = Table(
    "sessions",
    "client_ip string, start_ms bigint, end_ms bigint, hit_count bigint",
    partition=lambda: date_partition("end_ms"),
)
SESSION_CHANGES = Table(
    "session_changes",
    """batch_id string, client_ip string, start_ms bigint, change_type string, end_ms bigint, hit_count bigint,
    new_hits bigint, merge_action string, old_end_ms bigint, old_hit_count bigint""",
)
# Holds multiple row versions per client between compactions; use `read_totals` to get the latest.
CLIENT_TOTALS = Table(
    "client_totals",
    "client_ip string, hit_count bigint, session_count bigint, total_session_ms bigint, last_hit_ms bigint",
)
# Kept below the folder count at which a stream would compact the table without dropping stale versions.
_UPSERTS_PER_COMPACTION = 12


def collect_date_ranges(margin_ms: int, end_col: str = "end_ms") -> Column:
    """Aggregate the distinct `DateRanges` covered by spans, each padded by ``margin_ms`` on both sides."""
    start_date = date_partition(F.col("start_ms") - margin_ms)
    end_date = date_partition(F.col(end_col) + margin_ms)
    return F.collect_set(F.when(F.isnotnull(end_col), F.array(start_date, end_date)))


def load_sessions(
    batch: Batch, hits: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Run the initial load of `SESSIONS`, without a change feed, and return the sessions."""
    sessions = batch.replace(SESSIONS, sessionize(hits, gap_ms=gap_ms)).rows
    _record_earliest_starts(
        batch, SESSIONS, sessions.agg(collect_date_ranges(0)).first()[0]
    )
    return sessions


def load_totals(batch: Batch, hits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> None:
    """Run the initial load of `SESSIONS` and `CLIENT_TOTALS`."""
    sessions = load_sessions(batch, hits, gap_ms).withColumn(
        "duration_ms", F.col("end_ms") - F.col("start_ms")
    )
    batch.replace(CLIENT_TOTALS, client_totals(sessions))


def merge_hits(
    batch: Batch, hits: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Merge new hits into `SESSIONS`, and return the rows appended to `SESSION_CHANGES`."""
    spans, metrics = materialize_and_measure(
        merge_spans_by_bucket(hits_to_spans(hits), gap_ms=gap_ms),
        reach=collect_date_ranges(gap_ms),
    )
    return merge_spans(batch, spans, metrics["reach"], gap_ms)


def merge_totals(batch: Batch, hits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> None:
    """Merge new hits into `SESSIONS`, and upsert their clients into `CLIENT_TOTALS` using only change feed deltas.

    Only changed clients are written, as new row versions. Periodic compaction drops the stale versions.
    """

    def compute_delta(after: Column, before: Column) -> Column:
        return F.zeroifnull(after) - F.zeroifnull(before)

    start = F.col("start_ms")
    end = F.col("end_ms")
    old_end = F.col("old_end_ms")
    deltas = merge_hits(batch, hits, gap_ms).select(
        "client_ip",
        compute_delta(F.col("hit_count"), F.col("old_hit_count")).alias("hit_count"),
        compute_delta(
            end.isNotNull().cast("long"), old_end.isNotNull().cast("long")
        ).alias("session_count"),
        compute_delta(end - start, old_end - start).alias("total_session_ms"),
        end.alias("last_hit_ms"),
    )
    previous_totals = _get_latest_versions(
        batch.store.read(CLIENT_TOTALS).join(deltas, "client_ip", "semi")
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("hit_count", "session_count", "total_session_ms")
    ]
    changed_clients = previous_totals.unionByName(deltas).groupBy("client_ip")
    if len(batch.store.folders(CLIENT_TOTALS)) >= _UPSERTS_PER_COMPACTION:
        batch.replace(CLIENT_TOTALS, read_totals(batch.store))
    batch.append(
        CLIENT_TOTALS,
        changed_clients.agg(*sum_exprs, F.max("last_hit_ms").alias("last_hit_ms")),
    )


def read_totals(store: Store) -> DataFrame:
    """Read the latest row for each client in `CLIENT_TOTALS`."""
    return _get_latest_versions(store.read(CLIENT_TOTALS))


def _get_latest_versions(totals: DataFrame) -> DataFrame:
    """Return the latest version per client: the one with the highest ``hit_count``, as every update adds hits."""
    agg_exprs = [
        F.max_by(name, "hit_count").alias(name)
        for name in totals.columns
        if name != "client_ip"
    ]
    return totals.groupBy("client_ip").agg(*agg_exprs)


def merge_spans(
    batch: Batch,
    spans: DataFrame,
    reach: DateRanges,
    gap_ms: int = SESSION_GAP_MS,
    table: Table = SESSIONS,
    complete: Callable[
        [DataFrame, DataFrame, DateRanges], DataFrame
    ] = lambda sessions, *_: sessions,
) -> DataFrame:
    """Merge spans from `merge_spans_by_bucket` into ``table``, and return the rows appended to `SESSION_CHANGES`.

    ``reach`` is the result of `collect_date_ranges` over ``spans`` with a margin of one gap. Only partitions with
    updated or deleted rows are rewritten; the others are just appended to.

    Another ``table`` can be maintained in the same way if it is partitioned like `SESSIONS` and ``complete`` adds its
    extra columns to new rows. That callback also receives the keys and date ranges of the sessions being replaced.
    """
    store = batch.store
    earliest_starts = store.note(f"{table.name}.starts", {})
    candidate_partitions = [
        day
        for day in store.partitions(table)
        if any(
            start_date <= day and earliest_starts.get(day, "") <= end_date
            for start_date, end_date in reach
        )
    ]
    change_feed = to_change_feed(
        merge_sessions(store.read(table, candidate_partitions), spans, gap_ms)
    )

    observation = Observation()
    change_feed = change_feed.observe(
        observation,
        collect_date_ranges(0, "old_end_ms").alias("outdated"),
        collect_date_ranges(0).alias("covered"),
    )
    changes = batch.append(
        SESSION_CHANGES, change_feed.withColumn("batch_id", F.lit(batch.id))
    ).rows
    stale_ranges = observation.get["outdated"]
    _record_earliest_starts(batch, table, observation.get["covered"])

    replaced_keys = changes.filter("change_type != 'insert'").select(*SESSION_KEY)
    rows = complete(
        changes.filter("change_type != 'delete'").select(*SESSIONS.columns()),
        replaced_keys,
        stale_ranges,
    )
    if partitions_to_rewrite := {end_date for _, end_date in stale_ranges}:
        rows = (
            store.read(table, partitions_to_rewrite)
            .join(replaced_keys, SESSION_KEY, "anti")
            .unionByName(rows)
        )
    batch.replace(table, rows, partitions_to_rewrite)
    return changes


def _record_earliest_starts(
    batch: Batch, table: Table, date_ranges: DateRanges
) -> None:
    """Record each partition's earliest start date. Partitions written without this metadata have no lower bound."""
    metadata_key = f"{table.name}.starts"
    earliest_starts = dict.fromkeys(
        batch.store.partitions(table), ""
    ) | batch.store.note(metadata_key, {})
    for start_date, end_date in date_ranges:
        earliest_starts[end_date] = min(
            start_date, earliest_starts.get(end_date, start_date)
        )
    batch.note(metadata_key, earliest_starts)


def merge_daily_deliveries(
    store: Store, hits: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> None:
    """Merge ``hits`` in one batch per delivery date, oldest first, skipping dates that are already committed.

    All hits are pre-aggregated into spans in a single pass, so each daily batch only processes spans.
    """
    dated_spans = hits_to_spans(hits).withColumn("day", delivery_date())
    spans = materialize(
        merge_spans_by_bucket(dated_spans, (*CLIENT_KEYS, "day"), gap_ms).hint(
            "rebalance", "day"
        )
    )
    for day, date_ranges in sorted(
        spans.groupBy("day").agg(collect_date_ranges(gap_ms)).collect()
    ):
        store.apply(
            day.isoformat(),
            merge_spans,
            spans.filter(F.col("day") == day),
            date_ranges,
            gap_ms,
        )


def merge_new_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge ``access_log`` into the stored sessions of ``requests``, and report each session's merge action."""
    store = Store(spark, output_path(spark, output))
    store.apply("requests", load_sessions, read_hits(spark, data_dir))
    store.apply("access_log", merge_hits, log_hits(read_log_table(spark, data_dir)))
    merge_actions = store.read(SESSION_CHANGES).select(
        *SESSION_KEY, "new_hits", "merge_action"
    )
    return (
        store.read(SESSIONS)
        .join(merge_actions, SESSION_KEY, "left")
        .fillna({"new_hits": 0, "merge_action": "kept"})
    )


def session_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each day's deliveries of ``requests`` into a session table, and return the change feed."""
    store = Store(spark, output_path(spark, output))
    merge_daily_deliveries(store, read_hits(spark, data_dir))
    return store.read(SESSION_CHANGES).select(
        F.col("batch_id").cast("date").alias("delivery_date"),
        *SESSION_KEY,
        "change_type",
        F.coalesce("end_ms", "old_end_ms").alias("end_ms"),
        F.coalesce("hit_count", "old_hit_count").alias("hit_count"),
    )


def refresh_client_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ``access_log`` into the stored totals of ``requests``, and report each client's old and new rank."""
    store = Store(spark, output_path(spark, output))
    store.apply("requests", load_totals, read_hits(spark, data_dir))
    old_ranking = rank_clients(
        read_totals(store).select("client_ip", "total_session_ms")
    )
    store.apply("access_log", merge_totals, log_hits(read_log_table(spark, data_dir)))
    new_ranking = rank_clients(
        read_totals(store).select("client_ip", "total_session_ms")
    )
    return old_ranking.toDF("client_ip", "old_total_ms", "old_rank_no").join(
        new_ranking, "client_ip", "right"
    )


_OLD_AND_NEW_SESSIONS_CTE = f"""{REQUEST_HITS_CTE}, {PARSED_LOG_CTE}, {sessions_cte("request_hits", "old_session")},
all_hits AS (
    SELECT client_ip, time_ms, session_id AS old_session_id FROM old_session_hits
    UNION ALL SELECT client_ip, time_ms, NULL FROM log_hits),
{sessions_cte("all_hits")}"""

MERGE_NEW_SESSIONS_SQL = f"""
WITH {_OLD_AND_NEW_SESSIONS_CTE}
SELECT client_ip, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS hit_count,
       count(*) - count(old_session_id) AS new_hits,
       CASE WHEN count(old_session_id) = 0 THEN 'inserted'
            WHEN count(DISTINCT old_session_id) > 1 THEN 'joined'
            WHEN count(old_session_id) < count(*) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM session_hits GROUP BY client_ip, session_id"""

SESSION_CHANGE_FEED_SQL = f"""
WITH {REQUEST_HITS_CTE},
delivered AS (
    SELECT client_ip, time_ms, CAST(make_timestamp(epoch_us(delivered_at)) AS DATE) AS day FROM request_hits),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS day_no FROM delivered GROUP BY day),
known_hits AS (SELECT day_no, client_ip, time_ms FROM delivered JOIN days ON delivered.day <= days.day),
{sessions_cte("known_hits", keys="day_no, client_ip")},
previous AS (
    SELECT day_no + 1 AS day_no, client_ip, start_ms, end_ms AS old_end_ms, hit_count AS old_hit_count
    FROM sessions)
SELECT day AS delivery_date, client_ip, start_ms,
       CASE WHEN old_end_ms IS NULL THEN 'insert' WHEN end_ms IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       coalesce(end_ms, old_end_ms) AS end_ms, coalesce(hit_count, old_hit_count) AS hit_count
FROM sessions FULL JOIN previous USING (day_no, client_ip, start_ms) JOIN days USING (day_no)
WHERE sessions.hit_count IS DISTINCT FROM old_hit_count"""

REFRESH_CLIENT_RANKING_SQL = f"""
WITH {_OLD_AND_NEW_SESSIONS_CTE}, {ranking_cte("old_sessions", "earlier")}, {ranking_cte()}
SELECT client_ip, earlier.total_session_ms AS old_total_ms, earlier.rank_no AS old_rank_no,
       ranking.total_session_ms, ranking.rank_no
FROM ranking LEFT JOIN earlier USING (client_ip)"""
