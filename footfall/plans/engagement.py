"""Client engagement metrics and rankings based on session time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from footfall.functions.clock import DAY_MS, intervals_between, utc_date, wall_clock_ms
from footfall.operators.engagement import (
    engagement_order,
    client_totals,
    rank_clients,
    ranking_cte,
)
from footfall.operators.ip_ranges import find_narrowest_block
from footfall.operators.ranking import top_per_group, with_rank
from footfall.operators.sessions import SESSION_GAP_MS, sessionize, sessions_cte
from footfall.plans.sessions import REQUEST_SESSIONS_CTE
from footfall.sources.requests import read_hits
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize


def rank_event_keys(
    events: DataFrame, key: str, time: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Sessionize any event table and rank its keys by total session time.

    ``time`` names a timestamp column; TIMESTAMP_NTZ is read as UTC. Events with a null key or timestamp are dropped.
    """
    to_ms = (
        wall_clock_ms
        if isinstance(events.schema[time].dataType, TimestampNTZType)
        else F.unix_millis
    )
    hits = events.dropna(subset=[key, time]).select(key, to_ms(time).alias("time_ms"))
    totals = client_totals(sessionize(hits, [key], gap_ms), [key])
    return rank_clients(
        totals.withColumnRenamed("hit_count", "event_count").drop("last_hit_ms"), [key]
    )


def find_longest_sessions(sessions: DataFrame) -> DataFrame:
    """Return each client's longest session (earliest on ties), ranked by its duration and by total session time."""
    longest_session = F.min(F.struct(-F.col("duration_ms"), "start_ms", "hit_count"))
    clients = sessions.groupBy("client_ip").agg(
        F.max("duration_ms").alias("longest_session_ms"),
        longest_session.start_ms.alias("start_ms"),
        longest_session.hit_count.alias("hit_count"),
        F.sum("duration_ms").alias("total_session_ms"),
    )
    ranked_by_longest = with_rank(
        clients, [F.desc("longest_session_ms"), "client_ip"], "longest_rank_no"
    )
    return with_rank(ranked_by_longest, engagement_order(), "total_rank_no")


def rank_top_clients_per_day(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top clients by session time per UTC date. Sessions that cross midnight are split between dates."""
    day_start_ms = F.col("day")
    overlap_ms = F.least("end_ms", day_start_ms + DAY_MS) - F.greatest(
        "start_ms", day_start_ms
    )
    daily_engagement = (
        sessions.withColumn(
            "day", F.explode(intervals_between("start_ms", "end_ms", DAY_MS))
        )
        .filter(overlap_ms > 0)
        .groupBy("day", "client_ip")
        .agg(F.sum(overlap_ms).alias("engaged_ms"), F.count("*").alias("session_count"))
    )
    day_totals = daily_engagement.groupBy("day").agg(
        F.sum("engaged_ms").alias("day_ms")
    )
    top_clients = top_per_group(
        daily_engagement, ["day"], [F.desc("engaged_ms"), "client_ip"], top_n
    )
    return top_clients.join(day_totals, "day").select(
        utc_date(day_start_ms).alias("log_date"),
        "rank_no",
        "client_ip",
        "engaged_ms",
        "session_count",
        (F.col("engaged_ms") / F.col("day_ms")).alias("day_share"),
    )


def compute_ranking_deciles(ranking: DataFrame) -> DataFrame:
    """Aggregate the result of `rank_clients` by decile, with the cumulative share of session time."""
    decile = F.expr(f"int(10 * (rank_no - 1) div {max(ranking.count(), 1)}) + 1")
    deciles = ranking.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("client_count"),
        F.sum("hit_count").alias("hit_count"),
        F.sum("total_session_ms").alias("total_session_ms"),
        F.min("total_session_ms").alias("min_total_ms"),
        F.max("total_session_ms").alias("max_total_ms"),
    )
    # Unpartitioned windows are safe here: there are at most ten rows.
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_ms = F.sum("total_session_ms")
    return deciles.withColumn(
        "cumulative_share",
        F.try_divide(total_ms.over(cumulative_window), total_ms.over(full_window)),
    )


def aggregate_sessions_by_network(
    sessions: DataFrame, ip_blocks: DataFrame
) -> DataFrame:
    """Aggregate sessions by the owner of the narrowest IP block containing each client, or '(unknown)'."""
    metric_columns = ["session_count", "hit_count", "total_session_ms"]
    clients = materialize(client_totals(sessions).select("client_ip", *metric_columns))
    return (
        clients.join(find_narrowest_block(clients, ip_blocks), "client_ip", "left")
        .fillna({"network_name": "(unknown)"})
        .groupBy("network_name")
        .agg(
            F.count("*").alias("client_count"),
            *(F.sum(name).alias(name) for name in metric_columns),
        )
    )


def events_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the users in the ``events`` table. Error events are excluded, like failed requests in an access log."""
    events = read_table(spark, data_dir, "events").filter(
        ~F.col("event_type").eqNullSafe("error")
    )
    return rank_event_keys(events, key="user_id", time="ts")


def longest_session_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients both by their longest session and by total session time."""
    return find_longest_sessions(sessionize(read_hits(spark, data_dir)))


def daily_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten most engaged clients."""
    return rank_top_clients_per_day(sessionize(read_hits(spark, data_dir)))


def engagement_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of session time across client deciles."""
    totals = client_totals(sessionize(read_hits(spark, data_dir)))
    return compute_ranking_deciles(
        rank_clients(totals.select("client_ip", "hit_count", "total_session_ms"))
    )


def engagement_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions and session time by the network that owns each IP address."""
    return aggregate_sessions_by_network(
        sessionize(read_hits(spark, data_dir)), read_table(spark, data_dir, "ip_blocks")
    )


EVENTS_ENGAGEMENT_SQL = f"""
WITH kept AS (
    SELECT user_id, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS time_ms FROM events
    WHERE event_type IS DISTINCT FROM 'error' AND user_id IS NOT NULL AND ts IS NOT NULL),
{sessions_cte("kept", keys="user_id")}, {ranking_cte(key="user_id")}
SELECT user_id, hit_count AS event_count, session_count, total_session_ms, longest_session_ms, rank_no
FROM ranking"""

LONGEST_SESSION_PER_CLIENT_SQL = f"""
WITH {REQUEST_SESSIONS_CTE}, {ranking_cte()},
longest AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY duration_ms DESC, start_ms) = 1)
SELECT client_ip, longest_session_ms, start_ms, longest.hit_count, total_session_ms,
       row_number() OVER (ORDER BY duration_ms DESC, client_ip) AS longest_rank_no, rank_no AS total_rank_no
FROM longest JOIN ranking USING (client_ip)"""

DAILY_TOP_CLIENTS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
days AS (SELECT *, 86400000 * unnest(range(start_ms // 86400000, end_ms // 86400000 + 1)) AS day_ms FROM sessions),
shares AS (SELECT *, least(end_ms, day_ms + 86400000) - greatest(start_ms, day_ms) AS share_ms FROM days),
engaged AS (
    SELECT CAST(make_timestamp(1000 * day_ms) AS DATE) AS log_date, client_ip,
           CAST(sum(share_ms) AS BIGINT) AS engaged_ms, count(*) AS session_count
    FROM shares WHERE share_ms > 0 GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY engaged_ms DESC, client_ip) AS INT) AS rank_no,
       engaged_ms / sum(engaged_ms) OVER (PARTITION BY log_date) AS day_share
FROM engaged QUALIFY rank_no <= 10"""

ENGAGEMENT_DECILES_SQL = f"""
WITH {REQUEST_SESSIONS_CTE}, {ranking_cte()},
deciles AS (
    SELECT decile, count(*) AS client_count, CAST(sum(hit_count) AS BIGINT) AS hit_count,
           CAST(sum(total_session_ms) AS BIGINT) AS total_session_ms, min(total_session_ms) AS min_total_ms,
           max(total_session_ms) AS max_total_ms
    FROM (SELECT *, CAST(10 * (rank_no - 1) // count(*) OVER () + 1 AS INT) AS decile FROM ranking)
    GROUP BY decile)
SELECT *, sum(total_session_ms) OVER (ORDER BY decile) / nullif(sum(total_session_ms) OVER (), 0)
          AS cumulative_share
FROM deciles"""

ENGAGEMENT_BY_NETWORK_SQL = rf"""
WITH {REQUEST_SESSIONS_CTE}, {ranking_cte()},
dotted AS (
    SELECT client_ip, TRY_CAST(string_split(client_ip, '.') AS BIGINT[]) AS o FROM ranking
    WHERE regexp_full_match(client_ip, '\d{{1,3}}(\.\d{{1,3}}){{3}}')),
owners AS (
    SELECT client_ip, first(network_name ORDER BY last_ip - first_ip, block_id) AS owner_name
    FROM dotted JOIN ip_blocks ON ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] BETWEEN first_ip AND last_ip
    WHERE list_max(o) <= 255 GROUP BY client_ip)
SELECT coalesce(owner_name, '(unknown)') AS network_name, count(*) AS client_count,
       CAST(sum(session_count) AS BIGINT) AS session_count, CAST(sum(hit_count) AS BIGINT) AS hit_count,
       CAST(sum(total_session_ms) AS BIGINT) AS total_session_ms
FROM ranking LEFT JOIN owners USING (client_ip) GROUP BY 1"""
