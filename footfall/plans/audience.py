"""Audience reports: active visitor counts, cohort retention and identity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import utc_date
from footfall.functions.urls import query_parameter, query_parameter_sql
from footfall.operators.engagement import client_totals, ranking_cte
from footfall.operators.graphs import connected_components
from footfall.operators.joins import look_up
from footfall.operators.sessions import sessionize
from footfall.plans.sessions import REQUEST_SESSIONS_CTE
from footfall.sources.requests import REQUEST_HITS_CTE, read_hits
from footfall.storage.scratch import materialize, output_path, write_and_read

WEEK_DAYS = 7

# 2^15 registers: at most 32 KiB per sketch, and a standard error of 0.6%.
_SKETCH_BITS = 15


def active_clients(hits: DataFrame) -> DataFrame:
    """Compute exact counts of daily, new and rolling seven-day active clients.

    Each active day is carried forward only until the client's next active day, covering at most seven days. This
    counts a client once per rolling window without a distinct aggregation over each window.
    """
    client_window = Window.partitionBy("client_ip").orderBy("day")
    days_covered = F.least(
        F.datediff(F.lead("day").over(client_window), "day"), F.lit(WEEK_DAYS)
    )
    is_active = F.col("offset") == 0
    return (
        hits.groupBy("client_ip", utc_date("time_ms").alias("day"))
        .count()
        .withColumns(
            {
                "is_new": F.lag("day").over(client_window).isNull(),
                "days_covered": days_covered,
            }
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .groupBy(F.date_add("day", "offset").alias("log_date"))
        .agg(
            F.sum(F.when(is_active, F.col("count"))).alias("hit_count"),
            F.count_if(is_active).alias("active_clients"),
            F.count_if(is_active & F.col("is_new")).alias("new_clients"),
            F.count("*").alias("clients_7d"),
        )
        .filter(F.col("active_clients") > 0)
    )


def build_daily_sketches(hits: DataFrame) -> DataFrame:
    """Compute the hit count and mergeable HyperLogLog sketches of clients and URLs for each UTC date."""
    return hits.groupBy(utc_date("time_ms").alias("log_date")).agg(
        F.count("*").alias("hit_count"),
        F.hll_sketch_agg("client_ip", _SKETCH_BITS).alias("clients"),
        F.hll_sketch_agg("url", _SKETCH_BITS).alias("urls"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct counts using only the output of `build_daily_sketches`."""

    def current_day_value(column: str) -> Column:
        return F.when(F.col("offset") == 0, F.col(column))

    def estimate_cardinality(sketch: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        sketches.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1)))
        )
        .groupBy(F.date_add("log_date", "offset").alias("log_date"))
        .agg(
            F.sum(current_day_value("hit_count")).alias("hit_count"),
            estimate_cardinality(current_day_value("clients")).alias("clients_1d"),
            estimate_cardinality(current_day_value("urls")).alias("urls_1d"),
            estimate_cardinality("clients").alias("clients_7d"),
            estimate_cardinality("urls").alias("urls_7d"),
        )
        .filter(F.isnotnull("hit_count"))
    )


def compute_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Group clients into cohorts by first session date, and count those who start a session on each later day."""
    cohort_date = F.min("day").over(Window.partitionBy("client_ip"))
    # Every member is active on the first day, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_date"))
    return (
        sessions.groupBy("client_ip", utc_date("start_ms").alias("day"))
        .count()
        .withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
        .agg(
            F.count("*").alias("active_clients"), F.sum("count").alias("session_count")
        )
        .select(
            "cohort_date",
            "day_offset",
            cohort_size.alias("cohort_size"),
            "active_clients",
            "session_count",
        )
        .withColumn("retention_share", F.col("active_clients") / F.col("cohort_size"))
    )


def resolve_visitor_identities(
    hits: DataFrame, token_parameter: str = "vid"
) -> DataFrame:
    """Group IP addresses linked transitively by shared visitor tokens, and sum each group's session time.

    Each IP is linked only to the minimum IP for its token, so widely shared tokens avoid a quadratic edge count.
    """
    tokens = hits.select(
        "client_ip", query_parameter("url", token_parameter).alias("token")
    )
    client_tokens = materialize(tokens.dropna().distinct())
    min_ip_by_token = client_tokens.groupBy("token").agg(
        F.min("client_ip").alias("target")
    )
    edges = look_up(client_tokens, min_ip_by_token, "token").select(
        F.col("client_ip").alias("source"), "target"
    )
    clients = materialize(
        client_totals(sessionize(hits))
        .join(
            connected_components(edges).toDF("client_ip", "component"),
            "client_ip",
            "left",
        )
        .select(
            "client_ip",
            "total_session_ms",
            F.coalesce("component", "client_ip").alias("component"),
        )
    )
    group_totals = clients.groupBy("component").agg(
        F.min("client_ip").alias("group_ip"),
        F.count("*").alias("group_size"),
        F.sum("total_session_ms").alias("group_session_ms"),
    )
    return look_up(clients, group_totals, "component").drop(
        "component", "total_session_ms"
    )


def daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, new and rolling seven-day active clients exactly."""
    return active_clients(read_hits(spark, data_dir))


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily and rolling seven-day distinct clients and URLs."""
    sketches = write_and_read(
        build_daily_sketches(read_hits(spark, data_dir)), output_path(spark, output)
    )
    return estimate_distinct_counts(sketches)


def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for client cohorts defined by first session date."""
    return compute_cohort_retention(sessionize(read_hits(spark, data_dir)))


def stitch_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses that belong to the same visitor."""
    return resolve_visitor_identities(read_hits(spark, data_dir))


DAILY_ACTIVE_CLIENTS_SQL = f"""
WITH {REQUEST_HITS_CTE},
visits AS (
    SELECT client_ip, log_date, count(*) AS hits, log_date = min(log_date) OVER (PARTITION BY client_ip) AS is_new
    FROM request_hits GROUP BY client_ip, log_date)
SELECT log_date, CAST(sum(hits) AS BIGINT) AS hit_count, count(*) AS active_clients,
       count(*) FILTER (is_new) AS new_clients,
       (SELECT count(DISTINCT w.client_ip) FROM visits w WHERE visits.log_date - w.log_date BETWEEN 0 AND 6)
           AS clients_7d
FROM visits GROUP BY log_date"""

CLIENT_RETENTION_COHORTS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
members AS (
    SELECT client_ip, min(session_date) AS cohort_date, count(*) OVER (PARTITION BY min(session_date)) AS cohort_size
    FROM sessions GROUP BY client_ip)
SELECT cohort_date, CAST(session_date - cohort_date AS INT) AS day_offset, cohort_size,
       count(DISTINCT client_ip) AS active_clients, count(*) AS session_count,
       count(DISTINCT client_ip) / cohort_size AS retention_share
FROM sessions JOIN members USING (client_ip) GROUP BY 1, 2, 3"""

STITCH_VISITORS_SQL = f"""
WITH RECURSIVE {REQUEST_SESSIONS_CTE}, {ranking_cte()},
holders AS (SELECT DISTINCT client_ip, {query_parameter_sql("vid")} AS token FROM request_hits),
links AS MATERIALIZED (
    SELECT DISTINCT a.client_ip AS member, b.client_ip AS other FROM holders a JOIN holders b USING (token)),
linked (client_ip, member) AS (
    SELECT client_ip, client_ip FROM ranking UNION SELECT client_ip, other FROM linked JOIN links USING (member))
SELECT linked.client_ip, min(member) AS group_ip, count(*) AS group_size,
       CAST(sum(total_session_ms) AS BIGINT) AS group_session_ms
FROM linked JOIN ranking ON ranking.client_ip = member GROUP BY linked.client_ip"""
