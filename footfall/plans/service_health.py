"""Load balancer and backend health reports. These include all requests, regardless of status code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR_MS, MINUTE_MS, floor_to, utc_date
from footfall.functions.statuses import is_server_error, is_success, status_class
from footfall.operators.percentiles import exact_percentiles
from footfall.sources.requests import REQUEST_HITS_CTE, read_requests
from footfall.storage.scratch import materialize, materialize_and_measure

WINDOW_MS = 5 * MINUTE_MS


def build_status_cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests, clients and bytes by day, load balancer and status class, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, which show '(all)'. Requests are pre-aggregated per
    client, so the cube's eightfold row expansion applies to those subtotals rather than to raw requests.
    """
    dimensions = ["day_label", "elb", "status_class"]
    per_client = requests.groupBy(
        utc_date("time_ms").alias("day"),
        "elb",
        status_class(F.col("elb_status_code")).alias("status_class"),
        "client_ip",
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(is_success()).alias("hits"),
        F.sum("received_bytes").alias("received"),
        F.sum("sent_bytes").alias("sent"),
    )
    cube = (
        per_client.withColumn("day_label", F.col("day").cast("string"))
        .cube(*dimensions)
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("hits").alias("hit_count"),
            F.count_distinct("client_ip").alias("client_count"),
            F.zeroifnull(F.sum("received")).alias("received_bytes"),
            F.zeroifnull(F.sum("sent")).alias("sent_bytes"),
            F.grouping_id().cast("int").alias("rolled_up"),
        )
    )
    return cube.select("rolled_up", *cube.columns[:-1]).fillna("(all)", dimensions)


def compute_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of each backend's processing time. Timeouts are logged as -1."""
    keys = ["log_date", "backend_ip"]
    seconds = F.col("seconds")
    count = F.col("count")
    latencies = requests.withColumns(
        {"log_date": utc_date("time_ms"), "seconds": F.col("backend_processing_time")}
    )
    histogram = materialize(latencies.groupBy(*keys, "seconds").count())
    is_valid_latency = (seconds >= 0) & (seconds < float("inf"))
    totals = histogram.groupBy(*keys).agg(
        F.sum(count).alias("request_count"),
        F.sum(F.when(seconds == -1, count).otherwise(0)).alias("timeout_count"),
        F.sum(F.when(is_valid_latency, count).otherwise(0)).alias("timed_count"),
        F.max(F.when(is_valid_latency, seconds)).alias("max_seconds"),
    )
    percentile_levels = {f"p{level}_seconds": level for level in (50, 95, 99)}
    percentiles = exact_percentiles(
        histogram.filter(is_valid_latency), keys, "seconds", percentile_levels
    )
    return totals.join(percentiles, keys, "left").select(
        *totals.columns[:-1], *percentile_levels, "max_seconds"
    )


def find_error_episodes(
    requests: DataFrame, min_errors: int = 2, min_error_percent: int = 20
) -> DataFrame:
    """Find maximal runs of consecutive five-minute windows in which a backend reached both server error thresholds."""
    window_keys = ["backend_ip", "window"]
    # Non-error requests aggregate to one row per window; errors are also grouped by client.
    failed_client = F.when(is_server_error(), F.col("client_ip")).alias("failed_client")
    counts = materialize(
        requests.groupBy(
            "backend_ip", floor_to("time_ms", WINDOW_MS).alias("window"), failed_client
        ).count()
    )
    error_count = F.sum(F.when(F.isnotnull("failed_client"), F.col("count")))
    is_unhealthy = (error_count >= min_errors) & (
        100 * error_count >= min_error_percent * F.sum("count")
    )
    # Gaps and islands: window start minus row_number * WINDOW_MS is constant across consecutive windows.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("backend_ip").orderBy("window"))
        .cast("long")
    )
    unhealthy_windows = (
        counts.groupBy(*window_keys)
        .agg(is_unhealthy.alias("is_bad"))
        .filter("is_bad")
        .select(
            *window_keys, (F.col("window") - row_number * WINDOW_MS).alias("episode")
        )
    )
    return (
        counts.join(unhealthy_windows, window_keys)
        .groupBy("backend_ip", "episode")
        .agg(
            F.timestamp_millis(F.min("window")).alias("episode_start"),
            F.timestamp_millis(F.max("window") + WINDOW_MS).alias("episode_end"),
            F.sum("count").alias("request_count"),
            error_count.alias("error_count"),
            F.count_distinct("failed_client").alias("affected_clients"),
        )
        .drop("episode")
    )


def detect_load_spikes(
    requests: DataFrame, min_requests: int = 10, factor: int = 3
) -> DataFrame:
    """Find five-minute windows where a load balancer's traffic exceeds ``factor`` times its prior-hour mean."""
    top_client = F.min(F.struct(-F.col("count"), "client_ip"))
    prior_hour = (
        Window.partitionBy("elb").orderBy("window_start").rangeBetween(-HOUR_MS, -1)
    )
    request_count = F.col("request_count")
    return (
        requests.groupBy(
            "elb", floor_to("time_ms", WINDOW_MS).alias("window_start"), "client_ip"
        )
        .count()
        .groupBy("elb", "window_start")
        .agg(
            F.sum("count").alias("request_count"),
            F.count("*").alias("client_count"),
            top_client.client_ip.alias("top_client_ip"),
            F.max("count").alias("top_client_requests"),
        )
        .withColumn(
            "prior_hour_count", F.zeroifnull(F.sum(request_count).over(prior_hour))
        )
        .filter(
            (request_count >= min_requests)
            & (
                request_count * (HOUR_MS // WINDOW_MS)
                > factor * F.col("prior_hour_count")
            )
        )
        .select(
            "elb",
            F.timestamp_millis("window_start").alias("window_start"),
            "request_count",
            "prior_hour_count",
            "client_count",
            "top_client_ip",
            "top_client_requests",
        )
    )


def summarize_tls_usage(requests: DataFrame) -> DataFrame:
    """Count requests and clients per TLS protocol and cipher pair, along with the clients that use only that pair.

    Requests are pre-aggregated, so each client's window partition has one row per pair regardless of traffic volume.
    """
    tls_cols = ["ssl_protocol", "ssl_cipher"]
    usage, metrics = materialize_and_measure(
        requests.fillna("-", tls_cols)
        .groupBy("client_ip", *tls_cols)
        .count()
        .withColumn(
            "is_only_pair", F.count("*").over(Window.partitionBy("client_ip")) == 1
        )
        .groupBy(*tls_cols)
        .agg(
            F.sum("count").alias("request_count"),
            F.count("*").alias("client_count"),
            F.count_if("is_only_pair").alias("dependent_clients"),
        ),
        requests=F.sum("request_count"),
    )
    request_share = (F.col("request_count") / F.lit(metrics["requests"])).alias(
        "request_share"
    )
    return usage.select(
        *tls_cols, "request_count", request_share, "client_count", "dependent_clients"
    )


def traffic_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all traffic, including how many requests pass the success filter."""
    return build_status_cube(read_requests(spark, data_dir))


def backend_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency percentiles and timeout counts per backend."""
    return compute_latency_percentiles(read_requests(spark, data_dir))


def backend_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each backend's error episodes and the number of affected clients."""
    return find_error_episodes(read_requests(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic spikes and identify the client with the most requests in each."""
    return detect_load_spikes(read_requests(spark, data_dir))


def tls_dependent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many clients would lose access if a TLS protocol or cipher were disabled."""
    return summarize_tls_usage(read_requests(spark, data_dir))


TRAFFIC_STATUS_SUMMARY_SQL = f"""
WITH {REQUEST_HITS_CTE},
classed AS (
    SELECT * EXCLUDE (elb), elb AS balancer,
           if(elb_status_code BETWEEN 100 AND 599, (elb_status_code // 100) || 'xx', 'other') AS kind
    FROM timed)
SELECT CAST(grouping(log_date, balancer, kind) AS INT) AS rolled_up,
       coalesce(CAST(log_date AS VARCHAR), '(all)') AS day_label, coalesce(balancer, '(all)') AS elb,
       coalesce(kind, '(all)') AS status_class, count(*) AS request_count,
       count(*) FILTER (elb_status_code = 200 AND backend_status_code = 200) AS hit_count,
       count(DISTINCT client_ip) AS client_count,
       CAST(coalesce(sum(received_bytes), 0) AS BIGINT) AS received_bytes,
       CAST(coalesce(sum(sent_bytes), 0) AS BIGINT) AS sent_bytes
FROM classed GROUP BY CUBE (log_date, balancer, kind) HAVING count(*) > 0"""

BACKEND_LATENCY_PERCENTILES_SQL = f"""
WITH {REQUEST_HITS_CTE},
days AS (
    SELECT log_date, backend_ip, count(*) AS request_count, count(*) FILTER (t = -1) AS timeout_count,
           count(*) FILTER (t >= 0 AND isfinite(t)) AS timed_count,
           list(t ORDER BY t) FILTER (t >= 0 AND isfinite(t)) AS times
    FROM (SELECT *, backend_processing_time AS t FROM timed) GROUP BY log_date, backend_ip)
SELECT * EXCLUDE (times), times[(50 * timed_count + 99) // 100] AS p50_seconds,
       times[(95 * timed_count + 99) // 100] AS p95_seconds, times[(99 * timed_count + 99) // 100] AS p99_seconds,
       times[-1] AS max_seconds
FROM days"""

BACKEND_ERROR_EPISODES_SQL = f"""
WITH {REQUEST_HITS_CTE},
marked AS (
    SELECT *, time_ms // 300000 AS w, elb_status_code // 100 = 5 OR backend_status_code // 100 = 5 AS failed
    FROM timed),
bad AS (
    SELECT backend_ip, w, w - lag(w) OVER (PARTITION BY backend_ip ORDER BY w) AS distance FROM marked
    GROUP BY backend_ip, w HAVING count(*) FILTER (failed) >= greatest(2, count(*) / 5)),
runs AS (SELECT *, count(*) FILTER (distance > 1) OVER (PARTITION BY backend_ip ORDER BY w) AS run FROM bad)
SELECT backend_ip, make_timestamp(300000000 * min(w)) AS episode_start,
       make_timestamp(300000000 * (max(w) + 1)) AS episode_end, count(*) AS request_count,
       count(*) FILTER (failed) AS error_count, count(DISTINCT client_ip) FILTER (failed) AS affected_clients
FROM runs JOIN marked USING (backend_ip, w) GROUP BY backend_ip, run"""

TRAFFIC_SPIKES_SQL = f"""
WITH {REQUEST_HITS_CTE},
loads AS (
    SELECT elb, w, CAST(sum(n) AS BIGINT) AS request_count, count(*) AS client_count,
           first(client_ip ORDER BY n DESC, client_ip) AS top_client_ip, max(n) AS top_client_requests
    FROM (SELECT elb, time_ms // 300000 AS w, client_ip, count(*) AS n FROM timed GROUP BY ALL) GROUP BY elb, w),
compared AS (
    SELECT *, (SELECT CAST(coalesce(sum(p.request_count), 0) AS BIGINT) FROM loads p
               WHERE p.elb = loads.elb AND p.w BETWEEN loads.w - 12 AND loads.w - 1) AS prior_hour_count
    FROM loads)
SELECT * EXCLUDE (w), make_timestamp(300000000 * w) AS window_start
FROM compared WHERE request_count >= 10 AND 4 * request_count > prior_hour_count"""

TLS_DEPENDENT_CLIENTS_SQL = """
WITH used AS (
    SELECT client_ip, coalesce(ssl_protocol, '-') AS ssl_protocol, coalesce(ssl_cipher, '-') AS ssl_cipher
    FROM requests),
choices AS (SELECT client_ip, count(DISTINCT (ssl_protocol, ssl_cipher)) AS pairs FROM used GROUP BY client_ip)
SELECT ssl_protocol, ssl_cipher, count(*) AS request_count, count(*) / sum(count(*)) OVER () AS request_share,
       count(DISTINCT client_ip) AS client_count, count(DISTINCT client_ip) FILTER (pairs = 1) AS dependent_clients
FROM used JOIN choices USING (client_ip) GROUP BY ssl_protocol, ssl_cipher"""
