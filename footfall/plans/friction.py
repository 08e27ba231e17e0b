"""Visitor drop-off analysis: slow responses, broken links and abandoned carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import DAY_MS, HOUR_MS, SECOND_MS, floor_to
from footfall.functions.statuses import is_success
from footfall.functions.urls import (
    ASSET_EXTENSIONS,
    CART_SUFFIX,
    CHECKOUT_SUFFIX,
    is_confirmation,
    classify_page,
)
from footfall.operators.as_of import join_as_of
from footfall.operators.joins import look_up
from footfall.operators.sessions import CLIENT_KEYS, SESSION_GAP_MS, sessionize
from footfall.plans.sessions import REQUEST_SESSIONS_CTE
from footfall.sources.requests import REQUEST_HITS_CTE, read_hits, read_requests
from footfall.storage.scratch import materialize


def compute_exit_rates_by_latency(hits: DataFrame) -> DataFrame:
    """Compute the session exit rate per bucket of backend processing time.

    Each session has one exit: its last hit by ``ts``, then ``url``, then latency. Buckets start at 0 and at powers
    of two milliseconds. Hits without a valid latency are excluded.
    """
    latency_ms = F.col("backend_processing_time") * SECOND_MS
    bucket = F.when(
        latency_ms >= 1, F.pow(F.lit(2), F.floor(F.log2(latency_ms)))
    ).otherwise(0.0)
    hits = hits.withColumn(
        "latency_from_ms",
        F.when((latency_ms >= 0) & (latency_ms < float("inf")), bucket),
    )
    sessions = sessionize(
        hits, measures={"last_hit": (F.max, F.struct("ts", "url", "latency_from_ms"))}
    )
    exit_counts = sessions.groupBy("last_hit.latency_from_ms").agg(
        F.count("*").alias("exit_count")
    )
    return (
        hits.dropna(subset="latency_from_ms")
        .groupBy("latency_from_ms")
        .agg(F.count("*").alias("hit_count"))
        .join(exit_counts, "latency_from_ms", "left")
        .fillna({"exit_count": 0})
        .withColumn("exit_rate", F.col("exit_count") / F.col("hit_count"))
    )


def find_broken_links(requests: DataFrame) -> DataFrame:
    """Count 404 responses by missing page and inferred referrer.

    The log has no referrer, so it is inferred from the client's latest strictly earlier hit within one session gap.
    Assets and API calls are ignored, as they contain no links. Unmatched 404s, typical of scanners, are dropped.
    """
    event_keys = [*CLIENT_KEYS, "time_us"]
    gap_us = SESSION_GAP_MS * 1000
    requests = requests.withColumn("time_us", F.unix_micros("ts"))
    bucket = floor_to("time_us", gap_us)
    not_found = materialize(
        requests.filter("elb_status_code = 404").groupBy(*event_keys, "page").count()
    )
    # Only hits in the same time bucket as a 404, or the previous one, can be within the join tolerance.
    buckets = F.explode(F.array(bucket, bucket - gap_us)).alias("slot")
    views = requests.filter(
        is_success() & ~classify_page(F.col("page")).isin("asset", "api")
    ).withColumn("slot", bucket)
    candidates = materialize(
        look_up(
            views,
            not_found.select(*CLIENT_KEYS, buckets).distinct(),
            [*CLIENT_KEYS, "slot"],
            "semi",
        )
        .groupBy(*event_keys)
        .agg(F.min("page").alias("page"))
    )
    return (
        join_as_of(
            not_found,
            candidates,
            CLIENT_KEYS,
            "time_us",
            tolerance=gap_us,
            slice_width=gap_us,
            allow_equal=False,
        )
        .filter(F.isnotnull("match"))
        .groupBy(
            F.col("match.page").alias("from_page"), F.col("page").alias("missing_page")
        )
        .agg(
            F.sum("count").alias("request_count"),
            F.count_distinct("client_ip").alias("client_count"),
        )
    )


def find_abandoned_carts(hits: DataFrame, recovery_ms: int = 7 * DAY_MS) -> DataFrame:
    """Find sessions with no order after their last cart hit, and the client's next order within ``recovery_ms``."""
    page, time_ms = F.col("page"), F.col("time_ms")
    stages = {
        "cart_ms": page.endswith(CART_SUFFIX),
        "checkout_ms": page.endswith(CHECKOUT_SUFFIX),
        "order_ms": is_confirmation(page),
    }
    sessions = sessionize(
        hits,
        measures={
            name: (F.max, F.when(stage, time_ms)) for name, stage in stages.items()
        },
    )
    cart_ms = F.col("cart_ms")
    abandoned = sessions.filter(
        cart_ms.isNotNull() & (F.isnull("order_ms") | (F.col("order_ms") < cart_ms))
    ).select(
        *CLIENT_KEYS,
        "start_ms",
        F.col("end_ms").alias("time_ms"),
        F.coalesce(F.col("checkout_ms") >= cart_ms, F.lit(False)).alias(
            "reached_checkout"
        ),
    )
    orders = hits.filter(is_confirmation(page)).select(*CLIENT_KEYS, time_ms).distinct()
    with_next_order = join_as_of(
        materialize(abandoned),
        orders,
        CLIENT_KEYS,
        "time_ms",
        tolerance=recovery_ms,
        slice_width=HOUR_MS,
        forward=True,
    )
    return with_next_order.select(
        *CLIENT_KEYS,
        "start_ms",
        time_ms.alias("end_ms"),
        "reached_checkout",
        F.col("match.time_ms").alias("ordered_ms"),
    )


def slow_response_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session exit rates by backend latency."""
    return compute_exit_rates_by_latency(read_hits(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that lead visitors to a 404."""
    return find_broken_links(read_requests(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions with an abandoned cart, and whether the client ordered within seven days."""
    return find_abandoned_carts(read_hits(spark, data_dir))


SLOW_RESPONSE_EXITS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
bucketed AS (
    SELECT *, CASE WHEN NOT isfinite(ms) THEN NULL WHEN ms >= 1 THEN pow(2, floor(log2(ms))) WHEN ms >= 0 THEN 0 END
                  AS latency_from_ms
    FROM (SELECT *, backend_processing_time * 1000 AS ms FROM session_hits)),
answered AS (
    SELECT latency_from_ms, row_number() OVER backwards = 1 AS is_exit FROM bucketed
    WINDOW backwards AS (PARTITION BY client_ip, session_id ORDER BY ts DESC, url DESC, latency_from_ms DESC))
SELECT latency_from_ms, count(*) AS hit_count, count(*) FILTER (is_exit) AS exit_count,
       count(*) FILTER (is_exit) / count(*) AS exit_rate
FROM answered WHERE latency_from_ms IS NOT NULL GROUP BY 1"""

BROKEN_LINKS_SQL = f"""
WITH {REQUEST_HITS_CTE},
views AS (
    SELECT client_ip, epoch_us(ts) AS us, min(page) AS page FROM request_hits
    WHERE split_part(page, '.', -1) NOT IN {ASSET_EXTENSIONS} AND page NOT LIKE '%/api/%' GROUP BY ALL)
SELECT h.page AS from_page, m.page AS missing_page, count(*) AS request_count,
       count(DISTINCT m.client_ip) AS client_count
FROM timed m ASOF JOIN views h ON m.client_ip = h.client_ip AND epoch_us(m.ts) > h.us
WHERE m.elb_status_code = 404 AND epoch_us(m.ts) - h.us <= 900000000 GROUP BY 1, 2"""

ABANDONED_CARTS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
carts AS (
    SELECT client_ip, min(time_ms) AS start_ms, max(time_ms) AS end_ms,
           max(time_ms) FILTER (page LIKE '%/cart') AS cart_ms,
           max(time_ms) FILTER (page LIKE '%/checkout') AS checkout_ms,
           max(time_ms) FILTER (page LIKE '%/checkout/thanks') AS order_ms
    FROM session_hits GROUP BY client_ip, session_id)
SELECT client_ip, start_ms, end_ms, coalesce(checkout_ms >= cart_ms, false) AS reached_checkout,
       (SELECT min(time_ms) FROM request_hits h
        WHERE h.client_ip = carts.client_ip AND page LIKE '%/checkout/thanks'
          AND time_ms - end_ms BETWEEN 0 AND 604800000) AS ordered_ms
FROM carts WHERE cart_ms > coalesce(order_ms, cart_ms - 1)"""
