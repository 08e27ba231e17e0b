"""Streaming jobs for site monitoring: traffic per load balancer, retries after errors, and trending pages."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import (
    HOUR_MS,
    date_partition,
    floor_to,
    hour_partition,
    intervals_between,
)
from footfall.functions.statuses import STATUS_COLUMNS, is_server_error, is_success
from footfall.operators.as_of import join_as_of
from footfall.operators.ranking import top_per_group
from footfall.sources.requests import REQUEST_HITS_CTE, with_time_and_page
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize, materialize_and_measure
from footfall.storage.store import Batch, Table
from footfall.streaming.runner import (
    read_table_stream,
    replay,
    state_partitions,
    write_to_store,
)

TRAFFIC_WINDOW_SECONDS = 300
RETRY_WITHIN_US = 60_000_000
TRENDING_COUNT = 5

_TRAFFIC_STATE_PARTITIONS = 4
_RETRY_KEYS = ["client_ip", "url"]

TRAFFIC_WINDOWS = Table(
    "traffic_windows",
    """elb string, window_start timestamp, request_count bigint, hit_count bigint, error_count bigint,
    sent_bytes bigint, requests_per_second double""",
    partition=lambda: date_partition(F.unix_millis("window_start")),
)
SUCCESSES = Table(
    "successes",
    "client_ip string, url string, ts timestamp",
    partition=lambda: hour_partition(F.unix_millis("ts")),
)
# Staging table for a batch's failures while its successes are written. Failures are published only in `RETRIES`.
_NEW_FAILURES = Table("new_failures", SUCCESSES.schema)
RETRIES = Table(
    "retries",
    "client_ip string, url string, failed_at timestamp, retried_at timestamp, wait_us bigint",
    partition=lambda: date_partition(F.unix_millis("failed_at")),
)
PAGE_VISITS = Table(
    "page_visits",
    "hour_start timestamp, page string, client_ip string, hits bigint",
    partition=lambda: date_partition(F.unix_millis("hour_start")),
)
TRENDING_PAGES = Table(
    "trending_pages",
    "hour_start timestamp, rank_no int, page string, client_count bigint, hit_count bigint",
    partition=PAGE_VISITS.partition,
)


def start_traffic_windows(
    spark: SparkSession, inbox: str, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `TRAFFIC_WINDOWS` with five-minute windows that slide by one minute.

    There is no watermark, so late rows are never dropped. State grows by only one row per load balancer per minute.
    """
    window = F.window("ts", f"{TRAFFIC_WINDOW_SECONDS} seconds", "1 minute")
    windows = (
        read_table_stream(spark, inbox, "requests")
        .groupBy("elb", window)
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_success()).alias("hit_count"),
            F.count_if(is_server_error()).alias("error_count"),
            F.zeroifnull(F.sum("sent_bytes")).alias("sent_bytes"),
            (F.count("*") / TRAFFIC_WINDOW_SECONDS).alias("requests_per_second"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    with state_partitions(spark, _TRAFFIC_STATE_PARTITIONS):
        return write_to_store(
            windows.drop("window"),
            store_path,
            _upsert_windows,
            every,
            output_mode="update",
        )


def _upsert_windows(batch: Batch, updates: DataFrame) -> None:
    updates, metrics = materialize_and_measure(
        updates, days=F.collect_set(TRAFFIC_WINDOWS.partition_key())
    )
    unchanged = batch.store.read(TRAFFIC_WINDOWS, metrics["days"]).join(
        updates, ["elb", "window_start"], "anti"
    )
    batch.replace(TRAFFIC_WINDOWS, unchanged.unionByName(updates), metrics["days"])


def start_retry_matching(
    spark: SparkSession, inbox: str, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Update `RETRIES`, matching each 5xx to the client's first success on the same URL within a minute."""
    is_failure = F.col("elb_status_code").between(500, 599)
    requests = read_table_stream(spark, inbox, "requests").filter(
        is_failure | is_success()
    )
    attempts = requests.select("client_ip", "url", "ts", is_failure.alias("failed"))
    return write_to_store(attempts, store_path, _match_retries, every)


def _match_retries(batch: Batch, attempts: DataFrame) -> None:
    """Match failures to their retries, and upsert the results into `RETRIES`.

    A retry can arrive before its failure, so all successes are retained. A new failure is matched against the
    successes in the hour partitions covering it and the following minute. Stored failures in the batch's hours
    are matched again, and updated only if this finds a first or an earlier retry.
    """
    store = batch.store
    failure_keys = [*_RETRY_KEYS, "failed_at"]
    new_failures, hours = _store_successes(batch, attempts)
    new_successes = attempts.filter(~F.col("failed")).drop("failed")

    stored = store.read(
        RETRIES, {hour.partition("T")[0] for hour in hours["of_failures"]}
    )
    stored = stored.filter(
        hour_partition(F.unix_millis("failed_at")).isin(hours["of_failures"])
    )
    # Give unmatched stored failures a sentinel wait above the limit, so that null identifies new failures.
    known_wait = F.coalesce("wait_us", F.lit(RETRY_WITHIN_US + 1))
    failures = (
        stored.select(*failure_keys, known_wait.alias("known_wait_us"))
        .unionByName(new_failures.toDF(*failure_keys), allowMissingColumns=True)
        .groupBy(*failure_keys)
        .agg(F.min("known_wait_us").alias("known_wait_us"))
    )
    matched = _join_retries(
        materialize(failures),
        store.read(SUCCESSES, hours["of_successes"]).union(new_successes),
    )

    is_new = F.isnull("known_wait_us")
    is_earlier = F.col("wait_us") < F.col("known_wait_us")
    updates, metrics = materialize_and_measure(
        matched.filter(is_new | is_earlier),
        days=F.collect_set(F.when(is_earlier, RETRIES.partition_key())),
    )
    retries = updates.drop("known_wait_us")
    if metrics["days"]:
        retries = retries.unionByName(
            store.read(RETRIES, metrics["days"]).join(
                updates.filter(is_earlier), failure_keys, "anti"
            )
        )
    batch.replace(RETRIES, retries, metrics["days"])


def _store_successes(
    batch: Batch, attempts: DataFrame
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Append the successes to `SUCCESSES` and stage the failures in a single pass.

    Return the failures, along with the hour partitions to search for matching stored failures (``of_failures``)
    and stored successes (``of_successes``).
    """
    is_failure = F.col("failed")
    time_ms = F.unix_millis("ts")
    retry_window_ms = RETRY_WITHIN_US // 1000

    def collect_hours(offset_ms: int, condition: Column) -> Column:
        boundary_hours = F.col("hour"), hour_partition(time_ms + offset_ms)
        return F.array_union(
            *(F.collect_set(F.when(condition, hour)) for hour in boundary_hours)
        )

    observation = Observation()
    # Rebalance by hour first, or every task would write a file to every hour partition.
    rebalanced = attempts.withColumn("hour", SUCCESSES.partition_key()).hint(
        "rebalance", "hour"
    )
    rebalanced = rebalanced.observe(
        observation,
        collect_hours(-retry_window_ms, F.lit(True)).alias("of_failures"),
        collect_hours(retry_window_ms, is_failure).alias("of_successes"),
    )
    written = batch.distribute(
        rebalanced, {_NEW_FAILURES: is_failure, SUCCESSES: ~is_failure}
    )
    batch.clear(_NEW_FAILURES)
    return written[_NEW_FAILURES].rows, observation.get


def _join_retries(failures: DataFrame, successes: DataFrame) -> DataFrame:
    failed_us = F.unix_micros("failed_at")
    # Few successes follow a failure. Prefilter by join key and minute to avoid sorting the rest.
    minutes = F.explode(
        intervals_between(failed_us, failed_us + RETRY_WITHIN_US, RETRY_WITHIN_US)
    )
    candidate_retries = (
        successes.select(*_RETRY_KEYS, F.unix_micros("ts").alias("time_us"))
        .withColumn("minute", floor_to("time_us", RETRY_WITHIN_US))
        .join(
            failures.select(*_RETRY_KEYS, minutes.alias("minute")),
            [*_RETRY_KEYS, "minute"],
            "semi",
        )
        .drop("minute")
        .distinct()
    )
    # Materialize the candidates: the as-of join reads them twice, and would scan all successes each time.
    matched = join_as_of(
        failures.withColumn("time_us", failed_us),
        materialize(candidate_retries),
        _RETRY_KEYS,
        "time_us",
        tolerance=RETRY_WITHIN_US,
        slice_width=RETRY_WITHIN_US,
        forward=True,
        allow_equal=False,
    )
    retry_columns = {
        "retried_at": F.timestamp_micros("match.time_us"),
        "wait_us": F.col("match.time_us") - failed_us,
    }
    return matched.withColumns(retry_columns).drop("time_us", "match")


def start_trending_pages(
    spark: SparkSession, inbox: str, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `TRENDING_PAGES` with each hour's top pages by exact distinct client count."""
    hits = with_time_and_page(read_table_stream(spark, inbox, "requests")).filter(
        is_success()
    )
    hour = F.timestamp_millis(floor_to("time_ms", HOUR_MS)).alias("hour_start")
    return write_to_store(
        hits.select(hour, "page", "client_ip"), store_path, _rerank_changed_hours, every
    )


def _rerank_changed_hours(batch: Batch, hits: DataFrame) -> None:
    visits = hits.groupBy("hour_start", "page", "client_ip").agg(
        F.count("*").alias("hits")
    )
    added = batch.append(PAGE_VISITS, visits)
    # Safe to broadcast: at most 24 rows per date in the batch.
    changed_hours = F.broadcast(added.rows.select("hour_start").distinct())
    page_counts = (
        batch.store.read(PAGE_VISITS, added.partitions)
        .join(changed_hours, "hour_start", "semi")
        .unionByName(added.rows)
        .groupBy("hour_start", "page")
        .agg(
            F.count_distinct("client_ip").alias("client_count"),
            F.sum("hits").alias("hit_count"),
        )
    )
    sort_order = [F.desc("client_count"), F.desc("hit_count"), "page"]
    reranked = top_per_group(page_counts, ["hour_start"], sort_order, TRENDING_COUNT)
    unchanged = batch.store.read(TRENDING_PAGES, added.partitions).join(
        changed_hours, "hour_start", "anti"
    )
    batch.replace(TRENDING_PAGES, unchanged.unionByName(reranked), added.partitions)


def stream_traffic_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``requests``, and return the final sliding windows for each load balancer."""
    columns = ["ts", "elb", "sent_bytes", *STATUS_COLUMNS]
    store = replay(
        read_table(spark, data_dir, "requests"),
        start_traffic_windows,
        columns,
        output=output,
    )
    return store.read(TRAFFIC_WINDOWS)


def stream_retry_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``requests``, and return every server error with its matching retry, if any."""
    columns = ["ts", "client_ip", "url", *STATUS_COLUMNS]
    store = replay(
        read_table(spark, data_dir, "requests"),
        start_retry_matching,
        columns,
        output=output,
    )
    return store.read(RETRIES)


def stream_trending_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``requests``, and return each hour's five most visited pages."""
    columns = ["ts", "client_ip", "url", *STATUS_COLUMNS]
    store = replay(
        read_table(spark, data_dir, "requests"),
        start_trending_pages,
        columns,
        output=output,
    )
    return store.read(TRENDING_PAGES)


STREAM_TRAFFIC_WINDOWS_SQL = f"""
WITH {REQUEST_HITS_CTE}
SELECT elb, make_timestamp(60000000 * (time_ms // 60000 - back)) AS window_start, count(*) AS request_count,
       count(*) FILTER (elb_status_code = 200 AND backend_status_code = 200) AS hit_count,
       count(*) FILTER (elb_status_code // 100 = 5 OR backend_status_code // 100 = 5) AS error_count,
       CAST(coalesce(sum(sent_bytes), 0) AS BIGINT) AS sent_bytes, count(*) / 300 AS requests_per_second
FROM (SELECT *, unnest(range(5)) AS back FROM timed) GROUP BY 1, 2"""

STREAM_RETRY_MATCHES_SQL = f"""
WITH {REQUEST_HITS_CTE},
failures AS (SELECT DISTINCT client_ip, url, epoch_us(ts) AS us FROM requests WHERE elb_status_code // 100 = 5)
SELECT f.client_ip, f.url, make_timestamp(us) AS failed_at, make_timestamp(min(epoch_us(ts))) AS retried_at,
       min(epoch_us(ts)) - us AS wait_us
FROM failures f LEFT JOIN request_hits h
    ON h.client_ip = f.client_ip AND h.url = f.url AND epoch_us(ts) - us BETWEEN 1 AND 60000000
GROUP BY f.client_ip, f.url, us"""

STREAM_TRENDING_PAGES_SQL = f"""
WITH {REQUEST_HITS_CTE},
visited AS (
    SELECT make_timestamp(3600000000 * (time_ms // 3600000)) AS hour_start, page,
           count(DISTINCT client_ip) AS client_count, count(*) AS hit_count
    FROM request_hits GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER best AS INT) AS rank_no FROM visited
WINDOW best AS (PARTITION BY hour_start ORDER BY client_count DESC, hit_count DESC, page)
QUALIFY rank_no <= 5"""
