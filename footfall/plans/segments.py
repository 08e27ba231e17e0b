"""Traffic segmentation: browser breakdowns, period comparisons and segments with elevated error rates."""

from datetime import date
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import parse_user_agent
from footfall.functions.clock import hour_partition, midnight_ms
from footfall.functions.statuses import is_server_error
from footfall.functions.urls import is_confirmation
from footfall.operators.joins import look_up
from footfall.operators.sessions import sessionize
from footfall.plans.sessions import REQUEST_SESSIONS_CTE
from footfall.sources.requests import REQUEST_HITS_CTE, read_hits, read_requests
from footfall.storage.scratch import materialize, materialize_and_measure

ERROR_ATTRIBUTES = (
    "backend_ip",
    "hour",
    "http_method",
    "page",
    "ssl_protocol",
    "user_agent",
)

_SEGMENT_KEY = ["attribute_1", "value_1", "attribute_2", "value_2"]
_PERIODS = ("before", "after")
_Z_SCORE_95 = 1.96


def aggregate_sessions_by_browser(hits: DataFrame) -> DataFrame:
    """Aggregate sessions, clients, bounces and duration by device and browser, using each session's first user agent.

    User agents are parsed once per session, not once per hit.
    """
    first_hit = F.struct("ts", F.coalesce("user_agent", F.lit("")).alias("agent"))
    user_agent_cols = parse_user_agent(F.col("first_hit.agent"))
    return (
        sessionize(hits, measures={"first_hit": (F.min, first_hit)})
        .withColumns(user_agent_cols)
        .groupBy(*user_agent_cols)
        .agg(
            F.count("*").alias("session_count"),
            F.count_distinct("client_ip").alias("client_count"),
            F.count_if(F.col("hit_count") == 1).alias("bounce_count"),
            F.sum("duration_ms").alias("total_session_ms"),
        )
    )


def compute_period_changes(hits: DataFrame, divide: date) -> DataFrame:
    """Compare mean session metrics before and after ``divide``, with a 95% confidence interval for each change.

    Sessions from the same client are correlated, so standard errors are clustered by client.
    Returns no rows if either period has no sessions.
    """
    sessions = sessionize(
        hits, measures={"converted": (F.max, is_confirmation("page").cast("int"))}
    )
    metrics = {
        "duration_ms": F.col("duration_ms"),
        "hit_count": F.col("hit_count"),
        "bounce": (F.col("hit_count") == 1).cast("int"),
        "conversion": F.col("converted"),
    }
    is_before = F.col("start_ms") < midnight_ms(divide)
    period_sums = {
        f"{name}_{period}": F.sum(F.when(in_period, value).otherwise(0))
        for name, value in {"sessions": F.lit(1), **metrics}.items()
        for period, in_period in zip(_PERIODS, (is_before, ~is_before), strict=True)
    }
    per_client, totals = materialize_and_measure(
        sessions.groupBy("client_ip").agg(
            *(total.alias(name) for name, total in period_sums.items())
        ),
        **{name: F.zeroifnull(F.sum(name)) for name in period_sums},
    )
    sample_sizes = {period: totals[f"sessions_{period}"] for period in _PERIODS}

    def compare_metric(metric: str) -> Column:
        means = {
            period: totals[f"{metric}_{period}"] / max(size, 1)
            for period, size in sample_sizes.items()
        }
        residual_before, residual_after = (
            (F.col(f"{metric}_{period}") - means[period] * F.col(f"sessions_{period}"))
            / max(size, 1)
            for period, size in sample_sizes.items()
        )
        mean_change = F.lit(means["after"] - means["before"])
        std_error = F.sqrt(F.sum((residual_after - residual_before) ** 2))
        return F.struct(
            F.lit(metric).alias("metric"),
            *(
                F.lit(size).cast("long").alias(f"sessions_{period}")
                for period, size in sample_sizes.items()
            ),
            *(F.lit(mean).alias(f"mean_{period}") for period, mean in means.items()),
            mean_change.alias("mean_change"),
            std_error.alias("std_error"),
            (mean_change - _Z_SCORE_95 * std_error).alias("ci_low"),
            (mean_change + _Z_SCORE_95 * std_error).alias("ci_high"),
        )

    comparisons = per_client.agg(
        F.array(*map(compare_metric, metrics)).alias("metrics")
    ).select(F.inline("metrics"))
    return comparisons.filter("sessions_before > 0 AND sessions_after > 0")


def find_error_segments(
    requests: DataFrame, min_errors: int = 5, min_lift: int = 2
) -> DataFrame:
    """Find `ERROR_ATTRIBUTES` values or pairs whose server error rate is at least ``min_lift`` times the overall rate.

    A pair must also reach that lift over each of its two values. Candidates are generated from errors only, and only
    those with at least ``min_errors`` are counted over all requests, which avoids aggregating the many healthy pairs.
    """
    requests = requests.withColumns(
        {"hour": hour_partition("time_ms"), "is_error": is_server_error()}
    )
    error_counts = _segments(requests.filter("is_error")).groupBy(_SEGMENT_KEY).count()
    candidates = materialize(error_counts.filter(F.col("count") >= min_errors))
    aggs = F.count("*").alias("request_count"), F.count_if("is_error").alias(
        "error_count"
    )
    segments = materialize(
        look_up(_segments(requests), candidates, _SEGMENT_KEY, "semi")
        .groupBy(_SEGMENT_KEY)
        .agg(*aggs)
    )
    total_requests, total_errors = map(F.lit, requests.agg(*aggs).first())

    def meets_min_lift(baseline_requests: Column, baseline_errors: Column) -> Column:
        segment_requests, segment_errors = (
            F.col(name).cast("decimal(19)") for name in ("request_count", "error_count")
        )
        return (
            segment_errors * baseline_requests
            >= segment_requests * baseline_errors * min_lift
        )

    single_segments = segments.filter("attribute_2 = ''").drop("attribute_2", "value_2")
    high_lift_segments = segments.filter(meets_min_lift(total_requests, total_errors))
    pairs = high_lift_segments.filter("attribute_2 != ''")
    for join_keys in (_SEGMENT_KEY[:2], _SEGMENT_KEY[2:]):
        with_baseline = look_up(
            pairs,
            single_segments.toDF(*join_keys, "side_requests", "side_errors"),
            join_keys,
        )
        pairs = with_baseline.filter(
            meets_min_lift(F.col("side_requests"), F.col("side_errors"))
        ).select(segments.columns)
    lift = (
        F.col("error_count")
        / F.col("request_count")
        / F.try_divide(total_errors, total_requests)
    )
    return (
        high_lift_segments.filter("attribute_2 = ''")
        .union(pairs)
        .withColumn("lift", lift)
    )


def _segments(requests: DataFrame) -> DataFrame:
    """Expand each request into one row per segment it belongs to."""
    attributes = [
        (F.lit(name), F.coalesce(name, F.lit("-"))) for name in ERROR_ATTRIBUTES
    ]
    segment_keys = [(*attr, F.lit(""), F.lit("")) for attr in attributes] + [
        (*a, *b) for a, b in combinations(attributes, 2)
    ]
    return requests.select(
        "is_error",
        F.stack(F.lit(len(segment_keys)), *chain(*segment_keys)).alias(*_SEGMENT_KEY),
    )


def browser_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions and bounces by device and browser."""
    return aggregate_sessions_by_browser(read_hits(spark, data_dir))


def compare_session_periods(
    spark: SparkSession, data_dir: str, divide: date = date(2024, 3, 2)
) -> DataFrame:
    """Test for significant changes in session duration, hit count, bounce rate and conversion rate at ``divide``."""
    return compute_period_changes(read_hits(spark, data_dir), divide)


def explain_server_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the backends, hours, pages and client types with elevated server error rates."""
    return find_error_segments(read_requests(spark, data_dir))


BROWSER_DEVICE_REPORT_SQL = rf"""
WITH {REQUEST_SESSIONS_CTE},
agents AS (
    SELECT client_ip, first(coalesce(user_agent, '') ORDER BY ts, coalesce(user_agent, '')) AS agent, count(*) AS hits,
           max(time_ms) - min(time_ms) AS ms
    FROM session_hits GROUP BY client_ip, session_id),
products AS (
    SELECT *, regexp_extract(' ' || regexp_replace(agent, '[(\[][^)\]]*([)\]]|$)', '', 'g'), '(?s).* ([^/ ]+)/(\d+)',
                             ['name', 'version']) AS product
    FROM agents)
SELECT contains(agent, 'Mobile') AS is_mobile,
       coalesce(nullif(regexp_extract(agent, '\(([A-Za-z]*)', 1), ''), '(unknown)') AS platform,
       coalesce(nullif(product.name, ''), '(unknown)') AS browser,
       coalesce(nullif(product.version, ''), '(unknown)') AS major_version,
       count(*) AS session_count, count(DISTINCT client_ip) AS client_count, count(*) FILTER (hits = 1) AS bounce_count,
       CAST(sum(ms) AS BIGINT) AS total_session_ms
FROM products GROUP BY ALL"""

COMPARE_SESSION_PERIODS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
measured AS (
    SELECT client_ip, min(log_date) >= DATE '2024-03-02' AS is_after,
           unnest(['duration_ms', 'hit_count', 'bounce', 'conversion']) AS metric,
           unnest([max(time_ms) - min(time_ms), count(*), CAST(count(*) = 1 AS INT),
                   max(CAST(page LIKE '%/checkout/thanks' AS INT))]) AS x
    FROM session_hits GROUP BY client_ip, session_id),
deviations AS (
    SELECT *, if(is_after, 1, -1) * (x - avg(x) OVER period) / count(*) OVER period AS deviation
    FROM measured WINDOW period AS (PARTITION BY metric, is_after)),
errors AS (
    SELECT metric, sqrt(sum(residual * residual)) AS std_error
    FROM (SELECT metric, sum(deviation) AS residual FROM deviations GROUP BY metric, client_ip) GROUP BY metric)
SELECT metric, count(*) FILTER (NOT is_after) AS sessions_before, count(*) FILTER (is_after) AS sessions_after,
       avg(x) FILTER (NOT is_after) AS mean_before, avg(x) FILTER (is_after) AS mean_after,
       mean_after - mean_before AS mean_change, std_error,
       mean_change - 1.96 * std_error AS ci_low, mean_change + 1.96 * std_error AS ci_high
FROM measured JOIN errors USING (metric) GROUP BY metric, std_error HAVING sessions_before * sessions_after > 0"""

EXPLAIN_SERVER_ERRORS_SQL = f"""
WITH {REQUEST_HITS_CTE},
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, elb_status_code // 100 = 5 OR backend_status_code // 100 = 5 AS is_error,
           strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%H') AS hour, *
    FROM timed),
facts AS (
    SELECT id, is_error, name, coalesce(value, '-') AS value
    FROM numbered UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(ERROR_ATTRIBUTES)}))),
counted AS (
    SELECT a.name AS name_1, a.value AS value_1, b.name AS name_2, b.value AS value_2, count(*) AS n,
           count(*) FILTER (a.is_error) AS errors
    FROM facts a JOIN facts b ON a.id = b.id AND a.name <= b.name GROUP BY ALL),
singles AS (SELECT * FROM counted WHERE name_1 = name_2),
overall AS (SELECT count(*) AS n, count(*) FILTER (is_error) AS errors FROM numbered)
SELECT c.name_1 AS attribute_1, c.value_1, if(c.name_1 = c.name_2, '', c.name_2) AS attribute_2,
       if(c.name_1 = c.name_2, '', c.value_2) AS value_2, c.n AS request_count, c.errors AS error_count,
       c.errors / c.n / (o.errors / o.n) AS lift
FROM counted c JOIN singles a ON (a.name_1, a.value_1) = (c.name_1, c.value_1)
JOIN singles b ON (b.name_1, b.value_1) = (c.name_2, c.value_2), overall o
WHERE c.errors >= 5 AND c.errors * o.n >= 2 * o.errors * c.n
  AND (c.name_1 = c.name_2 OR c.errors * a.n >= 2 * a.errors * c.n AND c.errors * b.n >= 2 * b.errors * c.n)"""
