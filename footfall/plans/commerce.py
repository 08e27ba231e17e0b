"""E-commerce reports: checkout funnel, co-viewed products and campaign attribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import urls
from footfall.functions.clock import DAY_MS
from footfall.operators.as_of import join_as_of
from footfall.operators.funnel import compute_funnel_progress
from footfall.operators.sequence import with_lead_values, with_next_page
from footfall.operators.sessions import SESSION_KEYS, SESSION_GAP_MS
from footfall.plans.sessions import REQUEST_SESSIONS_CTE
from footfall.sources.requests import read_hits
from footfall.storage.scratch import materialize, materialize_and_measure


def summarize_funnel(hits: DataFrame, stages: list[Column]) -> DataFrame:
    """Return one row per stage with the number of sessions that reach it in order and the average time taken."""
    reached_times = [F.col("reached_ms")[index] for index in range(len(stages))]

    def summarize_stage(index: int) -> Column:
        previous_count = F.count(reached_times[index - 1]) if index else F.lit(0)
        return F.struct(
            F.lit(index + 1).alias("stage_no"),
            F.count(reached_times[index]).alias("session_count"),
            F.try_divide(F.count(reached_times[index]), previous_count).alias(
                "share_of_previous"
            ),
            F.avg(reached_times[index] - F.col("start_ms")).alias("avg_ms_to_reach"),
        )

    totals = compute_funnel_progress(hits, stages).agg(
        F.array(*map(summarize_stage, range(len(stages)))).alias("stages")
    )
    return totals.select(F.inline("stages"))


def find_co_viewed_products(
    hits: DataFrame, max_distance: int = 5, min_sessions: int = 2
) -> DataFrame:
    """Find pairs of product pages viewed at most ``max_distance`` product hits apart, and compute their lift.

    Each hit is paired only with the next ``max_distance`` hits, so the cost is linear even for very long sessions.
    """
    page, other_page = F.col("page"), F.col("other")
    # The same aggregation also counts sessions per page, via self-pairs, and sessions with any product view,
    # via the (null, null) pair produced when the lookahead passes a session's last product hit.
    pair = [
        F.when(other_page.isNotNull(), func(page, other_page))
        for func in (F.least, F.greatest)
    ]
    pair_counts, metrics = materialize_and_measure(
        with_lead_values(
            with_next_page(hits).filter(urls.is_product(page)),
            "page",
            max_distance,
            ("ts", "url"),
            keep=["page"],
        )
        .withColumn("other", F.explode(F.array_append("ahead", page)))
        .groupBy(pair[0].alias("page_a"), pair[1].alias("page_b"))
        .agg(F.count_distinct(*SESSION_KEYS).alias("session_count"))
        .filter(F.col("session_count") >= min_sessions),
        all_sessions=F.max("session_count"),
    )

    def get_page_session_counts(side: str) -> DataFrame:
        return (
            pair_counts.filter("page_a = page_b")
            .drop("page_b")
            .toDF(f"page_{side}", f"sessions_{side}")
        )

    lift_denominator = F.col("sessions_a").cast("double") * F.col("sessions_b")
    return (
        pair_counts.filter("page_a < page_b")
        .join(get_page_session_counts("b"), "page_b")
        .join(get_page_session_counts("a"), "page_a")
        .select("page_a", "page_b", "session_count", "sessions_a", "sessions_b")
        .withColumn(
            "lift",
            F.col("session_count")
            * float(metrics["all_sessions"] or 0)
            / lift_denominator,
        )
    )


def compute_last_touch_attribution(
    hits: DataFrame, lookback_ms: int = 7 * DAY_MS
) -> DataFrame:
    """Attribute each order confirmation to the client's last ``utm_source`` within the lookback, or to '(direct)'."""
    is_touch = F.isnotnull("campaign")
    is_conversion = F.col("converts")
    flagged_hits = hits.select(
        "client_ip",
        F.unix_micros("ts").alias("time_us"),
        urls.query_parameter("url", "utm_source").alias("campaign"),
        urls.is_confirmation("page").alias("converts"),
    )
    events = materialize(
        flagged_hits.filter(is_touch | is_conversion)
        .groupBy(*flagged_hits.columns)
        .count()
    )
    event_keys = ["client_ip", "time_us"]
    attributed = join_as_of(
        events.filter(is_conversion)
        .groupBy(*event_keys)
        .agg(F.sum("count").alias("conversions")),
        events.filter(is_touch)
        .groupBy(*event_keys)
        .agg(F.min("campaign").alias("campaign")),
        keys=["client_ip"],
        time="time_us",
        tolerance=lookback_ms * 1000,
        slice_width=SESSION_GAP_MS * 1000,
    ).select(
        "client_ip",
        "conversions",
        F.coalesce("match.campaign", F.lit("(direct)")).alias("campaign"),
    )
    return (
        attributed.unionByName(
            events.filter(is_touch).select("campaign", "count"),
            allowMissingColumns=True,
        )
        .groupBy("campaign")
        .agg(
            F.zeroifnull(F.sum("count")).alias("touch_count"),
            F.zeroifnull(F.sum("conversions")).alias("conversion_count"),
            F.count_distinct("client_ip").alias("converting_clients"),
        )
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel stage: product, cart, checkout and confirmation."""
    suffixes = (urls.CART_SUFFIX, urls.CHECKOUT_SUFFIX, urls.CONFIRMATION_SUFFIX)
    stages = [
        urls.is_product("page"),
        *(F.col("page").endswith(suffix) for suffix in suffixes),
    ]
    return summarize_funnel(read_hits(spark, data_dir), stages)


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of product pages viewed close together in the same session."""
    return find_co_viewed_products(read_hits(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to campaigns using last-touch attribution with a seven-day lookback window."""
    return compute_last_touch_attribution(read_hits(spark, data_dir))


CHECKOUT_FUNNEL_SQL = f"""
WITH RECURSIVE {REQUEST_SESSIONS_CTE},
stages (stage_no, pattern) AS (VALUES (1, '%/p/%'), (2, '%/cart'), (3, '%/checkout'), (4, '%/checkout/thanks')),
reached (client_ip, session_id, start_ms, passed, reached_ms) AS (
    SELECT client_ip, session_id, start_ms, 0, start_ms - 1 FROM sessions
    UNION ALL
    SELECT client_ip, session_id, start_ms, stage_no, min(time_ms)
    FROM reached JOIN session_hits USING (client_ip, session_id) JOIN stages ON stage_no = passed + 1
    WHERE time_ms > reached_ms AND page LIKE pattern GROUP BY client_ip, session_id, start_ms, stage_no)
SELECT stage_no, count(passed) AS session_count,
       count(passed) / nullif(lag(count(passed)) OVER (ORDER BY stage_no), 0) AS share_of_previous,
       avg(reached_ms - start_ms) AS avg_ms_to_reach
FROM stages LEFT JOIN reached ON passed = stage_no GROUP BY stage_no"""

PRODUCTS_VIEWED_TOGETHER_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
viewed AS MATERIALIZED (
    SELECT client_ip || ' ' || session_id AS visit, page,
           row_number() OVER (PARTITION BY client_ip, session_id ORDER BY hit_no) AS n
    FROM session_hits WHERE contains(page, '/p/')),
singles AS (SELECT page, count(DISTINCT visit) AS visits FROM viewed GROUP BY page),
pairs AS (
    SELECT a.page AS page_a, b.page AS page_b, count(DISTINCT visit) AS session_count
    FROM viewed a JOIN viewed b USING (visit) WHERE a.page < b.page AND abs(a.n - b.n) <= 5 GROUP BY ALL)
SELECT pairs.*, a.visits AS sessions_a, b.visits AS sessions_b,
       session_count * (SELECT count(DISTINCT visit) FROM viewed) / (a.visits * b.visits) AS lift
FROM pairs JOIN singles a ON a.page = page_a JOIN singles b ON b.page = page_b WHERE session_count >= 2"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
touches AS (
    SELECT * FROM (SELECT client_ip, ts, {urls.query_parameter_sql("utm_source")} AS campaign FROM request_hits)
    WHERE campaign IS NOT NULL),
credited AS (
    SELECT c.client_ip, coalesce(first(t.campaign ORDER BY t.ts DESC, t.campaign), '(direct)') AS campaign
    FROM session_hits c LEFT JOIN touches t
        ON t.client_ip = c.client_ip AND epoch_us(c.ts) - epoch_us(t.ts) BETWEEN 0 AND 604800000000
    WHERE ends_with(c.page, '/checkout/thanks') GROUP BY c.client_ip, c.hit_no)
SELECT campaign, count(*) - count(client_ip) AS touch_count, count(client_ip) AS conversion_count,
       count(DISTINCT client_ip) AS converting_clients
FROM (SELECT * FROM credited UNION ALL SELECT NULL, campaign FROM touches) GROUP BY campaign"""
