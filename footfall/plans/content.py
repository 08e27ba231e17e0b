"""Page view and site search metrics. A *page* is a URL without its query string."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.urls import (
    SEARCH_SUFFIX,
    form_decode,
    strip_query_string,
    path_segments,
    query_parameter,
    query_parameter_sql,
    normalize_search_term,
)
from footfall.operators.sequence import with_next_page
from footfall.operators.sessions import (
    SESSION_KEYS,
    join_events_to_sessions,
    add_session_columns,
    sessionize,
)
from footfall.plans.sessions import REQUEST_SESSIONS_CTE
from footfall.sources.requests import read_hits


def count_url_visits(hits: DataFrame) -> DataFrame:
    """Count hits, sessions and clients per full URL. Pre-aggregating by client reduces skew from popular URLs."""
    return (
        add_session_columns(hits)
        .groupBy("url", "client_ip")
        .agg(
            F.count("*").alias("hits"), F.count_distinct("session_id").alias("sessions")
        )
        .groupBy("url")
        .agg(
            F.sum("hits").alias("hit_count"),
            F.sum("sessions").alias("session_count"),
            F.count("*").alias("client_count"),
        )
    )


def count_entries_and_exits(hits: DataFrame) -> DataFrame:
    """Count entries and exits per page, with the bounce rate and average duration of sessions that start there."""
    entry_exit_urls = F.posexplode(F.array("first_hit.url", "last_hit.url")).alias(
        "side", "url"
    )
    is_entry = F.col("side") == 0
    bounce_count = F.count_if(is_entry & (F.col("hit_count") == 1))
    return (
        _sessionize_with_entry_exit(hits)
        .select("hit_count", "duration_ms", entry_exit_urls)
        .groupBy(strip_query_string("url").alias("page"))
        .agg(
            F.count_if(is_entry).alias("entry_count"),
            F.count_if(~is_entry).alias("exit_count"),
            bounce_count.alias("bounce_count"),
            F.try_divide(bounce_count, F.count_if(is_entry)).alias("bounce_rate"),
            F.avg(F.when(is_entry, F.col("duration_ms"))).alias("avg_duration_ms"),
        )
    )


def compute_dwell_times(hits: DataFrame) -> DataFrame:
    """Aggregate dwell time (the time until the session's next hit) per page, including the exact median.

    Dwell time never exceeds the session gap, which bounds each page's histogram size regardless of traffic.
    """
    timed_hits = F.sum(F.when(F.isnotnull("dwell_ms"), F.col("count")).otherwise(0))
    total_dwell_ms = F.sum(F.col("dwell_ms") * F.col("count"))
    cumulative_window = Window.partitionBy("page").orderBy("dwell_ms")
    page_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_next_page(hits)
        .groupBy("page", "dwell_ms")
        .count()
        .withColumn(
            "upper_half",
            2 * timed_hits.over(cumulative_window) >= timed_hits.over(page_window),
        )
        .groupBy("page")
        .agg(
            F.sum("count").alias("hit_count"),
            timed_hits.alias("timed_hits"),
            F.zeroifnull(total_dwell_ms).alias("total_dwell_ms"),
            F.try_divide(total_dwell_ms, timed_hits).alias("avg_dwell_ms"),
            F.min(F.when(F.col("upper_half"), F.col("dwell_ms"))).alias(
                "median_dwell_ms"
            ),
        )
    )


def roll_up_by_path_prefix(hits: DataFrame) -> DataFrame:
    """Aggregate hits, sessions and bytes for every URL path prefix, across hosts."""
    depths = F.explode(F.sequence(F.lit(0), F.size("segments")))
    prefix = F.concat(
        F.lit("/"), F.array_join(F.slice("segments", 1, F.col("path_depth")), "/")
    )
    return (
        add_session_columns(hits.select("client_ip", "time_ms", "page", "sent_bytes"))
        .withColumn("segments", path_segments("page"))
        .withColumn("path_depth", depths)
        .groupBy(prefix.alias("path_prefix"), "path_depth")
        .agg(
            F.count("*").alias("hit_count"),
            F.count_distinct(*SESSION_KEYS).alias("session_count"),
            F.zeroifnull(F.sum("sent_bytes")).alias("sent_bytes"),
        )
    )


def count_search_terms(hits: DataFrame) -> DataFrame:
    """Count searches, sessions and exits per search term. Terms that can't be decoded are dropped."""
    searches = (
        hits.filter(F.col("page").endswith(SEARCH_SUFFIX))
        .select(
            "client_ip",
            "time_ms",
            "ts",
            "url",
            query_parameter("url", "q").alias("encoded"),
        )
        .withColumn("term", normalize_search_term(form_decode(F.col("encoded"))))
    )
    # Count at most one exit per session, even if its last hit is duplicated.
    session_term_counts = (
        join_events_to_sessions(searches, _sessionize_with_entry_exit(hits))
        .groupBy("term", *SESSION_KEYS)
        .agg(
            F.count("*").alias("searches"),
            F.bool_or(F.struct("ts", "url") == F.col("last_hit")).alias("exits"),
        )
    )
    term_counts = session_term_counts.groupBy("term").agg(
        F.sum("searches").alias("search_count"),
        F.count("*").alias("session_count"),
        F.count_if("exits").alias("exit_count"),
    )
    return term_counts.filter(F.isnotnull("term"))


def _sessionize_with_entry_exit(hits: DataFrame) -> DataFrame:
    hit = F.struct("ts", "url")
    return sessionize(
        hits, measures={"first_hit": (F.min, hit), "last_hit": (F.max, hit)}
    )


def url_unique_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique visits per URL. Repeated hits within a session count as one visit."""
    return count_url_visits(read_hits(spark, data_dir))


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session entries, exits and bounce rate per page."""
    return count_entries_and_exits(read_hits(spark, data_dir))


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dwell time per page."""
    return compute_dwell_times(read_hits(spark, data_dir))


def url_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll traffic up the site's path hierarchy, from single pages to the root."""
    return roll_up_by_path_prefix(read_hits(spark, data_dir))


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site search metrics per term."""
    return count_search_terms(read_hits(spark, data_dir))


URL_UNIQUE_VISITS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE}
SELECT url, count(*) AS hit_count, count(DISTINCT (client_ip, session_id)) AS session_count,
       count(DISTINCT client_ip) AS client_count
FROM session_hits GROUP BY url"""

ENTRY_EXIT_PAGES_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
entries AS (
    SELECT split_part(entry_url, '?', 1) AS page, count(*) AS entered, count(*) FILTER (hit_count = 1) AS bounced,
           avg(duration_ms) AS avg_duration_ms
    FROM facts GROUP BY 1),
exits AS (SELECT split_part(exit_url, '?', 1) AS page, count(*) AS exited FROM facts GROUP BY 1)
SELECT page, coalesce(entered, 0) AS entry_count, coalesce(exited, 0) AS exit_count,
       coalesce(bounced, 0) AS bounce_count, bounced / entered AS bounce_rate, avg_duration_ms
FROM entries FULL JOIN exits USING (page)"""

PAGE_DWELL_TIME_SQL = f"""
WITH {REQUEST_SESSIONS_CTE}
SELECT page, count(*) AS hit_count, count(dwell_ms) AS timed_hits,
       CAST(coalesce(sum(dwell_ms), 0) AS BIGINT) AS total_dwell_ms, avg(dwell_ms) AS avg_dwell_ms,
       list(dwell_ms ORDER BY dwell_ms NULLS LAST)[(count(dwell_ms) + 1) // 2] AS median_dwell_ms
FROM steps GROUP BY page"""

URL_TREE_ROLLUP_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
paths AS (
    SELECT *, regexp_extract_all(regexp_replace(page, '^https?://[^/]*', ''), '/?[^/]+') AS segments
    FROM session_hits),
levels AS (SELECT *, CAST(unnest(range(len(segments) + 1)) AS INT) AS path_depth FROM paths)
SELECT concat('/', ltrim(array_to_string(segments[1:path_depth], ''), '/')) AS path_prefix, path_depth,
       count(*) AS hit_count, count(DISTINCT (client_ip, session_id)) AS session_count,
       CAST(coalesce(sum(sent_bytes), 0) AS BIGINT) AS sent_bytes
FROM levels GROUP BY 1, 2"""

SITE_SEARCH_TERMS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
searches AS (SELECT *, {query_parameter_sql("q")} AS encoded FROM steps WHERE ends_with(page, '/search')),
terms AS (
    SELECT *, trim(regexp_replace(lower(TRY(url_decode(replace(encoded, '+', ' ')))), ' +', ' ', 'g'), ' ') AS term
    FROM searches WHERE NOT contains(regexp_replace(encoded, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%'))
SELECT term, count(*) AS search_count, count(DISTINCT (client_ip, session_id)) AS session_count,
       count(*) FILTER (next_page IS NULL) AS exit_count
FROM terms WHERE term <> '' AND NOT contains(term, chr(65533)) GROUP BY term"""
