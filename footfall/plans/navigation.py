"""Analysis of page-to-page navigation paths within sessions."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.joins import look_up
from footfall.operators.patterns import mine_frequent_sequences
from footfall.operators.sequence import with_lead_values, with_next_page
from footfall.operators.sessions import SESSION_KEYS
from footfall.plans.sessions import REQUEST_SESSIONS_CTE
from footfall.sources.requests import read_hits
from footfall.storage.scratch import materialize


def count_page_transitions(hits: DataFrame) -> DataFrame:
    """Count direct page transitions, including self-transitions, and compute their probability per source page."""
    transitions = materialize(
        with_next_page(hits)
        .filter(F.isnotnull("next_hit"))
        .groupBy(F.col("page").alias("from_page"), F.col("next_page").alias("to_page"))
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct(*SESSION_KEYS).alias("session_count"),
        )
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("transition_count").alias("departures")
    )
    probability = F.col("transition_count") / F.col("departures")
    return (
        look_up(transitions, outgoing_totals, "from_page")
        .withColumn("probability", probability)
        .drop("departures")
    )


def find_top_paths(hits: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top three-page paths by session count. Consecutive hits on the same page count as one."""
    path_cols = ["page_1", "page_2", "page_3"]
    sort_order = [F.desc("session_count"), *path_cols]
    page_changes = with_next_page(hits).filter(F.col("page") != F.col("next_page"))
    top_paths = (
        with_lead_values(page_changes, "next_page", steps=1, keep=["page"])
        .select(*SESSION_KEYS, "page", "next_page", F.col("ahead")[0])
        .toDF(*SESSION_KEYS, *path_cols)
        .filter(F.isnotnull("page_3"))
        .groupBy(*path_cols)
        .agg(
            F.count_distinct(*SESSION_KEYS).alias("session_count"),
            F.count("*").alias("occurrence_count"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_paths.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site's navigation graph."""
    return count_page_transitions(read_hits(spark, data_dir))


def top_navigation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-page paths."""
    return find_top_paths(read_hits(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns of two to four pages, with a minimum support of 2% and at least five sessions."""
    patterns = mine_frequent_sequences(
        read_hits(spark, data_dir), min_share=Fraction(2, 100), min_sessions=5
    )
    return patterns.select(
        F.array_join("pages", " > ").alias("page_sequence"),
        F.size("pages").alias("page_count"),
        "session_count",
        "session_share",
    )


PAGE_TRANSITIONS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE}
SELECT page AS from_page, next_page AS to_page, count(*) AS transition_count,
       count(DISTINCT (client_ip, session_id)) AS session_count,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS probability
FROM steps WHERE next_page IS NOT NULL GROUP BY page, next_page"""

TOP_NAVIGATION_PATHS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
occurrences AS (
    SELECT client_ip, session_id, page AS page_1, lead(page) OVER visit AS page_2,
           lead(page, 2) OVER visit AS page_3
    FROM steps WHERE page IS DISTINCT FROM next_page
    WINDOW visit AS (PARTITION BY client_ip, session_id ORDER BY hit_no)),
routes AS (
    SELECT page_1, page_2, page_3, count(DISTINCT (client_ip, session_id)) AS session_count,
           count(*) AS occurrence_count
    FROM occurrences WHERE page_3 IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY session_count DESC, page_1, page_2, page_3) AS INT) AS rank_no, *
FROM routes QUALIFY rank_no <= 100"""
