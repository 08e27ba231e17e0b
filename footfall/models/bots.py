"""Train a bot classifier on manually reviewed IP addresses and score every client."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, instant, midnight_ms
from footfall.functions.statuses import is_failure
from footfall.functions.urls import PAGE_TYPES, classify_page
from footfall.models.learning import fit_logistic
from footfall.operators.engagement import client_totals, rank_clients
from footfall.operators.sessions import SESSION_GAP_MS, compute_hit_gaps, sessionize
from footfall.sources.requests import read_hits, read_requests
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize

# User agent keywords that identify automated clients.
_BOT_AGENT_PATTERN = "(?i)bot|crawl|curl|fetch|python|scrape|spider|wget"


def build_client_features(requests: DataFrame) -> DataFrame:
    """Build numeric features per client from request volume, timing, sessions, page types, failures and user agents."""
    clients = (
        _build_content_features(requests)
        .join(_build_timing_features(requests), "client_ip", "left")
        .fillna(0)
    )
    session_size = F.col("volume") - F.log1p("session_breaks")
    return clients.withColumn("session_size", session_size).drop("session_breaks")


def _build_content_features(requests: DataFrame) -> DataFrame:
    def request_share(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0)) / F.sum("count")

    user_agent = F.coalesce("user_agent", F.lit(""))
    log_volume = F.log(F.sum("count"))
    page_type_shares = {
        page_type: request_share(F.col("kind") == page_type) for page_type in PAGE_TYPES
    }
    # Pre-aggregate so that the user agent regex runs once per group instead of once per request.
    group_cols = [
        "client_ip",
        "user_agent",
        classify_page(F.col("page")).alias("kind"),
        is_failure().alias("failed"),
    ]
    return (
        requests.groupBy(*group_cols)
        .count()
        .groupBy("client_ip")
        .agg(
            log_volume.alias("volume"),
            request_share(F.col("failed")).alias("failure_share"),
            request_share(user_agent == "").alias("anonymous_share"),
            request_share(user_agent.rlike(_BOT_AGENT_PATTERN)).alias("tool_share"),
            # Humans visit a mix of page types; many requests for a single type suggest a bot.
            (F.greatest(*page_type_shares.values()) ** 2 * log_volume).alias(
                "monotony"
            ),
            *(
                share.alias(f"{page_type}_share")
                for page_type, share in page_type_shares.items()
            ),
        )
    )


def _build_timing_features(requests: DataFrame) -> DataFrame:
    gap = F.col("gap_ms")
    log_gap = F.when(gap <= HOUR_MS, F.log(gap))
    return (
        compute_hit_gaps(requests)
        .filter(gap > 0)
        .groupBy("client_ip")
        .agg(
            F.count_if(gap > SESSION_GAP_MS).alias("session_breaks"),
            (F.log1p(F.count(log_gap)) * F.exp(-F.stddev_samp(log_gap))).alias(
                "regularity"
            ),
            (F.count_if(gap < 5 * SECOND_MS) / F.count("*")).alias("hasty_share"),
            (F.count_if(gap.between(5 * MINUTE_MS, HOUR_MS)) / F.count("*")).alias(
                "slow_share"
            ),
        )
    )


def get_latest_labels(reviews: DataFrame, test_from: date) -> DataFrame:
    """Return the latest non-null ``is_bot`` label per IP, with ``split_name`` 'train' or 'test' by review date."""
    latest = F.max(F.struct("reviewed_at", "review_id", "is_bot"))
    split = F.when(
        latest.reviewed_at < instant(midnight_ms(test_from)), "train"
    ).otherwise("test")
    labelled = reviews.filter(F.isnotnull("is_bot"))
    return labelled.groupBy("client_ip").agg(
        split.alias("split_name"), latest.is_bot.alias("is_bot")
    )


def score_bots(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every client from 0 to 1. The model is fit on the 'train' split only, and the IP is never a feature."""
    client_features = build_client_features(requests)
    feature_cols = [
        F.col(name) for name in client_features.columns if name != "client_ip"
    ]
    clients = materialize(
        client_features.join(labels, "client_ip", "left").fillna(
            {"split_name": "unlabelled"}
        )
    )
    score = fit_logistic(
        clients.filter("split_name = 'train'"),
        feature_cols,
        F.col("is_bot"),
        penalty=0.05,
    )
    return clients.select("client_ip", "split_name", "is_bot", score.alias("bot_score"))


def rank_human_clients(
    sessions: DataFrame, scores: DataFrame, max_score: float = 0.5
) -> DataFrame:
    """Rank clients classified as human by total session time. Manual review labels override the model score."""
    totals = client_totals(sessions).select(
        "client_ip", "total_session_ms", "session_count"
    )
    all_clients = rank_clients(totals).withColumnRenamed("rank_no", "rank_no_with_bots")
    is_bot = F.coalesce("is_bot", F.col("bot_score") > max_score)
    return rank_clients(
        all_clients.join(
            scores.filter(~is_bot).select("client_ip", "bot_score"), "client_ip"
        )
    )


def classify_bot_clients(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 3, 14)
) -> DataFrame:
    """Score all clients so that crawlers can be excluded from engagement metrics."""
    labels = get_latest_labels(read_table(spark, data_dir, "client_reviews"), test_from)
    return score_bots(read_requests(spark, data_dir), labels)


def human_engagement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by engagement, excluding the crawlers and pollers that would otherwise rank highest."""
    return rank_human_clients(
        sessionize(read_hits(spark, data_dir)), classify_bot_clients(spark, data_dir)
    )
