"""Predict a visitor's next page, for prefetching."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import midnight_ms
from footfall.functions.urls import extract_section
from footfall.models.learning import HOLDOUT_DATE
from footfall.operators.joins import look_up
from footfall.operators.sequence import with_next_page
from footfall.sources.requests import read_hits
from footfall.storage.scratch import materialize


def predict_next_pages(
    hits: DataFrame, cutoff: date, min_transitions: int = 3
) -> DataFrame:
    """Predict the next page for each non-exit hit on or after ``cutoff``, using a back-off Markov model.

    The prediction is the page's most frequent successor before the cutoff. With fewer than ``min_transitions``
    observations, it backs off to the most frequent successor of the page's section, then to the most visited page.
    """
    cutoff_ms = midnight_ms(cutoff)
    time = F.col("time_ms")
    is_holdout = time >= cutoff_ms
    # Build both splits in one pass: holdout hits keep their keys, while training hits are aggregated into counts.
    # Transitions that cross the cutoff are excluded from training to avoid leakage.
    holdout_keys = [
        F.when(is_holdout, F.col(name)).alias(name) for name in ("client_ip", "hit_no")
    ]
    next_page = F.when(
        is_holdout | (time + F.col("dwell_ms") < cutoff_ms), F.col("next_page")
    ).alias("next_page")
    transitions = materialize(
        with_next_page(hits).groupBy(*holdout_keys, "page", next_page).count()
    )
    transitions = transitions.withColumn("section", extract_section("page"))
    train_df = transitions.filter(F.isnull("hit_no"))

    def get_top_successors(context: str) -> DataFrame:
        counts = (
            train_df.dropna(subset="next_page")
            .groupBy(context, "next_page")
            .agg(F.sum("count").alias("count"))
        )
        successor = F.min_by("next_page", F.struct(-F.col("count"), "next_page"))
        return (
            counts.filter(F.col("count") >= min_transitions)
            .groupBy(context)
            .agg(successor.alias(f"after_{context}"))
        )

    top = (
        train_df.groupBy("page")
        .agg(F.sum("count").alias("hits"))
        .orderBy(F.desc("hits"), "page")
        .first()
    )
    predicted = F.coalesce(
        "after_page", "after_section", F.lit(top.page if top else None)
    ).alias("predicted_page")
    holdout_df = transitions.dropna(subset=["hit_no", "next_page"])
    for context in ("page", "section"):
        holdout_df = look_up(holdout_df, get_top_successors(context), context, "left")
    return holdout_df.select(
        "client_ip",
        "hit_no",
        "page",
        F.col("next_page").alias("actual_page"),
        predicted,
    )


def predict_next_page(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_DATE
) -> DataFrame:
    """Learn page transitions and return the predicted and actual next pages."""
    return predict_next_pages(read_hits(spark, data_dir), cutoff)
