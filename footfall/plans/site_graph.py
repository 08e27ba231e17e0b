"""Model the site as a graph whose edges are the page transitions observed within sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.urls import (
    is_confirmation,
    is_home,
    extract_path,
    extract_section,
)
from footfall.operators.communities import find_communities
from footfall.operators.graphs import page_rank, reach_probability, shortest_distances
from footfall.operators.joins import look_up, relabel
from footfall.operators.sequence import with_next_page
from footfall.sources.requests import read_hits
from footfall.storage.scratch import materialize


def build_transition_graph(hits: DataFrame) -> DataFrame:
    """Count the transitions from page ``source`` to page ``target`` as ``weight``. A null target is a session exit."""
    transitions = with_next_page(hits).groupBy("page", "next_page").count()
    return materialize(transitions.toDF("source", "target", "weight"))


def compute_page_importance(transitions: DataFrame) -> DataFrame:
    """Compute the PageRank of every page in the output of `build_transition_graph`."""
    return page_rank(
        _get_nodes(transitions), _get_edges(transitions)
    ).withColumnRenamed("node", "page")


def compute_depth_from_home(transitions: DataFrame) -> DataFrame:
    """Compute each page's shortest-path distance from a home page and its predecessor (the smallest, on ties)."""
    edges = _get_edges(transitions)
    depths = shortest_distances(
        _get_nodes(transitions).withColumn("is_root", is_home("node")), edges
    )
    predecessors = (
        edges.join(depths.toDF("source", "distance"), "source")
        .groupBy(
            F.col("target").alias("page"), (F.col("distance") + 1).alias("min_moves")
        )
        .agg(F.min("source").alias("via_page"))
    )
    return depths.toDF("page", "min_moves").join(
        predecessors, ["page", "min_moves"], "left"
    )


def compute_conversion_probabilities(
    transitions: DataFrame, max_steps: int = 10
) -> DataFrame:
    """Compute each page's probability of reaching an order confirmation within ``max_steps`` Markov chain steps."""
    pages = materialize(
        transitions.groupBy("source").agg(F.sum("weight").alias("hit_count"))
    )
    transition_prob = (F.col("weight") / F.col("hit_count")).alias("share")
    edges = (
        transitions.filter(F.isnotnull("target"))
        .join(pages, "source")
        .select("source", "target", transition_prob)
    )
    nodes = pages.select(
        F.col("source").alias("node"), is_confirmation("source").alias("is_goal")
    )
    conversion_probs = reach_probability(nodes, edges, max_steps).toDF(
        "page", "goal_chance"
    )
    return pages.withColumnRenamed("source", "page").join(conversion_probs, "page")


def detect_page_communities(transitions: DataFrame) -> DataFrame:
    """Detect communities in the transition graph, and return each page's community and site ``section``.

    The same path on different hosts is treated as one node; otherwise the communities would just be the desktop
    and mobile sites. A ``community`` is named after its most visited page. ``inside_share`` is the fraction of
    a page's transitions to other pages that stay within its community, or null if it has no such transitions.
    """
    path_transitions = transitions.select(
        *(extract_path(endpoint).alias(endpoint) for endpoint in ("source", "target")),
        "weight"
    )
    path_communities = find_communities(materialize(_get_edges(path_transitions))).toDF(
        "path", "group"
    )
    pages = materialize(
        transitions.groupBy(F.col("source").alias("page"))
        .agg(F.sum("weight").alias("hit_count"))
        .withColumn("path", extract_path("page"))
        .join(path_communities, "path", "left")
        .withColumn("group", F.coalesce("group", F.xxhash64("path")))
    )
    communities = pages.groupBy("group").agg(
        F.min_by("page", F.struct(-F.col("hit_count"), "page")).alias("community"),
        F.count("*").alias("community_pages"),
    )
    out_edges = _get_edges(transitions).withColumn("page", F.col("source"))
    for endpoint in ("source", "target"):
        out_edges = relabel(out_edges, endpoint, pages.select("page", "group"))
    internal_weight = F.sum(
        F.when(F.col("source") == F.col("target"), F.col("weight")).otherwise(0)
    )
    return (
        look_up(pages, communities, "group")
        .join(
            out_edges.groupBy("page").agg(
                (internal_weight / F.sum("weight")).alias("inside_share")
            ),
            "page",
            "left",
        )
        .withColumn("section", extract_section("path"))
        .select(
            "page",
            "section",
            "community",
            "community_pages",
            "hit_count",
            "inside_share",
        )
    )


def _get_nodes(transitions: DataFrame) -> DataFrame:
    return transitions.select(F.col("source").alias("node")).distinct()


def _get_edges(transitions: DataFrame) -> DataFrame:
    return transitions.filter(F.col("source") != F.col("target"))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over observed transitions."""
    return compute_page_importance(build_transition_graph(read_hits(spark, data_dir)))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click depth from a home page, to find pages that are hard to reach or unreachable."""
    return compute_depth_from_home(build_transition_graph(read_hits(spark, data_dir)))


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page places an order within ten transitions."""
    return compute_conversion_probabilities(
        build_transition_graph(read_hits(spark, data_dir))
    )


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the page communities detected from observed transitions with the site's sections."""
    return detect_page_communities(build_transition_graph(read_hits(spark, data_dir)))
