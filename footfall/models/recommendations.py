"""Item-to-item product recommendations based on co-occurrence in clients' view sequences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import instant, midnight_ms
from footfall.functions.urls import is_product, extract_product
from footfall.models.learning import HOLDOUT_DATE
from footfall.operators.ranking import top_per_group, with_rank
from footfall.sources.requests import read_hits
from footfall.storage.scratch import materialize, materialize_and_measure

# Two products co-occur if they are at most this many positions apart in a client's sequence of first views.
_NEIGHBOUR_WINDOW = 5
# Added to a product's viewer count to down-weight affinities supported by only one or two clients.
_SHRINKAGE = 2
# Weight of the global popularity prior, as an equivalent number of viewed products.
_POPULARITY_WEIGHT = 3


def product_suggestions(
    hits: DataFrame, top_k: int = 10, min_affinity: float = 0.01
) -> DataFrame:
    """Return the ``top_k`` highest-scoring unseen products for each client with a product hit.

    A product's score is the sum of its affinities to the client's viewed products, plus a small popularity prior.
    No client-product cross join is needed: among unrelated products, only the most popular unseen ones can qualify.

    Pairs whose affinity (share of a product's co-occurrences) is at most ``min_affinity`` count as unrelated. A
    product's affinities sum to less than 1, so it has under 1 / ``min_affinity`` neighbours. Pass 0 to keep all pairs.
    """
    views, metrics = materialize_and_measure(
        hits.filter(is_product("page"))
        .groupBy("client_ip", extract_product("page").alias("product"))
        .agg(F.min("ts").alias("first_ts"))
        .dropna(),
        views=F.count("*"),
    )
    popularity = _POPULARITY_WEIGHT * F.col("viewers") / max(metrics["views"], 1)
    viewer_counts = views.groupBy("product").agg(F.count("*").alias("viewers"))
    products = with_rank(
        viewer_counts.withColumn("popularity", popularity),
        [F.desc("viewers"), "product"],
    )

    neighbours = _compute_product_affinities(views, products, min_affinity)
    related = views.join(neighbours, "product").select(
        "client_ip", "other", "affinity", "popularity"
    )
    # If a client has viewed n products, the n + ``top_k`` most popular include at least ``top_k`` unseen ones.
    ranks = F.explode(F.sequence(F.lit(1), F.col("count") + top_k)).alias("rank_no")
    popular = (
        views.groupBy("client_ip")
        .count()
        .select("client_ip", ranks)
        .join(products, "rank_no")
    )
    seen = views.select("client_ip", "product", F.lit(True).alias("seen"))
    scored = (
        related.withColumnRenamed("other", "product")
        .unionByName(
            popular.select("client_ip", "product", "popularity"),
            allowMissingColumns=True,
        )
        .unionByName(seen, allowMissingColumns=True)
        .groupBy("client_ip", "product")
        .agg(
            (F.zeroifnull(F.sum("affinity")) + F.max("popularity")).alias("score"),
            F.count("seen").alias("seen"),
        )
        .filter("seen = 0")
        # Round so that floating-point summation order doesn't affect tie-breaking.
        .withColumn("score", F.rint(F.col("score") * 1e9) / 1e9)
    )
    recommendations = top_per_group(
        scored, ["client_ip"], [F.desc("score"), "product"], top_k
    )
    return recommendations.select("client_ip", "rank_no", "product", "score")


def _compute_product_affinities(
    views: DataFrame, products: DataFrame, min_affinity: float
) -> DataFrame:
    """Compute ``affinity``: the smoothed share of a ``product``'s co-occurrences that involve each ``other`` one."""
    # Each window partition has one row per product, so it is bounded by catalogue size rather than client traffic.
    client_window = Window.partitionBy("client_ip").orderBy("first_ts", "product")
    offsets = [
        offset for offset in range(-_NEIGHBOUR_WINDOW, _NEIGHBOUR_WINDOW + 1) if offset
    ]
    pair_counts = (
        views.select(
            "product",
            F.array(*(F.lead("product", n).over(client_window) for n in offsets)).alias(
                "around"
            ),
        )
        .select("product", F.explode("around").alias("other"))
        .groupBy("product", "other")
        .count()
    )
    return materialize(
        pair_counts.join(products.select("product", "viewers"), "product")
        .withColumn(
            "affinity",
            F.col("count") / (len(offsets) * (F.col("viewers") + _SHRINKAGE)),
        )
        .filter(F.col("affinity") > min_affinity)
        .join(products.select(F.col("product").alias("other"), "popularity"), "other")
        .select("product", "other", "affinity", "popularity")
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_DATE
) -> DataFrame:
    """Recommend ten products to each client based on hits before ``cutoff``."""
    return product_suggestions(
        read_hits(spark, data_dir).filter(F.col("ts") < instant(midnight_ms(cutoff)))
    )
