"""Set similarity join using MinHash locality-sensitive hashing (LSH) to avoid an all-pairs comparison."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import look_up, relabel
from footfall.storage.scratch import materialize, materialize_and_measure

_HASHES_PER_BAND = 6
_CROWDED_BUCKET_SETS = 50
_TILE_SIZE = 500
_ITEMS_PER_SHARD = 5_000


def similar_sets(
    members: DataFrame, min_jaccard: float, min_size: int, miss_chance: float = 0.005
) -> DataFrame:
    """Find pairs of sets, given as rows of ``set_id`` and ``item``, with Jaccard similarity >= ``min_jaccard``.

    Returns ``id_a`` < ``id_b``, ``size_a``, ``size_b``, ``shared`` and ``jaccard``, all exact. MinHash generates
    candidate pairs, which are then verified. The false negative rate is ``miss_chance`` at the threshold and
    negligible for more similar pairs. Identical sets are deduplicated and compared through one representative.
    """
    members = materialize(members.select("set_id", "item").distinct())
    fingerprints = materialize(
        members.groupBy("set_id")
        .agg(
            F.count("*").alias("size"),
            F.concat_ws(
                ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2))
            ).alias("content"),
        )
        .filter(F.col("size") >= min_size)
    )
    representatives = fingerprints.groupBy("content", "size").agg(
        F.min("set_id").alias("set_id")
    )
    items = materialize(members.join(representatives.drop("content"), "set_id"))

    # Expand each pair of representatives back into all pairs of the sets they represent.
    id_mapping = (
        representatives.withColumnRenamed("set_id", "delegate")
        .join(fingerprints, "content")
        .select("delegate", "set_id")
    )
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(items, min_jaccard, miss_chance), items, min_jaccard
    )
    similar_pairs = relabel(
        relabel(similar_pairs, "id_a", id_mapping), "id_b", id_mapping
    )
    identical_pairs = _generate_bucket_pairs(
        _filter_candidate_buckets(fingerprints.withColumnRenamed("content", "bucket"))
    )
    identical_pairs = identical_pairs.withColumns(
        {"shared": F.col("size_a"), "jaccard": F.lit(1.0)}
    )

    is_ordered = F.col("id_a") < F.col("id_b")
    return similar_pairs.unionByName(identical_pairs).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        F.when(is_ordered, F.col("size_a")).otherwise(F.col("size_b")).alias("size_a"),
        F.when(is_ordered, F.col("size_b")).otherwise(F.col("size_a")).alias("size_b"),
        "shared",
        "jaccard",
    )


def _generate_candidate_pairs(
    items: DataFrame, min_jaccard: float, miss_chance: float
) -> DataFrame:
    """Return pairs of sets with compatible sizes whose MinHash signatures match in at least one band."""
    band_match_prob = min_jaccard**_HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(miss_chance) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )
    min_hashes = [
        F.min(F.xxhash64("hash", F.col("band") * _HASHES_PER_BAND + i))
        for i in range(_HASHES_PER_BAND)
    ]
    # Repartition by set before exploding bands, so partial aggregation reduces the rows before the next shuffle.
    buckets = (
        items.select("set_id", "size", F.xxhash64("item").alias("hash"))
        .repartition("set_id", F.pmod("hash", F.ceil(F.col("size") / _ITEMS_PER_SHARD)))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("set_id", "size", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
    )
    is_skewed = F.col("sets") > _CROWDED_BUCKET_SETS
    buckets, metrics = materialize_and_measure(
        _filter_candidate_buckets(materialize(buckets)), crowded=F.count_if(is_skewed)
    )
    if metrics["crowded"]:
        buckets = buckets.filter(~is_skewed).union(
            _split_buckets_by_prefix(buckets.filter(is_skewed), items, min_jaccard)
        )
    sizes_compatible = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= min_jaccard
    )
    return _generate_bucket_pairs(buckets).filter(sizes_compatible).distinct()


def _filter_candidate_buckets(
    buckets: DataFrame, leads: Column | None = None
) -> DataFrame:
    """Keep the rows of buckets that can produce a pair, and add each bucket's set count as ``sets``.

    ``leads`` flags the sets that may be the smaller side of a pair in their bucket. It defaults to all sets.
    """
    buckets = buckets.select(
        "bucket",
        "set_id",
        "size",
        (F.lit(True) if leads is None else leads).alias("leads"),
    )
    bucket_stats = buckets.groupBy("bucket").agg(
        F.count("*").alias("sets"), F.bool_or("leads").alias("is_led")
    )
    return look_up(
        buckets, bucket_stats.filter("sets > 1 AND is_led").drop("is_led"), "bucket"
    )


def _split_buckets_by_prefix(
    crowded: DataFrame, items: DataFrame, min_jaccard: float
) -> DataFrame:
    """Split buckets skewed by frequent items using prefix filtering, without losing any similar pairs.

    With items sorted by ascending frequency, two similar sets must share an item in their prefixes. Sets that
    share only their frequent items are therefore never paired.
    """

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return F.col("size") - F.col("place") + 1 >= (
            min_overlap_ratio - 1e-12
        ) * F.col("size")

    frequency_window = Window.partitionBy("set_id").orderBy("count", "item")
    prefix_items = materialize(
        look_up(
            items.join(crowded.select("set_id").distinct(), "set_id"),
            items.groupBy("item").count(),
            "item",
        )
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(is_in_prefix(min_jaccard) & (F.col("count") > 1))
        .select("set_id", "item", "place")
    )
    sub_buckets = crowded.join(prefix_items, "set_id").withColumn(
        "bucket", F.xxhash64("bucket", "item")
    )
    return _filter_candidate_buckets(
        sub_buckets, leads=is_in_prefix(2 * min_jaccard / (1 + min_jaccard))
    )


def _generate_bucket_pairs(buckets: DataFrame) -> DataFrame:
    """Pair the sets in each bucket from `_filter_candidate_buckets`, tiling large buckets across multiple tasks."""
    num_tiles = F.ceil(F.col("sets") / _TILE_SIZE)
    tile_id = F.pmod(F.xxhash64("set_id"), num_tiles)
    all_tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    left = (
        buckets.filter("leads")
        .select("bucket", tile_id, "set_id", "size")
        .toDF("bucket", "tile", "id_a", "size_a")
    )
    right = buckets.select("bucket", all_tile_ids, "set_id", "size").toDF(
        "bucket", "tile", "id_b", "size_b"
    )
    return (
        left.join(right, ["bucket", "tile"])
        .filter("(size_a, id_a) < (size_b, id_b)")
        .drop("bucket", "tile")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, items: DataFrame, min_jaccard: float
) -> DataFrame:
    intersection_size = F.col("shared")
    return (
        pairs.join(items.select(F.col("set_id").alias("id_a"), "item"), "id_a")
        .join(items.select(F.col("set_id").alias("id_b"), "item"), ["id_b", "item"])
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("shared"))
        .withColumn(
            "jaccard",
            intersection_size / (F.col("size_a") + F.col("size_b") - intersection_size),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
