"""Learn a site's route templates, such as ``/p/{slug}`` or ``/img/{id}/main.jpg``, from its request log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.statuses import is_success
from footfall.functions.urls import path_segments
from footfall.operators.joins import look_up
from footfall.operators.sessions import SESSION_KEYS, add_session_columns
from footfall.sources.requests import read_hits, read_requests
from footfall.storage.scratch import materialize, materialize_and_measure

# A number, a long hexadecimal token or a UUID.
_IDENTIFIER_PATTERN = r"\A(?:\d+|(?=.*\d)[0-9a-fA-F-]{12,})\z"
_EXTENSION_PATTERN = r"(?<=.)\.[A-Za-z][A-Za-z0-9]{0,4}\z"
# A segment with variable siblings stays literal if its client count is at least this multiple of their median.
_OUTLIER_FACTOR = 20


def learn_routes(
    requests: DataFrame, min_variants: int = 8, min_sections: int = 100
) -> DataFrame:
    """Map each distinct ``page`` in ``requests`` to its ``route_template``, excluding the host.

    Identifiers always become placeholders. Other segments do when at least ``min_variants`` distinct segments
    of the same shape share a template prefix; for the first path segment the threshold is ``min_sections``.
    A new placeholder merges the subtrees below it, so the algorithm iterates to a fixed point.

    To keep scanner traffic from masking real routes, segments with no successful request are generalized separately
    and don't count towards the threshold for successful ones. Outliers by distinct client count also stay literal.
    """
    client_count = F.count_distinct(F.when(is_success(), F.col("client_ip"))).alias(
        "clients"
    )
    pages = (
        requests.groupBy("page")
        .agg(client_count)
        .withColumn("parts", F.transform(path_segments("page"), _parse_segment))
    )
    while True:
        pages = materialize(pages)
        # Sibling segments share a key: a hash of the template prefix and the segment's shape.
        sibling_key = F.xxhash64(
            F.slice("parts.text", 1, F.col("index")), "part.shape"
        ).alias("place")
        segments = pages.select("*", F.posexplode("parts").alias("index", "part"))
        segments = segments.select("page", "clients", "index", "part", sibling_key)
        variable_segments, metrics = materialize_and_measure(
            _find_variable_segments(segments, min_variants, min_sections),
            count=F.count("*"),
        )
        if not metrics["count"]:
            template = F.concat(F.lit("/"), F.array_join("parts.text", "/"))
            return pages.select("page", template.alias("route_template"))
        pages = _generalize(
            pages, segments.join(variable_segments, ["place", "part"], "semi")
        )


def _find_variable_segments(
    page_segments: DataFrame, min_variants: int, min_sections: int
) -> DataFrame:
    """Return the ``place`` and ``part`` of each literal segment that should become a placeholder."""
    client_count = F.col("clients")
    segments = materialize(
        page_segments.groupBy("place", "index", "part").agg(
            F.sum(client_count).alias("clients")
        )
    )
    sibling_stats = segments.groupBy("place").agg(
        F.count("*").alias("variants"),
        F.count_if(client_count > 0).alias("served"),
        F.median(F.nullif(client_count, F.lit(0))).alias("usual_clients"),
    )
    threshold = F.when(F.col("index") == 0, min_sections).otherwise(min_variants)
    is_generalizable = (F.col("served") >= threshold) & (
        client_count < _OUTLIER_FACTOR * F.col("usual_clients")
    )
    is_variable = F.when(client_count > 0, is_generalizable).otherwise(
        F.col("variants") >= min_variants
    )
    return (
        look_up(segments.filter("part.text != part.shape"), sibling_stats, "place")
        .filter(is_variable)
        .select("place", "part")
    )


def count_route_hits(hits: DataFrame, routes: DataFrame) -> DataFrame:
    """Count hits and distinct URLs per session and route, given ``routes`` from `learn_routes`."""
    return (
        add_session_columns(hits)
        .join(routes, "page")
        .groupBy(*SESSION_KEYS, "route_template")
        .agg(
            F.count("*").alias("hit_count"),
            F.count_distinct("url").alias("unique_url_count"),
        )
    )


def _parse_segment(segment: Column) -> Column:
    """Parse a path segment into a struct of its initial template ``text`` and its placeholder ``shape``."""
    stem = F.regexp_replace(segment, _EXTENSION_PATTERN, "")
    kind = (
        F.when(stem.rlike(_IDENTIFIER_PATTERN), "{id}")
        .when(stem.rlike(r"[-_]\d+\z"), "{slug}")
        .otherwise("{name}")
    )
    shape = F.concat(kind, F.regexp_extract(segment, _EXTENSION_PATTERN, 0))
    is_literal = ~stem.rlike(rf"{_IDENTIFIER_PATTERN}|[-_]\d{{4,}}\z")
    return F.struct(
        F.when(is_literal, segment).otherwise(shape).alias("text"), shape.alias("shape")
    )


def _generalize(pages: DataFrame, variable_segments: DataFrame) -> DataFrame:
    def mask_part(part: Column, index: Column) -> Column:
        return F.when(
            F.array_contains("indexes", index), part.withField("text", part.shape)
        ).otherwise(part)

    indexes = variable_segments.groupBy("page").agg(
        F.collect_list("index").alias("indexes")
    )
    return (
        pages.join(indexes, "page", "left")
        .withColumn("parts", F.transform("parts", mask_part))
        .drop("indexes")
    )


def learn_url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each requested URL to its route template, so that per-URL metrics can be grouped by route."""
    requests = read_requests(spark, data_dir)
    url_counts = requests.groupBy("url", "page").agg(
        F.count("*").alias("request_count")
    )
    return url_counts.join(learn_routes(requests), "page").select(
        "url", "route_template", "request_count"
    )


def session_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each session's URL counts by learned route, which keeps even crawler sessions readable."""
    hits = read_hits(spark, data_dir)
    return count_route_hits(hits, learn_routes(read_requests(spark, data_dir)))
