"""Unsupervised session models: clustering and anomaly detection."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.statuses import is_failure
from footfall.functions.urls import PAGE_TYPES, classify_page
from footfall.operators.sessions import sessionize
from footfall.plans.sessions import compute_session_sizes
from footfall.sources.requests import read_hits, read_requests
from footfall.storage.scratch import materialize_and_measure

_SIZE_COLUMNS = ("duration_ms", "hit_count", "unique_url_count")
_CELLS_PER_STDDEV = 20
_BINS_PER_UNIT = 20


def session_clusters(
    sessions: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` to the output of `compute_session_sizes`, using k-means on standardized log features.

    Clusters are numbered from short sessions to long. Sessions are first aggregated on a fine grid, and k-means
    runs on the weighted cell means, so the cost of its many iterations is independent of the session count.
    """
    logs = {name: F.log1p(name) for name in _SIZE_COLUMNS}
    stat_exprs = {
        name: F.array(F.avg(log), F.stddev_pop(log), F.max(log) - F.min(log))
        for name, log in logs.items()
    }
    sessions, stats = materialize_and_measure(sessions, **stat_exprs)
    features = [
        (logs[name] - mean) / stddev if span else F.lit(0.0)
        for name, (mean, stddev, span) in stats.items()
    ]

    cells, num_cells = _pool(
        sessions,
        features,
        [F.floor(feature * _CELLS_PER_STDDEV) for feature in features],
    )
    if num_cells < num_clusters:
        cells, num_cells = _pool(sessions, features, cell=features)
    if num_cells < 2:
        return sessions.withColumn("cluster_no", F.lit(0))
    kmeans = KMeans(
        k=num_clusters, weightCol="weight", maxIter=100, tol=5e-3, seed=seed
    )
    centroids = kmeans.fit(
        cells.withColumn("features", array_to_vector(F.col("mean")))
    ).clusterCenters()

    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            (feature - float(value)) ** 2
            for feature, value in zip(features, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, sorted(centroids, key=np.sum)))
    return sessions.withColumn(
        "cluster_no",
        F.array_position(distances, F.array_min(distances)).cast("int") - 1,
    )


def _pool(
    sessions: DataFrame, features: list[Column], cell: list[Column]
) -> tuple[DataFrame, int]:
    """Return each grid cell's ``mean`` feature vector and ``weight`` (session count), and the number of cells."""
    aggregated = sessions.groupBy(F.array(*cell).alias("cell")).agg(
        F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("weight")
    )
    cells, metrics = materialize_and_measure(aggregated, size=F.count("*"))
    return cells, metrics["size"]


def score_session_anomalies(requests: DataFrame) -> DataFrame:
    """Compute an anomaly score for each session and report the feature that contributes most.

    Requests of every status are sessionized, since a scanner that only gets errors would otherwise have no session.
    Sessions are therefore numbered by ``visit_no``, which may differ from ``session_id`` in other tables.
    A feature's surprisal is -log10 of the fraction of sessions with a value at least as extreme, and
    ``unusual_score`` is the sum of the surprisals: 0 is entirely typical, and each extra point is ten times rarer.
    """
    conditions = {page_type: F.col("kind") == page_type for page_type in PAGE_TYPES} | {
        "failure_count": is_failure()
    }
    measures = {
        name: (F.sum, condition.cast("long")) for name, condition in conditions.items()
    }
    sessions, totals = materialize_and_measure(
        sessionize(
            requests.withColumn("kind", classify_page(F.col("page"))), measures=measures
        ),
        # Weight sessions equally in the baseline page type distribution, so that a crawler can't dominate it.
        **{
            page_type: (F.zeroifnull(F.sum(F.col(page_type) / F.col("hit_count"))) + 1)
            for page_type in PAGE_TYPES
        },
    )
    baseline_mix = {
        page_type: total / sum(totals.values()) for page_type, total in totals.items()
    }

    features = _build_anomaly_features(baseline_mix)
    binned = sessions.withColumns(
        {name: F.floor(feature * _BINS_PER_UNIT) for name, feature in features.items()}
    )
    scored = binned.withColumns(_compute_tail_surprisal(binned, list(features)))
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("surprise"), F.lit(name).alias("name"))
            for name in features
        )
    )
    return scored.select(
        "client_ip",
        F.col("session_id").alias("visit_no"),
        "start_ms",
        "duration_ms",
        F.col("hit_count").alias("request_count"),
        "failure_count",
        sum(map(F.col, features)).alias("unusual_score"),
        top_feature["name"].alias("main_reason"),
    )


def _build_anomaly_features(baseline_mix: dict[str, float]) -> dict[str, Column]:
    """Build log-scale anomaly features. Higher values are more extreme, and null means not applicable."""
    hit_count = F.col("hit_count")
    failure_count = F.col("failure_count")
    # Two requests may just be a page and its image, which says nothing about the request rate.
    log_mean_gap = F.when(
        hit_count > 2, F.log1p(F.col("duration_ms") / (hit_count - 1))
    )
    # Log-likelihood ratio of the session's page type distribution against the baseline.
    llr = sum(
        F.zeroifnull(F.col(name) * F.log(F.col(name) / hit_count / p))
        for name, p in baseline_mix.items()
    )
    return {
        "many_requests": F.log(hit_count),
        "fast_pace": -log_mean_gap,
        "slow_pace": log_mean_gap,
        "odd_pages": F.log1p(F.abs(llr)),
        "many_failures": F.log1p(failure_count * failure_count / hit_count),
    }


def _compute_tail_surprisal(
    binned: DataFrame, feature_names: list[str]
) -> dict[str, Column]:
    """Return, per binned column, an expression for -log10 of the fraction of rows in the same or a higher bin.

    Logarithms of 64-bit numbers span under a thousand bins per feature, which bounds the data collected to the driver.
    """
    histograms = (
        binned.unpivot([], feature_names, "trait", "bin")
        .dropna()
        .groupBy("trait", "bin")
        .count()
        .collect()
    )
    surprisals = {}
    for name in feature_names:
        counts = {
            row["bin"]: row["count"] for row in histograms if row["trait"] == name
        } or {0: 1}
        tail_counts = np.cumsum(
            [
                counts.get(bin_index, 0)
                for bin_index in range(max(counts), min(counts) - 1, -1)
            ]
        )
        lookup_table = F.from_json(
            F.lit(str(np.log10(tail_counts[-1] / tail_counts).tolist())),
            "array<double>",
        )
        surprisals[name] = F.zeroifnull(
            lookup_table[(max(counts) - F.col(name)).cast("int")]
        )
    return surprisals


def cluster_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions into five clusters by duration, hit count and distinct URL count."""
    return session_clusters(
        compute_session_sizes(read_hits(spark, data_dir)).drop("start_ms")
    )


def score_unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions for anomalies in request rate, page mix or failures, without labels."""
    return score_session_anomalies(read_requests(spark, data_dir))
