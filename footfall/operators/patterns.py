"""Sequential pattern mining: find pages that many sessions visit in the same order, consecutively or not."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import look_up
from footfall.operators.sequence import with_next_page
from footfall.operators.sessions import SESSION_KEYS
from footfall.storage.scratch import materialize, materialize_and_measure

LONG_SESSION_STEPS = 1_000

# The maximum pattern length that `_prune_session_steps` preserves.
_MAX_PATTERN_LENGTH = 4
_RESULT_SCHEMA = "pages array<string>, session_count bigint, session_share double"


def mine_frequent_sequences(
    hits: DataFrame,
    min_share: Fraction,
    min_sessions: int = 1,
    long_session_steps: int = LONG_SESSION_STEPS,
) -> DataFrame:
    """Return every pattern of two to four ``pages`` with minimum support, and its exact session count and share.

    PrefixSpan needs each session as one array. Two lossless reductions keep the arrays small: hits on infrequent
    pages are dropped, as they cannot be in a frequent pattern, and long sessions are pruned to the hits that
    determine which patterns they contain.
    """
    steps, step_metrics = materialize_and_measure(
        with_next_page(hits).select(*SESSION_KEYS, "step_no", "page"),
        sessions=F.count_if(F.col("step_no") == 1),
        long_sessions=F.count_if(F.col("step_no") == long_session_steps),
    )
    min_support = max(min_sessions, ceil(min_share * step_metrics["sessions"]))
    page_support = steps.groupBy("page").agg(
        F.count_distinct(*SESSION_KEYS).alias("sessions")
    )
    candidates = steps.join(
        materialize(page_support.filter(F.col("sessions") >= min_support)),
        "page",
        "semi",
    )
    if step_metrics["long_sessions"]:
        long_sessions = materialize(
            steps.filter(F.col("step_no") == long_session_steps).select(*SESSION_KEYS)
        )
        short_sessions = candidates.filter(F.col("step_no") < long_session_steps).join(
            long_sessions, list(SESSION_KEYS), "anti"
        )
        candidates = short_sessions.unionByName(
            _prune_session_steps(
                look_up(candidates, long_sessions, list(SESSION_KEYS), "semi")
            )
        )

    itemsets = F.sort_array(
        F.collect_list(F.struct("step_no", F.array("page").alias("item")))
    )["item"]
    sequences, sequence_metrics = materialize_and_measure(
        candidates.groupBy(*SESSION_KEYS)
        .agg(itemsets.alias("sequence"))
        .select("sequence")
        .filter("size(sequence) > 1"),
        count=F.count("*"),
    )
    if sequence_metrics["count"] < min_support:
        return hits.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    # PrefixSpan uses ceil(minSupport * sequence count); subtract 0.5 to absorb floating-point error.
    miner = PrefixSpan(
        minSupport=(min_support - 0.5) / sequence_metrics["count"],
        maxPatternLength=_MAX_PATTERN_LENGTH,
    )
    patterns = miner.findFrequentSequentialPatterns(sequences).filter(
        F.size("sequence") > 1
    )
    return patterns.select(
        F.flatten("sequence").alias("pages"),
        F.col("freq").alias("session_count"),
        (F.col("freq") / step_metrics["sessions"]).alias("session_share"),
    )


def _prune_session_steps(steps: DataFrame) -> DataFrame:
    """Prune sessions to a size that depends only on their distinct pages, preserving patterns of up to four pages.

    Each page's first and last steps are boundaries. If a > b > c > d occurs at all, it occurs with the first
    a, the first b after that, the last d, and the last c before that. Each of those steps is a boundary, or a
    page's first or last step between two adjacent boundaries. All other steps can be dropped.
    """
    boundaries = (
        steps.groupBy(*SESSION_KEYS, "page")
        .agg(F.array(F.min("step_no"), F.max("step_no")).alias("ends"))
        .groupBy(*SESSION_KEYS)
        .agg(F.flatten(F.collect_list("ends")).alias("landmarks"))
    )
    step = F.col("step_no")
    segment = F.size(F.filter("landmarks", lambda boundary: boundary < step))
    return (
        look_up(steps, materialize(boundaries), list(SESSION_KEYS))
        .groupBy(
            *SESSION_KEYS,
            "page",
            segment.alias("stretch"),
            F.array_contains("landmarks", step).alias("landmark"),
        )
        .agg(F.array_distinct(F.array(F.min(step), F.max(step))).alias("ends"))
        .select(*SESSION_KEYS, "page", F.explode("ends").alias("step_no"))
    )
