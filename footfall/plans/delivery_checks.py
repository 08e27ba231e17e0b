"""Check delivered log files for corruption, malformed lines and duplicates before analysis."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.statuses import is_success
from footfall.operators.joins import look_up
from footfall.operators.ranking import with_rank
from footfall.sources.access_log import (
    PARSED_LOG_CTE,
    REJECT_REASONS,
    is_well_formed,
    parse_log,
    read_log_table,
)
from footfall.sources.archives import (
    get_original_path,
    read_archives,
    restore_archives,
    summarize_archives,
)
from footfall.sources.tables import read_table
from footfall.storage.scratch import (
    materialize,
    materialize_and_measure,
    output_path,
    scratch_path,
)
from footfall.storage.store import Batch, Store, Table

logger = logging.getLogger(__name__)

LINES = Table("lines", "file_path string, line_no bigint, log_line string")
DAMAGED_ARCHIVES = Table("damaged_archives", "file_path string, damage string")


def store_archive_lines(batch: Batch, lines: DataFrame) -> None:
    """Append the result of `read_archives` to `LINES` and `DAMAGED_ARCHIVES`, decompressing each archive once."""
    written = batch.distribute(
        lines, {LINES: F.isnull("damage"), DAMAGED_ARCHIVES: F.isnotnull("damage")}
    )
    for folder in written[DAMAGED_ARCHIVES].folders.values():
        logger.warning(
            "Skipped the damaged archives listed in %s/%s", batch.store.path, folder
        )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Classify each archive as 'damaged', 'empty', 'ok', or a 'copy' of the earliest one with the same content."""
    summaries = materialize(
        summarize_archives(archives.withColumn("packed_bytes", F.length("gz_bytes")))
    )
    originals = (
        summaries.filter(F.col("text_bytes") > 0)
        .groupBy("text_sha256")
        .agg(
            F.min(F.struct("delivered_at", "file_path"))["file_path"].alias("original")
        )
    )
    is_duplicate = F.col("original") != F.col("file_path")
    file_state = (
        F.when(F.isnull("text_bytes"), "damaged")
        .when(F.col("text_bytes") == 0, "empty")
        .when(is_duplicate, "copy")
        .otherwise("ok")
    )
    return look_up(summaries, originals, "text_sha256", "left").select(
        "file_path",
        file_state.alias("file_state"),
        F.when(is_duplicate, F.col("original")).alias("copy_of"),
        F.col("packed_bytes").cast("long"),
        "text_bytes",
        "line_count",
    )


def find_duplicate_archives(lines: DataFrame) -> DataFrame:
    """Return each duplicate's ``file_path``, with the lowest path that has the same line sequence as ``copy_of``."""
    files = materialize(lines.groupBy("file_path").agg(_fingerprint(F.col("line_no"))))
    originals = files.groupBy("fingerprint").agg(F.min("file_path").alias("copy_of"))
    return (
        look_up(files, originals, "fingerprint")
        .filter("file_path != copy_of")
        .drop("fingerprint")
    )


def reconcile_files(lines: DataFrame, with_outcomes: bool = True) -> DataFrame:
    """Count each file's lines by outcome, and map duplicates to the lowest ``file_id`` with the same line sequence.

    Files are compared by a fingerprint that is aggregated along with the counts, to avoid shuffling lines.
    Only the outcome counts and time range require parsing. Set ``with_outcomes=False`` to omit those columns.
    """
    valid_time_ms = F.when(is_well_formed(), F.col("time_ms"))
    outcome_aggs = [
        *(
            F.count_if(F.col("reject_reason") == reason).alias(f"bad_{reason}")
            for reason in REJECT_REASONS
        ),
        F.count_if(is_well_formed() & ~is_success()).alias("other_status"),
        F.count_if(is_well_formed() & is_success()).alias("hit_count"),
        F.min(valid_time_ms).alias("first_ms"),
        F.max(valid_time_ms).alias("last_ms"),
    ]
    df, extra_aggs = (parse_log(lines), outcome_aggs) if with_outcomes else (lines, [])
    file_stats = df.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        *extra_aggs,
        _fingerprint(F.col("line_no")),
        ((F.min("line_no") != 1) | (F.max("line_no") != F.count("*"))).alias(
            "has_holes"
        ),
    )
    files, metrics = materialize_and_measure(file_stats, holes=F.count_if("has_holes"))
    if metrics["holes"]:
        with_gaps = files.filter("has_holes").drop("fingerprint")
        renumbered = with_gaps.join(
            _fingerprint_by_position(lines.join(with_gaps, "file_id", "semi")),
            "file_id",
        )
        files = files.filter("NOT has_holes").unionByName(renumbered)

    originals = files.groupBy("fingerprint").agg(F.min("file_id").alias("original"))
    copy_of = F.nullif("original", "file_id")
    joined = look_up(files, originals, "fingerprint")
    return joined.withColumn("copy_of", copy_of).drop(
        "fingerprint", "has_holes", "original"
    )


def _fingerprint(position: Column) -> Column:
    """Aggregate lines and their positions into a 128-bit hash that is independent of row order."""
    hashes = F.bit_xor(F.xxhash64(position, "log_line")), F.bit_xor(
        F.xxhash64("log_line", position)
    )
    return F.concat_ws(":", *hashes).alias("fingerprint")


def _fingerprint_by_position(lines: DataFrame) -> DataFrame:
    """Fingerprint files by relative line position, ignoring gaps in their line numbers."""
    ranked = with_rank(
        lines.select("file_id", "line_no", "log_line"), ["file_id", "line_no"]
    )
    first_ranks = ranked.groupBy("file_id").agg(F.min("rank_no").alias("first_rank"))
    position = F.col("rank_no") - F.col("first_rank") + 1
    return (
        look_up(ranked, first_ranks, "file_id")
        .groupBy("file_id")
        .agg(_fingerprint(position))
    )


def read_log_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompress the files in ``log_archives`` into one stored table of lines, with source path and line number."""
    archive_dir = scratch_path(spark, "archives")
    restore_archives(read_table(spark, data_dir, "log_archives"), archive_dir)
    lines = read_archives(spark, archive_dir).withColumn(
        "file_path", get_original_path("file_path", archive_dir)
    )
    store = Store(spark, output_path(spark, output))
    store.apply("log_archives", store_archive_lines, lines)
    return store.read(LINES)


def audit_log_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every file in ``log_archives``."""
    return audit_archives(read_table(spark, data_dir, "log_archives"))


def reconcile_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts by outcome for every file in ``access_log``."""
    return reconcile_files(read_log_table(spark, data_dir))


RECONCILE_LOG_FILES_SQL = f"""
WITH {PARSED_LOG_CTE},
outcomes AS (
    SELECT *, coalesce(reject_reason, if(elb_status_code = 200 AND backend_status_code = 200, 'hit', 'other'))
              AS outcome
    FROM parsed),
files AS (
    SELECT file_id, count(*) AS line_count,
           count(*) FILTER (outcome = 'shape') AS bad_shape,
           count(*) FILTER (outcome = 'timestamp') AS bad_timestamp,
           count(*) FILTER (outcome = 'url') AS bad_url,
           count(*) FILTER (outcome = 'status') AS bad_status,
           count(*) FILTER (outcome = 'other') AS other_status,
           count(*) FILTER (outcome = 'hit') AS hit_count,
           min(time_ms) FILTER (reject_reason IS NULL) AS first_ms,
           max(time_ms) FILTER (reject_reason IS NULL) AS last_ms,
           string_agg(log_line, chr(10) ORDER BY line_no) AS whole_text
    FROM outcomes GROUP BY file_id)
SELECT * EXCLUDE (whole_text), nullif(min(file_id) OVER (PARTITION BY whole_text), file_id) AS copy_of
FROM files"""
