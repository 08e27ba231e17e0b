"""Consolidate the full log history from all sources into one persistent set of Parquet tables.

<output>/requests      typed requests with their ``source``, partitioned by ``log_date``
<output>/quarantine    malformed lines with their lineage and reject reason
<output>/skipped_files corrupt archives, and files that duplicate another file from the same source
<output>/sessions      sessions across all sources, with the number of ``sources`` that each spans
<output>/ranking       clients ranked by total session time
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import utc_date
from footfall.functions.statuses import is_success
from footfall.operators.engagement import client_totals, rank_clients, ranking_cte
from footfall.operators.joins import look_up
from footfall.operators.sessions import sessionize, sessions_cte
from footfall.plans.delivery_checks import find_duplicate_archives, reconcile_files
from footfall.sources.access_log import (
    PARSED_LOG_CTE,
    is_well_formed,
    parse_log,
    read_log_table,
)
from footfall.sources.archives import get_original_path, read_archives, restore_archives
from footfall.sources.requests import REQUEST_HITS_CTE
from footfall.sources.tables import read_table
from footfall.storage.files import Folder
from footfall.storage.scratch import (
    materialize,
    materialize_and_measure,
    output_path,
    scratch_path,
    write_and_read,
)

# Maps each source to its request count column in the client summary.
SOURCES = {
    "log_archives": "archive_requests",
    "requests": "typed_requests",
    "access_log": "log_requests",
}

_FILE_KEY = ["source", "file"]


def consolidate(
    archive_lines: DataFrame,
    typed_requests: DataFrame,
    log_lines: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the tables under the new directory ``output_dir``, and return a per-client summary.

    ``archive_lines`` comes from `read_archives`. The job fails before writing sessions unless the row counts
    reconcile: every input record must be stored, quarantined or part of a skipped duplicate file.
    """
    Folder(typed_requests.sparkSession, output_dir).require_new()
    archive_lines, archive_metrics = materialize_and_measure(
        archive_lines, lines=F.count("log_line")
    )
    skipped_files = write_and_read(
        _find_skipped_files(archive_lines, log_lines), f"{output_dir}/skipped_files"
    )

    intact = _select_with_lineage(
        archive_lines.filter(F.isnull("damage")),
        "log_archives",
        "file_path",
        "line_no",
        "log_line",
    )
    lines = intact.union(
        _select_with_lineage(log_lines, "access_log", "file_id", "line_no", "log_line")
    )
    parsed, parse_metrics = _parse_included_files(lines, skipped_files)
    rejected = parsed.filter(~is_well_formed()).select(
        *_FILE_KEY, "line_no", "log_line", "reject_reason"
    )
    quarantine = write_and_read(rejected.hint("rebalance"), f"{output_dir}/quarantine")
    requests = _write_requests(
        parsed.filter(is_well_formed()), typed_requests, f"{output_dir}/requests"
    )

    source_totals = {name: F.zeroifnull(F.sum(name)) for name in SOURCES.values()}
    request_counts, stored_counts = materialize_and_measure(
        _count_requests_by_client(requests), **source_totals
    )
    # Count typed rows separately: they feed straight into a shuffle, where an Observation overcounts on task retries.
    input_count = (
        archive_metrics["lines"] + parse_metrics["log_lines"] + typed_requests.count()
    )
    accounted_count = (
        sum(stored_counts.values())
        + quarantine.count()
        + parse_metrics["skipped_lines"]
    )
    if input_count != accounted_count:
        raise RuntimeError(
            f"read {input_count} lines and rows, but {output_dir} accounts for {accounted_count}"
        )

    source_bits = sum(
        (F.col("source") == source).cast("int") * 2**bit
        for bit, source in enumerate(SOURCES)
    )
    sessions = sessionize(
        requests.filter(is_success()), measures={"sources": (F.bit_or, source_bits)}
    )
    sessions = write_and_read(
        sessions.withColumn("sources", F.bit_count("sources")), f"{output_dir}/sessions"
    )
    ranking = write_and_read(
        rank_clients(client_totals(sessions)), f"{output_dir}/ranking"
    )
    return _build_client_summary(request_counts, sessions, ranking)


def _select_with_lineage(
    df: DataFrame, source: str, file: str, *columns: str
) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col(file).cast("string").alias("file"),
        *columns,
    )


def _find_skipped_files(archive_lines: DataFrame, log_lines: DataFrame) -> DataFrame:
    duplicate_logs = reconcile_files(log_lines, with_outcomes=False).dropna(
        subset="copy_of"
    )
    duplicate_logs = duplicate_logs.withColumn(
        "copy_of", F.col("copy_of").cast("string")
    )
    skipped_dfs = [
        _select_with_lineage(
            archive_lines.dropna(subset="damage"), "log_archives", "file_path", "damage"
        ),
        _select_with_lineage(
            find_duplicate_archives(archive_lines.filter(F.isnull("damage"))),
            "log_archives",
            "file_path",
            "copy_of",
        ),
        _select_with_lineage(duplicate_logs, "access_log", "file_id", "copy_of"),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), skipped_dfs
    ).hint("rebalance")


def _parse_included_files(
    lines: DataFrame, skipped_files: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Parse the lines of the files that aren't skipped. The same pass counts ``log_lines`` and ``skipped_lines``."""
    observation = Observation()
    is_skipped = F.isnotnull("skip")
    flagged = look_up(
        lines,
        skipped_files.select(*_FILE_KEY, F.lit(True).alias("skip")),
        _FILE_KEY,
        "left",
    ).observe(
        observation,
        F.count_if(F.col("source") == "access_log").alias("log_lines"),
        F.count_if(is_skipped).alias("skipped_lines"),
    )
    parsed = parse_log(flagged.filter(~is_skipped).drop("skip"))
    parsed = materialize(
        parsed.withColumn("log_line", F.when(~is_well_formed(), F.col("log_line")))
    )
    return parsed, observation.get


def _write_requests(
    parsed: DataFrame, typed_requests: DataFrame, path: str
) -> DataFrame:
    """Union and write parsed and typed requests. In parsed rows, '-' becomes null and ``ts`` has ms precision."""
    nullable_columns = {
        name: F.col(name) for name in ("user_agent", "ssl_cipher", "ssl_protocol")
    }
    nullable_columns["http_method"] = F.substring_index("request", " ", 1)
    parsed = parsed.withColumns(
        {
            name: F.nullif(column, F.lit("-"))
            for name, column in nullable_columns.items()
        }
    )
    parsed = parsed.withColumn("ts", F.timestamp_millis("time_ms")).drop(
        "request", "log_line", "reject_reason"
    )
    typed_requests = typed_requests.withColumns(
        {"time_ms": F.unix_millis("ts"), "source": F.lit("requests")}
    )

    requests = typed_requests.unionByName(parsed, allowMissingColumns=True).withColumn(
        "log_date", utc_date("time_ms")
    )
    requests.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(path)
    return requests.sparkSession.read.schema(requests.schema).parquet(path)


def _count_requests_by_client(requests: DataFrame) -> DataFrame:
    source_counts = [
        F.count_if(F.col("source") == source).alias(name)
        for source, name in SOURCES.items()
    ]
    return requests.groupBy("client_ip").agg(*source_counts)


def _build_client_summary(
    request_counts: DataFrame, sessions: DataFrame, ranking: DataFrame
) -> DataFrame:
    multi_source = (
        sessions.filter("sources > 1")
        .groupBy("client_ip")
        .agg(F.count("*").alias("spanning_sessions"))
    )
    clients = request_counts.join(ranking, "client_ip", "left")
    metrics = ["hit_count", "session_count", "spanning_sessions", "total_session_ms"]
    summary = clients.join(multi_source, "client_ip", "left").select(
        "client_ip", *SOURCES.values(), *metrics, "rank_no"
    )
    return summary.fillna(dict.fromkeys(metrics, 0))


def consolidate_log_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate archives, typed requests and raw logs, and rank clients over the full history."""
    output_dir = output_path(spark, output)
    archive_dir = scratch_path(spark, "archives")
    restore_archives(read_table(spark, data_dir, "log_archives"), archive_dir)
    lines = read_archives(spark, archive_dir).withColumn(
        "file_path", get_original_path("file_path", archive_dir)
    )
    return consolidate(
        lines,
        read_table(spark, data_dir, "requests"),
        read_log_table(spark, data_dir),
        output_dir,
    )


# SQL equivalent of `consolidate`. Expects the lines of intact archives in ``access_log``, under negative file ids.
CONSOLIDATED_CLIENTS_SQL = f"""
WITH {PARSED_LOG_CTE}, {REQUEST_HITS_CTE},
files AS (SELECT file_id, list(log_line ORDER BY line_no) AS content FROM access_log GROUP BY file_id),
history AS (
    SELECT sign(file_id + 0.5) AS source, client_ip, time_ms, elb_status_code, backend_status_code FROM parsed
    WHERE reject_reason IS NULL AND file_id IN (SELECT min(file_id) FROM files GROUP BY file_id < 0, content)
    UNION ALL SELECT 0, client_ip, time_ms, elb_status_code, backend_status_code FROM timed),
all_hits AS (SELECT * FROM history WHERE elb_status_code = 200 AND backend_status_code = 200),
{sessions_cte("all_hits")}, {ranking_cte()},
spanning AS (SELECT client_ip FROM session_hits GROUP BY client_ip, session_id HAVING min(source) < max(source))
SELECT client_ip, count(*) FILTER (source < 0) AS archive_requests, count(*) FILTER (source = 0) AS typed_requests,
       count(*) FILTER (source > 0) AS log_requests, coalesce(max(hit_count), 0) AS hit_count,
       coalesce(max(session_count), 0) AS session_count,
       (SELECT count(*) FROM spanning WHERE spanning.client_ip = history.client_ip) AS spanning_sessions,
       coalesce(max(total_session_ms), 0) AS total_session_ms, max(rank_no) AS rank_no
FROM history LEFT JOIN ranking USING (client_ip) GROUP BY client_ip"""
