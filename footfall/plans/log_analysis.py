"""Build the two published outputs from raw logs: the session report and the client ranking."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.statuses import is_success
from footfall.operators.engagement import client_totals, rank_clients, ranking_cte
from footfall.operators.sequence import collect_hit_chunks
from footfall.operators.sessions import (
    SESSION_KEYS,
    SESSION_GAP_MS,
    merge_spans_into_sessions,
    sessionize,
    sessions_cte,
)
from footfall.sinks.ranking import (
    format_ranking_record,
    read_ranking_records,
    write_ranking,
)
from footfall.sinks.session_report import (
    Layout,
    read_session_records,
    read_session_report,
    format_session_records,
    write_session_report,
)
from footfall.sources.access_log import (
    PARSED_LOG_CTE,
    protect_leading_bom,
    is_well_formed,
    log_hits,
    parse_log,
    read_log,
    read_log_table,
)
from footfall.sources.archives import read_archives, restore_archives
from footfall.sources.tables import read_table
from footfall.storage.files import Folder
from footfall.storage.scratch import (
    materialize,
    materialize_and_measure,
    output_path,
    scratch_path,
    write_and_read,
)

logger = logging.getLogger(__name__)

# Output folder names.
REPORT_FOLDER = "sessionUrlInfo"
RANKING_FOLDER = "longestSessionIp"
DAMAGE_FOLDER = "damagedArchives"

# Tie-breakers for sorting raw log hits that have the same timestamp.
_REPORT_FIELDS = ("ts_text", "url")


@dataclass(frozen=True)
class AnalysisOutput:
    """Paths of the output folders written by `analyse_logs`."""

    report: str
    ranking: str
    damaged_archives: str


def analyse_logs(
    spark: SparkSession,
    input_paths: str | list[str],
    output_dir: str,
    *,
    gzipped: bool = True,
    layout: Layout = "text",
    single_file: bool = False,
    gap_ms: int = SESSION_GAP_MS,
) -> AnalysisOutput:
    """Run the full job: write the session report, the client ranking and a JSON list of corrupt archives.

    The logs are read, parsed and sessionized once. ``single_file`` produces one file per report, at the cost of
    writing it in a single task. If any output folder exists, the job fails before writing anything.
    """
    output = AnalysisOutput(
        report=f"{output_dir}/{REPORT_FOLDER}",
        ranking=f"{output_dir}/{RANKING_FOLDER}",
        damaged_archives=f"{output_dir}/{DAMAGE_FOLDER}",
    )
    for folder in (output.report, output.ranking, output.damaged_archives):
        Folder(spark, folder).require_new()

    if gzipped:
        hits = _materialize_archive_hits(
            read_archives(spark, input_paths), output.damaged_archives
        )
    else:
        hits = _materialize_report_hits(read_log(spark, input_paths))
    chunks = _materialize_report_chunks(hits, gap_ms)
    write_session_report(chunks, output.report, layout, single_file)
    write_ranking(
        client_totals(merge_spans_into_sessions(chunks)),
        output.ranking,
        layout,
        single_file,
    )
    return output


def store_sessions(
    lines: DataFrame, output_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Sessionize log lines into two Parquet tables under ``output_dir``, and return the ``sessions`` table.

    ``hits`` holds each session's ordered hits in bounded-size chunks; ``sessions`` has one row per session.
    """
    fields = (*_REPORT_FIELDS, "elb_status_code", "backend_status_code")
    chunks = collect_hit_chunks(materialize(log_hits(lines)), fields, gap_ms)
    chunks = write_and_read(chunks, f"{output_dir}/hits", wide_rows=True)
    chunk_order = F.struct("slot", "slot_part")
    sessions = chunks.groupBy(*SESSION_KEYS).agg(
        F.min_by(F.element_at("hits.ts_text", 1), chunk_order).alias("session_start"),
        F.max_by(F.element_at("hits.ts_text", -1), chunk_order).alias("session_end"),
        (F.max("end_ms") - F.min("start_ms")).alias("duration_ms"),
        F.sum("hit_count").alias("hit_count"),
    )
    return write_and_read(sessions, f"{output_dir}/sessions")


def _materialize_report_hits(lines: DataFrame) -> DataFrame:
    """Materialize the hit columns needed for the report, so the expensive parsing step runs only once."""
    return materialize(log_hits(lines).select("client_ip", "time_ms", *_REPORT_FIELDS))


def _materialize_report_chunks(
    hits: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    return materialize(collect_hit_chunks(hits, _REPORT_FIELDS, gap_ms), wide_rows=True)


def _materialize_archive_hits(
    lines: DataFrame, corruption_report_path: str
) -> DataFrame:
    """Materialize hits like `_materialize_report_hits`, and report corrupt archives without a second input scan."""
    is_corrupt = F.isnotnull("damage")
    hits_and_errors = parse_log(lines).filter(
        is_corrupt | (is_well_formed() & is_success())
    )
    archive_error = F.when(is_corrupt, F.struct("file_path", "damage")).alias("damaged")
    table, counts = materialize_and_measure(
        hits_and_errors.select("client_ip", "time_ms", *_REPORT_FIELDS, archive_error),
        damaged=F.count("damaged"),
    )
    table.filter(F.isnotnull("damaged")).select("damaged.*").write.json(
        corruption_report_path
    )
    if counts["damaged"]:
        logger.warning(
            "Skipped %d damaged archives, listed in %s",
            counts["damaged"],
            corruption_report_path,
        )
    return table.filter(F.isnull("damaged")).drop("damaged")


def analyse_log_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full job on the files in ``log_archives``, and return all output records."""
    archives_path = scratch_path(spark, "archives")
    restore_archives(read_table(spark, data_dir, "log_archives"), archives_path)
    result = analyse_logs(spark, archives_path, output_path(spark, output))
    sessions = read_session_records(spark, result.report).select(
        F.lit(REPORT_FOLDER).alias("folder"), "*"
    )
    clients = read_ranking_records(spark, result.ranking).select(
        F.lit(RANKING_FOLDER).alias("folder"), "*"
    )
    return sessions.unionByName(clients, allowMissingColumns=True)


def sessionize_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read ``access_log`` as text files, sessionize it, and store the sessions with their hits."""
    logs_path = scratch_path(spark, "logs")
    protect_leading_bom(read_log_table(spark, data_dir)).select("log_line").write.text(
        logs_path
    )
    return store_sessions(read_log(spark, logs_path), output_path(spark, output))


def session_url_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the session report of ``access_log`` as CSV, and load it back as a typed table."""
    path = output_path(spark, output)
    write_session_report(
        _materialize_report_chunks(
            _materialize_report_hits(read_log_table(spark, data_dir))
        ),
        path,
        layout="csv",
    )
    return read_session_report(spark, path)


def session_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session report of ``access_log`` as a table of records, without writing it."""
    return format_session_records(
        _materialize_report_chunks(
            _materialize_report_hits(read_log_table(spark, data_dir))
        )
    )


def client_engagement_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the clients in ``access_log`` by total session time, and write the ranking."""
    ranking = rank_clients(client_totals(sessionize(successful_hits(spark, data_dir))))
    write_ranking(ranking, output_path(spark, output))
    return ranking.select(
        "rank_no",
        "client_ip",
        "total_session_ms",
        "session_count",
        format_ranking_record().alias("record_text"),
    )


def successful_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful hits in ``access_log``, with the six columns used for sessionization."""
    return log_hits(read_log_table(spark, data_dir))


LOG_SESSIONS_CTE = (
    f"{PARSED_LOG_CTE}, {sessions_cte('log_hits', order='time_ms, ts_text, url')}"
)

LOG_REPORT_CTE = f"""{LOG_SESSIONS_CTE},
url_lists AS (
    SELECT client_ip, session_id, arg_min(ts_text, hit_no) AS session_start,
           arg_max(ts_text, hit_no) AS session_end, string_agg(url, chr(10) ORDER BY hit_no) AS all_urls
    FROM session_hits GROUP BY ALL),
histograms AS (
    SELECT client_ip, session_id, count(*) AS unique_url_count,
           string_agg(url || '---' || hits, chr(10) ORDER BY url) AS url_counts
    FROM (SELECT client_ip, session_id, url, count(*) AS hits FROM session_hits GROUP BY ALL) GROUP BY ALL),
report AS (
    SELECT * FROM sessions
    JOIN url_lists USING (client_ip, session_id) JOIN histograms USING (client_ip, session_id))"""

# SQL equivalent of the `analyse_logs` output for the lines in ``access_log``.
WRITTEN_RECORDS_SQL = f"""
WITH {LOG_REPORT_CTE}, {ranking_cte()}
SELECT 'sessionUrlInfo' AS folder,
       printf('%s,%s,%s,"%s","%s"', client_ip, session_start, session_end, url_counts, all_urls) AS record_text,
       NULL AS rank_no
FROM report
UNION ALL
SELECT 'longestSessionIp', printf('(%d,%s)', total_session_ms, client_ip), rank_no FROM ranking"""

SESSIONIZE_LOG_SQL = f"""
WITH {LOG_REPORT_CTE}
SELECT client_ip, session_id, session_start, session_end, duration_ms, hit_count FROM report"""

SESSION_URL_REPORT_SQL = f"""
WITH {LOG_REPORT_CTE}
SELECT client_ip, session_start, session_end, url_counts, all_urls, unique_url_count FROM report"""

SESSION_REPORT_RECORDS_SQL = f"""
WITH {LOG_REPORT_CTE}
SELECT client_ip, session_id,
       concat_ws(',', client_ip, session_start, session_end, '"' || url_counts || '"', '"' || all_urls || '"')
           AS record_text
FROM report"""

CLIENT_ENGAGEMENT_RANKING_SQL = f"""
WITH {LOG_SESSIONS_CTE}, {ranking_cte()}
SELECT rank_no, client_ip, total_session_ms, session_count,
       '(' || total_session_ms || ',' || client_ip || ')' AS record_text
FROM ranking"""

SUCCESSFUL_HITS_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT client_ip, elb_status_code, backend_status_code, ts_text, time_ms, url FROM log_hits"""
