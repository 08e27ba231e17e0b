"""Parse Classic Load Balancer access logs: one request per line, with 15 fields delimited by single spaces.

    timestamp elb client:port backend:port request_processing_time backend_processing_time
    response_processing_time elb_status_code backend_status_code received_bytes sent_bytes
    "request" "user_agent" ssl_cipher ssl_protocol

A line's reject reason is the first validation rule that it fails:

``shape``      exactly these fields, with no quotes inside quoted fields and no whitespace inside the others
``timestamp``  a valid ISO-8601 timestamp, interpreted as UTC unless it has an offset
``url``        the request has a second token
``status``     both status codes are 32-bit integers

An unparseable value in any other field becomes null and does not reject the line.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.addresses import split_endpoint
from footfall.functions.statuses import is_success
from footfall.sources.tables import read_table, table_path
from footfall.storage.files import Folder

REJECT_REASONS = ("shape", "timestamp", "url", "status")
HIT_COLUMNS = (
    "client_ip",
    "elb_status_code",
    "backend_status_code",
    "ts_text",
    "time_ms",
    "url",
)
PARSED_SCHEMA = """
    ts_text string, time_ms bigint, elb string, client_ip string, client_port int, backend_ip string,
    backend_port int, request_processing_time double, backend_processing_time double,
    response_processing_time double, elb_status_code int, backend_status_code int, received_bytes bigint,
    sent_bytes bigint, request string, url string, user_agent string, ssl_cipher string, ssl_protocol string"""

_SMALL_BYTES_PER_CORE = 12 << 20
_LINES_PER_RUN = 1_000

# Regex patterns for a line and its fields. They are unambiguous, so even malicious input is matched in linear time.
# Regex matching dominates parsing cost, so the long quoted fields are extracted by splitting instead. Whitespace
# characters are listed explicitly because the JVM matches them twice as fast as the shorthand class.
_WHITESPACE_CHARS = r" \t\n\x0B\f\r"
_TOKEN = rf"[^{_WHITESPACE_CHARS}]+"
_ENDPOINT = rf"[^{_WHITESPACE_CHARS}][^:{_WHITESPACE_CHARS}]*:{_TOKEN}"
_BEFORE_QUOTES = rf'\A{_TOKEN} {_TOKEN} {_ENDPOINT} {_ENDPOINT}(?: {_TOKEN}){{7}} "'
_AFTER_QUOTES = rf"\A {_TOKEN} {_TOKEN}\z"
_LOCAL_DATETIME = r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
_ZONE_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def read_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text logs into a ``log_line`` column. Spark decompresses ``.gz`` files and fails on corrupt ones."""
    return spark.read.text(paths, recursiveFileLookup=True).toDF("log_line")


def protect_leading_bom(lines_df: DataFrame) -> DataFrame:
    """Prepend a newline to each ``log_line`` that starts with a BOM, so it survives a round trip through text files.

    Readers strip U+FEFF from the first line of a file. The extra empty line is rejected as malformed.
    """
    line = F.col("log_line")
    has_bom = line.startswith("\N{ZERO WIDTH NO-BREAK SPACE}")
    return lines_df.withColumn(
        "log_line", F.when(has_bom, F.concat(F.lit("\n"), line)).otherwise(line)
    )


def read_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``access_log`` table, repartitioning small inputs for parallel parsing.

    A few small files may have too few row groups to use all cores. Parsing costs several times more than a
    shuffle, so these tables are repartitioned first. Larger tables keep their input partitioning.
    """
    lines_df = read_table(spark, data_dir, "access_log")
    cores = spark.sparkContext.defaultParallelism
    has_few_files = 2 * len(lines_df.inputFiles()) < cores
    if (
        has_few_files
        and Folder(spark, table_path(data_dir, "access_log")).size()
        < cores * _SMALL_BYTES_PER_CORE
    ):
        return lines_df.repartition(
            cores, "file_id", F.floor(F.col("line_no") / _LINES_PER_RUN)
        )
    return lines_df


def parse_log(lines_df: DataFrame) -> DataFrame:
    """Parse ``log_line`` into typed columns and add ``reject_reason``, which is null for well-formed lines.

    Returns one row per line and never fails on malformed input. The parsed fields of rejected lines are
    undefined. Also supports streaming DataFrames.
    """
    expensive_steps, fields = _build_parse_expressions()
    for step in expensive_steps:
        lines_df = lines_df.select("*", step)
    return lines_df.withColumns(fields).drop("_head", "_tail", "_has_shape")


def is_well_formed() -> Column:
    return F.isnull("reject_reason")


def log_hits(lines_df: DataFrame, statuses: Sequence[int] = (200,)) -> DataFrame:
    """Return `HIT_COLUMNS` for well-formed lines whose ELB and backend status codes are both in ``statuses``."""
    return (
        parse_log(lines_df)
        .filter(is_well_formed() & is_success(statuses))
        .select(*HIT_COLUMNS)
    )


@cache
def _build_parse_expressions() -> tuple[list[Column], dict[str, Column]]:
    line, head = F.col("log_line"), F.col("_head")
    # head[11] holds the rest of the line: "request" "user_agent" ssl_cipher ssl_protocol.
    request, separator, user_agent, after_quotes = (
        F.get("_tail", index) for index in range(1, 5)
    )
    expensive_steps = [
        _with_optimizer_barrier(
            _head=F.when(line.rlike(_BEFORE_QUOTES), F.split(line, " ", 12))
        ),
        _with_optimizer_barrier(_tail=F.split(head[11], '"', 5)),
        _with_optimizer_barrier(
            _has_shape=F.coalesce(
                (separator == " ") & after_quotes.rlike(_AFTER_QUOTES), F.lit(False)
            ),
            time_ms=_parse_epoch_ms(head[0]),
            url=F.nullif(F.get(F.split(request, " ", 3), 1), F.lit("")),
            elb_status_code=_parse_number(head[7], "int"),
            backend_status_code=_parse_number(head[8], "int"),
        ),
    ]
    client_ip, client_port = split_endpoint(head[2])
    backend_ip, backend_port = split_endpoint(head[3])
    tls_fields = F.split(after_quotes, " ")
    return expensive_steps, {
        "ts_text": head[0],
        "elb": head[1],
        "client_ip": client_ip,
        "client_port": _parse_number(client_port, "int"),
        "backend_ip": backend_ip,
        "backend_port": _parse_number(backend_port, "int"),
        "request_processing_time": _parse_number(head[4], "double"),
        "backend_processing_time": _parse_number(head[5], "double"),
        "response_processing_time": _parse_number(head[6], "double"),
        "received_bytes": _parse_number(head[9], "bigint"),
        "sent_bytes": _parse_number(head[10], "bigint"),
        "request": request,
        "user_agent": user_agent,
        "ssl_cipher": F.get(tls_fields, 1),
        "ssl_protocol": F.get(tls_fields, 2),
        "reject_reason": F.when(~F.col("_has_shape"), "shape")
        .when(F.isnull("time_ms"), "timestamp")
        .when(F.isnull("url"), "url")
        .when(F.isnull("elb_status_code") | F.isnull("backend_status_code"), "status"),
    }


def _with_optimizer_barrier(**columns: Column) -> Column:
    """Wrap the columns in a single-row generator so they are evaluated only once.

    With a plain projection, the optimizer would inline them into every downstream filter that references them.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def _parse_epoch_ms(text: Column) -> Column:
    with_zone = F.when(text.rlike(rf"\A{_LOCAL_DATETIME}{_ZONE_OFFSET}\z"), text).when(
        text.rlike(rf"\A{_LOCAL_DATETIME}\z"), F.concat(text, F.lit("Z"))
    )
    return F.unix_millis(with_zone.try_cast("timestamp"))


def _parse_number(text: Column, type_name: str) -> Column:
    """Validate the numeric format before casting, since a cast alone accepts padding, 'NaN', '1f', etc."""
    return F.when(
        text.rlike(_DECIMAL if type_name == "double" else _INTEGER),
        text.try_cast(type_name),
    )


def _integer_sql(field: str, type_name: str) -> str:
    return rf"CASE WHEN regexp_full_match(f.{field}, '[+-]?\d+') THEN TRY_CAST(f.{field} AS {type_name}) END"


def _decimal_sql(field: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match(f.{field}, '{pattern}') THEN TRY_CAST(f.{field} AS DOUBLE) END"


PARSED_LOG_CTE = rf"""
fields AS (
    SELECT *, regexp_extract(
        log_line,
        '^' || repeat('([^\s\v]+) ', 2) || repeat('([^\s\v]+):([^\s\v]+) ', 2) || repeat('([^\s\v]+) ', 7)
            || repeat('"([^"]*)" ', 2) || '([^\s\v]+) ([^\s\v]+)$',
        ['stamp', 'elb', 'client', 'client_port', 'backend', 'backend_port', 'queued', 'served', 'returned',
         'elb_status', 'backend_status', 'received', 'sent', 'request', 'agent', 'cipher', 'protocol']) AS f
    FROM access_log),
stamps AS (
    SELECT *, regexp_extract(f.stamp, '^({_LOCAL_DATETIME})({_ZONE_OFFSET}?)$', ['wall', 'shift']) AS t FROM fields),
typed AS (
    SELECT file_id, line_no, delivered_at, log_line, f.stamp AS ts_text,
           epoch_ms(TRY_CAST(left(t.wall, 23) AS TIMESTAMP)) - CASE WHEN length(t.shift) = 6 THEN
               3600000 * CAST(t.shift[1:3] AS BIGINT) + 60000 * CAST(t.shift[1] || t.shift[5:6] AS BIGINT)
               ELSE 0 END AS time_ms,
           f.elb AS elb, f.client AS client_ip, {_integer_sql("client_port", "INT")} AS client_port,
           f.backend AS backend_ip, {_integer_sql("backend_port", "INT")} AS backend_port,
           {_decimal_sql("queued")} AS request_processing_time,
           {_decimal_sql("served")} AS backend_processing_time,
           {_decimal_sql("returned")} AS response_processing_time,
           {_integer_sql("elb_status", "INT")} AS elb_status_code,
           {_integer_sql("backend_status", "INT")} AS backend_status_code,
           {_integer_sql("received", "BIGINT")} AS received_bytes,
           {_integer_sql("sent", "BIGINT")} AS sent_bytes,
           f.request AS request, split_part(f.request, ' ', 2) AS url, f.agent AS user_agent,
           f.cipher AS ssl_cipher, f.protocol AS ssl_protocol
    FROM stamps),
parsed AS MATERIALIZED (
    SELECT *, CASE WHEN coalesce(ts_text, '') = '' THEN 'shape'
                   WHEN time_ms IS NULL THEN 'timestamp'
                   WHEN url = '' THEN 'url'
                   WHEN elb_status_code IS NULL OR backend_status_code IS NULL THEN 'status'
              END AS reject_reason
    FROM typed),
log_hits AS (
    SELECT * FROM parsed WHERE reject_reason IS NULL AND elb_status_code = 200 AND backend_status_code = 200)"""
