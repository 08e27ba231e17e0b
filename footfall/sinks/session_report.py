"""Write and read the session report: one five-field record per session, with no header.

    client_ip,session_start,session_end,"url---count
    url---count","url
    url
    url"

Start and end are the timestamp strings of the first and last hit. The first list counts each distinct URL, in URL
order; the second has every hit's URL, in time order. The lists are always quoted and need no escaping, as a parsed
URL contains no quotes. Layout ``text`` writes ``client_ip`` verbatim, and ``csv`` quotes it where CSV requires.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.sessions import SESSION_KEYS

Layout = Literal["text", "csv"]

REPORT_SCHEMA = "client_ip string, session_start string, session_end string, url_counts string, all_urls string"


def format_url_count(url: Column | str, count: Column | str) -> Column:
    return F.concat_ws("---", url, count)


def write_session_report(
    chunks: DataFrame, path: str, layout: Layout = "text", single_file: bool = False
) -> None:
    """Write the report from the output of `footfall.operators.sequence.collect_hit_chunks`. Fails if ``path`` exists.

    A record is never built as a single value or buffered in a window. Its fragments are formatted in parallel; then
    one task streams them through spillable sorts into a single file. Session size is therefore limited by that
    task's disk space, not its memory.
    """
    url_counts = _format_url_counts(chunks)
    # One narrow row per session identifies the fragments that start the record, separate its lists and end it.
    url_bounds = url_counts.groupBy(*SESSION_KEYS).agg(
        F.min("url").alias("first_url"), F.max(F.struct("url", "text")).alias("last")
    )
    record_metadata = _build_record_prefixes(chunks, layout).join(
        url_bounds, list(SESSION_KEYS)
    )
    fragments = url_counts.unionByName(
        _format_url_lists(chunks), allowMissingColumns=True
    ).repartition(*SESSION_KEYS)

    url, position = F.col("url"), F.col("place")
    is_first_line = F.coalesce(
        url, F.when(position == F.col("first_place"), F.col("last.url"))
    ) == F.col("first_url")
    text = F.concat_ws(
        "",
        F.when(is_first_line, F.col("opening")),
        # The last URL count is written on the same line as the first hit's URL.
        F.when(position == F.col("first_place"), F.concat("last.text", F.lit('","'))),
        "text",
        F.when(position == F.col("last_place"), '"'),
    )
    lines = fragments.join(record_metadata.hint("merge"), list(SESSION_KEYS)).filter(
        ~url.eqNullSafe(F.col("last.url"))
    )
    lines = lines.select(*SESSION_KEYS, url, position, text.alias("text"))
    if single_file:
        lines = lines.repartition(1)
    sorted_lines = lines.sortWithinPartitions(
        *SESSION_KEYS, url.asc_nulls_last(), position
    )
    sorted_lines.select("text").write.option("maxRecordsPerFile", 0).text(path)


def format_session_records(chunks: DataFrame, layout: Layout = "text") -> DataFrame:
    """Return each session's ``record_text``, formatted exactly as `write_session_report` would write it.

    Each record is built as a single value, so it must fit in a task's memory and within Spark's 2 GB limit.
    """

    def concat_fragments(
        fragments: DataFrame, order_col: str, output_col: str
    ) -> DataFrame:
        sorted_texts = F.sort_array(F.collect_list(F.struct(order_col, "text")))["text"]
        return fragments.groupBy(*SESSION_KEYS).agg(
            F.array_join(sorted_texts, "\n").alias(output_col)
        )

    url_counts = concat_fragments(_format_url_counts(chunks), "url", "counts")
    urls = concat_fragments(_format_url_lists(chunks), "place", "urls")
    sessions = (
        _build_record_prefixes(chunks, layout)
        .join(url_counts.hint("merge"), list(SESSION_KEYS))
        .join(urls.hint("merge"), list(SESSION_KEYS))
    )
    record = F.concat("opening", "counts", F.lit('","'), "urls", F.lit('"'))
    return sessions.select(*SESSION_KEYS, record.alias("record_text"))


def read_session_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report in the ``csv`` layout as a typed DataFrame, adding ``unique_url_count``."""
    report = spark.read.csv(
        path, REPORT_SCHEMA, multiLine=True, escape='"', lineSep="\n", mode="FAILFAST"
    )
    return report.withColumn(
        "unique_url_count", (F.regexp_count("url_counts", F.lit("\n")) + 1).cast("long")
    )


def read_session_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each session's raw ``record_text``. This relies on only a record's last line ending with a quote."""
    return spark.read.text(path, lineSep='"\n').select(
        F.concat("value", F.lit('"')).alias("record_text")
    )


def _format_url_counts(chunks: DataFrame) -> DataFrame:
    """Format each distinct ``url`` in a session and its hit count as ``text``."""
    urls = chunks.select(*SESSION_KEYS, F.explode("hits.url").alias("url"))
    return urls.groupBy(*SESSION_KEYS, "url").agg(
        format_url_count("url", F.count("*")).alias("text")
    )


def _format_url_lists(chunks: DataFrame) -> DataFrame:
    """Format each chunk's URLs as newline-separated ``text``, with the chunk's position in the session as ``place``."""
    return chunks.select(
        *SESSION_KEYS,
        _place().alias("place"),
        F.array_join("hits.url", "\n").alias("text"),
    )


def _build_record_prefixes(chunks: DataFrame, layout: Layout) -> DataFrame:
    """Return each record's prefix before the first URL count (``opening``) and its first and last chunk positions."""
    start = F.min_by(F.element_at("hits.ts_text", 1), _place())
    end = F.max_by(F.element_at("hits.ts_text", -1), _place())
    return chunks.groupBy(*SESSION_KEYS).agg(
        F.concat_ws(",", _format_client_field(layout), start, end, F.lit('"')).alias(
            "opening"
        ),
        F.min(_place()).alias("first_place"),
        F.max(_place()).alias("last_place"),
    )


def _place() -> Column:
    return F.struct("slot", "slot_part")


def _format_client_field(layout: Layout) -> Column:
    client_ip = F.col("client_ip")
    if layout == "text":
        return client_ip
    if layout == "csv":
        quoted = F.format_string('"%s"', F.replace(client_ip, F.lit('"'), F.lit('""')))
        return F.when(client_ip.rlike(r"\A[\w.:-]+\z"), client_ip).otherwise(quoted)
    raise ValueError(f"unknown layout {layout!r}")
