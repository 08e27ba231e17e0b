"""Write and read the client ranking: one line per client, as ``text`` (``(total_ms,client_ip)``) or two-field ``csv``.

Part files are globally sorted by rank, so a client's rank is its line number in the concatenated files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.engagement import engagement_order
from footfall.operators.ranking import with_rank
from footfall.sinks.session_report import Layout


def format_ranking_record() -> Column:
    return F.concat(
        F.lit("("), F.concat_ws(",", "total_session_ms", "client_ip"), F.lit(")")
    )


def write_ranking(
    totals: DataFrame, path: str, layout: Layout = "text", single_file: bool = False
) -> None:
    """Write clients sorted by ``total_session_ms`` descending, then ``client_ip``. Fails if ``path`` exists."""
    clients = totals.select("total_session_ms", "client_ip")
    if single_file:
        sorted_clients = clients.repartition(1).sortWithinPartitions(
            *engagement_order()
        )
    else:
        sorted_clients = clients.orderBy(*engagement_order())

    if layout == "text":
        sorted_clients.select(format_ranking_record()).write.text(path)
    elif layout == "csv":
        sorted_clients.write.csv(
            path,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    else:
        raise ValueError(f"unknown layout {layout!r}")


def read_ranking_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a ranking as ``record_text``, with its line number as ``rank_no``."""
    position_cols = {
        "file": F.col("_metadata.file_name"),
        "block": F.col("_metadata.file_block_start"),
        "serial": F.monotonically_increasing_id(),
    }
    lines = spark.read.text(path).withColumns(position_cols)
    # Sort by file name length first, because part numbers can exceed their zero-padded width.
    ranked_lines = with_rank(lines, [F.length("file"), *position_cols])
    return ranked_lines.select(F.col("value").alias("record_text"), "rank_no")
