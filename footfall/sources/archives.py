"""Read, summarize and restore gzipped log archives.

An archive is *valid* if it consists solely of one or more complete gzip members with correct checksums. A
corrupt archive never fails the job and yields no lines, even if it is partially readable.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources import gzip_tasks
from footfall.storage.files import Folder, list_input_files, uri_to_path
from footfall.storage.scratch import materialize

LARGE_ARCHIVE_BYTES = 8 << 20

_COMPRESSED_BYTES_PER_TASK = 8 << 20
_FILES_PER_TASK = 1_000
# These options make Hadoop return the raw bytes of a .gz file without splitting it across tasks.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same option, as named in Hadoop's shaded client jar.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
_SPARK_BLOCK_SCHEMA = from_arrow_schema(gzip_tasks.BLOCK_SCHEMA)

# Pickle the task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(gzip_tasks)


def read_archives(
    spark: SparkSession, paths: str | list[str], large_bytes: int = LARGE_ARCHIVE_BYTES
) -> DataFrame:
    """Read all archives under ``paths`` into rows of ``file_path``, 1-based ``line_no`` and ``log_line``.

    A corrupt archive yields one row with the error in ``damage`` and a null line. Lines end in LF, CRLF or CR.

    Archives are read through Spark's built-in file sources, so the session's filesystem settings apply. By default,
    each is loaded whole, without a shuffle. Files named *.gz that exceed ``large_bytes`` are streamed in chunks.
    Since gzip is not splittable, their text is materialized to a scratch table so it can be parsed in parallel.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    files_df = files_df.withColumn("file_path", _normalize_path("path"))
    listing_df, num_listed = list_input_files(files_df)
    is_large = (F.col("length") > large_bytes) & F.col("file_path").endswith(".gz")
    # By default, Spark launches a task for every 32 files, no matter how small they are.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, num_listed // _FILES_PER_TASK
    )
    small_bytes_expr = F.zeroifnull(F.sum(F.when(~is_large, F.col("length"))))
    num_found, num_large, small_bytes = (
        files_df.coalesce(num_tasks)
        .agg(F.count("*"), F.count_if(is_large), small_bytes_expr)
        .first()
    )

    # Only a filter on the metadata column lets the source skip a file without loading it.
    is_streamed = (F.col("_metadata.file_size") > large_bytes) & F.col(
        "_metadata.file_name"
    ).endswith(".gz")
    small_df = files_df.where(~is_streamed).select(
        "file_path", F.col("content").alias("gz_bytes")
    )
    blocks_df = small_df.coalesce(
        max(num_tasks, small_bytes // _COMPRESSED_BYTES_PER_TASK)
    ).mapInArrow(gzip_tasks.unpack, _SPARK_BLOCK_SCHEMA)
    if num_large:
        chunks_df = spark.read.options(**_PASSTHROUGH_CODEC_OPTIONS).text(
            paths, lineSep=gzip_tasks.CHUNK_DELIMITER, recursiveFileLookup=True
        )
        blocks_df = blocks_df.union(
            _decompress_streamed_blocks(chunks_df.where(is_streamed))
        )
    if num_found < num_listed:
        # File sources skip zero-byte files, which must still be reported as corrupt.
        empty_files_df = listing_df.select(
            _normalize_path("path").alias("file_path")
        ).join(files_df, "file_path", "anti")
        blocks_df = blocks_df.unionByName(
            empty_files_df.withColumn("damage", F.lit("the file is empty")),
            allowMissingColumns=True,
        )
    return _explode_lines(blocks_df)


def summarize_archives(archives_df: DataFrame) -> DataFrame:
    """Replace ``gz_bytes`` with ``text_bytes``, ``line_count`` and ``text_sha256`` (all null if corrupt)."""
    schema = StructType(
        [
            *archives_df.drop("gz_bytes").schema,
            *from_arrow_schema(gzip_tasks.SUMMARY_SCHEMA),
        ]
    )
    return archives_df.mapInArrow(gzip_tasks.summarize, schema)


def restore_archives(archives_df: DataFrame, folder: str) -> None:
    """Write each row's ``gz_bytes`` to its ``file_path`` under ``folder``."""
    target = Folder(archives_df.sparkSession, folder)
    target.create()
    save = partial(gzip_tasks.save, target.absolute_path())
    archives_df.select("file_path", "gz_bytes").mapInArrow(
        save, "file_path string"
    ).count()


def get_original_path(file_path: Column | str, folder: str) -> Column:
    """Return the original ``file_path`` of a file that `restore_archives` wrote under ``folder``."""
    folder_name = folder.rpartition("/")[2]
    return F.url_decode(F.substring_index(file_path, f"/{folder_name}/", -1))


def _normalize_path(path: Column | str) -> Column:
    return F.regexp_replace(path, r"\A(\w+):///", "$1:/")


def _decompress_streamed_blocks(chunks_df: DataFrame) -> DataFrame:
    """Decompress chunked files, staging their blocks because corruption may only be detected at the end of a file."""
    chunks_df = chunks_df.select(
        _normalize_path(uri_to_path("_metadata.file_path")).alias("file_path"),
        "_metadata.file_size",
        F.col("value").cast("binary").alias("piece"),
    )
    blocks_df = materialize(
        chunks_df.mapInArrow(gzip_tasks.unpack_pieces, _SPARK_BLOCK_SCHEMA),
        wide_rows=True,
    )
    corrupt_df = materialize(blocks_df.where(F.isnotnull("damage")))
    return blocks_df.join(corrupt_df, "file_path", "anti").union(corrupt_df)


def _explode_lines(blocks_df: DataFrame) -> DataFrame:
    lines_df = blocks_df.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("index", "log_line")
    )
    line_no = F.col("lines_before") + F.col("index") + 1
    return lines_df.select("file_path", line_no.alias("line_no"), "log_line", "damage")
