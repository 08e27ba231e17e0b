"""Column expressions and intermediate table helpers shared by the corpus operators."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.storage.files import Folder
from footfall.storage.scratch import (
    materialize,
    materialize_and_measure,
    scratch_path,
    scratch_scope,
    write_and_read,
)

NULL_ID_SENTINEL = 2**63 - 1

_SMALL_BYTES_PER_CORE = 8 << 20
_WRITE_SETTINGS = {
    # Spark otherwise keeps shuffle files until garbage collection, and some shuffles here are as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size because the JVM and the Python worker hold several off-heap copies of each batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}
_settings_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str]] = {}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls coalesced to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def document_key() -> Column:
    """Build a sortable document key: the id (nulls last), then a text hash to break ties between duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("digest")).alias(
        "document"
    )


def fingerprint(value: Column) -> list[Column]:
    """Return a 128-bit hash as ``high`` and ``low`` columns, wide enough to make collisions negligible."""
    return [F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the ``document`` key and the input columns nested in ``row``, to avoid clashes with temporary columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **updates: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing the fields given in ``updates``."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files, which may be a single row group.

    Larger inputs are returned unchanged.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    has_few_files = 0 < 2 * len(files) < cores
    if (
        has_few_files
        and sum(Folder(spark, unquote(file)).size() for file in files)
        < cores * _SMALL_BYTES_PER_CORE
    ):
        return rows.repartition(cores)
    return rows


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in the shared scratch directory and clean up the resulting shuffle files."""
    with _apply_write_settings(rows.sparkSession):
        return materialize(rows)


def store_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` like `store` and compute table-level aggregate metrics in the same pass."""
    with _apply_write_settings(rows.sparkSession):
        return materialize_and_measure(rows, **metrics)


def stored_alone(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result like `store`, then delete its intermediate tables."""

    @wraps(build)
    def build_and_store(rows: DataFrame, *args) -> DataFrame:
        path = scratch_path(rows.sparkSession, "table")
        with _apply_write_settings(rows.sparkSession), scratch_scope():
            return write_and_read(build(rows, *args), path)

    return build_and_store


@contextmanager
def _apply_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `_WRITE_SETTINGS`, restoring the previous values when the session's last concurrent write finishes."""

    def swap_settings(settings: dict[str, str]) -> dict[str, str]:
        previous = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        return previous

    with _settings_lock:
        if not _active_writers[spark]:
            _saved_settings[spark] = swap_settings(_WRITE_SETTINGS)
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                swap_settings(_saved_settings.pop(spark))
