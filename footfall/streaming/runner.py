"""Shared helpers for streaming jobs, which read from a file source and write to a `Store` sink.

Spark's checkpoint records which files belong to each micro-batch, and the store commits a batch's writes together
with its ID. A batch that Spark retries after a crash is therefore either skipped or reprocessed from the previous
state.

Logs can arrive days late, and a watermark would drop them. Most jobs therefore keep their state in
date-partitioned tables, where old partitions are read only when a late row affects them.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.tables import SCHEMAS
from footfall.storage.files import Folder
from footfall.storage.scratch import output_path, scratch_path, scratch_scope
from footfall.storage.store import Batch, Store

# Starts a job, given the Spark session, the input directory and the store path.
StartJob = Callable[[SparkSession, str, str], StreamingQuery]

# A replayed chunk may be a single file. Small row groups let many tasks read it in parallel.
_ROW_GROUP_BYTES = 4 << 20
# By default, Spark silently skips files that are over a week older than the newest file it has seen.
_INBOX_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "365000d"}
_BATCH_BYTES = 64 << 30
_FOLDERS_PER_COMPACTION = 16


def read_table_stream(
    spark: SparkSession, inbox: str, table: str, batch_bytes: int | None = _BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``inbox``, regardless of file age, using the schema of a standard table.

    A backlog is processed in micro-batches of about ``batch_bytes``, or in a single batch if that is None.
    """
    limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**_INBOX_OPTIONS, **limit_options)
        .parquet(inbox)
    )


def read_log_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream text log files from ``inbox``, regardless of file age."""
    return (
        spark.readStream.options(**_INBOX_OPTIONS, maxBytesPerTrigger=_BATCH_BYTES)
        .text(inbox)
        .toDF("log_line")
    )


def write_to_store(
    stream: DataFrame,
    store_path: str,
    process_batch: Callable[[Batch, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply ``process_batch`` to the store exactly once per micro-batch.

    ``every`` is the trigger interval, such as '1 minute'. If it is omitted, the query processes all available data
    and stops. Each batch cleans up its scratch tables and compacts partitions that many batches have appended to.
    """

    def write_batch(df: DataFrame, batch_id: int) -> None:
        store = Store(df.sparkSession, store_path)
        if store.has_batch(f"stream-{batch_id}"):
            # Already committed, but a stateful stream saves its state only if the batch is evaluated.
            df.write.format("noop").mode("append").save()
            return
        batch = store.begin(f"stream-{batch_id}")
        with scratch_scope():
            process_batch(batch, df)
        for table in list(batch.tables_written):
            batch.compact(table, _FOLDERS_PER_COMPACTION)
        # Spark only retries the latest micro-batch, so drop the previous ID to keep the manifest from growing.
        batch.forget(f"stream-{batch_id - 1}")
        store.commit(batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{store_path}/checkpoint")


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for a stream started in this context.

    A stream takes this number from the shuffle partition setting when it first starts. Each state store costs a
    task and a file in every batch, so a cluster's thousands of partitions would be wasteful for small state.
    """
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def replay(
    df: DataFrame,
    start_job: StartJob,
    columns: Sequence[str] = ("*",),
    file_format: str = "parquet",
    num_chunks: int = 3,
    output: str | None = None,
) -> Store:
    """Replay historical data through a streaming job in ``delivered_at`` order, and return the resulting store.

    The job's input ``columns`` are written as files in ``num_chunks`` chunks of about equal size. The job stops
    after each chunk and resumes from its checkpoint for the next. The store is written to ``output``, if given.
    """
    spark = df.sparkSession
    root = scratch_path(spark, "replay")
    store_path = output_path(spark, output)
    delivered_us = F.unix_micros("delivered_at")
    upper_bounds = df.agg(
        F.percentile_approx(
            delivered_us,
            [chunk / num_chunks for chunk in range(1, num_chunks + 1)],
            100,
        )
    ).first()[0]
    chunk_index = sum(
        ((delivered_us > bound).cast("int") for bound in upper_bounds or ()), F.lit(0)
    )
    writer = df.select(*columns, chunk_index.alias("wave")).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.partitionBy("wave").save(f"{root}/waves", file_format)

    Folder(spark, f"{root}/inbox").create()
    folder = Folder(spark, root)
    for chunk in range(num_chunks + 1):
        if folder.contains(f"waves/wave={chunk}"):
            folder.rename(f"waves/wave={chunk}", f"inbox/wave-{chunk}")
            start_job(spark, f"{root}/inbox", store_path).awaitTermination()
    return Store(spark, store_path)
