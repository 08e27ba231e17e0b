"""Mix sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of tokens. Slot i is assigned to the source whose cumulative
weight interval contains the i-th van der Corput point, so every contiguous range of slots approximates the weights, as
does the full mix. Each source's documents are shuffled and split into equal blocks; its n-th slot gets its n-th block.

Tokens are words separated by ASCII whitespace. Everything runs in the JVM, with no limit on the number or size of
sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.running_totals import with_global_running_totals, with_running_totals
from footfall.llm.tables import (
    document_key,
    with_document_key,
    spread,
    store,
    store_and_measure,
    unpack_rows,
)
from footfall.operators.joins import look_up

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words and the downstream join keys for each row of ``docs``.

    A null text has size 0, and a null source is treated as a regular source. Duplicate rows and rows with duplicate or
    null ids each count as a document, identified by ``serial``. Rows with the same id, text and source get a zero-based
    ``copy`` number so that they are shuffled independently. Other columns are ignored.
    """
    size = (
        F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    texts = spread(docs.select("doc_id", "source", "text"))
    sizes = texts.select(
        document_key(), _null_safe_source_key(F.col("source")), "doc_id", "source", size
    )
    return store(
        _with_copy_numbers(sizes).select(
            F.monotonically_increasing_id().alias("serial"), "*"
        )
    )


def assign_round_robin_weights(
    sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in ``weight_cycle`` round-robin to the sources, ordered by name with nulls last."""
    sources = sizes.select("source").distinct()
    ranked = with_global_running_totals(
        sources, [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("rank") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``, allocating ``share`` times the total word count by weight.

    ``weights`` has ``source`` and ``weight`` columns; a source without a positive weight gets a target of 0. Targets
    are capped at ``max_epochs`` times the source size. The excess is redistributed by weight among the other sources,
    up to their own caps.
    """
    weights = (
        weights.groupBy(_null_safe_source_key(F.col("source")))
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    sources, stats = store_and_measure(
        sources, words=F.zeroifnull(F.sum("source_size"))
    )

    # Water-filling: sources saturate in order of cap / weight. Assuming too few or too many saturated sources
    # underestimates the level (words per unit of weight), so the true level is the maximum candidate.
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    weighted = sources.dropna(subset="weight")
    cumulative = with_global_running_totals(
        weighted, [cap / weight, "origin"], words_before=cap, weight_before=weight
    )
    total_weight = F.lit(weighted.agg(F.sum(weight)).first()[0])
    levels = (share * stats["words"] - F.col("words_before")) / F.greatest(
        total_weight - F.col("weight_before"), weight
    )
    level = F.lit(cumulative.agg(F.max(levels)).first()[0])
    target = F.least(cap.cast("double"), F.zeroifnull(weight * level))
    return sources.select(
        "origin", "origin.source", "source_size", target.alias("target")
    )


def schedule_blocks(
    sizes: DataFrame, targets: DataFrame, block_tokens: int = 1024, seed: int = 0
) -> DataFrame:
    """Build the mixing schedule: one row per document piece, to be read in ``slot`` and ``offset`` order.

    A piece is ``length`` words starting at word ``start`` of the document identified by ``serial`` and ``doc_id``. Each
    source contributes its target, rounded to whole words, and is reshuffled for each ``epoch`` required. All its blocks
    except the last are full. A few slots near the end stay empty. Documents without words produce no pieces, and empty
    input returns no rows. The result depends only on the rows and ``seed``, not on row order or partitioning.
    """
    quotas = targets.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    pieces = _split_into_pieces(sizes, quotas, block_tokens, seed)
    slots = _assign_block_slots(
        quotas.select(
            "origin", _ceil_div(F.col("quota"), F.lit(block_tokens)).alias("blocks")
        )
    )
    return pieces.join(slots, ["origin", "block"]).select(
        "slot",
        "offset",
        "origin",
        "origin.source",
        "serial",
        "document",
        "doc_id",
        "epoch",
        "start",
        "length",
        "size",
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return each document with its source's size and target, and the words sampled across all epochs (``taken``)."""
    sampled_counts = schedule.groupBy("serial").agg(F.sum("length").alias("taken"))
    documents = look_up(sizes, targets.drop("source"), "origin").join(
        sampled_counts, "serial", "left"
    )
    return documents.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def mix_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` in schedule order, untruncated and with all columns, once per epoch sampling them.

    The document cut off by a source's target is included if at least half of it is scheduled. Rows with the same id,
    text and source are all represented by one of them.
    """
    samples = schedule.groupBy("serial", "epoch", "document", "origin", "size").agg(
        F.min("slot").alias("slot"),
        F.max("offset").alias("offset"),
        F.sum("length").alias("taken"),
    )
    samples, stats = store_and_measure(
        samples.filter("2 * taken >= size"), slots=F.zeroifnull(F.max("slot")) + 1
    )
    join_keys = ["document", "origin"]
    keyed_docs = (
        with_document_key(docs)
        .select("*", _null_safe_source_key(F.col("row.source")))
        .dropDuplicates(join_keys)
    )
    # Slots are equally sized, so range partition bounds are known without the sampling pass of a global sort.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (F.col("slot") / stats["slots"] * num_partitions).cast("int")
    return unpack_rows(
        look_up(samples, keyed_docs, join_keys)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("slot", "offset")
    )


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(source.alias("source")).alias("origin")


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add a ``copy`` number by counting identical rows and re-expanding each group in chunks of about sqrt(count)."""
    num_chunks = F.ceil(F.sqrt("count"))
    chunks = (
        df.groupBy(df.columns)
        .count()
        .withColumn("run", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
    )
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "document", "origin", "run"
    )
    return repartitioned.select(
        *df.columns,
        F.explode(F.sequence("run", F.col("count") - 1, num_chunks)).alias("copy")
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _int_div(dividend + divisor - 1, divisor)


def _split_into_pieces(
    sizes: DataFrame, quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled documents up to its quota, and split them at block boundaries."""
    sizes = sizes.filter("size > 0")
    sources = (
        sizes.groupBy("origin")
        .agg(F.ceil(F.sqrt(F.count("*"))).alias("cells"))
        .join(quotas, "origin")
    )
    epochs = F.sequence(F.lit(0), _ceil_div(F.col("quota"), F.col("source_size")) - 1)
    doc_epochs = look_up(sizes, sources.drop("source"), "origin").withColumn(
        "epoch", F.explode(epochs)
    )

    shuffle_key = F.xxhash64(F.lit(seed), "epoch", "document", "copy")
    bucket = F.col("epoch") * F.col("cells") + F.pmod(shuffle_key, "cells")
    with_offsets = with_running_totals(
        doc_epochs, "origin", bucket, [shuffle_key, "serial"], begin=F.col("size")
    ).filter("begin < quota")

    block_size = F.lit(block_tokens)
    doc_start = F.col("begin")
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    blocks = with_offsets.withColumn(
        "block",
        F.explode(
            F.sequence(
                _int_div(doc_start, block_size), _int_div(doc_end - 1, block_size)
            )
        ),
    )
    block_start = F.col("block") * block_size
    piece_start = F.greatest(doc_start, block_start)
    return blocks.withColumns(
        {
            "offset": piece_start - block_start,
            "start": piece_start - doc_start,
            "length": F.least(doc_end, block_start + block_size) - piece_start,
        }
    )


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of each source.

    The first 2**bits van der Corput points are the multiples of 2**-bits in bit-reversed order. With at least as
    many points as blocks, each source's interval therefore contains at least as many points as the source has blocks.
    """
    sources, stats = store_and_measure(
        with_global_running_totals(sources, ["origin"], blocks_before=F.col("blocks")),
        blocks=F.sum("blocks"),
        sources=F.count("*"),
    )
    total_blocks = stats["blocks"] or 1
    bits = max((total_blocks - 1).bit_length(), 1)

    def to_point(cumulative_blocks: Column) -> Column:
        return _ceil_div(
            cumulative_blocks.cast("decimal(19)") * 2**bits, F.lit(total_blocks)
        )

    # Bin points and intervals (``zone``) to turn the range join into an equi-join. With about one bin per source,
    # each point joins to two intervals on average.
    bin_bits = max(bits - stats["sources"].bit_length(), 0)
    low = to_point(F.col("blocks_before"))
    high = to_point(F.col("blocks_before") + F.col("blocks")) - 1
    bins = F.sequence(F.shiftright(low, bin_bits), F.shiftright(high, bin_bits))
    intervals = sources.select(
        "origin", low.alias("low"), high.alias("high"), F.explode(bins).alias("zone")
    )

    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(2**bits).toDF("slot").withColumn("point", point)
    source_slots = look_up(
        points.withColumn("zone", F.shiftright("point", bin_bits)), intervals, "zone"
    )
    source_slots = source_slots.filter("point BETWEEN low AND high").select(
        "origin", "slot"
    )
    return with_running_totals(
        source_slots,
        "origin",
        F.shiftright("slot", bits // 2),
        ["slot"],
        block=F.lit(1),
    )
