"""Score texts with a context-tree weighting model trained on the corpus, alongside a unigram baseline.

Both models grow with the corpus, so neither is collected or broadcast. Texts are packed into bundles of bounded size.
Each bundle emits its distinct n-grams and words once, with their training counts. These partial counts are aggregated
into the models and then joined back to them, so each bundle receives only the entries it needs. This limits skew: an
n-gram that makes up a third of the corpus is still one row per bundle.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.llm.arrays import run_sums, split_batches
from footfall.llm.context_trees import DEPTHS, compute_code_lengths, extract_byte_ngrams
from footfall.llm.tables import spread, store, store_and_measure, text_or_empty
from footfall.llm.words import WordSpans
from footfall.operators.joins import look_up

_PACK_BYTES = 2 << 20
# A bundle id is the input partition id, followed by the bundle's index within that partition in this many low bits.
_BUNDLE_BITS = 32
_PACK_SCHEMA = "bundle long, trained long, texts binary"
_SCORE_TOTALS_SCHEMA = "doc_id long, trains boolean, n_bytes long, bits double, words long, known_words long, log_counts double"


def score_texts(
    docs: DataFrame, trains: Column, depth: int = 4, bundle_bytes: int = 64 << 20
) -> DataFrame:
    """Score each ``text`` in full, using models trained on the rows where ``trains`` is true.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. Each output row contains
    ``doc_id``, ``held_out`` and:

    - ``score``: the log10 probability of the bytes of the space-joined words plus an end marker, under context trees
      of ``depth`` bytes. ``bits_per_byte`` is the equivalent code length divided by ``n_bytes``.
    - ``base_score``: the log10 probability of the ``n_tokens`` tokens under a unigram model with add-one smoothing and
      a single out-of-vocabulary entry. ``n_known`` of them occur among the ``train_tokens`` training tokens.

    A null text is treated as empty, leaving only the end token. Rows where ``trains`` is null are held out. All rows
    count, including duplicates and those with a null id. With no training rows, each byte costs eight bits. Other
    columns are ignored, and empty input returns no rows. ``bundle_bytes`` does not affect the result.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
        text_or_empty().alias("text"),
    )
    packs = spread(texts).mapInArrow(
        partial(_compress_texts, bundle_bytes=bundle_bytes), _PACK_SCHEMA
    )
    partition_id = F.shiftright("bundle", _BUNDLE_BITS)
    bundle_index = F.col("bundle") % 2**_BUNDLE_BITS
    packs, pack_stats = store_and_measure(
        packs,
        ends=F.zeroifnull(F.sum("trained")),
        scans=F.zeroifnull(F.max(partition_id)) + 1,
        most_bundles=F.zeroifnull(F.max(bundle_index)) + 1,
    )

    bundle_keys = store(
        packs.mapInArrow(
            partial(_count_bundle_keys, depth=depth),
            "bundle long, key long, count long",
        )
    )
    count, is_word = F.col("count"), F.col("key") < 0
    counts, word_stats = store_and_measure(
        bundle_keys.groupBy("key").agg(F.sum(count).alias("count")),
        words=F.zeroifnull(F.sum(F.when(is_word, count))),
        distinct_words=F.count_if(is_word & (count > 0)),
    )
    code_lengths = compute_code_lengths(
        counts.where(~is_word).withColumnRenamed("key", "gram"), depth
    )
    model_entries = code_lengths.toDF("key", "value").union(
        counts.where(is_word & (count > 0))
    )

    def score_group(group_packs: pa.Table, group_entries: pa.Table) -> pa.Table:
        return _score_bundle(group_packs, group_entries, depth)

    def group_by_bundle(df: DataFrame) -> GroupedData:
        """Group by bundle, assigning bundles to tasks round-robin. They are few and large, so hashing causes skew."""
        with_task = df.withColumn(
            "task", (bundle_index * pack_stats["scans"] + partition_id).cast("int")
        )
        return with_task.repartitionById(
            pack_stats["scans"] * pack_stats["most_bundles"], "task"
        ).groupBy("task", "bundle")

    bundle_entries = look_up(bundle_keys.drop("count"), model_entries, "key")
    totals = (
        group_by_bundle(packs)
        .cogroup(group_by_bundle(bundle_entries))
        .applyInArrow(score_group, _SCORE_TOTALS_SCHEMA)
    )

    n_end_tokens = pack_stats["ends"]
    train_tokens = word_stats["words"] + n_end_tokens
    vocab_size = word_stats["distinct_words"] + (n_end_tokens > 0)
    n_tokens = F.col("words") + 1
    base_score = (
        F.col("log_counts")
        + F.log10(F.lit(n_end_tokens + 1))
        - n_tokens * F.log10(F.lit(train_tokens + vocab_size + 1))
    )
    return totals.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        n_tokens.alias("n_tokens"),
        (F.col("known_words") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (-F.col("bits") * F.log10(F.lit(2))).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _compress_texts(
    batches: Iterator[pa.RecordBatch], bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Normalize texts and compress them into packs of a few megabytes, one per row, to cut storage and shuffle size."""
    first_bundle = TaskContext.get().partitionId() << _BUNDLE_BITS
    byte_offset = 0
    for batch in split_batches(
        batches, max_bytes=min(_PACK_BYTES, bundle_bytes), max_rows=_PACK_BYTES
    ):
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(batch["text"].cast(pa.string())))
        )
        batch = batch.drop_columns("text").append_column(
            "text", pc.binary_join(words, " ")
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(batch)
        bundle = first_bundle + byte_offset // bundle_bytes
        n_train_rows = batch["trains"].true_count
        yield pa.record_batch(
            {
                "bundle": [bundle],
                "trained": [n_train_rows],
                "texts": [sink.getvalue().to_pybytes()],
            }
        )
        byte_offset += batch.nbytes


def _decompress_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for bundle, texts in zip(batch["bundle"].to_pylist(), batch["texts"]):
            yield bundle, pa.ipc.open_stream(texts.as_py()).read_next_batch()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and each text's word count. Hashes are made negative to distinguish them from n-grams."""
    words = WordSpans(texts)
    return (words.hashes() | np.uint64(1 << 63)).view(np.int64), words.counts


def _count_bundle_keys(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for bundle, packs in groupby(_decompress_texts(batches), itemgetter(0)):
        partial_counts = []
        for _, pack in packs:
            for is_training in (True, False):
                texts = pack["text"].filter(pc.equal(pack["trains"], is_training))
                for keys, _ in (extract_byte_ngrams(texts, depth), _hash_words(texts)):
                    keys, counts = np.unique(keys, return_counts=True)
                    partial_counts.append(
                        pa.table({"key": keys, "count": counts * is_training})
                    )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        bundle_keys = pa.table(
            {
                "bundle": np.full(len(totals), bundle),
                "key": totals["key"],
                "count": totals["count_sum"],
            }
        )
        yield from bundle_keys.to_batches()


def _score_bundle(packs: pa.Table, model_entries: pa.Table, depth: int) -> pa.Table:
    # Deduplicate keys: a bundle that was split across two tasks emits some keys twice.
    keys, first_indices = np.unique(model_entries["key"].to_numpy(), return_index=True)
    # Out-of-vocabulary words have no model entry. Their lookup returns index -1, so append a count of 0 there.
    index = pd.Index(keys)
    values = np.append(model_entries["value"].to_numpy()[first_indices], 0.0)
    scored = []
    for _, pack in _decompress_texts(packs.to_batches()):
        ngrams, n_bytes = extract_byte_ngrams(pack["text"], depth)
        word_hashes, n_words = _hash_words(pack["text"])
        counts = values[index.get_indexer(word_hashes)]
        totals = {
            "n_bytes": n_bytes,
            "bits": run_sums(values[index.get_indexer(ngrams)], n_bytes),
            "words": n_words,
            "known_words": run_sums(counts > 0, n_words),
            "log_counts": run_sums(np.log10(counts + 1), n_words),
        }
        scored.append(
            pa.table({"doc_id": pack["doc_id"], "trains": pack["trains"], **totals})
        )
    return pa.concat_tables(scored)
