"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of lowercased words and of word shapes. A shape encodes a word's character
classes and whether it repeats the previous word, so it generalizes to unseen words. Each n-gram is weighted by the
square root of its relative frequency in the text, which gives long and short texts the same norm.

The update rule follows McMahan et al., KDD 2013. Tasks train on shards of the examples, and Spark averages the weights.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    SEED_INCREMENT,
    SLICE_ROW_BITS,
    run_indices,
    iter_text_slices,
    split_batches,
    run_offsets,
)
from footfall.llm.labels import MAX_EXAMPLES, sample_labelled_examples
from footfall.llm.tables import spread, store_and_measure, text_or_empty, unpack_rows
from footfall.llm.words import WordSpans

_FEATURE_BITS = 30 - SLICE_ROW_BITS
_FEATURES = 1 << _FEATURE_BITS
_SHARD_BYTES = 4 << 20


def _character_class(value: int) -> int:
    """Return the bit flag for a byte's character class, or 0 for whitespace.

    The classes are lowercase or non-ASCII, uppercase, digit, prose punctuation, exclamation mark and other symbol.
    """
    byte = bytes([value])
    matches = (
        byte.islower() or value > 127,
        byte.isupper(),
        byte.isdigit(),
        byte in b".,;:?'\"()-",
        byte == b"!",
        True,
    )
    return 0 if byte.isspace() else 1 << matches.index(True)


_CHARACTER_CLASSES = bytes(map(_character_class, range(256)))
_UPPER_CASE = np.uint64(_CHARACTER_CLASSES[ord("A")])
_REPEATED = np.uint64(2 * max(_CHARACTER_CLASSES))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.01
    epochs: int = 8

    def weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Compute the closed-form regularized FTRL weights from the linear and squared-gradient accumulators."""
        thresholded = linear_acc - np.clip(linear_acc, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: FtrlConfig = FtrlConfig(),
) -> np.ndarray:
    """Train on up to ``max_examples`` untruncated labelled texts and return the feature weights followed by the bias.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality); see `sample_labelled_examples` for null and duplicate
    handling. Features come from the text only. The bias is the smoothed log odds of the labels, so a text with little
    signal scores near the base rate. With no examples, all weights are 0 and every text scores 0.5.
    """
    examples, metrics = store_and_measure(
        sample_labelled_examples(docs, labels, max_examples),
        size=F.count("*"),
        good=F.zeroifnull(F.sum("label")),
        load=F.zeroifnull(F.sum(F.octet_length("text"))),
    )
    num_shards = metrics["load"] // _SHARD_BYTES + 1
    bias = math.log((metrics["good"] + 1) / (metrics["size"] - metrics["good"] + 1))

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = (
            _train(shard.sort_by("lot"), bias, settings) * len(shard) / metrics["size"]
        )
        nonzero = np.flatnonzero(weights)
        return pa.table({"feature": nonzero, "weight": weights[nonzero]})

    sharded = examples.withColumn("lot", F.xxhash64("text")).withColumn(
        "shard", F.pmod("lot", F.lit(num_shards))
    )
    by_shard = sharded.repartitionByRange(num_shards, "shard").groupBy("shard")
    shard_weights = by_shard.applyInArrow(train_shard, "feature long, weight double")
    averaged = (
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    model = np.append(np.zeros(_FEATURES), bias).astype(np.float32)
    model[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return model


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the full ``text`` is high quality.

    Rows are scored independently, so duplicates and nulls elsewhere have no effect. A null or blank text is scored
    from the bias alone. The model has a fixed size of 4 MB and is broadcast, so scoring needs no shuffle.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        margins = np.full(len(texts), float(weights.value[-1]))
        for rows in iter_text_slices(texts):
            row_indices, features, values = hash_ngram_features(texts[rows])
            margins[rows] += np.bincount(
                row_indices, weights.value[features] * values, rows.stop - rows.start
            )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

    return spread(docs).withColumn("score", predict_proba(text_or_empty()))


def drop_low_quality(
    docs: DataFrame, model: np.ndarray, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose `score_quality` score is at least ``min_score``, leaving their columns unchanged."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return unpack_rows(scored.filter(F.col("score") >= min_score))


def hash_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix for one slice of texts in COO format: (row indices, feature indices, values)."""
    words = WordSpans(texts)
    hashes = WordSpans(pc.utf8_lower(texts)).hashes()
    first_word_indices = run_offsets(words.counts)[words.counts > 0]

    def lag(tokens: np.ndarray) -> np.ndarray:
        shifted = np.roll(tokens, 1)
        shifted[first_word_indices] = 0
        return shifted

    char_flags = np.bitwise_or.reduceat(
        np.frombuffer(words.data.translate(_CHARACTER_CLASSES), np.uint8), words.starts
    )
    shapes = (
        char_flags
        | (hashes != words.hashes()) * _UPPER_CASE
        | (hashes == lag(hashes)) * _REPEATED
    )
    ngrams = (
        hashes,
        shapes,
        (lag(hashes) + 1) * SEED_INCREMENT + hashes,
        (lag(shapes) + 1) * SEED_INCREMENT + shapes,
    )

    row_indices = run_indices(words.counts).astype(np.int32) << _FEATURE_BITS
    packed_keys = [
        row_indices | (ngram * SEED_INCREMENT >> 64 - _FEATURE_BITS).astype(np.int32)
        for ngram in ngrams
    ]
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    row_indices = packed_keys >> _FEATURE_BITS
    return (
        row_indices,
        packed_keys & (_FEATURES - 1),
        np.sqrt(counts / words.counts[row_indices], dtype=np.float32),
    )


def _train(examples: pa.Table, bias: float, settings: FtrlConfig) -> np.ndarray:
    rows = []
    for batch in split_batches(examples.to_batches()):
        row_indices, features, values = hash_ngram_features(batch["text"])
        offsets = np.searchsorted(row_indices, np.arange(1, len(batch)))
        rows += zip(
            np.split(features.astype(np.intp), offsets),
            np.split(values, offsets),
            batch["label"].to_pylist(),
        )

    linear_acc = np.zeros(_FEATURES)
    squared_acc = np.zeros(_FEATURES)
    for _ in range(settings.epochs):
        for features, values, label in rows:
            old_squared = squared_acc[features]
            weights = settings.weights(linear_acc[features], old_squared)
            gradient = (
                0.5 + 0.5 * math.tanh((bias + (weights * values).sum()) / 2) - label
            ) * values
            new_squared = old_squared + gradient**2
            linear_acc[features] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared))
                / settings.alpha
                * weights
            )
            squared_acc[features] = new_squared
    return settings.weights(linear_acc, squared_acc)
