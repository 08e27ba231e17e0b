"""Learn the terms and weights of a toxicity lexicon from labelled texts."""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import run_indices, split_batches
from footfall.llm.labels import MAX_EXAMPLES, sample_labelled_examples
from footfall.llm.lexicon import LexiconMatcher, normalize_words
from footfall.llm.near_dedup import cluster_near_duplicates
from footfall.llm.tables import store, store_and_measure
from footfall.llm.toxicity import ENGLISH_INSULTS, Lexicon

_STEM_LENGTHS = range(3, 9)
_CONTEXT_CHARACTERS = 6
_COUNT_BATCH_BYTES = 4 << 20
_PATTERN_COUNT_SCHEMA = "pattern string, family long, toxic long, clean long"
_MATCH_SCHEMA = (
    "family long, matches array<struct<pattern: long, density: double, context: long>>"
)
# A term is a candidate if texts containing it have at least this multiple of the baseline odds of being toxic.
_MIN_LIFT = 4
# Search grids for term weights (in units of `even_density`) and for the odds of a text with no matching terms.
_CANDIDATE_WEIGHTS = np.append(0.0, 2.0 ** np.arange(11))
_BASE_ODDS = 2.0 ** -np.arange(12)
# Log-likelihood penalties for adding a term, and for each factor of e between a weight and its prior.
_TERM_COST, _WEIGHT_COST = 3.0, 1.0
# Abusive words co-occur, so many add no marginal gain. A word significantly associated with toxic texts therefore
# gets a prior weight that grows with its odds. Inflections of an existing term use a looser significance level.
_EVIDENT_WEIGHT, _WEIGHT_PER_ODDS = 32.0, 4.0
_CHANCE, _CHANCE_FOR_INFLECTIONS = 2e-5, 0.02


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    given: Lexicon = ENGLISH_INSULTS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 5000,
) -> Lexicon:
    """Extend and reweight the ``given`` lexicon using up to ``max_examples`` untruncated labelled texts.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); see `sample_labelled_examples` for null and duplicate
    handling. Near-duplicates with the same label form a family, which counts as one example. Every word and prefix
    associated with toxic examples is evaluated; ``max_terms`` only limits how many new terms have their matches
    collected to the driver at a time. Most candidates are just rare words, so a term is added only if it explains
    labels that stronger terms don't, or is a whole word with a statistically significant association. Returns
    ``given`` if there are no examples.
    """
    if max_terms < 1:
        raise ValueError("max_terms must be at least 1")
    texts = sample_labelled_examples(docs, labels, max_examples).select(
        "text", (F.col("label") >= 0.5).alias("is_toxic")
    )
    texts, metrics = store_and_measure(
        texts.withColumn("doc_id", F.xxhash64("text")), size=F.count("*")
    )
    if not metrics["size"]:
        return given
    texts, families = _group_into_families(texts)
    texts = texts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    examples = families.toArrow().sort_by("family")
    toxic_rate = (int(examples["is_toxic"].to_numpy().sum()) + 1) / (len(examples) + 2)

    # Sort longest first so that ties go to the pattern least likely to produce false positives.
    patterns = sorted(
        {*given.weights, *_find_candidate_patterns(texts, toxic_rate)},
        key=lambda pattern: (-len(pattern), pattern),
    )
    text_matches = texts.mapInArrow(
        partial(_find_patterns, patterns=patterns, exceptions=given.exceptions),
        _MATCH_SCHEMA,
    )
    matches = store(_aggregate_by_pattern(text_matches, families))

    priors = np.array(
        [given.weights.get(pattern, 0.0) / given.even_density for pattern in patterns]
    )
    stems = tuple(
        compress(patterns, _fit_weights(matches, examples, priors, max_terms))
    )
    significance_levels = [
        _CHANCE_FOR_INFLECTIONS if pattern.startswith(stems) else _CHANCE
        for pattern in patterns
    ]
    p_values, odds = _compute_association_stats(matches, len(patterns), toxic_rate)
    is_significant = (p_values < significance_levels) & np.array(
        [pattern.endswith(" ") for pattern in patterns], bool
    )
    priors = np.maximum(
        priors,
        is_significant
        * np.clip(_WEIGHT_PER_ODDS * odds, _EVIDENT_WEIGHT, _CANDIDATE_WEIGHTS[-1]),
    )
    weights = (
        _fit_weights(matches, examples, priors, max_terms) * given.even_density
    ).tolist()
    return replace(
        given,
        weights={
            pattern: weight for pattern, weight in zip(patterns, weights) if weight
        },
    )


def _group_into_families(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the texts with their ``family`` id and ``members`` count, and a DataFrame with one row per family."""
    clustered = texts.join(F.broadcast(cluster_near_duplicates(texts)), "doc_id")
    clustered = clustered.select(
        "text", "is_toxic", F.xxhash64("class_id", "is_toxic").alias("family")
    )
    families = store(
        clustered.groupBy("family", "is_toxic").agg(F.count("*").alias("members"))
    )
    return clustered.join(F.broadcast(families), ["family", "is_toxic"]), families


def _find_candidate_patterns(texts: DataFrame, toxic_rate: float) -> list[str]:
    """Return the words and prefixes overrepresented in toxic families relative to the baseline ``toxic_rate``."""
    toxic, clean = F.col("toxic"), F.col("clean")
    singleton_counts = texts.filter("members = 1").mapInArrow(
        _count_patterns, _PATTERN_COUNT_SCHEMA
    )
    duplicate_counts = (
        texts.filter("members > 1")
        .mapInArrow(_count_patterns, _PATTERN_COUNT_SCHEMA)
        .distinct()
    )
    totals = (
        singleton_counts.union(duplicate_counts)
        .groupBy("pattern")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    candidates = totals.filter(
        (toxic >= 2) & (toxic * (1 - toxic_rate) >= _MIN_LIFT * toxic_rate * clean)
    )
    return candidates.select("pattern").toArrow()["pattern"].to_pylist()


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean families that contain each word and prefix.

    A family with several texts may span batches, so it gets its own rows. Singletons are summed under a null family.
    """
    schema = pa.schema(
        {
            "pattern": pa.string(),
            "family": pa.int64(),
            "toxic": pa.int64(),
            "clean": pa.int64(),
        }
    )
    for batch in split_batches(
        batches, max_bytes=_COUNT_BATCH_BYTES, max_rows=_COUNT_BATCH_BYTES
    ):
        counters_by_family = defaultdict(lambda: (Counter(), Counter()))
        for row in batch.to_pylist():
            words = {f" {word} " for word in set(normalize_words(row["text"]))}
            row_patterns = words | {
                word[: length + 1] for word in words for length in _STEM_LENGTHS
            }
            family = row["family"] if row["members"] > 1 else None
            toxic, clean = counters_by_family[family]
            counter = toxic if row["is_toxic"] else clean
            counter.update(
                row_patterns
                if family is None
                else [pattern for pattern in row_patterns if pattern not in counter]
            )
        for family, (toxic, clean) in counters_by_family.items():
            patterns = list(toxic.keys() | clean.keys())
            counts = [
                [counter.get(pattern, 0) for pattern in patterns]
                for counter in (toxic, clean)
            ]
            yield pa.record_batch(
                [patterns, [family] * len(patterns), *counts], schema=schema
            )


def _find_patterns(
    batches: Iterator[pa.RecordBatch], patterns: list[str], exceptions: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's matches as (pattern id, unweighted density, hash of the context before the first match)."""
    matcher = LexiconMatcher(patterns, exceptions)
    match_type = pa.struct(
        {"pattern": pa.int64(), "density": pa.float64(), "context": pa.int64()}
    )

    def match_text(text: str) -> list[tuple]:
        words = normalize_words(text)
        offsets_by_pattern = {}
        for start, pattern_id in matcher.matches(words):
            offsets_by_pattern.setdefault(pattern_id, []).append(start)
        padded_text = " " * _CONTEXT_CHARACTERS + " ".join(words)
        return [
            (
                pattern_id,
                len(offsets) / math.sqrt(len(words)),
                zlib.crc32(
                    padded_text[offsets[0] : offsets[0] + _CONTEXT_CHARACTERS].encode()
                ),
            )
            for pattern_id, offsets in sorted(offsets_by_pattern.items())
        ]

    for batch in batches:
        matches = pa.array(
            [match_text(text.as_py()) for text in batch["text"]], pa.list_(match_type)
        )
        yield pa.record_batch({"family": batch["family"], "matches": matches})


def _aggregate_by_pattern(text_matches: DataFrame, families: DataFrame) -> DataFrame:
    """Aggregate each ``pattern`` into its mean density per family (``matches``) and ``toxic`` and ``clean`` counts.

    Toxic texts that share a passage are not independent observations, so they are counted once per context.
    """
    # Sum as decimals so the result does not depend on row order.
    total_density = (
        F.sum(F.col("density").cast("decimal(28, 18)")).cast("double").alias("total")
    )
    exploded = text_matches.select("family", F.inline("matches"))
    by_family = exploded.groupBy("pattern", "family").agg(
        total_density, F.min("context").alias("context")
    )
    by_family = by_family.join(F.broadcast(families), "family").withColumn(
        "density", F.col("total") / F.col("members")
    )
    return by_family.groupBy("pattern").agg(
        # Sort so that downstream floating-point sums are deterministic.
        F.sort_array(F.collect_list(F.struct("family", "density"))).alias("matches"),
        F.size(F.collect_set(F.when(F.col("is_toxic"), F.col("context")))).alias(
            "toxic"
        ),
        F.count_if(~F.col("is_toxic")).alias("clean"),
    )


def _compute_association_stats(
    matches: DataFrame, patterns: int, toxic_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's p-value upper bound under the baseline ``toxic_rate``, and its smoothed toxic odds."""
    counts = matches.drop("matches").toArrow()
    toxic, clean = np.zeros((2, patterns), np.int64)
    pattern_ids = counts["pattern"].to_numpy()
    toxic[pattern_ids], clean[pattern_ids] = (
        counts["toxic"].to_numpy(),
        counts["clean"].to_numpy(),
    )
    log_binomials = [
        math.log(math.comb(num_toxic + num_clean, num_toxic))
        for num_toxic, num_clean in zip(toxic.tolist(), clean.tolist())
    ]
    return np.exp(
        np.minimum(log_binomials + toxic * math.log(toxic_rate), 0)
    ), toxic / (clean + 1)


def _fit_weights(
    matches: DataFrame, examples: pa.Table, priors: np.ndarray, max_terms: int
) -> np.ndarray:
    """Fit weights for all patterns until no single weight change improves the penalized likelihood.

    Spark scores every pattern by its marginal gain over the current weights. The top ``max_terms`` are fitted jointly
    with the active terms, and all patterns are then rescored. This repeats until the weights converge.
    """
    weights = priors
    matrix = _DensityMatrix(
        matches.filter(
            F.col("pattern").isin(np.flatnonzero(priors).tolist())
        ).toArrow(),
        examples,
    )
    while True:
        in_use = (weights != 0) | (priors != 0)
        base, odds = matrix.odds(weights[matrix.numbers])
        compute_gains = partial(
            _compute_pattern_gains,
            examples=examples,
            in_use=in_use,
            base=base,
            odds=odds,
        )
        scored_patterns = matches.mapInArrow(
            compute_gains, f"{matches.schema.toDDL()}, gain double"
        )
        top_patterns = scored_patterns.orderBy(F.desc("gain"), "pattern").limit(
            int(in_use.sum()) + max_terms
        )
        matrix = _DensityMatrix(top_patterns.toArrow().sort_by("pattern"), examples)
        new_weights = weights.copy()
        new_weights[matrix.numbers] = matrix.best_weights(
            weights[matrix.numbers], priors[matrix.numbers]
        )
        if np.array_equal(new_weights, weights):
            return weights
        weights = new_weights


def _compute_pattern_gains(
    batches: Iterator[pa.RecordBatch],
    examples: pa.Table,
    in_use: np.ndarray,
    base: float,
    odds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Append the ``gain`` from adding each pattern at its best weight. Patterns ``in_use`` get infinite gain."""
    for batch in batches:
        matrix = _DensityMatrix(pa.table(batch), examples)
        zero_weights = np.zeros(len(batch))
        gains = matrix.gains(zero_weights, zero_weights, base, odds)[
            _CANDIDATE_WEIGHTS > 0
        ].max(axis=0)
        yield batch.append_column(
            "gain", pa.array(np.where(in_use[matrix.numbers], np.inf, gains))
        )


class _DensityMatrix:
    """Sparse example-by-pattern density matrix. ``numbers`` holds the pattern id of each column."""

    def __init__(self, matches: pa.Table, examples: pa.Table):
        match_lists = matches["matches"].combine_chunks()
        self.numbers = matches["pattern"].to_numpy()
        self._is_toxic = examples["is_toxic"].to_numpy()
        self._pattern = run_indices(match_lists.value_lengths().to_numpy())
        family_ids, self._density = (
            field.to_numpy() for field in match_lists.flatten().flatten()
        )
        self._example = np.searchsorted(examples["family"].to_numpy(), family_ids)

    def odds(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the maximum-likelihood base odds, and the odds that the terms add to each example."""
        odds = np.bincount(
            self._example, weights[self._pattern] * self._density, len(self._is_toxic)
        )
        return (
            _BASE_ODDS[
                _log_likelihood(odds + _BASE_ODDS[:, None], self._is_toxic)
                .sum(axis=1)
                .argmax()
            ],
            odds,
        )

    def gains(
        self, weights: np.ndarray, priors: np.ndarray, base: float, odds: np.ndarray
    ) -> np.ndarray:
        """Return the gain from setting each pattern to each of `_CANDIDATE_WEIGHTS`, holding other weights fixed."""
        example_idx = self._example
        pattern_idx = self._pattern
        density = self._density
        residual_odds = base + np.maximum(
            odds[example_idx] - weights[pattern_idx] * density, 0
        )
        is_toxic = self._is_toxic[example_idx]

        def compute_objective(trial_weights: np.ndarray) -> np.ndarray:
            log_likelihoods = _log_likelihood(
                residual_odds + trial_weights[pattern_idx] * density, is_toxic
            )
            penalties = _TERM_COST * (priors == 0) * (
                trial_weights > 0
            ) + _WEIGHT_COST * np.abs(np.log1p(trial_weights) - np.log1p(priors))
            return np.bincount(pattern_idx, log_likelihoods, len(priors)) - penalties

        return np.array(
            [
                compute_objective(np.full_like(priors, weight))
                for weight in _CANDIDATE_WEIGHTS
            ]
        ) - compute_objective(weights)

    def best_weights(
        self, initial_weights: np.ndarray, priors: np.ndarray
    ) -> np.ndarray:
        """Maximize the penalized log-likelihood of the labels by greedy coordinate ascent."""
        weights = initial_weights.copy()
        while len(weights):
            gains = self.gains(weights, priors, *self.odds(weights))
            weight_idx, pattern_idx = np.unravel_index(gains.argmax(), gains.shape)
            if gains[weight_idx, pattern_idx] < 1e-6:
                break
            weights[pattern_idx] = _CANDIDATE_WEIGHTS[weight_idx]
        return weights


def _log_likelihood(odds: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    return -np.log1p(np.where(is_toxic, 1 / odds, odds))
