import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.context_trees import compute_code_lengths, extract_byte_ngrams
from footfall.llm.lm_scoring import score_texts
from footfall.llm.queries import document_likelihoods
from tests.llm.support import documents, prose
from tests.support import assert_same_rows, make_df, read_table_rows, to_tuples

BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def iter_bit_decisions(text: str | None, depth: int):
    """Yield (decision, context, bit) per bit: one of a byte's 255 bit prefixes, prior bytes (latest first), its value."""
    data = b"\n" * depth + b" ".join(tokenize(text)) + b"\n"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def weighted_probability(observations: list[tuple[bytes, int]], depth: int) -> Fraction:
    """Compute the exact context tree weighting (CTW) probability of one decision's (context, bit) pairs."""
    kt_estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in observations:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            weighted_probability(child, depth - 1) for child in children.values()
        )
    ) / 2


def compute_expected_baseline(rows: list[tuple], is_held_out) -> list[tuple]:
    counts = Counter(
        token
        for n, text in rows
        if not is_held_out(n)
        for token in [*tokenize(text), None]
    )
    total, expected = counts.total(), []
    for n, text in rows:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                n,
                is_held_out(n),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    return expected


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_reference_ctw(spark, depth):
    train_texts = ["abab abÄb", "Abba  ab\tab", "", "baba abab"]
    texts = [*train_texts, "abba bab", "zö", None]
    observed = defaultdict(list)
    for text in train_texts:
        for decision, context, bit in iter_bit_decisions(text, depth):
            observed[decision].append((context, bit))

    def predict_proba(decision: str, *event) -> Fraction:
        return weighted_probability(
            [*observed[decision], event], depth
        ) / weighted_probability(observed[decision], depth)

    expected = [
        (
            n,
            sum(
                math.log10(predict_proba(*bit))
                for bit in iter_bit_decisions(text, depth)
            ),
        )
        for n, text in enumerate(texts)
    ]
    scored = score_texts(
        documents(spark, enumerate(texts)),
        F.col("doc_id") < len(train_texts),
        depth,
        bundle_bytes=16,
    )
    assert_same_rows(scored.select("doc_id", "score"), expected)


def test_probabilities_sum_to_one_per_context_across_shards(spark):
    counts = Counter(
        extract_byte_ngrams(pa.array([prose(random.Random(1), 500)]), 3)[0].tolist()
    )
    contexts = [
        int.from_bytes(context, "little") for context in (b"ake", b"?ke", b"???")
    ]
    query_ngrams = {
        byte << 24 | context: 0 for context in contexts for byte in range(256)
    }
    bits = dict(
        to_tuples(
            compute_code_lengths(
                make_df(
                    spark, (query_ngrams | counts).items(), "gram long, count long"
                ),
                3,
                100,
            )
        )
    )
    for context in contexts:
        assert sum(
            2 ** -bits[byte << 24 | context] for byte in range(256)
        ) == pytest.approx(1)


def test_scores_every_edge_case_row(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "no id"),
        (4, "É é\N{NO-BREAK SPACE}x\x0bY\0"),
        (5, "la " * 800_000),
    ]
    rows += [(3, "la twice")] * 30
    scored = score_texts(documents(spark, rows), F.col("doc_id") > 1).toArrow()
    assert_same_rows(
        scored.select(BASE_COLUMNS),
        compute_expected_baseline(rows, lambda n: n is None or n <= 1),
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = score_texts(documents(spark, [(1, "some text")]), F.lit(False))
    assert_same_rows(
        scored.select("n_known", "base_score", "n_bytes", "bits_per_byte"),
        [(0, 0.0, 10, 8.0)],
    )


def test_sample_matches_baseline_and_compresses_held_out_text(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(f"{samples}/sf0.01", "documents")
    ]
    scored = document_likelihoods(spark, f"{samples}/sf0.01").toArrow()
    assert_same_rows(
        scored.select(BASE_COLUMNS),
        compute_expected_baseline(rows, lambda n: zlib.crc32(b"%d" % n) % 7 == 2),
    )
    assert scored.to_pandas().query("held_out").bits_per_byte.median() < 2.5
