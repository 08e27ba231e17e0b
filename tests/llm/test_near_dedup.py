import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import near_dedup
from footfall.llm.bag_minhash import build_shingle_bags, compute_signatures
from footfall.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from footfall.llm.queries import duplicate_documents
from tests.llm.support import documents, prose, label_connected_components, split_words
from tests.support import assert_same_rows, read_table_rows


def bag_of(text: str | None, width: int = 5) -> Counter:
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    bags = list(map(bag_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if similarity(bags[a], bags[b]) >= 0.8
    ]
    roots = label_connected_components(len(texts), edges)
    return [(n, root, roots.count(root), n == root) for n, root in enumerate(roots)]


@pytest.mark.parametrize(
    "texts",
    [
        ("a b c d", "a b c e f"),
        ("a " * 5, "a " * 7),
        ("a " * 1000 + "b " * 3, "a " * 600 + "b " * 150 + "c"),
        (
            " ".join(map(str, range(30_000))),
            " ".join(map(str, range(10_000, 40_000))) + " 7" * 9000,
        ),
    ],
    ids=["sets", "same subtree", "heavy", "long"],
)
def test_signatures_approximate_weighted_jaccard_similarity(texts):
    left, right = compute_signatures(build_shingle_bags(pa.array(texts), 1), 8192)
    assert np.mean(left == right) == pytest.approx(
        similarity(*(bag_of(text, 1) for text in texts)), abs=0.02
    )


def test_early_stopping_does_not_change_signatures():
    """A multiset union's signature is the element-wise minimum of its inputs', despite different stopping points."""
    long_text = prose(random.Random(1), 5000)
    texts = pa.array(["a a a b", f"a b b {long_text}", f"a a a b b {long_text}"])
    left, right, union = compute_signatures(build_shingle_bags(texts, 1), 1024)
    assert np.array_equal(np.minimum(left, right), union)
    assert np.array_equal(
        compute_signatures(build_shingle_bags(texts[:1], 1), 1024)[0], left
    )


@pytest.mark.parametrize("block_load", [8000, 1 << 20])
def test_large_buckets_chains_and_borderline_pairs_match_brute_force(spark, block_load):
    rng = random.Random(2)
    passage = prose(rng, 60)
    chain_words = prose(rng, 400).split()
    texts = [f"{passage} {prose(rng, rng.randint(2, 14))}" for _ in range(70)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    for words in (prose(rng, 104).split() for _ in range(10)):
        texts += [" ".join(words), " ".join(words[:84]).upper(), " ".join(words[21:])]
    texts += ["ha " * 50, "ha " * 54, "ha " * 200, *[prose(rng, 30)] * 60]
    rng.shuffle(texts)
    result = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(block_load=block_load)
    )
    assert_same_rows(result, brute_force_clusters(texts))


def test_finds_pairs_that_do_not_match_first_bucket_member(spark):
    rng = random.Random(3)
    passage = prose(rng, 200)
    tails = [prose(rng, 40) for _ in range(12)]
    texts = [f"{passage} {tail} {end}" for end in "ab" for tail in tails]
    config = SimilarityConfig(bands=3, band_size=1, block_load=5000)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, enumerate(texts)), config),
        brute_force_clusters(texts),
    )


def test_shared_passage_alone_does_not_trigger_tiled_comparison(spark, monkeypatch):
    member_counts = []
    original_remaining_tiles = near_dedup._remaining_tiles

    def spy_remaining_tiles(members, block_load):
        member_counts.append(members.count())
        return original_remaining_tiles(members, block_load)

    monkeypatch.setattr(near_dedup, "_remaining_tiles", spy_remaining_tiles)
    rng = random.Random(5)
    passage = prose(rng, 100)
    docs = documents(spark, [(n, f"{passage} {prose(rng, 30)}") for n in range(2000)])
    assert cluster_near_duplicates(docs).filter("NOT kept").isEmpty()
    assert member_counts == [0]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(4)
    head = prose(rng, 70_000)
    tail = prose(rng, 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (None, "two\twords"),
        (None, "alone"),
        (5, "twice"),
    ]
    rows += [
        (5, "twice"),
        (6, f"{head} {tail}"),
        (7, f"{head} one more {tail}"),
        (8, f"{head} {head}"),
    ]
    docs = documents(spark, rows)
    expected = [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 1, 3, False),
        (4, 4, 2, True),
        (None, 4, 2, False),
    ]
    expected += [
        (None, None, 1, True),
        *[(5, 5, 2, True)] * 2,
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
    ]
    assert_same_rows(cluster_near_duplicates(docs), expected)

    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id", "node"), [(n, "node") for n in (1, 4, None, 5, 6, 8)]
    )


def test_sample_matches_brute_force(spark, samples):
    rows = sorted(
        read_table_rows(f"{samples}/sf0.001", "documents"),
        key=lambda row: row["doc_id"],
    )
    ids = [row["doc_id"] for row in rows]
    expected = [
        (ids[n], ids[root], *rest)
        for n, root, *rest in brute_force_clusters([row["text"] for row in rows])
    ]
    assert_same_rows(duplicate_documents(spark, f"{samples}/sf0.001"), expected)
