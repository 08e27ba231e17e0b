import duckdb
import numpy as np
import pytest

from footfall.llm.impact_search import ImpactIndex, top_inner_products
from footfall.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.llm.support import with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("spread", "density"), [(1, 1.0), (100, 1.0), (100, 0.1), (10**8, 0.7)]
)
def test_index_is_exact_with_ties_zeros_and_large_values(spread, density):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (600, 12)) * (
        rng.random((600, 12)) < density
    )
    ids = rng.permutation(600)
    index = ImpactIndex(ids, vectors)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    for query_id, query in rows[:25]:
        expected = [row[2:] for row in brute_force_top_k([(query_id, query)], rows, 5)]
        assert list(zip(*index.search(query_id, np.array(query), 5))) == expected


def test_early_termination_reduces_postings_read_and_rescoring():
    rng = np.random.default_rng(0)
    vectors = np.floor(32 * rng.standard_normal((8000, 64))).astype(np.int64)
    vectors[1:6] = vectors[0] + rng.integers(-3, 4, (5, 64))
    index = ImpactIndex(np.arange(8000), vectors)
    (near_candidates, near_reads), (far_candidates, far_reads) = (
        index.possible_members(n, vectors[n], 5) for n in (0, 100)
    )
    assert near_reads < far_reads < 0.9 * np.count_nonzero(vectors)
    assert max(len(near_candidates), len(far_candidates)) < 8000 / 4


def test_sharded_blocked_search_matches_brute_force_with_many_duplicates(spark):
    rng = np.random.default_rng(3)
    rows = [
        (n, [5, -4, 3] if n % 3 == 0 else rng.integers(-9, 10, 3).tolist())
        for n in range(300)
    ]
    vectors = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    actual = top_inner_products(
        vectors.filter("vec_id % 10 = 0"), vectors, k=4, shard_size=40, block_size=8
    )
    assert_same_rows(actual, brute_force_top_k(rows[::10], rows, 4))


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [float("nan"), 1.0]),
        (3, [float("-inf"), 1.0]),
        (4, [None, 1.0]),
        (None, [1.0, 1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (5, [0.5, 1.0]),
        (5, [0.5, 1.0]),
        (6, [-1.0]),
        (7, []),
    ]
    folder = write_corpus(
        spark, tmp_path, embeddings=[(*row, None) for row in invalid_rows + valid_rows]
    )
    expected = [(0, 1, 5, 32512), (0, 2, 5, 32512), (0, 3, 7, 0), (0, 4, 6, -65536)]
    assert_same_rows(nearest_embeddings(spark, folder), expected)


def test_zero_vector_ties_are_broken_by_id(spark):
    vectors = make_df(spark, [(n, [0, 0]) for n in range(6)], VECTORS_SCHEMA)
    assert_same_rows(
        top_inner_products(vectors.filter("vec_id = 1"), vectors, 2),
        [(1, 1, 0, 0), (1, 2, 2, 0)],
    )
    assert top_inner_products(vectors, vectors.limit(0), 2).isEmpty()


def test_raises_when_scores_could_overflow():
    vectors = np.full((3, 2), 2**31)
    with pytest.raises(OverflowError):
        ImpactIndex(np.arange(3), vectors).search(0, vectors[0], 1)


def test_sample_matches_sql(spark, samples):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{samples}/sf0.1/embeddings.parquet'"
        )
        expected = connection.execute(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_same_rows(nearest_embeddings(spark, f"{samples}/sf0.1"), expected)
