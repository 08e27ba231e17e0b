import numpy as np
import pytest

from footfall.llm.collision_counting import CollisionCounter
from footfall.llm.embedding_dedup import cluster_duplicate_embeddings
from footfall.llm.queries import duplicate_embeddings
from tests.llm.support import (
    label_connected_components,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, vectors: np.ndarray):
    return with_conflicting_columns(
        make_df(
            spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
        )
    )


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_collision_counter_meets_target_recall_and_prunes_distant_pairs(recall):
    rng = np.random.default_rng(1)
    probes = unit(rng.standard_normal((1500, 256)))
    candidates = CollisionCounter(0.9, recall, 48, seed=0).candidates(
        probes, make_vectors_at_cosine(rng, probes, 0.9)
    )
    assert recall - 0.01 <= candidates.diagonal().mean() <= recall + 0.08
    assert candidates.sum() < 1.1 * len(probes)


def test_recall_at_threshold_holds_across_cells_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.standard_normal((800, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(rng, base[:600], 0.9001),
            make_vectors_at_cosine(rng, base[600:], 0.8999),
        ]
    )
    result = (
        cluster_duplicate_embeddings(make_embeddings_df(spark, vectors), cell_size=100)
        .toPandas()
        .set_index("vec_id")
        .sort_index()
    )
    assert result.n_links[:600].mean() >= 0.98
    assert result.n_links[600:800].sum() == 0
    assert result.n_links.max() == 1


def test_dense_cluster_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = unit(rng.standard_normal((300, 32)))
    dense_cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 200, axis=0), 0.99)
    angles = np.radians(np.arange(0, 130, 14))[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                dense_cluster,
                dense_cluster[:40],
                7 * chain,
                np.repeat(base[1:2], 50, axis=0),
            ]
        )
    )

    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = label_connected_components(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    assert_same_rows(
        cluster_duplicate_embeddings(make_embeddings_df(spark, vectors), cell_size=64),
        expected,
    )


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [None, 1.0],
    ]
    duplicate_rows = [
        (20, [3e38, 0.0]),
        (21, [1e-40]),
        (None, [1.0, 0.1]),
        (30, [-0.0, 1.0]),
        (30, [0.0, 1.0]),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        embeddings=[
            (*row, None) for row in [*enumerate(invalid_vectors), *duplicate_rows]
        ],
    )
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        *[(30, 1, 30, True)] * 2,
    ]
    assert_same_rows(
        duplicate_embeddings(spark, folder),
        expected + [(n, 0, n, True) for n in range(len(invalid_vectors))],
    )
