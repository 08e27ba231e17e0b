import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.arrays import iter_text_slices
from footfall.llm.linking import find_components, label_components
from footfall.llm.tables import store
from footfall.llm.words import WordSpans
from tests.llm.support import label_connected_components, split_words
from tests.support import make_df, to_tuples


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab\0é \t\n\N{NO-BREAK SPACE}", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = WordSpans(pa.array(["cut off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (40 - position) for position in range(41)]
    assert len(set(WordSpans(pa.array(variants)).hashes())) == len(variants)


def test_slices_are_bounded_and_cover_all_texts():
    texts = pa.array(["aa", "bb", "c" * 50, "", "", "", "", "d"])
    assert [
        (s.start, s.stop) for s in iter_text_slices(texts, max_bytes=4, max_rows=3)
    ] == [(0, 2), (2, 3), (3, 6), (6, 8)]


def test_components_are_labeled_with_min_node_id():
    edges = np.random.default_rng(1).integers(300, size=(220, 2))
    assert label_components(300, *edges.T).tolist() == label_connected_components(
        300, edges.tolist()
    )


@pytest.mark.parametrize("edges_per_task", [10, 1000])
def test_components_are_independent_of_partitioning(spark, edges_per_task):
    rng = random.Random(2)
    edges = [tuple(rng.sample(range(120), 2)) for _ in range(80)]
    actual = dict(
        to_tuples(
            find_components(
                make_df(spark, edges, "source long, target long"), edges_per_task
            )
        )
    )
    expected = label_connected_components(120, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[component] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})


def test_store_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = spark.range(300, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    batch_sizes = [
        size
        for (size,) in to_tuples(store(texts.mapInArrow(get_batch_sizes, "size long")))
    ]
    assert max(batch_sizes) < 5_000_000 < 30_000_000 <= sum(batch_sizes)


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "spark.sql.execution.arrow.maxBytesPerBatch",
    ],
)
def test_store_restores_session_config(spark, setting):
    original_value = spark.conf.get(setting)
    assert store(spark.range(5).repartition(2)).count() == 5
    assert spark.conf.get(setting) == original_value
