import inspect
import random
from collections import Counter

import pytest

import corpus_pipeline
from footfall.llm import queries
from tests.llm.support import prose, write_corpus
from tests.support import assert_same_rows, to_tuples

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def run_stages(spark, data_dir: str) -> list:
    """Run all stages and return the input followed by each stage's output, round-tripped through Parquet."""
    dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return dfs


def ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in to_tuples(df.select("doc_id")))


def test_each_stage_is_applied_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: prose(rng, 120) for n in range(60)}
    # These texts are deliberately corrupted.
    low_quality = {
        n: "!! ".join(prose(rng, 40).upper().split()) for n in range(100, 120)
    }
    duplicates = {
        200: clean[0],
        201: f"{prose(rng, 50)}\n{clean[1]}",
        202: f"two {clean[2]} edits",
    }
    rows = [
        (n, text, "ab"[n % 5 > 0])
        for n, text in (clean | low_quality | duplicates).items()
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n in clean), 0) for n in clean | low_quality]
    )

    _, filtered, line_deduped, deduped, mixed, packed = run_stages(spark, data_dir)
    assert ids(filtered) == Counter([*clean, *duplicates])
    assert ids(line_deduped) == Counter([*clean, 201, 202])
    unique_line = duplicates[201].partition("\n")[0]
    assert_same_rows(
        line_deduped.filter("doc_id = 201").select("text", "n_chars"),
        [(unique_line, len(unique_line))],
    )
    assert ids(deduped) == Counter([*clean, 201])
    assert mixed.filter("source = 'a'").count() == 3 * 12
    assert mixed.filter("source = 'b'").count() in (24, 25)
    assert (
        ids(mixed)
        == ids(packed.filter("start = 0"))
        == ids(corpus_pipeline.run(spark, data_dir).filter("start = 0"))
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    long_text = prose(random.Random(2), 30_000)
    rows = [
        (1, None, None),
        (2, "", "a"),
        (None, "no id", "a"),
        (3, "twice", None),
        (3, "twice", None),
        (4, long_text, "b"),
    ]
    docs, filtered, line_deduped, deduped, mixed, packed = run_stages(
        spark, write_corpus(spark, tmp_path, rows)
    )
    assert_same_rows(filtered, to_tuples(docs))
    assert_same_rows(line_deduped, to_tuples(docs))
    assert ids(deduped) == Counter([1, None, 3, 4])
    assert (
        ids(mixed) == ids(packed.filter("start = 0")) == Counter({None: 3, 3: 3, 4: 1})
    )


@pytest.fixture(scope="module")
def empty_results(spark, run, tmp_path_factory):
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("empty"))
    return {
        query: run.start(query, data_dir) for query in [*QUERIES, corpus_pipeline.run]
    }


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(empty_results, query):
    result = empty_results[query].result()
    assert result.num_rows == 0
    assert "null" not in map(str, result.schema.types)
