import random
import zlib

import numpy as np
import pytest

from footfall.llm import quality
from footfall.llm.labels import sample_labelled_examples
from footfall.llm.quality import (
    FtrlConfig,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from footfall.llm.queries import document_quality, document_toxicity
from tests.llm.support import documents, prose, write_corpus
from tests.support import assert_same_rows, make_df, read_table_rows, to_tuples

LABELS_SCHEMA = "doc_id long, label int"


def junk(rng: random.Random, words: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    corrupt = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} |",
            lambda word: f"{word} " * 5,
        ]
    )
    return " ".join(map(corrupt, prose(rng, words).split()))


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(5, 80))) for n in range(300)
    ]
    return documents(spark, rows), make_df(
        spark, [(n, int(n % 4 > 0)) for n in range(300)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_scores_edge_case_rows_without_truncation(spark, model):
    rng = random.Random(2)
    clean_text = prose(rng, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (3, f"{clean_text} {junk(rng, 100_000)}"),
        (None, clean_text),
    ]
    docs = documents(spark, rows)
    null, empty, clean, corrupted, duplicate = (
        score_quality(docs, model).toArrow()["score"].to_pylist()
    )
    assert 0 < null == empty < 1
    assert corrupted < 0.5 < clean == duplicate
    filtered = drop_low_quality(docs.where("text != ''"), model)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered.select("doc_id", "score"), [(None, "score")] * 2)


def test_model_averaged_across_shards_classifies_unseen_texts(
    spark, training, monkeypatch
):
    monkeypatch.setattr(quality, "_SHARD_BYTES", 30_000)
    rng = random.Random(3)
    docs = documents(
        spark, [(n, (prose if n % 2 else junk)(rng, 30)) for n in range(60)]
    )
    filtered = drop_low_quality(docs, fit_quality_model(*training))
    assert_same_rows(filtered.select("doc_id"), [(n,) for n in range(1, 60, 2)])


def test_l1_regularization_makes_model_sparse(training, model):
    assert (
        0
        < np.count_nonzero(model)
        < np.count_nonzero(fit_quality_model(*training, settings=FtrlConfig(l1=0))) / 5
    )


def test_all_scores_are_one_half_without_labels(spark, training):
    docs, labels = training
    assert_same_rows(
        score_quality(docs, fit_quality_model(docs, labels.limit(0)))
        .select("score")
        .distinct(),
        [(0.5,)],
    )


def test_sampled_examples_are_deduplicated_and_limited(spark, training):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (2, "a"), (3, None), (4, "no label"), (None, "no id")],
    )
    labels = make_df(
        spark,
        [(1, 1), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)],
        LABELS_SCHEMA,
    )
    assert_same_rows(
        sample_labelled_examples(docs, labels, 10), [("a", 0.75), ("", 0.0)]
    )
    assert sample_labelled_examples(*training, 25).count() == 25


@pytest.mark.parametrize("query", [document_quality, document_toxicity])
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, samples, tmp_path, query
):
    docs, labels = (
        read_table_rows(f"{samples}/sf0.001", name) for name in ("documents", "labels")
    )
    flip_mask = [zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1 for row in labels]
    labels = [
        (row["doc_id"], row["quality"] ^ flip, row["toxic"] ^ flip)
        for row, flip in zip(labels, flip_mask)
    ]
    modified_dir = write_corpus(
        spark,
        tmp_path,
        [(row["doc_id"], row["text"], None) for row in reversed(docs)],
        labels,
    )
    assert_same_rows(
        query(spark, modified_dir), to_tuples(query(spark, f"{samples}/sf0.001"))
    )


def test_sample_is_accurate_on_held_out_labels(spark, samples):
    scored = document_quality(spark, f"{samples}/sf0.1").where("held_out")
    eval_pdf = scored.join(
        spark.read.parquet(f"{samples}/sf0.1/labels.parquet"), "doc_id"
    ).toPandas()
    assert (eval_pdf.predicted == eval_pdf.quality).groupby(
        eval_pdf.quality
    ).mean().min() > 0.97
