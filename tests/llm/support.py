"""Helpers for building test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "document",
        "node",
        "component",
        "bucket",
        "high",
        "low",
        "line",
        "line_no",
        "place",
        "serial",
        "exact",
    ),
    *(
        "size",
        "origin",
        "slot",
        "epoch",
        "offset",
        "start",
        "length",
        "score",
        "kept",
        "count",
        "key",
        "trains",
    ),
    *("shard", "block", "copies", "folder", "license", "exact_repeats", "odd.name"),
)


def prose(rng: random.Random, words: int) -> str:
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vö", "zé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return doc_id, text, None, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, source) rows, adding a column for each conflicting name."""
    return with_conflicting_columns(
        make_df(spark, [document(*row) for row in rows], DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(spark: SparkSession, folder, docs=(), labels=(), embeddings=()) -> str:
    documents(spark, docs).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA)).coalesce(
        1
    ).write.parquet(f"{folder}/labels.parquet")
    with_conflicting_columns(make_df(spark, embeddings, EMBEDDINGS_SCHEMA)).coalesce(
        1
    ).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
