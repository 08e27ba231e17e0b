"""Corpus queries with production settings over the ``documents``, ``labels`` and ``embeddings`` tables.

Each query takes ``(spark, data_dir)``. The ``*_SQL`` constants are DuckDB reference queries that give exact results.
"""

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import mixing
from footfall.llm.embedding_dedup import cluster_duplicate_embeddings
from footfall.llm.impact_search import quantize, top_inner_products
from footfall.llm.lexicon_learning import learn_lexicon
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.lm_scoring import score_texts
from footfall.llm.near_dedup import cluster_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.quality import fit_quality_model, score_quality
from footfall.llm.tokenizing import TokenizerConfig
from footfall.llm.toxicity import score_toxicity
from footfall.sources.tables import read_table

WINDOW = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by 8-bit inner product for each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"), 256)
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its cluster, and whether it is retained."""
    return cluster_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and removed line count."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under context tree and unigram models, holding out one of seven folds."""
    return score_texts(
        read_table(spark, data_dir, "documents"), trains=~_is_held_out(folds=7, fold=2)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        score_quality(docs, train_quality_model(docs, data_dir)), 0.5
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a learned lexicon, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, _load_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(score_toxicity(docs, lexicon), 0.7)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a data mix the same size as the corpus."""
    return mixing.count_sampled_words(
        *plan_mix(read_table(spark, data_dir, "documents"))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 4,096-token sequences, with a checksum of its token ids."""
    pieces = pack_for_training(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> np.ndarray:
    return fit_quality_model(
        docs, _load_training_labels(docs.sparkSession, data_dir, "quality")
    )


def plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document sizes, source targets and schedule for a data mix capped at three epochs per document."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes,
        mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    )
    return sizes, targets, mixing.schedule_blocks(sizes, targets)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with their token ids and a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    tokenizer_config = TokenizerConfig(
        docs.sparkSession, tokenizer_file, END_ID, by_word=True
    )
    return pack_documents(docs, tokenizer_config, WINDOW).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _load_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(folds=3, fold=1)
    )
    return labels.select("doc_id", F.col(name).alias("label"))


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(folds=3, fold=1).alias("held_out"), "score", predicted
    )
