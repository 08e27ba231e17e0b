"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. Every stage except
the last preserves its input columns, including any extra ones. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.mixing import mix_documents
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.quality import drop_low_quality
from footfall.llm.queries import pack_for_training, plan_mix, train_quality_model
from footfall.llm.tables import store, unpack_rows
from footfall.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table. Keep all if there are no labels."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars``, and drop documents that become blank as a result.

    Documents with no lines removed are returned unchanged, even if their text is null or blank.
    """
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    is_unchanged = F.col("exact_repeats") + F.col("near_repeats") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unpack_rows(
        cleaned.filter(is_unchanged | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=n_chars,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's weight, and interleave them. Null counts as a source."""
    _, _, schedule = plan_mix(docs)
    return mix_documents(docs, schedule)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack the chunks with their ``ids``. Null text is one EOS token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
