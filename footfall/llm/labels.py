"""Sample a bounded set of labelled texts for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import store, text_or_empty

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct, untruncated texts by id hash, returning ``text`` and ``label``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null ids, null labels and labels with no matching document
    are dropped. Labels for the same id or the same text are averaged. If an id has several texts, the
    lexicographically smallest is used.
    """
    avg_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = avg_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = store(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("doc_id", "label").agg(
        F.min(text_or_empty()).alias("text")
    )
    return deduplicated_docs.groupBy("text").agg(F.avg("label").alias("label"))
