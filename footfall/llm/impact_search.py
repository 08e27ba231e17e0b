"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Each dimension has a posting list of the vectors that are nonzero in it, split into segments by quantized value.
A query adds whole segments to its accumulators in descending order of impact. At each checkpoint, a vector's
accumulator plus the maximum contribution of its unread postings is an upper bound on its score. Traversal terminates
early once these bounds leave few enough top-k candidates, which are then rescored exactly.

Vectors are indexed in shards of bounded size, and each shard processes the queries in blocks of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import store_and_measure
from footfall.llm.vectors import to_padded_matrix, is_finite
from footfall.operators.ranking import top_per_group

_IMPACT_LEVELS = 16
# Early-termination checkpoints, as fractions of a query's total postings.
_STRETCHES = np.array([0.1, 0.3, 0.5, 0.65, 0.8, 1.0])


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(``scale`` * x). Null vectors and null or non-finite components yield null."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 16_384,
    block_size: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. The result has ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending ``vec_id``. Rows with a null id, vector
    or component are dropped, and shorter vectors are zero-padded. Query rows are deduplicated, and distinct queries
    with the same id are ranked together. Vector rows are not deduplicated. If either input is empty, so is the result.
    The job fails if scores could overflow 64 bits.
    """
    queries, num_blocks = _assign_partitions(
        _filter_valid_vectors(queries).distinct(), "block", block_size
    )
    vectors, num_shards = _assign_partitions(
        _filter_valid_vectors(vectors), "shard", shard_size
    )
    query_rows = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    index_rows = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tiles = query_rows.withColumn("is_query", F.lit(True)).unionByName(
        index_rows.withColumn("is_query", F.lit(False))
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    candidates = tiles.groupBy("shard", "block").applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


class ImpactIndex:
    """Impact-ordered inverted index over one shard of integer ``vectors`` and their ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._postings_per_row = np.count_nonzero(vectors, axis=1)
        self._peaks = np.abs(vectors.astype(np.float64)).max(axis=0, initial=1)

        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions].astype(np.float64)
        impacts = np.sign(values) * np.ceil(
            np.abs(values) / self._peaks[dimensions] * _IMPACT_LEVELS
        )
        segment_ids = dimensions * (2 * _IMPACT_LEVELS + 1) + impacts.astype(np.int64)
        order = np.argsort(segment_ids, kind="stable")
        _, segment_starts, self._sizes = np.unique(
            segment_ids[order], return_index=True, return_counts=True
        )
        self._segments = np.split(rows[order], segment_starts[1:])
        self._dimensions = dimensions[order[segment_starts]]
        self._lowest = np.minimum.reduceat(values[order], segment_starts)
        self._highest = np.maximum.reduceat(values[order], segment_starts)

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows by descending score, excluding ``query_id``."""
        rows, _ = self.possible_members(query_id, query, k)
        scores = self._vectors[rows] @ query
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def possible_members(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return the top-``k`` candidate rows left after pruning, and the number of postings read."""
        score_bound = self._peaks @ np.abs(query.astype(np.float64))
        if score_bound >= 2.0**63:
            raise OverflowError(f"the scores of query {query_id} may not fit 64 bits")
        is_eligible = self._ids != query_id
        if is_eligible.sum() <= k:
            return np.flatnonzero(is_eligible), 0

        segment_bounds = (
            query[self._dimensions] * self._lowest,
            query[self._dimensions] * self._highest,
        )
        gains = np.maximum(*segment_bounds)
        impacts = np.maximum(*np.abs(segment_bounds))
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        posting_offsets = np.append(0, np.cumsum(self._sizes[order]))
        checkpoints = np.searchsorted(posting_offsets, _STRETCHES * posting_offsets[-1])

        # Start with a small margin to absorb rounding error in sums too large for a double to represent exactly.
        accumulators = np.where(is_eligible, score_bound * 1e-12, -np.inf)
        num_unread = self._postings_per_row.copy()
        for start, stop, next_stop in zip(
            [0, *checkpoints], checkpoints, [*checkpoints[1:], checkpoints[-1]]
        ):
            if len(chunk := order[start:stop]):
                postings = np.concatenate(
                    [self._segments[segment] for segment in chunk.tolist()]
                )
                accumulators += np.bincount(
                    postings,
                    np.repeat(gains[chunk], self._sizes[chunk]),
                    len(num_unread),
                )
                num_unread -= np.bincount(postings, minlength=len(num_unread))

            remaining_gains = np.zeros(len(query))
            np.maximum.at(
                remaining_gains, self._dimensions[order[stop:]], gains[order[stop:]]
            )
            remaining_bounds = np.append(0, np.cumsum(np.sort(remaining_gains)[::-1]))
            top_rows = np.argpartition(accumulators, -k)[-k:]
            threshold = (self._vectors[top_rows] @ query).min()
            candidates = np.flatnonzero(
                accumulators + remaining_bounds[num_unread] >= threshold
            )
            if (
                len(candidates) * len(query)
                <= posting_offsets[next_stop] - posting_offsets[stop]
            ):
                break
        return candidates, int(posting_offsets[stop])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _assign_partitions(
    df: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Assign rows, even duplicates, evenly to partitions of about ``target_size``. Also return the partition count."""
    df, metrics = store_and_measure(
        df.withColumn(partition_col, F.monotonically_increasing_id()), size=F.count("*")
    )
    num_partitions = metrics["size"] // target_size + 1
    return (
        df.withColumn(
            partition_col,
            F.pmod(F.xxhash64(partition_col), F.lit(num_partitions)).cast("int"),
        ),
        num_partitions,
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    vectors = to_padded_matrix(tile["vector"], np.int64)
    is_query = tile["is_query"].to_numpy()
    index = ImpactIndex(ids[~is_query], vectors[~is_query])
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(ids[is_query], vectors[is_query]):
        top_ids, scores = index.search(query_id, query, k)
        results.append(np.stack([np.full(len(top_ids), query_id), top_ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
