"""Pack documents into training sequences using minimum bin slack bin packing.

Each sequence starts with the longest remaining piece. A bitset subset-sum over the histogram of the remaining lengths
then finds the multiset that minimizes unused capacity, and backtracking recovers the count for each length.

Each task streams its pieces through a bounded pool, which avoids shuffling token ids. Only the pieces of underfilled
sequences are repartitioned and packed with the leftovers of other tasks. If a sequence still can't be filled, for
example when many documents share a length that packs poorly, pieces are split to fit.
"""

from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, chain, count, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.tables import spread, store, store_and_measure, text_or_empty
from footfall.llm.tokenizing import ID_BYTES, Piece, TokenizerConfig

_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        [*Piece._fields, "sequence_id", "offset", "sequence_tokens"], pa.int64()
    )
    | {"ids": pa.binary()}
)
_SEQUENCE_BITS = 32
_SEQUENCES_PER_BATCH = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    window: int,
    max_slack: float = 0.01,
    pool_size: int = 8192,
) -> DataFrame:
    """Tokenize each ``text`` and pack every token exactly once into sequences of at most ``window`` tokens.

    Returns the fields of each `Piece`, its ``sequence_id`` (unique, not consecutive), its ``offset`` in the sequence
    (contiguous from 0) and ``sequence_tokens``. Documents are split at multiples of ``window``, and elsewhere only to
    fill a sequence whose unused fraction would exceed ``max_slack``. Pieces are packed in pools of ``pool_size``.

    A null or empty text yields only the end-of-text token, and texts are never truncated. Every row is treated as a
    document, including duplicate rows and rows with a duplicate or null id. Pieces of equal length are interchangeable,
    so placement depends on input order; the result is materialized to keep it stable across reads. Other columns are
    ignored, and empty input returns no rows.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = _iter_pools(tokenizer_config.pieces(batches, window), pool_size)
        return _to_placement_batches(
            chain.from_iterable(pack_sequences(pool, window) for pool in pools), turn=0
        )

    def pack_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = [Piece(**row) for batch in batches for row in batch.to_pylist()]
        return _to_placement_batches(
            repack_sequences(pack_sequences(pool, window), window, max_slack), turn=1
        )

    texts = spread(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    schema = from_arrow_schema(_PLACEMENT_SCHEMA)
    is_underfilled = F.col("sequence_tokens") < window
    packed, metrics = store_and_measure(
        texts.mapInArrow(pack_partition, schema), left=F.count_if(is_underfilled)
    )
    leftovers = (
        packed.where(is_underfilled)
        .select(*Piece._fields)
        .repartition(metrics["left"] // pool_size + 1)
    )
    return packed.where(~is_underfilled).union(
        store(leftovers.mapInArrow(pack_leftovers, schema))
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with its binary ``ids``, unpadded ``tokens`` count and piece ``offsets``.

    A sequence is padded to ``window``, unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(
        ids, padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def solve_subset_sum(
    lengths: list[int], pieces_by_length: Mapping[int, list], capacity: int
) -> dict[int, int]:
    """Return the piece count per length whose total is closest to ``capacity`` without exceeding it.

    ``lengths`` holds the keys of ``pieces_by_length`` in ascending order. The search goes longest first and stops as
    soon as an exact fit exists, which saves short pieces for later sequences that need them.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        history.append((length, reachable))
        reachable |= reachable << length
        # Binary splitting: add the other pieces of this length in groups of 2, 4, etc., so every count is reachable.
        remaining = min(len(pieces_by_length[length]), capacity // length) - 1
        group_size = 2
        while remaining > 0:
            reachable |= reachable << min(group_size, remaining) * length
            remaining = remaining - group_size
            group_size = group_size * 2
        reachable &= capacity_mask
        if reachable >> capacity:
            break

    total, counts = reachable.bit_length() - 1, {}
    while total:
        length, prev_reachable = history.pop()
        while not prev_reachable >> total & 1:
            counts[length] = counts.get(length, 0) + 1
            total -= length
    return counts


def pack_sequences(pieces: Iterable[Piece], window: int) -> Iterator[list[Piece]]:
    """Pack pieces of 1 to ``window`` tokens into sequences, filling each as far as the remaining pieces allow."""
    pieces_by_length: dict[int, list[Piece]] = {}
    for piece in pieces:
        pieces_by_length.setdefault(piece.length, []).append(piece)
    lengths = sorted(pieces_by_length)

    def pop_pieces(length: int, num_pieces: int) -> list[Piece]:
        popped = [pieces_by_length[length].pop() for _ in range(num_pieces)]
        if not pieces_by_length[length]:
            del lengths[bisect_right(lengths, length) - 1]
        return popped

    while lengths:
        sequence = pop_pieces(lengths[-1], 1)
        for length, num_pieces in solve_subset_sum(
            lengths, pieces_by_length, window - sequence[0].length
        ).items():
            sequence += pop_pieces(length, num_pieces)
        yield sequence


def repack_sequences(
    sequences: Iterable[list[Piece]], window: int, max_slack: float
) -> Iterator[list[Piece]]:
    """Fill sequences whose unused fraction exceeds ``max_slack`` by splitting up the shortest sequences."""
    pending = deque(sorted(sequences, key=_count_tokens))
    while pending:
        sequence = pending.pop()
        slack = window - _count_tokens(sequence)
        while pending and slack > max_slack * window:
            piece = pending[0].pop()
            if piece.length > slack:
                piece, remainder = piece.cut(slack)
                pending[0].append(remainder)
            elif not pending[0]:
                pending.popleft()
            sequence.append(piece)
            slack -= piece.length
        yield sequence


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _iter_pools(items: Iterator, size: int) -> Iterator[Iterator]:
    """Lazily yield chunks of up to ``size`` items. Each chunk must be exhausted before requesting the next.

    Chunks aren't buffered, so items can be freed once consumed.
    """
    return (chain([first], islice(items, size - 1)) for first in items)


def _to_placement_batches(
    sequences: Iterator[list[Piece]], turn: int
) -> Iterator[pa.RecordBatch]:
    """Convert sequences to record batches, with sequence ids unique across tasks and both packing passes (``turn``)."""
    sequence_ids = count((2 * TaskContext.get().partitionId() + turn) << _SEQUENCE_BITS)
    for chunk in _iter_pools(zip(sequence_ids, sequences), _SEQUENCES_PER_BATCH):
        rows = []
        for sequence_id, sequence in chunk:
            *offsets, num_tokens = accumulate(
                (piece.length for piece in sequence), initial=0
            )
            rows += [
                (*piece, sequence_id, offset, num_tokens)
                for piece, offset in zip(sequence, offsets)
            ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PLACEMENT_SCHEMA)
