"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: the usual odd step between seeds.
SEED_INCREMENT = np.uint64(0x9E3779B97F4A7C15)

SLICE_ROW_BITS = 10
_SLICE_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs begins: sizes 2, 3 give 0, 2."""
    return np.cumsum(sizes) - sizes


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """The run of each item: sizes 2, 3 give 0, 0, 1, 1, 1."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(firsts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Runs of consecutive numbers: firsts 10, 20 and sizes 2, 3 give 10, 11, 20, 21, 22."""
    return np.arange(sizes.sum()) + np.repeat(firsts - run_offsets(sizes), sizes)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive runs, which may be empty."""
    sums = np.zeros(len(sizes), np.result_type(values, np.int64))
    filled = sizes > 0
    sums[filled] = np.add.reduceat(values, run_offsets(sizes)[filled], dtype=sums.dtype)
    return sums


def runs_to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of consecutive runs as one binary value each."""
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64) * values.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES, max_rows: int = 1 << SLICE_ROW_BITS
) -> Iterator[slice]:
    """Cut texts into slices whose working arrays stay small. A text over ``max_bytes`` is a slice of its own."""
    ends = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
    first = 0
    while first < len(texts):
        fitting = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = max(first + 1, min(fitting, first + max_rows))
        yield slice(first, last)
        first = last


def split_batches(
    batches: Iterable[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches by `slices_of` their ``text`` column."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], **limits):
            yield batch[rows]
