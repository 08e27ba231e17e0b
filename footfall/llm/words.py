"""Vectorized word splitting and hashing over batches of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import mix64, concat_ranges, run_offsets

# Lookup tables marking which bytes are part of a word. Non-ASCII bytes always are.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def concat_text_bytes(
    texts: pa.Array, prefix: str, suffix: str
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, and return the concatenated bytes and the boundary offsets."""
    wrapped = pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")
    offsets = np.frombuffer(wrapped.buffers()[1], np.int32, len(wrapped) + 1).astype(
        np.int64
    )
    return wrapped.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def byte_windows(data: bytes) -> np.ndarray:
    """Return a view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


class WordSpans:
    """Word spans of non-null texts: byte ``starts`` and ``lengths`` within ``data``, and word ``counts`` per text."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        data, text_offsets = concat_text_bytes(texts, " ", "")
        self.data = data + b" " * 8
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2].copy()
        self.lengths = word_boundaries[1::2] - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        windows = byte_windows(self.data)
        hashes = mix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        offsets = concat_ranges(1, extra_blocks) * 8
        blocks = (
            windows[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(mix64(blocks) + offsets.view(np.uint64)), run_offsets(extra_blocks)
        )
        return mix64(hashes + self.lengths.view(np.uint64))
