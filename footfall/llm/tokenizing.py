"""Tokenize documents and split the token ids into pieces that fit a context window."""

import os
from array import array
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from footfall.llm.arrays import (
    runs_to_binary,
    run_indices,
    concat_ranges,
    run_sums,
    iter_text_slices,
    split_batches,
)
from footfall.llm.words import WordSpans

ID_BYTES = 4

_BATCH_BYTES = 2 << 20
_TEXTS_PER_CALL = 128
_REMEMBERED_IDS = 6 << 20


class Piece(NamedTuple):
    """A span of ``length`` token ids (little-endian uint32) at offset ``start`` in a document of ``doc_tokens``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return (
            self._replace(length=length, ids=head),
            self._replace(
                start=self.start + length, length=self.length - length, ids=tail
            ),
        )


class TokenizerConfig:
    """A Hugging Face tokenizer file, which must be readable on the driver, and its end-of-text token id.

    Set ``by_word`` if the tokenizer drops whitespace and encodes each word independently. Each word is then encoded
    once and cached, which produces the same ids several times faster.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
    ):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
        )
        self._end_id = end_id
        self._encoder_type = _CachingWordEncoder if by_word else _TextEncoder

    def pieces(self, batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Piece]:
        """In a task, tokenize each ``text``, append the end-of-text id, and split into full windows and a remainder."""
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        worker_state = self._shared.value
        encoder = worker_state["encoder"] = worker_state.get(
            "encoder"
        ) or self._encoder_type(worker_state["definition"])
        for batch in split_batches(
            batches, max_bytes=_BATCH_BYTES, max_rows=_BATCH_BYTES
        ):
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), self._end_id)
            counts = counts + 1
            piece_counts = -(-counts // window)
            doc_idx = run_indices(piece_counts)
            starts = concat_ranges(0, piece_counts) * window
            lengths = np.minimum(counts[doc_idx] - starts, window)
            columns = (
                batch["doc_id"].take(doc_idx),
                starts,
                lengths,
                counts[doc_idx],
                runs_to_binary(ids, lengths),
            )
            yield from map(Piece, *(column.tolist() for column in columns))


class _TextEncoder:
    """Encodes whole texts."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        ids, counts = array("I"), array("q")
        for rows in iter_text_slices(texts, max_rows=_TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                counts.append(len(encoding))
        return np.array(ids, "<u4"), np.array(counts)


class _CachingWordEncoder(_TextEncoder):
    """Encodes only uncached words. The cache is bounded and never evicts, so it retains the earliest words seen."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([""])
        self._ids = np.empty(_REMEMBERED_IDS, "<u4")
        self._borders = np.zeros(2, np.int32)
        self._sorted_hashes = np.zeros(1, np.uint64)
        self._numbers = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids, starts, counts = self._look_up(dict_encoded.dictionary)
        word_idx = dict_encoded.indices.to_numpy()
        lengths = counts[word_idx]
        return ids[concat_ranges(starts[word_idx], lengths)], run_sums(
            lengths, word_lists.value_lengths().to_numpy()
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token id buffer, and each word's offset and token count within it.

        Words are looked up by hash, then compared in full to guard against collisions.
        """
        spans = WordSpans(words)
        hashes = np.zeros(len(words), np.uint64)
        hashes[spans.counts > 0] = spans.hashes()
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._sorted_hashes, hashes[order], "right")
        cache_idx = np.empty(len(words), np.int64)
        cache_idx[order] = self._numbers[insertion_points - 1]
        is_miss = pc.not_equal(self._words.take(cache_idx), words).to_numpy(
            zero_copy_only=False
        )[order]

        miss_idx = order[is_miss]
        new_ids, new_counts = super().encode(words.take(miss_idx))
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        start = self._borders[-1]
        end = self._borders[-1] + len(new_ids)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[start:end] = new_ids
        offsets = np.append(
            self._borders, start + np.cumsum(new_counts, dtype=np.int32)
        )
        if end <= _REMEMBERED_IDS:
            self._words, self._borders = (
                pa.concat_arrays([self._words, words.take(miss_idx)]),
                offsets,
            )
            self._sorted_hashes = np.insert(
                self._sorted_hashes, insertion_points[is_miss], hashes[miss_idx]
            )
            self._numbers = np.insert(
                self._numbers, insertion_points[is_miss], cache_idx[miss_idx]
            )
        return (
            self._ids,
            offsets[cache_idx],
            offsets[cache_idx + 1] - offsets[cache_idx],
        )
