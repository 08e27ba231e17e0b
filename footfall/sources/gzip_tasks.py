"""Executor-side archive processing on Arrow record batches.

Hadoop's gzip codec emits lines before verifying the checksum, so Spark can only fail on a corrupt file or
silently keep partial data. This module uses zlib instead to decompress archives in bounded memory.
"""

import codecs
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

BLOCK_SCHEMA = pa.schema(
    {
        "file_path": "string",
        "damage": "string",
        "lines_before": "int64",
        "text": "string",
    }
)
SUMMARY_SCHEMA = pa.schema(
    {"text_bytes": "int64", "line_count": "int64", "text_sha256": "binary"}
)
# Delimiter for chunking large files. Any two-byte sequence occurs about once per 64 KB of compressed data.
CHUNK_DELIMITER = "\x01\x02"

_CHUNK_BYTES = 1 << 20
_MAX_BUFFERED_BLOCKS = 64
_BLOCKS_PER_BATCH = 16
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress archives into blocks of complete lines. A corrupt archive yields a single error row."""
    return _to_record_batches(
        block
        for batch in batches
        for archive in _iter_archives(batch)
        for block in _iter_verified_blocks(*archive)
    )


def unpack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like `unpack`, for consecutive file chunks. A corrupt file yields its readable blocks, then an error row."""
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name] for name in ("file_path", "file_size", "piece")))
    )
    files = groupby(rows, lambda row: (row[0].as_py(), row[1].as_py()))
    return _to_record_batches(
        block
        for (path, size), file_rows in files
        for block in _iter_blocks_until_error(
            path, _restore_delimiters(file_rows, size)
        )
    )


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``gz_bytes`` with the decompressed size, line count and digest (all null if corrupt)."""
    for batch in batches:
        metadata = batch.drop_columns("gz_bytes")
        summary = pa.RecordBatch.from_pylist(
            [_summarize_archive(gz_bytes) for _, gz_bytes in _iter_archives(batch)],
            SUMMARY_SCHEMA,
        )
        yield pa.record_batch(
            metadata.columns + summary.columns,
            names=metadata.schema.names + summary.schema.names,
        )


def save(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each archive atomically under ``folder``, so tasks are safe to retry.

    Paths are percent-encoded to prevent path traversal and to stop Spark from treating files as hidden.
    """
    file_system, root = _resolve_filesystem(folder)
    for batch in batches:
        for file_path, gz_bytes in _iter_archives(batch):
            safe_path = re.sub(
                r"(?<![^/])[._/]|/\Z",
                lambda match: f"%{ord(match[0]):02X}",
                quote(file_path),
            )
            parent = f"{root}/{safe_path}".rpartition("/")[0]
            temp_path = f"{parent}/.{uuid4().hex}"
            file_system.create_dir(parent)
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(gz_bytes)
            file_system.move(temp_path, f"{root}/{safe_path}")
        yield batch.select(["file_path"])


def _iter_archives(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for file_path, gz_bytes in zip(batch["file_path"], batch["gz_bytes"], strict=True):
        yield file_path.as_py(), gz_bytes.as_py()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop path to an Arrow filesystem and a path within it."""
    uri = f"file:{path}" if path.startswith("/") else re.sub(r"\As3a:", "s3:", path)
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _to_record_batches(blocks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)


def _restore_delimiters(rows: Iterable[tuple], size: int) -> Iterator[bytes]:
    """Re-append the delimiter to each chunk. The file size determines whether the last chunk had one."""
    for *_, chunk in rows:
        compressed = (chunk.as_py() + CHUNK_DELIMITER.encode())[:size]
        size -= len(compressed)
        yield compressed
    if size:
        raise zlib.error("the file holds bytes that belong to no gzip member")


def _decompress(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield decompressed chunks. Raises zlib.error unless the input consists solely of complete gzip members."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for compressed in (
        chunk[offset : offset + _CHUNK_BYTES]
        for chunk in chunks
        for offset in range(0, len(chunk), _CHUNK_BYTES)
    ):
        while compressed:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(compressed, _CHUNK_BYTES)
            compressed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("the file ends before a gzip member is complete")


def _iter_line_blocks(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode chunks into blocks of one or more complete lines, joined by LF."""
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder("utf-8")("replace"), translate=True
    )
    remainder = ""
    for chunk in chunks:
        lines, newline, remainder = (remainder + decoder.decode(chunk)).rpartition("\n")
        if newline:
            yield lines
    if remainder := remainder + decoder.decode(b"", final=True):
        yield remainder.removesuffix("\n")


def _iter_verified_blocks(file_path: str, gz_bytes: bytes) -> Iterator[dict]:
    """Yield blocks only after verifying all checksums. Archives too large to buffer are decompressed twice."""
    try:
        blocks = _iter_line_blocks(_decompress([gz_bytes]))
        buffered = list(islice(blocks, _MAX_BUFFERED_BLOCKS))
        overflow_count = sum(1 for _ in blocks)
    except zlib.error as error:
        yield {"file_path": file_path, "damage": str(error)}
        return
    yield from _add_line_offsets(
        file_path,
        _iter_line_blocks(_decompress([gz_bytes])) if overflow_count else buffered,
    )


def _iter_blocks_until_error(file_path: str, chunks: Iterable[bytes]) -> Iterator[dict]:
    try:
        yield from _add_line_offsets(file_path, _iter_line_blocks(_decompress(chunks)))
    except zlib.error as error:
        yield {"file_path": file_path, "damage": str(error)}


def _add_line_offsets(file_path: str, blocks: Iterable[str]) -> Iterator[dict]:
    lines_before = 0
    for text in blocks:
        yield {"file_path": file_path, "lines_before": lines_before, "text": text}
        lines_before += text.count("\n") + 1


def _summarize_archive(gz_bytes: bytes) -> dict:
    digest, text_bytes = hashlib.sha256(), 0

    def update_size_and_digest(chunk: bytes) -> bytes:
        nonlocal text_bytes
        text_bytes += len(chunk)
        digest.update(chunk)
        return chunk

    try:
        blocks = _iter_line_blocks(map(update_size_and_digest, _decompress([gz_bytes])))
        line_count = sum(text.count("\n") + 1 for text in blocks)
    except zlib.error:
        return {}
    return {
        "text_bytes": text_bytes,
        "line_count": line_count,
        "text_sha256": digest.digest(),
    }
