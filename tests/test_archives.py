import gzip
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.plans.delivery_checks import audit_log_archives, read_log_archives
from footfall.sources import gzip_tasks
from footfall.sources.archives import read_archives
from tests.support import assert_same_rows, at, to_tuples, write_tables

TEXT = "first\r\nsecond \N{COMPASS}\rthird\n\n\N{LINE SEPARATOR}\vlast".encode()
LINES = ["first", "second \N{COMPASS}", "third", "", "\N{LINE SEPARATOR}\vlast"]
GZIPPED_TEXT = gzip.compress(TEXT)

INTACT_FILES = {
    "logs/whole.gz": (GZIPPED_TEXT, LINES),
    "logs/member per byte.gz": (
        b"".join(gzip.compress(bytes([byte])) for byte in TEXT),
        LINES,
    ),
    "logs/no-text.gz": (gzip.compress(b""), []),
    "/_odd//../a+b%20:[*].gz": (gzip.compress(b"\n"), [""]),
    "day=1/\N{COMPASS}": (gzip.compress(b"a\r"), ["a"]),
}
# Deliberately corrupted archives.
DAMAGED_FILES = {
    "bad/zero-bytes.gz": b"",
    "bad/cut.gz": GZIPPED_TEXT[:-1],
    "bad/second-member-cut.gz": GZIPPED_TEXT + GZIPPED_TEXT[:12],
    "bad/checksum.gz": GZIPPED_TEXT[:-8] + bytes(4) + GZIPPED_TEXT[-4:],
    "bad/length.gz": GZIPPED_TEXT[:-4] + bytes(4),
    "bad/padded.gz": GZIPPED_TEXT + bytes(4),
    "bad/plain.gz": TEXT,
}


@pytest.fixture(scope="module")
def archives_dir(spark, tmp_path_factory):
    contents = {
        path: gz_bytes for path, (gz_bytes, _) in INTACT_FILES.items()
    } | DAMAGED_FILES
    rows = [
        (path, at(minutes), gz_bytes)
        for minutes, (path, gz_bytes) in enumerate(contents.items())
    ]
    return write_tables(tmp_path_factory.mktemp("archives"), log_archives=rows)


def test_reads_lines_only_from_intact_archives(spark, archives_dir):
    expected = [
        (path, n, line)
        for path, (_, lines) in INTACT_FILES.items()
        for n, line in enumerate(lines, 1)
    ]
    assert_same_rows(read_log_archives(spark, archives_dir), expected)


def test_audit_distinguishes_damaged_empty_and_duplicate_archives(spark, archives_dir):
    states = {
        "logs/member per byte.gz": ("copy", "logs/whole.gz"),
        "logs/no-text.gz": ("empty", None),
    }
    intact = [
        (
            path,
            *states.get(path, ("ok", None)),
            len(gz_bytes),
            len(gzip.decompress(gz_bytes)),
            len(lines),
        )
        for path, (gz_bytes, lines) in INTACT_FILES.items()
    ]
    damaged = [
        (path, "damaged", None, len(gz_bytes), None, None)
        for path, gz_bytes in DAMAGED_FILES.items()
    ]
    assert_same_rows(audit_log_archives(spark, archives_dir), intact + damaged)


@pytest.mark.parametrize("mounted", [False, True])
def test_streamed_read_matches_in_memory_read(spark, tmp_path, mounted):
    # At this payload length, the gzip trailer ends with the two-byte delimiter used to split streamed files.
    boundary_payload = b"x" * 0x02010000
    multi_chunk_gz = gzip.compress(b"a\x01\x01\x02\x01\x02\x02" * 5, compresslevel=0)
    intact = {
        "a b%41+.gz": GZIPPED_TEXT,
        "pieces.gz": multi_chunk_gz,
        "end.gz": gzip.compress(boundary_payload),
        "no-suffix": GZIPPED_TEXT,
    }
    damaged = {
        name.removeprefix("bad/"): gz_bytes for name, gz_bytes in DAMAGED_FILES.items()
    }
    damaged |= {"marked.gz": b"\xef\xbb\xbf" + GZIPPED_TEXT, "empty %41+.gz": b""}
    for name, gz_bytes in (intact | damaged).items():
        (tmp_path / name).write_bytes(gz_bytes)
    base_uri = "viewfs://logs/in" if mounted else f"file:{tmp_path}"
    if mounted:
        spark.conf.set("fs.viewfs.mounttable.logs.link./in", tmp_path.as_uri())

    def read_rows(threshold_bytes: int) -> list[tuple]:
        lines_df = read_archives(spark, base_uri, threshold_bytes)
        return to_tuples(
            lines_df.select(
                "file_path", "line_no", F.crc32("log_line"), F.isnotnull("damage")
            )
        )

    in_memory = read_rows(1_000_000)
    streamed = read_rows(1)
    assert set(in_memory) == set(streamed)
    assert len(in_memory) == len(streamed) == 2 * len(LINES) + 2 + len(damaged)
    assert {path for path, *_, is_damaged in in_memory if is_damaged} == {
        f"{base_uri}/{name}" for name in damaged
    }


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7, 64])
def test_decompression_is_independent_of_chunk_size(monkeypatch, chunk_bytes):
    monkeypatch.setattr(gzip_tasks, "_CHUNK_BYTES", chunk_bytes)
    text = TEXT * 100
    batch = pa.record_batch(
        {
            "file_path": ["ok", "cut"],
            "gz_bytes": [gzip.compress(text), gzip.compress(text)[:-2]],
        }
    )
    *blocks, damaged = pa.Table.from_batches(
        gzip_tasks.unpack(iter([batch]))
    ).to_pylist()
    lines = [
        line
        for block in blocks
        for line in enumerate(block["text"].split("\n"), block["lines_before"])
    ]
    assert lines == list(enumerate(re.split(r"\r\n|\r|\n", text.decode())))
    assert (damaged["file_path"], damaged["text"]) == ("cut", None)
