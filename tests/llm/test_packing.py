import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm import tokenizing
from footfall.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_sequences,
    pack_documents,
)
from footfall.llm.queries import TOKENIZER, packed_documents
from footfall.llm.tokenizing import Piece, TokenizerConfig
from tests.llm.support import documents, prose
from tests.support import make_df, read_table_rows, to_tuples

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \n\t",
        "It's  ΟΔΟΣ Σ İ é ́x 12.5",
        "a<|endoftext|>b <|startoftext|>",
        "x" * 3000,
    ),
    "no\N{NO-BREAK SPACE}break\x1cfile\x85next\x0bline\0 \N{COMPASS} 're ' s",
]


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_ids(
    rows: list[tuple], tokenizer_name: str = TOKENIZER
) -> dict[int | None, bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    ids = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in rows
    }
    return {
        doc_id: np.array([*token_ids, 2], "<u4").tobytes()
        for doc_id, token_ids in ids.items()
    }


def assert_tokens_covered_once(
    packed, rows: list[tuple], tokenizer_name: str = TOKENIZER
) -> None:
    """Assert that every token of every input row appears in exactly one chunk."""
    ids = expected_token_ids(rows, tokenizer_name)
    row_counts = Counter(doc_id for doc_id, _ in rows)
    coverage = {
        doc_id: np.zeros(len(token_bytes) // 4, int)
        for doc_id, token_bytes in ids.items()
    }
    for chunk in packed.select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    ).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][4 * chunk.start : 4 * (chunk.start + chunk.length)]
        )
        assert (
            chunk.start
            < chunk.start + chunk.length
            <= chunk.doc_tokens
            == len(coverage[chunk.doc_id])
        )
        coverage[chunk.doc_id][chunk.start : chunk.start + chunk.length] += 1
    assert all(
        (counts == row_counts[doc_id]).all() for doc_id, counts in coverage.items()
    )


def pack(
    spark,
    rows: list[tuple],
    max_seq_len: int,
    tokenizer_name: str = TOKENIZER,
    **kwargs,
):
    config = TokenizerConfig(
        spark,
        tokenizer_file(tokenizer_name),
        end_id=2,
        by_word=tokenizer_name == TOKENIZER,
    )
    packed = pack_documents(
        documents(spark, rows).repartition(4), config, max_seq_len, **kwargs
    )
    return packed.withColumn("ids_crc32", F.crc32("ids"))


def sequence_lengths(packed, max_seq_len: int) -> list[int]:
    """Return each sequence's token count, asserting that offsets are contiguous and lengths fit the limit."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        to_tuples(packed.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert max(map(sum, sequences.values())) <= max_seq_len
    return list(map(sum, sequences.values()))


def test_subset_sum_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        pending = {
            length: [0] * rng.randint(1, 5)
            for length in sorted(rng.sample(range(1, 30), 4))
        }
        capacity = rng.randint(0, 70)
        sums = map(
            sum,
            product(
                *(
                    range(0, length * len(chunks) + 1, length)
                    for length, chunks in pending.items()
                )
            ),
        )
        counts = solve_subset_sum(list(pending), pending, capacity)
        assert sum(length * count for length, count in counts.items()) == max(
            s for s in sums if s <= capacity
        )
        assert all(count <= len(pending[length]) for length, count in counts.items())


def test_finds_exact_packing_where_best_fit_fails():
    sequences = pack_sequences(
        [Piece(0, 0, length, length, b"") for length in (5, 4, 3, 3, 3, 2)], 10
    )
    assert [sorted(chunk.length for chunk in sequence) for sequence in sequences] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_packed_token_ids_match_tokenizer_for_edge_case_rows(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, prose(random.Random(1), 90_000)),
    ]
    assert_tokens_covered_once(pack(spark, rows, 512, name), rows, name)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 150)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(2)
    encoder = tokenizing._CachingWordEncoder(tokenizer.to_str())
    for text in accumulate(f" {prose(rng, 20)}" for _ in range(4)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_remaining_chunks_are_packed_across_partitions(spark):
    rng = random.Random(3)
    rows = [(n, "a " * (36 if n % 3 == 0 else rng.randrange(60))) for n in range(900)]
    packed = pack(spark, rows, 128, pool_size=200)
    assert_tokens_covered_once(packed, rows)
    assert np.mean(sequence_lengths(packed, 128)) >= 128 / 1.02
    assert packed.count() < 1.05 * len(rows)


@pytest.mark.parametrize(("max_slack", "sequences"), [(0.01, 51), (0.5, 100)])
def test_poorly_fitting_documents_are_split_only_above_max_slack(
    spark, max_slack, sequences
):
    rows = [(n, "a b " * 25) for n in range(100)]
    packed = pack(spark, rows, 100, max_slack=max_slack)
    assert_tokens_covered_once(packed, rows)
    assert len(sequence_lengths(packed, 100)) == pytest.approx(sequences, abs=1)


def test_documents_round_trip_through_assembled_sequences(spark):
    rng = random.Random(4)
    rows = [(n, prose(rng, rng.randint(0, 60))) for n in range(40)]
    packed = pack(spark, rows, 64)
    recovered = defaultdict(bytes)
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed, 64, pad_id=7).collect()
    }
    for chunk in packed.orderBy("start").collect():
        recovered[chunk.doc_id] += sequences[chunk.sequence_id][4 * chunk.offset :][
            : 4 * chunk.length
        ]
    assert recovered == expected_token_ids(rows)


@pytest.mark.parametrize(("length", "padding"), [(4, 0), (5, 3)])
def test_pads_sequences_unless_length_is_power_of_two(spark, length, padding):
    packed = make_df(
        spark,
        [(0, 0, length, bytes(4 * length))],
        "sequence_id long, offset long, length long, ids binary",
    )
    assert (
        assemble_sequences(packed, 8, pad_id=7).first().ids
        == bytes(4 * length) + b"\7\0\0\0" * padding
    )


def test_sample_packing_covers_all_tokens_with_high_utilization(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(f"{samples}/sf0.01", "documents")
    ]
    packed = packed_documents(spark, f"{samples}/sf0.01")
    assert_tokens_covered_once(packed, rows)
    assert np.mean(sequence_lengths(packed, 4096)) > 0.99 * 4096
