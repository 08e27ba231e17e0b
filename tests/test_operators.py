"""Compare the generic operators with brute-force implementations on random rows with many ties."""

import math
import random
from collections import Counter
from fractions import Fraction
from ipaddress import IPv4Address
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from footfall.operators import similarity
from footfall.operators.as_of import join_as_of
from footfall.operators.ip_ranges import find_narrowest_block
from footfall.operators.patterns import mine_frequent_sequences
from footfall.operators.percentiles import exact_percentiles
from footfall.operators.ranking import with_rank
from tests.support import assert_same_rows, at, make_df, request, make_requests_df


@pytest.fixture
def rng():
    return random.Random(11)


def test_ranks_are_consecutive_across_partitions(spark, rng, many_partitions):
    rows = [(rng.choice([0, 0, 0, rng.randrange(50)]), f"key-{n}") for n in range(500)]
    ranked_df = with_rank(
        make_df(spark, rows, "score bigint, name string"), [F.desc("score"), "name"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


def test_percentiles_are_exact(spark, rng):
    groups = {
        "single": [3.5],
        "zeros": [0.0] * 60 + [1e-300, 1e300] * 20,
        "close": [1 + rng.random() / 1e6 for _ in range(200)],
        "spread": [float(rng.randrange(40) ** 3) for _ in range(333)],
    }
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    df = make_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value double",
    )
    expected = [
        (
            name,
            *(
                sorted(group)[math.ceil(Fraction(p * len(group), 100)) - 1]
                for p in percentiles.values()
            ),
        )
        for name, group in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(
            df.groupBy("name", "value").count(), ["name"], "value", percentiles
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("forward", "allow_equal"), list(product([False, True], repeat=2))
)
def test_as_of_join_matches_nearest_event(spark, rng, forward, allow_equal):
    rows = [(rng.randrange(4), rng.randrange(-100, 100)) for _ in range(300)]
    events = {(rng.randrange(3), rng.randrange(-100, 100)) for _ in range(25)}
    direction = 1 if forward else -1

    def find_nearest_time(key: int, time: int) -> int | None:
        candidates = (
            time + direction * distance
            for distance in range(0 if allow_equal else 1, 31)
        )
        return next(
            (candidate for candidate in candidates if (key, candidate) in events), None
        )

    input_dfs = (
        make_df(spark, side, "key int, time bigint") for side in (rows, events)
    )
    df = join_as_of(
        *input_dfs,
        ["key"],
        "time",
        tolerance=30,
        slice_width=7,
        forward=forward,
        allow_equal=allow_equal,
    )
    assert_same_rows(
        df.withColumn("match", F.col("match.time")),
        [(*row, find_nearest_time(*row)) for row in rows],
    )


def test_ip_lookup_selects_narrowest_block(spark, rng):
    starts = [rng.randrange(2**32) >> rng.choice([0, 12]) for _ in range(80)]
    ranges = [
        (start, min(start + rng.randrange(2 ** rng.randrange(31)), 2**32 - 2))
        for start in starts
    ] * 2
    blocks = [(block_id, *bounds) for block_id, bounds in enumerate(ranges)]
    ips = {
        ip
        for low, high in ranges
        for ip in (max(low - 1, 0), low, rng.randint(low, high), high, high + 1)
    }
    ip_blocks = {
        ip: [
            (last - first, block_id)
            for block_id, first, last in blocks
            if first <= ip <= last
        ]
        for ip in ips
    }

    actual_df = find_narrowest_block(
        make_df(spark, [(str(IPv4Address(ip)),) for ip in ips], "client_ip string"),
        make_df(spark, blocks, "block_id bigint, first_ip bigint, last_ip bigint"),
    )
    expected = [
        (str(IPv4Address(ip)), min(matches)[1])
        for ip, matches in ip_blocks.items()
        if matches
    ]
    assert_same_rows(actual_df.select("client_ip", "block_id"), expected)


@pytest.mark.parametrize("long_session_steps", [6, 1_000])
def test_pruning_long_sessions_preserves_frequent_sequences(
    spark, rng, long_session_steps
):
    pages = "abcde"
    paths = [
        rng.choices(pages, [12, 6, 3, 1, 0.2], k=rng.choice([1, 4, 12, 40]))
        for _ in range(50)
    ]
    rows = [
        request(at(seconds=step), f"c{n}", page)
        for n, path in enumerate(paths)
        for step, page in enumerate(path)
    ]

    def contains_subsequence(path: list[str], pattern: tuple[str, ...]) -> bool:
        remaining = iter(path)
        return all(page in remaining for page in pattern)

    patterns = [
        pattern for length in (2, 3, 4) for pattern in product(pages, repeat=length)
    ]
    support = Counter(
        pattern
        for path in paths
        for pattern in patterns
        if contains_subsequence(path, pattern)
    )
    actual_df = mine_frequent_sequences(
        make_requests_df(spark, rows),
        Fraction(14, 100),
        long_session_steps=long_session_steps,
    )
    assert_same_rows(
        actual_df,
        [(list(pattern), n, n / 50) for pattern, n in support.items() if n >= 7],
    )


@pytest.mark.parametrize("crowded_bucket_sets", [1, 50])
def test_similar_sets_match_brute_force_jaccard(
    spark, rng, monkeypatch, crowded_bucket_sets
):
    monkeypatch.setattr(similarity, "_CROWDED_BUCKET_SETS", crowded_bucket_sets)
    monkeypatch.setattr(similarity, "_TILE_SIZE", 3)
    sets = {
        "small": set(range(9)),
        "small copy": set(range(9)),
        "edge a": set(range(20)),
        "edge b": set(range(5, 25)),
    }
    for group in range(6):
        base_items = rng.sample(range(2_000), 40)
        sets |= {
            f"{member}/{group}": set(rng.sample(base_items, rng.choice([25, 35, 40])))
            for member in range(8)
        }
    rows = [(name, item) for name, items in sets.items() for item in items] * 2

    eligible = sorted((name, items) for name, items in sets.items() if len(items) >= 10)
    pairs = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    ]
    actual_df = similarity.similar_sets(
        make_df(spark, rows, "set_id string, item int"), 0.6, 10, miss_chance=1e-6
    )
    assert_same_rows(actual_df, [pair for pair in pairs if pair[-1] >= 0.6])
