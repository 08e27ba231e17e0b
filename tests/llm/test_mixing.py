import random
from collections import Counter, defaultdict

import pytest

from footfall.llm import mixing
from footfall.llm.queries import plan_mix, source_mix
from tests.llm.support import documents, split_words, write_corpus
from tests.support import assert_same_rows, make_df, to_tuples


@pytest.fixture(scope="module")
def rows():
    """Return a skewed corpus with one dominant source, two too small for their weights, and edge-case rows."""
    rng = random.Random(1)
    sources = ["big"] * 8 + ["b", "c", "Z", "\N{COMPASS}", "\N{FULLWIDTH TILDE}", None]
    regular_rows = [
        (n, "w " * rng.randint(1, 80), rng.choice(sources)) for n in range(400)
    ]
    edge_cases = [
        (500, None, "b"),
        (501, " \n", "blank"),
        (None, "no\tid", "c"),
        (502, "a b", "A"),
        (503, "w " * 9000, "big"),
    ]
    return regular_rows + edge_cases + [(504, "the same\N{NO-BREAK SPACE}row", "c")] * 3


def compute_expected_allocation(rows: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            s: (sizes.total() - sum(capped.values())) * weight / sum(uncapped.values())
            for s, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                s: 3.0 * sizes[s]
                for s, target in targets.items()
                if target > 3 * sizes[s]
            }
        ):
            return sizes, targets | capped
        capped |= newly_capped


def test_sources_reach_their_targets_within_three_epochs(
    spark, rows, tmp_path, stored_plans
):
    sizes, targets = compute_expected_allocation(rows)
    result = source_mix(spark, write_corpus(spark, tmp_path, rows)).toArrow()
    expected = [
        (n, len(split_words(text)), sizes[source], targets[source])
        for n, text, source in rows
    ]
    assert_same_rows(
        result.select(["doc_id", "size", "source_size", "target"]), expected
    )

    sampled_words = Counter()
    for row in result.to_pylist():
        sampled_words[row["source"]] += row["taken"]
        epochs = row["target"] / max(row["source_size"], 1)
        assert (
            int(epochs) * row["size"]
            <= row["taken"]
            <= min(int(epochs) + 1, 3) * row["size"]
        )
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert not [
        plan
        for plan in stored_plans
        if "Python" in plan or "InArrow" in plan or "Cartesian" in plan
    ]


def test_every_schedule_prefix_approximates_source_weights(spark, rows):
    weights = {"big": 0.5, "b": 0.3, None: 0.2}
    sizes = mixing.compute_document_sizes(documents(spark, rows))
    targets = mixing.compute_source_targets(
        sizes,
        make_df(spark, weights.items(), "source string, weight double"),
        share=0.4,
    )
    slots = defaultdict(list)
    for chunk in (
        mixing.schedule_blocks(sizes, targets, block_tokens=16)
        .orderBy("slot", "offset")
        .collect()
    ):
        assert chunk.offset == sum(prev.length for prev in slots[chunk.slot])
        assert chunk.start + chunk.length <= chunk.size
        slots[chunk.slot].append(chunk)

    assert sum(
        sum(chunk.length for chunk in block) != 16 for block in slots.values()
    ) <= len(weights)
    block_counts = Counter()
    for block in slots.values():
        [source] = {chunk.source for chunk in block}
        block_counts[source] += 1
        assert all(
            abs(block_counts[source] - weight * block_counts.total()) < 4
            for source, weight in weights.items()
        )


def test_mixed_documents_are_intact_and_independent_of_input_order(spark, rows):
    docs = [documents(spark, rows), documents(spark, rows[::-1]).repartition(3)]
    first, second = (
        to_tuples(mixing.mix_documents(df, plan_mix(df)[2])) for df in docs
    )
    assert first == second
    assert set(first) <= set(to_tuples(docs[0]))
    doc_counts = Counter(row[0] for row in first)
    assert (
        doc_counts[502]
        == max(count for doc_id, count in doc_counts.items() if doc_id != 504)
        == 3
    )
    assert doc_counts[504] <= 9


def test_heavily_duplicated_row_is_evenly_distributed_in_mix(spark):
    docs = documents(spark, [(n, "one") for n in range(1000)] + [(None, "again")] * 500)
    sizes, _, schedule = plan_mix(docs)
    assert_same_rows(
        sizes.filter("doc_id IS NULL").select("copy"), [(n,) for n in range(500)]
    )
    mixed = [row.text for row in mixing.mix_documents(docs, schedule).collect()]
    assert Counter(mixed) == {"one": 1000, "again": 500}
    assert all(
        70 < mixed[start : start + 300].count("again") < 130
        for start in range(0, 1500, 300)
    )


def test_empty_documents_are_reported_but_not_sampled(spark):
    result = mixing.count_sampled_words(
        *plan_mix(documents(spark, [(1, None), (2, "")]))
    )
    assert_same_rows(result, [(n, 0, 0, 0.0, 0, "web") for n in (1, 2)])
