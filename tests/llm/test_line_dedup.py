import random

import pytest

from footfall.llm.line_dedup import remove_repeated_lines
from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents, prose, split_words
from tests.support import assert_same_rows

RESULT_COLUMNS = ["doc_id", "text", "exact_repeats", "near_repeats"]


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for n, b in enumerate(right):
            row.append(min(prev_row[n] + (a != b), prev_row[n + 1] + 1, row[n] + 1))
    return row[-1]


def brute_force_line_dedup(
    rows: list[tuple], max_edits: int, min_words: int
) -> list[tuple]:
    seen, result = [], []
    for doc_id, text in sorted(rows):
        retained_lines, exact_count, near_count = [], 0, 0
        for line in text.split("\n"):
            words = split_words(line)
            if words and words in seen:
                exact_count += 1
            elif any(
                min(len(words), len(prev)) >= min_words
                and edit_distance(words, prev) <= max_edits
                for prev in seen
            ):
                near_count += 1
            else:
                retained_lines.append(line)
            seen.append(words)
        result.append((doc_id, "\n".join(retained_lines), exact_count, near_count))
    return result


@pytest.mark.parametrize(("max_edits", "min_words"), [(1, 1), (1, 6), (2, 6), (3, 8)])
def test_line_dedup_matches_brute_force(
    spark, many_partitions, stored_plans, max_edits, min_words
):
    rng = random.Random(min_words)

    def make_line() -> str:
        words = rng.choices("abé", k=rng.randint(0, 9))
        return rng.choice([" ", " ", "  ", "\t"]).join(words) + rng.choice(["", "\r"])

    rows = [
        (n, "\n".join(make_line() for _ in range(6)))
        for n in rng.sample(range(1000), 60)
    ]
    expected = brute_force_line_dedup(rows, max_edits, min_words)
    assert min(sum(row[2] for row in expected), sum(row[3] for row in expected)) > 10
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), max_edits, min_words).select(
            RESULT_COLUMNS
        ),
        expected,
    )
    assert not [
        plan
        for plan in stored_plans
        if "Python" in plan or "InArrow" in plan or "Cartesian" in plan
    ]


def test_detects_near_duplicate_with_edit_anywhere_in_long_line(spark):
    words = prose(random.Random(1), 60_000).split()
    edited = [
        words[1:],
        [*words[:30_000], "new", *words[30_000:]],
        [*words[:-1], "end"],
        ["a", *words[1:-1], "b"],
    ]
    rows = list(enumerate(" ".join(line) for line in [words, *edited]))
    result = remove_repeated_lines(documents(spark, rows)).select(
        "doc_id", "near_repeats"
    )
    assert_same_rows(result, enumerate([0, 1, 1, 1, 0]))


def test_keeps_only_first_occurrence_of_frequent_boilerplate(spark):
    rows = [
        (n, f"own-{n}\nshared footer\nthis page was viewed {n} times today")
        for n in range(3000)
    ]
    expected = [(*rows[0], 0, 0), *((n, f"own-{n}", 1, 1) for n in range(1, 3000))]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)).select(RESULT_COLUMNS), expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "x\nno id"),
        (1, None),
        (2, ""),
        (3, "x\n\n \nx"),
        (3, "x\n\n \nx"),
        (4, "\nx\n"),
    ]
    docs = documents(spark, [*rows, (5, "y\na"), (5, "y\nb")])
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "near_repeats"]
    assert all(result.first()[name] == name for name in CONFLICTING_COLUMN_NAMES[:3])
    expected = [
        (None, "no id", 1, 0),
        (1, None, 0, 0),
        (2, "", 0, 0),
        *[(3, "x\n\n ", 1, 0)] * 2,
        (4, "\n", 1, 0),
    ]
    assert_same_rows(
        result.filter("doc_id IS DISTINCT FROM 5").select(RESULT_COLUMNS), expected
    )
    assert_same_rows(result.filter("doc_id = 5").select("exact_repeats"), [(0,), (1,)])
