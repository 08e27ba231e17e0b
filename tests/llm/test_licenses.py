import math
import random
from collections import Counter

from footfall.llm.license_templates import TEMPLATES
from footfall.llm.licenses import UNKNOWN, scan_licenses
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_same_rows, make_df

MIT = TEMPLATES["MIT"][1]
APACHE = TEMPLATES["Apache-2.0"][1]


def files(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, path string, text string")
    )


def test_similarity_is_max_cosine_over_sliding_windows(spark):
    rng = random.Random(1)
    templates = {"first": ["a b b c d"], "second": ["c e a e f f g"]}
    texts = [
        rng.choices("abcdefgxy", [5, 1, 1, 1, 1, 1, 1, 2, 2], k=rng.randint(1, 25))
        for _ in range(80)
    ]
    idf = {
        word: 1 + math.log(81 / (1 + sum(word in text for text in texts)))
        for word in "abcdefg"
    }

    def vectorize(words: list[str]) -> dict:
        counts = Counter(word if word in idf else n for n, word in enumerate(words))
        tfidf = {
            word: count * idf.get(word, 1 + math.log(81))
            for word, count in counts.items()
        }
        return {
            word: value / math.hypot(*tfidf.values()) for word, value in tfidf.items()
        }

    def max_cosine(text: list[str], template: list[str]) -> float:
        windows = [
            vectorize(text[i : i + len(template)])
            for i in range(max(len(text) - len(template) + 1, 1))
        ]
        return max(
            sum(
                window.get(word, 0) * value
                for word, value in vectorize(template).items()
            )
            for window in windows
        )

    best_matches = [
        max(
            (max_cosine(text, words.split()), name)
            for name, [words] in templates.items()
        )
        for text in texts
    ]
    expected = [
        (n, name, round(cosine, 9))
        for n, (cosine, name) in enumerate(best_matches)
        if cosine >= 0.5
    ]
    result = scan_licenses(
        files(spark, [(n, "f", " ".join(text)) for n, text in enumerate(texts)]),
        templates,
        0.5,
    )
    assert 20 < len(expected) < 80
    assert_same_rows(
        result.select("doc_id", "license", "similarity").dropna(), expected
    )


def test_detects_every_template_in_comments_at_any_position(spark):
    rng = random.Random(2)
    templates = [
        (name, variant) for name, variants in TEMPLATES.items() for variant in variants
    ]
    comments = [
        " * " + variant.replace("\n", "\n * ").upper() for _, variant in templates
    ]
    rows = [
        (n, f"f{n}", f"{prose(rng, n % 3 * 500)}\n{text}\n{prose(rng, n % 2)}")
        for n, text in enumerate(comments)
    ]
    result = scan_licenses(files(spark, rows)).select("doc_id", "license")
    assert_same_rows(result, [(n, name) for n, (name, _) in enumerate(templates)])


def test_files_without_notice_inherit_from_nearest_license_file(spark):
    cases_by_path = {
        "r/LICENSE": (
            f"Copyright Nobody. All rights reserved. {MIT.replace('sell', 'rent')}",
            "MIT",
            None,
        ),
        "r/a.py": ("pass", "MIT", "r/LICENSE"),
        "/r//deep/er/b.py": (None, "MIT", "r/LICENSE"),
        "r/license.py": ("the license is checked under the hood", "MIT", "r/LICENSE"),
        "r/own.c": (
            f"{prose(random.Random(3), 100_000)} // Licensed under CC BY-NC 4.0",
            "CC-BY-NC-4.0",
            None,
        ),
        "r/lib/COPYING.txt": (APACHE, "Apache-2.0", None),
        "r/lib/LICENSE-EXTRA": ("see the wiki", UNKNOWN, None),
        "r/lib/x/c.py": ("", "Apache-2.0", "r/lib/COPYING.txt"),
        "r/library/d.py": ("pass", "MIT", "r/LICENSE"),
        "r/odd/Licence.md": ("ask first", UNKNOWN, None),
        "r/odd/e.py": ("pass", UNKNOWN, "r/odd/Licence.md"),
        "other/f.py": ("pass", None, None),
    }
    result = scan_licenses(
        files(
            spark,
            [(None, path, text) for path, (text, *_) in cases_by_path.items()] * 2,
        )
    )
    expected = [
        (path, *license_info) for path, (_, *license_info) in cases_by_path.items()
    ] * 2
    assert_same_rows(result.select("path", "license", "inherited_from"), expected)


def test_root_license_is_inherited_except_for_null_paths(spark):
    rows = [
        (1, "LICENSE", MIT),
        (2, "COPYING", APACHE),
        (3, "a/b", "x"),
        (4, "", "x"),
        (5, None, "x"),
        (6, None, MIT),
    ]
    result = scan_licenses(files(spark, rows)).select("doc_id", "license")
    assert_same_rows(
        result,
        enumerate(["MIT", "Apache-2.0", "Apache-2.0", "Apache-2.0", None, "MIT"], 1),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
