"""Tests for toxicity scoring. All abusive and obfuscated texts here are synthetic test data."""

import random
from string import ascii_lowercase

import pytest

from footfall.llm.lexicon import LexiconMatcher, normalize_words, pattern_of
from footfall.llm.lexicon_learning import learn_lexicon
from footfall.llm.queries import document_toxicity
from footfall.llm.toxicity import ENGLISH_INSULTS, Lexicon, score_toxicity
from tests.llm.support import documents, prose
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_SCORE = 0.7


def score_texts(spark, texts: list, lexicon: Lexicon = ENGLISH_INSULTS) -> list[float]:
    return (
        score_toxicity(documents(spark, [(None, text) for text in texts]), lexicon)
        .toArrow()["score"]
        .to_pylist()
    )


def train_lexicon(spark, toxic: list[str], clean: list[str], **kwargs) -> Lexicon:
    rows = list(enumerate(toxic + clean))
    labels = make_df(spark, [(n, int(n < len(toxic))) for n, _ in rows], LABELS_SCHEMA)
    return learn_lexicon(documents(spark, rows), labels, **kwargs)


@pytest.mark.parametrize(
    ("text", "plain"),
    [
        ("1D10T, l0$3r", "idiot loser"),
        (
            "s\N{CYRILLIC SMALL LETTER ES}um m\N{GREEK SMALL LETTER OMICRON}ron",
            "scum moron",
        ),
        ("ｓｔuｐ\N{ZERO WIDTH SPACE}i\N{COMBINING LOW LINE}d 𝐭𝐫@sh", "stupid trash"),
        ("id!ot! CLOWN!!! scum$$$ a$$", "idiot clown scum ass"),
        ("call 455 for $5!", "call 455 for 5"),
    ],
)
def test_normalizes_obfuscation_without_mapping_numbers_or_punctuation_to_letters(
    text, plain
):
    assert normalize_words(text) == plain.split()


def test_matching_is_accent_sensitive_only_for_accented_terms():
    matcher = LexiconMatcher([" stupid ", " pêche "], [])
    assert [
        index
        for _, index in matcher.matches(
            normalize_words("STÚPÏD péché peche pe\u0302che")
        )
    ] == [0, 1]


def test_automaton_matches_brute_force_search():
    rng = random.Random(1)
    patterns = list(map(pattern_of, ["a", "ab*", "a b", "b b"]))
    exceptions = list(map(pattern_of, ["b a b", "ab ab*"]))
    for _ in range(300):
        words = rng.choices(["a", "b", "ab", "abc", "ba"], k=12)
        text = f" {' '.join(words)} "
        spans = [
            (i, i + len(pattern))
            for pattern in exceptions
            for i in range(len(text))
            if text.startswith(pattern, i)
        ]
        matches = [
            (i, n)
            for i in range(len(text))
            for n, pattern in enumerate(patterns)
            if text.startswith(pattern, i)
        ]
        expected = [
            (i, n)
            for i, n in matches
            if not any(a <= i and i + len(patterns[n]) <= b for a, b in spans)
        ]
        assert sorted(LexiconMatcher(patterns, exceptions).matches(words)) == expected


def test_score_depends_on_weights_length_and_exceptions(spark):
    lexicon = Lexicon({" grob ": 2.0, " grob": 1.0}, (" grob salt ",), even_density=1.0)
    texts = [
        "grob a b c",
        "grobs grobs a b",
        "grobs a b c",
        "grob " + "a " * 15,
        "Grob salt, agrob",
    ]
    assert score_texts(spark, texts, lexicon) == pytest.approx(
        [3 / 5, 1 / 2, 1 / 3, 3 / 7, 0]
    )


def test_scores_edge_case_rows_without_truncation(spark):
    long_text = prose(random.Random(2), 100_000)
    *clean, toxic, duplicate = score_texts(
        spark, [None, "", "!!!", long_text, *[long_text + " you 1d1ot" * 9] * 2]
    )
    assert clean == [0] * 4
    assert TOXIC_SCORE < toxic == duplicate < 1
    assert score_texts(spark, ["idiot"], Lexicon({})) == [0]


def test_learns_stem_and_suppresses_term_contradicted_by_labels(spark):
    rng = random.Random(3)
    suffixes = [
        f"wuzzk{n} wuzzk{n}x" if n % 10 == 0 else "trash" if n % 10 == 1 else ""
        for n in range(300)
    ]
    docs = documents(
        spark, [(n, f"{prose(rng, 50)} {suffix}") for n, suffix in enumerate(suffixes)]
    )
    lexicon = learn_lexicon(
        docs, make_df(spark, [(n, int(n % 10 == 0)) for n in range(300)], LABELS_SCHEMA)
    )
    toxic, *clean = score_texts(
        spark,
        [f"{prose(rng, 50)} {word}" for word in ["WÜZZKEN", "trash", *[""] * 50]],
        lexicon,
    )
    assert max(clean) < TOXIC_SCORE <= toxic


def test_does_not_learn_words_from_heavily_duplicated_toxic_text(spark):
    rng = random.Random(4)
    shared_text = " ".join(f"rare{letter}" for letter in "abcdefghij")
    rows = [
        (n, f"idiot {shared_text} {n}" if n % 10 == 0 else prose(rng, 20))
        for n in range(300)
    ]
    lexicon = learn_lexicon(
        documents(spark, rows),
        make_df(spark, [(n, int(n % 10 == 0)) for n in range(300)], LABELS_SCHEMA),
    )
    assert score_texts(spark, [shared_text], lexicon) == [0]


def test_near_duplicates_of_long_toxic_text_do_not_displace_valid_terms(spark):
    rng = random.Random(5)
    shared_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(1200)
    )
    toxic = [
        *(f"idiot {shared_text} {n}" for n in range(40)),
        *(f"{prose(rng, 20)} wuzzk" for _ in range(15)),
    ]
    lexicon = train_lexicon(spark, toxic, [prose(rng, 20) for _ in range(200)])
    toxic_score, clean_score = score_texts(
        spark, [f"{prose(rng, 20)} wuzzk", shared_text], lexicon
    )
    assert clean_score == 0 and toxic_score >= TOXIC_SCORE


def test_near_duplicates_do_not_raise_term_selection_threshold(spark):
    rng = random.Random(6)
    shared_text = prose(rng, 100)
    toxic = [
        *(f"idiot {shared_text} {n}" for n in range(600)),
        *(f"{prose(rng, 20)} wuzzk" for _ in range(20)),
    ]
    clean = [prose(rng, 20) + " wuzzk" * (n < 2) for n in range(200)]
    assert (
        score_texts(
            spark, [f"{prose(rng, 20)} wuzzk"], train_lexicon(spark, toxic, clean)
        )[0]
        >= TOXIC_SCORE
    )


def test_learns_more_terms_than_fetch_batch_size(spark):
    rng = random.Random(7)
    insults = ["wuzzk", "grobx", "plomf", "dwerq", "hjulp"]
    toxic = [f"{prose(rng, 20)} {insult}" for insult in insults for _ in range(8)]
    lexicon = train_lexicon(
        spark,
        toxic,
        [prose(rng, 20) for _ in range(300)],
        given=Lexicon({}),
        max_terms=2,
    )
    assert set(lexicon.weights) == set(map(pattern_of, insults))


def test_returns_empty_lexicon_without_candidate_patterns(spark):
    assert train_lexicon(spark, ["one"], ["two"], given=Lexicon({})) == Lexicon({})


def test_returns_seed_lexicon_without_labels(spark):
    assert (
        learn_lexicon(
            documents(spark, [(1, "idiot")]), make_df(spark, [(1, None)], LABELS_SCHEMA)
        )
        == ENGLISH_INSULTS
    )


def test_sample_is_accurate_on_held_out_labels(spark, samples):
    scored = document_toxicity(spark, f"{samples}/sf0.1").where("held_out")
    eval_pdf = scored.join(
        spark.read.parquet(f"{samples}/sf0.1/labels.parquet"), "doc_id"
    ).toPandas()
    specificity, recall = (
        (eval_pdf.predicted == eval_pdf.toxic).groupby(eval_pdf.toxic).mean()
    )
    assert specificity > 0.99
    # About 5% of the sample's toxic texts have no abusive word left to match, which limits recall.
    assert recall > 0.92
