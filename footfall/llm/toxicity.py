"""Score toxicity by the density of terms from a weighted lexicon.

A text's density is the total weight of its matches divided by the square root of its word count. The square root
discounts an isolated match in a long text without masking an abusive passage. The odds of being toxic are assumed to
be proportional to the density.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.lexicon import LexiconMatcher, normalize_words, pattern_of
from footfall.llm.tables import spread, text_or_empty


@dataclass(frozen=True)
class Lexicon:
    """Weights of normalized patterns, exception patterns that suppress matches, and the density that scores 0.5."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    even_density: float = 0.01

    @classmethod
    def of(
        cls, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> "Lexicon":
        """Build a lexicon from plain words or phrases. A trailing ``*`` makes the last word a prefix match."""
        return cls(
            {pattern_of(term): weight for term, weight in weights.items()},
            tuple(map(pattern_of, exceptions)),
        )


# Common English insults, weighted by how likely they are to be abusive, and harmless phrases that contain them.
ENGLISH_INSULTS = Lexicon.of(
    {
        **dict.fromkeys(
            [
                "asshole*",
                "bastard",
                "bitch",
                "cretin*",
                "dumbass*",
                "fuck*",
                "idiot*",
                "imbecile*",
            ],
            1.0,
        ),
        **dict.fromkeys(
            [
                "kill yourself",
                "moron",
                "moronic",
                "morons",
                "piece of shit",
                "scum",
                "scumbag*",
            ],
            1.0,
        ),
        **dict.fromkeys(
            [
                "go to hell",
                "i hate you",
                "loser",
                "losers",
                "pathetic",
                "stupid",
                "worthless",
            ],
            0.6,
        ),
        **dict.fromkeys(
            ["clown", "disgusting", "dumb", "fool", "jerk", "shut up", "trash", "ugly"],
            0.3,
        ),
    },
    [
        *[
            "circus clown",
            "clown fish",
            "dumb terminal",
            "fool proof",
            "idiot proof",
            "jerk chicken",
            "knee jerk",
        ],
        *[
            "pathetic fallacy",
            "pond scum",
            "soap scum",
            "take out the trash",
            "trash can",
            "ugly duckling",
        ],
    ],
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the full ``text`` is toxic.

    Overlapping matches are all counted. A null or empty text scores 0. Rows are scored independently, so duplicates
    and nulls elsewhere have no effect. Scoring needs no shuffle.
    """

    @F.arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon.weights, lexicon.exceptions)
        weights = list(lexicon.weights.values())

        def score_text(text: str) -> float:
            words = normalize_words(text)
            density = sum(
                weights[pattern_idx] for _, pattern_idx in matcher.matches(words)
            ) / math.sqrt(len(words) or 1)
            return density / (density + lexicon.even_density)

        for texts in batches:
            yield pa.array([score_text(text.as_py()) for text in texts], pa.float64())

    return spread(docs).withColumn("score", predict_proba(text_or_empty()))
