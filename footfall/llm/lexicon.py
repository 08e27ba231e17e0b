"""Match a weighted lexicon in one Aho-Corasick pass, after normalizing common obfuscations."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import ahocorasick

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "abekmhopctyxsij")),
    **dict(zip("авекмнорстухѕіјԁԛԝӏ", "abekmhopctyxsijdqwl")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεικνορτυχϲ", "abeikvoptuxc")),
    **dict(zip("ıɑɡ", "iag")),
}
# Maps leetspeak digits and symbols to letters.
_LEET_TABLE = str.maketrans("0134578@$!", "oieastbasi")
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!]+")
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each character's replacement on first lookup."""

    def __init__(self, replacement_fn: Callable[[str], str]):
        super().__init__()
        self._replacement = replacement_fn

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._replacement(chr(code_point)))


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) == "Cf" or unicodedata.name(
        character, ""
    ).startswith("COMBINING"):
        return ""
    is_word_char = unicodedata.category(character)[0] in "LMN" or character in "@$!"
    return _HOMOGLYPHS.get(character, character).lower()[0] if is_word_char else " "


def _strip_accents(character: str) -> str:
    base = _normalize_character(unicodedata.normalize("NFD", character)[0])
    return base if base.isascii() and base.isalpha() else character


_PLAIN = _LazyTranslationTable(_normalize_character)
_UNACCENTED = _LazyTranslationTable(_strip_accents)


def normalize_words(text: str) -> list[str]:
    """Return lowercase words with invisible characters and uncomposed marks removed, homoglyphs and leet decoded."""
    return _LEET_RUN_PATTERN.sub(
        _decode_leetspeak, unicodedata.normalize("NFKC", text).translate(_PLAIN)
    ).split()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols within a word as letters, excluding numbers and trailing punctuation."""
    follows_letter = run.string[max(run.start() - 1, 0) : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    leet_chars = run[0] if follows_letter and precedes_letter else run[0].strip("!")
    if (
        (follows_letter or precedes_letter)
        and "!!" not in leet_chars
        and (len(leet_chars) < 3 or leet_chars.strip("@$!"))
    ):
        return leet_chars.translate(_LEET_TABLE)
    return run[0].translate(_SYMBOLS_TO_SPACES)


def pattern_of(term: str) -> str:
    """Build a term's pattern for normalized text. It matches whole words, or a prefix if the term ends in ``*``."""
    return " " + " ".join(normalize_words(term)) + ("" if term.endswith("*") else " ")


class LexiconMatcher:
    """Finds ``patterns``, skipping matches contained in a match of one of the ``exceptions``.

    Accents can both distinguish and obfuscate words, so only patterns that contain accents are accent-sensitive.
    """

    def __init__(self, patterns: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for pattern_id, pattern in [
            *enumerate(patterns),
            *((None, pattern) for pattern in exceptions),
        ]:
            if pattern.strip():
                self._automaton.add_word(pattern, (pattern_id, len(pattern)))
        self._automaton.make_automaton()

    def matches(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield the start offset and pattern id of each match in the space-joined, normalized ``words``."""
        if not len(self._automaton):
            return
        text = f" {' '.join(words)} "
        variants = [text] if text.isascii() else [text, text.translate(_UNACCENTED)]
        hits = chain.from_iterable(map(self._automaton.iter, variants))
        spans = {
            (end + 1 - length, end + 1, pattern_id)
            for end, (pattern_id, length) in hits
        }
        exception_end = 0
        for start, end, pattern_id in sorted(
            spans, key=lambda span: (span[0], span[2] is not None)
        ):
            if pattern_id is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield start, pattern_id
