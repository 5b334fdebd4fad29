"""Normalization of obfuscated text and single-pass matching against a weighted lexicon."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa

from serialis.llm.batches import ALPHANUMERIC_TABLE, to_struct_array

# Lowercase Cyrillic, Greek and phonetic letters that resemble a Latin letter in either case.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сᴄ",
    "d": "ԁᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "нһηʜ",
    "i": "іιıɪӏʟ",
    "j": "јᴊ",
    "k": "кκᴋ",
    "m": "мμᴍ",
    "n": "ɴ",
    "o": "оοᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уʏ",
    "z": "ζᴢ",
}
# Leetspeak substitutions. Since "1" can mean "i" or "l", both letters fold to "i".
SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")

_HOMOGLYPH_TABLE = str.maketrans(
    {glyph: latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)
_ASCII_FOLDING_TABLE = ALPHANUMERIC_TABLE.replace(b"l", b"i")
_NON_LATIN_PATTERN = re.compile(
    "[^\x00-\x7f\xc0-\xd6\xd8-\xf6\xf8-\u0130\u0132-\u024f]+"
)
_LEETSPEAK_PATTERN = re.compile("[0134578@$!][0134578@$]*")

# Smoothing term added to each word count, so one match cannot dominate a very short text's score.
PRIOR_WORDS = 200
# Sliding window size. Scoring windows too keeps a long text from diluting a cluster of matches.
PASSAGE_WORDS = 500

MATCHES_SCHEMA = "array<struct<term string, weight double, word_no int>>"
_MATCH_TYPE = pa.struct(
    {"term": pa.string(), "weight": pa.float64(), "word_no": pa.int32()}
)


def _fold_glyphs(run: re.Match) -> str:
    """Map homoglyphs to Latin letters and drop format characters and combining diacritics.

    Other letters, digits and marks (such as vowel signs) are kept; anything else becomes a space.
    """
    chars = []
    for glyph in run[0].translate(_HOMOGLYPH_TABLE):
        category = unicodedata.category(glyph)
        if category != "Cf" and not "\u0300" <= glyph <= "\u036f":
            chars.append(glyph if category[0] in "LMN" else " ")
    return "".join(chars)


def _fold_leetspeak(run: re.Match) -> str:
    """Decode leetspeak inside a word, or at its edge if the run is short or all digits.

    Standalone numbers are left unchanged.
    """
    text, (start, stop) = run.string, run.span()
    before = text[max(start - 1, 0) : start].isalpha()
    after = text[stop : stop + 1].isalpha()
    at_edge = (
        (before or after)
        and run[0][0] != "!"
        and (stop - start <= 2 or run[0].isdigit())
    )
    return run[0].translate(SUBSTITUTIONS) if before and after or at_edge else run[0]


def fold(text: str) -> str:
    """Normalize text to lowercase, deobfuscated words separated by single spaces.

    Accented letters are preserved because they distinguish words in many languages.
    """
    text = unicodedata.normalize("NFKC", text).lower()
    text = _LEETSPEAK_PATTERN.sub(
        _fold_leetspeak, _NON_LATIN_PATTERN.sub(_fold_glyphs, text)
    )
    return b" ".join(text.encode().translate(_ASCII_FOLDING_TABLE).split()).decode()


def fold_texts(texts: pa.Array) -> pa.Array:
    """Apply ``fold`` to each text in an array."""
    return pa.array(map(fold, texts.to_pylist()), pa.string())


def _entry_to_pattern(entry: str) -> str:
    folded = fold(entry)
    if not folded:
        raise ValueError(f"the entry {entry!r} holds no word")
    return f" {folded}" if entry.endswith("*") else f" {folded} "


def _match_density(matches: list[tuple[str, float, int]], words: int) -> float:
    if not matches:
        return 0.0
    _, weights, positions = zip(*matches)
    totals = np.cumsum([0, *weights])
    window_sums = (
        totals[np.searchsorted(positions, np.add(positions, PASSAGE_WORDS))]
        - totals[:-1]
    )
    max_window_density = window_sums.max() / (PASSAGE_WORDS + PRIOR_WORDS)
    return max(totals[-1] / (words + PRIOR_WORDS), max_window_density)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus an allowlist of phrases within which matches are ignored.

    An entry is a word or phrase; a trailing ``*`` makes its last word a prefix match. A text's
    *density* is its total match weight divided by (word count + ``PRIOR_WORDS``), or the density
    of its densest ``PASSAGE_WORDS`` window if that is higher. The score increases with density
    from 0 towards 1 and equals 0.5 at ``half_density``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    half_density: float = 0.002

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        # Later duplicates of a pattern overwrite earlier ones, so exceptions take precedence,
        # followed by the highest weight.
        entries = sorted(self.weights.items(), key=lambda entry: entry[::-1])
        for entry, weight in [
            *entries,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            pattern = _entry_to_pattern(entry)
            automaton.add_word(pattern, (len(pattern), entry, weight))
        automaton.make_automaton()
        return automaton

    def _matches(self, folded: str) -> list[tuple[str, float, int]]:
        """Return the highest-weight term starting at each word, ignoring those in exceptions."""
        if not self.weights:
            return []
        padded = f" {folded} "
        hits = [
            (end + 1 - length, weight is not None, end, entry, weight)
            for end, (length, entry, weight) in self._automaton.iter(padded)
        ]
        best_by_word: dict[int, tuple[str, float, int]] = {}
        exception_end, word_idx, prev_start = -1, 0, 0
        for start, is_term, end, entry, weight in sorted(hits):
            word_idx += padded.count(" ", prev_start, start)
            prev_start = start
            if not is_term:
                exception_end = max(exception_end, end)
            elif (
                end > exception_end and weight >= best_by_word.get(word_idx, ("", 0))[1]
            ):
                best_by_word[word_idx] = entry, weight, word_idx
        return list(best_by_word.values())

    def assess_folded(self, texts: pa.Array) -> pa.Array:
        """Return the ``score``, ``density`` and ``matches`` of each already folded text."""
        folded = texts.to_pylist()
        matches = [self._matches(text) for text in folded]
        word_counts = [text.count(" ") + 1 for text in folded]
        density = np.array(list(map(_match_density, matches, word_counts)))
        return to_struct_array(
            score=1 - 0.5 ** (density / self.half_density),
            density=density,
            matches=pa.array(matches, pa.list_(_MATCH_TYPE)),
        )

    def assess(self, texts: pa.Array) -> pa.Array:
        """Fold raw texts and score them with ``assess_folded``."""
        return self.assess_folded(fold_texts(texts))
