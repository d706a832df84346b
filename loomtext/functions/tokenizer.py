"""Per-text tokenizer helper, run inside Spark tasks on Arrow batches.

The classifier's tokenizer works in four steps:

1. lowercase one character at a time, leaving special tokens intact;
2. cut the text around special tokens (each token stays whole, the stretches
   between them lose trailing white space);
3. segment each stretch into words: maximal runs of CJK ideographs are cut by
   the most probable path over a word-frequency dictionary, while runs of
   ASCII letters and digits, runs of white space and any other single
   character are words as they stand;
4. keep each word found in the vocabulary, else break it into code points.

This module is plain Python over one string; the DataFrame operators in
``operators.text`` ship it to executors with the dictionaries broadcast.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

from .text import SPECIAL_TOKENS, WHITE_SPACE_CHARS

# CJK ideograph blocks: Extension A, Unified Ideographs, Compatibility
# Ideographs, and Extensions B to H with the Compatibility Supplement.
IDEOGRAPH_RANGES = "㐀-䶿一-鿿豈-﫿\U00020000-\U0003347f"

_WS_CLASS = "[" + re.escape(WHITE_SPACE_CHARS) + "]"
_RUNS = re.compile(
    f"([{IDEOGRAPH_RANGES}]+)|[A-Za-z0-9]+|{_WS_CLASS}+|.", re.DOTALL
)
_IDEOGRAPHS_ONLY = re.compile(f"[{IDEOGRAPH_RANGES}]+")
_WS_RUNS = re.compile(_WS_CLASS + "+")

# Two path scores closer than this are equal; real differences between
# distinct frequency products are far larger than float rounding.
SCORE_TOLERANCE = 1e-9


def special_pattern(specials: Iterable[str] = SPECIAL_TOKENS) -> re.Pattern:
    return re.compile("(" + "|".join(re.escape(s) for s in specials) + ")")


_DEFAULT_SPECIALS = special_pattern()


def split_specials(text: str, pattern: re.Pattern = _DEFAULT_SPECIALS) -> list[str]:
    """Cut around special tokens; other pieces are right-stripped, empty ones dropped."""
    out = []
    for i, piece in enumerate(pattern.split(text)):
        if i % 2 == 1:
            out.append(piece)
        else:
            piece = piece.rstrip(WHITE_SPACE_CHARS)
            if piece:
                out.append(piece)
    return out


def lowercase_chars(text: str, pattern: re.Pattern = _DEFAULT_SPECIALS) -> str:
    """Each character's own lowercase mapping, special tokens left intact.

    Python's ``str.lower`` is per character except for the capital sigma,
    which it maps by context; mapping that one first removes the context.
    """
    parts = pattern.split(text)
    return "".join(p if i % 2 else p.replace("Σ", "σ").lower() for i, p in enumerate(parts))


class Segmenter:
    """Most-probable-path word segmentation over a frequency dictionary.

    A piece scores ln(f) - ln(T), with T the sum of all frequencies and f = 1
    for a single character missing from the dictionary.  Dynamic programming
    from the right end keeps the best suffix for each position; on equal
    scores the longer first piece wins.  Only words made of ideographs can
    match inside an ideograph run, so only those are indexed.
    """

    def __init__(self, freqs: Mapping[str, float]):
        total = float(sum(freqs.values())) or 1.0
        log_total = math.log(total)
        self.log_p = {
            w: math.log(f) - log_total
            for w, f in freqs.items()
            if f > 0 and _IDEOGRAPHS_ONLY.fullmatch(w)
        }
        self.unknown = -log_total
        self.max_len = max((len(w) for w in self.log_p), default=1)
        # Proper prefixes of dictionary words: extending a piece stops as soon
        # as no longer word can start with it, as a trie walk would.
        self.prefixes = {w[:k] for w in self.log_p for k in range(2, len(w))}

    def cut_ideographs(self, run: str) -> list[str]:
        n = len(run)
        if n == 1:
            return [run]
        best = [0.0] * (n + 1)
        step = [1] * (n + 1)
        get, max_len, unknown, tol = self.log_p.get, self.max_len, self.unknown, SCORE_TOLERANCE
        prefixes = self.prefixes
        for i in range(n - 1, -1, -1):
            # A single character always qualifies; longer pieces only when
            # they are dictionary words.  Lengths grow, so a score within the
            # tolerance of the best so far means a tie won by the longer piece.
            top = get(run[i], unknown) + best[i + 1]
            top_len = 1
            for length in range(2, min(max_len, n - i) + 1):
                piece = run[i : i + length]
                lp = get(piece)
                if lp is not None:
                    score = lp + best[i + length]
                    if score >= top - tol:
                        top, top_len = score, length
                if piece not in prefixes:
                    break
            best[i] = top
            step[i] = top_len
        words, i = [], 0
        while i < n:
            words.append(run[i : i + step[i]])
            i += step[i]
        return words

    def words(self, text: str) -> list[str]:
        """All words of a text in order; they concatenate back to the text."""
        out: list[str] = []
        for m in _RUNS.finditer(text):
            if m.group(1) is not None:
                out.extend(self.cut_ideographs(m.group(1)))
            else:
                out.append(m.group(0))
        return out


class RegexSegmenter:
    """Dictionary-free segmenter: runs of letters or digits, otherwise single characters.

    A stand-in for corpora without a word dictionary, and a cheap baseline
    to compare a dictionary segmenter against.
    """

    _WORDS = re.compile(r"[^\W_]+|.", re.DOTALL)

    def words(self, text: str) -> list[str]:
        return self._WORDS.findall(text)


def white_space_words(text: str) -> list[str]:
    """Pieces of the text between runs of Unicode white space, empty ones dropped."""
    return [w for w in _WS_RUNS.split(text) if w]


def is_white_space(word: str) -> bool:
    return word != "" and not word.strip(WHITE_SPACE_CHARS)


def char_fallback(words: Iterable[str], vocab: Mapping[str, int] | set) -> list[str]:
    """Known words stay whole; any other word becomes its code points."""
    out: list[str] = []
    for w in words:
        if w in vocab:
            out.append(w)
        else:
            out.extend(w)
    return out


class Tokenizer:
    """Lowercase, split off special tokens, segment, fall back to characters."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        segmenter: Segmenter,
        specials: Iterable[str] = SPECIAL_TOKENS,
        lower: bool = True,
    ):
        self.vocab = vocab
        self.segmenter = segmenter
        self.specials = tuple(specials)
        self.special_set = set(self.specials)
        self.pattern = special_pattern(self.specials)
        self.lower = lower

    def tokenize(self, text: str | None) -> list[str] | None:
        if text is None:
            return None
        if self.lower:
            text = lowercase_chars(text, self.pattern)
        tokens: list[str] = []
        for piece in split_specials(text, self.pattern):
            if piece in self.special_set:
                tokens.append(piece)
            else:
                tokens.extend(char_fallback(self.segmenter.words(piece), self.vocab))
        return tokens

    def ids(self, tokens: Iterable[str] | None, unk_id: int) -> list[int] | None:
        if tokens is None:
            return None
        get = self.vocab.get
        return [get(t, unk_id) for t in tokens]
