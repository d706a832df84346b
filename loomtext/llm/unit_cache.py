"""Token ids of whole texts from cached ids of their words.

Tokenizers that never join characters across a word boundary give a text the
ids of its words, one after another.  Words recur, so a worker encodes each of
them once in a while and otherwise looks them up.
"""

from __future__ import annotations

from collections.abc import Callable

MAX_UNITS = 600_000


class UnitCache:
    """Little-endian unsigned 32-bit ids by word, kept for about the last ``2 * MAX_UNITS`` words.

    ``encode`` takes a list of words and returns the bytes of the ids of each.
    When the young half is full it becomes the old half, and the former old
    half is forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_units: int = MAX_UNITS):
        self._encode = encode
        self._max_units = max_units
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of every text, given as lists of words."""
        young, old = self._young, self._old
        missing = []
        for words in texts:
            for word in set(words).difference(young):
                known = old.get(word)
                if known is None:
                    missing.append(word)
                else:
                    young[word] = known
        if missing:
            missing = list(dict.fromkeys(missing))
            young.update(zip(missing, self._encode(missing), strict=True))
        found = [b"".join(map(young.__getitem__, words)) for words in texts]
        if len(young) > self._max_units:
            self._old, self._young = young, {}
        return found

    def of(self, words: list[str]) -> list[bytes]:
        """The ids of every word; no word may come twice."""
        young, old = self._young, self._old
        found = list(map(young.get, words))
        missing = []
        for at in [at for at, known in enumerate(found) if known is None]:
            known = found[at] = old.get(words[at])
            if known is None:
                missing.append(at)
            else:
                young[words[at]] = known
        for at, new in zip(missing, self._encode([words[at] for at in missing]), strict=True):
            found[at] = young[words[at]] = new
        if len(young) > self._max_units:
            self._old, self._young = young, {}
        return found
