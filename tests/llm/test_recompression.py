"""Passages shared between documents, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from loomtext.llm.recompression import cut_shared_passages, symbols
from loomtext.llm.text_hash import mix, word_hashes

from .cases import odd_rows, prose, table


def brute_force(rows) -> Counter:
    """Rows of (id, words, words removed, text left), with null ids last."""
    texts = [(2**63 if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, words in texts:
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            first[window] = min(first.get(window, i), i)
    want = Counter()
    for i, words in texts:
        gone = set()
        for at in range(len(words) - 49):
            if first[tuple(words[at : at + 50])] < i:
                gone.update(range(at, at + 50))
        kept = " ".join(w for n, w in enumerate(words) if n not in gone)
        want[None if i == 2**63 else i, len(words), len(gone), kept] += 1
    return want


def rows_with_shared_passages() -> list[tuple[int, str]]:
    """Made-up rows: passages of 45 to 60 words between other words, and long repeats of one word or a short phrase."""
    rng = random.Random(3)
    passages = [prose(900 + n, n) for n in range(45, 61, 3)] + ["la " * 70, "one two " * 40, "a b b " * 30 + prose(999, 50)]
    rows = []
    for i in range(60):
        parts = [prose(1000 + 10 * i, rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), prose(rng.randint(5000, 9000), rng.randint(0, 30))]
        rows.append((200 + i, " ".join(parts)))
    return rows


def test_shared_passages(spark):
    rows = odd_rows() + rows_with_shared_passages()
    got = cut_shared_passages(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == brute_force(rows)
    assert sum(r.n_removed > 0 for r in got) > 20


def test_no_documents(spark):
    assert cut_shared_passages(table(spark, odd_rows()).where("false")).count() == 0


def test_equal_passages_have_equal_symbols():
    rng = np.random.default_rng(5)
    for _ in range(200):
        letters = rng.integers(2, 6)
        words = mix(rng.integers(0, letters, 150).astype(np.uint64))
        start, stop = sorted(rng.integers(0, 150, 2).tolist())
        other = np.concatenate([mix(rng.integers(0, letters, 20).astype(np.uint64)), words[start:stop], words[:10]])
        found = set(symbols(other, np.array([0, len(other)]))[0].tolist())
        names, low, high = symbols(words, np.array([0, len(words)]))
        assert set(names[(low >= start) & (high <= stop)].tolist()) <= found


def test_long_words_do_not_clash():
    """Made-up words that a polynomial modulo 2^64 gives one hash."""
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    both = (word + " " + word.translate(str.maketrans("ab", "ba"))).encode()
    hashes, _ = word_hashes(np.frombuffer(both, np.uint8), np.array([0, len(both)]))
    assert len(set(hashes.tolist())) == 2
