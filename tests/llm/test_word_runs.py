"""Runs of repeated phrases against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from loomtext.llm.word_runs import collapse_runs, lyndon_lengths, run_report

from .cases import odd_rows, prose, table


def brute_force(words: list[str], min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_lyndon_lengths(letters):
    want = []
    for i in range(len(letters)):
        smaller = [j for j in range(i + 1, len(letters)) if letters[j:] < letters[i:]]
        want.append((smaller[0] if smaller else len(letters)) - i)
    assert lyndon_lengths(letters) == want


def rows_with_runs() -> list[tuple[int, str]]:
    """Made-up rows: phrases repeated 2 to 9 times between other words, and texts of few different words."""
    rng = random.Random(8)
    rows = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            phrase = prose(rng.randint(0, 10**6), rng.choice([1, 2, 3, 7, 30])).split(" ")
            parts += (phrase * rng.randint(1, 9))[: rng.randint(1, 200)] + prose(rng.randint(0, 10**6), rng.randint(0, 5)).split(" ")
        rows.append((300 + i, " ".join(parts)))
    return rows + [(500 + i, "\n".join(rng.choice("abc"[: 1 + i % 3]) for _ in range(rng.randint(0, 200)))) for i in range(100)]


def test_runs(spark):
    rows = odd_rows() + rows_with_runs()
    want = Counter()
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words)
        gone = {at for s, n, p in runs for at in range(s + p, s + n)}
        want[i, tuple(runs), " ".join(w for at, w in enumerate(words) if at not in gone)] += 1
    got = collapse_runs(table(spark, rows)).collect()
    assert Counter((r.doc_id, tuple((x.start, x.length, x.period) for x in r.runs), r.kept) for r in got) == want
    assert sum(len(r.runs) for r in got) > 100


def test_report_names_the_longest_run(spark):
    rows = [(1, "x y " * 4 + "z " + "u v w " * 4), (2, "no runs here"), (3, None)]  # made up
    got = {r.doc_id: r for r in run_report(table(spark, rows)).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 9, 12, 3, 4000)
    assert got[2].n_runs == 0 and got[2].length is None and got[3].runs_sha256 == got[2].runs_sha256


def test_no_documents(spark):
    assert run_report(table(spark, odd_rows()).where("false")).count() == 0
