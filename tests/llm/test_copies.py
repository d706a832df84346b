"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loomtext.llm import jaccard_join
from loomtext.llm.exact_dedup import drop_copies, find_copies
from loomtext.llm.jaccard_join import drop_near_copies, link_near_copies
from loomtext.llm.suffix_dedup import cut_repeats, suffix_array, without_repeats

from .cases import FOLD, odd_rows, prose, table


@pytest.mark.parametrize("name_bits", [64, 3])
def test_exact_copies(spark, name_bits):
    rows = odd_rows()
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(FOLD)].append(i)
    want = Counter(
        (i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )
    got = find_copies(table(spark, rows), name_bits=name_bits).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_drop_copies_keeps_one_row_and_all_columns(spark):
    docs = table(spark, odd_rows())
    left = drop_copies(docs)
    assert left.columns == docs.columns
    texts = [(r.text or "").translate(FOLD) for r in left.collect()]
    assert sorted(texts) == sorted({(t or "").translate(FOLD) for _, t in odd_rows()})


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_classes(rows) -> Counter:
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                parent[find(a)] = find(b)
    ids = defaultdict(list)
    for n, (i, _) in enumerate(rows):
        ids[find(n)] += [] if i is None else [i]
    return Counter((i, len(sets[n]), min(ids[find(n)], default=None)) for n, (i, _) in enumerate(rows))


def test_near_copies(spark):
    base = prose(50, 60).split(" ")
    # A family whose members differ from each other more than from their neighbours.
    family = [(100 + i, " ".join([*(f"new{j}" for j in range(i)), *base[i:]])) for i in range(25)]
    rows = odd_rows() + family
    got = link_near_copies(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == near_classes(rows)


def test_many_variants_of_a_text_make_no_rows_for_their_pairs(spark, monkeypatch):
    """Made-up texts that choose between two words at each of 12 places, so most share shingles but do not link."""
    rng = np.random.default_rng(7)
    choices = rng.integers(0, 2, (300, 12))
    rows = [(i, " ".join(f"{'ab'[c]}{j} w{j} x{j} y{j} z{j}" for j, c in enumerate(row))) for i, row in enumerate(choices)]
    written = {}

    def counted(df, name):
        table = materialize(df, name)
        written[name] = max(table.count(), written.get(name, 0))
        return table

    materialize = jaccard_join.materialize
    monkeypatch.setattr(jaccard_join, "materialize", counted)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 3_000)
    got = link_near_copies(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == near_classes(rows)
    assert max(written.values()) <= 20 * len(rows), written


def test_near_copies_whose_rare_shingles_stand_in_a_third_text_too(spark):
    """Made-up texts: the first shares its rare words with two near copies, but not the frequent ones."""
    rare, one, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("p", 44), ("x", 64), ("y", 64)))
    rows = [(1, f"{rare} {one}"), (2, f"{rare} {other}"), (3, f"{other} {rare}")]
    for i in range(6):
        rows += [(10 + i, " ".join([part, *(f"{part[0]}{i}only{j}" for j in range(200))])) for part in (one, other)]
    got = link_near_copies(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == near_classes(rows)


def test_one_near_copy_of_a_class_stays(spark):
    rows = [(i, t) for i, t in odd_rows() if i in (1, 10, 11, 12, 20, 30)]
    docs = table(spark, rows)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 20, 30]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array(letters):
    text = np.array(letters, np.uint8)
    assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: letters[i:])


def cuts(rows) -> Counter:
    texts = [(2**63 if i is None else i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, tuple[int, int]] = {}
    for i, text in texts:
        for at in range(len(text) - 99):
            string = text[at : at + 100]
            first[string] = min(first.get(string, (i, at)), (i, at))
    want = Counter()
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            if first[text[at : at + 100]] < (i, at):
                gone[at : at + 100] = b"\x01" * 100
        spans = len(re.findall(b"\x01+", gone))
        want[None if i == 2**63 else i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)] += 1
    return want


def test_repeated_passages(spark):
    rows = odd_rows()
    got = cut_repeats(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == cuts(rows)


def test_texts_without_repeats_keep_their_rows_and_columns(spark):
    docs = table(spark, odd_rows())
    left = without_repeats(docs)
    assert left.columns == docs.columns
    want = Counter((i, None if t is None else "") for i, t in odd_rows() if not t)
    assert Counter((r.doc_id, r.text) for r in left.collect() if r.text is None or r.doc_id == 32) == want


@pytest.mark.parametrize("job", [find_copies, drop_copies, link_near_copies, drop_near_copies, cut_repeats, without_repeats])
def test_empty_table(spark, job):
    assert job(table(spark, odd_rows()).where("false")).count() == 0


def test_short_texts_with_similar_hashes_stay_apart(spark):
    """Made-up words whose hashes agree in the bits that count shingles."""
    rows = [(1, "w460488 x3223416"), (2, "w196755 x1377285"), (3, "w460488 x3223416"), (4, "w196755 x1377285")]
    got = link_near_copies(table(spark, rows), slices=8).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 1, 4: 2}
