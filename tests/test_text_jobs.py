"""Tokenizer jobs against a brute-force pass over the whole table in plain Python."""

from __future__ import annotations

from collections import Counter

import os

import duckdb
import pytest

from loomtext.functions import tokenizer as tk
from loomtext.plans import text as jobs

from .conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def text_tables(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def plain_python(text_tables):
    tables = text_tables
    """Tokens of every headline computed row by row in the test process."""
    con = duckdb.connect()
    rows = con.execute(f"SELECT gid, label, text FROM '{tables}/headlines.parquet'").fetchall()
    vocab = dict(con.execute(f"SELECT token, token_id FROM '{tables}/vocab.parquet'").fetchall())
    freqs = {}
    for word, freq in con.execute(f"SELECT word, freq FROM '{tables}/seg_dict.parquet' WHERE word IS NOT NULL").fetchall():
        freqs[word] = max(freqs.get(word, 0.0), float(freq if freq is not None else 1))
    for token in vocab:
        freqs.setdefault(token, 1.0)
    tok = tk.Tokenizer(vocab, tk.Segmenter(freqs))
    tokens = [(gid, label, text, tok.tokenize(text)) for gid, label, text in rows]
    return tok, vocab, tokens


def test_tokenize_and_encode_match(spark, text_tables, plain_python):
    tok, vocab, tokens = plain_python
    got = Counter((r.gid, tuple(r.tokens) if r.tokens is not None else None) for r in jobs.tokenize_text(spark, text_tables).collect())
    want = Counter((gid, tuple(t) if t is not None else None) for gid, _, _, t in tokens)
    assert got == want
    encoded = Counter(
        (r.gid, tuple(r.input_ids) if r.input_ids else None, r.n_tokens) for r in jobs.encode_corpus(spark, text_tables).collect()
    )
    unk, cls, sep, pad = vocab["[UNK]"], vocab["[CLS]"], vocab["[SEP]"], vocab["[PAD]"]
    expected = Counter()
    for gid, _, _, t in tokens:
        if t is None:
            expected[(gid, None, None)] += 1
            continue
        ids = [vocab.get(x, unk) for x in t][:43]
        expected[(gid, tuple([cls, *ids, sep] + [pad] * (43 - len(ids))), len(t))] += 1
    assert encoded == expected


def test_token_statistics_match(spark, text_tables, plain_python):
    _, vocab, tokens = plain_python
    unk = vocab["[UNK]"]
    per_label = {}
    for _, label, text, t in tokens:
        if text is None:
            continue
        s = per_label.setdefault(label, [0, 0, 0, 0, 0])
        unknown = sum(1 for x in t if vocab.get(x, unk) == unk)
        s[0] += 1
        s[1] += len(t)
        s[2] += unknown
        s[3] += len(t) > 43
        s[4] = max(s[4], len(t))
    rates = {r.label: (r.n_rows, r.n_tokens, r.n_unknown) for r in jobs.unknown_token_rate(spark, text_tables).collect()}
    assert rates == {k: tuple(v[:3]) for k, v in per_label.items()}
    trunc = {r.label: (r.n_rows, r.n_truncated, r.max_tokens) for r in jobs.truncation_report(spark, text_tables).collect()}
    assert trunc == {k: (v[0], v[3], v[4]) for k, v in per_label.items()}


def test_quantiles_within_one_percent_rank(spark, text_tables, plain_python):
    counts = sorted(len(t) for _, _, text, t in plain_python[2] if text is not None)
    n = len(counts)
    for r in jobs.token_length_quantiles(spark, text_tables).collect():
        below = sum(1 for c in counts if c < r.tokens)
        at_most = sum(1 for c in counts if c <= r.tokens)
        assert r.tokens in counts
        assert below <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n


def test_top_tokens_are_exact(spark, text_tables, plain_python):
    counts = Counter(x for _, _, text, t in plain_python[2] if text is not None for x in t)
    got = {r.token: r.est_count for r in jobs.approx_token_frequencies(spark, text_tables).collect()}
    assert len(got) == 100
    assert all(counts[k] == v for k, v in got.items())
    hundredth = sorted(counts.values(), reverse=True)[99]
    assert all(k in got for k, v in counts.items() if v > hundredth)


def test_vocabulary_from_the_corpus(spark, text_tables, plain_python):
    tok, _, tokens = plain_python
    counts = Counter()
    for _, _, text, _ in tokens:
        if text is None:
            continue
        for piece in tk.split_specials(tk.lowercase_chars(text)):
            if piece in tok.special_set:
                continue
            for w in tok.segmenter.words(piece):
                if tk.is_white_space(w):
                    continue
                counts[w] += 1
                if len(w) > 1:
                    counts.update(w)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[: 8000 - 5]
    got = sorted((r.token_id, r.token, r.n) for r in jobs.build_vocabulary(spark, text_tables).collect())
    assert got[:5] == [(0, "[PAD]", None), (1, "[UNK]", None), (2, "[CLS]", None), (3, "[SEP]", None), (4, "[MASK]", None)]
    assert got[5:] == [(i + 5, t, n) for i, (t, n) in enumerate(ranked)]


def test_segment_words_match_and_rejoin(spark, text_tables, plain_python):
    tok, _, tokens = plain_python
    want = Counter((gid, tuple(tok.segmenter.words(text)) if text is not None else None) for gid, _, text, _ in tokens)
    got = Counter((r.gid, tuple(r.words) if r.words is not None else None) for r in jobs.segment_words(spark, text_tables).collect())
    assert got == want
    for gid, _, text, _ in tokens:
        if text is not None:
            assert "".join(tok.segmenter.words(text)) == text
