"""Tokenizer: fixture rows, segmentation against brute force, JVM and Python agreement."""

from __future__ import annotations

import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loomtext.functions import tokenizer as tk
from loomtext.functions.text import lowercase_outside_specials, split_on_specials
from loomtext.operators import text as tx

VOCAB = {t: i for i, t in enumerate("[PAD] [UNK] [CLS] [SEP] [MASK] 天气 很 好 今 天 a i".split())}
DICTIONARY = {**{w: 1.0 for w in VOCAB}, "今天": 1.0}

# (text, tokens, input_ids at max_length 8, ones in the mask)
CASES = [
    ("今天天气很好", ["今", "天", "天气", "很", "好"], [2, 8, 9, 5, 6, 7, 3, 0], 7),
    ("AI [SEP] 好", ["a", "i", "[SEP]", " ", "好"], [2, 10, 11, 3, 1, 7, 3, 0], 7),
    ("   ", [], [2, 3, 0, 0, 0, 0, 0, 0], 2),
    ("好😀", ["好", "😀"], [2, 7, 1, 3, 0, 0, 0, 0], 4),
    ("好[PAD]", ["好", "[PAD]"], [2, 7, 0, 3, 0, 0, 0, 0], 4),
    ("好" * 7, ["好"] * 7, [2, 7, 7, 7, 7, 7, 7, 3], 8),
]


def _tables():
    return tx.TokenizerTables(dict(VOCAB), dict(DICTIONARY))


@pytest.mark.parametrize("text,tokens,ids,ones", CASES)
def test_tokenizer_cases_in_python(text, tokens, ids, ones):
    tok = _tables().build()
    assert tok.tokenize(text) == tokens


def test_tokenizer_cases_on_spark(spark):
    tables = _tables()
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)] + [(99, None)], "gid long, text string")
    out = df.select(
        "gid",
        tx.tokens_column(df, F.col("text"), tables).alias("tokens"),
        tx.token_ids_column(df, F.col("text"), tables).alias("ids"),
    )
    ids, mask = tx.fixed_length(F.col("ids"), 8, 2, 3, 0)
    rows = {r.gid: r for r in out.select("gid", "tokens", ids.alias("input_ids"), mask.alias("mask")).collect()}
    for i, (_, tokens, input_ids, ones) in enumerate(CASES):
        assert rows[i].tokens == tokens
        assert rows[i].input_ids == input_ids
        assert sum(rows[i].mask) == ones and len(rows[i].mask) == 8
    assert rows[99].tokens is None and rows[99].input_ids is None


def _brute_force(run: str, seg: tk.Segmenter) -> list[str]:
    """Best segmentation by enumerating every cut; ties to the longer first piece."""
    best = None
    n = len(run)
    for cuts in itertools.product([False, True], repeat=max(n - 1, 0)):
        pieces, start = [], 0
        for i, cut in enumerate(cuts, start=1):
            if cut:
                pieces.append(run[start:i])
                start = i
        pieces.append(run[start:])
        scores = []
        ok = True
        for p in pieces:
            if p in seg.log_p:
                scores.append(seg.log_p[p])
            elif len(p) == 1:
                scores.append(seg.unknown)
            else:
                ok = False
                break
        if not ok:
            continue
        total = sum(scores)
        key = (total, [len(p) for p in pieces])
        if best is None or total > best[0][0] + 1e-9:
            best = (key, pieces)
        elif abs(total - best[0][0]) <= 1e-9 and [len(p) for p in pieces] > best[0][1]:
            best = (key, pieces)
    return best[1]


ALPHABET = "天气今很好日月"
WORDS = ["天气", "今天", "天天", "好日", "日月", "很好", "月", "今天气"]


@settings(max_examples=60, deadline=None)
@given(
    st.text(alphabet=ALPHABET, min_size=1, max_size=9),
    st.lists(st.integers(min_value=1, max_value=50), min_size=len(WORDS), max_size=len(WORDS)),
)
def test_segmentation_matches_brute_force(run, freqs):
    seg = tk.Segmenter(dict(zip(WORDS, map(float, freqs))))
    got = seg.cut_ideographs(run)
    assert "".join(got) == run
    want = _brute_force(run, seg)
    def score(pieces):
        return sum(seg.log_p.get(p, seg.unknown) for p in pieces)

    assert math.isclose(score(got), score(want), abs_tol=1e-9)
    assert got == want


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("天气好ab1 \t　,[]SEPAD😀İΣ")), max_size=20))
def test_words_concatenate_back(text):
    seg = tk.Segmenter(DICTIONARY)
    assert "".join(seg.words(text)) == text


def test_runs_of_latin_digits_and_space_stay_whole():
    seg = tk.Segmenter(DICTIONARY)
    assert seg.words("ab12  天气!x") == ["ab12", "  ", "天气", "!", "x"]


def test_lowercase_and_special_split_agree_with_python(spark):
    # made up for the test: case traps, special tokens and white space
    texts = ["ΟΔΟΣ İx [SEP]AbC", "[PAD][pad] Q　", "  ", "", "a[MASK]  b [CLS]", "Ǆ ẞ Å"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "gid long, text string")
    rows = dict(
        (r.gid, (r.low, r.pieces))
        for r in df.select(
            "gid", lowercase_outside_specials(F.col("text")).alias("low"), split_on_specials(F.col("text")).alias("pieces")
        ).collect()
    )
    for i, t in enumerate(texts):
        assert rows[i][0] == tk.lowercase_chars(t)
        assert rows[i][1] == tk.split_specials(t)
    assert rows[0][0] == "οδοσ i̇x [SEP]abc"
    assert tk.split_specials("ai [SEP] 好") == ["ai", "[SEP]", " 好"]


def test_lowercase_agrees_on_corpus_characters(spark, tables):
    df = spark.read.parquet(f"{tables}/headlines.parquet").where("text IS NOT NULL")
    out = df.select("text", lowercase_outside_specials(F.col("text")).alias("low")).collect()
    assert all(r.low == tk.lowercase_chars(r.text) for r in out)


def test_vocabulary_dictionary_rules(spark):
    seg = spark.createDataFrame([("天气", 5), ("天气", 9), ("很好", None)], "word string, freq long")
    vocab = spark.createDataFrame([(0, "[PAD]"), (1, "天气"), (2, "好")], "token_id int, token string")
    got = {r.word: r.freq for r in tx.segmenter_dictionary(seg, vocab).collect()}
    assert got == {"天气": 9.0, "很好": 1.0, "[PAD]": 1.0, "好": 1.0}


def test_token_column_lookup_and_scorable_filter(spark):
    tables = _tables()
    df = spark.createDataFrame([(1, ["天气", "x", "[SEP]"]), (2, None), (3, [])], "gid long, tokens array<string>")
    got = {r.gid: r.ids for r in df.select("gid", tx.tokens_to_ids_column(df, F.col("tokens"), tables).alias("ids")).collect()}
    assert got == {1: [5, 1, 3], 2: None, 3: []}
    texts = spark.createDataFrame([(1, " ab "), (2, " abc "), (3, None), (4, "　天气好　")], "gid long, text string")
    assert sorted(r.gid for r in tx.filter_scorable(texts).collect()) == [2, 4]


def test_custom_segmenter_hook(spark):
    tables = tx.TokenizerTables(dict(VOCAB), {}, segmenter_factory=tk.RegexSegmenter)
    assert tk.RegexSegmenter().words("ab1 天气!") == ["ab1", " ", "天气", "!"]
    df = spark.createDataFrame([(1, "AI 天气")], "gid long, text string")
    got = df.select(tx.tokens_column(df, F.col("text"), tables).alias("t")).collect()[0].t
    assert got == ["a", "i", " ", "天气"]
