"""Classifiers by held-out accuracy, the language model and the codec against plain versions."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from loomtext.llm.kneser_ney import discounts, score_texts
from loomtext.llm.language_id import document_languages, identify
from loomtext.llm.quality import document_quality, keep_good, score_documents
from loomtext.llm.sentence_pieces import encode_documents
from loomtext.session import read_table

from .cases import FOLD, odd_rows, table


def big_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_on_held_out_documents(spark):
    labels = read_table(spark, big_tables(), "labels").where("quality is not null")
    rows = document_quality(spark, big_tables()).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_quality_of_odd_rows(spark):
    docs = table(spark, odd_rows())
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = score_documents(docs, no_labels).collect()
    assert len(scores) == len(odd_rows()) and {r.score for r in scores} == {0.5}
    labels = spark.createDataFrame([(1, 1), (20, 1), (41, 0), (42, 0), (42, 1), (None, 1), (3, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_documents(docs, labels).collect())
    assert keep_good(docs, labels).columns == docs.columns
    assert score_documents(docs.where("false"), labels).count() == 0


def test_languages_on_held_out_documents(spark):
    docs = read_table(spark, big_tables(), "documents").select("doc_id", "lang")
    rows = document_languages(spark, big_tables()).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.95


def test_languages_of_odd_rows(spark):
    found = {(r.doc_id, r.lang_pred) for r in identify(table(spark, odd_rows())).collect()}
    assert {(30, "und"), (32, "und"), (33, "und"), (1, "en"), (36, "en")} <= found
    assert identify(table(spark, odd_rows()).where("false")).count() == 0


def likelihoods(rows) -> Counter:
    """The same model written with dictionaries."""
    texts = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD)), None] for _, t in rows]
    held_out = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    words, pairs = Counter(), Counter()
    for text, held in zip(texts, held_out, strict=True):
        if not held:
            words.update(text)
            pairs.update(zip([None, *text], text, strict=False))
    contexts, spare = Counter(w for _, w in pairs), Counter()
    pair_discount, word_discount = (discounts([sum(c == k for c in x.values()) for k in (1, 2, 3, 4)]) for x in (pairs, contexts))
    for (before, _), count in pairs.items():
        spare[before] += pair_discount[min(count, 3)]
    rest = sum(word_discount[min(c, 3)] for c in contexts.values()) / (len(words) + 1)
    total = sum(words.values())

    def value(before, word):
        lower = (contexts[word] - word_discount[min(contexts[word], 3)] + rest) / len(pairs)
        if before not in words:
            return lower
        return (pairs[before, word] - pair_discount[min(pairs[before, word], 3)] + spare[before] * lower) / words[before]

    want = Counter()
    for (i, _), held, text in zip(rows, held_out, texts, strict=True):
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in text)
        score = sum(math.log10(value(a, b)) for a, b in zip([None, *text], text, strict=False))
        want[i, held, len(text), sum(w in words for w in text), total, round(base, 5), round(score, 5)] += 1
    return want


def test_likelihoods(spark):
    got = score_texts(table(spark, odd_rows())).collect()
    found = Counter(
        (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5), round(r.score, 5)) for r in got
    )
    assert found == likelihoods(odd_rows())
    assert score_texts(table(spark, odd_rows()).where("false")).count() == 0


@pytest.mark.parametrize("extra", ["", "  two  spaces ", "▁mark▁", "<s> </s>", "a\tb\n\nc", "x" * 300])
def test_pieces_match_sentencepiece(spark, extra):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*odd_rows(), (99, extra)] if not extra else [(99, extra)]
    want = Counter((i, tuple(reference.encode(t or "")), reference.decode(reference.encode(t or ""))) for i, t in rows)
    got = encode_documents(table(spark, rows), path).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == want


def test_discounts_stay_below_their_counts():
    assert np.all(discounts([10, 0, 0, 0]) == [0, 0.5, 1, 1.5])
    assert np.all(discounts([100, 40, 20, 10]) < [1e-9, 1, 2, 3])


def test_numbers_are_no_language_and_languages_may_be_many(spark, monkeypatch):
    """Made-up texts in 250 made-up languages, each with letters of its own."""
    monkeypatch.setattr("loomtext.llm.language_id.MAX_TRAINING_TEXTS", 600)
    rows = [(i, " ".join(f"{chr(0x4E00 + i % 250)}{chr(0x5E00 + i % 250)}{n}" for n in range(9)), f"l{i % 250}") for i in range(1000)]
    docs = spark.createDataFrame([*rows, (5000, "½ ²", None), (5001, "٣ 4", "l1")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify(docs).collect()}
    assert found[5000].lang_pred == found[5001].lang_pred == "und"
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) > 850
