"""Corpus refresh and split audit on rows worked out by hand."""

from __future__ import annotations

from loomtext.operators.labels import split_label_balance
from loomtext.operators.review import refresh_corpus


def test_newest_verdict_replaces_all_older_rows(spark):
    # made up for the test: headline 1 is reviewed three times, headline 3 only in the reviews
    corpus = spark.createDataFrame([(1, "a", "old"), (1, "b", "old"), (2, None, "kept"), (2, None, "kept")], "gid long, label string, text string")
    review = spark.createDataFrame(
        [
            (1, "w1.xlsx", 9, "20260109", "first", "a", "否", None),
            (1, "w2.xlsx", 1, "20260101", "second", "a", "否", "c"),
            (1, "w2.xlsx", 2, "20260101", "third", "a", "是", "d"),
            (3, "w1.xlsx", 1, "20260101", "new", "a", " 否", None),
        ],
        "gid long, file_name string, row_no long, ds string, title string, assigned string, flag string, corrected string",
    )
    fresh = refresh_corpus(corpus, review)
    want = [(1, "d", "third"), (2, None, "kept"), (2, None, "kept"), (3, None, "new")]
    assert sorted(map(tuple, fresh.collect()), key=str) == want
    assert sorted(map(tuple, refresh_corpus(fresh, review).collect()), key=str) == want


def test_label_shares_of_splits(spark):
    rows = spark.createDataFrame([("a", "train")] * 3 + [("a", "test")] + [("b", "train")], "label string, split string")
    got = {(r.label, r.split): (r.n, r.share, r.corpus_share, r.ratio) for r in split_label_balance(rows).collect()}
    assert got == {
        ("a", "train"): (3, 0.75, 0.8, 0.75 / 0.8),
        ("a", "test"): (1, 1.0, 0.8, 1 / 0.8),
        ("b", "train"): (1, 0.25, 0.2, 0.25 / 0.2),
        ("b", "test"): (0, 0.0, 0.2, 0.0),
    }
    empty = split_label_balance(rows.where("split = 'train'")).where("split = 'test'").collect()
    assert [(r.n, r.share, r.ratio) for r in empty] == [(0, None, None)] * 2
