"""Reports that jobs write beside their result."""

from __future__ import annotations

import os

from loomtext.plans import corpus
from loomtext.plans.review import prepare_training_corpus
from loomtext.sources.workbook import export_review_workbooks


def _headlines(spark, folder: str) -> None:
    rows = [(i, label, "text") for i, label in enumerate(["a", "a", "a", "b", None, "a ", "a "])]
    spark.createDataFrame(rows, "gid long, label string, text string").write.parquet(f"{folder}/headlines.parquet")


def _rows(spark, path: str) -> set[tuple]:
    return {tuple(r) for r in spark.read.parquet(path).collect()}


def test_removed_labels_are_listed(spark, scratch):
    _headlines(spark, scratch)
    kept = corpus.drop_rare_labels(spark, scratch, min_count=3, report_path=f"{scratch}/removed")
    assert sorted(r.gid for r in kept.collect()) == [0, 1, 2, 4]
    assert _rows(spark, f"{scratch}/removed") == {("b", 1), ("a ", 2)}


def test_nothing_removed_leaves_an_empty_list(spark, scratch):
    _headlines(spark, scratch)
    assert corpus.drop_rare_labels(spark, scratch, report_path=f"{scratch}/removed").count() == 7
    assert _rows(spark, f"{scratch}/removed") == set()


def test_rows_without_label_are_counted(spark, scratch):
    _headlines(spark, scratch)
    encoded = corpus.encode_labels(spark, scratch, report_path=f"{scratch}/set_aside")
    assert {(r.label, r.label_id) for r in encoded.collect()} == {("a", 0), ("a ", 1), ("b", 2)}
    assert _rows(spark, f"{scratch}/set_aside") == {(1,)}


def test_assigned_classes_are_counted(spark, scratch):
    # made up for the test: two workbooks of reviewed headlines
    rows = [
        ("one.xlsx", 1, 10, "d", "t1", "法治", "是", None),
        ("one.xlsx", 2, 11, "d", "t2", "法治", "否", "农业"),
        ("two.xlsx", 1, 12, "d", "t3", "数码", "是", None),
    ]
    cols = "file_name string, row_no long, gid long, ds string, title string, assigned string, flag string, corrected string"
    books, out = os.path.join(scratch, "books"), os.path.join(scratch, "out")
    export_review_workbooks(spark.createDataFrame(rows, cols), books)
    assert prepare_training_corpus(spark, books, out).count() == 3
    assert _rows(spark, f"{out}/assigned_classes") == {("法治", 2), ("数码", 1)}
