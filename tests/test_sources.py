"""Round trips through CSV, vocabulary files and review workbooks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loomtext.plans.splits import build_training_set
from loomtext.sources.csv import read_labeled_csv, write_table_csv
from loomtext.sources.text_files import read_vocab, write_lines
from loomtext.sources.workbook import (
    REVIEW_COLUMNS,
    REVIEW_HEADER,
    REVIEW_SHEET,
    export_review_workbooks,
    parse_review_workbook,
    read_review_workbooks,
    workbook_bytes,
)

# made up for the test: texts with the traits that break naive CSV handling
TRICKY = [
    (1, "a", 'say "hi", ok'),
    (2, "b", "line one\nline two"),
    (3, " c ", "  outer spaces\t"),
    (4, "标签", "中文，全角！😀 [SEP] &amp;"),
    (5, "e", ""),
    (6, None, None),
    (7, "g", "\r\n　"),
    (8, "h", "_x0041_ literal"),
]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, "gid long, label string, text string").repartition(3)
    path = os.path.join(scratch, "corpus")
    write_table_csv(df, path)
    back = read_labeled_csv(spark, path)
    assert sorted(back.collect(), key=lambda r: r.gid) == sorted(df.collect(), key=lambda r: r.gid)


def test_many_tasks_read_one_file_with_line_breaks(spark, scratch):
    # made up for the test: line breaks, quotes and empty lines around the places where the file is cut
    texts = ['plain', 'two\nlines', '"', 'a "b"\n\n"c",\r\nd', "", None, "x\n" * 40, " ends in \r"]
    rows = [(i, "l,1" if i % 3 else None, texts[i * i % 8 if i % 5 else i % 8]) for i in range(3000)]
    rows[1500] = (1500, "long", 'line "q"\n' * 3000)  # longer than several parts
    df = spark.createDataFrame(rows, "gid long, label string, text string").coalesce(1)
    path = os.path.join(scratch, "corpus")
    write_table_csv(df, path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        back = read_labeled_csv(spark, path, split_from_bytes=5000).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, back), key=lambda r: r[0]) == rows


def test_vocab_file_round_trip(spark, scratch):
    vocab = spark.createDataFrame([(i, t) for i, t in enumerate(["[PAD]", "[UNK]", "a", "中", "##x"])], "token_id int, token string")
    path = os.path.join(scratch, "vocab")
    write_lines(vocab, "token", "token_id", path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.read().endswith("##x\n")
    assert sorted(read_vocab(spark, path).collect()) == sorted(vocab.collect())


def _review_rows():
    # made up for the test: review rows with sparse cells and tricky strings
    return [
        ("w1.xlsx", 1, 10, "20260101", 'title "one", two', "法治", "否", None),
        ("w1.xlsx", 2, 11, "20260102", "标题\n二", "数码", "是 ", "农业"),
        ("w1.xlsx", 3, 12, None, "\x0b control _x0041_", None, None, None),
        ("w2.xlsx", 1, 13, "20260103", "  spaced  ", "环保", "不确定", "公益"),
    ]


def test_workbook_round_trip(spark, scratch):
    cols = "file_name string, row_no long, gid long, ds string, title string, assigned string, flag string, corrected string"
    df = spark.createDataFrame(_review_rows(), cols)
    folder = os.path.join(scratch, "books")
    assert export_review_workbooks(df, folder) == 2
    back = read_review_workbooks(spark, folder)
    assert sorted(back.collect()) == sorted(df.collect())


def test_sheet_is_chosen_by_name_and_inline_strings_read(spark):
    data = workbook_bytes(REVIEW_SHEET, REVIEW_HEADER, [[1, "d", "t", "a", "否", None]])
    rows = parse_review_workbook("x.xlsx", data)
    assert rows.iloc[0]["title"] == "t" and rows.iloc[0]["corrected"] is None
    import io
    import zipfile

    # Rebuild the workbook with a second sheet listed first and inline strings.
    src = zipfile.ZipFile(io.BytesIO(data))
    parts = {n: src.read(n) for n in src.namelist()}
    book = parts["xl/workbook.xml"].decode()
    book = book.replace("<sheets>", '<sheets><sheet name="other" sheetId="2" r:id="rId9"/>')
    parts["xl/workbook.xml"] = book.encode()
    sheet = parts["xl/worksheets/sheet1.xml"].decode()
    sheet = sheet.replace('<c r="C2" t="s"><v>', '<c r="C2" t="inlineStr"><is><t>inline</t></is><v>')
    parts["xl/worksheets/sheet1.xml"] = sheet.encode()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for n, b in parts.items():
            zf.writestr(n, b)
    rows = parse_review_workbook("x.xlsx", buf.getvalue())
    assert list(rows["title"]) == ["inline"]
    assert list(rows.columns)[2:] == ["gid", *REVIEW_COLUMNS[1:]]


def test_corrected_corpus_columns(spark):
    from loomtext.plans.review import training_corpus

    cols = "file_name string, row_no long, gid long, ds string, title string, assigned string, flag string, corrected string"
    df = spark.createDataFrame(_review_rows(), cols)
    got = sorted(tuple(r) for r in training_corpus(df).collect())
    assert got[0] == (10, "法治", 'title "one", two')
    assert got[1] == (11, "农业", "标题\n二")
    assert [c for c in training_corpus(df).columns] == ["gid", "label", "text"]
    assert training_corpus(df).where(F.col("label").isNull()).count() == 1


def test_named_sheet_with_header_map(spark, scratch):
    from loomtext.sources.workbook import CLASS_LIST_HEADER, CLASS_LIST_SCHEMA, CLASS_LIST_SHEET, read_workbook_sheet

    # made up for the test: a class list with a repeat, a padded name and an empty cell
    names = ["公益", "物流", "公益", "装修 ", None, "航海"]
    data = workbook_bytes(CLASS_LIST_SHEET, ["所有分类"], [[n] for n in names])
    os.makedirs(f"{scratch}/lists")
    with open(f"{scratch}/lists/classes.xlsx", "wb") as fh:
        fh.write(data)
    got = read_workbook_sheet(spark, f"{scratch}/lists", CLASS_LIST_SHEET, CLASS_LIST_SCHEMA, CLASS_LIST_HEADER)
    rows = sorted((r.row_no, r.label) for r in got.collect())
    assert rows == [(1, "公益"), (2, "物流"), (3, "公益"), (4, "装修 "), (6, "航海")]


def test_file_uris_become_plain_paths():
    import pytest

    from loomtext.sources.workbook import local_path

    assert local_path("file:/a/b") == "/a/b"
    assert local_path("file:///a/b") == "/a/b"
    assert local_path("/a/b") == "/a/b"
    with pytest.raises(ValueError):
        local_path("hdfs://cluster/a")


def test_training_set_comes_with_a_report(spark, scratch):
    rows = [(i, label, "text") for i, label in enumerate(["a", "a", "a", "b", None, "a ", "a "])]
    path, report = os.path.join(scratch, "corpus"), os.path.join(scratch, "report")
    write_table_csv(spark.createDataFrame(rows, "gid long, label string, text string"), path)
    table = build_training_set(spark, path, min_count=2, report_path=report)
    assert table.count() == 5
    labels = {tuple(r) for r in spark.read.parquet(f"{report}/labels").collect()}
    assert labels == {("a", 3, "kept"), ("a ", 2, "kept"), ("b", 1, "removed"), (None, 1, "set_aside")}
    shape = {tuple(r) for r in spark.read.parquet(f"{report}/shape").collect()}
    assert shape == {("before", 7, 3, 3), ("after", 6, 3, 2)}
