"""Small hand-worked cases for labels, splits, scoring and training history."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from loomtext.operators import labels as lab
from loomtext.operators import review as rv
from loomtext.operators import scoring as sc
from loomtext.plans.splits import training_set


def _counts_frame(spark, counts: dict):
    rows = [(i, label) for label, n in counts.items() for i in range(n)]
    return spark.createDataFrame(
        [(k, label) for k, (_, label) in enumerate(rows)], "gid long, label string"
    )


def test_corrected_label_rule(spark):
    df = spark.createDataFrame(
        [(1, "a", "否", "b"), (2, "a", "是", "b"), (3, "a", None, "b"), (4, "a", "是", None), (5, "a", " 否", "b")],
        "gid long, assigned string, flag string, corrected string",
    )
    got = dict(rv.correct_labels(df).select("gid", "label").collect())
    assert got == {1: "a", 2: "b", 3: "b", 4: None, 5: "b"}


def test_index_weights_and_rare_labels(spark):
    df = _counts_frame(spark, {"z": 2, "b": 2, "a": 1, "q": 1})
    index = {r.label: r.label_id for r in lab.label_index(df).collect()}
    assert index == {"b": 0, "z": 1, "a": 2, "q": 3}
    weights = {r.label: r.weight for r in lab.class_weights(df).collect()}
    assert weights == {"b": 0.5, "z": 0.5, "a": 1.0, "q": 1.0}
    kept, removed = lab.drop_rare_labels(df, "label", 2)
    assert sorted({r.label for r in kept.collect()}) == ["b", "z"]
    assert sorted((r.label, r.n) for r in removed.collect()) == [("a", 1), ("q", 1)]


def test_labels_compare_exactly(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x "), (3, "X"), (4, None)], "gid long, label string")
    counts = {r.label: r.n for r in lab.label_counts(df).collect()}
    assert counts == {"x": 1, "x ": 1, "X": 1}
    assert lab.keep_labels(df, ["x", "x"]).count() == 1


def _split_sizes(spark, counts, cap=None, test_size=0.2):
    corpus = _counts_frame(spark, counts).withColumn("text", F.lit("t"))
    table = training_set(corpus, cap=cap, test_size=test_size)
    rows = table.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("batch_id").alias("batches")
    ).collect()
    got = {r.split: (r.n, r.batches) for r in rows}
    return got.get("train", (0, 0)), got.get("test", (0, 0))


@pytest.mark.parametrize(
    "counts,cap,test_size,train,test",
    [
        ({"big": 10136, "small": 6824}, 7000, 0.2, (10433, 652), (3391, 211)),
        (
            dict(zip("abcdefghijklmnopqr", [32, 11, 7, 7, 4, 4, 4, 4, 4, 4, 4, 3, 3, 3, 2, 2, 1, 1])),
            None,
            0.2,
            (90, 5),
            (10, 0),
        ),
        ({"a": 4, "b": 5}, None, 0.2, (8, 0), (1, 0)),
        ({"a": 100}, 10, 0.2, (0, 0), (10, 0)),
        ({"a": 90}, None, 0.7, (28, 1), (62, 3)),
    ],
    ids=["logged-run", "shipped-sample", "small-classes", "cap-below-test", "fraction-0.7"],
)
def test_split_and_batch_counts(spark, counts, cap, test_size, train, test):
    assert _split_sizes(spark, counts, cap, test_size) == (train, test)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "gid long, batch_id long, text string, target string, logits array<double>")


def test_softmax_and_top_class(spark):
    head = sc.Head(["x", "y"])
    df = _scored(spark, [(1, 0, "t", "x", [0.0, math.log(3)]), (2, 0, "t", "y", [1000.0, 1000.0]), (3, 0, "t", None, None)])
    probs = {r.gid: r.probs for r in sc.class_probabilities(df, head).collect()}
    assert probs[1] == pytest.approx([0.25, 0.75])
    assert probs[2] == pytest.approx([0.5, 0.5])
    assert probs[3] is None
    top = {r.gid: r.predicted_id for r in sc.top_class(df).collect()}
    assert top == {1: 1, 2: 0, 3: None}


def test_accuracy_loss_and_bad_cases(spark):
    head = sc.Head(["c0", "c1"])
    z = [0.0, math.log(3)]
    df = _scored(spark, [(1, 0, "t1", "c0", z), (2, 0, "t2", "c1", z)])
    predicted = sc.with_prediction(df, head)
    acc = sc.accuracy(predicted).collect()[0]
    assert (acc.n_rows, acc.hits, acc.accuracy, acc.n_bad) == (2, 1, 50.0, 1)
    loss = sc.batch_loss(df, head).collect()[0].loss
    assert loss == pytest.approx(0.836988, abs=1e-6)
    bad = sc.bad_cases(predicted).collect()
    assert [(b.gid, b.predicted, b.prob) for b in bad] == [(1, "c1", 0.75)]
    empty = sc.accuracy(predicted.limit(0)).collect()[0]
    assert empty.n_rows == 0 and empty.accuracy is None


def _history(spark, rows):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(r, s, e, b, l, a, t0 + dt.timedelta(seconds=i)) for i, (r, s, e, b, l, a) in enumerate(rows)],
        "run_id string, step long, epoch int, batch_id long, loss double, accuracy double, logged_at timestamp",
    )


def test_scorable_text(spark):
    from loomtext.functions.text import strip_ws

    df = spark.createDataFrame([(1, " ab "), (2, " abc "), (3, "　ab\t"), (4, None)], "gid long, text string")
    kept = df.where(F.length(strip_ws(F.col("text"))) >= 3).collect()
    assert [(r.gid, r.text) for r in kept] == [(2, " abc ")]


def test_logits_and_vectors_of_another_width(spark):
    head = sc.Head(["a", "b", "c"], weights=[[1.0, 2.0], [0.5, -1.0], [0.0, 0.0]], biases=[0.1, 0.2, 0.3])
    df = spark.createDataFrame([(1, [1.0, 1.0]), (2, None), (3, [2.0, -1.0])], "gid long, vector array<float>")
    logits = {r.gid: r.logits for r in sc.linear_logits(df, head).collect()}
    assert logits[2] is None
    assert logits[1] == pytest.approx([3.1, -0.3, 0.3])
    assert logits[3] == pytest.approx([0.1, 2.2, 0.3])
    for vector in ([1.0], [1.0, 2.0, 3.0]):
        with pytest.raises(Exception, match="components"):
            sc.linear_logits(spark.createDataFrame([(1, vector)], df.schema), head).collect()


def test_labels_are_encoded_without_shuffling_the_corpus(spark):
    rows = spark.createDataFrame([("a", "x"), ("b", "y"), ("a", "z")], "label string, text string")
    index = spark.createDataFrame([("a", 0), ("b", 1)], "label string, label_id int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = lab.encode_labels(rows, index)
        assert sorted((r.text, r.label_id) for r in encoded.collect()) == [("x", 0), ("y", 1), ("z", 0)]
        assert "SortMergeJoin" not in encoded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rewritten_vocabulary_is_read_again(spark, scratch):
    from loomtext.plans.text import tokenizer_tables

    folder = f"file://{scratch}"
    found = []
    for tokens in (["[PAD]", "[UNK]", "a"], ["[PAD]", "[UNK]", "b", "a"]):
        table = spark.createDataFrame(list(enumerate(tokens)), "token_id int, token string")
        table.coalesce(1).write.mode("overwrite").parquet(f"{folder}/vocab.parquet")
        found.append(tokenizer_tables(spark, folder, with_dictionary=False))
    assert found[0] is not found[1]
