"""Physical plans: scans are pruned, ranks never put a class in one task, no per-row Python."""

from __future__ import annotations

import contextlib
import io
import re

from loomtext.plans import corpus, scoring, splits, text


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = plan_of(corpus.keep_labels(spark, tables))
    assert re.search(r"PushedFilters: \[[^\]]*In\(label", plan)
    plan = plan_of(splits.stratified_split(spark, tables))
    for schema in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan):
        assert "text" not in schema


def _windows(plan: str) -> list[tuple[str, str]]:
    """(input columns, partition spec) of every Window operator in a formatted plan."""
    found = []
    for block in re.findall(r"\(\d+\) Window\n(.*?)(?:\n\n|\Z)", plan, re.S):
        inputs = re.search(r"Input \[\d+\]: \[(.*)\]", block).group(1)
        args = re.search(r"Arguments: (.*)", block).group(1)
        partition = re.findall(r"\], \[([^\]]*)\], \[", args + ", [")
        found.append((inputs, partition[0] if partition else ""))
    return found


def test_split_windows_are_partitioned_by_bucket(spark, tables):
    for df in (splits.stratified_split(spark, tables), splits.cap_per_label(spark, tables)):
        windows = _windows(plan_of(df))
        assert windows
        for inputs, partition in windows:
            if "_in_bucket" in inputs:
                continue  # the per-(group, bucket) count table
            assert "_bucket" in partition, (inputs, partition)


def test_shuffles_and_batches_rank_without_windows_over_rows(spark, tables):
    for df in (splits.seeded_shuffle(spark, tables), splits.assign_batches(spark, tables)):
        plan = plan_of(df)
        assert not _windows(plan)
        assert "Sort" not in plan.replace("SortMergeJoin", "")


def test_counts_are_partially_aggregated(spark, tables):
    plan = plan_of(corpus.label_counts(spark, tables))
    assert "partial_count" in plan


def test_no_row_at_a_time_python(spark, tables):
    for df in (
        corpus.validate_corpus(spark, tables),
        splits.class_split_report(spark, tables),
        scoring.predict_labels(spark, tables),
        scoring.evaluate_test_split(spark, tables),
        text.tokenize_text(spark, tables),
        text.encode_corpus(spark, tables),
    ):
        assert "BatchEvalPython" not in plan_of(df)


def test_tokenizer_runs_on_arrow_batches(spark, tables):
    assert "ArrowEvalPython" in plan_of(text.tokenize_text(spark, tables))
