"""Every job that has an audit statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from loomtext.plans import corpus, history, model, review, scoring, splits, text

from .oracle import assert_matches

JOBS = [
    (corpus, "label_counts"),
    (corpus, "label_index"),
    (corpus, "class_weights"),
    (corpus, "label_dictionary"),
    (corpus, "drop_rare_labels"),
    (corpus, "keep_labels"),
    (corpus, "encode_labels"),
    (corpus, "profile_corpus"),
    (corpus, "conflicting_labels"),
    (corpus, "unlisted_labels"),
    (corpus, "validate_corpus"),
    (corpus, "preview"),
    (splits, "stratified_split"),
    (splits, "holdout"),
    (splits, "seeded_shuffle"),
    (splits, "assign_batches"),
    (splits, "cap_per_label"),
    (splits, "split_summary"),
    (splits, "class_split_report"),
    (text, "lowercase_text"),
    (text, "split_special_tokens"),
    (text, "filter_scorable"),
    (text, "tokens_to_ids"),
    (text, "encode_fixed_length"),
    (text, "char_fallback"),
    (scoring, "top_class"),
    (scoring, "decode_labels"),
    (scoring, "accuracy"),
    (scoring, "bad_cases"),
    (scoring, "batch_loss"),
    (scoring, "weighted_batch_loss"),
    (scoring, "confusion_counts"),
    (scoring, "per_class_recall"),
    (scoring, "class_probabilities"),
    (scoring, "evaluate_test_split"),
    (scoring, "linear_logits"),
    (scoring, "predict_labels"),
    (history, "latest_history"),
    (history, "loss_report"),
    (history, "best_checkpoints"),
    (history, "run_summary"),
    (review, "review_error_rates"),
    (review, "correction_changes"),
    (review, "export_class_list"),
    (review, "workbook_error_rates"),
    (review, "review_rereviews"),
    (review, "refresh_corpus"),
    (splits, "split_label_balance"),
    (corpus, "text_label_conflicts"),
    (model, "train_step"),
    (model, "checkpoint_round_trip"),
    (model, "encoder_vectors_report"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, tables, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_matches(getattr(module, name)(spark, tables), tables, sql)


@pytest.mark.parametrize(
    "module,name",
    [(corpus, "validate_corpus"), (splits, "stratified_split"), (splits, "cap_per_label"), (text, "lowercase_text"),
     (scoring, "evaluate_test_split"), (history, "run_summary"), (review, "correction_changes"), (review, "refresh_corpus"),
     (splits, "split_label_balance")],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_job_matches_sql_on_odd_rows(spark, odd_tables, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_matches(getattr(module, name)(spark, odd_tables), odd_tables, sql)
