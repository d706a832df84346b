"""Held-out accuracy of the fitted and trained classifiers, and the encoder's output."""

from __future__ import annotations

import os

import pytest
from loomtext.plans import model as jobs

from .conftest import data_root


@pytest.fixture(scope="module")
def mid_tables():
    return os.path.join(data_root(), "sf0.01")


def _shares(rows):
    hits = sum(1 for r in rows if r.predicted == r.label) / len(rows)
    labels = [r.label for r in rows]
    majority = max(labels.count(x) for x in set(labels)) / len(rows)
    return hits, majority


def test_fit_classifier_beats_the_majority(spark, mid_tables):
    rows = jobs.fit_classifier(spark, mid_tables).collect()
    hits, majority = _shares(rows)
    assert hits >= 0.85 and hits >= majority + 0.20
    again = jobs.fit_classifier(spark, mid_tables).collect()
    assert sorted((r.gid, r.predicted) for r in rows) == sorted((r.gid, r.predicted) for r in again)


def test_text_classifier_beats_twice_the_majority(spark, mid_tables):
    rows = jobs.fit_text_classifier(spark, mid_tables).collect()
    hits, majority = _shares(rows)
    assert hits >= 2 * majority


def test_class_weighted_fit(spark, mid_tables):
    rows = jobs.fit_classifier(spark, mid_tables, weighted=True).collect()
    hits, majority = _shares(rows)
    assert hits >= 0.85 and hits >= majority + 0.20
    assert all(0.0 < r.prob <= 1.0 for r in rows)
