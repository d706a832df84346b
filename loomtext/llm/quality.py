"""Text quality by a regularised quadratic discriminant over text statistics.

Each document is described by a few transformed statistics: shares of kinds of
characters, word lengths, and how much its words repeat.  Good and bad
documents get a normal distribution each, whose covariance is shrunk towards
its diagonal.  The score follows from the difference of the two log densities;
the Mahalanobis distances in it use Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .common import fold_of, map_arrow
from .text_hash import text_blocks, word_hashes

# Labelled rows that the model is fitted on; with more, those whose id hashes lowest.
MAX_LABELLED = 50_000
THRESHOLD = 0.7
SHRINKAGE = 0.1

_KINDS = ("upper", "lower", "digit", "space", "line", "stop", "mark", "wide")
_KIND_OF = np.zeros((256, len(_KINDS)))
for _byte in range(256):
    _char = chr(_byte)
    _kind = (
        "wide" if _byte > 127 else "upper" if _char.isupper() else "lower" if _char.islower() else "digit" if _char.isdigit()
        else "line" if _char in "\n\r" else "space" if _char.isspace() else "stop" if _char in ".," else "mark"
    )
    _KIND_OF[_byte, _KINDS.index(_kind)] = 1
N_STATISTICS = len(_KINDS) + 7


def _logit(share: np.ndarray) -> np.ndarray:
    return np.log((share + 1e-3) / (1 - share + 1e-3))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts give the same row."""
    out = np.zeros((len(texts), N_STATISTICS))
    for first, end, data, offsets in text_blocks(texts):
        words, word_offsets = word_hashes(data, offsets)
        pairs = words[1:] * np.uint64(3) + words[:-1]
        for i in range(end - first):
            chars = np.bincount(data[offsets[i] : offsets[i + 1]], minlength=256)
            n = max(1, int(chars.sum()))
            a, b = word_offsets[i], word_offsets[i + 1]
            count = max(1, b - a)
            _, repeats = np.unique(words[a:b], return_counts=True)
            distinct_pairs = len(np.unique(pairs[a : b - 1])) if b - a > 1 else 0
            used = chars[chars > 0] / n
            kinds = chars @ _KIND_OF
            out[first + i] = [
                *_logit(kinds / n),
                np.log1p(n),
                np.log1p(n / count),
                _logit(kinds[0] / max(1, kinds[0] + kinds[1])),
                _logit(repeats.max(initial=0) / count),
                np.log1p(len(repeats)) - 0.75 * np.log1p(count),  # distinct words, allowing for length
                _logit(distinct_pairs / count),
                -(used * np.log(used)).sum(),
            ]
    return out


@dataclass
class QualityModel:
    """Class means, inverse Cholesky factors and a calibration of the log-density difference."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray
    log_determinants: np.ndarray
    calibration: tuple[float, float]

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density under the good class less that under the bad class, per statistic."""
        z = (x - self.centre) / self.scale
        densities = [
            -0.5 * (((z - mean) @ inverse.T) ** 2).sum(axis=1) - 0.5 * determinant
            for mean, inverse, determinant in zip(self.means, self.inverse_factors, self.log_determinants, strict=True)
        ]
        return (densities[1] - densities[0]) / x.shape[1]

    def score(self, x: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return 1 / (1 + np.exp(-np.clip(slope * np.arcsinh(self.difference(x)) + intercept, -50, 50)))


def fit_model(x: np.ndarray, good: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on rows of statistics and whether each is good.

    A class with no row keeps the mean and spread of all rows, so a model can
    always be made; it then scores by the share of good rows alone.
    """
    dims = x.shape[1]
    centre = x.mean(axis=0) if len(x) else np.zeros(dims)
    scale = x.std(axis=0) + 1e-6 if len(x) else np.ones(dims)
    z = (x - centre) / scale
    means, inverses, determinants = [], [], []
    for rows in (z[~good], z[good]):
        rows = rows if len(rows) else z
        mean = rows.mean(axis=0) if len(rows) else np.zeros(dims)
        spread = np.cov(rows.T, bias=True) if len(rows) > 1 else np.eye(dims)
        shrunk = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 1e-2 * np.eye(dims)
        factor = np.linalg.cholesky(shrunk)
        means.append(mean)
        inverses.append(np.linalg.inv(factor))
        determinants.append(2 * np.log(np.diag(factor)).sum())
    model = QualityModel(centre, scale, np.array(means), np.array(inverses), np.array(determinants), (1.0, 0.0))
    share = (good.sum() + 1) / (len(good) + 2)
    if good.all() or not good.any():
        model.calibration = (0.0, float(np.log(share / (1 - share))))
    else:
        model.calibration = _calibrate(np.arcsinh(model.difference(x)), good)
    return model


def _calibrate(value: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic regression on one value."""
    design = np.stack([value, np.ones_like(value)], axis=1)
    weights = np.zeros(2)
    penalty = np.array([1e-2, 1e-6]) * len(value) / 100
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -50, 50)))
        gradient = design.T @ (p - good) + penalty * weights
        curvature = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(max(weights[0], 0.0)), float(weights[1])


def _array_of(x: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, x.size + 1, N_STATISTICS, dtype=np.int32), pa.array(x.ravel()))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit a model on the documents that ``labels`` (doc_id, quality 0 or 1) marks.

    Null labels and ids labelled both ways are left out.
    """
    known = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("_labelled"))
        .agg(F.min("quality").alias("_quality"), F.max("quality").alias("_highest"))
        .where("_quality = _highest")
        .orderBy(F.xxhash64("_labelled"), "_labelled")
        .limit(MAX_LABELLED)
        .select("_labelled", "_quality")
    )
    marked = docs.join(F.broadcast(known), F.col(id_col) == F.col("_labelled")).select("_labelled", "_quality", text_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(0), batch.column(1).cast(pa.int32()), _array_of(text_statistics(batch.column(2)))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "quality", "statistics"])

    described = map_arrow(marked, describe, "id long, quality int, statistics array<double>")
    rows = described.orderBy(F.xxhash64("id"), "id", "statistics").limit(MAX_LABELLED).collect()
    x = np.array([r["statistics"] for r in rows]).reshape(-1, N_STATISTICS)
    return fit_model(x, np.array([r["quality"] == 1 for r in rows], bool))


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 4,
    held_out_fold: int = 2,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every document between 0 and 1; higher means good text is likelier.

    Columns: doc_id, held_out, score, predicted (1 from ``threshold`` on).
    Labels of the held-out fold are not learned from.  Null and empty texts
    are scored alike, rows that repeat an id each get a row, and without labels
    all scores are equal.
    """
    model = learn_quality(docs, labels.where(fold_of("doc_id", folds) != held_out_fold), id_col, text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = map_arrow(docs.select(F.col(id_col).cast("long"), text_col), work, "doc_id long, score double")
    held_out = (fold_of("doc_id", folds) == held_out_fold).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, all columns kept."""
    model = learn_quality(docs, labels, text_col=text_col)
    place = docs.columns.index(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_statistics(batch.column(place))) >= threshold))

    return map_arrow(docs, work, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of all documents, learning from the labelled ones outside the held-out fold."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
