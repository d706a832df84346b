"""Language identification with string kernels.

Two texts are similar when they share many short byte sequences: the blended
spectrum kernel counts the n-grams of 1 to 4 bytes present in both, normalised
by how many each has.  A Nyström map on landmark texts turns the kernel into a
short vector, on which one kernel ridge regression per language is fitted.

The kernel is a product of presence vectors, so landmarks and regressions fold
into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import collect_bounded, read_table
from .common import fold_of, map_arrow
from .text_hash import text_blocks

DIMENSIONS = 1 << 15
# Texts per language that the model is fitted on: those whose ids hash lowest.
TEXTS_PER_LANGUAGE = 300
MAX_TRAINING_TEXTS = 60_000
LANDMARKS = 400
RIDGE = 0.1
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[*range(65), *range(91, 97), *range(123, 128)]] = 32  # all but letters are gaps between words


def presence(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Blocks of (first row, end row, 0/1 matrix): which hashed n-grams each text has."""
    for first, end, data, offsets in text_blocks(texts, 1 << 18):
        codes = _FOLD[data]
        grams = [codes]
        for n in (1, 2, 3):
            grams.append(grams[-1][:-1] * np.uint32(0x01000193) ^ codes[n:] if len(codes) > n else codes[:0])
        hashed = [((g * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32) for g in grams]
        for low in range(first, end, 64):
            high = min(end, low + 64)
            block = np.zeros((high - low, DIMENSIONS), np.float32)
            for row in range(low, high):
                a, b = offsets[row - first], offsets[row - first + 1]
                for n, gram in enumerate(hashed):
                    block[row - low, gram[a : max(a, b - n)]] = 1
            yield low, high, block


def _kernel_rows(block: np.ndarray) -> np.ndarray:
    return block / np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1))


def packed_presence(texts: pa.Array) -> list[bytes]:
    """The n-grams of each text as a bit map of fixed size."""
    return [row.tobytes() for _, _, block in presence(texts) for row in np.packbits(block.astype(bool), axis=1)]


def _opened(texts: list[bytes]) -> np.ndarray:
    bits = np.frombuffer(b"".join(texts), np.uint8).reshape(len(texts), -1)
    return _kernel_rows(np.unpackbits(bits, axis=1).astype(np.float32))


def fit_languages(texts: list[bytes], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages and the scoring matrix: n-gram presence times matrix gives a value per language.

    Texts are given as bit maps of their n-grams.
    """
    names = sorted(set(languages))
    if not names:
        return [], np.zeros((DIMENSIONS, 0), np.float32)
    landmarks = np.unique(np.linspace(0, len(texts) - 1, min(LANDMARKS, len(texts))).astype(int))
    anchor = _opened([texts[i] for i in landmarks])
    to_anchors = np.concatenate([_opened(texts[i : i + 500]) @ anchor.T for i in range(0, len(texts), 500)]).astype(float)
    values, vectors = np.linalg.eigh((anchor @ anchor.T).astype(float))
    kept = values > 1e-4 * values.max()
    nystrom = vectors[:, kept] / np.sqrt(values[kept])
    x = to_anchors @ nystrom
    targets = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    weights = np.linalg.solve(x.T @ x + RIDGE * np.eye(x.shape[1]), x.T @ targets)
    return names, (anchor.T @ (nystrom @ weights)).astype(np.float32)


def identify(
    docs: DataFrame,
    folds: int = 3,
    held_out_fold: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Predict the language of every text.

    Columns: doc_id, held_out, lang_pred, score (0 to 1).  The model learns
    from documents outside the held-out fold that have an id, a language and a
    letter in their text: up to 300 per language, and fewer of each where there
    are so many languages that these would pass 60,000.  A null text and one without a letter are ``und``
    with score 0, and so is everything when there is nothing to learn from.
    Rows that repeat an id each get a row.
    """
    typed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    held_out = fold_of("doc_id", folds) == held_out_fold
    usable = typed.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & ~held_out)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= TEXTS_PER_LANGUAGE)
    chosen = chosen.orderBy("nth", "lang").limit(MAX_TRAINING_TEXTS).groupBy("doc_id", "lang").agg(F.min("nth").alias("nth"))
    sample = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).where(F.col("text").rlike(r"\p{L}"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array(packed_presence(batch.column(2)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bits], ["nth", "lang", "grams"])

    described = map_arrow(sample.select("nth", "lang", "text"), features, "nth int, lang string, grams binary")
    rows = collect_bounded(described.dropDuplicates(["nth", "lang"]), MAX_TRAINING_TEXTS, "the sample of texts with a known language")
    rows = sorted(rows, key=lambda r: (r["nth"], r["lang"]))
    names, matrix = fit_languages([r["grams"] for r in rows], [r["lang"] for r in rows])
    shipped = docs.sparkSession.sparkContext.broadcast(matrix)  # one column per language

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.full(batch.num_rows, UNKNOWN, object)
            scores = np.zeros(batch.num_rows)
            has_letter = np.array([any(map(str.isalpha, t or "")) for t in batch.column(1).to_pylist()], bool)
            for first, end, block in presence(batch.column(1)) if names else ():
                values = (block @ shipped.value) / np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1))
                shares = np.clip((values + 1) / 2, 1e-6, None)
                shares /= shares.sum(axis=1, keepdims=True)
                best = shares.argmax(axis=1)
                languages[first:end] = np.array(names, object)[best]
                scores[first:end] = shares[np.arange(end - first), best]
            languages[~has_letter] = UNKNOWN
            scores[~has_letter] = 0
            columns = [batch.column(0), pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    predicted = map_arrow(typed.select("doc_id", "text"), work, "doc_id long, lang_pred string, score double")
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from those outside the held-out fold."""
    return identify(read_table(spark, tables_dir, "documents"))
