"""Document likelihoods under an interpolated modified Kneser-Ney bigram model.

Spark counts the corpus in two passes.  Tasks count what they read before
anything is shuffled, and send blocks of sorted arrays: first of word hashes,
which give every word a number, then of pairs of word numbers.  Both are split
into slices by hash, one task per slice merges the blocks, and the merged
arrays are saved in the shared folder.  Workers map these files into memory and
look words and pairs up by binary search, so a model may be much larger than a
worker's memory.

Nothing is pruned: pairs seen once count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, new_work_path, read_table, ship_package
from .array_store import joined, merge_counts, open_array, runs_of, save_array, slice_of
from .common import fold_of, map_arrow
from .text_hash import text_blocks, word_hashes

END = np.uint64(0x5DEECE66D1CE4E5B)  # the hash that stands for the end of a text
TOKENS_PER_FLUSH = 4_000_000
_LARGE = 255


def _token_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, token hashes, offsets) of blocks of texts, each text closed by ``END``."""
    for first, end, data, offsets in text_blocks(texts):
        words, starts = word_hashes(data, offsets)
        yield first, end, np.insert(words, starts[1:], END), starts + np.arange(len(starts))


@dataclass
class Slices:
    """Where the slices of the vocabulary lie; word numbers run through them in hash order."""

    folder: str
    count: int
    first_word: np.ndarray  # of every slice, and the number of words at the end

    @property
    def words(self) -> int:
        return int(self.first_word[-1])

    def slice_of(self, hashes: np.ndarray) -> np.ndarray:
        return slice_of(hashes, self.count)


class Reader:
    """A worker's view of the saved arrays."""

    def __init__(self, slices: Slices):
        self.slices = slices
        self._arrays: dict[str, np.ndarray] = {}

    def array(self, name: str, dtype: str) -> np.ndarray:
        if name not in self._arrays:
            self._arrays[name] = open_array(self.slices.folder, name, dtype)
        return self._arrays[name]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of every token; unknown ones get the number of words."""
        distinct, where = np.unique(hashes, return_inverse=True)
        found = np.full(len(distinct), self.slices.words, np.int64)
        for s, start, stop in runs_of(self.slices.slice_of(distinct)):
            keys, wanted = self.array(f"word-{s}", "<u8"), distinct[start:stop]
            if len(keys):
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found[start:stop] = np.where(keys[at] == wanted, at + self.slices.first_word[s], self.slices.words)
        return found[where]

    def per_word(self, name: str, dtype: str, numbers: np.ndarray) -> np.ndarray:
        """A value saved for every word; 0 for unknown ones."""
        distinct, where = np.unique(numbers, return_inverse=True)
        found = np.zeros(len(distinct), np.int64)
        home = np.searchsorted(self.slices.first_word, distinct, "right") - 1
        for s, start, stop in runs_of(home):
            if s < self.slices.count:
                found[start:stop] = self.array(f"{name}-{s}", dtype)[distinct[start:stop] - self.slices.first_word[s]]
        return found[where]

    def pair_counts(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """How often each pair of known or unknown words was seen."""
        order = np.argsort(before, kind="stable")
        home = np.searchsorted(self.slices.first_word, before[order], "right") - 1
        found = np.zeros(len(before), np.int64)
        for s, start, stop in runs_of(home):
            if s >= self.slices.count:
                continue
            rows = order[start:stop]
            offsets, seconds = self.array(f"row-{s}", "<i8"), self.array(f"second-{s}", "<u4")
            context = before[rows] - self.slices.first_word[s]
            low, high, wanted = offsets[context], offsets[context + 1], after[rows]
            last = high.copy()
            while (open_ := low < high).any():  # one binary search for all pairs, each within its context
                middle = (low + high) >> 1
                smaller = open_ & (seconds[np.minimum(middle, len(seconds) - 1)] < wanted)
                low, high = np.where(smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
            at = np.minimum(low, len(seconds) - 1)
            hit = (low < last) & (seconds[at] == wanted)
            counts = np.where(hit, self.array(f"times-{s}", "u1")[at], 0).astype(np.int64)
            large = np.flatnonzero(counts == _LARGE)
            if len(large):
                places = np.searchsorted(self.array(f"large-{s}", "<i8"), at[large])
                counts[large] = self.array(f"large_times-{s}", "<i8")[places]
            found[rows] = counts
        return found


_readers: dict[str, Reader] = {}


def _reader(slices: Slices) -> Reader:
    if slices.folder not in _readers:
        _readers.clear()
        _readers[slices.folder] = Reader(slices)
    return _readers[slices.folder]


def _count_words(texts: DataFrame, folder: str, slices: int) -> tuple[Slices, int]:
    """Save the distinct words and their counts; returns the slices and the number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, _, tokens, _ in _token_blocks(batch.column(0)):
                held.append(tokens)
                if sum(map(len, held)) > TOKENS_PER_FLUSH:
                    yield flush(held)
                    held = []
        if held:
            yield flush(held)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        runs = list(runs_of(slice_of(keys, slices)))
        columns = [
            pa.array([s for s, _, _ in runs], pa.int32()),
            pa.array([keys[a:b].tobytes() for _, a, b in runs], pa.binary()),
            pa.array([counts[a:b].astype("<u4").tobytes() for _, a, b in runs], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["slice", "words", "times"])

    def merge(table: pa.Table) -> pa.Table:
        s = table.column("slice")[0].as_py()
        words, times = merge_counts(joined(table, "words", "<u8"), joined(table, "times", "<u4").astype(np.int64))
        save_array(folder, f"word-{s}", words)
        save_array(folder, f"seen-{s}", times.astype("<i8"))
        return pa.table({"slice": pa.array([s], pa.int32()), "words": [len(words)], "tokens": [int(times.sum())]})

    counted = map_arrow(texts, count, "slice int, words binary, times binary")
    merged = counted.groupBy("slice").applyInArrow(merge, "slice int, words long, tokens long").collect()
    sizes = np.zeros(slices, np.int64)
    for row in merged:
        sizes[row["slice"]] = row["words"]
    return Slices(folder, slices, np.concatenate([[0], np.cumsum(sizes)])), sum(r["tokens"] for r in merged)


def _histogram(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _count_pairs(texts: DataFrame, slices: Slices) -> DataFrame:
    """Save the pairs of every context; returns histograms and how many contexts each word follows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held = _reader(slices), []
        for batch in batches:
            for _, _, tokens, offsets in _token_blocks(batch.column(0)):
                after = reader.numbers(tokens).astype(np.uint64)
                before = np.roll(after, 1)
                before[offsets[:-1]] = after[-1]  # a text begins where another ended
                held.append(before << np.uint64(32) | after)
                if sum(map(len, held)) > TOKENS_PER_FLUSH:
                    yield flush(held)
                    held = []
        if held:
            yield flush(held)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        before = (pairs >> np.uint64(32)).astype(np.int64)
        runs = list(runs_of(np.searchsorted(slices.first_word, before, "right") - 1))
        steps = [np.diff(before[a:b], prepend=slices.first_word[s]).astype("<u4") for s, a, b in runs]  # small numbers compress
        columns = [
            pa.array([s for s, _, _ in runs], pa.int32()),
            pa.array([x.tobytes() for x in steps], pa.binary()),
            pa.array([pairs[a:b].astype("<u4").tobytes() for _, a, b in runs], pa.binary()),
            pa.array([counts[a:b].astype("<u4").tobytes() for _, a, b in runs], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["slice", "steps", "seconds", "times"])

    def merge(table: pa.Table) -> pa.Table:
        s = table.column("slice")[0].as_py()
        contexts = [np.cumsum(np.frombuffer(x.as_buffer(), "<u4"), dtype=np.uint64) for x in table.column("steps")]
        pairs = np.concatenate(contexts) << np.uint64(32) | joined(table, "seconds", "<u4")
        pairs, times = merge_counts(pairs, joined(table, "times", "<u4").astype(np.int64))
        context, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype("<u4")
        words = int(slices.first_word[s + 1] - slices.first_word[s])
        save_array(slices.folder, f"row-{s}", np.searchsorted(context, np.arange(words + 1)).astype("<i8"))
        save_array(slices.folder, f"second-{s}", second)
        save_array(slices.folder, f"times-{s}", np.minimum(times, _LARGE).astype("u1"))
        large = np.flatnonzero(times >= _LARGE)
        save_array(slices.folder, f"large-{s}", large.astype("<i8"))
        save_array(slices.folder, f"large_times-{s}", times[large].astype("<i8"))
        for name, chosen in (("one", times == 1), ("two", times == 2), ("more", times > 2)):
            save_array(slices.folder, f"{name}-{s}", np.bincount(context[chosen], minlength=words).astype("<u4"))
        follows, contexts_of = np.unique(second, return_counts=True)
        runs = list(runs_of(np.searchsorted(slices.first_word, follows, "right") - 1))
        return pa.table(
            {
                "slice": pa.array([r[0] for r in runs], pa.int32()),
                "words": pa.array([follows[a:b].tobytes() for _, a, b in runs], pa.binary()),
                "contexts": pa.array([contexts_of[a:b].astype("<u4").tobytes() for _, a, b in runs], pa.binary()),
                "histogram": [_histogram(times) if i == 0 else [0, 0, 0, 0] for i in range(len(runs))],
            }
        )

    counted = map_arrow(texts, count, "slice int, steps binary, seconds binary, times binary")
    merged = counted.groupBy("slice").applyInArrow(merge, "slice int, words binary, contexts binary, histogram array<long>")
    return materialize(merged, "pair_contexts")


def _count_contexts(pairs: DataFrame, slices: Slices) -> tuple[list[int], int]:
    """Save in how many contexts each word was seen; returns their histogram and sum."""

    def merge(table: pa.Table) -> pa.Table:
        s = table.column("slice")[0].as_py()
        words = joined(table, "words", "<u4").astype(np.int64) - slices.first_word[s]
        size = int(slices.first_word[s + 1] - slices.first_word[s])
        contexts = np.bincount(words, weights=joined(table, "contexts", "<u4"), minlength=size).astype("<i8")
        save_array(slices.folder, f"contexts-{s}", contexts)
        return pa.table({"histogram": [_histogram(contexts)], "pairs": [int(contexts.sum())]})

    blocks = pairs.select("slice", "words", "contexts")
    rows = blocks.groupBy("slice").applyInArrow(merge, "histogram array<long>, pairs long").collect()
    return [sum(r["histogram"][i] for r in rows) for i in range(4)], sum(r["pairs"] for r in rows)


def discounts(histogram: list[int]) -> np.ndarray:
    """The discount of counts 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    Corpora too small to tell get half a count per count, which keeps every
    probability positive.
    """
    n1, n2, n3, n4 = histogram
    found = np.array([0.5, 1.0, 1.5])
    if min(histogram) > 0:
        y = n1 / (n1 + 2 * n2)
        estimate = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
        found = np.where((estimate > 0) & (estimate < [1, 2, 3]), estimate, found)
    return np.concatenate([[0.0], found])


@dataclass
class BigramModel:
    """A saved model: where its arrays lie and its few global numbers."""

    slices: Slices
    tokens: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_histogram: list[int]

    def log10(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: how often it was seen, its smoothed unigram value and its model value."""
        words = self.slices.words
        if not words:
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens)), np.zeros(len(tokens))
        reader = _reader(self.slices)
        after = reader.numbers(tokens)
        before = np.roll(after, 1)
        before[offsets[:-1]] = after[-1]
        seen = reader.per_word("seen", "<i8", after)
        contexts = reader.per_word("contexts", "<i8", after)
        n1, n2 = self.word_histogram[:2]
        kinds = np.array([n1, n2, self._distinct_after() - n1 - n2])
        spare = float(kinds @ self.word_discounts[1:])
        lower = (contexts - self.word_discounts[np.minimum(contexts, 3)] + spare / (words + 1)) / self.pairs
        counts = reader.pair_counts(before, after)
        one, two, more = (reader.per_word(name, "<u4", before) for name in ("one", "two", "more"))
        total = reader.per_word("seen", "<i8", before)
        _, d1, d2, d3 = self.pair_discounts
        higher = counts - self.pair_discounts[np.minimum(counts, 3)] + (d1 * one + d2 * two + d3 * more) * lower
        value = np.where(total > 0, higher / np.maximum(total, 1), lower)
        base = np.log10((seen + 0.5) / (self.tokens + 0.5 * (words + 1)))
        return seen, base, np.log10(value)

    def _distinct_after(self) -> int:
        return self.slices.words  # every word of the corpus follows something


def fit(docs: DataFrame, text_col: str = "text", slices: int | None = None) -> BigramModel:
    """Count the texts and save the model below the shared folder.

    ``slices`` defaults to the number of input splits, so a slice stays about
    as large as a split.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(text_col)
    folder = new_work_path(spark, "bigram_model")
    if "://" not in folder and not folder.startswith("/"):
        raise ValueError(f"spark.checkpoint.dir must be a URI or an absolute path, not {folder}")
    vocabulary, tokens = _count_words(texts, folder, slices or max(8, texts.rdd.getNumPartitions()))
    if not tokens:
        return BigramModel(vocabulary, 0, 0, discounts([0] * 4), discounts([0] * 4), [0] * 4)
    if vocabulary.words >= 1 << 32:
        raise ValueError("the corpus has more than 2^32 distinct words")
    pairs = _count_pairs(texts, vocabulary)
    sums = pairs.agg(*[F.sum(F.col("histogram")[i]).alias(str(i)) for i in range(4)]).first()
    histogram, distinct = _count_contexts(pairs, vocabulary)
    return BigramModel(vocabulary, tokens, distinct, discounts(list(sums)), discounts(histogram), histogram)


def score_texts(
    docs: DataFrame, folds: int = 5, held_out_fold: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 likelihood of every text under a model of the texts outside the held-out fold.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known,
    train_tokens, base_score (smoothed unigram counts) and score.  A null or
    empty text is its end alone; repeated rows each count and each get a row;
    with nothing to learn from all scores are 0.
    """
    typed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    held_out = fold_of("doc_id", folds) == held_out_fold
    model = fit(typed.where(~held_out))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, tokens, offsets in _token_blocks(batch.column(1)):
                seen, base, value = model.log10(tokens, offsets)
                starts = offsets[:-1]
                columns = [
                    batch.column(0).slice(first, end - first),
                    pa.array(np.diff(offsets)),
                    pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base, starts)),
                    pa.array(np.add.reduceat(value, starts)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = map_arrow(typed, work, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a language model of those outside the held-out fold."""
    return score_texts(read_table(spark, tables_dir, "documents"))
