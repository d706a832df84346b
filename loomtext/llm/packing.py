"""Packing tokenized documents into training sequences of fixed length.

Documents are tokenized where they lie, and only the lengths of their pieces
are shuffled.  Pieces are dealt at random into groups of bounded size and each
group is packed by itself, so the loss against packing everything at once is a
fraction of a sequence per group of thousands.

Within a group, a best-fit pass fills bins with the longest pieces first.  A
swap-based local search then works on the underfull bins: it moves a piece, or
exchanges one or two pieces for one, whenever that raises the sum of squared
fills.  Raising that sum makes full bins fuller and poor bins poorer, until the
poorest are empty.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import materialize, read_table
from .common import kept_in_worker, map_arrow
from .unit_cache import UnitCache

PIECES_PER_GROUP = 20_000
END_ID = 1
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Texts are cut into words by blocks of about so many bytes.
BLOCK_BYTES = 2 << 20
#: A worker remembers the ids of about twice as many words.
MAX_WORDS = 150_000
WORDS_PER_TEXT = 300
TEXTS_PER_CALL = 10
#: Letters that Unicode normalisation leaves alone when no other characters are near, and whose small letters it does too.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿά-ώа-џぁ-ゖァ-ヺ一-龥가-힣"
#: A letter or digit, and the ASCII marks after it up to the end of the word; ">" may end a special token.
LAST_MARKS = f"([0-9{LETTERS}])([!-/:-=?@\\[-`{{-~]+)$"


class WordEncoder:
    """Little-endian unsigned 32-bit ids of words.

    Words of plain letters need no normalising but lower-casing, and their last
    token says that a word ends.  So many of them are encoded as one text, which
    takes less than half the time, and the ids are cut after those tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._letters_only = Tokenizer(tokenizer.model)
        self._letters_only.pre_tokenizer = tokenizer.pre_tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True
        self._is_plain = re.compile(f"[{LETTERS}]+").fullmatch

    def __call__(self, words: list[str]) -> list[bytes]:
        plain = [word for word in words if self._is_plain(word)]
        groups = [plain[at : at + WORDS_PER_TEXT] for at in range(0, len(plain), WORDS_PER_TEXT)]
        known: dict[str, bytes] = {}
        for group, ids in zip(groups, _encode(self._letters_only, [" ".join(group).lower() for group in groups]), strict=True):
            ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
            if len(ends) == len(group):
                raw = ids.tobytes()
                known.update(zip(group, (raw[start:end] for start, end in zip([0, *ends], ends, strict=False)), strict=True))
        rest = [word for word in words if word not in known]
        known.update(zip(rest, (ids.tobytes() for ids in _encode(self._tokenizer, rest)), strict=True))
        return [known[word] for word in words]


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Iterator[np.ndarray]:
    """The ids of every text, few texts at a time: the tokenizer's own results take far more memory than the ids."""
    for at in range(0, len(texts), TEXTS_PER_CALL):
        for found in tokenizer.encode_batch_fast(texts[at : at + TEXTS_PER_CALL], add_special_tokens=False):
            yield np.asarray(found.ids, "<u4")


def _cache_of(tokenizer_json: str) -> UnitCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread would keep memory of its own
    return UnitCache(WordEncoder(Tokenizer.from_str(tokenizer_json)), MAX_WORDS)


def text_ids(texts: pa.Array, cache: UnitCache) -> Iterator[bytes]:
    """The ids of every text.

    Each distinct word of the block is looked up once.  Marks at its end are
    looked up by themselves and ASCII capitals as small letters, so that one
    entry serves a word wherever it stands in a sentence.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    spellings = coded.dictionary
    spellings = pc.if_else(pc.string_is_ascii(spellings), pc.ascii_lower(spellings), spellings)
    parts = pc.ascii_split_whitespace(pc.replace_substring_regex(spellings, LAST_MARKS, r"\1 \2"))
    units = parts.flatten().dictionary_encode()
    unit_ids = np.array([*cache.of(units.dictionary.to_numpy(zero_copy_only=False).tolist()), None], object)[:-1]
    part_ids = unit_ids[units.indices.to_numpy()]
    word_ids = np.add.reduceat(part_ids, parts.offsets.to_numpy()[:-1]) if len(parts) else part_ids
    found = word_ids[coded.indices.to_numpy()]
    ends = np.cumsum(pc.list_value_length(words).to_numpy()).tolist()
    for start, end in zip([0, *ends], ends, strict=False):
        yield b"".join(found[start:end].tolist())


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts, besides the first, have less than BLOCK_BYTES together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=False):
        yield batch.slice(start, end - start)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every document's ids, end id included, into pieces of at most ``capacity``.

    Columns: doc_id, piece, start, length, ids_crc32.  The tokenizer must drop
    white space, ignore case, and part letters and digits from marks after
    them, as ones with word ends do; then a text has the ids of its words, one
    after another.  Texts are encoded whole.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary of fixed size

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept_in_worker("words", lambda: _cache_of(shipped.value))
        end = np.asarray([END_ID], "<u4").tobytes()
        for batch in batches:
            for part in blocks(batch):
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), text_ids(part.column(1), cache), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(cut) // 4, zlib.crc32(cut)))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids_crc32")
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return map_arrow(docs.select(F.col(id_col).cast("long"), text_col), work, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest pieces first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []  # the distinct free sizes that some bin has, sorted
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if room > size:
            if not by_room[room - size]:
                insort(rooms, room - size)
            by_room[room - size].append(chosen)
    return bins


def swap_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges that raise the sum of squared fills.

    Any underfull bin may take one or two pieces of any other and give up to
    two of its own for them, if it gets fuller by that than the other was.  So
    every step raises the sum of squares, a whole number with a bound, and the
    search ends: when no step is left, or when the pieces would not fit into
    fewer bins anyway.
    """
    size = lengths.tolist()
    fill = [sum(size[i] for i in b) for b in bins]
    under = {b for b in range(len(bins)) if fill[b] < capacity}
    offers = sorted((total, b, items) for b in under for total, items in _handfuls(bins[b], size))
    waiting = sorted(under, key=lambda b: fill[b])
    while waiting and capacity * (len(under) - 1) >= sum(fill[b] for b in under):
        taker = waiting.pop()
        gain, giver, there, back = _best_exchange(taker, fill, [(0, ()), *_handfuls(bins[taker], size)], offers, capacity)
        if not gain:
            continue
        for b, out, into in ((giver, there, back), (taker, back, there)):
            for total, items in _handfuls(bins[b], size):
                offers.pop(bisect_left(offers, (total, b, items)))
            bins[b] = [i for i in bins[b] if i not in out] + list(into)
            fill[b] += gain if b == taker else -gain
            if 0 < fill[b] < capacity:
                for total, items in _handfuls(bins[b], size):
                    insort(offers, (total, b, items))
            else:
                under.discard(b)
        waiting = sorted(under, key=lambda b: fill[b])
    return [b for b in bins if b]


def _handfuls(items: list[int], size: list[int]) -> list[tuple[int, tuple[int, ...]]]:
    """All single pieces and pairs of a bin, with their sizes."""
    pairs = [(size[i] + size[j], (i, j)) for n, i in enumerate(items) for j in items[:n]]
    return [(size[i], (i,)) for i in items] + pairs


def _best_exchange(
    taker: int, fill: list[int], own: list[tuple[int, tuple[int, ...]]], offers: list[tuple[int, int, tuple[int, ...]]], capacity: int
) -> tuple[int, int, tuple[int, ...], tuple[int, ...]]:
    """(gain, giver, pieces taken, pieces given) of the step that fills the bin most; gain 0 if there is none."""
    room = capacity - fill[taker]
    best: tuple[int, int, tuple[int, ...], tuple[int, ...]] = (0, -1, (), ())
    for total, back in own:
        at = bisect_right(offers, total + room, key=lambda offer: offer[0]) - 1
        while at >= 0 and offers[at][0] - total > best[0]:
            offered, giver, there = offers[at]
            if giver != taker and fill[taker] + offered - total > fill[giver]:
                best = (offered - total, giver, there, back)
            at -= 1
        if best[0] == room:
            break
    return best


def pack(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Piece numbers of every sequence of one group."""
    return swap_search(best_fit(lengths, capacity), lengths, capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    pieces_per_group: int = PIECES_PER_GROUP,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  A
    null or empty text is the end id alone; null ids and repeated rows are
    packed like others; an empty input gives an empty result; other columns
    are ignored.  A piece that fills a sequence has one to itself.
    """
    pieces = materialize(
        tokenize_pieces(docs, tokenizer_path, capacity, id_col, text_col).withColumn("row_no", F.monotonically_increasing_id()),
        "token_pieces",
    )
    whole = pieces.where(F.col("length") == capacity).select(
        *pieces.columns[:5], (-1 - F.col("row_no")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    short = pieces.where(F.col("length") < capacity)
    groups = short.count() // pieces_per_group + 1

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_no")
        lengths = table.column("length").to_numpy()
        group = table.column("part")[0].as_py()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(pack(lengths, capacity)):
            sequence[items] = (group << 32) + number
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        kept = table.drop_columns(["row_no", "part"])
        return kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    parted = short.withColumn("part", F.pmod(F.xxhash64("row_no"), F.lit(groups)))
    packed = parted.groupBy("part").applyInArrow(work, PIECE_SCHEMA + ", sequence_id long, offset long")
    return whole.unionByName(packed)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into as few 4096-token sequences as the search finds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
