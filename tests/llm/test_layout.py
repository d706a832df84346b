"""Sharding, packing and nearest neighbours."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomtext.llm.hash_ring import assign_shards, bounded_loads
from loomtext.llm.packing import BLOCK_BYTES, TEXTS_PER_CALL, WordEncoder, best_fit, blocks, pack, pack_documents, text_ids
from loomtext.llm.prefix_forest import PrefixForest, nearest
from loomtext.llm.unit_cache import UnitCache

from .cases import odd_rows, table


def test_shards(spark):
    rows = odd_rows() + [(1000 + i, "x" * i) for i in range(300)]
    got = assign_shards(table(spark, rows)).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 16
    assert assign_shards(table(spark, rows).where("false")).count() == 0


def test_few_rows_move_when_some_are_added(spark):
    rows = [(i, "x") for i in range(4000)]
    before, after = ({r.doc_id: r.shard for r in assign_shards(table(spark, x)).collect()} for x in (rows, rows + [(9000 + i, "x") for i in range(40)]))
    assert sum(before[i] != after[i] for i in before) < 400


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(0, 99), st.integers(1, 50), max_size=40))
def test_bounded_loads(loads):
    takers = bounded_loads([(5, 0), (30, 1), (31, 2), (80, 0)], loads, 3)
    assert {cell: sum(n for _, n in t) for cell, t in takers.items()} == loads
    held = Counter()
    for taken in takers.values():
        held.update(dict.fromkeys(range(3), 0))
        for shard, n in taken:
            held[shard] += n
    assert not loads or max(held.values()) - min(held.values()) <= 1


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(1, 99), max_size=60))
def test_packing_keeps_every_piece_and_fits(sizes):
    lengths = np.array(sizes, np.int64)
    bins = pack(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert all(lengths[b].sum() <= 100 for b in bins)
    assert len(bins) <= 11 * -(-sum(sizes) // 100) / 9 + 4


def test_swaps_empty_a_bin():
    """Best fit alone needs 4 bins."""
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6])
    assert len(best_fit(lengths, 60)) == 4
    assert len(pack(lengths, 60)) == 3


def test_swaps_improve_on_best_fit():
    """Made-up pieces that fill whole bins exactly if they are put together right."""
    rng = random.Random(1)
    better = 0
    for _ in range(100):
        cuts = [[0, *sorted(rng.sample(range(1, 1000), rng.randint(1, 5))), 1000] for _ in range(rng.randint(3, 30))]
        lengths = np.array([b - a for c in cuts for a, b in zip(c, c[1:], strict=False)])
        found, before = len(pack(lengths, 1000)), len(best_fit(lengths, 1000))
        assert len(cuts) <= found <= before
        better += found < before
    assert better > 3


def test_packed_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = odd_rows()
    want = Counter()
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            cut = np.array(ids[start : start + 512], "<u4")
            want[i, piece, start, len(cut), zlib.crc32(cut.tobytes())] += 1
    got = pack_documents(table(spark, rows), path, capacity=512, pieces_per_group=20).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 512
    assert pack_documents(table(spark, rows).where("false"), path).count() == 0


def test_ids_of_words_are_those_of_texts():
    """Made-up texts of characters that normalising, lower-casing or splitting treats in a special way."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    some = "a|B|É|e\u0301|H\u0331|q\u0308|İ|ß|Σ|ς|'s|'LL|'|,|.|!!|…|»|_|9|½|\x01|\x1c|\x85|\xa0| | |\t|\n|\x0b|漢|か|\u3099|가|\u11a8|я|Ώ|<|>|=|\u0338|<¦endoftext¦>"
    rng = random.Random(2)
    texts = ["".join(rng.choices(some.split("|"), k=rng.randint(0, 12))).replace("¦", "|") for _ in range(5000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(text_ids(pa.array([None, *texts]), UnitCache(WordEncoder(tokenizer), 500))) == [b"", *want]


def test_a_word_is_encoded_once_wherever_it_stands():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder, asked = WordEncoder(tokenizer), []
    cache = UnitCache(lambda words: asked.extend(words) or encoder(words))
    for text in ("River, river.", "a RIVER!", "(the river) River?"):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert list(text_ids(pa.array([text]), cache)) == [ids]
    assert [word for word in asked if "river" in word.lower()] == ["river"]


def test_long_texts_are_encoded_few_at_a_time():
    texts = [None, "", *("x" * (BLOCK_BYTES // 4) for _ in range(20)), "y" * 3 * BLOCK_BYTES, None, "z"]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    parts = [part.column(1).to_pylist() for part in blocks(batch)]
    assert [text for part in parts for text in part] == texts
    assert all(sum(len(text or "") for text in part[1:]) < BLOCK_BYTES for part in parts)
    assert list(blocks(batch.slice(0, 0))) == []


def test_the_tokenizer_gets_few_texts_in_one_call():
    """Its own results take far more memory than the ids."""
    tokenizer, calls = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []

    class Counted:
        model, pre_tokenizer, get_vocab = tokenizer.model, tokenizer.pre_tokenizer, tokenizer.get_vocab

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    words = [f"w{n}" for n in range(500)]
    assert len(WordEncoder(Counted())(words)) == 500
    assert sum(calls) == 500 and max(calls) <= TEXTS_PER_CALL


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.standard_normal(8).tolist(), "x") for i in range(200)]
    vectors += [(300, vectors[0][1], "x"), (300, vectors[0][1], "x"), (301, None, "x"), (302, [0.0] * 8, "x"), (None, [1.0] * 8, "x")]
    vectors += [(303, [1.0, None] + [0.0] * 6, "x"), (304, [float("nan")] * 8, "x"), (305, [1.0, 2.0], "x")]
    found = defaultdict(list)
    docs = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, length string")
    for r in sorted(nearest(docs, F.col("vec_id") % 50 == 0).collect()):
        found[r.query_id].append(r.vec_id)
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in vectors[:202]]
    for query in (0, 50, 100, 150):
        q = usable[query][1]
        scores = [(-round(float(x @ q / np.linalg.norm(x) / np.linalg.norm(q)), 9), i) for n, (i, x) in enumerate(usable) if n != query]
        assert found[query] == [i for _, i in sorted(scores)[:5]]
    assert nearest(docs.where("false"), F.col("vec_id") == 0).count() == 0


def test_forest_recall():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:50] + 0.1 * rng.standard_normal((50, 16))
    hits = [np.isin(np.argsort(-(unit @ q))[:5], near).mean() for q, near in zip(queries, PrefixForest(vectors, 32).candidates(queries, 2500), strict=True)]
    assert np.mean(hits) >= 0.9
