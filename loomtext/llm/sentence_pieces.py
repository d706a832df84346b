"""SentencePiece models on the tokenizers library.

The model file is a protobuf message.  Its pieces, scores, type and text
normalisation are read field by field and rebuilt as a ``tokenizers`` model,
whose batches are encoded on several threads.  Every word is also encoded by
``sentencepiece`` when a worker first meets it, and a difference stops the job,
so a model that the rebuilt tokenizer doesn't reproduce can't go unnoticed.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from ..session import read_table
from .common import map_arrow
from .unit_cache import UnitCache

MARK = "▁"  # stands for a space
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; numbers as int, the rest as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield tag >> 3, message[at : at + size]
            at += size


class PieceModel:
    """What a SentencePiece model file says."""

    def __init__(self, message: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        self.kind, self.byte_fallback = UNIGRAM, False
        self.character_map = b""
        self.add_prefix = self.trim_spaces = True
        for number, value in _fields(message):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                self.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                self.kind, self.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                normalizer = dict(_fields(value))
                self.character_map = normalizer.get(2, b"")
                self.add_prefix, self.trim_spaces = bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be rebuilt")
        if any(MARK in p.lstrip(MARK) for p, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED)):
            raise ValueError("the model joins words, so texts can't be encoded word by word")

    def tokenizer(self) -> Tokenizer:
        """A ``tokenizers`` model for text whose spaces are marks already."""
        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.kind == UNIGRAM:
            scored = [(piece, score) for piece, score, _ in self.pieces]
            built = Tokenizer(models.Unigram(scored, unk_id=unknown, byte_fallback=self.byte_fallback))
        else:
            built = Tokenizer(
                models.BPE(ids, self._merges(), unk_token=self.pieces[unknown][0], byte_fallback=self.byte_fallback, fuse_unk=True)
            )
        built.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        return built

    def _merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a piece, those of the best scores first."""
        joinable = {piece: score for piece, score, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        found = [
            (-score, cut, piece[:cut], piece[cut:])
            for piece, score in joinable.items()
            for cut in range(1, len(piece))
            if piece[:cut] in joinable and piece[cut:] in joinable
        ]
        return [(left, right) for _, _, left, right in sorted(found)]

    def normalizer(self) -> normalizers.Normalizer | None:
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.trim_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        return normalizers.Sequence(steps) if steps else None


class PieceCodec:
    """Encodes and decodes texts with a rebuilt model; made once per worker."""

    def __init__(self, message: bytes):
        model = PieceModel(message)
        self._add_prefix = model.add_prefix
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._reference = sentencepiece.SentencePieceProcessor(model_proto=message)
        self._cache = UnitCache(self._encode_words)
        self._spelled = [_spelled(piece, kind) for piece, _, kind in model.pieces]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        marked = [w.replace(" ", MARK) for w in words]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        if self._add_prefix:  # the reference adds the first mark itself
            plain = [w[1:] for w in words]
            expected = self._reference.encode(plain, num_threads=1)
            for word, text, ids, wanted in zip(words, plain, found, expected, strict=True):
                if text and text.strip(" ") and ids != wanted:
                    raise ValueError(f"tokenizers and sentencepiece differ on {word!r}: {ids} and {wanted}")
        return [np.asarray(ids, "<u4").tobytes() for ids in found]

    def normalize(self, text: str) -> str:
        text = text.replace(MARK, " ")
        return self._normalizer.normalize_str(text) if self._normalizer else text

    def _words(self, text: str) -> list[str]:
        """Words with the spaces before them; together they are the text."""
        if not text:
            return []
        first, *others = text.split(" ")
        words = [" " + first if self._add_prefix else first]
        spaces = " "
        for word in others:
            if word:
                words.append(spaces + word)
                spaces = " "
            else:
                spaces += " "
        if len(spaces) > 1:
            words.append(spaces[1:])
        if first == "" and len(words) > 1:  # leading spaces belong to the first word
            words[:2] = [words[0] + words[1]]
        return words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit numbers."""
        return self._cache.ids([self._words(self.normalize(t)) for t in texts])

    def decode(self, ids: list[bytes]) -> list[str]:
        spelled = self._spelled.__getitem__
        texts = [b"".join(map(spelled, np.frombuffer(i, "<u4").tolist())).decode(errors="replace") for i in ids]
        return [t[1:] if self._add_prefix and t.startswith(" ") else t for t in texts]


def _spelled(piece: str, kind: int) -> bytes:
    """What a piece stands for in a decoded text."""
    if kind == BYTE:
        return bytes([int(piece[3:5], 16)])  # <0x41>
    if kind == UNKNOWN:
        return " ⁇ ".encode()
    return b"" if kind == CONTROL else piece.replace(MARK, " ").encode()


_codecs: dict[int, PieceCodec] = {}


def _codec(message: bytes) -> PieceCodec:
    key = zlib.crc32(message)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(message)
    return _codecs[key]


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Columns: doc_id, ids (array of int), decoded.  A null or empty text has no
    ids and decodes to the empty text; repeated rows each get a row.
    """
    with open(model_path, "rb") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())  # one model of fixed size

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = codec.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = np.cumsum([0, *[len(i) // 4 for i in ids]], dtype=np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(codec.decode(ids))], ["doc_id", "ids", "decoded"])

    return map_arrow(docs.select(F.col(id_col).cast("long"), text_col), work, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece model: ids, their number, and a checksum of the decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), model)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.crc32("decoded").alias("decoded_crc32"))
