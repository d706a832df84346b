"""Text operators: tokenization, vocabulary lookups and fixed-length encoding.

Lookups against a real vocabulary (tens of thousands of tokens) and the
segmenter's dynamic programming run in Python, once per Arrow batch, with
the vocabulary and dictionary shipped to executors as one broadcast.  Both
tables are fixed model artefacts, collected only after a size check.  The
steps that need no lookup (lowercasing, special-token splitting, padding and
masks) are plain JVM expressions.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from ..functions import tokenizer as tk
from ..functions.text import SPECIAL_TOKENS, strip_ws
from ..session import collect_bounded, ship_package

MAX_VOCAB_ROWS = 2_000_000
MAX_DICTIONARY_ROWS = 5_000_000

_WORKER_CACHE: dict[str, object] = {}


@dataclass
class TokenizerTables:
    """Vocabulary (token -> id) and segmenter dictionary (word -> frequency)."""

    vocab: dict[str, int]
    freqs: dict[str, float]
    specials: tuple[str, ...] = SPECIAL_TOKENS
    lower: bool = True
    # Optional picklable factory of a custom segmenter: any object with a
    # ``words(text) -> list[str]`` method whose words concatenate to the text.
    segmenter_factory: Callable[[], object] | None = None
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def id_of(self, token: str) -> int:
        if token not in self.vocab:
            raise ValueError(f"vocabulary has no {token}")
        return self.vocab[token]

    @property
    def unk_id(self) -> int:
        return self.id_of("[UNK]")

    def build(self) -> tk.Tokenizer:
        segmenter = self.segmenter_factory() if self.segmenter_factory else tk.Segmenter(self.freqs)
        return tk.Tokenizer(self.vocab, segmenter, self.specials, self.lower)


def segmenter_dictionary(seg_dict: DataFrame, vocab: DataFrame) -> DataFrame:
    """Dictionary words with frequencies: seg_dict (null freq counts as 1, a
    word listed twice keeps its largest freq) plus vocabulary tokens missing
    from it, with frequency 1."""
    words = (
        seg_dict.where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.max(F.coalesce(F.col("freq"), F.lit(1))).cast("double").alias("freq"))
    )
    extra = (
        vocab.select(F.col("token").alias("word"))
        .join(words, "word", "left_anti")
        .distinct()
        .withColumn("freq", F.lit(1.0))
    )
    return words.unionByName(extra)


def load_tokenizer(
    vocab: DataFrame, seg_dict: DataFrame | None = None, lower: bool = True
) -> TokenizerTables:
    """Collect the vocabulary and dictionary (after size checks) for broadcast."""
    vocab_rows = collect_bounded(vocab.select("token", "token_id"), MAX_VOCAB_ROWS, "vocabulary")
    # In id order, so a token listed twice keeps its larger id, as when a
    # vocabulary file is read line by line.
    vocab_map = {r["token"]: int(r["token_id"]) for r in sorted(vocab_rows, key=lambda r: r["token_id"])}
    freqs: dict[str, float] = {}
    if seg_dict is not None:
        dict_rows = collect_bounded(
            segmenter_dictionary(seg_dict, vocab), MAX_DICTIONARY_ROWS, "segmenter dictionary"
        )
        freqs = {r["word"]: float(r["freq"]) for r in dict_rows}
    return TokenizerTables(vocab_map, freqs, lower=lower)


_BROADCASTS: dict[tuple[str, str], object] = {}


def _payload(df: DataFrame, tables: TokenizerTables):
    """One broadcast of the tables per application, shared by every column built from them."""
    ship_package(df.sparkSession)
    sc = df.sparkSession.sparkContext
    cache_key = (sc.applicationId, tables.key)
    if cache_key not in _BROADCASTS:
        _BROADCASTS[cache_key] = sc.broadcast((tables.key, tables))
    return _BROADCASTS[cache_key]


def _worker_tokenizer(bc) -> tk.Tokenizer:
    key, tables = bc.value
    tok = _WORKER_CACHE.get(key)
    if tok is None:
        tok = tables.build()
        _WORKER_CACHE.clear()
        _WORKER_CACHE[key] = tok
    return tok


def tokens_column(df: DataFrame, text: Column, tables: TokenizerTables) -> Column:
    """Tokens of the full tokenizer (array<string>); null text gives null."""
    bc = _payload(df, tables)

    @F.pandas_udf(ArrayType(StringType()))
    def tokenize_batch(texts: pd.Series) -> pd.Series:
        tok = _worker_tokenizer(bc)
        return pd.Series([tok.tokenize(t) if isinstance(t, str) else None for t in texts])

    return tokenize_batch(text)


def token_ids_column(df: DataFrame, text: Column, tables: TokenizerTables) -> Column:
    """Vocabulary ids of the full tokenizer's tokens (unknown -> [UNK])."""
    bc = _payload(df, tables)
    unk = tables.unk_id

    @F.pandas_udf(ArrayType(IntegerType()))
    def ids_batch(texts: pd.Series) -> pd.Series:
        tok = _worker_tokenizer(bc)
        return pd.Series(
            [tok.ids(tok.tokenize(t), unk) if isinstance(t, str) else None for t in texts]
        )

    return ids_batch(text)


def words_column(df: DataFrame, text: Column, tables: TokenizerTables) -> Column:
    """Segmenter words of the text as given (no lowercasing, no special tokens)."""
    bc = _payload(df, tables)

    @F.pandas_udf(ArrayType(StringType()))
    def words_batch(texts: pd.Series) -> pd.Series:
        seg = _worker_tokenizer(bc).segmenter
        return pd.Series([seg.words(t) if isinstance(t, str) else None for t in texts])

    return words_batch(text)


def char_fallback_column(df: DataFrame, text: Column, tables: TokenizerTables) -> Column:
    """Words between white space; known words stay whole, others become characters."""
    bc = _payload(df, tables)

    @F.pandas_udf(ArrayType(StringType()))
    def fallback_batch(texts: pd.Series) -> pd.Series:
        vocab = _worker_tokenizer(bc).vocab
        out = []
        for t in texts:
            if not isinstance(t, str):
                out.append(None)
                continue
            out.append(tk.char_fallback(tk.white_space_words(t), vocab))
        return pd.Series(out)

    return fallback_batch(text)


def code_point_ids_column(df: DataFrame, text: Column, tables: TokenizerTables) -> Column:
    """One vocabulary id per code point of the text, unknown -> [UNK]."""
    bc = _payload(df, tables)
    unk = tables.unk_id

    @F.pandas_udf(ArrayType(IntegerType()))
    def cp_batch(texts: pd.Series) -> pd.Series:
        get = _worker_tokenizer(bc).vocab.get
        return pd.Series(
            [[get(c, unk) for c in t] if isinstance(t, str) else None for t in texts]
        )

    return cp_batch(text)


def fixed_length(ids: Column, max_length: int, cls_id: int, sep_id: int, pad_id: int) -> tuple[Column, Column]:
    """([CLS] + first max_length-2 ids + [SEP] + padding, attention mask).

    The mask is built from lengths, so a literal [PAD] id among the kept ids
    still gets 1.  Null ids give nulls.
    """
    keep = max_length - 2
    kept = F.slice(ids, 1, keep)
    n_kept = F.least(F.size(ids), F.lit(keep))
    n_pad = F.lit(keep) - n_kept
    input_ids = F.concat(
        F.array(F.lit(cls_id)), kept, F.array(F.lit(sep_id)), F.array_repeat(F.lit(pad_id), n_pad)
    )
    mask = F.concat(F.array_repeat(F.lit(1), n_kept + 2), F.array_repeat(F.lit(0), n_pad))
    null = ids.isNull()
    return (
        F.when(null, F.lit(None)).otherwise(input_ids.cast("array<int>")),
        F.when(null, F.lit(None)).otherwise(mask.cast("array<int>")),
    )


def count_vocabulary_candidates(df: DataFrame, text: Column, tables: TokenizerTables) -> DataFrame:
    """Occurrences of vocabulary candidates: (token, n).

    Candidates are the segmenter's words of the lowercased text outside
    special tokens, plus each character of every longer word; white-space
    words are skipped.  Counting starts inside each Arrow batch, so only
    distinct candidates per batch reach the shuffle.
    """
    bc = _payload(df, tables)

    def count_batches(batches):
        tok = _worker_tokenizer(bc)
        for pdf in batches:
            counts: Counter = Counter()
            for t in pdf["text"]:
                if not isinstance(t, str):
                    continue
                lowered = tk.lowercase_chars(t, tok.pattern) if tok.lower else t
                for piece in tk.split_specials(lowered, tok.pattern):
                    if piece in tok.special_set:
                        continue
                    for w in tok.segmenter.words(piece):
                        if tk.is_white_space(w):
                            continue
                        counts[w] += 1
                        if len(w) > 1:
                            counts.update(w)
            yield pd.DataFrame({"token": list(counts.keys()), "n": list(counts.values())})

    partial = df.select(text.alias("text")).mapInPandas(count_batches, "token string, n long")
    return partial.groupBy("token").agg(F.sum("n").alias("n"))


def count_tokens(df: DataFrame, text: Column, tables: TokenizerTables) -> DataFrame:
    """Occurrences of every token of the full tokenizer: (token, n), pre-counted per batch."""
    bc = _payload(df, tables)

    def count_batches(batches):
        tok = _worker_tokenizer(bc)
        for pdf in batches:
            counts: Counter = Counter()
            for t in pdf["text"]:
                if isinstance(t, str):
                    counts.update(tok.tokenize(t))
            yield pd.DataFrame({"token": list(counts.keys()), "n": list(counts.values())})

    partial = df.select(text.alias("text")).mapInPandas(count_batches, "token string, n long")
    return partial.groupBy("token").agg(F.sum("n").alias("n"))


def filter_scorable(df: DataFrame, text_col: str = "text", min_chars: int = 3) -> DataFrame:
    """Rows whose text has at least ``min_chars`` code points once stripped; text kept unstripped."""
    text = F.col(text_col)
    return df.where(text.isNotNull() & (F.length(strip_ws(text)) >= min_chars))


def tokens_to_ids_column(df: DataFrame, tokens: Column, tables: TokenizerTables) -> Column:
    """Vocabulary ids of an array<string> token column; unknown tokens get [UNK]."""
    bc = _payload(df, tables)
    unk = tables.unk_id

    @F.pandas_udf(ArrayType(IntegerType()))
    def lookup_batch(token_lists: pd.Series) -> pd.Series:
        get = _worker_tokenizer(bc).vocab.get
        return pd.Series([None if t is None else [get(x, unk) for x in t] for t in token_lists])

    return lookup_batch(tokens)
