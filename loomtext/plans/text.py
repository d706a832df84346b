"""Text jobs over ``headlines``: tokenizer stages, encodings and token statistics.

The vocabulary (``vocab``) and the segmenter's dictionary (``seg_dict``) are
fixed model artefacts: a session reads them once per table folder, checks
their size and broadcasts them, and every job then runs over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import SPECIAL_TOKENS, lowercase_outside_specials, split_on_specials, strip_ws
from ..operators import text as tx
from ..session import new_work_path, read_table, spread_for_python

MAX_LENGTH = 45
VOCAB_SIZE = 8000
TOP_TOKENS = 100
QUANTILES = (0.5, 0.9, 0.99)


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "headlines")


_TABLES: dict[tuple, tx.TokenizerTables] = {}


def _version(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """Files of a table with their sizes and times, in any store, so a rewritten table is reloaded."""
    files = read_table(spark, tables_dir, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return tuple(sorted(tuple(row) for row in files.distinct().collect()))


def tokenizer_tables(spark: SparkSession, tables_dir: str, with_dictionary: bool = True) -> tx.TokenizerTables:
    """Vocabulary and dictionary of a table folder, loaded once per application.

    Jobs of one session share the collected tables and their broadcast.
    """
    key = (
        spark.sparkContext.applicationId,
        tables_dir,
        with_dictionary,
        _version(spark, tables_dir, "vocab"),
        _version(spark, tables_dir, "seg_dict") if with_dictionary else None,
    )
    if key not in _TABLES:
        vocab = read_table(spark, tables_dir, "vocab")
        seg = read_table(spark, tables_dir, "seg_dict") if with_dictionary else None
        _TABLES[key] = tx.load_tokenizer(vocab, seg)
    return _TABLES[key]


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-character lowercase of every headline, special tokens kept."""
    df = _corpus(spark, tables_dir)
    return df.select("gid", lowercase_outside_specials(F.col("text")).alias("text_lower"))


_SPECIALS_RE2 = "\\[PAD\\]|\\[UNK\\]|\\[CLS\\]|\\[SEP\\]|\\[MASK\\]"
_SPECIALS_IN = "('[PAD]', '[UNK]', '[CLS]', '[SEP]', '[MASK]')"
_WS = "[\\x09-\\x0D\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

LOWERCASE_TEXT_SQL = f"""
SELECT gid,
  CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all(text, '{_SPECIALS_RE2}|[^\\[]+|\\[', 0),
    lambda x: CASE WHEN x IN {_SPECIALS_IN} THEN x
         ELSE lower(replace(replace(x, 'Σ', 'σ'), 'İ', 'i̇')) END), '') END AS text_lower
FROM headlines
"""


def split_special_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every headline around special tokens."""
    df = _corpus(spark, tables_dir)
    return df.select("gid", split_on_specials(F.col("text")).alias("pieces"))


SPLIT_SPECIAL_TOKENS_SQL = f"""
SELECT gid, list_filter(list_transform(
    string_split(regexp_replace(text, '({_SPECIALS_RE2})', chr(57344) || '\\1' || chr(57344), 'g'), chr(57344)),
    lambda x: CASE WHEN x IN {_SPECIALS_IN} THEN x ELSE regexp_replace(x, '{_WS}+$', '') END),
  lambda x: length(x) > 0) AS pieces
FROM headlines
"""


def segment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary segmentation of every headline as given."""
    df = spread_for_python(_corpus(spark, tables_dir))
    tables = tokenizer_tables(spark, tables_dir)
    return df.select("gid", tx.words_column(df, F.col("text"), tables).alias("words"))


def char_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-space words of every headline, unknown words broken into characters."""
    df = spread_for_python(_corpus(spark, tables_dir))
    tables = tokenizer_tables(spark, tables_dir, with_dictionary=False)
    return df.select("gid", tx.char_fallback_column(df, F.col("text"), tables).alias("tokens"))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full tokenizer output for every headline."""
    df = spread_for_python(_corpus(spark, tables_dir))
    tables = tokenizer_tables(spark, tables_dir)
    return df.select("gid", tx.tokens_column(df, F.col("text"), tables).alias("tokens"))


def tokens_to_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary id of each code point of every headline (unknown -> [UNK])."""
    df = spread_for_python(_corpus(spark, tables_dir))
    tables = tokenizer_tables(spark, tables_dir, with_dictionary=False)
    return df.select("gid", tx.code_point_ids_column(df, F.col("text"), tables).alias("token_ids"))


def _fixed(ids, tables: tx.TokenizerTables, max_length: int):
    return tx.fixed_length(
        ids, max_length, tables.id_of("[CLS]"), tables.id_of("[SEP]"), tables.id_of("[PAD]")
    )


def encode_fixed_length(spark: SparkSession, tables_dir: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Code-point ids of every headline as fixed-length model input with a mask."""
    df = spread_for_python(_corpus(spark, tables_dir))
    tables = tokenizer_tables(spark, tables_dir, with_dictionary=False)
    ids = tx.code_point_ids_column(df, F.col("text"), tables)
    input_ids, mask = _fixed(F.col("_ids"), tables, max_length)
    return df.select("gid", ids.alias("_ids")).select(
        "gid", input_ids.alias("input_ids"), mask.alias("attention_mask")
    )


def encoded_corpus(df: DataFrame, tables: tx.TokenizerTables, max_length: int = MAX_LENGTH) -> DataFrame:
    """gid, input_ids, attention_mask, n_tokens (token count before truncation)."""
    ids = tx.token_ids_column(df, F.col("text"), tables)
    input_ids, mask = _fixed(F.col("_ids"), tables, max_length)
    return df.select("gid", ids.alias("_ids")).select(
        "gid",
        input_ids.alias("input_ids"),
        mask.alias("attention_mask"),
        F.size("_ids").cast("int").alias("n_tokens"),
    ).withColumn("n_tokens", F.when(F.col("input_ids").isNull(), None).otherwise(F.col("n_tokens")))


def encode_corpus(spark: SparkSession, tables_dir: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Encode every headline for the classifier and write the encoded table."""
    df = spread_for_python(_corpus(spark, tables_dir).select("gid", "text"))
    tables = tokenizer_tables(spark, tables_dir)
    path = new_work_path(spark, "encoded_corpus")
    encoded_corpus(df, tables, max_length).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label, n_tokens and n_unknown for every headline with text."""
    df = spread_for_python(_corpus(spark, tables_dir).where(F.col("text").isNotNull()))
    tables = tokenizer_tables(spark, tables_dir)
    unk = tables.unk_id
    ids = df.select("label", tx.token_ids_column(df, F.col("text"), tables).alias("_ids"))
    return ids.select(
        "label",
        F.size("_ids").alias("n_tokens"),
        F.size(F.filter("_ids", lambda x: x == F.lit(unk))).alias("n_unknown"),
    )


def unknown_token_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: rows, tokens, unknown tokens and their share."""
    stats = _token_stats(spark, tables_dir)
    agg = stats.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.sum("n_unknown").cast("bigint").alias("n_unknown"),
    )
    return agg.withColumn(
        "unknown_share", F.try_divide(F.col("n_unknown").cast("double"), F.col("n_tokens").cast("double"))
    )


def truncation_report(spark: SparkSession, tables_dir: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Per label: rows, rows longer than fits between [CLS] and [SEP], max and mean length."""
    stats = _token_stats(spark, tables_dir)
    return stats.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("n_tokens") > max_length - 2).alias("n_truncated"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
        F.avg("n_tokens").alias("mean_tokens"),
    )


def token_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of tokens per headline.

    ``percentile_approx`` merges bounded summaries across tasks; an accuracy
    of 10,000 bounds the rank error by 0.01% of the rows.
    """
    stats = _token_stats(spark, tables_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    row = stats.agg(F.percentile_approx("n_tokens", qs, 10000).alias("v"))
    return row.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("tokens"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.tokens").cast("int").alias("tokens"))


def approx_token_frequencies(spark: SparkSession, tables_dir: str, k: int = TOP_TOKENS) -> DataFrame:
    """The k most frequent tokens with their counts.

    The token domain is bounded (vocabulary tokens and single characters), so
    counts are pre-aggregated inside each batch and summed exactly: the
    reported counts carry no error at all, well inside a 0.1% bound.
    """
    df = spread_for_python(_corpus(spark, tables_dir))
    tables = tokenizer_tables(spark, tables_dir)
    counts = tx.count_tokens(df, F.col("text"), tables)
    return counts.orderBy(F.desc("n"), F.asc("token")).limit(k).select(
        "token", F.col("n").alias("est_count")
    )


def build_vocabulary(spark: SparkSession, tables_dir: str, size: int = VOCAB_SIZE) -> DataFrame:
    """Special tokens, then the size-5 most frequent words and characters of the corpus."""
    df = spread_for_python(_corpus(spark, tables_dir))
    tables = tokenizer_tables(spark, tables_dir)
    counts = tx.count_vocabulary_candidates(df, F.col("text"), tables).where(
        ~F.col("token").isin(list(SPECIAL_TOKENS))
    )
    top = counts.orderBy(F.desc("n"), F.asc("token")).limit(size - len(SPECIAL_TOKENS))
    ranked = top.select(
        (F.row_number().over(Window.orderBy(F.desc("n"), F.asc("token"))) + len(SPECIAL_TOKENS) - 1)
        .cast("int")
        .alias("token_id"),
        "token",
        "n",
    )
    specials = spark.createDataFrame(
        [(i, t, None) for i, t in enumerate(SPECIAL_TOKENS)], "token_id int, token string, n bigint"
    )
    return specials.unionByName(ranked)


def filter_scorable(spark: SparkSession, tables_dir: str, min_chars: int = 3) -> DataFrame:
    """Headlines with at least three code points once outer white space is stripped, kept unstripped."""
    df = _corpus(spark, tables_dir).select("gid", "text")
    return df.where(F.col("text").isNotNull() & (F.length(strip_ws(F.col("text"))) >= min_chars))


FILTER_SCORABLE_SQL = f"""
SELECT gid, text FROM headlines
WHERE text IS NOT NULL AND length(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g')) >= 3
"""

# Audit statements for the vocabulary lookups: text is cut into code points
# with a '(?s).' pattern, looked up by a join and regrouped in order.
_ROWS_CTE = "h AS (SELECT row_number() OVER () AS rid, gid, text FROM headlines)"
_CP_IDS_CTE = (
    _ROWS_CTE
    + """,
c AS (SELECT rid, unnest(regexp_extract_all(text, '(?s).')) AS ch,
             unnest(range(1, len(regexp_extract_all(text, '(?s).')) + 1)) AS i FROM h),
u AS (SELECT token_id FROM vocab WHERE token = '[UNK]'),
ids AS (SELECT c.rid, list(coalesce(v.token_id, (SELECT token_id FROM u)) ORDER BY c.i) AS token_ids
        FROM c LEFT JOIN vocab v ON v.token = c.ch GROUP BY c.rid),
t AS (SELECT h.gid, CASE WHEN h.text IS NULL THEN NULL
                         ELSE coalesce(ids.token_ids, CAST([] AS INTEGER[])) END AS token_ids
      FROM h LEFT JOIN ids ON ids.rid = h.rid)
"""
)

TOKENS_TO_IDS_SQL = "WITH " + _CP_IDS_CTE + "SELECT gid, token_ids FROM t"

ENCODE_FIXED_LENGTH_SQL = (
    "WITH "
    + _CP_IDS_CTE
    + """
SELECT gid,
  CASE WHEN token_ids IS NULL THEN NULL ELSE list_resize(list_concat(
       [(SELECT token_id FROM vocab WHERE token = '[CLS]')], token_ids[1:43],
       [(SELECT token_id FROM vocab WHERE token = '[SEP]')]),
       45, (SELECT token_id FROM vocab WHERE token = '[PAD]')) END AS input_ids,
  CASE WHEN token_ids IS NULL THEN NULL ELSE list_resize(
       list_transform(range(least(len(token_ids), 43) + 2), lambda x: 1), 45, 0) END AS attention_mask
FROM t
"""
)

CHAR_FALLBACK_SQL = (
    "WITH "
    + _ROWS_CTE
    + f""",
ws AS (SELECT rid, list_filter(regexp_split_to_array(text, '{_WS}+'), lambda x: length(x) > 0) AS words
       FROM h WHERE text IS NOT NULL),
w AS (SELECT rid, unnest(words) AS w, unnest(range(1, len(words) + 1)) AS wi FROM ws),
t AS (SELECT w.rid, w.wi,
             CASE WHEN v.token IS NOT NULL THEN [w.w] ELSE regexp_extract_all(w.w, '(?s).') END AS toks
      FROM w LEFT JOIN (SELECT DISTINCT token FROM vocab) v ON v.token = w.w),
a AS (SELECT rid, flatten(list(toks ORDER BY wi)) AS tokens FROM t GROUP BY rid)
SELECT h.gid, CASE WHEN h.text IS NULL THEN NULL
                   ELSE coalesce(a.tokens, CAST([] AS VARCHAR[])) END AS tokens
FROM h LEFT JOIN a ON a.rid = h.rid
"""
)
