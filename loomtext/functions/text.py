"""String column expressions: white space, special tokens and per-character lowercasing.

Every expression here runs inside the JVM (whole-stage code generation or
interpreted higher-order functions), so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (U+0009-U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000), written as a
# regex class that Java, Python and RE2 all read the same way.  Spark's trim()
# strips only ASCII spaces, so stripping always goes through this class.
WHITE_SPACE_CLASS = (
    "[\\x{9}-\\x{D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# The same characters as a Python string, for helpers that run in tasks.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Special tokens of the classifier's vocabulary, in id order.
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")


def special_token_regex(specials=SPECIAL_TOKENS) -> str:
    """Alternation matching any special token literally."""
    return "|".join("\\Q" + s + "\\E" for s in specials)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(col, f"^{ws}+|{ws}+$", "")


def rstrip_ws(col: Column) -> Column:
    """Remove trailing Unicode white space only."""
    return F.regexp_replace(col, f"{WHITE_SPACE_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | (F.length(strip_ws(col)) == 0)


def code_point_length(col: Column) -> Column:
    """Number of Unicode code points (Spark's length counts code points)."""
    return F.length(col)


def _split_keeping(col: Column, specials) -> Column:
    """Split text before and after each special token; tokens become elements."""
    alt = special_token_regex(specials)
    pattern = f"(?<={alt})|(?={alt})"
    return F.split(col, pattern, -1)


def lowercase_outside_specials(col: Column, specials=SPECIAL_TOKENS) -> Column:
    """Lowercase one character at a time, leaving special tokens intact.

    Each character takes its own lowercase mapping, without context: a capital
    sigma becomes a medial sigma even at a word end, so it is mapped first and
    the rest goes through ``lower``.  Pieces equal to a special token are kept.
    """
    specials = list(specials)
    pieces = _split_keeping(col, specials)
    lowered = F.transform(
        pieces,
        lambda p: F.when(p.isin(specials), p).otherwise(
            F.lower(F.translate(p, "Σ", "σ"))
        ),
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(lowered, ""))


def split_on_specials(col: Column, specials=SPECIAL_TOKENS) -> Column:
    """Cut text around special tokens.

    Each special token is an element of its own; the stretches between them
    lose trailing white space (keeping leading white space) and are dropped
    when nothing is left.  Blank text gives an empty array, null gives null.
    """
    specials = list(specials)
    pieces = _split_keeping(col, specials)
    stripped = F.transform(
        pieces, lambda p: F.when(p.isin(specials), p).otherwise(rstrip_ws(p))
    )
    return F.filter(stripped, lambda p: F.length(p) > 0)
