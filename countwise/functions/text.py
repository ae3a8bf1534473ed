"""Column expressions over lines of text: words, lengths, blankness, line splitting.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (general category L). Digits,
# apostrophes, underscores, combining marks, emoji and spaces all separate words.
WORD_PATTERN = r"\p{L}+"

# Line terminators of a line-oriented text reader: CRLF, then a lone CR or LF.
# Vertical tab, form feed, U+0085 and U+2028 are deliberately not terminators.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"

# A line is blank when it holds no character above U+0020 (the characters a
# classic trim removes). No-break and ideographic spaces therefore count as content.
CONTENT_CHAR_PATTERN = r"[^\x00-\x20]"

# Byte-order mark at the very start of a decoded body.
LEADING_BOM_PATTERN = "^\ufeff"


def col(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def letter_runs(line: str | Column) -> Column:
    """Array of the maximal letter runs of ``line``, in order, case kept."""
    return F.regexp_extract_all(col(line), F.lit(WORD_PATTERN), 0)


def words(line: str | Column) -> Column:
    """Array of the lower-cased words of ``line``.

    Lower-casing comes after splitting: lower-casing first would turn ``İ`` into
    ``i`` plus a combining dot, which is not a letter and would split the word.
    Spark lower-cases with the locale-independent full Unicode mapping,
    final sigma included.
    """
    return F.transform(letter_runs(line), lambda w: F.lower(w))


def utf16_length(line: str | Column) -> Column:
    """Length of ``line`` in UTF-16 code units (astral characters count 2), as BIGINT."""
    return F.shiftright(F.octet_length(F.encode(col(line), "UTF-16LE")), 1).cast("long")


def is_blank(line: str | Column) -> Column:
    """True when nothing is left of ``line`` after trimming characters at or below U+0020."""
    return ~col(line).rlike(CONTENT_CHAR_PATTERN)


def decode_utf8(payload: str | Column) -> Column:
    """Decode bytes as UTF-8, each maximal ill-formed subsequence becoming one U+FFFD."""
    return F.make_valid_utf8(col(payload).cast("string"))


def split_lines(text: str | Column) -> Column:
    """Array of the lines of ``text``, split at LF, CR or CRLF.

    A terminator at the very end starts no further line, so ``'a\\n'`` is one
    line, ``'\\n'`` one empty line and ``''`` no line at all.
    """
    parts = F.split(col(text), LINE_BREAK_PATTERN, -1)
    return F.when(
        F.element_at(parts, -1) == F.lit(""),
        F.slice(parts, 1, F.size(parts) - 1),
    ).otherwise(parts)


def body_lines(body: str | Column) -> Column:
    """Lines of a raw UTF-8 file body, after dropping a leading byte-order mark."""
    text = F.regexp_replace(decode_utf8(body), LEADING_BOM_PATTERN, "")
    return split_lines(text)
