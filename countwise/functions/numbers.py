"""Lenient integer parsing of raw count text.

Daily counts arrive as text. A value is accepted only when it is an optional
``+`` or ``-`` followed by decimal digits of any script and fits in 32 bits;
anything else (null, empty, padded, fractional, exponent, junk, overflow)
reads as 0, and that 0 still counts in averages.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from countwise.functions.text import col

# Whole-string match of a signed run of ASCII digits; \A and \z so that a
# trailing newline is not accepted the way "$" would accept it.
SIGNED_DIGITS_PATTERN = r"\A[+-]?[0-9]+\z"


@lru_cache(maxsize=1)
def non_ascii_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit (category Nd) and its ASCII value, as two
    equally long strings for ``translate``. Built from the Unicode database
    rather than listed, since there are several hundred of them."""
    digits, values = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            digits.append(ch)
            values.append(str(unicodedata.decimal(ch)))
    return "".join(digits), "".join(values)


def ascii_digits(text: str | Column) -> Column:
    """``text`` with decimal digits of every script replaced by ASCII digits."""
    digits, values = non_ascii_digits()
    return F.translate(col(text), digits, values)


def int_or_zero(text: str | Column) -> Column:
    """Parse ``text`` as a 32-bit integer, giving 0 whenever it is not one."""
    t = ascii_digits(text)
    parsed = F.when(t.rlike(SIGNED_DIGITS_PATTERN), t.try_cast("int"))
    return F.coalesce(parsed, F.lit(0))


def low32_signed(value: str | Column) -> Column:
    """The low 32 bits of a BIGINT read as a signed INT (wraps, never fails)."""
    low = col(value).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.when(low >= F.lit(1 << 31), low - F.lit(1 << 32)).otherwise(low).cast("int")
