"""Text renderings of result rows: ``word: n``, ``location:(name);mean`` and ``n:word``."""

from __future__ import annotations

import sys
import math
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.text import col

# The Python helpers below travel with each task by value, so executors need
# no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_line(word: str | Column, n: str | Column) -> Column:
    """``word: n`` with one space after the colon and plain decimal digits."""
    return F.concat(col(word), F.lit(": "), col(n).cast("string"))


def region_label(location: str | Column, name: str | Column) -> Column:
    """``location:(name)``; the name is written as is, parentheses included."""
    return F.concat(col(location), F.lit(":("), col(name), F.lit(")"))


def delimited_row(label: str | Column, value_text: str | Column) -> Column:
    """``label;value`` with no quoting or escaping."""
    return F.concat(col(label), F.lit(";"), col(value_text))


def pair_line(n: str | Column, word: str | Column) -> Column:
    """``n:word`` with no spaces; a null count or word is written as ``null``."""
    return F.concat(
        F.coalesce(col(n).cast("string"), F.lit("null")),
        F.lit(":"),
        F.coalesce(col(word), F.lit("null")),
    )


def shortest_double_text(x: float) -> str:
    """Render a double the way ``java.lang.Double.toString`` specifies it.

    The digits are the shortest decimal that reads back to the same double.
    Magnitudes from 10^-3 up to 10^7 are written in plain notation with at least
    one fraction digit (``5.0``, ``-0.5``); others as ``d.dddEn`` (``1.0E7``,
    ``1.5E-4``).
    """
    x = float(x)
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    exact = Decimal(repr(abs(x))).normalize()
    _, digit_tuple, exponent = exact.as_tuple()
    digits = "".join(map(str, digit_tuple))
    point = len(digits) + exponent - 1  # power of ten of the first digit
    if 1e-3 <= abs(x) < 1e7:
        if point >= 0:
            whole = digits[: point + 1].ljust(point + 1, "0")
            fraction = digits[point + 1 :] or "0"
        else:
            whole = "0"
            fraction = "0" * (-point - 1) + digits
        return f"{sign}{whole}.{fraction}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point}"


@F.pandas_udf(T.StringType())
def double_text(values: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`shortest_double_text`; nulls stay null.

    Spark's own cast follows the JDK, whose older releases sometimes print one
    digit too many, so results that are written as text go through this.
    """
    return values.map(lambda v: None if v is None or pd.isna(v) else shortest_double_text(float(v)))
