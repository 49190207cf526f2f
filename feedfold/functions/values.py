"""Scalar column expressions: missing-value tests and fills, key normalisation, rounding, widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """True where a value is null, or NaN for floating columns.  Empty text is a value."""
    if isinstance(dtype, FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def filled(col: Column, dtype: T.DataType, text_fill: str = "0") -> Column:
    """The value with missing entries replaced by zero.

    Null and NaN numbers become 0, null and empty text becomes ``text_fill``; whitespace-only
    text, negative numbers and every other value stay.  Other types pass through unchanged.
    """
    if isinstance(dtype, T.StringType):
        return F.when(col.isNull() | (col == F.lit("")), F.lit(text_fill)).otherwise(col)
    if isinstance(dtype, FLOAT_TYPES):
        return F.when(col.isNull() | F.isnan(col), F.lit(0.0).cast(dtype)).otherwise(col)
    if isinstance(dtype, INTEGRAL_TYPES) or isinstance(dtype, T.DecimalType):
        return F.coalesce(col, F.lit(0).cast(dtype))
    return col


def normalize_key(col: Column) -> Column:
    """Join key as the feeds are matched: upper-cased, spaces kept."""
    return F.upper(col)


def trimmed_key(col: Column) -> Column:
    """Key with leading and trailing spaces removed and upper-cased."""
    return F.upper(F.trim(col))


def round_half_away(col: Column, dtype: T.DataType | None = None) -> Column:
    """Round to a whole number, halves away from zero, as a bigint.

    Text is read as a decimal number first; a bare cast would truncate instead.
    """
    if dtype is not None and isinstance(dtype, T.StringType):
        col = col.cast(T.DecimalType(38, 10))
    return F.round(col, 0).cast(T.LongType())


def round_half_even(col: Column, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, halves to even, on its binary value.

    ``rint(x * 10^scale) / 10^scale`` is NumPy's rule: 0.545 (stored just above the tie)
    becomes 0.55 and 1.015 (stored just below) becomes 1.01.  ``bround`` would round the
    shortest decimal text of the double instead and give 0.54 and 1.02.
    """
    factor = float(10 ** scale)
    return F.rint(col * F.lit(factor)) / F.lit(factor)


def steady_half_even(col: Column, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, halves to even, the same for sums added in any order.

    The last binary digits of a sum depend on that order and would decide ties by chance, so the
    scaled value is first rounded to six decimals.
    """
    factor = float(10 ** scale)
    return F.rint(F.round(col * F.lit(factor), 6)) / F.lit(factor)


def cut_width(col: Column, width: int) -> Column:
    """Keep the first ``width`` characters (code points) of a text value; nulls stay null."""
    return F.when(F.length(col) > width, F.substring(col, 1, width)).otherwise(col)
