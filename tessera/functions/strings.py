"""Field extraction and strict number parsing for raw delimited text.

Everything here is a native Column expression, so it runs inside whole-stage codegen and
never raises under ANSI mode: malformed input gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSIGNED_DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tabs(c: str | Column) -> Column:
    """Remove tab characters from both ends (spaces are kept)."""
    return F.btrim(col_of(c), F.lit("\t"))


def strip_line_end(c: str | Column) -> Column:
    """Remove tabs from both ends, then one trailing carriage return."""
    return F.regexp_replace(strip_tabs(c), r"\r\z", "")


def split_fields(c: str | Column, sep: str = ",") -> Column:
    """Split at every separator, with no quoting; empty fields are kept."""
    return F.split(col_of(c), sep, -1)


def field_from_end(fields: Column, n: int) -> Column:
    """The ``n``-th field counted from the right (1 = last); NULL on shorter lines."""
    return F.when(F.size(fields) >= n, F.element_at(fields, -n))


def field_from_start(fields: Column, n: int) -> Column:
    """The ``n``-th field from the left (1-based); NULL on shorter lines."""
    return F.when(F.size(fields) >= n, F.element_at(fields, n))


def unsigned_long(c: str | Column) -> Column:
    """ASCII digits that fit a signed 64-bit integer, else NULL (``0`` is valid)."""
    s = col_of(c)
    return F.when(s.rlike(UNSIGNED_DIGITS), s.try_cast("bigint"))


def unsigned_int(c: str | Column) -> Column:
    """ASCII digits that fit a signed 32-bit integer, else NULL."""
    s = col_of(c)
    return F.when(s.rlike(UNSIGNED_DIGITS), s.try_cast("int"))


def signed_integer(c: str | Column, type_name: str = "int") -> Column:
    """An optional ``-`` and ASCII digits fitting ``type_name``, else NULL."""
    s = col_of(c)
    return F.when(s.rlike(SIGNED_DIGITS), s.try_cast(type_name))


def finite_decimal(c: str | Column) -> Column:
    """A plain decimal number such as ``-12.5`` or ``47.3``, else NULL."""
    s = col_of(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def iso_date(c: str | Column) -> Column:
    """A real calendar date written ``yyyy-mm-dd``, else NULL."""
    s = col_of(c)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
