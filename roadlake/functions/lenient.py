"""Lenient typing of staged text.

Staged crash files keep every value as text. Typing never fails a row: a value
that cannot be read becomes NULL. All helpers return JVM-side expressions so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that CSV readers treat as missing (the pandas defaults).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A plain decimal number: sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain integer: sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: blank, tab, line feed, carriage return, form feed, vertical tab.
ASCII_WS = " \t\n\r\f\u000b"


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding ASCII white space (blanks, tabs, line ends) from codes and keys.

    ``btrim`` with a character set is a plain scan, several times cheaper than
    a regular expression on every cell of a wide table.
    """
    return F.btrim(_col(c), F.lit(ASCII_WS))


def strip_text(c: str | Column) -> Column:
    """Remove surrounding white space of free text, Unicode spaces (such as no-break space) included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_na_token(c: str | Column, tokens=NA_TOKENS) -> Column:
    return _col(c).isin(list(tokens))


def lenient_int(c: str | Column, kind: str = "int") -> Column:
    """Trimmed text read as a decimal number, rounded half away from zero.

    NULL when the text is not a decimal number or the value needs more bits than
    ``kind`` has: 32, or 64 for 'long'. Integer text is cast directly; other decimal text such as '7.0',
    '2.5' or '1e2' goes through a decimal and is rounded. Casts run only on
    text the patterns accept: a failed cast costs a JVM exception, which would
    dominate on label columns.
    """
    t = strip_ws(c)
    rounded = F.round(t.try_cast("decimal(38,18)"), 0).try_cast(kind)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(kind)).when(t.rlike(DECIMAL_TEXT), rounded)


def _decimal_number(c: str | Column, to: str) -> Column:
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(to))


def lenient_float(c: str | Column) -> Column:
    """Trimmed decimal text as a 32-bit float; NULL for letters such as '1.5f', 'NaN' or 'inf'."""
    return _decimal_number(c, "float")


def lenient_double(c: str | Column) -> Column:
    """Trimmed decimal text as a 64-bit double; NULL for letters such as '2D', 'NaN' or 'inf'."""
    return _decimal_number(c, "double")
