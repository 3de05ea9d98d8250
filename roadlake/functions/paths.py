"""Parsing of object keys such as 'parquet/crash/2019/National/p004-03r1/ACCIDENT.parquet'."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_year_segment(c: str | Column) -> Column:
    """The first '/'-segment made of exactly four digits, as an int; NULL if none."""
    y = F.regexp_extract(_col(c), r"(?:^|/)([0-9]{4})(?=/|$)", 1)
    return F.when(y != "", y.cast("int"))


def path_segment(c: str | Column, n: int) -> Column:
    """The n-th (1-based) '/'-segment, NULL when the key has fewer."""
    return F.try_element_at(F.split(_col(c), "/"), F.lit(n))


def file_stem(c: str | Column, suffix: str = ".parquet") -> Column:
    """File name after the last '/', without the given (case-sensitive) suffix."""
    base = F.substring_index(_col(c), "/", -1)
    return F.regexp_replace(base, re.escape(suffix) + "$", "")
