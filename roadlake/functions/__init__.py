"""Column expressions shared by every operator: lenient typing, path parsing and text rules."""

from roadlake.functions.lenient import (
    NA_TOKENS,
    is_na_token,
    lenient_double,
    lenient_float,
    lenient_int,
    strip_text,
    strip_ws,
)
from roadlake.functions.paths import first_year_segment, path_segment, file_stem
from roadlake.functions.labels import STATE_NAMES

__all__ = [
    "NA_TOKENS",
    "STATE_NAMES",
    "file_stem",
    "first_year_segment",
    "is_na_token",
    "lenient_double",
    "lenient_float",
    "lenient_int",
    "path_segment",
    "strip_text",
    "strip_ws",
]
