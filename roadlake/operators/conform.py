"""Schema alignment and typed projection of staged text tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.lenient import lenient_double, lenient_float, lenient_int
from roadlake.specs import TableSpec


def column_lookup(df: DataFrame) -> dict[str, str]:
    """Upper-cased column name → actual name, so names match ignoring case."""
    out: dict[str, str] = {}
    for name in df.columns:
        out.setdefault(name.upper(), name)
    return out


def conform_schema(df: DataFrame, target: Iterable[str | T.StructField] | None = None) -> DataFrame:
    """Select the target columns in order; missing ones become NULL, extra ones are dropped.

    Names match ignoring case. A target given as names keeps the input types
    (NULL string for missing columns); a target of fields casts to their types.
    """
    if target is None:
        return df
    have = column_lookup(df)
    cols: list[Column] = []
    for t in target:
        name, dtype = (t.name, t.dataType) if isinstance(t, T.StructField) else (t, None)
        src = have.get(name.upper())
        if src is None:
            cols.append(F.lit(None).cast(dtype or T.StringType()).alias(name))
        elif dtype is None:
            cols.append(F.col(f"`{src}`").alias(name))
        else:
            cols.append(F.col(f"`{src}`").cast(dtype).alias(name))
    return df.select(*cols)


def coerce_nullable_ints(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Integral columns and those named become nullable 64-bit; text is read leniently and bad values become NULL."""
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    names = set(columns or [])
    out = []
    for f in df.schema.fields:
        if f.name in names and isinstance(f.dataType, T.StringType):
            out.append(lenient_int(F.col(f"`{f.name}`"), "long").alias(f.name))
        elif isinstance(f.dataType, integral) or f.name in names:
            out.append(F.col(f"`{f.name}`").try_cast("long").alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


def typed_value(c: Column, dtype: str) -> Column:
    if dtype == "int":
        return lenient_int(c)
    if dtype == "float":
        return lenient_float(c)
    if dtype == "double":
        return lenient_double(c)
    return c.cast("string")


def require_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep rows whose required raw key columns are all non-null (tested before typing).

    Written as ``isNotNull`` conditions, which reach the Parquet scan as pushed
    filters (``dropna`` would not).
    """
    have = column_lookup(df)
    missing = [r for r in spec.required_raw if r.upper() not in have]
    if missing:
        raise ValueError(f"{spec.entity}: key columns {missing} are missing from the input")
    cond = F.lit(True)
    for r in spec.required_raw:
        cond = cond & F.col(f"`{have[r.upper()]}`").isNotNull()
    return df.where(cond)


def missing_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Raw columns the spec reads that the input lacks (they become NULL)."""
    have = column_lookup(df)
    return [c.raw for c in spec.columns if c.raw.upper() not in have]


def typed_projection(df: DataFrame, spec: TableSpec, source_file: str = "source_file",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``select`` that renames and leniently casts every raw column of the spec.

    Missing raw columns give NULL. With a year-scoped spec, ``source_year`` is
    the first four-digit segment of the row's staged file. Columns named in
    ``keep`` are carried along unchanged after the typed ones.
    """
    from roadlake.functions.paths import first_year_segment

    have = column_lookup(df)
    cols = []
    for c in spec.columns:
        src = have.get(c.raw.upper())
        value = F.col(f"`{src}`") if src else F.lit(None).cast("string")
        cols.append(typed_value(value, c.dtype).cast(c.dtype).alias(c.name))
    if spec.year_scoped:
        cols.append(first_year_segment(F.col(f"`{have.get(source_file.upper(), source_file)}`")).alias("source_year"))
    cols += [F.col(f"`{k}`").alias(f"_{k}") for k in keep]
    return df.select(*cols).withColumnsRenamed({f"_{k}": k for k in keep})


def typed_rows(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows ready to append to a typed table: key null test on raw values, then typing."""
    return typed_projection(require_keys(df, spec), spec, keep=keep)


def lowercase_text(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Cast to string, lower-case and rename each column of ``mapping`` (source → target)."""
    have = column_lookup(df)
    cols = []
    for src, dst in mapping.items():
        name = have.get(src.upper())
        value = F.col(f"`{name}`").cast("string") if name else F.lit(None).cast("string")
        cols.append(F.lower(value).alias(dst))
    return df.select(*cols)


def union_to_newest_schema(frames: list[tuple[int, DataFrame]]) -> DataFrame:
    """Union yearly frames in the columns of the newest year's frame, keeping every row.

    ``frames`` pairs each frame with its year. Columns only older years have are
    dropped; columns older years lack are NULL. Names match ignoring case.
    """
    if not frames:
        raise ValueError("no frames to union")
    newest = max(frames, key=lambda p: p[0])[1]
    target = newest.columns
    out = None
    for _, f in frames:
        part = conform_schema(f, target)
        out = part if out is None else out.unionByName(part)
    return out
