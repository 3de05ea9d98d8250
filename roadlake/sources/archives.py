"""Yearly crash archives: ZIP members, raw landing, Latin-1 CSV parsing and all-string Parquet.

An archive is one row (url, year, scope, status, content). Unzipping and CSV
parsing are per-archive Python work on executors (``mapInPandas``), so
archives are spread over tasks; only file names and counts reach the driver.
Files are written through ``pyarrow.fs``: to local paths, HDFS, S3, Google
Cloud Storage and Azure (``abfs``).
"""

from __future__ import annotations

import csv
import io
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.lenient import NA_TOKENS, strip_ws

MEMBER_SCHEMA = ("url string, year int, scope string, archive_status string, member string, size bigint, "
                 "content binary")
RECORD_SCHEMA = "url string, member string, header array<string>, record int, values array<string>"
UTF8_BOM = "ï»¿"

# Content types of landed members by lower-cased extension.
CONTENT_TYPES = {".csv": "text/csv", ".txt": "text/plain"}
DEFAULT_CONTENT_TYPE = "application/octet-stream"


def normalise_scope(c) -> F.Column:
    """Scope without surrounding white space, each word title-cased (' national' → 'National')."""
    return F.initcap(strip_ws(c))


def archive_manifest(periods: DataFrame, template: str) -> DataFrame:
    """Download URL of each (year, scope) period from a template with ``{year}`` and ``{scope}``."""
    scope = normalise_scope("scope")
    url = F.replace(F.replace(F.lit(template), F.lit("{year}"), F.col("year").cast("string")),
                    F.lit("{scope}"), scope)
    return periods.select(F.col("year").cast("int").alias("year"), scope.alias("scope"), url.alias("url"))


def _members_of(url, year, scope, status, content, unpack: bool) -> Iterator[tuple]:
    if status != 200 or content is None:
        yield (url, year, scope, "not_found", None, None, None)
        return
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
    except (zipfile.BadZipFile, ValueError, OSError):
        yield (url, year, scope, "unreadable", None, None, None)
        return
    found = False
    for info in infos:
        if info.is_dir() or info.file_size <= 0:
            continue
        try:
            data = zf.read(info) if unpack else None
        except (zipfile.BadZipFile, zlib.error, RuntimeError, NotImplementedError, EOFError, OSError):
            data = None  # damaged, encrypted or packed in an unknown way
        found = True
        yield (url, year, scope, "ok", info.filename, int(info.file_size), data)
    if not found:
        yield (url, year, scope, "empty", None, None, None)


def zip_members(archives: DataFrame, unpack: bool = True) -> DataFrame:
    """Non-empty, non-folder members of each archive, any extension, with their bytes.

    A member that can't be read keeps its row, with NULL content. Without
    ``unpack`` names and sizes come from the ZIP directory alone, and no row
    has content.

    An archive that gives no member yields one row with NULL member and an
    archive_status of 'not_found' (no content), 'unreadable' (not a ZIP) or
    'empty'. The scope is normalised.
    """
    src = archives.select("url", F.col("year").cast("int").alias("year"), normalise_scope("scope").alias("scope"),
                          F.col("status").cast("int").alias("status"), "content")

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["url", "year", "scope", "archive_status", "member", "size", "content"]
        for b in batches:
            for r in b.itertuples(index=False):
                for member in _members_of(*r, unpack):  # one at a time, as they can be large
                    yield pd.DataFrame([member], columns=cols)

    return src.mapInPandas(explode, MEMBER_SCHEMA)


def is_csv(member: F.Column) -> F.Column:
    return F.lower(member).endswith(".csv")


def raw_key(prefix: str = "raw/crash") -> F.Column:
    base = F.substring_index("member", "/", -1)
    return F.concat_ws("/", F.lit(prefix), F.col("year").cast("string"), F.col("scope"), base)


def parquet_key_of(key: F.Column) -> F.Column:
    """The staged key of a raw CSV key: every 'raw/' → 'parquet/', the '.csv' ending (any case) → '.parquet'."""
    return F.regexp_replace(F.replace(key, F.lit("raw/"), F.lit("parquet/")), r"(?i)\.csv$", ".parquet")


def content_type(member: F.Column) -> F.Column:
    ext = F.lower(F.regexp_extract(member, r"(\.[^./]*)$", 1))
    types = F.create_map(*[x for k, v in CONTENT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(types, ext), F.lit(DEFAULT_CONTENT_TYPE))


def parse_csv(content: bytes, na_tokens=NA_TOKENS) -> tuple[list[str], list[list[str | None]]]:
    """Header and records of Latin-1 CSV bytes; NA tokens become None, other text is kept as is.

    A leading UTF-8 byte-order mark is removed from the header; quoted fields
    may hold commas, doubled quotes and line breaks; blank lines are skipped.
    """
    text = content.decode("latin-1")
    if text.startswith(UTF8_BOM):
        text = text[len(UTF8_BOM):]
    csv.field_size_limit(2 ** 31 - 1)
    reader = csv.reader(io.StringIO(text, newline=""))
    header: list[str] | None = None
    records: list[list[str | None]] = []
    tokens = set(na_tokens)
    for fields in reader:
        if not fields:
            continue
        if header is None:
            header = fields
            continue
        row = [fields[i] if i < len(fields) else None for i in range(len(header))]
        records.append([None if (v is None or v in tokens) else v for v in row])
    return header or [], records


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["url", "member", "header", "record", "values"]
    for b in batches:
        out = []
        for r in b.itertuples(index=False):
            header, records = parse_csv(r.content)
            for i, values in enumerate(records, 1):
                out.append((r.url, r.member, header, i, values))
        yield pd.DataFrame(out, columns=cols)


def csv_records(members: DataFrame) -> DataFrame:
    """One row per CSV record of each member: header, 1-based record number and field values."""
    return members.select("url", "member", "content").mapInPandas(_records, RECORD_SCHEMA)


def csv_cells(records: DataFrame) -> DataFrame:
    """Long form of CSV records: one row per record and header column."""
    z = records.select("url", "member", "record", F.posexplode(F.arrays_zip("header", "values")).alias("pos", "z"))
    return z.select("url", "member", "record", F.col("z.header").alias("column_name"),
                    F.col("z.values").alias("value"))


def file_system(root: str):
    """The file system of ``root`` and the path in it; Hadoop's names for S3 are understood."""
    import pyarrow as pa
    import pyarrow.fs as pafs

    try:
        return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", root))
    except pa.ArrowInvalid as e:
        raise ValueError(f"Files can't be written to {root}: use a local path or an hdfs, s3a, gs or abfs URI") from e


def _write_bytes(fs, path: str, data: bytes) -> None:
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    with fs.open_output_stream(path) as f:
        f.write(data)


def land_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` unchanged at ``root/key``; returns (key, size) of what was written.

    A retried task rewrites the same keys with the same bytes.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = file_system(root)
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                _write_bytes(fs, f"{base}/{r.key}", r.content)
                out.append((r.key, len(r.content)))
            yield pd.DataFrame(out, columns=["key", "size"])

    return files.select("key", "content").mapInPandas(write, "key string, size bigint")


def _csv_table(content: bytes):
    import pyarrow as pa

    header, records = parse_csv(content)
    columns = list(zip(*records)) if records else [[] for _ in header]
    return pa.table([pa.array(list(col), type=pa.string()) for col in columns], names=header), len(header), len(records)


def stage_csv_files(files: DataFrame, root: str) -> DataFrame:
    """Convert each row's CSV ``content`` into an all-string Parquet file at ``root/parquet_key``.

    Header names are kept; NA tokens are NULL. The file is written under a
    temporary name and moved into place, so a key holds either nothing or a
    whole file; a rerun replaces it. Returns (parquet_key, n_columns, n_rows).
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq

        fs, base = file_system(root)
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                table, ncol, nrow = _csv_table(r.content)
                final = f"{base}/{r.parquet_key}"
                tmp = f"{final}.tmp-{uuid.uuid4().hex}"
                fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                pq.write_table(table, tmp, filesystem=fs)
                fs.move(tmp, final)
                out.append((r.parquet_key, ncol, nrow))
            yield pd.DataFrame(out, columns=["parquet_key", "n_columns", "n_rows"])

    return files.select("parquet_key", "content").mapInPandas(write, "parquet_key string, n_columns int, n_rows bigint")
