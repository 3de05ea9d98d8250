"""Archive members, CSV parsing, raw landing and staged Parquet, with ZIP bytes built in the test."""

import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from roadlake.sources import archives as A

TEMPLATE = "https://static.example/{year}/{scope}/CRASH{year}{scope}CSV.zip"
# Invented CSV content for the test: a byte-order mark, leading zeros, a Latin-1 byte, an NA token,
# and a quoted field holding a comma and a line break.
ACCIDENT = b'\xef\xbb\xbfST_CASE,STATE,NAME\r\n007,12,Pe\xf1a\r\n8,NA,"Vale, North\nside"\r\n\r\n9,01,"say ""hi"""\r\n'


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def archives_df(spark):
    # Made-up archives for the test: one good ZIP, one body that is not a ZIP, one empty ZIP, one 404.
    good = zip_bytes([("docs/", b""), ("empty.csv", b""), ("d/A.CSV", ACCIDENT), ("notes.txt", b"hello"),
                      ("x/w.csv", b"ST_CASE\n1\n"), ("y/w.csv", b"ST_CASE\n2\n3\n")])
    return spark.createDataFrame([
        ("u1", 2022, " national", 200, good),
        ("u2", 2023, "NATIONAL ", 200, b"<html>maintenance</html>"),
        ("u3", 2021, "National", 200, zip_bytes([("docs/", b"")])),
        ("u4", 2024, "National", 404, None),
    ], "url string, year int, scope string, status int, content binary")


def test_manifest_urls(spark):
    periods = spark.createDataFrame([(2022, "National"), (2022, " texas "), (2022, "PUERTO rico")],
                                    "year int, scope string")
    got = [r.url for r in A.archive_manifest(periods, TEMPLATE).orderBy("scope").collect()]
    assert got == ["https://static.example/2022/National/CRASH2022NationalCSV.zip",
                   "https://static.example/2022/Puerto Rico/CRASH2022Puerto RicoCSV.zip",
                   "https://static.example/2022/Texas/CRASH2022TexasCSV.zip"]


def test_members_skip_folders_empty_and_other_types(spark):
    m = A.zip_members(archives_df(spark))
    csv = {(r.url, r.member) for r in m.where(F.col("member").isNotNull() & A.is_csv(F.col("member"))).collect()}
    assert csv == {("u1", "d/A.CSV"), ("u1", "x/w.csv"), ("u1", "y/w.csv")}
    status = {r.url: r.archive_status for r in m.where(F.col("member").isNull()).collect()}
    assert status == {"u2": "unreadable", "u3": "empty", "u4": "not_found"}
    assert {r.scope for r in m.collect()} == {"National"}


def test_parse_csv_rules():
    header, rows = A.parse_csv(ACCIDENT)
    assert header == ["ST_CASE", "STATE", "NAME"]
    assert rows == [["007", "12", "Peña"], ["8", None, "Vale, North\nside"], ["9", "01", 'say "hi"']]


def test_landing_keys_content_types_and_collisions(spark, tmp_path):
    m = A.zip_members(archives_df(spark)).where(F.col("member").isNotNull()).withColumn("key", A.raw_key())
    got = {r.member: (r.key, r.ct) for r in m.select("member", "key", A.content_type(F.col("member")).alias("ct")).collect()}
    assert got["d/A.CSV"] == ("raw/crash/2022/National/A.CSV", "text/csv")
    assert got["notes.txt"] == ("raw/crash/2022/National/notes.txt", "text/plain")
    A.land_files(m.where(F.col("member") == "d/A.CSV"), str(tmp_path)).collect()
    assert (tmp_path / "raw/crash/2022/National/A.CSV").read_bytes() == ACCIDENT
    keys = spark.createDataFrame([("raw/crash/2022/National/a.CSV",), ("raw/raw/x.csv",)], "k string")
    assert [r[0] for r in keys.select(A.parquet_key_of(F.col("k"))).collect()] == [
        "parquet/crash/2022/National/a.parquet", "parquet/parquet/x.parquet"]


def test_staged_parquet_round_trip(spark, tmp_path):
    files = spark.createDataFrame([("parquet/crash/2022/National/A.parquet", ACCIDENT)],
                                  "parquet_key string, content binary")
    out = A.stage_csv_files(files, str(tmp_path)).collect()
    assert [(r.n_columns, r.n_rows) for r in out] == [(3, 3)]
    table = pq.read_table(tmp_path / "parquet/crash/2022/National/A.parquet")
    assert table.column_names == ["ST_CASE", "STATE", "NAME"]
    assert table.to_pydict()["ST_CASE"] == ["007", "8", "9"] and table.to_pydict()["STATE"][1] is None
    assert all(str(t) == "string" for t in table.schema.types)


def test_listing_members_reads_no_content(spark):
    listed = A.zip_members(archives_df(spark), unpack=False).collect()
    unpacked = A.zip_members(archives_df(spark)).collect()
    assert [r[:-1] for r in listed] == [r[:-1] for r in unpacked]
    assert all(r.content is None for r in listed)


def test_unknown_storage_is_refused_clearly():
    assert A.file_system("/tmp/x")[1] == "/tmp/x"
    with pytest.raises(ValueError, match="can't be written to dbfs"):
        A.file_system("dbfs:/lake")
