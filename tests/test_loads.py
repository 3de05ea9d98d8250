"""Whole loads against plain Python over the same rows: archives, records with cells, law snapshots, named tables."""

import collections
import io
import os
import zipfile

import pyarrow.parquet as pq

from roadlake.plans import history, laws, risk, yearly
from roadlake.session import fresh_dir
from roadlake.sources.archives import parse_csv
from pyspark.sql import functions as F


def test_archives_reach_the_typed_table_once(spark, sf):
    members = {}
    for a in pq.read_table(os.path.join(sf, "crash_archives.parquet")).to_pylist():
        if a["status"] != 200 or not a["content"] or not zipfile.is_zipfile(io.BytesIO(a["content"])):
            continue
        packed = zipfile.ZipFile(io.BytesIO(a["content"]))
        for m in packed.infolist():
            name = m.filename.split("/")[-1]
            if name.lower() == "accident.csv" and m.file_size:
                key = (a["year"], a["scope"].strip().title(), name)
                members[key] = max(members.get(key, ("", "", b"")), (m.filename, a["url"], packed.read(m)))
    want = collections.Counter()
    for (year, *_), (_, _, content) in members.items():
        header, records = parse_csv(content)
        for values in records:
            r = dict(zip(map(str.upper, header), values))
            if r["ST_CASE"] is not None and r["YEAR"] is not None:
                want[year, r.get("STATENAME"), r.get("COUNTYNAME"), r.get("TWAY_ID")] += 1
    lake = fresh_dir(spark, "test-archives")
    for _ in range(2):
        got = yearly.archives_to_analysis(spark, sf, lake).collect()
        assert collections.Counter((r.source_year, r.state_name, r.county_name, r.tway_id) for r in got) == want
    ledger = [r.file_path for r in spark.read.parquet(f"{lake}/config/ingest_ledger").collect()]
    assert len(ledger) == len(set(ledger)) > 0


def test_law_snapshot_replaces_bronze_and_adds_states_once(spark, sf):
    lake = fresh_dir(spark, "test-snapshot")
    first = laws.load_law_snapshot_rows(spark, sf, lake).collect()
    chosen = laws.load_latest_law_snapshot(spark, sf, lake).first().object_name
    rows = [r for r in pq.read_table(os.path.join(sf, "law_snapshot_rows.parquet")).to_pylist() if r["object_name"] == chosen]
    assert sorted(r.state for r in first) == sorted(r["state"].lower() for r in rows if r["state"] is not None)
    assert spark.read.parquet(f"{lake}/bronze/motorcycle_helmet_laws").count() == len(rows)
    assert laws.load_law_snapshot_rows(spark, sf, lake).count() == len(first)


def test_law_groups(spark):
    texts = {"all riders": "universal", "no law": "none", "none": "none", "riders younger than 18": "partial", "": "unknown", None: "unknown",
             "northern counties": "partial"}
    df = spark.createDataFrame([(t,) for t in texts], "law string")
    assert {r.law: r.kind for r in df.select("law", risk.law_group(F.col("law")).alias("kind")).collect()} == texts


def test_covered_riders(spark):
    """Made-up laws, ages and seats."""
    cases = [("all riders", 99, False, "yes"), ("drivers younger than 21 and all passengers", 30, True, "yes"), ("no law", 10, False, "no"), (None, 10, False, "unknown"),
             ("riders younger than 18", 17, False, "yes"), ("riders younger than 18", 18, True, "no"), ("riders 17 and younger; novices younger than 21", 17, False, "yes"),
             ("riders 17 and younger; novices younger than 21", 18, False, "no"), ("riders younger than 18", 998, False, "unknown"), ("novices", 17, False, "unknown")]
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, law string, age int, passenger boolean, want string")
    assert [(r.i, r.got) for r in df.select("i", risk.covered(F.col("law"), F.col("age"), F.col("passenger")).alias("got")).orderBy("i").collect()] == [
        (i, c[3]) for i, c in enumerate(cases)]


def test_every_rider_is_counted_under_one_law(spark, sf):
    rows = risk.helmet_law_compliance(spark, sf).collect()
    trend = risk.helmet_law_trend(spark, sf).collect()
    assert sum(r.deaths for r in rows) == sum(r.deaths for r in trend) > 0
    assert {r.covered for r in rows} <= {"yes", "no", "unknown"} and len({(r.state, r.year, r.covered) for r in rows}) == len(rows)


def test_history_grows_in_any_order(spark, sf):
    everything = sorted(map(tuple, history.crash_version_history(spark, sf).collect()), key=str)
    base, lake = fresh_dir(spark, "test-history"), fresh_dir(spark, "test-history-lake")
    rows = spark.read.parquet(f"{sf}/crash_rows.parquet")
    spark.read.parquet(f"{sf}/file_listing.parquet").write.parquet(f"{base}/file_listing.parquet")
    for part in (rows.where("source_file LIKE '%r2/%'"), rows):
        part.write.mode("overwrite").parquet(f"{base}/crash_rows.parquet")
        got = history.crash_version_history(spark, base, lake).collect()
    assert sorted(map(tuple, got), key=str) == everything
