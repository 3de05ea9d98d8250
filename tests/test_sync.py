"""Bronze and ledger against a changing listing; the files are made up for the test."""

import datetime as dt
import os

import duckdb

from roadlake.plans import sync
from roadlake.session import fresh_dir


def day(d):
    return dt.datetime(2024, 1, d)


def test_files_are_loaded_reloaded_and_withdrawn_once(spark):
    lake = fresh_dir(spark, "test-sync")
    listing = lambda **f: spark.createDataFrame(list(f.items()) or [], "path string, modified timestamp")
    staged = lambda *rows: {"t": spark.createDataFrame(rows, "source_file string, v int")}
    held = lambda: sorted((r.source_file, r.v) for r in sync.current_rows(spark, lake, "t").collect())
    run = lambda listed, rows: {r.file_path: r.action for r in sync.sync_lake(spark, listed, rows, lake).collect()}
    assert run(listing(a=day(1), b=day(1)), staged(("a", 1), ("a", 1), ("b", 2), ("c", 3))) == {"a": "load", "b": "load"}
    assert held() == [("a", 1), ("a", 1), ("b", 2)]
    later = dt.datetime.now() + dt.timedelta(days=2)
    second = listing(a=later, c=day(1))
    # a run that stops before it publishes changes nothing
    sync.load_files(staged(("a", 9)), spark.createDataFrame([("a",)], "file_path string"), lake, "stopped")
    assert held() == [("a", 1), ("a", 1), ("b", 2)]
    assert run(second, staged(("a", 5), ("c", 3))) == {"a": "reload", "b": "withdraw", "c": "load"}
    assert held() == [("a", 5), ("c", 3)]
    version, ledger = sync.current_ledger(spark, lake)
    assert version == 2 and sorted(r.file_path for r in ledger.collect()) == ["a", "c"]
    # of two runs that both saw version 2, one publishes version 3
    assert sync.publish(spark, ledger, lake, "one", 3) and not sync.publish(spark, ledger.limit(0), lake, "other", 3)
    assert run(listing(a=day(1), c=day(1)), staged()) == {"a": "keep", "c": "keep"}
    assert sync.current_ledger(spark, lake)[0] == 3


def test_given_tables_against_sql(spark, sf):
    tables = " UNION ALL ".join(f"SELECT source_file FROM '{sf}/{t}.parquet'" for t in (*sync.STAGED, "further_rows"))
    listed = f"""SELECT object_name, last_modified FROM '{sf}/file_listing.parquet' WHERE object_name LIKE 'parquet/crash/%.parquet'
        AND len(string_split(object_name, '/')) >= 5 AND regexp_matches(object_name, '(^|/)[0-9]{{4}}(/|$)')"""
    want = duckdb.sql(f"""WITH listed AS ({listed}), n AS (SELECT source_file, count(*) AS n FROM ({tables}) GROUP BY 1)
        SELECT coalesce(object_name, file_path), CASE WHEN object_name IS NULL THEN 'withdraw' WHEN file_path IS NULL THEN 'load'
            WHEN last_modified > ingested_at THEN 'reload' ELSE 'keep' END AS action, CASE WHEN object_name IS NULL THEN 0 ELSE coalesce(n, 0) END
        FROM listed FULL JOIN '{os.path.join(sf, "ingest_ledger.parquet")}' ON object_name = file_path
        LEFT JOIN n ON source_file = coalesce(object_name, file_path)""").fetchall()
    lake = fresh_dir(spark, "test-sync-tables")
    assert sorted(tuple(r) for r in sync.sync_lake_with_listing(spark, sf, lake).collect()) == sorted(want)
    assert {r.action for r in sync.sync_lake_with_listing(spark, sf, lake).collect()} == {"keep"}
