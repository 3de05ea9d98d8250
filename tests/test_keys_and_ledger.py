"""Insert-only loads, merges, schema conformance, the ledger and run marks."""

import datetime as dt

from pyspark.sql import functions as F

from roadlake.operators import ledger as L
from roadlake.operators.conform import conform_schema, typed_rows, union_to_newest_schema
from roadlake.operators.keys import insert_new_keys, join_unique, merge_latest
from roadlake.specs import table_spec

UTC = dt.timezone.utc


def test_new_keys_keep_every_batch_row(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(1, "b"), (2, "c"), (2, "d")], "k int, v string")
    assert sorted(r.v for r in insert_new_keys(batch, target, ["k"]).collect()) == ["c", "d"]


def test_null_keys_match_only_when_null_safe(spark):
    raw = spark.createDataFrame([("1", "abc", "x", "p/2020/a.parquet")], "STATE string, ST_CASE string, "
                                "WEATHER string, source_file string")
    spec = table_spec("weather")
    rows = typed_rows(raw, spec)
    target = rows
    assert insert_new_keys(rows, target, spec.match_key).count() == 0
    assert insert_new_keys(rows, target, spec.match_key, null_safe=False).count() == 1


def test_year_scoped_keys(spark):
    raw = spark.createDataFrame([("10001", "1", "1", "parquet/crash/2022/N/r/damage.parquet"),
                                 ("10001", "1", "1", "parquet/crash/2023/N/r/damage.parquet")],
                                "ST_CASE string, VEH_NO string, DAMAGE string, source_file string")
    scoped = typed_rows(raw, table_spec("damage"))
    first = scoped.where("source_year = 2022")
    assert insert_new_keys(scoped, first, table_spec("damage").match_key).count() == 1
    plain = typed_rows(raw, table_spec("damage", year_scoped=False))
    assert insert_new_keys(plain, plain.limit(1), table_spec("damage", year_scoped=False).match_key).count() == 0


def test_merge_is_order_free(spark):
    a = spark.createDataFrame([(1, "f1", 10), (2, "f1", 20)], "k int, source_file string, v int")
    b = spark.createDataFrame([(1, "f2", 11), (3, "f2", 30), (2, "f0", 99)], "k int, source_file string, v int")
    empty = spark.createDataFrame([], a.schema)
    one = merge_latest(merge_latest(empty, a, ["k"]), b, ["k"])
    two = merge_latest(merge_latest(empty, b, ["k"]), a, ["k"])
    again = merge_latest(one, b, ["k"])
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(one) == rows(two) == rows(again) == [(1, "f2", 11), (2, "f1", 20), (3, "f2", 30)]


def test_union_to_newest_schema_ignores_case(spark):
    y23 = spark.createDataFrame([("1", "2", "3")], "A string, B string, C string")
    y22 = spark.createDataFrame([("4", "5", "6")], "b string, a string, D string")
    u = union_to_newest_schema([(2022, y22), (2023, y23)])
    assert u.columns == ["A", "B", "C"]
    assert sorted(tuple(r) for r in u.collect()) == [("1", "2", "3"), ("5", "4", None)]
    assert conform_schema(y22, None).columns == y22.columns


def test_run_marks_and_new_files(spark):
    ledger = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, tzinfo=UTC)), ("b", dt.datetime(2024, 2, 1, tzinfo=UTC))],
                                   "file_path string, ingested_at timestamp")
    marks = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, tzinfo=UTC)), (1, None), (2, None)],
                                  "id int, last_run timestamp")
    assert L.count_new_since(ledger, marks).collect()[0]["new_files"] == 1
    assert L.count_new_since(ledger, marks.where("id = 2")).collect()[0]["new_files"] == 2
    history = marks.withColumn("seq", F.lit(0).cast("long"))
    earlier = dt.datetime(2000, 1, 1, tzinfo=UTC)
    moved = history.unionByName(L.next_marks(history, 1, earlier))
    cur = {r.id: r.last_run for r in L.latest_marks(moved).collect()}
    assert cur[1].year == 2000 and cur[2] is None


def test_recording_twice_changes_nothing(spark):
    ledger = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, tzinfo=UTC))], "file_path string, ingested_at timestamp")
    files = spark.createDataFrame([("a",), ("b",), ("b",)], "path string")
    at = dt.datetime(2026, 1, 1, tzinfo=UTC)
    once = ledger.unionByName(L.record_ingestion(ledger, files, at))
    assert sorted(r.file_path for r in once.collect()) == ["a", "b"]
    assert L.record_ingestion(once, files, at).count() == 0


def test_catalog_rules(spark):
    listing = spark.createDataFrame([
        ("parquet/crash/2019/National/p1/ACCIDENT.parquet",), ("parquet/crash/2019/National/x.PARQUET",),
        ("parquet/crash/2019/x.parquet",), ("raw/crash/2019/National/p1/a.csv",), ("parquet/crash/2019/",),
        ("parquet/crash/nodigits/National/p/a.parquet",)], "object_name string").select(
        "object_name", F.lit(None).cast("timestamp").alias("last_modified"), F.lit(1).cast("long").alias("size"))
    cat = {r.path: (r.entity, r.year, r.scope) for r in L.staged_files(listing).collect()}
    assert cat == {"parquet/crash/2019/National/p1/ACCIDENT.parquet": ("accident", 2019, "National"),
                   "parquet/crash/nodigits/National/p/a.parquet": ("a", None, "National")}
    assert sorted(r.year for r in L.existing_periods(listing).collect()) == [2019]
    missing = L.missing_periods(L.existing_periods(listing), 2018, 2020)
    assert sorted(r.year for r in missing.collect()) == [2018, 2020]


def test_coerce_nullable_ints(spark):
    from roadlake.operators.conform import coerce_nullable_ints

    df = spark.createDataFrame([(1, "7", "x"), (None, "abc", "y")], "a int, b string, c string")
    out = coerce_nullable_ints(df, ["b"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "bigint", "string"]
    assert [tuple(r) for r in out.collect()] == [(1, 7, "x"), (None, None, "y")]


def test_common_and_rare_keys_are_joined_alike(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(50)] + [(f"k{i}", i) for i in range(40)] + [(None, 1)], "key string, i int")
    values = spark.createDataFrame([("hot", 0)] + [(f"k{i}", i) for i in range(30)], "key string, v int")
    want = sorted(map(tuple, rows.join(values, "key").collect()))
    for share in (2, 10, 1000):  # one hot key, one hot key, every key
        assert sorted(map(tuple, join_unique(rows, values, "key", share).collect())) == want
