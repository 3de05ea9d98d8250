"""Jobs that write tables: reruns add nothing, failures hold the mark, loads can resume."""

import os

from pyspark.sql import functions as F

from roadlake.plans import typed
from roadlake.session import fresh_dir
from roadlake.sources.tables import append_table, read_table


def _marks(spark, base, lake):
    path = f"{lake}/config/run_marks"
    append_table(read_table(spark, base, "run_marks").select("id", "last_run", F.lit(0).cast("long").alias("seq")), path)
    return path


def test_failed_entity_holds_the_mark(spark, sf):
    lake = fresh_dir(spark, "test-refresh")
    marks = _marks(spark, sf, lake)
    staged = typed.staged_inputs(spark, sf)
    staged["drugs"] = None
    ledger = read_table(spark, sf, "ingest_ledger")
    rep = {r.entity: (r.rows_appended, r.status) for r in typed.refresh_analysis(spark, staged, ledger, marks, lake).collect()}
    assert rep["drugs"] == (0, "failed") and all(s == "ok" for e, (_, s) in rep.items() if e != "drugs")
    assert spark.read.parquet(marks).where("seq > 0").count() == 0
    staged["drugs"] = read_table(spark, sf, "drug_test_rows")
    rep2 = {r.entity: r.rows_appended for r in typed.refresh_analysis(spark, staged, ledger, marks, lake).collect()}
    assert rep2["accident"] == 0 and rep2["drugs"] > 0
    assert spark.read.parquet(marks).where("seq > 0").count() == 1
    assert typed.refresh_analysis(spark, staged, ledger, marks, lake).count() == 0


def test_result_does_not_depend_on_partition_count(spark, sf):
    from roadlake.plans import fatalities

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    a = rows(fatalities.crashes_by_state_year_law(spark, sf).fillna("none"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows(fatalities.crashes_by_state_year_law(spark, sf).fillna("none"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_year_by_year_equals_all_at_once(spark, sf):
    from roadlake.specs import table_spec

    spec = table_spec("distract")
    raw = read_table(spark, sf, "distract_rows")
    year = F.regexp_extract("source_file", r"/([0-9]{4})/", 1)
    together, apart = fresh_dir(spark, "test-together"), fresh_dir(spark, "test-apart")
    typed.refresh_entity(spark, raw, spec, f"{together}/t")
    for y in sorted(r[0] for r in raw.select(year).distinct().collect()):
        typed.refresh_entity(spark, raw.where(year == y), spec, f"{apart}/t")
    typed.refresh_entity(spark, raw, spec, f"{apart}/t")
    a = spark.read.parquet(f"{together}/t").select(*spec.names)
    b = spark.read.parquet(f"{apart}/t").select(*spec.names)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
