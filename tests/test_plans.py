"""Physical plans keep column pruning, filter pushdown and bounded broadcasts."""

import contextlib
import io
import os
import re

from roadlake.operators.conform import typed_rows
from roadlake.plans import fatalities, risk, typed
from roadlake.session import fresh_dir
from roadlake.sources.tables import append_table, writing_partitions_unsorted
from roadlake.specs import table_spec


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_reads_only_its_columns(spark, sf):
    text = plan_text(fatalities.fatalities_by_hour_weekday(spark, sf))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(re.findall(r"(\w+):string", s)) <= {"STATE", "ST_CASE", "DAY_WEEK", "HOUR", "FATALS",
                                                                     "source_file"} for s in schemas)


def test_raw_key_test_reaches_the_scan(spark, sf):
    raw = spark.read.parquet(os.path.join(sf, "distract_rows.parquet"))
    text = plan_text(typed_rows(raw, table_spec("distract")))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("IsNotNull(ST_CASE)" in p and "IsNotNull(VEH_NO)" in p for p in pushed)


def test_law_table_is_broadcast(spark, sf):
    text = plan_text(fatalities.crashes_by_state_year_law(spark, sf))
    assert "BroadcastHashJoin LeftOuter" in text


def test_newest_distractions_are_never_broadcast(spark, sf):
    assert "Broadcast" not in plan_text(fatalities.distraction_by_year(spark, sf))


def test_vehicles_with_factors_are_never_broadcast(spark, sf):
    assert "Broadcast" not in plan_text(risk.vehicle_factor_deaths(spark, sf))


def sorted_writes(spark, monkeypatch) -> list[bool]:
    """Gets, for each typed table written by year from now on, whether its rows are sorted first."""
    found = []
    spark.sql("DROP TABLE IF EXISTS by_year")
    spark.sql(f"CREATE TABLE by_year (n int, source_year int) USING parquet PARTITIONED BY (source_year) LOCATION '{fresh_dir(spark, 'by-year')}'")

    def append(df, path, partition_by=None):
        if partition_by:
            found.append("Sort" in spark.sql("EXPLAIN INSERT INTO by_year SELECT 1, cast(id as int) FROM range(9)").first()[0])
        append_table(df, path, partition_by)

    monkeypatch.setattr(typed, "append_table", append)
    return found


def test_typed_entities_are_written_without_a_sort(spark, odd, monkeypatch):
    found = sorted_writes(spark, monkeypatch)
    staged = {e: spark.read.parquet(os.path.join(odd, f"{typed.STAGED_TABLES[e]}.parquet")) for e in ("accident", "drugs")}
    typed.type_entities(spark, staged, fresh_dir(spark, "test-unsorted"))
    assert found == [False, False]


def test_refreshed_tables_are_written_without_a_sort(spark, odd, monkeypatch):
    found = sorted_writes(spark, monkeypatch)
    assert {r.status for r in typed.refresh_analysis_tables(spark, odd).collect()} == {"ok"}
    assert found == [False] * len(typed.STAGED_TABLES)


def test_unsorted_writes_keep_all_rows_of_any_number_of_partitions(spark):
    setting, path = "spark.sql.maxConcurrentOutputFileWriters", fresh_dir(spark, "test-partitions")
    rows = spark.range(0, 600, 1, 2).selectExpr("id div 2 as n", "cast(nullif(id % 7, 0) as int) as year")
    before = spark.conf.get(setting)
    for most in (3, 20):  # fewer than the years, and more
        with writing_partitions_unsorted(spark, most):
            assert spark.conf.get(setting) == str(most)
            append_table(rows, path, ["year"])
    assert spark.conf.get(setting) == before
    got = spark.read.parquet(path).select("n", "year")
    assert sorted(map(str, got.collect())) == sorted(2 * [str(r) for r in rows.collect()])
