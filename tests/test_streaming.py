"""Streams equal their batch results and resume from their checkpoints."""

import glob
import os

from pyspark.sql import functions as F

from roadlake.plans import fatalities
from roadlake.session import fresh_dir, stored
from roadlake.streaming import crash_counts, current_laws
from roadlake.streaming.versioned import KeyedTable
from roadlake.plans.laws import current_laws as batch_laws, law_inputs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_crash_counts_resume_across_arrivals(spark, sf):
    """Files arrive in two steps; a restart on the same checkpoint neither loses nor double counts."""
    work = fresh_dir(spark, "test-stream")
    landing = f"{work}/landing"
    raw = spark.read.parquet(os.path.join(sf, "crash_rows.parquet"))
    year = F.regexp_extract("source_file", r"/([0-9]{4})/", 1).cast("int")
    raw.where(year < 2016).write.parquet(f"{landing}/part=1")
    first = crash_counts.run_crash_counts(spark, landing, raw.schema, work)
    assert first.count() > 0
    raw.where(year >= 2016).write.parquet(f"{landing}/part=2")
    raw.where(year < 2012).write.parquet(f"{landing}/part=3")
    final = crash_counts.run_crash_counts(spark, landing, raw.schema, work)
    batch = fatalities.state_year_deaths(spark, sf).select("state", "year", "crashes", "deaths")
    assert rows(final) == rows(batch)


def test_current_laws_stream_equals_batch(spark, sf):
    got = current_laws.stream_current_laws(spark, sf)
    assert rows(got) == rows(batch_laws(*law_inputs(spark, sf)))


def test_keyed_table_writes_only_changes(spark):
    """Eleven batches, each run twice as after a failure, against a dictionary."""
    ddl = "k int, s string, v int"
    table, want = KeyedTable(spark, fresh_dir(spark, "test-keyed"), ddl, ["k", "s"]), {}
    assert table.read().count() == 0
    for batch in range(11):
        changes = {(k if k else None, "x"): batch * 100 + k for k in range(batch % 4, 12, batch % 3 + 2)} if batch != 5 else {}
        for _ in range(2):
            table.change(spark.createDataFrame([(*k, v) for k, v in changes.items()], ddl), batch)
        want |= changes
        if batch in (4, 7, 10):
            assert {(r.k, r.s): r.v for r in table.read().collect()} == want
    assert KeyedTable.parts(11) == [10, 9, 7]
    only = spark.read.parquet(f"{table.root}/v=10")  # an odd one out covers its own batch alone
    assert {r.v // 100 for r in only.collect()} == {10}
