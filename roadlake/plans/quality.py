"""Data-quality reports over the staged crash tables.

Column profiles are one aggregate pass per table (every column's counters in
a single hash aggregate) followed by an unpivot, so a wide table is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.lenient import NA_TOKENS, lenient_int, strip_ws
from roadlake.functions.paths import first_year_segment
from roadlake.plans.current import CRASH_KEY, current_crashes, current_persons, current_vehicles
from roadlake.plans.laws import current_laws, law_inputs
from roadlake.plans.typed import refresh_entity
from roadlake.session import checkpointed, fresh_dir
from roadlake.sources.tables import append_table, read_table
from roadlake.specs import table_spec

STAGED = ("crash_rows", "vehicle_rows", "person_rows", "crash_event_rows", "distract_rows", "drug_test_rows")
CHILDREN = ("vehicle_rows", "person_rows", "crash_event_rows", "distract_rows", "drug_test_rows")
ENTITY_OF = {"crash_rows": "accident", "vehicle_rows": "vehicle", "person_rows": "person",
             "crash_event_rows": "cevent", "distract_rows": "distract", "drug_test_rows": "drugs"}
li = lenient_int
# Largest key set broadcast to every task; beyond it the join shuffles.


def _q(c: str) -> F.Column:
    return F.col(f"`{c}`")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_table(df: DataFrame, table_name: str, na_tokens=NA_TOKENS) -> DataFrame:
    """rows, nulls, NA tokens, padded and non-integer values of every column but source_file.

    Each row is unpivoted to (column, value) pairs and aggregated per column:
    a handful of counters per group keeps the aggregate inside generated code,
    and the map-side partial aggregate leaves one row per column and task to
    shuffle, however wide or long the table is.
    """
    cols = [c for c in df.columns if c != "source_file"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("v")) for c in cols])
    long = df.select(F.inline(pairs))
    v = F.col("v")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.isin(list(na_tokens))).alias("na_tokens"),
        F.count_if(v.isNotNull() & (v != strip_ws(v))).alias("padded"),
        F.count_if(v.isNotNull() & lenient_int(v).isNull()).alias("non_integer"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "na_tokens", "padded",
             "non_integer")


def data_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per staged table and column: rows, NULLs, NA tokens, padded values and values that are not integers."""
    return _union([profile_table(read_table(spark, base, t), t) for t in STAGED])


def quarantine_checks(crash_rows: DataFrame) -> DataFrame:
    """Crash rows with the first failing check as ``reason`` (NULL when every check passes)."""
    year = first_year_segment("source_file")
    y = li("YEAR")
    in_range = y.eqNullSafe(year) | y.eqNullSafe(year - 1)
    reason = (F.when(li("STATE").isNull(), "STATE").when(li("ST_CASE").isNull(), "ST_CASE")
              .when(y.isNull(), "YEAR").when(li("FATALS").isNull(), "FATALS")
              .when(~in_range, "YEAR_RANGE"))
    return crash_rows.withColumn("reason", reason)


def quarantine_bad_rows(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Split crash rows into a quarantine (broken keys or counts, with a reason) and typed accident rows.

    Failing rows go to ``quarantine/crash_rows``; the others are loaded into
    the typed accident table. Returns the quarantine table.
    """
    lake = lake or fresh_dir(spark, "quarantine")
    checked = quarantine_checks(read_table(spark, base, "crash_rows")).transform(checkpointed)
    bad = checked.where(F.col("reason").isNotNull()).select("source_file", "STATE", "ST_CASE", "YEAR", "FATALS",
                                                            "reason")
    append_table(bad, f"{lake}/quarantine/crash_rows")
    good = checked.where(F.col("reason").isNull()).drop("reason")
    spec = table_spec("accident")
    refresh_entity(spark, good, spec, f"{lake}/analysis/{spec.table}")
    return spark.read.parquet(f"{lake}/quarantine/crash_rows")


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Files of the staged tables holding exactly repeated rows (NULL equal to NULL), with counts.

    Rows are counted by a hash first; only those whose hash occurs again in
    their file are then compared column by column, so few whole rows are shuffled.
    """
    out = []
    for t in STAGED:
        df = read_table(spark, base, t)
        hashed = df.withColumn("_hash", F.xxhash64(*[_q(c) for c in df.columns]))
        hashes = hashed.groupBy("source_file", "_hash").count()
        per_file = hashes.groupBy("source_file").agg(F.sum("count").cast("bigint").alias("rows"))
        again = hashes.where("count > 1").select(F.col("source_file").alias("_file"), F.col("_hash").alias("_again"))
        suspects = hashed.join(again, F.col("source_file").eqNullSafe(F.col("_file")) & (F.col("_hash") == F.col("_again")), "left_semi")
        repeated = (suspects.groupBy(*[_q(c) for c in df.columns]).count().groupBy(F.col("source_file").alias("_file"))
                    .agg(F.sum(F.col("count") - 1).cast("bigint").alias("repeated")).where("repeated > 0"))
        both = per_file.join(repeated, F.col("source_file").eqNullSafe(F.col("_file")))
        out.append(both.select(F.lit(t).alias("table_name"), "source_file", "rows", (F.col("rows") - F.col("repeated")).alias("distinct_rows"),
                               "repeated"))
    return _union(out)


def revised_case_diff(spark: SparkSession, base: str) -> DataFrame:
    """Crashes delivered again in a later file, with the raw columns whose values changed.

    Only keys found in two or more files are compared, and only their rows
    from the oldest and newest file. Those rows are unpivoted to (column,
    value); a column changed unless each side holds one single value (NULL
    counting as a value) and the two are equal. Every aggregate is small and
    per key, so neither wide rows nor row pairs are built.
    """
    df = read_table(spark, base, "crash_rows")
    cols = [c for c in df.columns if c != "source_file"]
    key = ["_year", "_state", "_st_case"]
    k = df.select(first_year_segment("source_file").alias("_year"), li("STATE").alias("_state"),
                  li("ST_CASE").alias("_st_case"), "source_file",
                  *[_q(c).alias(f"v{i}") for i, c in enumerate(cols)]).dropna(subset=key)
    files = (k.groupBy(*key).agg(F.min("source_file").alias("old_file"), F.max("source_file").alias("new_file"),
                                 F.count_distinct("source_file").alias("n_files"))
             .where(F.col("n_files") >= 2).drop("n_files")).transform(checkpointed)
    pair = (k.join(files, key).where((F.col("source_file") == F.col("old_file"))
                                     | (F.col("source_file") == F.col("new_file")))
            .withColumn("_new", F.col("source_file") == F.col("new_file")))
    long = pair.select(*key, "_new", F.inline(F.array(*[F.struct(F.lit(i).alias("idx"),
                                                                 F.col(f"v{i}").cast("string").alias("v"))
                                                        for i in range(len(cols))])))
    side = long.groupBy(*key, "idx", "_new").agg(F.count(F.lit(1)).alias("n"), F.count("v").alias("nn"),
                                                 F.min("v").alias("lo"), F.max("v").alias("hi"))
    one_value = (F.col("nn") == 0) | ((F.col("nn") == F.col("n")) & (F.col("lo") == F.col("hi")))
    side = side.select(*key, "idx", "_new", F.struct(one_value.alias("u"), F.col("lo").alias("v")).alias("s"))
    per_col = side.groupBy(*key, "idx").agg(F.max(F.when(~F.col("_new"), F.col("s"))).alias("o"),
                                            F.max(F.when(F.col("_new"), F.col("s"))).alias("n"))
    same = F.col("o.u") & F.col("n.u") & F.col("o.v").eqNullSafe(F.col("n.v"))
    changed = per_col.where(~same).groupBy(*key).agg(F.array_sort(F.collect_list("idx")).alias("idx"))
    names = F.array(*[F.lit(c) for c in cols])
    out = changed.join(files, key)
    return out.select(*[F.col(a).alias(b) for a, b in zip(key, CRASH_KEY)], "old_file", "new_file",
                      F.transform("idx", lambda i: F.element_at(names, i + 1)).alias("changed_columns"))


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Per staged column: first and last source year with data and the empty years in between."""
    out = []
    for t in STAGED:
        df = read_table(spark, base, t)
        cols = [c for c in df.columns if c != "source_file"]
        per_year = df.groupBy(first_year_segment("source_file").alias("y")).agg(
            *[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(cols)]).where(F.col("y").isNotNull())
        long = per_year.select("y", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n"))
                                                       for i, c in enumerate(cols)])))
        g = long.groupBy("column_name").agg(
            F.min(F.when(F.col("n") > 0, F.col("y"))).alias("first_year"),
            F.max(F.when(F.col("n") > 0, F.col("y"))).alias("last_year"),
            F.collect_list(F.struct("y", "n")).alias("years"))
        gaps = F.array_sort(F.transform(F.filter("years", lambda s: (s["n"] == 0) & (s["y"] > F.col("first_year"))
                                                 & (s["y"] < F.col("last_year"))), lambda s: s["y"]))
        out.append(g.select(F.lit(t).alias("table_name"), "column_name", "first_year", "last_year",
                            F.coalesce(gaps, F.array().cast("array<int>")).alias("null_years")))
    return _union(out)


def _crash_keys(df: DataFrame) -> DataFrame:
    return df.select(first_year_segment("source_file").alias("year"), li("STATE").alias("state"),
                     li("ST_CASE").alias("st_case")).dropna()


def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per child table, rows and distinct crash keys with no crash row of that key in any file."""
    crashes = _crash_keys(read_table(spark, base, "crash_rows")).distinct()
    kids = _union([_crash_keys(read_table(spark, base, t)).withColumn("table_name", F.lit(t)) for t in CHILDREN])
    orphans = kids.join(crashes, list(CRASH_KEY), "left_anti")
    g = orphans.groupBy("table_name").agg(F.count(F.lit(1)).alias("orphan_rows"),
                                          F.count_distinct(*CRASH_KEY).alias("orphan_crashes"))
    names = spark.createDataFrame([(t,) for t in CHILDREN], "table_name string")
    return names.join(g, "table_name", "left").select(
        "table_name", F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"),
        F.coalesce("orphan_crashes", F.lit(0)).alias("orphan_crashes"))


def fatals_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Crashes whose recorded deaths or vehicle count disagree with their person and vehicle rows."""
    c = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS"), ve_total=li("VE_TOTAL"))
    p = current_persons(read_table(spark, base, "person_rows"), inj_sev=li("INJ_SEV"))
    v = current_vehicles(read_table(spark, base, "vehicle_rows"))
    deaths = p.groupBy(*CRASH_KEY).agg(F.count_if(F.col("inj_sev") == 4).alias("person_deaths"))
    vehicles = v.groupBy(*CRASH_KEY).agg(F.count_if(F.col("veh_no") >= 1).alias("vehicles"))
    j = c.join(deaths, list(CRASH_KEY), "left").join(vehicles, list(CRASH_KEY), "left")
    j = j.select(*CRASH_KEY, "fatals", F.coalesce("person_deaths", F.lit(0)).alias("person_deaths"), "ve_total",
                 F.coalesce("vehicles", F.lit(0)).alias("vehicles"))
    bad = (~F.col("fatals").eqNullSafe(F.col("person_deaths").cast("int"))
           | ~F.col("ve_total").eqNullSafe(F.col("vehicles").cast("int")))
    return j.where(bad)


def late_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Crashes delivered in a file of another year than their own data year, per (file year, data year)."""
    c = current_crashes(read_table(spark, base, "crash_rows"), data_year=li("YEAR"))
    late = c.where(F.col("data_year").isNull() | (F.col("data_year") != F.col("year")))
    return late.groupBy("year", "data_year").agg(F.count(F.lit(1)).alias("crashes"))


def law_join_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Crash state names that match no state of the current helmet-law table."""
    c = current_crashes(read_table(spark, base, "crash_rows"), name=strip_ws(F.lower("STATENAME")))
    laws = current_laws(*law_inputs(spark, base)).select(F.col("state").alias("_s"))
    miss = c.join(F.broadcast(laws), c["name"] == laws["_s"], "left_anti")
    return miss.groupBy("state", "name").agg(F.count(F.lit(1)).alias("crashes"))


def missing_spec_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per staged table: raw columns its typed schema reads but the table lacks, and columns no typed column reads.

    Computed from table schemas only; no rows are read.
    """
    rows = []
    for t in STAGED:
        cols = [c for c in read_table(spark, base, t).columns if c != "source_file"]
        expected = [c.raw for c in table_spec(ENTITY_OF[t]).columns]
        have = {c.upper() for c in cols}
        want = {c.upper() for c in expected}
        rows.append((t, sorted(c for c in expected if c.upper() not in have),
                     sorted(c for c in cols if c.upper() not in want)))
    return spark.createDataFrame(rows, "table_name string, missing array<string>, extra array<string>")
