"""Typed analysis tables: staged text rows → typed, insert-only tables.

Each entity is refreshed the same way: rows whose raw key columns are present
are typed in one projection, rows whose match key the table already holds are
skipped (NULL equals NULL, so reruns add nothing), and the rest are appended,
partitioned by ``source_year`` so later anti joins can prune by year.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators.conform import typed_rows
from roadlake.operators.key_filters import append_keyed_rows, filter_path, rows_with_new_keys
from roadlake.operators.keys import insert_new_keys, merge_latest
from roadlake.operators.ledger import mark_of, next_marks
from roadlake.session import checkpointed, fresh_dir
from roadlake.sources.tables import append_table, read_or_empty, read_table, table_exists, writing_partitions_unsorted
from roadlake.specs import TableSpec, table_spec

# Staged table holding the raw rows of each entity.
STAGED_TABLES = {
    "accident": "crash_rows",
    "vehicle": "vehicle_rows",
    "person": "person_rows",
    "cevent": "crash_event_rows",
    "distract": "distract_rows",
    "drugs": "drug_test_rows",
}


def new_typed_rows(spark: SparkSession, raw: DataFrame, spec: TableSpec, table_path: str) -> DataFrame:
    """Typed rows of ``raw`` whose match key is not yet in the table at ``table_path``.

    A table not written yet holds no key, so the first load appends every row
    without the anti join and the shuffle of wide rows it would need. Of a table
    stored by year, only the years that occur in ``raw`` are read.
    """
    rows = typed_rows(raw, spec)
    if not table_exists(spark, table_path):
        return rows
    target = spark.read.parquet(table_path)
    if spec.year_scoped:
        years = [r[0] for r in rows.select("source_year").distinct().collect()]
        target = target.where(F.col("source_year").isin(years) | F.col("source_year").isNull())
    return insert_new_keys(rows, target, spec.match_key)


def refresh_entity(spark: SparkSession, raw: DataFrame, spec: TableSpec, table_path: str) -> int:
    """Append the new typed rows of ``raw`` to the table; returns how many were appended.

    The rows are computed once, by the append. The appended count is the
    table's row count after minus before, which Parquet answers from file
    footers without reading data (the table has a single writer). The target's
    file list is fixed when the plan is built, so the anti join never sees the
    files this append writes. A table with a stored key filter is compared by
    that filter, which the append keeps complete.
    """
    before = spark.read.parquet(table_path).count() if table_exists(spark, table_path) else 0
    if spec.year_scoped and table_exists(spark, filter_path(table_path)):
        new = checkpointed(rows_with_new_keys(typed_rows(raw, spec), table_path, spec.match_key))
        append_keyed_rows(new, table_path, spec.match_key)
        return new.count()
    new = new_typed_rows(spark, raw, spec, table_path)
    if spec.year_scoped:
        append_table(new, table_path, ["source_year"])
    else:
        append_table(new, table_path)
    after = spark.read.parquet(table_path).count() if table_exists(spark, table_path) else 0
    return after - before


def typed_entity(spark: SparkSession, base: str, entity: str, lake: str | None = None) -> DataFrame:
    """Type an entity's whole staged table into an empty typed table; returns the table."""
    lake = lake or fresh_dir(spark, f"typed-{entity}")
    spec = table_spec(entity)
    path = f"{lake}/analysis/{spec.table}"
    refresh_entity(spark, read_table(spark, base, STAGED_TABLES[entity]), spec, path)
    return spark.read.parquet(path).select(*spec.names)


def typed_accident(spark: SparkSession, base: str) -> DataFrame:
    """Staged accident rows typed into the 80-column accident table plus source_year."""
    return typed_entity(spark, base, "accident")


def typed_vehicle(spark: SparkSession, base: str) -> DataFrame:
    """Staged vehicle rows typed into the 203-column vehicle table plus source_year."""
    return typed_entity(spark, base, "vehicle")


def typed_person(spark: SparkSession, base: str) -> DataFrame:
    """Staged person rows typed into the 126-column person table plus source_year."""
    return typed_entity(spark, base, "person")


def typed_cevent(spark: SparkSession, base: str) -> DataFrame:
    """Staged crash-event rows typed into the 13-column cevent table plus source_year."""
    return typed_entity(spark, base, "cevent")


def typed_distract(spark: SparkSession, base: str) -> DataFrame:
    """Staged distraction rows typed into the 6-column distract table plus source_year."""
    return typed_entity(spark, base, "distract")


def typed_drugs(spark: SparkSession, base: str) -> DataFrame:
    """Staged drug-test rows typed into the 17-column drugs table plus source_year."""
    return typed_entity(spark, base, "drugs")


def insert_new_person_keys(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Append to the typed person table only person rows whose match key it lacks.

    The typed table first holds the rows of files already in the ingest ledger;
    the batch is every other person row. Every batch row of a new key is kept,
    repeats included. A stored filter of the table's keys spares their shuffle.
    Returns the appended rows with their staged file.
    """
    lake = lake or fresh_dir(spark, "person-keys")
    spec = table_spec("person")
    path = f"{lake}/analysis/{spec.table}"
    raw = read_table(spark, base, "person_rows")
    recorded = read_table(spark, base, "ingest_ledger").select(F.col("file_path").alias("source_file"))
    append_keyed_rows(typed_rows(raw.join(recorded, "source_file", "left_semi"), spec), path, spec.match_key)
    batch = typed_rows(raw.join(recorded, "source_file", "left_anti"), spec, keep=("source_file",))
    new = rows_with_new_keys(batch, path, spec.match_key).transform(checkpointed)
    append_keyed_rows(new.drop("source_file"), path, spec.match_key)
    return new.select("source_file", "source_year", "st_case", "veh_no", "per_no")


def upsert_current_crashes(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Merge staged accident rows into a typed crash table keyed by (source_year, state, st_case).

    A row from a greater staged file replaces its key's row; a new key is
    inserted; a smaller or equal file changes nothing. The merge runs twice, for
    the files already in the ledger and then the others, writing a new version
    of the table each time (a Parquet table is never overwritten while read).
    Returns the key and the staged file of each row of the final table.
    """
    lake = lake or fresh_dir(spark, "crash-merge")
    spec = table_spec("accident")
    keys = ["source_year", "state", "st_case"]
    raw = read_table(spark, base, "crash_rows")
    rows = typed_rows(raw, spec, keep=("source_file",)).dropna(subset=keys)
    recorded = read_table(spark, base, "ingest_ledger").select(F.col("file_path").alias("source_file"))
    batches = [rows.join(recorded, "source_file", "left_semi"), rows.join(recorded, "source_file", "left_anti")]
    current = spark.createDataFrame([], rows.schema)
    for i, batch in enumerate(batches, 1):
        version = f"{lake}/analysis/current_crashes/v{i}"
        merge_latest(current, batch, keys).write.mode("overwrite").parquet(version)
        current = spark.read.parquet(version)
    return current.select(*keys, "source_file")


def refresh_analysis(spark: SparkSession, staged: dict[str, DataFrame | None], ledger: DataFrame,
                     marks_path: str, lake: str, entities: tuple[str, ...] = tuple(STAGED_TABLES),
                     mark_id: int = 1, parallel: int = 4) -> DataFrame:
    """Refresh every typed table when files were ingested after the last run mark.

    New files are ledger rows strictly after the current mark (all of them when
    there is none). Without new files nothing is changed and no row returned.
    Otherwise each entity is refreshed (independent Spark jobs run from a few
    threads); an entity whose input is missing or fails is reported 'failed'
    while the others go on. The mark advances to the greatest ``ingested_at``
    seen at the start, and only if every entity succeeded.
    """
    marks = read_or_empty(spark, marks_path, "id int, last_run timestamp, seq long")
    mark = mark_of(marks, mark_id).collect()[0]["mark"]
    seen = ledger.agg(F.max("ingested_at").alias("m"),
                      F.count_if(F.lit(mark).isNull() | (F.col("ingested_at") > F.lit(mark))).alias("n")).collect()[0]
    if not seen["n"]:
        return spark.createDataFrame([], "entity string, rows_appended bigint, status string")

    def one(entity: str):
        raw = staged.get(entity)
        if raw is None:
            return entity, 0, "failed"
        try:
            spec = table_spec(entity)
            return entity, refresh_entity(spark, raw, spec, f"{lake}/analysis/{spec.table}"), "ok"
        except Exception:
            logging.getLogger(__name__).exception("refresh of %s failed", entity)
            return entity, 0, "failed"

    with writing_partitions_unsorted(spark), ThreadPoolExecutor(max_workers=parallel) as pool:
        report = list(pool.map(one, entities))
    if all(status == "ok" for _, _, status in report):
        append_table(next_marks(marks, mark_id, seen["m"]), marks_path)
    return spark.createDataFrame(report, "entity string, rows_appended bigint, status string")


def staged_inputs(spark: SparkSession, base: str) -> dict[str, DataFrame | None]:
    """The staged table of each refreshed entity, None where the table is missing."""
    out = {}
    for entity, name in STAGED_TABLES.items():
        path = f"{base.rstrip('/')}/{name}.parquet"
        out[entity] = spark.read.parquet(path) if table_exists(spark, path) else None
    return out


def _fresh_marks(spark: SparkSession, base: str, lake: str) -> str:
    path = f"{lake}/config/run_marks"
    history = read_table(spark, base, "run_marks").select("id", "last_run", F.lit(0).cast("long").alias("seq"))
    append_table(history, path)
    return path


def refresh_analysis_tables(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Refresh the six typed tables from their staged tables when new files were ingested since the mark."""
    lake = lake or fresh_dir(spark, "refresh")
    marks = _fresh_marks(spark, base, lake)
    return refresh_analysis(spark, staged_inputs(spark, base), read_table(spark, base, "ingest_ledger"), marks, lake)


def rerun_refresh_noop(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Run the refresh twice; the second run finds no new file, appends nothing and keeps the mark."""
    lake = lake or fresh_dir(spark, "rerun")
    marks = _fresh_marks(spark, base, lake)
    staged, ledger = staged_inputs(spark, base), read_table(spark, base, "ingest_ledger")
    refresh_analysis(spark, staged, ledger, marks, lake)
    refresh_analysis(spark, staged, ledger, marks, lake)
    from roadlake.operators.ledger import latest_marks

    mark = latest_marks(spark.read.parquet(marks)).where("id = 1").select(F.col("last_run").alias("mark"))
    counts = [(e, spark.read.parquet(f"{lake}/analysis/analysis_{e}").count()) for e in STAGED_TABLES
              if table_exists(spark, f"{lake}/analysis/analysis_{e}")]
    typed = spark.createDataFrame(counts, "entity string, typed_rows bigint")
    return typed.crossJoin(mark)


def type_entities(spark: SparkSession, staged: dict[str, DataFrame], lake: str, parallel: int = 4) -> DataFrame:
    """Type each entity's staged rows into its table under ``lake``; one report row per entity.

    The report gives the rows appended, the raw columns the spec reads but the
    input lacks (typed as NULL) and 'ok', or 'failed' when the input lacks a
    key column. Entities run as concurrent Spark jobs from a few threads.
    """
    from roadlake.operators.conform import missing_columns

    def one(entity: str):
        spec = table_spec(entity)
        raw = staged[entity]
        missing = missing_columns(raw, spec)
        try:
            return entity, refresh_entity(spark, raw, spec, f"{lake}/analysis/{spec.table}"), missing, "ok"
        except ValueError:
            return entity, 0, missing, "failed"

    with writing_partitions_unsorted(spark), ThreadPoolExecutor(max_workers=parallel) as pool:
        report = list(pool.map(one, sorted(staged)))
    return spark.createDataFrame(report, "entity string, rows_appended bigint, missing_columns array<string>, "
                                         "status string")
