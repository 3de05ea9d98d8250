"""The yearly entry point: ingest archives, scrape laws, load bronze, load the latest law snapshot, refresh."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.labels import LAW_COLUMNS
from roadlake.operators import ledger as L
from roadlake.operators.keys import insert_new_keys
from roadlake.plans.archives import stage_archives
from roadlake.plans.bronze import load_bronze, staged_tables
from roadlake.plans.laws import law_inputs, law_rows, load_typed_laws, store_snapshots
from roadlake.plans.table_marks import refresh_tables
from roadlake.plans.typed import refresh_analysis, staged_inputs
from roadlake.session import fresh_dir, stored
from roadlake.sources.bronze_tables import FILES, add_files, bronze_rows
from roadlake.sources.tables import append_table, read_or_empty, read_table, replace_table, table_exists
from roadlake.sources.zip_files import store_archives
from roadlake.specs import CRASH_ENTITIES, table_spec

REPORT = "step string, item string, status string, n bigint"


def load_latest_snapshot(spark: SparkSession, snapshots: str, lake: str) -> DataFrame:
    """Replace the bronze law table with the snapshot whose files were modified last, then insert new states.

    Snapshot files are listed with the ``binaryFile`` source without reading
    their bytes; the date in a snapshot's name is not used.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(snapshots)
             .select("path", "modificationTime").where(F.col("path").endswith(".parquet")))
    best = files.agg(F.max(F.struct("modificationTime", "path")).alias("b")).collect()[0]["b"]
    if best is None:
        return spark.createDataFrame([], REPORT)
    folder = best["path"].rsplit("/", 1)[0]
    snap = spark.read.parquet(folder)
    bronze, typed = f"{lake}/bronze/motorcycle_helmet_laws", f"{lake}/analysis/motorcycle_helmet_laws"
    replace_table(snap, bronze)
    laws = load_typed_laws(spark, spark.read.parquet(bronze).select(
        F.col("state").alias("State"), F.col("required_to_wear_helmet").alias("Required to wear helmet"),
        F.col("motorcycle_type_vehicles_not_covered").alias("Motorcycle-type vehicles not covered"),
        F.col("footnotes").alias("Footnotes")))
    target = read_or_empty(spark, typed, ", ".join(f"`{c}` string" for c in LAW_COLUMNS))
    new = insert_new_keys(laws, target, ["state"])
    append_table(new, typed)
    n = spark.read.parquet(typed).count()
    return spark.createDataFrame([("laws", folder.rsplit("/", 1)[-1], "loaded", n)], REPORT)


def load_staged_files(spark: SparkSession, files: DataFrame, lake: str, parallel: int = 8) -> dict[str, DataFrame]:
    """Load staged Parquet ``files`` (``path`` in the lake, ``entity``, ``year``, ``columns``) into bronze and record them in the ledger.

    Every entity gets a table, also one that no typed table knows. Returns the bronze rows of the loaded entities that have one.
    """
    by_entity: dict[str, list] = {}
    for r in files.select("entity", "path", "year", "columns").orderBy("path").collect():  # names, one a file
        by_entity.setdefault(r.entity, []).append((r.path, r.year, sorted({c.upper() for c in r.columns})))
    place = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))

    def load(entity: str) -> None:
        own = by_entity[entity]
        columns = sorted({c for f in own for c in f[2]})
        rows = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).parquet(*(f"{lake}/{f[0]}" for f in own))
        noted = spark.createDataFrame(own, FILES)
        named = rows.select("*", F.regexp_extract(place, r".*(parquet/crash/.*)/[^/]*$", 1).alias("source_file"))
        add_files(named.join(F.broadcast(noted.select("source_file", "source_year")), "source_file"), noted.coalesce(1), columns, lake, entity)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(load, by_entity))
    ledger = f"{lake}/config/ingest_ledger"
    recorded = read_or_empty(spark, ledger, "file_path string, ingested_at timestamp")
    append_table(L.record_ingestion(recorded, files, dt.datetime.now(dt.timezone.utc)), ledger)
    return {e: bronze_rows(spark, lake, e, [c.raw.upper() for c in table_spec(e).columns]) for e in by_entity if e in CRASH_ENTITIES}


def load_archives(spark: SparkSession, archives: DataFrame, lake: str) -> DataFrame:
    """Take yearly archives the whole way: stage every member, load each entity into bronze, fill the typed tables.

    ``archives`` has url, year and scope, and either status and content or the ``path`` of a stored file. Years that an earlier
    run finished are left alone; a year counts as finished once its members are in bronze and in the ledger, so that a run
    stopped before is done again. Each typed table is refreshed by its own run mark. Returns the status rows of the members.
    """
    log = f"{lake}/config/archive_years"
    finished = read_or_empty(spark, log, "year int, finished boolean").where("finished").select("year").distinct()
    todo = archives.join(finished, "year", "left_anti")
    report = stored(stage_archives(spark, todo if "path" in todo.columns else store_archives(todo, lake), lake))
    staged = report.where("status = 'staged' AND columns IS NOT NULL")
    entity = F.lower(F.regexp_extract("parquet_key", r"([^/]*)\.parquet$", 1))
    loaded = load_staged_files(spark, staged.select(entity.alias("entity"), F.col("parquet_key").alias("path"), "year", "columns"), lake)
    append_table(staged.select("year", F.lit(True).alias("finished")).distinct().coalesce(1), log)
    if loaded:
        refresh_tables(spark, loaded, spark.read.parquet(f"{lake}/config/ingest_ledger"), lake)
    return report.drop("columns")


def archives_to_all_typed_tables(spark: SparkSession, archives: DataFrame, lake: str) -> DataFrame:
    """Load ``archives`` as ``load_archives`` does; returns the rows of each typed table and year and the sum of their case numbers."""
    load_archives(spark, archives, lake)
    result = spark.createDataFrame([], "table_name string, source_year int, st_case int")
    for entity in CRASH_ENTITIES:
        name = table_spec(entity).table
        if table_exists(spark, f"{lake}/analysis/{name}"):
            result = result.union(spark.read.parquet(f"{lake}/analysis/{name}").select(F.lit(name), "source_year", "st_case"))
    return result.groupBy("table_name", "source_year").agg(F.count("*").alias("n_rows"), F.sum("st_case").alias("st_case_sum"))


def archives_to_analysis(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Load all downloaded archives into an empty lake; returns the crashes of its typed accident table."""
    lake, spec = lake or fresh_dir(spark, "archives"), table_spec("accident")
    load_archives(spark, read_table(spark, base, "crash_archives"), lake)
    return read_or_empty(spark, f"{lake}/analysis/{spec.table}", spec.ddl()).select(
        "source_year", "state", "state_name", "st_case", "county", "county_name", "month", "year", "fatals", "tway_id")


def yearly_refresh(spark: SparkSession, base: str, lake: str) -> DataFrame:
    """Run the five yearly steps in order against the lake; one report row per item of each step."""
    ledger_path, marks = f"{lake}/config/ingest_ledger", f"{lake}/config/run_marks"
    if not table_exists(spark, ledger_path):
        append_table(read_table(spark, base, "ingest_ledger"), ledger_path)
    if not table_exists(spark, marks):
        append_table(read_table(spark, base, "run_marks").select("id", "last_run", F.lit(0).cast("long").alias("seq")), marks)
    ingest = load_archives(spark, read_table(spark, base, "crash_archives"), lake).select(
        F.lit("ingest").alias("step"), F.coalesce("parquet_key", "url").alias("item"), "status",
        F.coalesce("n_rows", F.lit(0)).alias("n"))

    rows = law_rows(*law_inputs(spark, base))
    snaps = store_snapshots(spark, rows, f"{lake}/parquet/laws")
    scrape = snaps.groupBy("snapshot").count().select(F.lit("scrape").alias("step"), F.col("snapshot").alias("item"),
                                                      F.lit("written").alias("status"), F.col("count").alias("n"))

    catalog = L.staged_files(read_table(spark, base, "file_listing"))
    bronze = load_bronze(spark, catalog, ledger_path, staged_tables(spark, base), lake).select(
        F.lit("bronze").alias("step"), F.col("file_path").alias("item"), "status", F.col("n_rows").alias("n"))

    laws = load_latest_snapshot(spark, f"{lake}/parquet/laws", lake)

    refresh = refresh_analysis(spark, staged_inputs(spark, base), spark.read.parquet(ledger_path), marks, lake).select(
        F.lit("refresh").alias("step"), F.col("entity").alias("item"), "status", F.col("rows_appended").alias("n"))
    return ingest.unionByName(scrape).unionByName(bronze).unionByName(laws).unionByName(refresh)


def yearly_full_refresh(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """The yearly entry point over a fresh lake: archives, laws, bronze, latest law snapshot, typed tables."""
    return yearly_refresh(spark, base, lake or fresh_dir(spark, "yearly"))
