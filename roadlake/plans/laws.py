"""Helmet-law tables scraped from fetched law pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.labels import LAW_COLUMNS, LAW_HEADERS
from roadlake.functions.lenient import NA_TOKENS
from roadlake.operators import web
from roadlake.operators.conform import lowercase_text
from roadlake.operators.keys import insert_new_keys
from roadlake.session import checkpointed, fresh_dir
from roadlake.sources.tables import append_table, read_or_empty, read_table, replace_table


def allowed_pages(pages: DataFrame, robots: DataFrame) -> DataFrame:
    """Pages with status 200 and a body whose url the robots rules allow."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    allowed = web.robots_filter(ok.select("page_id", "url"), robots).where("allowed").select("page_id")
    return ok.join(allowed, "page_id", "left_semi")


def law_rows(pages: DataFrame, robots: DataFrame) -> DataFrame:
    """Scraped law rows of every allowed page: state by position, texts without footnote markers.

    The rows (at most 51 per page) are checkpointed, so queries that use them
    in several branches parse each page once.
    """
    ok = allowed_pages(pages, robots)
    rows = web.html_table_rows(ok.select("page_id", "status", "html", "fetched_at"))
    labelled = web.label_rows_by_position(rows)
    split = web.split_footnotes(labelled)
    return split.select(
        "page_id", "fetched_at", "row_index", "state",
        "required_to_wear_helmet", "motorcycle_type_vehicles_not_covered", "footnotes").transform(checkpointed)


def latest_page_rows(rows: DataFrame) -> DataFrame:
    """Rows of the usable page with the greatest (fetched_at, page_id): a one-row global max, then a semi join."""
    best = rows.agg(F.max(F.struct("fetched_at", "page_id")).alias("b")).select(F.col("b.page_id").alias("page_id"))
    return rows.join(best, "page_id", "left_semi")


def current_laws(pages: DataFrame, robots: DataFrame) -> DataFrame:
    """Current law per state, lower-cased: the rows of the latest usable page, one per state.

    The result has at most one row per state label (51), so it is a bounded
    table that joins can broadcast.
    """
    rows = latest_page_rows(law_rows(pages, robots))
    first = Window.partitionBy("state").orderBy("row_index")
    one = rows.withColumn("_n", F.row_number().over(first)).where("_n = 1")
    return one.select(*[F.lower(F.col(c)).alias(c) for c in LAW_COLUMNS])


def law_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "law_pages"), read_table(spark, base, "robots_files")


def daily_snapshots(rows: DataFrame) -> DataFrame:
    """Per UTC day of fetch, the rows of that day's latest page with a law row, named by the day.

    The day is taken from the UTC wall clock whatever the session's time zone.
    """
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("fetched_at").cast("timestamp_ntz"))
    day = F.date_format(utc, "yyyyMMdd")
    pages = rows.select("page_id", "fetched_at").distinct().withColumn("day", day)
    best = (pages.groupBy("day").agg(F.max(F.struct("fetched_at", "page_id")).alias("b"))
            .select("day", F.col("b.page_id").alias("page_id")))
    return (rows.join(best, "page_id")
            .select(F.concat(F.lit("motorcycle_helmet_laws_"), F.col("day")).alias("snapshot"),
                    "state", "required_to_wear_helmet", "motorcycle_type_vehicles_not_covered", "footnotes"))


def write_csv_snapshots(snapshots: DataFrame, folder: str) -> None:
    """One UTF-8 CSV with header per snapshot, under ``folder/snapshot=<name>``; rerunning a day replaces it."""
    out = snapshots.select(
        "snapshot", *[F.col(c).alias(h) for c, h in zip(LAW_COLUMNS, LAW_HEADERS)])
    (out.repartition("snapshot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("encoding", "UTF-8").option("escape", '"').partitionBy("snapshot").csv(folder))


def read_csv_snapshots(spark: SparkSession, folder: str, na_tokens=NA_TOKENS) -> DataFrame:
    """Read snapshots back with a header; NA tokens become NULL and every column stays text.

    Inference would turn a footnote column of single numbers into floats
    ('1' → '1.0'); footnotes are free text, so all columns are read as strings.
    """
    raw = (spark.read.option("header", True).option("encoding", "UTF-8")
           .option("multiLine", True).option("escape", '"').option("inferSchema", False)
           .csv(folder))
    tokens = list(na_tokens)
    cols = [F.col("snapshot").cast("string").alias("snapshot")]
    for c, h in zip(LAW_COLUMNS, LAW_HEADERS):
        v = F.coalesce(F.col(f"`{h}`"), F.lit(""))
        cols.append(F.when(~v.isin(tokens), v).alias(c))
    return raw.select(*cols)


def html_table_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of cell texts of each fetched page's first table, after its header row."""
    return web.html_table_rows(read_table(spark, base, "law_pages")).select("page_id", "row_index", "cells")


def split_footnotes(spark: SparkSession, base: str) -> DataFrame:
    """Footnote markers separated from the two law texts of each parsed table row."""
    rows = web.html_table_rows(read_table(spark, base, "law_pages")).select("page_id", "row_index", "cells")
    return web.split_footnotes(rows)


def robots_rules(spark: SparkSession, base: str) -> DataFrame:
    """Disallowed path prefixes of each origin's robots text."""
    return web.robots_rules(read_table(spark, base, "robots_files"))


def robots_filter(spark: SparkSession, base: str) -> DataFrame:
    """For each fetched page, whether its site's robots rules allow scraping its url."""
    pages, robots = law_inputs(spark, base)
    return web.robots_filter(pages, robots)


def label_rows_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Parsed two-cell law rows with the state name of their position."""
    rows = web.html_table_rows(read_table(spark, base, "law_pages")).select("page_id", "row_index", "cells")
    return web.label_rows_by_position(rows).select("page_id", "row_index", "state", "cells")


def scrape_helmet_laws(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Scrape the law table of every allowed page and store dated snapshots.

    Writes one UTF-8 CSV per fetch day (the day's latest page) and a Parquet
    copy of each snapshot with footnotes kept as text, under ``out`` (a fresh
    folder of the work root by default). Returns the scraped rows of all pages.
    """
    out = out or fresh_dir(spark, "laws")
    rows = law_rows(*law_inputs(spark, base))
    store_snapshots(spark, rows, out)
    return rows


def store_snapshots(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Write the daily CSV snapshots and their Parquet copies; returns the Parquet copies read back."""
    write_csv_snapshots(daily_snapshots(rows), f"{out}/csv")
    back = read_csv_snapshots(spark, f"{out}/csv")
    (back.repartition("snapshot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot").parquet(f"{out}/parquet"))
    return spark.read.parquet(f"{out}/parquet")


def write_law_csv_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Daily law snapshots, written as one UTF-8 CSV with header per fetch day; returns their rows."""
    out = out or fresh_dir(spark, "law-csv")
    snaps = daily_snapshots(law_rows(*law_inputs(spark, base)))
    write_csv_snapshots(snaps, out)
    return snaps


def law_snapshot_inferred(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Law CSV snapshots read back (NA tokens as NULL, all text) and stored as Parquet per snapshot."""
    out = out or fresh_dir(spark, "law-snapshots")
    rows = law_rows(*law_inputs(spark, base))
    return store_snapshots(spark, rows, out).select(
        "snapshot", "state", "required_to_wear_helmet", "motorcycle_type_vehicles_not_covered", "footnotes")


def typed_helmet_laws(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Current helmet law per state, loaded insert-only into the typed law table.

    The bronze law table is replaced by the latest usable page's rows; the
    typed table then receives only states it does not hold yet, so a rerun
    adds nothing. Returns the typed table.
    """
    lake = lake or fresh_dir(spark, "law-lake")
    bronze, typed = f"{lake}/bronze/motorcycle_helmet_laws", f"{lake}/analysis/motorcycle_helmet_laws"
    latest = latest_page_rows(law_rows(*law_inputs(spark, base)))
    replace_table(latest.select("row_index", *[F.col(c).alias(h) for c, h in zip(LAW_COLUMNS, LAW_HEADERS)]), bronze)
    laws = load_typed_laws(spark, spark.read.parquet(bronze))
    target = read_or_empty(spark, typed, ", ".join(f"`{c}` string" for c in LAW_COLUMNS))
    append_table(insert_new_keys(laws, target, ["state"]), typed)
    return spark.read.parquet(typed)


def load_typed_laws(spark: SparkSession, bronze: DataFrame) -> DataFrame:
    """Bronze law rows (scraped headers) lower-cased into typed columns, one row per state.

    When two rows name one state, the one with the lower ``row_index`` is kept.
    """
    mapping = dict(zip(LAW_HEADERS, LAW_COLUMNS))
    if "row_index" not in bronze.columns:
        bronze = bronze.withColumn("row_index", F.monotonically_increasing_id())
    low = lowercase_text(bronze, {**mapping, "row_index": "row_index"})
    first = Window.partitionBy("state").orderBy(F.col("row_index").cast("long"))
    return (low.where(F.col("state").isNotNull()).withColumn("_n", F.row_number().over(first))
            .where("_n = 1").select(*LAW_COLUMNS))


def law_change_history(spark: SparkSession, base: str) -> DataFrame:
    """When each state's scraped law text changes across fetches, with the page it replaced."""
    rows = law_rows(*law_inputs(spark, base))

    def norm(c):
        return F.trim(F.regexp_replace(F.lower(F.col(c)), r"(?U)\s+", " "))

    r = rows.select("state", "page_id", "fetched_at", norm("required_to_wear_helmet").alias("required_to_wear_helmet"),
                    norm("motorcycle_type_vehicles_not_covered").alias("motorcycle_type_vehicles_not_covered"))
    w = Window.partitionBy("state").orderBy("fetched_at", "page_id")
    prev_pair = F.lag(F.struct("required_to_wear_helmet", "motorcycle_type_vehicles_not_covered")).over(w)
    r = r.select("*", prev_pair.alias("_prev"), F.lag("page_id").over(w).alias("previous_page_id"))
    changed = F.col("_prev").isNull() | (F.col("_prev") != F.struct("required_to_wear_helmet",
                                                                     "motorcycle_type_vehicles_not_covered"))
    return r.where(changed).select("state", "page_id", "fetched_at", "required_to_wear_helmet",
                                   "motorcycle_type_vehicles_not_covered", "previous_page_id")


def replace_bronze_laws(spark: SparkSession, base: str, lake: str) -> DataFrame:
    """Replace the bronze law table with the rows of the newest listed snapshot; returns that snapshot's listing row.

    Without a listed snapshot the table stays as it is.
    """
    chosen = latest_snapshot_file(read_table(spark, base, "file_listing")).transform(checkpointed)
    if chosen.count():
        rows = read_table(spark, base, "law_snapshot_rows").join(chosen, "object_name", "left_semi")
        replace_table(rows, f"{lake}/bronze/motorcycle_helmet_laws")
    return chosen


def load_latest_law_snapshot(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Load the law snapshot file modified last (ties: greatest key) into the bronze law table; returns the choice."""
    return replace_bronze_laws(spark, base, lake or fresh_dir(spark, "law-snapshot"))


def load_law_snapshot_rows(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Load the newest law snapshot into bronze and add its new states to the typed law table, which is returned.

    Texts are lower-cased. All rows of a new state are kept; a state already typed keeps its rows.
    """
    lake = lake or fresh_dir(spark, "law-snapshot")
    typed = f"{lake}/analysis/motorcycle_helmet_laws"
    target = read_or_empty(spark, typed, ", ".join(f"`{c}` string" for c in LAW_COLUMNS))
    if replace_bronze_laws(spark, base, lake).count():
        rows = spark.read.parquet(f"{lake}/bronze/motorcycle_helmet_laws").where("state is not null")
        append_table(insert_new_keys(lowercase_text(rows, {c: c for c in LAW_COLUMNS}), target, ["state"]), typed)
    return read_or_empty(spark, typed, ", ".join(f"`{c}` string" for c in LAW_COLUMNS))


def latest_snapshot_file(listing: DataFrame, name: str = "motorcycle_helmet_laws") -> DataFrame:
    """One row (object_name, last_modified) of the newest-modified snapshot key; none without candidates."""
    cand = listing.where(F.col("object_name").endswith(".parquet") & F.col("object_name").contains(name))
    best = cand.agg(F.max(F.struct("last_modified", "object_name")).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.object_name", "b.last_modified")
