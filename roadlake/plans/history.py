"""Every delivered version of a crash, with the time in which it was the valid one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.lenient import lenient_int
from roadlake.functions.paths import first_year_segment
from roadlake.plans.current import CRASH_KEY
from roadlake.session import fresh_dir
from roadlake.sources.tables import append_table, read_table, table_exists


def deliveries(crash_rows: DataFrame) -> DataFrame:
    """One row per crash and file that delivers it: the greatest of its raw rows, by columns in table order."""
    raw = [c for c in crash_rows.columns if c != "source_file"]
    keyed = crash_rows.select(first_year_segment("source_file").alias("year"), lenient_int("STATE").alias("state"),
                              lenient_int("ST_CASE").alias("st_case"), "source_file", F.struct(*raw).alias("raw"))
    return keyed.dropna(subset=list(CRASH_KEY)).groupBy(*CRASH_KEY, "source_file").agg(F.max("raw").alias("raw"))


def versions(delivered: DataFrame, listing: DataFrame) -> DataFrame:
    """A row for each delivery that changed a crash, numbered in the order of the files' modification, unlisted ones first."""
    modified = listing.select(F.col("object_name").alias("source_file"), F.col("last_modified").alias("valid_from"))
    order = Window.partitionBy(*CRASH_KEY).orderBy(F.col("valid_from").asc_nulls_first(), "source_file")
    before = F.lag("raw").over(order)
    changed = delivered.join(modified, "source_file", "left").withColumn("changed", ~before.eqNullSafe(F.col("raw"))).where("changed")
    following = F.lead("source_file").over(order)
    return changed.select(*CRASH_KEY, F.row_number().over(order).alias("version"), "source_file", lenient_int("raw.FATALS").alias("fatals"), "valid_from",
                          F.lead("valid_from").over(order).alias("valid_to"), following.isNull().alias("is_current"))


def crash_version_history(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Add the files that the lake's history lacks to it, and return all versions of all crashes.

    The history keeps what each file delivered, so files can be added in any order.
    """
    path = f"{lake or fresh_dir(spark, 'history')}/history/crashes"
    rows = read_table(spark, base, "crash_rows")
    if table_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select("source_file").distinct(), "source_file", "left_anti").select(rows.columns)
    append_table(deliveries(rows), path, ["year"])
    return versions(spark.read.parquet(path).withColumn("year", F.col("year").cast("int")), read_table(spark, base, "file_listing"))
