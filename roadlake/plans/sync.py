"""Bronze and ledger kept in line with an object listing: new files loaded, changed ones reloaded, vanished ones withdrawn.

The ledger says which files bronze holds, and which load of each: every run writes its rows to a folder of its own, and
readers see only what the ledger names. A run ends by publishing the next version of the ledger, which exactly one run can do.
A run that stops before has changed nothing, and one that comes second looks again at what is left to do. So no row has to
be deleted or rewritten for a reload, a withdrawal or a repeated run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators import ledger as L
from roadlake.plans.bronze import STAGED, staged_tables
from roadlake.session import fresh_dir, local_path, stored
from roadlake.sources.archives import file_system
from roadlake.sources.tables import read_table

LEDGER = "file_path string, ingested_at timestamp, load string"


def publish_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the small file ``path`` with its whole content, unless it exists; tells whether this call did it."""
    fs, at = file_system(path)
    part = f"{at}.{uuid.uuid4().hex}"
    fs.create_dir(at.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(part) as out:
        out.write(text.encode())
    try:
        if local_path(path):
            try:
                os.link(part, at)
                return True
            except FileExistsError:
                return False
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        target = hadoop(path)
        return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(hadoop(f"{path}{part[len(at):]}"), target)
    finally:
        if fs.get_file_info(part).is_file:
            fs.delete_file(part)


def current_ledger(spark: SparkSession, lake: str) -> tuple[int, DataFrame]:
    """The number and rows of the newest published ledger; 0 and none before the first."""
    from pyarrow.fs import FileSelector

    fs, at = file_system(f"{lake}/config/ledger_versions")
    versions = [int(f.base_name) for f in fs.get_file_info(FileSelector(at, allow_not_found=True)) if f.base_name.isdigit()]
    if not versions:
        return 0, spark.createDataFrame([], LEDGER)
    with fs.open_input_file(f"{at}/{max(versions)}") as f:
        return max(versions), spark.read.schema(LEDGER).parquet(f"{lake}/config/ledger/{f.read().decode()}")


def file_actions(listed: DataFrame, ledger: DataFrame) -> DataFrame:
    """What to do with each file that is listed (``path``, ``modified``) or in the ledger: load, reload, keep or withdraw."""
    both = listed.select(F.col("path").alias("file_path"), "modified", F.lit(True).alias("listed")).join(ledger, "file_path", "full")
    action = (F.when(F.col("listed").isNull(), "withdraw").when(F.col("ingested_at").isNull(), "load")
              .when(F.col("modified") > F.col("ingested_at"), "reload").otherwise("keep"))
    return both.select("file_path", action.alias("action"), "ingested_at", "load")


def load_files(staged: dict[str, DataFrame], files: DataFrame, lake: str, load: str) -> None:
    """Write the staged rows of ``files`` (``file_path``) to bronze, as the load of that name."""
    chosen = files.select(F.col("file_path").alias("source_file"))
    for name, rows in staged.items():
        rows.join(chosen, "source_file", "left_semi").write.parquet(f"{lake}/bronze/{name}/load={load}")


def publish(spark: SparkSession, ledger: DataFrame, lake: str, load: str, version: int) -> bool:
    """Make ``ledger`` version ``version``, unless another run has published that one."""
    ledger.write.parquet(f"{lake}/config/ledger/{load}")
    return publish_once(spark, f"{lake}/config/ledger_versions/{version}", load)


def current_rows(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The bronze rows of a staged table that the ledger names."""
    known = current_ledger(spark, lake)[1].select(F.col("file_path").alias("source_file"), "load")
    return spark.read.parquet(f"{lake}/bronze/{name}").withColumn("load", F.col("load").cast("string")).join(known, ["source_file", "load"], "left_semi").drop("load")


def sync_lake(spark: SparkSession, listed: DataFrame, staged: dict[str, DataFrame], lake: str) -> DataFrame:
    """Bring bronze and ledger in line with the ``listed`` files; returns ``file_path`` and ``action`` of every file."""
    while True:
        version, ledger = current_ledger(spark, lake)
        load, at = f"r{uuid.uuid4().hex[:12]}", dt.datetime.now(dt.timezone.utc)
        actions = stored(file_actions(listed, ledger))
        new = F.col("action").isin("load", "reload")
        if not actions.where("action != 'keep'").limit(1).count():
            return actions.select("file_path", "action")
        load_files(staged, actions.where(new), lake, load)
        following = actions.where("action != 'withdraw'").select(
            "file_path", F.when(new, F.lit(at)).otherwise(F.col("ingested_at")).alias("ingested_at"), F.when(new, F.lit(load)).otherwise(F.col("load")).alias("load"))
        if publish(spark, following, lake, load, version + 1):
            return actions.select("file_path", "action")


def sync_lake_with_listing(spark: SparkSession, base: str, lake: str | None = None) -> DataFrame:
    """Sync a lake with the object listing; one row per file with what was done and its rows in bronze afterwards.

    A new lake first takes in the files of the given ledger, with the load times recorded there.
    """
    lake = lake or fresh_dir(spark, "sync")
    staged = staged_tables(spark, base, (*STAGED, "further_rows"))
    if not current_ledger(spark, lake)[0]:
        known = read_table(spark, base, "ingest_ledger").withColumn("load", F.lit("first"))
        load_files(staged, known, lake, "first")
        publish(spark, known, lake, "first", 1)
    listed = L.staged_files(read_table(spark, base, "file_listing")).where("year is not null")
    actions = sync_lake(spark, listed, staged, lake)
    files = None
    for name in staged:
        own = current_rows(spark, lake, name).select("source_file")
        files = own if files is None else files.union(own)
    counts = files.groupBy(F.col("source_file").alias("file_path")).agg(F.count("*").alias("n_rows"))
    return actions.join(counts, "file_path", "left").select("file_path", "action", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
