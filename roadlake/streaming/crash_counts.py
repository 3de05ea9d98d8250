"""Streaming crash and death counts per state and year, revisions replacing earlier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.lenient import lenient_int
from roadlake.plans.current import CRASH_KEY, keyed
from roadlake.session import fresh_dir
from roadlake.streaming.versioned import KeyedTable

KEYED_DDL = "year int, state int, st_case int, source_file string, fatals int"


def newest_rows_stream(rows: DataFrame) -> DataFrame:
    """Streaming per-key state: the newest file's row of each crash key (state store in the checkpoint)."""
    k = keyed(rows, CRASH_KEY, fatals=lenient_int("FATALS")).dropna(subset=list(CRASH_KEY))
    return (k.groupBy(*CRASH_KEY).agg(F.max(F.struct("source_file", "fatals")).alias("r"))
            .select(*CRASH_KEY, "r.source_file", "r.fatals"))


def run_crash_counts(spark: SparkSession, source: str, schema, work: str, max_files: int | None = None) -> DataFrame:
    """Run the stream over everything available in ``source`` and return the counts.

    Each micro-batch emits the keys whose newest row changed (update mode), and
    only these are written to a keyed table kept beside the checkpoint. Restarting from
    the checkpoint resumes after the last committed batch, so rows are neither
    lost nor counted twice.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = KeyedTable(spark, f"{work}/keyed", KEYED_DDL, CRASH_KEY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.change(batch, batch_id)

    q = (newest_rows_stream(reader.parquet(source)).writeStream.outputMode("update")
         .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(merge)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return counts_of(table.read())


def counts_of(keyed_rows: DataFrame) -> DataFrame:
    return keyed_rows.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("crashes"), F.coalesce(F.sum("fatals"), F.lit(0)).cast("bigint").alias("deaths"))


def stream_crash_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Crashes and deaths per state and year from staged crash rows read as a stream."""
    work = work or fresh_dir(spark, "stream-crashes")
    source = f"{base.rstrip('/')}/crash_rows.parque[t]"
    schema = spark.read.parquet(f"{base.rstrip('/')}/crash_rows.parquet").schema
    return run_crash_counts(spark, source, schema, work)
