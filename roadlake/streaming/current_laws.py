"""The current helmet-law table, maintained from law pages arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.labels import LAW_COLUMNS
from roadlake.plans.laws import current_laws
from roadlake.session import fresh_dir
from roadlake.sources.tables import read_table
from roadlake.streaming.versioned import VersionedTable

IN_FORCE_DDL = "fetched_at timestamp, page_id bigint"
LAW_DDL = ", ".join(f"{c} string" for c in LAW_COLUMNS)


def run_current_laws(spark: SparkSession, pages_source: str, schema, robots: DataFrame, work: str) -> DataFrame:
    """Each micro-batch's best usable page replaces the law table when it is newer than the page in force.

    The page in force, (fetched_at, page_id), is kept in a versioned table
    beside the stream checkpoint, as is the law table it produced.
    """
    in_force = VersionedTable(spark, f"{work}/in_force", IN_FORCE_DDL)
    laws = VersionedTable(spark, f"{work}/laws", LAW_DDL)

    def apply(batch: DataFrame, batch_id: int) -> None:
        from roadlake.plans.laws import law_rows

        rows = law_rows(batch, robots)
        best = rows.agg(F.max(F.struct("fetched_at", "page_id")).alias("b")).collect()[0]["b"]
        if best is None:
            return
        current = in_force.read(before=batch_id).collect()
        if current and (current[0]["fetched_at"], current[0]["page_id"]) >= (best["fetched_at"], best["page_id"]):
            return
        laws.write(current_laws(batch, robots), batch_id)
        in_force.write(spark.createDataFrame([(best["fetched_at"], best["page_id"])], IN_FORCE_DDL), batch_id)

    q = (spark.readStream.schema(schema).parquet(pages_source).writeStream
         .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(apply)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return laws.read()


def stream_current_laws(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Current law per state, lower-cased, from law pages read as a stream."""
    work = work or fresh_dir(spark, "stream-laws")
    path = f"{base.rstrip('/')}/law_pages.parquet"
    schema = spark.read.parquet(path).schema
    return run_current_laws(spark, path[:-1] + "[t]", schema, read_table(spark, base, "robots_files"), work)
