"""Streaming daily counts of objects landed in the lake per top-level area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.session import fresh_dir
from roadlake.streaming.versioned import KeyedTable

DDL = "window_start timestamp, area string, files bigint, bytes bigint"


def daily_arrivals(listing: DataFrame) -> DataFrame:
    """Tumbling UTC-day windows of last_modified per area (the key up to its first '/').

    No watermark is set: late rows still update their day, so the window
    state stays in the checkpoint for every day seen.
    """
    area = F.substring_index("object_name", "/", 1)
    g = listing.groupBy(F.window("last_modified", "1 day").alias("w"), area.alias("area")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes"))
    return g.select(F.col("w.start").alias("window_start"), "area", "files", "bytes")


def stream_file_arrivals_windowed(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Daily object counts and bytes per area, from the object listing read as a stream."""
    work = work or fresh_dir(spark, "stream-arrivals")
    path = f"{base.rstrip('/')}/file_listing.parquet"
    schema = spark.read.parquet(path).schema
    table = KeyedTable(spark, f"{work}/windows", DDL, ["window_start", "area"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.change(batch, batch_id)

    q = (daily_arrivals(spark.readStream.schema(schema).parquet(path[:-1] + "[t]")).writeStream
         .outputMode("update").option("checkpointLocation", f"{work}/checkpoint").foreachBatch(merge)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read()
