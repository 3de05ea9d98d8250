"""Tables kept up to date by micro-batches, one version per batch id.

A micro-batch never overwrites the folder it reads: it writes version
``v=<batch_id>`` computed from versions before that batch, then appends the
version number to a pointer table. Re-running a batch after a failure rewrites
the same version from the same base, so the result is the same however often a
batch runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.sources.tables import append_table, table_exists


class VersionedTable:
    """A small table that a batch replaces as a whole."""

    def __init__(self, spark: SparkSession, root: str, ddl: str):
        self.spark, self.root, self.ddl = spark, root.rstrip("/"), ddl

    @property
    def _pointer(self) -> str:
        return f"{self.root}/_versions"

    def latest_version(self, before: int | None = None) -> int | None:
        if not table_exists(self.spark, self._pointer):
            return None
        p = self.spark.read.parquet(self._pointer)
        if before is not None:
            p = p.where(F.col("version") < before)
        return p.agg(F.max("version")).collect()[0][0]

    def read(self, before: int | None = None) -> DataFrame:
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.parquet(f"{self.root}/v={v}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        append_table(self.spark.createDataFrame([(version,)], "version long"), self._pointer)


class KeyedTable(VersionedTable):
    """A large table of which a batch changes some rows, found by their ``keys``; NULL equals NULL.

    A version holds the changes of its own batch and of a few before it: with batches counted from one,
    every second version covers two batches, every fourth four, and so on. So a change is rewritten about
    log n times in n batches, however large the table is, and log n versions hold the whole of it.
    Batch ids follow each other without gaps, as those of a stream do.
    """

    def __init__(self, spark: SparkSession, root: str, ddl: str, keys: Sequence[str]):
        super().__init__(spark, root, ddl)
        self.keys = list(keys)

    @staticmethod
    def parts(batches: int, after: int = 0) -> list[int]:
        """The versions that together cover the first ``batches`` batches but for the first ``after``."""
        found = []
        while batches > after:
            found.append(batches - 1)
            batches &= batches - 1
        return found

    def newest(self, changes: dict[int, DataFrame]) -> DataFrame:
        """Each key's row from the greatest version that has it."""
        rows = None
        for version, df in changes.items():
            own = df.select("*", F.lit(version).alias("version"))
            rows = own if rows is None else rows.unionByName(own)
        values = [c for c in rows.columns if c not in (*self.keys, "version")]
        last = rows.groupBy(*self.keys).agg(F.max(F.struct("version", *values)).alias("last"))
        return last.select(*self.keys, *(F.col("last")[c].alias(c) for c in values))

    def stored(self, versions: list[int]) -> dict[int, DataFrame]:
        schema = self.spark.createDataFrame([], self.ddl).schema
        return {v: self.spark.read.schema(schema).parquet(f"{self.root}/v={v}") for v in versions}

    def read(self, before: int | None = None) -> DataFrame:
        latest = self.latest_version(before)
        if latest is None:
            return self.spark.createDataFrame([], self.ddl)
        return self.newest(self.stored(self.parts(latest + 1)))

    def change(self, updates: DataFrame, batch_id: int) -> None:
        """Set the rows of ``updates``, one per key, as batch ``batch_id``."""
        covered = self.parts(batch_id, after=batch_id & (batch_id + 1))
        self.write(self.newest({batch_id: updates} | self.stored(covered)) if covered else updates, batch_id)
