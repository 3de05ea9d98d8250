"""Reading the staged inputs and writing tables.

Every table is Parquet under a folder; the folder is an argument, so the same
code runs on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The table at ``path``, or an empty frame of schema ``ddl`` when none was written yet."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], ddl)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of the table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path`` (created on first write), columns by name."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


@contextmanager
def writing_partitions_unsorted(spark: SparkSession, most: int = 20) -> Iterator[None]:
    """Meanwhile, a task that writes by partition keeps a file open for each instead of first sorting all its rows.

    A sort holds every row at full width, which for wide tables soon spills; open files hold encoded columns.
    With 200 columns a file takes up to some 20 MB, hence ``most``: a task that meets that many partitions
    sorts the rest of its rows. A number that the session has set for this is kept.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(setting)) > 0:
        yield
        return
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; a retried write gives the same table."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def name_external_table(spark: SparkSession, name: str, ddl: str, path: str, parts: str = "") -> None:
    """Let SQL read the files at ``path`` as ``name``. A name for other files is moved; a table that holds its own data is never replaced."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and holds its own data")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet {parts} LOCATION '{path}'")
