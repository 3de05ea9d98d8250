"""Parquet files that hold a column as numbers in some years and as text in others, read as one table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.conform import coerce_nullable_ints, conform_schema
from roadlake.sources.archives import file_system


def file_schemas(files: DataFrame) -> DataFrame:
    """``files`` (``path``) with the ``schema`` in each file's footer as DDL, read on the executors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import from_arrow_schema

        for b in batches:
            rows = []
            for path in b["path"]:
                fs, at = file_system(path)
                fields = from_arrow_schema(pq.read_schema(at, filesystem=fs)).fields
                rows.append((path, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)))
            yield pd.DataFrame(rows, columns=["path", "schema"])

    return files.select("path").mapInPandas(run, "path string, schema string")


def read_mixed(files: DataFrame, columns: list[str], integers: list[str]) -> DataFrame:
    """All rows of the Parquet ``files`` (``path``) with ``columns``, of which ``integers`` are nullable 64-bit whatever a file holds.

    Files with equal schemas are read together, so there is one scan per kind of file. Names match ignoring case and a
    column that a file lacks is NULL. Text that is no number becomes NULL and loses neither its row nor its file.
    """
    spark = files.sparkSession
    kinds = file_schemas(files).groupBy("schema").agg(F.collect_list("path").alias("paths")).collect()  # names of files
    result = None
    for kind in kinds:
        rows = coerce_nullable_ints(conform_schema(spark.read.schema(kind.schema).parquet(*kind.paths), columns), integers)
        result = rows if result is None else result.unionByName(rows)
    types = ", ".join(f"`{c}` {'bigint' if c in integers else 'string'}" for c in columns)
    return spark.createDataFrame([], types) if result is None else result
