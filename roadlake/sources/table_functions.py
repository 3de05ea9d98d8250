"""Parsers under names that SQL can call on a table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadlake.operators.web import HtmlTableRows
from roadlake.sources.zip_files import ZipMembers


def register_table_functions(spark: SparkSession) -> None:
    """Let SQL call ``html_table_rows(TABLE(pages))`` and ``zip_members(TABLE(archive_files))`` in this session."""
    spark.udtf.register("html_table_rows", HtmlTableRows)
    spark.udtf.register("zip_members", ZipMembers)
