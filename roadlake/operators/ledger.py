"""Object listings, the ingest ledger and the run marks.

The ledger is append-only (file_path, ingested_at); a file is recorded at most
once. Run marks are appended with a sequence number, and the current mark of
an id is its latest append, so a mark can move backwards when asked to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.paths import file_stem, first_year_segment, path_segment


def staged_files(listing: DataFrame, prefix: str = "parquet/crash/", min_segments: int = 5) -> DataFrame:
    """Staged Parquet files of a listing: path, entity, year, scope, modified, size.

    Keys must start with ``prefix``, end in '.parquet' (exact case) and have at
    least ``min_segments`` segments; entity is the lower-cased file stem.
    """
    name = F.col("object_name")
    ok = (name.startswith(prefix) & name.endswith(".parquet")
          & (F.size(F.split(name, "/")) >= min_segments))
    return listing.where(ok).select(
        name.alias("path"),
        F.lower(file_stem(name)).alias("entity"),
        first_year_segment(name).alias("year"),
        path_segment(name, 4).alias("scope"),
        F.col("last_modified").alias("modified"),
        F.col("size"))


def existing_periods(listing: DataFrame, prefix: str = "parquet/crash/") -> DataFrame:
    """Distinct years that have a staged key: the third segment when it is all ASCII digits."""
    seg = path_segment("object_name", 3)
    return (listing.where(F.col("object_name").startswith(prefix) & seg.rlike("^[0-9]+$"))
            .select(seg.try_cast("int").alias("year")).where(F.col("year").isNotNull()).distinct())


def missing_periods(existing: DataFrame, first_year: int, current_year: int) -> DataFrame:
    """Years of [first_year, current_year] that are not in ``existing``."""
    spark = existing.sparkSession
    wanted = spark.range(first_year, current_year + 1).select(F.col("id").cast("int").alias("year"))
    return wanted.join(existing, "year", "left_anti")


def pending_files(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalogued files whose exact path is not recorded in the ledger (a recorded file stays recorded)."""
    done = ledger.select(F.col("file_path").alias("path"))
    return catalog.join(done, "path", "left_anti")


def files_by_entity(catalog: DataFrame) -> DataFrame:
    """Per entity: number of files and their paths in ascending order.

    A path list is metadata of one entity (years × scopes × revisions), not row data.
    """
    return catalog.groupBy("entity").agg(F.count(F.lit(1)).alias("n_files"),
                                         F.array_sort(F.collect_list("path")).alias("paths"))


def rank_files_newest_first(pending: DataFrame) -> DataFrame:
    """Per entity, pending files with a year ordered by year descending, then path; rank from 1."""
    from pyspark.sql import Window

    w = Window.partitionBy("entity").orderBy(F.desc("year"), F.asc("path"))
    return (pending.where(F.col("year").isNotNull())
            .select("entity", "path", "year", F.row_number().over(w).cast("int").alias("rank")))


def latest_marks(marks: DataFrame) -> DataFrame:
    """Current mark per id: the latest append; within one append batch the greatest non-NULL time."""
    seq = F.col("seq") if "seq" in marks.columns else F.lit(0)
    return (marks.groupBy("id").agg(F.max(F.struct(seq.alias("seq"), F.col("last_run"))).alias("m"))
            .select(F.col("id").cast("int"), F.col("m.last_run").alias("last_run")))


def mark_of(marks: DataFrame, mark_id: int = 1) -> DataFrame:
    """One row with the current mark of ``mark_id`` (NULL when there is none)."""
    cur = latest_marks(marks.where(F.col("id") == mark_id))
    return cur.agg(F.max("last_run").alias("mark"))


def count_new_since(ledger: DataFrame, marks: DataFrame, mark_id: int = 1) -> DataFrame:
    """One row: the mark and the number of ledger rows strictly after it (all rows without a mark)."""
    m = mark_of(marks, mark_id)
    j = m.crossJoin(ledger.select("ingested_at"))
    n = j.agg(F.count_if(F.col("mark").isNull() | (F.col("ingested_at") > F.col("mark"))).alias("new_files"))
    return m.crossJoin(n).select("mark", "new_files")


def record_ingestion(ledger: DataFrame, files: DataFrame, at) -> DataFrame:
    """Ledger rows to append for ``files`` (column path) recorded at ``at``; already recorded paths are skipped."""
    new = files.select(F.col("path").alias("file_path")).distinct()
    new = new.join(ledger.select("file_path"), "file_path", "left_anti")
    return new.select("file_path", F.lit(at).cast("timestamp").alias("ingested_at"))


def next_marks(marks: DataFrame, mark_id: int, at) -> DataFrame:
    """The rows to append that set ``mark_id`` to ``at``, after every earlier append."""
    seq = marks.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("s")) if "seq" in marks.columns \
        else marks.sparkSession.range(1).select(F.lit(0).alias("s"))
    return seq.select(F.lit(mark_id).cast("int").alias("id"), F.lit(at).cast("timestamp").alias("last_run"),
                      (F.col("s") + 1).cast("long").alias("seq"))
