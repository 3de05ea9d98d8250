"""Filtering of web captures by dated URL lists, with DataFrame functions only.

List entries come and go. Their additions and removals become intervals in which an entry holds,
and each capture is matched with the entries that held when it was fetched. Patterns that many captures
have, such as ``com``, are looked up where the captures lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.operators.keys import join_unique


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, without user, port and outer dots, and the path without query and fragment."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", "")
    place = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.regexp_replace(F.lower(F.substring_index(place, "/", 1)), r"^.*@|:[0-9]*$", "")
    return F.btrim(host, F.lit(".")), F.regexp_extract(place, r"^[^/]*/+(.*)$", 1)


def patterns_of(url: Column) -> Column:
    """The patterns that match a URL: its host, the domains above, and the host with each beginning of the path."""
    host, path = host_and_path(url)
    labels, parts = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda p: p != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def validity(entries: DataFrame) -> DataFrame:
    """The intervals in which entries hold: ``list``, ``pattern``, ``since`` and ``until`` (null: still).

    ``entries`` has ``list``, ``pattern``, ``at`` and ``listed`` (false: removed). Rows with a null are
    left out. At one moment a removal outweighs an addition.
    """
    host, path = host_and_path(F.col("pattern"))
    path = F.array_join(F.filter(F.split(path, "/"), lambda p: p != ""), "/")
    changes = (entries.select("list", F.when(path == "", host).otherwise(F.concat(host, F.lit("/"), path)).alias("pattern"), "at", "listed")
               .dropna().groupBy("list", "pattern", "at").agg(F.min("listed").alias("listed")))
    following = F.lead("at").over(Window.partitionBy("list", "pattern").orderBy("at"))
    return (changes.withColumn("until", following).where("listed")
            .select("list", "pattern", F.col("at").alias("since"), "until"))


def match_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``fetched_at``, ``lists`` (sorted names of the lists that matched) and ``blocked``, per capture.

    captures: ``page_id``, ``url``, ``fetched_at``. An entry holds from its addition until just
    before its removal. A null, empty or hostless URL and a null time match nothing. Repeated
    captures are one; with no entries, every capture stays.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    keys = captures.select("*", F.explode(patterns_of(F.col("url"))).alias("pattern"))
    then = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    matched = join_unique(keys, validity(entries), "pattern").where(then).select(*captures.columns, "list")
    found = (matched.unionByName(captures.withColumn("list", F.lit(None).cast("string")))
             .groupBy(*captures.columns).agg(F.sort_array(F.collect_set("list")).alias("lists")))
    return found.select("page_id", "fetched_at", "lists", (F.size("lists") > 0).alias("blocked"))
