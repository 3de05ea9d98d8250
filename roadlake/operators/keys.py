"""Key-based loads: insert-only appends, newest-row selection and merges.

All of these are aggregates or anti/equi joins on the key, so Spark
shuffles once on the key and combines map-side. No group is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> Column:
    conds = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def insert_new_keys(batch: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Batch rows whose key does not occur in ``target``; all rows of a new key are kept.

    With ``null_safe`` a NULL key part equals NULL, so a rerun adds nothing.
    The target side is pruned to its key columns; the batch keeps its column order.
    """
    t = target.select(*keys)
    b = batch.alias("b")
    joined = b.join(t.alias("t"), key_condition(b, t, keys, null_safe), "left_anti")
    return joined.select(*[F.col(f"`{c}`") for c in batch.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "source_file",
                   values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the ``values`` of a row with the greatest ``order`` value.

    Rows with a NULL key part are dropped. Implemented as ``max(struct(order,
    values...))`` per key, an aggregate that combines rows before the shuffle; ties inside the
    newest file are broken by the values themselves, so the result is deterministic.
    """
    payload = F.struct(F.col(order).alias(order), *[F.col(v) for v in values])
    return (df.dropna(subset=list(keys))
              .groupBy(*keys)
              .agg(F.max(payload).alias("_r"))
              .select(*keys, *[F.col(f"_r.`{c}`").alias(c) for c in (order, *values)]))


def merge_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str],
                 order: str = "source_file") -> DataFrame:
    """Merge ``updates`` into ``current``: a row with a greater ``order`` replaces its key's row,
    a new key is inserted, a smaller or equal one changes nothing. Order of arrival does not matter."""
    cols = current.columns
    both = current.unionByName(updates.select(*cols))
    values = [c for c in cols if c not in keys and c != order]
    return latest_per_key(both, keys, order, values).select(*cols)


def common_keys(rows: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """The values of ``key`` that more than one of ``share`` rows hold: fewer than ``share``."""
    return rows.groupBy(key).count().where(F.col("count") > rows.count() / share).select(key)


def join_unique(rows: DataFrame, values: DataFrame, key: str, share: int = 1000, common: DataFrame | None = None) -> DataFrame:
    """``rows`` with the one row, or the few, that ``values`` has for their ``key``; rows whose key it lacks (or is NULL) are dropped.

    A key held by more than one of ``share`` rows would gather its rows in one task. There are fewer
    than ``share`` such keys, so their values are broadcast and their rows stay where they are; only
    the others are shuffled. ``rows`` is read several times: pass a stored table. ``common`` spares the
    search for such keys where ``common_keys`` has found them before.
    """
    common = common_keys(rows, key, share) if common is None else common
    there = F.broadcast(values.join(common, key))
    rest = rows.join(F.broadcast(common), key, "left_anti").join(values, key)
    return rows.join(there, key).unionByName(rest)
