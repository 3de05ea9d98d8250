"""Appends by a stored key filter against the plain anti join."""

import random

import pytest

from roadlake.operators import key_filters
from roadlake.operators.keys import insert_new_keys
from roadlake.plans.typed import refresh_entity
from roadlake.session import stored
from roadlake.sources.tables import append_table
from roadlake.specs import table_spec

KEYS = ["source_year", "a", "b"]
SCHEMA = "source_year int, a int, b string, v int"


def made(rng, n, years):
    pick = lambda *values: rng.choice(values)
    return [(pick(*years), pick(None, rng.randint(0, 40)), pick(None, "", "x", "y"), i) for i in range(n)]


def contents(df):
    return sorted(map(str, df.select("source_year", "a", "b", "v").collect()))


@pytest.mark.parametrize("words", [1 << 22, 1])  # one word a year: every bit is set, every key is looked up
def test_loads_by_filter_equal_the_anti_join(spark, tmp_path, monkeypatch, words):
    monkeypatch.setattr(key_filters, "WORDS", words)
    rng, path = random.Random(4), str(tmp_path / "table")
    append_table(spark.createDataFrame(made(rng, 150, [2020, 2021, None]), SCHEMA), path, ["source_year"])
    for years in ([2021, None], [2020, 2022], [2022, 2023]):
        batch = spark.createDataFrame(made(rng, 150, years), SCHEMA)
        want = contents(insert_new_keys(batch, spark.read.parquet(path), KEYS))
        new = stored(key_filters.rows_with_new_keys(batch, path, KEYS))
        assert contents(new) == want and want
        key_filters.append_keyed_rows(new, path, KEYS)
        assert key_filters.rows_with_new_keys(batch, path, KEYS).isEmpty()


def test_old_keys_are_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "table")
    append_table(spark.range(5000).selectExpr("2020 source_year", "cast(id as int) a", "'x' b", "1 v"), path, ["source_year"])
    batch = spark.range(4990, 9000).selectExpr("2020 source_year", "cast(id as int) a", "'x' b", "1 v")
    assert key_filters.rows_with_new_keys(batch, path, KEYS).count() == 4000
    asked = stored(batch.select(*KEYS).limit(20))
    plan = key_filters.known_keys(asked, spark.read.parquet(path), KEYS)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_keys_of_other_types_are_refused(spark, tmp_path):
    path = str(tmp_path / "table")
    append_table(spark.createDataFrame([(2020, 1, "x", 1)], SCHEMA), path, ["source_year"])
    with pytest.raises(ValueError, match="types"):
        key_filters.rows_with_new_keys(spark.createDataFrame([(2020, 1, "x", 1)], SCHEMA.replace("a int", "a long")), path, KEYS)


def test_refreshes_keep_a_filter_complete(spark, tmp_path):
    path, spec = str(tmp_path / "damage"), table_spec("damage")
    raw = lambda *cases: spark.createDataFrame([(str(c), "1", "1", "parquet/crash/2022/N/r/damage.parquet") for c in cases],
                                               "ST_CASE string, VEH_NO string, DAMAGE string, source_file string")
    assert refresh_entity(spark, raw(1, 2), spec, path) == 2
    append_table(key_filters.filter_words(spark.read.parquet(path), spec.match_key, "source_year"), key_filters.filter_path(path), ["source_year"])
    assert refresh_entity(spark, raw(2, 3, 4), spec, path) == 2
    assert refresh_entity(spark, raw(1, 2, 3, 4, 5), spec, path) == 1
