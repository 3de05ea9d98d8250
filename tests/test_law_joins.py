"""Queries joining the scraped law table, checked with DuckDB given that law table."""

import os

import duckdb
import pytest

from roadlake.plans import fatalities, quality
from roadlake.plans import sql as S
from roadlake.plans.laws import current_laws, law_inputs
from tests.compare import VIEWS, assert_same

CRASHES = S.current("crash_rows", S.CK, {"fatals": S.li("FATALS"), "name": S._name("STATENAME")})
PERSONS = S.current("person_rows", S.PK, {"body_typ": S.li("BODY_TYP"), "per_typ": S.li("PER_TYP"),
                                           "inj_sev": S.li("INJ_SEV"), "helm_use": S.li("HELM_USE"),
                                           "name": S._name("STATENAME")})

BY_LAW = f"""
WITH c AS ({CRASHES})
SELECT c.state, c.year, l.required_to_wear_helmet, count(*) AS crashes, CAST(coalesce(sum(fatals), 0) AS BIGINT) AS deaths
FROM c LEFT JOIN laws l ON c.name = l.state GROUP BY 1, 2, 3
"""

HELMETS = f"""
WITH p AS ({PERSONS})
SELECT l.required_to_wear_helmet, p.year,
       CASE WHEN helm_use IN (5, 16, 19) THEN 'helmeted' WHEN helm_use = 17 THEN 'unhelmeted' ELSE 'unknown' END AS helmet_status,
       count(*) AS deaths
FROM p LEFT JOIN laws l ON p.name = l.state
WHERE body_typ BETWEEN 80 AND 89 AND per_typ IN (1, 2) AND inj_sev = 4 GROUP BY 1, 2, 3
"""

COVERAGE = f"""
WITH c AS ({CRASHES})
SELECT state, name, count(*) AS crashes FROM c
WHERE name IS NULL OR name NOT IN (SELECT state FROM laws) GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(fatalities.crashes_by_state_year_law, BY_LAW),
                                       (fatalities.helmet_use_motorcyclist_deaths, HELMETS),
                                       (quality.law_join_coverage, COVERAGE)])
def test_law_joins(spark, data_root, folder, query, sql):
    base = os.path.join(data_root, folder)
    laws = current_laws(*law_inputs(spark, base)).toPandas()
    con = duckdb.connect()
    for v in VIEWS:
        path = os.path.join(base, f"{v}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    con.register("laws", laws)
    assert_same(query(spark, base), con.execute(sql).fetchdf())
