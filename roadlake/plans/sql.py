"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each constant computes one query's result from the staged tables, registered
as views under their own names. Tests compare the Spark queries with them.
The SQL is deliberately written the plain way (window ranking instead of
struct maxima) so that it checks the Spark plans rather than repeating them.
"""

from __future__ import annotations

from roadlake.specs import table_spec


def _t(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def li(c: str) -> str:
    """Lenient integer of raw column ``c``."""
    t = _t(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(round(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END)")


def ld(c: str) -> str:
    """Decimal text of raw column ``c`` as a double."""
    t = _t(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


YEAR = "TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)([0-9]{4})(/|$)', 2), '') AS INTEGER)"


def _name(c: str) -> str:
    return _t(f"lower({c})")


def current(table: str, keys: list[str], values: dict[str, str]) -> str:
    """SELECT of one row per key from its greatest source_file.

    When the newest file holds different rows for one key, the row with the
    greatest values (in the order given, NULL lowest) is taken.
    """
    key_sql = {"year": YEAR, "state": li("STATE"), "st_case": li("ST_CASE"), "veh_no": li("VEH_NO"),
               "per_no": li("PER_NO"), "eventnum": li("EVENTNUM")}
    cols = ", ".join([f"{key_sql[k]} AS {k}" for k in keys] + ["source_file"]
                     + [f"{v} AS {n}" for n, v in values.items()])
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    part = ", ".join(keys)
    order = ", ".join(["source_file DESC"] + [f"{n} DESC NULLS LAST" for n in values])
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn "
            f"FROM (SELECT {cols} FROM {table}) WHERE {not_null}) WHERE rn = 1")


CK = ["year", "state", "st_case"]
VK = CK + ["veh_no"]
PK = VK + ["per_no"]
EK = CK + ["eventnum"]

FATALITIES_BY_HOUR_WEEKDAY = f"""
WITH c AS ({current('crash_rows', CK, {'fatals': li('FATALS'), 'hour': li('HOUR'), 'day_week': li('DAY_WEEK')})})
SELECT CASE WHEN day_week BETWEEN 1 AND 7 THEN day_week END AS day_week,
       CASE WHEN hour BETWEEN 0 AND 23 THEN hour END AS hour,
       count(*) AS crashes, CAST(coalesce(sum(fatals), 0) AS BIGINT) AS deaths
FROM c GROUP BY 1, 2
"""

LIGHT_WEATHER_FATALITY = f"""
WITH c AS ({current('crash_rows', CK, {'fatals': li('FATALS'), 'lgt_cond': li('LGT_COND'), 'weather': li('WEATHER')})})
SELECT lgt_cond, weather, count(*) AS crashes, CAST(coalesce(sum(fatals), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(fatals), 0) AS DOUBLE) / count(*) AS deaths_per_crash
FROM c GROUP BY 1, 2
"""

ALCOHOL_IMPAIRED_FATALITIES = f"""
WITH c AS ({current('crash_rows', CK, {'fatals': li('FATALS')})}),
p AS ({current('person_rows', PK, {'per_typ': li('PER_TYP'), 'alc_res': li('ALC_RES')})}),
a AS (SELECT DISTINCT year, state, st_case FROM p WHERE per_typ = 1 AND alc_res BETWEEN 80 AND 940),
j AS (SELECT c.*, a.year IS NOT NULL AS impaired FROM c LEFT JOIN a USING (year, state, st_case))
SELECT state, year, count(*) AS crashes, count(*) FILTER (WHERE impaired) AS alcohol_crashes,
       CAST(coalesce(sum(fatals) FILTER (WHERE impaired), 0) AS BIGINT) AS alcohol_deaths,
       CAST(count(*) FILTER (WHERE impaired) AS DOUBLE) / count(*) AS share
FROM j GROUP BY 1, 2
"""

SPEEDING_RELATED_FATALITIES = f"""
WITH v AS ({current('vehicle_rows', VK, {'speedrel': li('SPEEDREL'), 'deaths': li('DEATHS')})})
SELECT state, year, count(*) AS vehicles,
       count(*) FILTER (WHERE speedrel IN (2, 3, 4, 5)) AS speeding_vehicles,
       CAST(coalesce(sum(deaths) FILTER (WHERE speedrel IN (2, 3, 4, 5)), 0) AS BIGINT) AS speeding_deaths
FROM v GROUP BY 1, 2
"""

PEDESTRIAN_CYCLIST_FATALITIES = f"""
WITH p AS ({current('person_rows', PK, {'per_typ': li('PER_TYP'), 'inj_sev': li('INJ_SEV')})})
SELECT state, year, CASE per_typ WHEN 5 THEN 'pedestrian' ELSE 'bicyclist' END AS person_type, count(*) AS deaths
FROM p WHERE inj_sev = 4 AND per_typ IN (5, 6) GROUP BY 1, 2, 3
"""

TOP_MAKES_IN_FATAL_CRASHES = f"""
WITH v AS ({current('vehicle_rows', VK, {'make': _name('MAKENAME'), 'deaths': li('DEATHS')})}),
g AS (SELECT year, make, count(*) AS vehicles FROM v WHERE deaths >= 1 AND make IS NOT NULL AND make <> ''
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY vehicles DESC, make ASC) AS rank FROM g)
SELECT year, CAST(rank AS INTEGER) AS rank, make, vehicles FROM r WHERE rank <= 10
"""

FIRST_HARMFUL_EVENT = f"""
WITH e AS ({current('crash_event_rows', EK, {'soe': li('SOE')})}),
f AS (SELECT *, row_number() OVER (PARTITION BY year, state, st_case ORDER BY eventnum) AS rn FROM e)
SELECT year, soe, count(*) AS crashes FROM f WHERE rn = 1 GROUP BY 1, 2
"""

DRUG_RESULT_RATES = f"""
WITH t AS (SELECT {YEAR} AS year, {li('STATE')} AS state, {li('ST_CASE')} AS st_case, {li('VEH_NO')} AS veh_no,
                  {li('PER_NO')} AS per_no, source_file, {li('DRUGRES')} AS drugres FROM drug_test_rows),
k AS (SELECT *, max(source_file) OVER (PARTITION BY year, state, st_case, veh_no, per_no) AS newest FROM t
      WHERE year IS NOT NULL AND state IS NOT NULL AND st_case IS NOT NULL AND veh_no IS NOT NULL AND per_no IS NOT NULL),
p AS (SELECT year, state, st_case, veh_no, per_no,
             bool_or(drugres IS NOT NULL AND drugres NOT IN (0, 999)) AS tested,
             bool_or(drugres BETWEEN 100 AND 998) AS positive
      FROM k WHERE source_file = newest GROUP BY 1, 2, 3, 4, 5)
SELECT year, count(*) FILTER (WHERE tested) AS tested_persons, count(*) FILTER (WHERE positive) AS positive_persons,
       CASE WHEN count(*) FILTER (WHERE tested) > 0
            THEN CAST(count(*) FILTER (WHERE positive) AS DOUBLE) / count(*) FILTER (WHERE tested) END AS share
FROM p GROUP BY 1
"""

DISTRACTION_BY_YEAR = f"""
WITH t AS (SELECT {YEAR} AS year, {li('STATE')} AS state, {li('ST_CASE')} AS st_case, {li('VEH_NO')} AS veh_no,
                  source_file, {li('DRDISTRACT')} AS drdistract FROM distract_rows),
k AS (SELECT *, max(source_file) OVER (PARTITION BY year, state, st_case, veh_no) AS newest FROM t
      WHERE year IS NOT NULL AND state IS NOT NULL AND st_case IS NOT NULL AND veh_no IS NOT NULL),
d AS (SELECT DISTINCT year, state, st_case, veh_no, drdistract FROM k WHERE source_file = newest)
SELECT year, drdistract, count(*) AS vehicles FROM d GROUP BY 1, 2
"""

_STATE_YEAR = f"""
c AS ({current('crash_rows', CK, {'fatals': li('FATALS')})}),
g AS (SELECT state, year, count(*) AS crashes, CAST(coalesce(sum(fatals), 0) AS BIGINT) AS deaths FROM c GROUP BY 1, 2)
"""

DEATHS_ROLLUP_STATE_YEAR = f"""
WITH {_STATE_YEAR}
SELECT 'state_year' AS level, state, year, crashes, deaths FROM g
UNION ALL SELECT 'state', state, NULL, sum(crashes), sum(deaths) FROM g GROUP BY state
UNION ALL SELECT 'total', NULL, NULL, sum(crashes), sum(deaths) FROM g
"""

STATE_YEAR_TREND = f"""
WITH {_STATE_YEAR}
SELECT a.state, a.year, a.deaths, b.deaths AS prev_deaths, a.deaths - b.deaths AS change,
       (SELECT avg(x.deaths) FROM g x WHERE x.state = a.state AND x.year BETWEEN a.year - 2 AND a.year) AS avg3
FROM g a LEFT JOIN g b ON b.state = a.state AND b.year = a.year - 1
"""

STATE_RANK_BY_YEAR = f"""
WITH {_STATE_YEAR}
SELECT a.year, a.state, a.deaths,
       CAST(1 + (SELECT count(*) FROM g b WHERE b.year = a.year AND b.deaths > a.deaths) AS INTEGER) AS rank
FROM g a
"""

CRASH_HOTSPOT_GRID = f"""
WITH c AS ({current('crash_rows', CK, {'fatals': li('FATALS'), 'lat': ld('LATITUDE'), 'lon': ld('LONGITUD')})})
SELECT floor(lat / 0.5) * 0.5 AS cell_lat, floor(lon / 0.5) * 0.5 AS cell_lon, count(*) AS crashes,
       CAST(coalesce(sum(fatals), 0) AS BIGINT) AS deaths
FROM c WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2
"""

COMMON_EVENT_SEQUENCES = f"""
WITH e AS ({current('crash_event_rows', EK, {'soe': li('SOE')})}),
s AS (SELECT string_agg(coalesce(CAST(soe AS VARCHAR), '?'), '>' ORDER BY eventnum) AS sequence
      FROM e GROUP BY year, state, st_case),
g AS (SELECT sequence, count(*) AS crashes FROM s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY crashes DESC, sequence ASC) AS INTEGER) AS rank, sequence, crashes
FROM g ORDER BY crashes DESC, sequence ASC LIMIT 20
"""

OCCUPANT_RESTRAINT_FATALITY_RATE = f"""
WITH p AS ({current('person_rows', PK, {'per_typ': li('PER_TYP'), 'body_typ': li('BODY_TYP'), 'rest_use': li('REST_USE'), 'inj_sev': li('INJ_SEV')})}),
o AS (SELECT CASE WHEN rest_use IN (1, 2, 3, 8) THEN 'belted' WHEN rest_use = 20 THEN 'none' ELSE 'unknown' END AS restraint,
             inj_sev FROM p WHERE per_typ IN (1, 2) AND body_typ < 80)
SELECT restraint, count(*) AS persons, count(*) FILTER (WHERE inj_sev = 4) AS deaths,
       CAST(count(*) FILTER (WHERE inj_sev = 4) AS DOUBLE) / count(*) AS fatality_share
FROM o GROUP BY 1
"""

VEHICLE_AGE_PROFILE = f"""
WITH v AS ({current('vehicle_rows', VK, {'mod_year': li('MOD_YEAR'), 'deaths': li('DEATHS')})}),
b AS (SELECT year, deaths, CASE WHEN mod_year IS NULL OR NOT (mod_year BETWEEN 1900 AND year + 1) THEN 'unknown'
                        WHEN greatest(year - mod_year, 0) <= 4 THEN '0-4'
                        WHEN year - mod_year <= 9 THEN '5-9'
                        WHEN year - mod_year <= 14 THEN '10-14'
                        WHEN year - mod_year <= 19 THEN '15-19' ELSE '20+' END AS band FROM v)
SELECT year, band, count(*) AS vehicles, count(*) FILTER (WHERE deaths >= 1) AS with_deaths FROM b GROUP BY 1, 2
"""

DEATH_LAG_DISTRIBUTION = f"""
WITH p AS ({current('person_rows', PK, {'inj_sev': li('INJ_SEV'), 'doa': li('DOA'), 'lag_hrs': li('LAG_HRS'), 'lag_mins': li('LAG_MINS')})}),
b AS (SELECT year, CASE WHEN doa IN (7, 8) THEN 'scene or en route'
                        WHEN lag_hrs BETWEEN 0 AND 720 AND lag_mins BETWEEN 0 AND 59 THEN
                          CASE WHEN lag_hrs * 60 + lag_mins < 60 THEN '<1h'
                               WHEN lag_hrs * 60 + lag_mins < 360 THEN '1-6h'
                               WHEN lag_hrs * 60 + lag_mins < 1440 THEN '6-24h' ELSE '1-30d' END
                        ELSE 'unknown' END AS band
      FROM p WHERE inj_sev = 4)
SELECT year, band, count(*) AS deaths FROM b GROUP BY 1, 2
"""


_CATALOG = """
SELECT object_name AS path,
       lower(regexp_replace(regexp_extract(object_name, '[^/]*$'), '\\.parquet$', '')) AS entity,
       TRY_CAST(NULLIF(regexp_extract(object_name, '(^|/)([0-9]{4})(/|$)', 2), '') AS INTEGER) AS year,
       split_part(object_name, '/', 4) AS scope, last_modified AS modified, size
FROM file_listing
WHERE starts_with(object_name, 'parquet/crash/') AND ends_with(object_name, '.parquet')
  AND len(string_split(object_name, '/')) >= 5
"""

FILE_CATALOG = _CATALOG

_EXISTING = """
SELECT DISTINCT TRY_CAST(split_part(object_name, '/', 3) AS INTEGER) AS year FROM file_listing
WHERE starts_with(object_name, 'parquet/crash/') AND regexp_full_match(split_part(object_name, '/', 3), '[0-9]+')
"""

EXISTING_PERIODS = _EXISTING

MISSING_PERIODS = f"""
SELECT CAST(y AS INTEGER) AS year FROM range(2005, 2027) t(y)
WHERE y NOT IN (SELECT year FROM ({_EXISTING}) WHERE year IS NOT NULL)
"""

FILES_BY_ENTITY = f"""
SELECT entity, count(*) AS n_files, list_sort(list(path)) AS paths FROM ({_CATALOG}) GROUP BY entity
"""

_PENDING = f"""
SELECT path, entity, year, modified FROM ({_CATALOG}) c
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.file_path = c.path)
"""

PENDING_FILES = _PENDING

RANK_FILES_NEWEST_FIRST = f"""
SELECT entity, path, year,
       CAST(row_number() OVER (PARTITION BY entity ORDER BY year DESC, path ASC) AS INTEGER) AS rank
FROM ({_PENDING}) WHERE year IS NOT NULL
"""

COUNT_NEW_SINCE = """
WITH m AS (SELECT max(last_run) AS mark FROM run_marks WHERE id = 1)
SELECT mark, (SELECT count(*) FROM ingest_ledger WHERE mark IS NULL OR ingested_at > mark) AS new_files FROM m
"""

LATEST_RUN_MARK = """
SELECT CAST(id AS INTEGER) AS id, max(last_run) AS last_run FROM run_marks GROUP BY id
"""

STALE_LEDGER_ENTRIES = """
SELECT file_path, ingested_at FROM ingest_ledger l
WHERE NOT EXISTS (SELECT 1 FROM file_listing f WHERE f.object_name = l.file_path)
"""

RECORD_INGESTION = f"""
SELECT file_path, ingested_at FROM ingest_ledger
UNION ALL
SELECT path, TIMESTAMPTZ '2026-01-01 00:00:00+00' FROM ({_PENDING}) WHERE year IS NOT NULL
"""

UPSERT_RUN_MARK = """
SELECT 1 AS id, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS last_run
UNION ALL
SELECT CAST(id AS INTEGER), max(last_run) FROM run_marks WHERE id <> 1 GROUP BY id
"""

_RULES = """
SELECT DISTINCT origin, prefix FROM (
  SELECT origin, regexp_replace(substr(line, instr(line, ':') + 1), '^\\s+|\\s+$', '', 'g') AS prefix
  FROM (SELECT origin, regexp_replace(unnest(regexp_split_to_array(body, '\\r\\n|\\r|\\n')), '^\\s+|\\s+$', '', 'g') AS line
        FROM robots_files WHERE status = 200 AND body IS NOT NULL)
  WHERE starts_with(lower(line), 'disallow:'))
WHERE prefix <> ''
"""

ROBOTS_RULES = _RULES

ROBOTS_FILTER = f"""
WITH r AS ({_RULES}),
p AS (SELECT page_id, url, regexp_extract(url, '^([^:/?#]+://[^/?#]*)', 1) AS origin FROM law_pages)
SELECT page_id, url,
       NOT EXISTS (SELECT 1 FROM r WHERE r.origin = p.origin AND starts_with(p.url, r.origin || r.prefix)) AS allowed
FROM p
"""

LOAD_LATEST_LAW_SNAPSHOT = """
SELECT object_name, last_modified FROM file_listing
WHERE ends_with(object_name, '.parquet') AND contains(object_name, 'motorcycle_helmet_laws')
ORDER BY last_modified DESC, object_name DESC LIMIT 1
"""


def lf(c: str) -> str:
    """Decimal text of raw column ``c`` as a 32-bit float."""
    t = _t(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS FLOAT) END)")


def typed_select(entity: str, table: str) -> str:
    """Rows of a staged table typed into an entity's columns, for an empty target."""
    from roadlake.specs import table_spec

    spec = table_spec(entity)
    cast = {"int": li, "float": lf, "double": ld}
    cols = []
    for c in spec.columns:
        if c.dtype in cast:
            cols.append(f"{cast[c.dtype](c.raw)} AS {c.name}")
        else:
            cols.append(f"{c.raw} AS {c.name}")
    cols.append(f"{YEAR} AS source_year")
    where = " AND ".join(f"{r} IS NOT NULL" for r in spec.required_raw)
    return f"SELECT {', '.join(cols)} FROM {table} WHERE {where}"


TYPED_CEVENT = typed_select("cevent", "crash_event_rows")
TYPED_DISTRACT = typed_select("distract", "distract_rows")
TYPED_DRUGS = typed_select("drugs", "drug_test_rows")

INSERT_NEW_KEYS = f"""
WITH p AS (SELECT source_file, {YEAR} AS source_year, {li('ST_CASE')} AS st_case, {li('VEH_NO')} AS veh_no,
                  {li('PER_NO')} AS per_no, source_file IN (SELECT file_path FROM ingest_ledger) AS recorded
           FROM person_rows WHERE ST_CASE IS NOT NULL AND VEH_NO IS NOT NULL AND PER_NO IS NOT NULL)
SELECT source_file, source_year, st_case, veh_no, per_no FROM p b
WHERE NOT recorded AND NOT EXISTS (
  SELECT 1 FROM p t WHERE t.recorded AND t.source_year IS NOT DISTINCT FROM b.source_year
    AND t.st_case IS NOT DISTINCT FROM b.st_case AND t.veh_no IS NOT DISTINCT FROM b.veh_no
    AND t.per_no IS NOT DISTINCT FROM b.per_no)
"""

UPSERT_CURRENT_CRASHES = f"""
WITH r AS (SELECT {YEAR} AS source_year, {li('STATE')} AS state, {li('ST_CASE')} AS st_case, source_file
           FROM crash_rows WHERE ST_CASE IS NOT NULL AND YEAR IS NOT NULL)
SELECT source_year, state, st_case, max(source_file) AS source_file FROM r
WHERE source_year IS NOT NULL AND state IS NOT NULL AND st_case IS NOT NULL GROUP BY 1, 2, 3
"""

_TYPED_COUNTS = """
SELECT 'accident' AS entity, count(*) AS n FROM crash_rows WHERE ST_CASE IS NOT NULL AND YEAR IS NOT NULL
UNION ALL SELECT 'vehicle', count(*) FROM vehicle_rows WHERE ST_CASE IS NOT NULL AND VEH_NO IS NOT NULL
UNION ALL SELECT 'person', count(*) FROM person_rows
          WHERE ST_CASE IS NOT NULL AND VEH_NO IS NOT NULL AND PER_NO IS NOT NULL
UNION ALL SELECT 'cevent', count(*) FROM crash_event_rows WHERE ST_CASE IS NOT NULL AND EVENTNUM IS NOT NULL
UNION ALL SELECT 'distract', count(*) FROM distract_rows WHERE ST_CASE IS NOT NULL AND VEH_NO IS NOT NULL
UNION ALL SELECT 'drugs', count(*) FROM drug_test_rows
          WHERE ST_CASE IS NOT NULL AND VEH_NO IS NOT NULL AND PER_NO IS NOT NULL
"""

_NEW_FILES = """
(SELECT count(*) FROM ingest_ledger
 WHERE (SELECT max(last_run) FROM run_marks WHERE id = 1) IS NULL
    OR ingested_at > (SELECT max(last_run) FROM run_marks WHERE id = 1))
"""

REFRESH_ANALYSIS_TABLES = f"""
SELECT entity, n AS rows_appended, 'ok' AS status FROM ({_TYPED_COUNTS}) WHERE {_NEW_FILES} > 0
"""

RERUN_REFRESH_NOOP = f"""
SELECT entity, n AS typed_rows, (SELECT max(ingested_at) FROM ingest_ledger) AS mark
FROM ({_TYPED_COUNTS}) WHERE {_NEW_FILES} > 0
"""


_BRONZE_REPORT = f"""
WITH f AS (SELECT source_file FROM crash_rows UNION ALL SELECT source_file FROM vehicle_rows
           UNION ALL SELECT source_file FROM person_rows UNION ALL SELECT source_file FROM crash_event_rows
           UNION ALL SELECT source_file FROM distract_rows UNION ALL SELECT source_file FROM drug_test_rows),
n AS (SELECT source_file, count(*) AS n FROM f GROUP BY 1)
SELECT p.path AS file_path, p.entity, p.year AS source_year, CAST(coalesce(n.n, 0) AS BIGINT) AS n_rows,
       CASE WHEN p.year IS NULL THEN 'failed' ELSE 'loaded' END AS status
FROM ({_PENDING}) p LEFT JOIN n ON n.source_file = p.path
"""

LOAD_BRONZE_INCREMENTAL = _BRONZE_REPORT

RESUME_BRONZE_LOAD = f"""
SELECT entity, source_year, count(*) AS n_files, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM ({_BRONZE_REPORT}) WHERE status = 'loaded' GROUP BY 1, 2
"""


STREAM_CRASH_COUNTS = f"""
WITH {_STATE_YEAR}
SELECT state, year, crashes, deaths FROM g
"""

STREAM_FILE_ARRIVALS_WINDOWED = """
SELECT date_trunc('day', last_modified) AS window_start,
       CASE WHEN contains(object_name, '/') THEN split_part(object_name, '/', 1) ELSE object_name END AS area,
       count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes
FROM file_listing GROUP BY 1, 2
"""

STREAM_BRONZE_FILES = f"""
WITH f AS (SELECT source_file FROM crash_rows UNION ALL SELECT source_file FROM vehicle_rows
           UNION ALL SELECT source_file FROM person_rows UNION ALL SELECT source_file FROM crash_event_rows
           UNION ALL SELECT source_file FROM distract_rows UNION ALL SELECT source_file FROM drug_test_rows),
p AS (SELECT * FROM ({_PENDING}) WHERE year IS NOT NULL)
SELECT p.entity, p.year AS source_year, count(DISTINCT f.source_file) AS n_files, count(*) AS n_rows
FROM f JOIN p ON f.source_file = p.path GROUP BY 1, 2
"""


RURAL_URBAN_FATALITY_RATE = f"""
WITH c AS ({current('crash_rows', CK, {'fatals': li('FATALS'), 'rur_urb': li('RUR_URB'), 'func_sys': li('FUNC_SYS')})})
SELECT year, rur_urb, func_sys, count(*) AS crashes, CAST(coalesce(sum(fatals), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(fatals), 0) AS DOUBLE) / count(*) AS deaths_per_crash
FROM c GROUP BY 1, 2, 3
"""

MONTHLY_FATALITY_SEASONALITY = f"""
WITH c AS ({current('crash_rows', CK, {'fatals': li('FATALS'), 'month': li('MONTH')})}),
g AS (SELECT year, CASE WHEN month BETWEEN 1 AND 12 THEN month END AS month, count(*) AS crashes,
             CAST(coalesce(sum(fatals), 0) AS BIGINT) AS deaths FROM c GROUP BY 1, 2),
t AS (SELECT year, sum(deaths) AS total FROM g GROUP BY 1)
SELECT g.year, g.month, g.crashes, g.deaths,
       CASE WHEN t.total > 0 THEN CAST(g.deaths AS DOUBLE) / t.total END AS share_of_year
FROM g JOIN t USING (year)
"""


LATE_ROWS_REPORT = f"""
WITH c AS ({current('crash_rows', CK, {'data_year': li('YEAR')})})
SELECT year, data_year, count(*) AS crashes FROM c
WHERE data_year IS NULL OR data_year <> year GROUP BY 1, 2
"""

_CHILD_KEYS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {YEAR} AS year, {li('STATE')} AS state, {li('ST_CASE')} AS st_case FROM {t}"
    for t in ("vehicle_rows", "person_rows", "crash_event_rows", "distract_rows", "drug_test_rows"))

ORPHAN_ROWS = f"""
WITH k AS (SELECT DISTINCT {YEAR} AS year, {li('STATE')} AS state, {li('ST_CASE')} AS st_case FROM crash_rows),
c AS (SELECT * FROM ({_CHILD_KEYS}) WHERE year IS NOT NULL AND state IS NOT NULL AND st_case IS NOT NULL),
o AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.year = c.year AND k.state = c.state
                                         AND k.st_case = c.st_case)),
n AS (SELECT unnest(['vehicle_rows', 'person_rows', 'crash_event_rows', 'distract_rows', 'drug_test_rows'])
             AS table_name)
SELECT n.table_name, count(o.table_name) AS orphan_rows,
       count(DISTINCT CASE WHEN o.table_name IS NOT NULL THEN (o.year, o.state, o.st_case) END) AS orphan_crashes
FROM n LEFT JOIN o ON o.table_name = n.table_name GROUP BY 1
"""

FATALS_CONSISTENCY = f"""
WITH c AS ({current('crash_rows', CK, {'fatals': li('FATALS'), 've_total': li('VE_TOTAL')})}),
p AS ({current('person_rows', PK, {'inj_sev': li('INJ_SEV')})}),
v AS ({current('vehicle_rows', VK, {})}),
pd AS (SELECT year, state, st_case, count(*) FILTER (WHERE inj_sev = 4) AS person_deaths FROM p GROUP BY 1, 2, 3),
vd AS (SELECT year, state, st_case, count(*) FILTER (WHERE veh_no >= 1) AS vehicles FROM v GROUP BY 1, 2, 3),
j AS (SELECT c.year, c.state, c.st_case, c.fatals, coalesce(pd.person_deaths, 0) AS person_deaths, c.ve_total,
             coalesce(vd.vehicles, 0) AS vehicles
      FROM c LEFT JOIN pd USING (year, state, st_case) LEFT JOIN vd USING (year, state, st_case))
SELECT * FROM j WHERE fatals IS DISTINCT FROM person_deaths OR ve_total IS DISTINCT FROM vehicles
"""

QUARANTINE_BAD_ROWS = f"""
WITH r AS (SELECT source_file, STATE, ST_CASE, YEAR, FATALS, {YEAR} AS sy, {li('YEAR')} AS y,
                  CASE WHEN {li('STATE')} IS NULL THEN 'STATE' WHEN {li('ST_CASE')} IS NULL THEN 'ST_CASE'
                       WHEN {li('YEAR')} IS NULL THEN 'YEAR' WHEN {li('FATALS')} IS NULL THEN 'FATALS' END AS r0
           FROM crash_rows)
SELECT source_file, STATE, ST_CASE, YEAR, FATALS,
       coalesce(r0, CASE WHEN y IS DISTINCT FROM sy AND y IS DISTINCT FROM sy - 1 THEN 'YEAR_RANGE' END) AS reason
FROM r WHERE r0 IS NOT NULL OR (y IS DISTINCT FROM sy AND y IS DISTINCT FROM sy - 1)
"""

DUPLICATE_ROWS_REPORT = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, source_file, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY source_file HAVING sum(n) > count(*)
""" for t in ("crash_rows", "vehicle_rows", "person_rows", "crash_event_rows", "distract_rows", "drug_test_rows"))


HIT_AND_RUN_BY_YEAR = f"""
WITH v AS ({current('vehicle_rows', VK, {'hit_run': li('HIT_RUN'), 'deaths': li('DEATHS')})})
SELECT year, count(*) AS vehicles, count(*) FILTER (WHERE hit_run = 1) AS hit_run_vehicles,
       CAST(coalesce(sum(deaths) FILTER (WHERE hit_run = 1), 0) AS BIGINT) AS hit_run_deaths,
       CAST(count(*) FILTER (WHERE hit_run = 1) AS DOUBLE) / count(*) AS hit_run_share
FROM v GROUP BY 1
"""


VEHICLE_MAKE_MODEL_RISK = f"""
WITH v AS ({current('vehicle_rows', VK, {'deaths': li('DEATHS'), 'body_typ': li('BODY_TYP'), 'makename': 'MAKENAME'})})
SELECT {_name('makename')} AS make,
       CASE WHEN body_typ BETWEEN 1 AND 13 THEN 'car' WHEN body_typ BETWEEN 14 AND 19 THEN 'utility'
            WHEN body_typ BETWEEN 20 AND 29 THEN 'van' WHEN body_typ BETWEEN 30 AND 49 THEN 'light truck'
            WHEN body_typ BETWEEN 50 AND 59 THEN 'bus' WHEN body_typ BETWEEN 60 AND 79 THEN 'heavy truck'
            WHEN body_typ BETWEEN 80 AND 89 THEN 'motorcycle' ELSE 'other' END AS body_band,
       count(*) AS vehicles, CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(deaths), 0) AS DOUBLE) / count(*) AS deaths_per_vehicle
FROM v WHERE {_name('makename')} <> '' GROUP BY 1, 2 HAVING count(*) >= 10
"""

HELMET_EFFECT_RIDER_PAIRS = f"""
WITH p AS ({current('person_rows', PK, {'inj_sev': li('INJ_SEV'), 'per_typ': li('PER_TYP'), 'body_typ': li('BODY_TYP'), 'helm_use': li('HELM_USE')})}),
r AS (SELECT *, helm_use IN (5, 16, 19) AS helmet, coalesce(inj_sev = 4, false) AS killed,
             count(*) OVER (PARTITION BY year, state, st_case, veh_no, per_typ) AS n
      FROM p WHERE body_typ BETWEEN 80 AND 89 AND per_typ IN (1, 2)),
u AS (SELECT * FROM r WHERE n = 1 AND helm_use IN (5, 16, 17, 19)),
s AS (SELECT CASE a.per_typ WHEN 1 THEN 'driver' ELSE 'passenger' END AS subject, b.helmet AS control_helmeted,
             a.helmet, a.killed, b.killed AS control_killed
      FROM u a JOIN u b USING (year, state, st_case, veh_no) WHERE a.per_typ <> b.per_typ),
t AS (SELECT subject, control_helmeted, count(*) FILTER (helmet AND killed) AS hd, count(*) FILTER (helmet AND control_killed) AS hc,
             count(*) FILTER (NOT helmet AND killed) AS bd, count(*) FILTER (NOT helmet AND control_killed) AS bc
      FROM s GROUP BY 1, 2),
four AS (SELECT * FROM (VALUES ('driver'), ('passenger')) x(subject), (VALUES (true), (false)) y(control_helmeted))
SELECT subject, control_helmeted, coalesce(hd, 0) AS helmeted_deaths, coalesce(hc, 0) AS helmeted_control_deaths,
       coalesce(bd, 0) AS bare_deaths, coalesce(bc, 0) AS bare_control_deaths,
       CASE WHEN hc > 0 AND bc > 0 AND bd > 0 THEN (hd / hc) / (bd / bc) END AS risk_ratio
FROM four LEFT JOIN t USING (subject, control_helmeted)
"""


def _cell(name: str) -> str:
    return f"[c.value for c in cells if upper(c.name) = '{name}'][1]"


VEHICLE_FACTOR_DEATHS = f"""
WITH v AS ({current('vehicle_rows', VK, {'deaths': li('DEATHS')})}),
f AS (""" + " UNION ALL ".join(f"""
SELECT '{entity}' AS entity, {YEAR} AS year, source_file, {_cell('STATE')} AS s, {_cell('ST_CASE')} AS c, {_cell('VEH_NO')} AS v, {_cell(column)} AS x
FROM further_rows WHERE lower(source_file) LIKE '%/{entity}.parquet'""" for entity, column in (
    ("damage", "DAMAGE"), ("drimpair", "DRIMPAIR"), ("driverrf", "DRIVERRF"), ("factor", "VEHICLECC"), ("maneuver", "MANEUVER"),
    ("vehiclesf", "VEHICLESF"), ("violatn", "VIOLATION"), ("vision", "VISION"))) + f"""),
k AS (SELECT entity, year, {li('s')} AS state, {li('c')} AS st_case, {li('v')} AS veh_no, source_file, {li('x')} AS code FROM f),
n AS (SELECT *, source_file = max(source_file) OVER (PARTITION BY entity, year, state, st_case, veh_no) AS newest FROM k)
SELECT entity, code, count(*) AS vehicles, count(*) FILTER (deaths >= 1) AS fatal_vehicles,
       CAST(count(*) FILTER (deaths >= 1) AS DOUBLE) / count(*) AS share
FROM (SELECT DISTINCT entity, year, state, st_case, veh_no, code FROM n WHERE newest) JOIN v USING (year, state, st_case, veh_no)
GROUP BY 1, 2
"""


MOTORCYCLE_DASHBOARD = f"""
WITH p AS ({current('person_rows', PK, {'inj_sev': li('INJ_SEV'), 'body_typ': li('BODY_TYP'), 'per_typ': li('PER_TYP'), 'helm_use': li('HELM_USE')})}),
d AS (SELECT *, body_typ BETWEEN 80 AND 89 AND per_typ IN (1, 2) AS rider FROM p WHERE inj_sev = 4),
g AS (SELECT state, year, count(*) AS deaths, count(*) FILTER (rider) AS rider_deaths,
    count(*) FILTER (rider AND helm_use IN (5, 16, 19)) AS helmeted, count(*) FILTER (rider AND helm_use = 17) AS bare
    FROM d GROUP BY GROUPING SETS ((state, year), (year)))
SELECT state, year, deaths, rider_deaths, rider_deaths / deaths AS rider_share, bare / nullif(helmeted + bare, 0) AS unhelmeted_share,
    helmeted * 0.37 / 0.63 AS lives_saved, bare * 0.37 AS lives_savable FROM g
"""

#: The raw columns of a crash in table order, as texts that sort NULL first.
CELLS = ", ".join(f"coalesce('1' || {c.raw}, '0')" for c in table_spec("accident").columns)

CRASH_VERSION_HISTORY = f"""
WITH r AS (SELECT {YEAR} AS year, {li('STATE')} AS state, {li('ST_CASE')} AS st_case, source_file, {li('FATALS')} AS fatals, [{CELLS}] AS cells FROM crash_rows),
one AS (SELECT * FROM r WHERE year IS NOT NULL AND state IS NOT NULL AND st_case IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, state, st_case, source_file ORDER BY cells DESC) = 1),
d AS (SELECT one.*, last_modified AS valid_from,
    lag(cells) OVER (PARTITION BY year, state, st_case ORDER BY last_modified NULLS FIRST, source_file) IS DISTINCT FROM cells AS changed
    FROM one LEFT JOIN file_listing ON object_name = source_file)
SELECT year, state, st_case, row_number() OVER w AS version, source_file, fatals, valid_from, lead(valid_from) OVER w AS valid_to,
    lead(source_file) OVER w IS NULL AS is_current
FROM d WHERE changed WINDOW w AS (PARTITION BY year, state, st_case ORDER BY valid_from NULLS FIRST, source_file)
"""


def reference_sql() -> dict[str, str]:
    """Query name → reference SQL, for the queries whose result SQL can state exactly."""
    return {
        "fatalities_by_hour_weekday": FATALITIES_BY_HOUR_WEEKDAY,
        "light_weather_fatality": LIGHT_WEATHER_FATALITY,
        "alcohol_impaired_fatalities": ALCOHOL_IMPAIRED_FATALITIES,
        "speeding_related_fatalities": SPEEDING_RELATED_FATALITIES,
        "pedestrian_cyclist_fatalities": PEDESTRIAN_CYCLIST_FATALITIES,
        "top_makes_in_fatal_crashes": TOP_MAKES_IN_FATAL_CRASHES,
        "first_harmful_event": FIRST_HARMFUL_EVENT,
        "drug_result_rates": DRUG_RESULT_RATES,
        "distraction_by_year": DISTRACTION_BY_YEAR,
        "deaths_rollup_state_year": DEATHS_ROLLUP_STATE_YEAR,
        "state_year_trend": STATE_YEAR_TREND,
        "state_rank_by_year": STATE_RANK_BY_YEAR,
        "crash_hotspot_grid": CRASH_HOTSPOT_GRID,
        "common_event_sequences": COMMON_EVENT_SEQUENCES,
        "occupant_restraint_fatality_rate": OCCUPANT_RESTRAINT_FATALITY_RATE,
        "vehicle_age_profile": VEHICLE_AGE_PROFILE,
        "death_lag_distribution": DEATH_LAG_DISTRIBUTION,
        "robots_rules": ROBOTS_RULES,
        "robots_filter": ROBOTS_FILTER,
        "load_latest_law_snapshot": LOAD_LATEST_LAW_SNAPSHOT,
        "typed_cevent": TYPED_CEVENT,
        "typed_distract": TYPED_DISTRACT,
        "typed_drugs": TYPED_DRUGS,
        "insert_new_keys": INSERT_NEW_KEYS,
        "upsert_current_crashes": UPSERT_CURRENT_CRASHES,
        "refresh_analysis_tables": REFRESH_ANALYSIS_TABLES,
        "rerun_refresh_noop": RERUN_REFRESH_NOOP,
        "stream_crash_counts": STREAM_CRASH_COUNTS,
        "stream_file_arrivals_windowed": STREAM_FILE_ARRIVALS_WINDOWED,
        "rural_urban_fatality_rate": RURAL_URBAN_FATALITY_RATE,
        "monthly_fatality_seasonality": MONTHLY_FATALITY_SEASONALITY,
        "late_rows_report": LATE_ROWS_REPORT,
        "orphan_rows": ORPHAN_ROWS,
        "fatals_consistency": FATALS_CONSISTENCY,
        "quarantine_bad_rows": QUARANTINE_BAD_ROWS,
        "duplicate_rows_report": DUPLICATE_ROWS_REPORT,
        "hit_and_run_by_year": HIT_AND_RUN_BY_YEAR,
        "vehicle_make_model_risk": VEHICLE_MAKE_MODEL_RISK,
        "helmet_effect_rider_pairs": HELMET_EFFECT_RIDER_PAIRS,
        "vehicle_factor_deaths": VEHICLE_FACTOR_DEATHS,
        "motorcycle_dashboard": MOTORCYCLE_DASHBOARD,
        "crash_version_history": CRASH_VERSION_HISTORY,
    }
