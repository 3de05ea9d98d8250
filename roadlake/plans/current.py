"""Current rows of the staged crash tables.

A crash is identified by (year, state, st_case): the year is the first
four-digit segment of the staged file and the other parts are lenient
integers. A revision file repeats crashes of its year, so only the row from
the greatest ``source_file`` of a key counts, and exact repeats count once.
Vehicles, persons and events add their own numbers to the crash key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.lenient import lenient_int
from roadlake.functions.paths import first_year_segment
from roadlake.operators.keys import latest_per_key

CRASH_KEY = ("year", "state", "st_case")
VEHICLE_KEY = CRASH_KEY + ("veh_no",)
PERSON_KEY = VEHICLE_KEY + ("per_no",)
EVENT_KEY = CRASH_KEY + ("eventnum",)

_RAW_KEY = {"state": "STATE", "st_case": "ST_CASE", "veh_no": "VEH_NO", "per_no": "PER_NO",
            "eventnum": "EVENTNUM"}


def keyed(df: DataFrame, keys: tuple[str, ...], **values: Column) -> DataFrame:
    """Key columns, ``source_file`` and the named value expressions of each raw row."""
    cols = [first_year_segment("source_file").alias("year")]
    cols += [lenient_int(_RAW_KEY[k]).alias(k) for k in keys if k != "year"]
    cols += [F.col("source_file")]
    cols += [v.alias(n) for n, v in values.items()]
    return df.select(*cols)


def current(df: DataFrame, keys: tuple[str, ...], **values: Column) -> DataFrame:
    """One row per key from its newest file, with the named values of that row."""
    return latest_per_key(keyed(df, keys, **values), keys, "source_file", list(values))


def current_crashes(crash_rows: DataFrame, **values: Column) -> DataFrame:
    return current(crash_rows, CRASH_KEY, **values)


def current_vehicles(vehicle_rows: DataFrame, **values: Column) -> DataFrame:
    return current(vehicle_rows, VEHICLE_KEY, **values)


def current_persons(person_rows: DataFrame, **values: Column) -> DataFrame:
    return current(person_rows, PERSON_KEY, **values)


def current_events(event_rows: DataFrame, **values: Column) -> DataFrame:
    return current(event_rows, EVENT_KEY, **values)


def li(name: str) -> Column:
    """Lenient integer of a raw column."""
    return lenient_int(name)
