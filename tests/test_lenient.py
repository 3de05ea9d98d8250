"""Lenient typing against a plain-Python statement of the rule."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
import re


from roadlake.functions.lenient import lenient_double, lenient_float, lenient_int
from roadlake.functions.paths import file_stem, first_year_segment

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ODD = ["7", " 7\t", "007", "7.0", "2.5", "-2.5", "1e2", "+5", ".5", "5.", "-0.5", "abc", "", None, "NA",
       "2147483647", "2147483648", "-2147483648", "-2147483649", "1e30", "NaN", "inf", "0x1F", "1_000",
       "1.5f", "123456D", " 12 ", "9x", "#N/A"]


def expected_int(v):
    if v is None:
        return None
    t = v.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(t):
        return None
    try:
        n = int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except InvalidOperation:
        return None
    return n if -2**31 <= n < 2**31 else None


def expected_double(v):
    if v is None:
        return None
    t = v.strip(" \t\n\r\f\v")
    return float(t) if NUMBER.fullmatch(t) else None


def test_lenient_int_matches_rule(spark):
    df = spark.createDataFrame([(v,) for v in ODD], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [expected_int(v) for v in ODD]


def test_lenient_double_rejects_letter_suffixes(spark):
    df = spark.createDataFrame([(v,) for v in ODD], "v string")
    got = [r[0] for r in df.select(lenient_double("v")).collect()]
    assert got == [expected_double(v) for v in ODD]
    floats = [r[0] for r in df.select(lenient_float("v")).collect()]
    assert [f is None for f in floats] == [expected_double(v) is None for v in ODD]


def test_path_parts(spark):
    keys = ["parquet/crash/2019/National/p004-03r1/ACCIDENT.parquet", "parquet/crash/x/20190/a.parquet",
            "raw/crash/2008/National/more/weather.csv", "no/year/here.parquet"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select(first_year_segment("k"), file_stem("k")).collect()
    assert [r[0] for r in rows] == [2019, None, 2008, None]
    assert [r[1] for r in rows] == ["ACCIDENT", "a", "weather.csv", "here"]
