"""Quality reports against plain pandas versions over whole tables."""

import os
import re

import pandas as pd
import pytest

from roadlake.functions.lenient import NA_TOKENS
from roadlake.plans import quality

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\n\r\f\v"


def lenient(v):
    if v is None:
        return None
    t = v.strip(WS)
    if not NUMBER.fullmatch(t):
        return None
    from decimal import ROUND_HALF_UP, Decimal

    n = int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return n if -2**31 <= n < 2**31 else None


def year_of(path):
    m = re.search(r"(?:^|/)([0-9]{4})(?=/|$)", path)
    return int(m.group(1)) if m else None


def load(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revised_case_diff_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    df = load(base, "crash_rows")
    cols = [c for c in df.columns if c != "source_file"]
    df["_y"] = df.source_file.map(year_of)
    df["_s"] = df.STATE.map(lenient)
    df["_c"] = df.ST_CASE.map(lenient)
    df = df.dropna(subset=["_y", "_s", "_c"])
    want = {}
    for key, g in df.groupby(["_y", "_s", "_c"]):
        files = sorted(g.source_file.unique())
        if len(files) < 2:
            continue
        old, new = g[g.source_file == files[0]], g[g.source_file == files[-1]]
        changed = [c for c in cols if any((a != b) and not (a is None and b is None)
                                          for a in old[c].tolist() for b in new[c].tolist())]
        if changed:
            want[tuple(int(k) for k in key)] = (files[0], files[-1], changed)
    got = {(r.year, r.state, r.st_case): (r.old_file, r.new_file, list(r.changed_columns))
           for r in quality.revised_case_diff(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_and_drift_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    prof = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.data_quality_profile(spark, base).collect()}
    drift = {(r.table_name, r.column_name): (r.first_year, r.last_year, list(r.null_years))
             for r in quality.schema_drift_report(spark, base).collect()}
    for t in ("crash_rows", "distract_rows"):
        df = load(base, t)
        years = df.source_file.map(year_of)
        present = sorted({int(y) for y in years.dropna()})
        for c in df.columns:
            if c == "source_file":
                continue
            v = df[c]
            nn = v.dropna()
            want = (len(v), int(v.isna().sum()), int(v.isin(NA_TOKENS).sum()),
                    int((nn != nn.str.strip(WS)).sum()), int(nn.map(lenient).isna().sum()))
            assert prof[(t, c)] == want, (t, c)
            ys = sorted({int(y) for y, x in zip(years, v) if x is not None and not pd.isna(y)})
            if ys:
                gaps = [y for y in present if ys[0] < y < ys[-1] and y not in ys]
                assert drift[(t, c)] == (ys[0], ys[-1], gaps), (t, c)
            else:
                assert drift[(t, c)] == (None, None, []), (t, c)


def test_missing_spec_columns(spark, sf):
    got = {r.table_name: (list(r.missing), list(r.extra)) for r in quality.missing_spec_columns(spark, sf).collect()}
    assert got["crash_rows"] == ([], []) and got["crash_event_rows"] == ([], [])
    missing, extra = got["vehicle_rows"]
    assert "VIN" not in missing and "VINNAME" not in missing and "DR_ZIP" not in missing
    assert missing == sorted(missing) and "VTRAFWAY" in missing and extra == []
