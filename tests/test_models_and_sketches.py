"""Collision chains, k-means laws, the fatality model and the approximate aggregates."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadlake.operators.graph import connected_components
from roadlake.plans import fatalities, models
from roadlake.plans.current import PERSON_KEY, current_crashes
from roadlake.functions.lenient import lenient_int
from roadlake.session import fresh_dir


def test_components_match_union_find(spark):
    edges = [(1, 1, 2), (1, 2, 3), (1, 5, 6), (2, 1, 2), (2, 7, 7), (3, 4, 9), (3, 9, 4), (3, 8, 9)]
    order = np.random.default_rng(1).permutation(300).tolist()
    edges += [(4, a, b) for a, b in zip(order, order[1:])]  # one chain of 300
    df = spark.createDataFrame(edges, "g int, src int, dst int").select(F.struct("g", F.col("src").alias("v")).alias("a"),
                                                                        F.struct("g", F.col("dst").alias("v")).alias("b"))
    got = {(r.node.g, r.node.v): r.component.v for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for g, a, b in edges:
        ra, rb = find((g, a)), find((g, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {k: find(k)[1] for k in parent}
    assert got == want


def test_chains_cover_linked_vehicles(spark, sf):
    c = models.multi_vehicle_chains(spark, sf)
    sizes = c.groupBy("year", "state", "st_case", "component").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("s"))
    assert sizes.where("n != s").count() == 0
    assert c.where("component > veh_no").count() == 0


def test_kmeans_laws(spark, sf):
    c = models.crash_location_clusters(spark, sf).toPandas()
    from roadlake.plans.fatalities import _coordinates

    pts = _coordinates(spark.read.parquet(f"{sf}/crash_rows.parquet")).select("year", "state", "st_case", "lat", "lon")
    m = c.merge(pts.toPandas(), on=["year", "state", "st_case"])
    assert len(m) == len(c) and m.cluster.nunique() == 20
    centres = m.groupby("cluster")[["center_lat", "center_lon"]].first()
    means = m.groupby("cluster")[["lat", "lon"]].mean()
    assert np.allclose(centres.values, means.values, rtol=1e-6)
    d = ((m[["lat", "lon"]].values[:, None, :] - centres.values[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(m)), m.cluster.values]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_fatality_model_auc(spark, sf):
    scored = models.fatal_injury_model(spark, sf)
    labels = models.person_features(spark.read.parquet(f"{sf}/person_rows.parquet")).where("inj_sev is not null")
    j = scored.join(labels.select(*PERSON_KEY, "inj_sev"), list(PERSON_KEY)).toPandas()
    y = (j.inj_sev == 4).values
    r = pd.Series(j.p_fatal.values).rank().values
    auc = (r[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
    assert auc >= 0.68
    assert j.p_fatal.between(0, 1).all()
    assert scored.where(~F.col("year").between(2021, 2023)).count() == 0


def _exact_quantile_bounds(values, q, slack=0.01):
    v = np.sort(np.asarray(values))
    n = len(v)
    lo = v[max(0, int(np.ceil((q - slack) * n)) - 1)]
    hi = v[min(n - 1, int(np.ceil((q + slack) * n)) - 1)]
    return lo, hi


def test_ems_median_within_bounds(spark, sf):
    got = fatalities.ems_response_minutes(spark, sf).toPandas()
    c = current_crashes(spark.read.parquet(f"{sf}/crash_rows.parquet"), rur_urb=lenient_int("RUR_URB"),
                        nh=lenient_int("NOT_HOUR"), nm=lenient_int("NOT_MIN"), ah=lenient_int("ARR_HOUR"),
                        am=lenient_int("ARR_MIN")).toPandas()
    c = c[c.nh.between(0, 23) & c.ah.between(0, 23) & c.nm.between(0, 59) & c.am.between(0, 59)]
    c["minutes"] = (c.ah * 60 + c.am - c.nh * 60 - c.nm) % 1440
    for r in got.itertuples():
        grp = c[(c.state == r.state) & ((c.rur_urb == r.rur_urb) if not pd.isna(r.rur_urb) else c.rur_urb.isna())]
        assert len(grp) == r.n
        lo, hi = _exact_quantile_bounds(grp.minutes.values, 0.5)
        assert lo <= r.median_minutes <= hi


def test_distinct_vins_within_five_percent(spark, sf):
    from roadlake.plans.current import current_vehicles
    from roadlake.functions.lenient import strip_ws

    got = {r.year: r.distinct_vins for r in fatalities.distinct_vins_approx(spark, sf).collect()}
    v = current_vehicles(spark.read.parquet(f"{sf}/vehicle_rows.parquet"), vin=F.upper(strip_ws("VIN"))).toPandas()
    v = v[v.vin.notna() & (v.vin.str.len() == 17) & ~v.vin.str.contains("*", regex=False)
          & ~v.vin.str.fullmatch("0+") & ~v.vin.str.fullmatch("9+")]
    exact = v.groupby("year").vin.nunique().to_dict()
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


def test_chains_of_a_crash(spark):
    """Made-up links: a chain that closes late, a pair, and a vehicle that hits itself."""
    links = [(1, 2), (3, 4), (7, 8), (4, 5), (9, 9), (2, 3)]
    df = spark.createDataFrame([(links,), ([],)], "links array<struct<v1 int, v2 int>>")
    got = [sorted(r.found) for r in df.select(models.chains(F.col("links")).alias("found")).collect()]
    assert got == [[[1, 2, 3, 4, 5], [7, 8], [9]], []]


def test_empty_tables_give_no_rows(spark, sf):
    base = fresh_dir(spark, "test-empty")
    for name in ("crash_rows", "person_rows", "crash_event_rows"):
        spark.read.parquet(f"{sf}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    for query in (models.crash_location_clusters, models.fatal_injury_model, models.multi_vehicle_chains):
        assert query(spark, base).dtypes == query(spark, sf).dtypes and query(spark, base).count() == 0
