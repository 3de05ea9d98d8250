"""Graph and learning queries: collision chains, crash location clusters and a fatality model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.lenient import lenient_int
from roadlake.plans.current import CRASH_KEY, PERSON_KEY, current_events, current_persons
from roadlake.plans.fatalities import _coordinates
from roadlake.sources.tables import read_table
from roadlake.session import checkpointed

li = lenient_int
OBJECT = 5555


def chains(links: Column) -> Column:
    """The sets of vehicles that ``links`` (pairs ``v1``, ``v2``) connect, as sorted arrays; for the few links of one crash."""
    def add(known: Column, link: Column) -> Column:
        touched = lambda chain: F.array_contains(chain, link["v1"]) | F.array_contains(chain, link["v2"])
        joined = F.concat(F.array(link["v1"], link["v2"]), F.flatten(F.filter(known, touched)))
        return F.concat(F.filter(known, lambda chain: ~touched(chain)), F.array(F.array_sort(F.array_distinct(joined))))

    return F.aggregate(links, F.array().cast("array<array<int>>"), add)


def multi_vehicle_chains(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles linked by vehicle-to-vehicle collision events, grouped into chains within each crash.

    Links never leave a crash, so each crash is solved where its events meet.
    """
    e = current_events(read_table(spark, base, "crash_event_rows"), v1=li("VNUMBER1"), v2=li("VNUMBER2"))
    links = e.where(F.col("v1").isNotNull() & F.col("v2").isNotNull() & (F.col("v2") != OBJECT))
    crashes = links.groupBy(*CRASH_KEY).agg(F.collect_set(F.struct("v1", "v2")).alias("links"))
    found = crashes.select(*CRASH_KEY, F.explode(chains(F.col("links"))).alias("chain"))
    return found.select(*CRASH_KEY, F.explode("chain").alias("veh_no"), F.array_min("chain").alias("component"), F.size("chain").cast("long").alias("size"))


def _nearest(centers: list[tuple[float, float]]) -> F.Column:
    """Index of the nearest centre by squared Euclidean distance (ties: the lowest index)."""
    d = [F.struct(((F.col("lat") - la) ** 2 + (F.col("lon") - lo) ** 2).alias("d"), F.lit(i).alias("i"))
         for i, (la, lo) in enumerate(centers)]
    return F.array_min(F.array(*d))["i"]


def lloyd(points: DataFrame, centers: list[tuple[float, float]]) -> tuple[DataFrame, list]:
    """Refine k centres until every point's centre is a nearest one and every centre is its points' mean.

    Only the k centres travel to the driver each round. A centre that loses
    all its points is moved to the point farthest from its own centre, so all
    k clusters stay non-empty. Means are taken over decimals, whose sums don't
    depend on the order of rows, so the loop ends when no centre moves.
    """
    k = len(centers)
    mean = lambda c: F.avg(F.col(c).cast("decimal(18,9)")).cast("double")
    while True:
        assigned = points.withColumn("cluster", _nearest(centers))
        means = {r["cluster"]: (r["mlat"], r["mlon"]) for r in
                 assigned.groupBy("cluster").agg(mean("lat").alias("mlat"), mean("lon").alias("mlon")).collect()}
        empty = [i for i in range(k) if i not in means]
        if empty:
            lat = F.array(*[F.lit(c[0]) for c in centers])
            lon = F.array(*[F.lit(c[1]) for c in centers])
            own = ((F.col("lat") - F.element_at(lat, F.col("cluster") + 1)) ** 2
                   + (F.col("lon") - F.element_at(lon, F.col("cluster") + 1)) ** 2)
            far = assigned.orderBy(own.desc()).limit(len(empty)).collect()
            for i, r in zip(empty, far):
                means[i] = (r["lat"], r["lon"])
        new = [means.get(i, centers[i]) for i in range(k)]
        if new == centers:
            return assigned, centers
        centers = new


def crash_location_clusters(spark: SparkSession, base: str, k: int = 20, seed: int = 7) -> DataFrame:
    """Crash locations grouped into ``k`` clusters by k-means (squared Euclidean distance in degrees).

    Spark ML's k-means|| picks and refines the centres; a final Lloyd pass runs
    to the fixed point so that centres are exact means of their crashes. Without located crashes there are no rows.
    """
    pts = _coordinates(read_table(spark, base, "crash_rows")).select(*CRASH_KEY, "lat", "lon").transform(checkpointed)
    if pts.isEmpty():
        return pts.select(*CRASH_KEY, F.lit(0).alias("cluster"), F.col("lat").alias("center_lat"), F.col("lon").alias("center_lon"))
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, initMode="k-means||").fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    assigned, centers = lloyd(pts, centers)
    lat = F.array(*[F.lit(c[0]) for c in centers])
    lon = F.array(*[F.lit(c[1]) for c in centers])
    return assigned.select(*CRASH_KEY, F.col("cluster").cast("int"),
                           F.element_at(lat, F.col("cluster") + 1).alias("center_lat"),
                           F.element_at(lon, F.col("cluster") + 1).alias("center_lon"))


CATEGORICAL = ("PER_TYP", "SEAT_POS", "REST_USE", "HELM_USE", "EJECTION", "BODY_TYP", "SEX", "DRINKING", "DRUGS",
               "LOCATION", "MAKE")
NUMERIC = ("AGE", "MOD_YEAR", "ALC_RES")


def person_features(person_rows: DataFrame) -> DataFrame:
    """Current persons with outcome-free features: role, seat, protection, vehicle and age codes."""
    values = {c.lower(): li(c) for c in CATEGORICAL + NUMERIC}
    values["inj_sev"] = li("INJ_SEV")
    p = current_persons(person_rows, **values)
    cleaned = p.select(*PERSON_KEY, "inj_sev",
                       *[F.coalesce(F.col(c.lower()).cast("string"), F.lit("missing")).alias(f"{c.lower()}_c")
                         for c in CATEGORICAL],
                       F.when(F.col("age").between(0, 120), F.col("age")).cast("double").alias("age_n"),
                       F.when(F.col("mod_year").between(1900, 2100), F.col("mod_year")).cast("double").alias("mod_year_n"),
                       F.when(F.col("alc_res").between(0, 940), F.col("alc_res")).cast("double").alias("alc_res_n"))
    return cleaned


def fatality_pipeline() -> Pipeline:
    cats = [f"{c.lower()}_c" for c in CATEGORICAL]
    nums = ["age_n", "mod_year_n", "alc_res_n"]
    idx = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    imp = Imputer(inputCols=nums, outputCols=[f"{c}_f" for c in nums], strategy="median")
    flags = [f"{c}_m" for c in nums]
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + [f"{c}_f" for c in nums] + flags,
                          outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.001)
    return Pipeline(stages=[idx, ohe, imp, vec, lr])


def fatal_injury_model(spark: SparkSession, base: str, train_last: int = 2020, score_first: int = 2021,
                       score_last: int = 2023) -> DataFrame:
    """Probability that a crash-involved person dies, learned on earlier years and scored on later ones.

    Without persons to learn from there are no rows.
    """
    f = person_features(read_table(spark, base, "person_rows"))
    f = f.select("*", *[F.col(c).isNull().cast("double").alias(f"{c}_m") for c in ("age_n", "mod_year_n", "alc_res_n")])
    f = f.withColumn("label", (F.col("inj_sev") == 4).cast("double")).transform(checkpointed)  # each fitting stage reads it
    train = f.where(F.col("inj_sev").isNotNull() & F.col("year").between(2008, train_last))
    score = f.where(F.col("year").between(score_first, score_last))
    if train.isEmpty():
        return score.limit(0).select(*PERSON_KEY, F.lit(0.0).alias("p_fatal"))
    model = fatality_pipeline().fit(train)
    out = model.transform(score)
    return out.select(*PERSON_KEY, vector_to_array("probability")[1].alias("p_fatal"))
