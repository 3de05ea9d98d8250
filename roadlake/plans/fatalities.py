"""Fatality analytics over the current crash, vehicle, person and event rows.

Every query takes the folder of staged tables and returns a DataFrame. The
newest-row selection is one partial aggregate per key; the reports are
further aggregates, so each query shuffles a few times on small keys and never
collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.lenient import lenient_double, lenient_int, strip_ws
from roadlake.plans.current import (
    CRASH_KEY,
    current_crashes,
    current_events,
    current_persons,
    current_vehicles,
)
from roadlake.plans.laws import current_laws, law_inputs
from roadlake.sources.tables import read_table

li = lenient_int


def _deaths(col: str = "fatals") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _name(raw: str) -> F.Column:
    return strip_ws(F.lower(F.col(raw)))


def with_law(df: DataFrame, laws: DataFrame, name: str = "name") -> DataFrame:
    """Attach the state's current law text by lower-cased state name.

    The law table holds at most one row per state label (51), a bound fixed by
    the label list rather than by the data, so it is broadcast.
    """
    law = laws.select(F.col("state").alias("_law_state"), "required_to_wear_helmet")
    return df.join(F.broadcast(law), df[name] == law["_law_state"], "left").drop("_law_state")


def crashes_by_state_year_law(spark: SparkSession, base: str) -> DataFrame:
    """Crashes and deaths per state, year and the state's current helmet law."""
    crashes = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS"), name=_name("STATENAME"))
    laws = current_laws(*law_inputs(spark, base))
    return (with_law(crashes, laws)
            .groupBy("state", "year", "required_to_wear_helmet")
            .agg(F.count(F.lit(1)).alias("crashes"), _deaths().alias("deaths")))


def helmet_use_motorcyclist_deaths(spark: SparkSession, base: str) -> DataFrame:
    """Motorcyclist deaths by helmet use, year and the state's helmet law."""
    p = current_persons(read_table(spark, base, "person_rows"), body_typ=li("BODY_TYP"), per_typ=li("PER_TYP"),
                        inj_sev=li("INJ_SEV"), helm_use=li("HELM_USE"), name=_name("STATENAME"))
    riders = p.where(F.col("body_typ").between(80, 89) & F.col("per_typ").isin(1, 2) & (F.col("inj_sev") == 4))
    status = (F.when(F.col("helm_use").isin(5, 16, 19), "helmeted")
              .when(F.col("helm_use") == 17, "unhelmeted").otherwise("unknown"))
    laws = current_laws(*law_inputs(spark, base))
    return (with_law(riders.withColumn("helmet_status", status), laws)
            .groupBy("required_to_wear_helmet", "year", "helmet_status")
            .agg(F.count(F.lit(1)).alias("deaths")))


def fatalities_by_hour_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Crashes and deaths by day of week (1 = Sunday) and hour of day."""
    c = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS"), hour=li("HOUR"),
                        day_week=li("DAY_WEEK"))
    c = c.select(F.when(F.col("day_week").between(1, 7), F.col("day_week")).alias("day_week"),
                 F.when(F.col("hour").between(0, 23), F.col("hour")).alias("hour"), "fatals")
    return c.groupBy("day_week", "hour").agg(F.count(F.lit(1)).alias("crashes"), _deaths().alias("deaths"))


def light_weather_fatality(spark: SparkSession, base: str) -> DataFrame:
    """Crashes, deaths and deaths per crash by light condition and weather code."""
    c = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS"), lgt_cond=li("LGT_COND"),
                        weather=li("WEATHER"))
    g = c.groupBy("lgt_cond", "weather").agg(F.count(F.lit(1)).alias("crashes"), _deaths().alias("deaths"))
    return g.withColumn("deaths_per_crash", F.col("deaths") / F.col("crashes"))


def alcohol_impaired_fatalities(spark: SparkSession, base: str) -> DataFrame:
    """Per state and year: crashes with a driver at or above 0.08 g/dL, their deaths and share."""
    c = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS"))
    p = current_persons(read_table(spark, base, "person_rows"), per_typ=li("PER_TYP"), alc_res=li("ALC_RES"))
    impaired = (p.where((F.col("per_typ") == 1) & F.col("alc_res").between(80, 940))
                .select(*CRASH_KEY).distinct().withColumn("impaired", F.lit(True)))
    j = c.join(impaired, list(CRASH_KEY), "left")
    flag = F.col("impaired").isNotNull()
    g = j.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_if(flag).alias("alcohol_crashes"),
        F.coalesce(F.sum(F.when(flag, F.col("fatals"))), F.lit(0)).cast("bigint").alias("alcohol_deaths"))
    return g.withColumn("share", F.col("alcohol_crashes") / F.col("crashes"))


def speeding_related_fatalities(spark: SparkSession, base: str) -> DataFrame:
    """Per state and year: vehicles, speeding-related vehicles and deaths among their occupants."""
    v = current_vehicles(read_table(spark, base, "vehicle_rows"), speedrel=li("SPEEDREL"), deaths=li("DEATHS"))
    fast = F.col("speedrel").isin(2, 3, 4, 5)
    return v.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(fast).alias("speeding_vehicles"),
        F.coalesce(F.sum(F.when(fast, F.col("deaths"))), F.lit(0)).cast("bigint").alias("speeding_deaths"))


def pedestrian_cyclist_fatalities(spark: SparkSession, base: str) -> DataFrame:
    """Pedestrian and bicyclist deaths per state and year."""
    p = current_persons(read_table(spark, base, "person_rows"), per_typ=li("PER_TYP"), inj_sev=li("INJ_SEV"))
    kind = F.when(F.col("per_typ") == 5, "pedestrian").when(F.col("per_typ") == 6, "bicyclist")
    dead = p.where((F.col("inj_sev") == 4) & F.col("per_typ").isin(5, 6)).withColumn("person_type", kind)
    return dead.groupBy("state", "year", "person_type").agg(F.count(F.lit(1)).alias("deaths"))


def top_makes_in_fatal_crashes(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per year, the ``k`` makes with the most vehicles that had an occupant death."""
    v = current_vehicles(read_table(spark, base, "vehicle_rows"), make=_name("MAKENAME"), deaths=li("DEATHS"))
    counted = v.where((F.col("deaths") >= 1) & F.col("make").isNotNull() & (F.col("make") != ""))
    g = counted.groupBy("year", "make").agg(F.count(F.lit(1)).alias("vehicles"))
    w = Window.partitionBy("year").orderBy(F.desc("vehicles"), F.asc("make"))
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "make", "vehicles"))


def first_harmful_event(spark: SparkSession, base: str) -> DataFrame:
    """Crashes per year by the kind (SOE) of their first recorded harmful event."""
    e = current_events(read_table(spark, base, "crash_event_rows"), soe=li("SOE"))
    first = e.groupBy(*CRASH_KEY).agg(F.min(F.struct("eventnum", "soe")).alias("f"))
    return first.groupBy("year", F.col("f.soe").alias("soe")).agg(F.count(F.lit(1)).alias("crashes"))


def rows_of_newest_file(df: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of each key that come from that key's greatest source_file (a key may have many rows).

    A window rather than a join: the newest files of all keys look small by their compressed size, and would be broadcast.
    """
    newest = F.max("source_file").over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).where(F.col("source_file") == F.col("_newest")).drop("_newest")


def _keyed_rows(df: DataFrame, keys: list[str], **values) -> DataFrame:
    from roadlake.plans.current import keyed

    return keyed(df, tuple(keys), **values).dropna(subset=keys)


def drug_result_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per year, persons with a drug test result and the share with a positive finding."""
    keys = ["year", "state", "st_case", "veh_no", "per_no"]
    t = _keyed_rows(read_table(spark, base, "drug_test_rows"), keys, drugres=li("DRUGRES"))
    tested = F.col("drugres").isNotNull() & ~F.col("drugres").isin(0, 999)
    positive = F.col("drugres").between(100, 998)
    per_file = t.groupBy(*keys, "source_file").agg(
        F.max(tested.cast("int")).alias("tested"), F.max(positive.cast("int")).alias("positive"))
    person = per_file.groupBy(*keys).agg(F.max(F.struct("source_file", "tested", "positive")).alias("r"))
    g = person.groupBy("year").agg(F.count_if(F.col("r.tested") == 1).alias("tested_persons"),
                                   F.count_if(F.col("r.positive") == 1).alias("positive_persons"))
    return g.withColumn("share", F.try_divide(F.col("positive_persons"), F.col("tested_persons")).cast("double"))


def distraction_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Per year and distraction code, the distinct vehicles whose driver was recorded with it."""
    keys = ["year", "state", "st_case", "veh_no"]
    d = _keyed_rows(read_table(spark, base, "distract_rows"), keys, drdistract=li("DRDISTRACT"))
    # Exact repeats collapse map-side first, so a vehicle with many repeated rows never loads one task.
    d = d.select(*keys, "source_file", "drdistract").distinct()
    newest = rows_of_newest_file(d, keys)
    per_vehicle = newest.select(*keys, "drdistract").distinct()
    return per_vehicle.groupBy("year", "drdistract").agg(F.count(F.lit(1)).alias("vehicles"))


def state_year_deaths(spark: SparkSession, base: str) -> DataFrame:
    c = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS"))
    return c.groupBy("state", "year").agg(F.count(F.lit(1)).alias("crashes"), _deaths().alias("deaths"))


def deaths_rollup_state_year(spark: SparkSession, base: str) -> DataFrame:
    """Crashes and deaths per state and year, with per-state subtotals and a grand total."""
    c = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS"))
    g = c.rollup("state", "year").agg(F.count(F.lit(1)).alias("crashes"), _deaths().alias("deaths"),
                                      F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "state_year").when(F.col("_g") == 1, "state").otherwise("total")
    return g.select(level.alias("level"), "state", "year", "crashes", "deaths")


def state_year_trend(spark: SparkSession, base: str) -> DataFrame:
    """Deaths per state and year with the previous year's deaths, the change and a 3-year moving average."""
    g = state_year_deaths(spark, base).select("state", "year", "deaths")
    by_year = Window.partitionBy("state").orderBy("year")
    prev = F.sum("deaths").over(by_year.rangeBetween(-1, -1))
    avg3 = F.avg("deaths").over(by_year.rangeBetween(-2, 0))
    return g.select("state", "year", "deaths", prev.cast("bigint").alias("prev_deaths"),
                    (F.col("deaths") - prev).cast("bigint").alias("change"), avg3.alias("avg3"))


def state_rank_by_year(spark: SparkSession, base: str) -> DataFrame:
    """States ranked within each year by deaths, highest first; ties share a rank."""
    g = state_year_deaths(spark, base)
    w = Window.partitionBy("year").orderBy(F.desc("deaths"))
    return g.select("year", "state", "deaths", F.rank().over(w).cast("int").alias("rank"))


def _coordinates(crash_rows: DataFrame) -> DataFrame:
    c = current_crashes(crash_rows, fatals=li("FATALS"), lat=lenient_double("LATITUDE"),
                        lon=lenient_double("LONGITUD"))
    return c.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def crash_hotspot_grid(spark: SparkSession, base: str, cell: float = 0.5) -> DataFrame:
    """Crashes and deaths per half-degree latitude/longitude cell."""
    c = _coordinates(read_table(spark, base, "crash_rows"))
    cells = c.select((F.floor(F.col("lat") / cell) * cell).cast("double").alias("cell_lat"),
                     (F.floor(F.col("lon") / cell) * cell).cast("double").alias("cell_lon"), "fatals")
    return cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("crashes"), _deaths().alias("deaths"))


def common_event_sequences(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent sequences of harmful-event kinds within a crash."""
    e = current_events(read_table(spark, base, "crash_event_rows"), soe=li("SOE"))
    label = F.coalesce(F.col("soe").cast("string"), F.lit("?"))
    seq = (e.groupBy(*CRASH_KEY)
           .agg(F.array_sort(F.collect_list(F.struct("eventnum", label.alias("s")))).alias("ev"))
           .select(F.array_join(F.col("ev.s"), ">").alias("sequence")))
    counts = seq.groupBy("sequence").agg(F.count(F.lit(1)).alias("crashes"))
    top = counts.orderBy(F.desc("crashes"), F.asc("sequence")).limit(k)
    w = Window.orderBy(F.desc("crashes"), F.asc("sequence"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sequence", "crashes")


def ems_response_minutes(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median minutes from notification to EMS arrival per state and rural/urban code."""
    c = current_crashes(read_table(spark, base, "crash_rows"), rur_urb=li("RUR_URB"), nh=li("NOT_HOUR"),
                        nm=li("NOT_MIN"), ah=li("ARR_HOUR"), am=li("ARR_MIN"))
    valid = (F.col("nh").between(0, 23) & F.col("ah").between(0, 23) & F.col("nm").between(0, 59)
             & F.col("am").between(0, 59))
    d = (F.col("ah") * 60 + F.col("am")) - (F.col("nh") * 60 + F.col("nm"))
    m = c.where(valid).select("state", "rur_urb", F.when(d < 0, d + 1440).otherwise(d).alias("minutes"))
    return m.groupBy("state", "rur_urb").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("minutes", 0.5, accuracy).cast("double").alias("median_minutes"))


def age_quantiles_by_person_type(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of age at death per person type."""
    p = current_persons(read_table(spark, base, "person_rows"), per_typ=li("PER_TYP"), inj_sev=li("INJ_SEV"),
                        age=li("AGE"))
    dead = p.where((F.col("inj_sev") == 4) & F.col("age").between(0, 120))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    g = dead.groupBy("per_typ").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("per_typ", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def distinct_vins_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct valid VINs per year (HyperLogLog++, relative error ``rsd``)."""
    v = current_vehicles(read_table(spark, base, "vehicle_rows"), vin=F.upper(strip_ws("VIN")))
    ok = (F.col("vin").isNotNull() & (F.length("vin") == 17) & ~F.col("vin").contains("*")
          & ~F.col("vin").rlike("^0+$") & ~F.col("vin").rlike("^9+$"))
    return v.where(ok).groupBy("year").agg(F.approx_count_distinct("vin", rsd).alias("distinct_vins"))


def occupant_restraint_fatality_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of passenger-vehicle occupants killed, by restraint use."""
    p = current_persons(read_table(spark, base, "person_rows"), per_typ=li("PER_TYP"), body_typ=li("BODY_TYP"),
                        rest_use=li("REST_USE"), inj_sev=li("INJ_SEV"))
    occ = p.where(F.col("per_typ").isin(1, 2) & (F.col("body_typ") < 80))
    r = (F.when(F.col("rest_use").isin(1, 2, 3, 8), "belted").when(F.col("rest_use") == 20, "none")
         .otherwise("unknown"))
    g = occ.groupBy(r.alias("restraint")).agg(F.count(F.lit(1)).alias("persons"),
                                              F.count_if(F.col("inj_sev") == 4).alias("deaths"))
    return g.withColumn("fatality_share", F.col("deaths") / F.col("persons"))


def vehicle_age_profile(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles by age band and year, with how many had an occupant death."""
    v = current_vehicles(read_table(spark, base, "vehicle_rows"), mod_year=li("MOD_YEAR"), deaths=li("DEATHS"))
    known = F.col("mod_year").between(F.lit(1900), F.col("year") + 1)
    age = F.greatest(F.col("year") - F.col("mod_year"), F.lit(0))
    band = (F.when(~known | F.col("mod_year").isNull(), "unknown").when(age <= 4, "0-4").when(age <= 9, "5-9")
            .when(age <= 14, "10-14").when(age <= 19, "15-19").otherwise("20+"))
    return v.groupBy("year", band.alias("band")).agg(F.count(F.lit(1)).alias("vehicles"),
                                                     F.count_if(F.col("deaths") >= 1).alias("with_deaths"))


def death_lag_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Deaths per year by time from crash to death."""
    p = current_persons(read_table(spark, base, "person_rows"), inj_sev=li("INJ_SEV"), doa=li("DOA"),
                        lag_hrs=li("LAG_HRS"), lag_mins=li("LAG_MINS"))
    lag = F.col("lag_hrs") * 60 + F.col("lag_mins")
    timed = F.col("lag_hrs").between(0, 720) & F.col("lag_mins").between(0, 59)
    band = (F.when(F.col("doa").isin(7, 8), "scene or en route")
            .when(timed & (lag < 60), "<1h").when(timed & (lag < 360), "1-6h")
            .when(timed & (lag < 1440), "6-24h").when(timed, "1-30d").otherwise("unknown"))
    dead = p.where(F.col("inj_sev") == 4)
    return dead.groupBy("year", band.alias("band")).agg(F.count(F.lit(1)).alias("deaths"))


def rural_urban_fatality_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per year, rural/urban code and road function class: crashes, deaths and deaths per crash."""
    c = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS"), rur_urb=li("RUR_URB"),
                        func_sys=li("FUNC_SYS"))
    g = c.groupBy("year", "rur_urb", "func_sys").agg(F.count(F.lit(1)).alias("crashes"), _deaths().alias("deaths"))
    return g.withColumn("deaths_per_crash", F.col("deaths") / F.col("crashes"))


def monthly_fatality_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Per year and calendar month (1–12, else NULL): crashes, deaths and the month's share of the year's deaths."""
    c = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS"), month=li("MONTH"))
    c = c.select("year", F.when(F.col("month").between(1, 12), F.col("month")).alias("month"), "fatals")
    g = c.groupBy("year", "month").agg(F.count(F.lit(1)).alias("crashes"), _deaths().alias("deaths"))
    year_total = F.sum("deaths").over(Window.partitionBy("year"))
    return g.withColumn("share_of_year", F.try_divide(F.col("deaths"), year_total).cast("double"))


def hit_and_run_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Per year: vehicles, hit-and-run vehicles (HIT_RUN 1), their share and deaths among their occupants."""
    v = current_vehicles(read_table(spark, base, "vehicle_rows"), hit_run=li("HIT_RUN"), deaths=li("DEATHS"))
    fled = F.col("hit_run") == 1
    g = v.groupBy("year").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_if(fled).alias("hit_run_vehicles"),
        F.coalesce(F.sum(F.when(fled, F.col("deaths"))), F.lit(0)).cast("bigint").alias("hit_run_deaths"))
    return g.withColumn("hit_run_share", F.col("hit_run_vehicles") / F.col("vehicles"))
