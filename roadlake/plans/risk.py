"""Reports on what makes a crash deadly: helmet laws and use, vehicle makes, recorded factors; and whole case files.

Each keeps the newest row of a unit first and then aggregates on small keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.lenient import lenient_int, strip_ws
from roadlake.operators.cells import cell, with_names
from roadlake.plans.current import CRASH_KEY, VEHICLE_KEY, current_crashes, current_events, current_persons, current_vehicles
from roadlake.plans.laws import law_change_history
from roadlake.session import fresh_dir
from roadlake.sources.tables import name_external_table, read_table, replace_table

li = lenient_int

#: Codes of HELM_USE for a helmet worn, and for none.
HELMETS, NO_HELMET = (5, 16, 19), 17

#: The column that holds each entity's code.
FACTOR_COLUMNS = {"damage": "DAMAGE", "drimpair": "DRIMPAIR", "driverrf": "DRIVERRF", "factor": "VEHICLECC",
                  "maneuver": "MANEUVER", "vehiclesf": "VEHICLESF", "violatn": "VIOLATION", "vision": "VISION"}
#: First body type code after each band; 0 and below, codes past the last band and NULL are 'other'.
BODY_BANDS = {"car": 14, "utility": 20, "van": 30, "light truck": 50, "bus": 60, "heavy truck": 80, "motorcycle": 90}


def law_group(law: Column) -> Column:
    """Whether a law text asks all riders, some or none to wear a helmet."""
    return (F.when(F.coalesce(law, F.lit("")) == "", "unknown").when(law.startswith("all riders"), "universal")
            .when(F.regexp_extract(law, "^[a-z]+", 0).isin("no", "none"), "none").otherwise("partial"))


def laws_in_force(spark: SparkSession, base: str, places: DataFrame) -> DataFrame:
    """``places`` (``year``, lower-case state ``name`` and more) with the helmet ``law`` in force at the year's end.

    Before a state's first known law text that first text is ``assumed``.
    """
    history = law_change_history(spark, base).select(
        strip_ws(F.lower("state")).alias("name"), F.struct("fetched_at", "page_id", "required_to_wear_helmet").alias("change"))
    after = F.make_timestamp(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    found = places.join(history, "name", "left").groupBy(*places.columns).agg(
        F.max(F.when(F.col("change.fetched_at") < after, F.col("change"))).alias("known"), F.min("change").alias("first"))
    return found.select(*places.columns, F.coalesce("known", "first")["required_to_wear_helmet"].alias("law"),
                        (F.col("known").isNull() & F.col("first").isNotNull()).alias("assumed"))


def helmet_law_trend(spark: SparkSession, base: str) -> DataFrame:
    """Motorcyclist deaths per year and kind of helmet law, by the law in force at the year's end.

    Before a state's first known law text that first text is assumed; ``assumed_deaths`` counts those.
    """
    persons = current_persons(read_table(spark, base, "person_rows"), inj_sev=li("INJ_SEV"), body_typ=li("BODY_TYP"),
                              per_typ=li("PER_TYP"), name=F.col("STATENAME"))
    killed = persons.where(F.col("body_typ").between(80, 89) & F.col("per_typ").isin(1, 2) & (F.col("inj_sev") == 4))
    deaths = killed.groupBy("year", strip_ws(F.lower("name")).alias("name")).agg(F.count(F.lit(1)).alias("deaths"))
    return (laws_in_force(spark, base, deaths).groupBy("year", law_group(F.col("law")).alias("law_group"))
            .agg(F.sum("deaths").alias("deaths"), F.sum(F.when(F.col("assumed"), F.col("deaths")).otherwise(0)).alias("assumed_deaths")))


def motorcycle_dashboard(spark: SparkSession, base: str, lake: str | None = None, effect: float = 0.37) -> DataFrame:
    """Fill the table ``analysis.motorcycle_dashboard``, for BI tools, and return it: a row per state and year and one per year for the nation.

    ``effect`` is the share of riders' deaths that a helmet prevents. From it follow the lives that helmets saved, given the
    helmeted riders who died all the same, and those that they could have saved among the others.
    """
    persons = current_persons(read_table(spark, base, "person_rows"), inj_sev=li("INJ_SEV"), body_typ=li("BODY_TYP"), per_typ=li("PER_TYP"),
                              helm_use=li("HELM_USE")).where("inj_sev = 4")
    rider = F.col("body_typ").between(80, 89) & F.col("per_typ").isin(1, 2)
    states = persons.groupBy("state", "year").agg(
        F.count("*").alias("deaths"), F.count_if(rider).alias("rider_deaths"), F.count_if(rider & F.col("helm_use").isin(*HELMETS)).alias("helmeted"),
        F.count_if(rider & (F.col("helm_use") == NO_HELMET)).alias("bare"))
    sums = [F.sum(c).alias(c) for c in ("deaths", "rider_deaths", "helmeted", "bare")]
    nation = states.groupBy("year").agg(*sums).select(F.lit(None).cast("int").alias("state"), "*")
    rows = states.union(nation).select(
        "state", "year", "deaths", "rider_deaths", (F.col("rider_deaths") / F.col("deaths")).alias("rider_share"),
        F.try_divide("bare", F.col("helmeted") + F.col("bare")).alias("unhelmeted_share"),
        (F.col("helmeted") * (effect / (1 - effect))).alias("lives_saved"), (F.col("bare") * effect).alias("lives_savable"))
    path = f"{lake or fresh_dir(spark, 'dashboard')}/analysis/motorcycle_dashboard"
    replace_table(rows.coalesce(1), path)  # at most 52 rows a year
    spark.sql("CREATE NAMESPACE IF NOT EXISTS analysis")
    name_external_table(spark, "analysis.motorcycle_dashboard", ", ".join(f"`{c}` {t}" for c, t in rows.dtypes), path)
    return spark.read.parquet(path)


def covered(law: Column, age: Column, passenger: Column) -> Column:
    """Whether a helmet law covers a rider: 'yes', 'no' or 'unknown'. Of its conditions only the first one on age counts."""
    text = F.coalesce(law, F.lit(""))
    condition = r"younger than ([0-9]+)|([0-9]+) and younger"
    below, upto = (F.regexp_extract(text, condition, k).try_cast("int") for k in (1, 2))
    young = F.when(age.between(0, 120), F.coalesce(age < below, age <= upto))
    return (F.when(text.startswith("all riders") | (text.contains("all passengers") & passenger), "yes")
            .when(F.regexp_extract(text, "^[a-z]+", 0).isin("no", "none"), "no").when(young, "yes").when(~young, "no").otherwise("unknown"))


def helmet_law_compliance(spark: SparkSession, base: str) -> DataFrame:
    """Per state, year and whether the law in force covered them, the riders, those with and without a helmet, and deaths."""
    persons = current_persons(read_table(spark, base, "person_rows"), inj_sev=li("INJ_SEV"), body_typ=li("BODY_TYP"), per_typ=li("PER_TYP"),
                              age=li("AGE"), helm_use=li("HELM_USE"), name=F.col("STATENAME"))
    riders = persons.where(F.col("body_typ").between(80, 89) & F.col("per_typ").isin(1, 2)).withColumn("name", strip_ws(F.lower("name")))
    alike = riders.groupBy("state", "year", "name", "age", "per_typ").agg(  # few groups a state, so that laws are joined with these
        F.count("*").alias("riders"), F.count_if(F.col("helm_use").isin(*HELMETS)).alias("helmeted"),
        F.count_if(F.col("helm_use") == NO_HELMET).alias("unhelmeted"), F.count_if(F.col("inj_sev") == 4).alias("deaths"))
    laws = laws_in_force(spark, base, alike.select("year", "name").distinct()).select("year", F.col("name").alias("of"), "law")
    same = (alike["year"] == laws["year"]) & alike["name"].eqNullSafe(F.col("of"))
    found = alike.join(laws, same).select(alike["*"], covered(F.col("law"), F.col("age"), F.col("per_typ") == 2).alias("covered"))
    sums = found.groupBy("state", "year", "covered").agg(*(F.sum(c).alias(c) for c in ("riders", "helmeted", "unhelmeted", "deaths")))
    return sums.select("state", "year", "covered", "riders", "helmeted", "unhelmeted",
                       F.try_divide("helmeted", F.col("helmeted") + F.col("unhelmeted")).alias("helmeted_share"), "deaths")


def vehicle_make_model_risk(spark: SparkSession, base: str, min_vehicles: int = 10) -> DataFrame:
    """Occupant deaths per vehicle by make and body type band, for groups of at least ``min_vehicles``."""
    vehicles = current_vehicles(read_table(spark, base, "vehicle_rows"), deaths=li("DEATHS"), body_typ=li("BODY_TYP"),
                                make=F.col("MAKENAME"))
    band = F.when(F.coalesce("body_typ", F.lit(0)) < 1, "other")
    for name, end in BODY_BANDS.items():
        band = band.when(F.col("body_typ") < end, name)
    groups = (vehicles.select(strip_ws(F.lower("make")).alias("make"), band.otherwise("other").alias("body_band"), "deaths")
              .where("make != ''").groupBy("make", "body_band")
              .agg(F.count(F.lit(1)).alias("vehicles"), F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths")))
    return groups.where(F.col("vehicles") >= min_vehicles).withColumn("deaths_per_vehicle", F.col("deaths") / F.col("vehicles"))


def helmet_effect_rider_pairs(spark: SparkSession, base: str) -> DataFrame:
    """How a helmet changes the risk of death, judged by the two riders of one motorcycle.

    Both riders suffer the same crash, so the other one serves as the control. ``risk_ratio`` below 1
    means that a helmet lowers the risk.
    """
    persons = current_persons(read_table(spark, base, "person_rows"), inj_sev=li("INJ_SEV"), per_typ=li("PER_TYP"),
                              body_typ=li("BODY_TYP"), helm_use=li("HELM_USE"))
    helmet = F.when(F.col("helm_use").isin(5, 16, 19), True).when(F.col("helm_use") == 17, False)
    rider = F.struct(helmet.alias("helmet"), F.coalesce(F.col("inj_sev") == 4, F.lit(False)).alias("killed"))
    seat = {"driver": F.col("per_typ") == 1, "passenger": F.col("per_typ") == 2}
    pairs = (persons.where(F.col("body_typ").between(80, 89)).groupBy(*VEHICLE_KEY)
             .agg(*(F.count_if(c).alias(f"{n}s") for n, c in seat.items()), *(F.max(F.when(c, rider)).alias(n) for n, c in seat.items()))
             .where("drivers = 1 and passengers = 1 and driver.helmet is not null and passenger.helmet is not null"))
    sides = F.array(*(F.struct(F.lit(a).alias("subject"), F.col(a).alias("own"), F.col(b).alias("control"))
                      for a, b in (("driver", "passenger"), ("passenger", "driver"))))
    sums = {"helmeted_deaths": "own.helmet and own.killed", "helmeted_control_deaths": "own.helmet and control.killed",
            "bare_deaths": "not own.helmet and own.killed", "bare_control_deaths": "not own.helmet and control.killed"}
    found = (pairs.select(F.inline(sides)).groupBy("subject", F.col("control.helmet").alias("control_helmeted"))
             .agg(*(F.count_if(F.expr(test)).alias(name) for name, test in sums.items())))
    every = spark.createDataFrame([(s, h) for s in seat for h in (True, False)], "subject string, control_helmeted boolean")
    ratio = F.try_divide(F.try_divide("helmeted_deaths", "helmeted_control_deaths"), F.try_divide("bare_deaths", "bare_control_deaths"))
    return every.join(found, ["subject", "control_helmeted"], "left").fillna(0, list(sums)).withColumn("risk_ratio", ratio)


def vehicle_factor_deaths(spark: SparkSession, base: str) -> DataFrame:
    """Per recorded vehicle factor and code, the vehicles that have it and the share with an occupant death."""
    vehicles = current_vehicles(read_table(spark, base, "vehicle_rows"), deaths=li("DEATHS"))
    rows = with_names(read_table(spark, base, "further_rows")).where(F.col("entity").isin(*FACTOR_COLUMNS))
    column = F.create_map(*(F.lit(x) for pair in FACTOR_COLUMNS.items() for x in pair))
    factors = rows.select("entity", "year", li(cell("STATE")).alias("state"), li(cell("ST_CASE")).alias("st_case"),
                          li(cell("VEH_NO")).alias("veh_no"), "source_file", li(cell(column[F.col("entity")])).alias("code"))
    newest = F.max("source_file").over(Window.partitionBy("entity", *VEHICLE_KEY))
    current = (factors.dropna(subset=list(VEHICLE_KEY)).withColumn("newest", newest).where("source_file = newest")
               .select("entity", *VEHICLE_KEY, "code").distinct())
    # The vehicles look small by their compressed size; a merge join keeps them from being broadcast.
    return (current.join(vehicles.hint("merge"), list(VEHICLE_KEY)).groupBy("entity", "code")
            .agg(F.count(F.lit(1)).alias("vehicles"), F.count_if(F.col("deaths") >= 1).alias("fatal_vehicles"))
            .withColumn("share", F.col("fatal_vehicles") / F.col("vehicles")))


def crash_case_files(spark: SparkSession, base: str) -> DataFrame:
    """One nested record per crash with its vehicles, persons and events, each list in the order of its keys."""
    def listed(rows: DataFrame, name: str, *fields: str) -> DataFrame:
        return rows.groupBy(*CRASH_KEY).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))

    crashes = current_crashes(read_table(spark, base, "crash_rows"), fatals=li("FATALS")).drop("source_file")
    vehicles = current_vehicles(read_table(spark, base, "vehicle_rows"), deaths=li("DEATHS"), body_typ=li("BODY_TYP"))
    persons = current_persons(read_table(spark, base, "person_rows"), inj_sev=li("INJ_SEV"), per_typ=li("PER_TYP"), age=li("AGE"))
    events = current_events(read_table(spark, base, "crash_event_rows"), soe=li("SOE"), vnumber1=li("VNUMBER1"), vnumber2=li("VNUMBER2"))
    parts = [listed(vehicles, "vehicles", "veh_no", "deaths", "body_typ"),
             listed(persons, "persons", "veh_no", "per_no", "inj_sev", "per_typ", "age"),
             listed(events, "events", "eventnum", "soe", "vnumber1", "vnumber2")]
    for part in parts:
        crashes = crashes.join(part, list(CRASH_KEY), "left")
    return crashes.select(*CRASH_KEY, "fatals", *(F.coalesce(n, F.array()).alias(n) for n in ("vehicles", "persons", "events")))
