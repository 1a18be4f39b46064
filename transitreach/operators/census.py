"""Job flows and census estimates rolled up to tracts.

A tract is the first 11 characters of a 15-character block geocode. Flow sums
are strict: one null job count makes its group's sum null, so a gap in the
source is visible instead of silently shrinking a total. Central work tracts
receive a large share of flows; the partial aggregation stage pre-sums them
in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import strict_sum

FLOW_MEASURES = ("s000", "sa01", "sa02", "sa03", "se01", "se02", "se03")
POPULATION = "B01003_001"
AGGREGATE_EARNINGS = "B19061_001"
# The five city counties, matched as exact, case-sensitive text in the tract name.
CITY_COUNTIES = ("Bronx County", "Queens County", "Kings County", "New York County", "Richmond County")


def tract_of(geocode: str):
    return F.substring(F.col(geocode), 1, 11)


def od_tract_rollup(od: DataFrame) -> DataFrame:
    """Block-to-block flows summed to tract-to-tract flows, every band strict."""
    return od.groupBy(tract_of("h_geocode").alias("h_tract"), tract_of("w_geocode").alias("w_tract")).agg(
        *[strict_sum(F.col(m)).alias(m) for m in FLOW_MEASURES])


def residents_by_tract(od: DataFrame) -> DataFrame:
    """Resident workers per home tract."""
    return od.groupBy(tract_of("h_geocode").alias("h_tract")).agg(strict_sum(F.col("s000")).alias("residents"))


def jobs_by_tract(od: DataFrame) -> DataFrame:
    """Jobs per work tract, in a column named ``workers``."""
    return od.groupBy(tract_of("w_geocode").alias("w_tract")).agg(strict_sum(F.col("s000")).alias("workers"))


def home_work_tracts(od: DataFrame) -> DataFrame:
    """Full outer join of residents and jobs on tract; the missing side stays null."""
    h, w = residents_by_tract(od), jobs_by_tract(od)
    joined = h.join(w, h["h_tract"].eqNullSafe(w["w_tract"]), "full")
    return joined.select(F.coalesce("h_tract", "w_tract").alias("tract"), "residents", "workers")


def census_wide(acs: DataFrame, shapes: DataFrame | None = None) -> DataFrame:
    """Population and aggregate earnings (estimate and margin) per tract, with its shape.

    Every tract with any estimate row appears. The long-to-wide step is
    conditional aggregation over the two variables, so no pivot discovery
    job runs.
    """
    v = F.col("variable")
    wide = acs.groupBy("geoid").agg(
        F.max("name").alias("name"),
        F.max(F.when(v == POPULATION, F.col("estimate"))).alias("population_e"),
        F.max(F.when(v == POPULATION, F.col("moe"))).alias("population_m"),
        F.max(F.when(v == AGGREGATE_EARNINGS, F.col("estimate"))).alias("househ_income_e"),
        F.max(F.when(v == AGGREGATE_EARNINGS, F.col("moe"))).alias("househ_income_m"),
    )
    if shapes is None:
        return wide
    return wide.join(shapes.select("geoid", "geom_wkt"), "geoid", "left").select(
        "geoid", "name", "population_e", "population_m", "househ_income_e", "househ_income_m", "geom_wkt")


def tract_census_join(od: DataFrame, acs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Tract job counts left-joined to census values and shapes, all tracts kept."""
    hw = home_work_tracts(od)
    cw = census_wide(acs, shapes)
    joined = hw.join(cw, hw["tract"] == cw["geoid"], "left")
    return joined.select("tract", "residents", "workers", "name", "population_e", "population_m",
                         "househ_income_e", "househ_income_m", "geom_wkt")


def county_match(name_col, counties=CITY_COUNTIES):
    """The first listed county whose text occurs in the name, else null."""
    expr = None
    for c in counties:
        cond = name_col.contains(c)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


def five_county_tracts(acs: DataFrame, counties=CITY_COUNTIES) -> DataFrame:
    named = acs.groupBy("geoid").agg(F.max("name").alias("name"))
    return named.withColumn("county", county_match(F.col("name"), counties)).filter(
        F.col("county").isNotNull())


def in_equal_bands(df: DataFrame, value: str, tie: str, bands: int = 5) -> DataFrame:
    """Add ``band``: 1 for the lowest of so many bands with equally many rows; the first ones take what is left over.

    Rows are counted by whole values first, so each task ranks only the rows between two whole numbers.
    """
    step = df.withColumn("step", F.floor(value))
    counts = step.groupBy("step").agg(F.count("*").alias("here"))
    below = counts.withColumn("below", F.sum("here").over(Window.orderBy("step")) - F.col("here")).withColumn(
        "rows", F.sum("here").over(Window.partitionBy()))
    place = F.col("below") + F.row_number().over(Window.partitionBy("step").orderBy(value, tie)) - 1
    each, more = F.floor(F.col("rows") / bands), F.col("rows") % bands
    early = F.col("place") < more * (each + 1)
    band = F.when(early, F.floor(F.col("place") / (each + 1))).otherwise(more + F.floor((F.col("place") - more * (each + 1)) / F.greatest(each, F.lit(1))))
    return step.join(below, "step").withColumn("place", place).withColumn("band", (band + 1).cast("int")).select(*df.columns, "band")


def tract_profile(od: DataFrame, acs: DataFrame, shapes: DataFrame, counties=CITY_COUNTIES) -> DataFrame:
    """Per city tract: resident workers, jobs, population, earnings and shape."""
    return tract_census_join(od, acs, shapes).filter(county_match(F.col("name"), counties).isNotNull())
