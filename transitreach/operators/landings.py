"""Ferry landings: operator filter, name crosswalk and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .names import most_similar

CITY_OPERATOR = "City Ferry"


def city_landings(landings: DataFrame, operator: str = CITY_OPERATOR) -> DataFrame:
    return landings.filter(F.col("operator") == operator).select(
        "landing_id", "name", "operator", "borough", "geom_wkt")


def resolve_names(landings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``stop``: the crosswalk's canonical name for an exact alias match, else the name.

    The crosswalk is a hand-made list (a few entries per landing at most);
    aliases are unique, so the left join never multiplies landings.
    """
    a = aliases.select(F.col("alias"), F.col("canonical"))
    joined = landings.join(a, landings["name"] == a["alias"], "left")
    return joined.withColumn("stop", F.coalesce(F.col("canonical"), F.col("name"))).drop("alias", "canonical")


def ridership_stops(boardings: DataFrame) -> DataFrame:
    return boardings.select("stop").distinct()


def landing_names_resolved(landings: DataFrame, aliases: DataFrame, boardings: DataFrame) -> DataFrame:
    resolved = resolve_names(landings, aliases)
    stops = ridership_stops(boardings).withColumn("matched", F.lit(True))
    return resolved.join(stops, "stop", "left").select(
        "landing_id", "name", "stop", F.coalesce(F.col("matched"), F.lit(False)).alias("matched"))


def stop_name_suggestions(landings: DataFrame, aliases: DataFrame, boardings: DataFrame) -> DataFrame:
    """For every name of :func:`unmatched_stop_names` the name on the other side that it most likely means."""
    unmatched = unmatched_stop_names(landings, aliases, boardings).checkpoint()
    rows = boardings.groupBy(F.col("stop").alias("candidate")).agg(F.count("*").alias("weight")).checkpoint()
    landing_stops = resolve_names(city_landings(landings), aliases).select(F.col("stop").alias("candidate")).distinct() \
        .join(rows, "candidate", "left")
    parts = [most_similar(unmatched.filter(F.col("side") == side).select("name"), candidates).select(
        F.lit(side).alias("side"), "name", "suggestion", "edits") for side, candidates in (("ridership", landing_stops), ("landing", rows))]
    return parts[0].union(parts[1])


def unmatched_stop_names(landings: DataFrame, aliases: DataFrame, boardings: DataFrame) -> DataFrame:
    """Ridership stops with no city landing, and city landings with no ridership stop."""
    resolved = resolve_names(city_landings(landings), aliases).select("stop").distinct()
    stops = ridership_stops(boardings)
    ridership_side = stops.join(resolved, "stop", "left_anti").select(
        F.lit("ridership").alias("side"), F.col("stop").alias("name"))
    landing_side = resolved.join(stops, "stop", "left_anti").select(
        F.lit("landing").alias("side"), F.col("stop").alias("name"))
    return ridership_side.unionByName(landing_side)
