"""Tract jobs: job-flow roll-ups, census widening and the city tract profile."""

from __future__ import annotations

from ..operators import census as K
from ..operators import landings as L
from ..session import checkpoint_root
from ..sources.tables import Tables


def od_tract_rollup(spark, base_dir):
    return K.od_tract_rollup(Tables(spark, base_dir).od_blocks)


def residents_by_tract(spark, base_dir):
    return K.residents_by_tract(Tables(spark, base_dir).od_blocks)


def jobs_by_tract(spark, base_dir):
    return K.jobs_by_tract(Tables(spark, base_dir).od_blocks)


def home_work_tracts(spark, base_dir):
    return K.home_work_tracts(Tables(spark, base_dir).od_blocks)


def census_wide(spark, base_dir):
    t = Tables(spark, base_dir)
    return K.census_wide(t.acs_estimates, t.tract_shapes)


def tract_census_join(spark, base_dir):
    t = Tables(spark, base_dir)
    return K.tract_census_join(t.od_blocks, t.acs_estimates, t.tract_shapes)


def tract_profile(spark, base_dir):
    t = Tables(spark, base_dir)
    return K.tract_profile(t.od_blocks, t.acs_estimates, t.tract_shapes)


def five_county_tracts(spark, base_dir):
    return K.five_county_tracts(Tables(spark, base_dir).acs_estimates)


def city_landings(spark, base_dir):
    return L.city_landings(Tables(spark, base_dir).ferry_landings)


def landing_names_resolved(spark, base_dir):
    t = Tables(spark, base_dir)
    return L.landing_names_resolved(t.ferry_landings, t.landing_aliases, t.ferry_boardings)


def stop_name_suggestions(spark, base_dir):
    t = Tables(spark, base_dir)
    checkpoint_root(spark)
    return L.stop_name_suggestions(t.ferry_landings, t.landing_aliases, t.ferry_boardings)


def unmatched_stop_names(spark, base_dir):
    t = Tables(spark, base_dir)
    return L.unmatched_stop_names(t.ferry_landings, t.landing_aliases, t.ferry_boardings)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that restate what the queries above return; tests compare them.

# Sum that is null as soon as one value of the group is null.
_STRICT = "CAST(CASE WHEN count({c}) = count(*) THEN sum({c}) END AS BIGINT)"

OD_TRACT_ROLLUP_SQL = (
    "SELECT substr(h_geocode, 1, 11) AS h_tract, substr(w_geocode, 1, 11) AS w_tract, "
    + ", ".join(f"{_STRICT.format(c=m)} AS {m}" for m in K.FLOW_MEASURES)
    + " FROM od_blocks GROUP BY 1, 2")

RESIDENTS_BY_TRACT_SQL = (
    f"SELECT substr(h_geocode, 1, 11) AS h_tract, {_STRICT.format(c='s000')} AS residents "
    "FROM od_blocks GROUP BY 1")

JOBS_BY_TRACT_SQL = (
    f"SELECT substr(w_geocode, 1, 11) AS w_tract, {_STRICT.format(c='s000')} AS workers "
    "FROM od_blocks GROUP BY 1")

HOME_WORK_TRACTS_SQL = f"""
SELECT coalesce(h.h_tract, w.w_tract) AS tract, h.residents, w.workers
FROM ({RESIDENTS_BY_TRACT_SQL}) h FULL OUTER JOIN ({JOBS_BY_TRACT_SQL}) w ON h.h_tract = w.w_tract
"""

CENSUS_WIDE_SQL = """
SELECT a.geoid, a.name, a.population_e, a.population_m, a.househ_income_e, a.househ_income_m, s.geom_wkt
FROM (
  SELECT geoid, max(name) AS name,
         max(estimate) FILTER (WHERE variable = 'B01003_001') AS population_e,
         max(moe) FILTER (WHERE variable = 'B01003_001') AS population_m,
         max(estimate) FILTER (WHERE variable = 'B19061_001') AS househ_income_e,
         max(moe) FILTER (WHERE variable = 'B19061_001') AS househ_income_m
  FROM acs_estimates GROUP BY geoid
) a LEFT JOIN tract_shapes s ON a.geoid = s.geoid
"""

TRACT_CENSUS_JOIN_SQL = f"""
SELECT hw.tract, hw.residents, hw.workers, c.name, c.population_e, c.population_m,
       c.househ_income_e, c.househ_income_m, c.geom_wkt
FROM ({HOME_WORK_TRACTS_SQL}) hw LEFT JOIN ({CENSUS_WIDE_SQL}) c ON hw.tract = c.geoid
"""

# Tract names that place a tract in one of the five city counties.
_CITY_NAME = " OR ".join(f"contains({{n}}, '{c}')" for c in K.CITY_COUNTIES)

TRACT_PROFILE_SQL = f"""
SELECT * FROM ({TRACT_CENSUS_JOIN_SQL}) t WHERE {_CITY_NAME.format(n='t.name')}
"""

FIVE_COUNTY_TRACTS_SQL = """
SELECT geoid, name,
       CASE WHEN contains(name, 'Bronx County') THEN 'Bronx County'
            WHEN contains(name, 'Queens County') THEN 'Queens County'
            WHEN contains(name, 'Kings County') THEN 'Kings County'
            WHEN contains(name, 'New York County') THEN 'New York County'
            WHEN contains(name, 'Richmond County') THEN 'Richmond County' END AS county
FROM (SELECT geoid, max(name) AS name FROM acs_estimates GROUP BY geoid)
WHERE county IS NOT NULL
"""

CITY_LANDINGS_SQL = """
SELECT landing_id, name, operator, borough, geom_wkt FROM ferry_landings WHERE operator = 'City Ferry'
"""

LANDING_NAMES_RESOLVED_SQL = """
SELECT l.landing_id, l.name, coalesce(a.canonical, l.name) AS stop,
       coalesce(a.canonical, l.name) IN (SELECT stop FROM ferry_boardings) AS matched
FROM ferry_landings l LEFT JOIN landing_aliases a ON l.name = a.alias
"""

UNMATCHED_STOP_NAMES_SQL = """
WITH r AS (SELECT DISTINCT coalesce(a.canonical, l.name) AS stop
           FROM ferry_landings l LEFT JOIN landing_aliases a ON l.name = a.alias
           WHERE l.operator = 'City Ferry'),
s AS (SELECT DISTINCT stop FROM ferry_boardings)
SELECT 'ridership' AS side, stop AS name FROM s WHERE stop NOT IN (SELECT stop FROM r)
UNION ALL
SELECT 'landing' AS side, stop AS name FROM r WHERE stop NOT IN (SELECT stop FROM s)
"""
