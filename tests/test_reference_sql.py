"""Each query with a SQL restatement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import duckdb
import pytest

from transitreach.plans import access, census, published, ridership
from transitreach.sources.tables import SCHEMAS

from .compare import assert_same_rows

CASES = {
    "od_tract_rollup": (census.od_tract_rollup, census.OD_TRACT_ROLLUP_SQL),
    "residents_by_tract": (census.residents_by_tract, census.RESIDENTS_BY_TRACT_SQL),
    "jobs_by_tract": (census.jobs_by_tract, census.JOBS_BY_TRACT_SQL),
    "home_work_tracts": (census.home_work_tracts, census.HOME_WORK_TRACTS_SQL),
    "census_wide": (census.census_wide, census.CENSUS_WIDE_SQL),
    "tract_census_join": (census.tract_census_join, census.TRACT_CENSUS_JOIN_SQL),
    "tract_profile": (census.tract_profile, census.TRACT_PROFILE_SQL),
    "five_county_tracts": (census.five_county_tracts, census.FIVE_COUNTY_TRACTS_SQL),
    "city_landings": (census.city_landings, census.CITY_LANDINGS_SQL),
    "ferry_classified": (ridership.ferry_classified, ridership.FERRY_CLASSIFIED_SQL),
    "stop_totals": (ridership.stop_totals, ridership.STOP_TOTALS_SQL),
    "landing_commute_split": (ridership.landing_commute_split, ridership.LANDING_COMMUTE_SPLIT_SQL),
    "stop_period_rates": (ridership.stop_period_rates, ridership.STOP_PERIOD_RATES_SQL),
    "am_peak_slice": (ridership.am_peak_slice, ridership.AM_PEAK_SLICE_SQL),
    "landing_hourly_wide": (ridership.landing_hourly_wide, ridership.LANDING_HOURLY_WIDE_SQL),
    "subway_classified": (ridership.subway_classified, ridership.SUBWAY_CLASSIFIED_SQL),
    "ridership_extract": (ridership.ridership_extract, ridership.RIDERSHIP_EXTRACT_SQL),
    "monthly_ridership": (ridership.monthly_ridership, ridership.MONTHLY_RIDERSHIP_SQL),
    "weekday_ridership": (ridership.weekday_ridership, ridership.WEEKDAY_RIDERSHIP_SQL),
    "landing_names_resolved": (census.landing_names_resolved, census.LANDING_NAMES_RESOLVED_SQL),
    "unmatched_stop_names": (census.unmatched_stop_names, census.UNMATCHED_STOP_NAMES_SQL),
    "ferry_quality_report": (ridership.ferry_quality_report, ridership.FERRY_QUALITY_REPORT_SQL),
    "feed_quality_report": (ridership.feed_quality_report, ridership.FEED_QUALITY_REPORT_SQL),
    "unmatched_feed_complexes": (ridership.unmatched_feed_complexes, ridership.UNMATCHED_FEED_COMPLEXES_SQL),
    "systemwide_period_comparison": (ridership.systemwide_period_comparison,
                                     ridership.SYSTEMWIDE_PERIOD_COMPARISON_SQL),
    "ferry_ingest": (ridership.ferry_ingest, ridership.FERRY_INGEST_SQL),
    "feed_ingest": (ridership.feed_ingest, ridership.FEED_INGEST_SQL),
    "reproject_stations": (access.reproject_stations, access.REPROJECT_STATIONS_SQL),
    "landing_ratio_layer": (access.landing_ratio_layer, access.LANDING_RATIO_LAYER_SQL),
    "hourly_profile": (ridership.hourly_profile, ridership.HOURLY_PROFILE_SQL),
    "fare_mix": (ridership.fare_mix, ridership.FARE_MIX_SQL),
    "landing_start_nodes": (access.landing_start_nodes, access.LANDING_START_NODES_SQL),
    "walk_reach": (access.walk_reach, access.WALK_REACH_SQL),
    "station_totals": (access.station_totals, access.STATION_TOTALS_SQL),
    "station_period_rates": (access.station_period_rates, access.STATION_PERIOD_RATES_SQL),
    "station_id_period_rates": (access.station_id_period_rates, access.STATION_ID_PERIOD_RATES_SQL),
    "station_commute_totals": (access.station_commute_totals, access.STATION_COMMUTE_TOTALS_SQL),
    "subway_near_ferry_total": (access.subway_near_ferry_total, access.SUBWAY_NEAR_FERRY_TOTAL_SQL),
    "mode_period_summary": (access.mode_period_summary, access.MODE_PERIOD_SUMMARY_SQL),
    "mode_weektype_summary": (access.mode_weektype_summary, access.MODE_WEEKTYPE_SUMMARY_SQL),
    "mean_stop_by_period": (access.mean_stop_by_period, access.MEAN_STOP_BY_PERIOD_SQL),
    "mean_stop_by_commute": (access.mean_stop_by_commute, access.MEAN_STOP_BY_COMMUTE_SQL),
    "commute_comparison": (access.commute_comparison, access.COMMUTE_COMPARISON_SQL),
    "ridership_by_year": (ridership.ridership_by_year, ridership.RIDERSHIP_BY_YEAR_SQL),
    "daily_anomalies": (ridership.daily_anomalies, ridership.DAILY_ANOMALIES_SQL),
    "landing_subway_comparison": (access.landing_subway_comparison, access.LANDING_SUBWAY_COMPARISON_SQL),
    "tract_areas": (access.tract_areas, access.TRACT_AREAS_SQL),
    # the publishing jobs return the table they wrote, read back
    "stations_near_landings": (published.stations_near_landings, access.STATIONS_NEAR_LANDINGS_SQL),
    "ridership_near_landings": (published.ridership_near_landings, access.RIDERSHIP_NEAR_LANDINGS_SQL),
    "subway_ridership_job": (published.subway_ridership_job, access.STATION_TOTALS_SQL),
    "period_comparison": (published.period_comparison, access.PERIOD_COMPARISON_SQL),
    "landing_ratio_layer_written": (published.landing_ratio_layer, access.LANDING_RATIO_LAYER_SQL),
    "ferry_ridership_job": (published.ferry_ridership_job, ridership.STOP_TOTALS_SQL),
    "ferry_ingest_written": (published.ferry_ingest, ridership.FERRY_INGEST_SQL),
    "feed_ingest_written": (published.feed_ingest, ridership.FEED_INGEST_SQL),
    "station_totals_stream": (published.station_totals_stream, ridership.ALL_COMPLEX_TOTALS_SQL),
    "feed_incremental_load": (published.feed_incremental_load, ridership.DISTINCT_TYPED_FEED_SQL),
    "tract_profile_written": (published.tract_profile, census.TRACT_PROFILE_SQL),
    "ridership_extract_written": (published.ridership_extract, ridership.RIDERSHIP_EXTRACT_SQL),
}


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    actual = fn(spark, base).collect()
    expected = duckdb_rows(base, sql)
    assert_same_rows(actual, expected, f"{name} on {folder}")
