"""Publishing jobs of (spark, base_dir): each writes into a fresh run folder
under the cluster's shared checkpoint folder and returns its main table."""

from __future__ import annotations

from ..session import new_work_dir
from ..sources.tables import table_path
from ..streaming import feed as S
from . import jobs as J
from . import maps as M
from . import ridership as PR


def _glob(base_dir: str, name: str) -> str:
    # A single-file table is streamed through a one-file glob; a folder of
    # arriving files can be passed to the streaming functions directly.
    path = table_path(base_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def ferry_ingest(spark, base_dir):
    return J.ferry_ingest_job(spark, base_dir, new_work_dir(spark, "ferry_ingest"))


def feed_ingest(spark, base_dir):
    return J.feed_ingest_job(spark, base_dir, new_work_dir(spark, "feed_ingest"))


def ridership_extract(spark, base_dir):
    return J.ridership_extract_job(spark, base_dir, new_work_dir(spark, "ridership_extract"))


def ferry_ridership_job(spark, base_dir):
    return J.ferry_ridership_job(spark, base_dir, new_work_dir(spark, "ferry_ridership_job"))


def subway_ridership_job(spark, base_dir):
    return J.subway_ridership_job(spark, base_dir, new_work_dir(spark, "subway_ridership_job"))


def ridership_near_landings(spark, base_dir):
    return J.ridership_near_landings_job(spark, base_dir, new_work_dir(spark, "ridership_near_landings"))


def tract_profile(spark, base_dir):
    return J.tract_profile_job(spark, base_dir, new_work_dir(spark, "tract_profile"))


def stations_near_landings(spark, base_dir):
    return J.stations_near_landings_job(spark, base_dir, new_work_dir(spark, "stations_near_landings"))


def coverage_areas(spark, base_dir):
    return J.coverage_areas_job(spark, base_dir, new_work_dir(spark, "coverage_areas"))


def coverage_demographics(spark, base_dir):
    return J.coverage_demographics_job(spark, base_dir, new_work_dir(spark, "coverage_demographics"))


def region_tracts(spark, base_dir):
    return J.region_tracts_job(spark, base_dir, new_work_dir(spark, "region_tracts"))


def landing_catchments(spark, base_dir):
    return J.landing_catchments_job(spark, base_dir, new_work_dir(spark, "landing_catchments"))


def period_comparison(spark, base_dir):
    return J.period_comparison_job(spark, base_dir, new_work_dir(spark, "period_comparison"))


def landing_summary(spark, base_dir):
    return J.landing_summary_job(spark, base_dir, new_work_dir(spark, "landing_summary"))


def landing_ranking(spark, base_dir):
    return J.landing_ranking_job(spark, base_dir, new_work_dir(spark, "landing_ranking"))


def landing_ratio_layer(spark, base_dir):
    return J.landing_ratio_layer_job(spark, base_dir, new_work_dir(spark, "landing_ratio_layer"))


def clip_tracts_to_boroughs(spark, base_dir):
    return J.clip_tracts_job(spark, base_dir, new_work_dir(spark, "clip_tracts_to_boroughs"))


def tract_layers(spark, base_dir):
    return J.tract_layers_job(spark, base_dir, new_work_dir(spark, "tract_layers"))


def landing_commute_flows(spark, base_dir):
    return J.landing_commute_flows_job(spark, base_dir, new_work_dir(spark, "landing_commute_flows"))


def landing_subway_comparison(spark, base_dir):
    return J.landing_subway_comparison_job(spark, base_dir, new_work_dir(spark, "landing_subway_comparison"))


def street_islands(spark, base_dir):
    return J.street_islands_job(spark, base_dir, new_work_dir(spark, "street_islands"))


def study_refresh(spark, base_dir):
    return J.study_refresh_job(spark, base_dir, new_work_dir(spark, "study_refresh"))


def layer_export(spark, base_dir):
    paths = M.layer_export(spark, base_dir, new_work_dir(spark, "layer_export"))
    return spark.read.parquet(paths["stations"])


def csv_export(spark, base_dir):
    """Stop totals (names with commas and quotes) written as CSV and read back."""
    return M.csv_round_trip(PR.stop_totals(spark, base_dir), new_work_dir(spark, "csv_export"))


def feed_incremental_load(spark, base_dir):
    run = new_work_dir(spark, "feed_incremental_load")
    return S.incremental_load(spark, _glob(base_dir, "subway_feed"), f"{run}/loaded", f"{run}/checkpoint")


def station_totals_stream(spark, base_dir):
    run = new_work_dir(spark, "station_totals_stream")
    return S.running_complex_totals(spark, _glob(base_dir, "subway_feed"), f"{run}/totals", f"{run}/checkpoint")
