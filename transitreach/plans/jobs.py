"""Publishing jobs: compute a result and write it, with its companions, into
an output folder. Each returns the main written table read back, so callers
see exactly what was published.

Output folders should live under the cluster's shared checkpoint folder
(:func:`transitreach.session.new_work_dir`), never on one machine's disk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import SRID_NAD83, SRID_STATE_PLANE_FT, SRID_WGS84
from ..operators import classify as C
from ..operators import ridership as R
from ..operators.components import connected_components
from ..operators.outlines import piece_outlines
from ..sources.sinks import write_csv, write_layer, write_table
from ..sources.tables import Tables
from . import access as A
from . import census as PC
from . import maps as M
from . import ridership as PR


def _read(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def ferry_ingest_job(spark, base_dir, out: str) -> DataFrame:
    """Typed ferry rows (all of them, with flags) and a quarantine of rows failing a check."""
    typed = C.ferry_ingest(Tables(spark, base_dir).ferry_boardings)
    write_table(typed, f"{out}/ferry_typed")
    written = _read(spark, f"{out}/ferry_typed")
    write_table(C.ferry_quarantine(written), f"{out}/ferry_quarantine")
    return written


def feed_ingest_job(spark, base_dir, out: str) -> DataFrame:
    """Typed feed rows partitioned by year and month, and a quarantine of unusable rows."""
    typed = C.feed_ingest(Tables(spark, base_dir).subway_feed)
    parts = typed.withColumns({"year": F.year("transit_time"), "month": F.month("transit_time")})
    write_table(parts, f"{out}/feed_typed", ["year", "month"])
    written = _read(spark, f"{out}/feed_typed").drop("year", "month")
    write_table(C.feed_quarantine(written), f"{out}/feed_quarantine")
    return written.select(*typed.columns)


def ridership_extract_job(spark, base_dir, out: str, year: int = 2022, mode: str = "subway") -> DataFrame:
    ex = C.ridership_extract(Tables(spark, base_dir).subway_feed, year, mode)
    write_table(ex.withColumn("month", F.month("transit_timestamp")), f"{out}/extract", ["month"])
    return _read(spark, f"{out}/extract").drop("month").select(*ex.columns)


def ferry_ridership_job(spark, base_dir, out: str) -> DataFrame:
    """Per-stop totals and per-stop band rates, as tables and as CSV (names with commas kept intact)."""
    rows = C.ferry_classified(Tables(spark, base_dir).ferry_boardings)
    cells = R.ridership_cells(rows, ["stop"], "boardings").persist()
    totals = R.five_way_totals(cells, ["stop"], "boardings", "boardings")
    rates = R.period_rates(cells, ["stop"], "boardings", "boardings", "avg_hourly_boardings")
    write_table(totals, f"{out}/stop_totals")
    write_table(rates, f"{out}/stop_period_rates")
    cells.unpersist()
    write_csv(_read(spark, f"{out}/stop_totals").orderBy("stop"), f"{out}/stop_totals_csv")
    write_csv(_read(spark, f"{out}/stop_period_rates").orderBy("stop", "time_period"), f"{out}/stop_period_rates_csv")
    return _read(spark, f"{out}/stop_totals")


def subway_ridership_job(spark, base_dir, out: str, year: int = 2022) -> DataFrame:
    """Near-landing feed rows, per-complex totals and per-name band rates."""
    st = A.Study(spark, base_dir)
    write_table(A.ridership_near_landings(st, year=year), f"{out}/ridership_near_landings")
    rows = st.near_subway_rows(year)
    cells = R.ridership_cells(rows, ["complex_id", "station_complex"], "riders").persist()
    totals = R.five_way_totals(cells, ["complex_id", "station_complex"], "riders", "ridership") \
        .withColumnRenamed("complex_id", "station_complex_id")
    write_table(totals, f"{out}/station_totals")
    write_table(R.period_rates(cells, ["station_complex"], "riders", "ridership", "avg_hourly_ridership"),
                f"{out}/station_period_rates")
    cells.unpersist()
    write_csv(_read(spark, f"{out}/station_totals").orderBy("station_complex_id", "station_complex"),
              f"{out}/station_totals_csv")
    return _read(spark, f"{out}/station_totals")


def ridership_near_landings_job(spark, base_dir, out: str) -> DataFrame:
    write_table(A.ridership_near_landings(spark, base_dir), f"{out}/ridership_near_landings")
    return _read(spark, f"{out}/ridership_near_landings")


def tract_profile_job(spark, base_dir, out: str) -> DataFrame:
    write_layer(PC.tract_profile(spark, base_dir), f"{out}/tract_profile", SRID_NAD83)
    return _read(spark, f"{out}/tract_profile").drop("srid")


def stations_near_landings_job(spark, base_dir, out: str) -> DataFrame:
    layer = A.Study(spark, base_dir).near_stations()
    write_layer(layer.select(*A.STATION_ATTRIBUTES, "geom_wkt"), f"{out}/stations_layer", SRID_STATE_PLANE_FT)
    attrs = _read(spark, f"{out}/stations_layer").select(*A.STATION_ATTRIBUTES)
    write_csv(attrs.orderBy("gtfs_stop_id"), f"{out}/stations_csv")
    return attrs


def coverage_areas_job(spark, base_dir, out: str) -> DataFrame:
    st = A.Study(spark, base_dir)
    write_table(M.subway_buffer_region(st), f"{out}/subway_buffer")
    write_table(M.ferry_walk_region(st), f"{out}/walk_region")
    write_table(M.ferry_only_region(st), f"{out}/ferry_only")
    write_table(A.coverage_areas(st), f"{out}/coverage_areas")
    return _read(spark, f"{out}/coverage_areas")


def region_tracts_job(spark, base_dir, out: str) -> DataFrame:
    """The selection of every region as one table, and one map layer for each region."""
    write_table(A.region_tracts(spark, base_dir), f"{out}/region_tracts")
    selection = _read(spark, f"{out}/region_tracts")
    shapes = Tables(spark, base_dir).tract_shapes.select(F.col("geoid").alias("tract"), "geom_wkt")
    for region in ("subway", "ferry", "ferry_only"):
        write_layer(selection.filter(F.col("region") == region).join(shapes, "tract", "left"),
                    f"{out}/{region}_tracts", SRID_NAD83)
    return selection


def coverage_demographics_job(spark, base_dir, out: str) -> DataFrame:
    sel = region_tracts_job(spark, base_dir, out)
    write_table(A.region_totals(sel), f"{out}/coverage_demographics")
    return _read(spark, f"{out}/coverage_demographics")


def landing_catchments_job(spark, base_dir, out: str) -> DataFrame:
    write_table(A.landing_catchments(spark, base_dir), f"{out}/landing_catchments")
    return _read(spark, f"{out}/landing_catchments")


def period_comparison_job(spark, base_dir, out: str) -> DataFrame:
    write_table(A.period_comparison(spark, base_dir), f"{out}/comparison_period")
    res = _read(spark, f"{out}/comparison_period")
    write_csv(res.orderBy("time_period", "mode"), f"{out}/comparison_period_csv")
    return res


def landing_summary_job(spark, base_dir, out: str) -> DataFrame:
    write_table(A.landing_summary(spark, base_dir), f"{out}/landing_summary")
    res = _read(spark, f"{out}/landing_summary")
    write_csv(res.orderBy("stop"), f"{out}/landing_summary_csv")
    return res


def landing_ranking_job(spark, base_dir, out: str) -> DataFrame:
    """The ranked table, written as CSV in rank order (a global sort writes ordered files)."""
    ranked = A.landing_ranking(spark, base_dir)
    write_table(ranked, f"{out}/landing_ranking")
    res = _read(spark, f"{out}/landing_ranking").orderBy(*A.ranking_order())
    write_csv(res, f"{out}/landing_ranking_csv")
    return res


def landing_ratio_layer_job(spark, base_dir, out: str) -> DataFrame:
    write_layer(A.landing_ratio_layer(spark, base_dir), f"{out}/landing_ratio_layer", SRID_WGS84)
    return _read(spark, f"{out}/landing_ratio_layer").drop("srid")


def street_islands_job(spark, base_dir, out: str) -> DataFrame:
    """Parts of the street network that no walk connects, with the city landings that start in each.

    Every street node is written with its island, which has the name of its smallest node.
    """
    st = A.Study(spark, base_dir)
    edges = st.t.walk_edges
    linked = connected_components(edges.filter("walk_seconds is not null").select(F.col("src").alias("a"), F.col("dst").alias("b")))
    nodes = st.t.walk_nodes.select("node_id").union(edges.select("src")).union(edges.select("dst")).distinct()
    write_table(nodes.filter("node_id is not null").join(linked.withColumnRenamed("vertex", "node_id"), "node_id", "left")
                .select("node_id", F.coalesce("root", "node_id").alias("island")), f"{out}/node_islands")
    islands = _read(spark, f"{out}/node_islands")
    starts = islands.join(st.start_nodes(), "node_id").groupBy("island").agg(F.count("*").alias("landings"))
    return islands.groupBy("island").agg(F.count("*").alias("nodes")).join(starts, "island", "left").select(
        "island", "nodes", F.coalesce("landings", F.lit(0)).cast("long").alias("landings"))


def study_refresh_job(spark, base_dir, out: str) -> DataFrame:
    """Publish every result that the study saves; return rows and a control total of each, as written.

    All results share one Study, so the walk search and the clipped tracts are computed once. Running
    it again on the same folder replaces the results.
    """
    st = A.Study(spark, base_dir)
    results = {
        "stop_totals": (PR.stop_totals(spark, base_dir), "total_boardings"),
        "stop_period_rates": (PR.stop_period_rates(spark, base_dir), "boardings"),
        "am_peak_slice": (PR.am_peak_slice(spark, base_dir), "boardings"),
        "station_totals": (A.station_totals(st), "total_ridership"),
        "station_period_rates": (A.station_period_rates(st), "ridership"),
        "period_comparison": (A.period_comparison(st), "avg_ridership"),
        "ridership_near_landings": (A.ridership_near_landings(st), "ridership"),
        "stations_near_landings": (A.stations_near_landings(st), "complex_id"),
        "tract_profile": (st.city_tracts(), "population_e"),
        "landing_catchments": (A.landing_catchments(st), "population"),
        "landing_summary": (A.landing_summary(st), "total_boardings"),
        "landing_ranking": (A.landing_ranking(st), "workers_15m"),
    }
    reports = []
    for name, (result, column) in results.items():
        write_table(result, f"{out}/{name}")
        total = F.coalesce(F.sum(F.col(column).cast("double")), F.lit(0.0))
        reports.append(_read(spark, f"{out}/{name}").agg(F.count("*").alias("rows"), total.alias("control_total"))
                       .select(F.lit(name).alias("result"), "rows", "control_total"))
    return reduce(DataFrame.unionByName, reports)


def landing_commute_flows_job(spark, base_dir, out: str) -> DataFrame:
    write_table(A.landing_commute_flows(spark, base_dir), f"{out}/landing_commute_flows")
    return _read(spark, f"{out}/landing_commute_flows")


def landing_subway_comparison_job(spark, base_dir, out: str) -> DataFrame:
    write_table(A.landing_subway_comparison(spark, base_dir), f"{out}/landing_subway_comparison")
    return _read(spark, f"{out}/landing_subway_comparison")


def tract_layers_job(spark, base_dir, out: str) -> DataFrame:
    """The study's four tract layers, each as a map layer of its own: all clipped tracts, and those that touch each region."""
    st = A.Study(spark, base_dir)
    write_layer(A.tract_outlines(st), f"{out}/clipped", SRID_STATE_PLANE_FT)
    clipped = _read(spark, f"{out}/clipped")
    touching = A.region_tracts(st).select("region", "tract").checkpoint()
    for region in ("subway", "ferry", "ferry_only"):
        write_layer(clipped.drop("srid").join(touching.filter(F.col("region") == region), "tract", "left_semi"),
                    f"{out}/{region}", SRID_STATE_PLANE_FT)
    return reduce(DataFrame.union, [_read(spark, f"{out}/{layer}").select(
        F.lit(layer).alias("layer"), "tract", "sq_mi", "residents", "workers", "population_e", "geom_wkt")
        for layer in ("clipped", "subway", "ferry", "ferry_only")])


def clip_tracts_job(spark, base_dir, out: str) -> DataFrame:
    """Clipped tract pieces with their areas, and the clipped geometry as a layer."""
    st = A.Study(spark, base_dir)
    write_layer(piece_outlines(st.clipped_pieces(), ["tract", "boro_code"]).drop("sq_ft"), f"{out}/clipped_tracts", SRID_STATE_PLANE_FT)
    write_table(A.clip_tracts_to_boroughs(st), f"{out}/clipped_tract_areas")
    return _read(spark, f"{out}/clipped_tract_areas")
