"""Walk-access jobs: walking reach of ferry landings, stations near landings,
coverage regions and their census totals, and the per-landing profile.

All positions are in State Plane feet. The walk region of a landing is every
point within ``WALK_DISC_FT`` of a street node reached on foot within the
time budget; the subway reach is every point within ``SUBWAY_REACH_FT`` of a
station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import STATE_PLANE, parts_area, SQ_FT_PER_SQ_MI
from ..functions.numeric import ratio, sum_or_zero
from ..operators import arcs as D
from ..operators import census as K
from ..operators import classify as C
from ..operators import landings as L
from ..operators import network as N
from ..operators import overlay as O
from ..operators import ridership as R
from ..operators import spatial as SP
from ..operators.joins import small_side
from ..operators.outlines import piece_outlines
from ..sources.tables import Tables
from .ridership import (FERRY_CLASSIFIED_SQL, LANDING_HOURLY_WIDE_SQL, RIDERSHIP_EXTRACT_SQL, STOP_TOTALS_SQL,
                        SUBWAY_CLASSIFIED_SQL)

WALK_BUDGET_S = 900.0
WALK_DISC_FT = 500.0
SUBWAY_REACH_FT = 2640.0


# ----------------------------------------------------------------------------- layers

def landing_points(t: Tables) -> DataFrame:
    """City landings with their resolved stop name and planar position."""
    city = L.city_landings(t.ferry_landings)
    return SP.points_from_wkt(L.resolve_names(city, t.landing_aliases), "geom_wkt", degrees=True)


def node_points(t: Tables) -> DataFrame:
    return SP.points_from_lonlat(t.walk_nodes.select("node_id", "lon", "lat"), "lon", "lat").select("node_id", "x", "y")


def station_points(t: Tables) -> DataFrame:
    """Stations at their stored State Plane point, complex id rounded to a whole number."""
    s = t.stations.withColumn("complex_id", F.round("complex_id").cast("bigint"))
    return SP.points_from_wkt(s, "geom_wkt", degrees=False)


def tract_edges(tracts: DataFrame) -> DataFrame:
    return SP.polygon_edges(tracts.filter(F.col("geom_wkt").isNotNull()), ["tract"], "geom_wkt", degrees=True)


def borough_edges(t: Tables) -> DataFrame:
    return SP.polygon_edges(t.boroughs, ["boro_code"], "geom_wkt", degrees=True)


class Study:
    """Shared intermediates of one run over one folder of tables.

    The walking reach, the near-landing complex ids, the clipped tracts
    and the regions' boundaries feed many outputs; each is computed once per Study
    and checkpointed to the shared checkpoint folder, so later steps start
    from short lineage and a lost executor does not repeat the search.
    """

    def __init__(self, spark: SparkSession, base_dir: str, budget: float = WALK_BUDGET_S):
        self.spark, self.base_dir, self.budget = spark, base_dir, budget
        self.t = Tables(spark, base_dir)
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def start_nodes(self) -> DataFrame:
        return self._once("start_nodes", lambda: SP.nearest(
            landing_points(self.t).select("landing_id", "x", "y"), "landing_id", node_points(self.t),
            "node_id").checkpoint(eager=True))

    def reach(self) -> DataFrame:
        def build():
            starts = self.start_nodes().select(F.col("landing_id").alias("origin"), "node_id")
            best = N.reach(starts, N.walkable_edges(self.t.walk_edges), self.budget)
            return best.select(F.col("origin").alias("landing_id"), "node_id", "seconds")
        return self._once("reach", build)

    def reached_points(self) -> DataFrame:
        return self._once("reached_points", lambda: self.reach().join(node_points(self.t), "node_id")
                          .checkpoint(eager=True))

    def near_stations(self) -> DataFrame:
        def build():
            nodes = self.reached_points().select("node_id", "x", "y").dropDuplicates(["node_id"])
            st = station_points(self.t)
            near = SP.pairs_within(st.select("gtfs_stop_id", "x", "y"), nodes.select("x", "y"), WALK_DISC_FT)
            return st.join(near.select("gtfs_stop_id").distinct(), "gtfs_stop_id", "left_semi").checkpoint(eager=True)
        return self._once("near_stations", build)

    def near_ids(self) -> DataFrame:
        return self._once("near_ids", lambda: small_side(
            self.near_stations().select("complex_id").distinct().checkpoint(eager=True)))

    def near_subway_rows(self, year: int = 2022) -> DataFrame:
        ids = self.near_ids()
        # Other complexes leave before the costly parse of the time; ids are compared exactly after it.
        feed = self.t.subway_feed
        near = feed.join(ids, feed["station_complex_id"].try_cast("double") == ids["complex_id"].cast("double"), "left_semi")
        return C.subway_classified(near, year).join(ids, "complex_id", "left_semi")

    def ferry_rows(self) -> DataFrame:
        return C.ferry_classified(self.t.ferry_boardings)

    def city_tracts(self) -> DataFrame:
        return self._once("city_tracts", lambda: K.tract_profile(
            self.t.od_blocks, self.t.acs_estimates, self.t.tract_shapes).checkpoint(eager=True))

    def clipped_pieces(self) -> DataFrame:
        """City tracts cut to the borough polygons, exactly: trapezoids of (tract, boro_code)."""
        return self._once("clipped_pieces", lambda: O.without_rounding(O.shared_pieces(
            tract_edges(self.city_tracts()), "tract", borough_edges(self.t), "boro_code").checkpoint(eager=True),
            ["tract", "boro_code"]).checkpoint(eager=True))

    def walk_discs(self) -> DataFrame:
        """Circles around all street nodes within a walk of any landing; their discs make up the ferry walk region."""
        return self._once("walk_discs", lambda: D.circles(self.reached_points(), WALK_DISC_FT))

    def station_discs(self) -> DataFrame:
        """Circles around all stations; their discs make up the subway reach."""
        return self._once("station_discs", lambda: D.circles(station_points(self.t), SUBWAY_REACH_FT))

    def boundary(self, region: str) -> DataFrame:
        """Exact boundary of the subway reach on land, of the ferry walk region, or of what the subway leaves of that (ferry_only)."""
        build = {
            "subway": lambda: D.clipped_boundary(self.station_discs(), SUBWAY_REACH_FT, self.t.boroughs),
            "ferry": lambda: D.union_boundary(self.walk_discs(), WALK_DISC_FT),
            "ferry_only": lambda: D.difference_boundary(self.walk_discs(), WALK_DISC_FT, self.station_discs(), SUBWAY_REACH_FT)}
        return self._once(f"boundary:{region}", lambda: build[region]().checkpoint())


# ----------------------------------------------------------------------------- walking reach
# Every function below takes (spark, base_dir) or an existing Study.

def _study(spark_or_study, base_dir=None) -> Study:
    if isinstance(spark_or_study, Study):
        return spark_or_study
    return Study(spark_or_study, base_dir)


def landing_start_nodes(spark, base_dir=None):
    return _study(spark, base_dir).start_nodes()


def walk_reach(spark, base_dir=None):
    """(landing_id, node_id, seconds) for every node within the walking budget of a city landing."""
    return _study(spark, base_dir).reach()


def landing_walk_areas(spark, base_dir=None):
    st = _study(spark, base_dir)
    counts = st.reached_points().groupBy("landing_id").agg(F.count(F.lit(1)).alias("reached_nodes"))
    boundary = D.union_boundary(D.circles(st.reached_points(), WALK_DISC_FT, "landing_id"), WALK_DISC_FT)
    areas = boundary.groupBy(F.col("part").alias("landing_id")).agg((F.sum(D.enclosed_area()) / SQ_FT_PER_SQ_MI).alias("sq_mi"))
    return counts.join(areas, "landing_id", "left").select(
        "landing_id", "reached_nodes", F.coalesce("sq_mi", F.lit(0.0)).alias("sq_mi"))


# ----------------------------------------------------------------------------- stations near landings

STATION_ATTRIBUTES = ["gtfs_stop_id", "station_id", "complex_id", "division", "line", "stop_name", "borough",
                      "cbd", "daytime_routes", "structure", "gtfs_latitude", "gtfs_longitude",
                      "north_direction_label", "south_direction_label", "ada", "ada_northbound",
                      "ada_southbound", "ada_notes"]


def stations_near_landings(spark, base_dir=None):
    return _study(spark, base_dir).near_stations().select(*STATION_ATTRIBUTES)


def ridership_near_landings(spark, base_dir=None, year: int = 2022):
    st = _study(spark, base_dir)
    extract = C.ridership_extract(st.t.subway_feed, year, "subway")
    ids = st.near_ids()
    cond = extract["station_complex_id"].try_cast("double") == ids["complex_id"].cast("double")
    return extract.join(ids, cond, "left_semi")


def subway_ridership_job(spark, base_dir=None):
    return R.five_way_totals(_study(spark, base_dir).near_subway_rows(), ["complex_id", "station_complex"],
                             "riders", "ridership").withColumnRenamed("complex_id", "station_complex_id")


def station_totals(spark, base_dir=None):
    return subway_ridership_job(spark, base_dir)


def station_period_rates(spark, base_dir=None):
    return R.period_rates(_study(spark, base_dir).near_subway_rows(), ["station_complex"], "riders", "ridership",
                          "avg_hourly_ridership")


def station_id_period_rates(spark, base_dir=None):
    return R.period_rates(_study(spark, base_dir).near_subway_rows(), ["complex_id"], "riders", "total",
                          "avg_hourly_ridership").withColumnRenamed("complex_id", "station_complex_id")


def station_commute_totals(spark, base_dir=None):
    rows = _study(spark, base_dir).near_subway_rows()
    return rows.groupBy("complex_id", "commute_type").agg(sum_or_zero(F.col("riders")).alias("total")) \
        .withColumnRenamed("complex_id", "station_complex_id")


def subway_near_ferry_total(spark, base_dir=None):
    return R.grand_total(_study(spark, base_dir).near_subway_rows(), "riders", "Subway (near ferry)")


def mode_period_summary(spark, base_dir=None):
    st = _study(spark, base_dir)
    return R.system_by_period(st.ferry_rows(), "boardings", "Ferry").unionByName(
        R.system_by_period(st.near_subway_rows(), "riders", "Subway"))


def mode_weektype_summary(spark, base_dir=None):
    st = _study(spark, base_dir)
    return R.system_by_weektype(st.ferry_rows(), "boardings", "Ferry").unionByName(
        R.system_by_weektype(st.near_subway_rows(), "riders", "Subway"))


def mean_stop_by_period(spark, base_dir=None):
    st = _study(spark, base_dir)
    return R.mode_means(st.ferry_rows(), st.near_subway_rows(), "time_period")


def mean_stop_by_commute(spark, base_dir=None):
    st = _study(spark, base_dir)
    return R.mode_means(st.ferry_rows(), st.near_subway_rows(), "commute_type")


def period_comparison(spark, base_dir=None):
    st = _study(spark, base_dir)
    return R.period_comparison(st.ferry_rows(), st.near_subway_rows())


def commute_comparison(spark, base_dir=None):
    st = _study(spark, base_dir)
    return R.commute_comparison(st.ferry_rows(), st.near_subway_rows())


def comparison_series(spark, base_dir=None):
    return R.comparison_series(period_comparison(spark, base_dir))


# ----------------------------------------------------------------------------- planar measures

def reproject_stations(spark, base_dir):
    t = Tables(spark, base_dir)
    s = SP.points_from_lonlat(t.stations, "gtfs_longitude", "gtfs_latitude")
    stored = SP.points_from_wkt(s.select("gtfs_stop_id", F.col("x").alias("x_ft"), F.col("y").alias("y_ft"),
                                         "geom_wkt"), "geom_wkt", degrees=False)
    return stored.select("gtfs_stop_id", "x_ft", "y_ft",
                         F.sqrt((F.col("x_ft") - F.col("x")) ** 2 + (F.col("y_ft") - F.col("y")) ** 2).alias("offset_ft"))


def tract_areas(spark, base_dir):
    t = Tables(spark, base_dir)
    parts = SP.polygon_parts(t.tract_shapes.select("geoid", "geom_wkt"), "geom_wkt", degrees=True)
    return parts.select("geoid", (F.coalesce(parts_area("parts"), F.lit(0.0)) / SQ_FT_PER_SQ_MI).alias("sq_mi"))


def station_boroughs(spark, base_dir):
    t = Tables(spark, base_dir)
    st = station_points(t).select("gtfs_stop_id", "x", "y")
    inside = SP.points_in_polygons(st, "gtfs_stop_id", borough_edges(t), "boro_code")
    first = inside.groupBy("gtfs_stop_id").agg(F.min("boro_code").alias("boro_code"))
    return st.select("gtfs_stop_id").join(first, "gtfs_stop_id", "left")


# ----------------------------------------------------------------------------- tracts and regions

def clip_tracts_to_boroughs(spark, base_dir=None):
    st = _study(spark, base_dir)
    areas = (st.clipped_pieces().groupBy("tract", "boro_code").agg(F.sum(O.piece_area()).alias("sq_ft"))
             .select("tract", "boro_code", (F.col("sq_ft") / SQ_FT_PER_SQ_MI).alias("sq_mi")))
    prof = st.city_tracts().select("tract", "residents", "workers", "population_e")
    return areas.join(prof, "tract").select("tract", "boro_code", "sq_mi", "residents", "workers", "population_e")


def coverage_areas(spark, base_dir=None):
    """Square miles of each region; overlapping reaches count once."""
    st = _study(spark, base_dir)
    parts = [st.boundary(region).agg((F.coalesce(F.sum(D.enclosed_area()), F.lit(0.0)) / SQ_FT_PER_SQ_MI).alias("sq_mi"))
             .select(F.lit(region).alias("region"), "sq_mi") for region in ("subway", "ferry", "ferry_only")]
    return parts[0].union(parts[1]).union(parts[2])


def region_tracts(spark, base_dir=None):
    st = _study(spark, base_dir)
    prof = st.city_tracts().select("tract", "residents", "workers", "population_e")
    nodes = st.reached_points().dropDuplicates(["node_id"])
    subway = O.touching_discs(st.clipped_pieces(), ["tract"], station_points(st.t), [], SUBWAY_REACH_FT)
    ferry = O.touching_discs(st.clipped_pieces(), ["tract"], nodes, [], WALK_DISC_FT)
    ferry_only = O.touching_uncovered(st.clipped_pieces(), ["tract"], nodes.select("x", "y"), WALK_DISC_FT,
                                      station_points(st.t).select("x", "y"), SUBWAY_REACH_FT)
    out = subway.select(F.lit("subway").alias("region"), "tract").unionByName(
        ferry.select(F.lit("ferry").alias("region"), "tract")).unionByName(
        ferry_only.select(F.lit("ferry_only").alias("region"), "tract"))
    return out.join(prof, "tract").select("region", "tract", "residents", "workers", "population_e")


def tract_outlines(spark, base_dir=None) -> DataFrame:
    """Outline and area of what each city tract shares with the boroughs taken together, with its full census values."""
    st = _study(spark, base_dir)
    land = borough_edges(st.t).withColumn("boro_code", F.lit(0))
    pieces = O.without_rounding(O.shared_pieces(tract_edges(st.city_tracts()), "tract", land, "boro_code").checkpoint(), ["tract"])
    prof = st.city_tracts().select("tract", "residents", "workers", "population_e")
    return piece_outlines(pieces, ["tract"]).join(prof, "tract").select(
        "tract", (F.col("sq_ft") / SQ_FT_PER_SQ_MI).alias("sq_mi"), "residents", "workers", "population_e", "geom_wkt")


def tract_transit_distance(spark, base_dir=None):
    """Nearest station and nearest city landing of every city tract, in feet from the clipped tract's nearest point."""
    st = _study(spark, base_dir)
    pieces = st.clipped_pieces()
    stations = O.nearest_points(pieces, "tract", station_points(st.t), "gtfs_stop_id").withColumnRenamed("distance_ft", "station_ft")
    landings = O.nearest_points(pieces, "tract", landing_points(st.t), "landing_id").withColumnRenamed("distance_ft", "landing_ft")
    return (pieces.select("tract").distinct().join(st.city_tracts().select("tract", "population_e"), "tract")
            .join(stations, "tract", "left").join(landings, "tract", "left")
            .select("tract", "population_e", "gtfs_stop_id", "station_ft", "landing_id", "landing_ft"))


def region_totals(selection: DataFrame) -> DataFrame:
    """Per region sums of a region-tract selection; every region present, 0 when it touches nothing."""
    sums = selection.groupBy("region").agg(sum_or_zero(F.col("residents")).alias("residents"),
                                           sum_or_zero(F.col("workers")).alias("workers"),
                                           sum_or_zero(F.col("population_e")).alias("population"))
    names = selection.sparkSession.createDataFrame([("subway",), ("ferry",), ("ferry_only",)], "region string")
    return names.join(sums, "region", "left").select(
        "region", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("residents", "workers", "population")])


def coverage_demographics(spark, base_dir=None):
    return region_totals(region_tracts(spark, base_dir))


def tract_landing_pairs(spark, base_dir=None):
    st = _study(spark, base_dir)
    pairs = O.touching_discs(st.clipped_pieces(), ["tract"], st.reached_points(), ["landing_id"], WALK_DISC_FT)
    prof = st.city_tracts().select("tract", "residents", "workers", "population_e", "househ_income_e")
    return pairs.join(prof, "tract").select("tract", "landing_id", "residents", "workers", "population_e",
                                            "househ_income_e")


def census_sums(df: DataFrame, key: str) -> DataFrame:
    """Census totals of the tracts of each key, in full; nulls add nothing."""
    return df.groupBy(key).agg(
        sum_or_zero(F.col("residents")).alias("residents"), sum_or_zero(F.col("workers")).alias("workers"),
        sum_or_zero(F.col("population_e")).alias("population"),
        sum_or_zero(F.col("househ_income_e")).alias("hh_income"))


def landing_catchments(spark, base_dir=None):
    st = _study(spark, base_dir)
    sums = census_sums(tract_landing_pairs(st), "landing_id")
    names = landing_points(st.t).select("landing_id", "stop")
    return sums.join(names, "landing_id").select("landing_id", "stop", "residents", "workers", "population",
                                                 "hh_income")


def station_catchments(spark, base_dir=None):
    st = _study(spark, base_dir)
    pairs = O.touching_discs(st.clipped_pieces(), ["tract"], station_points(st.t), ["complex_id"], SUBWAY_REACH_FT)
    prof = st.city_tracts().select("tract", "residents", "workers", "population_e", "househ_income_e")
    return census_sums(pairs.join(prof, "tract"), "complex_id")


def catchment_overlap(spark, base_dir=None):
    """City tracts within reach of both a landing's walk region and a subway station, with what serves them."""
    st = _study(spark, base_dir)
    landings = O.touching_discs(st.clipped_pieces(), ["tract"], st.reached_points(), ["landing_id"], WALK_DISC_FT)
    stations = O.touching_discs(st.clipped_pieces(), ["tract"], station_points(st.t), ["gtfs_stop_id"], SUBWAY_REACH_FT)
    served = landings.groupBy("tract").agg(F.count("*").alias("landings")).join(
        stations.groupBy("tract").agg(F.count("*").alias("stations")), "tract")
    return served.join(st.city_tracts(), "tract").select(
        "tract", "landings", "stations", "residents", "workers", "population_e", "househ_income_e")


def ridership_catchment_join(spark, base_dir=None):
    st = _study(spark, base_dir)
    totals = R.five_way_totals(C.subway_classified(st.t.subway_feed), ["complex_id", "station_complex"], "riders",
                               "ridership").withColumnRenamed("complex_id", "station_complex_id")
    catch = station_catchments(st).select(F.col("complex_id").alias("station_complex_id"), "residents", "workers")
    j = totals.join(catch, "station_complex_id", "left")
    return j.select("station_complex_id", "station_complex", "total_ridership", "residents", "workers",
                    ratio(F.col("total_ridership"), F.col("residents")).alias("riders_per_resident"),
                    ratio(F.col("total_ridership"), F.col("workers")).alias("riders_per_job"))


def expected_ridership(spark, base_dir=None):
    """Ridership that the census totals around a complex lead one to expect, to find busier and quieter ones."""
    st = _study(spark, base_dir)
    totals = C.subway_classified(st.t.subway_feed).groupBy(F.col("complex_id").alias("station_complex_id"), "station_complex") \
        .agg(sum_or_zero(F.col("riders")).alias("total_ridership"))
    around = station_catchments(st).withColumnRenamed("complex_id", "station_complex_id")
    causes = ["residents", "workers", "population"]
    rows = totals.join(around, "station_complex_id").dropna(subset=["total_ridership", *causes]).checkpoint()
    return R.with_expected(rows, "total_ridership", causes).select(
        "station_complex_id", "station_complex", "total_ridership", "expected", "excess")


def access_by_income(spark, base_dir=None):
    """Share of people in tracts that the subway, the ferry or neither reaches, from the poorest fifth of city tracts to the richest."""
    st = _study(spark, base_dir)
    tracts = st.city_tracts().filter("geom_wkt is not null and population_e > 0 and househ_income_e is not null").select(
        "tract", "population_e", "househ_income_e", (F.col("househ_income_e") / F.col("population_e")).alias("per_head"))
    reached = region_tracts(st).groupBy("tract").agg(*[F.max(F.col("region") == mode).alias(mode) for mode in ("subway", "ferry")])
    people = F.col("population_e")

    def share(condition) -> F.Column:
        return (F.sum(F.when(condition, people).otherwise(0)) / F.sum(people))

    banded = K.in_equal_bands(tracts, "per_head", "tract").join(reached, "tract", "left").fillna(False, ["subway", "ferry"])
    return banded.groupBy("band").agg(
        F.count("*").alias("tracts"), F.sum(people).cast("long").alias("population"),
        (F.sum("househ_income_e") / F.sum(people)).alias("income_per_head"), share(F.col("subway")).alias("subway_share"),
        share(F.col("ferry")).alias("ferry_share"), share(~F.col("subway") & ~F.col("ferry")).alias("unserved_share"))


def step_free_upgrades(spark, base_dir=None):
    """People within half a mile of each complex without step-free access who have no step-free station within that distance yet."""
    st = _study(spark, base_dir)
    stations = station_points(st.t).withColumn("step_free", F.coalesce(F.col("ada") == 1, F.lit(False)))
    lacking = stations.groupBy("complex_id").agg(F.max("step_free").alias("step_free")).filter("not step_free").select("complex_id")
    served = O.touching_discs(st.clipped_pieces(), ["tract"], stations.filter("step_free"), [], SUBWAY_REACH_FT)
    around = O.touching_discs(st.clipped_pieces(), ["tract"], stations.join(lacking, "complex_id"), ["complex_id"], SUBWAY_REACH_FT)
    gains = around.join(served.select("tract"), "tract", "left_anti").join(st.city_tracts().select("tract", "population_e"), "tract").groupBy(
        "complex_id").agg(F.count("*").alias("tracts"), sum_or_zero(F.col("population_e")).alias("population"))
    riders = C.subway_classified(st.t.subway_feed).groupBy("complex_id").agg(sum_or_zero(F.col("riders")).alias("riders"))
    return lacking.join(gains, "complex_id", "left").join(riders, "complex_id", "left").select(
        "complex_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tracts", "population", "riders")])


def landing_commute_flows(spark, base_dir=None):
    """Jobs held by people who live within a walk of one landing and work within a walk of another.

    Flows are summed by tract first, so the shares of busy tracts are small before landings are joined.
    """
    st = _study(spark, base_dir)
    near = small_side(O.touching_discs(st.clipped_pieces(), ["tract"], st.reached_points(), ["landing_id"], WALK_DISC_FT).checkpoint())
    flows = st.t.od_blocks.groupBy(K.tract_of("h_geocode").alias("h_tract"), K.tract_of("w_geocode").alias("w_tract")).agg(
        sum_or_zero(F.col("s000")).alias("jobs"))
    homes, works = (near.select(F.col("tract").alias(f"{end}_tract"), F.col("landing_id").alias(name))
                    for end, name in (("h", "home_landing_id"), ("w", "work_landing_id")))
    return flows.join(homes, "h_tract").groupBy("home_landing_id", "w_tract").agg(F.sum("jobs").alias("jobs")) \
        .join(works, "w_tract").groupBy("home_landing_id", "work_landing_id").agg(F.sum("jobs").alias("jobs"))


def landing_subway_comparison(spark, base_dir=None):
    """Ferry boardings of each city landing beside the ridership of the subway complexes in its own walk region."""
    st = _study(spark, base_dir)
    stations = station_points(st.t).filter("complex_id is not null").select("complex_id", "x", "y")
    near = SP.pairs_within(stations, st.reached_points().select("landing_id", "x", "y"), WALK_DISC_FT) \
        .select("landing_id", "complex_id").distinct()
    subway = R.five_way_totals(st.near_subway_rows(), ["complex_id"], "riders", "ridership")
    sums = near.join(subway, "complex_id", "left").groupBy("landing_id").agg(
        F.count("*").alias("complexes"), sum_or_zero(F.col("total_ridership")).alias("subway_total"),
        sum_or_zero(F.col("commute_ridership")).alias("subway_commute"))
    ferry = R.five_way_totals(st.ferry_rows(), ["stop"], "boardings", "boardings").select(
        "stop", F.col("total_boardings").alias("ferry_total"), F.col("commute_boardings").alias("ferry_commute"))
    landings = landing_points(st.t).select("landing_id", "stop").join(st.reach().select("landing_id").distinct(), "landing_id")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("complexes", "subway_total", "subway_commute")]
    return landings.join(sums, "landing_id", "left").join(ferry, "stop", "left").select(
        "landing_id", "stop", counts[0], "ferry_total", "ferry_commute", *counts[1:],
        ratio(F.col("ferry_total"), F.col("ferry_total") + F.coalesce("subway_total", F.lit(0))).alias("ferry_share"))


# ----------------------------------------------------------------------------- landing profile

def ferry_ridership_job(spark, base_dir=None):
    return R.five_way_totals(_study(spark, base_dir).ferry_rows(), ["stop"], "boardings", "boardings")


def landing_hourly_wide(spark, base_dir=None):
    rates = R.period_rates(_study(spark, base_dir).ferry_rows(), ["stop"], "boardings", "boardings",
                           "avg_hourly_boardings")
    return R.hourly_wide(rates, "stop", "avg_hourly_boardings")


def landing_summary(spark, base_dir=None):
    st = _study(spark, base_dir)
    return R.landing_profile(st.ferry_rows(), landing_catchments(st))


def ranking_order() -> list:
    """Busiest first, then stop text in byte order, then jobs with nulls last."""
    return [F.desc("total_boardings"), F.asc("stop"), F.asc_nulls_last("workers_15m")]


def ranked_landings(profile: DataFrame) -> DataFrame:
    return profile.select("stop", "total_boardings", "hourly_am_peak", "hourly_pm_peak", "commute_share",
                          "workers_15m").orderBy(*ranking_order())


def landing_ranking(spark, base_dir=None):
    return ranked_landings(landing_summary(spark, base_dir))


def landing_ratio_layer(spark, base_dir=None):
    st = _study(spark, base_dir)
    pts = L.resolve_names(L.city_landings(st.t.ferry_landings), st.t.landing_aliases).select(
        "landing_id", "stop", "geom_wkt")
    j = pts.join(ferry_ridership_job(st), "stop", "left").join(
        landing_hourly_wide(st).select("stop", "hourly_am_peak", "hourly_pm_peak"), "stop", "left")
    return j.select("landing_id", "stop", "total_boardings", "commute_boardings", "noncommute_boardings",
                    "weekday_boardings", "weekend_boardings", "hourly_am_peak", "hourly_pm_peak",
                    ratio(F.col("hourly_am_peak"), F.col("hourly_pm_peak")).alias("am_to_pm_ratio"), "geom_wkt")


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that restate what the queries above return; tests compare them.

_STATION_X, _STATION_Y = STATE_PLANE.sql_xy("gtfs_longitude", "gtfs_latitude")
_WKT_COORD = "CAST(regexp_extract(geom_wkt, '^POINT *[(] *([^ ]+) +([^ )]+) *[)]$', {i}) AS DOUBLE)"

REPROJECT_STATIONS_SQL = f"""
SELECT gtfs_stop_id, x_ft, y_ft, sqrt(power(x_ft - px, 2) + power(y_ft - py, 2)) AS offset_ft
FROM (SELECT gtfs_stop_id, {_STATION_X} AS x_ft, {_STATION_Y} AS y_ft,
             {_WKT_COORD.format(i=1)} AS px, {_WKT_COORD.format(i=2)} AS py
      FROM stations)
"""

LANDING_RATIO_LAYER_SQL = f"""
WITH l AS (SELECT l.landing_id, coalesce(a.canonical, l.name) AS stop, l.geom_wkt
           FROM ferry_landings l LEFT JOIN landing_aliases a ON l.name = a.alias
           WHERE l.operator = 'City Ferry'),
t AS ({STOP_TOTALS_SQL}),
w AS ({LANDING_HOURLY_WIDE_SQL})
SELECT l.landing_id, l.stop, t.total_boardings, t.commute_boardings, t.noncommute_boardings,
       t.weekday_boardings, t.weekend_boardings, w.hourly_am_peak, w.hourly_pm_peak,
       CASE WHEN w.hourly_pm_peak <> 0 THEN w.hourly_am_peak / w.hourly_pm_peak END AS am_to_pm_ratio, l.geom_wkt
FROM l LEFT JOIN t ON l.stop = t.stop LEFT JOIN w ON l.stop = w.stop
"""

_LANDING_X, _LANDING_Y = STATE_PLANE.sql_xy(_WKT_COORD.format(i=1), _WKT_COORD.format(i=2))
_NODE_X, _NODE_Y = STATE_PLANE.sql_xy("lon", "lat")

# Nearest node to every city landing by planar distance, ties to the smaller node id.
LANDING_START_NODES_SQL = f"""
SELECT landing_id, node_id, distance_ft FROM (
  SELECT l.landing_id, n.node_id, sqrt(power(l.x - n.x, 2) + power(l.y - n.y, 2)) AS distance_ft,
         row_number() OVER (PARTITION BY l.landing_id
                            ORDER BY power(l.x - n.x, 2) + power(l.y - n.y, 2), n.node_id) AS r
  FROM (SELECT landing_id, {_LANDING_X} AS x, {_LANDING_Y} AS y FROM ferry_landings
        WHERE operator = 'City Ferry') l
  CROSS JOIN (SELECT node_id, {_NODE_X} AS x, {_NODE_Y} AS y FROM walk_nodes) n)
WHERE r = 1
"""

# Least walking time from each landing's start node, as a keyed recursion that
# keeps only improvements (the SQL form of the frontier search).
WALK_REACH_SQL = f"""
WITH RECURSIVE
e AS (SELECT src, dst, min(cost) AS cost FROM (
        SELECT src, dst, walk_seconds AS cost FROM walk_edges WHERE walk_seconds IS NOT NULL AND src <> dst
        UNION ALL
        SELECT dst, src, walk_seconds FROM walk_edges WHERE walk_seconds IS NOT NULL AND src <> dst)
      GROUP BY src, dst),
r(landing_id, node_id, seconds) USING KEY (landing_id, node_id) AS (
  SELECT landing_id, node_id, 0.0::DOUBLE FROM ({LANDING_START_NODES_SQL})
  UNION
  SELECT c.landing_id, c.node_id, c.seconds FROM (
    SELECT r.landing_id, e.dst AS node_id, min(r.seconds + e.cost) AS seconds
    FROM r JOIN e ON r.node_id = e.src
    WHERE r.seconds + e.cost <= {WALK_BUDGET_S!r}
    GROUP BY r.landing_id, e.dst) c
  LEFT JOIN recurring.r b ON b.landing_id = c.landing_id AND b.node_id = c.node_id
  WHERE b.seconds IS NULL OR c.seconds < b.seconds)
SELECT landing_id, node_id, seconds FROM r
"""

_STATION_COLUMNS = ("gtfs_stop_id, station_id, CAST(round(complex_id) AS BIGINT) AS complex_id, division, line, "
                    "stop_name, borough, cbd, daytime_routes, structure, gtfs_latitude, gtfs_longitude, "
                    "north_direction_label, south_direction_label, ada, ada_northbound, ada_southbound, ada_notes")

# Stations within 500 ft of a node some city landing reaches on foot.
STATIONS_NEAR_LANDINGS_SQL = f"""
WITH reached AS (SELECT DISTINCT n.node_id, {_NODE_X} AS x, {_NODE_Y} AS y
                 FROM ({WALK_REACH_SQL}) w JOIN walk_nodes n ON w.node_id = n.node_id)
SELECT {_STATION_COLUMNS} FROM stations s
WHERE EXISTS (SELECT 1 FROM reached r
              WHERE power({_WKT_COORD.format(i=1)} - r.x, 2) + power({_WKT_COORD.format(i=2)} - r.y, 2)
                    <= {WALK_DISC_FT * WALK_DISC_FT!r})
"""

# Subway rows of 2022 at complexes with a station near a landing, each row once.
NEAR_SUBWAY_ROWS_SQL = f"""
SELECT * FROM ({SUBWAY_CLASSIFIED_SQL})
WHERE complex_id IN (SELECT complex_id FROM ({STATIONS_NEAR_LANDINGS_SQL}))
"""

# Ferry totals of each landing beside those of the complexes within its own walk region.
LANDING_SUBWAY_COMPARISON_SQL = f"""
WITH w AS (SELECT r.landing_id, {_NODE_X} AS x, {_NODE_Y} AS y FROM ({WALK_REACH_SQL}) r JOIN walk_nodes n ON r.node_id = n.node_id),
near AS (SELECT DISTINCT w.landing_id, CAST(round(s.complex_id) AS BIGINT) AS complex_id FROM stations s, w
         WHERE s.complex_id IS NOT NULL AND power({_WKT_COORD.format(i=1)} - w.x, 2) + power({_WKT_COORD.format(i=2)} - w.y, 2)
               <= {WALK_DISC_FT * WALK_DISC_FT!r}),
c AS (SELECT complex_id, sum(riders) AS total, sum(riders) FILTER (WHERE commute_type = 'Commute') AS commute
      FROM ({SUBWAY_CLASSIFIED_SQL}) GROUP BY ALL),
s AS (SELECT landing_id, count(*) AS complexes, sum(total) AS total, sum(commute) AS commute
      FROM near LEFT JOIN c ON near.complex_id = c.complex_id GROUP BY ALL)
SELECT l.landing_id, coalesce(a.canonical, l.name) AS stop, coalesce(s.complexes, 0) AS complexes,
       t.total_boardings AS ferry_total, t.commute_boardings AS ferry_commute,
       CAST(coalesce(s.total, 0) AS BIGINT) AS subway_total, CAST(coalesce(s.commute, 0) AS BIGINT) AS subway_commute,
       t.total_boardings / nullif(t.total_boardings + coalesce(s.total, 0), 0) AS ferry_share
FROM ferry_landings l LEFT JOIN landing_aliases a ON l.name = a.alias LEFT JOIN s ON l.landing_id = s.landing_id
LEFT JOIN ({STOP_TOTALS_SQL}) t ON t.stop = coalesce(a.canonical, l.name)
WHERE l.landing_id IN (SELECT landing_id FROM w)
"""

RIDERSHIP_NEAR_LANDINGS_SQL = f"""
SELECT * FROM ({RIDERSHIP_EXTRACT_SQL})
WHERE TRY_CAST(station_complex_id AS DOUBLE) IN (SELECT complex_id FROM ({STATIONS_NEAR_LANDINGS_SQL}))
"""

STATION_TOTALS_SQL = f"""
SELECT complex_id AS station_complex_id, station_complex,
       CAST(coalesce(sum(riders), 0) AS BIGINT) AS total_ridership,
       CAST(coalesce(sum(riders) FILTER (WHERE commute_type = 'Commute'), 0) AS BIGINT) AS commute_ridership,
       CAST(coalesce(sum(riders) FILTER (WHERE commute_type = 'Non-commute'), 0) AS BIGINT) AS noncommute_ridership,
       CAST(coalesce(sum(riders) FILTER (WHERE NOT is_weekend), 0) AS BIGINT) AS weekday_ridership,
       CAST(coalesce(sum(riders) FILTER (WHERE is_weekend), 0) AS BIGINT) AS weekend_ridership
FROM ({NEAR_SUBWAY_ROWS_SQL}) GROUP BY complex_id, station_complex
"""

STATION_PERIOD_RATES_SQL = f"""
SELECT station_complex, time_period, period_hrs, ridership, ridership / period_hrs AS avg_hourly_ridership
FROM (SELECT station_complex, time_period, period_hrs, CAST(coalesce(sum(riders), 0) AS BIGINT) AS ridership
      FROM ({NEAR_SUBWAY_ROWS_SQL}) GROUP BY ALL)
"""

STATION_ID_PERIOD_RATES_SQL = f"""
SELECT complex_id AS station_complex_id, time_period, period_hrs, total, total / period_hrs AS avg_hourly_ridership
FROM (SELECT complex_id, time_period, period_hrs, CAST(coalesce(sum(riders), 0) AS BIGINT) AS total
      FROM ({NEAR_SUBWAY_ROWS_SQL}) GROUP BY ALL)
"""

STATION_COMMUTE_TOTALS_SQL = f"""
SELECT complex_id AS station_complex_id, commute_type, CAST(coalesce(sum(riders), 0) AS BIGINT) AS total
FROM ({NEAR_SUBWAY_ROWS_SQL}) GROUP BY ALL
"""

SUBWAY_NEAR_FERRY_TOTAL_SQL = f"""
SELECT 'Subway (near ferry)' AS mode, CAST(coalesce(sum(riders), 0) AS BIGINT) AS total
FROM ({NEAR_SUBWAY_ROWS_SQL})
"""

MODE_PERIOD_SUMMARY_SQL = f"""
SELECT mode, time_period, period_hrs, total, total / period_hrs AS avg_hourly_ridership FROM (
  SELECT 'Ferry' AS mode, time_period, period_hrs, CAST(coalesce(sum(boardings), 0) AS BIGINT) AS total
  FROM ({FERRY_CLASSIFIED_SQL}) GROUP BY ALL
  UNION ALL
  SELECT 'Subway' AS mode, time_period, period_hrs, CAST(coalesce(sum(riders), 0) AS BIGINT) AS total
  FROM ({NEAR_SUBWAY_ROWS_SQL}) GROUP BY ALL)
"""

MODE_WEEKTYPE_SUMMARY_SQL = f"""
SELECT 'Ferry' AS mode, is_weekend, CAST(coalesce(sum(boardings), 0) AS BIGINT) AS total
FROM ({FERRY_CLASSIFIED_SQL}) GROUP BY ALL
UNION ALL
SELECT 'Subway' AS mode, is_weekend, CAST(coalesce(sum(riders), 0) AS BIGINT) AS total
FROM ({NEAR_SUBWAY_ROWS_SQL}) GROUP BY ALL
"""

# Mean of per-stop sums in each class: ferry stops, near-landing subway complexes.
_STOP_MEANS = """
SELECT 'Ferry' AS mode, {cls}, count(*) AS stops, avg(s) AS avg_ridership FROM (
  SELECT stop, {cls}, coalesce(sum(boardings), 0) AS s FROM ({ferry}) GROUP BY ALL) GROUP BY {cls}
UNION ALL
SELECT 'Subway' AS mode, {cls}, count(*) AS stops, avg(s) AS avg_ridership FROM (
  SELECT complex_id, {cls}, coalesce(sum(riders), 0) AS s FROM ({subway}) GROUP BY ALL) GROUP BY {cls}
"""

MEAN_STOP_BY_PERIOD_SQL = _STOP_MEANS.format(cls="time_period", ferry=FERRY_CLASSIFIED_SQL,
                                             subway=NEAR_SUBWAY_ROWS_SQL)
MEAN_STOP_BY_COMMUTE_SQL = _STOP_MEANS.format(cls="commute_type", ferry=FERRY_CLASSIFIED_SQL,
                                              subway=NEAR_SUBWAY_ROWS_SQL)

# Ferry and subway means side by side for every class the ferry data has, unpivoted.
_SIDE_BY_SIDE = """
WITH m AS ({means}),
w AS (SELECT f.{cls}, f.avg_ridership AS avg_ferry, s.avg_ridership AS avg_subway
      FROM (SELECT * FROM m WHERE mode = 'Ferry') f
      LEFT JOIN (SELECT * FROM m WHERE mode = 'Subway') s ON f.{cls} = s.{cls}),
l AS (SELECT {cls}, 'avg_ferry' AS mode, CAST(avg_ferry AS DOUBLE) AS avg_ridership FROM w
      UNION ALL
      SELECT {cls}, 'avg_subway' AS mode, CAST(avg_subway AS DOUBLE) AS avg_ridership FROM w)
SELECT {cls}, mode, avg_ridership, ({hours})::INT AS hrs, avg_ridership / ({hours}) AS avg_hourly_ridership FROM l
"""

PERIOD_COMPARISON_SQL = _SIDE_BY_SIDE.format(
    means=MEAN_STOP_BY_PERIOD_SQL, cls="time_period",
    hours="CASE time_period WHEN 'AM peak' THEN 4 WHEN 'Midday' THEN 6 WHEN 'PM peak' THEN 3 "
          "WHEN 'Evening' THEN 4 WHEN 'Overnight' THEN 7 END")
COMMUTE_COMPARISON_SQL = _SIDE_BY_SIDE.format(
    means=MEAN_STOP_BY_COMMUTE_SQL, cls="commute_type",
    hours="CASE commute_type WHEN 'Commute' THEN 7 WHEN 'Non-commute' THEN 17 END")

_VERTEX_X, _VERTEX_Y = STATE_PLANE.sql_xy("lon", "lat")

# Shoelace area of every projected ring (first ring of a polygon outer, the
# rest holes), one row per vertex so the closing edge is a window wrap-around.
TRACT_AREAS_SQL = r"""
WITH b AS (
  SELECT geoid, regexp_replace(regexp_replace(trim(geom_wkt), '^(MULTIPOLYGON|POLYGON)\s*\(+', ''),
                               '\)+\s*$', '') AS body
  FROM tract_shapes WHERE upper(geom_wkt) NOT LIKE '%EMPTY%'),
p AS (SELECT geoid, unnest(l) AS poly, generate_subscripts(l, 1) AS pi
      FROM (SELECT geoid, string_split_regex(body, '\)\s*\)\s*,\s*\(\s*\(') AS l FROM b)),
r AS (SELECT geoid, pi, unnest(l) AS ring, generate_subscripts(l, 1) AS ri
      FROM (SELECT geoid, pi, string_split_regex(poly, '\)\s*,\s*\(') AS l FROM p)),
t AS (SELECT geoid, pi, ri, unnest(l) AS vt, generate_subscripts(l, 1) AS vi
      FROM (SELECT geoid, pi, ri, string_split_regex(trim(ring), '\s*,\s*') AS l FROM r)),
v AS (SELECT geoid, pi, ri, vi, VERTEX_X AS x, VERTEX_Y AS y
      FROM (SELECT geoid, pi, ri, vi, CAST(string_split_regex(trim(vt), '\s+')[1] AS DOUBLE) AS lon,
                   CAST(string_split_regex(trim(vt), '\s+')[2] AS DOUBLE) AS lat FROM t)),
e AS (SELECT geoid, pi, ri,
             x * coalesce(lead(y) OVER w, first_value(y) OVER w) - coalesce(lead(x) OVER w, first_value(x) OVER w) * y
               AS c
      FROM v WINDOW w AS (PARTITION BY geoid, pi, ri ORDER BY vi
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
ra AS (SELECT geoid, pi, ri, abs(sum(c)) / 2 AS a FROM e GROUP BY ALL)
SELECT s.geoid, coalesce(sum(CASE WHEN ra.ri = 1 THEN ra.a ELSE -ra.a END), 0) / 27878400.0 AS sq_mi
FROM tract_shapes s LEFT JOIN ra ON s.geoid = ra.geoid GROUP BY s.geoid
""".replace("VERTEX_X", _VERTEX_X).replace("VERTEX_Y", _VERTEX_Y)
