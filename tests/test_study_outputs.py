"""Landing flows and the refresh of all results, against plain recomputations of the written tables."""

from __future__ import annotations

from transitreach.plans import access, jobs
from transitreach.sources.tables import Tables


def test_commute_flows_between_landings(spark, odd):
    study = access.Study(spark, odd)
    near = access.tract_landing_pairs(study).select("tract", "landing_id").toPandas()
    flows = study.t.od_blocks.select("h_geocode", "w_geocode", "s000").toPandas()
    flows["home"], flows["work"] = flows.h_geocode.str[:11], flows.w_geocode.str[:11]
    joined = flows.merge(near, left_on="home", right_on="tract").merge(near, left_on="work", right_on="tract", suffixes=("_home", "_work"))
    expected = joined.groupby(["landing_id_home", "landing_id_work"]).s000.sum().astype(int).to_dict()
    got = {(r.home_landing_id, r.work_landing_id): r.jobs for r in access.landing_commute_flows(study).collect()}
    assert got == expected and got


def test_refresh_reports_what_it_wrote_and_replaces_it(spark, smallest, tmp_path):
    out = str(tmp_path / "study")
    first = {r.result: (r.rows, r.control_total) for r in jobs.study_refresh_job(spark, smallest, out).collect()}
    assert len(first) == 12 and first["stop_totals"][1] == first["stop_period_rates"][1] > 0
    assert first["station_totals"][1] == first["station_period_rates"][1]
    ranking = spark.read.parquet(f"{out}/landing_ranking")
    assert first["landing_ranking"][0] == ranking.count() == first["landing_summary"][0]
    assert Tables(spark, smallest).ferry_boardings.select("stop").distinct().count() == first["stop_totals"][0]
    again = {r.result: (r.rows, r.control_total) for r in jobs.study_refresh_job(spark, smallest, out).collect()}
    assert {k: v[0] for k, v in again.items()} == {k: v[0] for k, v in first.items()}


def test_street_islands_against_a_plain_search(spark, odd, tmp_path):
    tables = Tables(spark, odd)
    neighbours: dict[int, set[int]] = {r.node_id: set() for r in tables.walk_nodes.collect()}
    for e in tables.walk_edges.collect():
        for a, b in ((e.src, e.dst), (e.dst, e.src)):
            neighbours.setdefault(a, set()).update({b} if e.walk_seconds is not None else ())
    neighbours.pop(None, None)
    island: dict[int, int] = {}
    for start in sorted(neighbours):
        open_ = [start]
        while open_:
            node = open_.pop()
            if node is not None and node not in island:
                island[node] = start
                open_ += neighbours[node]
    starts = [r.node_id for r in access.landing_start_nodes(spark, odd).collect()]
    expected = {(i, list(island.values()).count(i), sum(island[n] == i for n in starts)) for i in set(island.values())}
    assert {tuple(r) for r in jobs.street_islands_job(spark, odd, str(tmp_path)).collect()} == expected
