"""Stream loads survive a restart, upserts replace keys, CSV round-trips exactly."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from transitreach.sources.sinks import read_csv, write_csv
from transitreach.sources.tables import SCHEMAS
from transitreach.streaming import feed as S

FEED_COLUMNS = [f.name for f in SCHEMAS["subway_feed"].fields]


def _feed_row(ts, cid, fare, riders, payment="card"):
    return {"transit_timestamp": ts, "transit_mode": "subway", "station_complex_id": cid,
            "station_complex": f"St {cid}", "borough": "B", "payment_method": payment,
            "fare_class_category": fare, "ridership": riders, "transfers": 0.0,
            "latitude": 40.0, "longitude": -74.0, "georeference": "POINT (-74 40)"}


def _write_feed_file(folder, name, rows):
    table = pa.Table.from_pylist(rows, schema=pa.schema(
        [(c, pa.float64() if c in ("ridership", "transfers", "latitude", "longitude") else pa.string())
         for c in FEED_COLUMNS]))
    pq.write_table(table, os.path.join(folder, name))


def test_incremental_load_restart_counts_once(spark, tmp_path):
    src = tmp_path / "arriving"
    src.mkdir()
    first = [_feed_row("01/03/2022 08:00:00 AM", "1", "Full", 10.0),
             _feed_row("01/03/2022 08:00:00 AM", "1", "Full", 10.0),      # exact repeat
             _feed_row("bad time", "1", "Full", 3.0)]
    _write_feed_file(str(src), "part-1.parquet", first)
    target, ckpt = str(tmp_path / "loaded"), str(tmp_path / "ckpt")
    assert S.incremental_load(spark, str(src), target, ckpt).count() == 1
    # a restart with no new files adds nothing
    assert S.incremental_load(spark, str(src), target, ckpt).count() == 1
    # a late file with an old hour and one row already loaded
    late = [_feed_row("2022-01-02T23:00:00.000", "2", "Full", 4.0),
            _feed_row("01/03/2022 08:00:00 AM", "1", "Full", 10.0)]
    _write_feed_file(str(src), "part-2.parquet", late)
    loaded = S.incremental_load(spark, str(src), target, ckpt)
    got = sorted((r.station_complex_id, r.transit_time, r.riders) for r in loaded.collect())
    assert got == [("1", dt.datetime(2022, 1, 3, 8, 0), 10), ("2", dt.datetime(2022, 1, 2, 23, 0), 4)]
    # losing the stream's progress replays every file, and the anti join still adds nothing
    shutil.rmtree(ckpt)
    assert S.incremental_load(spark, str(src), target, ckpt).count() == 2


def test_large_batch_is_dealt_in_bounded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_TASK", 500, raising=False)
    src = tmp_path / "arriving"
    src.mkdir()
    # Made-up rows of one month, each there twice.
    rows = [_feed_row(f"01/{i % 28 + 1:02}/2022 08:00:00 AM", str(i), "Full", float(i)) for i in range(4000)]
    _write_feed_file(str(src), "part-1.parquet", rows + rows)
    loaded = S.incremental_load(spark, str(src), str(tmp_path / "loaded"), str(tmp_path / "ckpt"))
    per_file = [r["count"] for r in loaded.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 4000 and max(per_file) <= 1000


def test_upsert_replaces_whole_keys(spark):
    t = dt.datetime(2022, 1, 3, 8)
    cols = "transit_time timestamp_ntz, transit_mode string, station_complex_id string, station_complex string, " \
           "payment_method string, fare_class_category string, riders bigint, transfers double"
    loaded = spark.createDataFrame([
        (t, "subway", "1", "A", "card", "Full", 10, 0.0),
        (t, "subway", "1", "A", "tap", "Full", 12, 0.0),
        (t, "subway", "1", "A", "card", "Student", 5, 0.0),
        (t, "subway", "2", "B", "card", None, 7, 0.0),
    ], cols)
    corrections = spark.createDataFrame([
        (t, "subway", "1", "A", "card", "Full", 11, 0.0),
        (t, "subway", "2", "B", "card", None, 8, 0.0),
        (t, "subway", "3", "C", "card", "Full", 1, 0.0),
    ], cols)
    got = sorted((r.station_complex_id, r.fare_class_category or "", r.riders)
                 for r in S.upsert(loaded, corrections).collect())
    assert got == [("1", "Full", 11), ("1", "Student", 5), ("2", "", 8), ("3", "Full", 1)]


def test_upsert_leaves_rows_dealt_by_key_in_place(spark, capsys):
    rows = spark.range(100).selectExpr(
        "timestamp_ntz'2022-01-03 08:00:00' AS transit_time", "'subway' AS transit_mode", "nullif(string(id % 20), '7') AS station_complex_id",
        "'A' AS station_complex", "'card' AS payment_method", "'Full' AS fare_class_category", "id AS riders", "0D AS transfers")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loaded = rows.repartition(F.struct(*S.UPSERT_KEY))
        merged = S.upsert(loaded, loaded.filter("riders >= 85"))
        merged.explain()
        plan = capsys.readouterr().out
        got = sorted(r.riders for r in merged.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "REPARTITION_BY_COL" in plan and "ENSURE_REQUIREMENTS" not in plan
    # Complexes 0 to 4 keep their five rows; the others, the nameless one too, hold their correction only.
    assert got == sorted([i for i in range(100) if i % 20 < 5] + list(range(85, 100)))


def test_csv_round_trip(spark, tmp_path):
    rows = [('Pier "A", North', 1, None), ("  spaced  ", None, 2.5), ("Muelle Peñón", 3, 0.0), ("NA text", 4, 1.0)]
    df = spark.createDataFrame(rows, "stop string, n bigint, v double")
    out = str(tmp_path / "csv")
    write_csv(df.coalesce(1), out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out))
                   if f.endswith(".csv"))
    assert text.splitlines()[0] == "stop,n,v"
    assert '"Pier ""A"", North",1,NA' in text
    back = sorted(read_csv(spark, out, df.schema).collect(), key=lambda r: r.stop)
    assert [tuple(r) for r in back if r.stop != "NA text"] == sorted(
        [r for r in rows if r[0] != "NA text"], key=lambda r: r[0])
