"""Raw exports, yearly changes and expected values on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitreach.operators import ridership as R
from transitreach.sources import exports
from transitreach.sources.exports import load_export


def test_export_with_clashing_headings_and_odd_lines(spark, tmp_path):
    # A made-up export: quotes, a line break, blanks, a clashing heading, a short line, text for a number.
    source = tmp_path / "exports"
    source.mkdir()
    (source / "a.csv").write_text('Stop Name,stop_name,Riders,Note\n'
                                  '" Pier ""A"", north\nside",x,007.5,ok\n'
                                  '007,NA,NA,  \n'
                                  'short line\n'
                                  'Pier B,y,many,ok\n', newline="")
    (source / "b.csv").write_text('Stop Name,stop_name,Riders,Note\n"",z,2,é\n', newline="")
    schema = T.StructType().add("stop_name", "string").add("stop_name_2", "string").add("riders", "double")
    out = str(tmp_path / "out")
    got = {tuple(r) for r in load_export(spark, str(source), schema, out).collect()}
    assert got == {(' Pier "A", north\nside', "x", 7.5), ("007", None, None), (None, "z", 2.0)}
    aside = spark.read.parquet(f"{out}/set_aside")
    assert {r.stop_name for r in aside.collect()} == {"short line", "Pier B"}


def test_only_files_with_unfit_rows_are_read_again(spark, tmp_path, monkeypatch):
    # Made-up exports: "b b" repeats a row and has text for a number; the last has headings only.
    source = tmp_path / "exports"
    source.mkdir()
    for name, lines in {"a": "Pier A,1\n,\n", "b b": "Pier B,2\nPier B,2\nPier C,many\nNA,NA\n", "c": "Pier D,3\n", "e": ""}.items():
        (source / f"{name}.csv").write_text(f"Stop,Riders\n{lines}", newline="")
    schema = T.StructType().add("stop", "string").add("riders", "double")
    plans, write_table = [], exports.write_table

    def write(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write_table(df, path)

    monkeypatch.setattr(exports, "write_table", write)
    loaded = load_export(spark, str(source), schema, str(tmp_path / "out"))
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(
        [("Pier A", 1.0), (None, None), ("Pier B", 2.0), ("Pier B", 2.0), (None, None), ("Pier D", 3.0)], key=str)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "set_aside")).collect()] == [("Pier C", "many", None)]
    assert [name for name in ("a.csv", "b%20b.csv", "c.csv", "e.csv") if name in plans[-1]] == ["b%20b.csv"]

    load_export(spark, str(source / "a.csv"), schema, str(tmp_path / "clean"))
    assert plans[-1].startswith("LocalRelation <empty>")
    assert spark.read.parquet(str(tmp_path / "clean" / "set_aside")).columns == ["stop", "riders", "_malformed"]


def test_large_export_is_read_in_parts(spark, tmp_path):
    # Made-up exports: one of plain lines, one with a line break in every name.
    source = tmp_path / "exports"
    source.mkdir()
    (source / "plain one.csv").write_text("Stop,Riders\r\n" + "".join(f'"Pier ""{i}"", x",{i}\r\n' for i in range(4000)), newline="")
    (source / "broken.csv").write_text("Stop,Riders\n" + "".join(f'"Pier\n{i}",{i}\n' for i in range(4000)), newline="")
    schema = T.StructType().add("stop", "string").add("riders", "long")
    sizes = {"spark.sql.files.maxPartitionBytes": "20k", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        loaded = load_export(spark, str(source), schema, str(tmp_path / "out"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got = sorted(tuple(r) for r in loaded.collect())
    assert got == sorted([(f'Pier "{i}", x', i) for i in range(4000)] + [(f"Pier\n{i}", i) for i in range(4000)])
    parts = loaded.filter("stop like '%x'").select(F.input_file_name()).distinct().count()
    assert parts > 2 and spark.read.parquet(str(tmp_path / "out" / "set_aside")).isEmpty()


def test_yearly_change_skips_gaps_and_empty_years(spark):
    rows = spark.createDataFrame(
        [(1, "2020-05-01", 10, "Commute"), (1, "2021-05-01", 10, "Commute"), (1, "2021-05-01", 5, "Non-commute"),
         (1, "2023-05-01", 9, "Commute"), (2, "2020-01-01", None, "Commute"), (2, "2021-01-01", 3, "Non-commute")],
        "complex_id long, date string, riders long, commute_type string").withColumn("date", F.to_date("date"))
    got = {(r.complex_id, r.year): (r.riders, r.commute_riders, r.change, r.commute_change) for r in R.by_year(rows).collect()}
    assert got == {(1, 2020): (10, 10, None, None), (1, 2021): (15, 10, 0.5, 0.0), (1, 2023): (9, 9, None, None),
                   (2, 2020): (0, 0, None, None), (2, 2021): (3, 0, None, None)}


def test_expected_values_are_the_least_squares_fit(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 90_000, 40)
    b = rng.integers(0, 500, 40)
    y = 3 * a - 40 * b + rng.integers(0, 9_000, 40)
    # The third cause depends on the other two, so weights are not unique, but the fit is.
    rows = spark.createDataFrame([tuple(map(int, r)) for r in zip(a, b, a + 2 * b, y)], "a long, b long, c long, y long")
    got = R.with_expected(rows, "y", ["a", "b", "c"]).orderBy("a", "b").collect()
    design = np.stack([np.ones(40), a, b], 1)
    fit = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    order = np.lexsort((b, a))
    assert np.allclose([r.expected for r in got], fit[order], rtol=1e-9, atol=1e-5)
    assert abs(sum(r.excess for r in got)) < 1e-3


def test_expected_values_of_few_rows(spark):
    one = spark.createDataFrame([(5, 7)], "a long, y long")
    assert [(r.expected, r.excess) for r in R.with_expected(one, "y", ["a"]).collect()] == [(7.0, 0.0)]
    assert R.with_expected(one.filter("a < 0"), "y", ["a"]).collect() == []
