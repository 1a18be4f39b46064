"""Data-quality reports over the raw ridership tables.

Exact-repeat counts need a distinct over all columns, which is one shuffle of
the table; everything else is computed from that distinct set, weighted by
its copy count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import sum_or_zero
from ..functions.timeparse import us_date
from .classify import blanks_as_null, feed_ingest


def _distinct_with_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def _hashes_differ(rows: DataFrame, *groups: list[str]) -> bool:
    """Whether different values of each group of columns have different hashes in ``rows``."""
    counts = rows.agg(*[F.count_distinct(made(*columns)) for columns in groups for made in (F.struct, F.xxhash64)]).first()
    return counts[::2] == counts[1::2]


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per feed month: rows, unparseable times, null ridership, exact repeats, conflicting keys.

    Repeats are rows of the typed feed that equal another one in every column. The typed rows are
    dealt out once by the key (time, complex, fare class); both the repeats and the conflicts within
    a key are found there, and only sums per month move again. Texts that describe many rows are
    dealt out as their hashes, once a look at the distinct ones has shown that no two share a hash.
    """
    place = ["station_complex_id", "fare_class_category"]
    texts = [*place, "transit_mode", "station_complex", "payment_method"]
    # complex_num and time_ok follow from the other columns.
    typed = feed_ingest(feed).drop("complex_num", "time_ok")
    if _hashes_differ(feed.select(*texts).distinct(), place, texts):
        typed = typed.withColumns({"place": F.xxhash64(*place), "texts": F.xxhash64(*texts)}).drop(*texts)
        place = ["place"]
    key = ["transit_time", *place]
    distinct = _distinct_with_copies(typed.repartition(*key))
    null = F.col("riders").isNull()
    keyed = distinct.groupBy(*key).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("kinds"), F.sum(F.when(null, F.col("copies"))).alias("null_riders"),
        ((F.min("riders") != F.max("riders")) | (F.bool_or(null) & F.bool_or(~null))).alias("conflict"))
    return keyed.groupBy(F.trunc(F.to_date("transit_time"), "month").alias("month")).agg(
        F.sum("rows").alias("rows"), sum_or_zero(F.when(F.col("transit_time").isNull(), F.col("rows"))).alias("bad_time"),
        sum_or_zero(F.col("null_riders")).alias("null_riders"), F.sum(F.col("rows") - F.col("kinds")).alias("repeats"),
        F.count_if("conflict").alias("conflicting_keys"))


def ferry_quality_report(boardings: DataFrame) -> DataFrame:
    """Per stop text: rows, unusable dates, bad hours, null boardings, repeats, day-type mismatches."""
    copies = _distinct_with_copies(blanks_as_null(boardings))
    parsed = us_date(F.col("date"))
    typed = copies.withColumns({
        "parsed_date": parsed,
        "date_ok": parsed.isNotNull(),
        "hour_ok": F.coalesce(F.col("hour").between(0, 23), F.lit(False)),
    })
    expected = F.when(F.dayofweek("parsed_date").isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    mismatch = F.col("parsed_date").isNotNull() & ~F.coalesce(F.col("type_day") == expected, F.lit(False))
    c = F.col("copies")
    return typed.groupBy("stop").agg(
        F.sum(c).cast("long").alias("rows"),
        sum_or_zero(F.when(~F.col("date_ok"), c)).alias("bad_date"),
        sum_or_zero(F.when(~F.col("hour_ok"), c)).alias("bad_hour"),
        sum_or_zero(F.when(F.col("boardings").isNull(), c)).alias("null_boardings"),
        (F.sum(c) - F.count(F.lit(1))).cast("long").alias("repeats"),
        sum_or_zero(F.when(mismatch, c)).alias("day_type_mismatch"),
    )


def unmatched_feed_complexes(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Feed complex ids that no station holds (or that are not numbers), with rows and ridership.

    The feed is first reduced to one row per complex id (partial aggregation
    absorbs the hot central complex), so the anti join works on a table the
    size of the complex list.
    """
    per_id = feed.groupBy("station_complex_id").agg(
        F.count(F.lit(1)).alias("rows"),
        sum_or_zero(F.col("ridership").try_cast("bigint")).alias("riders"))
    num = F.col("station_complex_id").try_cast("double")
    per_id = per_id.withColumn("id_num", F.when(num == F.floor(num), num.try_cast("bigint")))
    ids = stations.select(F.round("complex_id").cast("bigint").alias("id_num")).distinct()
    return per_id.join(ids, "id_num", "left_anti").select("station_complex_id", "rows", "riders")
