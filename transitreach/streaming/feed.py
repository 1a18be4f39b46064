"""Structured Streaming jobs over the hourly subway feed.

* :func:`incremental_load` appends the distinct typed rows of newly arrived
  feed files to a month-partitioned table. Progress lives in the stream's
  checkpoint, and every micro-batch is compared with the months it
  touches, so a batch replayed after a crash adds nothing twice.
  Late rows are accepted whatever their time: no watermark drops them.
* :func:`running_complex_totals` keeps five-way ridership totals per complex
  in the stream's state store and rewrites the (small) totals table after
  every batch, so a restart resumes from the last committed state.
* :func:`upsert` replaces the counts of given (hour, complex, fare class)
  keys in a loaded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import sum_or_zero, sum_when
from ..functions import periods as P
from ..operators.classify import feed_ingest, subway_classified
from ..sources.tables import SCHEMAS

LOADED_COLUMNS = ["transit_time", "transit_mode", "station_complex_id", "station_complex", "payment_method",
                  "fare_class_category", "riders", "transfers"]
LOADED_SCHEMA = ("transit_time timestamp_ntz, transit_mode string, station_complex_id string, station_complex string, "
                 "payment_method string, fare_class_category string, riders bigint, transfers double, month date")
UPSERT_KEY = ["transit_time", "station_complex_id", "fare_class_category"]
ROWS_PER_TASK = 1_000_000


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files under ``source`` (a folder or a glob) as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["subway_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.trunc(F.to_date("transit_time"), "month"))


def typed_rows(feed: DataFrame) -> DataFrame:
    """Typed feed rows with a usable time. Repeats go batch by batch, so the stream keeps no state."""
    return _with_month(feed_ingest(feed).filter(F.col("time_ok")).select(*LOADED_COLUMNS))


def append_new_rows(batch: DataFrame, target: str) -> None:
    """Append the rows of ``batch`` not yet in ``target`` (month-partitioned Parquet).

    Only the months present in the batch are read back, by partition
    pruning. Re-running the same batch leaves the table unchanged. Rows are
    dealt by time, complex and fare class, about ``ROWS_PER_TASK`` to a task,
    so repeats meet in one task and a task's memory doesn't grow with the batch.
    """
    months = {r["month"]: r["count"] for r in batch.groupBy("month").count().collect()}
    if not months:
        return
    rows, n = batch.select(*LOADED_COLUMNS, F.lit(False).alias("_loaded")), sum(months.values())
    try:
        existing = batch.sparkSession.read.schema(LOADED_SCHEMA).parquet(target).filter(F.col("month").isin(list(months)))
        rows, n = rows.unionByName(existing.select(*LOADED_COLUMNS, F.lit(True).alias("_loaded"))), n + existing.count()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    dealt = rows.repartitionByRange(n // ROWS_PER_TASK + 1, *UPSERT_KEY)
    fresh = dealt.groupBy(*LOADED_COLUMNS).agg(F.bool_or("_loaded").alias("_loaded")).filter(~F.col("_loaded"))
    _with_month(fresh.drop("_loaded")).write.mode("append").partitionBy("month").parquet(target)


def incremental_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every feed file not yet seen into ``target`` and return the loaded table.

    Runs until the files present at start are consumed (``availableNow``);
    calling it again later picks up only new files.
    """
    rows = typed_rows(feed_stream(spark, source, max_files_per_trigger))
    q = (rows.writeStream.foreachBatch(lambda df, _id: append_new_rows(df, target))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    # A feed without usable rows still leaves a table, with no rows in it.
    spark.createDataFrame([], LOADED_SCHEMA).write.mode("append").partitionBy("month").parquet(target)
    return read_loaded(spark, target)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The loaded table, read by its declared schema."""
    return spark.read.schema(LOADED_SCHEMA).parquet(target).select(*LOADED_COLUMNS)


def complex_totals(rows: DataFrame) -> DataFrame:
    """Five-way ridership totals per complex id and name of classified subway rows."""
    v = F.col("riders")
    return rows.groupBy(F.col("complex_id").alias("station_complex_id"), "station_complex").agg(
        sum_or_zero(v).alias("total_ridership"),
        sum_when(F.col("commute_type") == P.COMMUTE, v).alias("commute_ridership"),
        sum_when(F.col("commute_type") == P.NON_COMMUTE, v).alias("noncommute_ridership"),
        sum_when(~F.col("is_weekend"), v).alias("weekday_ridership"),
        sum_when(F.col("is_weekend"), v).alias("weekend_ridership"))


def running_complex_totals(spark: SparkSession, source: str, target: str, checkpoint: str, year: int = 2022,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into running per-complex totals; return the totals table.

    The aggregation state (one row per complex and name) lives in the
    checkpoint's state store; each batch rewrites the totals table in full,
    which is idempotent if a batch is replayed.
    """
    totals = complex_totals(subway_classified(feed_stream(spark, source, max_files_per_trigger), year))

    def publish(df: DataFrame, _id: int) -> None:
        df.write.mode("overwrite").parquet(target)

    q = (totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(target)


def upsert(loaded: DataFrame, corrections: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Replace every loaded row of a corrected key by the correction rows of that key.

    Keys are compared null-safely; loaded rows of other keys are untouched
    and corrections of new keys are inserted.
    """
    corr = corrections.select(*LOADED_COLUMNS)
    # As one struct, keys with nulls are equal, and rows already dealt by it stay where they are.
    whole_key = F.struct(*(key or UPSERT_KEY))
    corrected = corr.select(whole_key.alias("_key")).distinct().withColumn("_corrected", F.lit(True))
    kept = loaded.join(corrected, whole_key == F.col("_key"), "left").filter(F.col("_corrected").isNull())
    return kept.select(*LOADED_COLUMNS).unionByName(corr)
