"""Ridership aggregates: per-stop totals, band rates, per-stop means and
mode comparisons.

Every aggregate is a Spark hash aggregate with a partial (map-side) stage, so
a hot stop or complex is pre-summed inside each task before the shuffle and
never lands whole in one task. The functions accept either classified rows or
the compact :func:`ridership_cells` table: sums of sums are sums, so a job
that publishes many aggregates can scan and shuffle the fact table once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import periods as P
from ..functions.numeric import format_count, ratio, sum_or_zero, sum_when

CELL_KEYS = ("time_period", "period_hrs", "is_weekend", "commute_type")


def ridership_cells(classified: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Pre-aggregate to stop x band x weekend x commute class (at most ten rows per stop).

    ``value`` keeps its name and is null only where every input value was
    null; ``rows`` counts input rows.
    """
    return classified.groupBy(*keys, *CELL_KEYS).agg(
        F.sum(value).alias(value), F.count(F.lit(1)).alias("rows"))


def five_way_totals(df: DataFrame, keys: list[str], value: str, suffix: str) -> DataFrame:
    """Total, commute, non-commute, weekday and weekend sums per key.

    Null values add nothing and a sum over no values is 0, so per key
    total = commute + noncommute = weekday + weekend.
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(
        sum_or_zero(v).alias(f"total_{suffix}"),
        sum_when(F.col("commute_type") == P.COMMUTE, v).alias(f"commute_{suffix}"),
        sum_when(F.col("commute_type") == P.NON_COMMUTE, v).alias(f"noncommute_{suffix}"),
        sum_when(~F.col("is_weekend"), v).alias(f"weekday_{suffix}"),
        sum_when(F.col("is_weekend"), v).alias(f"weekend_{suffix}"),
    )


def period_rates(df: DataFrame, keys: list[str], value: str, sum_name: str, rate_name: str) -> DataFrame:
    """Sum per key and band (only combinations present) and that sum per band hour.

    The rate is the period's total divided by the band length: an annual sum
    per band hour, not a daily mean.
    """
    agg = df.groupBy(*keys, "time_period", "period_hrs").agg(sum_or_zero(F.col(value)).alias(sum_name))
    return agg.withColumn(rate_name, ratio(F.col(sum_name), F.col("period_hrs")))


def hourly_wide(rates: DataFrame, key: str, rate_col: str, bands=P.DEFAULT_BANDS) -> DataFrame:
    """One row per key, one ``hourly_<band>`` column per band (null when absent).

    Written as conditional aggregation over known labels rather than a pivot
    that would first need a job to discover them.
    """
    labels = sorted(P.period_order(bands), key=lambda s: s.lower())
    cols = [F.max(F.when(F.col("time_period") == lab, F.col(rate_col))).alias(
        "hourly_" + lab.lower().replace(" ", "_").replace("-", "_")) for lab in labels]
    return rates.groupBy(key).agg(*cols)


def mean_per_stop(df: DataFrame, stop_key: str, class_col: str, value: str) -> DataFrame:
    """Mean of per-stop sums in each class, over stops that have rows in that class.

    A stop whose values are all null sums to 0 and still counts; absent
    stop/class cells are not filled with zeros.
    """
    per_stop = df.groupBy(stop_key, class_col).agg(sum_or_zero(F.col(value)).alias("stop_sum"))
    return per_stop.groupBy(class_col).agg(
        F.count(F.lit(1)).alias("stops"), F.avg("stop_sum").alias("avg_ridership"))


def mode_means(ferry: DataFrame, subway: DataFrame, class_col: str) -> DataFrame:
    """Stack ferry and subway per-stop means with a mode label."""
    f = mean_per_stop(ferry, "stop", class_col, "boardings").withColumn("mode", F.lit("Ferry"))
    s = mean_per_stop(subway, "complex_id", class_col, "riders").withColumn("mode", F.lit("Subway"))
    return f.unionByName(s).select("mode", class_col, "stops", "avg_ridership")


def side_by_side(ferry: DataFrame, subway: DataFrame, class_col: str, hours_fn) -> DataFrame:
    """Ferry and subway per-stop means for every class present in the ferry data.

    The subway mean is null where the subway lacks that class. The two means
    are unpivoted to ``(mode, avg_ridership)`` rows (nulls kept) and divided
    by the class length in hours.
    """
    f = mean_per_stop(ferry, "stop", class_col, "boardings").select(
        class_col, F.col("avg_ridership").alias("avg_ferry"))
    s = mean_per_stop(subway, "complex_id", class_col, "riders").select(
        class_col, F.col("avg_ridership").alias("avg_subway"))
    wide = f.join(s, on=class_col, how="left")
    long = wide.unpivot([class_col], ["avg_ferry", "avg_subway"], "mode", "avg_ridership")
    return long.withColumn("hrs", hours_fn(F.col(class_col))).withColumn(
        "avg_hourly_ridership", ratio(F.col("avg_ridership"), F.col("hrs"))).select(
        class_col, "mode", "avg_ridership", "hrs", "avg_hourly_ridership")


def period_comparison(ferry: DataFrame, subway: DataFrame, bands=P.DEFAULT_BANDS) -> DataFrame:
    return side_by_side(ferry, subway, "time_period", lambda c: P.period_hours(c, bands))


def commute_comparison(ferry: DataFrame, subway: DataFrame, bands=P.DEFAULT_BANDS) -> DataFrame:
    return side_by_side(ferry, subway, "commute_type", lambda c: P.commute_hours(c, bands))


def comparison_series(comparison: DataFrame, bands=P.DEFAULT_BANDS) -> DataFrame:
    """Chart-ready rows: readable mode names, band order and a formatted label."""
    mode = F.when(F.col("mode") == "avg_ferry", "Ferry").when(
        F.col("mode") == "avg_subway", "Subway").otherwise(F.col("mode"))
    return comparison.select(
        "time_period",
        P.period_rank(F.col("time_period"), bands).alias("period_order"),
        mode.alias("mode"),
        "avg_hourly_ridership",
        format_count(F.col("avg_hourly_ridership")).alias("label"),
    ).orderBy("period_order", "mode")


def landing_profile(ferry_rows: DataFrame, catchments: DataFrame) -> DataFrame:
    """Ridership of every ferry stop beside the census totals of its catchment.

    A stop with several catchments has a row for each, one without has nulls there. Shares and
    ratios are null where their divisor is 0 or missing; the busier peak counts if only one is known.
    """
    cells = ridership_cells(ferry_rows, ["stop"], "boardings")
    totals = five_way_totals(cells, ["stop"], "boardings", "boardings")
    wide = hourly_wide(period_rates(cells, ["stop"], "boardings", "boardings", "avg_hourly_boardings"), "stop", "avg_hourly_boardings")
    catch = catchments.select("stop", F.col("residents").alias("residents_15m"), F.col("workers").alias("workers_15m"),
                              F.col("population").alias("population_15m"), "hh_income")
    return totals.join(wide, "stop", "left").join(catch, "stop", "left").select(
        "stop", "total_boardings", "commute_boardings", "noncommute_boardings", "weekday_boardings",
        "weekend_boardings", "hourly_am_peak", "hourly_evening", "hourly_midday", "hourly_overnight",
        "hourly_pm_peak", "residents_15m", "workers_15m", "population_15m", "hh_income",
        ratio(F.col("commute_boardings"), F.col("total_boardings")).alias("commute_share"),
        ratio(F.col("weekend_boardings"), F.col("total_boardings")).alias("weekend_share"),
        F.greatest("hourly_am_peak", "hourly_pm_peak").alias("peak_hourly"),
        F.col("hourly_midday").alias("midday_hourly"),
        ratio(F.col("hourly_am_peak"), F.col("hourly_pm_peak")).alias("am_to_pm_ratio"))


def system_by_period(df: DataFrame, value: str, mode: str) -> DataFrame:
    agg = df.groupBy("time_period", "period_hrs").agg(sum_or_zero(F.col(value)).alias("total"))
    return agg.select(F.lit(mode).alias("mode"), "time_period", "period_hrs", "total",
                      ratio(F.col("total"), F.col("period_hrs")).alias("avg_hourly_ridership"))


def system_by_weektype(df: DataFrame, value: str, mode: str) -> DataFrame:
    agg = df.groupBy("is_weekend").agg(sum_or_zero(F.col(value)).alias("total"))
    return agg.select(F.lit(mode).alias("mode"), "is_weekend", "total")


def grand_total(df: DataFrame, value: str, mode: str) -> DataFrame:
    """Exactly one row: the mode label and the sum of ``value`` (0 over no rows)."""
    return df.agg(sum_or_zero(F.col(value)).alias("total")).select(
        F.lit(mode).alias("mode"), "total")


def monthly(df: DataFrame, stop_col, value: str, mode: str) -> DataFrame:
    rows = df.filter(F.col("month").isNotNull()).select(
        stop_col.alias("stop"), "month", F.col(value).alias("v"))
    return rows.groupBy("stop", "month").agg(
        sum_or_zero(F.col("v")).alias("riders"), F.count(F.lit(1)).alias("rows")).select(
        F.lit(mode).alias("mode"), "stop", "month", "riders", "rows")


def by_weekday(df: DataFrame, date_col: str, value: str, mode: str) -> DataFrame:
    agg = df.groupBy("weekday").agg(
        sum_or_zero(F.col(value)).alias("riders"),
        F.count_distinct(F.col(date_col)).alias("days"))
    return agg.select(F.lit(mode).alias("mode"), "weekday", "riders", "days")


def hourly_profile(df: DataFrame, stop_col, date_col: str, value: str, mode: str) -> DataFrame:
    """Riders per stop and hour of day, the days with rows, and the mean per such day.

    Rows without a date or with an hour outside 0-23 are left out. The
    distinct-day count is pre-aggregated per (stop, hour, date) in each task,
    so a hot stop reaches the shuffle as one row per task and day.
    """
    rows = df.filter(F.col(date_col).isNotNull() & F.col("hour").between(0, 23)).select(
        stop_col.alias("stop"), "hour", F.col(date_col).alias("d"), F.col(value).alias("v"))
    per_day = rows.groupBy("stop", "hour", "d").agg(F.sum("v").alias("v"))
    agg = per_day.groupBy("stop", "hour").agg(
        sum_or_zero(F.col("v")).alias("riders"), F.count(F.lit(1)).alias("days"))
    return agg.select(F.lit(mode).alias("mode"), "stop", F.col("hour").cast("int").alias("hour"), "riders", "days",
                      ratio(F.col("riders"), F.col("days")).alias("mean_per_day"))


def by_year(subway: DataFrame) -> DataFrame:
    """Riders and commuters per complex and calendar year, with the change from the year before.

    A year that follows a gap, or a year without riders, has no change.
    """
    v = F.col("riders")
    years = subway.groupBy("complex_id", F.year("date").alias("year")).agg(
        sum_or_zero(v).alias("riders"), sum_when(F.col("commute_type") == P.COMMUTE, v).alias("commute_riders"))
    before = Window.partitionBy("complex_id").orderBy("year").rangeBetween(-1, -1)
    for name, change in (("riders", "change"), ("commute_riders", "commute_change")):
        years = years.withColumn(change, ratio(F.col(name) - F.max(name).over(before), F.max(name).over(before)))
    return years


def by_day(subway: DataFrame, weeks: int = 4) -> DataFrame:
    """Riders per complex and date beside the median of the same weekday in the weeks around it.

    Dates without a row count as 0 riders between a complex's first and last date. Beyond these nothing is compared.
    """
    known = subway.groupBy("complex_id", "date").agg(sum_or_zero(F.col("riders")).alias("riders"))
    dates = known.groupBy("complex_id").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    by_date = Window.partitionBy("complex_id").orderBy("date")
    around = F.array_sort(F.array_compact(F.array(*[F.lag("riders", 7 * n).over(by_date) for n in range(-weeks, weeks + 1) if n])))
    middle = (F.get("around", F.floor((F.size("around") - 1) / 2).cast("int")) + F.get("around", F.floor(F.size("around") / 2).cast("int"))) / 2
    return (dates.join(known, ["complex_id", "date"], "left").withColumn("riders", F.coalesce("riders", F.lit(0)).cast("long"))
            .withColumn("around", around).withColumn("usual", F.when(F.size("around") > 0, middle))
            .select("complex_id", "date", "riders", "usual", ratio(F.col("riders") - F.col("usual"), F.col("usual")).alias("change")))


def monthly_forecast(subway: DataFrame, year: int) -> DataFrame:
    """Riders of every month of a year as forecast from the years before, beside those that came.

    The forecast is the complex's mean month of the year before (since its first month, if it is newer),
    moved by half of how far this month usually is from its year's mean. Half, because few years tell
    little about one month. A complex without riders in the year before is taken to be closed.
    """
    months = subway.groupBy("complex_id", F.trunc("date", "month").alias("month")).agg(sum_or_zero(F.col("riders")).alias("riders"))
    start = F.lit(f"{year}-01-01").cast("date")
    past = months.filter(F.col("month") < start)
    of_year = F.avg("riders").over(Window.partitionBy("complex_id", F.year("month")))
    season = past.withColumn("part", ratio(F.col("riders"), of_year)).groupBy("complex_id", F.month("month").alias("n")).agg(F.avg("part").alias("part"))
    level = past.groupBy("complex_id").agg((sum_or_zero(F.when(F.year("month") == year - 1, F.col("riders")))
                                            / F.least(F.lit(12), F.months_between(start, F.min("month")))).alias("level"))
    came = months.select("complex_id", "month", F.col("riders").alias("actual"))
    return (level.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("n")).join(season, ["complex_id", "n"], "left")
            .withColumn("month", F.make_date(F.lit(year), "n", F.lit(1))).join(came, ["complex_id", "month"], "left")
            .select("complex_id", "month", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
                    F.greatest(F.col("level") * (1 + F.coalesce("part", F.lit(1.0))) / 2, F.lit(0.0)).alias("forecast")))


def with_expected(df: DataFrame, value: str, causes: list[str]) -> DataFrame:
    """Add ``expected``, the least-squares fit of ``value`` on ``causes`` with an intercept, and ``excess`` over it.

    Rows must hold no nulls in these columns. One aggregate gathers means and covariances, whose
    number depends on the causes alone; causes that depend on each other still give the one fit.
    """
    names = [*causes, value]
    stats = df.agg(*[F.avg(n).alias(f"mean_{n}") for n in names],
                   *[F.covar_pop(a, b).alias(f"{a}:{b}") for a in causes for b in names]).first()
    spread = np.array([[stats[f"{a}:{b}"] or 0.0 for b in names] for a in causes])
    scale = np.sqrt(np.diag(spread))
    scale[scale == 0] = 1.0
    weights = np.linalg.pinv(spread[:, :-1] / np.outer(scale, scale), rcond=1e-10) @ (spread[:, -1] / scale) / scale
    expected = F.lit(stats[f"mean_{value}"])
    for name, weight in zip(causes, weights.tolist()):
        expected = expected + F.lit(weight) * (F.col(name) - F.lit(stats[f"mean_{name}"]))
    return df.withColumn("expected", expected.cast("double")).withColumn("excess", F.col(value) - F.col("expected"))


def transfer_share(subway: DataFrame) -> DataFrame:
    """Transfers per rider of each complex and band of the day; rows that lack either count are left out."""
    counted = subway.withColumn("transfers", F.col("transfers").try_cast("bigint")).dropna(subset=["riders", "transfers"])
    sums = counted.groupBy("complex_id", "time_period").agg(F.sum("riders").alias("riders"), F.sum("transfers").alias("transfers"))
    return sums.withColumn("transfer_share", ratio(F.col("transfers"), F.col("riders")))


def fare_mix(subway: DataFrame) -> DataFrame:
    """Ridership per complex, fare class and payment method, with its share of the complex total.

    The share is a window over the already aggregated table (a handful of
    rows per complex), so the fact table is shuffled once, pre-summed.
    """
    agg = subway.groupBy("complex_id", "fare_class_category", "payment_method").agg(
        sum_or_zero(F.col("riders")).alias("riders"), F.count(F.lit(1)).alias("rows"))
    total = F.sum("riders").over(Window.partitionBy("complex_id"))
    return agg.withColumn("share", ratio(F.col("riders"), total))
