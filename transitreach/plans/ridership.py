"""Ridership jobs over a folder of tables.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classify as C
from ..operators import ridership as R
from ..operators import quality as Q
from ..sources.tables import Tables


def ferry_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.ferry_classified(Tables(spark, base_dir).ferry_boardings)


def subway_rows(spark: SparkSession, base_dir: str, year: int | None = 2022) -> DataFrame:
    return C.subway_classified(Tables(spark, base_dir).subway_feed, year)


# ----------------------------------------------------------------------------- ingest

def ferry_ingest(spark, base_dir):
    return C.ferry_ingest(Tables(spark, base_dir).ferry_boardings)


def feed_ingest(spark, base_dir):
    return C.feed_ingest(Tables(spark, base_dir).subway_feed)


def ferry_classified(spark, base_dir):
    return ferry_rows(spark, base_dir)


def subway_classified(spark, base_dir):
    return subway_rows(spark, base_dir)


def ridership_extract(spark, base_dir, year: int = 2022, mode: str = "subway"):
    return C.ridership_extract(Tables(spark, base_dir).subway_feed, year, mode)


# ----------------------------------------------------------------------------- ferry aggregates

def stop_totals(spark, base_dir):
    return R.five_way_totals(ferry_rows(spark, base_dir), ["stop"], "boardings", "boardings")


def stop_period_rates(spark, base_dir):
    return R.period_rates(ferry_rows(spark, base_dir), ["stop"], "boardings", "boardings",
                          "avg_hourly_boardings")


def am_peak_slice(spark, base_dir, period: str = "AM peak"):
    return stop_period_rates(spark, base_dir).filter(F.col("time_period") == period)


def landing_hourly_wide(spark, base_dir):
    return R.hourly_wide(stop_period_rates(spark, base_dir), "stop", "avg_hourly_boardings")


def landing_commute_split(spark, base_dir):
    t = stop_totals(spark, base_dir)
    return t.select("stop", F.col("total_boardings").alias("ferry_total"),
                    F.col("commute_boardings").alias("ferry_commute"),
                    F.col("noncommute_boardings").alias("ferry_noncommute"))


# ----------------------------------------------------------------------------- all-complex subway

def station_totals_all(spark, base_dir):
    """Five-way totals for every 2022 subway complex (batch form of the streaming job)."""
    return R.five_way_totals(subway_rows(spark, base_dir), ["complex_id", "station_complex"], "riders",
                             "ridership").withColumnRenamed("complex_id", "station_complex_id")


def monthly_ridership(spark, base_dir):
    f = R.monthly(ferry_rows(spark, base_dir), F.col("stop"), "boardings", "Ferry")
    s = R.monthly(subway_rows(spark, base_dir), F.col("complex_id").cast("string"), "riders", "Subway")
    return f.unionByName(s)


def weekday_ridership(spark, base_dir):
    f = R.by_weekday(ferry_rows(spark, base_dir), "parsed_date", "boardings", "Ferry")
    s = R.by_weekday(subway_rows(spark, base_dir), "date", "riders", "Subway")
    return f.unionByName(s)


def systemwide_period_comparison(spark, base_dir):
    return R.period_comparison(ferry_rows(spark, base_dir), subway_rows(spark, base_dir))


def hourly_profile(spark, base_dir):
    """Mean riders per hour of day for every ferry stop and 2022 subway complex."""
    f = R.hourly_profile(ferry_rows(spark, base_dir), F.col("stop"), "parsed_date", "boardings", "Ferry")
    s = R.hourly_profile(subway_rows(spark, base_dir), F.col("complex_id").cast("string"), "date", "riders",
                         "Subway")
    return f.unionByName(s)


def fare_mix(spark, base_dir):
    """2022 subway ridership per complex by fare class and payment method, with shares."""
    return R.fare_mix(subway_rows(spark, base_dir))


def ridership_by_year(spark, base_dir):
    """Subway ridership per complex and year of the whole feed, to see whether riders and commuters came back."""
    return R.by_year(subway_rows(spark, base_dir, None))


def daily_anomalies(spark, base_dir):
    """Daily subway ridership beside what is usual for the weekday around the date, to find closures, storms and lost data."""
    return R.by_day(subway_rows(spark, base_dir, None))


def ridership_forecast(spark, base_dir, year: int = 2024):
    """Monthly subway ridership of a year as forecast from the years before, to judge whether such forecasts can carry a plan."""
    return R.monthly_forecast(subway_rows(spark, base_dir, None), year)


def transfer_share(spark, base_dir):
    """2022 subway transfers as a share of ridership per complex and band, to tell hubs from origin stations."""
    return R.transfer_share(C.subway_classified(Tables(spark, base_dir).subway_feed, more=("transfers",)))


# ----------------------------------------------------------------------------- quality

def feed_quality_report(spark, base_dir):
    return Q.feed_quality_report(Tables(spark, base_dir).subway_feed)


def ferry_quality_report(spark, base_dir):
    return Q.ferry_quality_report(Tables(spark, base_dir).ferry_boardings)


def unmatched_feed_complexes(spark, base_dir):
    t = Tables(spark, base_dir)
    return Q.unmatched_feed_complexes(t.subway_feed, t.stations)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that restate what the queries above return; tests compare them.

_BAND = """CASE WHEN hour >= 6 AND hour < 10 THEN 'AM peak' WHEN hour >= 10 AND hour < 16 THEN 'Midday'
            WHEN hour >= 16 AND hour < 19 THEN 'PM peak' WHEN hour >= 19 AND hour < 23 THEN 'Evening'
            ELSE 'Overnight' END"""
_BAND_HOURS = """CASE time_period WHEN 'AM peak' THEN 4 WHEN 'Midday' THEN 6 WHEN 'PM peak' THEN 3
            WHEN 'Evening' THEN 4 WHEN 'Overnight' THEN 7 END"""
_CALENDAR = f"""
  date_trunc('month', {{d}})::DATE AS month,
  strftime({{d}}, '%a') AS weekday,
  coalesce(dayofweek({{d}}) IN (0, 6), false) AS is_weekend,
  {_BAND} AS time_period,
  {_BAND_HOURS.replace('time_period', '(' + _BAND + ')')}::INT AS period_hrs,
  CASE WHEN NOT coalesce(dayofweek({{d}}) IN (0, 6), false) AND ({_BAND}) IN ('AM peak', 'PM peak')
       THEN 'Commute' ELSE 'Non-commute' END AS commute_type"""

FERRY_CLASSIFIED_SQL = f"""
SELECT parsed_date, hour, route, direction, stop, boardings, {_CALENDAR.format(d='parsed_date')}
FROM (
  SELECT CASE WHEN regexp_matches(date, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
              THEN TRY_CAST(split_part(date, '/', 3) || '-' || lpad(split_part(date, '/', 1), 2, '0')
                            || '-' || lpad(split_part(date, '/', 2), 2, '0') AS DATE) END AS parsed_date,
         hour, route, direction, stop, boardings
  FROM ferry_boardings)
"""

STOP_TOTALS_SQL = f"""
SELECT stop,
       CAST(coalesce(sum(boardings), 0) AS BIGINT) AS total_boardings,
       CAST(coalesce(sum(boardings) FILTER (WHERE commute_type = 'Commute'), 0) AS BIGINT) AS commute_boardings,
       CAST(coalesce(sum(boardings) FILTER (WHERE commute_type = 'Non-commute'), 0) AS BIGINT)
         AS noncommute_boardings,
       CAST(coalesce(sum(boardings) FILTER (WHERE NOT is_weekend), 0) AS BIGINT) AS weekday_boardings,
       CAST(coalesce(sum(boardings) FILTER (WHERE is_weekend), 0) AS BIGINT) AS weekend_boardings
FROM ({FERRY_CLASSIFIED_SQL}) GROUP BY stop
"""

LANDING_COMMUTE_SPLIT_SQL = f"""
SELECT stop, total_boardings AS ferry_total, commute_boardings AS ferry_commute,
       noncommute_boardings AS ferry_noncommute
FROM ({STOP_TOTALS_SQL})
"""

STOP_PERIOD_RATES_SQL = f"""
SELECT stop, time_period, period_hrs, boardings, boardings / period_hrs AS avg_hourly_boardings
FROM (SELECT stop, time_period, period_hrs, CAST(coalesce(sum(boardings), 0) AS BIGINT) AS boardings
      FROM ({FERRY_CLASSIFIED_SQL}) GROUP BY stop, time_period, period_hrs)
"""

AM_PEAK_SLICE_SQL = f"SELECT * FROM ({STOP_PERIOD_RATES_SQL}) WHERE time_period = 'AM peak'"

LANDING_HOURLY_WIDE_SQL = f"""
SELECT stop,
       max(avg_hourly_boardings) FILTER (WHERE time_period = 'AM peak') AS hourly_am_peak,
       max(avg_hourly_boardings) FILTER (WHERE time_period = 'Evening') AS hourly_evening,
       max(avg_hourly_boardings) FILTER (WHERE time_period = 'Midday') AS hourly_midday,
       max(avg_hourly_boardings) FILTER (WHERE time_period = 'Overnight') AS hourly_overnight,
       max(avg_hourly_boardings) FILTER (WHERE time_period = 'PM peak') AS hourly_pm_peak
FROM ({STOP_PERIOD_RATES_SQL}) GROUP BY stop
"""

# Feed time: 12-hour, 24-hour or ISO text, anything else (or an impossible
# date or hour) null; the regular expressions make each form match whole.
_FEED_TIME = """CASE
  WHEN regexp_matches(transit_timestamp, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} ?[AaPp][Mm]$')
    THEN try_strptime(upper(regexp_replace(transit_timestamp, ' ?([AaPp][Mm])$', ' \\1')), '%m/%d/%Y %I:%M:%S %p')
  WHEN regexp_matches(transit_timestamp, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$')
    THEN try_strptime(transit_timestamp, '%m/%d/%Y %H:%M:%S')
  WHEN regexp_matches(transit_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
    THEN try_strptime(transit_timestamp, '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_matches(transit_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]+$')
    THEN try_strptime(transit_timestamp, '%Y-%m-%dT%H:%M:%S.%f') END"""

RIDERSHIP_EXTRACT_SQL = f"""
SELECT transit_time AS transit_timestamp, station_complex_id, station_complex, borough, ridership,
       transfers, latitude, longitude, georeference
FROM (SELECT *, {_FEED_TIME} AS transit_time FROM subway_feed WHERE transit_mode = 'subway')
WHERE year(transit_time) = 2022
"""

SUBWAY_CLASSIFIED_SQL = f"""
SELECT transit_time, complex_id, station_complex, payment_method, fare_class_category, riders,
       date, hour, {_CALENDAR.format(d='date')}
FROM (
  SELECT transit_time, CAST(station_complex_id AS BIGINT) AS complex_id, station_complex, payment_method,
         fare_class_category, CAST(ridership AS BIGINT) AS riders, CAST(transit_time AS DATE) AS date,
         CAST(hour(transit_time) AS INT) AS hour
  FROM (SELECT *, {_FEED_TIME} AS transit_time FROM subway_feed
        WHERE transit_mode = 'subway' AND regexp_matches(station_complex_id, '^[0-9]+$'))
  WHERE year(transit_time) = 2022)
"""

RIDERSHIP_BY_YEAR_SQL = f"""
WITH y AS (SELECT complex_id, year(date)::INT AS year, CAST(coalesce(sum(riders), 0) AS BIGINT) AS riders,
                  CAST(coalesce(sum(riders) FILTER (WHERE commute_type = 'Commute'), 0) AS BIGINT) AS commute_riders
           FROM ({SUBWAY_CLASSIFIED_SQL.replace("year(transit_time) = 2022", "transit_time IS NOT NULL")}) GROUP BY ALL)
SELECT y.*, (y.riders - p.riders) / nullif(p.riders, 0) AS change,
       (y.commute_riders - p.commute_riders) / nullif(p.commute_riders, 0) AS commute_change
FROM y LEFT JOIN y p ON p.complex_id = y.complex_id AND p.year = y.year - 1
"""

DAILY_ANOMALIES_SQL = f"""
WITH known AS (SELECT complex_id, date, CAST(coalesce(sum(riders), 0) AS BIGINT) AS riders
               FROM ({SUBWAY_CLASSIFIED_SQL.replace("year(transit_time) = 2022", "transit_time IS NOT NULL")}) GROUP BY ALL),
dates AS (SELECT complex_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM known GROUP BY complex_id),
days AS (SELECT complex_id, date, coalesce(riders, 0) AS riders FROM dates LEFT JOIN known USING (complex_id, date)),
compared AS (SELECT a.complex_id, a.date, a.riders, median(b.riders) AS usual
             FROM days a LEFT JOIN days b ON a.complex_id = b.complex_id AND abs(a.date - b.date) IN (7, 14, 21, 28) GROUP BY ALL)
SELECT *, (riders - usual) / nullif(usual, 0) AS change FROM compared
"""

MONTHLY_RIDERSHIP_SQL = f"""
SELECT 'Ferry' AS mode, stop, month, CAST(coalesce(sum(boardings), 0) AS BIGINT) AS riders,
       count(*) AS rows
FROM ({FERRY_CLASSIFIED_SQL}) WHERE month IS NOT NULL GROUP BY stop, month
UNION ALL
SELECT 'Subway' AS mode, CAST(complex_id AS VARCHAR) AS stop, month,
       CAST(coalesce(sum(riders), 0) AS BIGINT) AS riders, count(*) AS rows
FROM ({SUBWAY_CLASSIFIED_SQL}) WHERE month IS NOT NULL GROUP BY complex_id, month
"""

WEEKDAY_RIDERSHIP_SQL = f"""
SELECT 'Ferry' AS mode, weekday, CAST(coalesce(sum(boardings), 0) AS BIGINT) AS riders,
       count(DISTINCT parsed_date) AS days
FROM ({FERRY_CLASSIFIED_SQL}) GROUP BY weekday
UNION ALL
SELECT 'Subway' AS mode, weekday, CAST(coalesce(sum(riders), 0) AS BIGINT) AS riders,
       count(DISTINCT date) AS days
FROM ({SUBWAY_CLASSIFIED_SQL}) GROUP BY weekday
"""

_US_DATE = """CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN TRY_CAST(split_part(date, '/', 3) || '-' || lpad(split_part(date, '/', 1), 2, '0')
                            || '-' || lpad(split_part(date, '/', 2), 2, '0') AS DATE) END"""

# Ferry rows with blank text and 'NA' as null.
_FERRY_FILLED = "(SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN trim({c}) <> '' AND {c} <> 'NA' THEN {c} END AS {c}" for c in ("date", "route", "direction", "stop", "type_day")
) + ") FROM ferry_boardings)"

FERRY_INGEST_SQL = f"""
SELECT date, parsed_date, hour, route, direction, stop, boardings, type_day,
       parsed_date IS NOT NULL AS date_ok, coalesce(hour BETWEEN 0 AND 23, false) AS hour_ok,
       coalesce(boardings >= 0, false) AS boardings_ok
FROM (SELECT *, {_US_DATE} AS parsed_date FROM {_FERRY_FILLED})
"""

FEED_INGEST_SQL = f"""
SELECT transit_timestamp, transit_time, transit_mode, station_complex_id,
       CASE WHEN regexp_matches(station_complex_id, '^[0-9]+$') THEN TRY_CAST(station_complex_id AS BIGINT) END
         AS complex_num,
       station_complex, payment_method, fare_class_category, CAST(ridership AS BIGINT) AS riders, transfers,
       transit_time IS NOT NULL AS time_ok, coalesce(ridership >= 0, false) AS riders_ok
FROM (SELECT *, {_FEED_TIME} AS transit_time FROM subway_feed)
"""

FEED_QUALITY_REPORT_SQL = f"""
WITH m AS (SELECT *, date_trunc('month', transit_time)::DATE AS month, CAST(ridership AS BIGINT) AS riders
           FROM (SELECT *, {_FEED_TIME} AS transit_time FROM subway_feed)),
counts AS (SELECT month, count(*) AS rows, count(*) FILTER (WHERE transit_time IS NULL) AS bad_time,
                  count(*) FILTER (WHERE ridership IS NULL) AS null_riders
           FROM m GROUP BY month),
uniq AS (SELECT date_trunc('month', transit_time)::DATE AS month, count(*) AS distinct_rows
         FROM (SELECT DISTINCT * FROM ({FEED_INGEST_SQL})) GROUP BY ALL),
keyed AS (SELECT month, count(*) AS conflicting_keys FROM (
            SELECT month, transit_time, station_complex_id, fare_class_category
            FROM m GROUP BY ALL
            HAVING count(DISTINCT riders) + max(CASE WHEN riders IS NULL THEN 1 ELSE 0 END) > 1)
          GROUP BY month)
SELECT c.month, c.rows, c.bad_time, c.null_riders, c.rows - u.distinct_rows AS repeats,
       coalesce(k.conflicting_keys, 0) AS conflicting_keys
FROM counts c JOIN uniq u ON c.month IS NOT DISTINCT FROM u.month
LEFT JOIN keyed k ON c.month IS NOT DISTINCT FROM k.month
"""

FERRY_QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT *, {_US_DATE} AS parsed_date FROM {_FERRY_FILLED}),
uniq AS (SELECT stop, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {_FERRY_FILLED}) GROUP BY stop)
SELECT p.stop, count(*) AS rows,
       count(*) FILTER (WHERE parsed_date IS NULL) AS bad_date,
       count(*) FILTER (WHERE NOT coalesce(hour BETWEEN 0 AND 23, false)) AS bad_hour,
       count(*) FILTER (WHERE boardings IS NULL) AS null_boardings,
       count(*) - any_value(u.distinct_rows) AS repeats,
       count(*) FILTER (WHERE parsed_date IS NOT NULL AND NOT coalesce(
           type_day = CASE WHEN dayofweek(parsed_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END, false))
         AS day_type_mismatch
FROM p JOIN uniq u ON p.stop IS NOT DISTINCT FROM u.stop GROUP BY p.stop
"""

UNMATCHED_FEED_COMPLEXES_SQL = """
SELECT station_complex_id, rows, riders FROM (
  SELECT station_complex_id, count(*) AS rows,
         CAST(coalesce(sum(CAST(ridership AS BIGINT)), 0) AS BIGINT) AS riders,
         CASE WHEN TRY_CAST(station_complex_id AS DOUBLE) = floor(TRY_CAST(station_complex_id AS DOUBLE))
              THEN CAST(TRY_CAST(station_complex_id AS DOUBLE) AS BIGINT) END AS id_num
  FROM subway_feed GROUP BY station_complex_id) f
WHERE id_num IS NULL OR id_num NOT IN (SELECT CAST(round(complex_id) AS BIGINT) FROM stations)
"""

# Mean per-stop sum in each band, ferry stops beside subway complexes, unpivoted.
_PERIOD_MEANS = """
WITH f AS (SELECT time_period, avg(s) AS avg_ferry FROM (
             SELECT stop, time_period, coalesce(sum(boardings), 0) AS s FROM ({ferry}) GROUP BY ALL)
           GROUP BY time_period),
s AS (SELECT time_period, avg(s) AS avg_subway FROM (
        SELECT complex_id, time_period, coalesce(sum(riders), 0) AS s FROM ({subway}) GROUP BY ALL)
      GROUP BY time_period),
w AS (SELECT f.time_period, f.avg_ferry, s.avg_subway FROM f LEFT JOIN s ON f.time_period = s.time_period),
l AS (SELECT time_period, 'avg_ferry' AS mode, CAST(avg_ferry AS DOUBLE) AS avg_ridership FROM w
      UNION ALL
      SELECT time_period, 'avg_subway' AS mode, CAST(avg_subway AS DOUBLE) AS avg_ridership FROM w)
SELECT time_period, mode, avg_ridership, {hours}::INT AS hrs, avg_ridership / ({hours}) AS avg_hourly_ridership
FROM l
"""

SYSTEMWIDE_PERIOD_COMPARISON_SQL = _PERIOD_MEANS.format(
    ferry=FERRY_CLASSIFIED_SQL, subway=SUBWAY_CLASSIFIED_SQL, hours=_BAND_HOURS)

# Five-way ridership sums per complex id and name over every 2022 subway row.
ALL_COMPLEX_TOTALS_SQL = f"""
SELECT complex_id AS station_complex_id, station_complex,
       CAST(coalesce(sum(riders), 0) AS BIGINT) AS total_ridership,
       CAST(coalesce(sum(riders) FILTER (WHERE commute_type = 'Commute'), 0) AS BIGINT) AS commute_ridership,
       CAST(coalesce(sum(riders) FILTER (WHERE commute_type = 'Non-commute'), 0) AS BIGINT) AS noncommute_ridership,
       CAST(coalesce(sum(riders) FILTER (WHERE NOT is_weekend), 0) AS BIGINT) AS weekday_ridership,
       CAST(coalesce(sum(riders) FILTER (WHERE is_weekend), 0) AS BIGINT) AS weekend_ridership
FROM ({SUBWAY_CLASSIFIED_SQL}) GROUP BY complex_id, station_complex
"""

# The distinct typed feed rows with a usable time, as the incremental load keeps them.
DISTINCT_TYPED_FEED_SQL = f"""
SELECT DISTINCT transit_time, transit_mode, station_complex_id, station_complex, payment_method,
       fare_class_category, riders, transfers
FROM ({FEED_INGEST_SQL}) WHERE time_ok
"""

HOURLY_PROFILE_SQL = f"""
SELECT mode, stop, hour, CAST(coalesce(sum(v), 0) AS BIGINT) AS riders, count(*) AS days,
       coalesce(sum(v), 0) / count(*) AS mean_per_day
FROM (
  SELECT 'Ferry' AS mode, stop, hour, parsed_date AS d, sum(boardings) AS v
  FROM ({FERRY_CLASSIFIED_SQL}) WHERE parsed_date IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY ALL
  UNION ALL
  SELECT 'Subway' AS mode, CAST(complex_id AS VARCHAR) AS stop, hour, date AS d, sum(riders) AS v
  FROM ({SUBWAY_CLASSIFIED_SQL}) WHERE date IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY ALL)
GROUP BY mode, stop, hour
"""

FARE_MIX_SQL = f"""
SELECT complex_id, fare_class_category, payment_method, riders, rows,
       CASE WHEN sum(riders) OVER (PARTITION BY complex_id) <> 0
            THEN riders / sum(riders) OVER (PARTITION BY complex_id) END AS share
FROM (SELECT complex_id, fare_class_category, payment_method, CAST(coalesce(sum(riders), 0) AS BIGINT) AS riders,
             count(*) AS rows
      FROM ({SUBWAY_CLASSIFIED_SQL}) GROUP BY ALL)
"""
