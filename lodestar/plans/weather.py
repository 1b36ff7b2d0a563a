"""Weather-station jobs: highest TMAX per station in Fahrenheit, a printable
report, per-element summaries, daily temperature spreads and an approximate
median.

Table: ``readings(station_id, obs_date, element, value, m_flag, q_flag, s_flag,
obs_time)``, ``value`` in tenths of a degree Celsius for temperatures. Elements are
matched exactly. The maximum is taken on the raw tenths and converted once per
station, in decimal arithmetic, so the two decimals are exact. A station holding
a large share of all readings is combined map-side by the grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import to_fahrenheit
from lodestar.operators.timelines import overlapping_pairs
from lodestar.sources.tables import read_table

MISSING_VALUE = -9999


def station_maxima(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """Greatest non-null value per station among rows of exactly ``element``."""
    rows = readings.where((F.col("element") == F.lit(element)) & F.col("value").isNotNull())
    return rows.groupBy("station_id").agg(F.max("value").alias("_max"))


def max_temperature(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """Highest reading per station, in degrees Fahrenheit, by station."""
    return (station_maxima(readings, element)
            .select("station_id", to_fahrenheit("_max").alias("max_f")).orderBy("station_id"))


MAX_TEMPERATURE_SQL = """
SELECT station_id, CAST(max(value) * 0.18 + 32 AS DECIMAL(10,2)) AS max_f
FROM readings WHERE element = 'TMAX' AND value IS NOT NULL
GROUP BY station_id ORDER BY station_id
"""


def run_max_temperature(spark: SparkSession, data_dir: str, element: str = "TMAX") -> DataFrame:
    return max_temperature(read_table(spark, data_dir, "readings"), element)


def max_temperature_report(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """One printable line per station: ``<station> max temperature: <f> F``.

    The decimal's own text form already has exactly two decimals and a leading
    minus when negative.
    """
    m = max_temperature(readings, element)
    line = F.concat(F.col("station_id"), F.lit(" max temperature: "), F.col("max_f").cast("string"), F.lit(" F"))
    return m.select("station_id", line.alias("line")).orderBy("station_id")


MAX_TEMPERATURE_REPORT_SQL = """
SELECT station_id,
       station_id || ' max temperature: ' || CAST(CAST(max(value) * 0.18 + 32 AS DECIMAL(10,2)) AS VARCHAR) || ' F'
       AS line
FROM readings WHERE element = 'TMAX' AND value IS NOT NULL
GROUP BY station_id ORDER BY station_id
"""


def run_max_temperature_report(spark: SparkSession, data_dir: str, element: str = "TMAX") -> DataFrame:
    return max_temperature_report(read_table(spark, data_dir, "readings"), element)


def station_element_summary(readings: DataFrame) -> DataFrame:
    """Per (station, element): rows, missing and flagged counts, and the range of usable values.

    Missing means a null value or -9999; flagged means a non-null quality flag.
    The value and date ranges use the rows that are neither.
    """
    missing = F.col("value").isNull() | (F.col("value") == MISSING_VALUE)
    flagged = F.col("q_flag").isNotNull()
    usable = ~missing & ~flagged
    return readings.groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(flagged).alias("n_flagged"),
        F.min(F.when(usable, F.col("value"))).alias("min_value"),
        F.max(F.when(usable, F.col("value"))).alias("max_value"),
        F.min(F.when(usable, F.col("obs_date"))).alias("first_date"),
        F.max(F.when(usable, F.col("obs_date"))).alias("last_date"))


STATION_ELEMENT_SUMMARY_SQL = """
SELECT station_id, element, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL OR value = -9999) AS n_missing,
       count(*) FILTER (WHERE q_flag IS NOT NULL) AS n_flagged,
       min(value) FILTER (WHERE value IS NOT NULL AND value <> -9999 AND q_flag IS NULL) AS min_value,
       max(value) FILTER (WHERE value IS NOT NULL AND value <> -9999 AND q_flag IS NULL) AS max_value,
       min(obs_date) FILTER (WHERE value IS NOT NULL AND value <> -9999 AND q_flag IS NULL) AS first_date,
       max(obs_date) FILTER (WHERE value IS NOT NULL AND value <> -9999 AND q_flag IS NULL) AS last_date
FROM readings GROUP BY station_id, element
"""


def run_station_element_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_element_summary(read_table(spark, data_dir, "readings"))


def station_median(readings: DataFrame, element: str = "TMAX", accuracy: int = 10_000) -> DataFrame:
    """Approximate median of the usable ``element`` values per station, with the exact row count.

    ``percentile_approx`` keeps a mergeable quantile summary per station, so a
    station with many readings is summarised in every task and merged, never
    sorted in one place. Its rank error is at most 1/``accuracy`` of the rows.
    """
    rows = readings.where((F.col("element") == F.lit(element)) & F.col("value").isNotNull()
                          & (F.col("value") != MISSING_VALUE))
    return rows.groupBy("station_id").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median_value"),
        F.count(F.lit(1)).alias("n"))


def run_approx_station_median_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_median(read_table(spark, data_dir, "readings"), "TMAX")


def station_daily_range(readings: DataFrame) -> DataFrame:
    """Per station and day with both usable readings: highest TMAX, lowest TMIN and their spread.

    Usable means element exactly ``TMAX`` or ``TMIN``, a value other than null or
    -9999, and no quality flag. Values stay in tenths of a degree Celsius.
    """
    usable = (F.col("value").isNotNull() & (F.col("value") != MISSING_VALUE) & F.col("q_flag").isNull())
    rows = readings.where(usable & F.col("element").isin("TMAX", "TMIN"))
    per_day = rows.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"))
    return (per_day.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
            .withColumn("spread", F.col("tmax") - F.col("tmin")))


STATION_DAILY_RANGE_SQL = """
SELECT station_id, obs_date, tmax, tmin, tmax - tmin AS spread FROM (
  SELECT station_id, obs_date,
         max(value) FILTER (WHERE element = 'TMAX') AS tmax, min(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM readings
  WHERE value IS NOT NULL AND value <> -9999 AND q_flag IS NULL AND element IN ('TMAX', 'TMIN')
  GROUP BY station_id, obs_date)
WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""


def run_station_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_daily_range(read_table(spark, data_dir, "readings"))


def heat_waves(readings: DataFrame, threshold: int = 300, min_days: int = 3) -> DataFrame:
    """Longest runs of consecutive days on which a station measured at least ``threshold`` (tenths of a degree).

    Readings collapse to a maximum per station and day first. Within a run, the day minus its
    rank among the station's hot days stays the same; a station has one row a day at most.
    """
    day = F.when(F.col("obs_date").rlike("^[0-9]{8}$"), F.try_to_timestamp("obs_date", F.lit("yyyyMMdd")).cast("date"))
    usable = readings.where((F.col("element") == "TMAX") & (F.col("value") != -9999) & F.col("q_flag").isNull()).select("station_id", "value", day.alias("day"))
    hot = usable.where("day is not null").groupBy("station_id",
                                                  "day").agg(F.max("value").alias("value")).where(F.col("value") >= threshold)
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("station_id").orderBy("day")))
    return (hot.withColumn("run", run).groupBy("station_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("value").alias("most"))
        .where(F.col("n_days") >= min_days)
            .select("station_id", "first_day", "last_day", "n_days", to_fahrenheit("most").alias("max_f")))


HEAT_WAVES_SQL = """
WITH d AS (
  SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS day, max(value) AS v FROM readings
  WHERE element = 'TMAX' AND value <> -9999 AND q_flag IS NULL AND regexp_full_match(obs_date, '[0-9]{8}') GROUP BY 1, 2),
h AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run FROM d WHERE day IS NOT NULL AND v >= 300)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
       CAST(max(v) * 0.18 + 32 AS DECIMAL(10,2)) AS max_f
FROM h GROUP BY station_id, run HAVING count(*) >= 3
"""


def run_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_waves(read_table(spark, data_dir, "readings"))


def overlapping_heat_waves(readings: DataFrame, threshold: int = 300, min_days: int = 3) -> DataFrame:
    """Pairs of heat waves (:func:`heat_waves`) of two stations that share days, with the days they share."""
    pairs = overlapping_pairs(heat_waves(readings, threshold, min_days), "station_id", "first_day", "last_day")
    return pairs.select(F.col("a.owner").alias("station_a"), F.col("a.first").alias("first_day_a"),
                        F.col("b.owner").alias("station_b"), F.col("b.first").alias("first_day_b"), "shared_from", "shared_to",
                        (F.date_diff("shared_to", "shared_from") + 1).alias("n_days"))


OVERLAPPING_HEAT_WAVES_SQL = f"""
WITH waves AS ({HEAT_WAVES_SQL})
SELECT a.station_id AS station_a, a.first_day AS first_day_a, b.station_id AS station_b, b.first_day AS first_day_b,
       greatest(a.first_day, b.first_day) AS shared_from, least(a.last_day, b.last_day) AS shared_to,
       CAST(least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1 AS INTEGER) AS n_days
FROM waves a JOIN waves b ON a.station_id < b.station_id AND a.first_day <= b.last_day AND b.first_day <= a.last_day
"""


def run_overlapping_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_heat_waves(read_table(spark, data_dir, "readings"))
