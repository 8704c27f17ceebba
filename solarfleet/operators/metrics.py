"""Energy metrics over hourly generation: totals, daily energy, extremes and profiles.

Windows are partitioned by the series key and ordered by date; a series has at most
a few thousand days, whatever the size of the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.operators.power import ARRAY_HOURLY_POWER_SQL, ASSESSABLE_ARRAYS_SQL, model_hours_sql
from solarfleet.operators.weather import CURRENT_WITH_DEFAULTS_SQL, REAL_WEATHER_SQL, WHOLE_HOURS_SQL, drop_leap_days

TIE_DECIMALS = 9

# Season names with the month whose 21st day they use.
SEASONS = [("March Equinox", 3), ("June Solstice", 6), ("September Equinox", 9), ("December Solstice", 12)]


# DuckDB restatements over the landed tables, used as test oracles.
ANNUAL_SUMMARY_SQL = f"""
WITH gen AS ({ARRAY_HOURLY_POWER_SQL}), arr AS ({ASSESSABLE_ARRAYS_SQL})
SELECT g.array_id, arr.stc_capacity_kw, g.annual_output_kwh, g.max_hour_output_kw
FROM (SELECT array_id, sum(ac_kw) AS annual_output_kwh, max(ac_kw) AS max_hour_output_kw FROM gen
      WHERE NOT (month(ts AT TIME ZONE 'UTC') = 2 AND day(ts AT TIME ZONE 'UTC') = 29) GROUP BY array_id) g
JOIN arr ON g.array_id = arr.array_id
"""

def daily_energy_sql(generation_sql: str) -> str:
    """DuckDB: kWh per array and date over ``generation_sql``, empty dates in the span as 0."""
    return f"""
WITH gen AS ({generation_sql}),
daily AS (SELECT array_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, sum(ac_kw) AS kwh FROM gen GROUP BY ALL),
span AS (SELECT array_id, min(date) AS d0, max(date) AS d1 FROM daily GROUP BY array_id),
days AS (SELECT array_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT days.array_id, days.date, coalesce(daily.kwh, 0.0) AS kwh
FROM days LEFT JOIN daily ON days.array_id = daily.array_id AND days.date = daily.date
"""


def rolling_energy_sql(daily_sql: str) -> str:
    """DuckDB: trailing three-day kWh, NULL unless all three dates exist."""
    return f"""
WITH d AS ({daily_sql})
SELECT a.array_id, a.date,
       CASE WHEN count(b.date) = 3 THEN sum(b.kwh) END AS total_kwh
FROM d a LEFT JOIN d b ON a.array_id = b.array_id AND b.date BETWEEN a.date - 2 AND a.date
GROUP BY a.array_id, a.date
"""


def extreme_days_sql(daily_sql: str) -> str:
    """DuckDB: best and worst date per array after rounding to 9 decimals, earliest winning ties."""
    return f"""
WITH d AS ({daily_sql})
SELECT array_id,
       arg_min(date, (-round(kwh, 9), date)) AS best_date, arg_min(kwh, (-round(kwh, 9), date)) AS best_kwh,
       arg_min(date, (round(kwh, 9), date)) AS worst_date, arg_min(kwh, (round(kwh, 9), date)) AS worst_kwh
FROM d GROUP BY array_id
"""


def worst_spell_sql(rolling_sql: str) -> str:
    """DuckDB: lowest complete three-day window per array."""
    return f"""
WITH r AS ({rolling_sql})
SELECT array_id, arg_min(date, (round(total_kwh, 9), date)) - 2 AS start_date,
       arg_min(date, (round(total_kwh, 9), date)) AS end_date,
       arg_min(total_kwh, (round(total_kwh, 9), date)) AS total_kwh
FROM r WHERE total_kwh IS NOT NULL GROUP BY array_id
"""


DAILY_ENERGY_SQL = daily_energy_sql(ARRAY_HOURLY_POWER_SQL)
ROLLING_ENERGY_SQL = rolling_energy_sql(DAILY_ENERGY_SQL)
EXTREME_DAYS_SQL = extreme_days_sql(DAILY_ENERGY_SQL)
WORST_SPELL_SQL = worst_spell_sql(ROLLING_ENERGY_SQL)

_REAL_GENERATION_SQL = f"SELECT array_id, site_id, ts, ac_kw FROM ({model_hours_sql(REAL_WEATHER_SQL)})"
_REAL_DAILY_SQL = daily_energy_sql(_REAL_GENERATION_SQL)

# Extremes over the real weather years rather than the averaged year.
MULTI_YEAR_EXTREMES_SQL = f"""
WITH e AS ({extreme_days_sql(_REAL_DAILY_SQL)}), w AS ({worst_spell_sql(rolling_energy_sql(_REAL_DAILY_SQL))})
SELECT e.array_id, e.best_date, e.best_kwh, e.worst_date, e.worst_kwh,
       w.start_date AS spell_start, w.end_date AS spell_end, w.total_kwh AS spell_kwh
FROM e LEFT JOIN w ON e.array_id = w.array_id
"""

ENERGY_BY_WEATHER_YEAR_SQL = f"""
SELECT y.*, a.annual_output_kwh AS typical_kwh, y.energy_kwh / nullif(a.annual_output_kwh, 0.0) AS ratio
FROM (SELECT array_id, CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS hours, sum(ac_kw) AS energy_kwh
      FROM ({model_hours_sql(WHOLE_HOURS_SQL)}) GROUP BY ALL) y
LEFT JOIN ({ANNUAL_SUMMARY_SQL}) a ON y.array_id = a.array_id
"""

# Daily kWh on every current hour with fixed defaults for missing values (the landing stream's result).
STREAM_ARRAY_DAILY_ENERGY_SQL = f"""
SELECT array_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, sum(ac_kw) AS kwh, CAST(count(*) AS INTEGER) AS hours
FROM ({model_hours_sql(CURRENT_WITH_DEFAULTS_SQL)}) GROUP BY ALL
"""

MONTH_HOUR_PROFILE_SQL = f"""
WITH gen AS ({ARRAY_HOURLY_POWER_SQL})
SELECT array_id, CAST(month(ts AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       'Month_' || CAST(month(ts AT TIME ZONE 'UTC') AS VARCHAR) AS label, avg(ac_kw) AS mean_kw
FROM gen GROUP BY ALL
"""

SEASONAL_PROFILES_SQL = f"""
WITH gen AS ({ARRAY_HOURLY_POWER_SQL}),
seasons AS (
  SELECT * FROM (VALUES ('March Equinox', DATE '2023-03-21'), ('June Solstice', DATE '2023-06-21'),
                        ('September Equinox', DATE '2023-09-21'), ('December Solstice', DATE '2023-12-21')) v(season, d)
), keys AS (SELECT DISTINCT array_id FROM gen)
SELECT k.array_id, s.season,
       coalesce((SELECT list(g.ac_kw ORDER BY g.ts) FROM gen g
                 WHERE g.array_id = k.array_id AND CAST(g.ts AT TIME ZONE 'UTC' AS DATE) = s.d), []::DOUBLE[])
         AS profile_kw
FROM keys k CROSS JOIN seasons s
"""


# Rounding half away from zero on the shortest decimal text of the double, as Spark does.
SEASONAL_PEAKS_SQL = f"""
WITH p AS ({SEASONAL_PROFILES_SQL})
SELECT array_id, season, coalesce(list_max(profile_kw), 0.0) AS peak_kw,
       CAST(round(CAST(CAST(coalesce(list_max(profile_kw), 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS peak_kw_2dp
FROM p
"""


def typical_year_generation(generation: DataFrame, key: str = "array_id", label_year: int = 2023) -> DataFrame:
    """Drop 29 February and average kW per month, day and hour, labelled ``label_year``."""
    return (drop_leap_days(generation)
            .groupBy(key, F.month("ts").alias("_m"), F.dayofmonth("ts").alias("_d"), F.hour("ts").alias("_h"))
            .agg(F.avg("ac_kw").alias("ac_kw"))
            .select(key, F.make_timestamp(F.lit(label_year), "_m", "_d", "_h", F.lit(0), F.lit(0),
                                          F.lit("UTC")).alias("ts"), "ac_kw"))


def annual_summary(generation: DataFrame, arrays: DataFrame, key: str = "array_id") -> DataFrame:
    """Typical-year energy (sum of hourly kW read as kWh) and peak hour per array.

    Generation of a typical year has one row per array and hour of a non-leap label
    year, so averaging per month-day-hour leaves every value as it is and is skipped.
    """
    totals = drop_leap_days(generation).groupBy(key).agg(
        F.sum("ac_kw").alias("annual_output_kwh"), F.max("ac_kw").alias("max_hour_output_kw"))
    return (totals.join(arrays.select(key, "stc_capacity_kw"), key, "inner")
            .select(key, "stc_capacity_kw", "annual_output_kwh", "max_hour_output_kw"))


def energy_by_year(generation: DataFrame, annual: DataFrame) -> DataFrame:
    """Energy per array and UTC year of real generation, beside the array's typical year.

    ``hours`` tells a part year from a poor one: missing hours add nothing and aren't scaled
    up. Without a typical year, or with one of no energy, there is no ratio.
    """
    years = generation.groupBy("array_id", F.year("ts").alias("year")).agg(
        F.count("*").alias("hours"), F.sum("ac_kw").alias("energy_kwh"))
    typical = annual.select("array_id", F.col("annual_output_kwh").alias("typical_kwh"))
    return (years.join(typical, "array_id", "left")
            .select("array_id", "year", "hours", "energy_kwh", "typical_kwh",
                    (F.col("energy_kwh") / F.nullif("typical_kwh", F.lit(0.0))).alias("ratio")))


def daily_energy(generation: DataFrame, key: str = "array_id") -> DataFrame:
    """kWh per key and UTC date, with empty dates inside each key's span as 0.

    Gaps are filled from each day to the next present day, found with ``lead``, so no
    span table has to be joined back.
    """
    daily = generation.groupBy(key, F.to_date("ts").alias("date")).agg(F.sum("ac_kw").alias("kwh"))
    nxt = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    filled = (daily.withColumn("_next", nxt)
              .withColumn("_d", F.explode(F.sequence(F.col("date"),
                                                     F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date"))))))
    return filled.select(key, F.col("_d").alias("date"),
                         F.when(F.col("_d") == F.col("date"), F.col("kwh")).otherwise(F.lit(0.0)).alias("kwh"))


def rolling_energy(daily: DataFrame, days: int = 3, key: str = "array_id") -> DataFrame:
    """Trailing ``days``-day energy, NULL unless every date of the window exists."""
    w = Window.partitionBy(key).orderBy(F.unix_date(F.col("date"))).rangeBetween(1 - days, 0)
    return daily.select(key, "date",
                        F.when(F.count(F.lit(1)).over(w) == days, F.sum("kwh").over(w)).alias("total_kwh"))


def extreme_days(daily: DataFrame, key: str = "array_id") -> DataFrame:
    """Best and worst date by kWh, compared after rounding to 9 decimals; earliest date wins ties."""
    rounded = F.round(F.col("kwh"), TIE_DECIMALS)
    best = F.min(F.struct((-rounded).alias("k"), F.col("date").alias("d"), F.col("kwh").alias("v")))
    worst = F.min(F.struct(rounded.alias("k"), F.col("date").alias("d"), F.col("kwh").alias("v")))
    agg = daily.filter(F.col("kwh").isNotNull()).groupBy(key).agg(best.alias("_b"), worst.alias("_w"))
    return agg.select(key, F.col("_b.d").alias("best_date"), F.col("_b.v").alias("best_kwh"),
                      F.col("_w.d").alias("worst_date"), F.col("_w.v").alias("worst_kwh"))


def worst_spell(rolling: DataFrame, days: int = 3, key: str = "array_id") -> DataFrame:
    """Lowest complete window per key; incomplete windows are dropped first."""
    rounded = F.round(F.col("total_kwh"), TIE_DECIMALS)
    low = F.min(F.struct(rounded.alias("k"), F.col("date").alias("d"), F.col("total_kwh").alias("v")))
    agg = rolling.filter(F.col("total_kwh").isNotNull()).groupBy(key).agg(low.alias("_s"))
    return agg.select(key, F.date_sub(F.col("_s.d"), days - 1).alias("start_date"),
                      F.col("_s.d").alias("end_date"), F.col("_s.v").alias("total_kwh"))


def month_hour_profile(generation: DataFrame, key: str = "array_id") -> DataFrame:
    """Mean kW by UTC month and hour, zeros included; absent months are absent."""
    return (generation.groupBy(key, F.month("ts").alias("month"), F.hour("ts").alias("hour"))
            .agg(F.avg("ac_kw").alias("mean_kw"))
            .select(key, "month", "hour", F.concat(F.lit("Month_"), F.col("month").cast("string")).alias("label"),
                    "mean_kw"))


def seasonal_profiles(generation: DataFrame, label_year: int = 2023, key: str = "array_id") -> DataFrame:
    """The hourly kW of the 21st of March, June, September and December, per key and season.

    A day has at most 24 values, so collecting them per key and season is bounded.
    Keys without rows on a date get an empty list.
    """
    seasons = F.array(*[F.struct(F.lit(name).alias("season"), F.make_date(F.lit(label_year), F.lit(m), F.lit(21))
                                 .alias("date")) for name, m in SEASONS])
    days = (generation.withColumn("date", F.to_date("ts"))
            .filter(F.col("date").isin(*[f"{label_year}-{m:02d}-21" for _, m in SEASONS])))
    profiles = (days.groupBy(key, "date")
                .agg(F.array_sort(F.collect_list(F.struct(F.hour("ts").alias("h"), F.col("ac_kw").alias("v"))))
                     .alias("_p")))
    keys = generation.select(key).distinct().withColumn("_s", F.explode(seasons)).select(key, "_s.*")
    return (keys.join(profiles, [key, "date"], "left")
            .select(key, "season",
                    F.coalesce(F.transform("_p", lambda x: x["v"]), F.array().cast("array<double>"))
                    .alias("profile_kw")))


def seasonal_peaks(profiles: DataFrame, key: str = "array_id") -> DataFrame:
    """Largest value of each seasonal profile, 0 when empty, also rounded half away from zero to 2 decimals."""
    peak = F.coalesce(F.array_max("profile_kw"), F.lit(0.0))
    return profiles.select(key, "season", peak.alias("peak_kw"), F.round(peak, 2).alias("peak_kw_2dp"))
