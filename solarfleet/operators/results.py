"""Assessment results: one nested document per array, status per request and report rows.

Nested collections are bounded per array (8,760 hourly values, 12 x 24 profile
values, four seasonal days), so collecting them per array never grows with the fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarfleet.operators import metrics
from solarfleet.operators.metrics import ANNUAL_SUMMARY_SQL
from solarfleet.operators.power import ARRAY_HOURLY_POWER_SQL
from solarfleet.operators.weather import BUILD_TYPICAL_WEATHER_SQL


# DuckDB restatements over the landed tables, used as test oracles.
ALIGN_GENERATION_WITH_WEATHER_SQL = f"""
WITH gen AS ({ARRAY_HOURLY_POWER_SQL}), typ AS ({BUILD_TYPICAL_WEATHER_SQL})
SELECT g.array_id, g.site_id, g.ts, t.ghi, t.dni, t.dhi, t.temp_air, t.wind_speed, g.ac_kw
FROM gen g JOIN typ t ON g.site_id = t.site_id AND g.ts = t.ts
"""

ASSESSMENT_STATUS_SQL = f"""
WITH typ_sites AS (SELECT DISTINCT site_id FROM ({BUILD_TYPICAL_WEATHER_SQL})),
annual AS ({ANNUAL_SUMMARY_SQL}),
checked AS (
  SELECT a.array_id,
    CASE WHEN a.site_id NOT IN (SELECT site_id FROM sites) THEN 'Site ' || CAST(a.site_id AS VARCHAR) || ' not found.'
         WHEN a.panel_type NOT IN (SELECT panel_type FROM panels)
           THEN 'Panel type ' || chr(39) || a.panel_type || chr(39) || ' not found in configuration.'
         WHEN a.width IS NULL OR a.length IS NULL THEN 'Array dimensions missing.'
         WHEN a.site_id NOT IN (SELECT site_id FROM typ_sites)
           THEN 'Weather incomplete for site ' || CAST(a.site_id AS VARCHAR) || '.'
    END AS message
  FROM pv_arrays a
)
SELECT c.array_id, CASE WHEN c.message IS NULL THEN 'success' ELSE 'error' END AS status, c.message,
       CASE WHEN c.message IS NULL THEN an.annual_output_kwh END AS annual_output_kwh,
       CASE WHEN c.message IS NULL THEN an.max_hour_output_kw END AS max_hour_output_kw
FROM checked c LEFT JOIN annual an ON c.array_id = an.array_id
"""


RESUME_FLEET_ASSESSMENT_SQL = f"""
WITH an AS ({ANNUAL_SUMMARY_SQL})
SELECT an.array_id, a.project_id, an.stc_capacity_kw, an.annual_output_kwh, an.max_hour_output_kw
FROM an JOIN pv_arrays a ON an.array_id = a.array_id
"""


ASSESSMENT_REPORT_SQL = f"""
WITH an AS ({ANNUAL_SUMMARY_SQL})
SELECT a.array_id, s.lat AS latitude, s.lon AS longitude, a.panel_type, a.width, a.length,
       a.width * a.length AS area_m2, a.tilt, a.azimuth,
       CAST(round(CAST(CAST(coalesce(an.stc_capacity_kw, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS capacity_kw_2dp,
       CAST(round(CAST(CAST(coalesce(an.annual_output_kwh, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS annual_kwh_2dp,
       CAST(round(CAST(CAST(coalesce(an.max_hour_output_kw, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS peak_kw_2dp
FROM an JOIN pv_arrays a ON an.array_id = a.array_id JOIN sites s ON a.site_id = s.site_id
"""


def days_of_arrays(generation: DataFrame, key: str = "array_id") -> DataFrame:
    """One row per key with ``days``: each date in order with its 24 hours in kW (NULL where absent) and total.

    Hours are put together by key and date first, within each task as far as they lie there,
    so what is shuffled is whole days. A key has as many days as its series, at most a year's.
    """
    hour = F.hour("ts")
    slots = F.array(*[F.max(F.when(hour == h, F.col("ac_kw"))) for h in range(24)])
    days = generation.groupBy(key, F.to_date("ts").alias("date")).agg(slots.alias("kw"), F.sum("ac_kw").alias("kwh"))
    return days.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("date", "kw", "kwh"))).alias("days"))


def _extremes(daily: Column) -> Column:
    """Best day, worst day and worst three days of daily totals; the earliest date wins ties."""
    def lowest(values: Column) -> Column:
        return F.array_min(F.filter(values, lambda x: x["kwh"].isNotNull()))

    def ranked(sign: int) -> Column:
        return F.transform(daily, lambda d: F.struct((F.round(d["kwh"], metrics.TIE_DECIMALS) * sign).alias("rank"), d["date"].alias("date"), d["kwh"].alias("kwh")))

    def day(found: Column) -> Column:
        return F.struct(F.date_format(found["date"], "yyyy-MM-dd").alias("date"), found["kwh"].alias("kwh"))

    total = lambda i: F.get(daily, i - 2)["kwh"] + F.get(daily, i - 1)["kwh"] + F.get(daily, i)["kwh"]
    spells = F.when(F.size(daily) > 2, F.transform(F.sequence(F.lit(2), F.size(daily) - 1), lambda i: F.struct(
        F.round(total(i), metrics.TIE_DECIMALS).alias("rank"), F.get(daily, i)["date"].alias("date"), total(i).alias("kwh"))))
    spell = lowest(spells)
    return F.struct(
        day(lowest(ranked(-1))).alias("best_day"), day(lowest(ranked(1))).alias("worst_day"),
        F.struct(F.date_format(F.date_sub(spell["date"], 2), "yyyy-MM-dd").alias("start_date"),
                 F.date_format(spell["date"], "yyyy-MM-dd").alias("end_date"), spell["kwh"].alias("total_kwh")).alias("worst_3_consecutive_days"))


def _monthly_profiles(days: Column) -> Column:
    """``Month_<m>`` to the mean kW of each hour that the month has."""
    none = F.array_repeat(F.struct(F.lit(0.0).alias("kw"), F.lit(0).alias("n")), 24)

    def add(sums: Column, day: Column) -> Column:
        return F.zip_with(sums, day["kw"], lambda s, kw: F.struct((s["kw"] + F.coalesce(kw, F.lit(0.0))).alias("kw"), (s["n"] + kw.isNotNull().cast("int")).alias("n")))

    def profile(month: Column) -> Column:
        sums = F.aggregate(F.filter(days, lambda d: F.month(d["date"]) == month), none, add)
        return F.transform(F.filter(sums, lambda s: s["n"] > 0), lambda s: s["kw"] / s["n"])

    months = F.array_distinct(F.transform(days, lambda d: F.month(d["date"])))
    return F.map_from_entries(F.transform(months, lambda m: F.struct(F.concat(F.lit("Month_"), m.cast("string")), profile(m))))


def _seasonal_profiles(days: Column, label_year: int) -> Column:
    """Hourly kW of the solstices and equinoxes; an absent date has an empty list."""
    def profile(month: int) -> Column:
        found = F.filter(days, lambda d: d["date"] == F.make_date(F.lit(label_year), F.lit(month), F.lit(21)))
        return F.flatten(F.transform(found, lambda d: F.filter(d["kw"], lambda kw: kw.isNotNull())))

    return F.map_from_arrays(F.array(*[F.lit(name) for name, _ in metrics.SEASONS]), F.array(*[profile(m) for _, m in metrics.SEASONS]))


def result_documents(requests: DataFrame, generation: DataFrame, label_year: int,
                     key: str = "array_id") -> DataFrame:
    """One assessment record per array with generation: inputs, metrics and the hourly series.

    ``requests`` carries each sized array with ``project_id``, ``requested_at``, the site's
    ``lat``/``lon`` and its geometry. ``generation`` is a typical year, read once: every
    metric comes from the array's days. Dates missing within the series count as 0 kWh.
    """
    days = F.col("days")
    known = F.map_from_entries(F.transform(days, lambda d: F.struct(d["date"], d["kwh"])))
    dates = F.sequence(F.get(days, F.lit(0))["date"], F.element_at(days, -1)["date"])
    daily = F.transform(dates, lambda d: F.struct(d.alias("date"), F.coalesce(F.try_element_at(F.col("_known"), d), F.lit(0.0)).alias("kwh")))
    series = F.filter(F.flatten(F.transform(days, lambda d: d["kw"])), lambda kw: kw.isNotNull())
    told = (days_of_arrays(generation, key).withColumn("_known", known).withColumns({"_daily": daily, "raw_hourly_kw": series})
            .join(requests, key, "inner"))
    inputs = F.struct(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "azimuth", "tilt", "width",
                      "length", "area_m2", "panel_type", "stc_capacity_kw")
    metrics_col = F.struct(
        F.aggregate("days", F.lit(0.0), lambda total, d: total + d["kwh"]).alias("annual_output_kwh"),
        F.array_max("raw_hourly_kw").alias("max_hour_output_kw"), _extremes(F.col("_daily")).alias("extremes"),
        _monthly_profiles(days).alias("monthly_hourly_profiles_kw"),
        _seasonal_profiles(days, label_year).alias("seasonal_daily_profiles_kw"))
    return told.select(key, "project_id", "requested_at", inputs.alias("inputs"), metrics_col.alias("metrics"), "raw_hourly_kw")


def flat_results(results: DataFrame) -> DataFrame:
    return results.select("array_id", "project_id", F.col("inputs.stc_capacity_kw").alias("stc_capacity_kw"),
                          F.col("metrics.annual_output_kwh").alias("annual_output_kwh"),
                          F.col("metrics.max_hour_output_kw").alias("max_hour_output_kw"))


def assessment_table(results: DataFrame) -> DataFrame:
    """The report's rows: inputs as given and headline figures rounded half away from zero to 2 decimals."""
    def two_dp(c):
        return F.round(F.coalesce(c, F.lit(0.0)), 2)

    return results.select(
        "array_id", *[F.col(f"inputs.{c}").alias(c) for c in
                      ["latitude", "longitude", "panel_type", "width", "length", "area_m2", "tilt", "azimuth"]],
        two_dp(F.col("inputs.stc_capacity_kw")).alias("capacity_kw_2dp"),
        two_dp(F.col("metrics.annual_output_kwh")).alias("annual_kwh_2dp"),
        two_dp(F.col("metrics.max_hour_output_kw")).alias("peak_kw_2dp"),
    )


def assessment_status(checked: DataFrame, annual: DataFrame) -> DataFrame:
    """``success`` with headline metrics, or ``error`` with the first failing check's message.

    ``checked`` is every request with ``message`` (NULL when assessable).
    """
    joined = checked.select("array_id", "message").join(
        annual.select("array_id", "annual_output_kwh", "max_hour_output_kw"), "array_id", "left")
    ok = F.col("message").isNull()
    return joined.select(
        "array_id",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        "message",
        F.when(ok, F.col("annual_output_kwh")).alias("annual_output_kwh"),
        F.when(ok, F.col("max_hour_output_kw")).alias("max_hour_output_kw"),
    )
