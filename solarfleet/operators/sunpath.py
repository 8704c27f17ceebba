"""Sun paths on the solstices and equinox in each site's local time, and shading by the skyline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions import pv
from solarfleet.functions.solar import sun_position_duckdb_sql, with_sun_position
from solarfleet.operators.horizon import SITE_HORIZON_SQL, horizon_at
from solarfleet.operators.power import SUN_POSITION_SQL
from solarfleet.operators.weather import drop_leap_days

# Season names with the local date of their sun path.
SEASON_DATES = [("Summer Solstice", "2026-12-21"), ("Equinox", "2026-03-21"), ("Winter Solstice", "2026-06-21")]
PATH_TEMP_C = 12.0
PATH_MIN_ELEVATION = -5.0
SCORE_PER_DEGREE = 0.08


def _local_instants_sql(step_minutes: int) -> str:
    per_day = 24 * 60 // step_minutes
    days = ", ".join(f"('{name}', TIMESTAMP '{day} 00:00:00')" for name, day in SEASON_DATES)
    return f"""
SELECT s.site_id, s.lat, s.lon, 12.0 AS temp_c, d.season,
       printf('%02d', CAST(k * {step_minutes} // 60 AS INTEGER)) AS local_hour,
       (d.midnight + to_minutes(CAST(k * {step_minutes} AS BIGINT))) AT TIME ZONE s.tz AS ts
FROM sites s, (VALUES {days}) d(season, midnight), range({per_day}) r(k)
WHERE s.tz IS NOT NULL
"""


def _horizon_lookup_sql(probes_sql: str) -> str:
    """DuckDB: horizon elevation at each probe's azimuth mod 360, ends held, no wrap (brute force)."""
    return f"""
WITH p AS ({probes_sql}),
samples AS (SELECT site_id, azimuth AS x, avg(elevation) AS y FROM ({SITE_HORIZON_SQL}) GROUP BY site_id, azimuth),
pairs AS (
  SELECT p.site_id, p.ts, ((p.azimuth % 360) + 360) % 360 AS probe_az,
         max(s.x) FILTER (WHERE s.x <= ((p.azimuth % 360) + 360) % 360) AS x0,
         arg_max(s.y, s.x) FILTER (WHERE s.x <= ((p.azimuth % 360) + 360) % 360) AS y0,
         min(s.x) FILTER (WHERE s.x > ((p.azimuth % 360) + 360) % 360) AS x1,
         arg_min(s.y, s.x) FILTER (WHERE s.x > ((p.azimuth % 360) + 360) % 360) AS y1
  FROM p JOIN samples s ON p.site_id = s.site_id GROUP BY p.site_id, p.ts, p.azimuth
)
SELECT p.*, CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL THEN y0
                 ELSE y0 + (y1 - y0) * ((probe_az - x0) / (x1 - x0)) END AS horizon_elevation
FROM p JOIN pairs ON p.site_id = pairs.site_id AND p.ts = pairs.ts
"""


# DuckDB restatements over the landed tables, used as test oracles.
SEASONAL_SUN_PATHS_SQL = f"""
SELECT site_id, season, ts, azimuth, apparent_elevation
FROM ({sun_position_duckdb_sql(_local_instants_sql(10))}) WHERE apparent_elevation > -5.0
"""

CLASSIFY_SUN_PATHS_SQL = f"""
SELECT site_id, season, ts, azimuth, apparent_elevation, horizon_elevation,
       NOT (apparent_elevation < horizon_elevation) AS visible
FROM ({_horizon_lookup_sql(SEASONAL_SUN_PATHS_SQL)})
"""

HOURLY_SHADE_MARKERS_SQL = f"""
WITH m AS ({_horizon_lookup_sql(
    "SELECT site_id, season, ts, local_hour, azimuth, apparent_elevation FROM ("
    + sun_position_duckdb_sql(_local_instants_sql(60)) + ") WHERE apparent_elevation >= 0.0")})
SELECT site_id, season, ts, local_hour, azimuth, apparent_elevation, horizon_elevation,
       apparent_elevation < horizon_elevation AS shaded,
       CASE WHEN NOT (apparent_elevation < horizon_elevation) THEN greatest(0.0, 0.08 * apparent_elevation) END AS score
FROM m
"""

HORIZON_AT_SQL = f"""
SELECT site_id, ts, azimuth, horizon_elevation, apparent_elevation < horizon_elevation AS shaded
FROM ({_horizon_lookup_sql(SUN_POSITION_SQL)})
"""


def local_instants(sites: DataFrame, step_minutes: int, seasons=SEASON_DATES) -> DataFrame:
    """Every ``step_minutes`` of local time over each season's date, as UTC instants.

    Sites without a time zone give no rows. Local wall times are converted with the
    site's zone, so days with a clock change keep their true instants.
    """
    season_col = F.array(*[F.struct(F.lit(name).alias("season"), F.to_date(F.lit(day)).alias("_day"))
                           for name, day in seasons])
    per_day = 24 * 60 // step_minutes
    zoned = sites.filter(F.col("tz").isNotNull()).select("site_id", "lat", "lon", "tz")
    days = zoned.withColumn("_s", F.explode(season_col)).select("*", "_s.season", "_s._day").drop("_s")
    steps = days.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))))
    minutes = F.col("_k") * F.lit(step_minutes)
    wall = F.make_timestamp(F.year("_day"), F.month("_day"), F.dayofmonth("_day"), (minutes / 60).cast("int"),
                            (minutes % 60).cast("int"), F.lit(0), F.lit("UTC"))
    return (steps.withColumn("local_hour", F.format_string("%02d", (minutes / 60).cast("int")))
            .withColumn("ts", F.to_utc_timestamp(wall, F.col("tz"))).drop("_k", "_day"))


def seasonal_sun_paths(sites: DataFrame, step_minutes: int = 10) -> DataFrame:
    """Sun azimuth and apparent elevation every ``step_minutes`` of the three local dates, above -5 degrees."""
    pos = with_sun_position(local_instants(sites, step_minutes), temp_air=PATH_TEMP_C)
    return (pos.filter(F.col("apparent_elevation") > F.lit(PATH_MIN_ELEVATION))
            .select("site_id", "season", "ts", "azimuth", "apparent_elevation"))


def hourly_shade_markers(sites: DataFrame, horizon: DataFrame) -> DataFrame:
    """Hourly sun markers above the horizontal, shaded when strictly below the skyline, with a display score."""
    pos = with_sun_position(local_instants(sites, 60), temp_air=PATH_TEMP_C)
    up = pos.filter(F.col("apparent_elevation") >= F.lit(0.0)).select(
        "site_id", "season", "ts", "local_hour", "azimuth", "apparent_elevation")
    marked = horizon_at(up, horizon)
    shaded = F.col("apparent_elevation") < F.col("horizon_elevation")
    return marked.select("site_id", "season", "ts", "local_hour", "azimuth", "apparent_elevation",
                         "horizon_elevation", shaded.alias("shaded"),
                         F.when(~shaded, F.greatest(F.lit(0.0), F.lit(SCORE_PER_DEGREE) * F.col("apparent_elevation")))
                         .alias("score"))


def classify_sun_paths(paths: DataFrame, horizon: DataFrame) -> DataFrame:
    """Each path sample visible unless strictly below the skyline."""
    marked = horizon_at(paths, horizon)
    return marked.select("site_id", "season", "ts", "azimuth", "apparent_elevation", "horizon_elevation",
                         (~(F.col("apparent_elevation") < F.col("horizon_elevation"))).alias("visible"))


def shaded_yield(model_hours: DataFrame) -> DataFrame:
    """Typical-year energy with and without shading, and the loss, per array.

    While the sun is strictly below the site's skyline the beam term is cut; sky and
    ground diffuse light still reach the plane. Sites without a skyline lose nothing.
    ``model_hours`` carries ``horizon_elevation``, looked up once per site and hour.
    """
    shaded = F.coalesce(F.col("sun_apparent_elevation") < F.col("horizon_elevation"), F.lit(False))
    poa = F.when(shaded, F.col("poa_sky") + F.col("poa_ground")).otherwise(F.col("poa_global"))
    t_cell = pv.cell_temperature(F.col("_poa"), F.col("temp_air"), F.col("wind_speed"))
    hours = (drop_leap_days(model_hours).withColumn("_shaded", shaded).withColumn("_poa", poa)
             .withColumn("_dc", pv.dc_power(F.col("_poa"), t_cell, F.col("capacity_w"), F.col("gamma_pdc")))
             .withColumn("_ac", pv.clean_kw(pv.ac_power_w(F.col("_dc"), F.col("capacity_w")))))
    agg = hours.groupBy("array_id", "site_id").agg(
        F.sum("ac_kw").alias("annual_output_kwh"),
        F.sum("_ac").alias("shaded_output_kwh"),
        F.sum(F.when(F.col("_shaded") & (F.col("sun_apparent_elevation") > 0), 1).otherwise(0))
        .cast("bigint").alias("shaded_daylight_hours"),
    )
    loss = F.col("annual_output_kwh") - F.col("shaded_output_kwh")
    return agg.select("array_id", "site_id", "annual_output_kwh", "shaded_output_kwh", loss.alias("shade_loss_kwh"),
                      F.try_divide(loss * F.lit(100.0), F.col("annual_output_kwh")).alias("shade_loss_pct"),
                      "shaded_daylight_hours")
