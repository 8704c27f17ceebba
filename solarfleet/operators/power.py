"""Fleet yield: sun positions per site-hour, then plane irradiance and power per array-hour.

Sun positions depend only on the site and the hour, so they are computed once per
site-hour before the join that fans each site's hours out to its arrays. The join is
an equi-join on ``site_id``; adaptive execution splits a site with very many arrays.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions import pv
from solarfleet.functions.solar import sun_position_duckdb_sql, with_sun_position
from solarfleet.operators.weather import BUILD_TYPICAL_WEATHER_SQL

ARRAY_COLUMNS = ["array_id", "site_id", "azimuth", "tilt", "area_m2", "capacity_w", "gamma_pdc"]

# DuckDB restatement of the model chain over the landed tables, used as test oracles.


def site_hours_sql(weather_sql: str) -> str:
    """DuckDB: weather rows of known sites with the sun's position, for test oracles."""
    return sun_position_duckdb_sql(f"""
  SELECT t.*, s.lat, s.lon, t.temp_air AS temp_c
  FROM ({weather_sql}) t JOIN sites s ON t.site_id = s.site_id""")


SITE_HOURS_SQL = site_hours_sql(BUILD_TYPICAL_WEATHER_SQL)

SUN_POSITION_SQL = f"""
SELECT site_id, ts, azimuth, apparent_elevation, apparent_zenith FROM ({SITE_HOURS_SQL})
"""

ASSESSABLE_ARRAYS_SQL = """
SELECT a.array_id, a.site_id, a.project_id, a.requested_at, a.panel_type, a.azimuth AS surface_azimuth,
       a.tilt, a.width, a.length, a.width * a.length AS area_m2,
       a.width * a.length * 1000.0 * p.efficiency AS capacity_w,
       a.width * a.length * 1000.0 * p.efficiency / 1000.0 AS stc_capacity_kw, p.gamma_pdc
FROM pv_arrays a JOIN panels p ON a.panel_type = p.panel_type
WHERE a.site_id IN (SELECT site_id FROM sites) AND a.width IS NOT NULL AND a.length IS NOT NULL
"""

def model_hours_sql(weather_sql: str) -> str:
    """DuckDB: the model chain per array and hour over ``weather_sql``, for test oracles."""
    return f"""
WITH sh AS ({site_hours_sql(weather_sql)}), arr AS ({ASSESSABLE_ARRAYS_SQL}),
h1 AS (
  SELECT arr.array_id, arr.site_id, sh.ts, sh.ghi, sh.dni, sh.dhi, sh.temp_air, sh.wind_speed, arr.tilt,
         arr.capacity_w, arr.gamma_pdc, sh.apparent_zenith AS zen,
         greatest(-1.0, least(1.0, cos(radians(sh.apparent_zenith)) * cos(radians(arr.tilt))
           + sin(radians(sh.apparent_zenith)) * sin(radians(arr.tilt))
             * cos(radians(sh.azimuth - arr.surface_azimuth)))) AS cos_aoi,
         {2.0 * math.pi!r} * CAST(dayofyear(sh.ts AT TIME ZONE 'UTC') - 1 AS DOUBLE) / 365.0 AS b
  FROM sh JOIN arr ON sh.site_id = arr.site_id
), h2 AS (
  SELECT *, 1366.1 * (1.00011 + 0.034221 * cos(b) + 0.00128 * sin(b) + 0.000719 * cos(2.0 * b)
                      + 0.000077 * sin(2.0 * b)) AS e0 FROM h1
), h3 AS (
  SELECT *, greatest(dni * cos_aoi, 0.0) AS poa_beam,
         greatest(dhi * (1.0 - dni / e0) * (1.0 + cos(radians(tilt))) / 2.0, 0.0)
           + greatest(dhi * (dni / e0) * (greatest(cos_aoi, 0.0) / greatest(cos(radians(zen)), 0.01745)), 0.0)
           AS poa_sky,
         ghi * 0.25 * (1.0 - cos(radians(tilt))) / 2.0 AS poa_ground
  FROM h2
), h4 AS (SELECT *, poa_beam + poa_sky + poa_ground AS poa_global FROM h3),
h5 AS (SELECT *, poa_global * exp(-3.47 + -0.0594 * wind_speed) + temp_air + poa_global / 1000.0 * 3.0 AS t_cell
       FROM h4),
h6 AS (SELECT *, capacity_w * (poa_global / 1000.0) * (1.0 + gamma_pdc * (t_cell - 25.0)) AS dc_w FROM h5),
h7 AS (
  SELECT *, CASE WHEN dc_w > 0.0 THEN greatest(0.0, least(0.96 * capacity_w,
              {0.96 / 0.9637!r} * (0.9858 - 0.0162 * (dc_w / capacity_w) - 0.0059 / (dc_w / capacity_w)) * dc_w))
            ELSE 0.0 END / 1000.0 AS ac_raw FROM h6
)
SELECT *, CASE WHEN ac_raw IS NULL OR isnan(ac_raw) THEN 0.0 ELSE ac_raw END AS ac_kw FROM h7
"""


MODEL_HOURS_SQL = model_hours_sql(BUILD_TYPICAL_WEATHER_SQL)

PLANE_IRRADIANCE_SQL = f"""
SELECT array_id, ts, cos_aoi, poa_beam, poa_sky, poa_ground, poa_global FROM ({MODEL_HOURS_SQL})
"""

CELL_TEMPERATURE_SQL = f"SELECT array_id, ts, t_cell FROM ({MODEL_HOURS_SQL})"

DC_POWER_SQL = f"SELECT array_id, ts, dc_w FROM ({MODEL_HOURS_SQL})"

ARRAY_HOURLY_POWER_SQL = f"SELECT array_id, site_id, ts, ac_kw FROM ({MODEL_HOURS_SQL})"


def site_hour_sun(weather: DataFrame, sites: DataFrame, instants: DataFrame | None = None) -> DataFrame:
    """Weather rows of known sites with the sun's azimuth, apparent elevation and zenith.

    The hour label is the instant (no half-hour shift); refraction uses the hour's
    air temperature at standard pressure. ``instants`` is the calendar of hours the
    weather can hold (a year has 8,760); it is broadcast, so the weather is not
    shuffled to meet it.
    """
    located = weather.join(sites.select("site_id", "lat", "lon"), "site_id", "inner")
    return with_sun_position(located, temp_air="temp_air", prefix="sun_", instants=instants,
                             broadcast_instants=instants is not None)


def array_hours(site_hours: DataFrame, arrays: DataFrame) -> DataFrame:
    """Every sized array beside every hour of its site."""
    return site_hours.join(arrays.select(*ARRAY_COLUMNS), "site_id", "inner")


def with_plane_irradiance(hours: DataFrame) -> DataFrame:
    """Incidence and beam, sky and ground irradiance on each fixed plane."""
    zen, saz = F.col("sun_apparent_zenith"), F.col("sun_azimuth")
    tilt, az = F.col("tilt"), F.col("azimuth")
    out = hours.withColumn("cos_aoi", pv.cos_aoi(zen, saz, tilt, az))
    out = out.withColumn("_dni_extra", pv.extra_radiation(F.col("ts")))
    out = out.withColumns({
        "poa_beam": pv.poa_beam(F.col("dni"), F.col("cos_aoi")),
        "poa_sky": pv.poa_sky_diffuse(F.col("dhi"), F.col("dni"), F.col("_dni_extra"), F.col("cos_aoi"), zen, tilt),
        "poa_ground": pv.poa_ground_diffuse(F.col("ghi"), tilt),
    })
    return out.withColumn("poa_global", F.col("poa_beam") + F.col("poa_sky") + F.col("poa_ground")).drop("_dni_extra")


def with_cell_temperature(hours: DataFrame) -> DataFrame:
    return hours.withColumn("t_cell", pv.cell_temperature(F.col("poa_global"), F.col("temp_air"),
                                                          F.col("wind_speed")))


def with_dc_power(hours: DataFrame) -> DataFrame:
    return hours.withColumn("dc_w", pv.dc_power(F.col("poa_global"), F.col("t_cell"), F.col("capacity_w"),
                                                F.col("gamma_pdc")))


def with_ac_power(hours: DataFrame) -> DataFrame:
    """AC power in kW. The watts are a column first: inside ``clean_kw`` their formula would be repeated."""
    watts = hours.withColumn("_ac_w", pv.ac_power_w(F.col("dc_w"), F.col("capacity_w")))
    return watts.withColumn("ac_kw", pv.clean_kw(F.col("_ac_w"))).drop("_ac_w")


def modelled(hours: DataFrame) -> DataFrame:
    """Array hours through the whole model chain: every intermediate column kept."""
    return with_ac_power(with_dc_power(with_cell_temperature(with_plane_irradiance(hours))))


def model_hours(weather: DataFrame, sites: DataFrame, arrays: DataFrame,
                instants: DataFrame | None = None) -> DataFrame:
    """Site weather through the whole model chain: every intermediate column kept."""
    return modelled(array_hours(site_hour_sun(weather, sites, instants), arrays))


def generation(weather: DataFrame, sites: DataFrame, arrays: DataFrame,
               instants: DataFrame | None = None) -> DataFrame:
    """Hourly AC output in kW per array: ``(array_id, site_id, ts, ac_kw)``."""
    return model_hours(weather, sites, arrays, instants).select("array_id", "site_id", "ts", "ac_kw")
