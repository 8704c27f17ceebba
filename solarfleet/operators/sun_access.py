"""Direct sun behind a skyline: through the year, and at several mounting heights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.solar import with_sun_position
from solarfleet.operators.horizon import horizon_at
from solarfleet.operators.sunpath import PATH_TEMP_C

STEP_MINUTES = 10

INSTANTS_PER_PIECE = 1_000
"""Instants of one site that a task takes at once."""


def calendar_length(year: int, step_minutes: int = STEP_MINUTES) -> int:
    """Number of UTC instants that fall on a date of ``year`` in some time zone."""
    return int((_first_instant(year + 1) - _first_instant(year) + dt.timedelta(hours=30)) / dt.timedelta(minutes=step_minutes)) + 1


def _first_instant(year: int) -> dt.datetime:
    return dt.datetime(year - 1, 12, 31, 8, tzinfo=dt.timezone.utc)


def _instant(number: Column, year: int, step_minutes: int) -> Column:
    return F.timestamp_seconds(F.lit(int(_first_instant(year).timestamp())) + number * F.lit(60 * step_minutes))


def solar_access_calendar(sites: DataFrame, horizon: DataFrame, year: int = 2026, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Per site and local date: first and last instant with direct sun, and minutes clear and hidden.

    The sun is up above elevation 0, and hidden while it is up and strictly below the skyline.
    Each date of the year has a row, also when the sun never rises; a date with a clock change
    has its true number of instants. Sites without a time zone or a skyline give no rows.

    Each site's year is cut into pieces that are dealt over all tasks. Skylines grow with the
    sites, so they are joined by a shuffle, never sent whole to every task.
    """
    spark = sites.sparkSession
    length = calendar_length(year, step_minutes)
    known = (sites.filter("tz IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").select("site_id", "lat", "lon", "tz")
             .join(horizon.select("site_id").distinct().hint("merge"), "site_id", "left_semi"))
    pieces = (known.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(length - 1), F.lit(INSTANTS_PER_PIECE))))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "site_id", "first"))
    last = F.least(F.col("first") + INSTANTS_PER_PIECE, F.lit(length)) - 1
    local = (pieces.select("site_id", "lat", "lon", "tz", F.explode(F.sequence("first", last)).alias("number"))
             .withColumn("ts", _instant(F.col("number"), year, step_minutes)).drop("number")
             .withColumn("local_date", F.to_date(F.from_utc_timestamp("ts", F.col("tz")))).filter(F.year("local_date") == year))
    instants = spark.range(length).select(_instant(F.col("id"), year, step_minutes).alias("ts"))  # a calendar: its size is known in advance
    sun = with_sun_position(local, temp_air=PATH_TEMP_C, instants=instants, broadcast_instants=True)
    up = sun.filter("apparent_elevation > 0").select("site_id", "ts", "local_date", "azimuth", "apparent_elevation")
    hidden = F.col("apparent_elevation") < F.col("horizon_elevation")
    day = horizon_at(up.hint("merge"), horizon).groupBy("site_id", "local_date").agg(*_access(~hidden, hidden, step_minutes))
    dates = local.groupBy("site_id", "local_date").agg(*_access(F.lit(False), F.lit(False), step_minutes))
    return day.unionByName(dates).groupBy("site_id", "local_date").agg(
        F.min("first_clear").alias("first_clear"), F.max("last_clear").alias("last_clear"),
        F.sum("clear_minutes").cast("int").alias("clear_minutes"), F.sum("hidden_minutes").cast("int").alias("hidden_minutes"))


def _access(clear: Column, hidden: Column, step_minutes: int) -> list[Column]:
    seen = F.when(clear, F.col("ts"))
    return [F.min(seen).alias("first_clear"), F.max(seen).alias("last_clear"),
            (F.count_if(clear) * step_minutes).alias("clear_minutes"), (F.count_if(hidden) * step_minutes).alias("hidden_minutes")]


def mounting_height_shading(site_hours: DataFrame, horizons: DataFrame) -> DataFrame:
    """Per site and mounting height: hours with the sun up, those behind the skyline, and the beam they lose.

    ``horizons`` has a skyline for each ``site_id``, a struct of ``site`` and ``height_m``.
    """
    views = horizons.select("site_id").distinct().withColumn("_site", F.col("site_id.site"))
    sunny = site_hours.filter(F.col("sun_apparent_elevation") > 0).select(
        F.col("site_id").alias("_site"), "ts", "sun_azimuth", "sun_apparent_elevation", "dni")
    marked = horizon_at(sunny.join(views, "_site", "inner"), horizons, azimuth="sun_azimuth")
    shaded = F.col("sun_apparent_elevation") < F.col("horizon_elevation")
    return (marked.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("sun_hours"), F.count_if(shaded).alias("shaded_hours"),
                 (F.sum("dni") / 1000.0).alias("dni_kwh_m2"),
                 (F.coalesce(F.sum(F.when(shaded, F.col("dni"))), F.lit(0.0)) / 1000.0).alias("lost_dni_kwh_m2"))
            .select("site_id.site", "site_id.height_m", "sun_hours", "shaded_hours", "dni_kwh_m2", "lost_dni_kwh_m2")
            .withColumnRenamed("site", "site_id"))
