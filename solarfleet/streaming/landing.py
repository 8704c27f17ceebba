"""Structured Streaming jobs that keep keyed tables current as landed files arrive.

A stream only adds what has landed since the last run, through Spark's own file sink: its
log and the checkpoint see to it that every delivery is stored once, also after a stop.
Nothing is kept as state, however many site-hours there are. Readers reduce deliveries by
the same rule as the batch jobs (the latest stamp wins), so late rows of any age count and
repeated ones change nothing. Tables are partitioned by year, so a reader of some years
skips the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarfleet.functions import pv
from solarfleet.functions.solar import with_sun_position
from solarfleet.operators.weather import FILL_VALUE, current_weather
from solarfleet.schemas import IRRADIANCE, MEASURES, POWER_PAYLOADS, WEATHER_HOURLY
from solarfleet.sources.payloads import latest_delivery, parse_power_documents
from solarfleet.sources.tables import read_appended


DOCUMENT_HOURS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    *[field for field in WEATHER_HOURLY.fields if field.name != "loaded_at"],
])
REJECTS = T.StructType([field for field in POWER_PAYLOADS.fields if field.name != "body"] + [T.StructField("reason", T.StringType())])


def landed_stream(spark: SparkSession, folder: str, table: str, schema, files_per_trigger: int = 1_000) -> DataFrame:
    """One landed table, a single Parquet file or a folder of them, read as a stream with a declared schema.

    Old files come first; ``files_per_trigger`` bounds the files of a micro-batch. The path
    is a pattern that matches this table alone: Spark streams a single file only so.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{folder.rstrip('/')}/{table}[.]parquet"))


def add_new_rows(rows: DataFrame, path: str, checkpoint: str, partition_by: list[str]) -> None:
    """Add what has landed since the last run to the table at ``path``, each row once."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", path)
    writer.partitionBy(*partition_by).trigger(availableNow=True).start().awaitTermination()


def stream_weather_landing(spark: SparkSession, folder: str, table_path: str, checkpoint: str) -> DataFrame:
    """Keep the current weather table up to date from landed readings; returns the table after all input."""
    landed = landed_stream(spark, folder, "weather_hourly", WEATHER_HOURLY)
    add_new_rows(landed.withColumn("year", F.year("ts")), table_path, checkpoint, ["year"])
    return current_weather(read_appended(spark, table_path, WEATHER_HOURLY)).select("site_id", "ts", *MEASURES, "loaded_at")


def stream_payload_ingest(spark: SparkSession, folder: str, table_path: str, quarantine_path: str,
                          checkpoint: str) -> DataFrame:
    """Add keyed weather documents to the hourly weather table as they land, bad ones to the quarantine."""
    hours, rejects = parse_power_documents(landed_stream(spark, folder, "power_payloads", POWER_PAYLOADS))
    add_new_rows(hours.withColumn("year", F.year("ts")), table_path, f"{checkpoint}/weather", ["year"])
    add_new_rows(rejects, quarantine_path, f"{checkpoint}/quarantine", ["reason"])
    return latest_delivery(read_appended(spark, table_path, DOCUMENT_HOURS)).select("site_id", "ts", *MEASURES, "payload_id")


def quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected documents, each once however often it was delivered."""
    return read_appended(spark, quarantine_path, REJECTS).dropDuplicates(["payload_id"])


def hourly_power_rows(current: DataFrame, sites: DataFrame, arrays: DataFrame) -> DataFrame:
    """AC kW per array for each current site-hour; missing values take fixed defaults, no interpolation.

    DC and AC power are columns of their own: written out inside one expression they repeat in it,
    and the method Spark generates for the stage outgrows what the JVM compiles.
    """
    cleaned = current.select(
        "site_id", "ts",
        *[F.coalesce(F.when(F.col(m) != F.lit(FILL_VALUE), F.col(m)), F.lit(0.0)).alias(m) for m in IRRADIANCE],
        F.coalesce(F.when(F.col("temp_air") != F.lit(FILL_VALUE), F.col("temp_air")), F.lit(15.0)).alias("temp_air"),
        F.coalesce(F.when(F.col("wind_speed") != F.lit(FILL_VALUE), F.col("wind_speed")), F.lit(0.0))
        .alias("wind_speed"))
    located = cleaned.join(sites.select("site_id", "lat", "lon"), "site_id", "inner")
    sun = with_sun_position(located, temp_air="temp_air", prefix="sun_")
    hours = sun.join(arrays.select("array_id", "site_id", "azimuth", "tilt", "capacity_w", "gamma_pdc"),
                     "site_id", "inner")
    zen = F.col("sun_apparent_zenith")
    cos_aoi = pv.cos_aoi(zen, F.col("sun_azimuth"), F.col("tilt"), F.col("azimuth"))
    hours = hours.withColumn("_cos", cos_aoi).withColumn("_e0", pv.extra_radiation(F.col("ts")))
    poa = (pv.poa_beam(F.col("dni"), F.col("_cos"))
           + pv.poa_sky_diffuse(F.col("dhi"), F.col("dni"), F.col("_e0"), F.col("_cos"), zen, F.col("tilt"))
           + pv.poa_ground_diffuse(F.col("ghi"), F.col("tilt")))
    hours = hours.withColumn("_poa", poa)
    t_cell = pv.cell_temperature(F.col("_poa"), F.col("temp_air"), F.col("wind_speed"))
    hours = hours.withColumn("_dc", pv.dc_power(F.col("_poa"), t_cell, F.col("capacity_w"), F.col("gamma_pdc")))
    hours = hours.withColumn("_ac", pv.ac_power_w(F.col("_dc"), F.col("capacity_w")))
    return hours.select("array_id", "ts", pv.clean_kw(F.col("_ac")).alias("ac_kw"))


def stream_array_daily_energy(spark: SparkSession, folder: str, sites: DataFrame, arrays: DataFrame,
                              table_path: str, checkpoint: str) -> DataFrame:
    """Daily kWh per array on real weather as it stands after all landed input.

    The stream keeps the current weather; arrays join it when the totals are built, so
    requests that arrive later get their days as well.
    """
    current = stream_weather_landing(spark, folder, table_path, checkpoint)
    return (hourly_power_rows(current, sites, arrays).groupBy("array_id", F.to_date("ts").alias("date"))
            .agg(F.sum("ac_kw").alias("kwh"), F.count(F.lit(1)).cast("int").alias("hours")))
