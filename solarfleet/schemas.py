"""Declared schemas of the landed tables and of the history record."""

from pyspark.sql import types as T

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("tz", T.StringType()),
    T.StructField("view_centre", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

PV_ARRAYS = T.StructType([
    T.StructField("array_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("azimuth", T.DoubleType()),
    T.StructField("tilt", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("panel_type", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

PANELS = T.StructType([
    T.StructField("panel_type", T.StringType()),
    T.StructField("efficiency", T.DoubleType()),
    T.StructField("gamma_pdc", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

MEASURES = ["ghi", "dni", "dhi", "temp_air", "wind_speed"]
IRRADIANCE = ["ghi", "dni", "dhi"]

WEATHER_HOURLY = T.StructType(
    [T.StructField("site_id", T.LongType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("loaded_at", T.TimestampType())]
)

POWER_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

METEO_ARRAYS = ["shortwave_radiation", "direct_normal_irradiance", "diffuse_radiation",
                "temperature_2m", "wind_speed_10m"]

METEO_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("start_s", T.LongType()),
        T.StructField("end_s", T.LongType()),
        T.StructField("step_s", T.LongType()),
        T.StructField("wind_unit", T.StringType()),
    ]
    + [T.StructField(a, T.ArrayType(T.DoubleType())) for a in METEO_ARRAYS]
)

TERRAIN_PROFILES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("azimuth", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
])

LIDAR_DATASETS = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("catalog_rank", T.IntegerType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
    T.StructField("title", T.StringType()),
])

LIDAR_TILES = T.StructType([
    T.StructField("tile_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
])

LIDAR_POINTS = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("tile_id", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

RUN_LOG = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "sites": SITES,
    "pv_arrays": PV_ARRAYS,
    "panels": PANELS,
    "weather_hourly": WEATHER_HOURLY,
    "power_payloads": POWER_PAYLOADS,
    "power_documents": POWER_PAYLOADS,
    "meteo_payloads": METEO_PAYLOADS,
    "terrain_profiles": TERRAIN_PROFILES,
    "lidar_datasets": LIDAR_DATASETS,
    "lidar_tiles": LIDAR_TILES,
    "lidar_points": LIDAR_POINTS,
    "run_log": RUN_LOG,
}

# One assessment record of the run history, as appended by save_assessment_runs.
RUN_INPUTS = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("azimuth", T.DoubleType()),
    T.StructField("tilt", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("panel_type", T.StringType()),
    T.StructField("stc_capacity_kw", T.DoubleType()),
])

DAY_KWH = T.StructType([T.StructField("date", T.StringType()), T.StructField("kwh", T.DoubleType())])
SPELL_KWH = T.StructType([
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("total_kwh", T.DoubleType()),
])

RUN_METRICS = T.StructType([
    T.StructField("annual_output_kwh", T.DoubleType()),
    T.StructField("max_hour_output_kw", T.DoubleType()),
    T.StructField("extremes", T.StructType([
        T.StructField("best_day", DAY_KWH),
        T.StructField("worst_day", DAY_KWH),
        T.StructField("worst_3_consecutive_days", SPELL_KWH),
    ])),
    T.StructField("monthly_hourly_profiles_kw", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
    T.StructField("seasonal_daily_profiles_kw", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
])

RUN_RECORD = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("array_id", T.LongType()),
    T.StructField("inputs", RUN_INPUTS),
    T.StructField("metrics", RUN_METRICS),
    T.StructField("raw_hourly_kw", T.ArrayType(T.DoubleType())),
])

# One assessment result before it is given a run id.
RESULT_DOCUMENT = T.StructType([
    T.StructField("array_id", T.LongType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    *[field for field in RUN_RECORD.fields if field.name in ("inputs", "metrics", "raw_hourly_kw")],
])
