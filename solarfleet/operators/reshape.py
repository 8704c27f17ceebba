"""Reshaping hourly series: day-by-hour grids, CSV grid export and 365 x 24 surfaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.operators.power import ARRAY_HOURLY_POWER_SQL
from solarfleet.operators.weather import BUILD_TYPICAL_WEATHER_SQL

HOURS = list(range(24))
DAYS_PER_SURFACE = 365
SURFACE_VALUES = DAYS_PER_SURFACE * 24


def _grid_sql(source: str, key: str, value: str) -> str:
    cells = ", ".join(f"max({value}) FILTER (WHERE hour(ts AT TIME ZONE 'UTC') = {h}) AS h{h}" for h in HOURS)
    return f"""
WITH src AS ({source}),
dups AS (SELECT DISTINCT {key} FROM (SELECT {key}, ts, count(*) AS n FROM src GROUP BY ALL) WHERE n > 1)
SELECT {key}, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, {cells}
FROM src WHERE {key} NOT IN (SELECT {key} FROM dups) GROUP BY ALL
"""


def _metric_grid_sql() -> str:
    measures = ["ghi", "dni", "dhi", "temp_air", "wind_speed"]
    weather = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, site_id AS series_key, ts, {m} AS value FROM typ" for m in measures)
    cells = ", ".join(f"max(value) FILTER (WHERE hour(ts AT TIME ZONE 'UTC') = {h}) AS h{h}" for h in HOURS)
    return f"""
WITH typ AS ({BUILD_TYPICAL_WEATHER_SQL}), gen AS ({ARRAY_HOURLY_POWER_SQL}),
src AS ({weather} UNION ALL SELECT 'ac_kw' AS metric, array_id AS series_key, ts, ac_kw AS value FROM gen),
dups AS (SELECT DISTINCT metric, series_key FROM (SELECT metric, series_key, ts, count(*) AS n FROM src GROUP BY ALL)
         WHERE n > 1)
SELECT metric, series_key, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, {cells}
FROM src WHERE (metric, series_key) NOT IN (SELECT (metric, series_key) FROM dups) GROUP BY ALL
"""


# DuckDB restatement of the exported grids, used as a test oracle.
EXPORT_METRIC_GRIDS_SQL = _metric_grid_sql()


# DuckDB restatement of the generation grid, used as a test oracle.
DAY_HOUR_GRID_SQL = _grid_sql(ARRAY_HOURLY_POWER_SQL, "array_id", "ac_kw")


def day_hour_grid(series: DataFrame, key: str, value: str, ts: str = "ts") -> tuple[DataFrame, DataFrame]:
    """One row per key and UTC date with columns ``h0``..``h23``. Returns ``(grid, duplicates)``.

    The pivot is a conditional aggregate over a fixed list of hours, so no pass over the
    data is needed to discover pivot values. A series with two rows for one date-hour
    gives no rows and is listed in ``duplicates`` with its number of repeated hours.
    """
    hour = F.hour(ts)
    cells = [F.max(F.when(hour == h, F.col(value))).alias(f"h{h}") for h in HOURS]
    counts = [F.sum(F.when(hour == h, 1).otherwise(0)).alias(f"_n{h}") for h in HOURS]
    grid = series.groupBy(key, F.to_date(ts).alias("date")).agg(*cells, *counts)
    repeated = sum((F.when(F.col(f"_n{h}") > 1, 1).otherwise(0) for h in HOURS), F.lit(0))
    grid = grid.withColumn("_repeated", repeated)
    duplicates = (grid.filter(F.col("_repeated") > 0).groupBy(key)
                  .agg(F.sum("_repeated").cast("bigint").alias("repeated_hours")))
    clean = (grid.join(duplicates.select(key), key, "left_anti")
             .select(key, "date", *[f"h{h}" for h in HOURS]))
    return clean, duplicates


def metric_series(typical_weather: DataFrame, generation: DataFrame, measures: list[str]) -> DataFrame:
    """The typical weather measures (keyed by site) and power (keyed by array) as one long series."""
    weather_long = typical_weather.select(
        F.col("site_id").alias("series_key"), "ts",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in measures]))
        .alias("_m")).select(F.col("_m.metric").alias("metric"), "series_key", "ts", F.col("_m.value").alias("value"))
    power_long = generation.select(F.lit("ac_kw").alias("metric"), F.col("array_id").alias("series_key"), "ts",
                                   F.col("ac_kw").alias("value"))
    return weather_long.unionByName(power_long)


def metric_grids(long: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Day-by-hour grids of every (metric, series_key); a series key is the pair."""
    keyed = long.withColumn("_k", F.struct("metric", "series_key"))
    grid, dups = day_hour_grid(keyed, "_k", "value")
    out = grid.select(F.col("_k.metric").alias("metric"), F.col("_k.series_key").alias("series_key"), "date",
                      *[f"h{h}" for h in HOURS])
    return out, dups.select(F.col("_k.metric").alias("metric"), F.col("_k.series_key").alias("series_key"),
                            "repeated_hours")


def write_metric_grids(grids: DataFrame, path: str) -> None:
    """CSV grids, one folder per metric, header ``series_key,date,0,...,23``.

    Every task writes its own rows into the metric folders, sorted by series and date;
    no task gathers a whole metric, which at fleet scale is every array's year.
    """
    renamed = grids.select("metric", "series_key", F.date_format("date", "yyyy-MM-dd").alias("date"),
                           *[F.col(f"h{h}").alias(str(h)) for h in HOURS])
    (renamed.sortWithinPartitions("metric", "series_key", "date")
     .write.partitionBy("metric").option("header", True).mode("errorifexists").csv(path))


def annual_surface(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First 8,760 hourly values of each record as days 1-365 by hours 0-23. Returns ``(surface, too_short)``."""
    ok = F.col("n_hourly") >= SURFACE_VALUES
    days = F.sequence(F.lit(1), F.lit(DAYS_PER_SURFACE))
    surface = (history.filter(ok)
               .select("line_no", "run_id", "raw_hourly_kw", F.explode(days).alias("day"))
               .select("line_no", "run_id", "day",
                       F.slice("raw_hourly_kw", F.lit(24) * (F.col("day") - F.lit(1)) + F.lit(1), F.lit(24))
                       .alias("kw")))
    too_short = history.filter(~ok | F.col("n_hourly").isNull()).select("line_no", "run_id", "n_hourly")
    return surface, too_short
