"""Weather cleaning: current readings, year windows, fill values, gap filling and typical years.

Every operator is keyed by ``(site_id, ts)`` and partitions its windows by ``site_id``.
A site's rows are bounded by its hours (about 8,784 per year), so no window group
grows with the size of the fleet.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.schemas import IRRADIANCE, MEASURES

FILL_VALUE = -999.0
DEFAULT_TEMP_AIR = 15.0
DEFAULT_WIND_SPEED = 0.0

LEAP_DAY_FILTER = "WHERE NOT (month(ts AT TIME ZONE 'UTC') = 2 AND day(ts AT TIME ZONE 'UTC') = 29)"

# DuckDB statement of current_weather over the landed table, used as a test oracle.
CURRENT_WEATHER_SQL = """
WITH latest AS (
  SELECT site_id, ts, max(loaded_at) AS loaded_at FROM weather_hourly GROUP BY site_id, ts
)
SELECT w.site_id, w.ts, max(w.ghi) AS ghi, max(w.dni) AS dni, max(w.dhi) AS dhi,
       max(w.temp_air) AS temp_air, max(w.wind_speed) AS wind_speed, l.loaded_at
FROM weather_hourly w JOIN latest l
  ON w.site_id = l.site_id AND w.ts = l.ts AND w.loaded_at = l.loaded_at
GROUP BY w.site_id, w.ts, l.loaded_at
"""

SELECT_YEAR_WINDOW_SQL = """
SELECT * FROM weather_hourly
WHERE ts >= make_timestamptz(2019, 1, 1, 0, 0, 0, 'UTC') AND ts < make_timestamptz(2024, 1, 1, 0, 0, 0, 'UTC')
"""

DROP_LEAP_DAYS_SQL = """
SELECT * FROM weather_hourly
WHERE NOT (month(ts AT TIME ZONE 'UTC') = 2 AND day(ts AT TIME ZONE 'UTC') = 29)
"""

CLEAN_SENTINELS_SQL = """
WITH latest AS (
  SELECT site_id, ts, max(loaded_at) AS loaded_at FROM weather_hourly GROUP BY site_id, ts
), cur AS (
  SELECT w.site_id, w.ts, max(w.ghi) AS ghi, max(w.dni) AS dni, max(w.dhi) AS dhi,
         max(w.temp_air) AS temp_air, max(w.wind_speed) AS wind_speed
  FROM weather_hourly w JOIN latest l
    ON w.site_id = l.site_id AND w.ts = l.ts AND w.loaded_at = l.loaded_at
  GROUP BY w.site_id, w.ts
), nulled AS (
  SELECT site_id, ts, nullif(ghi, -999.0) AS ghi, nullif(dni, -999.0) AS dni, nullif(dhi, -999.0) AS dhi,
         nullif(temp_air, -999.0) AS temp_air, nullif(wind_speed, -999.0) AS wind_speed FROM cur
)
SELECT site_id, ts, coalesce(ghi, 0.0) AS ghi, coalesce(dni, 0.0) AS dni, coalesce(dhi, 0.0) AS dhi,
       temp_air, wind_speed,
       CAST((ghi IS NULL)::INT + (dni IS NULL)::INT + (dhi IS NULL)::INT AS INTEGER) AS filled_irradiance
FROM nulled
"""


# Cleaned current weather without 29 February, gaps filled per site by row position.
INTERPOLATE_GAPS_SQL = """
WITH latest AS (
  SELECT site_id, ts, max(loaded_at) AS loaded_at FROM weather_hourly GROUP BY site_id, ts
), cur AS (
  SELECT w.site_id, w.ts, max(w.ghi) AS ghi, max(w.dni) AS dni, max(w.dhi) AS dhi,
         max(w.temp_air) AS temp_air, max(w.wind_speed) AS wind_speed
  FROM weather_hourly w JOIN latest l
    ON w.site_id = l.site_id AND w.ts = l.ts AND w.loaded_at = l.loaded_at
  GROUP BY w.site_id, w.ts
), cleaned AS (
  SELECT site_id, ts, coalesce(nullif(ghi, -999.0), 0.0) AS ghi, coalesce(nullif(dni, -999.0), 0.0) AS dni,
         coalesce(nullif(dhi, -999.0), 0.0) AS dhi, nullif(temp_air, -999.0) AS temp_air,
         nullif(wind_speed, -999.0) AS wind_speed,
         row_number() OVER (PARTITION BY site_id ORDER BY ts) AS r
  FROM cur
  WHERE NOT (month(ts AT TIME ZONE 'UTC') = 2 AND day(ts AT TIME ZONE 'UTC') = 29)
), neighbours AS (
  SELECT *,
    last_value(temp_air IGNORE NULLS) OVER w_before AS t_pv,
    last_value(CASE WHEN temp_air IS NOT NULL THEN r END IGNORE NULLS) OVER w_before AS t_pr,
    first_value(temp_air IGNORE NULLS) OVER w_after AS t_nv,
    first_value(CASE WHEN temp_air IS NOT NULL THEN r END IGNORE NULLS) OVER w_after AS t_nr,
    last_value(wind_speed IGNORE NULLS) OVER w_before AS w_pv,
    last_value(CASE WHEN wind_speed IS NOT NULL THEN r END IGNORE NULLS) OVER w_before AS w_pr,
    first_value(wind_speed IGNORE NULLS) OVER w_after AS w_nv,
    first_value(CASE WHEN wind_speed IS NOT NULL THEN r END IGNORE NULLS) OVER w_after AS w_nr
  FROM cleaned
  WINDOW w_before AS (PARTITION BY site_id ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_after AS (PARTITION BY site_id ORDER BY r ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT site_id, ts, ghi, dni, dhi,
  CASE WHEN temp_air IS NOT NULL THEN temp_air
       WHEN t_pr IS NOT NULL AND t_nr IS NOT NULL THEN t_pv + (t_nv - t_pv) * (r - t_pr) / (t_nr - t_pr)
       WHEN t_pr IS NOT NULL THEN t_pv ELSE 15.0 END AS temp_air,
  CASE WHEN wind_speed IS NOT NULL THEN wind_speed
       WHEN w_pr IS NOT NULL AND w_nr IS NOT NULL THEN w_pv + (w_nv - w_pv) * (r - w_pr) / (w_nr - w_pr)
       WHEN w_pr IS NOT NULL THEN w_pv ELSE 0.0 END AS wind_speed
FROM neighbours
"""

# Per landed site: repeats, corrections, hours, missing hours, fill values, NULLs and late rows.
WEATHER_QUALITY_REPORT_SQL = """
WITH copies AS (
  SELECT site_id, ts, ghi, dni, dhi, temp_air, wind_speed, loaded_at, count(*) AS n
  FROM weather_hourly GROUP BY ALL
), latest AS (
  SELECT site_id, ts, max(loaded_at) AS loaded_at FROM weather_hourly GROUP BY site_id, ts
), cur AS (
  SELECT w.site_id, w.ts, max(w.ghi) AS ghi, max(w.dni) AS dni, max(w.dhi) AS dhi,
         max(w.temp_air) AS temp_air, max(w.wind_speed) AS wind_speed
  FROM weather_hourly w JOIN latest l
    ON w.site_id = l.site_id AND w.ts = l.ts AND w.loaded_at = l.loaded_at
  GROUP BY w.site_id, w.ts
), per_hour AS (
  SELECT site_id, ts, sum(n) AS rows_landed, sum(n - 1) AS repeats, count(*) AS versions,
         sum(CASE WHEN loaded_at > ts + INTERVAL 168 HOUR THEN n ELSE 0 END) AS late
  FROM copies GROUP BY site_id, ts
), per_site AS (
  SELECT h.site_id, sum(rows_landed) AS rows_landed, sum(repeats) AS exact_repeats,
         sum(CASE WHEN versions >= 2 THEN 1 ELSE 0 END) AS corrected_hours, count(*) AS hours,
         sum(CASE WHEN h.ts BETWEEN TIMESTAMPTZ '2019-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-30 23:00:00+00'
                  THEN 1 ELSE 0 END) AS in_span,
         sum(late) AS late_rows,
         sum(coalesce((c.ghi = -999.0)::INT, 0) + coalesce((c.dni = -999.0)::INT, 0)
             + coalesce((c.dhi = -999.0)::INT, 0) + coalesce((c.temp_air = -999.0)::INT, 0)
             + coalesce((c.wind_speed = -999.0)::INT, 0)) AS fill_values,
         sum((c.ghi IS NULL)::INT + (c.dni IS NULL)::INT + (c.dhi IS NULL)::INT + (c.temp_air IS NULL)::INT
             + (c.wind_speed IS NULL)::INT) AS null_values
  FROM per_hour h JOIN cur c ON h.site_id = c.site_id AND h.ts = c.ts
  GROUP BY h.site_id
)
SELECT p.site_id, CAST(rows_landed AS BIGINT) AS rows_landed, CAST(exact_repeats AS BIGINT) AS exact_repeats,
       CAST(corrected_hours AS BIGINT) AS corrected_hours, CAST(hours AS BIGINT) AS hours,
       CAST(48192 - in_span AS BIGINT) AS missing_hours,
       CAST(fill_values AS BIGINT) AS fill_values, CAST(null_values AS BIGINT) AS null_values,
       CAST(late_rows AS BIGINT) AS late_rows, p.site_id IN (SELECT site_id FROM sites) AS known_site
FROM per_site p
"""

FIVE_YEARS = "ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-01 00:00:00+00'"

# Cleaned current weather of known sites in 2019-2023, gaps filled by row position.
_FILLED_WINDOW_SQL = """
WITH windowed AS (
  SELECT * FROM weather_hourly
  WHERE site_id IN (SELECT site_id FROM sites)
    AND {span}
), latest AS (
  SELECT site_id, ts, max(loaded_at) AS loaded_at FROM windowed GROUP BY site_id, ts
), cur AS (
  SELECT w.site_id, w.ts, max(w.ghi) AS ghi, max(w.dni) AS dni, max(w.dhi) AS dhi,
         max(w.temp_air) AS temp_air, max(w.wind_speed) AS wind_speed
  FROM windowed w JOIN latest l ON w.site_id = l.site_id AND w.ts = l.ts AND w.loaded_at = l.loaded_at
  GROUP BY w.site_id, w.ts
), cleaned AS (
  SELECT site_id, ts, coalesce(nullif(ghi, -999.0), 0.0) AS ghi, coalesce(nullif(dni, -999.0), 0.0) AS dni,
         coalesce(nullif(dhi, -999.0), 0.0) AS dhi, nullif(temp_air, -999.0) AS temp_air,
         nullif(wind_speed, -999.0) AS wind_speed,
         row_number() OVER (PARTITION BY site_id ORDER BY ts) AS r
  FROM cur
  {leap_filter}
), neighbours AS (
  SELECT *,
    last_value(temp_air IGNORE NULLS) OVER w_before AS t_pv,
    last_value(CASE WHEN temp_air IS NOT NULL THEN r END IGNORE NULLS) OVER w_before AS t_pr,
    first_value(temp_air IGNORE NULLS) OVER w_after AS t_nv,
    first_value(CASE WHEN temp_air IS NOT NULL THEN r END IGNORE NULLS) OVER w_after AS t_nr,
    last_value(wind_speed IGNORE NULLS) OVER w_before AS w_pv,
    last_value(CASE WHEN wind_speed IS NOT NULL THEN r END IGNORE NULLS) OVER w_before AS w_pr,
    first_value(wind_speed IGNORE NULLS) OVER w_after AS w_nv,
    first_value(CASE WHEN wind_speed IS NOT NULL THEN r END IGNORE NULLS) OVER w_after AS w_nr
  FROM cleaned
  WINDOW w_before AS (PARTITION BY site_id ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_after AS (PARTITION BY site_id ORDER BY r ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
  SELECT site_id, ts, ghi, dni, dhi,
    CASE WHEN temp_air IS NOT NULL THEN temp_air
         WHEN t_pr IS NOT NULL AND t_nr IS NOT NULL THEN t_pv + (t_nv - t_pv) * (r - t_pr) / (t_nr - t_pr)
         WHEN t_pr IS NOT NULL THEN t_pv ELSE 15.0 END AS temp_air,
    CASE WHEN wind_speed IS NOT NULL THEN wind_speed
         WHEN w_pr IS NOT NULL AND w_nr IS NOT NULL THEN w_pv + (w_nv - w_pv) * (r - w_pr) / (w_nr - w_pr)
         WHEN w_pr IS NOT NULL THEN w_pv ELSE 0.0 END AS wind_speed
  FROM neighbours
)
SELECT * FROM filled
"""

# Typical 2023 year of each known site with all 8,760 month-day-hours, from 2019-2023.
BUILD_TYPICAL_WEATHER_SQL = f"""
WITH filled AS ({_FILLED_WINDOW_SQL.format(span=FIVE_YEARS, leap_filter=LEAP_DAY_FILTER)}),
grouped AS (
  SELECT site_id, month(ts AT TIME ZONE 'UTC') AS m, day(ts AT TIME ZONE 'UTC') AS d,
         hour(ts AT TIME ZONE 'UTC') AS h, avg(ghi) AS ghi, avg(dni) AS dni, avg(dhi) AS dhi,
         avg(temp_air) AS temp_air, avg(wind_speed) AS wind_speed
  FROM filled GROUP BY ALL
), complete AS (SELECT site_id FROM grouped GROUP BY site_id HAVING count(*) = 8760)
SELECT site_id, make_timestamptz(2023, m, d, h, 0, 0, 'UTC') AS ts, ghi, dni, dhi, temp_air, wind_speed
FROM grouped WHERE site_id IN (SELECT site_id FROM complete)
"""

# The real hours of 2019-2023 per known site, cleaned and gap-filled with 29 February kept.
REAL_WEATHER_SQL = _FILLED_WINDOW_SQL.format(span=FIVE_YEARS, leap_filter="")

# Every whole hour that has landed, cleaned and gap-filled in the same way.
WHOLE_HOURS_SQL = _FILLED_WINDOW_SQL.format(span="ts = date_trunc('hour', ts)", leap_filter="")

# Every current hour with fill values and NULLs replaced by fixed defaults, no interpolation.
CURRENT_WITH_DEFAULTS_SQL = f"""
WITH cur AS ({CURRENT_WEATHER_SQL})
SELECT site_id, ts,
       coalesce(nullif(ghi, -999.0), 0.0) AS ghi, coalesce(nullif(dni, -999.0), 0.0) AS dni,
       coalesce(nullif(dhi, -999.0), 0.0) AS dhi, coalesce(nullif(temp_air, -999.0), 15.0) AS temp_air,
       coalesce(nullif(wind_speed, -999.0), 0.0) AS wind_speed
FROM cur WHERE site_id IN (SELECT site_id FROM sites)
"""

def current_weather(weather_hourly: DataFrame) -> DataFrame:
    """One current row per ``(site_id, ts)``: the latest ``loaded_at`` wins.

    Rows tied on the latest ``loaded_at`` are merged measure by measure, keeping the
    greatest non-NULL value. ``max(struct(loaded_at, value))`` expresses both rules in
    one aggregate, so duplicates collapse map-side before the shuffle and the result
    does not depend on row order or on how often a row repeats.
    """
    aggs = [F.max("loaded_at").alias("loaded_at")]
    aggs += [F.max(F.struct(F.col("loaded_at").alias("l"), F.col(m).alias("v"))).alias(f"_{m}") for m in MEASURES]
    out = weather_hourly.groupBy("site_id", "ts").agg(*aggs)
    return out.select("site_id", "ts", *[F.col(f"_{m}.v").alias(m) for m in MEASURES], "loaded_at")


def year_window_bounds(end_year: int, num_years: int = 5) -> tuple[str, str]:
    return f"{end_year - num_years + 1}-01-01 00:00:00", f"{end_year + 1}-01-01 00:00:00"


def select_year_window(weather: DataFrame, end_year: int, num_years: int = 5, ts: str = "ts") -> DataFrame:
    """Rows of whole UTC years ``end_year - num_years + 1`` to ``end_year`` (half-open on ``ts``).

    A plain range filter on the timestamp, so Parquet row groups outside the window
    are skipped at the scan.
    """
    start, end = year_window_bounds(end_year, num_years)
    return weather.filter((F.col(ts) >= F.to_timestamp(F.lit(start))) & (F.col(ts) < F.to_timestamp(F.lit(end))))


def is_leap_day(ts: Column) -> Column:
    return (F.month(ts) == 2) & (F.dayofmonth(ts) == 29)


def drop_leap_days(series: DataFrame, ts: str = "ts") -> DataFrame:
    """Remove every 29 February hour (UTC); everything else passes through unchanged."""
    return series.filter(~is_leap_day(F.col(ts)))


def clean_sentinels(weather: DataFrame, fill_value: float = FILL_VALUE) -> DataFrame:
    """Fill values become NULL in every measure; missing irradiance then becomes 0.

    ``filled_irradiance`` counts, per row, how many of ghi, dni and dhi were set to 0.
    Temperature and wind stay NULL for :func:`interpolate_gaps`.
    """
    nulled = weather.withColumns({m: F.when(F.col(m) == F.lit(fill_value), F.lit(None)).otherwise(F.col(m))
                                  for m in MEASURES})
    filled = sum((F.col(m).isNull().cast("int") for m in IRRADIANCE), F.lit(0))
    return (nulled.withColumn("filled_irradiance", filled.cast("int"))
            .withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in IRRADIANCE}))


def interpolate_gaps(weather: DataFrame, key: str = "site_id", ts: str = "ts",
                     columns: dict[str, float] | None = None) -> DataFrame:
    """Fill NULL temperature and wind by linear interpolation over row position.

    Rows are ranked by ``ts`` within each key; missing hours are not rows and do not
    count. After the last known value it is repeated; before the first, and in a key
    with none, the default is used (15 degrees C, 0 m/s). Two running frames, one
    ascending and one descending, find the neighbouring known values in linear time, for all
    columns at once, so rows are sorted once in each order.
    """
    columns = columns or {"temp_air": DEFAULT_TEMP_AIR, "wind_speed": DEFAULT_WIND_SPEED}
    order = Window.partitionBy(key).orderBy(F.col(ts))
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(key).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    out = weather.withColumn("_rank", F.row_number().over(order))
    known, filled = {}, {}
    for name, default in columns.items():
        known_rank = F.when(F.col(name).isNotNull(), F.col("_rank"))
        known |= {
            f"_pv_{name}": F.last(F.col(name), ignorenulls=True).over(before),
            f"_pr_{name}": F.last(known_rank, ignorenulls=True).over(before),
            f"_nv_{name}": F.last(F.col(name), ignorenulls=True).over(after),
            f"_nr_{name}": F.last(known_rank, ignorenulls=True).over(after),
        }
        pv, pr, nv, nr = (F.col(f"_{part}_{name}") for part in ("pv", "pr", "nv", "nr"))
        between = pv + (nv - pv) * (F.col("_rank") - pr).cast("double") / (nr - pr).cast("double")
        filled[name] = (F.when(F.col(name).isNotNull(), F.col(name))
                        .when(pr.isNotNull() & nr.isNotNull(), between)
                        .when(pr.isNotNull(), pv)
                        .otherwise(F.lit(float(default))))
    return out.withColumns(known).withColumns(filled).drop("_rank", *known)


def label_year_for(end_year: int) -> int:
    """The typical year is labelled ``end_year``, or the year before when that is a leap year."""
    return end_year - 1 if calendar.isleap(end_year) else end_year


HOURS_PER_TYPICAL_YEAR = 8760


def current_weather_by_site(weather_hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Current weather of known sites with all hours of a site in one partition, as gap filling needs them.

    Landed rows are dealt by site before they are reduced. Reducing first would shuffle them twice,
    and the first time as aggregation buffers that are wider than the rows.
    """
    known = weather_hourly.join(sites.select("site_id"), "site_id", "left_semi")
    return current_weather(known.repartition("site_id"))


def clean_weather_window(weather_hourly: DataFrame, sites: DataFrame, end_year: int = 2023,
                         num_years: int = 5, keep_leap_days: bool = False) -> DataFrame:
    """Current weather of known sites in the year window, fill values removed and gaps filled."""
    landed = select_year_window(weather_hourly, end_year, num_years)
    if not keep_leap_days:
        landed = drop_leap_days(landed)
    return interpolate_gaps(clean_sentinels(current_weather_by_site(landed, sites)).drop("filled_irradiance"))


def whole_hours(weather_hourly: DataFrame) -> DataFrame:
    return weather_hourly.where(F.date_trunc("hour", "ts") == F.col("ts"))


def clean_whole_hours(weather_hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Current weather of known sites on every whole UTC hour that landed, fill values removed and gaps filled."""
    return interpolate_gaps(clean_sentinels(current_weather_by_site(whole_hours(weather_hourly), sites)).drop("filled_irradiance"))


def typical_year_weather(weather_hourly: DataFrame, sites: DataFrame, end_year: int = 2023,
                         num_years: int = 5) -> tuple[DataFrame, DataFrame]:
    """Average cleaned hourly weather per site over the years into one 8,760-hour year.

    Returns ``(typical, rejects)``. A site missing any month-day-hour, or without
    rows, gives no typical rows and one reject with a reason. Averaging runs on the
    ``site_id`` partitioning left by gap filling, so it adds no shuffle.
    """
    label_year = label_year_for(end_year)
    filled = clean_weather_window(weather_hourly, sites, end_year, num_years)
    grouped = (filled.withColumns({"_m": F.month("ts"), "_d": F.dayofmonth("ts"), "_h": F.hour("ts")})
               .groupBy("site_id", "_m", "_d", "_h")
               .agg(*[F.avg(m).alias(m) for m in MEASURES]))
    per_site = Window.partitionBy("site_id")
    counted = grouped.withColumn("_hours", F.count(F.lit(1)).over(per_site))
    typical = (counted.filter(F.col("_hours") == HOURS_PER_TYPICAL_YEAR)
               .withColumn("ts", F.make_timestamp(F.lit(label_year), F.col("_m"), F.col("_d"), F.col("_h"),
                                                  F.lit(0), F.lit(0), F.lit("UTC")))
               .select("site_id", "ts", *MEASURES))
    hours = counted.groupBy("site_id").agg(F.max("_hours").alias("hours"))
    rejects = (sites.select("site_id").join(hours, "site_id", "left")
               .filter(F.col("hours").isNull() | (F.col("hours") < HOURS_PER_TYPICAL_YEAR))
               .select("site_id",
                       F.when(F.col("hours").isNull(), F.lit("no weather rows in the year window"))
                       .otherwise(F.format_string("only %d of 8760 month-day-hours", F.col("hours")))
                       .alias("reason")))
    return typical, rejects


def weather_quality_report(weather_hourly: DataFrame, sites: DataFrame,
                           span_start: str = "2019-01-01 00:00:00", span_end: str = "2024-06-30 23:00:00",
                           late_after_days: int = 7) -> DataFrame:
    """Per landed site: repeats, corrections, missing hours, fill values, NULLs and late rows."""
    start_s = f"timestamp'{span_start}'"
    end_s = f"timestamp'{span_end}'"
    cols = ["site_id", "ts", *MEASURES, "loaded_at"]
    per_row = weather_hourly.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_hour = per_row.groupBy("site_id", "ts").agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("loaded_at") > F.col("ts") + F.expr(f"INTERVAL {late_after_days} DAYS"),
                     F.col("_copies")).otherwise(0)).alias("_late"),
        F.max("loaded_at").alias("_latest"),
        *[F.max(F.struct(F.col("loaded_at").alias("l"), F.col(m).alias("v"))).alias(f"_{m}") for m in MEASURES],
    )
    in_span = F.expr(f"ts >= {start_s} AND ts <= {end_s}")
    fills = sum((F.when(F.col(f"_{m}.v") == F.lit(FILL_VALUE), 1).otherwise(0) for m in MEASURES), F.lit(0))
    nulls = sum((F.when(F.col(f"_{m}.v").isNull(), 1).otherwise(0) for m in MEASURES), F.lit(0))
    span_hours = F.expr(f"CAST((unix_seconds({end_s}) - unix_seconds({start_s})) / 3600 + 1 AS BIGINT)")
    report = per_hour.groupBy("site_id").agg(
        F.sum("_rows").cast("bigint").alias("rows_landed"),
        F.sum("_repeats").cast("bigint").alias("exact_repeats"),
        F.sum(F.when(F.col("_distinct") >= 2, 1).otherwise(0)).cast("bigint").alias("corrected_hours"),
        F.count(F.lit(1)).cast("bigint").alias("hours"),
        F.sum(F.when(in_span, 1).otherwise(0)).cast("bigint").alias("_hours_in_span"),
        F.sum(fills).cast("bigint").alias("fill_values"),
        F.sum(nulls).cast("bigint").alias("null_values"),
        F.sum("_late").cast("bigint").alias("late_rows"),
    )
    known = sites.select("site_id").distinct().withColumn("known_site", F.lit(True))
    return (report.withColumn("missing_hours", (span_hours - F.col("_hours_in_span")).cast("bigint"))
            .join(known, "site_id", "left")
            .select("site_id", "rows_landed", "exact_repeats", "corrected_hours", "hours", "missing_hours",
                    "fill_values", "null_values", "late_rows",
                    F.coalesce(F.col("known_site"), F.lit(False)).alias("known_site")))


def weather_coverage_by_year(weather_hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Per known site and UTC year: hours present, hours missing and values cleaning has to fill.

    Shows which years can enter a typical year: ``missing_hours`` against the calendar,
    ``filled_irradiance`` measures set to 0 and the temperature and wind gaps that gap
    filling interpolates.
    """
    cleaned = clean_sentinels(current_weather(weather_hourly)).join(sites.select("site_id"), "site_id", "left_semi")
    year = F.year("ts")
    hours_in_year = F.when(F.expr("(year(ts) % 4 = 0 AND year(ts) % 100 != 0) OR year(ts) % 400 = 0"), 8784) \
        .otherwise(8760)
    return (cleaned.groupBy("site_id", year.alias("year"))
            .agg(F.count(F.lit(1)).alias("hours"), F.max(hours_in_year).alias("_calendar"),
                 F.sum("filled_irradiance").cast("bigint").alias("filled_irradiance"),
                 F.sum(F.col("temp_air").isNull().cast("int")).cast("bigint").alias("temp_gaps"),
                 F.sum(F.col("wind_speed").isNull().cast("int")).cast("bigint").alias("wind_gaps"))
            .select("site_id", F.col("year").cast("int").alias("year"), F.col("hours").cast("bigint").alias("hours"),
                    (F.col("_calendar") - F.col("hours")).cast("bigint").alias("missing_hours"),
                    "filled_irradiance", "temp_gaps", "wind_gaps"))


WEATHER_COVERAGE_BY_YEAR_SQL = f"""
WITH c AS ({CLEAN_SENTINELS_SQL}), raw AS ({CURRENT_WEATHER_SQL}),
k AS (
  SELECT c.site_id, CAST(year(c.ts AT TIME ZONE 'UTC') AS INTEGER) AS year, c.filled_irradiance,
         (nullif(raw.temp_air, -999.0) IS NULL)::INT AS tg, (nullif(raw.wind_speed, -999.0) IS NULL)::INT AS wg
  FROM c JOIN raw ON c.site_id = raw.site_id AND c.ts = raw.ts
  WHERE c.site_id IN (SELECT site_id FROM sites)
)
SELECT site_id, year, count(*) AS hours,
       CAST(CASE WHEN (year % 4 = 0 AND year % 100 != 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END - count(*)
            AS BIGINT) AS missing_hours,
       CAST(sum(filled_irradiance) AS BIGINT) AS filled_irradiance, CAST(sum(tg) AS BIGINT) AS temp_gaps,
       CAST(sum(wg) AS BIGINT) AS wind_gaps
FROM k GROUP BY site_id, year
"""
