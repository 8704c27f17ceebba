"""A typical year made of real months: no hour is averaged, so clouds and clear days keep their shape.

For each site and calendar month the real month is taken whose distribution of daily
irradiation is closest to that of all candidate years together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.operators.weather import FIVE_YEARS, LEAP_DAY_FILTER, _FILLED_WINDOW_SQL, label_year_for
from solarfleet.schemas import MEASURES

# Distribution functions by counting, over every pair of days of a site and month.
REPRESENTATIVE_YEAR_SQL = f"""
WITH hours AS (
  SELECT *, CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS y, month(ts AT TIME ZONE 'UTC') AS m,
         day(ts AT TIME ZONE 'UTC') AS d FROM ({_FILLED_WINDOW_SQL.format(span=FIVE_YEARS, leap_filter=LEAP_DAY_FILTER)})
), days AS (SELECT site_id, y, m, d, round(sum(ghi), 6) AS total FROM hours GROUP BY site_id, y, m, d),
full_months AS (
  SELECT site_id, y, m FROM days GROUP BY site_id, y, m
  HAVING count(*) = CASE WHEN m = 2 THEN 28 ELSE day(last_day(make_date(y, m, 1))) END
), kept AS (SELECT days.* FROM days JOIN full_months USING (site_id, y, m)),
shares AS (
  SELECT a.site_id, a.y, a.m, a.d,
         sum((b.total <= a.total)::INT)::DOUBLE / count(*) AS f,
         sum((b.total <= a.total AND b.y = a.y)::INT)::DOUBLE / sum((b.y = a.y)::INT) AS g
  FROM kept a JOIN kept b ON a.site_id = b.site_id AND a.m = b.m GROUP BY a.site_id, a.y, a.m, a.d
), ranked AS (
  SELECT site_id, y, m, row_number() OVER (PARTITION BY site_id, m ORDER BY round(avg(abs(f - g)), 9), y) AS place
  FROM shares GROUP BY site_id, y, m
), chosen AS (
  SELECT * FROM ranked WHERE place = 1
    AND site_id IN (SELECT site_id FROM ranked WHERE place = 1 GROUP BY site_id HAVING count(*) = 12)
)
SELECT h.site_id, make_timestamptz(2023, h.m, h.d, hour(h.ts AT TIME ZONE 'UTC'), 0, 0, 'UTC') AS ts, h.y AS source_year,
       h.ghi, h.dni, h.dhi, h.temp_air, h.wind_speed
FROM hours h JOIN chosen c ON h.site_id = c.site_id AND h.m = c.m AND h.y = c.y
"""


def representative_months(cleaned: DataFrame) -> DataFrame:
    """The chosen real year for each site and calendar month: ``(site_id, month, source_year)``.

    A year is a candidate for a month if every day of it has a row, 29 February aside. Its
    distance is the mean gap between two shares of days with no more irradiation than a day
    of its own: among all candidates' days, and among its own. The earliest year wins ties.
    All of it works on daily totals, of which a site and month have one per day and year.
    """
    days = (cleaned.groupBy("site_id", F.year("ts").alias("source_year"), F.month("ts").alias("month"), F.to_date("ts").alias("_day"))
            .agg(F.round(F.sum("ghi"), 6).alias("_total")))
    own = Window.partitionBy("site_id", "month", "source_year")
    calendar = F.when(F.col("month") == 2, 28).otherwise(F.dayofmonth(F.last_day("_day")))
    candidates = days.withColumn("_days", F.count(F.lit(1)).over(own)).filter(F.col("_days") == calendar)
    among_all = F.cume_dist().over(Window.partitionBy("site_id", "month").orderBy("_total"))
    among_own = F.cume_dist().over(own.orderBy("_total"))
    distance = F.round(F.avg(F.abs(F.col("_all") - F.col("_own"))), 9)
    return (candidates.withColumns({"_all": among_all, "_own": among_own})
            .groupBy("site_id", "month", "source_year").agg(distance.alias("_distance"))
            .groupBy("site_id", "month").agg(F.min(F.struct("_distance", "source_year")).alias("_best"))
            .select("site_id", "month", F.col("_best.source_year").alias("source_year")))


def representative_year(cleaned: DataFrame, sites: DataFrame, end_year: int = 2023) -> tuple[DataFrame, DataFrame]:
    """Hours of the chosen months, moved to one label year, and the sites that lack a month.

    ``cleaned`` holds gap-filled hourly weather of real years without 29 February; it is read
    more than once, so pass a written table. A site without a candidate for every month gives
    no hours and one row of rejects, with the months that lack one.
    """
    months = representative_months(cleaned)
    lacking = (sites.select("site_id").distinct().join(months.groupBy("site_id").agg(F.collect_set("month").alias("_found")), "site_id", "left")
               .select("site_id", F.array_except(F.sequence(F.lit(1), F.lit(12)), F.coalesce("_found", F.array().cast("array<int>")))
                       .alias("months_without_candidate"))
               .filter(F.size("months_without_candidate") > 0))
    chosen = months.join(lacking.select("site_id"), "site_id", "left_anti")
    moved = F.make_timestamp(F.lit(label_year_for(end_year)), F.month("ts"), F.dayofmonth("ts"), F.hour("ts"), F.minute("ts"),
                             F.second("ts"), F.lit("UTC"))
    hours = (cleaned.withColumns({"month": F.month("ts"), "source_year": F.year("ts")})
             .join(chosen, ["site_id", "month", "source_year"], "inner")
             .select("site_id", moved.alias("ts"), "source_year", *MEASURES))
    return hours, lacking
