"""Operators over the assessment history: run ids, project views and combined series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.ranking import ordinal_within_group
from solarfleet.operators.metrics import ANNUAL_SUMMARY_SQL

COMBINED_HOURS = 8760

READ_RUN_HISTORY_SQL = """
SELECT line_no,
       json_extract_string(line, '$.project_id') AS project_id,
       json_extract_string(line, '$.run_id') AS run_id,
       json_extract_string(line, '$.timestamp') AS timestamp,
       CAST(json_extract(line, '$.inputs.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(line, '$.inputs.longitude') AS DOUBLE) AS longitude,
       json_extract_string(line, '$.inputs.panel_type') AS panel_type,
       CAST(json_extract(line, '$.inputs.stc_capacity_kw') AS DOUBLE) AS stc_capacity_kw,
       CAST(json_extract(line, '$.metrics.annual_output_kwh') AS DOUBLE) AS annual_output_kwh,
       CAST(json_extract(line, '$.metrics.max_hour_output_kw') AS DOUBLE) AS max_hour_output_kw,
       CAST(json_array_length(line, '$.raw_hourly_kw') AS INTEGER) AS n_hourly,
       CAST(json_extract(line, '$.raw_hourly_kw') AS DOUBLE[]) AS raw_hourly_kw
FROM run_log
WHERE NOT regexp_matches(line, '^\\s*$')
"""

LATEST_RUNS_PER_PROJECT_SQL = """
WITH h AS (
  SELECT line_no, json_extract_string(line, '$.project_id') AS project_id,
         json_extract_string(line, '$.run_id') AS run_id,
         json_extract_string(line, '$.timestamp') AS ts_text,
         CAST(json_extract(line, '$.metrics.annual_output_kwh') AS DOUBLE) AS annual
  FROM run_log WHERE NOT regexp_matches(line, '^\\s*$')
)
SELECT project_id, count(*) AS runs,
       arg_max(run_id, (TRY_CAST(ts_text AS TIMESTAMP), line_no)) AS latest_run_id,
       arg_max(ts_text, (TRY_CAST(ts_text AS TIMESTAMP), line_no)) AS latest_timestamp,
       arg_max(annual, (TRY_CAST(ts_text AS TIMESTAMP), line_no)) AS latest_annual_output_kwh
FROM h GROUP BY project_id
"""


COMBINE_PROJECT_ARRAYS_SQL = f"""
WITH h AS ({READ_RUN_HISTORY_SQL}),
runs AS (SELECT project_id, count(*) AS runs FROM h GROUP BY project_id),
cells AS (
  SELECT project_id, pos, sum(coalesce(kw, 0.0)) AS kw
  FROM (SELECT project_id, unnest(raw_hourly_kw) AS kw, generate_subscripts(raw_hourly_kw, 1) - 1 AS pos FROM h)
  WHERE pos < 8760 GROUP BY project_id, pos
), grid AS (
  SELECT r.project_id, p.pos FROM runs r CROSS JOIN (SELECT range AS pos FROM range(8760)) p
), combined AS (
  SELECT g.project_id, list(coalesce(c.kw, 0.0) ORDER BY g.pos) AS combined_kw
  FROM grid g LEFT JOIN cells c ON g.project_id = c.project_id AND g.pos = c.pos
  GROUP BY g.project_id
)
SELECT r.project_id, r.runs, list_sum(c.combined_kw) AS annual_output_kwh,
       list_max(c.combined_kw) AS max_hour_output_kw, c.combined_kw
FROM runs r JOIN combined c ON r.project_id = c.project_id
"""

ANNUAL_SURFACE_SQL = f"""
WITH h AS ({READ_RUN_HISTORY_SQL})
SELECT line_no, run_id, CAST(d AS INTEGER) AS day, raw_hourly_kw[24 * (d - 1) + 1 : 24 * d] AS kw
FROM h, range(1, 366) AS t(d)
WHERE n_hourly >= 8760
"""


ASSIGN_RUN_IDS_SQL = f"""
WITH h AS ({READ_RUN_HISTORY_SQL}), an AS ({ANNUAL_SUMMARY_SQL}),
counts AS (SELECT project_id, count(*) AS c FROM h GROUP BY project_id),
new AS (
  SELECT a.array_id, a.project_id,
         row_number() OVER (PARTITION BY a.project_id ORDER BY a.requested_at, a.array_id) AS pos
  FROM an JOIN pv_arrays a ON an.array_id = a.array_id
)
SELECT n.array_id, n.project_id, CAST(coalesce(c.c, 0) + n.pos AS BIGINT) AS seq,
       printf('%s-%03d', n.project_id, coalesce(c.c, 0) + n.pos) AS run_id
FROM new n LEFT JOIN counts c ON n.project_id = c.project_id
"""


def history_counts(history: DataFrame) -> DataFrame:
    """Number of stored records per exact project_id."""
    return history.groupBy("project_id").agg(F.count(F.lit(1)).alias("_earlier"))


def assign_run_ids(new_runs: DataFrame, history: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """``<project>-NNN`` numbering after the project's stored records, by request time then array_id.

    NNN is the count of earlier records plus the run's position, zero-padded to at
    least three digits. Positions come from a skew-safe ordinal, so one fleet-wide
    project never lands in a single task. ``numbered`` holds runs with their ``seq``; numbers
    go on after the highest of them, which matters where a stopped run left gaps.
    """
    positioned = ordinal_within_group(new_runs.select("array_id", "project_id", "requested_at"),
                                      ["project_id"], ["requested_at", "array_id"], "_pos")
    counted = positioned.join(history_counts(history), "project_id", "left")
    taken = F.coalesce(F.col("_earlier"), F.lit(0))
    if numbered is not None:
        counted = counted.join(numbered.groupBy("project_id").agg(F.max("seq").alias("_highest")), "project_id", "left")
        taken = F.greatest(taken, F.coalesce(F.col("_highest"), F.lit(0)))
    seq = (taken + F.col("_pos")).cast("bigint")
    return counted.select("array_id", "project_id", seq.alias("seq"),
                          F.format_string("%s-%03d", F.col("project_id"), seq).alias("run_id"))


def latest_runs_per_project(history: DataFrame) -> DataFrame:
    """Run count and latest record (by local timestamp, then line_no) of every exact project."""
    when = F.col("timestamp").try_cast("timestamp_ntz")
    latest = F.max(F.struct(when.alias("t"), F.col("line_no").alias("n"), F.col("run_id").alias("r"),
                            F.col("timestamp").alias("s"), F.col("annual_output_kwh").alias("a")))
    agg = history.groupBy("project_id").agg(F.count(F.lit(1)).alias("runs"), latest.alias("_l"))
    return agg.select("project_id", "runs", F.col("_l.r").alias("latest_run_id"),
                      F.col("_l.s").alias("latest_timestamp"), F.col("_l.a").alias("latest_annual_output_kwh"))


def combine_project_arrays(history: DataFrame, hours: int = COMBINED_HOURS) -> DataFrame:
    """Hour-by-hour sum of every stored series in a project, with its annual and peak output.

    Series are exploded to ``(project, position)`` and summed with map-side partial
    aggregation, so a large project is combined across many tasks; only the final
    8,760 sums per project are gathered into a list.
    """
    runs = history.groupBy("project_id").agg(F.count(F.lit(1)).alias("runs"))
    cells = (history.select("project_id", F.posexplode("raw_hourly_kw").alias("pos", "kw"))
             .filter(F.col("pos") < hours)
             .groupBy("project_id", "pos").agg(F.sum(F.coalesce(F.col("kw"), F.lit(0.0))).alias("kw")))
    absent = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda p: F.struct(p.alias("pos"), F.lit(0.0).alias("kw")))
    calendar = runs.select("project_id", "runs", F.explode(absent).alias("_c")).select("project_id", "_c.*", "runs")
    out = (cells.withColumn("runs", F.lit(0).cast("long")).unionByName(calendar)
           .groupBy("project_id", "pos").agg(F.sum("kw").alias("kw"), F.max("runs").alias("runs"))
           .groupBy("project_id").agg(F.max("runs").alias("runs"), F.sort_array(F.collect_list(F.struct("pos", "kw"))).alias("_cells"))
           .withColumn("combined_kw", F.transform("_cells", lambda c: c["kw"])))
    return out.select("project_id", F.col("runs").cast("bigint").alias("runs"),
                      F.aggregate("combined_kw", F.lit(0.0), lambda a, x: a + x).alias("annual_output_kwh"),
                      F.array_max("combined_kw").alias("max_hour_output_kw"), "combined_kw")
