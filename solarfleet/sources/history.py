"""The append-only assessment history: landed JSON lines and the records added to them.

Added records lie in a table of their own, one JSON line each with its keys beside it.
``whole_history`` puts them after the landed lines, so every reader of the history sees both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarfleet.schemas import RUN_LOG, RUN_RECORD
from solarfleet.sources.tables import read_appended

BLANK_LINE = r"^\s*$"
SAVED_RUNS = T.StructType(RUN_LOG.fields + [
    T.StructField("array_id", T.LongType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
])


def parse_records(run_log: DataFrame) -> DataFrame:
    """Typed records of the non-blank lines; a line that is not a JSON record fails the job."""
    lines = run_log.filter(~F.col("line").rlike(BLANK_LINE))
    return lines.select("line_no", F.from_json("line", RUN_RECORD, {"mode": "FAILFAST"}).alias("r"))


def read_run_history(run_log: DataFrame) -> DataFrame:
    """One row per non-blank history line, with the headline fields and the whole hourly series."""
    rec = parse_records(run_log)
    return rec.select(
        "line_no", F.col("r.project_id").alias("project_id"), F.col("r.run_id").alias("run_id"),
        F.col("r.timestamp").alias("timestamp"),
        F.col("r.inputs.latitude").alias("latitude"), F.col("r.inputs.longitude").alias("longitude"),
        F.col("r.inputs.panel_type").alias("panel_type"),
        F.col("r.inputs.stc_capacity_kw").alias("stc_capacity_kw"),
        F.col("r.metrics.annual_output_kwh").alias("annual_output_kwh"),
        F.col("r.metrics.max_hour_output_kw").alias("max_hour_output_kw"),
        F.size("r.raw_hourly_kw").cast("int").alias("n_hourly"),
        F.col("r.raw_hourly_kw").alias("raw_hourly_kw"),
    ).withColumn("n_hourly", F.when(F.col("raw_hourly_kw").isNull(), F.lit(None).cast("int"))
                 .otherwise(F.col("n_hourly")))


def saved_runs(spark: SparkSession, path: str) -> DataFrame:
    """Records added to the history: their line, and array, project, run id and number in the project."""
    return read_appended(spark, path, SAVED_RUNS)


def whole_history(run_log: DataFrame, saved: DataFrame) -> DataFrame:
    """Lines of the history as landed, then those added since."""
    return run_log.select("line_no", "line").unionByName(saved.select("line_no", "line"))
