"""Fleet and project roll-ups: panel what-ifs, specific-yield rankings and quantiles, project summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.functions import pv
from solarfleet.functions.ranking import top_k_per_group
from solarfleet.operators.metrics import ANNUAL_SUMMARY_SQL
from solarfleet.operators.power import MODEL_HOURS_SQL
from solarfleet.operators.results import ASSESSMENT_STATUS_SQL
from solarfleet.operators.weather import drop_leap_days

QUANTILE_ACCURACY = 10_000

# DuckDB restatements over the landed tables, used as test oracles.
PROJECT_PORTFOLIO_SUMMARY_SQL = f"""
WITH st AS ({ASSESSMENT_STATUS_SQL}), an AS ({ANNUAL_SUMMARY_SQL}),
j AS (
  SELECT a.project_id, st.status, an.stc_capacity_kw, an.annual_output_kwh
  FROM pv_arrays a LEFT JOIN st ON a.array_id = st.array_id LEFT JOIN an ON a.array_id = an.array_id
), agg AS (
  SELECT project_id, count(*) AS requests,
         CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS assessed,
         CAST(sum(CASE WHEN status = 'success' THEN 0 ELSE 1 END) AS BIGINT) AS failed,
         coalesce(sum(CASE WHEN status = 'success' THEN stc_capacity_kw END), 0.0) AS capacity_kw,
         coalesce(sum(CASE WHEN status = 'success' THEN annual_output_kwh END), 0.0) AS annual_kwh
  FROM j GROUP BY project_id
)
SELECT *, CASE WHEN capacity_kw <> 0 THEN annual_kwh / capacity_kw END AS kwh_per_kwp FROM agg
"""

SPECIFIC_YIELD_RANKING_SQL = f"""
WITH an AS ({ANNUAL_SUMMARY_SQL}),
y AS (SELECT a.project_id, an.array_id, an.annual_output_kwh / an.stc_capacity_kw AS specific_yield
      FROM an JOIN pv_arrays a ON an.array_id = a.array_id),
r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY specific_yield DESC, array_id) AS rank FROM y)
SELECT project_id, CAST(rank AS INTEGER) AS rank, array_id, specific_yield FROM r WHERE rank <= 10
"""

PANEL_TYPE_COMPARISON_SQL = f"""
WITH mh AS ({MODEL_HOURS_SQL}),
areas AS (SELECT array_id, width * length AS area_m2 FROM pv_arrays),
hours AS (
  SELECT mh.site_id, mh.array_id, areas.area_m2, mh.poa_global, mh.t_cell
  FROM mh JOIN areas ON mh.array_id = areas.array_id
  WHERE NOT (month(mh.ts AT TIME ZONE 'UTC') = 2 AND day(mh.ts AT TIME ZONE 'UTC') = 29)
), crossed AS (
  SELECT h.*, p.panel_type AS what_if_panel, h.area_m2 * 1000.0 * p.efficiency AS cap, p.gamma_pdc
  FROM hours h CROSS JOIN panels p
), dc AS (SELECT *, cap * (poa_global / 1000.0) * (1.0 + gamma_pdc * (t_cell - 25.0)) AS dc_w FROM crossed),
ac AS (
  SELECT *, CASE WHEN dc_w > 0.0 THEN greatest(0.0, least(0.96 * cap,
              0.9961606309017329 * (0.9858 - 0.0162 * (dc_w / cap) - 0.0059 / (dc_w / cap)) * dc_w))
            ELSE 0.0 END / 1000.0 AS ac_raw FROM dc
), per_array AS (
  SELECT site_id, array_id, what_if_panel,
         sum(CASE WHEN ac_raw IS NULL OR isnan(ac_raw) THEN 0.0 ELSE ac_raw END) AS annual_kwh,
         max(cap) / 1000.0 AS capacity_kw
  FROM ac GROUP BY site_id, array_id, what_if_panel
), per_site AS (
  SELECT site_id, what_if_panel AS panel_type, count(*) AS arrays, sum(capacity_kw) AS capacity_kw,
         sum(annual_kwh) AS annual_kwh
  FROM per_array GROUP BY site_id, what_if_panel
)
SELECT site_id, panel_type, arrays, capacity_kw, annual_kwh,
       CASE WHEN capacity_kw <> 0 THEN annual_kwh / capacity_kw END AS kwh_per_kwp,
       CAST(dense_rank() OVER (PARTITION BY site_id ORDER BY annual_kwh DESC) AS INTEGER) AS rank
FROM per_site
"""


def panel_what_if(model_hours: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typical-year kWh of every array under every catalog panel.

    Plane irradiance and cell temperature do not depend on the panel, so they are
    computed once per array-hour; only DC and AC power are evaluated per panel. The
    catalog is a validated dimension of checked size, broadcast to every task.
    """
    hours = drop_leap_days(model_hours).select("array_id", "site_id", "area_m2", "poa_global", "t_cell")
    panels = F.broadcast(catalog.select(F.col("panel_type").alias("what_if_panel"),
                                        F.col("efficiency").alias("_eff"), F.col("gamma_pdc").alias("_gamma")))
    crossed = hours.crossJoin(panels).withColumn("_cap", F.col("area_m2") * F.lit(1000.0) * F.col("_eff"))
    dc = pv.dc_power(F.col("poa_global"), F.col("t_cell"), F.col("_cap"), F.col("_gamma"))
    return (crossed.withColumn("_dc", dc).withColumn("_ac_w", pv.ac_power_w(F.col("_dc"), F.col("_cap")))
            .withColumn("_ac", pv.clean_kw(F.col("_ac_w")))
            .groupBy("site_id", "array_id", "what_if_panel")
            .agg(F.sum("_ac").alias("annual_kwh"), F.max("_cap").alias("_cap"))
            .withColumn("capacity_kw", F.col("_cap") / F.lit(1000.0)).drop("_cap"))


def panel_type_comparison(what_if: DataFrame) -> DataFrame:
    """Per site and catalog panel: arrays, capacity, energy, kWh per kWp and a dense rank by energy."""
    per_site = (what_if.groupBy("site_id", F.col("what_if_panel").alias("panel_type"))
                .agg(F.count(F.lit(1)).alias("arrays"), F.sum("capacity_kw").alias("capacity_kw"),
                     F.sum("annual_kwh").alias("annual_kwh"))
                .withColumn("kwh_per_kwp", F.try_divide(F.col("annual_kwh"), F.col("capacity_kw"))))
    rank = F.dense_rank().over(Window.partitionBy("site_id").orderBy(F.col("annual_kwh").desc()))
    return per_site.withColumn("rank", rank.cast("int")).select(
        "site_id", "panel_type", "arrays", "capacity_kw", "annual_kwh", "kwh_per_kwp", "rank")


def specific_yield(annual: DataFrame, requests: DataFrame) -> DataFrame:
    return (annual.join(requests.select("array_id", "project_id", "panel_type"), "array_id", "inner")
            .withColumn("specific_yield", F.try_divide(F.col("annual_output_kwh"), F.col("stc_capacity_kw"))))


def specific_yield_ranking(yields: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` arrays per exact project by specific yield, ties broken by array_id.

    A fleet-wide project may hold a large share of arrays; the top-k runs per salted
    sub-project first, so no task ranks a whole project.
    """
    order = [F.col("specific_yield").desc(), F.col("array_id").asc()]
    top = top_k_per_group(yields, ["project_id"], order, k, salt_key=F.col("array_id"))
    return top.select("project_id", F.col("rank").cast("int").alias("rank"), "array_id", "specific_yield")


def specific_yield_quantiles(yields: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate q10, q50, q90 of specific yield per panel type and over all arrays ('ALL').

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    tasks; its rank error is at most 1 / accuracy of the group size. One pass over the
    input serves both the per-panel rows and the overall row.
    """
    q = F.percentile_approx("specific_yield", [0.1, 0.5, 0.9], accuracy)
    rolled = (yields.rollup("panel_type")
              .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.grouping("panel_type").alias("_all")))
    return rolled.select(F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("panel_type")).alias("panel_type"),
                         F.col("n").cast("bigint").alias("n"), F.col("_q")[0].alias("q10"),
                         F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))


def project_portfolio_summary(status: DataFrame, requests: DataFrame, annual: DataFrame) -> DataFrame:
    """Per exact project: requests, successes, failures, capacity and energy of the successes."""
    joined = (requests.select("array_id", "project_id")
              .join(status.select("array_id", "status"), "array_id", "left")
              .join(annual.select("array_id", "stc_capacity_kw", "annual_output_kwh"), "array_id", "left"))
    ok = F.col("status") == F.lit("success")
    agg = joined.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("assessed"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("failed"),
        F.coalesce(F.sum(F.when(ok, F.col("stc_capacity_kw"))), F.lit(0.0)).alias("capacity_kw"),
        F.coalesce(F.sum(F.when(ok, F.col("annual_output_kwh"))), F.lit(0.0)).alias("annual_kwh"),
    )
    return agg.withColumn("kwh_per_kwp", F.when(F.col("capacity_kw") != 0, F.col("annual_kwh") / F.col("capacity_kw")))
