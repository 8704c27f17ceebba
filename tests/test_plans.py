"""Plan checks: every job stays in the JVM and joins large inputs on keys."""

import pytest

from solarfleet.operators import weather
from solarfleet.plans import jobs
from solarfleet.sources.tables import Tables

JOBS = ["current_weather", "build_typical_weather", "annual_summary", "daily_energy", "extreme_days",
        "worst_spell", "seasonal_profiles", "assessment_status", "project_portfolio_summary",
        "specific_yield_ranking", "specific_yield_quantiles", "panel_type_comparison", "day_hour_grid",
        "crop_points", "lidar_coverage_report", "site_horizon", "horizon_at", "classify_sun_paths",
        "shaded_yield", "ingest_power_payloads", "ingest_meteo_payloads", "upsert_weather",
        "combine_project_arrays", "weather_coverage_by_year"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan
    # Nested loops only against the size-checked catalogs: survey boxes overlap, panel what-ifs cross.
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "min_lon" in line or "Cross" in line, line


@pytest.mark.parametrize("name", ["stream_array_daily_energy", "panel_type_comparison", "energy_by_weather_year"])
def test_generated_code_of_the_power_model_can_be_compiled(spark, sf_small, name):
    energy = getattr(jobs, name)(spark, sf_small)
    energy.collect()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(energy._jdf.queryExecution().executedPlan())
    stages = [stages.apply(i) for i in range(stages.size())]
    sizes = [stage._3().maxMethodCodeSize() for stage in stages if "AS ac_kw#" in stage._1() or "AS _ac#" in stage._1()]
    assert sizes and max(sizes) <= 8000  # HotSpot only interprets methods above 8,000 bytes


def test_weather_of_all_years_is_not_shuffled_by_hour(spark, sf_small):
    plan = jobs.energy_by_weather_year(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [ts" not in plan


def test_gap_filling_shuffles_weather_once_and_sorts_once_per_order(spark, sf_small):
    tables = Tables(spark, sf_small)
    cleaned = weather.clean_weather_window(tables.weather_hourly, tables.sites)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("- Sort [") == 2
