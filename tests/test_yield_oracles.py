"""The yield chain against its DuckDB restatement over the landed tables."""

import pytest
from conftest import assert_frames_match, duck, to_pandas

from solarfleet.operators import metrics, power
from solarfleet.plans import jobs


def test_sun_position_matches_oracle(spark, sf_small):
    assert_frames_match(to_pandas(jobs.sun_position(spark, sf_small)), duck(power.SUN_POSITION_SQL, sf_small),
                        ["site_id", "ts"], rel=1e-9, abs_tol=1e-9)


def test_plane_irradiance_and_power_match_oracles(spark, sf_small):
    for job, sql in [(jobs.plane_irradiance, power.PLANE_IRRADIANCE_SQL),
                     (jobs.cell_temperature, power.CELL_TEMPERATURE_SQL),
                     (jobs.dc_power, power.DC_POWER_SQL),
                     (jobs.array_hourly_power, power.ARRAY_HOURLY_POWER_SQL)]:
        assert_frames_match(to_pandas(job(spark, sf_small)), duck(sql, sf_small), ["array_id", "ts"],
                            rel=1e-9, abs_tol=1e-9)


def test_energy_metrics_match_oracles(spark, sf_small):
    cases = [(jobs.annual_summary, metrics.ANNUAL_SUMMARY_SQL, ["array_id"]),
             (jobs.daily_energy, metrics.DAILY_ENERGY_SQL, ["array_id", "date"]),
             (jobs.rolling_energy, metrics.ROLLING_ENERGY_SQL, ["array_id", "date"]),
             (jobs.extreme_days, metrics.EXTREME_DAYS_SQL, ["array_id"]),
             (jobs.worst_spell, metrics.WORST_SPELL_SQL, ["array_id"]),
             (jobs.month_hour_profile, metrics.MONTH_HOUR_PROFILE_SQL, ["array_id", "month", "hour"])]
    for job, sql, keys in cases:
        assert_frames_match(to_pandas(job(spark, sf_small)), duck(sql, sf_small), keys, rel=1e-9, abs_tol=1e-9)
    got = to_pandas(jobs.seasonal_profiles(spark, sf_small))
    want = duck(metrics.SEASONAL_PROFILES_SQL, sf_small)
    got["profile_kw"] = got["profile_kw"].map(list)
    want["profile_kw"] = want["profile_kw"].map(list)
    assert_frames_match(got, want, ["array_id", "season"], rel=1e-9, abs_tol=1e-9)


def test_reports_match_oracles(spark, sf_small):
    from solarfleet.operators import portfolio, reshape, results
    cases = [(jobs.align_generation_with_weather, results.ALIGN_GENERATION_WITH_WEATHER_SQL, ["array_id", "ts"]),
             (jobs.assessment_status, results.ASSESSMENT_STATUS_SQL, ["array_id"]),
             (jobs.project_portfolio_summary, portfolio.PROJECT_PORTFOLIO_SUMMARY_SQL, ["project_id"]),
             (jobs.specific_yield_ranking, portfolio.SPECIFIC_YIELD_RANKING_SQL, ["project_id", "rank"]),
             (jobs.panel_type_comparison, portfolio.PANEL_TYPE_COMPARISON_SQL, ["site_id", "panel_type"]),
             (jobs.day_hour_grid, reshape.DAY_HOUR_GRID_SQL, ["array_id", "date"])]
    for job, sql, keys in cases:
        assert_frames_match(to_pandas(job(spark, sf_small)), duck(sql, sf_small), keys, rel=1e-9, abs_tol=1e-9)


def test_real_weather_queries_match_oracles(spark, sf_small):
    assert_frames_match(to_pandas(jobs.multi_year_extremes(spark, sf_small)),
                        duck(metrics.MULTI_YEAR_EXTREMES_SQL, sf_small), ["array_id"], rel=1e-9, abs_tol=1e-9)
    assert_frames_match(to_pandas(jobs.stream_array_daily_energy(spark, sf_small)),
                        duck(metrics.STREAM_ARRAY_DAILY_ENERGY_SQL, sf_small), ["array_id", "date"],
                        rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_energy_by_weather_year_matches_oracle(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_frames_match(to_pandas(jobs.energy_by_weather_year(spark, folder)),
                        duck(metrics.ENERGY_BY_WEATHER_YEAR_SQL, folder), ["array_id", "year"])


def test_years_without_a_typical_year_have_no_ratio(spark):
    hours = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP '2020-12-31 23:00:00Z', 2D), (1L, TIMESTAMP '2021-01-01 00:00:00Z', 3D),
                         (2L, TIMESTAMP '2021-01-01 00:00:00Z', 1D), (3L, TIMESTAMP '2021-01-01 00:00:00Z', 1D) AS t(array_id, ts, ac_kw)""")
    annual = spark.createDataFrame([(1, 4.0), (2, 0.0)], "array_id long, annual_output_kwh double")
    found = sorted(tuple(row) for row in metrics.energy_by_year(hours, annual).collect())
    assert found == [(1, 2020, 1, 2.0, 4.0, 0.5), (1, 2021, 1, 3.0, 4.0, 0.75), (2, 2021, 1, 1.0, 0.0, None), (3, 2021, 1, 1.0, None, None)]


def test_paths_lookups_runs_and_resume_match_oracles(spark, sf_small):
    from solarfleet.operators import history, results, sunpath
    cases = [(jobs.seasonal_sun_paths, sunpath.SEASONAL_SUN_PATHS_SQL, ["site_id", "season", "ts"]),
             (jobs.classify_sun_paths, sunpath.CLASSIFY_SUN_PATHS_SQL, ["site_id", "season", "ts"]),
             (jobs.hourly_shade_markers, sunpath.HOURLY_SHADE_MARKERS_SQL, ["site_id", "season", "ts"]),
             (jobs.horizon_at, sunpath.HORIZON_AT_SQL, ["site_id", "ts"]),
             (jobs.assign_run_ids, history.ASSIGN_RUN_IDS_SQL, ["array_id"]),
             (jobs.resume_fleet_assessment, results.RESUME_FLEET_ASSESSMENT_SQL, ["array_id"])]
    for job, sql, keys in cases:
        assert_frames_match(to_pandas(job(spark, sf_small)), duck(sql, sf_small), keys, rel=1e-9, abs_tol=1e-9)


def test_grids_peaks_and_report_match_oracles(spark, sf_small):
    from solarfleet.operators import metrics, reshape, results
    cases = [(jobs.export_metric_grids, reshape.EXPORT_METRIC_GRIDS_SQL, ["metric", "series_key", "date"]),
             (jobs.seasonal_peaks, metrics.SEASONAL_PEAKS_SQL, ["array_id", "season"]),
             (jobs.assessment_report, results.ASSESSMENT_REPORT_SQL, ["array_id"])]
    for job, sql, keys in cases:
        assert_frames_match(to_pandas(job(spark, sf_small)), duck(sql, sf_small), keys, rel=1e-9, abs_tol=1e-9)
