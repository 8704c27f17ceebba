"""History records, payload ingest, merging, saving runs, resuming and streaming."""

import datetime as dt
import json

import numpy as np
import pytest
from conftest import assert_frames_match, duck, to_pandas
from pyspark.sql import functions as F

from solarfleet.operators import history as history_ops
from solarfleet.operators import reshape, weather
from solarfleet.plans import jobs
from solarfleet.plans.fleet import Fleet
from solarfleet.schemas import MEASURES, RUN_LOG
from solarfleet.sources import history as history_src


def test_read_run_history_matches_oracle(spark, sf_small):
    got = to_pandas(jobs.read_run_history(spark, sf_small))
    want = duck(history_ops.READ_RUN_HISTORY_SQL, sf_small)
    got["raw_hourly_kw"] = got["raw_hourly_kw"].map(list)
    want["raw_hourly_kw"] = want["raw_hourly_kw"].map(list)
    assert_frames_match(got, want, ["line_no"])


def test_latest_runs_match_oracle(spark, sf_small):
    got = to_pandas(jobs.latest_runs_per_project(spark, sf_small))
    assert_frames_match(got, duck(history_ops.LATEST_RUNS_PER_PROJECT_SQL, sf_small), ["project_id"])


def test_corrupt_history_line_fails(spark):
    # Made-up history lines for the test: one record, one blank line and one broken line.
    lines = [(1, json.dumps({"project_id": "P", "run_id": "P-001"})), (2, "  \t "), (3, "{not json")]
    df = spark.createDataFrame(lines, RUN_LOG)
    with pytest.raises(Exception):
        history_src.read_run_history(df).collect()
    assert history_src.read_run_history(df.filter("line_no < 3")).count() == 1


def test_combine_project_arrays_brute_force(spark):
    folder = f"{pytest.importorskip('conftest').DATA_ROOT}/sf0.1"
    hist = jobs.read_run_history(spark, folder).select("project_id", "raw_hourly_kw").collect()
    sums = {}
    for r in hist:
        v = np.zeros(8760)
        vals = np.array([x if x is not None else 0.0 for x in (r.raw_hourly_kw or [])][:8760])
        v[:len(vals)] = vals
        sums[r.project_id] = sums.get(r.project_id, np.zeros(8760)) + v
    got = {r.project_id: r for r in jobs.combine_project_arrays(spark, folder).collect()}
    assert got.keys() == sums.keys()
    for p, v in sums.items():
        assert np.allclose(got[p].combined_kw, v)
        assert abs(got[p].annual_output_kwh - v.sum()) < 1e-6
        assert got[p].max_hour_output_kw == pytest.approx(v.max())


def test_annual_surface_reports_short_series(spark):
    rows = [(1, "A-001", 8784, [float(i) for i in range(8784)]), (2, "A-002", 8736, [0.0] * 8736)]
    df = spark.createDataFrame(rows, "line_no long, run_id string, n_hourly int, raw_hourly_kw array<double>")
    surface, short = reshape.annual_surface(df)
    assert surface.count() == 365
    assert surface.filter("day = 2").first().kw == [float(i) for i in range(24, 48)]
    assert [r.line_no for r in short.collect()] == [2]


def test_saving_runs_twice_appends_once(spark, sf_small):
    before = {r.line_no: r.run_id for r in jobs.read_run_history(spark, sf_small).collect()}
    first = {(r.array_id, r.run_id) for r in jobs.save_assessment_runs(spark, sf_small).collect()}
    second = {(r.array_id, r.run_id) for r in jobs.save_assessment_runs(spark, sf_small).collect()}
    assert first == second and first
    whole = jobs.whole_run_history(spark, sf_small).collect()
    after = {r.line_no: r.run_id for r in whole}
    assert len(after) == len(whole) == len(before) + len(first)
    assert before.items() <= after.items() and sorted(after[n] for n in after.keys() - before.keys()) == sorted(r for _, r in first)
    assert all(r.n_hourly == 8760 for r in whole if r.line_no not in before)


def test_resume_after_partial_commit(spark, sf_small):
    full = {r.array_id: r.annual_output_kwh for r in jobs.resume_fleet_assessment(spark, sf_small).collect()}
    again = {r.array_id: r.annual_output_kwh for r in jobs.resume_fleet_assessment(spark, sf_small).collect()}
    annual = {r.array_id: r.annual_output_kwh for r in jobs.annual_summary(spark, sf_small).collect()}
    assert full == again
    assert full.keys() == annual.keys()
    for k in full:
        assert full[k] == pytest.approx(annual[k], rel=1e-12)


def test_weather_stream_equals_batch_current_weather(spark, odd_dir):
    streamed = jobs.stream_weather_landing(spark, odd_dir)
    restarted = jobs.stream_weather_landing(spark, odd_dir)
    batch = jobs.current_weather(spark, odd_dir)
    cols = ["site_id", "ts", *MEASURES, "loaded_at"]
    assert streamed.count() == batch.count() == restarted.count()
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0


def test_daily_energy_stream_equals_batch(spark, sf_small):
    from solarfleet.streaming.landing import hourly_power_rows
    streamed = jobs.stream_array_daily_energy(spark, sf_small)
    fleet = Fleet(spark, sf_small)
    hours = hourly_power_rows(weather.current_weather(fleet.t.weather_hourly), fleet.sites, fleet.arrays)
    batch = hours.groupBy("array_id", F.to_date("ts").alias("date")).agg(F.sum("ac_kw").alias("kwh"),
                                                                          F.count(F.lit(1)).alias("hours"))
    got = {(r.array_id, r.date): (r.kwh, r.hours) for r in streamed.collect()}
    want = {(r.array_id, r.date): (r.kwh, r.hours) for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, (kwh, n) in want.items():
        assert got[k][1] == n and got[k][0] == pytest.approx(kwh, rel=1e-9, abs=1e-9)


def test_reruns_take_in_what_landed_since(spark, sf_small, tmp_path):
    folder = str(tmp_path)
    tables = {name: spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("sites", "panels", "run_log", "weather_hourly", "pv_arrays")}
    moved = {"site_id": F.col("site_id") + 1_000_000}
    tables["sites"] = tables["sites"].unionByName(tables["sites"].withColumns(moved))
    for name in ("sites", "panels", "run_log"):
        tables[name].write.parquet(f"{folder}/{name}.parquet")
    seen = []
    for columns, again in (({}, {}), (moved, {"array_id": F.col("array_id") + 1_000_000})):  # then the same once more, at other sites
        tables["weather_hourly"].withColumns(columns).repartition(3).write.mode("append").parquet(f"{folder}/weather_hourly.parquet")
        tables["pv_arrays"].withColumns(columns | again).write.mode("append").parquet(f"{folder}/pv_arrays.parquet")
        want = sorted(r.array_id for r in jobs.annual_summary(spark, folder).select("array_id").collect())
        seen.append(len(want))
        for job in (jobs.save_assessment_runs, jobs.resume_fleet_assessment):
            assert sorted(r.array_id for r in job(spark, folder).select("array_id").collect()) == want
        daily = jobs.stream_array_daily_energy(spark, folder).select("array_id").distinct()
        assert sorted(r.array_id for r in daily.collect()) == want
    assert seen[0] > 0 and seen[1] == 2 * seen[0]
    assert jobs.stream_weather_landing(spark, folder).count() == jobs.current_weather(spark, folder).count()


def test_history_views_match_oracles(spark):
    from conftest import DATA_ROOT
    folder = f"{DATA_ROOT}/sf0.1"
    got = to_pandas(jobs.combine_project_arrays(spark, folder))
    want = duck(history_ops.COMBINE_PROJECT_ARRAYS_SQL, folder)
    got["combined_kw"] = got["combined_kw"].map(list)
    want["combined_kw"] = want["combined_kw"].map(list)
    assert_frames_match(got, want, ["project_id"], rel=1e-9, abs_tol=1e-9)
    got = to_pandas(jobs.annual_surface(spark, folder))
    want = duck(history_ops.ANNUAL_SURFACE_SQL, folder)
    got["kw"] = got["kw"].map(list)
    want["kw"] = want["kw"].map(list)
    assert_frames_match(got, want, ["line_no", "day"])
