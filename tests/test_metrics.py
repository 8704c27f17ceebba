"""Energy metrics on small hand-built series: windows, ties, gaps and profiles."""

import datetime as dt

from pyspark.sql import functions as F

from solarfleet.functions.ranking import ordinal_within_group, top_k_per_group
from solarfleet.operators import metrics, reshape
from solarfleet.operators.history import assign_run_ids

DAILY = [5.0, 1.0, 2.0, 3.0, 1.0, 5.0]


def _daily(spark, values=DAILY, start=dt.date(2023, 1, 1)):
    rows = [(1, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "array_id long, date date, kwh double")


def test_rolling_energy_needs_a_full_window(spark):
    out = metrics.rolling_energy(_daily(spark), 3).orderBy("date").collect()
    assert [r.total_kwh for r in out] == [None, None, 8.0, 6.0, 6.0, 9.0]


def test_extreme_days_earliest_wins(spark):
    r = metrics.extreme_days(_daily(spark)).first()
    assert (r.best_date, r.best_kwh) == (dt.date(2023, 1, 1), 5.0)
    assert (r.worst_date, r.worst_kwh) == (dt.date(2023, 1, 2), 1.0)


def test_worst_spell(spark):
    r = metrics.worst_spell(metrics.rolling_energy(_daily(spark), 3), 3).first()
    assert (r.start_date, r.end_date, r.total_kwh) == (dt.date(2023, 1, 2), dt.date(2023, 1, 4), 6.0)


def test_rolling_window_does_not_bridge_missing_dates(spark):
    rows = [(1, dt.date(2023, 1, 1), 1.0), (1, dt.date(2023, 1, 2), 1.0), (1, dt.date(2023, 1, 4), 1.0),
            (1, dt.date(2023, 1, 5), 1.0), (1, dt.date(2023, 1, 6), 1.0)]
    df = spark.createDataFrame(rows, "array_id long, date date, kwh double")
    out = metrics.rolling_energy(df, 3).orderBy("date").collect()
    assert [r.total_kwh for r in out] == [None, None, None, None, 3.0]


def _generation(spark, hours):
    base = dt.datetime(2023, 3, 20, 0)
    rows = [(1, 9, base + dt.timedelta(hours=h), kw) for h, kw in hours]
    return spark.createDataFrame(rows, "array_id long, site_id long, ts timestamp, ac_kw double")


def test_daily_energy_fills_empty_days_inside_the_span(spark):
    gen = _generation(spark, [(1, 2.0), (2, 3.0), (72, 1.0)])
    out = metrics.daily_energy(gen).orderBy("date").collect()
    assert [(r.date.day, r.kwh) for r in out] == [(20, 5.0), (21, 0.0), (22, 0.0), (23, 1.0)]


def test_seasonal_profiles_and_peaks(spark):
    gen = _generation(spark, [(24 + h, float(h)) for h in range(24)])
    prof = metrics.seasonal_profiles(gen, 2023)
    rows = {r.season: r.profile_kw for r in prof.collect()}
    assert rows["March Equinox"] == [float(h) for h in range(24)]
    assert rows["June Solstice"] == []
    peaks = {r.season: (r.peak_kw, r.peak_kw_2dp) for r in metrics.seasonal_peaks(prof).collect()}
    assert peaks["March Equinox"] == (23.0, 23.0)
    assert peaks["December Solstice"] == (0.0, 0.0)


def test_month_hour_profile_labels(spark):
    gen = _generation(spark, [(0, 1.0), (24, 3.0)])
    r = metrics.month_hour_profile(gen).first()
    assert (r.month, r.hour, r.label, r.mean_kw) == (3, 0, "Month_3", 2.0)


def test_day_hour_grid_reports_duplicate_hours(spark):
    base = dt.datetime(2023, 1, 1)
    rows = [(1, base + dt.timedelta(hours=h), float(h)) for h in range(24)] + [
        (2, base, 1.0), (2, base, 2.0), (2, base + dt.timedelta(hours=5), 3.0)]
    df = spark.createDataFrame(rows, "array_id long, ts timestamp, ac_kw double")
    grid, dups = reshape.day_hour_grid(df, "array_id", "ac_kw")
    assert [r.array_id for r in grid.collect()] == [1]
    assert grid.first().h23 == 23.0
    assert [(r.array_id, r.repeated_hours) for r in dups.collect()] == [(2, 1)]


def test_top_k_per_group_matches_plain_ranking(spark):
    rows = [("hot", i, float(i % 17)) for i in range(500)] + [("cold", i, 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "project_id string, array_id long, specific_yield double")
    order = [F.col("specific_yield").desc(), F.col("array_id").asc()]
    top = top_k_per_group(df, ["project_id"], order, 10, salt_buckets=8, salt_key=F.col("array_id"))
    got = [(r.project_id, r["rank"], r.array_id) for r in top.orderBy("project_id", "rank").collect()]
    expect_hot = sorted(((-(i % 17), i) for i in range(500)))[:10]
    assert got[:3] == [("cold", 1, 0), ("cold", 2, 1), ("cold", 3, 2)]
    assert [g[2] for g in got[3:]] == [i for _, i in expect_hot]


def test_ordinal_within_a_hot_group(spark):
    rows = [("A", i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=(i * 7) % 301)) for i in range(301)]
    df = spark.createDataFrame(rows, "project_id string, array_id long, requested_at timestamp").repartition(7)
    out = ordinal_within_group(df, ["project_id"], ["requested_at", "array_id"], "pos")
    got = [r.array_id for r in out.orderBy("pos").collect()]
    want = [i for _, i in sorted(((i * 7) % 301, i) for i in range(301))]
    assert got == want
    assert sorted(r.pos for r in out.collect()) == list(range(1, 302))


def test_run_ids_after_earlier_records(spark):
    new = spark.createDataFrame([(10, "A", dt.datetime(2024, 1, 1)), (11, "B", dt.datetime(2024, 1, 1)),
                                 (12, "C", dt.datetime(2024, 1, 1))],
                                "array_id long, project_id string, requested_at timestamp")
    history = spark.createDataFrame([("B",)] * 2 + [("C",)] * 999, "project_id string")
    out = {r.project_id: r.run_id for r in assign_run_ids(new, history).collect()}
    assert out == {"A": "A-001", "B": "B-003", "C": "C-1000"}


def test_exact_percentile_matches_numpy(spark):
    import numpy as np

    from solarfleet.functions.ranking import exact_percentile
    rng = np.random.default_rng(7)
    values = {1: rng.normal(100, 5, 997).round(2), 2: np.array([10.0, 11.0, 12.0, 20.0]), 3: np.array([4.0])}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs] + [(1, None)]
    df = spark.createDataFrame(rows, "site_id long, z double").repartition(5)
    out = {r.site_id: (r.p, r.n) for r in exact_percentile(df, ["site_id"], "z", 0.05, "p").collect()}
    for k, vs in values.items():
        assert out[k][1] == len(vs)
        assert abs(out[k][0] - float(np.percentile(vs, 5))) < 1e-9


def test_exact_percentile_of_unsorted_partitions(spark):
    import numpy as np

    from solarfleet.functions.ranking import exact_percentile
    values = np.arange(0, 301, dtype=float)[::-1]
    df = spark.createDataFrame([(1, float(v)) for v in values] + [(2, 5.0)], "site_id long, z double").repartition(4)
    out = {r.site_id: r.p for r in exact_percentile(df, ["site_id"], "z", 0.05, "p").collect()}
    assert abs(out[1] - float(np.percentile(values, 5))) < 1e-9
    assert out[2] == 5.0


def _rank_ok(values, got, p, tol):
    import numpy as np
    s = np.sort(values)
    target = p * (len(s) - 1)
    lo, hi = np.searchsorted(s, got, "left"), np.searchsorted(s, got, "right") - 1
    return min(abs(lo - target), abs(hi - target)) <= tol * len(s) or lo <= target <= hi


def test_specific_yield_quantiles_within_rank_error(spark):
    import numpy as np

    from solarfleet.operators.portfolio import specific_yield_quantiles
    rng = np.random.default_rng(3)
    rows = [("A" if i % 3 else "B", float(v)) for i, v in enumerate(rng.gamma(5.0, 250.0, 3000))]
    df = spark.createDataFrame(rows, "panel_type string, specific_yield double").repartition(6)
    out = {r.panel_type: r for r in specific_yield_quantiles(df).collect()}
    groups = {"A": [v for k, v in rows if k == "A"], "B": [v for k, v in rows if k == "B"],
              "ALL": [v for _, v in rows]}
    for name, values in groups.items():
        assert out[name].n == len(values)
        for p, col in [(0.1, "q10"), (0.5, "q50"), (0.9, "q90")]:
            assert _rank_ok(np.array(values), out[name][col], p, 0.01)


def test_approximate_ground_within_rank_error(spark):
    import numpy as np

    from solarfleet.operators.lidar import ground_level
    rng = np.random.default_rng(11)
    z = rng.normal(300.0, 3.0, 5000).round(2)
    rows = [(1, float(v), float(d), 0.0) for v, d in zip(z, rng.uniform(0.0, 9.9, 5000))] + [(1, 250.0, 50.0, 0.0)]
    df = spark.createDataFrame(rows, "site_id long, z double, distance double, azimuth double").repartition(4)
    r = ground_level(df, approximate=True).first()
    assert r.near_points == 5000
    assert _rank_ok(z, r.ground_z, 0.05, 0.01)


def test_metric_grid_csv_round_trip(spark, tmp_path):
    long = spark.createDataFrame(
        [("ghi", 7, dt.datetime(2023, 1, 1, h), float(h)) for h in range(24)]
        + [("ac_kw", 9, dt.datetime(2023, 1, 1, 5), 1.5)],
        "metric string, series_key long, ts timestamp, value double")
    grids, dups = reshape.metric_grids(long)
    assert dups.count() == 0
    out = str(tmp_path / "grids")
    reshape.write_metric_grids(grids, out)
    folders = sorted(p.name for p in (tmp_path / "grids").iterdir() if p.name.startswith("metric="))
    assert folders == ["metric=ac_kw", "metric=ghi"]
    header = next(p for p in (tmp_path / "grids" / "metric=ghi").glob("*.csv")).read_text().splitlines()[0]
    assert header == ",".join(["series_key", "date"] + [str(h) for h in range(24)])
    back = spark.read.option("header", True).csv(out).filter("metric = 'ghi'").first()
    assert back["23"] == "23.0" and back["date"] == "2023-01-01"
