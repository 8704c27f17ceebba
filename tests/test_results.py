"""Every field of an assessment record against plain Python, and yield behind a hand-made skyline."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from solarfleet.operators import power, results, sunpath
from solarfleet.plans import jobs
from solarfleet.plans.fleet import Fleet


def record_of(hours, label_year):
    """Metrics of one array from its (ts, kw) rows."""
    hours = sorted(hours)
    days, months = defaultdict(float), defaultdict(lambda: defaultdict(list))
    for ts, kw in hours:
        days[ts.date()] += kw
        months[f"Month_{ts.month}"][ts.hour].append(kw)
    dates = [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    daily = [(day, days.get(day, 0.0)) for day in dates]
    spells = [(daily[n][0], daily[n + 2][0], sum(kwh for _, kwh in daily[n:n + 3])) for n in range(len(daily) - 2)]
    best, worst = min(daily, key=lambda d: (-round(d[1], 9), d[0])), min(daily, key=lambda d: (round(d[1], 9), d[0]))
    spell = min(spells, key=lambda s: (round(s[2], 9), s[0]), default=(None, None, None))
    seasons = {"March Equinox": 3, "June Solstice": 6, "September Equinox": 9, "December Solstice": 12}
    return {
        "annual": sum(kw for _, kw in hours), "peak": max(kw for _, kw in hours),
        "best": (str(best[0]), best[1]), "worst": (str(worst[0]), worst[1]),
        "spell": (spell[0] and str(spell[0]), spell[1] and str(spell[1]), spell[2]),
        "monthly": {m: [sum(v) / len(v) for _, v in sorted(h.items())] for m, h in months.items()},
        "seasonal": {s: [kw for ts, kw in hours if ts.date() == dt.date(label_year, m, 21)] for s, m in seasons.items()},
        "series": [kw for _, kw in hours],
    }


def check(row, hours, label_year=2023):
    want, got = record_of(hours, label_year), row.metrics
    assert (got.annual_output_kwh, got.max_hour_output_kw) == pytest.approx((want["annual"], want["peak"]))
    for name, found in (("best", got.extremes.best_day), ("worst", got.extremes.worst_day), ("spell", got.extremes.worst_3_consecutive_days)):
        assert tuple(found)[:-1] == want[name][:-1]
        assert found[-1] == (want[name][-1] and pytest.approx(want[name][-1]))
    for name, found in (("monthly", got.monthly_hourly_profiles_kw), ("seasonal", got.seasonal_daily_profiles_kw)):
        assert found.keys() == want[name].keys()
        assert all(found[k] == pytest.approx(v) for k, v in want[name].items())
    assert row.raw_hourly_kw == want["series"]


def test_assessment_records_equal_plain_python(spark, sf_small):
    fleet = Fleet(spark, sf_small)
    hours = defaultdict(list)
    for r in fleet.generation_table.select("array_id", "ts", "ac_kw").collect():
        hours[r.array_id].append((r.ts, r.ac_kw))
    found = {r.array_id: r for r in jobs.assess_fleet(spark, sf_small).collect()}
    assert found.keys() == hours.keys() and found
    for array, row in found.items():
        check(row, hours[array])
    inputs = {r.array_id: r for r in fleet.requests.collect()}
    for array, row in found.items():
        for stored, given in {"latitude": "lat", "longitude": "lon"}.items():
            assert row.inputs[stored] == inputs[array][given]
        for name in ("azimuth", "tilt", "width", "length", "area_m2", "panel_type", "stc_capacity_kw"):
            assert row.inputs[name] == inputs[array][name]


REQUEST = ("array_id long, project_id string, requested_at timestamp, lat double, lon double, azimuth double, tilt double, "
           "width double, length double, area_m2 double, panel_type string, stc_capacity_kw double")


def test_short_series_with_gaps(spark):
    rows = [(1, dt.datetime(2023, 3, day, hour), float(day * hour % 7)) for day in (19, 21, 22, 25) for hour in range(3, 20, 2)]
    rows += [(2, dt.datetime(2023, 6, 1, 5), 1.0)]
    requests = spark.createDataFrame([(n, "p", None, *[1.0] * 7, "x", 1.0) for n in (1, 2)], REQUEST)
    generation = spark.createDataFrame(rows, "array_id long, ts timestamp, ac_kw double")
    for row in results.result_documents(requests, generation, 2023).collect():
        check(row, [(ts, kw) for array, ts, kw in rows if array == row.array_id])


def test_records_read_generation_once(spark, tmp_path):
    path = str(tmp_path / "generation")
    spark.createDataFrame([(1, dt.datetime(2023, 6, 1, 5), 1.0)], "array_id long, ts timestamp, ac_kw double").write.parquet(path)
    documents = results.result_documents(spark.createDataFrame([], REQUEST), spark.read.parquet(path), 2023)
    plan = documents._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_a_skyline_cuts_the_beam_of_the_hours_it_hides(spark):
    """Six made-up hours; the skyline stands above the sun in the first two, level with it in the third."""
    hours = [(1, dt.datetime(2023, 6, 1, 8 + n), 600.0, 700.0, 100.0, 20.0, 2.0, 90.0 + 10 * n, 20.0 + n, 70.0 - n) for n in range(6)]
    weather = spark.createDataFrame(hours, "site_id long, ts timestamp, ghi double, dni double, dhi double, temp_air double, wind_speed double, "
                                           "sun_azimuth double, sun_apparent_elevation double, sun_apparent_zenith double")
    arrays = spark.createDataFrame([(7, 1, 120.0, 30.0, 10.0, 2000.0, -0.004)], "array_id long, site_id long, azimuth double, tilt double, area_m2 double, capacity_w double, gamma_pdc double")
    skyline = F.when(F.col("sun_azimuth") < 105, 30.0).when(F.col("sun_azimuth") < 115, 22.0)
    row = sunpath.shaded_yield(power.modelled(power.array_hours(weather.withColumn("horizon_elevation", skyline), arrays))).first()
    open_sky = {r.ts.hour: r for r in power.modelled(power.array_hours(weather, arrays)).collect()}

    def kw(hour):
        """The hour without its beam, worked out by the published formulas."""
        poa = hour.poa_sky + hour.poa_ground
        cell = poa * 2.718281828459045 ** (-3.47 - 0.0594 * 2.0) + 20.0 + poa / 1000 * 3
        load = poa / 1000 * (1 - 0.004 * (cell - 25))
        return 2.0 * load * 0.96 / 0.9637 * (0.9858 - 0.0162 * load - 0.0059 / load)

    lost = sum(open_sky[h].ac_kw - kw(open_sky[h]) for h in (8, 9))
    assert row.shade_loss_kwh == pytest.approx(lost) and lost > 0.5 and row.shaded_daylight_hours == 2
    assert row.annual_output_kwh == pytest.approx(sum(h.ac_kw for h in open_sky.values()))
    assert row.shade_loss_pct == pytest.approx(100 * lost / row.annual_output_kwh)
