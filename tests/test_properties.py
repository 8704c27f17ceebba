"""Properties that must hold whatever the data: scaling, partitioning and monotone skylines."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from solarfleet.operators import horizon as hz
from solarfleet.operators import metrics, power, weather
from solarfleet.plans.fleet import Fleet


def test_doubling_area_doubles_yield(spark, sf_small):
    fleet = Fleet(spark, sf_small)
    typical = fleet.typical_table
    arrays = fleet.arrays
    doubled = arrays.withColumns({"width": F.col("width") * 2, "area_m2": F.col("area_m2") * 2,
                                  "capacity_w": F.col("capacity_w") * 2,
                                  "stc_capacity_kw": F.col("stc_capacity_kw") * 2})
    one = {r.array_id: r.annual_output_kwh for r in metrics.annual_summary(
        power.generation(typical, fleet.sites, arrays, fleet.typical_instants()), arrays).collect()}
    two = {r.array_id: r.annual_output_kwh for r in metrics.annual_summary(
        power.generation(typical, fleet.sites, doubled, fleet.typical_instants()), doubled).collect()}
    assert one.keys() == two.keys()
    for k in one:
        assert math.isclose(two[k], 2 * one[k], rel_tol=1e-9)


def test_repartitioning_changes_nothing(spark, odd_dir):
    fleet = Fleet(spark, odd_dir)
    landed = fleet.t.weather_hourly
    a, _ = weather.typical_year_weather(landed, fleet.sites)
    b, _ = weather.typical_year_weather(landed.repartition(13, "loaded_at"), fleet.sites)
    cols = ["site_id", "ts", "ghi", "dni", "dhi", "temp_air", "wind_speed"]
    rounded = [F.round(c, 9).alias(c) if c not in ("site_id", "ts") else F.col(c) for c in cols]
    assert a.select(rounded).exceptAll(b.select(rounded)).count() == 0
    assert a.count() == b.count()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.floats(-119.0, 119.0), st.floats(1.5, 999.0), st.floats(-10.0, 60.0)),
                min_size=1, max_size=20),
       st.tuples(st.floats(-119.0, 119.0), st.floats(1.5, 999.0), st.floats(-10.0, 60.0)))
def test_adding_an_obstacle_never_lowers_the_skyline(spark, points, extra):
    sites = spark.createDataFrame([(1, 0.0)], "site_id long, view_centre double")
    terrain = hz.resample_horizon(spark.createDataFrame([(1, 0.0, 1.0, 0.0)],
                                                        "site_id long, azimuth double, elevation double, "
                                                        "rel_azimuth double"))
    schema = "site_id long, azimuth double, distance double, elevation double"

    def skyline(rows):
        obstacles = spark.createDataFrame([(1, az % 360.0, d, e) for az, d, e in rows], schema)
        layers = hz.layer_skyline(terrain, hz.dilate_skyline(hz.band_skyline(obstacles, sites)))
        return {r.bin: r.elevation for r in hz.site_horizon(layers, sites).collect()}

    before, after = skyline(points), skyline(points + [extra])
    assert before.keys() == after.keys()
    assert all(after[b] >= before[b] for b in before)


def test_ac_is_never_negative_or_above_rating(spark):
    rows = [(dt.datetime(2023, 1, 1), float(dc)) for dc in [-5.0, 0.0, 0.5, 10.0, 1500.0, 2000.0, 5000.0]]
    df = spark.createDataFrame(rows, "ts timestamp, dc double")
    from solarfleet.functions import pv
    out = [r.kw for r in df.select(pv.clean_kw(pv.ac_power_w(F.col("dc"), F.lit(2000.0))).alias("kw")).collect()]
    assert all(0.0 <= kw <= 1.92 + 1e-12 for kw in out)
