"""Sun position and the PV model against published and hand-worked values; properties of yield."""

import datetime as dt
import math

from pyspark.sql import functions as F

from solarfleet.functions import pv
from solarfleet.functions.geodesy import forward_bearing, geodesic_distance
from solarfleet.functions.solar import with_sun_position
from solarfleet.plans import jobs


def test_sun_position_matches_published_example(spark):
    df = spark.createDataFrame([(dt.datetime(2003, 10, 17, 19, 30, 30), 39.742476, -105.1786)],
                               "ts timestamp, lat double, lon double")
    r = with_sun_position(df, temp_air=11.0, pressure_hpa=820.0, elevation_m=1830.14).first()
    assert abs(r.apparent_zenith - 50.11162) < 0.001
    assert abs(r.azimuth - 194.34024) < 0.001


def test_incidence_angle_matches_published_example(spark):
    df = spark.createDataFrame([(dt.datetime(2003, 10, 17, 19, 30, 30), 39.742476, -105.1786)],
                               "ts timestamp, lat double, lon double")
    pos = with_sun_position(df, temp_air=11.0, pressure_hpa=820.0, elevation_m=1830.14)
    r = pos.select(pv.cos_aoi(F.col("apparent_zenith"), F.col("azimuth"), F.lit(30.0), F.lit(170.0)).alias("c")).first()
    assert abs(math.degrees(math.acos(r.c)) - 25.18700) < 0.01


def test_cell_temperature_and_dc_example(spark):
    r = spark.range(1).select(
        pv.cell_temperature(F.lit(800.0), F.lit(20.0), F.lit(2.0)).alias("t")).first()
    assert abs(r.t - 44.505175) < 1e-6
    dc = spark.range(1).select(pv.dc_power(F.lit(800.0), F.lit(r.t), F.lit(2000.0), F.lit(-0.004)).alias("d")).first()
    assert abs(dc.d - 1475.166882) < 1e-5


def test_inverter_examples(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 5.0, 1000.0, 2000.0, 2400.0]], "dc double")
    out = [r.kw for r in df.select(pv.clean_kw(pv.ac_power_w(F.col("dc"), F.lit(2000.0))).alias("kw")).collect()]
    assert out[0] == 0.0 and out[1] == 0.0
    assert abs(out[2] - 0.962192) < 1e-6
    assert abs(out[3] - 1.92) < 1e-9 and abs(out[4] - 1.92) < 1e-9


def test_geodesic_standard_line(spark):
    lat1 = -(37 + 57 / 60 + 3.72030 / 3600)
    lon1 = 144 + 25 / 60 + 29.52440 / 3600
    lat2 = -(37 + 39 / 60 + 10.15610 / 3600)
    lon2 = 143 + 55 / 60 + 35.38390 / 3600
    df = spark.createDataFrame([(lat1, lon1, lat2, lon2)], "a double, b double, c double, d double")
    r = df.select(geodesic_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("s"),
                  forward_bearing(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("z")).first()
    assert abs(r.s - 54972.271) < 0.5
    assert abs(r.z - 306.86816) < 0.01


def test_generation_properties(spark, sf_small):
    gen = jobs.array_hourly_power(spark, sf_small)
    sized = jobs.size_arrays(spark, sf_small)
    bad = (gen.join(sized, "array_id")
           .filter((F.col("ac_kw") < 0) | (F.col("ac_kw") > 0.96 * F.col("stc_capacity_kw") + 1e-12)).count())
    assert bad == 0
    assert gen.groupBy("array_id").count().filter("count != 8760").count() == 0


def test_daily_totals_add_up_to_annual(spark, sf_small):
    annual = {r.array_id: r.annual_output_kwh for r in jobs.annual_summary(spark, sf_small).collect()}
    daily = {r.array_id: r.s for r in jobs.daily_energy(spark, sf_small).groupBy("array_id")
             .agg(F.sum("kwh").alias("s")).collect()}
    assert annual.keys() == daily.keys()
    for k, v in annual.items():
        assert math.isclose(v, daily[k], rel_tol=1e-9)


def test_plans_stay_in_the_jvm(spark, sf_small):
    plan = jobs.annual_summary(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
