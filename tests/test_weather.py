"""Weather cleaning: oracle comparisons on landed tables and hand-worked edge cases."""

import datetime as dt

from conftest import assert_frames_match, duck, to_pandas
from pyspark.sql import functions as F

from solarfleet.operators import weather
from solarfleet.plans import jobs
from solarfleet.schemas import MEASURES


def test_current_weather_matches_oracle(spark, sf_small):
    got = to_pandas(jobs.current_weather(spark, sf_small))
    want = duck(weather.CURRENT_WEATHER_SQL, sf_small)
    assert_frames_match(got, want, ["site_id", "ts"])


def test_current_weather_on_odd_rows(spark, odd_dir):
    got = to_pandas(jobs.current_weather(spark, odd_dir))
    want = duck(weather.CURRENT_WEATHER_SQL, odd_dir)
    assert_frames_match(got, want, ["site_id", "ts"])


def test_select_year_window_matches_oracle(spark, sf_small):
    got = jobs.select_year_window(spark, sf_small)
    want = duck(weather.SELECT_YEAR_WINDOW_SQL, sf_small)
    assert got.count() == len(want)


def test_drop_leap_days_matches_oracle(spark, sf_small):
    got = jobs.drop_leap_days(spark, sf_small)
    want = duck(weather.DROP_LEAP_DAYS_SQL, sf_small)
    assert got.count() == len(want)
    assert got.filter((F.month("ts") == 2) & (F.dayofmonth("ts") == 29)).count() == 0


def test_clean_sentinels_matches_oracle(spark, odd_dir):
    got = to_pandas(jobs.clean_sentinels(spark, odd_dir).select(
        "site_id", "ts", "ghi", "dni", "dhi", "temp_air", "wind_speed", "filled_irradiance"))
    want = duck(weather.CLEAN_SENTINELS_SQL, odd_dir)
    assert_frames_match(got, want, ["site_id", "ts"])


def _hours(spark, values, column="temp_air"):
    rows = [(1, dt.datetime(2021, 1, 1, h), v) for h, v in enumerate(values)]
    return spark.createDataFrame(rows, f"site_id long, ts timestamp, {column} double")


def test_interpolate_by_position_with_defaults(spark):
    df = _hours(spark, [None, 10.0, None, None, 16.0, None]).withColumn("wind_speed", F.lit(None).cast("double"))
    out = weather.interpolate_gaps(df).orderBy("ts").collect()
    assert [r.temp_air for r in out] == [15.0, 10.0, 12.0, 14.0, 16.0, 16.0]
    assert [r.wind_speed for r in out] == [0.0] * 6


def test_interpolation_counts_rows_not_hours(spark):
    rows = [(1, dt.datetime(2021, 1, 1, 0), 0.0), (1, dt.datetime(2021, 1, 1, 1), None),
            (1, dt.datetime(2021, 1, 1, 5), 10.0)]
    df = spark.createDataFrame(rows, "site_id long, ts timestamp, temp_air double")
    out = weather.interpolate_gaps(df, columns={"temp_air": 15.0}).orderBy("ts").collect()
    assert [r.temp_air for r in out] == [0.0, 5.0, 10.0]


def test_fill_value_zeroed_before_averaging(spark):
    rows = [(1, dt.datetime(2019 + k, 6, 1, 12), v, 1.0, 1.0, 20.0, 1.0, dt.datetime(2025, 1, 1))
            for k, v in enumerate([500.0, 500.0, -999.0, 500.0, 500.0])]
    cols = "site_id long, ts timestamp, ghi double, dni double, dhi double, temp_air double, wind_speed double, " \
           "loaded_at timestamp"
    cleaned = weather.clean_sentinels(weather.current_weather(spark.createDataFrame(rows, cols)))
    assert cleaned.agg(F.avg("ghi")).first()[0] == 400.0
    assert cleaned.agg(F.sum("filled_irradiance")).first()[0] == 1


def test_latest_delivery_wins_and_ties_merge(spark):
    cols = "site_id long, ts timestamp, ghi double, dni double, dhi double, temp_air double, wind_speed double, " \
           "loaded_at timestamp"
    t = dt.datetime(2020, 1, 1, 12)
    early, late = dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 9)
    rows = [(1, t, 1.0, 1.0, 1.0, 1.0, 1.0, early),
            (1, t, 5.0, None, 2.0, None, 3.0, late),
            (1, t, 4.0, 7.0, None, None, 3.0, late),
            (1, t, 4.0, 7.0, None, None, 3.0, late)]
    r = weather.current_weather(spark.createDataFrame(rows, cols)).first()
    assert (r.ghi, r.dni, r.dhi, r.temp_air, r.wind_speed, r.loaded_at) == (5.0, 7.0, 2.0, None, 3.0, late)


def test_label_year_skips_leap_years():
    assert weather.label_year_for(2023) == 2023
    assert weather.label_year_for(2000) == 1999
    assert weather.label_year_for(2024) == 2023


def test_typical_year_has_8760_hours_per_site(spark, sf_small):
    typical = jobs.build_typical_weather(spark, sf_small)
    counts = typical.groupBy("site_id").count().collect()
    assert counts and all(r["count"] == 8760 for r in counts)
    assert typical.filter(F.year("ts") != 2023).count() == 0


def test_interpolate_gaps_matches_oracle(spark, odd_dir):
    got = to_pandas(jobs.interpolate_gaps(spark, odd_dir))
    want = duck(weather.INTERPOLATE_GAPS_SQL, odd_dir)
    assert_frames_match(got, want, ["site_id", "ts"], rel=1e-9, abs_tol=1e-9)


def test_weather_quality_report_matches_oracle(spark, odd_dir):
    got = to_pandas(jobs.weather_quality_report(spark, odd_dir))
    want = duck(weather.WEATHER_QUALITY_REPORT_SQL, odd_dir)
    assert_frames_match(got, want, ["site_id"])


def test_typical_weather_matches_oracle(spark, odd_dir):
    got = to_pandas(jobs.build_typical_weather(spark, odd_dir))
    want = duck(weather.BUILD_TYPICAL_WEATHER_SQL, odd_dir)
    assert_frames_match(got, want, ["site_id", "ts"], rel=1e-9, abs_tol=1e-9)


def test_weather_coverage_by_year_matches_oracle(spark, odd_dir):
    got = to_pandas(jobs.weather_coverage_by_year(spark, odd_dir))
    want = duck(weather.WEATHER_COVERAGE_BY_YEAR_SQL, odd_dir)
    assert_frames_match(got, want, ["site_id", "year"])
    assert (got["hours"] + got["missing_hours"]).isin([8760, 8784]).all()


def test_cleaning_keeps_one_row_per_hour_of_known_sites(spark):
    # Made-up readings: repeated, corrected, on 29 February, of an unknown site, without site or hour.
    landed = spark.sql("""SELECT * FROM VALUES
        (1L, TIMESTAMP '2020-02-28 23:00:00Z', 5D, NULL, -999D, 10D, NULL, TIMESTAMP '2024-01-01 00:00:00Z'),
        (1L, TIMESTAMP '2020-02-28 23:00:00Z', 5D, NULL, -999D, 10D, NULL, TIMESTAMP '2024-01-01 00:00:00Z'),
        (1L, TIMESTAMP '2020-02-28 23:00:00Z', 3D, NULL, -999D, 10D, NULL, TIMESTAMP '2024-01-02 00:00:00Z'),
        (1L, TIMESTAMP '2020-02-29 00:00:00Z', 1D, 1D, 1D, 99D, 9D, TIMESTAMP '2024-01-01 00:00:00Z'),
        (1L, TIMESTAMP '2020-03-01 00:00:00Z', 1D, 1D, 1D, -999D, 2D, NULL),
        (1L, TIMESTAMP '2020-03-01 01:00:00Z', 1D, 1D, 1D, 20D, 4D, TIMESTAMP '2024-01-01 00:00:00Z'),
        (2L, TIMESTAMP '2020-03-01 01:00:00Z', 1D, 1D, 1D, 20D, 4D, TIMESTAMP '2024-01-01 00:00:00Z'),
        (NULL, TIMESTAMP '2020-03-01 01:00:00Z', 1D, 1D, 1D, 20D, 4D, TIMESTAMP '2024-01-01 00:00:00Z'),
        (1L, NULL, 1D, 1D, 1D, 20D, 4D, TIMESTAMP '2024-01-01 00:00:00Z')
        AS t(site_id, ts, ghi, dni, dhi, temp_air, wind_speed, loaded_at)""")
    sites = spark.createDataFrame([(1,), (1,), (None,)], "site_id long")
    cleaned = weather.clean_weather_window(landed, sites).orderBy("ts").select("site_id", *MEASURES)
    assert [tuple(row) for row in cleaned.collect()] == [
        (1, 3.0, 0.0, 0.0, 10.0, 0.0), (1, 1.0, 1.0, 1.0, 15.0, 2.0), (1, 1.0, 1.0, 1.0, 20.0, 4.0)]
    assert weather.clean_weather_window(landed.limit(0), sites).count() == 0
