"""LiDAR search and skylines: hand-worked cases and brute-force checks of the spatial joins."""

import datetime as dt

from conftest import assert_frames_match, duck, to_pandas
from pyspark.sql import functions as F

from solarfleet.operators import horizon as hz
from solarfleet.operators import lidar, sunpath
from solarfleet.plans import jobs

BOX_SQL_PAIRS = """
WITH boxes AS ({boxes}),
picked AS (
  SELECT b.site_id, arg_min(d.dataset_id, (d.catalog_rank, d.dataset_id)) AS dataset_id,
         arg_min(d.short_name, (d.catalog_rank, d.dataset_id)) AS short_name
  FROM boxes b JOIN lidar_datasets d
    ON d.min_lon <= b.max_lon AND d.max_lon >= b.min_lon AND d.min_lat <= b.max_lat AND d.max_lat >= b.min_lat
  GROUP BY b.site_id
)
SELECT b.site_id, t.tile_id, t.dataset_id, t.url
FROM boxes b JOIN picked p ON b.site_id = p.site_id JOIN lidar_tiles t ON t.dataset_id = p.dataset_id
WHERE p.short_name IS NOT NULL AND p.short_name <> '' AND t.url IS NOT NULL
  AND t.min_lon <= b.max_lon AND t.max_lon >= b.min_lon AND t.min_lat <= b.max_lat AND t.max_lat >= b.min_lat
"""


def test_boxes_match_oracle(spark, sf_small):
    got = to_pandas(jobs.site_search_boxes(spark, sf_small))
    assert_frames_match(got, duck(lidar.SITE_SEARCH_BOXES_SQL, sf_small), ["site_id"])


def test_match_tiles_equals_brute_force(spark, sf_small):
    got = to_pandas(jobs.match_tiles(spark, sf_small))
    want = duck(BOX_SQL_PAIRS.format(boxes=lidar.SITE_SEARCH_BOXES_SQL), sf_small)
    assert_frames_match(got, want, ["site_id", "tile_id"])


def test_crop_points_equals_brute_force(spark, sf_small):
    sql = f"""
    WITH boxes AS ({lidar.SITE_SEARCH_BOXES_SQL}), mt AS ({BOX_SQL_PAIRS.format(boxes=lidar.SITE_SEARCH_BOXES_SQL)})
    SELECT count(*) AS n, sum(p.z) AS z FROM mt JOIN boxes b ON mt.site_id = b.site_id
    JOIN lidar_points p ON p.tile_id = mt.tile_id AND p.dataset_id = mt.dataset_id
    WHERE p.lon BETWEEN b.min_lon AND b.max_lon AND p.lat BETWEEN b.min_lat AND b.max_lat
    """
    want = duck(sql, sf_small).iloc[0]
    got = jobs.crop_points(spark, sf_small).agg(F.count(F.lit(1)).alias("n"), F.sum("z").alias("z")).first()
    assert got.n == want.n
    assert abs(got.z - want.z) < 1e-6 * abs(want.z)


def test_tile_and_point_joins_are_equi_joins(spark, sf_small):
    plan = jobs.crop_points(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def _located(spark, rows):
    return spark.createDataFrame(rows, "site_id long, z double, distance double, azimuth double")


def test_ground_level_percentile_and_fallback(spark):
    df = _located(spark, [(1, 10.0, 1.0, 0.0), (1, 11.0, 2.0, 0.0), (1, 12.0, 3.0, 0.0), (1, 20.0, 4.0, 0.0),
                          (1, 50.0, 300.0, 0.0), (2, 7.0, 10.0, 0.0), (2, 3.0, 40.0, 0.0)])
    out = {r.site_id: (r.ground_z, r.near_points) for r in lidar.ground_level(df).collect()}
    assert abs(out[1][0] - 10.15) < 1e-12 and out[1][1] == 4
    assert out[2] == (3.0, 0)


def test_band_skyline_bins_and_bands(spark):
    sites = spark.createDataFrame([(1, 0.0)], "site_id long, view_centre double")
    rows = [(1, az % 360, 100.0, 1.0) for az in [-150.0, -120.0, 0.0, 120.0, 121.0]]
    rows += [(1, 10.0, d, 2.0) for d in [50.0, 1000.0, 1001.0]]
    obstacles = spark.createDataFrame(rows, "site_id long, azimuth double, distance double, elevation double")
    out = {(r.band, r.bin) for r in hz.band_skyline(obstacles, sites).collect()}
    bin_of_10 = 542
    assert out == {(100, 0), (100, 500), (100, 999), (50, bin_of_10), (1000, bin_of_10)}


def test_dilate_spreads_a_peak_over_eight_bins(spark):
    bands = spark.createDataFrame([(1, 50, 10, 7.0)], "site_id long, band int, bin int, elevation double")
    out = {r.bin: r.elevation for r in hz.dilate_skyline(bands).collect()}
    assert [b for b, e in sorted(out.items()) if e == 7.0] == list(range(7, 15))
    assert out[6] == -5.0 and out[15] == -5.0 and len(out) == 1000


def test_horizon_interpolation_holds_ends_without_wrapping(spark):
    horizon = spark.createDataFrame([(1, 10.0, 2.0), (1, 20.0, 6.0)], "site_id long, azimuth double, elevation double")
    probes = spark.createDataFrame([(1, float(a)) for a in [5, 15, 25, 375]], "site_id long, azimuth double")
    out = sorted((r.azimuth, r.horizon_elevation) for r in hz.horizon_at(probes, horizon).collect())
    assert out == [(5.0, 2.0), (15.0, 4.0), (25.0, 6.0), (375.0, 4.0)]


def test_equal_elevation_is_not_shaded(spark):
    horizon = spark.createDataFrame([(1, 0.0, 10.0), (1, 359.0, 10.0)], "site_id long, azimuth double, elevation double")
    paths = spark.createDataFrame([(1, "Equinox", dt.datetime(2026, 3, 21), 100.0, 10.0)],
                                  "site_id long, season string, ts timestamp, azimuth double, apparent_elevation double")
    assert sunpath.classify_sun_paths(paths, horizon).first().visible is True


def test_resampled_terrain_hits_the_grid_ends(spark):
    sites = spark.createDataFrame([(1, 0.0)], "site_id long, view_centre double")
    terrain = spark.createDataFrame([(1, float(a), float(a) / 10) for a in range(0, 361, 30)] + [(1, 90.0, None)],
                                    "site_id long, azimuth double, elevation double")
    out = {r.bin: r.elevation for r in hz.resample_horizon(hz.load_horizon_profiles(terrain, sites)).collect()}
    assert len(out) == 1000
    assert abs(out[0] - 24.0) < 1e-9
    # Azimuths 0 and 360 share relative azimuth 0, so their elevations 0 and 36 average to 18.
    g = 240 * 500 / 999 - 120
    assert abs(out[500] - (18.0 + (3.0 - 18.0) * g / 30)) < 1e-9


def test_sites_without_lidar_keep_terrain(spark, sf_small):
    horizon = jobs.site_horizon(spark, sf_small)
    assert horizon.groupBy("site_id").count().filter("count != 1000").count() == 0


def test_survey_pick_tiles_and_crop_match_oracles(spark, sf_small):
    assert_frames_match(to_pandas(jobs.pick_survey_dataset(spark, sf_small)),
                        duck(lidar.PICK_SURVEY_DATASET_SQL, sf_small), ["site_id"])
    assert_frames_match(to_pandas(jobs.match_tiles(spark, sf_small)),
                        duck(lidar.MATCH_TILES_SQL, sf_small), ["site_id", "tile_id"])
    got = to_pandas(jobs.crop_points(spark, sf_small))
    want = duck(lidar.CROP_POINTS_SQL, sf_small)
    assert_frames_match(got, want, ["site_id", "tile_id", "lon", "lat", "z"])


def test_located_points_ground_and_obstacles_match_oracles(spark, sf_small):
    got = to_pandas(jobs.locate_points(spark, sf_small))
    want = duck(lidar.LOCATE_POINTS_SQL, sf_small)
    assert_frames_match(got, want, ["site_id", "lon", "lat", "z", "azimuth"], rel=1e-9, abs_tol=1e-7)
    assert_frames_match(to_pandas(jobs.ground_level(spark, sf_small)),
                        duck(lidar.GROUND_LEVEL_SQL, sf_small), ["site_id"])
    got = to_pandas(jobs.obstacle_angles(spark, sf_small))
    want = duck(lidar.OBSTACLE_ANGLES_SQL, sf_small)
    assert_frames_match(got, want, ["site_id", "azimuth", "distance", "elevation"], rel=1e-9, abs_tol=1e-7)


def test_resampled_horizon_matches_oracle(spark, sf_small):
    got = to_pandas(jobs.resample_horizon(spark, sf_small))
    want = duck(hz.RESAMPLE_HORIZON_SQL, sf_small)
    assert_frames_match(got, want, ["site_id", "bin"], rel=1e-9, abs_tol=1e-9)


def test_band_dilate_layer_horizon_and_coverage_match_oracles(spark, sf_small):
    assert_frames_match(to_pandas(jobs.band_skyline(spark, sf_small)), duck(hz.BAND_SKYLINE_SQL, sf_small),
                        ["site_id", "band", "bin"])
    assert_frames_match(to_pandas(jobs.dilate_skyline(spark, sf_small)), duck(hz.DILATE_SKYLINE_SQL, sf_small),
                        ["site_id", "band", "bin"])
    assert_frames_match(to_pandas(jobs.layer_skyline(spark, sf_small)), duck(hz.LAYER_SKYLINE_SQL, sf_small),
                        ["site_id", "layer", "bin"])
    assert_frames_match(to_pandas(jobs.site_horizon(spark, sf_small)), duck(hz.SITE_HORIZON_SQL, sf_small),
                        ["site_id", "bin"])
    assert_frames_match(to_pandas(jobs.lidar_coverage_report(spark, sf_small)),
                        duck(lidar.LIDAR_COVERAGE_REPORT_SQL, sf_small), ["site_id"])


def test_a_survey_over_many_cells_is_picked_once(spark):
    boxes = spark.createDataFrame([(1, 9.99, 49.99, 10.01, 50.01), (2, 30.0, 10.0, 30.02, 10.02)],
                                  "site_id long, min_lon double, min_lat double, max_lon double, max_lat double")
    surveys = spark.createDataFrame([(7, "wide", 2, -5.0, 40.0, 25.0, 60.0), (8, None, 1, 10.005, 50.005, 10.5, 50.5)],
                                    "dataset_id long, short_name string, catalog_rank int, min_lon double, min_lat double, max_lon double, max_lat double")
    assert [tuple(r) for r in lidar.pick_survey_dataset(boxes, surveys).collect()] == [(1, 8, None, False)]
