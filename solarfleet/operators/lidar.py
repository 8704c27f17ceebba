"""LiDAR search around each site: survey choice, tiles, cropped points, ground and obstacle angles.

Spatial matches are equi-joins on a grid of cells plus exact inequality filters, so no
plan pairs every site with every tile or point. A pair that spans several cells is
kept only in the cell holding the south-west corner of the overlap, so it appears once
without a distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarfleet.functions.geodesy import METRES_PER_DEGREE, forward_bearing, geodesic_distance
from solarfleet.functions.ranking import exact_percentile

SEARCH_RADIUS_M = 1000.0
SENSOR_HEIGHT_M = 2.0
NEAR_GROUND_M = 10.0
MIN_OBSTACLE_DISTANCE_M = 1.0
GROUND_PERCENTILE = 0.05
# Side of the matching grid in degrees; a search box spans a few cells.
CELL_DEG = 0.01
# Surveys cover far more ground than a search box, so they are matched on wider cells.
SURVEY_CELL_DEG = 1.0
APPROX_ACCURACY = 10_000

SITE_SEARCH_BOXES_SQL = """
SELECT site_id, lon - 1000 / (111111 * cos(radians(lat))) AS min_lon, lat - 1000 / 111111 AS min_lat,
       lon + 1000 / (111111 * cos(radians(lat))) AS max_lon, lat + 1000 / 111111 AS max_lat
FROM sites
"""


PICK_SURVEY_DATASET_SQL = f"""
WITH boxes AS ({SITE_SEARCH_BOXES_SQL})
SELECT b.site_id, arg_min(d.dataset_id, (d.catalog_rank, d.dataset_id)) AS dataset_id,
       arg_min(d.short_name, (d.catalog_rank, d.dataset_id)) AS short_name,
       coalesce(arg_min(d.short_name, (d.catalog_rank, d.dataset_id)) <> '', false) AS usable
FROM boxes b JOIN lidar_datasets d
  ON d.min_lon <= b.max_lon AND d.max_lon >= b.min_lon AND d.min_lat <= b.max_lat AND d.max_lat >= b.min_lat
GROUP BY b.site_id
"""

MATCH_TILES_SQL = f"""
WITH boxes AS ({SITE_SEARCH_BOXES_SQL}), picked AS ({PICK_SURVEY_DATASET_SQL})
SELECT b.site_id, t.tile_id, t.dataset_id, t.url
FROM boxes b JOIN picked p ON b.site_id = p.site_id JOIN lidar_tiles t ON t.dataset_id = p.dataset_id
WHERE p.usable AND t.url IS NOT NULL
  AND t.min_lon <= b.max_lon AND t.max_lon >= b.min_lon AND t.min_lat <= b.max_lat AND t.max_lat >= b.min_lat
"""

CROP_POINTS_SQL = f"""
WITH boxes AS ({SITE_SEARCH_BOXES_SQL}), mt AS ({MATCH_TILES_SQL})
SELECT mt.site_id, p.tile_id, p.lon, p.lat, p.z
FROM mt JOIN boxes b ON mt.site_id = b.site_id
JOIN lidar_points p ON p.tile_id = mt.tile_id AND p.dataset_id = mt.dataset_id
WHERE p.lon BETWEEN b.min_lon AND b.max_lon AND p.lat BETWEEN b.min_lat AND b.max_lat
"""

LOCATE_POINTS_SQL = f"""
WITH cp AS ({CROP_POINTS_SQL}),
g AS (
  SELECT cp.site_id, cp.lon, cp.lat, cp.z, radians((s.lat + cp.lat) / 2) AS phi,
         radians(cp.lat - s.lat) AS dlat, radians(cp.lon - s.lon) AS dlon
  FROM cp JOIN sites s ON cp.site_id = s.site_id
), en AS (
  SELECT *, 6378137.0 * cos(phi) * dlon / sqrt(1 - 0.00669437999014 * pow(sin(phi), 2)) AS east,
         6378137.0 * (1 - 0.00669437999014) * dlat / pow(1 - 0.00669437999014 * pow(sin(phi), 2), 1.5) AS north
  FROM g
)
SELECT site_id, lon, lat, z,
       ((degrees(atan2(east, north) - dlon * sin(phi) / 2) % 360) + 360) % 360 AS azimuth,
       sqrt(east * east + north * north) AS distance
FROM en
"""

GROUND_LEVEL_SQL = f"""
WITH lp AS ({LOCATE_POINTS_SQL})
SELECT site_id,
       CASE WHEN count(*) FILTER (WHERE distance < 10) > 0
            THEN quantile_cont(z, 0.05) FILTER (WHERE distance < 10) ELSE min(z) END AS ground_z,
       count(*) FILTER (WHERE distance < 10) AS near_points
FROM lp GROUP BY site_id
"""

OBSTACLE_ANGLES_SQL = f"""
WITH lp AS ({LOCATE_POINTS_SQL}), gl AS ({GROUND_LEVEL_SQL})
SELECT lp.site_id, lp.azimuth, lp.distance, degrees(atan2(lp.z - gl.ground_z - 2.0, lp.distance)) AS elevation
FROM lp JOIN gl ON lp.site_id = gl.site_id
WHERE lp.distance > 1
"""

LIDAR_COVERAGE_REPORT_SQL = f"""
WITH boxes AS ({SITE_SEARCH_BOXES_SQL}), picked AS ({PICK_SURVEY_DATASET_SQL}),
seen AS (
  SELECT b.site_id, p.usable, t.url
  FROM boxes b JOIN picked p ON b.site_id = p.site_id JOIN lidar_tiles t ON t.dataset_id = p.dataset_id
  WHERE t.min_lon <= b.max_lon AND t.max_lon >= b.min_lon AND t.min_lat <= b.max_lat AND t.max_lat >= b.min_lat
), tiles AS (
  SELECT site_id, sum(CASE WHEN usable AND url IS NOT NULL THEN 1 ELSE 0 END) AS tiles,
         sum(CASE WHEN url IS NULL THEN 1 ELSE 0 END) AS tiles_without_url
  FROM seen GROUP BY site_id
), pts AS (SELECT site_id, count(*) AS points FROM ({CROP_POINTS_SQL}) GROUP BY site_id),
gl AS ({GROUND_LEVEL_SQL})
SELECT s.site_id, p.dataset_id, p.usable,
       CAST(coalesce(t.tiles, 0) AS BIGINT) AS tiles, CAST(coalesce(t.tiles_without_url, 0) AS BIGINT) AS tiles_without_url,
       CAST(coalesce(pts.points, 0) AS BIGINT) AS points, CAST(coalesce(gl.near_points, 0) AS BIGINT) AS near_points,
       CASE WHEN coalesce(gl.near_points, 0) > 0 THEN 'near' WHEN coalesce(pts.points, 0) > 0 THEN 'fallback' END
         AS ground_source
FROM sites s LEFT JOIN picked p ON s.site_id = p.site_id LEFT JOIN tiles t ON s.site_id = t.site_id
LEFT JOIN pts ON s.site_id = pts.site_id LEFT JOIN gl ON s.site_id = gl.site_id
"""


def site_search_boxes(sites: DataFrame, radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """A square box in degrees around each site; no wrapping at the poles or the 180th meridian."""
    d_lat = F.lit(radius_m) / F.lit(METRES_PER_DEGREE)
    d_lon = F.lit(radius_m) / (F.lit(METRES_PER_DEGREE) * F.cos(F.radians(F.col("lat"))))
    return sites.select("site_id", (F.col("lon") - d_lon).alias("min_lon"), (F.col("lat") - d_lat).alias("min_lat"),
                        (F.col("lon") + d_lon).alias("max_lon"), (F.col("lat") + d_lat).alias("max_lat"))


def _overlaps(a: str, b: str) -> Column:
    """Bounding boxes of aliases ``a`` and ``b`` intersect, touching included."""
    return ((F.col(f"{a}.min_lon") <= F.col(f"{b}.max_lon")) & (F.col(f"{a}.max_lon") >= F.col(f"{b}.min_lon"))
            & (F.col(f"{a}.min_lat") <= F.col(f"{b}.max_lat")) & (F.col(f"{a}.max_lat") >= F.col(f"{b}.min_lat")))


def _cells(degrees: float = CELL_DEG) -> Column:
    """Grid cells ``struct(cx, cy)`` covered by the box columns."""
    def cell(c):
        return F.floor(F.col(c) / F.lit(degrees)).cast("long")
    xs = F.sequence(cell("min_lon"), cell("max_lon"))
    ys = F.sequence(cell("min_lat"), cell("max_lat"))
    return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.struct(x.alias("cx"), y.alias("cy")))))


def _owning_cell(a: str, b: str, degrees: float = CELL_DEG) -> Column:
    """The pair is kept in the cell holding the south-west corner of the two boxes' overlap."""
    x = F.greatest(F.col(f"{a}.min_lon"), F.col(f"{b}.min_lon"))
    y = F.greatest(F.col(f"{a}.min_lat"), F.col(f"{b}.min_lat"))
    return ((F.floor(x / F.lit(degrees)).cast("long") == F.col(f"{a}.cx"))
            & (F.floor(y / F.lit(degrees)).cast("long") == F.col(f"{a}.cy")))


def pick_survey_dataset(boxes: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per site, the first overlapping catalog entry by ``(catalog_rank, dataset_id)``.

    ``usable`` is false when that entry has no short name; later entries are not tried.
    """
    cat = datasets.select("dataset_id", "short_name", "catalog_rank", "min_lon", "min_lat", "max_lon", "max_lat")
    site_cells = boxes.withColumn("_c", F.explode(_cells(SURVEY_CELL_DEG))).select("*", "_c.cx", "_c.cy").drop("_c")
    cat_cells = cat.withColumn("_c", F.explode(_cells(SURVEY_CELL_DEG))).select("*", "_c.cx", "_c.cy").drop("_c")
    pairs = (site_cells.alias("b").join(
        cat_cells.alias("d"),
        (F.col("b.cx") == F.col("d.cx")) & (F.col("b.cy") == F.col("d.cy")) & _overlaps("b", "d"), "inner")
        .filter(_owning_cell("b", "d", SURVEY_CELL_DEG)))
    first = F.min(F.struct(F.col("d.catalog_rank").alias("r"), F.col("d.dataset_id").alias("i"),
                           F.col("d.short_name").alias("n")))
    picked = pairs.groupBy(F.col("b.site_id").alias("site_id")).agg(first.alias("_f"))
    return picked.select("site_id", F.col("_f.i").alias("dataset_id"), F.col("_f.n").alias("short_name"),
                         (F.col("_f.n").isNotNull() & (F.col("_f.n") != F.lit(""))).alias("usable"))


def chosen_tiles(boxes: DataFrame, picks: DataFrame, tiles: DataFrame) -> DataFrame:
    """Tiles of each site's chosen survey intersecting its box, with and without URL.

    Both sides are exploded to the grid cells they cover and joined on
    ``(dataset_id, cell)``; each site-tile pair is emitted from one cell only.
    """
    site_side = (boxes.join(picks.select("site_id", "dataset_id", "usable"), "site_id", "inner")
                 .withColumn("_c", F.explode(_cells())).select("*", "_c.cx", "_c.cy").drop("_c"))
    tile_side = (tiles.withColumn("_c", F.explode(_cells())).select("*", "_c.cx", "_c.cy").drop("_c"))
    joined = site_side.alias("s").join(
        tile_side.alias("t"),
        (F.col("s.dataset_id") == F.col("t.dataset_id")) & (F.col("s.cx") == F.col("t.cx"))
        & (F.col("s.cy") == F.col("t.cy")) & _overlaps("s", "t"), "inner")
    return joined.filter(_owning_cell("s", "t")).select(
        F.col("s.site_id").alias("site_id"), F.col("t.tile_id").alias("tile_id"),
        F.col("t.dataset_id").alias("dataset_id"), F.col("t.url").alias("url"), F.col("s.usable").alias("usable"))


def match_tiles(boxes: DataFrame, picks: DataFrame, tiles: DataFrame) -> DataFrame:
    """Fetchable tiles (URL present) of each usable site's survey that touch its box."""
    return (chosen_tiles(boxes, picks, tiles).filter(F.col("usable") & F.col("url").isNotNull())
            .select("site_id", "tile_id", "dataset_id", "url"))


def crop_points(points: DataFrame, site_tiles: DataFrame, boxes: DataFrame) -> DataFrame:
    """Every point of a site's matched tiles inside its box, once per serving site; repeats kept."""
    keys = site_tiles.select("site_id", "tile_id", "dataset_id").join(boxes, "site_id", "inner")
    joined = points.alias("p").join(
        keys.alias("k"),
        (F.col("p.tile_id") == F.col("k.tile_id")) & (F.col("p.dataset_id") == F.col("k.dataset_id"))
        & F.col("p.lon").between(F.col("k.min_lon"), F.col("k.max_lon"))
        & F.col("p.lat").between(F.col("k.min_lat"), F.col("k.max_lat")), "inner")
    return joined.select(F.col("k.site_id").alias("site_id"), F.col("p.tile_id").alias("tile_id"),
                         F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"), F.col("p.z").alias("z"))


def locate_points(cropped: DataFrame, sites: DataFrame) -> DataFrame:
    """Forward geodesic bearing and distance from the site to each cropped point."""
    located = cropped.join(sites.select("site_id", F.col("lat").alias("_slat"), F.col("lon").alias("_slon")),
                           "site_id", "inner")
    args = (F.col("_slat"), F.col("_slon"), F.col("lat"), F.col("lon"))
    return located.select("site_id", "lon", "lat", "z", forward_bearing(*args).alias("azimuth"),
                          geodesic_distance(*args).alias("distance"))


def ground_level(located: DataFrame, approximate: bool = False) -> DataFrame:
    """Ground height per site: 5th percentile of heights within 10 m, else the lowest height.

    The exact percentile interpolates between neighbouring ranks; equal heights are
    counted before they come together, so a very dense survey costs its distinct heights.
    The approximate form keeps a bounded sketch per site instead (rank error at most
    1 / 10,000 of the near points).
    """
    near_z = F.when(F.col("distance") < F.lit(NEAR_GROUND_M), F.col("z"))
    base = located.groupBy("site_id").agg(F.min("z").alias("_min"), F.count(near_z).alias("near_points"))
    if approximate:
        pct = located.groupBy("site_id").agg(
            F.percentile_approx(near_z, GROUND_PERCENTILE, APPROX_ACCURACY).alias("_p"))
    else:
        near = located.filter(F.col("distance") < F.lit(NEAR_GROUND_M)).select("site_id", "z")
        pct = exact_percentile(near, ["site_id"], "z", GROUND_PERCENTILE, "_p", "_n").drop("_n")
    out = base.join(pct, "site_id", "left")
    return out.select("site_id", F.when(F.col("near_points") > 0, F.col("_p")).otherwise(F.col("_min"))
                      .alias("ground_z"), F.col("near_points").cast("bigint").alias("near_points"))


def elevation_angle(height_above: Column, distance: Column) -> Column:
    """Degrees above the horizontal of something ``height_above`` the eye at ``distance``."""
    return F.degrees(F.atan2(height_above, distance))


def obstacle_angles(located: DataFrame, ground: DataFrame, sensor_height: float = SENSOR_HEIGHT_M) -> DataFrame:
    """Elevation angle of each return beyond 1 m, seen from ``sensor_height`` above the ground."""
    return (located.filter(F.col("distance") > F.lit(MIN_OBSTACLE_DISTANCE_M))
            .join(ground.select("site_id", "ground_z"), "site_id", "inner")
            .select("site_id", "azimuth", "distance",
                    elevation_angle(F.col("z") - F.col("ground_z") - F.lit(sensor_height), F.col("distance")).alias("elevation")))


def lidar_coverage_report(sites: DataFrame, picks: DataFrame, tiles_seen: DataFrame, cropped: DataFrame,
                          ground: DataFrame) -> DataFrame:
    """Per site: survey chosen, matched tiles, tiles lacking a URL, points and the ground source."""
    tile_counts = tiles_seen.groupBy("site_id").agg(
        F.sum(F.when(F.col("usable") & F.col("url").isNotNull(), 1).otherwise(0)).cast("bigint").alias("tiles"),
        F.sum(F.when(F.col("url").isNull(), 1).otherwise(0)).cast("bigint").alias("tiles_without_url"))
    point_counts = cropped.groupBy("site_id").agg(F.count(F.lit(1)).cast("bigint").alias("points"))
    out = (sites.select("site_id").join(picks.select("site_id", "dataset_id", "usable"), "site_id", "left")
           .join(tile_counts, "site_id", "left").join(point_counts, "site_id", "left")
           .join(ground.select("site_id", "near_points"), "site_id", "left"))
    points = F.coalesce(F.col("points"), F.lit(0))
    near = F.coalesce(F.col("near_points"), F.lit(0))
    return out.select("site_id", "dataset_id", "usable",
                      F.coalesce(F.col("tiles"), F.lit(0)).cast("bigint").alias("tiles"),
                      F.coalesce(F.col("tiles_without_url"), F.lit(0)).cast("bigint").alias("tiles_without_url"),
                      points.cast("bigint").alias("points"), near.cast("bigint").alias("near_points"),
                      F.when(near > 0, F.lit("near")).when(points > 0, F.lit("fallback")).alias("ground_source"))
