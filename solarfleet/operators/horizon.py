"""Skylines: terrain profiles and LiDAR obstacles reduced to elevation by azimuth.

The view grid has ``bins`` points over ``fov`` degrees centred on each site's view
centre, ends included. Interpolation joins probes to the segment between neighbouring
samples: every segment is expanded to the grid bins (or whole-degree buckets) it
covers and joined on them, so each probe meets exactly one segment and no plan pairs
all probes of a site with all its samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.operators.lidar import MIN_OBSTACLE_DISTANCE_M, OBSTACLE_ANGLES_SQL, elevation_angle

FOV = 240.0
BINS = 1000
FLOOR_ELEVATION = -5.0
DILATE_BEFORE = 4
DILATE_AFTER = 3
# Distance bands in metres, far to near, named by their upper edge.
BANDS = [1000, 500, 250, 100, 50]

LOAD_HORIZON_PROFILES_SQL = """
SELECT DISTINCT t.site_id, t.azimuth, t.elevation,
       (((t.azimuth - s.view_centre + 180) % 360 + 360) % 360) - 180 AS rel_azimuth
FROM terrain_profiles t JOIN sites s ON t.site_id = s.site_id
WHERE t.elevation IS NOT NULL
"""


# Terrain on the 1,000-bin view grid: neighbours found by brute force over each site's samples.
RESAMPLE_HORIZON_SQL = f"""
WITH prof AS ({LOAD_HORIZON_PROFILES_SQL}),
samples AS (SELECT site_id, rel_azimuth AS x, avg(elevation) AS y FROM prof GROUP BY site_id, rel_azimuth),
grid AS (
  SELECT s.site_id, b.bin, -120.0 + 240.0 * b.bin / 999.0 AS g
  FROM (SELECT DISTINCT site_id FROM samples) s, (SELECT CAST(range AS INTEGER) AS bin FROM range(1000)) b
), pairs AS (
  SELECT g.site_id, g.bin, g.g,
         max(s.x) FILTER (WHERE s.x <= g.g) AS x0, arg_max(s.y, s.x) FILTER (WHERE s.x <= g.g) AS y0,
         min(s.x) FILTER (WHERE s.x > g.g) AS x1, arg_min(s.y, s.x) FILTER (WHERE s.x > g.g) AS y1
  FROM grid g JOIN samples s ON g.site_id = s.site_id
  GROUP BY g.site_id, g.bin, g.g
)
SELECT site_id, bin, g AS rel_azimuth,
       CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL THEN y0
            ELSE y0 + (y1 - y0) * ((g - x0) / (x1 - x0)) END AS elevation
FROM pairs
"""

# Highest obstacle per band and bin; the bin is the first grid angle at or above the point.
BAND_SKYLINE_SQL_TEMPLATE = """
WITH ob AS ({obstacles}),
rel AS (
  SELECT ob.site_id, ob.elevation, ob.distance,
         (((ob.azimuth - s.view_centre + 180) % 360 + 360) % 360) - 180 AS r
  FROM ob JOIN sites s ON ob.site_id = s.site_id
), banded AS (
  SELECT site_id, elevation, r,
         CASE WHEN distance > 0 AND distance <= 50 THEN 50 WHEN distance > 50 AND distance <= 100 THEN 100
              WHEN distance > 100 AND distance <= 250 THEN 250 WHEN distance > 250 AND distance <= 500 THEN 500
              WHEN distance > 500 AND distance <= 1000 THEN 1000 END AS band,
         CAST(ceil((r + 120.0) * 999.0 / 240.0) AS INTEGER) AS guess
  FROM rel WHERE abs(r) <= 120.0
), binned AS (
  SELECT site_id, elevation, band,
         CASE WHEN -120.0 + 240.0 * (guess - 1) / 999.0 >= r THEN guess - 1
              WHEN -120.0 + 240.0 * guess / 999.0 < r THEN guess + 1 ELSE guess END AS bin
  FROM banded WHERE band IS NOT NULL
)
SELECT site_id, CAST(band AS INTEGER) AS band, CAST(bin AS INTEGER) AS bin, greatest(max(elevation), -5.0) AS elevation
FROM binned GROUP BY site_id, band, bin
"""

DILATE_SKYLINE_SQL_TEMPLATE = """
WITH bs AS ({bands}),
dense AS (
  SELECT k.site_id, k.band, b.bin, coalesce(bs.elevation, -5.0) AS elevation
  FROM (SELECT DISTINCT site_id, band FROM bs) k
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1000)) b
  LEFT JOIN bs ON bs.site_id = k.site_id AND bs.band = k.band AND bs.bin = b.bin
)
SELECT site_id, band, bin,
       max(elevation) OVER (PARTITION BY site_id, band ORDER BY bin ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)
         AS elevation
FROM dense
"""

LAYER_SKYLINE_SQL_TEMPLATE = """
WITH terrain AS ({terrain}), dil AS ({dilated}),
present AS (
  SELECT site_id, band, CAST(row_number() OVER (PARTITION BY site_id ORDER BY band DESC) AS INTEGER) AS layer
  FROM (SELECT DISTINCT site_id, band FROM dil) WHERE site_id IN (SELECT site_id FROM terrain)
), stacked AS (
  SELECT site_id, 0 AS layer, CAST(NULL AS INTEGER) AS band, bin, elevation FROM terrain
  UNION ALL
  SELECT d.site_id, p.layer, d.band, d.bin, d.elevation FROM dil d JOIN present p ON d.site_id = p.site_id AND d.band = p.band
), upper AS (
  SELECT *, max(elevation) OVER (PARTITION BY site_id, bin ORDER BY layer ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upper
  FROM stacked
)
SELECT site_id, CAST(layer AS INTEGER) AS layer, band, bin,
       coalesce(lag(upper) OVER (PARTITION BY site_id, bin ORDER BY layer), upper) AS lower, upper
FROM upper
"""

SITE_HORIZON_SQL_TEMPLATE = """
WITH layers AS ({layers}),
top AS (SELECT site_id, max(layer) AS layer FROM layers GROUP BY site_id)
SELECT l.site_id, l.bin, (((-120.0 + 240.0 * l.bin / 999.0 + s.view_centre) % 360) + 360) % 360 AS azimuth,
       l.upper AS elevation
FROM layers l JOIN top t ON l.site_id = t.site_id AND l.layer = t.layer JOIN sites s ON l.site_id = s.site_id
"""

BAND_SKYLINE_SQL = BAND_SKYLINE_SQL_TEMPLATE.format(obstacles=OBSTACLE_ANGLES_SQL)
DILATE_SKYLINE_SQL = DILATE_SKYLINE_SQL_TEMPLATE.format(bands=BAND_SKYLINE_SQL)
LAYER_SKYLINE_SQL = LAYER_SKYLINE_SQL_TEMPLATE.format(terrain=RESAMPLE_HORIZON_SQL, dilated=DILATE_SKYLINE_SQL)
SITE_HORIZON_SQL = SITE_HORIZON_SQL_TEMPLATE.format(layers=LAYER_SKYLINE_SQL)


def relative_azimuth(azimuth: Column, centre: Column) -> Column:
    """Azimuth relative to the view centre in [-180, 180)."""
    return F.pmod(azimuth - centre + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def grid_angle(i: Column, fov: float = FOV, bins: int = BINS) -> Column:
    """Relative azimuth of grid bin ``i``."""
    return F.lit(-fov / 2.0) + F.lit(fov) * i.cast("double") / F.lit(float(bins - 1))


def bin_at_or_above(rel: Column, fov: float = FOV, bins: int = BINS) -> Column:
    """Smallest bin whose grid angle is at or above ``rel`` (exact on the grid's own doubles)."""
    guess = F.ceil((rel + F.lit(fov / 2.0)) * F.lit(float(bins - 1)) / F.lit(fov)).cast("int")
    below = guess - F.lit(1)
    return (F.when(grid_angle(below, fov, bins) >= rel, below)
            .when(grid_angle(guess, fov, bins) < rel, guess + F.lit(1))
            .otherwise(guess))


def load_horizon_profiles(terrain: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct terrain samples of known sites with elevation, plus azimuth relative to the view centre."""
    samples = terrain.filter(F.col("elevation").isNotNull()).select("site_id", "azimuth", "elevation").distinct()
    return (samples.join(sites.select("site_id", "view_centre"), "site_id", "inner")
            .select("site_id", "azimuth", "elevation",
                    relative_azimuth(F.col("azimuth"), F.col("view_centre")).alias("rel_azimuth")))


def segments(samples: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Linear pieces ``[x0, x1)`` between neighbouring samples, plus flat ends below and above.

    Samples sharing ``x`` are first replaced by their mean ``y``. ``x0``/``x1`` are NULL
    for the open ends.
    """
    pts = samples.groupBy(key, x).agg(F.avg(y).alias("_y"))
    order = Window.partitionBy(key).orderBy(x)
    pts = pts.withColumns({"_nx": F.lead(x).over(order), "_ny": F.lead("_y").over(order),
                           "_first": F.row_number().over(order) == 1})
    inner = pts.select(key, F.col(x).alias("x0"), F.col("_nx").alias("x1"), F.col("_y").alias("y0"),
                       F.coalesce(F.col("_ny"), F.col("_y")).alias("y1"))
    head = pts.filter("_first").select(key, F.lit(None).cast("double").alias("x0"), F.col(x).alias("x1"),
                                       F.col("_y").alias("y0"), F.col("_y").alias("y1"))
    return inner.unionByName(head)


def interpolate_on(seg_x0: Column, seg_x1: Column, y0: Column, y1: Column, at: Column) -> Column:
    """Value of a segment at ``at``; flat on open ends."""
    t = (at - seg_x0) / (seg_x1 - seg_x0)
    return F.when(seg_x0.isNull() | seg_x1.isNull(), y0).otherwise(y0 + (y1 - y0) * t)


def resample_horizon(profiles: DataFrame, fov: float = FOV, bins: int = BINS) -> DataFrame:
    """Terrain elevation at every view bin by linear interpolation on relative azimuth, ends held."""
    segs = segments(profiles, "site_id", "rel_azimuth", "elevation")
    lo = F.when(F.col("x0").isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), bin_at_or_above(F.col("x0"), fov, bins)))
    hi = F.when(F.col("x1").isNull(), F.lit(bins - 1)).otherwise(
        F.least(F.lit(bins - 1), bin_at_or_above(F.col("x1"), fov, bins) - F.lit(1)))
    expanded = segs.filter(lo <= hi).withColumn("bin", F.explode(F.sequence(lo, hi)))
    g = grid_angle(F.col("bin"), fov, bins)
    return expanded.select("site_id", F.col("bin").cast("int").alias("bin"), g.alias("rel_azimuth"),
                           interpolate_on(F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1"), g).alias("elevation"))


def band_of(distance: Column) -> Column:
    """Upper edge of the distance band, NULL beyond the farthest band or at distance 0."""
    out = None
    edges = sorted(BANDS)
    lower = 0.0
    for edge in edges:
        cond = (distance > F.lit(lower)) & (distance <= F.lit(float(edge)))
        out = F.when(cond, F.lit(edge)) if out is None else out.when(cond, F.lit(edge))
        lower = float(edge)
    return out


def in_view(returns: DataFrame, sites: DataFrame, fov: float = FOV, bins: int = BINS) -> DataFrame:
    """Returns inside the view and the farthest band, with their distance ``band`` and view ``bin``."""
    rel = relative_azimuth(F.col("azimuth"), F.col("view_centre"))
    return (returns.join(sites.select("site_id", "view_centre"), "site_id", "inner")
            .withColumns({"_rel": rel, "band": band_of(F.col("distance")).cast("int")})
            .filter(F.col("band").isNotNull() & (F.abs(F.col("_rel")) <= F.lit(fov / 2.0)))
            .withColumn("bin", bin_at_or_above(F.col("_rel"), fov, bins).cast("int")).drop("_rel", "view_centre"))


def band_skyline(obstacles: DataFrame, sites: DataFrame, fov: float = FOV, bins: int = BINS) -> DataFrame:
    """Highest obstacle elevation per site, distance band and view bin, floored at -5 degrees.

    Points outside the view or beyond the farthest band are dropped. The aggregate is
    partial per task, so a dense survey is reduced before the shuffle.
    """
    return (in_view(obstacles, sites, fov, bins).groupBy("site_id", "band", "bin")
            .agg(F.greatest(F.max("elevation"), F.lit(FLOOR_ELEVATION)).alias("elevation")))


def band_skylines(located: DataFrame, ground: DataFrame, sites: DataFrame, heights: list[int]) -> DataFrame:
    """``band_skyline`` seen from several heights above the ground, from one pass over the returns.

    Each height has its own maximum in one aggregate. ``site_id`` becomes a struct of ``site``
    and ``height_m``, which later steps take as the key of a skyline.
    """
    beyond = located.filter(F.col("distance") > F.lit(MIN_OBSTACLE_DISTANCE_M)).join(ground.select("site_id", "ground_z"), "site_id", "inner")
    above = F.col("z") - F.col("ground_z")
    highest = [F.greatest(F.max(elevation_angle(above - F.lit(float(h)), F.col("distance"))), F.lit(FLOOR_ELEVATION)).alias(f"_{h}") for h in heights]
    bands = in_view(beyond, sites).groupBy("site_id", "band", "bin").agg(*highest)
    views = F.array(*[F.struct(F.lit(h).alias("height_m"), F.col(f"_{h}").alias("elevation")) for h in heights])
    return bands.select("site_id", "band", "bin", F.inline(views)).select(viewpoint("site_id", "height_m"), "band", "bin", "elevation")


def viewpoint(site: str, height: str) -> Column:
    """Key of a skyline seen from one height at a site."""
    return F.struct(F.col(site).alias("site"), F.col(height).alias("height_m")).alias("site_id")


def at_heights(rows: DataFrame, heights: list[int]) -> DataFrame:
    """Rows keyed by site, repeated for each height under its viewpoint."""
    others = [c for c in rows.columns if c != "site_id"]
    return rows.withColumn("height_m", F.explode(F.array(*map(F.lit, heights)))).select(viewpoint("site_id", "height_m"), *others)


def dense_grid(keys: DataFrame, bins: int = BINS) -> DataFrame:
    return keys.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))


def dilate_skyline(bands: DataFrame, bins: int = BINS, before: int = DILATE_BEFORE,
                   after: int = DILATE_AFTER) -> DataFrame:
    """Moving maximum over bins ``i - before`` to ``i + after`` of each band's dense grid (-5 where empty)."""
    keys = bands.select("site_id", "band").distinct()
    dense = (dense_grid(keys, bins).join(bands, ["site_id", "band", "bin"], "left")
             .withColumn("elevation", F.coalesce(F.col("elevation"), F.lit(FLOOR_ELEVATION))))
    w = Window.partitionBy("site_id", "band").orderBy("bin").rowsBetween(-before, after)
    return dense.select("site_id", "band", "bin", F.max("elevation").over(w).alias("elevation"))


def layer_skyline(terrain_bins: DataFrame, dilated: DataFrame) -> DataFrame:
    """Terrain (layer 0) then present bands far to near; each layer's upper edge is a running maximum."""
    terrain_sites = terrain_bins.select("site_id").distinct()
    present = dilated.select("site_id", "band").distinct().join(terrain_sites, "site_id", "left_semi")
    numbered = present.withColumn("layer", F.row_number().over(
        Window.partitionBy("site_id").orderBy(F.col("band").desc())).cast("int"))
    band_rows = dilated.join(numbered, ["site_id", "band"], "inner").select(
        "site_id", "layer", "band", "bin", "elevation")
    base = terrain_bins.select("site_id", F.lit(0).alias("layer"), F.lit(None).cast("int").alias("band"), "bin",
                               "elevation")
    stacked = base.unionByName(band_rows)
    upto = Window.partitionBy("site_id", "bin").orderBy("layer").rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    ordered = Window.partitionBy("site_id", "bin").orderBy("layer")
    upper = stacked.withColumn("upper", F.max("elevation").over(upto))
    return upper.select("site_id", "layer", "band", "bin",
                        F.coalesce(F.lag("upper").over(ordered), F.col("upper")).alias("lower"), "upper")


def site_horizon(layers: DataFrame, sites: DataFrame, fov: float = FOV, bins: int = BINS) -> DataFrame:
    """Top layer per site and bin, back in compass azimuth."""
    top = layers.withColumn("_top", F.max("layer").over(Window.partitionBy("site_id"))).filter(
        F.col("layer") == F.col("_top"))
    return (top.join(sites.select("site_id", "view_centre"), "site_id", "inner")
            .select("site_id", "bin",
                    F.pmod(grid_angle(F.col("bin"), fov, bins) + F.col("view_centre"), F.lit(360.0)).alias("azimuth"),
                    F.col("upper").alias("elevation")))


def horizon_at(probes: DataFrame, horizon: DataFrame, azimuth: str = "azimuth", how: str = "inner") -> DataFrame:
    """Horizon elevation at each probe's ``azimuth mod 360``, interpolated, ends held, no wrap across north.

    Segments are expanded to the whole-degree buckets they touch and joined to the
    probes on ``(site_id, bucket)``; the exact bounds then pick the one segment. With
    ``how="left"`` probes of sites without a horizon are kept with a NULL elevation.
    """
    segs = segments(horizon, "site_id", "azimuth", "elevation")
    first_b = F.when(F.col("x0").isNull(), F.lit(0)).otherwise(F.floor("x0").cast("int"))
    last_b = F.when(F.col("x1").isNull(), F.lit(359)).otherwise(F.floor("x1").cast("int"))
    bucketed = segs.withColumn("_b", F.explode(F.sequence(F.greatest(F.lit(0), first_b),
                                                          F.least(F.lit(359), last_b))))
    bucketed = bucketed.select(F.col("site_id").alias("_sid"), F.col("_b").alias("_sb"), "x0", "x1", "y0", "y1")
    keyed = probes.withColumn("_at", F.pmod(F.col(azimuth), F.lit(360.0))).withColumn(
        "_b", F.floor("_at").cast("int"))
    cond = ((F.col("site_id") == F.col("_sid")) & (F.col("_b") == F.col("_sb"))
            & (F.col("x0").isNull() | (F.col("_at") >= F.col("x0")))
            & (F.col("x1").isNull() | (F.col("_at") < F.col("x1"))))
    joined = keyed.join(bucketed, cond, how)
    value = interpolate_on(F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1"), F.col("_at"))
    return (joined.withColumn("horizon_elevation", value)
            .drop("_at", "_b", "_sid", "_sb", "x0", "x1", "y0", "y1"))
