"""What arrays give up by their orientation, against the best fixed plane at their site.

An array's output is in proportion to its capacity, and of its panel only the temperature
coefficient matters besides. So every plane is tried once per site and coefficient, for one
watt, and arrays are scaled from that: the number of arrays doesn't enter the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.functions import pv
from solarfleet.operators.power import with_cell_temperature, with_dc_power, with_plane_irradiance

TILTS = range(0, 91, 10)
AZIMUTHS = range(0, 360, 15)


def orientations(tilts=TILTS, azimuths=AZIMUTHS) -> list[tuple[float, float]]:
    """Every pair of tilt and azimuth; a flat plane faces nowhere, so it stands once."""
    return [(float(t), float(a)) for t in tilts for a in (azimuths if t else azimuths[:1])]


def best_orientations(site_hours: DataFrame, arrays: DataFrame, planes: list[tuple[float, float]] | None = None) -> DataFrame:
    """Per site and temperature coefficient, the plane with the greatest yearly energy of one watt of capacity.

    Hours without any irradiance give no power and are left out before they meet the planes.
    Energy is summed within each task, so what is shuffled doesn't grow with the hours.
    """
    grid = F.transform(F.array(*[F.array(F.lit(t), F.lit(a)) for t, a in planes or orientations()]),
                       lambda p: F.struct(p[0].alias("tilt"), p[1].alias("azimuth")))
    light = site_hours.filter((F.col("ghi") > 0) | (F.col("dni") > 0) | (F.col("dhi") > 0))
    tried = light.withColumn("_plane", F.explode(grid)).select("*", "_plane.tilt", "_plane.azimuth").drop("_plane")
    coefficients = arrays.groupBy("site_id").agg(F.collect_set("gamma_pdc").alias("_coefficients"))
    warm = with_cell_temperature(with_plane_irradiance(tried)).join(coefficients, "site_id", "inner")
    power = with_dc_power(warm.withColumn("gamma_pdc", F.explode("_coefficients")).withColumn("capacity_w", F.lit(1.0)))
    energy = power.groupBy("site_id", "gamma_pdc", "tilt", "azimuth").agg(
        F.sum(pv.clean_kw(pv.ac_power_w(F.col("dc_w"), F.col("capacity_w")))).alias("_kwh_per_w"))
    best = F.max(F.struct("_kwh_per_w", (-F.col("tilt")).alias("_t"), (-F.col("azimuth")).alias("_a")))
    return energy.groupBy("site_id", "gamma_pdc").agg(best.alias("_best")).select(
        "site_id", "gamma_pdc", (F.lit(0.0) - F.col("_best._t")).alias("best_tilt"), (F.lit(0.0) - F.col("_best._a")).alias("best_azimuth"),
        F.col("_best._kwh_per_w").alias("kwh_per_w"))


def orientation_potential(annual: DataFrame, arrays: DataFrame, best: DataFrame) -> DataFrame:
    """Each array's yearly energy beside that of the best plane, and their ratio.

    The ratio is NULL where the best plane gives nothing. It may slightly exceed 1, as an
    array's own orientation need not be among those tried.
    """
    sized = arrays.select("array_id", "site_id", "gamma_pdc", "capacity_w")
    # Without light no plane was tried: a flat one is as good as any.
    kwh = F.coalesce(F.col("kwh_per_w") * F.col("capacity_w"), F.lit(0.0))
    return (annual.select("array_id", "annual_output_kwh").join(sized, "array_id", "inner")
            .join(best, ["site_id", "gamma_pdc"], "left").withColumn("best_kwh", kwh)
            .select("array_id", "annual_output_kwh", F.coalesce("best_tilt", F.lit(0.0)).alias("best_tilt"),
                    F.coalesce("best_azimuth", F.lit(0.0)).alias("best_azimuth"), "best_kwh",
                    F.when(F.col("best_kwh") > 0, F.col("annual_output_kwh") / F.col("best_kwh")).alias("orientation_factor")))
