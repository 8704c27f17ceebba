"""Panel catalog, panel lookup and array sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_PANEL_CATALOG_SQL = "SELECT panel_type, efficiency, gamma_pdc, description FROM panels"

ATTACH_PANEL_SPECS_SQL = """
SELECT a.array_id, a.site_id, a.panel_type, p.efficiency, p.gamma_pdc
FROM pv_arrays a JOIN panels p ON a.panel_type = p.panel_type
"""

SIZE_ARRAYS_SQL = """
SELECT a.array_id, a.width * a.length AS area_m2,
       a.width * a.length * 1000 * p.efficiency AS capacity_w,
       a.width * a.length * 1000 * p.efficiency / 1000 AS stc_capacity_kw
FROM pv_arrays a JOIN panels p ON a.panel_type = p.panel_type
WHERE a.site_id IN (SELECT site_id FROM sites) AND a.width IS NOT NULL AND a.length IS NOT NULL
"""


class CatalogError(ValueError):
    """The panel catalog is missing or empty."""


def load_panel_catalog(panels: DataFrame) -> DataFrame:
    """The catalog, validated: one row per exact ``panel_type``; empty is an error."""
    catalog = panels.select("panel_type", "efficiency", "gamma_pdc", "description")
    stats = catalog.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("panel_type").alias("names")).first()
    if stats is None or stats["n"] == 0:
        raise CatalogError("the panel catalog is empty")
    if stats["names"] != stats["n"]:
        raise CatalogError("the panel catalog repeats a panel_type")
    return catalog


def attach_panel_specs(arrays: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact, case- and space-sensitive panel lookup. Returns ``(matched, rejects)``.

    ``matched`` keeps every array column plus ``efficiency`` and ``gamma_pdc``;
    ``rejects`` lists ``array_id`` and the unknown ``panel_type``.
    """
    specs = catalog.select("panel_type", "efficiency", "gamma_pdc")
    matched = arrays.join(specs, "panel_type", "inner")
    rejects = (arrays.join(catalog.select("panel_type"), "panel_type", "left_anti")
               .select("array_id", "panel_type"))
    return matched, rejects


def size_arrays(matched: DataFrame) -> DataFrame:
    """Area, rated DC capacity in W and STC capacity in kW."""
    area = F.col("width") * F.col("length")
    return matched.withColumns({
        "area_m2": area,
        "capacity_w": area * F.lit(1000.0) * F.col("efficiency"),
    }).withColumn("stc_capacity_kw", F.col("capacity_w") / F.lit(1000.0))


def assessable_arrays(arrays: DataFrame, sites: DataFrame, catalog: DataFrame) -> DataFrame:
    """Arrays whose site exists, whose panel matches exactly and whose dimensions are known, sized."""
    matched, _ = attach_panel_specs(arrays, catalog)
    known = (matched.join(sites.select("site_id"), "site_id", "left_semi")
             .filter(F.col("width").isNotNull() & F.col("length").isNotNull()))
    return size_arrays(known)


def request_status(arrays: DataFrame, sites: DataFrame, catalog: DataFrame, weather_sites: DataFrame) -> DataFrame:
    """First failing check per request, or NULL when it can be assessed.

    Order: unknown site, unknown panel, missing dimensions, incomplete weather.
    ``weather_sites`` lists the sites that have a typical year.
    """
    site_ok = sites.select("site_id").distinct().withColumn("_site_ok", F.lit(True))
    panel_ok = catalog.select("panel_type").withColumn("_panel_ok", F.lit(True))
    weather_ok = weather_sites.select("site_id").distinct().withColumn("_weather_ok", F.lit(True))
    checked = (arrays.join(site_ok, "site_id", "left").join(panel_ok, "panel_type", "left")
               .join(weather_ok, "site_id", "left"))
    message = (
        F.when(F.col("_site_ok").isNull(), F.format_string("Site %d not found.", F.col("site_id")))
        .when(F.col("_panel_ok").isNull(),
              F.concat(F.lit("Panel type '"), F.col("panel_type"), F.lit("' not found in configuration.")))
        .when(F.col("width").isNull() | F.col("length").isNull(), F.lit("Array dimensions missing."))
        .when(F.col("_weather_ok").isNull(), F.format_string("Weather incomplete for site %d.", F.col("site_id")))
    )
    return checked.withColumn("message", message).drop("_site_ok", "_panel_ok", "_weather_ok")
