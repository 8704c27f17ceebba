"""Catalog and tile files as they are delivered: a name-keyed panel JSON object and point tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarfleet.schemas import LIDAR_POINTS

# One catalog entry: the fields of a panel under its name.
PANEL_SPEC = T.StructType([
    T.StructField("efficiency", T.DoubleType()),
    T.StructField("gamma_pdc", T.DoubleType()),
    T.StructField("description", T.StringType()),
])


def read_panel_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object mapping panel name to its specification, as one row per panel.

    The file is read whole (it is a small catalog) and parsed with a declared map
    schema; a missing file fails the read.
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), PANEL_SPEC))).alias("panel_type", "s"))
    return parsed.select("panel_type", "s.efficiency", "s.gamma_pdc", "s.description")


def read_point_tiles(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The union of point-tile files in one multi-path scan; repeated returns are kept."""
    return spark.read.schema(LIDAR_POINTS).parquet(*paths)
