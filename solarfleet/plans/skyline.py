"""The skyline plan: LiDAR search, obstacle angles and terrain combined into each site's horizon."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from solarfleet.operators import horizon as hz
from solarfleet.operators import lidar
from solarfleet.plans.fleet import write_table
from solarfleet.session import use_utc
from solarfleet.sources.tables import Tables


class Skyline:
    """Shared stages of the horizon analysis for the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.t = Tables(spark, folder)

    @cached_property
    def sites(self) -> DataFrame:
        return self.t.sites

    @cached_property
    def boxes(self) -> DataFrame:
        return lidar.site_search_boxes(self.sites)

    @cached_property
    def picks(self) -> DataFrame:
        return lidar.pick_survey_dataset(self.boxes, self.t.lidar_datasets)

    @cached_property
    def tiles_seen(self) -> DataFrame:
        return lidar.chosen_tiles(self.boxes, self.picks, self.t.lidar_tiles)

    @cached_property
    def site_tiles(self) -> DataFrame:
        return lidar.match_tiles(self.boxes, self.picks, self.t.lidar_tiles)

    @cached_property
    def cropped(self) -> DataFrame:
        return lidar.crop_points(self.t.lidar_points, self.site_tiles, self.boxes)

    @cached_property
    def located(self) -> DataFrame:
        """Located returns, written once: ground level, its size check and obstacles all read them."""
        return write_table(self.spark, lidar.locate_points(self.cropped, self.sites), "located_points")

    def ground(self, approximate: bool = False) -> DataFrame:
        return lidar.ground_level(self.located, approximate)

    @cached_property
    def obstacles(self) -> DataFrame:
        return lidar.obstacle_angles(self.located, self.ground())

    @cached_property
    def profiles(self) -> DataFrame:
        return hz.load_horizon_profiles(self.t.terrain_profiles, self.sites)

    @cached_property
    def terrain_bins(self) -> DataFrame:
        return hz.resample_horizon(self.profiles)

    @cached_property
    def bands(self) -> DataFrame:
        return hz.band_skyline(self.obstacles, self.sites)

    @cached_property
    def dilated(self) -> DataFrame:
        return hz.dilate_skyline(self.bands)

    @cached_property
    def layers(self) -> DataFrame:
        return hz.layer_skyline(self.terrain_bins, self.dilated)

    @cached_property
    def horizon(self) -> DataFrame:
        return hz.site_horizon(self.layers, self.sites)

    @cached_property
    def horizon_table(self) -> DataFrame:
        """The horizon written once, for plans that look it up more than once."""
        return write_table(self.spark, self.horizon, "site_horizon")

    def horizons_at(self, heights: list[int]) -> DataFrame:
        """Horizons seen from several heights above the ground, keyed by viewpoint, from one pass over the returns."""
        bands = hz.band_skylines(self.located, self.ground(), self.sites, heights)
        layers = hz.layer_skyline(hz.at_heights(self.terrain_bins, heights), hz.dilate_skyline(bands))
        return hz.site_horizon(layers, hz.at_heights(self.sites.select("site_id", "view_centre"), heights))
