"""The fleet assessment plan over one folder of landed tables.

``Fleet`` builds the shared stages once per job: the validated panel catalog, the
assessable arrays, the typical-year weather and the hourly generation. Stages that
feed several branches can be written to the work folder, which cuts their lineage
and lets every branch read the same rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from solarfleet.operators import arrays as arr
from solarfleet.functions.solar import hourly_instants
from solarfleet.operators import metrics, power, results, weather
from solarfleet.session import new_run_folder, use_utc
from solarfleet.sources.tables import Tables


def write_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table in the work folder and return it read back."""
    path = new_run_folder(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


class Fleet:
    """Shared stages of the assessment for the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, end_year: int = 2023, num_years: int = 5):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self.end_year = end_year
        self.num_years = num_years
        self.label_year = weather.label_year_for(end_year)
        self.t = Tables(spark, folder)

    @cached_property
    def catalog(self) -> DataFrame:
        return arr.load_panel_catalog(self.t.panels)

    @cached_property
    def sites(self) -> DataFrame:
        return self.t.sites

    @cached_property
    def arrays(self) -> DataFrame:
        """Assessable arrays, sized."""
        return arr.assessable_arrays(self.t.pv_arrays, self.sites, self.catalog)

    @cached_property
    def typical_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return weather.typical_year_weather(self.t.weather_hourly, self.sites, self.end_year, self.num_years)

    @property
    def typical(self) -> DataFrame:
        return self.typical_and_rejects[0]

    @cached_property
    def typical_table(self) -> DataFrame:
        """Typical weather written once, for plans with several branches over it."""
        return write_table(self.spark, self.typical, "typical_weather")

    def typical_instants(self) -> DataFrame:
        """The 8,760 hours of the label year: the calendar typical weather is written on."""
        return hourly_instants(self.spark, f"{self.label_year}-01-01 00:00:00", f"{self.label_year + 1}-01-01 00:00:00")

    def window_instants(self) -> DataFrame:
        """Every hour of the real years in the window."""
        start, end = weather.year_window_bounds(self.end_year, self.num_years)
        return hourly_instants(self.spark, start, end)

    def landed_instants(self) -> DataFrame:
        """Every whole hour with landed weather: at most 8,784 a year, however many sites there are."""
        return weather.whole_hours(self.t.weather_hourly).select("ts").distinct()

    def site_hours(self, materialized: bool = False) -> DataFrame:
        return power.site_hour_sun(self.typical_table if materialized else self.typical, self.sites,
                                   self.typical_instants())

    def model_hours(self, materialized: bool = False) -> DataFrame:
        typical = self.typical_table if materialized else self.typical
        return power.model_hours(typical, self.sites, self.arrays, self.typical_instants())

    def generation(self, materialized: bool = False) -> DataFrame:
        typical = self.typical_table if materialized else self.typical
        return power.generation(typical, self.sites, self.arrays, self.typical_instants())

    @cached_property
    def generation_table(self) -> DataFrame:
        """Hourly generation written once from the written typical year; the branches all read it."""
        return write_table(self.spark, self.generation(materialized=True), "generation")

    def annual(self, generation: DataFrame | None = None) -> DataFrame:
        return metrics.annual_summary(generation if generation is not None else self.generation(), self.arrays)

    def daily(self, generation: DataFrame | None = None) -> DataFrame:
        return metrics.daily_energy(generation if generation is not None else self.generation())

    @cached_property
    def requests(self) -> DataFrame:
        """Assessable arrays with their site's location, as the inputs of a result record."""
        return self.arrays.join(self.sites.select("site_id", "lat", "lon"), "site_id", "inner")

    def weather_sites(self) -> DataFrame:
        """Sites with a complete typical year (read from the written typical table)."""
        return self.typical_table.select("site_id").distinct()

    def checked_requests(self) -> DataFrame:
        """Every landed request with the message of its first failing check (NULL when assessable)."""
        return arr.request_status(self.t.pv_arrays, self.sites, self.catalog, self.weather_sites())

    def status(self, annual: DataFrame | None = None) -> DataFrame:
        return results.assessment_status(self.checked_requests(), annual if annual is not None else self.annual())

    def results(self, generation: DataFrame | None = None) -> DataFrame:
        gen = generation if generation is not None else self.generation_table
        return results.result_documents(self.requests, gen, self.label_year)

    def real_weather(self) -> DataFrame:
        """Cleaned hourly weather of the real years in the window, 29 February kept, not averaged."""
        return weather.clean_weather_window(self.t.weather_hourly, self.sites, self.end_year, self.num_years,
                                           keep_leap_days=True)

    def real_generation(self) -> DataFrame:
        return power.generation(self.real_weather(), self.sites, self.arrays, self.window_instants())
