"""Jobs over a folder of landed tables: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler runs. Each builds its plan lazily from the
landed Parquet tables; jobs whose output is a table of record also write it to the
work folder (``solarfleet.work.dir``, by default beside the session's checkpoints).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet.operators import arrays as arr
from solarfleet.operators import history as history_ops
from solarfleet.operators import horizon as hz
from solarfleet.operators import lidar, metrics, orientation, portfolio, power, representative_year, reshape, results
from solarfleet.operators import source_comparison, sun_access, sunpath, weather
from solarfleet.plans import assessment
from solarfleet.plans.fleet import Fleet, write_table
from solarfleet.plans.skyline import Skyline
from solarfleet.schemas import MEASURES
from solarfleet.session import new_run_folder, use_utc, work_dir
from solarfleet.sources import history as history_src
from solarfleet.sources import payloads
from solarfleet.sources.tables import Tables
from solarfleet.streaming import landing

END_YEAR = 2023
NUM_YEARS = 5
MOUNTING_HEIGHTS_M = [2, 5, 10, 20]


# ---------------------------------------------------------------- weather


def current_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per site and hour: latest delivery wins, ties merged by greatest value."""
    use_utc(spark)
    return weather.current_weather(Tables(spark, folder).weather_hourly)


def select_year_window(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows of the five whole UTC years ending 2023."""
    use_utc(spark)
    return weather.select_year_window(Tables(spark, folder).weather_hourly, END_YEAR, NUM_YEARS)


def drop_leap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows without any 29 February hour."""
    use_utc(spark)
    return weather.drop_leap_days(Tables(spark, folder).weather_hourly)


def clean_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Current weather with fill values removed and missing irradiance zeroed."""
    use_utc(spark)
    cleaned = weather.clean_sentinels(weather.current_weather(Tables(spark, folder).weather_hourly))
    return cleaned.select("site_id", "ts", *MEASURES, "filled_irradiance")


def interpolate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned current weather without 29 February, temperature and wind gaps filled per site."""
    use_utc(spark)
    cleaned = weather.clean_sentinels(weather.drop_leap_days(weather.current_weather(
        Tables(spark, folder).weather_hourly))).drop("filled_irradiance")
    return weather.interpolate_gaps(cleaned).select("site_id", "ts", *MEASURES)


def build_typical_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Typical 8,760-hour year per site, written with its list of rejected sites."""
    fleet = Fleet(spark, folder, END_YEAR, NUM_YEARS)
    typical, rejects = fleet.typical_and_rejects
    write_table(spark, rejects, "typical_weather_rejects")
    return write_table(spark, typical, "typical_weather")


def representative_year_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Typical year of real months, written with the list of sites that lack a month."""
    fleet = Fleet(spark, folder, END_YEAR, NUM_YEARS)
    cleaned = write_table(spark, weather.clean_weather_window(fleet.t.weather_hourly, fleet.sites, END_YEAR, NUM_YEARS), "cleaned_weather")
    hours, lacking = representative_year.representative_year(cleaned, fleet.sites, END_YEAR)
    write_table(spark, lacking, "representative_year_rejects")
    return write_table(spark, hours, "representative_year")


def compare_weather_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far landed readings, keyed documents and interval responses disagree per site and measure."""
    use_utc(spark)
    t = Tables(spark, folder)
    documents, _ = payloads.parse_power_documents(t.power_documents)
    return source_comparison.compare_weather_sources(t.weather_hourly, documents, payloads.expand_meteo_payloads(t.meteo_payloads))


def weather_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed site: repeats, corrections, missing hours, fill values, NULLs and late rows."""
    use_utc(spark)
    t = Tables(spark, folder)
    return weather.weather_quality_report(t.weather_hourly, t.sites)


# ---------------------------------------------------------------- panels and arrays


def load_panel_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The validated panel catalog; an empty or absent catalog fails the job."""
    catalog = arr.load_panel_catalog(Tables(spark, folder).panels)
    return catalog


def attach_panel_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Arrays with their panel's efficiency and temperature coefficient; unknown names written as rejects."""
    fleet = Fleet(spark, folder)
    matched, rejects = arr.attach_panel_specs(fleet.t.pv_arrays, fleet.catalog)
    write_table(spark, rejects, "panel_rejects")
    return matched.select("array_id", "site_id", "panel_type", "efficiency", "gamma_pdc")


def size_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Area and rated capacity of every assessable array."""
    return Fleet(spark, folder).arrays.select("array_id", "area_m2", "capacity_w", "stc_capacity_kw")


# ---------------------------------------------------------------- yield model


def sun_position(spark: SparkSession, folder: str) -> DataFrame:
    """Sun azimuth, apparent elevation and zenith for every site and typical hour."""
    fleet = Fleet(spark, folder)
    return fleet.site_hours().select("site_id", "ts", F.col("sun_azimuth").alias("azimuth"),
                                     F.col("sun_apparent_elevation").alias("apparent_elevation"),
                                     F.col("sun_apparent_zenith").alias("apparent_zenith"))


def plane_irradiance(spark: SparkSession, folder: str) -> DataFrame:
    """Beam, sky and ground irradiance on each array plane per typical hour."""
    fleet = Fleet(spark, folder)
    hours = power.with_plane_irradiance(power.array_hours(fleet.site_hours(), fleet.arrays))
    return hours.select("array_id", "ts", "cos_aoi", "poa_beam", "poa_sky", "poa_ground", "poa_global")


def cell_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Cell temperature of each array per typical hour."""
    fleet = Fleet(spark, folder)
    hours = power.with_cell_temperature(power.with_plane_irradiance(power.array_hours(fleet.site_hours(),
                                                                                       fleet.arrays)))
    return hours.select("array_id", "ts", "t_cell")


def dc_power(spark: SparkSession, folder: str) -> DataFrame:
    """DC power of each array per typical hour."""
    fleet = Fleet(spark, folder)
    hours = power.with_dc_power(power.with_cell_temperature(power.with_plane_irradiance(
        power.array_hours(fleet.site_hours(), fleet.arrays))))
    return hours.select("array_id", "ts", "dc_w")


def array_hourly_power(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly AC kW of every assessable array over its site's typical year, written as the generation table."""
    return Fleet(spark, folder).generation_table


def annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Typical-year energy and peak hour of every assessable array."""
    return Fleet(spark, folder).annual()


# ---------------------------------------------------------------- metrics


def daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """kWh per array and UTC date of the typical year, empty dates as zero."""
    return Fleet(spark, folder).daily()


def rolling_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing three-day energy per array."""
    return metrics.rolling_energy(Fleet(spark, folder).daily(), 3)


def extreme_days(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst day per array."""
    return metrics.extreme_days(Fleet(spark, folder).daily())


def worst_spell(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest three-day energy per array."""
    return metrics.worst_spell(metrics.rolling_energy(Fleet(spark, folder).daily(), 3), 3)


def month_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean kW by month and hour per array."""
    return metrics.month_hour_profile(Fleet(spark, folder).generation())


def seasonal_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly kW on the equinox and solstice dates of the typical year."""
    fleet = Fleet(spark, folder)
    return metrics.seasonal_profiles(fleet.generation(), fleet.label_year)


def seasonal_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Peak of each seasonal day profile."""
    fleet = Fleet(spark, folder)
    return metrics.seasonal_peaks(metrics.seasonal_profiles(fleet.generation(), fleet.label_year))


def multi_year_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Best day, worst day and worst three-day spell per array over the real weather years."""
    fleet = Fleet(spark, folder)
    daily = write_table(spark, metrics.daily_energy(fleet.real_generation()), "real_daily_energy")
    ext = metrics.extreme_days(daily)
    spell = metrics.worst_spell(metrics.rolling_energy(daily, 3), 3)
    return ext.join(spell, "array_id", "left").select(
        "array_id", "best_date", "best_kwh", "worst_date", "worst_kwh",
        F.col("start_date").alias("spell_start"), F.col("end_date").alias("spell_end"),
        F.col("total_kwh").alias("spell_kwh"))


def energy_by_weather_year(spark: SparkSession, folder: str) -> DataFrame:
    """Energy of every array in each real weather year against its typical year, to show how far years stray."""
    fleet = Fleet(spark, folder)
    real = power.generation(weather.clean_whole_hours(fleet.t.weather_hourly, fleet.sites), fleet.sites, fleet.arrays,
                            fleet.landed_instants())
    return metrics.energy_by_year(real, fleet.annual())


# ---------------------------------------------------------------- results and reports


def assessment_status(spark: SparkSession, folder: str) -> DataFrame:
    """One success-or-error status per request, written as a table."""
    fleet = Fleet(spark, folder)
    return write_table(spark, fleet.status(fleet.annual(fleet.generation_table)), "assessment_status")


def assessment_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report's rows per assessed array: location, panel, geometry and rounded headline figures."""
    return results.assessment_table(Fleet(spark, folder).results())


def align_generation_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Typical-year power beside the site's typical weather, hour by hour."""
    fleet = Fleet(spark, folder)
    return fleet.model_hours(materialized=True).select("array_id", "site_id", "ts", *MEASURES, "ac_kw")


def day_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Generation pivoted to one row per array and date with 24 hour columns; duplicate series written aside."""
    grid, duplicates = reshape.day_hour_grid(Fleet(spark, folder).generation(), "array_id", "ac_kw")
    write_table(spark, duplicates, "day_hour_grid_duplicates")
    return grid


def export_metric_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-hour CSV grids of the typical weather measures and of power, one folder per metric."""
    fleet = Fleet(spark, folder)
    typical = fleet.typical_table
    long = reshape.metric_series(typical, fleet.generation(materialized=True), MEASURES)
    grids, duplicates = reshape.metric_grids(long)
    grids = write_table(spark, grids, "metric_grids")
    write_table(spark, duplicates, "metric_grid_duplicates")
    reshape.write_metric_grids(grids, new_run_folder(spark, "metric_grids_csv"))
    return grids


def panel_type_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """What-if typical-year energy of each site's arrays under every catalog panel."""
    fleet = Fleet(spark, folder)
    return portfolio.panel_type_comparison(portfolio.panel_what_if(fleet.model_hours(), fleet.catalog))


def specific_yield_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten arrays per project by kWh per kW."""
    fleet = Fleet(spark, folder)
    return portfolio.specific_yield_ranking(portfolio.specific_yield(fleet.annual(), fleet.arrays))


def specific_yield_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate specific-yield quantiles per panel type and fleet-wide."""
    fleet = Fleet(spark, folder)
    return portfolio.specific_yield_quantiles(portfolio.specific_yield(fleet.annual(), fleet.arrays))


def project_portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, successes, failures, capacity and energy per project."""
    fleet = Fleet(spark, folder)
    annual = fleet.annual(fleet.generation_table)
    return portfolio.project_portfolio_summary(fleet.status(annual), fleet.t.pv_arrays, annual)


# ---------------------------------------------------------------- history


def read_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the assessment history; blank lines skipped, corrupt lines fail the job."""
    return history_src.read_run_history(Tables(spark, folder).run_log)


def latest_runs_per_project(spark: SparkSession, folder: str) -> DataFrame:
    """Run count and most recent run of every project."""
    return history_ops.latest_runs_per_project(history_src.read_run_history(Tables(spark, folder).run_log))


def combine_project_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-by-hour sum of every project's stored series with its annual and peak output."""
    return history_ops.combine_project_arrays(history_src.read_run_history(Tables(spark, folder).run_log))


def annual_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored series as 365 days by 24 hours; records with too few values written aside."""
    surface, too_short = reshape.annual_surface(history_src.read_run_history(Tables(spark, folder).run_log))
    write_table(spark, too_short, "annual_surface_too_short")
    return surface


def assign_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Run ids of the fleet's new assessments, numbered after the stored history per project."""
    fleet = Fleet(spark, folder)
    stored = history_src.read_run_history(fleet.t.run_log)
    new_runs = fleet.annual().select("array_id").join(fleet.arrays, "array_id", "inner")
    return history_ops.assign_run_ids(new_runs, stored)


# ---------------------------------------------------------------- LiDAR search


def site_search_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Square 1 km search box around each site."""
    return Skyline(spark, folder).boxes


def pick_survey_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's first overlapping LiDAR survey and whether it can be used."""
    return Skyline(spark, folder).picks


def match_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Fetchable tiles of each site's survey touching its box."""
    return Skyline(spark, folder).site_tiles


def crop_points(spark: SparkSession, folder: str) -> DataFrame:
    """LiDAR returns inside each site's box from its matched tiles."""
    return Skyline(spark, folder).cropped


def locate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Geodesic bearing and distance from each site to its cropped returns."""
    return Skyline(spark, folder).located


def ground_level(spark: SparkSession, folder: str) -> DataFrame:
    """Ground height per site from nearby returns (exact percentile), else the lowest return."""
    return Skyline(spark, folder).ground()


def ground_level_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Ground height per site with a bounded-error percentile sketch, for very dense surveys."""
    return Skyline(spark, folder).ground(approximate=True)


def obstacle_angles(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation angle of every return seen from two metres above the ground."""
    return Skyline(spark, folder).obstacles


def lidar_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: survey, tiles, points and how ground was found."""
    sky = Skyline(spark, folder)
    return lidar.lidar_coverage_report(sky.sites, sky.picks, sky.tiles_seen, sky.cropped, sky.ground())


# ---------------------------------------------------------------- horizon


def load_horizon_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct terrain samples with azimuth relative to each site's view centre."""
    return Skyline(spark, folder).profiles


def resample_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Terrain horizon on the 1,000-bin view grid."""
    return Skyline(spark, folder).terrain_bins


def band_skyline(spark: SparkSession, folder: str) -> DataFrame:
    """Highest LiDAR obstacle per distance band and view bin."""
    return Skyline(spark, folder).bands


def dilate_skyline(spark: SparkSession, folder: str) -> DataFrame:
    """Band skylines with gaps closed by a moving maximum."""
    return Skyline(spark, folder).dilated


def layer_skyline(spark: SparkSession, folder: str) -> DataFrame:
    """Terrain and bands stacked far to near with lower and upper edges."""
    return Skyline(spark, folder).layers


def site_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Final horizon per site by compass azimuth, written sorted by site and azimuth."""
    horizon = Skyline(spark, folder).horizon
    return write_table(spark, horizon.repartition("site_id").sortWithinPartitions("site_id", "azimuth"),
                       "site_horizon")


def horizon_at(spark: SparkSession, folder: str) -> DataFrame:
    """Horizon elevation at the sun's azimuth for every site and typical hour, with the shade flag."""
    sky = Skyline(spark, folder)
    probes = sun_position(spark, folder)
    marked = hz.horizon_at(probes, sky.horizon_table)
    return marked.select("site_id", "ts", "azimuth", "horizon_elevation",
                         (F.col("apparent_elevation") < F.col("horizon_elevation")).alias("shaded"))


def seasonal_sun_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute sun paths of each site on the solstices and equinox, local time."""
    use_utc(spark)
    return sunpath.seasonal_sun_paths(Tables(spark, folder).sites)


def hourly_shade_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sun markers on the seasonal dates, shaded or not by the site's horizon."""
    sky = Skyline(spark, folder)
    return sunpath.hourly_shade_markers(sky.sites, sky.horizon_table)


def classify_sun_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every ten-minute sun path sample labelled visible or hidden by the horizon."""
    sky = Skyline(spark, folder)
    return sunpath.classify_sun_paths(sunpath.seasonal_sun_paths(sky.sites), sky.horizon_table)


def shaded_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Typical-year energy per array with the beam cut behind the skyline, and the loss."""
    fleet = Fleet(spark, folder)
    sky = Skyline(spark, folder)
    marked = hz.horizon_at(fleet.site_hours(), sky.horizon_table, azimuth="sun_azimuth", how="left")
    return sunpath.shaded_yield(power.modelled(power.array_hours(marked, fleet.arrays)))


def orientation_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Typical-year energy of each array as requested against the best fixed plane at its site."""
    fleet = Fleet(spark, folder)
    best = orientation.best_orientations(fleet.site_hours(materialized=True), fleet.arrays)
    return orientation.orientation_potential(fleet.annual(fleet.generation(materialized=True)), fleet.arrays, best)


def solar_access_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """When direct sun reaches each site on every day of a year, and how long the skyline hides it."""
    sky = Skyline(spark, folder)
    return sun_access.solar_access_calendar(sky.sites, sky.horizon_table)


def mounting_height_shading(spark: SparkSession, folder: str) -> DataFrame:
    """Direct sun lost behind each site's skyline at several mounting heights."""
    horizons = write_table(spark, Skyline(spark, folder).horizons_at(MOUNTING_HEIGHTS_M), "height_horizons")
    return sun_access.mounting_height_shading(Fleet(spark, folder).site_hours(), horizons)


# ---------------------------------------------------------------- payload ingest


def ingest_power_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather rows from keyed documents, written as a table; bad documents quarantined."""
    use_utc(spark)
    rows, rejects = payloads.ingest_power_payloads(Tables(spark, folder).power_documents)
    write_table(spark, rejects, "power_payload_quarantine")
    return write_table(spark, rows.drop("received_at"), "power_weather")


def ingest_meteo_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Timed weather rows from interval responses, wind in m/s, written as a table."""
    use_utc(spark)
    return write_table(spark, payloads.ingest_meteo_payloads(Tables(spark, folder).meteo_payloads)
                       .drop("received_at"), "meteo_weather")


def upsert_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Current hourly weather merged from landed readings and both payload sources, newest delivery winning."""
    use_utc(spark)
    t = Tables(spark, folder)
    landed = weather.current_weather(t.weather_hourly)
    power_rows, _ = payloads.ingest_power_payloads(t.power_payloads)
    meteo_rows = payloads.ingest_meteo_payloads(t.meteo_payloads).filter(
        F.unix_seconds(F.col("ts")) % 3600 == 0)
    merged = payloads.merge_weather([(landed, "loaded_at", "landed", 0), (power_rows, "received_at", "power", 1),
                                     (meteo_rows, "received_at", "meteo", 2)])
    return write_table(spark, merged, "merged_weather")


def whole_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the whole history: the landed lines and all runs saved since."""
    saved = history_src.saved_runs(spark, assessment.history_path_for(spark, folder))
    return history_src.read_run_history(history_src.whole_history(Tables(spark, folder).run_log, saved))


def save_assessment_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Append every new assessment to the run history under its assigned id; safe to rerun after a stop."""
    fleet = Fleet(spark, folder, END_YEAR, NUM_YEARS)
    return assessment.save_assessment_runs(fleet, assessment.history_path_for(spark, folder))


def resume_fleet_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the fleet's results table batch by batch, skipping arrays already committed."""
    fleet = Fleet(spark, folder, END_YEAR, NUM_YEARS)
    return assessment.resume_fleet_assessment(fleet, assessment.results_path_for(spark, folder, END_YEAR))


# ---------------------------------------------------------------- streams


def _stream_paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = f"{work_dir(spark)}/streams/{name}/{assessment.stable_key(folder)}"
    return f"{base}/table", f"{base}/checkpoint"


def stream_weather_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Current weather table maintained from landed readings read as a stream; resumes from its checkpoint."""
    use_utc(spark)
    table, checkpoint = _stream_paths(spark, "weather_landing", folder)
    return landing.stream_weather_landing(spark, folder, table, checkpoint)


def stream_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather table upserted from keyed documents read as a stream, with a quarantine."""
    use_utc(spark)
    table, checkpoint = _stream_paths(spark, "payload_ingest", folder)
    return landing.stream_payload_ingest(spark, folder, table, f"{table}_quarantine", checkpoint)


def stream_array_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy per array on real weather, kept current as readings and corrections land."""
    fleet = Fleet(spark, folder)
    table, checkpoint = _stream_paths(spark, "array_daily_energy", folder)
    return landing.stream_array_daily_energy(spark, folder, fleet.sites, fleet.arrays, table, checkpoint)


def assess_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """One nested assessment record per array: inputs, metrics, profiles and the 8,760-hour series."""
    fleet = Fleet(spark, folder, END_YEAR, NUM_YEARS)
    return fleet.results().drop("requested_at")


def weather_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and year: hours present and missing, and the values cleaning must fill."""
    use_utc(spark)
    t = Tables(spark, folder)
    return weather.weather_coverage_by_year(t.weather_hourly, t.sites)
