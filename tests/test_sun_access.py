"""Sun access through the year and at several heights, against plain Python and single-height skylines."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

from conftest import assert_frames_match, to_pandas

from solarfleet.functions.solar import with_sun_position
from solarfleet.operators import horizon as hz
from solarfleet.operators import lidar, sun_access
from solarfleet.plans import jobs
from solarfleet.plans.fleet import Fleet
from solarfleet.plans.skyline import Skyline


def test_calendar_equals_plain_python(spark):
    """A wall of 12 degrees in the east; one site has clock changes, one has polar night and midnight sun."""
    places = {1: (40.4, -3.7, "Europe/Madrid"), 2: (78.2, 15.6, "Arctic/Longyearbyen"), 3: (-43.9, -176.5, "Pacific/Chatham")}
    sites = spark.createDataFrame([(k, *v) for k, v in places.items()] + [(4, 0.0, 0.0, None), (5, 0.0, 0.0, "UTC")],
                                  "site_id long, lat double, lon double, tz string")
    wall = [(site, float(azimuth), 12.0 if azimuth < 180 else 0.0) for site in (1, 2, 3, 4) for azimuth in range(0, 360, 2)]
    horizon = spark.createDataFrame(wall, "site_id long, azimuth double, elevation double")
    got = {(r.site_id, r.local_date): r for r in sun_access.solar_access_calendar(sites, horizon).collect()}
    assert len(got) == 3 * 365
    instants = [(k, lat, lon, dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=10 * n))
                for k, (lat, lon, _) in places.items() for n in range(367 * 144)]
    table = spark.createDataFrame([(k, lat, lon, at.replace(tzinfo=None)) for k, lat, lon, at in instants],
                                  "site_id long, lat double, lon double, ts timestamp")
    days = defaultdict(lambda: ([], []))
    for row in with_sun_position(table, temp_air=12.0).filter("apparent_elevation > 0").toPandas().itertuples():
        at = row.ts.to_pydatetime().replace(tzinfo=dt.timezone.utc)
        edge = 12.0 if row.azimuth < 178 else max(0.0, 12.0 * (180 - row.azimuth) / 2)
        days[row.site_id, at.astimezone(ZoneInfo(places[row.site_id][2])).date()][row.apparent_elevation < edge].append(at.replace(tzinfo=None))
    for key, row in got.items():
        clear, hidden = days[key]
        assert (row.clear_minutes, row.hidden_minutes) == (10 * len(clear), 10 * len(hidden)), key
        assert (row.first_clear, row.last_clear) == (min(clear, default=None), max(clear, default=None))
    assert got[2, dt.date(2026, 12, 21)].first_clear is None and got[2, dt.date(2026, 6, 21)].clear_minutes > 1000


def test_only_the_calendar_is_sent_whole_to_tasks(spark):
    """Sites and skylines grow with the fleet: joins on them shuffle, and the one broadcast join is on the instant."""
    sites = spark.createDataFrame([(n, 40.0, float(n), "UTC") for n in range(3)], "site_id long, lat double, lon double, tz string")
    horizon = spark.createDataFrame([(n, float(a), 5.0) for n in range(3) for a in range(0, 360, 40)], "site_id long, azimuth double, elevation double")
    days = sun_access.solar_access_calendar(sites, horizon)
    assert len(days.collect()) == 3 * 365
    joins = [line for line in days._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin [" in line]
    assert joins and all("BroadcastHashJoin [ts#" in line for line in joins)


def test_heights_in_one_pass_equal_single_heights(spark, sf_small):
    sky = Skyline(spark, sf_small)
    together = hz.band_skylines(sky.located, sky.ground(), sky.sites, [2, 20]).select("site_id.*", "band", "bin", "elevation").toPandas()
    for height in (2, 20):
        alone = to_pandas(hz.band_skyline(lidar.obstacle_angles(sky.located, sky.ground(), float(height)), sky.sites))
        mine = together[together["height_m"] == height].rename(columns={"site": "site_id"})[alone.columns]
        assert_frames_match(mine.reset_index(drop=True), alone, ["site_id", "band", "bin"])


def test_more_height_never_shades_more(spark, sf_small):
    rows = jobs.mounting_height_shading(spark, sf_small).toPandas().sort_values(["site_id", "height_m"])
    for _, site in rows.groupby("site_id"):
        assert site["height_m"].tolist() == [2, 5, 10, 20]
        assert site["shaded_hours"].is_monotonic_decreasing and site["lost_dni_kwh_m2"].is_monotonic_decreasing
        assert site["sun_hours"].nunique() == site["dni_kwh_m2"].round(9).nunique() == 1
    hours = Fleet(spark, sf_small).site_hours().filter("sun_apparent_elevation > 0").select("site_id", "ts", "dni")
    shaded = jobs.horizon_at(spark, sf_small).filter("shaded").join(hours, ["site_id", "ts"]).groupBy("site_id").count()
    assert {r.site_id: r["count"] for r in shaded.collect()} == {
        r.site_id: r.shaded_hours for r in rows[rows["height_m"] == 2].itertuples() if r.shaded_hours}
