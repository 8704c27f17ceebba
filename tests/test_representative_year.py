"""Typical years of real months: against counting in DuckDB, and with years that tie."""

import datetime as dt

from conftest import assert_frames_match, duck, to_pandas

from solarfleet.operators import representative_year as rep
from solarfleet.plans import jobs


def test_representative_year_matches_oracle(spark, sf_small):
    got = to_pandas(jobs.representative_year_weather(spark, sf_small))
    assert len(got)
    assert_frames_match(got, duck(rep.REPRESENTATIVE_YEAR_SQL, sf_small), ["site_id", "ts"])


def _noons(site, years, ghi, skip=lambda day: False):
    """Made-up weather: one reading at noon of each day."""
    days = [dt.date(y, 1, 1) + dt.timedelta(n) for y in years for n in range(366)]
    kept = [d for d in days if d.year in years and (d.month, d.day) != (2, 29) and not skip(d)]
    return [(site, dt.datetime(d.year, d.month, d.day, 12), float(ghi(d)), 0.0, 0.0, 15.0, 1.0) for d in sorted(set(kept))]


def test_earliest_year_wins_ties_and_incomplete_sites_are_listed(spark):
    years = [2021, 2022, 2023]
    same = _noons(1, years, lambda d: d.day)
    # 2022 lies between the others, so its months are the most like all years'.
    between = _noons(2, years, lambda d: d.day + 10 * [2021, 2022, 2023].index(d.year))
    gaps = _noons(3, years, lambda d: d.day, lambda d: d.month == 5 and d.day == 3 or d.year == 2021 and d.month == 7 and d.day == 9)
    rows = spark.createDataFrame(same + between + gaps,
                                 "site_id long, ts timestamp, ghi double, dni double, dhi double, temp_air double, wind_speed double")
    sites = spark.createDataFrame([(1,), (2,), (3,), (4,)], "site_id long")
    hours, lacking = rep.representative_year(rows, sites, 2023)
    assert {tuple(r) for r in hours.groupBy("site_id", "source_year").count().collect()} == {(1, 2021, 365), (2, 2022, 365)}
    assert hours.filter("year(ts) != 2023").count() == 0
    assert {r.site_id: r.months_without_candidate for r in lacking.collect()} == {3: [5], 4: list(range(1, 13))}
    assert {r.month: r.source_year for r in rep.representative_months(rows.filter("site_id = 3")).collect()}[7] == 2022
