"""The best plane per site against the full model run with the arrays turned to it."""

import pytest
from pyspark.sql import functions as F

from solarfleet.operators import metrics, orientation, power
from solarfleet.plans import jobs
from solarfleet.plans.fleet import Fleet


def test_best_planes_equal_the_full_model(spark, sf_small):
    fleet = Fleet(spark, sf_small)
    found = {r.array_id: r for r in jobs.orientation_potential(spark, sf_small).collect()}
    annual = {r.array_id: r.annual_output_kwh for r in jobs.annual_summary(spark, sf_small).collect()}
    assert {k: r.annual_output_kwh for k, r in found.items()} == pytest.approx(annual, rel=1e-9)

    def turned(arrays):
        rows = metrics.annual_summary(power.generation(fleet.typical_table, fleet.sites, arrays, fleet.typical_instants()), arrays)
        return {r.array_id: r.annual_output_kwh for r in rows.collect()}

    best = spark.createDataFrame([(k, r.best_tilt, r.best_azimuth) for k, r in found.items()], "array_id long, tilt double, azimuth double")
    assert turned(fleet.arrays.drop("tilt", "azimuth").join(best, "array_id")) == pytest.approx({k: r.best_kwh for k, r in found.items()}, rel=1e-9)
    for tilt, azimuth in [(0, 0), (30, 0), (30, 180), (40, 15), (20, 345), (90, 90)]:
        other = turned(fleet.arrays.withColumns({"tilt": F.lit(float(tilt)), "azimuth": F.lit(float(azimuth))}))
        assert all(kwh <= found[k].best_kwh * (1 + 1e-9) for k, kwh in other.items())
    assert all(r.orientation_factor == pytest.approx(r.annual_output_kwh / r.best_kwh) for r in found.values())


def test_arrays_without_light_have_no_factor(spark):
    arrays = spark.createDataFrame([(1, 7, -0.004, 100.0)], "array_id long, site_id long, gamma_pdc double, capacity_w double")
    annual = spark.createDataFrame([(1, 0.0)], "array_id long, annual_output_kwh double")
    best = spark.createDataFrame([], "site_id long, gamma_pdc double, best_tilt double, best_azimuth double, kwh_per_w double")
    row = orientation.orientation_potential(annual, arrays, best).first()
    assert (row.best_kwh, row.orientation_factor) == (0.0, None)


def test_each_plane_is_tried_once():
    planes = orientation.orientations()
    assert len(planes) == len(set(planes)) == 1 + 9 * 24 and (90.0, 345.0) in planes
