"""Photovoltaic model columns: plane irradiance, cell temperature, DC and AC power.

Models: Hay and Davies (1980) sky diffuse with Spencer (1971) extraterrestrial
irradiance; the Sandia open-rack glass/glass thermal model (King, Boyson and
Kratochvil 2004); PVWatts DC and inverter models (Dobos 2014). No reflection,
spectral or system losses are applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarfleet.functions.solar import day_of_year_angle

ALBEDO = 0.25
# Sandia thermal model, open rack, glass/glass: a, b and the conduction difference dT.
SAPM_A = -3.47
SAPM_B = -0.0594
SAPM_DELTA_T = 3.0
# PVWatts inverter: nominal and reference efficiencies.
ETA_INV_NOM = 0.96
ETA_INV_REF = 0.9637
MIN_COS_ZENITH = 0.01745


def _cosd(x: Column) -> Column:
    return F.cos(F.radians(x))


def _sind(x: Column) -> Column:
    return F.sin(F.radians(x))


def cos_aoi(zenith: Column, sun_azimuth: Column, tilt: Column, surface_azimuth: Column) -> Column:
    """Cosine of the angle of incidence on a tilted plane, clipped to [-1, 1]."""
    raw = _cosd(zenith) * _cosd(tilt) + _sind(zenith) * _sind(tilt) * _cosd(sun_azimuth - surface_azimuth)
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))


def extra_radiation(ts: Column) -> Column:
    """Extraterrestrial normal irradiance (Spencer 1971), W/m2."""
    b = day_of_year_angle(ts)
    return F.lit(1366.1) * (F.lit(1.00011) + F.lit(0.034221) * F.cos(b) + F.lit(0.00128) * F.sin(b)
                            + F.lit(0.000719) * F.cos(F.lit(2.0) * b) + F.lit(0.000077) * F.sin(F.lit(2.0) * b))


def poa_beam(dni: Column, cos_incidence: Column) -> Column:
    return F.greatest(dni * cos_incidence, F.lit(0.0))


def poa_sky_diffuse(dhi: Column, dni: Column, dni_extra: Column, cos_incidence: Column,
                    zenith: Column, tilt: Column) -> Column:
    """Hay-Davies sky diffuse: isotropic part plus circumsolar part."""
    a = dni / dni_extra
    rb = F.greatest(cos_incidence, F.lit(0.0)) / F.greatest(_cosd(zenith), F.lit(MIN_COS_ZENITH))
    iso = F.greatest(dhi * (F.lit(1.0) - a) * (F.lit(1.0) + _cosd(tilt)) / F.lit(2.0), F.lit(0.0))
    circ = F.greatest(dhi * a * rb, F.lit(0.0))
    return iso + circ


def poa_ground_diffuse(ghi: Column, tilt: Column, albedo: float = ALBEDO) -> Column:
    return ghi * F.lit(albedo) * (F.lit(1.0) - _cosd(tilt)) / F.lit(2.0)


def cell_temperature(poa: Column, temp_air: Column, wind_speed: Column) -> Column:
    """Sandia cell temperature, open-rack glass/glass."""
    module = poa * F.exp(F.lit(SAPM_A) + F.lit(SAPM_B) * wind_speed) + temp_air
    return module + poa / F.lit(1000.0) * F.lit(SAPM_DELTA_T)


def dc_power(poa: Column, t_cell: Column, capacity_w: Column, gamma_pdc: Column) -> Column:
    """PVWatts DC power in W."""
    return capacity_w * (poa / F.lit(1000.0)) * (F.lit(1.0) + gamma_pdc * (t_cell - F.lit(25.0)))


def ac_power_w(dc_w: Column, capacity_w: Column) -> Column:
    """PVWatts inverter rated at the array capacity. Zero at night; never negative or above 0.96 x rating.

    The ``when`` guard keeps ``1 / zeta`` from being evaluated when there is no DC power.
    """
    zeta = dc_w / capacity_w
    eta = F.lit(ETA_INV_NOM / ETA_INV_REF) * (F.lit(0.9858) - F.lit(0.0162) * zeta - F.lit(0.0059) / zeta)
    ac = F.greatest(F.lit(0.0), F.least(F.lit(ETA_INV_NOM) * capacity_w, eta * dc_w))
    return F.when(dc_w > F.lit(0.0), ac).otherwise(F.lit(0.0))


def clean_kw(watts: Column) -> Column:
    """Watts to kW with missing and NaN results as 0."""
    kw = watts / F.lit(1000.0)
    return F.when(kw.isNull() | F.isnan(kw), F.lit(0.0)).otherwise(kw)
