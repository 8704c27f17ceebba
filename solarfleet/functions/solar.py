"""Sun position as Spark column expressions.

Follows the solar position algorithm of Reda and Andreas (2004): heliocentric Earth
coordinates from the VSOP87 periodic series, nutation, aberration, apparent sidereal
time, topocentric parallax and atmospheric refraction. The series keep their leading
terms; the dropped ones add up to well under 0.001 degree.

Everything is a native expression, so positions are computed inside whole-stage
codegen with no Python in the task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading VSOP87 terms for the Earth as tabulated by Reda and Andreas (2004):
# (amplitude in 1e-8 rad or 1e-8 AU, phase in rad, frequency in rad per Julian millennium).
L0_TERMS = [
    (175347046.0, 0.0, 0.0),
    (3341656.0, 4.6692568, 6283.07585),
    (34894.0, 4.6261, 12566.1517),
    (3497.0, 2.7441, 5753.3849),
    (3418.0, 2.8289, 3.5231),
    (3136.0, 3.6277, 77713.7715),
    (2676.0, 4.4181, 7860.4194),
    (2343.0, 6.1352, 3930.2097),
    (1324.0, 0.7425, 11506.7698),
    (1273.0, 2.0371, 529.691),
    (1199.0, 1.1096, 1577.3435),
    (990.0, 5.233, 5884.927),
    (902.0, 2.045, 26.298),
    (857.0, 3.508, 398.149),
    (780.0, 1.179, 5223.694),
    (753.0, 2.533, 5507.553),
    (505.0, 4.583, 18849.228),
    (492.0, 4.205, 775.523),
    (357.0, 2.92, 0.067),
    (317.0, 5.849, 11790.629),
    (284.0, 1.899, 796.298),
    (271.0, 0.315, 10977.079),
    (243.0, 0.345, 5486.778),
    (206.0, 4.806, 2544.314),
    (205.0, 1.869, 5573.143),
    (202.0, 2.458, 6069.777),
    (156.0, 0.833, 213.299),
    (132.0, 3.411, 2942.463),
    (126.0, 1.083, 20.775),
    (115.0, 0.645, 0.98),
    (103.0, 0.636, 4694.003),
    (102.0, 0.976, 15720.839),
    (102.0, 4.267, 7.114),
    (99.0, 6.21, 2146.17),
    (98.0, 0.68, 155.42),
    (86.0, 5.98, 161719.7),
    (85.0, 1.3, 6275.96),
    (85.0, 3.67, 71430.7),
    (80.0, 1.81, 17260.15),
    (79.0, 3.04, 12036.46),
    (75.0, 1.76, 5088.63),
    (74.0, 3.5, 3154.69),
    (74.0, 4.68, 801.82),
    (70.0, 0.83, 9437.76),
    (62.0, 3.98, 8827.39),
    (61.0, 1.82, 7084.9),
    (57.0, 2.78, 6286.6),
    (56.0, 4.39, 14143.5),
    (56.0, 3.47, 6279.55),
    (52.0, 0.19, 12139.55),
    (52.0, 1.33, 1748.02),
    (51.0, 0.28, 5856.48),
    (49.0, 0.49, 1194.45),
    (41.0, 5.37, 8429.24),
    (41.0, 2.4, 19651.05),
    (39.0, 6.17, 10447.39),
    (37.0, 6.04, 10213.29),
    (37.0, 2.57, 1059.38),
    (36.0, 1.71, 2352.87),
    (36.0, 1.78, 6812.77),
    (33.0, 0.59, 17789.85),
    (30.0, 0.44, 83996.85),
    (30.0, 2.74, 1349.87),
    (25.0, 3.16, 4690.48),
]
L1_TERMS = [
    (628331966747.0, 0.0, 0.0),
    (206059.0, 2.678235, 6283.07585),
    (4303.0, 2.6351, 12566.1517),
    (425.0, 1.59, 3.523),
    (119.0, 5.796, 26.298),
    (109.0, 2.966, 1577.344),
    (93.0, 2.59, 18849.23),
    (72.0, 1.14, 529.69),
    (68.0, 1.87, 398.15),
    (67.0, 4.41, 5507.55),
    (59.0, 2.89, 5223.69),
    (56.0, 2.17, 155.42),
    (45.0, 0.4, 796.3),
    (36.0, 0.47, 775.52),
    (29.0, 2.65, 7.11),
    (21.0, 5.34, 0.98),
    (19.0, 1.85, 5486.78),
    (19.0, 4.97, 213.3),
    (17.0, 2.99, 6275.96),
    (16.0, 0.03, 2544.31),
]
L2_TERMS = [
    (52919.0, 0.0, 0.0),
    (8720.0, 1.0721, 6283.0758),
    (309.0, 0.867, 12566.152),
    (27.0, 0.05, 3.52),
    (16.0, 5.19, 26.3),
    (16.0, 3.68, 155.42),
    (10.0, 0.76, 18849.23),
    (9.0, 2.06, 77713.77),
    (7.0, 0.83, 775.52),
    (5.0, 4.66, 1577.34),
]
L3_TERMS = [
    (289.0, 5.844, 6283.076),
    (35.0, 0.0, 0.0),
    (17.0, 5.49, 12566.15),
    (3.0, 5.2, 155.42),
    (1.0, 4.72, 3.52),
    (1.0, 5.3, 18849.23),
    (1.0, 5.97, 242.73),
]
L4_TERMS = [
    (114.0, 3.142, 0.0),
    (8.0, 4.13, 6283.08),
    (1.0, 3.84, 12566.15),
]
L5_TERMS = [
    (1.0, 3.14, 0.0),
]
B0_TERMS = [
    (280.0, 3.199, 84334.662),
    (102.0, 5.422, 5507.553),
    (80.0, 3.88, 5223.69),
    (44.0, 3.7, 2352.87),
    (32.0, 4.0, 1577.34),
]
B1_TERMS = [
    (9.0, 3.9, 5507.55),
    (6.0, 1.73, 5223.69),
]
R0_TERMS = [
    (100013989.0, 0.0, 0.0),
    (1670700.0, 3.0984635, 6283.07585),
    (13956.0, 3.05525, 12566.1517),
    (3084.0, 5.1985, 77713.7715),
    (1628.0, 1.1739, 5753.3849),
    (1576.0, 2.8469, 7860.4194),
    (925.0, 5.453, 11506.77),
    (542.0, 4.564, 3930.21),
    (472.0, 3.661, 5884.927),
    (346.0, 0.964, 5507.553),
    (329.0, 5.9, 5223.694),
    (307.0, 0.299, 5573.143),
    (243.0, 4.273, 11790.629),
    (212.0, 5.847, 1577.344),
    (186.0, 5.022, 10977.079),
    (175.0, 3.012, 18849.228),
    (110.0, 5.055, 5486.778),
    (98.0, 0.89, 6069.78),
    (86.0, 5.69, 15720.84),
    (86.0, 1.27, 161000.69),
]
R1_TERMS = [
    (103019.0, 1.10749, 6283.07585),
    (1721.0, 1.0644, 12566.1517),
    (702.0, 3.142, 0.0),
    (32.0, 1.02, 18849.23),
    (31.0, 2.84, 5507.55),
    (25.0, 1.32, 5223.69),
]
R2_TERMS = [
    (4359.0, 5.7846, 6283.0758),
    (124.0, 5.579, 12566.152),
    (12.0, 3.14, 0.0),
    (9.0, 3.63, 77713.77),
]
R3_TERMS = [
    (145.0, 4.273, 6283.076),
    (7.0, 3.92, 12566.15),
]
R4_TERMS = [
    (4.0, 2.56, 6283.08),
]

# Difference between terrestrial and universal time, seconds.
DEFAULT_DELTA_T = 67.0
DEFAULT_PRESSURE_HPA = 1013.25
# True elevation below which no refraction is added: -(sun radius 0.26667 + refraction 0.5667).
REFRACTION_LIMIT = -0.83337


def _series_sql(terms, jme: str) -> str:
    return " + ".join(f"{a!r}D * cos({b!r}D + {c!r}D * {jme})" for a, b, c in terms)


def _poly(groups, jme: str) -> Column:
    """Sum over powers p of ``jme**p * sum(A cos(B + C jme))``, divided by 1e8.

    Written as one SQL expression, so the JVM builds the whole series from a single call.
    """
    parts = []
    for power, terms in enumerate(groups):
        part = f"({_series_sql(terms, jme)})"
        if power:
            part = f"{part} * power({jme}, {power})"
        parts.append(part)
    return F.expr(f"({' + '.join(parts)}) / 1e8D")


def _wrap360(x: Column) -> Column:
    return F.pmod(x, F.lit(360.0))


def _sind(x: Column) -> Column:
    return F.sin(F.radians(x))


def _cosd(x: Column) -> Column:
    return F.cos(F.radians(x))


def refraction(true_elevation: Column, pressure_hpa: Column, temp_c: Column) -> Column:
    """Refraction correction in degrees, zero below the horizon limit."""
    e = true_elevation
    corr = (pressure_hpa / F.lit(1010.0)) * (F.lit(283.0) / (F.lit(273.0) + temp_c)) * F.lit(1.02) / (
        F.lit(60.0) * F.tan(F.radians(e + F.lit(10.3) / (e + F.lit(5.11))))
    )
    return F.when(e >= F.lit(REFRACTION_LIMIT), corr).otherwise(F.lit(0.0))


def _staged(df: DataFrame, stages: list[tuple[str, Column]]) -> DataFrame:
    for name, expr in stages:
        df = df.withColumn(name, expr)
    return df


def ephemeris(instants: DataFrame, ts: str = "ts", delta_t: float = DEFAULT_DELTA_T) -> DataFrame:
    """Geocentric sun coordinates per instant: ``ts`` plus ``_eph_*`` columns.

    Right ascension, declination, apparent sidereal time at Greenwich and the Earth-sun
    distance depend only on the instant, so they are computed once per distinct
    instant and shared by every site.
    """
    p = "_eph_"

    def c(name):
        return F.col(p + name)

    stages: list[tuple[str, Column]] = []

    def add(name, expr):
        stages.append((p + name, expr))

    add("jd", F.unix_micros(F.col(ts)).cast("double") / F.lit(86400e6) + F.lit(2440587.5))
    add("jc", (c("jd") - F.lit(2451545.0)) / F.lit(36525.0))
    add("jce", (c("jd") + F.lit(delta_t / 86400.0) - F.lit(2451545.0)) / F.lit(36525.0))
    add("jme", c("jce") / F.lit(10.0))
    # Heliocentric longitude, latitude (degrees) and radius (AU).
    jme = f"`{p}jme`"
    add("l", _wrap360(F.degrees(_poly([L0_TERMS, L1_TERMS, L2_TERMS, L3_TERMS, L4_TERMS, L5_TERMS], jme))))
    add("b", F.degrees(_poly([B0_TERMS, B1_TERMS], jme)))
    add("r", _poly([R0_TERMS, R1_TERMS, R2_TERMS, R3_TERMS, R4_TERMS], jme))
    # Geocentric longitude and latitude.
    add("theta", _wrap360(c("l") + F.lit(180.0)))
    add("beta", -c("b"))
    # Nutation from its four largest terms (accurate to about 0.5 arcsecond).
    add("omega", F.lit(125.04452) - F.lit(1934.136261) * c("jce") + F.lit(0.0020708) * c("jce") * c("jce"))
    add("lsun", F.lit(280.4665) + F.lit(36000.7698) * c("jce"))
    add("lmoon", F.lit(218.3165) + F.lit(481267.8813) * c("jce"))
    add("dpsi", (F.lit(-17.20) * _sind(c("omega")) - F.lit(1.32) * _sind(F.lit(2.0) * c("lsun"))
                 - F.lit(0.23) * _sind(F.lit(2.0) * c("lmoon")) + F.lit(0.21) * _sind(F.lit(2.0) * c("omega")))
        / F.lit(3600.0))
    add("deps", (F.lit(9.20) * _cosd(c("omega")) + F.lit(0.57) * _cosd(F.lit(2.0) * c("lsun"))
                 + F.lit(0.10) * _cosd(F.lit(2.0) * c("lmoon")) - F.lit(0.09) * _cosd(F.lit(2.0) * c("omega")))
        / F.lit(3600.0))
    # True obliquity of the ecliptic.
    u = c("jme") / F.lit(10.0)
    eps0 = (F.lit(84381.448) - F.lit(4680.93) * u - F.lit(1.55) * F.pow(u, 2) + F.lit(1999.25) * F.pow(u, 3)
            - F.lit(51.38) * F.pow(u, 4) - F.lit(249.67) * F.pow(u, 5) - F.lit(39.05) * F.pow(u, 6)
            + F.lit(7.12) * F.pow(u, 7) + F.lit(27.87) * F.pow(u, 8) + F.lit(5.79) * F.pow(u, 9)
            + F.lit(2.45) * F.pow(u, 10))
    add("eps", eps0 / F.lit(3600.0) + c("deps"))
    # Apparent sun longitude (aberration) and apparent sidereal time at Greenwich.
    add("lam", c("theta") + c("dpsi") - F.lit(20.4898) / (F.lit(3600.0) * c("r")))
    add("nu", _wrap360(F.lit(280.46061837) + F.lit(360.98564736629) * (c("jd") - F.lit(2451545.0))
                       + F.lit(0.000387933) * c("jc") * c("jc") - c("jc") * c("jc") * c("jc") / F.lit(38710000.0))
        + c("dpsi") * _cosd(c("eps")))
    # Geocentric right ascension and declination.
    add("alpha", _wrap360(F.degrees(F.atan2(
        _sind(c("lam")) * _cosd(c("eps")) - F.tan(F.radians(c("beta"))) * _sind(c("eps")),
        _cosd(c("lam"))))))
    add("delta", F.degrees(F.asin(
        _sind(c("beta")) * _cosd(c("eps")) + _cosd(c("beta")) * _sind(c("eps")) * _sind(c("lam")))))
    out = _staged(instants.select(ts).distinct(), stages)
    return out.select(ts, c("alpha"), c("delta"), c("nu"), c("r"))


def hourly_instants(spark, start: str, end: str, ts: str = "ts") -> DataFrame:
    """Every whole UTC hour in ``[start, end)``: a calendar, so its size is known in advance."""
    bounds = spark.range(1).select(F.to_timestamp(F.lit(start)).alias("_s"), F.to_timestamp(F.lit(end)).alias("_e"))
    return bounds.select(F.explode(F.sequence("_s", F.col("_e") - F.expr("INTERVAL 1 HOUR"),
                                              F.expr("INTERVAL 1 HOUR"))).alias(ts))


def with_sun_position(df: DataFrame, ts: str = "ts", lat: str = "lat", lon: str = "lon",
                      temp_air: Column | str | float | None = None,
                      pressure_hpa: float = DEFAULT_PRESSURE_HPA,
                      elevation_m: float = 0.0,
                      delta_t: float = DEFAULT_DELTA_T,
                      prefix: str = "",
                      instants: DataFrame | None = None,
                      broadcast_instants: bool = False) -> DataFrame:
    """Add ``azimuth``, ``apparent_elevation`` and ``apparent_zenith`` (degrees) for each row.

    ``ts`` is the instant, ``lat``/``lon`` the observer in degrees. ``temp_air`` is a
    column name, a Column or a constant in degrees Celsius (12 when omitted).

    The geocentric part is computed per distinct instant and joined back on ``ts``.
    Pass ``instants`` when the set of instants is known without scanning ``df`` (for
    example a calendar year of hours); ``broadcast_instants`` marks that set as small
    enough to ship to every task. Only the observer's part (hour angle, parallax,
    refraction) is evaluated per row.
    """
    if temp_air is None:
        temp_col = F.lit(12.0)
    elif isinstance(temp_air, (int, float)):
        temp_col = F.lit(float(temp_air))
    elif isinstance(temp_air, str):
        temp_col = F.col(temp_air)
    else:
        temp_col = temp_air

    eph = ephemeris(instants if instants is not None else df.select(ts), ts, delta_t)
    if broadcast_instants:
        eph = F.broadcast(eph)
    joined = df.join(eph, ts, "inner")

    s = "_sp_"

    def c(name):
        return F.col(s + name)

    def e(name):
        return F.col("_eph_" + name)

    stages: list[tuple[str, Column]] = []

    def add(name, expr):
        stages.append((s + name, expr))

    add("h", _wrap360(e("nu") + F.col(lon) - e("alpha")))
    # Topocentric parallax for an observer at elevation_m.
    add("xi", F.lit(8.794) / (F.lit(3600.0) * e("r")))
    add("u", F.atan(F.lit(0.99664719) * F.tan(F.radians(F.col(lat)))))
    add("x", F.cos(c("u")) + F.lit(elevation_m / 6378140.0) * _cosd(F.col(lat)))
    add("y", F.lit(0.99664719) * F.sin(c("u")) + F.lit(elevation_m / 6378140.0) * _sind(F.col(lat)))
    add("den", _cosd(e("delta")) - c("x") * _sind(c("xi")) * _cosd(c("h")))
    add("dalpha", F.degrees(F.atan2(-c("x") * _sind(c("xi")) * _sind(c("h")), c("den"))))
    add("delta_p", F.degrees(F.atan2((_sind(e("delta")) - c("y") * _sind(c("xi"))) * _cosd(c("dalpha")),
                                     c("den"))))
    add("h_p", c("h") - c("dalpha"))
    # Topocentric elevation, refraction, zenith and azimuth.
    add("e0", F.degrees(F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0),
        _sind(F.col(lat)) * _sind(c("delta_p")) + _cosd(F.col(lat)) * _cosd(c("delta_p")) * _cosd(c("h_p")))))))
    add("app_el", c("e0") + refraction(c("e0"), F.lit(float(pressure_hpa)), temp_col))
    add("az", _wrap360(F.degrees(F.atan2(
        _sind(c("h_p")),
        _cosd(c("h_p")) * _sind(F.col(lat)) - F.tan(F.radians(c("delta_p"))) * _cosd(F.col(lat))))
        + F.lit(180.0)))

    out = _staged(joined, stages).withColumns({
        f"{prefix}azimuth": c("az"),
        f"{prefix}apparent_elevation": c("app_el"),
        f"{prefix}apparent_zenith": F.lit(90.0) - c("app_el"),
    })
    return out.drop(*[name for name, _ in stages], "_eph_alpha", "_eph_delta", "_eph_nu", "_eph_r")


def day_of_year_angle(ts: Column) -> Column:
    """Spencer's day angle B = 2 pi (day_of_year - 1) / 365."""
    return F.lit(2.0 * math.pi) * (F.dayofyear(ts) - F.lit(1)).cast("double") / F.lit(365.0)


def _duck_series(terms, jme: str) -> str:
    return " + ".join(f"{a!r} * cos({b!r} + {c!r} * {jme})" for a, b, c in terms)


def _duck_poly(groups, jme: str) -> str:
    parts = []
    for power, terms in enumerate(groups):
        part = f"({_duck_series(terms, jme)})"
        if power:
            part = f"{part} * pow({jme}, {power})"
        parts.append(part)
    return f"(({' + '.join(parts)}) / 1e8)"


def _duck_pmod(x: str) -> str:
    return f"(CASE WHEN ({x}) % 360 < 0 THEN (({x}) % 360 + 360) % 360 ELSE ({x}) % 360 END)"


def sun_position_duckdb_sql(source: str) -> str:
    """DuckDB statement adding sun azimuth, apparent elevation and zenith to ``source``.

    ``source`` is a query with ``ts``, ``lat``, ``lon`` and ``temp_c`` columns. The
    statement restates :func:`with_sun_position` for DuckDB, as a test oracle.
    """
    l_poly = _duck_poly([L0_TERMS, L1_TERMS, L2_TERMS, L3_TERMS, L4_TERMS, L5_TERMS], "jme")
    b_poly = _duck_poly([B0_TERMS, B1_TERMS], "jme")
    r_poly = _duck_poly([R0_TERMS, R1_TERMS, R2_TERMS, R3_TERMS, R4_TERMS], "jme")
    u = "(jme / 10.0)"
    eps0 = (f"(84381.448 - 4680.93 * {u} - 1.55 * pow({u}, 2) + 1999.25 * pow({u}, 3) - 51.38 * pow({u}, 4)"
            f" - 249.67 * pow({u}, 5) - 39.05 * pow({u}, 6) + 7.12 * pow({u}, 7) + 27.87 * pow({u}, 8)"
            f" + 5.79 * pow({u}, 9) + 2.45 * pow({u}, 10))")
    return f"""
WITH s0 AS (SELECT *, epoch_us(ts) / 86400e6 + 2440587.5 AS jd FROM ({source})),
s1 AS (SELECT *, (jd - 2451545.0) / 36525.0 AS jc, (jd + {DEFAULT_DELTA_T / 86400.0!r} - 2451545.0) / 36525.0 AS jce
       FROM s0),
s2 AS (SELECT *, jce / 10.0 AS jme FROM s1),
s3 AS (SELECT *, {_duck_pmod(f"degrees({l_poly})")} AS l, degrees({b_poly}) AS b, {r_poly} AS r,
              125.04452 - 1934.136261 * jce + 0.0020708 * jce * jce AS omega,
              280.4665 + 36000.7698 * jce AS lsun, 218.3165 + 481267.8813 * jce AS lmoon FROM s2),
s4 AS (SELECT *, {_duck_pmod("l + 180.0")} AS theta, -b AS beta,
              (-17.20 * sin(radians(omega)) - 1.32 * sin(radians(2.0 * lsun)) - 0.23 * sin(radians(2.0 * lmoon))
               + 0.21 * sin(radians(2.0 * omega))) / 3600.0 AS dpsi,
              (9.20 * cos(radians(omega)) + 0.57 * cos(radians(2.0 * lsun)) + 0.10 * cos(radians(2.0 * lmoon))
               - 0.09 * cos(radians(2.0 * omega))) / 3600.0 AS deps FROM s3),
s5 AS (SELECT *, {eps0} / 3600.0 + deps AS eps FROM s4),
s6 AS (SELECT *, theta + dpsi - 20.4898 / (3600.0 * r) AS lam,
              {_duck_pmod("280.46061837 + 360.98564736629 * (jd - 2451545.0) + 0.000387933 * jc * jc"
                          " - jc * jc * jc / 38710000.0")} + dpsi * cos(radians(eps)) AS nu FROM s5),
s7 AS (SELECT *, {_duck_pmod("degrees(atan2(sin(radians(lam)) * cos(radians(eps))"
                             " - tan(radians(beta)) * sin(radians(eps)), cos(radians(lam))))")} AS alpha,
              degrees(asin(sin(radians(beta)) * cos(radians(eps))
                           + cos(radians(beta)) * sin(radians(eps)) * sin(radians(lam)))) AS delta FROM s6),
o1 AS (SELECT *, {_duck_pmod("nu + lon - alpha")} AS h, 8.794 / (3600.0 * r) AS xi,
              atan(0.99664719 * tan(radians(lat))) AS u FROM s7),
o2 AS (SELECT *, cos(u) + 0.0 * cos(radians(lat)) AS x, 0.99664719 * sin(u) + 0.0 * sin(radians(lat)) AS y FROM o1),
o3 AS (SELECT *, cos(radians(delta)) - x * sin(radians(xi)) * cos(radians(h)) AS den FROM o2),
o4 AS (SELECT *, degrees(atan2(-x * sin(radians(xi)) * sin(radians(h)), den)) AS dalpha FROM o3),
o5 AS (SELECT *, degrees(atan2((sin(radians(delta)) - y * sin(radians(xi))) * cos(radians(dalpha)), den)) AS delta_p,
              h - dalpha AS h_p FROM o4),
o6 AS (SELECT *, degrees(asin(greatest(-1.0, least(1.0, sin(radians(lat)) * sin(radians(delta_p))
              + cos(radians(lat)) * cos(radians(delta_p)) * cos(radians(h_p)))))) AS e0 FROM o5),
o7 AS (SELECT *, e0 + CASE WHEN e0 >= {REFRACTION_LIMIT!r}
              THEN ({DEFAULT_PRESSURE_HPA!r} / 1010.0) * (283.0 / (273.0 + temp_c)) * 1.02
                   / (60.0 * tan(radians(e0 + 10.3 / (e0 + 5.11)))) ELSE 0.0 END AS app_el,
              {_duck_pmod("degrees(atan2(sin(radians(h_p)), cos(radians(h_p)) * sin(radians(lat))"
                          " - tan(radians(delta_p)) * cos(radians(lat)))) + 180.0")} AS az FROM o6)
SELECT *, az AS azimuth, app_el AS apparent_elevation, 90.0 - app_el AS apparent_zenith FROM o7
"""
