"""Transverse Mercator (WGS 84 UTM) <-> longitude/latitude as Spark columns.

The map is the Krueger series for the transverse Mercator projection, carried
to sixth order in the third flattening n (Karney, "Transverse Mercator with an
accuracy of a few nanometers", J. Geodesy 85, 2011).  Latitude is recovered
from conformal latitude by a sine series whose coefficients are computed once,
at import, from Newton's method on tan(latitude); the series keeps every
expression tree small, so Catalyst can inline and push filters through it.

The functions work on DataFrames and add their intermediate values as staged
projections; each stage references the previous one by name, so Catalyst never
duplicates a trigonometric subtree and every stage stays in generated code.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS 84 ellipsoid and the UTM grid constants.
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257223563
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500000.0
SOUTH_FALSE_NORTHING = 10000000.0

_F = 1.0 / INVERSE_FLATTENING
_N = _F / (2.0 - _F)
_E2 = _F * (2.0 - _F)
_E = math.sqrt(_E2)
# Rectifying radius.
_A = SEMI_MAJOR_AXIS / (1.0 + _N) * (1.0 + _N**2 / 4.0 + _N**4 / 64.0 + _N**6 / 256.0)
_KA = SCALE_FACTOR * _A

# Krueger series coefficients, sixth order in n (Karney 2011, eqs. 35 and 36).
_n = _N
ALPHA = [
    _n / 2 - 2 * _n**2 / 3 + 5 * _n**3 / 16 + 41 * _n**4 / 180 - 127 * _n**5 / 288 + 7891 * _n**6 / 37800,
    13 * _n**2 / 48 - 3 * _n**3 / 5 + 557 * _n**4 / 1440 + 281 * _n**5 / 630 - 1983433 * _n**6 / 1935360,
    61 * _n**3 / 240 - 103 * _n**4 / 140 + 15061 * _n**5 / 26880 + 167603 * _n**6 / 181440,
    49561 * _n**4 / 161280 - 179 * _n**5 / 168 + 6601661 * _n**6 / 7257600,
    34729 * _n**5 / 80640 - 3418889 * _n**6 / 1995840,
    212378941 * _n**6 / 319334400,
]
BETA = [
    _n / 2 - 2 * _n**2 / 3 + 37 * _n**3 / 96 - _n**4 / 360 - 81 * _n**5 / 512 + 96199 * _n**6 / 604800,
    _n**2 / 48 + _n**3 / 15 - 437 * _n**4 / 1440 + 46 * _n**5 / 105 - 1118711 * _n**6 / 3870720,
    17 * _n**3 / 480 - 37 * _n**4 / 840 - 209 * _n**5 / 4480 + 5569 * _n**6 / 90720,
    4397 * _n**4 / 161280 - 11 * _n**5 / 504 - 830251 * _n**6 / 7257600,
    4583 * _n**5 / 161280 - 108847 * _n**6 / 3991680,
    20648693 * _n**6 / 638668800,
]

# Northing of the poles on the grid: k0 times the meridian quadrant.
POLE_NORTHING = _KA * math.pi / 2.0



def _conformal_tau_exact(tau: float) -> float:
    sig = math.sinh(_E * math.atanh(_E * tau / math.sqrt(1.0 + tau * tau)))
    return tau * math.sqrt(1.0 + sig * sig) - sig * math.sqrt(1.0 + tau * tau)


def _geodetic_from_conformal(chi: float) -> float:
    """Geodetic latitude of conformal latitude ``chi`` (radians), by Newton's method."""
    if abs(chi) >= math.pi / 2:
        return chi
    taup = math.tan(chi)
    tau = taup / (1.0 - _E2)
    for _ in range(20):
        tp = _conformal_tau_exact(tau)
        step = ((taup - tp) / math.sqrt(1.0 + tp * tp)
                * (1.0 + (1.0 - _E2) * tau * tau) / ((1.0 - _E2) * math.sqrt(1.0 + tau * tau)))
        tau += step
        if abs(step) <= 1e-16 * max(1.0, abs(tau)):
            break
    return math.atan(tau)


def _latitude_series(terms: int = 7, samples: int = 128) -> list[float]:
    """Coefficients c_j of  latitude = chi + sum_j c_j sin(2 j chi).

    latitude - chi is an odd function of 2 chi with period 2 pi, so its sine
    coefficients follow from the discrete Fourier sum over equally spaced
    samples; they fall off like n**j, and seven terms leave an error far below
    1e-15 radians for WGS 84.
    """
    thetas = [2.0 * math.pi * k / samples for k in range(samples)]
    diff = []
    for th in thetas:
        chi = math.atan2(math.sin(th / 2.0), math.cos(th / 2.0))
        chi = chi if chi <= math.pi / 2 else chi - math.pi
        diff.append(_geodetic_from_conformal(chi) - chi)
    return [2.0 / samples * sum(f * math.sin(j * th) for f, th in zip(diff, thetas))
            for j in range(1, terms + 1)]


# Conformal-to-geodetic latitude series for the WGS 84 ellipsoid.
LATITUDE_SERIES = _latitude_series()


def is_utm(epsg: Column) -> Column:
    """True for WGS 84 UTM codes 32601-32660 and 32701-32760."""
    return epsg.between(32601, 32660) | epsg.between(32701, 32760)


def is_supported(epsg: Column) -> Column:
    """True for EPSG:4326 and every WGS 84 UTM zone."""
    return (epsg == 4326) | is_utm(epsg)


def utm_zone(epsg: Column) -> Column:
    return (epsg % 100).cast("int")


def utm_south(epsg: Column) -> Column:
    return epsg >= 32701


def central_meridian(zone: Column) -> Column:
    """Central meridian of a UTM zone, in degrees."""
    return zone * 6 - 183


def wrap_longitude(lon: Column) -> Column:
    """Wrap a longitude difference into [-180, 180)."""
    return F.pmod(lon + 180.0, F.lit(360.0)) - 180.0


def utm_epsg_for(lon: Column, lat: Column) -> Column:
    """EPSG code of the UTM zone holding (lon, lat); lon 180 is in zone 60."""
    zone = F.least(F.floor((lon + 180.0) / 6.0) + 1, F.lit(60)).cast("int")
    return F.when(lat >= 0, 32600 + zone).otherwise(32700 + zone).cast("int")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _conformal_tau(tau: Column) -> Column:
    """tan of conformal latitude from tan of geodetic latitude."""
    sig = F.sinh(_E * F.atanh(_E * tau / F.sqrt(1.0 + tau * tau)))
    return tau * F.sqrt(1.0 + sig * sig) - sig * F.sqrt(1.0 + tau * tau)


def lonlat_to_tm(
    df: DataFrame, lon: str, lat: str, zone: str, south: str, x_out: str, y_out: str
) -> DataFrame:
    """Add grid coordinates ``x_out, y_out`` of (lon, lat) in UTM zone ``zone``.

    ``zone`` is an INT column (1-60) and ``south`` a BOOLEAN column choosing
    the southern false northing.  The result is NULL for NULL or NaN input, a
    latitude outside [-90, 90], or a point 90 or more degrees of longitude
    from the zone's central meridian.
    """
    p = "__tmf_"
    d = F.col(f"{p}dlon")
    out = df.withColumn(f"{p}dlon", wrap_longitude(F.col(lon) - central_meridian(F.col(zone))))
    out = out.withColumns({
        f"{p}ok": _finite(F.col(lon)) & _finite(F.col(lat)) & F.col(zone).isNotNull()
        & F.col(south).isNotNull() & F.col(lat).between(-90.0, 90.0) & (F.abs(d) < 90.0),
        f"{p}taup": _conformal_tau(F.tan(F.radians(F.col(lat)))),
        f"{p}lam": F.radians(d),
    })
    lam = F.col(f"{p}lam")
    taup = F.col(f"{p}taup")
    out = out.withColumns({
        f"{p}xip": F.atan2(taup, F.cos(lam)),
        f"{p}etap": F.asinh(F.sin(lam) / F.sqrt(taup * taup + F.cos(lam) * F.cos(lam))),
    })
    xip, etap = F.col(f"{p}xip"), F.col(f"{p}etap")
    xi = xip
    eta = etap
    for j, a in enumerate(ALPHA, start=1):
        xi = xi + a * F.sin(2 * j * xip) * F.cosh(2 * j * etap)
        eta = eta + a * F.cos(2 * j * xip) * F.sinh(2 * j * etap)
    ok = F.col(f"{p}ok")
    northing0 = F.when(F.col(south), F.lit(SOUTH_FALSE_NORTHING)).otherwise(F.lit(0.0))
    out = out.withColumns({
        x_out: F.when(ok, FALSE_EASTING + _KA * eta),
        y_out: F.when(ok, northing0 + _KA * xi),
    })
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def tm_to_lonlat(
    df: DataFrame, x: str, y: str, zone: str, south: str, lon_out: str, lat_out: str,
    wrap: bool = True,
) -> DataFrame:
    """Add ``lon_out, lat_out`` (degrees) of grid point (x, y) in UTM ``zone``.

    NULL for NULL or NaN input or for a point that lies 90 or more degrees of
    longitude from the central meridian.  With ``wrap`` the longitude is
    wrapped into [-180, 180); without it the raw central-meridian offset is
    kept, which is what antimeridian checks need.
    """
    p = "__tmi_"
    northing0 = F.when(F.col(south), F.lit(SOUTH_FALSE_NORTHING)).otherwise(F.lit(0.0))
    out = df.withColumns({
        f"{p}xi": (F.col(y) - northing0) / _KA,
        f"{p}eta": (F.col(x) - FALSE_EASTING) / _KA,
    })
    xi_c, eta_c = F.col(f"{p}xi"), F.col(f"{p}eta")
    xip = xi_c
    etap = eta_c
    for j, b in enumerate(BETA, start=1):
        xip = xip - b * F.sin(2 * j * xi_c) * F.cosh(2 * j * eta_c)
        etap = etap - b * F.cos(2 * j * xi_c) * F.sinh(2 * j * eta_c)
    out = out.withColumns({f"{p}xip": xip, f"{p}etap": etap})
    xip, etap = F.col(f"{p}xip"), F.col(f"{p}etap")
    out = out.withColumns({
        f"{p}chi": F.atan2(F.sin(xip), F.sqrt(F.sinh(etap) * F.sinh(etap) + F.cos(xip) * F.cos(xip))),
        f"{p}dlon": F.degrees(F.atan2(F.sinh(etap), F.cos(xip))),
    })
    chi = F.col(f"{p}chi")
    phi = chi
    for j, c in enumerate(LATITUDE_SERIES, start=1):
        phi = phi + c * F.sin(2 * j * chi)
    dlon = F.col(f"{p}dlon")
    ok = (
        _finite(F.col(x)) & _finite(F.col(y)) & F.col(zone).isNotNull() & F.col(south).isNotNull()
        & (F.abs(dlon) < 90.0)
    )
    lon = central_meridian(F.col(zone)) + dlon
    if wrap:
        lon = wrap_longitude(lon)
    out = out.withColumns({lon_out: F.when(ok, lon), lat_out: F.when(ok, F.degrees(phi))})
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def transform_points(
    df: DataFrame, x: str, y: str, src_epsg: str, dst_epsg: str, x_out: str, y_out: str
) -> DataFrame:
    """Add ``x_out, y_out``: (x, y) moved from ``src_epsg`` to ``dst_epsg``.

    Supported codes are 4326 (x = longitude, y = latitude) and all WGS 84 UTM
    zones; UTM to UTM passes through longitude/latitude.  A pair with a NULL
    or unsupported code, a NULL or NaN coordinate, a latitude outside
    [-90, 90] or a point 90 or more degrees from a central meridian gives
    NULL.  When both codes are equal the input is returned as it is.
    """
    p = "__tp_"
    src, dst = F.col(src_epsg), F.col(dst_epsg)
    out = df.withColumns({
        f"{p}szone": F.when(is_utm(src), utm_zone(src)),
        f"{p}ssouth": utm_south(src),
        f"{p}dzone": F.when(is_utm(dst), utm_zone(dst)),
        f"{p}dsouth": utm_south(dst),
    })
    # Step 1: everything to longitude/latitude.
    out = tm_to_lonlat(out, x, y, f"{p}szone", f"{p}ssouth", f"{p}ulon", f"{p}ulat")
    out = out.withColumns({
        f"{p}lon": F.when(src == 4326, F.col(x)).otherwise(F.col(f"{p}ulon")),
        f"{p}lat": F.when(src == 4326, F.col(y)).otherwise(F.col(f"{p}ulat")),
    })
    # Step 2: longitude/latitude to the target zone.
    out = lonlat_to_tm(out, f"{p}lon", f"{p}lat", f"{p}dzone", f"{p}dsouth", f"{p}ux", f"{p}uy")
    lon, lat = F.col(f"{p}lon"), F.col(f"{p}lat")
    geo_ok = _finite(lon) & _finite(lat) & lat.between(-90.0, 90.0)
    valid = is_supported(src) & is_supported(dst) & geo_ok
    same = src == dst
    x_res = (
        F.when(~valid, F.lit(None))
        .when(same, F.col(x))
        .when(dst == 4326, lon)
        .otherwise(F.col(f"{p}ux"))
    )
    y_res = (
        F.when(~valid, F.lit(None))
        .when(same, F.col(y))
        .when(dst == 4326, lat)
        .otherwise(F.col(f"{p}uy"))
    )
    out = out.withColumns({x_out: x_res.cast("double"), y_out: y_res.cast("double")})
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def _with_sine_series(xi: np.ndarray, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the sum of ``ALPHA[j - 1] * sin(2 * j * z)`` to ``z``, the complex numbers ``xi + i * eta``.

    Clenshaw's recurrence takes one sine and cosine for all terms.
    """
    sin, cos, sinh, cosh = np.sin(2 * xi), np.cos(2 * xi), np.sinh(2 * eta), np.cosh(2 * eta)
    real, imaginary = 2 * cos * cosh, -2 * sin * sinh
    a, b, after_a, after_b = 0.0, 0.0, 0.0, 0.0
    for factor in reversed(ALPHA):
        a, b, after_a, after_b = factor + real * a - imaginary * b - after_a, real * b + imaginary * a - after_b, a, b
    return xi + a * sin * cosh - b * cos * sinh, eta + a * cos * sinh + b * sin * cosh


def grid_coordinates(lon: np.ndarray, lat: np.ndarray, epsg: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``lonlat_to_tm`` for whole arrays: UTM coordinates, NaN where they aren't defined."""
    far = (lon - (epsg % 100 * 6 - 183) + 180.0) % 360.0 - 180.0
    defined = np.isfinite(lon) & np.isfinite(lat) & (np.abs(lat) <= 90.0) & (np.abs(far) < 90.0)
    lam, phi = np.radians(np.where(defined, far, 0.0)), np.radians(np.where(defined, lat, 0.0))
    tau = np.tan(phi)
    sig = np.sinh(_E * np.arctanh(_E * tau / np.sqrt(1.0 + tau * tau)))
    taup = tau * np.sqrt(1.0 + sig * sig) - sig * np.sqrt(1.0 + tau * tau)
    xip, etap = np.arctan2(taup, np.cos(lam)), np.arcsinh(np.sin(lam) / np.hypot(taup, np.cos(lam)))
    xi, eta = _with_sine_series(xip, etap)
    north = np.where(np.asarray(epsg) >= 32701, SOUTH_FALSE_NORTHING, 0.0)
    return np.where(defined, FALSE_EASTING + _KA * eta, np.nan), np.where(defined, north + _KA * xi, np.nan)


def geographic_coordinates(x: np.ndarray, y: np.ndarray, epsg: int) -> tuple[np.ndarray, np.ndarray]:
    """``tm_to_lonlat`` for whole arrays, longitudes not wrapped: an outline across 180 degrees stays in one piece."""
    xi, eta = (y - (SOUTH_FALSE_NORTHING if epsg >= 32701 else 0.0)) / _KA, (x - FALSE_EASTING) / _KA
    xip = xi - sum(b * np.sin(2 * j * xi) * np.cosh(2 * j * eta) for j, b in enumerate(BETA, start=1))
    etap = eta - sum(b * np.cos(2 * j * xi) * np.sinh(2 * j * eta) for j, b in enumerate(BETA, start=1))
    chi = np.arctan2(np.sin(xip), np.hypot(np.sinh(etap), np.cos(xip)))
    phi = chi + sum(c * np.sin(2 * j * chi) for j, c in enumerate(LATITUDE_SERIES, start=1))
    return epsg % 100 * 6 - 183 + np.degrees(np.arctan2(np.sinh(etap), np.cos(xip))), np.degrees(phi)
