"""Coordinate conversion between the network's EPSG:25832 and request systems.

Closed-form column expressions, applied vertex by vertex with ``transform``,
so converting a whole table is one projection in the scan's stage:

* EPSG:25832 (UTM zone 32N on GRS80) <-> geodetic lon/lat by the Krüger
  series of the transverse Mercator (4th order in the third flattening n,
  sub-millimetre inside a UTM zone);
* EPSG:4326 lon/lat in degrees, the GRS80 datum taken as WGS84;
* EPSG:3857 and EPSG:900913, spherical Web Mercator of radius 6378137;
* EPSG:3003 (Monte Mario / Italy zone 1, transverse Mercator on the
  International 1924 ellipsoid) without a datum shift, since the network
  system declares no datum to shift from.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    a: float
    f: float
    k0: float
    lon0_deg: float
    false_e: float
    false_n: float

    @property
    def n(self) -> float:
        return self.f / (2 - self.f)

    @property
    def e(self) -> float:
        return math.sqrt(self.f * (2 - self.f))

    @property
    def big_a(self) -> float:
        n = self.n
        return self.a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    @property
    def alpha(self) -> tuple[float, ...]:
        n = self.n
        return (
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        )

    @property
    def beta(self) -> tuple[float, ...]:
        n = self.n
        return (
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
            17 * n**3 / 480 - 37 * n**4 / 840,
            4397 * n**4 / 161280,
        )

    @property
    def delta(self) -> tuple[float, ...]:
        n = self.n
        return (
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
            56 * n**3 / 15 - 136 * n**4 / 35,
            4279 * n**4 / 630,
        )

    def forward(self, lat: Column, lon: Column) -> Column:
        """Geodetic latitude/longitude in radians to ``struct<x (easting), y (northing)>``."""
        e = F.lit(self.e)
        ka = self.k0 * self.big_a
        lon0 = math.radians(self.lon0_deg)

        def series(v: Column) -> Column:
            xi_p, eta_p = v["xi_p"], v["eta_p"]
            xi, eta = xi_p, eta_p
            for j, al in enumerate(self.alpha, start=1):
                xi = xi + F.lit(al) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
                eta = eta + F.lit(al) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
            return _pt(F.lit(self.false_e) + F.lit(ka) * eta, F.lit(self.false_n) + F.lit(ka) * xi)

        def angles(v: Column) -> Column:
            t = v["t"]
            return F.struct(
                F.atan2(t, F.cos(v["dl"])).alias("xi_p"),
                F.atanh(F.sin(v["dl"]) / F.sqrt(1 + t * t)).alias("eta_p"),
            )

        def conformal(v: Column) -> Column:
            s = v["s"]
            return F.struct(F.sinh(F.atanh(s) - e * F.atanh(e * s)).alias("t"), v["dl"].alias("dl"))

        start = F.struct(F.sin(lat).alias("s"), (lon - F.lit(lon0)).alias("dl"))
        return let(let(let(start, conformal), angles), series)

    def inverse(self, east: Column, north: Column) -> Column:
        """Easting, northing to ``struct<lat, lon>`` in radians."""
        ka = self.k0 * self.big_a
        lon0 = math.radians(self.lon0_deg)

        def unseries(v: Column) -> Column:
            xi, eta = v["xi"], v["eta"]
            xi_p, eta_p = xi, eta
            for j, be in enumerate(self.beta, start=1):
                xi_p = xi_p - F.lit(be) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
                eta_p = eta_p - F.lit(be) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
            return F.struct(xi_p.alias("xi_p"), eta_p.alias("eta_p"))

        def geodetic(v: Column) -> Column:
            xi_p, eta_p = v["xi_p"], v["eta_p"]
            chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
            lon = F.lit(lon0) + F.atan2(F.sinh(eta_p), F.cos(xi_p))
            return F.struct(chi.alias("chi"), lon.alias("lon"))

        def latitude(v: Column) -> Column:
            chi = v["chi"]
            lat = chi
            for j, de in enumerate(self.delta, start=1):
                lat = lat + F.lit(de) * F.sin(2 * j * chi)
            return F.struct(lat.alias("lat"), v["lon"].alias("lon"))

        start = F.struct(
            ((north - F.lit(self.false_n)) / F.lit(ka)).alias("xi"),
            ((east - F.lit(self.false_e)) / F.lit(ka)).alias("eta"),
        )
        return let(let(let(start, unseries), geodetic), latitude)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark does not share repeated subexpressions inside higher-order
    functions, so a formula that uses an intermediate result several times
    would copy its whole tree each time; binding it keeps the tree linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


# UTM zone 32N on GRS80: the network's coordinate system.
UTM32 = TransverseMercator(6378137.0, 1 / 298.257222101, 0.9996, 9.0, 500000.0, 0.0)
# Monte Mario / Italy zone 1 on the International 1924 ellipsoid.
ITALY1 = TransverseMercator(6378388.0, 1 / 297.0, 0.9996, 9.0, 1500000.0, 0.0)
# Radius of the spherical Web Mercator.
WEB_RADIUS = 6378137.0

MERCATOR_SRS = ("EPSG:3857", "EPSG:900913")


def _merc(geo: Column) -> Column:
    return _pt(F.lit(WEB_RADIUS) * geo["lon"], F.lit(WEB_RADIUS) * F.atanh(F.sin(geo["lat"])))


def _merc_inverse(x: Column, y: Column) -> Column:
    return F.struct(F.atan(F.sinh(y / F.lit(WEB_RADIUS))).alias("lat"), (x / F.lit(WEB_RADIUS)).alias("lon"))


def _pt(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def from_network(x: Column, y: Column, srs: str) -> Column:
    """A point of EPSG:25832 in the system ``srs`` (a literal code)."""
    if srs == "EPSG:25832":
        return _pt(x, y)
    geo = UTM32.inverse(x, y)
    if srs == "EPSG:4326":
        return let(geo, lambda g: _pt(F.degrees(g["lon"]), F.degrees(g["lat"])))
    if srs in MERCATOR_SRS:
        return let(geo, _merc)
    if srs == "EPSG:3003":
        return let(geo, lambda g: ITALY1.forward(g["lat"], g["lon"]))
    raise ValueError(f"unsupported srs {srs}")


def to_network(x: Column, y: Column, srs: str) -> Column:
    """A point given in ``srs`` (a literal code) in EPSG:25832."""
    if srs == "EPSG:25832":
        return _pt(x, y)
    if srs == "EPSG:4326":
        geo = F.struct(F.radians(y).alias("lat"), F.radians(x).alias("lon"))
    elif srs in MERCATOR_SRS:
        geo = _merc_inverse(x, y)
    elif srs == "EPSG:3003":
        geo = ITALY1.inverse(x, y)
    else:
        raise ValueError(f"unsupported srs {srs}")
    return let(geo, lambda g: UTM32.forward(g["lat"], g["lon"]))


CONVERTIBLE_SRS = ("EPSG:25832", "EPSG:4326", "EPSG:3857", "EPSG:900913", "EPSG:3003")


def _switch(srs: Column, build) -> Column:
    out = None
    for code in CONVERTIBLE_SRS:
        branch = build(code)
        out = F.when(srs == code, branch) if out is None else out.when(srs == code, branch)
    return out


def point_from_network(x: Column, y: Column, srs: Column) -> Column:
    """Per-row conversion of a network point to the row's srs (NULL for others)."""
    return _switch(srs, lambda code: from_network(x, y, code))


def line_from_network(pts: Column, srs: Column) -> Column:
    """Convert every vertex of a network line to the row's srs."""
    return _switch(srs, lambda code: F.transform(pts, lambda p: from_network(p["x"], p["y"], code)))


def metres_per_unit(srs: Column) -> Column:
    """An upper bound of the network metres spanned by one unit of ``srs`` near the network.

    Used only to widen a search box before the exact distance is taken in the
    request's own system: Mercator units over-state ground metres at these
    latitudes, a degree spans at most about 111.7 km.
    """
    return (
        F.when(srs == "EPSG:4326", F.lit(112000.0 * 1.01))
        .when(srs == "EPSG:25832", F.lit(1.0))
        .otherwise(F.lit(1.01))
    )
