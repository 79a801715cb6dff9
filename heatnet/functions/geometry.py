"""Geometry as column expressions over ``array<struct<x,y>>`` lines.

Spark has no geometry type in this deployment, so a line is the array of its
vertices and a point is a ``struct<x,y>``.  Every helper returns a Column that
stays inside whole-stage code generation: higher-order array functions
(``transform``, ``aggregate``, ``zip_with``) instead of Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(x: Column | str, y: Column | str) -> Column:
    return F.struct(col(x).alias("x"), col(y).alias("y"))


def no_negative_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 so equal coordinates print and compare alike."""
    return F.when(c == 0.0, F.lit(0.0)).otherwise(c)


def first_vertex(pts: Column | str) -> Column:
    return F.try_element_at(col(pts), F.lit(1))


def last_vertex(pts: Column | str) -> Column:
    return F.try_element_at(col(pts), F.lit(-1))


def segments(pts: Column | str) -> Column:
    """Array of consecutive vertex pairs ``struct<a, b>`` of a line (n-1 items)."""
    p = col(pts)
    n = F.size(p)
    return F.when(
        n >= 2,
        F.zip_with(F.slice(p, 1, n - 1), F.slice(p, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
    )


def dist(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    dx = ax - bx
    dy = ay - by
    return F.sqrt(dx * dx + dy * dy)


def line_length(pts: Column | str) -> Column:
    """Sum of the Euclidean lengths of consecutive segments."""
    return F.aggregate(
        segments(pts),
        F.lit(0.0),
        lambda acc, s: acc + dist(s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]),
    )


def segment_lengths(pts: Column | str) -> Column:
    return F.transform(segments(pts), lambda s: dist(s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]))


def cumulative_lengths(pts: Column | str) -> Column:
    """Array with the distance along the line of every vertex (first is 0)."""
    return F.aggregate(
        segment_lengths(pts),
        F.array(F.lit(0.0)),
        lambda acc, l: F.concat(acc, F.array(F.element_at(acc, -1) + l)),
    )


def segment_param(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Clamped position t in [0, 1] of the projection of p on segment ab."""
    dx = bx - ax
    dy = by - ay
    l2 = dx * dx + dy * dy
    t = ((px - ax) * dx + (py - ay) * dy) / l2
    return F.when(l2 == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), t)))


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    t = segment_param(px, py, ax, ay, bx, by)
    return dist(px, py, ax + t * (bx - ax), ay + t * (by - ay))


def point_line_distance(px: Column, py: Column, pts: Column | str) -> Column:
    """Shortest Euclidean distance from a point to a polyline (NULL for an empty line)."""
    p = col(pts)
    single = F.when(F.size(p) == 1, dist(px, py, p[0]["x"], p[0]["y"]))
    multi = F.array_min(
        F.transform(
            segments(p),
            lambda s: point_segment_distance(px, py, s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]),
        )
    )
    return F.coalesce(multi, single)


def round_half_away(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero (Spark's HALF_UP)."""
    return F.round(c, digits)


def round_line(pts: Column | str, digits: int = 2) -> Column:
    return F.transform(
        col(pts),
        lambda p: F.struct(round_half_away(p["x"], digits).alias("x"), round_half_away(p["y"], digits).alias("y")),
    )


def reverse_line(pts: Column | str) -> Column:
    return F.reverse(col(pts))
