"""Tolerance and nearest-neighbour joins as grid-cell equi-joins.

A join on ``distance <= eps`` has no equality for Spark to hash or sort on and
would be planned as a nested loop.  Both sides are therefore keyed by square
grid cells: the side with extent (segments, search boxes) is exploded into the
cells its eps-expanded cover touches, the point side gets the one cell it lies
in, and an ordinary equi-join on (cx, cy) produces the candidates that an
exact distance filter then checks.  Only one side is replicated, so a pair is
produced at most once per covering cell and candidates are then deduplicated
by key.  Long segments are cut into sub-pieces no longer than a cell before
their covers are taken, so a diagonal pipe does not explode into its whole
bounding box.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatnet.functions.geometry import col, dist

# Cell edge in metres for tolerance joins (1 cm searches among pipes tens of
# metres long).  A segment then covers one or two cells, so the replicated
# side stays small, and a cell still holds only a handful of segments.
TOLERANCE_CELL = 32.0
# Smallest cell edge in metres for nearest-object searches.
SEARCH_CELL = 8.0


def cell_of(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def explode_box(df: DataFrame, xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float) -> DataFrame:
    """One row per input row and grid cell its box touches, as columns ``cx``, ``cy``."""
    b = df.select(
        "*",
        cell_of(xmin, size).alias("_cx0"), cell_of(xmax, size).alias("_cx1"),
        cell_of(ymin, size).alias("_cy0"), cell_of(ymax, size).alias("_cy1"),
    )
    xs = b.select("*", F.explode(F.sequence("_cx0", "_cx1")).alias("cx"))
    return xs.select("*", F.explode(F.sequence("_cy0", "_cy1")).alias("cy")).drop("_cx0", "_cx1", "_cy0", "_cy1")


def explode_segments(df: DataFrame, pts: str, keys: list[str], eps: float, size: float) -> DataFrame:
    """One row per (keys, segment, cell): seg (1-based), ax, ay, bx, by, cx, cy.

    Built with generators only (``posexplode`` / ``explode`` of ``sequence``),
    which run inside whole-stage code generation: the segment index, then the
    cell-sized pieces of the segment, then the cells of each piece's
    eps-expanded box.  Adjacent pieces of one long segment may share a cell,
    which repeats a candidate but never loses one.
    """
    n = F.size(F.col(pts))
    seg = df.where(n >= 2).select(*keys, pts, F.explode(F.sequence(F.lit(1), n - 1)).alias("seg")).select(
        *keys,
        "seg",
        F.element_at(pts, F.col("seg"))["x"].alias("ax"),
        F.element_at(pts, F.col("seg"))["y"].alias("ay"),
        F.element_at(pts, F.col("seg") + 1)["x"].alias("bx"),
        F.element_at(pts, F.col("seg") + 1)["y"].alias("by"),
    )
    length = dist(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    k = F.greatest(F.lit(1), F.ceil(length / F.lit(size)).cast("int"))
    pieces = seg.select("*", F.explode(F.sequence(F.lit(0), k - 1)).alias("_i"), k.alias("_k"))
    t0 = F.col("_i") / F.col("_k")
    t1 = (F.col("_i") + 1) / F.col("_k")
    x0 = F.col("ax") + (F.col("bx") - F.col("ax")) * t0
    x1 = F.col("ax") + (F.col("bx") - F.col("ax")) * t1
    y0 = F.col("ay") + (F.col("by") - F.col("ay")) * t0
    y1 = F.col("ay") + (F.col("by") - F.col("ay")) * t1
    boxes = pieces.select(
        *keys, "seg", "ax", "ay", "bx", "by",
        cell_of(F.least(x0, x1) - eps, size).alias("_cx0"),
        cell_of(F.greatest(x0, x1) + eps, size).alias("_cx1"),
        cell_of(F.least(y0, y1) - eps, size).alias("_cy0"),
        cell_of(F.greatest(y0, y1) + eps, size).alias("_cy1"),
    )
    xs = boxes.select("*", F.explode(F.sequence("_cx0", "_cx1")).alias("cx"))
    return xs.select(
        *keys, "seg", "ax", "ay", "bx", "by", "cx", F.explode(F.sequence("_cy0", "_cy1")).alias("cy")
    )


def with_cell(df: DataFrame, x: str, y: str, size: float) -> DataFrame:
    return df.withColumn("cx", cell_of(F.col(x), size)).withColumn("cy", cell_of(F.col(y), size))


def explode_radius(df: DataFrame, x: str, y: str, radius: Column | str, size: float) -> DataFrame:
    """One row per cell of the square box of ``radius`` around each point."""
    r = col(radius)
    return explode_box(df, F.col(x) - r, F.col(y) - r, F.col(x) + r, F.col(y) + r, size)


def search_level(radius: Column | str) -> Column:
    """The grid level of a search: the first whose cells are as wide as its radius, so its box covers at most nine."""
    return F.greatest(F.lit(0), F.ceil(F.log2(col(radius) / SEARCH_CELL)).cast("int"))


def level_cell(level: Column | str) -> Column:
    """Cell edge of a grid level; every level doubles it."""
    return F.lit(SEARCH_CELL) * F.pow(F.lit(2.0), col(level))


def at_levels_of(df: DataFrame, searches: DataFrame) -> DataFrame:
    """``df`` once per grid ``level`` that ``searches`` use, of which there are a few dozen at most."""
    used = sorted(r["level"] for r in searches.select("level").distinct().collect())
    return df.withColumn("level", F.explode(F.array(*map(F.lit, used)).cast("array<int>")))


def points_within(
    left: DataFrame,
    right: DataFrame,
    eps: float,
    lx: str = "x",
    ly: str = "y",
    rx: str = "rx",
    ry: str = "ry",
    size: float = TOLERANCE_CELL,
) -> DataFrame:
    """Pairs of a left point and a right point at Euclidean distance <= eps.

    The right side is replicated into the (at most four) cells its eps box
    touches, the left side keyed by its own cell.  Column names of the two
    sides must not clash; the result carries ``d`` (the distance).
    """
    lcell = with_cell(left, lx, ly, size)
    rcell = explode_box(right, F.col(rx) - eps, F.col(ry) - eps, F.col(rx) + eps, F.col(ry) + eps, size)
    joined = lcell.join(rcell, ["cx", "cy"]).drop("cx", "cy")
    d = dist(F.col(lx), F.col(ly), F.col(rx), F.col(ry))
    return joined.withColumn("d", d).where(F.col("d") <= eps)
