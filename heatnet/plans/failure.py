"""Failure requests: clean them, find the hit pipe, trace what a break cuts off.

A request is a clicked point (in one of several coordinate systems), a search
radius, valves the operator opens (``exclude``) and points where the operator
adds barriers (``barriers``).  A node stops the trace when

    (type not in O and node not in X) or (type in O and node in I)

with O = plain, vent, drain; X = opened nodes; I = added barrier nodes.  The
answer is the hit arc plus every arc with an end in the component of open
nodes (joined by arcs with both ends open) that holds an open end of the hit
arc.

Most requests change nothing, and their answer is the stored zone of the hit
arc: two equi-joins.  A request that opens valves merges the zones those
valves separate; a request that adds barriers may split a zone.  For those,
only the region the request can reach is re-labelled, with connected
components keyed by request: first a small graph of zones and opened nodes
finds the merged region, then, when barriers were added, a node-level run over
the arcs of that region.  Work grows with the size of the affected regions,
never with requests times network.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatnet import registry as R
from heatnet.functions.geometry import point_line_distance, point_segment_distance, dist
from heatnet.functions.reproject import (
    CONVERTIBLE_SRS,
    line_from_network,
    metres_per_unit,
    point_from_network,
    to_network,
)
from heatnet.functions.text import known_srs, normalise_srs
from heatnet.operators.components import connected_components
from heatnet.operators.skew import salted_join
from heatnet.operators.spatial import at_levels_of, explode_radius, explode_segments, level_cell, search_level, with_cell
from heatnet.plans.network import Network
from heatnet.plans.store import materialize
from heatnet.plans.zones import Zones, is_open_type, zones_for
from heatnet.session import folder_state
from heatnet.sources.layers import load_tables


REQUEST_STATUS_SQL = """
WITH r AS (
    SELECT DISTINCT req_id, requested_at, received_at, x, y, distance,
        CASE WHEN regexp_full_match(upper(trim(srs)), '[0-9]+') THEN 'EPSG:' || upper(trim(srs))
             ELSE upper(trim(srs)) END AS srs
    FROM failure_requests
), c AS (
    SELECT *, CASE
        WHEN x IS NULL OR y IS NULL OR NOT isfinite(x) OR NOT isfinite(y) THEN 'point'
        WHEN srs NOT IN ('EPSG:25832', 'EPSG:3857', 'EPSG:4326', 'EPSG:3003', 'EPSG:900913') THEN 'srs'
        WHEN distance IS NULL OR isnan(distance) OR distance <= 0 THEN 'distance' END AS reason
    FROM r
)
SELECT req_id, requested_at, received_at, srs,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM c
"""


def clean_requests(requests: DataFrame) -> DataFrame:
    """One row per req_id with the srs normalised and a status and reason.

    Retried requests are identical rows, so any copy stands for the request.
    Rejection reasons, first failing test wins: 'point' (x or y NULL or not
    finite), 'srs' (unknown system), 'distance' (NULL or not above 0).
    """
    r = requests.dropDuplicates(["req_id"]).withColumn("srs", normalise_srs(F.col("srs")))
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    reason = (
        F.when(~(finite("x") & finite("y")), "point")
        .when(~known_srs(F.col("srs")), "srs")
        .when(F.col("distance").isNull() | F.isnan("distance") | (F.col("distance") <= 0), "distance")
    )
    return r.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected")
    )


def request_status(requests: DataFrame) -> DataFrame:
    return clean_requests(requests).select("req_id", "requested_at", "received_at", "srs", "status", "reason")


def _by_srs(df: DataFrame, build) -> DataFrame:
    """Run ``build(part, code)`` on the rows of each convertible srs and union the results.

    Each branch carries only its own conversion formula, which keeps the
    generated code small; the branches scan the same input and Catalyst
    pushes each srs filter into it.
    """
    out = None
    for code in CONVERTIBLE_SRS:
        part = build(df.where(F.col("srs") == code), code)
        out = part if out is None else out.unionByName(part)
    return out


def nearest_arcs(accepted: DataFrame, net: Network) -> DataFrame:
    """The arc nearest to each request point, strictly within its search distance.

    Candidates come from a grid join in network metres, on cells that grow with
    the radius, which is widened to cover the request's units; the exact distance is then taken in the
    request's own coordinate system on the reprojected candidate arcs, so the
    threshold means what the operator asked for.  Ties go to the smallest
    (id_elemento, piece).
    """
    arcs = net.arcs.select("id_arco", "id_elemento", "piece", "pts")

    def to_metres(part: DataFrame, code: str) -> DataFrame:
        return part.select("req_id", "x", "y", "srs", "distance", to_network(F.col("x"), F.col("y"), code).alias("np")).select(
            "req_id", "x", "y", "srs", "distance",
            F.col("np.x").alias("nx"), F.col("np.y").alias("ny"),
            (F.col("distance") * metres_per_unit(F.lit(code)) + 0.01).alias("r"),
        ).where(F.col("nx").isNotNull() & F.col("ny").isNotNull())

    # One grid join for all systems: the branches only convert the points.
    req = _by_srs(accepted, to_metres).withColumn("level", search_level("r"))
    cells = explode_radius(req.select("req_id", "nx", "ny", "r", "level"), "nx", "ny", "r", level_cell("level"))
    segs = explode_segments(at_levels_of(net.arcs, req), "pts", ["id_arco", "level"], 0.0, level_cell("level"))
    cand = cells.join(segs, ["level", "cx", "cy"]).where(
        point_segment_distance(F.col("nx"), F.col("ny"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
        < F.col("r")
    ).select("req_id", "id_arco").distinct()
    scored = cand.join(req.select("req_id", "x", "y", "srs", "distance"), "req_id").join(arcs, "id_arco")

    # The exact distance is taken in each request's own system; the per-row
    # CASE over systems keeps this one pass over the candidates (a union of
    # per-system branches would re-run the candidate join once per branch).
    line = line_from_network(F.col("pts"), F.col("srs"))
    best = scored.withColumn("dist", point_line_distance(F.col("x"), F.col("y"), line)).where(
        F.col("dist") < F.col("distance")
    ).select("req_id", "id_arco", "id_elemento", "piece", "dist")
    w = Window.partitionBy("req_id").orderBy("dist", "id_elemento", "piece")
    return (
        best.withColumn("rk", F.row_number().over(w))
        .where("rk = 1")
        .select("req_id", "id_arco", "id_elemento", "piece", "dist")
    )


def nearest_nodes(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nearest node to each (req_id, k, px, py, srs, distance) strictly within distance.

    Distance is taken in the request's system; ties go to the smallest (x, y).
    """
    def to_metres(part: DataFrame, code: str) -> DataFrame:
        return part.withColumn("np", to_network(F.col("px"), F.col("py"), code)).select(
            "req_id", "k", "px", "py", "srs", "distance",
            F.col("np.x").alias("nx"), F.col("np.y").alias("ny"),
            (F.col("distance") * metres_per_unit(F.lit(code)) + 0.01).alias("r"),
        ).where(F.col("nx").isNotNull() & F.col("distance").isNotNull())

    searches = _by_srs(points, to_metres).withColumn("level", search_level("r"))
    cells = explode_radius(searches, "nx", "ny", "r", level_cell("level"))
    n = with_cell(at_levels_of(nodes.select("id_nodo", "x", "y"), searches), "x", "y", level_cell("level"))
    cand = cells.join(n, ["level", "cx", "cy"]).where(dist(F.col("nx"), F.col("ny"), F.col("x"), F.col("y")) < F.col("r"))

    q = point_from_network(F.col("x"), F.col("y"), F.col("srs"))
    best = cand.withColumn("q", q).withColumn("dist", dist(F.col("px"), F.col("py"), F.col("q.x"), F.col("q.y")))
    best = best.where(F.col("dist") < F.col("distance")).select("req_id", "k", "id_nodo", "x", "y", "dist")
    w = Window.partitionBy("req_id", "k").orderBy("dist", "x", "y")
    return best.withColumn("rk", F.row_number().over(w)).where("rk = 1").select(
        "req_id", "k", "id_nodo", "x", "y", "dist"
    )


def barrier_points(cleaned: DataFrame) -> DataFrame:
    """(req_id, k, px, py, srs, distance) for every barrier point of a request with a known srs."""
    r = cleaned.where(known_srs(F.col("srs")) & (F.size("barriers") > 0))
    return r.select("req_id", "srs", "distance", F.posexplode("barriers").alias("pos", "p")).select(
        "req_id", (F.col("pos") + 1).alias("k"), F.col("p.x").alias("px"), F.col("p.y").alias("py"), "srs", "distance"
    ).where(F.col("px").isNotNull() & F.col("py").isNotNull())


def opened_nodes(cleaned: DataFrame, nodes: DataFrame) -> DataFrame:
    """(req_id, id_nodo, tipo_nodo, id_elemento, x, y): nodes whose element id is in the exclude list.

    Matching is on the number alone, whatever layer typed the node.
    """
    ex = cleaned.select("req_id", F.explode("exclude").alias("id_elemento")).where(
        F.col("id_elemento").isNotNull()
    ).distinct()
    return ex.join(nodes.where(F.col("id_elemento").isNotNull()), "id_elemento").select(
        "req_id", "id_nodo", "tipo_nodo", "id_elemento", "x", "y"
    )


@dataclass
class Answers:
    """Everything derived from one batch of requests against one network; each table is stored when it is first used."""

    cleaned: DataFrame  # all distinct requests with status
    zones: Zones

    @property
    def network(self) -> Network:
        return self.zones.network

    @cached_property
    def hits(self) -> DataFrame:
        """req_id, id_arco, id_elemento, piece, dist"""
        return materialize(nearest_arcs(self.cleaned.where(F.col("status") == "ok"), self.network), "hits")

    @cached_property
    def opened(self) -> DataFrame:
        """req_id, id_nodo, ... (exclude matches, all types)"""
        return materialize(opened_nodes(self.cleaned, self.network.nodes), "opened")

    @cached_property
    def added(self) -> DataFrame:
        """req_id, id_nodo, x, y (include nodes, all types)"""
        near = nearest_nodes(barrier_points(self.cleaned), self.network.nodes)
        return materialize(near.select("req_id", "id_nodo", "x", "y").distinct(), "added")

    @cached_property
    def flips(self) -> DataFrame:
        """req_id, id_nodo, kind: see ``barrier_flips``"""
        return materialize(barrier_flips(self.opened, self.added, self.network.nodes), "flips")

    @cached_property
    def alike(self) -> DataFrame:
        """req_id, first: see ``answered_alike``"""
        return materialize(answered_alike(self.cleaned, self.hits, self.flips, self.zones), "alike")

    @cached_property
    def distinct(self) -> Answers:
        """Each different answer once, as that of the first request which gets it; ``repeat`` gives it to the others.

        A zone that thousands of requests hit is traced, joined and summed up once.
        """
        first = self.alike.where("req_id = first").select("req_id")
        once = Answers(self.cleaned.join(first, "req_id", "left_semi"), self.zones)
        once.hits = self.hits.join(first, "req_id", "left_semi")
        once.opened, once.added, once.flips = self.opened, self.added, self.flips
        once.trace = materialize(trace_requests(once.hits, self.flips, self.zones), "trace")
        return once

    def repeat(self, rows: DataFrame, *spread_by: str) -> DataFrame:
        """What was worked out of ``distinct``, for every request; see ``repeat_rows``."""
        return repeat_rows(rows, self.alike, *spread_by)

    @cached_property
    def trace(self) -> DataFrame:
        """req_id, id_arco, id_elemento, piece, da_nodo, a_nodo, da_tipo, a_tipo, da_open, a_open"""
        return self.repeat(self.distinct.trace, "id_arco")

    @cached_property
    def seeds(self) -> DataFrame:
        """req_id, id_arco, id_elemento, piece, seed_class, start_arco"""
        inner = self.repeat(smallest_open_arcs(self.distinct.trace))
        return materialize(classify_seeds(inner, self.hits, self.flips, self.network), "seeds")

    def classed_trace(self) -> DataFrame:
        """The trace as it is stored, with the seed class of its request on each row."""
        classes = self.alike.join(self.seeds.select("req_id", "seed_class"), "req_id")
        return repeat_rows(self.distinct.trace, classes, "id_arco").select(
            "req_id", "id_elemento", "piece", "da_tipo", "a_tipo", "seed_class"
        )


def answered_alike(cleaned: DataFrame, hits: DataFrame, flips: DataFrame, z: Zones) -> DataFrame:
    """For each request with a hit, the ``first`` (smallest) request that gets the same answer in the same coordinates.

    Requests that change no barrier and hit the same zone are answered alike.
    """
    plain = hits.select("req_id", "id_arco").join(flips.select("req_id").distinct(), "req_id", "left_anti")
    plain = plain.join(z.arc_zone.where(F.col("zone").isNotNull()), "id_arco").join(cleaned.select("req_id", "srs"), "req_id")
    firsts = plain.groupBy("zone", "srs").agg(F.min("req_id").alias("first"))
    shared = plain.join(firsts, ["zone", "srs"]).select("req_id", "first")
    return hits.select("req_id").join(shared, "req_id", "left").select("req_id", F.coalesce("first", "req_id").alias("first"))


def repeat_rows(rows: DataFrame, alike: DataFrame, *spread_by: str) -> DataFrame:
    """``rows`` of first requests, for every ``req_id`` in ``alike`` with that ``first``, and what else ``alike`` holds.

    The rows are complete before they are repeated, so the long result is never
    shuffled.  Where an answer has many rows, ``spread_by`` names columns that
    tell them apart, to share it out among tasks.
    """
    once = rows.withColumnRenamed("req_id", "first")
    out = salted_join(once, alike, ["first"], [*spread_by]) if spread_by else once.join(alike.hint("merge"), "first")
    return out.select(*rows.columns, *(c for c in alike.columns if c not in ("req_id", "first")))


def barrier_flips(opened: DataFrame, added: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes whose open state a request changes: opened valves and added barriers on open types."""
    x = opened.where(~is_open_type(F.col("tipo_nodo"))).select("req_id", "id_nodo", F.lit("x").alias("kind"))
    i = (
        added.join(nodes.select("id_nodo", "tipo_nodo"), "id_nodo")
        .where(is_open_type(F.col("tipo_nodo")))
        .select("req_id", "id_nodo", F.lit("i").alias("kind"))
    )
    return x.unionByName(i).distinct()


def _with_open_flags(rows: DataFrame, flips: DataFrame) -> DataFrame:
    """Add da_open / a_open under each request's rule to (req_id, da_nodo, a_nodo, da_tipo, a_tipo) rows."""
    f = flips.select("req_id", "id_nodo").distinct().withColumn("flip", F.lit(True))
    fd = f.select("req_id", F.col("id_nodo").alias("da_nodo"), F.col("flip").alias("da_flip"))
    fa = f.select("req_id", F.col("id_nodo").alias("a_nodo"), F.col("flip").alias("a_flip"))
    out = rows.join(fd, ["req_id", "da_nodo"], "left").join(fa, ["req_id", "a_nodo"], "left")
    da_open = is_open_type(F.col("da_tipo")) != F.coalesce(F.col("da_flip"), F.lit(False))
    a_open = is_open_type(F.col("a_tipo")) != F.coalesce(F.col("a_flip"), F.lit(False))
    return out.withColumn("da_open", da_open).withColumn("a_open", a_open).drop("da_flip", "a_flip")


ARC = ["id_arco", "id_elemento", "piece", "da_nodo", "a_nodo", "da_tipo", "a_tipo"]


def trace_requests(hits: DataFrame, flips: DataFrame, z: Zones) -> DataFrame:
    """Every arc cut off, for every request with a hit, and whether its ends are open."""
    net = z.network
    arcs = net.arcs.select(*ARC)
    changed = flips.select("req_id").distinct()
    hit = hits.select("req_id", "id_arco")

    # Requests that change nothing: the stored zone of the hit arc.  Its arcs are complete
    # before they are repeated for each request, so that the long result is never shuffled.
    plain = hit.join(changed, "req_id", "left_anti").join(z.arc_zone, "id_arco")
    plain_zone = plain.where(F.col("zone").isNotNull()).select("req_id", "zone")
    plain_rows = salted_join(arcs.join(z.arc_zone, "id_arco"), plain_zone, ["zone"], ["id_arco"]).drop("zone")
    alone = plain.where(F.col("zone").isNull()).select("req_id", "id_arco").join(arcs, "id_arco")
    plain_rows = plain_rows.unionByName(alone).withColumns({"da_open": is_open_type(F.col("da_tipo")), "a_open": is_open_type(F.col("a_tipo"))})

    # Requests that open valves or add barriers.
    mod_hit = hit.join(changed, "req_id", "left_semi")
    opened = flips.where(F.col("kind") == "x").select("req_id", F.col("id_nodo").alias("n"))
    he = net.half_edges()
    nz = z.node_zone

    # Zone graph: opened nodes linked to the zones (or opened nodes) across their arcs.
    e = opened.join(he.withColumnRenamed("node", "n"), "n")
    e = e.join(opened.withColumnRenamed("n", "other").withColumn("other_opened", F.lit(True)), ["req_id", "other"], "left")
    e = e.join(nz.select(F.col("id_nodo").alias("other"), F.col("zone").alias("other_zone")), "other", "left")
    target = F.when(F.col("other_opened"), F.col("other")).otherwise(F.col("other_zone"))
    zone_edges = e.select("req_id", F.col("n").alias("src"), target.alias("dst")).where(F.col("dst").isNotNull())

    ends = mod_hit.join(arcs, "id_arco").select("req_id", F.explode(F.array("da_nodo", "a_nodo")).alias("e"))
    ends = ends.join(opened.withColumnRenamed("n", "e").withColumn("e_opened", F.lit(True)), ["req_id", "e"], "left")
    ends = ends.join(nz.select(F.col("id_nodo").alias("e"), F.col("zone").alias("e_zone")), "e", "left")
    seeds = ends.select(
        "req_id", F.when(F.col("e_opened"), F.col("e")).otherwise(F.col("e_zone")).alias("v")
    ).where(F.col("v").isNotNull()).distinct()
    verts = seeds.unionByName(opened.select("req_id", F.col("n").alias("v"))).distinct()
    cc = connected_components(zone_edges, verts, groups=["req_id"])
    seed_labels = seeds.join(cc, ["req_id", "v"]).select("req_id", "label").distinct()
    region = cc.join(seed_labels, ["req_id", "label"]).select("req_id", "v")
    by_zone = salted_join(z.arc_zone.withColumnRenamed("zone", "v"), region, ["v"], ["id_arco"]).select("req_id", "id_arco")
    by_node = region.join(he.withColumnRenamed("node", "v"), "v").select("req_id", "id_arco")
    region_arcs = by_zone.unionByName(by_node).unionByName(mod_hit).distinct()

    # Added barriers can split the region: node-level components inside it.
    with_i = flips.where(F.col("kind") == "i").select("req_id").distinct()
    only_x = region_arcs.join(with_i, "req_id", "left_anti")
    ra = region_arcs.join(with_i, "req_id", "left_semi").join(arcs, "id_arco")
    ra = _with_open_flags(ra, flips)
    node_edges = ra.where("da_open and a_open").select("req_id", F.col("da_nodo").alias("src"), F.col("a_nodo").alias("dst"))
    open_verts = ra.select("req_id", F.explode(
        F.array(
            F.when(F.col("da_open"), F.col("da_nodo")),
            F.when(F.col("a_open"), F.col("a_nodo")),
        )
    ).alias("v")).where(F.col("v").isNotNull()).distinct()
    cc2 = connected_components(node_edges, open_verts, groups=["req_id"])
    hit_i = mod_hit.join(with_i, "req_id", "left_semi").join(arcs, "id_arco")
    hit_i = _with_open_flags(hit_i, flips)
    hit_open_ends = hit_i.select("req_id", F.explode(
        F.array(F.when(F.col("da_open"), F.col("da_nodo")), F.when(F.col("a_open"), F.col("a_nodo")))
    ).alias("v")).where(F.col("v").isNotNull())
    keep = hit_open_ends.join(cc2, ["req_id", "v"]).select("req_id", "label").distinct()
    lab = cc2.join(keep, ["req_id", "label"]).select("req_id", F.col("v").alias("node"))
    touch = ra.select("req_id", "id_arco", F.explode(F.array("da_nodo", "a_nodo")).alias("node"))
    split_rows = touch.join(lab, ["req_id", "node"], "left_semi").select("req_id", "id_arco")
    split_rows = split_rows.unionByName(hit_i.select("req_id", "id_arco"))

    changed_rows = only_x.unionByName(split_rows).distinct().join(arcs, "id_arco")
    return plain_rows.unionByName(_with_open_flags(changed_rows, flips))


def smallest_open_arcs(rows: DataFrame) -> DataFrame:
    """``req_id, arc``: the smallest (id_elemento, piece) with both ends open, and its id_arco."""
    arc = F.struct("id_elemento", "piece", "id_arco")
    return rows.where("da_open and a_open").groupBy("req_id").agg(F.min(arc).alias("arc"))


def classify_seeds(inner: DataFrame, hits: DataFrame, flips: DataFrame, net: Network) -> DataFrame:
    """seed_class of every hit and the arc a hop count starts from; ``inner`` comes from ``smallest_open_arcs``.

    open: both ends of the hit arc open; terminal: one end open and its
    component holds an arc with both ends open; isolated: otherwise.  The start
    arc of a terminal hit is the smallest (id_elemento, piece) among arcs with
    both ends open at the hit's open end, or else in its component.
    """
    arcs = net.arcs.select(*ARC)
    hit_rows = _with_open_flags(hits.select("req_id", "id_arco").join(arcs, "id_arco"), flips).select(
        "req_id", F.col("id_arco").alias("hit_arco"), F.col("id_elemento").alias("hit_elemento"), F.col("piece").alias("hit_piece"),
        F.col("da_nodo").alias("h_da"), F.col("a_nodo").alias("h_a"),
        F.col("da_open").alias("h_da_open"), F.col("a_open").alias("h_a_open"),
    )
    closed = F.col("h_da") == F.col("h_a")
    n_open = F.when(closed, F.when(F.col("h_da_open"), 2).otherwise(0)).otherwise(
        F.col("h_da_open").cast("int") + F.col("h_a_open").cast("int")
    )
    hit_rows = hit_rows.withColumn("n_open", n_open).withColumn(
        "open_end", F.when(F.col("h_da_open"), F.col("h_da")).otherwise(F.col("h_a"))
    )
    # all arcs at the open end are in the trace, so the network tells them sooner
    ends = arcs.select(F.explode(F.array_distinct(F.array("da_nodo", "a_nodo"))).alias("open_end"), *ARC)
    beside = _with_open_flags(hit_rows.where("n_open = 1").select("req_id", "open_end").join(ends, "open_end"), flips)
    at_end = smallest_open_arcs(beside).withColumnRenamed("arc", "at_end")
    out = hit_rows.join(inner.withColumnRenamed("arc", "anywhere"), "req_id", "left").join(at_end, "req_id", "left")
    seed_class = (
        F.when(F.col("n_open") == 2, "open")
        .when((F.col("n_open") == 1) & F.col("anywhere").isNotNull(), "terminal")
        .otherwise("isolated")
    )
    start = F.when(seed_class == "terminal", F.coalesce(F.col("at_end.id_arco"), F.col("anywhere.id_arco"))).otherwise(
        F.col("hit_arco")
    )
    return out.select(
        "req_id",
        F.col("hit_arco").alias("id_arco"),
        F.col("hit_elemento").alias("id_elemento"),
        F.col("hit_piece").alias("piece"),
        seed_class.alias("seed_class"),
        start.alias("start_arco"),
    )


def answer_requests(requests: DataFrame, z: Zones) -> Answers:
    """Clean a batch of requests; what they hit and cut off is worked out when it is used."""
    return Answers(materialize(clean_requests(requests), "requests"), z)


_ANSWERS: dict[tuple, Answers] = {}


def answers_for(spark: SparkSession, base: str) -> Answers:
    key = (spark.sparkContext.applicationId, base, folder_state(spark, base))
    if key not in _ANSWERS:
        t = load_tables(spark, base)
        _ANSWERS[key] = answer_requests(t.failure_requests, zones_for(spark, base))
    return _ANSWERS[key]
