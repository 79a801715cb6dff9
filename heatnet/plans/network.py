"""Build the routable network from the pipe and device layers.

Steps, each a DataFrame transformation:

1. traced pipes: pipe rows with role 1 or 3 and at least two vertices;
2. break points: distinct pipe ends plus in-service vents and drains;
3. pipe / break-point pairs within 1 cm, away from the pipe's own ends
   (grid-cell equi-join on exploded segments, exact distance after);
4. split: every pipe is cut at its on-line break points into pieces that
   start and end exactly at the cut coordinates, so node equality is exact;
5. nodes: one per distinct piece end coordinate, with the entering and
   leaving arc ids;
6. node types: the highest-precedence in-service device within 1 cm;
7. arcs: pieces with their from/to node ids and types.

The arc and node tables are written once to the shared checkpoint folder and
reused by every plan that needs the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatnet import registry as R
from heatnet.functions.geometry import (
    cumulative_lengths,
    first_vertex,
    last_vertex,
    line_length,
    no_negative_zero,
    point_segment_distance,
    segment_param,
)
from heatnet.operators.ids import ordered_ids
from heatnet.operators.spatial import TOLERANCE_CELL, explode_segments, points_within, with_cell
from heatnet.plans.store import materialize
from heatnet.session import folder_state
from heatnet.sources.layers import Tables, load_tables

# DuckDB statements over the input tables that state what the scans return;
# the tests compare the Spark plans with them.
TRACED_SECTIONS_SQL = """
SELECT fid, pts, len(pts)::INTEGER AS n_points,
       list_sum(list_transform(range(1, len(pts)), lambda i:
           sqrt(pow(pts[i + 1].x - pts[i].x, 2) + pow(pts[i + 1].y - pts[i].y, 2))))::DOUBLE AS length
FROM pipe_sections
WHERE id_tipo_verso IN (1, 3) AND len(pts) >= 2
"""

SECTION_ENDPOINTS_SQL = """
SELECT fid, pts[1].x AS start_x, pts[1].y AS start_y, pts[len(pts)].x AS end_x, pts[len(pts)].y AS end_y
FROM pipe_sections
WHERE id_tipo_verso IN (1, 3) AND len(pts) >= 2
"""

BREAK_POINTS_SQL = """
WITH traced AS (SELECT pts FROM pipe_sections WHERE id_tipo_verso IN (1, 3) AND len(pts) >= 2),
src AS (
    SELECT pts[1].x AS x, pts[1].y AS y FROM traced
    UNION ALL SELECT pts[len(pts)].x, pts[len(pts)].y FROM traced
    UNION ALL SELECT x, y FROM isolation_devices WHERE id_tipologia IN (4, 5) AND id_stato = 3
)
SELECT x + 0.0 AS x, y + 0.0 AS y, count(*) AS n_sources FROM src GROUP BY 1, 2
"""

# Device types with their precedence, as in the registry of element types.
DEVICE_POINTS_SQL = """
WITH types(tipo, precedence, layer, gtype_id, id_tipologia) AS (VALUES
    ('valvola zona', 0, 'isolation_devices', NULL, 1),
    ('valvola magliatura', 1, 'isolation_devices', NULL, 2),
    ('valvola sfiato', 2, 'isolation_devices', NULL, 4),
    ('valvola drenaggio', 3, 'isolation_devices', NULL, 5),
    ('camera valvola', 4, 'network_components', 10, 4),
    ('camera polivalente', 5, 'network_components', 10, 3),
    ('camera baricentro', 6, 'network_components', 10, 1),
    ('pozzetto valvola', 7, 'network_components', 20, 4),
    ('pozzetto baricentro', 8, 'network_components', 20, 3),
    ('pozzetto polivalente', 9, 'network_components', 20, 5),
    ('sottostazione utenza', 10, 'service_points', NULL, 4),
    ('stazione di pompaggio', 11, 'installations', 20, NULL),
    ('centrale', 12, 'installations', 10, NULL)
)
SELECT t.layer, d.fid, t.tipo, t.precedence, d.x, d.y
FROM isolation_devices d JOIN types t ON t.layer = 'isolation_devices' AND d.id_tipologia = t.id_tipologia
WHERE d.id_stato = 3
UNION ALL
SELECT t.layer, d.fid, t.tipo, t.precedence, d.x, d.y
FROM network_components d JOIN types t
  ON t.layer = 'network_components' AND d.gtype_id = t.gtype_id AND d.id_tipologia = t.id_tipologia
WHERE d.id_stato = 3
UNION ALL
SELECT t.layer, d.fid, t.tipo, t.precedence, d.x, d.y
FROM service_points d JOIN types t ON t.layer = 'service_points' AND d.id_tipologia = t.id_tipologia
WHERE d.id_stato = 3
UNION ALL
SELECT t.layer, d.fid, t.tipo, t.precedence, d.x, d.y
FROM installations d JOIN types t ON t.layer = 'installations' AND d.gtype_id = t.gtype_id
WHERE d.id_stato = 3
"""

# A break point closer than this to the line lies on it and splits it.
ON_LINE = 1e-9
# Vertices closer than this along the line to a cut belong to the cut.
ALONG_LINE = 1e-7


def traced_role(pipes: DataFrame) -> DataFrame:
    return pipes.where(F.col("id_tipo_verso").isin(1, 3))


def usable_pipes(pipes: DataFrame) -> DataFrame:
    """Traced pipes with a usable line, all columns."""
    return traced_role(pipes).where(F.coalesce(F.size("pts"), F.lit(0)) >= 2)


def traced_sections(pipes: DataFrame) -> DataFrame:
    """Traced pipes with a usable line: fid, pts, n_points, length."""
    return usable_pipes(pipes).select(
        "fid",
        "pts",
        F.size("pts").alias("n_points"),
        line_length("pts").alias("length"),
    )


def unusable_sections(pipes: DataFrame) -> DataFrame:
    """Traced-role pipes set aside because their line is NULL or has < 2 vertices."""
    bad = traced_role(pipes).where(F.coalesce(F.size("pts"), F.lit(0)) < 2)
    return bad.select(
        "fid",
        F.when(F.col("pts").isNull(), F.lit("null line"))
        .otherwise(F.concat(F.lit("vertices: "), F.size("pts").cast("string")))
        .alias("reason"),
    )


def section_endpoints(sections: DataFrame) -> DataFrame:
    return sections.select(
        "fid",
        first_vertex("pts")["x"].alias("start_x"),
        first_vertex("pts")["y"].alias("start_y"),
        last_vertex("pts")["x"].alias("end_x"),
        last_vertex("pts")["y"].alias("end_y"),
    )


def type_condition(d: R.DeviceType) -> Column:
    cond = F.lit(True)
    if d.gtype_id is not None:
        cond = cond & (F.col("gtype_id") == d.gtype_id)
    if d.id_tipologia is not None:
        cond = cond & (F.col("id_tipologia") == d.id_tipologia)
    return cond


def typed_layer(layer: DataFrame, name: str, types: tuple[R.DeviceType, ...] = R.DEVICE_TYPES) -> DataFrame:
    """In-service rows of one device layer that belong to a typed kind, with tipo and precedence.

    The layer is scanned once: a CASE over the kinds of that layer names the
    type (each (gtype_id, id_tipologia) pair is at most one kind), and the OR
    of the kind conditions is pushed into the Parquet scan.
    """
    kinds = [(prec, d) for prec, d in enumerate(types) if d.layer == name]
    tipo = precedence = None
    any_kind = F.lit(False)
    for prec, d in kinds:
        cond = type_condition(d)
        tipo = F.when(cond, F.lit(d.tipo)) if tipo is None else tipo.when(cond, F.lit(d.tipo))
        precedence = F.when(cond, F.lit(prec)) if precedence is None else precedence.when(cond, F.lit(prec))
        any_kind = any_kind | cond
    return layer.where((F.col("id_stato") == 3) & any_kind).select(
        "*", tipo.alias("tipo"), precedence.alias("precedence")
    )


def device_points(t: Tables) -> DataFrame:
    """In-service devices of all typed layers: layer, fid, tipo, precedence, x, y."""
    out = None
    for name in dict.fromkeys(d.layer for d in R.DEVICE_TYPES):
        part = typed_layer(getattr(t, name), name).select(
            F.lit(name).alias("layer"), "fid", "tipo", "precedence", "x", "y"
        )
        out = part if out is None else out.unionByName(part)
    return out


def break_point_sources(sections: DataFrame, devices: DataFrame) -> DataFrame:
    """Every candidate split point with repetitions: pipe ends, vents, drains."""
    ends = sections.select(F.explode(F.array(first_vertex("pts"), last_vertex("pts"))).alias("p")).select(
        F.col("p.x").alias("x"), F.col("p.y").alias("y")
    )
    vents = devices.where(F.col("id_stato") == 3).where(F.col("id_tipologia").isin(4, 5)).select("x", "y")
    return ends.unionByName(vents)


def break_points(sections: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct split points (x, y) with the number of source points there."""
    src = break_point_sources(sections, devices).select(
        no_negative_zero(F.col("x")).alias("x"), no_negative_zero(F.col("y")).alias("y")
    )
    return src.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_sources"))


def section_break_pairs(sections: DataFrame, points: DataFrame, eps: float = R.TOLERANCE) -> DataFrame:
    """Pipe / break-point pairs within ``eps`` of the line, not at the pipe's ends.

    Returns fid, x, y, distance, on_line and, for the nearest segment, its
    1-based index ``seg`` and the projection parameter ``t``.
    """
    ends = section_endpoints(sections)
    seg = explode_segments(sections, "pts", ["fid"], eps, TOLERANCE_CELL)
    pts = with_cell(points.select("x", "y"), "x", "y", TOLERANCE_CELL)
    cand = seg.join(pts, ["cx", "cy"]).drop("cx", "cy")
    d = point_segment_distance(F.col("x"), F.col("y"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    t = segment_param(F.col("x"), F.col("y"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    near = cand.select("fid", "x", "y", "seg", d.alias("d"), t.alias("t")).where(F.col("d") <= eps)
    best = near.groupBy("fid", "x", "y").agg(
        F.min(F.struct("d", "seg", "t")).alias("b"),
    )
    pairs = best.join(ends, "fid").where(
        ~((F.col("x") == F.col("start_x")) & (F.col("y") == F.col("start_y")))
        & ~((F.col("x") == F.col("end_x")) & (F.col("y") == F.col("end_y")))
    )
    return pairs.select(
        "fid",
        "x",
        "y",
        F.col("b.d").alias("distance"),
        (F.col("b.d") <= ON_LINE).alias("on_line"),
        F.col("b.seg").alias("seg"),
        F.col("b.t").alias("t"),
    )


def split_sections(sections: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cut pipes at their on-line break points: fid, piece, pts, length."""
    cuts = pairs.where("on_line").select("fid", "x", "y", "seg", "t")
    cut_pipes = sections.join(cuts.select("fid").distinct(), "fid", "left_semi")
    geo = cut_pipes.select(
        "fid", "pts", F.size("pts").alias("n"), cumulative_lengths("pts").alias("cum"), "length"
    )
    c = cuts.join(geo, "fid")
    seg_len = F.element_at("cum", F.col("seg") + 1) - F.element_at("cum", F.col("seg"))
    c = c.withColumn("pos", F.element_at("cum", F.col("seg")) + F.col("t") * seg_len)
    w = Window.partitionBy("fid").orderBy("pos", "x", "y")
    here = F.struct(
        "pos", "x", "y", (F.col("pos") - ALONG_LINE).alias("before"), (F.col("pos") + ALONG_LINE).alias("after")
    )
    start = F.struct(
        F.lit(0.0).alias("pos"), first_vertex("pts")["x"].alias("x"), first_vertex("pts")["y"].alias("y"),
        F.lit(-1.0).alias("before"), F.lit(-1.0).alias("after"),
    )
    # a vertex repeated at the pipe's own ends lies between them, so the ends leave no margin
    end = F.struct(
        F.col("length").alias("pos"), last_vertex("pts")["x"].alias("x"), last_vertex("pts")["y"].alias("y"),
        (F.col("length") + 1).alias("before"), (F.col("length") + 1).alias("after"),
    )
    c = c.withColumn("prev", F.coalesce(F.lag(here).over(w), start)).withColumn(
        "is_last", F.lead("pos").over(w).isNull()
    )
    spans = F.when(
        F.col("is_last"),
        F.array(F.struct(F.col("prev").alias("a"), here.alias("b")), F.struct(here.alias("a"), end.alias("b"))),
    ).otherwise(F.array(F.struct(F.col("prev").alias("a"), here.alias("b"))))
    pieces = c.select("fid", "pts", "n", "cum", F.explode(spans).alias("s"))

    def inner(i):
        return F.struct(i.alias("i"), F.element_at("cum", i).alias("c"), F.element_at("pts", i).alias("p"))

    between = F.transform(
        F.filter(
            F.transform(F.sequence(F.lit(1), F.col("n")), inner),
            lambda v: (v["i"] > 1) & (v["i"] < F.col("n")) & (v["c"] > F.col("s.a.after")) & (v["c"] < F.col("s.b.before")),
        ),
        lambda v: v["p"],
    )
    piece_pts = F.concat(
        F.array(F.struct(F.col("s.a.x").alias("x"), F.col("s.a.y").alias("y"))),
        between,
        F.array(F.struct(F.col("s.b.x").alias("x"), F.col("s.b.y").alias("y"))),
    )
    cut = pieces.select("fid", F.col("s.a.pos").alias("start_pos"), piece_pts.alias("pts")).withColumn(
        "length", line_length("pts")
    ).where(F.col("length") > 0)
    wp = Window.partitionBy("fid").orderBy("start_pos")
    cut = cut.select("fid", F.row_number().over(wp).alias("piece"), "pts", "length")
    whole = sections.join(cuts.select("fid").distinct(), "fid", "left_anti").select(
        "fid", F.lit(1).alias("piece"), "pts", "length"
    )
    return cut.unionByName(whole)


def unsplit_sections(sections: DataFrame, pairs: DataFrame) -> DataFrame:
    """Traced pipes without any break point within 1 cm (near misses count)."""
    return sections.join(pairs.select("fid").distinct(), "fid", "left_anti").select("fid", "pts")


def half_edges(arcs: DataFrame) -> DataFrame:
    """Two rows per arc: its first vertex (leaving) and last vertex (entering)."""
    a = arcs.select(
        "id_arco",
        F.explode(
            F.array(
                F.struct(F.lit("uscente").alias("role"), first_vertex("pts").alias("p")),
                F.struct(F.lit("entrante").alias("role"), last_vertex("pts").alias("p")),
            )
        ).alias("e"),
    )
    return a.select(
        "id_arco",
        F.col("e.role").alias("role"),
        no_negative_zero(F.col("e.p.x")).alias("x"),
        no_negative_zero(F.col("e.p.y")).alias("y"),
    )


def build_nodes(arcs: DataFrame) -> DataFrame:
    """One node per distinct arc end: id_nodo, x, y, degree, arco_entrante, arco_uscente.

    Both arrays have one position per arc end at the node, in one shared
    order; the position holds the arc id in the array of its role and NULL in
    the other (``collect_list`` would drop the NULLs, so the roles are
    collected as structs and split afterwards).
    """
    he = half_edges(arcs)
    g = he.groupBy("x", "y").agg(
        F.count(F.lit(1)).cast("int").alias("degree"),
        F.sort_array(F.collect_list(F.struct("role", "id_arco"))).alias("ends"),
    )
    g = g.select(
        "x",
        "y",
        "degree",
        F.transform("ends", lambda e: F.when(e["role"] == "entrante", e["id_arco"])).alias("arco_entrante"),
        F.transform("ends", lambda e: F.when(e["role"] == "uscente", e["id_arco"])).alias("arco_uscente"),
    )
    return ordered_ids(g, ["x", "y"], "id_nodo").select(
        "id_nodo", "x", "y", "degree", "arco_entrante", "arco_uscente"
    )


def classify_nodes(nodes: DataFrame, devices: DataFrame, eps: float = R.TOLERANCE) -> DataFrame:
    """Type nodes by the highest-precedence device within ``eps``; ties to the smallest fid.

    Devices are first reduced per exact coordinate (best device and count), so
    a pile of devices stacked on one spot joins as one row.
    """
    best = struct_best()
    stacked = devices.groupBy(F.col("x").alias("rx"), F.col("y").alias("ry")).agg(
        F.max(best).alias("best"), F.count(F.lit(1)).alias("cnt")
    )
    pairs = points_within(nodes.select("id_nodo", "x", "y"), stacked, eps)
    per_node = pairs.groupBy("id_nodo").agg(F.max("best").alias("best"), F.sum("cnt").cast("int").alias("n_matches"))
    out = nodes.join(per_node, "id_nodo", "left")
    return out.select(
        *[c for c in nodes.columns],
        F.coalesce(F.col("best.tipo"), F.lit(R.PLAIN)).alias("tipo_nodo"),
        F.col("best.fid").alias("id_elemento"),
        F.col("best.layer").alias("layer"),
        F.coalesce(F.col("n_matches"), F.lit(0)).alias("n_matches"),
    )


def struct_best():
    return F.struct(
        F.col("precedence").alias("precedence"),
        (-F.col("fid")).alias("neg_fid"),
        F.col("fid").alias("fid"),
        F.col("tipo").alias("tipo"),
        F.col("layer").alias("layer"),
    )


def assign_arc_ids(pieces: DataFrame) -> DataFrame:
    return ordered_ids(pieces.withColumnRenamed("fid", "id_elemento"), ["id_elemento", "piece"], "id_arco")


def attach_nodes(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add from/to node ids, coordinates and types to arcs.

    Each node lists the arcs at it, so the arcs are joined by id and their long lines are shuffled once.
    """
    a = arcs.select(
        "id_arco",
        "id_elemento",
        "piece",
        "pts",
        no_negative_zero(first_vertex("pts")["x"]).alias("da_x"),
        no_negative_zero(first_vertex("pts")["y"]).alias("da_y"),
        no_negative_zero(last_vertex("pts")["x"]).alias("a_x"),
        no_negative_zero(last_vertex("pts")["y"]).alias("a_y"),
    )
    placed = nodes.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    n_from = placed.select(
        F.explode("arco_uscente").alias("id_arco"), F.col("id_nodo").alias("da_nodo"), F.col("tipo_nodo").alias("da_tipo")
    ).where(F.col("id_arco").isNotNull())
    n_to = placed.select(
        F.explode("arco_entrante").alias("id_arco"), F.col("id_nodo").alias("a_nodo"), F.col("tipo_nodo").alias("a_tipo")
    ).where(F.col("id_arco").isNotNull())
    return a.join(n_from.hint("merge"), "id_arco").join(n_to.hint("merge"), "id_arco").select(
        "id_arco", "id_elemento", "piece", "pts", "da_nodo", "a_nodo", "da_x", "da_y", "a_x", "a_y",
        "da_tipo", "a_tipo",
    )


@dataclass
class Network:
    """A built network: arcs and typed nodes, both materialised."""

    arcs: DataFrame
    nodes: DataFrame
    rejected: DataFrame

    def half_edges(self) -> DataFrame:
        """(id_arco, node, other) for both ends of every arc; a closed arc gives two rows."""
        a = self.arcs
        return a.select("id_arco", F.col("da_nodo").alias("node"), F.col("a_nodo").alias("other")).unionByName(
            a.select("id_arco", F.col("a_nodo").alias("node"), F.col("da_nodo").alias("other"))
        )


def build_network(t: Tables, materialise: bool = True) -> Network:
    """Whole graph build from the input tables."""
    sections = traced_sections(t.pipe_sections)
    devices = t.isolation_devices
    bp = break_points(sections, devices)
    pairs = section_break_pairs(sections, bp)
    if materialise:
        pairs = materialize(pairs, "pairs")
    pieces = split_sections(sections, pairs)
    arcs = assign_arc_ids(pieces)
    if materialise:
        arcs = materialize(arcs, "pieces")
    nodes = build_nodes(arcs)
    if materialise:
        nodes = materialize(nodes, "nodes-raw")
    typed = classify_nodes(nodes, device_points(t))
    if materialise:
        typed = materialize(typed, "nodes")
    full = attach_nodes(arcs, typed)
    if materialise:
        full = materialize(full, "arcs")
    return Network(full, typed, unusable_sections(t.pipe_sections))


_NETWORKS: dict[tuple, Network] = {}


def network_for(spark: SparkSession, base: str) -> Network:
    """The network of a data folder, built and stored once per session and reused until the folder's tables change."""
    key = (spark.sparkContext.applicationId, base, folder_state(spark, base))
    if key not in _NETWORKS:
        _NETWORKS[key] = build_network(load_tables(spark, base))
    return _NETWORKS[key]


def network_from_tables(spark: SparkSession, arcs_path: str, nodes_path: str) -> Network:
    """Open a stored network (written by the build job)."""
    arcs = spark.read.parquet(arcs_path)
    nodes = spark.read.parquet(nodes_path)
    empty = spark.createDataFrame([], "fid long, reason string")
    return Network(arcs, nodes, empty)
