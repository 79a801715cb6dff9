"""Query functions over a data folder: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding the input tables as ``<name>.parquet``.  The
network, its zones and the answers to the logged failure requests are built
once per session and folder and reused by every query that needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatnet import registry as R
from heatnet.functions.reproject import from_network
from heatnet.plans import audit, features, map_answer, network, reports, supply, trace, zones
from heatnet.plans.failure import Answers, answers_for, barrier_points, nearest_nodes, request_status
from heatnet.sources.layers import load_tables

REPROJECT_TARGETS = ("EPSG:25832", "EPSG:4326", "EPSG:3857", "EPSG:900913")


def _t(spark: SparkSession, base: str):
    return load_tables(spark, base)


def _net(spark: SparkSession, base: str) -> network.Network:
    return network.network_for(spark, base)


def _z(spark: SparkSession, base: str) -> zones.Zones:
    return zones.zones_for(spark, base)


def _a(spark: SparkSession, base: str) -> Answers:
    return answers_for(spark, base)


def _sections(spark, base):
    return network.traced_sections(_t(spark, base).pipe_sections)


def _pairs(spark, base):
    t = _t(spark, base)
    s = network.traced_sections(t.pipe_sections)
    return network.section_break_pairs(s, network.break_points(s, t.isolation_devices))


# Network build ---------------------------------------------------------------

def scan_sections(spark: SparkSession, base: str) -> DataFrame:
    """Traced pipes (role 1 or 3) with at least two vertices, their vertex count and length."""
    return _sections(spark, base)


def scan_devices(spark: SparkSession, base: str) -> DataFrame:
    """In-service devices of the typed layers with node type and precedence."""
    return network.device_points(_t(spark, base))


def arc_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """First and last vertex of every traced pipe."""
    return network.section_endpoints(_sections(spark, base))


def break_points(spark: SparkSession, base: str) -> DataFrame:
    """Distinct candidate split points: traced pipe ends, in-service vents and drains."""
    t = _t(spark, base)
    return network.break_points(_sections(spark, base), t.isolation_devices)


def join_section_break(spark: SparkSession, base: str) -> DataFrame:
    """Pipe / break-point pairs within 1 cm of the pipe, away from its ends."""
    return _pairs(spark, base).select("fid", "x", "y", "distance", "on_line")


def unsplit_sections(spark: SparkSession, base: str) -> DataFrame:
    """Traced pipes that no break point touches."""
    return network.unsplit_sections(_sections(spark, base), _pairs(spark, base))


def split_sections(spark: SparkSession, base: str) -> DataFrame:
    """Traced pipes cut at their on-line break points."""
    return network.split_sections(_sections(spark, base), _pairs(spark, base))


def network_arcs(spark: SparkSession, base: str) -> DataFrame:
    """Routable arcs with from/to nodes and node types."""
    return _net(spark, base).arcs


def build_nodes(spark: SparkSession, base: str) -> DataFrame:
    """One node per distinct arc end, with entering and leaving arc ids."""
    return _net(spark, base).nodes.select("id_nodo", "x", "y", "degree", "arco_entrante", "arco_uscente")


def classify_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Node types from the highest-precedence in-service device within 1 cm."""
    return _net(spark, base).nodes.select("x", "y", "tipo_nodo", "id_elemento", "layer", "n_matches")


def pred_barrier(spark: SparkSession, base: str) -> DataFrame:
    """Default barrier flag of every node."""
    return zones.node_barriers(_net(spark, base).nodes)


def pred_terminal_arc(spark: SparkSession, base: str) -> DataFrame:
    """Arcs ending at a default barrier, with their number of open ends."""
    return zones.terminal_arcs(_net(spark, base).arcs)


def arc_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs of distinct arcs sharing a node."""
    return trace.arc_adjacency(_net(spark, base))


# Zones -----------------------------------------------------------------------

def isolation_zones(spark: SparkSession, base: str) -> DataFrame:
    """Zone label of every arc under default barriers."""
    return zones.isolation_zones(_z(spark, base))


def zone_valves(spark: SparkSession, base: str) -> DataFrame:
    """Typed nodes of each zone: boundary barriers and elements inside."""
    return zones.zone_valves(_z(spark, base))


def zone_boundary_valves(spark: SparkSession, base: str) -> DataFrame:
    """The devices to close for each zone, in order, with the ERP codes of their valves."""
    return zones.zone_boundary_valves(_z(spark, base), _t(spark, base))


def new_valve_sites(spark: SparkSession, base: str) -> DataFrame:
    """For each zone, where one new valve would shrink the largest outage most."""
    return zones.new_valve_sites(_z(spark, base))


def zone_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles and exact maximum of zone sizes."""
    return audit.zone_size_quantiles(_z(spark, base))


def zone_impact(spark: SparkSession, base: str) -> DataFrame:
    """Substations, customers, volume and closing valves of each zone."""
    return audit.zone_impact(_z(spark, base), _t(spark, base)).drop("zone")


def arc_failure_impact(spark: SparkSession, base: str) -> DataFrame:
    """What a break on each arc cuts off under default barriers."""
    return audit.arc_failure_impact(_z(spark, base))


def valve_criticality(spark: SparkSession, base: str) -> DataFrame:
    """Zone and mesh valves ranked by the customers their zones hold."""
    return audit.valve_criticality(_z(spark, base), _t(spark, base))


# Requests and traces -----------------------------------------------------------

def request_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """One row per request id with normalised srs, status and rejection reason."""
    return request_status(_t(spark, base).failure_requests)


def nearest_arc(spark: SparkSession, base: str) -> DataFrame:
    """The arc each accepted request hits."""
    return _a(spark, base).hits.select("req_id", "id_elemento", "piece", "dist")


def nearest_node(spark: SparkSession, base: str) -> DataFrame:
    """Nearest node to every barrier point of every request."""
    a = _a(spark, base)
    return nearest_nodes(barrier_points(a.cleaned), a.network.nodes).select("req_id", "k", "x", "y", "dist")


def exclude_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Per request, the nodes treated as open: valves the operator opened plus every vent and drain.

    Vents and drains are open for every request, so that part is the product
    of the request ids with the vent and drain nodes; the trace itself never
    builds it and reads the open state from the node type instead.
    """
    a = _a(spark, base)
    cols = ["req_id", "x", "y", "tipo_nodo", "id_elemento"]
    # a request opens a node once, so without vents and drains no row stands in both parts
    opened = a.opened.where(~F.col("tipo_nodo").isin(*R.VENT_DRAIN)).select(*cols)
    vents = a.network.nodes.where(F.col("tipo_nodo").isin(*R.VENT_DRAIN)).select("x", "y", "tipo_nodo", "id_elemento")
    always = vents.crossJoin(a.cleaned.select("req_id")).select(*cols)
    return opened.unionByName(always)


def include_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Per request, the nodes the operator adds as barriers."""
    return _a(spark, base).added.select("req_id", "x", "y").distinct()


def failure_trace(spark: SparkSession, base: str) -> DataFrame:
    """All arcs cut off by each request's break."""
    return _a(spark, base).trace.select("req_id", "id_elemento", "piece", "da_tipo", "a_tipo")


def trace_seed(spark: SparkSession, base: str) -> DataFrame:
    """Class of each hit arc as start of its trace: open, terminal or isolated."""
    return _a(spark, base).seeds.select("req_id", "id_elemento", "piece", "seed_class")


def trace_isolated_pair(spark: SparkSession, base: str) -> DataFrame:
    """Trace rows of requests whose hit arc is an isolated start."""
    a = _a(spark, base)
    iso = a.seeds.where(F.col("seed_class") == "isolated").select("req_id")
    return a.trace.join(iso, "req_id", "left_semi").select("req_id", "id_elemento", "piece", "da_tipo", "a_tipo")


def trace_depth(spark: SparkSession, base: str) -> DataFrame:
    """Hop count of every traced arc from its request's start arc."""
    return trace.trace_depth(_a(spark, base))


def trace_limit(spark: SparkSession, base: str, max_arcs: int = 1000) -> DataFrame:
    """Trace capped at ``max_arcs`` arcs per request, nearest first."""
    return trace.trace_limit(_a(spark, base), max_arcs)


def trace_open_valve(spark: SparkSession, base: str) -> DataFrame:
    """Trace rows of requests that open valves."""
    a = _a(spark, base)
    reqs = a.cleaned.where(F.size("exclude") > 0).select("req_id")
    return a.trace.join(reqs, "req_id", "left_semi").select("req_id", "id_elemento", "piece", "da_tipo", "a_tipo")


def trace_added_barrier(spark: SparkSession, base: str) -> DataFrame:
    """Trace rows of requests that add barriers, with the added barrier at the arc's end."""
    a = _a(spark, base)
    reqs = a.cleaned.where(F.size("barriers") > 0).select("req_id")
    rows = a.trace.join(reqs, "req_id", "left_semi")
    added = a.added.join(a.network.nodes.select("id_nodo", "tipo_nodo"), "id_nodo").where(
        F.col("tipo_nodo").isin(*R.OPEN_TYPES)
    ).select("req_id", "id_nodo", F.struct("x", "y").alias("b"))
    ends = rows.select("req_id", "id_arco", F.explode(F.array("da_nodo", "a_nodo")).alias("id_nodo")).join(added, ["req_id", "id_nodo"])
    best = ends.groupBy("req_id", "id_arco").agg(F.min("b").alias("b"))
    return rows.join(best, ["req_id", "id_arco"], "left").select(
        "req_id", "id_elemento", "piece", "da_tipo", "a_tipo", F.col("b.x").alias("barrier_x"), F.col("b.y").alias("barrier_y")
    )


def directed_trace(spark: SparkSession, base: str, max_rows: int = 10000, force_open: tuple[int, ...] = ()) -> DataFrame:
    """Downstream search along drawing direction from every pipe piece a request hits; it passes the nodes ``force_open``."""
    a = _a(spark, base)
    starts = a.hits.select("id_elemento", "piece").distinct()
    opened = a.network.nodes.where(F.col("id_nodo").isin(*force_open)) if force_open else None
    return trace.directed_trace(a.network, starts, max_rows, opened)


def request_hotspots(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Pipes hit most often by failure requests."""
    return audit.request_hotspots(_a(spark, base), k)


def daily_substations_exposed_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct substations exposed per day by the requested failures."""
    return audit.daily_substations_exposed_approx(_a(spark, base))


def request_daily_load(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requests per day with late and rejected counts (batch form of the stream)."""
    from heatnet.plans.failure import clean_requests

    return audit.request_daily_load(clean_requests(_t(spark, base).failure_requests))


# Features --------------------------------------------------------------------

def elements_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Per request, traced element ids grouped by element type."""
    a = _a(spark, base)
    return a.repeat(features.elements_by_type(a.distinct), "type")


def pipe_features(spark: SparkSession, base: str) -> DataFrame:
    """Whole pipes reached by each request."""
    a = _a(spark, base)
    return a.repeat(features.pipe_features(a.distinct, _t(spark, base)), "fid")


def valve_features(spark: SparkSession, base: str) -> DataFrame:
    """Traced valves with their ERP rows."""
    a = _a(spark, base)
    return a.repeat(features.valve_features(a.distinct, _t(spark, base)), "fid")


def chamber_valve_count(spark: SparkSession, base: str) -> DataFrame:
    """Chambers and wells in service with the number of ERP valve rows behind each."""
    return features.chamber_valve_count(_t(spark, base)).select("fid", "type", "codice_sap", "sap_indirizzo", "cont")


def units_per_sap(spark: SparkSession, base: str) -> DataFrame:
    """Substation rows behind each substation code."""
    return features.units_per_sap(_t(spark, base))


def substation_features(spark: SparkSession, base: str) -> DataFrame:
    """Traced customer substations with ERP attributes and unit counts."""
    a = _a(spark, base)
    return a.repeat(features.substation_features(a.distinct, _t(spark, base)), "fid")


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """All point features of every answer."""
    a = _a(spark, base)
    return a.repeat(features.feature_table(a.distinct, _t(spark, base)), "feature_id")


def barrier_features(spark: SparkSession, base: str) -> DataFrame:
    """Operator-added barriers on plain nodes reached by each request."""
    a = _a(spark, base)
    return a.repeat(features.barrier_features(a.distinct))


def features_extent(spark: SparkSession, base: str) -> DataFrame:
    """Bounding box of each answer's pipes in the request's srs."""
    a = _a(spark, base)
    return a.repeat(features.features_extent(a.distinct, _t(spark, base)))


def geojson_features(spark: SparkSession, base: str) -> DataFrame:
    """One GeoJSON answer document per request."""
    a = _a(spark, base)
    return a.repeat(map_answer.documents(a.distinct, _t(spark, base)))


def reproject(spark: SparkSession, base: str) -> DataFrame:
    """Traced pipes converted to every coordinate system a request may ask for."""
    s = _sections(spark, base).select("fid", "pts")
    out = None
    for code in REPROJECT_TARGETS:
        part = s.select(F.lit(code).alias("srs"), "fid", F.transform("pts", lambda p: from_network(p["x"], p["y"], code)).alias("pts"))
        out = part if out is None else out.unionByName(part)
    return out


def stuck_valve_impact(spark: SparkSession, base: str) -> DataFrame:
    """For each valve: what a break beside it cuts off when it fails to close."""
    return audit.stuck_valve_impact(_z(spark, base))


def attribute_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per element type and attribute of the map: how many elements have a value."""
    return audit.attribute_completeness(_t(spark, base))


# Supply ----------------------------------------------------------------------

def supply_distance(spark: SparkSession, base: str) -> DataFrame:
    """Pipe length from every customer substation to its nearest plant."""
    return supply.supply_distance(_net(spark, base))


def pipe_heat_load(spark: SparkSession, base: str) -> DataFrame:
    """Substations and contracted power supplied through every arc."""
    return supply.pipe_heat_load(_net(spark, base), _t(spark, base))


def zone_supply_loss(spark: SparkSession, base: str) -> DataFrame:
    """What lies outside each zone and loses every path to a plant while the zone is shut."""
    return supply.zone_supply_loss(_z(spark, base))


# Audits ----------------------------------------------------------------------

def network_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of data faults that change the network."""
    return audit.network_quality_audit(_t(spark, base), _net(spark, base))


def orphan_devices(spark: SparkSession, base: str) -> DataFrame:
    """In-service devices that match no node."""
    return audit.orphan_devices(_t(spark, base), _net(spark, base).nodes)


def end_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Node pairs that almost touch."""
    return audit.end_gaps(_net(spark, base).nodes)


def twin_pipes(spark: SparkSession, base: str) -> DataFrame:
    """Traced pipes drawn twice."""
    return audit.twin_pipes(_sections(spark, base))


def node_degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Nodes by type and degree."""
    return audit.node_degree_histogram(_net(spark, base).nodes)


def erp_match_audit(spark: SparkSession, base: str) -> DataFrame:
    """How asset codes match ERP rows exactly, after cleanup, or not at all."""
    return audit.erp_match_audit(_t(spark, base))


# Reports ---------------------------------------------------------------------

def parse_export_payload(spark: SparkSession, base: str) -> DataFrame:
    """Posted element lists, one row per listed element."""
    return reports.parse_export_payload(_t(spark, base).export_requests)


def report_substations(spark: SparkSession, base: str) -> DataFrame:
    """Substation report rows of every operation-3 export."""
    t = _t(spark, base)
    return reports.report_substations(t.export_requests, t)


def fill_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Sensitivity level of each substation report row."""
    t = _t(spark, base)
    return reports.fill_sensitivity(t.export_requests, t)


def report_volume(spark: SparkSession, base: str) -> DataFrame:
    """Listed substations and total heated volume of each substation report."""
    t = _t(spark, base)
    return reports.report_volume(t.export_requests, reports.substation_rows(t.export_requests, t))


def report_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Counts of substation report rows by user kind, supply kind and sensitivity."""
    t = _t(spark, base)
    return reports.report_histograms(reports.substation_rows(t.export_requests, t))


def report_components(spark: SparkSession, base: str) -> DataFrame:
    """Components to operate of every operation-2 export."""
    t = _t(spark, base)
    return reports.report_components(t.export_requests, t)


def report_classes(spark: SparkSession, base: str) -> DataFrame:
    """Asset class code of every in-service device a component report can list."""
    return reports.report_classes(_t(spark, base))


def export_raw(spark: SparkSession, base: str) -> DataFrame:
    """Raw dump lines of exports of the other operations."""
    return reports.export_raw(_t(spark, base).export_requests)
