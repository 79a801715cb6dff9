"""Isolation zones: what a failure anywhere in the network shuts, computed once.

Under the default rule (no valves opened by the operator, no barriers added)
a node is open when its type is plain, vent or drain, and a barrier otherwise.
Open nodes joined by arcs with both ends open form a zone; every arc with an
open end belongs to the zone of that end, and the trace of a failure on an arc
is exactly the arcs of its zone.  Labelling all zones with one connected
components job answers every default failure with a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatnet import registry as R
from heatnet.operators.components import connected_components
from heatnet.operators.cut_vertices import separated_parts
from heatnet.plans.network import Network, network_for
from heatnet.plans.store import materialize
from heatnet.session import folder_state
from heatnet.sources.layers import Tables


def is_open_type(tipo: Column) -> Column:
    return tipo.isin(*R.OPEN_TYPES)


def node_barriers(nodes: DataFrame) -> DataFrame:
    """Default barrier flag of every node: x, y, tipo_nodo, barrier."""
    return nodes.select("x", "y", "tipo_nodo", (~is_open_type(F.col("tipo_nodo"))).alias("barrier"))


def terminal_arcs(arcs: DataFrame) -> DataFrame:
    """Arcs flagged when an end is a default barrier, with the number of open ends."""
    da_open = is_open_type(F.col("da_tipo"))
    a_open = is_open_type(F.col("a_tipo"))
    closed = F.col("da_nodo") == F.col("a_nodo")
    open_ends = F.when(closed, F.when(da_open, 2).otherwise(0)).otherwise(
        da_open.cast("int") + a_open.cast("int")
    )
    return arcs.select(
        "id_elemento",
        "piece",
        F.when(~da_open | ~a_open, 1).otherwise(0).alias("terminal"),
        open_ends.cast("int").alias("open_ends"),
    )


def with_zone_figures(rows: DataFrame, per_zone: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the one row that ``per_zone`` has for their zone.

    There are almost as many zones as arcs, so they cross the shuffle once and are
    never repeated; Spark itself splits a zone that fills more than a partition.
    """
    return rows.join(per_zone.hint("merge"), "zone", how)


@dataclass
class Zones:
    """Zone label of every open node and every arc (NULL when both ends are barriers)."""

    node_zone: DataFrame  # id_nodo, zone
    arc_zone: DataFrame  # id_arco, zone
    network: Network

    def labelled_arcs(self) -> DataFrame:
        """Arcs with zone id, zone coordinates and zone size."""
        nodes = self.network.nodes.select(F.col("id_nodo").alias("zone"), F.col("x").alias("zone_x"), F.col("y").alias("zone_y"))
        sizes = self.arc_zone.where(F.col("zone").isNotNull()).groupBy("zone").agg(F.count(F.lit(1)).alias("zone_arcs"))
        per_zone = nodes.join(sizes, "zone")
        arcs = self.network.arcs.join(self.arc_zone, "id_arco")
        return with_zone_figures(arcs, per_zone, how="left")


def label_zones(net: Network, on_round=None, start=None, start_round: int = 0) -> tuple[DataFrame, DataFrame]:
    """Run connected components over open nodes; returns (node_zone, arc_zone) unmaterialised."""
    open_nodes = net.nodes.where(is_open_type(F.col("tipo_nodo"))).select(F.col("id_nodo").alias("v"))
    arcs = net.arcs
    open_edges = arcs.where(is_open_type(F.col("da_tipo")) & is_open_type(F.col("a_tipo"))).select(
        F.col("da_nodo").alias("src"), F.col("a_nodo").alias("dst")
    )
    labels = connected_components(
        open_edges, open_nodes, on_round=on_round, start=start, start_round=start_round
    ).select(F.col("v").alias("id_nodo"), F.col("label").alias("zone"))
    da = labels.select(F.col("id_nodo").alias("da_nodo"), F.col("zone").alias("da_zone"))
    a = labels.select(F.col("id_nodo").alias("a_nodo"), F.col("zone").alias("a_zone"))
    arc_zone = (
        arcs.select("id_arco", "da_nodo", "a_nodo")
        .join(da, "da_nodo", "left")
        .join(a, "a_nodo", "left")
        .select("id_arco", F.coalesce("da_zone", "a_zone").alias("zone"))
    )
    return labels, arc_zone


def compute_zones(net: Network) -> Zones:
    node_zone, arc_zone = label_zones(net)
    node_zone = materialize(node_zone, "node-zone")
    arc_zone = materialize(arc_zone, "arc-zone")
    return Zones(node_zone, arc_zone, net)


_ZONES: dict[tuple, Zones] = {}


def zones_for(spark: SparkSession, base: str) -> Zones:
    key = (spark.sparkContext.applicationId, base, folder_state(spark, base))
    if key not in _ZONES:
        _ZONES[key] = compute_zones(network_for(spark, base))
    return _ZONES[key]


def isolation_zones(z: Zones) -> DataFrame:
    """One row per arc: id_elemento, piece, zone_x, zone_y, zone_arcs (NULL zone for closed-in arcs)."""
    return z.labelled_arcs().select("id_elemento", "piece", "zone_x", "zone_y", "zone_arcs")


def zone_nodes(z: Zones) -> DataFrame:
    """Every (zone, node) with the node at an end of an arc of the zone, once."""
    arcs = z.network.arcs.join(z.arc_zone.where(F.col("zone").isNotNull()), "id_arco")
    ends = arcs.select("zone", F.explode(F.array("da_nodo", "a_nodo")).alias("id_nodo")).distinct()
    return ends.join(z.network.nodes, "id_nodo")


def zone_places(z: Zones) -> DataFrame:
    """``zone, zone_x, zone_y``: the node that names each zone."""
    nodes = z.network.nodes.select(F.col("id_nodo").alias("zone"), F.col("x").alias("zone_x"), F.col("y").alias("zone_y"))
    return nodes.join(z.arc_zone.select("zone").distinct(), "zone")


def zone_valves(z: Zones) -> DataFrame:
    """Typed nodes of each zone, with role boundary (barrier) or inside."""
    zn = zone_nodes(z).where(F.col("tipo_nodo") != R.PLAIN)
    return with_zone_figures(zn, zone_places(z)).select(
        "zone_x",
        "zone_y",
        "x",
        "y",
        "tipo_nodo",
        "id_elemento",
        F.when(is_open_type(F.col("tipo_nodo")), "inside").otherwise("boundary").alias("role"),
    )


def zone_boundary_valves(z: Zones, t: Tables) -> DataFrame:
    """The field crew's list for each zone: the devices to close, in order, with the ERP codes of their valves.

    Chambers and wells are listed too, as they hold valves.  A device has one
    row per distinct valve code of its ERP records, or one without a code.
    """
    tipo = F.col("tipo_nodo")
    closing = tipo.startswith("valvola") | tipo.startswith("camera") | tipo.startswith("pozzetto")
    listed = (
        zone_nodes(z).where(closing & ~is_open_type(tipo))
        .select("zone", "layer", F.col("id_elemento").alias("fid"), tipo.alias("tipo")).distinct()
    )
    devices = None
    for layer in ("isolation_devices", "network_components"):
        part = getattr(t, layer).where("id_stato = 3").select(F.lit(layer).alias("layer"), "fid", "x", "y", "codice_sap")
        devices = part if devices is None else devices.unionByName(part)
    codes = t.erp_valve_records.select(F.col("sap_id").alias("codice_sap"), "sap_id_valvola").distinct()
    rows = listed.join(devices.distinct(), ["layer", "fid"]).join(codes, "codice_sap", "left")
    rows = with_zone_figures(rows, zone_places(z))
    in_order = Window.partitionBy("zone").orderBy("x", "y", "layer", "fid", F.col("sap_id_valvola").asc_nulls_last())
    return rows.select(
        "zone_x", "zone_y", F.row_number().over(in_order).cast("long").alias("ord"),
        "layer", "fid", "tipo", "x", "y", "codice_sap", "sap_id_valvola",
    )


def new_valve_sites(z: Zones) -> DataFrame:
    """For each zone, the plain node where one more valve would shrink the largest outage most, if any does.

    A valve at a node leaves the parts that this node separates from the rest of its
    zone, and the rest.  Arcs are vertices too, so that each stays with the end it
    is still joined to.
    """
    zoned = z.network.arcs.join(z.arc_zone.where(F.col("zone").isNotNull()), "id_arco")
    arc = (F.col("id_arco") * 2 + 1).alias("dst")
    ends = zoned.select(F.explode(F.array_distinct(F.array("da_nodo", "a_nodo"))).alias("id_nodo"), arc)
    edges = ends.join(z.node_zone, "id_nodo").select((F.col("id_nodo") * 2).alias("src"), "dst")
    sizes = materialize(zoned.groupBy("zone").agg(F.count(F.lit(1)).alias("zone_arcs")), "zone-sizes")
    parts = separated_parts(edges, sizes.select((F.col("zone") * 2).alias("v")), zoned.select(arc.alias("v"), F.lit(1).cast("long").alias("arcs")), ["arcs"])
    cut = parts.where("v % 2 = 0").groupBy(F.expr("v div 2").alias("id_nodo")).agg(F.max("arcs").alias("most"), F.sum("arcs").alias("cut"))
    plain = z.network.nodes.where(F.col("tipo_nodo") == R.PLAIN).select("id_nodo", "x", "y")
    sites = cut.join(plain, "id_nodo").join(z.node_zone, "id_nodo").join(sizes, "zone")
    sites = sites.withColumn("worst_arcs", F.greatest("most", F.col("zone_arcs") - F.col("cut"))).where("worst_arcs < zone_arcs")
    best = sites.groupBy("zone").agg(F.min(F.struct("worst_arcs", "x", "y", "zone_arcs")).alias("best"))
    places = z.network.nodes.select(F.col("id_nodo").alias("zone"), F.col("x").alias("zone_x"), F.col("y").alias("zone_y"))
    return best.join(places, "zone").select("zone_x", "zone_y", "best.x", "best.y", "best.zone_arcs", "best.worst_arcs")
