"""Data-quality audits of the network and impact analytics of its zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatnet.functions.dates import utc_day

from heatnet import registry as R
from heatnet.operators.spatial import SEARCH_CELL, points_within
from heatnet.plans.failure import Answers
from heatnet.plans.network import (
    Network,
    break_points,
    device_points,
    section_break_pairs,
    traced_role,
    traced_sections,
    typed_layer,
    usable_pipes,
)
from heatnet.plans.zones import Zones, is_open_type, zone_nodes, with_zone_figures
from heatnet.sources.layers import Tables


def twin_pipes(sections: DataFrame) -> DataFrame:
    """Traced pipes whose vertex list equals another's, in the same or reversed order.

    The key is the smaller of the line and its reverse, so both drawings of
    a pipe group together; groups are aggregated map-side before the join
    back, so a large group costs no single task more than its rows.
    """
    s = sections.select("fid", "pts", F.least(F.col("pts"), F.reverse("pts")).alias("key"))
    s = s.withColumn("forward", F.col("pts") == F.col("key"))
    groups = s.groupBy("key").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct("fid", "forward")).alias("first"),
    ).where(F.col("group_size") > 1)
    j = s.join(groups, "key")
    palindrome = F.col("pts") == F.reverse("pts")
    return j.select(
        "fid",
        F.col("first.fid").alias("group_fid"),
        "group_size",
        ((F.col("forward") != F.col("first.forward")) & ~palindrome).alias("reversed"),
    )


def end_gaps(nodes: DataFrame, eps: float = R.TOLERANCE) -> DataFrame:
    """Pairs of distinct nodes closer than ``eps`` (ends drawn a few millimetres apart)."""
    left = nodes.select(F.col("x").alias("x1"), F.col("y").alias("y1"), F.col("degree").alias("degree1"))
    right = nodes.select(F.col("x").alias("x2"), F.col("y").alias("y2"), F.col("degree").alias("degree2"))
    p = points_within(left, right, eps, "x1", "y1", "x2", "y2")
    first = (F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") < F.col("y2")))
    return p.where((F.col("d") > 0) & first).select("x1", "y1", "x2", "y2", F.col("d").alias("gap"), "degree1", "degree2")


def device_node_matches(t: Tables, nodes: DataFrame, eps: float = R.TOLERANCE) -> DataFrame:
    """Per in-service typed device: the number of nodes within ``eps``."""
    dev = device_points(t).select("layer", "fid", "tipo", F.col("x").alias("rx"), F.col("y").alias("ry"))
    pairs = points_within(nodes.select("id_nodo", "x", "y"), dev, eps)
    counts = pairs.groupBy("layer", "fid").agg(F.count(F.lit(1)).alias("n_nodes"))
    return dev.join(counts, ["layer", "fid"], "left").select(
        "layer", "fid", "tipo", F.col("rx").alias("x"), F.col("ry").alias("y"), F.coalesce("n_nodes", F.lit(0)).alias("n_nodes")
    )


def orphan_devices(t: Tables, nodes: DataFrame, search: float = 50.0) -> DataFrame:
    """In-service devices with no node within 1 cm, with the distance to the nearest node (within 50 m)."""
    orphans = device_node_matches(t, nodes).where(F.col("n_nodes") == 0).drop("n_nodes")
    near = points_within(
        nodes.select(F.col("x").alias("nx"), F.col("y").alias("ny")),
        orphans.select("layer", "fid", F.col("x").alias("rx"), F.col("y").alias("ry")),
        search, "nx", "ny", "rx", "ry", size=SEARCH_CELL * 4,
    )
    nearest = near.groupBy("layer", "fid").agg(F.min("d").alias("nearest"))
    return orphans.join(nearest, ["layer", "fid"], "left").select("layer", "fid", "tipo", "x", "y", "nearest")


def network_quality_audit(t: Tables, net: Network) -> DataFrame:
    """Counts of the data faults that change the network."""
    pipes = t.pipe_sections
    unusable = traced_role(pipes).where(F.coalesce(F.size("pts"), F.lit(0)) < 2).agg(F.count(F.lit(1)).alias("cnt"))
    sections = traced_sections(pipes)
    repeated = sections.where(
        F.exists(
            F.sequence(F.lit(1), F.col("n_points") - 1),
            lambda i: F.element_at("pts", i) == F.element_at("pts", i + 1),
        )
    ).agg(F.count(F.lit(1)).alias("cnt"))
    pairs = section_break_pairs(sections, break_points(sections, t.isolation_devices))
    near_miss = pairs.where(~F.col("on_line")).agg(F.count(F.lit(1)).alias("cnt"))
    gaps = end_gaps(net.nodes).agg(F.count(F.lit(1)).alias("cnt"))
    twins = twin_pipes(sections).agg(F.count(F.lit(1)).alias("cnt"))
    matches = device_node_matches(t, net.nodes)
    orphan = matches.where(F.col("n_nodes") == 0).agg(F.count(F.lit(1)).alias("cnt"))
    two = matches.where(F.col("n_nodes") >= 2).agg(F.count(F.lit(1)).alias("cnt"))
    parts = [
        ("unusable_line", unusable), ("repeated_vertex", repeated), ("near_miss", near_miss), ("end_gap", gaps),
        ("twin_pipe", twins), ("orphan_device", orphan), ("two_node_device", two),
    ]
    out = None
    for name, df in parts:
        d = df.select(F.lit(name).alias("fault"), F.col("cnt").cast("long").alias("cnt"))
        out = d if out is None else out.unionByName(d)
    return out


def node_degree_histogram(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("tipo_nodo", "degree").agg(F.count(F.lit(1)).alias("nodes"))


ERP_MATCH_AUDIT_SQL = """
WITH dev AS (
    SELECT 'isolation_devices' AS layer, codice_sap, 'valve' AS erp FROM isolation_devices
    WHERE id_stato = 3 AND codice_sap IS NOT NULL
    UNION ALL
    SELECT 'network_components', codice_sap, 'valve' FROM network_components
    WHERE id_stato = 3 AND codice_sap IS NOT NULL
    UNION ALL
    SELECT 'service_points', codice_sap, 'service' FROM service_points
    WHERE id_stato = 3 AND codice_sap IS NOT NULL
), erp AS (
    SELECT DISTINCT 'valve' AS erp, sap_id FROM erp_valve_records
    UNION
    SELECT DISTINCT 'service', sap_id FROM erp_service_records
), judged AS (
    SELECT d.layer, CASE
        WHEN EXISTS (SELECT 1 FROM erp e WHERE e.erp = d.erp AND e.sap_id = d.codice_sap) THEN 'exact'
        WHEN EXISTS (SELECT 1 FROM erp e WHERE e.erp = d.erp AND upper(trim(e.sap_id)) = upper(trim(d.codice_sap)))
            THEN 'loose'
        ELSE 'none' END AS outcome
    FROM dev d
)
SELECT layer, outcome, count(*) AS cnt FROM judged GROUP BY layer, outcome
UNION ALL
SELECT 'erp_valve_records', 'orphan_erp', count(*)
FROM (SELECT DISTINCT sap_id FROM erp_valve_records) e
WHERE sap_id NOT IN (
    SELECT codice_sap FROM isolation_devices WHERE codice_sap IS NOT NULL
    UNION SELECT codice_sap FROM network_components WHERE codice_sap IS NOT NULL)
UNION ALL
SELECT 'erp_service_records', 'orphan_erp', count(*)
FROM (SELECT DISTINCT sap_id FROM erp_service_records) e
WHERE sap_id NOT IN (SELECT codice_sap FROM service_points WHERE codice_sap IS NOT NULL)
"""


def erp_match_audit(t: Tables) -> DataFrame:
    """Per layer: devices whose asset code matches ERP rows exactly, loosely, or not at all; orphan ERP codes."""
    def norm(c):
        return F.upper(F.trim(c))

    def layer_audit(layer: str, dev: DataFrame, erp: DataFrame) -> tuple[DataFrame, DataFrame]:
        d = dev.where((F.col("id_stato") == 3) & F.col("codice_sap").isNotNull()).select("fid", "codice_sap")
        codes = erp.select(F.col("sap_id").alias("codice_sap")).distinct().withColumn("exact", F.lit(True))
        loose = erp.select(norm(F.col("sap_id")).alias("k")).distinct().withColumn("loose", F.lit(True))
        j = d.join(codes, "codice_sap", "left").withColumn("k", norm(F.col("codice_sap"))).join(loose, "k", "left")
        outcome = F.when(F.col("exact"), "exact").when(F.col("loose"), "loose").otherwise("none")
        counts = j.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("cnt")).select(
            F.lit(layer).alias("layer"), "outcome", "cnt"
        )
        return counts, dev.select("codice_sap").where(F.col("codice_sap").isNotNull())

    iso, iso_codes = layer_audit("isolation_devices", t.isolation_devices, t.erp_valve_records)
    comp, comp_codes = layer_audit("network_components", t.network_components, t.erp_valve_records)
    sp, sp_codes = layer_audit("service_points", t.service_points, t.erp_service_records)
    valve_codes = iso_codes.unionByName(comp_codes).distinct()
    orphan_valve = (
        t.erp_valve_records.select(F.col("sap_id").alias("codice_sap")).distinct()
        .join(valve_codes, "codice_sap", "left_anti").agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.lit("erp_valve_records").alias("layer"), F.lit("orphan_erp").alias("outcome"), "cnt")
    )
    orphan_service = (
        t.erp_service_records.select(F.col("sap_id").alias("codice_sap")).distinct()
        .join(sp_codes.distinct(), "codice_sap", "left_anti").agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.lit("erp_service_records").alias("layer"), F.lit("orphan_erp").alias("outcome"), "cnt")
    )
    return iso.unionByName(comp).unionByName(sp).unionByName(orphan_valve).unionByName(orphan_service)


def attribute_completeness(
    t: Tables,
    types: tuple[R.DeviceType, ...] = R.DEVICE_TYPES,
    attributes: dict[str, R.LayerAttributes] = R.LAYER_ATTRIBUTES,
) -> DataFrame:
    """Per element type and attribute: the elements, and those with a value other than blanks.

    ERP rows are reduced to one per asset code before the join.  A type
    without elements has rows too, with zeros.
    """
    def has_value(c: str) -> Column:
        return F.coalesce(F.trim(F.col(c).cast("string")) != "", F.lit(False))

    spark = t.pipe_sections.sparkSession
    rows = [("pipe_sections", R.PIPE)] + [(d.layer, d.tipo) for d in types]
    wanted = spark.createDataFrame(
        [(tipo, c) for layer, tipo in rows for c in attributes[layer].own + attributes[layer].erp], "type string, property string"
    )
    counted = None
    for layer in dict.fromkeys(layer for layer, _ in rows):
        shown = attributes[layer]
        if layer == "pipe_sections":
            elements = usable_pipes(t.pipe_sections).withColumn("tipo", F.lit(R.PIPE))
        else:
            elements = typed_layer(getattr(t, layer), layer, types)
        elements = elements.select("tipo", *shown.own, *[has_value(c).alias(f"has_{c}") for c in shown.own])
        if shown.erp:
            erp = getattr(t, shown.erp_table).where(shown.erp_condition).groupBy(F.col("sap_id").alias("codice_sap")).agg(
                *[F.max(has_value(c)).alias(f"has_{c}") for c in shown.erp]
            )
            elements = elements.join(erp, "codice_sap", "left")
        names = shown.own + shown.erp
        sums = elements.groupBy("tipo").agg(F.count(F.lit(1)).alias("elements"), *[F.count_if(f"has_{c}").alias(c) for c in names])
        part = sums.unpivot(["tipo", "elements"], list(names), "property", "filled")
        counted = part if counted is None else counted.unionByName(part)
    found = wanted.join(counted.withColumnRenamed("tipo", "type"), ["type", "property"], "left")
    return found.fillna(0, ["elements", "filled"])


def request_hotspots(a: Answers, k: int = 20) -> DataFrame:
    """The k pipes hit by most distinct requests, ties to the smaller id."""
    hits = a.hits.join(a.cleaned.select("req_id", "requested_at"), "req_id")
    per = hits.groupBy("id_elemento").agg(
        F.countDistinct("req_id").alias("requests"), F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")
    )
    w = Window.orderBy(F.desc("requests"), "id_elemento")
    top = per.orderBy(F.desc("requests"), "id_elemento").limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "id_elemento", "requests", "rank", "first_at", "last_at"
    )


def zone_impact(z: Zones, t: Tables) -> DataFrame:
    """Per zone: arcs, substations, customers and heated volume cut off, and closing valves.

    Customers are the ERP substation rows (sap_num_sst set) of the asset codes
    of the zone's substations, each row once per zone even when several
    substation points share a code.
    """
    zn = zone_nodes(z)
    coords = z.network.nodes.select(F.col("id_nodo").alias("zone"), F.col("x").alias("zone_x"), F.col("y").alias("zone_y"))
    sizes = z.arc_zone.where(F.col("zone").isNotNull()).groupBy("zone").agg(F.count(F.lit(1)).alias("arcs"))
    su = zn.where(F.col("tipo_nodo") == R.SUBSTATION)
    subs = su.groupBy("zone").agg(F.countDistinct("id_nodo").alias("substations"))
    sp = t.service_points.select(F.col("fid").alias("id_elemento"), "codice_sap").where(F.col("codice_sap").isNotNull())
    codes = su.select("zone", "id_elemento").join(sp, "id_elemento").select("zone", "codice_sap").distinct()
    erp = t.erp_service_records.where(F.col("sap_num_sst").isNotNull()).groupBy(F.col("sap_id").alias("codice_sap")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.coalesce("sap_vol", F.lit(0.0))).alias("volume")
    )
    cust = codes.join(erp, "codice_sap").groupBy("zone").agg(
        F.sum("customers").alias("customers"), F.sum("volume").alias("volume")
    )
    valves = zn.where(F.col("tipo_nodo").isin(*R.CLOSING_VALVES)).groupBy("zone").agg(F.countDistinct("id_nodo").alias("valves"))
    out = sizes.join(coords, "zone").join(subs, "zone", "left").join(cust, "zone", "left").join(valves, "zone", "left")
    return out.select(
        "zone", "zone_x", "zone_y", "arcs",
        F.coalesce("substations", F.lit(0)).cast("long").alias("substations"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
        F.coalesce("valves", F.lit(0)).cast("long").alias("valves"),
    )


def arc_failure_impact(z: Zones) -> DataFrame:
    """For every arc: arcs, pipes and substation nodes a break on it cuts off (default barriers)."""
    arcs = z.network.arcs.join(z.arc_zone, "id_arco")
    nodes = z.network.nodes.select("id_nodo", "tipo_nodo")
    zoned = arcs.where(F.col("zone").isNotNull())
    per_zone = zoned.groupBy("zone").agg(
        F.count(F.lit(1)).alias("arcs_cut"), F.countDistinct("id_elemento").alias("pipes_cut")
    )
    zsubs = zone_nodes(z).where(F.col("tipo_nodo") == R.SUBSTATION).groupBy("zone").agg(
        F.countDistinct("id_nodo").alias("substations_cut")
    )
    per_zone = per_zone.join(zsubs, "zone", "left")
    zone_rows = with_zone_figures(zoned.select("id_elemento", "piece", "zone"), per_zone)
    lone = arcs.where(F.col("zone").isNull()).select(
        "id_elemento", "piece", F.explode(F.array_distinct(F.array("da_nodo", "a_nodo"))).alias("id_nodo")
    ).join(nodes, "id_nodo")
    lone = lone.groupBy("id_elemento", "piece").agg(
        F.sum((F.col("tipo_nodo") == R.SUBSTATION).cast("long")).alias("substations_cut")
    ).select("id_elemento", "piece", F.lit(1).cast("long").alias("arcs_cut"), F.lit(1).cast("long").alias("pipes_cut"), "substations_cut")
    return zone_rows.select(
        "id_elemento", "piece", "arcs_cut", "pipes_cut", F.coalesce("substations_cut", F.lit(0)).cast("long").alias("substations_cut")
    ).unionByName(lone)


def _zone_pairs(zones: str) -> Column:
    """One row for each two zones of a sorted array."""
    each = F.transform(zones, lambda a: F.transform(F.filter(zones, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    return F.explode(F.flatten(each))


def stuck_valve_impact(z: Zones) -> DataFrame:
    """For each zone or mesh valve: what a break beside it cuts off when it fails to close.

    The zones around the valve merge, so their sizes add up.  A substation
    between two of them would count twice; such substations are counted per
    set of zones they border and taken off, so no zone is listed per valve.
    """
    valves = z.network.nodes.where(F.col("tipo_nodo").isin(*R.CLOSING_VALVES)).select(
        F.col("id_nodo").alias("node"), "x", "y", F.col("id_elemento").alias("fid")
    )
    beside = z.network.half_edges().join(valves.select("node"), "node").join(z.arc_zone, "id_arco")
    substations = zone_nodes(z).where(F.col("tipo_nodo") == R.SUBSTATION).select("zone", "id_nodo")
    per_zone = z.arc_zone.where("zone IS NOT NULL").groupBy("zone").agg(F.count(F.lit(1)).alias("arcs")).join(
        substations.groupBy("zone").agg(F.count(F.lit(1)).alias("subs")), "zone", "left"
    ).fillna(0, ["subs"])
    merged = beside.where("zone IS NOT NULL").select("node", "zone").distinct().join(per_zone, "zone").groupBy("node").agg(
        F.sort_array(F.collect_list("zone")).alias("zones"), F.sum("arcs").alias("arcs"), F.sum("subs").alias("subs"),
        F.max("subs").alias("most"),
    )

    borders = substations.groupBy("id_nodo").agg(F.sort_array(F.collect_list("zone")).alias("borders"))
    between = borders.where(F.size("borders") > 1).groupBy("borders").agg(F.count(F.lit(1)).alias("cnt"))
    sets = merged.where(F.size("zones") > 1).select("zones").distinct().select("zones", _zone_pairs("zones").alias("pair"))
    repeated = sets.join(between.select("borders", "cnt", _zone_pairs("borders").alias("pair")), "pair").drop("pair").distinct()
    repeated = repeated.groupBy("zones").agg(
        F.sum(F.col("cnt") * (F.size(F.array_intersect("zones", "borders")) - 1)).alias("repeated")
    )

    # Arcs between the valve and another barrier are in no zone.
    lone = beside.where("zone IS NULL")
    lone_arcs = lone.groupBy("node").agg(F.countDistinct("id_arco").alias("lone_arcs"))
    ends = z.network.nodes.where(F.col("tipo_nodo") == R.SUBSTATION).select(F.col("id_nodo").alias("other"))
    lone_subs = (
        lone.select("node", "other").distinct().join(ends, "other")
        .join(borders.withColumnRenamed("id_nodo", "other"), "other", "left").join(merged.select("node", "zones"), "node", "left")
        .groupBy("node").agg(
            F.count_if(~F.coalesce(F.arrays_overlap("zones", "borders"), F.lit(False))).alias("lone_subs"), F.lit(1).alias("lone_most")
        )
    )
    out = valves.join(merged, "node", "left").join(repeated, "zones", "left").join(lone_arcs, "node", "left").join(lone_subs, "node", "left")
    out = out.fillna(0, ["arcs", "subs", "most", "repeated", "lone_arcs", "lone_subs", "lone_most"])
    cut = F.col("subs") - F.col("repeated") + F.col("lone_subs")
    return out.select(
        "x", "y", "fid", (F.col("arcs") + F.col("lone_arcs")).alias("arcs_cut"), cut.alias("substations_cut"),
        F.greatest(cut - F.greatest("most", "lone_most"), F.lit(0)).cast("long").alias("extra_substations"),
    )


def valve_criticality(z: Zones, t: Tables, k: int = 100) -> DataFrame:
    """Zone and mesh valves ranked by the customers of the zones they close."""
    zn = zone_nodes(z).where(F.col("tipo_nodo").isin(*R.CLOSING_VALVES)).select("zone", "id_nodo", "id_elemento", "x", "y")
    impact = zone_impact(z, t).select("zone", "customers")
    per = with_zone_figures(zn, impact).groupBy("id_nodo", "id_elemento", "x", "y").agg(
        F.countDistinct("zone").alias("zones"), F.sum("customers").alias("customers")
    )
    # valves that close no zone are ranked too, with no customers
    valves = z.network.nodes.where(F.col("tipo_nodo").isin(*R.CLOSING_VALVES)).select("id_nodo", "id_elemento", "x", "y")
    per = valves.join(per.select("id_nodo", "zones", "customers"), "id_nodo", "left").fillna(0, ["zones", "customers"])
    top = per.orderBy(F.desc("customers"), "x", "y").limit(k)
    w = Window.orderBy(F.desc("customers"), "x", "y")
    return top.select(
        F.col("id_elemento").alias("fid"), "x", "y", "zones", F.col("customers").cast("long").alias("customers"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def zone_size_quantiles(z: Zones, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile and exact maximum of zone sizes in arcs."""
    sizes = z.arc_zone.where(F.col("zone").isNotNull()).groupBy("zone").agg(F.count(F.lit(1)).alias("n"))
    qs = [0.5, 0.9, 0.99]
    agg = sizes.agg(
        F.percentile_approx("n", qs, accuracy).alias("p"), F.max("n").alias("mx"), F.count(F.lit(1)).alias("zones")
    )
    rows = agg.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(q).alias("q"), F.col("p")[i].alias("value")) for i, q in enumerate(qs)],
                F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("value")),
            )
        ).alias("r"),
        "zones",
    )
    return rows.select(F.col("r.q").alias("q"), F.col("r.value").cast("long").alias("value"), F.col("zones").cast("long"))


def daily_substations_exposed_approx(a: Answers, rsd: float = 0.01) -> DataFrame:
    """Per day: approximate distinct substation nodes in the traces of that day's accepted requests."""
    acc = a.cleaned.where(F.col("status") == "ok").select("req_id", utc_day("requested_at").alias("day"))
    reqs = acc.groupBy("day").agg(F.count(F.lit(1)).alias("requests"))
    ends = F.explode(F.array(*(F.when(F.col(f"{e}_tipo") == R.SUBSTATION, F.col(f"{e}_nodo")) for e in ("da", "a"))))
    ends = a.trace.select("req_id", ends.alias("id_nodo")).where("id_nodo IS NOT NULL")
    est = ends.join(acc, "req_id").groupBy("day").agg(F.approx_count_distinct("id_nodo", rsd).alias("estimate"))
    return reqs.join(est, "day", "left").select("day", F.coalesce("estimate", F.lit(0)).cast("long").alias("estimate"), "requests")


def request_daily_load(cleaned: DataFrame) -> DataFrame:
    """Distinct requests per UTC day of requested_at, with late and rejected counts."""
    late = (F.col("received_at").cast("double") - F.col("requested_at").cast("double")) > 3600
    return cleaned.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(late.cast("long")).alias("late"),
        F.sum((F.col("status") == "rejected").cast("long")).alias("rejected"),
    )
