"""Roadworks: what has to be closed, and who is cut off, when all pipes of a street are shut at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatnet.functions.geometry import line_length
from heatnet.operators.skew import salted_join
from heatnet.plans.network import usable_pipes
from heatnet.plans.store import materialize
from heatnet.plans.supply import SUBSTATION
from heatnet.plans.zones import Zones, is_open_type

CLOSING = "^(valvola|camera|pozzetto)"


def street_key(name: Column) -> Column:
    """A street's name in lower case, with single blanks; accents count."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def street_works(z: Zones, pipes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per street with its totals, and the nodes that matter for it: ``street, kind, x, y, tipo_nodo, id_elemento``.

    A street shuts its own arcs and all others of their zones; an arc without a zone
    is shut alone.  A device has to be closed (kind ``close``) where it stands between
    a shut arc and one that is not.  Pipes without a street name are left out.
    """
    named = usable_pipes(pipes).select("fid", street_key(F.col("street_name")).alias("street"), line_length("pts").alias("length")).where("street != ''")
    named = materialize(named, "street-pipes")
    arcs = z.network.arcs.select("id_arco", F.col("id_elemento").alias("fid")).join(z.arc_zone, "id_arco")
    own = materialize(named.select("street", "fid").join(arcs, "fid").select("street", "id_arco", "zone").distinct(), "street-arcs")
    zoned = salted_join(z.arc_zone, own.where("zone IS NOT NULL").select("street", "zone").distinct(), ["zone"], ["id_arco"])
    shut = materialize(zoned.select("street", "id_arco").unionByName(own.where("zone IS NULL").select("street", "id_arco")), "shut-arcs")

    ends = z.network.arcs.select("id_arco", F.explode(F.array_distinct(F.array("da_nodo", "a_nodo"))).alias("id_nodo"))
    all_arcs = ends.groupBy("id_nodo").agg(F.count(F.lit(1)).alias("arcs"))
    tipo = F.col("tipo_nodo")
    kind = F.when(tipo == SUBSTATION, "cut off").when(tipo.rlike(CLOSING) & ~is_open_type(tipo), "close")
    nodes = z.network.nodes.select("id_nodo", "x", "y", "tipo_nodo", "id_elemento", kind.alias("kind")).where("kind IS NOT NULL").join(all_arcs, "id_nodo")
    # only ends at such nodes are counted, which are few
    touched = shut.join(ends.join(nodes.select("id_nodo"), "id_nodo"), "id_arco").groupBy("street", "id_nodo").agg(F.count(F.lit(1)).alias("shut"))
    listed = touched.join(nodes, "id_nodo").where("kind = 'cut off' OR shut < arcs")
    listed = materialize(listed.select("street", "kind", "x", "y", "tipo_nodo", "id_elemento"), "street-nodes")

    totals = named.groupBy("street").agg(F.count(F.lit(1)).alias("pipes"), F.sum("length").alias("metres"))
    counts = listed.groupBy("street").agg(F.count_if(F.col("kind") == "close").alias("devices_to_close"), F.count_if(F.col("kind") == "cut off").alias("substations_cut"))
    streets = totals.join(shut.groupBy("street").agg(F.count(F.lit(1)).alias("arcs_shut")), "street", "left").join(counts, "street", "left")
    zero = (F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("arcs_shut", "devices_to_close", "substations_cut"))
    return streets.select("street", "pipes", "metres", *zero), listed
