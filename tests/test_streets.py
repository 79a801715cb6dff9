"""Street works against plain sets over the collected network."""

import re
from collections import defaultdict

import pytest

from heatnet import jobs
from heatnet import registry as R
from heatnet.plans.zones import zones_for
from heatnet.sources.layers import load_tables


def test_street_works_equal_plain_sets(spark, small_dir, tmp_path):
    z, pipes = zones_for(spark, small_dir), load_tables(spark, small_dir).pipe_sections
    arcs, nodes = z.network.arcs.collect(), {r.id_nodo: r for r in z.network.nodes.collect()}
    zone_of = {r.id_arco: r.zone for r in z.arc_zone.collect()}
    in_zone, of_pipe, at_node, streets = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(dict)
    for a in arcs:
        in_zone[zone_of[a.id_arco]].add(a.id_arco)
        of_pipe[a.id_elemento].add(a.id_arco)
        at_node[a.da_nodo].add(a.id_arco)
        at_node[a.a_nodo].add(a.id_arco)
    for p in pipes.where("id_tipo_verso IN (1, 3) AND size(pts) >= 2").collect():
        name = re.sub(r"\s+", " ", (p.street_name or "").lower()).strip()
        if name:
            streets[name][p.fid] = sum(((a.x - b.x) ** 2 + (a.y - b.y) ** 2) ** 0.5 for a, b in zip(p.pts, p.pts[1:]))
    folder = jobs.run_street_works(z, pipes, str(tmp_path))
    found = {r.street: r for r in spark.read.parquet(folder + "/streets").collect()}
    devices, cut = ({(r.street, r.x, r.y) for r in spark.read.parquet(f"{folder}/{n}").collect()} for n in ("devices_to_close", "substations_cut"))
    assert found.keys() == streets.keys() and devices and cut
    for street, lengths in streets.items():
        shut = set()
        for arc in set().union(*(of_pipe[fid] for fid in lengths)):
            shut |= {arc} if zone_of[arc] is None else in_zone[zone_of[arc]]
        touched = {v for v, own in at_node.items() if own & shut}
        stations = {(street, nodes[v].x, nodes[v].y) for v in touched if nodes[v].tipo_nodo == "sottostazione utenza"}
        closing = {
            (street, nodes[v].x, nodes[v].y) for v in touched
            if nodes[v].tipo_nodo.split()[0] in ("valvola", "camera", "pozzetto") and nodes[v].tipo_nodo not in R.OPEN_TYPES and at_node[v] - shut
        }
        r = found[street]
        assert (r.pipes, r.arcs_shut, r.devices_to_close, r.substations_cut) == (len(lengths), len(shut), len(closing), len(stations))
        assert r.metres == pytest.approx(sum(lengths.values())) and closing <= devices and stations <= cut
