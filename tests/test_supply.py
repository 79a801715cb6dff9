"""Distances to plants, loads of arcs and directed searches against plain searches over the collected network."""

import heapq
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from heatnet import api
from heatnet import registry as R
from heatnet.plans import zones
from heatnet.plans.network import Network, network_for


@pytest.fixture(scope="module")
def supplied(spark, small_dir):
    """The smallest network with plants made up for the test, as it has none that a pipe leads to."""
    n = network_for(spark, small_dir)
    plain = sorted(r.id_nodo for r in n.nodes.where("tipo_nodo = 'altro'").select("id_nodo").collect())
    plants = plain[:: len(plain) // 8]
    typed = {c: F.when(F.col(node).isin(plants), "centrale").otherwise(F.col(c)) for c, node in (("da_tipo", "da_nodo"), ("a_tipo", "a_nodo"), ("tipo_nodo", "id_nodo"))}
    nodes = n.nodes.withColumn("tipo_nodo", typed.pop("tipo_nodo"))
    return Network(n.arcs.withColumns(typed), nodes, n.rejected)


@pytest.fixture(scope="module")
def net(supplied):
    return [r.asDict() for r in supplied.arcs.collect()], {r.id_nodo: r for r in supplied.nodes.collect()}


def _millimetres(pts):
    metres = sum(((a["x"] - b["x"]) ** 2 + (a["y"] - b["y"]) ** 2) ** 0.5 for a, b in zip(pts, pts[1:]))
    return max(1, int(metres * 1000 + 0.5))


def _from_plants(arcs, nodes):
    ways = defaultdict(list)
    for a in arcs:
        for u, v in ((a["da_nodo"], a["a_nodo"]), (a["a_nodo"], a["da_nodo"])):
            ways[u].append((v, _millimetres(a["pts"]), (a["id_elemento"], a["piece"]), a))
    best, queue = {}, [(0, (n.x, n.y), i) for i, n in nodes.items() if n.tipo_nodo == "centrale"]
    heapq.heapify(queue)
    while queue:
        d, plant, v = heapq.heappop(queue)
        if v not in best:
            best[v] = d, plant
            for to, w, _, _ in ways[v]:
                heapq.heappush(queue, (d + w, plant, to))
    return ways, best


def test_directed_trace_equals_plain_search(spark, small_dir):
    arcs, nodes = [r.asDict() for r in api.network_arcs(spark, small_dir).collect()], {r.id_nodo: r for r in network_for(spark, small_dir).nodes.collect()}
    leaving = defaultdict(list)
    for a in arcs:
        leaving[a["da_nodo"]].append(a)
    forced = max((i for i, n in nodes.items() if n.tipo_nodo != "altro"), key=lambda i: (len(leaving[i]), i))
    by_name = {(a["id_elemento"], a["piece"]): a for a in arcs}
    for force_open in ((), (forced,)):
        found = defaultdict(dict)
        for r in api.directed_trace(spark, small_dir, force_open=force_open).collect():
            found[r.start_elemento, r.start_piece][r.id_elemento, r.piece] = r.depth
        assert found
        for start, rows in found.items():
            expected, level = {start: 1}, [by_name[start]]
            while level:
                level = [
                    b for a in level if nodes[a["a_nodo"]].tipo_nodo == "altro" or a["a_nodo"] in force_open
                    for b in leaving[a["a_nodo"]] if (b["id_elemento"], b["piece"]) not in expected
                    and not expected.update({(b["id_elemento"], b["piece"]): expected[a["id_elemento"], a["piece"]] + 1})
                ]
            assert rows == expected


def test_new_valve_sites_equal_trying_every_node(supplied, net):
    arcs, nodes = net
    z = zones.compute_zones(supplied)
    zone_of = {r.id_arco: r.zone for r in z.arc_zone.collect()}
    members = defaultdict(list)
    for a in arcs:
        members[zone_of[a["id_arco"]]].append((a["da_nodo"], a["a_nodo"]))
    expected = {}
    for zone, own in members.items():
        if zone is None:
            continue
        tried = []
        plain = {v for a in own for v in a if nodes[v].tipo_nodo == "altro"}
        for site in plain:
            still_open = {v for a in own for v in a if v != site and nodes[v].tipo_nodo in R.OPEN_TYPES}
            near = defaultdict(list)
            for a, b in own:
                near[a].append(b)
                near[b].append(a)
            worst, seen = 1, set()
            for start in still_open:
                if start not in seen:
                    part, queue = {start}, [start]
                    while queue:
                        more = {v for v in near[queue.pop()] if v in still_open} - part
                        part |= more
                        queue += more
                    seen |= part
                    worst = max(worst, sum(a in part or b in part for a, b in own))
            tried.append((worst, nodes[site].x, nodes[site].y))
        if tried and min(tried)[0] < len(own):
            worst, x, y = min(tried)
            expected[nodes[zone].x, nodes[zone].y] = x, y, len(own), worst
    rows = zones.new_valve_sites(z).collect()
    assert len(rows) == len(expected) > 5
    assert {(r.zone_x, r.zone_y): (r.x, r.y, r.zone_arcs, r.worst_arcs) for r in rows} == expected
