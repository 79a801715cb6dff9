"""The distributed zone labelling and failure trace agree with a plain graph search.

The network of the smallest scale is small enough to collect; a breadth-first
search per request over the collected arcs states the answer directly from
the rules (barrier types, opened valves, added barriers) and the Spark plans
must return exactly those arcs.
"""

from collections import defaultdict, deque

import pytest

from heatnet import api
from heatnet import registry as R
from heatnet.plans.failure import answer_requests
from heatnet.plans.zones import zones_for
from heatnet.sources.layers import load_tables


@pytest.fixture(scope="module")
def net(spark, small_dir):
    arcs = [r.asDict() for r in api.network_arcs(spark, small_dir).collect()]
    coords = {}
    for a in arcs:
        coords[a["da_nodo"]] = (a["da_x"], a["da_y"], a["da_tipo"])
        coords[a["a_nodo"]] = (a["a_x"], a["a_y"], a["a_tipo"])
    return arcs, coords


def _components(arcs, is_open):
    adj = defaultdict(list)
    for a in arcs:
        if is_open(a["da_nodo"]) and is_open(a["a_nodo"]):
            adj[a["da_nodo"]].append(a["a_nodo"])
            adj[a["a_nodo"]].append(a["da_nodo"])
    comp = {}
    for a in arcs:
        for n in (a["da_nodo"], a["a_nodo"]):
            if n in comp or not is_open(n):
                continue
            comp[n] = n
            q = deque([n])
            members = [n]
            while q:
                u = q.popleft()
                for w in adj[u]:
                    if w not in comp:
                        comp[w] = n
                        members.append(w)
                        q.append(w)
    return comp


def test_isolation_zones_match_graph_search(spark, small_dir, net):
    arcs, coords = net
    open_type = lambda n: coords[n][2] in R.OPEN_TYPES
    comp = _components(arcs, open_type)
    members = defaultdict(list)
    for n, c in comp.items():
        members[c].append(n)
    name = {c: min((coords[m][0], coords[m][1]) for m in ms) for c, ms in members.items()}
    zone_of_arc = {}
    for a in arcs:
        ends = [n for n in (a["da_nodo"], a["a_nodo"]) if open_type(n)]
        zone_of_arc[(a["id_elemento"], a["piece"])] = name[comp[ends[0]]] if ends else None
    sizes = defaultdict(int)
    for z in zone_of_arc.values():
        if z is not None:
            sizes[z] += 1
    got = {
        (r["id_elemento"], r["piece"]): (r["zone_x"], r["zone_y"], r["zone_arcs"])
        for r in api.isolation_zones(spark, small_dir).collect()
    }
    assert len(got) == len(zone_of_arc)
    for key, z in zone_of_arc.items():
        want = (None, None, None) if z is None else (z[0], z[1], sizes[z])
        assert got[key] == want, key


def test_failure_trace_matches_graph_search(spark, small_dir, net):
    arcs, coords = net
    by_key = {(a["id_elemento"], a["piece"]): a for a in arcs}
    node_at = {(v[0], v[1]): n for n, v in coords.items()}
    hits = {r["req_id"]: (r["id_elemento"], r["piece"]) for r in api.nearest_arc(spark, small_dir).collect()}
    excluded = defaultdict(set)
    for r in api.exclude_nodes(spark, small_dir).collect():
        excluded[r["req_id"]].add(node_at[(r["x"], r["y"])])
    included = defaultdict(set)
    for r in api.include_nodes(spark, small_dir).collect():
        included[r["req_id"]].add(node_at[(r["x"], r["y"])])

    want = set()
    for req, key in hits.items():
        X, I = excluded[req], included[req]

        def is_open(n):
            in_o = coords[n][2] in R.OPEN_TYPES
            barrier = (not in_o and n not in X) or (in_o and n in I)
            return not barrier

        comp = _components(arcs, is_open)
        hit = by_key[key]
        labels = {comp[n] for n in (hit["da_nodo"], hit["a_nodo"]) if is_open(n)}
        want.add((req, key[0], key[1]))
        for a in arcs:
            if any(is_open(n) and comp[n] in labels for n in (a["da_nodo"], a["a_nodo"])):
                want.add((req, a["id_elemento"], a["piece"]))
    got = {(r["req_id"], r["id_elemento"], r["piece"]) for r in api.failure_trace(spark, small_dir).collect()}
    assert got == want


def test_trace_rows_carry_arc_node_types(spark, small_dir, net):
    arcs, _ = net
    types = {(a["id_elemento"], a["piece"]): (a["da_tipo"], a["a_tipo"]) for a in arcs}
    for r in api.failure_trace(spark, small_dir).collect():
        assert (r["da_tipo"], r["a_tipo"]) == types[(r["id_elemento"], r["piece"])]


def _point_segment(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    den = dx * dx + dy * dy
    t = 0.0 if den == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / den))
    qx, qy = ax + t * dx, ay + t * dy
    return ((px - qx) ** 2 + (py - qy) ** 2) ** 0.5


def test_nearest_arc_matches_scan_in_network_metres(spark, small_dir, net):
    arcs, _ = net
    ok = [
        r for r in api.request_cleaning(spark, small_dir).collect()
        if r["status"] == "ok" and r["srs"] == "EPSG:25832"
    ]
    raw = {r["req_id"]: r for r in spark.read.parquet(f"{small_dir}/failure_requests.parquet").collect()}
    want = {}
    for r in ok:
        q = raw[r["req_id"]]
        best = None
        for a in arcs:
            pts = a["pts"]
            d = min(
                _point_segment(q["x"], q["y"], p["x"], p["y"], s["x"], s["y"]) for p, s in zip(pts, pts[1:])
            )
            if d < q["distance"]:
                cand = (d, a["id_elemento"], a["piece"])
                best = cand if best is None or cand < best else best
        if best is not None:
            want[r["req_id"]] = best
    got = {r["req_id"]: (r["dist"], r["id_elemento"], r["piece"]) for r in api.nearest_arc(spark, small_dir).collect()}
    got = {k: v for k, v in got.items() if k in {r["req_id"] for r in ok}}
    assert set(got) == set(want)
    for k, (d, e, p) in want.items():
        assert got[k][1:] == (e, p)
        assert abs(got[k][0] - d) < 1e-9


def test_trace_depth_matches_arc_search(spark, small_dir, net):
    arcs, coords = net
    by_key = {(a["id_elemento"], a["piece"]): a for a in arcs}
    node_at = {(v[0], v[1]): n for n, v in coords.items()}
    included = defaultdict(set)
    for r in api.include_nodes(spark, small_dir).collect():
        included[r["req_id"]].add(node_at[(r["x"], r["y"])])
    excluded = defaultdict(set)
    for r in api.exclude_nodes(spark, small_dir).collect():
        excluded[r["req_id"]].add(node_at[(r["x"], r["y"])])
    trace = defaultdict(set)
    for r in api.failure_trace(spark, small_dir).collect():
        trace[r["req_id"]].add((r["id_elemento"], r["piece"]))
    hits = {r["req_id"]: (r["id_elemento"], r["piece"]) for r in api.nearest_arc(spark, small_dir).collect()}
    seeds = {r["req_id"]: r["seed_class"] for r in api.trace_seed(spark, small_dir).collect()}
    got = {(r["req_id"], r["id_elemento"], r["piece"]): r["depth"] for r in api.trace_depth(spark, small_dir).collect()}
    at_node = defaultdict(list)
    for a in arcs:
        at_node[a["da_nodo"]].append((a["id_elemento"], a["piece"]))
        at_node[a["a_nodo"]].append((a["id_elemento"], a["piece"]))
    checked = 0
    for req, cls in seeds.items():
        if cls == "isolated":
            continue
        X, I = excluded[req], included[req]

        def is_open(n):
            in_o = coords[n][2] in R.OPEN_TYPES
            return not ((not in_o and n not in X) or (in_o and n in I))

        both = lambda k: is_open(by_key[k]["da_nodo"]) and is_open(by_key[k]["a_nodo"])
        hit = hits[req]
        if cls == "open":
            start = hit
        else:
            h = by_key[hit]
            end = h["da_nodo"] if is_open(h["da_nodo"]) else h["a_nodo"]
            near = sorted(k for k in at_node[end] if both(k) and k != hit)
            start = near[0] if near else min(k for k in trace[req] if both(k))
        depth = {start: 1}
        q = deque([start])
        while q:
            k = q.popleft()
            if not both(k):
                continue
            a = by_key[k]
            for n in (a["da_nodo"], a["a_nodo"]):
                for k2 in at_node[n]:
                    if k2 not in depth:
                        depth[k2] = depth[k] + 1
                        q.append(k2)
        for k in trace[req]:
            assert got[(req, k[0], k[1])] == depth[k], (req, k)
            checked += 1
    assert checked > 0


def test_arc_failure_impact_matches_zone_contents(spark, small_dir, net):
    arcs, coords = net
    zone = {(r["id_elemento"], r["piece"]): (r["zone_x"], r["zone_y"]) for r in api.isolation_zones(spark, small_dir).collect()}
    members = defaultdict(list)
    for a in arcs:
        z = zone[(a["id_elemento"], a["piece"])]
        if z[0] is not None:
            members[z].append(a)
    got = {(r["id_elemento"], r["piece"]): r for r in api.arc_failure_impact(spark, small_dir).collect()}
    assert len(got) == len(arcs)
    for a in arcs:
        key = (a["id_elemento"], a["piece"])
        z = zone[key]
        cut = members[z] if z[0] is not None else [a]
        subs = {n for c in cut for n in (c["da_nodo"], c["a_nodo"]) if coords[n][2] == R.SUBSTATION}
        r = got[key]
        assert (r["arcs_cut"], r["pipes_cut"], r["substations_cut"]) == (
            len(cut), len({c["id_elemento"] for c in cut}), len(subs)
        ), key


def test_stuck_valves_match_graph_search(spark, small_dir, net):
    arcs, coords = net
    impact = {(r["id_elemento"], r["piece"]): r["substations_cut"] for r in api.arc_failure_impact(spark, small_dir).collect()}
    got = {(r["x"], r["y"]): r for r in api.stuck_valve_impact(spark, small_dir).collect()}
    valves = [n for n in coords if coords[n][2] in R.CLOSING_VALVES]
    assert len(got) == len(valves) > 0
    for v in valves:
        comp = _components(arcs, lambda n: n == v or coords[n][2] in R.OPEN_TYPES)
        cut = [a for a in arcs if comp[v] in (comp.get(a["da_nodo"]), comp.get(a["a_nodo"]))]
        subs = {n for a in cut for n in (a["da_nodo"], a["a_nodo"]) if coords[n][2] == R.SUBSTATION}
        most = max(impact[(a["id_elemento"], a["piece"])] for a in arcs if v in (a["da_nodo"], a["a_nodo"]))
        r = got[coords[v][:2]]
        assert (r["arcs_cut"], r["substations_cut"], r["extra_substations"]) == (len(cut), len(subs), max(0, len(subs) - most)), v


def test_isolated_pairs_equal_trace_rows(spark, small_dir):
    isolated = {r["req_id"] for r in api.trace_seed(spark, small_dir).collect() if r["seed_class"] == "isolated"}
    trace = {tuple(r) for r in api.failure_trace(spark, small_dir).collect() if r["req_id"] in isolated}
    pairs = {tuple(r) for r in api.trace_isolated_pair(spark, small_dir).collect()}
    assert pairs == trace


def test_nodes_open_for_all_requests_are_not_shuffled(spark, small_dir):
    rows = api.exclude_nodes(spark, small_dir)
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == rows.select("req_id", "x", "y").distinct().count()


def test_places_of_requests_are_found_without_a_trace(spark, small_dir):
    a = answer_requests(load_tables(spark, small_dir).failure_requests, zones_for(spark, small_dir))
    assert a.added.count() and "trace" not in vars(a)


def test_hit_pipes_are_found_without_a_trace(spark, small_dir):
    a = answer_requests(load_tables(spark, small_dir).failure_requests, zones_for(spark, small_dir))
    assert a.hits.count() and "trace" not in vars(a)
