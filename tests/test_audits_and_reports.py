"""Audits, approximate analytics and payload parsing checked against plain Python."""

import json
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from heatnet import api


def test_twin_pipes_match_grouping(spark, small_dir):
    sections = api.scan_sections(spark, small_dir).collect()
    groups = defaultdict(list)
    for r in sections:
        pts = tuple((p["x"], p["y"]) for p in r["pts"])
        groups[min(pts, pts[::-1])].append((r["fid"], pts))
    want = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        first_fid, first_pts = min(members)
        for fid, pts in members:
            want[fid] = (first_fid, len(members))
    got = {r["fid"]: (r["group_fid"], r["group_size"], r["reversed"]) for r in api.twin_pipes(spark, small_dir).collect()}
    assert set(got) == set(want)
    for fid, (g, n) in want.items():
        assert got[fid][:2] == (g, n)
    members = {fid: pts for m in groups.values() for fid, pts in m}
    for fid, (g, _, rev) in got.items():
        assert rev == (members[fid] != members[g])


def test_end_gaps_match_all_pairs(spark, small_dir):
    nodes = [(r["x"], r["y"], r["degree"]) for r in api.build_nodes(spark, small_dir).collect()]
    nodes.sort()
    want = set()
    for i, (x1, y1, d1) in enumerate(nodes):
        for x2, y2, d2 in nodes[i + 1:]:
            if x2 - x1 > 0.01:
                break
            g = ((x1 - x2) ** 2 + (y1 - y2) ** 2) ** 0.5
            if 0 < g <= 0.01:
                want.add((x1, y1, x2, y2, d1, d2))
    got = {
        (r["x1"], r["y1"], r["x2"], r["y2"], r["degree1"], r["degree2"])
        for r in api.end_gaps(spark, small_dir).collect()
    }
    assert got == want


def test_node_degree_histogram_counts_nodes(spark, small_dir):
    types = {(r["x"], r["y"]): r["tipo_nodo"] for r in api.classify_nodes(spark, small_dir).collect()}
    want = Counter((types[(r["x"], r["y"])], r["degree"]) for r in api.build_nodes(spark, small_dir).collect())
    got = {(r["tipo_nodo"], r["degree"]): r["nodes"] for r in api.node_degree_histogram(spark, small_dir).collect()}
    assert got == dict(want)


def test_zone_size_quantiles_within_rank_error(spark, small_dir):
    sizes = sorted(Counter(
        (r["zone_x"], r["zone_y"]) for r in api.isolation_zones(spark, small_dir).collect() if r["zone_x"] is not None
    ).values())
    n = len(sizes)
    rows = {r["q"]: r for r in api.zone_size_quantiles(spark, small_dir).collect()}
    assert set(rows) == {0.5, 0.9, 0.99, 1.0}
    assert rows[1.0]["value"] == sizes[-1]
    for q, r in rows.items():
        assert r["zones"] == n
        lo = sum(1 for s in sizes if s < r["value"])
        hi = sum(1 for s in sizes if s <= r["value"])
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1


def test_daily_exposed_estimate_close_to_exact(spark, small_dir):
    arcs = api.network_arcs(spark, small_dir)
    trace = api.failure_trace(spark, small_dir).join(arcs.select("id_elemento", "piece", "da_nodo", "a_nodo"), ["id_elemento", "piece"])
    ok = api.request_cleaning(spark, small_dir).where("status = 'ok'").select("req_id", F.to_date("requested_at").alias("day"))
    nodes = api.network_arcs(spark, small_dir)
    subs = nodes.select(F.col("da_nodo").alias("n"), F.col("da_tipo").alias("t")).union(
        nodes.select(F.col("a_nodo").alias("n"), F.col("a_tipo").alias("t"))
    ).where("t = 'sottostazione utenza'").select("n").distinct()
    ends = trace.select("req_id", F.explode(F.array("da_nodo", "a_nodo")).alias("n")).join(subs, "n")
    exact = {
        r["day"]: r["c"]
        for r in ends.join(ok, "req_id").groupBy("day").agg(F.countDistinct("n").alias("c")).collect()
    }
    requests = {r["day"]: r["c"] for r in ok.groupBy("day").agg(F.countDistinct("req_id").alias("c")).collect()}
    got = {r["day"]: r for r in api.daily_substations_exposed_approx(spark, small_dir).collect()}
    assert set(got) == set(requests)
    for day, r in got.items():
        assert r["requests"] == requests[day]
        assert abs(r["estimate"] - exact.get(day, 0)) <= 0.05 * max(exact.get(day, 0), 1)


def _fid(item_id):
    if item_id is None:
        return None
    tail = item_id.rsplit(".", 1)[-1]
    return int(tail) if re.fullmatch(r"-?[0-9]{1,18}", tail) else None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def test_parse_export_payload_matches_json_reader(spark, data_root):
    base = f"{data_root}/sf0.01"
    want = set()
    for r in spark.read.parquet(f"{base}/export_requests.parquet").collect():
        text = r["payload"].replace("&quot;", '"').replace("&amp;", "&")
        try:
            items = json.loads(text)
        except ValueError:
            continue
        if not isinstance(items, list) or not all(isinstance(e, dict) for e in items):
            continue
        for i, e in enumerate(items, 1):
            item_id = _text(e.get("id"))
            want.add((r["export_id"], r["operation"], i, item_id, _text(e.get("tipo")), _text(e.get("codice_sap")), _fid(item_id)))
    got = {tuple(r) for r in api.parse_export_payload(spark, base).collect()}
    assert got == want
