"""Searches of any radius, and the crew lists of isolation zones, against plain Python."""

from collections import defaultdict
from types import SimpleNamespace

from heatnet import api
from heatnet.plans.failure import nearest_arcs, nearest_nodes


def test_searches_of_every_radius_find_the_nearest(spark):
    line = "array(named_struct('x', {0}D, 'y', {1}D), named_struct('x', {2}D, 'y', {3}D))"
    arcs = spark.sql(
        " UNION ALL ".join(
            f"SELECT {k}L AS id_arco, {k}L AS id_elemento, 1 AS piece, {line.format(*ends)} AS pts"
            for k, ends in enumerate([(395000, 4990000, 395100, 4990000), (395000, 4990300, 395900, 4990300)], start=1)
        )
    )
    nodes = spark.createDataFrame([(1, 395000.0, 4990000.0), (2, 395900.0, 4990300.0)], "id_nodo long, x double, y double")
    points = [
        (1, 395050.0, 4990003.0, 5.0),
        (2, 395050.0, 4990003.0, 3.0),  # the distance must be below the radius
        (3, 395050.0, 4990200.0, 150.0),
        (4, 795000.0, 4990310.0, 500_000.0),
    ]
    requests = spark.createDataFrame([(*p, "EPSG:25832") for p in points], "req_id long, x double, y double, distance double, srs string")
    hits = {r["req_id"]: (r["id_arco"], r["dist"]) for r in nearest_arcs(requests, SimpleNamespace(arcs=arcs)).collect()}
    assert {k: v[0] for k, v in hits.items()} == {1: 1, 3: 2, 4: 2}
    assert hits[1][1] == 3 and hits[3][1] == 100
    searches = requests.selectExpr("req_id", "1 AS k", "x AS px", "y AS py", "srs", "distance")
    assert {r["req_id"]: r["id_nodo"] for r in nearest_nodes(searches, nodes).collect()} == {4: 2}


def test_crew_lists_hold_each_boundary_device_with_its_codes(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").collect()
    devices = {
        (r["x"], r["y"], r["fid"]): (layer, r["codice_sap"])
        for layer in ("isolation_devices", "network_components") for r in read(layer) if r["id_stato"] == 3
    }
    codes = defaultdict(set)
    for r in read("erp_valve_records"):
        codes[r["sap_id"]].add(r["sap_id_valvola"])
    want = defaultdict(set)
    for r in api.zone_valves(spark, small_dir).where("role = 'boundary'").collect():
        if r["tipo_nodo"].split()[0] in ("valvola", "camera", "pozzetto"):
            near = [(k, v) for k, v in devices.items() if k[2] == r["id_elemento"] and abs(k[0] - r["x"]) + abs(k[1] - r["y"]) < 0.02]
            ((x, y, fid), (layer, sap)), = near
            for code in (codes.get(sap) if sap is not None else None) or {None}:
                want[r["zone_x"], r["zone_y"]].add((x, y, layer, fid, code is None, code or "", r["tipo_nodo"], sap))
    got = defaultdict(list)
    for r in api.zone_boundary_valves(spark, small_dir).orderBy("zone_x", "zone_y", "ord").collect():
        zone = got[r["zone_x"], r["zone_y"]]
        code = r["sap_id_valvola"]
        zone.append((r["x"], r["y"], r["layer"], r["fid"], code is None, code or "", r["tipo"], r["codice_sap"]))
        assert r["ord"] == len(zone)
    assert want and got == {zone: sorted(rows, key=lambda row: row[:6]) for zone, rows in want.items()}
