"""Rules of the network build, stored answers and map documents on a network small enough to write out.

The network lies where easting 500000 and northing 4982950.400 of EPSG:25832
are 9 degrees east and 45 degrees north:

    (0,0) --1-- (10,0) --1-- (20,0) --4-- (25,0) --4-- (30,0) --5-- (40,0)
                  |          chamber       drain
                  2
                  |
                (10,10)
"""

import json
import math
from pathlib import Path

import pytest

from heatnet import jobs
from heatnet import registry as R
from heatnet.plans import audit, network
from heatnet.plans.zones import compute_zones
from tests.helpers import made_tables

EAST, NORTH = 500000.0, 4982950.4


def _pipe(fid, *pts, role=1, **more):
    return dict(fid=fid, pts=[(EAST + x, NORTH + y) for x, y in pts], id_tipo_verso=role, **more)


def _device(fid, x, y, **more):
    return dict(fid=fid, x=EAST + x, y=NORTH + y, id_stato=more.pop("id_stato", 3), **more)


def _request(req_id, x, y, srs, distance, **more):
    return dict(req_id=req_id, x=x, y=y, srs=srs, distance=distance, **more)


@pytest.fixture(scope="module")
def tables(spark):
    # All pipes, devices and requests are made up for these tests.
    return made_tables(
        spark,
        pipe_sections=[
            _pipe(1, (0, 0), (10, 0), (20, 0), street_name="Via A", profondita=" "),
            _pipe(2, (10, 0), (10, 10), street_name="  "),
            _pipe(3, (0, 0), (0, 5), role=2, street_name="Via B"),
            _pipe(4, (20, 0), (30, 0), role=3),
            _pipe(5, (30, 0), (40, 0)),
            _pipe(6, (50, 0)),
        ],
        isolation_devices=[
            _device(1, 20, 0.004, id_tipologia=1, codice_sap="VA1"),
            _device(2, 0, 0, id_tipologia=1, id_stato=1),
            _device(3, 40, 0.02, id_tipologia=2),
            _device(4, 25, 0, id_tipologia=5),
            _device(5, 35, 0.007, id_tipologia=4),
        ],
        network_components=[_device(1, 20, 0, gtype_id=10, id_tipologia=4, codice_sap="CA1")],
        erp_valve_records=[dict(sap_id="VA1", sap_indirizzo=" "), dict(sap_id="VA1", sap_indirizzo="Via A"), dict(sap_id="CA1")],
        failure_requests=[
            _request(1, EAST + 5, NORTH + 0.5, "EPSG:25832", 2.0),
            _request(2, 9.0, 45.0, "EPSG:4326", 0.0001),
            _request(3, math.radians(9) * 6378137, math.asinh(1) * 6378137, "3857", 2.0),
            _request(4, EAST + 100, NORTH + 100, "EPSG:25832", 2.0),
        ],
    )


@pytest.fixture(scope="module")
def net(tables):
    return network.build_network(tables)


def _near(x, y):
    return round(x - EAST, 3), round(y - NORTH, 3)


def test_break_points_on_and_beside_pipes(tables):
    sections = network.traced_sections(tables.pipe_sections)
    pairs = network.section_break_pairs(sections, network.break_points(sections, tables.isolation_devices))
    assert {(r["fid"], *_near(r["x"], r["y"]), r["on_line"]) for r in pairs.collect()} == {
        (1, 10.0, 0.0, True), (4, 25.0, 0.0, True), (5, 35.0, 0.007, False)
    }


def test_pipes_are_cut_at_junctions_and_drains(net):
    got = {(r["id_elemento"], r["piece"], tuple(_near(*p) for p in r["pts"])) for r in net.arcs.collect()}
    assert got == {
        (1, 1, ((0, 0), (10, 0))), (1, 2, ((10, 0), (20, 0))), (2, 1, ((10, 0), (10, 10))),
        (4, 1, ((20, 0), (25, 0))), (4, 2, ((25, 0), (30, 0))), (5, 1, ((30, 0), (40, 0))),
    }
    assert [r["fid"] for r in net.rejected.collect()] == [6]


def test_nodes_take_the_highest_device_within_a_centimetre(net):
    got = {_near(r["x"], r["y"]): (r["degree"], r["tipo_nodo"], r["id_elemento"], r["n_matches"]) for r in net.nodes.collect()}
    plain = (R.PLAIN, None, 0)
    assert got == {
        (0, 0): (1, *plain), (10, 0): (3, *plain), (10, 10): (1, *plain), (30, 0): (2, *plain), (40, 0): (1, *plain),
        (20, 0): (2, "camera valvola", 1, 2), (25, 0): (2, "valvola drenaggio", 4, 1),
    }


def test_arc_ids_at_nodes_keep_their_role(net):
    arcs = {r["id_arco"]: (r["id_elemento"], r["piece"]) for r in net.arcs.collect()}
    node = next(r for r in net.nodes.collect() if _near(r["x"], r["y"]) == (10, 0))
    ends = [(arcs.get(i), arcs.get(o)) for i, o in zip(node["arco_entrante"], node["arco_uscente"])]
    assert sorted(ends, key=str) == sorted([((1, 1), None), (None, (1, 2)), (None, (2, 1))], key=str)


def test_batches_are_answered_from_the_stored_network(spark, tables, tmp_path):
    base = str(tmp_path / "layers")
    for name, table in vars(tables).items():
        table.write.parquet(f"{base}/{name}.parquet")
    jobs.run_network_build(spark, base, str(tmp_path / "network"))
    jobs.run_zone_build(spark, str(tmp_path / "network"), str(tmp_path / "zones"))
    jobs.run_network_build(spark, base, str(tmp_path / "network"))  # newer, but without zones yet
    z = jobs.stored_zones(spark, str(tmp_path / "zones"))
    folder = jobs.run_failure_batch(spark, base, z, str(tmp_path / "answers"))
    rows = {(r["req_id"], r["id_elemento"], r["piece"]) for r in spark.read.parquet(f"{folder}/trace").collect()}
    assert rows == {(req, *arc) for req in (1, 2, 3) for arc in ((1, 1), (1, 2), (2, 1))}
    assert [r["req_id"] for r in spark.read.parquet(f"{folder}/no_hit").collect()] == [4]


def test_attribute_values_are_counted_for_every_type(tables):
    got = {(r["type"], r["property"]): (r["elements"], r["filled"]) for r in audit.attribute_completeness(tables).collect()}
    assert got[(R.PIPE, "street_name")] == (4, 1)
    assert got[(R.PIPE, "profondita")] == (4, 0)
    assert got[("valvola zona", "sap_indirizzo")] == (1, 1)
    assert got[("camera valvola", "sap_indirizzo")] == (1, 0)
    assert got[("camera valvola", "codice_sap")] == (1, 1)
    assert got[("centrale", "descrizione")] == (0, 0)
    assert len(got) == 5 + 4 * 3 + 6 * 2 + 4 + 2 * 3
