"""Connected components with a vertex that holds most edges."""

from heatnet.operators.components import _with_smallest, connected_components


def test_heavy_vertices_change_no_label(spark):
    star = [(0, leaf) for leaf in range(1, 200)]
    chain = [(n, n + 1) for n in range(1000, 1030)]
    edges = spark.createDataFrame(star + chain + [(7, 7)], "src long, dst long")
    for heavy_edges in (10, 1_000_000):
        got = {r["v"]: r["label"] for r in connected_components(edges, heavy_edges=heavy_edges).collect()}
        assert got == {v: 0 for v in range(200)} | {v: 1000 for v in range(1000, 1031)}


def test_edges_of_heavy_vertices_are_not_shuffled(spark):
    rows = spark.createDataFrame([(0, w) for w in range(100)] + [(1, 2)], "u long, w long")
    smallest = spark.createDataFrame([(0, 0, 100), (1, 1, 1)], "u long, m long, n long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = _with_smallest(rows, smallest, ["u"], edges=101, heavy_edges=10)
        assert {tuple(r) for r in joined.collect()} == {(0, w, 0) for w in range(100)} | {(1, 2, 1)}
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    found = connected_components(spark.range(600).selectExpr("id AS src", "id + 1 AS dst"))
    assert len(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 30
    assert {r.label for r in found.collect()} == {0}
