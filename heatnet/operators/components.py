"""Connected components on DataFrames by alternating large-star and small-star.

Pipe networks are long chains, so plain label propagation needs as many rounds
as the network is long.  The alternating algorithm of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014) converges in a logarithmic
number of rounds: large-star links every larger neighbour of a vertex to the
smallest vertex of its neighbourhood, small-star links a vertex and its smaller
neighbours to the smallest of them.  At the fixed point every component is a
star around its smallest vertex, which becomes the label.

Each round is two aggregations and two joins on the edge set, all keyed by
vertex.  Near the end a component's smallest vertex has an edge to each of the
others.  The ``min`` aggregate reduces such a vertex map-side, and its edges
are joined where they lie: the few vertices with very many edges are sent to
every task, and only the edges of the others are shuffled.  The edge set is
written to the shared folder every round, so lineage stays short, a lost executor
recomputes one round only, and Spark plans the next round by the true size.

Vertices are ``long``; optional group columns run many independent graphs in
one job (one per failure request, for instance).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatnet.plans.store import materialize


def _canonical(edges: DataFrame, groups: list[str], src: str, dst: str) -> DataFrame:
    e = edges.select(*groups, F.col(src).alias("u"), F.col(dst).alias("w")).where(
        F.col("u").isNotNull() & F.col("w").isNotNull() & (F.col("u") != F.col("w"))
    )
    return e.select(*groups, F.greatest("u", "w").alias("a"), F.least("u", "w").alias("b")).distinct()


HEAVY_EDGES = 1_000_000
MOST_HEAVY = 10_000


def _with_smallest(rows: DataFrame, smallest: DataFrame, keys: list[str], edges: int, heavy_edges: int) -> DataFrame:
    """``rows`` with the ``m`` of their vertex; ``smallest`` has ``keys``, ``m`` and the vertex's number of edges ``n``.

    A vertex is heavy from ``heavy_edges`` on, or more where the graph is so
    large that over ``MOST_HEAVY`` vertices could have that many.  Nothing else is
    broadcast, as the driver would keep what is sent in each of many rounds.
    """
    limit = max(heavy_edges, 2 * edges // MOST_HEAVY)
    if edges <= limit:  # no vertex has more edges than there are
        return rows.join(smallest.drop("n").hint("merge"), keys)
    heavy = F.broadcast(smallest.where(F.col("n") > limit).drop("n"))
    others = rows.join(heavy, keys, "left_anti").join(smallest.where(F.col("n") <= limit).drop("n").hint("merge"), keys)
    return rows.join(heavy, keys).unionByName(others)


def _large_star(e: DataFrame, groups: list[str], edges: int, heavy_edges: int) -> DataFrame:
    nbr = e.select(*groups, F.col("a").alias("u"), F.col("b").alias("w")).unionByName(
        e.select(*groups, F.col("b").alias("u"), F.col("a").alias("w"))
    )
    m = nbr.groupBy(*groups, "u").agg(F.min("w").alias("mw"), F.count(F.lit(1)).alias("n")).select(
        *groups, "u", F.least("u", "mw").alias("m"), "n"
    )
    return (
        _with_smallest(nbr.where(F.col("w") > F.col("u")), m, [*groups, "u"], edges, heavy_edges)
        .select(*groups, F.col("w").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame, groups: list[str], edges: int, heavy_edges: int) -> DataFrame:
    m = e.groupBy(*groups, "a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    j = _with_smallest(e, m, [*groups, "a"], edges, heavy_edges)
    linked = j.select(*groups, F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))
    own = j.select(*groups, F.col("a"), F.col("m").alias("b"))
    return linked.unionByName(own).distinct()


def _fingerprint(e: DataFrame, groups: list[str]) -> tuple[int, int]:
    row = e.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*groups, "a", "b").cast("decimal(38,0)")).alias("h")).collect()[0]
    return int(row["n"]), int(row["h"] or 0)


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    groups: list[str] | None = None,
    src: str = "src",
    dst: str = "dst",
    vertex: str = "v",
    max_rounds: int = 200,
    on_round: Callable[[int, DataFrame], None] | None = None,
    start: DataFrame | None = None,
    start_round: int = 0,
    heavy_edges: int = HEAVY_EDGES,
) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` has columns ``groups + [src, dst]``; ``vertices`` (optional,
    columns ``groups + [vertex]``) adds vertices without edges, which label
    themselves.  Returns ``groups + [vertex, "label"]``.

    ``on_round`` is called with the round number and the stored edge
    state after every round (a job can store it to resume later); ``start``
    and ``start_round`` resume from such a stored state.
    """
    groups = groups or []
    e = materialize(start if start is not None else _canonical(edges, groups, src, dst), "component-edges")
    previous = _fingerprint(e, groups)
    rounds = start_round
    while rounds < max_rounds:
        rounds += 1
        edges = previous[0]  # large-star adds none
        e = materialize(_small_star(_large_star(e, groups, edges, heavy_edges), groups, edges, heavy_edges), "component-edges")
        if on_round is not None:
            on_round(rounds, e)
        current = _fingerprint(e, groups)
        if current == previous:
            break
        previous = current
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")

    labelled = e.select(*groups, F.col("a").alias(vertex), F.col("b").alias("label")).unionByName(
        e.select(*groups, F.col("b").alias(vertex), F.col("b").alias("label"))
    ).distinct()
    if vertices is None:
        return labelled
    alone = vertices.select(*groups, vertex).distinct().join(labelled, [*groups, vertex], "left_anti")
    return labelled.unionByName(alone.withColumn("label", F.col(vertex)))
