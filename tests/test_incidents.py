"""Incidents against comparing all pairs, and exposure from daily summaries against exact counts; all requests are made up."""

import random
from datetime import date, datetime, timedelta
from types import SimpleNamespace

from pyspark.sql import functions as F

from heatnet import jobs
from heatnet.plans import exposure

START = datetime(2024, 3, 30, 22)


def _groups(rows, metres, hours):
    """Incident of each request: the smallest id that chains of links reach."""
    label = {r[0]: r[0] for r in rows}
    near = [
        (a[0], b[0]) for a in rows for b in rows
        if ((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2) ** 0.5 <= metres and abs(a[1] - b[1]) <= timedelta(hours=hours)
    ]
    while True:
        before = dict(label)
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def _answers(spark, requests, trace):
    """Answers on a network of a line of arcs 1 to 9, with a substation at the upper end of each odd one."""
    kind = lambda n: "sottostazione utenza" if n % 2 else "altro"
    nodes = [(n, 100.0 * n, 0.0, kind(n - 1), n) for n in range(1, 11)]
    arcs = [(n, n, n + 1, kind(n - 1), kind(n)) for n in range(1, 10)]
    frame = spark.createDataFrame
    arcs = frame(arcs, "id_arco long, da_nodo long, a_nodo long, da_tipo string, a_tipo string")
    return SimpleNamespace(
        cleaned=frame(requests, "req_id long, requested_at timestamp, srs string, status string"),
        hits=frame([(r, t[0]) for r, t in trace.items()], "req_id long, id_arco long"),
        trace=frame([(r, a) for r, t in trace.items() for a in t], "req_id long, id_arco long").join(arcs, "id_arco"),
        network=SimpleNamespace(nodes=frame(nodes, "id_nodo long, x double, y double, tipo_nodo string, id_elemento long"), arcs=arcs),
    )


def test_exposure_of_any_span_from_daily_summaries(spark, tmp_path):
    at = lambda month, day: datetime(2024, month, day, 12)
    first = [(1, at(3, 1), "s", "ok"), (2, at(3, 31), "s", "ok"), (3, at(4, 1), "s", "ok"), (4, at(4, 2), "s", "rejected")]
    jobs.run_exposure_summaries(_answers(spark, first, {1: [1, 2, 3], 2: [3, 4]}), str(tmp_path))
    late = [(2, at(3, 31), "s", "ok"), (5, at(4, 1), "s", "ok"), (6, at(5, 9), "s", "ok")]
    folder = jobs.run_exposure_summaries(_answers(spark, late, {2: [3, 4], 5: [7, 8, 9]}), str(tmp_path))
    days = spark.read.parquet(folder + "/days")
    assert {r.day: r.requests for r in days.collect()} == {date(2024, 3, 1): 1, date(2024, 3, 31): 1, date(2024, 4, 1): 2, date(2024, 5, 9): 1}
    assert {tuple(r) for r in exposure.exposed_in(days, exposure.months_and_years(days)).collect()} == {
        (date(2024, 3, 1), date(2024, 3, 31), 2, 2), (date(2024, 4, 1), date(2024, 4, 30), 2, 2),
        (date(2024, 5, 1), date(2024, 5, 31), 0, 1), (date(2024, 1, 1), date(2024, 12, 31), 4, 5),
    }
    spans = spark.createDataFrame([(date(2024, 3, 31), date(2024, 4, 1)), (date(2023, 1, 1), date(2023, 1, 2))], "first_day date, last_day date")
    assert {tuple(r)[2:] for r in exposure.exposed_in(days, spans).collect()} == {(3, 3), (0, 0)}


def test_estimates_stay_within_five_percent(spark):
    places = spark.range(30_000).selectExpr("id % 3 AS n", "id % 20000 AS place")
    sketches = places.selectExpr("date_add(date'2024-01-01', cast(n AS int)) AS day", "place").groupBy("day").agg(
        F.hll_sketch_agg("place", F.lit(exposure.PRECISION)).alias("substations"), F.count("place").alias("requests")
    )
    rows = exposure.exposed_in(sketches, exposure.months_and_years(sketches)).collect()
    assert len(rows) == 2 and all(abs(r.estimate - 20_000) < 1000 and r.requests == 30_000 for r in rows)
