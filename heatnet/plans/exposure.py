"""Substations exposed to failures over any span of days, from one stored summary a day.

A day's summary holds the number of its requests and a sketch of the distinct
substations they cut off.  Sketches of several days merge into that of the
whole span, where a substation counts once, so no trace is read again.  A
sketch takes up to ``2 ** PRECISION`` bytes and is off by under 1 % (one
standard deviation); small numbers are exact.

Substations go into the sketches by their coordinates, as the ids of nodes
change with each build of the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatnet import registry as R
from heatnet.functions.dates import utc_day
from heatnet.plans.failure import Answers

PRECISION = 14


def accepted_days(a: Answers) -> DataFrame:
    """``req_id, day``: the UTC day of each accepted request."""
    return a.cleaned.where(F.col("status") == "ok").select("req_id", utc_day("requested_at").alias("day"))


def daily_summaries(a: Answers, counted: DataFrame) -> DataFrame:
    """``day, requests, substations`` (a sketch) of the requests in ``counted`` (``req_id, day``)."""
    nodes = a.network.nodes.where(F.col("tipo_nodo") == R.SUBSTATION).select("id_nodo", F.xxhash64("x", "y").alias("place"))
    ends = a.trace.select("req_id", F.explode(F.array("da_nodo", "a_nodo")).alias("id_nodo")).join(nodes, "id_nodo")
    cut = ends.join(counted, "req_id").groupBy("day").agg(F.hll_sketch_agg("place", F.lit(PRECISION)).alias("substations"))
    return counted.groupBy("day").agg(F.count(F.lit(1)).alias("requests")).join(cut, "day", "left")


def merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored summaries with those of further requests added; days without any stay as they are."""
    # the union of no sketch at all would be an empty one of another precision
    merged = F.when(F.count("substations") > 0, F.hll_union_agg("substations"))
    return stored.unionByName(new).groupBy("day").agg(F.sum("requests").alias("requests"), merged.alias("substations"))


def months_and_years(summaries: DataFrame) -> DataFrame:
    """``first_day, last_day`` of every calendar month and year with a request."""
    month, year = F.trunc("day", "month"), F.trunc("day", "year")
    spans = F.array(
        F.struct(month.alias("first_day"), F.last_day("day").alias("last_day")),
        F.struct(year.alias("first_day"), F.date_sub(F.add_months(year, 12), 1).alias("last_day")),
    )
    return summaries.select(F.explode(spans).alias("span")).select("span.*").distinct()


def exposed_in(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """``first_day, last_day, estimate, requests`` for each of ``spans``, whose last day is included."""
    days = spans.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("substations")).alias("estimate"), F.sum("requests").alias("requests")
    )
    return merged.select("first_day", "last_day", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("estimate", "requests")))
