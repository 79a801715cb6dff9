"""The salted join returns exactly the rows of the plain join, hot keys included."""

from pyspark.sql import functions as F

from heatnet.operators.skew import salted_join


def test_salted_join_equals_plain_join(spark):
    # One hot key holding most rows, a NULL key, and repeated rows on both sides.
    big_rows = [(1, i) for i in range(500)] + [(2, 1000), (2, 1000), (None, 7), (3, 9)]
    small_rows = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"), (4, "e")]
    big = spark.createDataFrame(big_rows, "zone long, id_arco long")
    small = spark.createDataFrame(small_rows, "zone long, req string")
    want = sorted(big.join(small, "zone").collect())
    got = sorted(salted_join(big, small, ["zone"], ["id_arco"], salts=7).collect())
    assert got == want
    assert len(got) == 500 * 2 + 2 * 2


def test_repeated_side_is_not_broadcast(spark):
    big, small = spark.range(1000).withColumn("zone", F.col("id") % 7), spark.range(7).withColumnRenamed("id", "zone")
    plan = salted_join(big, small, ["zone"], ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
