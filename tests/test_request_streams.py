"""Streams over a log in several files, and payloads at the edges of what is readable."""

from heatnet import api
from heatnet.plans import reports
from heatnet.plans.failure import answer_requests
from heatnet.plans.zones import zones_for
from heatnet.streaming import requests


def test_no_request_of_a_later_file_is_lost(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/failure_requests.parquet")
    for part in range(4):
        log.where(f"req_id % 4 = {3 - part}").coalesce(1).write.parquet(f"{tmp_path}/failure_requests{part}.parquet")
    found = sorted(requests.request_daily_load(spark, str(tmp_path)).collect())
    assert found == sorted(api.request_daily_load(spark, small_dir).collect())
    assert sum(r.requests for r in found) == log.select("req_id").distinct().count()


def test_latency_equals_sql(spark, small_dir):
    for name in ("answer_log", "failure_requests"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").createOrReplaceTempView(name)
    expected = spark.sql("""
        WITH first AS (
          SELECT req_id, batch_id, stored_at, row_number() OVER (PARTITION BY req_id ORDER BY stored_at, batch_id) AS n
          FROM answer_log WHERE stored_at IS NOT NULL)
        SELECT batch_id, count(*) AS answers, max(unix_micros(stored_at) - unix_micros(requested_at)) / 1e6 AS most
        FROM first JOIN (SELECT DISTINCT req_id, requested_at FROM failure_requests) USING (req_id) WHERE n = 1 GROUP BY batch_id""")
    found = requests.stream_hits_latency(spark, small_dir).select("batch_id", "answers", "max_delay")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []


def test_payloads_at_the_edges(spark):
    # payloads made up for the test
    rows = [(1, '\n [{"id": "condotta.1234567890123456789"}]\n'), (2, '[{"id": "condotta.1"}] xyz'), (3, '[{"id": "condotta.99999999999999999999"}]')]
    posted = spark.createDataFrame([(k, k, 1, None, p) for k, p in rows], "export_id long, req_id long, operation int, posted_at timestamp, payload string")
    assert {(r.export_id, r.fid) for r in reports.parse_export_payload(posted).collect()} == {(1, 1234567890123456789), (3, None)}


def test_only_one_array_is_a_payload(spark):
    # payloads made up for the test
    texts = ['[{"id":"a.1"}][{"id":"a.2"}]', '[{"id":"a.1"}],[{"id":"a.2"}]', "[{'id':'a.1'}]", '{"id":"a.1"}', '[{"id":"a.1"}', "1", "", None, "[]", ' [{"id":"a.7"}]\n']
    posted = spark.createDataFrame([(k, k, 1, None, t) for k, t in enumerate(texts)], "export_id long, req_id long, operation int, posted_at timestamp, payload string")
    assert [(r.export_id, r.fid) for r in reports.parse_export_payload(posted).collect()] == [(9, 7)]
    assert {r.export_id for r in reports.quarantined_payloads(posted).collect()} == set(range(8))


def test_files_are_answered_together(spark, small_dir, tmp_path):
    for name in ("pipe_sections", "isolation_devices", "network_components", "service_points", "installations"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/in/{name}.parquet")
    log = spark.read.parquet(f"{small_dir}/failure_requests.parquet")
    log.repartition(5).write.parquet(f"{tmp_path}/in/failure_requests.parquet")
    z = zones_for(spark, f"{tmp_path}/in")
    requests.answer_stream(spark, requests.request_stream(spark, f"{tmp_path}/in"), z, f"{tmp_path}/out").awaitTermination()
    assert [p.name for p in (tmp_path / "out/trace").iterdir() if p.is_dir()] == ["batch=0"]
    found = spark.read.schema(requests.TRACE).parquet(f"{tmp_path}/out/trace").drop("batch", "seed_class")
    expected = answer_requests(log, z).trace.select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []
