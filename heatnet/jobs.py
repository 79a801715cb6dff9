"""Whole jobs that read the input layers and store their results.

Every job writes into a versioned folder under its output root and marks the
version committed only when all its tables are written, so readers always see
one complete version; nothing is deleted.  The ``(spark, base)`` forms write
under the session's shared checkpoint folder; the ``run_*`` forms take an
explicit output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatnet import registry as R
from heatnet.plans import exposure, features, incidents, map_answer, reports, streets, zones
from heatnet.plans.failure import Answers, answer_requests, answers_for, clean_requests
from heatnet.plans.network import build_network, network_from_tables
from heatnet.plans.store import materialize
from heatnet.session import commit, exists, latest_committed, new_version_name, scratch_path
from heatnet.sources.layers import load_tables

ARC_COLUMNS = ["id_arco", "id_elemento", "piece", "pts", "da_nodo", "a_nodo", "da_tipo", "a_tipo"]


# Network ---------------------------------------------------------------------

def run_network_build(spark: SparkSession, base: str, out_root: str) -> str:
    """Build the network from the layers in ``base`` and store it; returns the version folder.

    Stored: ``arcs`` (pieces with from/to nodes and types), ``nodes`` (node
    table with type and typing element) and ``rejected`` (traced pipes
    without a usable line).
    """
    net = build_network(load_tables(spark, base))
    folder = f"{out_root.rstrip('/')}/{new_version_name()}"
    net.arcs.write.parquet(f"{folder}/arcs")
    net.nodes.write.parquet(f"{folder}/nodes")
    net.rejected.write.parquet(f"{folder}/rejected")
    commit(spark, folder)
    return folder


def stored_network(spark: SparkSession, out_root: str):
    folder = latest_committed(spark, out_root)
    if folder is None:
        raise FileNotFoundError(f"no committed network under {out_root}")
    return network_from_tables(spark, f"{folder}/arcs", f"{folder}/nodes"), folder


def network_build_job(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the network of ``base``; returns the stored arcs."""
    root = scratch_path(spark, "network")
    folder = run_network_build(spark, base, root)
    return spark.read.parquet(f"{folder}/arcs").select(*ARC_COLUMNS)


# Zones -----------------------------------------------------------------------

def run_zone_build(spark: SparkSession, network_root: str, out_root: str) -> str:
    """Label the stored network's zones; resumable after a stop.

    The connected-components state of every round is stored under
    ``out_root/work/<network version>/round-NNNN`` with a commit marker; a
    rerun resumes from the newest committed round of the same network
    version, and the fixed point does not depend on where it resumed.
    """
    net, net_folder = stored_network(spark, network_root)
    version = net_folder.rstrip("/").split("/")[-1]
    work = f"{out_root.rstrip('/')}/work/{version}"
    last = latest_committed(spark, work)
    start, start_round = None, 0
    if last is not None:
        start = spark.read.parquet(f"{last}/edges")
        start_round = int(last.rstrip("/").split("round-")[-1])

    def save(k: int, edges: DataFrame) -> None:
        folder = f"{work}/round-{k:06d}"
        if not exists(spark, f"{folder}/edges"):
            edges.write.parquet(f"{folder}/edges")
        commit(spark, folder)

    node_zone, arc_zone = zones.label_zones(net, on_round=save, start=start, start_round=start_round)
    folder = f"{out_root.rstrip('/')}/{new_version_name()}"
    node_zone.write.parquet(f"{folder}/node_zone")
    arc_zone.write.parquet(f"{folder}/arc_zone")
    z = zones.Zones(spark.read.parquet(f"{folder}/node_zone"), spark.read.parquet(f"{folder}/arc_zone"), net)
    zones.isolation_zones(z).write.parquet(f"{folder}/zones")
    zones.zone_valves(z).write.parquet(f"{folder}/zone_valves")
    spark.createDataFrame([(net_folder,)], "folder string").write.parquet(f"{folder}/network")
    commit(spark, folder)
    return folder


def stored_zones(spark: SparkSession, zones_root: str) -> zones.Zones:
    """The newest stored zones, with the stored network that they label."""
    folder = latest_committed(spark, zones_root)
    if folder is None:
        raise FileNotFoundError(f"no committed zones under {zones_root}")
    net_folder = spark.read.parquet(f"{folder}/network").first()["folder"]
    net = network_from_tables(spark, f"{net_folder}/arcs", f"{net_folder}/nodes")
    return zones.Zones(spark.read.parquet(f"{folder}/node_zone"), spark.read.parquet(f"{folder}/arc_zone"), net)


def zone_build_job(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the network, then label and store its zones; returns the zone table."""
    net_root = scratch_path(spark, "network")
    run_network_build(spark, base, net_root)
    folder = run_zone_build(spark, net_root, scratch_path(spark, "zones"))
    return spark.read.parquet(f"{folder}/zones")


# Street works ----------------------------------------------------------------

def run_street_works(z: zones.Zones, pipes: DataFrame, out_root: str) -> str:
    """Store the totals of each street, and its lists of devices to close and of substations cut off, sorted by street."""
    spark = pipes.sparkSession
    totals, nodes = streets.street_works(z, pipes)
    folder = f"{out_root.rstrip('/')}/{new_version_name()}"
    totals.write.parquet(f"{folder}/streets")
    for kind, name in (("close", "devices_to_close"), ("cut off", "substations_cut")):
        rows = nodes.where(F.col("kind") == kind).drop("kind")
        rows.repartitionByRange("street", "x", "y").sortWithinPartitions("street", "x", "y").write.parquet(f"{folder}/{name}")
    commit(spark, folder)
    return folder


def street_works_job(spark: SparkSession, base: str) -> DataFrame:
    """Write what roadworks in each street would shut; returns the totals of each street."""
    folder = run_street_works(zones.zones_for(spark, base), load_tables(spark, base).pipe_sections, scratch_path(spark, "street-works"))
    return spark.read.parquet(f"{folder}/streets")


# Failure answers -------------------------------------------------------------

def run_failure_batch(
    spark: SparkSession, base: str, z: zones.Zones, out_root: str, requests: DataFrame | None = None
) -> str:
    """Answer a batch of failure requests on a stored network and store trace, features and answer documents.

    Stored: ``trace`` (rows with seed class), ``rejected`` (requests with the
    reason), ``no_hit`` (accepted requests whose point hits no pipe),
    ``features`` and ``pipes`` (feature tables), and the map answers, see
    ``map_answer.write_answers``.
    """
    t = load_tables(spark, base)
    a = answer_requests(requests if requests is not None else t.failure_requests, z)
    folder = f"{out_root.rstrip('/')}/{new_version_name()}"
    a.classed_trace().write.parquet(f"{folder}/trace")
    a.cleaned.where(F.col("status") == "rejected").select("req_id", "srs", "reason").write.parquet(f"{folder}/rejected")
    a.cleaned.where(F.col("status") == "ok").join(a.hits, "req_id", "left_anti").select(
        "req_id", F.lit(0).alias("arcs")
    ).write.parquet(f"{folder}/no_hit")
    a.repeat(features.feature_table(a.distinct, t), "feature_id").write.parquet(f"{folder}/features")
    a.repeat(features.pipe_features(a.distinct, t), "fid").write.parquet(f"{folder}/pipes")
    map_answer.write_answers(a, t, folder)
    commit(spark, folder)
    return folder


def failure_answer_batch(spark: SparkSession, base: str) -> DataFrame:
    """Answer the whole request log; returns the stored trace rows."""
    folder = run_failure_batch(spark, base, zones.zones_for(spark, base), scratch_path(spark, "answers"))
    return spark.read.parquet(f"{folder}/trace")


def map_answer_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the map answer of each request; returns what each holds of every element type."""
    folder = f"{scratch_path(spark, 'map-answers')}/{new_version_name()}"
    map_answer.write_answers(answers_for(spark, base), load_tables(spark, base), folder)
    commit(spark, folder)
    return spark.read.parquet(f"{folder}/types").drop("type_no")


# Incidents and exposure --------------------------------------------------------

def run_incident_log(a: Answers, out_root: str, metres: float = incidents.METRES, hours: float = incidents.HOURS) -> str:
    """Store the incidents behind answered requests, each request with its incident, and the substations each cut off."""
    spark = a.cleaned.sparkSession
    members = materialize(incidents.group_requests(incidents.request_places(a), metres, hours), "incident-members")
    # what many requests of an incident cut off alike is looked at once
    different = members.join(a.alike, "req_id").select(F.col("first").alias("req_id"), "incident_id").distinct()
    arcs, substations = incidents.cut_off(a.distinct, different)
    folder = f"{out_root.rstrip('/')}/{new_version_name()}"
    members.write.parquet(f"{folder}/requests")
    substations.write.parquet(f"{folder}/substations_cut")
    incidents.incident_totals(members, arcs, spark.read.parquet(f"{folder}/substations_cut")).write.parquet(f"{folder}/incidents")
    commit(spark, folder)
    return folder


def incident_log_job(spark: SparkSession, base: str) -> DataFrame:
    """Group the whole request log into incidents; returns one row per incident."""
    folder = run_incident_log(answers_for(spark, base), scratch_path(spark, "incidents"))
    return spark.read.parquet(f"{folder}/incidents")


def run_exposure_summaries(a: Answers, out_root: str) -> str:
    """Add newly answered requests to the stored daily summaries of exposed substations.

    Requests that were counted before change nothing, and a late one changes its own day only.
    """
    spark = a.trace.sparkSession
    last = latest_committed(spark, out_root)
    counted = exposure.accepted_days(a)
    if last is not None:
        known = spark.read.parquet(f"{last}/requests")
        counted = counted.join(known, "req_id", "left_anti")
    counted = materialize(counted, "newly-counted")
    days = exposure.daily_summaries(a, counted)
    if last is not None:
        counted = known.unionByName(counted)
        days = exposure.merge_summaries(spark.read.parquet(f"{last}/days"), days)
    folder = f"{out_root.rstrip('/')}/{new_version_name()}"
    counted.write.parquet(f"{folder}/requests")
    days.write.parquet(f"{folder}/days")
    commit(spark, folder)
    return folder


def substations_exposed_period(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct substations exposed in each month and year, from stored daily summaries."""
    days = spark.read.parquet(run_exposure_summaries(answers_for(spark, base), scratch_path(spark, "exposure")) + "/days")
    return exposure.exposed_in(days, exposure.months_and_years(days))


# Export reports ----------------------------------------------------------------

def _text_lines(df: DataFrame, folder: str) -> None:
    """Write (export_id, line_no, line) as one CRLF text file per export.

    Creating the files takes longer than filling them, so all tasks share in it, however few
    lines there are, and each moves its own files to their place in the run's new folder.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(tasks, "export_id")
        .sortWithinPartitions("export_id", "line_no")
        .select("export_id", "line")
        .write.partitionBy("export_id")
        .option("lineSep", "\r\n")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .text(folder)
    )


def _csv_lines(df: DataFrame, columns: list[str], header: str) -> DataFrame:
    """Rows as ';'-joined text lines (NULL as empty), with a header line numbered 0."""
    line = F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    body = df.select("export_id", "row_no", line.alias("line")).withColumnRenamed("row_no", "line_no")
    heads = df.select("export_id").distinct().select("export_id", F.lit(0).cast("long").alias("line_no"), F.lit(header).alias("line"))
    return heads.unionByName(body)


def run_export_reports(spark: SparkSession, base: str, out_root: str) -> str:
    """Write the report each posted export asks for, one text file per export, and a table ``reports`` of their lengths."""
    t = load_tables(spark, base)
    ex = t.export_requests
    folder = f"{out_root.rstrip('/')}/{new_version_name()}"
    reports.quarantined_payloads(ex).write.parquet(f"{folder}/rejected")
    rows = materialize(reports.substation_rows(ex, t), "substation-rows")
    reports.report_volume(ex, rows).write.parquet(f"{folder}/substation_totals")
    reports.report_histograms(rows).write.parquet(f"{folder}/substation_histograms")
    comp = reports.report_components(ex, t)
    ccols = ["id_classe", "sap_id", "descrizione", "codice_oggetto"]
    written = {
        "substations": reports.substation_report(ex, rows),
        "components": _csv_lines(comp, ccols, ";".join(ccols)),
        "raw": reports.export_raw(ex),
    }
    for kind, lines in written.items():
        lines = materialize(lines, f"{kind}-lines")
        _text_lines(lines, f"{folder}/{kind}")
        lengths = lines.groupBy("export_id").agg(F.count(F.lit(1)).alias("lines"))
        lengths.select("export_id", F.lit(kind).alias("report"), "lines").write.mode("append").parquet(f"{folder}/reports")
    commit(spark, folder)
    return folder


def export_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Write all export reports; returns one row per written report with its line count."""
    folder = run_export_reports(spark, base, scratch_path(spark, "exports"))
    return spark.read.parquet(f"{folder}/reports")


def substation_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Write each substation report as a text file; returns the lines of all."""
    t = load_tables(spark, base)
    rows = materialize(reports.substation_rows(t.export_requests, t), "substation-rows")
    lines = materialize(reports.substation_report(t.export_requests, rows), "substation-lines")
    _text_lines(lines, scratch_path(spark, "substation-reports"))
    return lines


# Request log -----------------------------------------------------------------

def merge_request_log(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge new log rows into the request table: one current row per req_id.

    A row replaces the stored one only when it was received later; identical
    retries change nothing, so merging a batch twice gives the same table.
    """
    b = clean_requests(batch).select(*[c for c in batch.columns], "status")
    if current is None:
        return b
    both = current.unionByName(b)
    best = both.groupBy("req_id").agg(F.max("received_at").alias("received_at"))
    return both.join(best, ["req_id", "received_at"]).dropDuplicates(["req_id"]).select(*b.columns)


def run_request_log(spark: SparkSession, base: str, out_root: str) -> str:
    """Merge the request log month by month of receipt into a stored table, one version per batch."""
    t = load_tables(spark, base)
    log = t.failure_requests.withColumn("_month", F.date_trunc("month", "received_at"))
    months = [r["_month"] for r in log.select("_month").distinct().orderBy("_month").collect()]
    folder = None
    current = None
    for m in months:
        batch = log.where(F.col("_month") == F.lit(m)).drop("_month")
        merged = merge_request_log(current, batch)
        folder = f"{out_root.rstrip('/')}/{new_version_name()}"
        merged.write.parquet(folder + "/requests")
        commit(spark, folder)
        current = spark.read.parquet(folder + "/requests")
    return folder


def request_log_upsert(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "request-log")
    folder = run_request_log(spark, base, root)
    return spark.read.parquet(folder + "/requests")
