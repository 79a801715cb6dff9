"""Web pages as a content-addressed WARC archive.

An archive is two tables.  ``headers`` has the exact header of every record,
``payloads`` every distinct payload once, under its SHA-256 digest.  Joining
them gives back the original records; each payload is hashed again on reading,
and a payload that no longer matches its digest stops the read.
``export_warc`` writes the records as ordinary WARC files.

Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
the smallest ``page_id`` becomes a response record and the others revisit
records that refer to it; smaller payloads are always responses.

Null payloads count as empty.  Of repeated rows one is the response, the
others revisit it.  A null ``page_id`` sorts last.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatnet.llm.common import ROW_KEY, with_row_key, without_rows
from heatnet.plans.store import materialize

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(date: str) -> Column:
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(END))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    uri = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("about:blank")), r"[\x00-\x20\x7f]", "_")
    revisit = F.col("revisits")
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", page("first_id")), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("n_bytes")).cast("string")),
        F.lit(END),
    )


def write_archive(pages: DataFrame, path: str, least_bytes: int = 100, written_at: datetime | None = None) -> None:
    """Store ``pages`` (``page_id, url, html``) under the folder ``path``."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = with_row_key(pages)
    facts = materialize(
        rows.select(ROW_KEY, F.col("page_id").cast("long"), "url", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n_bytes")),
        "page-digests",
    )
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), F.col("page_id").alias("first_id"), F.col(ROW_KEY).alias("first_row"))
    firsts = materialize(facts.groupBy("digest").agg(F.min(order).alias("first")).select("digest", "first.*"), "first-pages")
    records = materialize(facts.join(firsts, "digest").withColumn("repeated", F.col(ROW_KEY) != F.col("first_row")), "page-records")
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisits = records.withColumn("revisits", F.col("repeated") & (F.col("n_bytes") >= least_bytes))
    revisits.select("digest", _header(date).alias("header")).write.parquet(f"{path}/headers")
    once = without_rows(rows, records.where("repeated"))
    once.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``header, digest, payload, n_bytes``, the payload verified against the digest."""
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    checked = stored.select(
        "digest",
        "payload",
        F.when(sound, F.octet_length("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("n_bytes"),
    )
    return spark.read.parquet(f"{path}/headers").join(checked, "digest")


def header_field(name: str) -> Column:
    """A header's value, empty where the header has none."""
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)


def records(archive: DataFrame) -> DataFrame:
    """Per record of ``read_archive`` the facts that its header states, and its payload's size."""

    def page(field: str) -> Column:
        return F.regexp_extract(header_field(field), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    return archive.select(
        page("WARC-Record-ID").alias("page_id"),
        F.col("n_bytes").cast("long").alias("payload_bytes"),
        F.substring_index(header_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )


def export_warc(archive: DataFrame, path: str) -> None:
    """Write the records of ``read_archive`` as gzipped WARC files into the folder ``path``."""
    block = F.when(header_field("WARC-Type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    records_ = archive.select(F.concat("header", block).alias("value"))
    records_.write.option("lineSep", END * 2).option("compression", "gzip").text(path)
