"""The corpus operators applied to a folder of tables, ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatnet.llm import archive, decontamination, exact_dedup, language, line_dedup, packing, secret_scan, sharding, simhash, vector_codes
from heatnet.llm.common import ROW_KEY, held_out
from heatnet.session import scratch_path

SHARD_BYTES = 64 << 20
URL_RULES = (
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the one that stays of all with equal text."""
    return exact_dedup.exact_duplicates(_table(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, base, "documents"), width=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, base, "documents"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the share of it that lies in benchmark passages."""
    found = decontamination.contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.drop(ROW_KEY)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page's record, written to an archive and read back."""
    path = scratch_path(spark, "archive")
    archive.write_archive(_table(spark, base, "pages"), path)
    return archive.records(archive.read_archive(spark, path))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from the three quarters of them that are not held out."""
    docs = _table(spark, base, "documents")
    apart = held_out(F.col("doc_id"), 4)
    found = language.identify(docs, language.fit(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard, none over 64 MiB of text but for single documents."""
    return sharding.assign_shards(_table(spark, base, "documents"), SHARD_BYTES).drop(ROW_KEY)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the places of its secrets, those of known and those of learned formats."""
    return secret_scan.find_secrets(_table(spark, base, "documents")).drop(ROW_KEY)


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document less the lines that stand, up to one edit, earlier in the corpus."""
    return line_dedup.repeated_lines(_table(spark, base, "documents"))


def vector_codes_of_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable vector's code and error, with the error of its label and a digest of the codebooks."""
    codes, codebook = vector_codes.compress(_table(spark, base, "embeddings"))
    found = vector_codes.with_label_error(codes).select("vec_id", "code", "error", "label_error")
    return found.withColumn("codebooks_sha256", F.lit(vector_codes.codebook_digest(codebook)))
