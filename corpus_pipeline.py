"""A training corpus from raw documents: each stage works on what the one before it kept.

Documents without a letter go, then lines that repeat across documents, then
near duplicates but for one of each group, then documents that hold
passages of the benchmark.  What is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatnet.llm import decontamination, language, line_dedup, packing, simhash
from heatnet.llm.common import ROW_KEY, held_out
from heatnet.plans.store import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter, if any language is labelled; those in a language without labels stay."""
    return language.in_known_language(docs, language.fit(docs.where(~held_out(docs["doc_id"], 4))))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the lines that stand earlier in the corpus."""
    return line_dedup.clean_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, width=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 tokens."""
    return packing.pack_documents(docs).drop(ROW_KEY)


STAGES = [
    ("language", known_languages),
    ("lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("benchmark", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
