"""A corpus from raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``. Its result is written as Parquet, and the next stage
reads it back: quality rules drop poor documents, near-duplicates shrink to one document each,
secrets are masked, sources are mixed to their target weights, and what remains is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speedwatch.llm import jobs, mixing, packing, quality, secret_scan, simhash
from speedwatch.session import checkpoint_root, run_folder
from speedwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return simhash.keep_one_of_each(docs, width=3, most=2)


def secret_scans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secret_scan.mask_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return mixing.mixed_documents(docs, jobs.text_domain(), jobs.MIX, ratio=jobs.MIX_RATIO)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scans", secret_scans),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the packed sequences' pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
