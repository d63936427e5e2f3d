"""Prepare a corpus for training: from raw documents to packed token sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import stages
from eventide.session import new_work_dir

STAGES = [
    ("language ID", stages.keep_known_languages),
    ("near duplicates", stages.keep_one_of_each_group),
    ("repeated passages", stages.cut_repeated_passages),
    ("benchmark decontamination", stages.drop_benchmark_overlaps),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored and read by the next stage."""
    path = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
