"""Corpus preparation stages: functions of (spark, docs, tables_dir) that return a DataFrame.

All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, language_id, packing, passages, shingle_join
from eventide.llm.queries import vocabulary


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and the other columns as one, out of the way of an operator's own names."""
    return docs.select("doc_id", "text", F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "text")).alias("__row"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(*("text" if c == "text" else F.col(f"__row.`{c}`") for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text has no letter or resembles no language of the corpus."""
    return _unpacked(language_id.predict(_packed(docs), language_id.fit(docs)).where("accepted"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, similarity 0.8).

    Documents without words are in no group and stay; of equal rows one stays.
    """
    firsts = shingle_join.similar_documents(docs).where("is_first").select(F.col("text_key").alias("__key"))
    return (docs.withColumn("__key", F.xxhash64("doc_id", "text")).join(firsts, "__key", "left_semi")
            .dropDuplicates(["__key"]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier; drop documents of which nothing is left."""
    return _unpacked(passages.remove_repeated_passages(_packed(docs)).where("n_removed < n_words"), docs)


def drop_benchmark_overlaps(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))  # ids may be null or repeated
    found = decontamination.find_overlaps(keyed.select(F.col("__key").alias("doc_id"), "text"), benchmark)
    return keyed.join(found.select(F.col("doc_id").alias("__key")).distinct(), "__key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    return packing.pack(packing.tokenise(docs, vocabulary()))
