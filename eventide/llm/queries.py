"""The operators over whole tables: functions of (spark, tables_dir).

Each reads ``<tables_dir>/<name>.parquet`` and returns one compact row for each input row or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination, histogram_sort, language_id, line_frequency, log_bilinear, packing, passages, quality_classifier,
    ranked_search, shingle_join, token_alignment, training_order, url_filters,
)
from eventide.session import new_work_dir


#: Host, start of the path, and what to do with the URLs below it.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int):
    """A document's fold: learning and judging use different folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def line_frequency_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document, and whether it passes the quality rules."""
    return line_frequency.judge_documents(_table(spark, tables_dir, "documents")).drop("removed_lines")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items found in documents, also with replaced words."""
    return decontamination.find_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.85 on four-word shingles."""
    return shingle_join.similar_documents(_table(spark, tables_dir, "documents"), words=4, percent=85).drop("text_key", "is_first")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 2,048 tokens."""
    pieces = packing.tokenise(_table(spark, tables_dir, "documents"), vocabulary())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four folds in five."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(docs.join(labels, "doc_id").where(_fold(5) != 0))
    return quality_classifier.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to block each page's URL; aliases that no rule fits share a decision."""
    pages = _table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filters.judge_urls(pages, url_filters.alias_links(pages).union(url_filters.page_links(pages)), rules)


def training_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token sequences in training order; return the slot of each sequence."""
    return training_order.write_training_order(
        _table(spark, tables_dir, "documents"), vocabulary(), new_work_dir(spark, "training-shards"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of near equal bytes."""
    text_crc32 = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    shards = histogram_sort.shard_documents(_table(spark, tables_dir, "documents"), 40, {"text_crc32": text_crc32})
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier in the documents; fingerprint what stays."""
    return passages.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(passages.joined_words(F.col("text")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three folds in four."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(_fold(4) != 2))
    return language_id.predict(docs.drop("lang"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    aligned = token_alignment.align_documents(_table(spark, tables_dir, "documents"), vocabulary(), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select("doc_id", *token_alignment.COUNTS, digest)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from the texts of four folds in five."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = log_bilinear.fit(docs.where(_fold(5) != 1))
    return log_bilinear.score(docs, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.words.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
