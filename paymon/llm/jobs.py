"""Text-corpus jobs ``(spark, data_dir) -> DataFrame`` over documents, embeddings and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymon.llm import (decontaminate, embeddings, language, mixing, nearcopies, packing, quality, repeats, search, sharding,
                        toxicity, webpages)
from paymon.llm.training import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2, 3 takes."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the item and the place."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _classified(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"))
    return _classified(toxicity.score_toxicity(docs, model), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned as the toxicity is."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train(docs, _table(spark, data_dir, "labels"))
    return _classified(quality.score_quality(docs, model), 0.3)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95."""
    return embeddings.near_duplicates(_table(spark, data_dir, "embeddings"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines and sentences that an earlier document already has."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"))


def language_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs, ~held_out("doc_id", 4, 2))
    return language.identify(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return webpages.extract_text(_table(spark, data_dir, "pages"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return nearcopies.near_copy_groups(_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order over 16 shards that differ by one row at most."""
    sharded = sharding.shuffle_into_shards(_table(spark, data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = search.build_index(_table(spark, data_dir, "documents"))
    return search.top_documents(index, _table(spark, data_dir, "benchmark"), 50)
