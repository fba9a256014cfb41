"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.bpe import decode, encode
from cinestat.llm.centroids import cluster_vectors
from cinestat.llm.mixing import mix_sources
from cinestat.llm.neighbours import nearest_neighbours
from cinestat.llm.page_text import main_text
from cinestat.llm.passage_quality import quality_scores
from cinestat.llm.quality_rules import apply_quality_rules
from cinestat.llm.repeated_bytes import remove_repeated_bytes
from cinestat.llm.repeated_passages import remove_repeated_passages
from cinestat.llm.resharding import reshard, with_slots, write_shards
from cinestat.llm.simhash import near_duplicates
from cinestat.llm.toxicity import toxicity_scores
from cinestat.session import run_path, table_path


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def rank_file() -> str:
    """The byte-level vocabulary of 50,256 tokens in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the bytes they decode to."""
    encoded = encode(_read(spark, sf_dir, "documents"), rank_file())
    return decode(encoded, rank_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return remove_repeated_passages(_read(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    embeddings = _read(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def long_string_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    return remove_repeated_bytes(_read(spark, sf_dir, "documents")).drop("text", "doc")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(_read(spark, sf_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mix_sources(_read(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes, read from the shard files."""
    old = write_shards(_read(spark, sf_dir, "documents"), 8, run_path(spark, "shards"))
    text = F.coalesce("doc.text", F.lit(""))
    files = reshard(old, [1] * 8, run_path(spark, "shards")).select(
        "doc.doc_id", "size", F.crc32(text.cast("binary")).alias("text_crc32"), "row_key", "shard", "old", "block", "first")
    return with_slots(files).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's statistics, and whether fixed and learned quality rules keep it."""
    verdicts = apply_quality_rules(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept")


def _remainder(parts: int) -> Column:
    """Deals documents into ``parts`` folds by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the labels is held out for checks."""
    held_out = _remainder(3) == 1
    labels = _read(spark, sf_dir, "labels").filter(~held_out)
    return _scored(toxicity_scores(_read(spark, sf_dir, "documents"), labels), held_out)


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality; a quarter of the labels is held out for checks."""
    held_out = _remainder(4) == 2
    labels = _read(spark, sf_dir, "labels").filter(~held_out)
    return _scored(quality_scores(_read(spark, sf_dir, "documents"), labels), held_out)


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's cluster among 40, after five rounds."""
    return cluster_vectors(_read(spark, sf_dir, "embeddings"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page, without the frame of its site."""
    return main_text(_read(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
