"""Turn raw documents into token ids for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept.  Its result is written as Parquet and read again, so a lost
executor never costs more than the current stage.  All stages but the last
return the columns of ``documents``; the last returns ``doc_id`` and ``ids``.

Null and empty texts fail the quality rules, so they end at the first stage.
A null id counts as larger than any other.  Full copies of a row share one
fate until near duplicates are dropped, which leaves one of them.  An empty
table passes through all stages, and columns beyond ``doc_id``, ``text`` and
``source`` are carried along whatever their names are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.bpe import encode
from cinestat.llm.mixing import mix_sources, take_words
from cinestat.llm.phrases import row_key
from cinestat.llm.quality_rules import apply_quality_rules
from cinestat.llm.queries import rank_file
from cinestat.llm.repeated_bytes import remove_later_passages
from cinestat.llm.simhash import keep_one_of_each, near_duplicates
from cinestat.session import stored, table_path


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the fixed and the learned quality rules keep."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    kept = apply_quality_rules(docs, labels).filter("kept").select("row_key").distinct()
    key = row_key(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return docs.select(key.alias("row_key"), F.struct("*").alias("doc")).join(
        kept.hint("shuffle_hash"), "row_key").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return keep_one_of_each(docs, near_duplicates(docs))


def drop_long_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has; those without any word left go."""
    return _recounted(remove_later_passages(docs, min_words=50).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that a weighted mix of all sources takes, repeats included."""
    return _recounted(take_words(docs, mix_sources(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text."""
    return encode(docs, rank_file())


STAGES = [
    ("quality rules", drop_rejected),
    ("near duplicates", drop_near_duplicates),
    ("long repeats", drop_long_repeats),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
