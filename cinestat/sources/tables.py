"""Readers for the catalogue's tables.

``credits`` and ``model_extract`` hold one row per title x person x role with
the film's attributes repeated on every credit; ``row_id`` is the record's
position in its source file.  ``extract_files`` holds raw CSV extract files,
one row per delivered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinestat.functions import nan_to_null
from cinestat.session import table_path

CREDIT_COLUMNS = ["title", "year", "rating", "runtime", "genre", "contains_genre",
                  "country", "language", "company", "person", "role"]
"""The data columns of a credit, in file order (``row_id`` excluded)."""

CREDIT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("contains_genre", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("person", T.StringType()),
    T.StructField("role", T.StringType()),
])

EXTRACT_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def read_credit_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a credit table with its fixed schema; a NaN rating becomes null."""
    df = spark.read.schema(CREDIT_SCHEMA).parquet(path)
    return df.withColumn("rating", nan_to_null("rating"))


def read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main credits extract of a data folder."""
    return read_credit_table(spark, table_path(data_dir, "credits"))


def read_model_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second, smaller extract that the rating model trains on."""
    return read_credit_table(spark, table_path(data_dir, "model_extract"))


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw CSV extract files, one row per delivered file."""
    return spark.read.schema(EXTRACT_FILE_SCHEMA).parquet(
        table_path(data_dir, "extract_files"))
