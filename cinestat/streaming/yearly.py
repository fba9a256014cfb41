"""Credits per release year, kept current while credit records stream in.

Records arrive as parquet files in a landing folder (in file order).  Exact
repeats must count once however far apart they arrive, so the stream
removes duplicates over all data columns with state kept across batches
(a NaN rating is read as null first), then counts per year.  The state holds
two hashes of each credit, not its texts, so it takes a fraction of the room
that the credits take.  The complete
per-year table is written after every batch, into a folder of its own, so
readers find the last complete one at any time.  State lives in the
checkpoint folder; the RocksDB state store is used unless the session
configures another, so the set of seen credits can exceed memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions import nan_to_null, row_marks
from cinestat.sources.tables import CREDIT_COLUMNS, CREDIT_SCHEMA

_COUNTS = "year int, count long"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_yearly_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start the counting stream; returns the StreamingQuery."""
    if not spark.conf.get(_STATE_STORE, None):
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    credits = (spark.readStream.schema(CREDIT_SCHEMA)
               .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    cleaned = credits.withColumn("rating", nan_to_null("rating"))
    distinct = cleaned.select("year", *row_marks(*CREDIT_COLUMNS)).dropDuplicates(["_mark0", "_mark1"])
    counts = distinct.groupBy("year").agg(F.count(F.lit(1)).alias("count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_yearly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts after the newest complete batch; no rows before the first one.

    A batch is complete once Spark has put the ``_SUCCESS`` file into its folder.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    batches = [int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found or []]
    if not batches:
        return spark.createDataFrame([], _COUNTS)
    return spark.read.schema(_COUNTS).parquet(f"{table}/batch={max(batches)}")


def yearly_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  files_per_batch: int = 1) -> DataFrame:
    """Process every file now in the landing folder, then return the table."""
    query = start_yearly_counts(spark, landing, table, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_yearly_counts(spark, table)
