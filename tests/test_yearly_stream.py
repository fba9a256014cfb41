"""The per-year table stays readable and right while batches are written and written again."""

from pathlib import Path

from pyspark.sql import functions as F

from cinestat.sources.tables import CREDIT_SCHEMA, read_credits
from cinestat.session import run_path
from cinestat.streaming.yearly import read_yearly_counts, yearly_counts
from tests.conftest import data_dir


def test_counts_after_each_arrival(spark):
    credits = read_credits(spark, data_dir("sf0.001"))
    base = run_path(spark, "yearly")
    for part in ("row_id % 2 = 0", "row_id % 2 = 1"):
        credits.filter(part).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        counts = yearly_counts(spark, f"{base}/landing", f"{base}/table", f"{base}/state")
    expected = credits.drop("row_id").distinct().groupBy("year").count()
    assert counts.exceptAll(expected).count() == 0 and expected.exceptAll(counts).count() == 0
    # what an interrupted write leaves behind, made up for the test: files without the mark of a finished job
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    counts.limit(3).write.options(**unmarked).parquet(f"{base}/table/batch=99")
    assert read_yearly_counts(spark, f"{base}/table").exceptAll(expected).count() == 0
    assert read_yearly_counts(spark, f"{base}/table").count() == expected.count()
    assert read_yearly_counts(spark, f"{base}/nothing-yet").collect() == []


def test_state_does_not_grow_with_the_length_of_texts(spark):
    # titles that hardly compress, made up for the test
    texts = F.concat(*[F.sha2(F.concat_ws(":", "id", F.lit(i)), 512) for i in range(8)])
    values = {"row_id": F.col("id"), "title": texts, "year": (F.col("id") % 3).cast("int")}
    credits = spark.range(4000).select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CREDIT_SCHEMA])
    base = run_path(spark, "yearly")
    credits.coalesce(1).write.parquet(f"{base}/landing")
    counts = yearly_counts(spark, f"{base}/landing", f"{base}/table", f"{base}/state")
    assert {r["year"]: r["count"] for r in counts.collect()} == {0: 1334, 1: 1333, 2: 1333}
    state = Path(f"{base}/state/state".removeprefix("file:"))
    assert sum(f.stat().st_size for f in state.rglob("*") if f.is_file()) < 1_000_000
