"""Repeats among phrases and windows."""

from pyspark.sql import functions as F

from cinestat.llm.phrases import repeated_windows


def test_windows_under_one_trigger_are_spread_over_tasks(spark):
    rows = [(i, i, 7, i % 300, 0, 1) for i in range(900)] + [(i, i, 7, i, 0, 1) for i in range(1000, 1100)]
    found = spark.createDataFrame(rows, "doc_id long, row_key long, trigger long, content long, start long, windows int")
    found = found.withColumn("more", F.expr("cast(null as array<struct<doc_id:long,row_key:long,start:long>>)"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        again = repeated_windows(found).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert {(r.doc_id, r.rank, r.copies) for r in again} == {(i, i // 300 + 1, 3) for i in range(900)}
    assert len({r.task for r in again}) > 1
