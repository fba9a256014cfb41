"""Hand-worked cases for the operators."""

import math

import pytest
from pyspark.sql import functions as F

from cinestat.functions import decade_label, exact_mean
from cinestat.operators.dedup import dedup_rows, keep_first
from cinestat.operators.encoding import lump, top_levels_long
from cinestat.operators.sampling import (
    bernoulli_sample,
    exact_folds,
    exact_sample,
    exact_split,
    sample_size,
)


def test_keep_first_depends_on_filter_order(spark):
    df = spark.createDataFrame([(1, "A", "actor"), (2, "A", "director"), (3, "B", "director")],
                               "row_id long, title string, role string")
    first_then = keep_first(df, "title").filter(F.col("role") == "director")
    then_first = keep_first(df.filter(F.col("role") == "director"), "title")
    assert sorted(r.title for r in first_then.collect()) == ["B"]
    assert sorted(r.title for r in then_first.collect()) == ["A", "B"]


def test_dedup_keeps_smallest_row_id_and_null_equals_null(spark):
    df = spark.createDataFrame([(5, "x", None), (2, "x", None), (3, "y", 1.0), (4, "y", 2.0)],
                               "row_id long, t string, r double")
    out = sorted((r.row_id, r.t) for r in dedup_rows(df).collect())
    assert out == [(2, "x"), (3, "y"), (4, "y")]


def test_decade_labels_sort_missing_first(spark):
    df = spark.createDataFrame([(1999,), (2000,), (None,)], "year int")
    labels = [r.d for r in df.select(decade_label("year").alias("d")).orderBy(F.desc("d")).collect()]
    assert labels == ["NAs", "2000s", "1990s"]


def test_lump_and_vocabulary(spark):
    df = spark.createDataFrame([("c",), ("c",), ("a",), ("b",), (None,)], "v string")
    top = top_levels_long(df, ["v"], 2).orderBy("position").collect()
    assert [r.value for r in top] == ["c", "a"]
    out = [r.v for r in df.select(lump("v", ["c", "a"]).alias("v")).collect()]
    assert out == ["c", "c", "a", "Other", "Other"]


@pytest.mark.parametrize("n,fraction,rounding,expected", [
    (10, 0.7, "floor", 7), (90, 0.7, "floor", 62), (250, 0.01, "half_even", 2),
    (350, 0.01, "half_even", 4)])
def test_sample_sizes(n, fraction, rounding, expected):
    assert sample_size(n, fraction, rounding) == expected


def test_exact_sample_and_split_are_exact_and_stable(spark):
    df = spark.range(0, 1234).withColumnRenamed("id", "row_id")
    a = {r.row_id for r in exact_sample(df, 0.1, 7).collect()}
    b = {r.row_id for r in exact_sample(df.repartition(13), 0.1, 7).collect()}
    assert len(a) == 123 and a == b
    split = exact_split(df, 0.7, 42)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 863, "test": 371}
    folds = exact_folds(df, 5, 42).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert sum(sizes) == 1234 and sizes[-1] - sizes[0] <= 1


def test_bernoulli_sample_keeps_repeats_together(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("v"))
    kept = bernoulli_sample(df, 0.1, 3, ["v"])
    per_value = kept.groupBy("v").count()
    assert per_value.filter(F.col("count") != 4).count() == 0
    n = per_value.count()
    assert abs(n - 500) <= 4 * math.sqrt(5000 * 0.1 * 0.9)


def test_exact_mean_of_tenths(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,)], "r double")
    assert df.agg(exact_mean("r").alias("m")).first().m == 0.2
