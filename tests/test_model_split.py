"""Splits of the model rows are exact, complete and, by title, never mixed."""

import math

from pyspark.sql import functions as F

from cinestat.plans.rating_model import RatingModelInputs
from tests.conftest import data_dir


def test_row_split_is_exact_and_complete(spark):
    inputs = RatingModelInputs(spark, data_dir("sf0.01"))
    split = inputs.split
    n = inputs.rows.count()
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] == math.floor(n * 0.7)
    assert counts["train"] + counts["test"] == n
    assert split.select("row_id").distinct().count() == n


def test_title_split_keeps_titles_together(spark):
    inputs = RatingModelInputs(spark, data_dir("sf0.01"), split_by="title")
    split = inputs.split
    sides = split.groupBy(F.struct("title").alias("t")).agg(F.count_distinct("split").alias("k"))
    assert sides.filter(F.col("k") > 1).count() == 0
    titles = split.select(F.struct("title")).distinct().count()
    train_titles = (split.filter(F.col("split") == "train")
                    .select(F.struct("title")).distinct().count())
    assert train_titles == math.floor(titles * 0.7)
    assert split.count() == inputs.rows.count()


def test_prediction_laws(spark):
    from cinestat.plans import rating_model

    folder = data_dir("sf0.001")
    preds = rating_model.rating_predictions(spark, folder, resamples=5)
    rows = rating_model.rating_model_table(spark, folder)
    joined = preds.join(rows.select("row_id", "country", "genre", "company", "year"), "row_id")
    per_tuple = joined.groupBy("country", "genre", "company", "year").agg(
        F.count_distinct("prediction").alias("k"))
    assert per_tuple.filter(F.col("k") > 1).count() == 0
    train = preds.filter(F.col("split") == "train")
    lo, hi = train.agg(F.min("rating"), F.max("rating")).first()
    assert preds.filter((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    assert preds.count() == rows.count()


def test_kfold_tuning_rows(spark):
    from cinestat.plans import rating_model

    rows = rating_model.tree_kfold_tuning(spark, data_dir("sf0.001")).collect()
    assert sorted(r.cp for r in rows) == [0.01, 0.05, 0.1]
    assert sum(r.selected for r in rows) == 1
    best = min(rows, key=lambda r: (r.rmse, -r.cp))
    assert best.selected
    assert all(r.mae <= r.rmse + 1e-12 for r in rows)
