"""Results that have no SQL are held to what must be true of them."""

import pytest
from pyspark.sql import functions as F

from cinestat.plans import rating_analysis, rating_model, segmentation
from tests.conftest import data_dir

FEATURES = ["country", "genre", "company", "year"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_importance_is_the_error_that_the_tree_removes(spark, folder):
    gains = rating_model.rating_model_importance(spark, folder, resamples=5).collect()
    train = rating_model.rating_predictions(spark, folder, resamples=5).filter("split = 'train'")
    before, after = train.agg(F.var_pop("rating") * F.count("rating"),
                              F.sum((F.col("rating") - F.col("prediction")) ** 2)).first()
    assert {r.predictor for r in gains} == set(FEATURES)
    assert min(r.gain for r in gains) >= 0
    assert sum(r.gain for r in gains) == pytest.approx(before - after)
    assert all(r.share == pytest.approx(r.gain / (before - after)) for r in gains)


def test_unrated_titles_get_the_prediction_of_rated_ones(spark, folder):
    found = rating_model.unrated_title_predictions(spark, folder, resamples=5).cache()
    credits = rating_analysis.credits_dedup(spark, folder).toPandas()
    credits["title"] = credits["title"].fillna("(none)")
    unrated = credits[credits.groupby("title")["rating"].transform("count") == 0]
    first = unrated.dropna(subset=FEATURES).sort_values("row_id").drop_duplicates("title")
    assert len(first)
    assert ({(r.title or "(none)", r.year) for r in found.collect()}
            == set(zip(first["title"], first["year"].astype(int))))
    # the tree knows nothing but the features, so equal ones share a prediction, rated or not
    scored = rating_model.rating_predictions(spark, folder, resamples=5).join(
        rating_model.rating_model_table(spark, folder).select("row_id", *FEATURES), "row_id")
    both = scored.select(*FEATURES, "prediction").unionByName(found.select(*FEATURES, "prediction"))
    assert both.groupBy(FEATURES).agg(F.count_distinct("prediction").alias("k")).filter("k != 1").count() == 0
    low, high = scored.filter("split = 'train'").agg(F.min("rating"), F.max("rating")).first()
    assert found.filter(~F.col("prediction").between(low, high) | F.col("prediction").isNull()).count() == 0


def test_report_by_title_counts_every_row_once(spark, folder):
    report = {r.split: r for r in rating_model.rating_model_report_by_title(spark, folder, resamples=5).collect()}
    rows, titles = rating_model.RatingModelInputs(spark, folder).rows.agg(
        F.count("*"), F.count_distinct(F.struct("title"))).first()
    assert report["train"].rows + report["test"].rows == rows
    assert report["train"].titles == int(titles * 0.7) and report["test"].titles == titles - int(titles * 0.7)
    assert all(r.rmse ** 2 == pytest.approx(r.mse) and r.mae <= r.rmse for r in report.values())


def test_pruning_sequence_falls_to_zero(spark, folder):
    rows = rating_model.tree_cp_table(spark, folder).collect()
    values = [r.cp for r in rows]
    assert values == sorted(set(values), reverse=True) and values[-1] == 0 and values[0] < 1
    assert [r.candidate for r in rows] == [i < 3 for i in range(len(rows))]


def test_estimates_are_near_the_exact_profile(spark, folder):
    exact = {r.column: r.distinct_values for r in rating_analysis.cardinality_profile(spark, folder).collect()}
    rough = {r.column: r.approx_distinct for r in rating_analysis.approx_cardinality_profile(spark, folder).collect()}
    assert rough == {c: pytest.approx(n, rel=0.05) for c, n in exact.items()}
    ratings = sorted(r.rating for r in rating_analysis.credits_dedup(spark, folder).filter("rating is not null").collect())
    exact, rough = (f(spark, folder).first() for f in (rating_analysis.rating_summary, rating_analysis.approx_rating_summary))
    assert (rough.mean, rough.min, rough.max) == (exact.mean, exact.min, exact.max)
    assert rough.sd == pytest.approx(exact.sd)
    middle, reach = len(ratings) // 2, len(ratings) // 100 + 1
    assert ratings[middle - reach] <= rough.median <= ratings[middle + reach]


def test_cluster_means_add_up(spark, folder):
    means = {r.cluster: r for r in segmentation.segment_mean_rating(spark, folder).collect()}
    sizes = {r.cluster: r["size"] for r in segmentation.segment_sizes(spark, folder).collect()}
    mean = segmentation.segment_input(spark, folder).agg(F.avg("rating")).first()[0]
    assert sum(means[c].mean_rating * n for c, n in sizes.items()) / sum(sizes.values()) == pytest.approx(mean)
    ranked = sorted(means.values(), key=lambda r: (-r.mean_rating, r.cluster))
    assert [r.position for r in ranked] == list(range(1, 11))
