"""Questions about a few columns of the deduplicated credits shuffle only those columns."""

import pytest
from pyspark.sql import functions as F

from cinestat.operators.dedup import (
    dedup_columns, dedup_rows, dedup_table, first_of_dedup, keep_first, keep_first_table, split_by_repeats)
from cinestat.plans import entries, rating_analysis, rating_model, segmentation
from cinestat.plans.catalogue import Catalogue
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def rows(spark):
    values = [(3, "a", None, 0.0), (1, "a", None, -0.0), (2, None, "a", 0.0), (4, "ab", "c", 1.0),
              (5, "a", "bc", 1.0), (6, "ab", "c", None), (7, "ab", "c", 1.0), (None, "z", "z", 2.0), (8, "z", "z", 2.0)]
    return spark.createDataFrame(values, "row_id long, title string, person string, rating double")


def test_same_rows_as_whole_row_dedup(rows):
    found = dedup_columns(rows, "title", F.col("rating").alias("score"))
    expected = dedup_rows(rows).select("title", "rating", "row_id")
    assert sorted(map(str, found.select("title", F.col("score").alias("rating"), "row_id").collect())) == sorted(
        map(str, expected.collect()))


def test_rows_without_a_copy_are_taken_as_they_are(rows):
    single, others = split_by_repeats(rows, ["title", "person", "rating"])
    assert sorted(r["row_id"] for r in single.collect()) == [2, 5, 6]
    assert others.count() == 6
    assert sorted(map(str, dedup_table(rows).collect())) == sorted(map(str, dedup_rows(rows).collect()))


def test_crowded_bits_lose_no_row(spark, monkeypatch):
    monkeypatch.setattr("cinestat.operators.dedup._WORDS", 1)
    many = spark.range(600).selectExpr("id as row_id", "string(id % 500) as title")
    assert sorted(r["row_id"] for r in dedup_table(many).collect()) == list(range(500))


def test_whole_credits_are_aggregated_only_where_they_may_repeat(spark):
    plan = Catalogue(spark, data_dir("sf0.001")).dedup._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and "_bits" in plan


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_first_credit_of_each_title_is_kept_with_or_without_crowded_bits(spark, rows, monkeypatch, words):
    monkeypatch.setattr("cinestat.operators.dedup._WORDS", words)
    many = spark.range(600).selectExpr("600 - id as row_id", "string(id % 150) as title", "string(id) as person",
                                       "double(id) as rating")
    for df, keys in ((rows.unionByName(many), "title"), (rows, ["title", "person"])):
        expected = sorted(map(str, keep_first(df, keys).collect()))
        assert sorted(map(str, keep_first_table(df, keys).collect())) == expected


def test_whole_credits_are_sorted_only_where_they_may_be_a_first_credit(spark):
    plan = Catalogue(spark, data_dir("sf0.001")).titles._jdf.queryExecution().optimizedPlan().toString()
    assert "getbit(_bits" in plan.split("Aggregate [title", 1)[1]


def test_first_rows_and_count(rows):
    head, n = first_of_dedup(rows, 3)
    assert n == 6 and [r["row_id"] for r in head.collect()] == [1, 2, 4]
    empty, none = first_of_dedup(rows.filter("row_id < 0"), 3)
    assert none == 0 and empty.collect() == []


@pytest.mark.parametrize("query", [
    rating_analysis.null_profile, rating_analysis.rating_summary, rating_analysis.approx_rating_summary,
    rating_analysis.credits_per_year, rating_analysis.genre_rating_histogram, rating_model.model_vocabularies])
def test_names_are_not_shuffled(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("person#" in line or "title#" in line for line in shuffles)


def test_segmentation_writes_no_table_that_it_does_not_read(spark, monkeypatch):
    written = []
    monkeypatch.setattr(Catalogue, "materialize", lambda self: written.append(self) or self)
    monkeypatch.setattr(entries, "SEGMENTATION_ANALYSES", [("cardinalities", segmentation.segment_cardinalities)])
    assert entries.segmentation_entry(spark, data_dir("sf0.001")).count() == 1
    assert not written
