"""The rating model: a tuned regression tree that predicts a credit's rating
from its country, genre, production company and year.

Vocabularies come from the full (deduplicated) credits: the ten most
frequent genres, companies and countries.  Model rows are the complete rows
of the model extract (rating, country, genre, language, person, company,
role and year all present), with values outside a vocabulary lumped to
``Other``.  Rows are split 70/30 at random with seed 42, exactly, and
repeatably on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.models.metrics import regression_errors
from cinestat.models.tree import RatingTreeModel, TreeSpec
from cinestat.models.tuning import (
    TreeRules,
    TuningResult,
    candidate_cps,
    fit_full_tree,
    fit_tuned_tree,
    kfold_tuning,
)
from cinestat.operators.encoding import lump, top_levels_long
from cinestat.operators.sampling import exact_folds, exact_split
from cinestat.plans.catalogue import Catalogue
from cinestat.session import checkpoint, run_path

LUMPED_COLUMNS = ["genre", "company", "country"]
REQUIRED_COLUMNS = ["rating", "country", "genre", "language", "person", "company", "role", "year"]
FEATURES = ["country", "genre", "company", "year"]
KFOLD_GRID = [0.01, 0.05, 0.1]
"""The cross-validation grid of cp values."""


@dataclass
class RatingModelInputs:
    """Model rows of one data folder, their split and the tree's feature layout."""

    spark: SparkSession
    data_dir: str
    vocab_size: int = 10
    train_fraction: float = 0.7
    seed: int = 42
    split_by: str = "row_id"

    @cached_property
    def catalogue(self) -> Catalogue:
        return Catalogue.of(self.spark, self.data_dir)

    @cached_property
    def vocabulary_table(self) -> DataFrame:
        return top_levels_long(self.catalogue.dedup_with(*LUMPED_COLUMNS), LUMPED_COLUMNS, self.vocab_size)

    @cached_property
    def vocabularies(self) -> dict[str, list[str]]:
        out: dict[str, list[str]] = {c: [] for c in LUMPED_COLUMNS}
        for r in self.vocabulary_table.orderBy("column", "position").collect():
            out[r["column"]].append(r["value"])
        return out

    @cached_property
    def rows(self) -> DataFrame:
        """``row_id, title, rating, country, genre, company, year`` (lumped)."""
        m = self.catalogue.model_extract.dropna(how="any", subset=REQUIRED_COLUMNS)
        lumped = {c: lump(c, self.vocabularies[c]).alias(c) for c in LUMPED_COLUMNS}
        return m.select("row_id", "title", "rating", lumped["country"], lumped["genre"],
                        lumped["company"], "year")

    @cached_property
    def split(self) -> DataFrame:
        """Model rows with ``split`` = train or test, written to the work folder."""
        labelled = exact_split(self.rows, self.train_fraction, self.seed, keys=[self.split_by])
        labelled.write.parquet(self.split_path)
        return self.spark.read.parquet(self.split_path)

    @cached_property
    def split_path(self) -> str:
        return run_path(self.spark, "model_rows_split")

    @cached_property
    def spec(self) -> TreeSpec:
        """Feature layout; each category's baseline is its first level."""
        firsts = self.rows.agg(*[F.min(c).alias(c) for c in LUMPED_COLUMNS]).first()
        return TreeSpec(["country", "genre", "company"], ["year"],
                        {c: firsts[c] for c in LUMPED_COLUMNS if firsts[c] is not None})

    @property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train")


def model_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent genres, companies and countries of the credits."""
    return RatingModelInputs(spark, data_dir).vocabulary_table


def rating_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete model-extract rows with rare genre, company and country lumped."""
    rows = RatingModelInputs(spark, data_dir).rows
    return rows.select("row_id", "rating", "country", "genre", "company", "year")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly floor(0.7 n) random model rows labelled train, the rest test."""
    return RatingModelInputs(spark, data_dir).split.select("row_id", "split")


def rating_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree's numeric predictors in long form: ``row_id, predictor, value``.

    ``year`` for every row, plus a 1.0 for each category level that is not
    its column's first (baseline) level; absent rows mean 0.
    """
    inputs = RatingModelInputs(spark, data_dir)
    base = inputs.spec.baselines
    entries = [F.struct(F.lit("year").alias("predictor"), F.col("year").cast("double").alias("value"))]
    for c in ["country", "genre", "company"]:
        entries.append(F.when(F.col(c) != F.lit(base.get(c)), F.struct(
            F.concat(F.lit(f"{c}="), F.col(c)).alias("predictor"), F.lit(1.0).alias("value"))))
    long = inputs.rows.select("row_id", F.explode(F.array(*entries)).alias("e"))
    return long.filter(F.col("e").isNotNull()).select("row_id", "e.predictor", "e.value")


def _fit(inputs: RatingModelInputs, resamples: int = 25) -> TuningResult:
    return fit_tuned_tree(inputs.spark, inputs.train, inputs.spec, "rating",
                          TreeRules(), resamples=resamples, seed=inputs.seed)


def _report(inputs: RatingModelInputs, model: RatingTreeModel, by_title: bool) -> DataFrame:
    scored = model.transform(inputs.split)
    errors = regression_errors(scored, "rating", "prediction", ["split"])
    if by_title:
        titles = scored.groupBy("split").agg(F.count_distinct(F.struct("title")).alias("titles"))
        errors = errors.join(titles, "split")
        return errors.select("split", "titles", "rows", "rmse", "mse", "mae")
    return errors.select("split", "rows", "rmse", "mse", "mae")


def _save(inputs: RatingModelInputs, result: TuningResult, name: str) -> str:
    """Save the tuned tree; the chosen cp is recorded in its metadata."""
    return result.model.save(inputs.spark, run_path(inputs.spark, name))


def rating_model_report(spark: SparkSession, data_dir: str, resamples: int = 25) -> DataFrame:
    """Tune, fit and save the rating tree; rmse, mse and mae on train and test."""
    inputs = RatingModelInputs(spark, data_dir)
    result = _fit(inputs, resamples)
    _save(inputs, result, "rating_tree")
    return _report(inputs, result.model, by_title=False)


def rating_model_report_by_title(spark: SparkSession, data_dir: str,
                                 resamples: int = 25) -> DataFrame:
    """As :func:`rating_model_report` with whole titles on one side of the split."""
    inputs = RatingModelInputs(spark, data_dir, split_by="title")
    result = _fit(inputs, resamples)
    _save(inputs, result, "rating_tree_by_title")
    return _report(inputs, result.model, by_title=True)


def tree_bootstrap_tuning(spark: SparkSession, data_dir: str, resamples: int = 25) -> DataFrame:
    """The three candidate cps with their mean out-of-bag rmse and mae."""
    result = _fit(RatingModelInputs(spark, data_dir), resamples)
    return spark.createDataFrame(result.rows, "cp double, rmse double, mae double, selected boolean")


def tree_kfold_tuning(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """5-fold cross-validation of the tree over cp 0.01, 0.05 and 0.1."""
    inputs = RatingModelInputs(spark, data_dir)
    train = exact_folds(inputs.train.select("row_id", *FEATURES, "rating"), folds, inputs.seed)
    result = kfold_tuning(spark, checkpoint(train), inputs.spec, "rating",
                          KFOLD_GRID, TreeRules(), k=folds)
    return spark.createDataFrame(result.rows, "cp double, rmse double, mae double, selected boolean")


def rating_predictions(spark: SparkSession, data_dir: str, resamples: int = 25) -> DataFrame:
    """Every model row with its split, true rating and the tuned tree's prediction."""
    inputs = RatingModelInputs(spark, data_dir)
    model = _fit(inputs, resamples).model
    return model.transform(inputs.split).select("row_id", "split", "rating", "prediction")


def test_rows_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the rating model per lumped country."""
    split = RatingModelInputs(spark, data_dir).split
    return (split.filter(F.col("split") == "test").groupBy("country")
            .agg(F.count(F.lit(1)).alias("n")))


def model_persist_reload(spark: SparkSession, data_dir: str, resamples: int = 25) -> DataFrame:
    """Save the tuned tree, reload it in a new session, score the test rows twice."""
    inputs = RatingModelInputs(spark, data_dir)
    result = _fit(inputs, resamples)
    path = _save(inputs, result, "rating_tree_persisted")
    test = inputs.split.filter(F.col("split") == "test").select("row_id", *FEATURES)
    before = result.model.transform(test).select("row_id", F.col("prediction").alias("before"))

    fresh = spark.newSession()
    reloaded = RatingTreeModel.load(fresh, path)
    fresh_test = (fresh.read.parquet(inputs.split_path).filter(F.col("split") == "test")
                  .select("row_id", *FEATURES))
    after_path = run_path(spark, "rating_tree_reloaded_scores")
    reloaded.transform(fresh_test).select("row_id", F.col("prediction").alias("after")) \
        .write.parquet(after_path)
    after = spark.read.parquet(after_path)
    return before.join(after, "row_id", "full_outer").select("row_id", "before", "after")


def tree_cp_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruning sequence of the tree grown on all training rows."""
    inputs = RatingModelInputs(spark, data_dir)
    _, table = fit_full_tree(spark, inputs.train, inputs.spec, "rating", TreeRules(), floors=(0.0,))
    candidates = len(candidate_cps(table))
    return spark.createDataFrame([(float(c), i < candidates) for i, c in enumerate(table)],
                                 "cp double, candidate boolean")


def unrated_title_predictions(spark: SparkSession, data_dir: str, resamples: int = 25) -> DataFrame:
    """The tuned tree's rating for every title of the credits that nobody rated.

    A title is described by its first credit that has country, genre, company
    and year; a title without one is left out.
    """
    inputs = RatingModelInputs(spark, data_dir)
    model = _fit(inputs, resamples).model
    credits = inputs.catalogue.credits
    complete = F.greatest(*[F.col(c).isNull() for c in FEATURES]) == F.lit(False)
    titles = credits.groupBy("title").agg(
        F.count("rating").alias("ratings"), F.min(F.when(complete, F.col("row_id"))).alias("row_id"))
    chosen = titles.filter("ratings = 0 and row_id is not null").select("row_id")
    describing = credits.filter(F.col("rating").isNull() & complete)  # no other credit can be chosen
    rows = describing.select("row_id", "title", *FEATURES).join(chosen, "row_id")
    for c in LUMPED_COLUMNS:
        rows = rows.withColumn(c, lump(c, inputs.vocabularies[c]))
    return model.transform(rows).select("title", "country", "genre", "company", "year", "prediction")


def rating_model_importance(spark: SparkSession, data_dir: str, resamples: int = 25) -> DataFrame:
    """How much of the training error the splits on each predictor remove in the tuned tree."""
    inputs = RatingModelInputs(spark, data_dir)
    nodes = _fit(inputs, resamples).model.nodes
    gains = dict.fromkeys(FEATURES, 0.0)
    for node in nodes.values():
        if node.is_split:
            below = nodes[2 * node.id].sse + nodes[2 * node.id + 1].sse
            gains[inputs.spec.names[node.feature]] += max(0.0, node.sse - below)
    total = sum(gains.values())
    return spark.createDataFrame([(p, g, g / total if total else None) for p, g in gains.items()],
                                 "predictor string, gain double, share double")


def rating_model_outputs(spark: SparkSession, data_dir: str,
                         resamples: int = 25) -> dict[str, DataFrame]:
    """Fit and save the tuned tree once; its report, tuning, predictions and
    per-country test counts."""
    inputs = RatingModelInputs(spark, data_dir)
    result = _fit(inputs, resamples)
    _save(inputs, result, "rating_tree")
    tuning = spark.createDataFrame(result.rows, "cp double, rmse double, mae double, selected boolean")
    scored = result.model.transform(inputs.split)
    return {
        "rating_model_report": _report(inputs, result.model, by_title=False),
        "tree_bootstrap_tuning": tuning,
        "rating_predictions": scored.select("row_id", "split", "rating", "prediction"),
        "test_rows_by_country": test_rows_by_country(spark, data_dir),
    }
