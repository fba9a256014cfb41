"""Whole runs: every analysis of a data folder in one job, sharing work.

For the rating analyses the deduplicated credits and the title-grain table
are written once; the segmentation needs neither, as it stores its own rows,
once.  The rating tree is fitted once for all of its outputs, and k-means
once for all segmentation outputs.  Each result is
written under one run folder; the returned table lists them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinestat.plans import rating_analysis as ra
from cinestat.plans import rating_model as rm
from cinestat.plans import samples as sa
from cinestat.plans import segmentation as sg
from cinestat.plans.catalogue import Catalogue
from cinestat.session import run_path

Analysis = Callable[[SparkSession, str], DataFrame]

RATING_ANALYSES: list[tuple[str, Analysis]] = [
    ("null_profile", ra.null_profile),
    ("table_profile", ra.table_profile),
    ("rating_density_by_genre", sa.rating_density_by_genre),
    ("rating_summary", ra.rating_summary),
    ("rating_density", sa.rating_density),
    ("missing_by_year", ra.missing_by_year),
    ("credits_per_year", ra.credits_per_year),
    ("top_genres_per_year", ra.top_genres_per_year),
    ("recent_top_genres", ra.recent_top_genres),
    ("top_genres_by_titles", ra.top_genres_by_titles),
    ("genre_trend", ra.genre_trend),
    ("genre_yoy_change", ra.genre_yoy_change),
    ("low_rated_titles", ra.low_rated_titles),
    ("top_companies_per_decade", ra.top_companies_per_decade),
    ("top_directors", ra.top_directors),
    ("rating_runtime_corr", ra.rating_runtime_corr),
    ("rating_runtime_points", sa.rating_runtime_points),
    ("rating_runtime_smooth", sa.rating_runtime_smooth),
    ("export_sample", sa.export_sample),
    ("model_vocabularies", rm.model_vocabularies),
]

SEGMENTATION_ANALYSES: list[tuple[str, Analysis]] = [
    ("segment_cardinalities", sg.segment_cardinalities),
    ("segment_vocabularies", sg.segment_vocabularies),
    ("segment_input", sg.segment_input),
    ("indicator_names", sg.indicator_names),
    ("segment_indicators", sg.segment_indicators),
    ("segments", sg.segments),
    ("kmeans_start_costs", sg.kmeans_start_costs),
    ("segment_sizes", sg.segment_sizes),
    ("segment_join_back", sg.segment_join_back),
    ("segment_join_back_distinct", sg.segment_join_back_distinct),
    ("segment_mean_rating", sg.segment_mean_rating),
    ("segment_country_mix", sg.segment_country_mix),
]

_RESULT_SCHEMA = "analysis string, rows bigint, seconds double, path string"


def _store(spark: SparkSession, base: str, name: str, df: DataFrame, started: float):
    path = f"{base}/{name}"
    df.write.parquet(path)
    rows = spark.read.parquet(path).count()
    return (name, rows, round(time.time() - started, 3), path)


def analysis_entry(spark: SparkSession, data_dir: str, resamples: int = 25) -> DataFrame:
    """The whole rating analysis: profiles, rankings, trends, correlation,
    sample export and the rating model, each result written to the run folder."""
    base = run_path(spark, "rating_analysis")
    catalogue = Catalogue.of(spark, data_dir).materialize()
    results = []
    try:
        for name, analysis in RATING_ANALYSES:
            started = time.time()
            results.append(_store(spark, base, name, analysis(spark, data_dir), started))
        started = time.time()
        for name, df in rm.rating_model_outputs(spark, data_dir, resamples).items():
            results.append(_store(spark, base, name, df, started))
            started = time.time()
    finally:
        catalogue.release()
    return spark.createDataFrame(results, _RESULT_SCHEMA)


def segmentation_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole segmentation: director input, lumping, encoding, clustering,
    decoding, join back and cluster profiles, each written to the run folder."""
    base = run_path(spark, "segmentation")
    segmentation = sg.Segmentation(spark, data_dir).activate()
    results = []
    try:
        for name, analysis in SEGMENTATION_ANALYSES:
            started = time.time()
            results.append(_store(spark, base, name, analysis(spark, data_dir), started))
    finally:
        segmentation.release()
    return spark.createDataFrame(results, _RESULT_SCHEMA)
