"""The rating analysis: profiles, rankings, trends and correlations.

Every function takes a session and the data folder and returns a DataFrame.
"Dedup" is the credits with exact repeats removed (first in file order
kept, a NaN rating read as null); "title grain" is one row per title, its
first deduplicated credit, which is taken from the raw credits directly
(see :mod:`cinestat.plans.catalogue`).  Credit-grain questions count a film once per
credit; title-grain questions once per title.  Means of ratings are exact
(ratings are tenths), so ties are decided on exact values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions import decade_label, exact_mean
from cinestat.operators.correlation import corr_matrix
from cinestat.operators.dedup import keep_first
from cinestat.operators.profile import (
    approx_cardinality_profile as _approx_cardinality,
    cardinality_profile as _cardinality,
    first_seen,
    null_profile as _null_profile,
    summary_stats,
    table_profile as _table_profile,
)
from cinestat.operators.ranking import order_levels, top_k_per_group
from cinestat.operators.trends import percent_change, share_of_group
from cinestat.plans.catalogue import Catalogue, write_table
from cinestat.session import run_path
from cinestat.sources.tables import CREDIT_COLUMNS

PROMINENT_GENRES = ["Drama", "Documentary", "Comedy", "Action", "Crime"]
"""The five genres followed by the yearly trend chart."""


# --- cleaned base tables ---------------------------------------------------

def credits_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits without exact repeats, first in file order kept; written out."""
    cat = Catalogue(spark, data_dir)
    return write_table(cat.dedup, run_path(spark, "credits_dedup"))


def titles_first_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per title: its first deduplicated credit; written for reuse."""
    cat = Catalogue(spark, data_dir)
    return write_table(cat.titles, run_path(spark, "titles_first_credit"))


# --- profiles --------------------------------------------------------------

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per credits column (NaN ratings count as missing)."""
    missing = sum(F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(CREDIT_COLUMNS))
    credits = Catalogue.of(spark, data_dir).dedup_with(missing.alias("missing"))
    present = [F.when(F.col("missing").bitwiseAND(1 << i) == 0, True).alias(c) for i, c in enumerate(CREDIT_COLUMNS)]
    return _null_profile(credits.select(*present), CREDIT_COLUMNS)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column types and the first ten values in file order."""
    return _table_profile(*Catalogue.of(spark, data_dir).first_credits(10))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per column, a missing value counted once."""
    return _cardinality(Catalogue.of(spark, data_dir).dedup, CREDIT_COLUMNS)


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column (HyperLogLog++, ~1% error).

    Exact repeats do not change distinct counts, so the estimate is taken
    over the raw credits and skips the deduplication shuffle.
    """
    return _approx_cardinality(Catalogue.of(spark, data_dir).credits, CREDIT_COLUMNS)


def genre_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genres in the order they first appear in the file.

    A repeated record never comes first, so the raw credits give the same rows.
    """
    return first_seen(Catalogue.of(spark, data_dir).credits, "genre")


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, sample sd, min and max of ratings, credit grain."""
    return summary_stats(Catalogue.of(spark, data_dir).dedup_with("rating"), "rating")


def approx_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`rating_summary` with a sketch-based median for huge extracts."""
    return summary_stats(Catalogue.of(spark, data_dir).dedup_with("rating"), "rating", exact_median=False)


def genre_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of each genre in bins of a tenth, credit grain; the data behind the density curves."""
    rated = Catalogue.of(spark, data_dir).dedup_with("genre", "rating").filter(F.col("rating").isNotNull())
    return rated.groupBy("genre", F.round(F.col("rating") * 10).cast("int").alias("tenths")).agg(
        F.count(F.lit(1)).alias("n"))


# --- counts per year and decade --------------------------------------------

def missing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per year where both contains_genre and country are missing."""
    d = Catalogue.of(spark, data_dir).dedup_with("year", "contains_genre", "country")
    return (d.filter(F.col("contains_genre").isNull() & F.col("country").isNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first("year")))


def credits_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits (not films) per release year, the yearly volume series."""
    d = Catalogue.of(spark, data_dir).dedup_with("year")
    return d.groupBy("year").agg(F.count(F.lit(1)).alias("count"))


def titles_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per decade label (``1990s``; ``NAs`` for a missing year)."""
    t = Catalogue.of(spark, data_dir).titles_with("year")
    return (t.groupBy(decade_label("year").alias("decade"))
            .agg(F.count(F.lit(1)).alias("titles")))


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of the titles of its decade."""
    t = Catalogue.of(spark, data_dir).titles_with("year", "genre").filter(F.col("genre").isNotNull())
    t = t.withColumn("decade", decade_label("year"))
    return share_of_group(t, "decade", "genre", count="titles").select(
        "decade", "genre", "titles", "share")


# --- rankings ----------------------------------------------------------------

def genre_year_means(titles: DataFrame) -> DataFrame:
    """Mean rating of each genre in each year after 1904, titles without either left out."""
    rated = titles.filter(F.col("rating").isNotNull() & (F.col("year") > 1904)
                          & F.col("genre").isNotNull())
    return rated.groupBy("year", "genre").agg(exact_mean("rating").alias("avg_score"))


def top_genres_per_year_from(titles: DataFrame) -> DataFrame:
    """Best-rated genres per year with average ranks for ties, rank < 4."""
    means = genre_year_means(titles)
    top = top_k_per_group(means, "year", "avg_score", 3, ties="average", out="rank")
    return top.select("year", "genre", "avg_score", "rank")


def top_genres_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-rated genres of each year, title grain, average ranks."""
    return top_genres_per_year_from(Catalogue.of(spark, data_dir).titles_with("year", "genre", "rating"))


def recent_top_genres(spark: SparkSession, data_dir: str, after: int = 2017) -> DataFrame:
    """Top genres of years after ``after``, genres ordered by mean score."""
    top = top_genres_per_year_from(Catalogue.of(spark, data_dir).titles_with("year", "genre", "rating"))
    recent = top.filter(F.col("year") > after)
    positions = order_levels(recent, "genre", "avg_score")
    return recent.join(positions, "genre").select(
        "year", "genre", "avg_score", "rank", "position")


def top_genres_by_titles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k genres with most titles (genre filtered before title grain)."""
    c = Catalogue.of(spark, data_dir).credits.filter(F.col("genre").isNotNull())
    films = keep_first(c.select("row_id", "title", "genre"), "title").groupBy("genre").agg(F.count(F.lit(1)).alias("films"))
    return films.orderBy(F.desc("films"), F.asc("genre")).limit(k)


def low_rated_titles(spark: SparkSession, data_dir: str, genre: str = "Crime",
                     year: int = 2020, below: float = 5.65) -> DataFrame:
    """Titles of one genre and year rated below a threshold, lowest first."""
    c = Catalogue.of(spark, data_dir).credits
    sel = c.filter((F.col("genre") == genre) & (F.col("year") == year)
                   & (F.col("rating") < below))
    first = keep_first(sel.select("row_id", "title", "year", "genre", "rating"), "title")
    return first.orderBy("rating", "row_id").select("title", "rating")


def top_companies_per_decade(spark: SparkSession, data_dir: str, k: int = 3,
                             min_films: int = 5) -> DataFrame:
    """Best-rated companies per decade among those with > min_films titles."""
    t = Catalogue.of(spark, data_dir).titles_with("year", "rating", "company").filter(F.col("rating").isNotNull())
    t = t.withColumn("decade", decade_label("year"))
    stats = (t.groupBy("decade", "company")
             .agg(exact_mean("rating").alias("avg_rating"),
                  F.count(F.lit(1)).alias("films"))
             .filter(F.col("films") > min_films))
    top = top_k_per_group(stats, "decade", "avg_rating", k, ties="first",
                          tiebreak=[F.asc_nulls_last("company")], out="ranking")
    return top.select("decade", "company", "avg_rating", "films", "ranking").orderBy(
        F.desc("decade"), "ranking")


def _top_directors(rows: DataFrame, k: int, min_films: int) -> DataFrame:
    stats = (rows.groupBy(F.col("person").alias("name"))
             .agg(exact_mean("rating").alias("avg_score"),
                  F.count(F.lit(1)).alias("films"))
             .filter(F.col("films") > min_films))
    return stats.orderBy(F.desc("avg_score"), F.asc_nulls_last("name")).limit(k)


def top_directors(spark: SparkSession, data_dir: str, k: int = 5,
                  min_films: int = 20) -> DataFrame:
    """Best-rated directors with > min_films titles, via each title's first credit."""
    t = Catalogue.of(spark, data_dir).titles_with("person", "role", "rating")
    rows = t.filter((F.col("role") == "director") & F.col("rating").isNotNull())
    return _top_directors(rows, k, min_films)


def top_directors_per_credit(spark: SparkSession, data_dir: str, k: int = 5,
                             min_films: int = 20) -> DataFrame:
    """Best-rated directors with > min_films titles, every directed title counted."""
    c = Catalogue.of(spark, data_dir).credits
    rows = c.filter((F.col("role") == "director") & F.col("rating").isNotNull())
    return _top_directors(keep_first(rows.select("row_id", "title", "person", "rating"), ["title", "person"]), k, min_films)


# --- trends ------------------------------------------------------------------

def genre_trend(spark: SparkSession, data_dir: str, since: int = 2014) -> DataFrame:
    """Yearly mean rating of the prominent genres after ``since``, title grain."""
    c = Catalogue.of(spark, data_dir).credits
    sel = c.filter(F.col("rating").isNotNull() & F.col("genre").isin(PROMINENT_GENRES))
    first = keep_first(sel.select("row_id", "title", "year", "genre", "rating"), "title").filter(F.col("year") > since)
    return first.groupBy("year", "genre").agg(exact_mean("rating").alias("avg_score"))


def genre_yoy_change(spark: SparkSession, data_dir: str, genre: str = "Crime",
                     first_year: int = 2015, last_year: int = 2020) -> DataFrame:
    """Year-over-year percent change of one genre's mean rating."""
    c = Catalogue.of(spark, data_dir).credits
    sel = c.filter((F.col("genre") == genre) & (F.col("year") >= first_year)
                   & (F.col("year") <= last_year))
    means = (keep_first(sel.select("row_id", "title", "year", "genre", "rating"), "title").groupBy("year")
             .agg(exact_mean("rating").alias("mean_score")))
    return percent_change(means, "mean_score", "year").select(
        "year", "mean_score", "score_last_year", "percent_change", "is_growth")


def genre_yoy_change_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year percent change of the mean rating, every genre."""
    c = Catalogue.of(spark, data_dir).credits
    sel = c.filter(F.col("genre").isNotNull() & F.col("year").isNotNull())
    means = (keep_first(sel.select("row_id", "title", "year", "genre", "rating"), "title").groupBy("genre", "year")
             .agg(exact_mean("rating").alias("mean_score")))
    return percent_change(means, "mean_score", "year", partition_by=["genre"]).select(
        "genre", "year", "mean_score", "score_last_year", "percent_change", "is_growth")


# --- correlation -------------------------------------------------------------

def rating_runtime_corr(spark: SparkSession, data_dir: str, genre: str = "Drama") -> DataFrame:
    """2 x 2 Pearson matrix of rating and runtime over one genre's titles."""
    t = Catalogue.of(spark, data_dir).titles_with("genre", "rating", "runtime").filter(F.col("genre") == genre)
    return corr_matrix(t, ["rating", "runtime"])


def numeric_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 x 3 Pearson matrix of rating, runtime and year over all titles."""
    return corr_matrix(Catalogue.of(spark, data_dir).titles_with("rating", "runtime", "year"), ["rating", "runtime", "year"])

