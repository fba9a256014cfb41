"""Segmentation of recent director credits with k-means.

Segment rows are deduplicated credits from 1970 on whose role is exactly
``director``, projected to country, genre, director name, rating and year
and kept only when all five are present.  Countries outside the ten most
frequent and directors outside the thirty most frequent become ``Other``;
genre is not lumped.  Each row is one-hot encoded on its three categories
(rating and year are not features) and the rows are clustered into ten
groups, best of ten seeded starts.  Clusters are numbered by size, largest
first, then by their smallest row_id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.functions import exact_mean
from cinestat.models.kmeans import KMeansStarts, kmeans_restarts
from cinestat.operators.dedup import keep_first
from cinestat.operators.encoding import indicator_label, lump, top_levels_long
from cinestat.operators.profile import cardinality_profile
from cinestat.operators.trends import share_of_group
from cinestat.plans.catalogue import Catalogue
from cinestat.session import checkpoint, stored

SEGMENT_COLUMNS = ["country", "genre", "director_name", "rating", "year"]
CATEGORIES = ["country", "genre", "director_name"]
MAX_BROADCAST_POINTS = 100_000
"""Up to this many category triples are sent to every task instead of shuffling the rows to them."""
VOCAB_SIZES = {"country": 10, "director_name": 30}
RATING_STEPS = 10_000
"""Ratings are compared as whole numbers of this part of a point, so that equal gaps tie exactly."""
LABEL_REPLACE = {"country": " ", "genre": "-", "director_name": " -'"}
"""Characters written as dots in each column's indicator labels."""
OTHER = "Other"
_ACTIVE: dict[tuple[str, str], "Segmentation"] = {}


@dataclass
class Segmentation:
    """Segment rows of one data folder and everything derived from them."""

    spark: SparkSession
    data_dir: str
    since: int = 1970
    role: str = "director"
    k: int = 10
    starts: int = 10
    seed: int = 123

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Segmentation":
        """The active (already fitted) segmentation of this folder, else a new one."""
        return _ACTIVE.get((spark.sparkContext.applicationId, data_dir)) or cls(spark, data_dir)

    def activate(self) -> "Segmentation":
        """Offer this segmentation's fitted state to the other analyses."""
        _ACTIVE[(self.spark.sparkContext.applicationId, self.data_dir)] = self
        return self

    def release(self) -> None:
        _ACTIVE.pop((self.spark.sparkContext.applicationId, self.data_dir), None)

    @cached_property
    def raw(self) -> DataFrame:
        """``row_id`` and the five segment columns, before lumping.

        Stored once: vocabularies, points and segments all start from it.
        """
        d = Catalogue.of(self.spark, self.data_dir).dedup_with(
            "country", "genre", "person", "rating", "year", "role")
        rows = d.filter((F.col("year") >= self.since) & (F.col("role") == self.role))
        rows = rows.select("row_id", "country", "genre", F.col("person").alias("director_name"),
                           "rating", "year")
        return stored(rows.dropna(how="any", subset=SEGMENT_COLUMNS), "segment-rows")

    @cached_property
    def vocabulary_table(self) -> DataFrame:
        return top_levels_long(self.raw, VOCAB_SIZES)

    @cached_property
    def vocabularies(self) -> dict[str, list[str]]:
        out: dict[str, list[str]] = {c: [] for c in VOCAB_SIZES}
        for r in self.vocabulary_table.orderBy("column", "position").collect():
            out[r["column"]].append(r["value"])
        return out

    @cached_property
    def lumped(self) -> DataFrame:
        v = self.vocabularies
        return self.raw.select("row_id", lump("country", v["country"]).alias("country"), "genre",
                               lump("director_name", v["director_name"]).alias("director_name"),
                               "rating", "year")

    @cached_property
    def points(self) -> DataFrame:
        """Distinct category triples with row count, smallest row_id and
        their one-hot ``features`` (indicators of every level, none dropped;
        levels of each column in code-point order)."""
        pts = stored(self.lumped.groupBy(*CATEGORIES).agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.min("row_id").alias("first_row")), "segment-points")
        stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc")
                  for c in CATEGORIES]
        stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES],
                                    outputCols=[f"{c}_vec" for c in CATEGORIES], dropLast=False))
        stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES],
                                      outputCol="features"))
        model = Pipeline(stages=stages).fit(pts)
        self.levels = {c: list(m.labels) for c, m in zip(CATEGORIES, model.stages[:3])}
        encoded = model.transform(pts).select(*CATEGORIES, "n", "first_row", "features")
        return checkpoint(encoded.orderBy(*CATEGORIES))

    @cached_property
    def fitted(self) -> KMeansStarts:
        return kmeans_restarts(self.points, self.k, self.starts, self.seed)

    @cached_property
    def point_clusters(self) -> DataFrame:
        """Each distinct point with its cluster (1..k) and decoded categories."""
        model = self.fitted.best
        pred = model.transform(self.points)
        order = (pred.groupBy("prediction").agg(F.sum("n").alias("_size"),
                                                F.min("first_row").alias("_first"))
                 .withColumn("cluster", F.row_number().over(
                     Window.orderBy(F.desc("_size"), F.asc("_first"))))
                 .select("prediction", "cluster"))
        arr = vector_to_array("features")
        decoded = []
        start = 1
        for c in CATEGORIES:
            labels = self.levels[c]
            block = F.slice(arr, start, len(labels))
            pos = F.array_position(block, F.array_max(block)).cast("int")
            decoded.append(F.element_at(F.array(*[F.lit(x) for x in labels]), pos)
                           .alias(f"original_{'director' if c == 'director_name' else c}"))
            start += len(labels)
        return checkpoint(pred.join(order, "prediction")
                          .select(*CATEGORIES, "cluster", *decoded))

    @cached_property
    def segments(self) -> DataFrame:
        clusters = self.point_clusters
        if clusters.count() <= MAX_BROADCAST_POINTS:
            clusters = F.broadcast(clusters)
        rows = self.lumped.join(clusters, CATEGORIES)
        return rows.select("row_id", "rating", "year", "cluster", "original_genre",
                           "original_country", "original_director")


def segment_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent director credits with rare countries and directors lumped."""
    return Segmentation.of(spark, data_dir).lumped


def segment_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each segment column before lumping."""
    return cardinality_profile(Segmentation.of(spark, data_dir).raw, SEGMENT_COLUMNS)


def segment_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 10 countries and top 30 directors kept by name."""
    return Segmentation.of(spark, data_dir).vocabulary_table


def indicator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator label of every level of country, genre and director.

    Countries and directors: the vocabulary in rank order, then Other;
    genres: in order of first appearance (smallest row_id).
    """
    seg = Segmentation.of(spark, data_dir)
    vocab = (seg.vocabulary_table.select("column", F.col("value").alias("level"), "position"))
    others = spark.createDataFrame([(c, OTHER, len(seg.vocabularies[c]) + 1) for c in VOCAB_SIZES],
                                   "column string, level string, position int")
    firsts = seg.lumped.groupBy(F.col("genre").alias("level")).agg(F.min("row_id").alias("_first"))
    genres = firsts.select(F.lit("genre").alias("column"), "level",
                           F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"))
    levels = vocab.unionByName(others).unionByName(genres)
    label = F.lit(None).cast("string")
    for c, chars in LABEL_REPLACE.items():
        label = F.when(F.col("column") == c, indicator_label(c, F.col("level"), chars)).otherwise(label)
    return levels.select("column", "level", "position", label.alias("label"))


def segment_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (segment row, category): its level and 1-based indicator index."""
    seg = Segmentation.of(spark, data_dir)
    rows = seg.lumped
    offsets: dict[str, int] = {}
    entries = []
    long = rows.select("row_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in CATEGORIES])).alias("e"))
    long = long.select("row_id", "e.column", "e.level")
    levels = long.select("column", "level").distinct()
    w = Window.partitionBy("column").orderBy("level")
    ranked = levels.withColumn("_pos", F.row_number().over(w))
    sizes = {r["column"]: r["n"] for r in
             ranked.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    base = 0
    for c in CATEGORIES:
        offsets[c] = base
        base += sizes.get(c, 0)
        entries.append((c, offsets[c]))
    offset_df = spark.createDataFrame(entries, "column string, _offset int")
    ranked = ranked.join(offset_df, "column").select(
        "column", "level", (F.col("_pos") + F.col("_offset")).cast("int").alias("index"))
    return long.join(ranked, ["column", "level"]).select("row_id", "column", "level", "index")


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment row with its cluster (1..10) and decoded categories."""
    return Segmentation.of(spark, data_dir).segments


def kmeans_start_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost reached by each k-means start and which one is kept."""
    fitted = Segmentation.of(spark, data_dir).fitted
    rows = [(i + 1, c, i == fitted.chosen) for i, c in enumerate(fitted.costs)]
    return spark.createDataFrame(rows, "start int, cost double, chosen boolean")


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cluster."""
    return (Segmentation.of(spark, data_dir).segments.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("size")))


def _right_side(seg: Segmentation) -> DataFrame:
    s = seg.segments
    return s.filter((F.col("original_country") != OTHER) & (F.col("original_genre") != OTHER)
                    & (F.col("original_director") != OTHER))


def _left_side(seg: Segmentation) -> DataFrame:
    """Only rows with a kept country and director can meet a clustered row that has no Other."""
    v = seg.vocabularies
    return seg.raw.filter(F.col("country").isin(v["country"]) & F.col("director_name").isin(v["director_name"]))


_JOIN_KEYS = [("country", "original_country"), ("genre", "original_genre"),
              ("director_name", "original_director"), ("rating", "rating"), ("year", "year")]


def segment_join_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlumped director credits joined to clustered rows on all five columns.

    Many-to-many: m equal rows on both sides give m x m rows.
    """
    seg = Segmentation.of(spark, data_dir)
    right = _right_side(seg).select(F.col("row_id").alias("segment_row_id"),
                                    *[F.col(r).alias(f"_r_{l}") for l, r in _JOIN_KEYS], "cluster")
    cond = [F.col(l) == F.col(f"_r_{l}") for l, _ in _JOIN_KEYS]
    joined = _left_side(seg).join(right, cond)
    return joined.select("row_id", "segment_row_id", "country", "genre", "director_name",
                         "rating", "year", "cluster")


def segment_join_back_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unlumped director credit with its cluster, without the fan-out."""
    seg = Segmentation.of(spark, data_dir)
    right = (_right_side(seg).select(*[F.col(r).alias(f"_r_{l}") for l, r in _JOIN_KEYS], "cluster")
             .distinct())
    cond = [F.col(l) == F.col(f"_r_{l}") for l, _ in _JOIN_KEYS]
    return _left_side(seg).join(right, cond).select("row_id", "country", "genre", "director_name",
                                            "rating", "year", "cluster")


def segment_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters ranked by the mean rating of their rows."""
    means = (Segmentation.of(spark, data_dir).segments.groupBy("cluster")
             .agg(exact_mean("rating").alias("mean_rating")))
    w = Window.orderBy(F.desc("mean_rating"), F.asc("cluster"))
    return means.withColumn("position", F.row_number().over(w))


def segment_country_mix(spark: SparkSession, data_dir: str,
                        clusters: tuple[int, ...] = (1, 4, 5)) -> DataFrame:
    """Country shares within the given clusters, Other countries left out."""
    s = Segmentation.of(spark, data_dir).segments
    kept = s.filter(F.col("cluster").isin(list(clusters)) & (F.col("original_country") != OTHER))
    mix = share_of_group(kept.withColumnRenamed("original_country", "country"), "cluster", "country")
    return mix.select("cluster", "country", "n", "share")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's size, mean rating and year, and its most frequent country, genre and director.

    ``Other`` is never named; a cluster that has nothing else gets null.
    """
    rows = Segmentation.of(spark, data_dir).segments
    profile = rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), exact_mean("rating").alias("mean_rating"), F.avg("year").alias("mean_year"))
    for name in ("country", "genre", "director"):
        value = F.col(f"original_{name}")
        counts = rows.filter(value != OTHER).groupBy("cluster", value.alias(name)).agg(F.count(F.lit(1)).alias("n"))
        best = Window.partitionBy("cluster").orderBy(F.desc("n"), name)
        top = counts.withColumn("place", F.row_number().over(best)).filter("place = 1").select("cluster", name)
        profile = profile.join(top, "cluster", "left")
    return profile


def similar_titles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` titles most like each recent title: same cluster, then nearest rating, then nearest year.

    Ties go to the title first in code-point order.  A title stands for its
    first segment row.
    """
    seg = Segmentation.of(spark, data_dir)
    credits = Catalogue.of(spark, data_dir).credits.select("row_id", "title").filter(F.col("title").isNotNull())
    rows = seg.segments.join(credits, "row_id").select(
        "row_id", "title", "cluster", F.round(F.col("rating") * RATING_STEPS).cast("long").alias("rating"), "year")
    return nearest_titles(stored(keep_first(rows, "title"), "segment-titles"), k)


def nearest_titles(titles: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other titles of each ``title, cluster, rating, year`` (ratings in ``RATING_STEPS``).

    Titles with one cluster, rating and year share a cell, and what lies near a
    cell is the same for all of them.  So cells are compared, not titles: the
    ratings and years that exist bound their number.  A cell's first ``k + 1``
    titles suffice, one of which may be the title itself.
    """
    cell, most = ["cluster", "rating", "year"], k + 1
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("title"))
    firsts = titles.select(*cell, "title", place.alias("place")).filter(F.col("place") <= most)
    cells = stored(firsts.groupBy(*cell).agg(F.collect_list("title").alias("titles"))
                   .withColumn("n", F.size("titles")), "title-cells")

    # ratings that can hold one of the nearest titles: at most k + 1 on either side, fewer where they are full
    around = Window.partitionBy("cluster").orderBy("rating").rowsBetween(-most, most)
    ratings = cells.groupBy("cluster", "rating").agg(F.sum("n").alias("n"))
    near = ratings.withColumn("around", F.collect_list(F.struct("rating", "n")).over(around))
    near = near.select("cluster", "rating", F.explode("around").alias("o")).select("cluster", "rating", F.col("o.rating").alias("other_rating"), F.col("o.n").alias("n"),
                       F.abs(F.col("rating") - F.col("o.rating")).alias("rating_gap"))
    near = _within_reach(near, ["cluster", "rating"], "rating_gap", most).drop("n")

    others = cells.select("cluster", F.col("rating").alias("other_rating"), F.col("year").alias("other_year"), "n")
    pairs = cells.select(*cell).join(near, ["cluster", "rating"]).join(others, ["cluster", "other_rating"])
    pairs = pairs.withColumn("year_gap", F.abs(F.col("year") - F.col("other_year")))
    pairs = pairs.withColumn("gap", F.col("rating_gap") * F.lit(1 << 20) + F.col("year_gap"))
    pairs = _within_reach(pairs, cell, "gap", most).drop("n")

    named = cells.select("cluster", F.col("rating").alias("other_rating"), F.col("year").alias("other_year"), "titles")
    found = pairs.join(named, ["cluster", "other_rating", "other_year"]).select(
        *cell, "gap", "rating_gap", "year_gap", F.explode("titles").alias("similar_title"))
    order = F.row_number().over(Window.partitionBy(*cell).orderBy("gap", "similar_title"))
    best = found.withColumn("place", order).filter(F.col("place") <= most).groupBy(*cell).agg(
        F.sort_array(F.collect_list(F.struct("place", "similar_title", "rating_gap", "year_gap"))).alias("best"))
    chosen = F.slice(F.filter("best", lambda b: b["similar_title"] != F.col("title")), 1, k)
    out = titles.join(best, cell).select("title", "cluster", F.posexplode(chosen).alias("position", "b"))
    return out.select("title", (F.col("position") + 1).alias("position"), "b.similar_title", "cluster",
                      (F.col("b.rating_gap") / RATING_STEPS).alias("rating_gap"), "b.year_gap")


def _within_reach(rows: DataFrame, keys: list[str], gap: str, most: int) -> DataFrame:
    """Rows with fewer than ``most`` titles (summed ``n``) at strictly smaller gaps."""
    nearer = Window.partitionBy(*keys).orderBy(gap).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("nearer", F.coalesce(F.sum("n").over(nearer), F.lit(0))).filter(
        F.col("nearer") < most).drop("nearer")
