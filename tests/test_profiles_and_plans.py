"""Densities of every group, cluster profiles, histograms, and what the plans read."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinestat.plans.catalogue import Catalogue
from cinestat.plans.rating_analysis import genre_rating_histogram, top_genres_per_year
from cinestat.plans.segmentation import Segmentation, segment_profile
from tests.conftest import data_dir


def plain_density(values, grid):
    values = np.asarray(values)
    quarter, three = np.percentile(values, [25, 75])
    spread = min(values.std(ddof=1), (three - quarter) / 1.34) or values.std(ddof=1) or abs(values[0]) or 1.0
    width = 0.9 * spread * len(values) ** -0.2
    return np.exp(-0.5 * ((grid[:, None] - values) / width) ** 2).sum(1) / (len(values) * width * np.sqrt(2 * np.pi))


def test_histogram_holds_every_rated_credit(spark):
    found = genre_rating_histogram(spark, data_dir("odd"))
    assert found.agg(F.sum("n")).first()[0] == Catalogue(spark, data_dir("odd")).dedup.filter("rating is not null").count()


def test_genres_per_year_read_only_what_they_need(spark):
    plan = top_genres_per_year(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema: struct<"):].split("\n")[0]
    assert "person" not in read and "language" not in read and "company" not in read


def test_segment_profile_matches_its_rows(spark):
    folder = data_dir("sf0.001")
    active = Segmentation(spark, folder).activate()
    try:
        rows = active.segments.toPandas()
        found = {r.cluster: r for r in segment_profile(spark, folder).collect()}
    finally:
        active.release()
    assert sorted(found) == list(range(1, 11))
    for cluster, own in rows.groupby("cluster"):
        r = found[cluster]
        assert (r["size"], r.mean_rating, r.mean_year) == pytest.approx((len(own), own.rating.mean(), own.year.mean()))
        for name in ("country", "genre", "director"):
            counts = own[f"original_{name}"].value_counts().drop("Other", errors="ignore")
            want = min(counts[counts == counts.max()].index) if len(counts) else None
            assert r[name] == want
