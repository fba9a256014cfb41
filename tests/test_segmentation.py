"""k-means segmentation obeys its laws on the sf0.01 tables."""

import numpy as np

from cinestat.plans.segmentation import Segmentation
from tests.conftest import data_dir


def test_chosen_cost_is_total_distance_and_points_sit_at_nearest_mean(spark):
    seg = Segmentation(spark, data_dir("sf0.01"))
    fit = seg.fitted
    rows = fit.best.transform(seg.points).select("features", "n", "prediction").collect()
    x = np.array([r.features.toArray() for r in rows])
    w = np.array([r.n for r in rows])
    p = np.array([r.prediction for r in rows])
    labels = sorted(set(p))
    means = np.array([(x[p == k] * w[p == k, None]).sum(0) / w[p == k].sum() for k in labels])
    dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(2)
    own = dist[np.arange(len(p)), [labels.index(k) for k in p]]
    assert np.allclose(own.dot(w), fit.costs[fit.chosen], rtol=1e-9)
    assert (own <= dist.min(1) + 1e-9).all()
    assert len(labels) == 10


def test_segments_decode_back_to_the_lumped_values(spark):
    seg = Segmentation(spark, data_dir("sf0.01"))
    joined = seg.segments.join(seg.lumped, "row_id")
    bad = joined.filter("original_country != country or original_genre != genre "
                        "or original_director != director_name")
    assert bad.count() == 0
    assert seg.segments.count() == seg.lumped.count()


def test_country_mix_and_join_back_laws(spark):
    from pyspark.sql import functions as F

    from cinestat.plans import segmentation as sg

    folder = data_dir("sf0.01")
    seg = Segmentation(spark, folder).activate()
    try:
        mix = sg.segment_country_mix(spark, folder).collect()
        segments = sg.segments(spark, folder)
        for c in {r.cluster for r in mix}:
            rows = [r for r in mix if r.cluster == c]
            assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
            kept = segments.filter((F.col("cluster") == c) & (F.col("original_country") != "Other"))
            assert sum(r.n for r in rows) == kept.count()
        assert {r.country for r in mix} <= set(seg.vocabularies["country"])
        fanned = sg.segment_join_back(spark, folder)
        single = sg.segment_join_back_distinct(spark, folder)
        assert single.count() == single.select("row_id").distinct().count()
        left = fanned.select("row_id", "country", "genre", "director_name", "rating", "year",
                             "cluster").distinct()
        assert left.exceptAll(single).count() == 0 and single.exceptAll(left).count() == 0
    finally:
        seg.release()


def test_nearest_titles_equal_a_full_comparison(spark):
    import random

    from cinestat.plans.segmentation import RATING_STEPS, nearest_titles

    rng = random.Random(5)
    rows = [(f"t{rng.random():.9f}", rng.choice([1, 1, 1, 2]), rng.choice([10, 63, 64, 65, 90]) * RATING_STEPS // 10,
             rng.randint(1970, 1985)) for _ in range(300)]
    rows += [("alone", 3, 50_000, 1999), ("pair a", 4, 50_000, 1999), ("pair b", 4, 71_000, 1980)]
    df = spark.createDataFrame(rows, "title string, cluster int, rating long, year int")
    expected = set()
    for t, c, r, y in rows:
        near = sorted((abs(r - r2), abs(y - y2), t2) for t2, c2, r2, y2 in rows if c2 == c and t2 != t)[:5]
        expected |= {(t, i + 1, t2, c, g / RATING_STEPS, h) for i, (g, h, t2) in enumerate(near)}
    got = [tuple(r) for r in nearest_titles(df, 5).collect()]
    assert len(got) == len(expected) and set(got) == expected
