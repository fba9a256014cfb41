"""Planted structures are recovered; fitted models obey their laws."""

import random

import pytest
from pyspark.sql import functions as F
from cinestat.models.kmeans import kmeans_restarts
from pyspark.ml.feature import VectorAssembler


def test_kmeans_recovers_planted_points_and_refuses_too_few(spark):
    pts = spark.createDataFrame([(0.0, 0.0, 50.0), (5.0, 0.0, 30.0), (0.0, 5.0, 20.0)],
                                "a double, b double, n double")
    pts = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(pts)
    fit = kmeans_restarts(pts, 3, starts=3)
    assert fit.costs[fit.chosen] == pytest.approx(0.0, abs=1e-9)
    sizes = sorted((r["n"] for r in fit.best.transform(pts).groupBy("prediction")
                    .agg(F.sum("n").alias("n")).collect()), reverse=True)
    assert sizes == [50.0, 30.0, 20.0]
    with pytest.raises(ValueError):
        kmeans_restarts(pts, 4, starts=2)
