"""k-means with several seeded starts over weighted distinct points.

Rows with equal features are one point weighted by their count, so the
clustering cost grows with the number of distinct points, not rows.  Each
start is an MLlib ``KMeans`` fit with its own seed; the starts run as
concurrent Spark jobs from driver threads and the lowest cost wins.
Lloyd iterations run until no centre moves, so every point ends at its
nearest centre.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame


@dataclass
class KMeansStarts:
    """Models and costs of every start, and the index of the chosen one."""

    models: list[KMeansModel]
    costs: list[float]
    chosen: int

    @property
    def best(self) -> KMeansModel:
        return self.models[self.chosen]


def kmeans_restarts(points: DataFrame, k: int, starts: int = 10, seed: int = 123,
                    features: str = "features", weight: str | None = "n",
                    max_iter: int = 200, parallel: int = 10) -> KMeansStarts:
    """Fit k-means ``starts`` times with seeds seed, seed + 1, ...; keep the best.

    ``points`` should be the distinct points (with ``weight`` their row
    count); fewer than k distinct points is an error.  Ties in cost go to
    the earliest start.
    """
    distinct = points.select(features).distinct().count()
    if distinct < k:
        raise ValueError(f"k-means needs at least k={k} distinct points, found {distinct}")
    def fit(i: int) -> KMeansModel:
        km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0, featuresCol=features,
                    predictionCol="prediction", initMode="k-means||")
        if weight:
            km = km.setWeightCol(weight)
        model = km.fit(points)
        if model.summary.numIter >= max_iter:
            raise RuntimeError(f"k-means start {i + 1} has not converged after {max_iter} iterations")
        return model

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, starts))) as pool:
        models = list(pool.map(fit, range(starts)))
    costs = [float(m.summary.trainingCost) for m in models]
    chosen = min(range(starts), key=lambda i: (costs[i], i))
    return KMeansStarts(models, costs, chosen)
