"""The cheap Bernoulli sample stays within its stated bounds on real data."""

import math
from cinestat.operators.sampling import find_cutoff, order_hash
from tests.conftest import data_dir


def test_cutoffs_are_the_same_however_far_a_bucket_is_refined(spark):
    # made up hashes with few different beginnings, so that one bucket holds nearly all rows
    rows = spark.range(3000).withColumn("_h", order_hash(["id"], 7, "x"))
    crowded = rows.selectExpr("id", "concat(repeat('a', 6), substring(_h, 1, 26)) as _h")
    ranked = sorted((r["_h"], r.id) for r in crowded.collect())
    for size in (1, 1234, 3000):
        for direct_rows in (10, 200_000):
            cut = find_cutoff(crowded, ["id"], size, direct_rows=direct_rows)
            assert (cut.hash, *cut.keys) == ranked[size - 1]
