"""cinestat: batch analytics for catalogues of rated films on Apache Spark.

The library reads flat credit extracts (one row per title x person x role),
cleans and deduplicates them, and answers profiling, ranking, trend,
correlation, density, sampling, regression-tree and k-means segmentation
questions as Spark DataFrame jobs.  Every public function returns a
DataFrame that is ready to store or chart.

Sub-packages
------------
sources    readers for the credit tables and the raw CSV extract files
functions  reusable column expressions (exact means, decade labels, hashes)
operators  DataFrame -> DataFrame building blocks (dedup, ranking, curves...)
models     the regression tree, its tuning, k-means restarts and metrics
plans      the end-to-end analyses, one function per question
streaming  Structured Streaming ingestion and continuously updated counts
"""

__version__ = "0.1.0"
