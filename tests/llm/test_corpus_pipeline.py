"""The stages of the corpus pipeline, one after the other, on a real table folder."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from cinestat.session import stored
from tests.conftest import data_dir
from tests.llm.test_repeated_passages import WORD


def test_stages_keep_the_columns_and_narrow_the_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and ids <= before and len(ids) > 300, name
        before = ids
    assert docs.filter(F.length("text") != F.col("n_chars")).count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.filter("size(ids) = 0").count() == 0 and tokens.count() == docs.count()


def windows_of(docs, length=51):
    """In how many documents each window of words is."""
    found = Counter()
    for r in docs.select("text").collect():
        words = WORD.findall(r.text or "")
        found.update({tuple(words[i:i + length]) for i in range(len(words) - length + 1)})
    return found


def test_shared_passages_stay_once(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stored(stage(spark, docs, folder), "test")
    before, after = windows_of(docs), windows_of(corpus_pipeline.drop_long_repeats(spark, docs, folder))
    shared = [w for w, n in before.items() if n > 1]
    assert len(shared) > 2000 and max(after.values()) == 1
    assert sum(after[w] for w in shared) > 0.98 * len(shared)


def test_odd_tables_pass_all_stages(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in ("row_key", "doc", "n", "size", "shard", "kept"):
        docs = docs.withColumn(name, F.lit(name))
    for frame, rows in ((docs.limit(0), False), (docs.limit(60).union(docs.limit(60)), True)):
        for name, stage in corpus_pipeline.STAGES:
            columns, frame = frame.columns, stored(stage(spark, frame, folder), "test")
            assert frame.columns == (["doc_id", "ids"] if name == "tokens" else columns), name
            assert bool(frame.count()) == rows, name
