"""The cleaned views every analysis starts from.

``dedup`` is the credits table with exact repeats removed (first in file
order kept); ``titles`` is one row per title, its first deduplicated credit.

Deduplication keeps the smallest ``row_id`` of every group of equal rows,
so a title's first deduplicated credit is simply its first raw credit, and
the same holds after any row filter (equal rows pass or fail together).
Title-grain views are therefore taken from the raw credits directly, which
saves the full deduplication shuffle.
Both are lazy plans; :meth:`Catalogue.materialize` writes them to the shared
work folder once so that a batch of analyses reuses them instead of
recomputing the shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from cinestat.operators.dedup import dedup_columns, dedup_table, first_of_dedup, keep_first, keep_first_table
from cinestat.session import run_path
from cinestat.sources.tables import read_credits, read_model_extract


class Catalogue:
    """Credits of one data folder and the views derived from them.

    Tables that are already at hand can take the place of a folder's: after
    ``Catalogue(spark, "mine", credits, model_rows).activate()`` every
    analysis called with ``(spark, "mine")`` works on them.
    """

    _active: dict[tuple[str, str], "Catalogue"] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        """The active catalogue of this folder or name, else a lazy one that reads the folder."""
        key = (spark.sparkContext.applicationId, data_dir)
        return cls._active.get(key) or cls(spark, data_dir)

    def __init__(self, spark: SparkSession, data_dir: str, credits: DataFrame | None = None,
                 model_extract: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._credits = credits
        self._model_extract = model_extract
        self._dedup: DataFrame | None = None
        self._titles: DataFrame | None = None

    @cached_property
    def credits(self) -> DataFrame:
        return read_credits(self.spark, self.data_dir) if self._credits is None else self._credits

    @cached_property
    def model_extract(self) -> DataFrame:
        if self._model_extract is None:
            return read_model_extract(self.spark, self.data_dir)
        return self._model_extract

    @property
    def dedup(self) -> DataFrame:
        return dedup_table(self.credits) if self._dedup is None else self._dedup

    def dedup_with(self, *columns: str | Column) -> DataFrame:
        """:attr:`dedup` with only ``row_id`` and the given columns, found without shuffling the others."""
        if self._dedup is not None:
            return self._dedup.select("row_id", *columns)
        return dedup_columns(self.credits, *columns)

    def first_credits(self, k: int) -> tuple[DataFrame, int]:
        """The first k rows of :attr:`dedup`, and how many it has."""
        if self._dedup is not None:
            return self._dedup.orderBy("row_id").limit(k), self._dedup.count()
        return first_of_dedup(self.credits, k)

    @property
    def titles(self) -> DataFrame:
        if self._titles is None:
            self._titles = keep_first_table(self.credits, "title")
        return self._titles

    def titles_with(self, *columns: str) -> DataFrame:
        """:attr:`titles` with only ``row_id``, ``title`` and the given columns.

        The others are left out before rows are reduced to one per title, so
        they are neither read nor shuffled.
        """
        names = ["row_id", "title", *columns]
        if self._titles is not None:
            return self._titles.select(*names)
        return keep_first(self.credits.select(*names), "title")

    def materialize(self) -> "Catalogue":
        """Write ``dedup`` and ``titles`` to the work folder and read them back.

        Until :meth:`release`, analyses of the same folder in this session
        start from the written tables instead of recomputing them.
        """
        self._dedup = write_table(self.dedup, run_path(self.spark, "credits_dedup"))
        self._titles = write_table(self.titles, run_path(self.spark, "titles_first_credit"))
        return self.activate()

    def activate(self) -> "Catalogue":
        """Let every analysis called with this folder or name start from this catalogue."""
        Catalogue._active[(self.spark.sparkContext.applicationId, self.data_dir)] = self
        return self

    def release(self) -> None:
        """Stop offering this catalogue to other analyses."""
        Catalogue._active.pop((self.spark.sparkContext.applicationId, self.data_dir), None)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as parquet and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
