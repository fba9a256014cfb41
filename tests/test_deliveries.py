"""Loading delivered CSV files, updating a table with them, and what is computed from them."""

import pytest

from cinestat.plans import rating_analysis
from cinestat.plans.catalogue import Catalogue
from cinestat.sources.tables import read_credits
from tests.conftest import data_dir

HEADER = "Title,Year,Rating,Runtime,Genre,Contains,Country,Language,Company,Person,Role\n"


def _files(spark, *bodies):
    return spark.createDataFrame([(i + 1, b) for i, b in enumerate(bodies)], "file_id long, body string")


def test_tables_at_hand_take_the_place_of_a_folder(spark):
    credits = read_credits(spark, data_dir("sf0.001"))
    catalogue = Catalogue(spark, "late-films", credits.filter("year > 1990")).activate()
    try:
        years = [r.year for r in rating_analysis.top_genres_per_year(spark, "late-films").collect()]
    finally:
        catalogue.release()
    assert years and min(years) > 1990
