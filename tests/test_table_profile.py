"""The table profile lists each column's first values in file order, as text."""

import math

from cinestat.plans import rating_analysis, result_sql
from tests.compare import duck_connection
from tests.conftest import data_dir


def _text(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return repr(v)
    return str(v)


def test_first_values_and_types(spark):
    folder = data_dir("odd")
    con = duck_connection(folder)
    dedup = result_sql("credits_dedup")
    rel = con.sql(f"SELECT * FROM ({dedup}) ORDER BY row_id LIMIT 10")
    cols, rows = rel.columns, rel.fetchall()
    total = con.sql(f"SELECT count(*) FROM ({dedup})").fetchall()[0][0]
    got = {r.column: r for r in rating_analysis.table_profile(spark, folder).collect()}
    assert [got[c].position for c in cols] == list(range(1, 13))
    assert {got[c].type for c in cols} == {"bigint", "string", "int", "double"}
    for i, c in enumerate(cols):
        assert got[c].rows == total
        assert got[c].first_values == [_text(r[i]) for r in rows]
