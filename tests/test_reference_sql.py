"""Every query with a reference statement equals it, on the smallest tables and on the odd ones."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from starmart.plans import reference_sql
from starmart.registry import QUERIES

NAMES = [n for n in reference_sql.available() if n in QUERIES]


@pytest.fixture(scope="module")
def ducks(tiny, odd):
    return {"tiny": (tiny, duck(tiny)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("which", ["tiny", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, ducks, name, which):
    root, con = ducks[which]
    actual = QUERIES[name](spark, root).toPandas()
    expected = con.execute(reference_sql.statement(name)).df()
    assert_same(actual, expected)


def test_every_statement_is_self_contained(tiny):
    con = duck(tiny)
    for name in reference_sql.available():
        con.execute(f"EXPLAIN {reference_sql.statement(name)}")
