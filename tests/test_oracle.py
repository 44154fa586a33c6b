"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from compare import diff, duck_connection
from vivarium.plans import queries
from vivarium.plans.oracle import oracle_queries

SQL = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, duck_connection(d)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb(spark, dataset, name):
    data_dir, con = dataset
    df = getattr(queries, name)(spark, data_dir)
    expected = con.execute(SQL[name]).fetchall()
    cols = [c[0].lower() for c in con.description]
    assert [c.lower() for c in df.columns] == cols
    problem = diff(df.collect(), expected)
    assert not problem, problem
