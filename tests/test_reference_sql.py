"""Every query that has reference SQL returns the same multiset of rows as DuckDB running it."""

import os

import pytest

from ledgerline import jobs
from ledgerline.plans.sql import reference_sql
from tests.compare import duckdb_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    expected = duckdb_rows(SQL[name], root)
    got = spark_rows(getattr(jobs, name)(spark, root))
    assert got == expected, (
        f"{name}: missing {list((expected - got).items())[:3]}, extra {list((got - expected).items())[:3]}"
    )


def test_every_reference_has_a_job():
    assert all(hasattr(jobs, n) for n in SQL)
