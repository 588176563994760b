"""Every batch job with DuckDB SQL matches DuckDB's result on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from mercantile.operators.duckdb_sql import DUCKDB_SQL
from mercantile.plans import jobs
from tests.compare import assert_same_rows

ORDERED = {"seller_scores", "product_scores", "customer_scores", "customer_scores_by_person"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_matches_duckdb_sql(spark, data_dir, name, folder):
    raw_dir = str(data_dir / folder)
    result = getattr(jobs, name)(spark, raw_dir)
    assert_same_rows(result, raw_dir, DUCKDB_SQL[name], ordered=name in ORDERED)
