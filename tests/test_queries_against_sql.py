"""Every query with reference SQL returns the SQL's rows, on the small and the odd tables."""

from __future__ import annotations

import pytest

from rxflow.jobs import cities, cleaning, deliveries, ingest, outputs, prescribers, quality, reports
from tests.conftest import assert_same_rows, data_dir, duck_over


def _pairs():
    for module in (cleaning, reports, quality, ingest, outputs, prescribers, cities, deliveries):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if hasattr(module, query):
                    yield pytest.param(getattr(module, query), getattr(module, name), id=query)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_query_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same_rows(query(spark, path), duck_over(path), sql) >= 0
