"""Every query that has a SQL statement returns what the statement returns."""

import importlib

import pytest

from citypulse.queries.sql_statements import available
from oracle import assert_same

MODULES = ["transit", "traffic", "warehouse", "logs", "text_mining", "customers", "pages"]


def _query(name):
    for m in MODULES:
        mod = importlib.import_module(f"citypulse.queries.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(available()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql_statement(spark, data_root, name, folder):
    import os
    d = os.path.join(data_root, folder)
    assert_same(_query(name)(spark, d), available()[name], d)
