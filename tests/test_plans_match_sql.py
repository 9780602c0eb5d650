"""Check every predefined query that has a reference SQL statement against that statement's result."""

import importlib.util
import pkgutil

import pytest

from tests.support import assert_matches_sql
from waymark import plans


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__, prefix="waymark.plans."):
        if importlib.util.find_spec(f"{module_info.name}_sql"):
            sql_module = importlib.import_module(f"{module_info.name}_sql")
            for name, query in vars(importlib.import_module(module_info.name)).items():
                if getattr(query, "__module__", None) == module_info.name and hasattr(
                    sql_module, name.upper()
                ):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


@pytest.mark.parametrize(("query", "statement"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), folder, statement)
