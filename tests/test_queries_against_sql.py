"""Compare every query that has an exact result with its reference SQL."""

import importlib
import pkgutil

import pytest

from tests.compare import assert_matches_sql
from undertone import queries
from undertone.cli import discover_commands


def _load_sql_by_query() -> dict[str, str]:
    statements = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            statements |= vars(importlib.import_module(module_info.name))
    return {
        name: statements[name.upper()]
        for name in discover_commands()
        if name.upper() in statements
    }


SQL_BY_QUERY = _load_sql_by_query()
FIXED_ROW_QUERIES = [
    "category_repair_report",
    "comment_cleaning_yield",
    "constraint_report",
    "duplicate_key_audit",
    "model_comparison",
    "overview_stats",
    "pseudonym_collisions",
    "quality_summary",
    "source_contribution",
]


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        discover_commands()[name](spark, data_dir), SQL_BY_QUERY[name], data_dir
    )


@pytest.mark.parametrize("name", FIXED_ROW_QUERIES)
def test_report_returns_fixed_rows_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(
        discover_commands()[name](spark, empty_dir), SQL_BY_QUERY[name], empty_dir
    )
