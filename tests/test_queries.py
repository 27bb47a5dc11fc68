"""Compare every query that has a SQL equivalent against DuckDB on the sample tables."""

from importlib import import_module
from pkgutil import iter_modules

import pytest

from starmart import queries
from starmart.queries import dashboard, profiling, reporting, streams
from tests.comparing import assert_matches_sql, assert_no_cross_join

MODULES = [
    import_module(f"{queries.__name__}.{m.name}")
    for m in iter_modules(queries.__path__)
]
SQL_BY_QUERY = {
    getattr(module, name.removesuffix("_SQL").lower()): sql
    for module in MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
} | {streams.stream_monthly_summary: reporting.MONTHLY_SUMMARY_VIEW_SQL}
ORDERED_QUERIES = {
    profiling.preview_order_lines,
    reporting.sales_by_category,
    reporting.avg_margin_by_category,
    reporting.monthly_sales_trend,
    reporting.top_cities,
    reporting.order_file_sales_by_category,
    reporting.profit_by_category,
    reporting.sales_by_region,
    reporting.quantity_by_subcategory,
    reporting.weighted_margin_by_category,
    dashboard.slice_sales_by_category,
    dashboard.slice_monthly_trend,
    dashboard.slice_loss_by_category,
    dashboard.slice_loss_by_region,
    dashboard.slice_profit_by_discount,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_matches_sql(
        result, SQL_BY_QUERY[query], data_dir, ordered=query in ORDERED_QUERIES
    )
    assert_no_cross_join(result)
