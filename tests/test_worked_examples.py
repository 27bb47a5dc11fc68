"""Test predefined queries on a small synthetic dataset against hand-computed results."""

from datetime import date

import pytest

from starmart.queries import dashboard, quality, reporting
from starmart.schema import FILTERS, ORDER_LINES
from starmart.sources.parquet import table_path
from tests.building import NAN, make_fact, line, write_rows, write_star
from tests.comparing import assert_rows_equal

LINES = [
    line(1, quantity=2),
    line(
        2,
        category="Shoes",
        sub_category="Boots",
        product_id="P2",
        quantity=9,
        profit=-4.0,
    ),
    line(3, region="South", order_id="O2", order_date="soon", sales=30.0, profit=NAN),
    line(4, region=None, customer_id=None, sales=5.0),
    line(5, sales=-20.0, quantity=-1, profit=-2.0),
    line(
        6,
        category=None,
        sub_category=None,
        sales=1.0,
        discount=1.5,
        quantity=None,
        profit=None,
    ),
]
FACTS = [
    make_fact("R1", profit=-30.0, discount=0.5),
    make_fact("R2", sales=40.0, profit=20.0, location_id=2),
    make_fact(
        "R3", sales=10.0, profit=-5.0, discount=0.5, product_id="P2", location_id=2
    ),
    make_fact("R4", sales=50.0, profit=0.0, order_id="O2", date_id=2),
    make_fact("R5", profit=-999.0, order_id=None),
]
# These filters match all rows, only 2023 rows, and no rows, respectively.
SAVED_FILTERS = [(1, [], None, []), (2, [2023], [], []), (3, [], ["Gloves"], [])]
EXPECTED = {
    quality.load_audit: [
        *zip(("read", "with_ids", "valid_sales", "cleaned"), (6, 5, 4, 3)),
        *zip(("dimension_date", "dimension_product", "dimension_location"), (1, 2, 2)),
        *zip(("dimension_order", "fact_sales"), (2, 2)),
    ],
    reporting.profit_by_category: [("Hats", 18.0), ("Shoes", -4.0), (None, None)],
    reporting.sales_by_region: [("North", 181.0), ("South", 30.0), (None, 5.0)],
    reporting.quantity_by_subcategory: [("Boots", 9), ("Caps", 3), (None, None)],
    reporting.order_profitability: [
        ("O1", "Post", date(2024, 3, 4), 3, 2, 2, 150.0, -15.0),
        ("O2", "Van", date(2023, 11, 30), 1, 1, 0, 50.0, 0.0),
    ],
    dashboard.slice_top_cities: [
        (1, 1, "Ashby", "Wold", "Ashby, Wold", 200.0),
        (2, 1, "Ashby", "Wold", "Ashby, Wold", 50.0),
    ],
    dashboard.slice_sales_by_category: [
        (1, "Hats", 190.0, (-30 + 50 + 0) / 3),
        (1, "Shoes", 10.0, -50.0),
        (2, "Hats", 50.0, 0.0),
    ],
    dashboard.slice_loss_by_category: [(1, "Hats", -30.0), (1, "Shoes", -5.0)],
    dashboard.slice_loss_by_region: [(1, "North", -30.0), (1, "South", -5.0)],
    dashboard.slice_profit_by_discount: [
        (1, 0.0, 10.0),
        (1, 0.5, -17.5),
        (2, 0.0, 0.0),
    ],
    dashboard.slice_form_options: [
        *((1, "category", value) for value in ("Hats", "Shoes")),
        *((1, "ship_mode", value) for value in ("Post", "Van")),
        *((1, "region", value) for value in ("North", "South")),
        (2, "category", "Hats"),
        (2, "ship_mode", "Van"),
        (2, "region", "North"),
    ],
    dashboard.slice_subcategories: [
        (1, "Hats", "Caps"),
        (1, "Shoes", "Boots"),
        (2, "Hats", "Caps"),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = write_star(tmp_path_factory.mktemp("examples"), *FACTS)
    write_rows(table_path(folder, ORDER_LINES), ORDER_LINES, LINES)
    write_rows(table_path(folder, FILTERS), FILTERS, SAVED_FILTERS)
    return folder


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tables, query):
    assert_rows_equal(query(spark, tables), EXPECTED[query])
