"""Tests for the sales cube, cohorts, product history and type inference against hand-computed results."""

from datetime import date

import pytest

from starmart.operators import cohorts, drilldown, history, inference
from starmart.operators.cleaning import with_parsed_date
from starmart.operators.views import sales_lines
from starmart.schema import UPLOADS
from tests.building import NAN, make_fact, make_df, make_lines_df, make_star
from tests.comparing import assert_rows_equal


def column_types(spark, *uploads):
    rows = (
        {"upload_id": upload_id, "csv_data": csv_text}
        for upload_id, csv_text in uploads
    )
    return inference.column_types(make_df(spark, UPLOADS, rows))


def test_cube_averages_over_lines_and_includes_all_grouping_sets(spark):
    star = make_star(
        spark,
        make_fact("R1"),
        make_fact("R2"),
        make_fact("R3", product_id="P2", date_id=2, profit=-50.0),
        make_fact("R4", product_id="P2", date_id=7, profit=NAN),
        make_fact("R5", order_id="unknown"),
    )
    rows = drilldown.sales_cube(sales_lines(star)).collect()
    line_counts_by_depths = {}
    for row in rows:
        line_counts_by_depths[row[:4]] = (
            line_counts_by_depths.get(row[:4], 0) + row.n_lines
        )
    assert list(line_counts_by_depths.values()) == [4] * 72
    (grand_total,) = (row for row in rows if row[:4] == (0, 0, 0, 0))
    assert grand_total[4:] == (None,) * 8 + (
        4,
        1,
        400.0,
        4,
        -30.0,
        pytest.approx(-10.0),
    )
    profit_by_quarter = {
        row[4:9]: row.total_profit for row in rows if row[:4] == (2, 1, 0, 0)
    }
    assert profit_by_quarter == {
        (2024, 1, None, "Hats", None): 20.0,
        (2023, 4, None, "Shoes", None): -50.0,
        (2023, 1, None, "Shoes", None): None,
    }


def test_depth_distinguishes_null_values_from_subtotals(spark):
    lines_df = make_lines_df(spark, {}, {"ship_mode": None}, {"ship_mode": None})
    cube_df = drilldown.sales_cube(lines_df, {"ship": ["ship_mode"]})
    expected = [(0, None, 3), (1, None, 2), (1, "Post", 1)]
    assert_rows_equal(cube_df.select("ship_depth", "ship_mode", "n_lines"), expected)
    assert drilldown.sales_cube(lines_df.limit(0), {"ship": ["ship_mode"]}).isEmpty()


def test_retention_groups_customers_by_first_order_month(spark):
    star = make_star(
        spark,
        make_fact("R1", date_id=7),
        make_fact("R2", date_id=7, customer_id=""),
        make_fact("R3", date_id=2, sales=NAN, profit=None),
        make_fact("R4"),
        make_fact("R5", sales=-40.0),
        make_fact("R6", customer_id="c1"),
        make_fact("R7", customer_id=None),
        make_fact("R8", customer_id="c1", date_id=7, product_id="unknown"),
    )
    assert_rows_equal(
        cohorts.retention(sales_lines(star)),
        [
            (date(2023, 2, 1), 0, 2, 2, 100.0, 200.0, 20.0),
            (date(2023, 2, 1), 9, 2, 1, 50.0, None, None),
            (date(2023, 2, 1), 13, 2, 1, 50.0, 60.0, 20.0),
            (date(2024, 3, 1), 0, 1, 1, 100.0, 100.0, 10.0),
        ],
    )


def test_product_history_adds_version_per_attribute_change_including_reverts(spark):
    null_categories = {"category": None, "sub_category": None}
    lines_df = make_lines_df(
        spark,
        {"order_date": "3/9/2024"},
        {"order_date": "3/5/2024", "category": "Overruled"},
        {"order_date": "2024-03-05", **null_categories},
        {"order_date": "3/6/2024", **null_categories},
        {"order_date": "3/1/2024"},
        {"order_date": "2/30/2024", "category": "Undated"},
        {"product_id": None},
        {"product_id": "P2", **null_categories},
    )
    assert_rows_equal(
        history.build_product_history(with_parsed_date(lines_df)),
        [
            ("P1", 1, "Hats", "Caps", date(2024, 3, 1), date(2024, 3, 5), 1),
            ("P1", 2, None, None, date(2024, 3, 5), date(2024, 3, 9), 3),
            ("P1", 3, "Hats", "Caps", date(2024, 3, 9), None, 1),
            ("P2", 1, None, None, date(2024, 3, 4), None, 1),
        ],
    )


def test_type_inference_ignores_malformed_records_and_duplicate_uploads(spark):
    # Synthetic CSV with three malformed records: too few fields, too many fields and truncated.
    csv_text = (
        '\nid," a,""b",huge,gap,id\r\n'
        "+1,1.5,9223372036854775807,NaN,1e3\r\n"
        ' -2 ,"12,50",9223372036854775808,4,.5\n\n'
        "3, two,1,,7.\n"
        "x,x\n"
        "x,x,x,x,x,x\n"
        'x,x,x,x,"x'
    )
    assert_rows_equal(
        column_types(spark, (1, csv_text), (1, csv_text), (1, csv_text)),
        [
            (1, 1, "id", "int", 3, 0, 0, None),
            (1, 2, ' a,"b', "string", 3, 0, 2, "12,50"),
            (1, 3, "huge", "double", 3, 0, 0, None),
            (1, 4, "gap", "double", 1, 2, 0, None),
            (1, 5, "id", "double", 3, 0, 0, None),
        ],
    )


def test_type_inference_handles_uploads_without_records_or_header(spark):
    uploads = [
        (1, None),
        (2, "\r\n"),
        (3, 'a,"b\n1,2'),
        (4, "a,"),
        (5, "a,b\n,nan\nNaN, "),
    ]
    assert_rows_equal(
        column_types(spark, *uploads),
        [
            (4, 1, "a", "string", 0, 0, 0, None),
            (4, 2, "", "string", 0, 0, 0, None),
            (5, 1, "a", "double", 0, 2, 0, None),
            (5, 2, "b", "string", 2, 0, 2, "nan"),
        ],
    )
