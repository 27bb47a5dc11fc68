from datetime import date

import pytest

from starmart.errors import LoadRefused
from starmart.operators import cleaning, conflicts, constraints, star, views
from starmart.plans import clean
from starmart.schema import DATES, LOCATIONS, ORDER_LINES, LOCATION_COLUMNS, PRODUCTS
from starmart.sources.store import TableStore
from tests.building import (
    ASHBY,
    NAN,
    column,
    make_fact,
    make_df,
    make_lines_df,
    make_star,
)
from tests.comparing import assert_rows_equal

NULL_LOCATION = dict.fromkeys(LOCATION_COLUMNS)


def make_dated_lines_df(spark, *overrides):
    return cleaning.with_parsed_date(make_lines_df(spark, *overrides))


def test_invalid_lines_are_quarantined_with_first_failed_rule(spark, folder):
    lines_df = make_lines_df(
        spark,
        {"sales": 0.0, "discount": 1.0, "customer_id": "", "order_date": "soon"},
        {"product_id": None, "sales": -1.0},
        {"sales": NAN, "discount": 2.0},
        {"discount": None},
        {"discount": -0.1},
    )
    valid_df = clean.quarantine_invalid(lines_df, folder)
    assert_rows_equal(valid_df.select("line_id", "order_date"), [(10, None)])
    quarantined_df = TableStore(spark, folder).read(clean.QUARANTINED_LINES)
    assert column(quarantined_df, "reason", "line_id") == [
        "ids",
        "sales",
        "discount",
        "discount",
    ]


def test_strict_calendar_accepts_null_dates_but_rejects_unparseable_dates(spark):
    cleaning.with_calendar(make_lines_df(spark, {}, {"order_date": None}), strict=True)
    with pytest.raises(LoadRefused, match="unreadable_dates"):
        cleaning.with_calendar(
            make_lines_df(spark, {}, {"order_date": "2/30/2024"}), strict=True
        )


def test_surrogate_keys_follow_first_occurrence_and_view_restores_lines(spark):
    lines_df = make_dated_lines_df(
        spark,
        {"order_id": "A", "order_date": "12/1/2024", "city": "York"},
        {"order_id": "B", "order_date": "1/5/2024", **NULL_LOCATION},
        {"order_id": "C", "order_date": None},
        {"order_id": "A", "order_date": "2024-12-01", **NULL_LOCATION},
    )
    star_schema = star.build_star(lines_df)
    assert_rows_equal(
        star_schema.facts.select("row_id", "date_id", "location_id"),
        [
            ("ROW_00010", 1, 1),
            ("ROW_00020", 2, 2),
            ("ROW_00030", None, 3),
            ("ROW_00040", 1, 2),
        ],
    )
    assert column(star_schema.dates, "order_date", "date_id") == [
        date(2024, 12, 1),
        date(2024, 1, 5),
    ]
    dated_rows = lines_df.dropna(subset="order_date").drop("line_id").collect()
    assert_rows_equal(
        views.line_view(star_schema).select(*ORDER_LINES.attributes), dated_rows
    )


def test_first_and_latest_attributes_preserve_nulls(spark):
    lines_df = make_dated_lines_df(
        spark, {"category": None}, {}, {"sub_category": None}, {"product_id": None}
    )
    first_attributes_df = star.first_descriptions(
        star.extract_members(lines_df, PRODUCTS), PRODUCTS
    )
    assert_rows_equal(first_attributes_df, [("P1", None, "Caps")])
    assert_rows_equal(
        star.get_latest_attributes(lines_df, PRODUCTS), [("P1", "Hats", None)]
    )


def test_key_lookup_uses_lowest_key_and_logs_unmatched_counts(spark, caplog):
    order_date = date(2024, 3, 4)
    dates_df = make_df(spark, DATES, [(9, order_date), (4, order_date), (5, None)])
    locations_df = make_df(
        spark, LOCATIONS, [(8, *ASHBY.values()), (3, *ASHBY.values()), (6,)]
    )
    lines_df = make_lines_df(
        spark,
        {},
        NULL_LOCATION,
        {"order_date": None},
        {"city": "Ashby "},
        {"city": "x"},
    )
    with caplog.at_level("INFO", logger="starmart"):
        resolved_df = clean.resolve_keys(lines_df, dates_df, locations_df)
    assert_rows_equal(
        resolved_df.select("line_id", "date_id", "location_id"),
        [(10, 4, 3), (20, 4, 6)],
    )
    assert "of 5 lines, 1 miss a stored date and 2 a place" in caplog.text


def test_reconcile_predicts_row_count_of_unvalidated_line_view(spark):
    lines_df = make_dated_lines_df(
        spark,
        {},
        {"category": "hats", "ship_mode": None},
        {"order_date": None},
        {"order_id": "O2", "product_id": "P2"},
    )
    assert_rows_equal(
        conflicts.reconcile(lines_df),
        [
            ("multiplied", 2, 12, 200.0, 1200.0),
            ("lost", 1, 0, 100.0, 0.0),
            ("once", 1, 1, 100.0, 100.0),
        ],
    )
    assert views.line_view(star.build_star(lines_df)).count() == 13


def test_counts_each_type_of_constraint_violation(spark):
    facts = [
        make_fact("R1"),
        make_fact("R1"),
        make_fact(None),
        make_fact(None),
        make_fact("R2", order_id=None),
    ]
    facts += [
        make_fact("R3", product_id="p1"),
        make_fact("R4", product_id="p1", customer_id="C" * 21),
    ]
    duplicates = [(key, *ASHBY.values()) for key in (1, 2)]
    duplicates_with_nulls = [(key, "Norland", None, "Wold", "North") for key in (3, 4)]
    invalid_star = make_star(spark, *facts)._replace(
        locations=make_df(spark, LOCATIONS, duplicates + duplicates_with_nulls)
    )
    with pytest.raises(LoadRefused) as exc_info:
        constraints.require_valid(invalid_star)
    assert exc_info.value.findings == {
        "fact_sales.repeated_key": 1,
        "fact_sales.null_key": 2,
        "fact_sales.too_long": 1,
        "dimension_product.missing_key": 2,
        "dimension_location.unique": 1,
    }


def test_constraint_reports_list_every_rule_for_empty_input(spark):
    empty_star = make_star(spark)
    assert column(constraints.key_violations(empty_star), "n") == [0] * 12
    assert (
        column(constraints.orphan_counts(empty_star, {"staged": empty_star.facts}), "n")
        == [0] * 4
    )
    violations_df = constraints.length_violations(
        make_lines_df(spark).select("city", "sales")
    )
    assert_rows_equal(violations_df, [("city", 100, 0, 0, None)])
