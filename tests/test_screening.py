"""Tests for validating requests against the form options published by the dashboard job."""

import pytest

from starmart.plans import dashboard
from starmart.runtime import session_settings
from starmart.schema import FILTERS, REQUESTS
from tests.building import NAN, column, make_fact, make_df, line, make_star
from tests.comparing import NO_BROADCAST_OR_COALESCE_CONF, assert_rows_equal

SHOES = {"category": "Shoes", "sub_category": "Boots"}
# (overrides to a valid request, expected verdict unfiltered, expected verdict for 2024 only)
CASES = [
    ({}, "accepted", "accepted"),
    ({"discount": 0.1 + 0.05, "quantity": 20, "sales": 1.0}, "accepted", "accepted"),
    ({"sales": NAN, "discount": 0.33}, "incomplete", "incomplete"),
    ({"region": None}, "incomplete", "incomplete"),
    ({"discount": 0.95, "quantity": 0}, "discount", "discount"),
    ({"discount": 0.05 + 1e-8}, "discount", "discount"),
    ({"quantity": 21, "sales": 0.0}, "quantity", "quantity"),
    ({"sales": 0.99, "category": "hats"}, "sales", "sales"),
    ({"category": "hats"}, "category", "category"),
    (SHOES, "accepted", "category"),
    ({"sub_category": "Boots"}, "sub_category", "sub_category"),
    ({"ship_mode": "Van", "region": "South"}, "accepted", "ship_mode"),
    ({"region": "South"}, "accepted", "region"),
]


@pytest.fixture(scope="module")
def star(spark):
    shoes = make_fact("R2", order_id="O2", product_id="P2", date_id=2, location_id=2)
    return make_star(spark, make_fact("R1"), shoes)


@pytest.fixture(scope="module")
def published(spark, star, tmp_path_factory):
    filters = make_df(spark, FILTERS, [(5, []), (9, [2024, 2024]), (7, [1999])])
    return dashboard.refresh_panels(
        star, filters, str(tmp_path_factory.mktemp("dashboard"))
    )


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        line(0, request_id=n, **overrides) for n, (overrides, *_) in enumerate(CASES)
    ]
    return make_df(spark, REQUESTS, rows * 2)


def test_dashboard_job_publishes_filter_and_form_options(published):
    years = published.read(dashboard.FILTER_OPTIONS).filter("field = 'year'")
    assert column(years, "value") == ["2023", "2024"]
    options = published.read("form_options").filter("filter_id = 9").drop("filter_id")
    assert_rows_equal(
        options, [("category", "Hats"), ("ship_mode", "Post"), ("region", "North")]
    )
    expected_subcategories = [
        (5, "Hats", "Caps"),
        (5, "Shoes", "Boots"),
        (9, "Hats", "Caps"),
    ]
    assert_rows_equal(published.read("subcategories"), expected_subcategories)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_OR_COALESCE_CONF], ids=["broadcast", "salted"]
)
def test_reports_first_failed_check_per_request_and_filter(
    spark, published, requests, settings
):
    expected = [
        (filter_id, request_id, verdict)
        for request_id, (_, *verdicts) in enumerate(CASES)
        for filter_id, verdict in zip((5, 9), verdicts)
    ]
    with session_settings(spark, settings):
        assert_rows_equal(
            dashboard.validate_requests(requests, published.root), expected
        )


def test_validation_returns_no_rows_when_no_filter_matches(
    spark, star, requests, folder
):
    dashboard.refresh_panels(star, make_df(spark, FILTERS, [(1, [1999])]), folder)
    assert dashboard.validate_requests(requests, folder).isEmpty()
