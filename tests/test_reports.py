from datetime import date

import pytest

from starmart.operators import panels, reports, slices, views
from starmart.operators.slices import FilterSelection
from starmart.plans import dashboard
from starmart.schema import DATES, FILTERS
from tests.building import column, make_fact, make_df, make_lines_df, make_star
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def star(spark):
    return make_star(
        spark,
        make_fact("R1", sales=1000.0, profit=-100.0),
        make_fact("R2", sales=10.0, profit=5.0, location_id=2, date_id=2),
        make_fact("R3", sales=50.0, profit=0.0, product_id="P2", date_id=7),
        make_fact("R4", sales=7.0, order_id=None),
        make_fact("R5", date_id=99),
    )


def test_fact_without_order_is_in_monthly_totals_but_not_line_view(star):
    assert column(views.line_view(star), "row_id") == ["R1", "R2", "R3"]
    assert sum(column(views.monthly_view(star), "total_orders")) == 4
    assert_rows_equal(
        reports.monthly_sales(star),
        [
            (2023, 2, "February", 50.0),
            (2023, 11, "November", 10.0),
            (2024, 3, "March", 1007.0),
        ],
        ordered=True,
    )


def test_average_and_weighted_margins_can_differ_in_sign(star):
    lines = views.line_view(star)
    assert_rows_equal(
        reports.avg_margin_by_category(lines), [("Hats", 20.0), ("Shoes", 0.0)], True
    )
    weighted = reports.weighted_margin_by_category(lines)
    assert_rows_equal(weighted, [("Shoes", 0.0), ("Hats", -9500 / 1010)], ordered=True)


def test_margin_with_zero_sales_is_null_and_sorts_last(spark):
    lines = make_lines_df(spark, {"sales": 5.0}, {"sales": -5.0}, {"category": None})
    assert_rows_equal(
        reports.weighted_margin_by_category(lines), [(None, 10.0), ("Hats", None)], True
    )


def test_top_cities_aggregate_across_regions_and_break_ties_by_name(spark):
    lines = make_lines_df(
        spark,
        {},
        {"region": "South"},
        {"city": None},
        {"city": "b"},
        {"city": "Z"},
        {"city": "c"},
    )
    assert_rows_equal(
        reports.top_cities(lines, k=3).select("position", "city_state", "total_sales"),
        [(1, "Ashby, Wold", 200.0), (2, "Z, Wold", 100.0), (3, "b, Wold", 100.0)],
    )


def test_loss_shares_are_null_without_losses(spark):
    shares = reports.loss_drivers(make_lines_df(spark, {})).select(
        "total_loss", "loss_share_pct"
    )
    assert_rows_equal(shares, [(0.0, None)])


def test_only_empty_or_null_filter_lists_act_as_wildcards(spark, star):
    filters = make_df(
        spark,
        FILTERS,
        [
            (1, [], None, []),
            (2, [2023, 2023], ["Hats", "Hats", None], []),
            (3, [None], [], []),
            (4, [], ["hats"], []),
            (5, None, None, ["North", "*"]),
            (6, [2024], ["Shoes"], []),
        ],
    )
    totals = slices.sliced_totals(views.sales_lines(star), filters)
    order_counts = panels.compute_kpis(totals).select("filter_id", "total_orders")
    assert_rows_equal(order_counts, [(1, 3), (2, 1), (5, 2)])
    assert column(
        panels.flag_empty_filters(totals, filters).filter("is_empty"), "filter_id"
    ) == [3, 4, 6]


def test_trend_covers_twelve_months_of_first_listed_or_earliest_year(spark, star):
    filters = [
        (1, []),
        (2, [None, 2024, 2023]),
        (3, [1999, 2023]),
        (4, [0, 2023]),
        (5, [1999]),
    ]
    totals = slices.sliced_totals(
        views.sales_lines(star), make_df(spark, FILTERS, filters), "month"
    )
    trend = panels.monthly_trend(totals).collect()
    assert sorted((row.filter_id, row.month_start) for row in trend) == [
        (filter_id, date(year, month, 1))
        for filter_id, year in ((1, 2023), (2, 2024), (3, 1999))
        for month in range(1, 13)
    ]
    nonzero_sales = {
        (row.filter_id, row.month_name): row.sales for row in trend if row.sales != 0
    }
    assert nonzero_sales == {
        (1, "February"): 50.0,
        (1, "November"): 10.0,
        (2, "March"): 1000.0,
    }


def test_year_options_sort_numerically_with_nulls_last(spark, star):
    dates = make_df(spark, DATES, ({"year": year} for year in (1000, None, 999)))
    years = slices.filter_options(star._replace(dates=dates)).filter("field = 'year'")
    assert column(years, "value", "position") == ["999", "1000", None]


def test_build_page_returns_all_panels_or_none(star):
    rows = dashboard.build_page(star, FilterSelection(regions=["North"]))[
        dashboard.PANELS
    ].collect()
    assert len({row.panel for row in rows}) == 8
    assert {row.label: row.value for row in rows if row.panel == "kpi"} == {
        "total_sales": 1050,
        "total_profit": -100,
        "total_orders": 2,
        "avg_profit_margin": -5,
        "loss_tx": 1,
        "loss_pct": 50,
    }
    months = [row.detail for row in rows if row.panel == "monthly_sales"]
    assert months == [str(month) for month in range(1, 13)]
    assert dashboard.build_page(star, FilterSelection(years=[1999])) is None


def test_refresh_reports_filters_with_no_matching_rows(spark, star, folder):
    filters = make_df(spark, FILTERS, [(1, [2024]), (2, [1999])])
    published = dashboard.refresh_panels(star, filters, folder)
    assert column(published.read(dashboard.EMPTY_FILTERS), "filter_id") == [2]
