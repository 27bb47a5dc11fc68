"""Queries that compute the dashboard metrics for each saved filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import panels, slices, views
from starmart.operators.shaping import ascending, ranking_order
from starmart.plans import dashboard
from starmart.queries.sql_fragments import HAS_INPUTS, IN_SLICE, SALES_LINES
from starmart.runtime import scratch_folder
from starmart.schema import FILTERS, REQUESTS
from starmart.sources.parquet import read_star, read_table
from starmart.sources.store import TableStore

DEFAULT_EXPORT = slices.FilterSelection(
    years=(2022, 2023), categories=("Homeware", "Trinkets")
)

_SLICES = f"(SELECT * FROM {SALES_LINES} JOIN dashboard_filters ON {IN_SLICE})"


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years, categories and regions available as filter values."""
    return slices.filter_options(read_star(spark, data_dir))


FILTER_OPTIONS_SQL = """
SELECT 'year' AS field, year::VARCHAR AS value, row_number() OVER (ORDER BY year)::INT AS position
FROM dimension_date GROUP BY year
UNION ALL SELECT 'category', category, row_number() OVER (ORDER BY category)::INT
FROM dimension_product GROUP BY category
UNION ALL SELECT 'region', region, row_number() OVER (ORDER BY region)::INT
FROM dimension_location GROUP BY region"""


def flag_empty_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag filters that match no lines, so their panels can be skipped."""
    return panels.flag_empty_filters(
        _compute_sliced_totals(spark, data_dir), read_table(spark, data_dir, FILTERS)
    )


FLAG_EMPTY_SLICES_SQL = f"""
SELECT filter_id, filter_id NOT IN (SELECT filter_id FROM {_SLICES}) AS is_empty
FROM dashboard_filters"""


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, total profit, line count and average margin per filter."""
    return panels.compute_kpis(_compute_sliced_totals(spark, data_dir)).drop(
        "loss_tx", "loss_pct"
    )


SLICE_KPIS_SQL = f"""
SELECT filter_id, sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(DISTINCT row_id) AS total_orders, avg(profit_margin_pct) AS avg_profit_margin
FROM {_SLICES} GROUP BY filter_id"""


def slice_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and average line margin per filter and category, highest sales first."""
    categories = panels.summarize_by_category(_compute_sliced_totals(spark, data_dir))
    return categories.orderBy("filter_id", *ranking_order("total_sales", "category"))


SLICE_SALES_BY_CATEGORY_SQL = f"""
SELECT filter_id, category, sum(sales) AS total_sales, avg(profit_margin_pct) AS avg_profit_margin
FROM {_SLICES} GROUP BY ALL ORDER BY filter_id, total_sales DESC, category"""


def slice_loss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of loss-making lines per filter."""
    return panels.compute_kpis(_compute_sliced_totals(spark, data_dir)).select(
        "filter_id", F.col("total_orders").alias("total_tx"), "loss_tx", "loss_pct"
    )


SLICE_LOSS_SHARE_SQL = f"""
SELECT filter_id, total_tx, loss_tx,
       (whole + (2 * rest > total_tx OR 2 * rest = total_tx AND whole % 2 = 1)::INT) / 100
           AS loss_pct
FROM (SELECT filter_id, count(*) AS total_tx, count(*) FILTER (profit < 0) AS loss_tx,
             (10000 * loss_tx) // total_tx AS whole, (10000 * loss_tx) % total_tx AS rest
      FROM {_SLICES} GROUP BY filter_id)"""


def slice_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve months of sales per filter, filling missing months with zero."""
    trend = panels.monthly_trend(_compute_sliced_totals(spark, data_dir, "month"))
    return trend.orderBy("filter_id", "month_start")


SLICE_MONTHLY_TREND_SQL = f"""
WITH slices AS {_SLICES},
shown AS (
    SELECT filter_id, coalesce([y FOR y IN years IF y IS NOT NULL][1], min(year)) AS year
    FROM slices GROUP BY filter_id, years),
months AS (SELECT *, unnest(range(1, 13)) AS month FROM shown WHERE year BETWEEN 1 AND 9999)
SELECT filter_id, make_date(year, month, 1) AS month_start,
       monthname(make_date(year, month, 1)) AS month_name, coalesce(sum(sales), 0) AS sales
FROM months LEFT JOIN slices USING (filter_id, year, month)
GROUP BY filter_id, year, month ORDER BY filter_id, month_start"""


def slice_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by sales per filter."""
    return panels.top_cities(_compute_sliced_totals(spark, data_dir, "city", "state"))


SLICE_TOP_CITIES_SQL = f"""
SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY sum(sales) DESC, city, state)::INT
           AS position,
       city, state, city || ', ' || state AS city_state, sum(sales) AS total_sales
FROM {_SLICES} GROUP BY filter_id, city, state QUALIFY position <= 5"""


def slice_loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total losses per filter and category, largest loss first."""
    return _sorted_losses_by(spark, data_dir, "category")


SLICE_LOSS_BY_CATEGORY_SQL = f"""
SELECT filter_id, category, sum(profit) AS total_loss FROM {_SLICES} WHERE profit < 0
GROUP BY ALL ORDER BY filter_id, total_loss, category"""


def slice_loss_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total losses per filter and region, largest loss first."""
    return _sorted_losses_by(spark, data_dir, "region")


SLICE_LOSS_BY_REGION_SQL = f"""
SELECT filter_id, region, sum(profit) AS total_loss FROM {_SLICES} WHERE profit < 0
GROUP BY ALL ORDER BY filter_id, total_loss, region"""


def slice_profit_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average profit per filter and discount level."""
    profits = panels.profit_by_discount(
        _compute_sliced_totals(spark, data_dir, "discount")
    )
    return profits.orderBy(*ascending("filter_id", "discount"))


SLICE_PROFIT_BY_DISCOUNT_SQL = f"""
SELECT filter_id, discount, avg(profit) AS avg_profit FROM {_SLICES}
GROUP BY ALL ORDER BY filter_id, discount"""


def slice_form_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction form's category, ship mode and region options per filter."""
    return panels.form_options(
        _compute_sliced_totals(spark, data_dir, *panels.FORM_FIELDS)
    )


SLICE_FORM_OPTIONS_SQL = f"""
SELECT DISTINCT filter_id, field, value
FROM {_SLICES} UNPIVOT INCLUDE NULLS (value FOR field IN (category, ship_mode, region))"""


def slice_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction form's sub-category options per filter and category."""
    return panels.subcategories(_compute_sliced_totals(spark, data_dir, "sub_category"))


SLICE_SUBCATEGORIES_SQL = f"""
SELECT DISTINCT filter_id, category, sub_category FROM {_SLICES} WHERE category IS NOT NULL"""


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all panels for every filter in a single pass over the warehouse."""
    return _publish_dashboard(spark, data_dir).read(dashboard.PANELS)


REFRESH_DASHBOARD_SQL = f"""
WITH lines AS {_SLICES},
figures AS (
    SELECT filter_id, total_sales, total_profit, total_orders::DOUBLE AS total_orders,
           avg_profit_margin, loss_tx::DOUBLE AS loss_tx, loss_pct
    FROM ({SLICE_KPIS_SQL}) JOIN ({SLICE_LOSS_SHARE_SQL}) USING (filter_id))
SELECT filter_id, 'kpi' AS panel, label, NULL::VARCHAR AS detail, NULL::DOUBLE AS discount, value
FROM figures UNPIVOT INCLUDE NULLS (value FOR label IN (
    total_sales, total_profit, total_orders, avg_profit_margin, loss_tx, loss_pct))
UNION ALL SELECT filter_id, 'sales_by_category', category, NULL, NULL, sum(sales)
          FROM lines GROUP BY filter_id, category
UNION ALL SELECT filter_id, 'top_cities', city, state, NULL, total_sales
          FROM ({SLICE_TOP_CITIES_SQL})
UNION ALL SELECT filter_id, 'monthly_sales', year(month_start)::VARCHAR,
                 month(month_start)::VARCHAR, NULL, sales
          FROM ({SLICE_MONTHLY_TREND_SQL})
UNION ALL SELECT filter_id, 'margin_by_category', category, NULL, NULL, avg(profit_margin_pct)
          FROM lines GROUP BY filter_id, category
UNION ALL SELECT filter_id, 'loss_by_category', category, NULL, NULL, sum(profit)
          FROM lines WHERE profit < 0 GROUP BY filter_id, category
UNION ALL SELECT filter_id, 'loss_by_region', region, NULL, NULL, sum(profit)
          FROM lines WHERE profit < 0 GROUP BY filter_id, region
UNION ALL SELECT filter_id, 'profit_by_discount', NULL, NULL, discount, avg(profit)
          FROM lines GROUP BY filter_id, discount"""


def validate_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the prediction form published for each dashboard filter."""
    requests = read_table(spark, data_dir, REQUESTS)
    return dashboard.validate_requests(
        requests, _publish_dashboard(spark, data_dir).root
    )


VALIDATE_PREDICTION_REQUESTS_SQL = f"""
WITH forms AS (
    SELECT filter_id, list(DISTINCT category) AS categories, list(DISTINCT ship_mode) AS ship_modes,
           list(DISTINCT [category, sub_category]) AS pairs, list(DISTINCT region) AS regions
    FROM {_SLICES} GROUP BY filter_id)
SELECT filter_id, request_id,
       CASE WHEN NOT coalesce({HAS_INPUTS}, false) THEN 'incomplete'
            WHEN list_min([abs(discount - n / 20) FOR n IN range(19)]) > 1e-9 THEN 'discount'
            WHEN quantity NOT BETWEEN 1 AND 20 THEN 'quantity'
            WHEN sales < 1 THEN 'sales'
            WHEN NOT list_contains(categories, category) THEN 'category'
            WHEN NOT list_contains(pairs, [category, sub_category]) THEN 'sub_category'
            WHEN NOT list_contains(ship_modes, ship_mode) THEN 'ship_mode'
            WHEN NOT list_contains(regions, region) THEN 'region'
            ELSE 'accepted' END AS verdict
FROM forms, (SELECT DISTINCT * FROM prediction_requests)"""


def export_filtered_lines(
    spark: SparkSession,
    data_dir: str,
    selection: slices.FilterSelection = DEFAULT_EXPORT,
) -> DataFrame:
    """Export a filtered slice of the line view to CSV and read it back."""
    star = read_star(spark, data_dir)
    outputs = dashboard.export_lines(star, selection, scratch_folder(spark, "export"))
    return outputs.read(dashboard.EXPORTED_LINES)


EXPORT_FILTERED_LINES_SQL = f"""
SELECT nullif(COLUMNS('^(row_id|customer_id|order_id|ship_mode|product_id|.*category)$'), ''),
       order_date, year, nullif(month_name, '') AS month_name, quarter,
       nullif(COLUMNS('^(country|city|state|region)$'), ''),
       sales, quantity, discount, profit, profit_margin_pct
FROM {SALES_LINES} WHERE year IN (2022, 2023) AND category IN ('Homeware', 'Trinkets')"""


def _publish_dashboard(spark: SparkSession, data_dir: str) -> TableStore:
    star = read_star(spark, data_dir)
    filters = read_table(spark, data_dir, FILTERS)
    return dashboard.refresh_panels(star, filters, scratch_folder(spark, "dashboard"))


def _compute_sliced_totals(
    spark: SparkSession, data_dir: str, *group_by: str
) -> DataFrame:
    lines = views.sales_lines(read_star(spark, data_dir))
    return slices.sliced_totals(lines, read_table(spark, data_dir, FILTERS), *group_by)


def _sorted_losses_by(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    losses = panels.losses_by(_compute_sliced_totals(spark, data_dir), column)
    return losses.orderBy(*ascending("filter_id", "total_loss", column))
