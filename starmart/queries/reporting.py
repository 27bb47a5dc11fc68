"""Warehouse views, reports and statistics, plus exploratory queries on the raw order file."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import cohorts, drilldown, reports, views
from starmart.queries.sql_fragments import (
    MONTHLY_METRICS,
    MONTHLY_JOINS,
    RAW_LINES,
    SALES_LINES,
    STORED_FACTS,
)
from starmart.schema import ORDER_LINES, STAR_TABLES, StarSchema
from starmart.sources.catalog import publish_views
from starmart.sources.parquet import read_star, read_table, table_path
from starmart.sources.warehouse import storage_sizes


def sales_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``v_sales_summary``: facts joined to dimensions, with profit margin."""
    return views.line_view(
        _read_star_and_publish_view(spark, data_dir, views.LINE_VIEW)
    )


SALES_SUMMARY_VIEW_SQL = f"SELECT * EXCLUDE (month) FROM {SALES_LINES}"


def monthly_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``v_monthly_summary``: metrics by month, category and region."""
    return views.monthly_view(
        _read_star_and_publish_view(spark, data_dir, views.MONTHLY_VIEW)
    )


MONTHLY_SUMMARY_VIEW_SQL = f"""
SELECT {MONTHLY_METRICS} FROM {STORED_FACTS} {MONTHLY_JOINS} GROUP BY ALL"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse sales by category, in descending order."""
    return reports.sales_by_category(views.sales_lines(read_star(spark, data_dir)))


SALES_BY_CATEGORY_SQL = f"""
SELECT category, sum(sales) AS total_sales FROM {SALES_LINES}
GROUP BY category ORDER BY total_sales DESC, category"""


def avg_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average line-level margin by category from the warehouse, in descending order."""
    return reports.avg_margin_by_category(views.sales_lines(read_star(spark, data_dir)))


AVG_MARGIN_BY_CATEGORY_SQL = f"""
SELECT category, avg(profit_margin_pct) AS avg_profit_margin FROM {SALES_LINES}
GROUP BY category ORDER BY avg_profit_margin DESC, category"""


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse sales by month, in chronological order."""
    return reports.monthly_sales(read_star(spark, data_dir))


MONTHLY_SALES_TREND_SQL = f"""
SELECT year, month, month_name, sum(total_sales) AS monthly_sales
FROM ({MONTHLY_SUMMARY_VIEW_SQL}) GROUP BY ALL ORDER BY year, month, month_name"""


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by warehouse sales."""
    return reports.top_cities(views.sales_lines(read_star(spark, data_dir)))


TOP_CITIES_SQL = f"""
SELECT row_number() OVER (ORDER BY sum(sales) DESC, city, state)::INT AS position,
       city, state, city || ', ' || state AS city_state, sum(sales) AS total_sales
FROM {SALES_LINES} GROUP BY city, state ORDER BY position LIMIT 5"""


def loss_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down losses by sub-category and discount."""
    return reports.loss_drivers(views.sales_lines(read_star(spark, data_dir)))


LOSS_DRIVERS_SQL = f"""
SELECT category, sub_category, discount, count(*) AS n_lines,
       count(*) FILTER (profit < 0) AS loss_lines,
       coalesce(sum(profit) FILTER (profit < 0), 0) AS total_loss,
       100 * total_loss / nullif(sum(total_loss) OVER (), 0) AS loss_share_pct,
       100 * sum(profit) / nullif(sum(sales), 0) AS weighted_margin_pct,
       avg(profit_margin_pct) AS avg_profit_margin
FROM {SALES_LINES} GROUP BY category, sub_category, discount"""


def order_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and counts of lines, products and loss-making lines per order."""
    return reports.order_profitability(read_star(spark, data_dir))


ORDER_PROFITABILITY_SQL = f"""
SELECT order_id, o.ship_mode, o.order_date, count(*) AS n_lines,
       count(DISTINCT product_id) AS n_products, count(*) FILTER (profit < 0) AS loss_lines,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM {SALES_LINES} JOIN dimension_order o USING (order_id) GROUP BY ALL"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the five warehouse tables."""
    return reports.row_counts(read_star(spark, data_dir))


TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in STAR_TABLES
)


def table_storage_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and size in bytes of each warehouse table, largest first."""
    return storage_sizes(
        spark, {t.name: [table_path(data_dir, t)] for t in STAR_TABLES}
    )


def order_file_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by category from the raw order file, in descending order."""
    return reports.sales_by_category(read_table(spark, data_dir, ORDER_LINES))


ORDER_FILE_SALES_BY_CATEGORY_SQL = f"""
SELECT category, sum(sales) AS total_sales FROM {RAW_LINES}
GROUP BY category ORDER BY total_sales DESC, category"""


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by category from the raw order file, in descending order."""
    return reports.profit_by_category(read_table(spark, data_dir, ORDER_LINES))


PROFIT_BY_CATEGORY_SQL = f"""
SELECT category, sum(profit) AS total_profit FROM {RAW_LINES}
GROUP BY category ORDER BY total_profit DESC, category"""


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by region from the raw order file, in descending order."""
    return reports.sales_by_region(read_table(spark, data_dir, ORDER_LINES))


SALES_BY_REGION_SQL = f"""
SELECT region, sum(sales) AS total_sales FROM {RAW_LINES}
GROUP BY region ORDER BY total_sales DESC, region"""


def quantity_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold by sub-category from the raw order file, in descending order."""
    return reports.quantity_by_subcategory(read_table(spark, data_dir, ORDER_LINES))


QUANTITY_BY_SUBCATEGORY_SQL = """
SELECT sub_category, sum(quantity)::BIGINT AS total_quantity FROM order_lines
GROUP BY sub_category ORDER BY total_quantity DESC, sub_category"""


def weighted_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit as a percentage of total sales by category from the raw order file."""
    return reports.weighted_margin_by_category(read_table(spark, data_dir, ORDER_LINES))


WEIGHTED_MARGIN_BY_CATEGORY_SQL = f"""
SELECT category, 100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct FROM {RAW_LINES}
GROUP BY category ORDER BY margin_pct DESC, category"""


def sales_drilldown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales metrics at every level of time, product, location and ship mode."""
    return drilldown.sales_cube(views.sales_lines(read_star(spark, data_dir)))


SALES_DRILLDOWN_CUBE_SQL = f"""
SELECT (3 - bit_count(grouping(year, quarter, month)))::INT AS time_depth,
       (2 - bit_count(grouping(category, sub_category)))::INT AS product_depth,
       (2 - bit_count(grouping(region, state)))::INT AS place_depth,
       (1 - grouping(ship_mode))::INT AS ship_depth,
       year, quarter, month, category, sub_category, region, state, ship_mode,
       count(*) AS n_lines, count(*) FILTER (profit < 0) AS loss_lines, sum(sales) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, sum(profit) AS total_profit,
       avg(profit_margin_pct) AS avg_profit_margin
FROM {SALES_LINES}
GROUP BY ROLLUP (year, quarter, month), ROLLUP (category, sub_category), ROLLUP (region, state),
         ROLLUP (ship_mode)
HAVING count(*) > 0"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, sales and profit for each first-order-month cohort."""
    return cohorts.retention(views.sales_lines(read_star(spark, data_dir)))


CUSTOMER_COHORTS_SQL = f"""
WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM {SALES_LINES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_customers, 100 * n_customers / cohort_size AS retention_pct,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM lines JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""


def _read_star_and_publish_view(
    spark: SparkSession, data_dir: str, view: str
) -> StarSchema:
    """Read and return the star schema, publishing ``view`` over it in the current database."""
    star = read_star(spark, data_dir)
    paths = {t: [table_path(data_dir, t)] for t in STAR_TABLES}
    publish_views(star, paths, spark.catalog.currentDatabase(), [view])
    return star
