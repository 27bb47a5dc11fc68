"""Queries that build dimensions from an order file and incrementally update stored dimensions."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import cleaning, history, staging, star
from starmart.operators.numbering import with_position
from starmart.plans import clean, incremental
from starmart.queries.sql_fragments import CALENDAR_COLUMNS, DATED_LINES, PARSED_DATE
from starmart.runtime import scratch_folder
from starmart.schema import DATES, LOCATIONS, ORDER_LINES, ORDERS, PRODUCTS, Table
from starmart.sources.parquet import read_table
from starmart.sources.warehouse import Warehouse

_LOCATION_JOIN_CONDITION = """l.country IS NOT DISTINCT FROM p.country AND l.city IS NOT DISTINCT FROM p.city
    AND l.state IS NOT DISTINCT FROM p.state AND l.region IS NOT DISTINCT FROM p.region"""


def order_line_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's parsed date and calendar attributes, flagging unparseable dates."""
    lines = cleaning.with_calendar(read_table(spark, data_dir, ORDER_LINES))
    return lines.select(
        "line_id",
        "order_date",
        "unreadable",
        "year",
        "month",
        "month_name",
        "quarter",
        "day",
    )


ORDER_LINE_CALENDAR_SQL = f"""
SELECT line_id, order_date, text IS NOT NULL AND order_date IS NULL AS unreadable,
       year, month, month_name, quarter, day
FROM (SELECT *, {CALENDAR_COLUMNS}
      FROM (SELECT line_id, order_date AS text, {PARSED_DATE} AS order_date FROM order_lines))"""


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, assigning surrogate keys in order of first appearance."""
    return star.numbered(_read_members(spark, data_dir, DATES), DATES)


BUILD_DATE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY min(line_id)) AS date_id, order_date, {CALENDAR_COLUMNS}
FROM {DATED_LINES} WHERE order_date IS NOT NULL GROUP BY order_date"""


def build_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, assigning surrogate keys in order of first appearance."""
    return star.numbered(_read_members(spark, data_dir, LOCATIONS), LOCATIONS)


BUILD_LOCATION_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY min(line_id)) AS location_id, country, city, state, region
FROM order_lines GROUP BY country, city, state, region"""


def build_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of product ID and attributes in the order file."""
    return _read_members(spark, data_dir, PRODUCTS).select(*PRODUCTS.columns)


BUILD_PRODUCT_DIMENSION_SQL = (
    "SELECT DISTINCT product_id, category, sub_category FROM order_lines"
)


def build_order_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of order ID and attributes in the order file."""
    return _read_members(spark, data_dir, ORDERS).select(*ORDERS.columns)


BUILD_ORDER_DIMENSION_SQL = (
    f"SELECT DISTINCT order_id, ship_mode, order_date FROM {DATED_LINES}"
)


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per order line, numbered in file order, with date and location keys."""
    lines = cleaning.with_parsed_date(read_table(spark, data_dir, ORDER_LINES))
    numbered = with_position(
        lines.drop("ship_mode", *PRODUCTS.attributes), ["line_id"], "line_id"
    )
    members = star.extract_all_members(numbered, (DATES, LOCATIONS))
    return star.facts_of(
        numbered, *(star.numbered(df, table) for table, df in members.items())
    )


BUILD_FACT_TABLE_SQL = f"""
SELECT printf('ROW_%05d', row_number() OVER (ORDER BY line_id)) AS row_id, customer_id, order_id,
       product_id, date_id, location_id, sales, quantity, discount, profit
FROM {DATED_LINES} l
LEFT JOIN ({BUILD_DATE_DIMENSION_SQL}) USING (order_date)
JOIN ({BUILD_LOCATION_DIMENSION_SQL}) p ON {_LOCATION_JOIN_CONDITION}"""


def resolve_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's date and location surrogate keys, dropping lines missing either."""
    tables = (
        read_table(spark, data_dir, table) for table in (ORDER_LINES, DATES, LOCATIONS)
    )
    return clean.resolve_keys(*tables).select(
        "line_id", "date_id", "location_id", "order_id", "product_id", "customer_id"
    )


RESOLVE_WAREHOUSE_KEYS_SQL = f"""
SELECT line_id, min(date_id) AS date_id, min(location_id) AS location_id,
       order_id, product_id, customer_id
FROM {DATED_LINES} l
JOIN dimension_date USING (order_date)
JOIN dimension_location p ON {_LOCATION_JOIN_CONDITION}
GROUP BY ALL"""


def extend_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order file's new dates to the date dimension, preserving existing keys."""
    lines = read_table(spark, data_dir, ORDER_LINES)
    return incremental.extend_dimension(
        lines, _create_scratch_warehouse(spark, data_dir, DATES), DATES
    )


EXTEND_DATE_DIMENSION_SQL = f"""
SELECT *, false AS is_new FROM dimension_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dimension_date)
           + row_number() OVER (ORDER BY min(line_id)),
       order_date, {CALENDAR_COLUMNS}, true
FROM {DATED_LINES} ANTI JOIN dimension_date USING (order_date)
WHERE order_date IS NOT NULL GROUP BY order_date"""


def extend_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order file's new locations to the location dimension, preserving existing keys."""
    lines = read_table(spark, data_dir, ORDER_LINES)
    return incremental.extend_dimension(
        lines, _create_scratch_warehouse(spark, data_dir, LOCATIONS), LOCATIONS
    )


EXTEND_LOCATION_DIMENSION_SQL = f"""
SELECT *, false AS is_new FROM dimension_location
UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM dimension_location)
           + row_number() OVER (ORDER BY min(line_id)),
       l.country, l.city, l.state, l.region, true
FROM order_lines l ANTI JOIN dimension_location p ON {_LOCATION_JOIN_CONDITION}
GROUP BY l.country, l.city, l.state, l.region"""


def upsert_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after upserting the latest attributes from the order file."""
    root = _create_scratch_warehouse(spark, data_dir, PRODUCTS)
    changes = incremental.upsert_products(
        read_table(spark, data_dir, ORDER_LINES), root
    )
    return staging.with_change_type(
        Warehouse(spark, root).table(PRODUCTS), changes, PRODUCTS
    )


UPSERT_PRODUCT_DIMENSION_SQL = """
WITH latest AS (
    SELECT product_id, category, sub_category FROM order_lines WHERE product_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id))
SELECT l.*, CASE WHEN p.product_id IS NULL THEN 'inserted'
                 WHEN l.category IS DISTINCT FROM p.category
                   OR l.sub_category IS DISTINCT FROM p.sub_category THEN 'updated'
                 ELSE 'unchanged' END AS change
FROM latest l LEFT JOIN dimension_product p ON l.product_id = p.product_id
UNION ALL
SELECT *, 'unchanged' FROM dimension_product ANTI JOIN latest USING (product_id)"""


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of product attributes from the order file."""
    lines = cleaning.with_parsed_date(read_table(spark, data_dir, ORDER_LINES))
    return history.build_product_history(lines)


PRODUCT_DESCRIPTION_HISTORY_SQL = f"""
WITH lines AS (FROM {DATED_LINES} WHERE product_id IS NOT NULL AND order_date IS NOT NULL),
days AS (FROM lines QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id, order_date)),
starts AS (
    FROM days WINDOW w AS (PARTITION BY product_id ORDER BY order_date)
    QUALIFY row_number() OVER w = 1 OR category IS DISTINCT FROM lag(category) OVER w
         OR sub_category IS DISTINCT FROM lag(sub_category) OVER w),
versions AS (
    SELECT product_id, row_number() OVER w::INT AS version, category, sub_category,
           order_date AS valid_from, lead(order_date) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY order_date))
SELECT v.*, count(*) AS n_lines
FROM versions v JOIN lines l ON l.product_id = v.product_id AND l.order_date >= valid_from
                            AND (valid_to IS NULL OR l.order_date < valid_to)
GROUP BY ALL"""


def _read_members(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    lines = cleaning.with_parsed_date(read_table(spark, data_dir, ORDER_LINES))
    return star.extract_members(lines, table)


def _create_scratch_warehouse(spark: SparkSession, data_dir: str, table: Table) -> str:
    root = scratch_folder(spark, "warehouse")
    return Warehouse.starting_from(spark, data_dir, root, [table]).root
