"""Data cleaning and pre-load data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import cleaning, conflicts, constraints
from starmart.operators.star import extract_all_members
from starmart.plans.clean import quarantine_invalid
from starmart.queries.sql_fragments import DATED_LINES, HAS_IDS, IS_VALID, PARSED_DATE
from starmart.runtime import scratch_folder
from starmart.schema import FACTS, ORDER_LINES, ORDERS, PRODUCTS, STAGED_FACTS
from starmart.sources.parquet import read_star, read_table


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with all required IDs and valid sales and discount; quarantine others."""
    lines = read_table(spark, data_dir, ORDER_LINES)
    return quarantine_invalid(lines, scratch_folder(spark, "quarantine"))


CLEAN_ORDER_LINES_SQL = f"SELECT * FROM {DATED_LINES} WHERE {IS_VALID}"


def unreadable_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unparseable date string with its row count and first line ID."""
    return cleaning.unreadable_dates(read_table(spark, data_dir, ORDER_LINES))


UNREADABLE_ORDER_DATES_SQL = f"""
SELECT order_date, count(*) AS n_lines, min(line_id) AS first_line_id FROM order_lines
WHERE order_date IS NOT NULL AND {PARSED_DATE} IS NULL GROUP BY order_date"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts after each cleaning rule and expected row counts per warehouse table."""
    return cleaning.audit(read_table(spark, data_dir, ORDER_LINES))


LOAD_AUDIT_SQL = f"""
WITH lines AS {DATED_LINES}, cleaned AS (SELECT * FROM lines WHERE {IS_VALID})
SELECT 'read' AS stage, count(*) AS n_rows FROM lines
UNION ALL SELECT 'with_ids', count(*) FROM lines WHERE {HAS_IDS}
UNION ALL SELECT 'valid_sales', count(*) FROM lines WHERE {HAS_IDS} AND sales >= 0
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'dimension_date', count(DISTINCT order_date) FROM cleaned
UNION ALL SELECT 'dimension_product', count(*)
          FROM (SELECT DISTINCT product_id, category, sub_category FROM cleaned)
UNION ALL SELECT 'dimension_location', count(*)
          FROM (SELECT DISTINCT country, city, state, region FROM cleaned)
UNION ALL SELECT 'dimension_order', count(*)
          FROM (SELECT DISTINCT order_id, ship_mode, order_date FROM cleaned)
UNION ALL SELECT 'fact_sales', count(order_date) FROM cleaned"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations as if the staged facts and raw products and orders were loaded."""
    star = read_star(spark, data_dir)
    lines = cleaning.with_parsed_date(read_table(spark, data_dir, ORDER_LINES))
    combined_star = star._replace(
        products=star.products.unionByName(lines.select(*PRODUCTS.columns)).distinct(),
        orders=star.orders.unionByName(lines.select(*ORDERS.columns)).distinct(),
        facts=star.facts.unionByName(read_table(spark, data_dir, STAGED_FACTS)),
    )
    return constraints.key_violations(combined_star)


KEY_VIOLATIONS_SQL = f"""
WITH keys AS (
    SELECT 'dimension_date' AS table_name, date_id::VARCHAR AS id FROM dimension_date
    UNION ALL SELECT 'dimension_location', location_id::VARCHAR FROM dimension_location
    UNION ALL SELECT 'dimension_product', product_id FROM (
        FROM dimension_product UNION SELECT product_id, category, sub_category FROM order_lines)
    UNION ALL SELECT 'dimension_order', order_id FROM (
        FROM dimension_order UNION SELECT order_id, ship_mode, order_date FROM {DATED_LINES})
    UNION ALL SELECT 'fact_sales', row_id FROM (FROM fact_sales UNION ALL FROM staged_facts)),
counted AS (SELECT table_name, id, count(*) AS copies FROM keys GROUP BY ALL)
SELECT table_name, 'null_key' AS rule, count(*) FILTER (id IS NULL) AS n FROM keys GROUP BY ALL
UNION ALL SELECT table_name, 'repeated_key', count(id) FILTER (copies > 1) FROM counted GROUP BY ALL
UNION ALL SELECT 'dimension_date', 'unique', count(order_date)
          FROM (SELECT order_date FROM dimension_date GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'dimension_location', 'unique', count(country || city || state || region)
          FROM (SELECT country, city, state, region FROM dimension_location
                GROUP BY ALL HAVING count(*) > 1)"""


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and staged facts whose foreign keys have no matching dimension row."""
    star = read_star(spark, data_dir)
    staged = read_table(spark, data_dir, STAGED_FACTS)
    return constraints.orphan_counts(
        star, {FACTS.name: star.facts, STAGED_FACTS.name: staged}
    )


ORPHAN_FACTS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{facts}' AS table_name, '{dimension}_id' AS fk, count({dimension}_id) AS n,
               count(DISTINCT {dimension}_id) AS n_values
        FROM {facts} ANTI JOIN dimension_{dimension} USING ({dimension}_id)"""
    for facts in ("fact_sales", "staged_facts")
    for dimension in ("order", "product", "date", "location")
)


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings in the order file that exceed the warehouse column length limits."""
    return constraints.length_violations(read_table(spark, data_dir, ORDER_LINES))


LENGTH_VIOLATIONS_SQL = """
WITH texts AS (
    SELECT column_name, text, length(rtrim(text, ' ')) AS size,
           CASE WHEN column_name = 'city' THEN 100
                WHEN column_name IN ('category', 'sub_category', 'country', 'state') THEN 50
                ELSE 20 END AS max_allowed
    FROM order_lines UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        order_id, ship_mode, customer_id, country, city, state, region, product_id, category,
        sub_category)))
SELECT column_name, max_allowed, count(*) FILTER (size > max_allowed) AS n_lines,
       count(DISTINCT text) FILTER (size > max_allowed) AS n_values, max(size)::INT AS longest
FROM texts GROUP BY ALL"""


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and order IDs whose conflicting attributes would violate a primary key."""
    lines = cleaning.with_parsed_date(read_table(spark, data_dir, ORDER_LINES))
    return conflicts.conflicting_descriptions(
        extract_all_members(lines, (PRODUCTS, ORDERS))
    )


DIMENSION_CONFLICTS_SQL = f"""
SELECT * FROM (
    SELECT 'product' AS dimension, product_id AS id, category AS value_1, sub_category AS value_2,
           count(*) AS n_lines, min(line_id) AS first_line_id
    FROM order_lines GROUP BY ALL
    UNION ALL
    SELECT 'order', order_id, ship_mode, order_date::VARCHAR, count(*), min(line_id)
    FROM {DATED_LINES} GROUP BY ALL)
WHERE id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY dimension, id) > 1"""


def reconcile_lines_with_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines and sales an unvalidated star schema's line view would drop or duplicate."""
    return conflicts.reconcile(
        cleaning.with_parsed_date(read_table(spark, data_dir, ORDER_LINES))
    )


RECONCILE_LINES_WITH_STAR_SQL = f"""
WITH lines AS {DATED_LINES},
shown AS (
    SELECT line_id, count(*) AS k
    FROM lines
    JOIN (SELECT DISTINCT order_id, ship_mode, order_date FROM lines) USING (order_id)
    JOIN (SELECT DISTINCT product_id, category, sub_category FROM lines) USING (product_id)
    WHERE lines.order_date IS NOT NULL GROUP BY line_id)
SELECT CASE WHEN k IS NULL THEN 'lost' WHEN k = 1 THEN 'once' ELSE 'multiplied' END AS outcome,
       count(*) AS n_lines, sum(coalesce(k, 0))::BIGINT AS view_rows, sum(sales) AS line_sales,
       sum(coalesce(k, 0) * sales) AS view_sales
FROM lines LEFT JOIN shown USING (line_id) GROUP BY ALL"""
