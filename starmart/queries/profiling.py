"""Data profiling queries for the raw order file and CSV uploads."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import inference, profile
from starmart.queries.sql_fragments import RAW_LINES, UPLOAD_LINES
from starmart.schema import ORDER_LINES, UPLOADS
from starmart.sources.parquet import read_table

_MEASURE_VALUES = f"""(
    SELECT line_id, order_id, product_id, column_name, value
    FROM (SELECT * REPLACE (quantity::DOUBLE AS quantity) FROM {RAW_LINES})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (sales, quantity, discount, profit)))"""
_IQR_BOUNDS = f"""(
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM {_MEASURE_VALUES} GROUP BY column_name)"""


def preview_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five order lines."""
    return profile.preview(read_table(spark, data_dir, ORDER_LINES))


PREVIEW_ORDER_LINES_SQL = f"SELECT * FROM {RAW_LINES} ORDER BY line_id LIMIT 5"


def shape_and_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, data columns and duplicate rows (excluding first occurrences)."""
    return profile.shape(_read_data_columns(spark, data_dir))


SHAPE_AND_DUPLICATE_COUNT_SQL = f"""
SELECT count(*) AS n_rows, 15 AS n_columns,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM {RAW_LINES}))
           AS n_duplicates
FROM order_lines"""


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate order lines for review before loading."""
    return profile.duplicate_groups(read_table(spark, data_dir, ORDER_LINES))


DUPLICATE_LINE_GROUPS_SQL = f"""
SELECT first_line_id, last_line_id, n_copies, order_id, product_id
FROM (SELECT * EXCLUDE (line_id), min(line_id) AS first_line_id, max(line_id) AS last_line_id,
             count(*) AS n_copies
      FROM {RAW_LINES} GROUP BY ALL)
WHERE n_copies > 1"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, non-null count and null count of each data column."""
    return profile.completeness(_read_data_columns(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
SELECT column_name,
       CASE WHEN column_name = 'quantity' THEN 'int'
            WHEN column_name IN ('sales', 'discount', 'profit') THEN 'double'
            ELSE 'string' END AS dtype,
       non_null, line_id - non_null AS n_missing
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {RAW_LINES})
      ON COLUMNS(* EXCLUDE (line_id)) INTO NAME column_name VALUE non_null)"""


def text_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each string column."""
    return profile.cardinalities(_read_data_columns(spark, data_dir))


TEXT_CARDINALITIES_SQL = """
UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE (line_id, sales, quantity, discount, profit)))
         FROM order_lines)
ON COLUMNS(*) INTO NAME column_name VALUE n_distinct"""


def approx_text_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in a single pass."""
    return profile.estimated_cardinalities(_read_data_columns(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles per measure."""
    return profile.describe(_read_data_columns(spark, data_dir))


NUMERIC_SUMMARY_SQL = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM {_MEASURE_VALUES} GROUP BY column_name"""


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values more than 1.5 * IQR below Q1 or above Q3 for each measure."""
    return profile.outlier_counts(_read_data_columns(spark, data_dir))


IQR_OUTLIER_COUNTS_SQL = f"""
SELECT column_name, q1, q3, lower, upper,
       count(*) FILTER (value < lower OR value > upper) AS n_outliers
FROM {_MEASURE_VALUES} JOIN {_IQR_BOUNDS} USING (column_name) GROUP BY ALL"""


def approx_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers using IQR bounds computed from approximate quartiles."""
    return profile.estimated_outlier_counts(_read_data_columns(spark, data_dir))


def outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier value with its order line, labeled as low or high."""
    return profile.find_outliers(read_table(spark, data_dir, ORDER_LINES))


OUTLIER_LINES_SQL = f"""
SELECT line_id, column_name, value, if(value < lower, 'low', 'high') AS side, order_id, product_id
FROM {_MEASURE_VALUES} JOIN {_IQR_BOUNDS} USING (column_name)
WHERE value < lower OR value > upper"""


def infer_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types and report non-numeric values that force a string type."""
    return inference.column_types(read_table(spark, data_dir, UPLOADS))


INFER_UPLOAD_COLUMNS_SQL = rf"""
WITH lines AS {UPLOAD_LINES},
cells AS (
    SELECT upload_id, record_no, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS text
    FROM lines),
judged AS (
    SELECT *, nullif(text, 'NaN') AS v,
           NOT regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_text,
           regexp_full_match(v, ' *[+-]?\d+ *') AND try_cast(v AS BIGINT) IS NOT NULL AS is_integer
    FROM cells WHERE record_no > 0)
SELECT upload_id, position, coalesce(h.text, '') AS column_name,
       CASE WHEN count(r.record_no) = 0 OR bool_or(is_text) THEN 'string'
            WHEN count(*) FILTER (is_integer) = count(*) THEN 'int' ELSE 'double' END AS dtype,
       count(v) AS non_null, count(r.record_no) - count(v) AS n_missing,
       count(*) FILTER (is_text) AS n_non_numeric,
       arg_min(v, r.record_no) FILTER (is_text) AS first_non_numeric
FROM cells h LEFT JOIN judged r USING (upload_id, width, position)
WHERE h.record_no = 0 GROUP BY upload_id, position, h.text"""


def _read_data_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_LINES).drop(ORDER_LINES.key)
