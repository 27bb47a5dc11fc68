"""Streaming queries, each run until all files in its source table have been processed."""

from pyspark.sql import DataFrame, SparkSession

from starmart.ml.scoring import PREDICTIONS
from starmart.plans.summary import read_summary
from starmart.queries.prediction import publish_forest
from starmart.queries.sql_fragments import (
    DATED_LINES,
    IN_SLICE,
    IS_VALID,
    PARSED_DATE,
    RAW_LINES,
    UPLOAD_RECORDS,
)
from starmart.runtime import scratch_folder
from starmart.schema import FACTS, FILTERS, ORDER_LINES, REQUESTS, UPLOADS, Table
from starmart.sources.parquet import read_star, read_table
from starmart.sources.store import TableStore
from starmart.streaming import jobs
from starmart.streaming.feed import FileStreamSource


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the uploads and return their valid order lines."""
    output = scratch_folder(spark, "stream")
    jobs.ingest_uploads(
        spark, _table_feed(data_dir, UPLOADS), output
    ).awaitTermination()
    valid_lines, _ = jobs.read_ingested(spark, output)
    return valid_lines


STREAM_INGEST_UPLOADS_SQL = f"""
SELECT * EXCLUDE (status) REPLACE ({PARSED_DATE} AS order_date)
FROM {UPLOAD_RECORDS} WHERE {IS_VALID}"""


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all facts and return the monthly summary, which matches the batch monthly view."""
    output = scratch_folder(spark, "stream")
    star = read_star(spark, data_dir)
    jobs.summarize_facts(
        spark, _table_feed(data_dir, FACTS), star, output
    ).awaitTermination()
    return read_summary(spark, output).drop("new_lines")


def stream_slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order lines and return line and loss counts, sales and profit per saved filter."""
    output = scratch_folder(spark, "stream")
    filters = read_table(spark, data_dir, FILTERS)
    jobs.track_slices(
        spark, _table_feed(data_dir, ORDER_LINES), filters, output
    ).awaitTermination()
    metrics = TableStore(spark, output).read(jobs.SLICE_METRICS)
    return metrics.select(
        "filter_id", "total_orders", "loss_tx", "total_sales", "total_profit"
    )


STREAM_SLICE_KPIS_SQL = f"""
SELECT filter_id, count(*) AS total_orders, count(*) FILTER (profit < 0) AS loss_tx,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM (SELECT *, year(order_date) AS year FROM {DATED_LINES} WHERE {IS_VALID})
JOIN dashboard_filters ON {IN_SLICE}
GROUP BY filter_id"""


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order lines and return total, invalid and duplicate counts per order date."""
    output = scratch_folder(spark, "stream")
    jobs.track_quality(
        spark, _table_feed(data_dir, ORDER_LINES), output
    ).awaitTermination()
    return TableStore(spark, output).read(jobs.DAILY_QUALITY)


STREAM_DAILY_QUALITY_SQL = f"""
SELECT {PARSED_DATE} AS order_date, sum(copies)::BIGINT AS n_lines,
       sum(if({IS_VALID}, 0, copies))::BIGINT AS n_invalid, sum(copies - 1)::BIGINT AS n_duplicates
FROM (SELECT * EXCLUDE (line_id), count(*) AS copies FROM {RAW_LINES} GROUP BY ALL)
GROUP BY 1"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed requests with the saved random forest, returning one prediction each."""
    output = scratch_folder(spark, "stream")
    model_dir = publish_forest(spark, data_dir)
    jobs.answer_requests(
        spark, _table_feed(data_dir, REQUESTS), model_dir, output
    ).awaitTermination()
    return read_table(spark, output, PREDICTIONS)


def _table_feed(data_dir: str, table: Table) -> FileStreamSource:
    # File streams require a literal path to be a directory; a glob can also match a single file.
    return FileStreamSource(f"{data_dir}/{{{table.name}.parquet}}")
