"""Streaming jobs. Each returns its running query and resumes from its output directory.

No job uses a watermark, so late rows are still counted and duplicates are detected however late
they arrive. Jobs that deduplicate therefore keep one short key in state per upload, request or line.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.ml import scoring
from starmart.ml.models import FOREST, load_model
from starmart.operators import cleaning, panels, slices, totals
from starmart.plans import summary
from starmart.schema import (
    FACTS,
    ORDER_LINES,
    REQUESTS,
    UPLOADED_RECORDS,
    UPLOADS,
    StarSchema,
)
from starmart.sources.parquet import read_table
from starmart.sources.store import TableStore
from starmart.sources.uploads import (
    RECORD_KEY,
    parse_records,
    split_records,
    with_quarantine_reason,
)
from starmart.streaming.feed import FileStreamSource, pre_deduplicate

SLICE_METRICS = "slice_figures"
DAILY_QUALITY = "daily_quality"


def ingest_uploads(
    spark: SparkSession, source: FileStreamSource, output_dir: str
) -> StreamingQuery:
    """Deduplicate uploads and append their records, partitioned by quarantine reason."""
    uploads = pre_deduplicate(
        source.read(spark, UPLOADS).select("upload_id", "csv_data"), "upload_id"
    )
    raw_records = split_records(uploads.dropDuplicates(["upload_id"]))
    parsed_records = parse_records(raw_records.repartition(*RECORD_KEY))
    records = cleaning.with_parsed_date(with_quarantine_reason(parsed_records))
    return source.append_rows(records, output_dir, UPLOADED_RECORDS, "reason")


def read_ingested(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines and the quarantined records written by ``ingest_uploads``."""
    return cleaning.split_valid_and_rejected(
        read_table(spark, output_dir, UPLOADED_RECORDS)
    )


def summarize_facts(
    spark: SparkSession, source: FileStreamSource, star: StarSchema, output_dir: str
) -> StreamingQuery:
    """Maintain the monthly summary of incoming facts, joined to the star schema's dimensions.

    Each micro-batch is joined and aggregated as a batch query, so that hot product keys can be
    salted, and is then added to the stored totals.
    """
    store = TableStore(spark, output_dir)
    write_batch = partial(summary.add_facts, star=star, store=store)
    return source.publish_batches(source.read(spark, FACTS), store, write_batch)


def track_slices(
    spark: SparkSession, source: FileStreamSource, filters: DataFrame, output_dir: str
) -> StreamingQuery:
    """Maintain the KPIs of valid order lines for every saved filter.

    The state holds one row per year, category and region, so a filter added later covers the full
    history once the job is restarted with it.
    """
    store = TableStore(spark, output_dir)

    def write_batch(batch_df: DataFrame) -> None:
        # count() evaluates the whole batch so its state is committed, even if no filter needs it.
        batch_df.persist().count()
        try:
            store.replace(
                SLICE_METRICS,
                panels.compute_kpis(slices.match_filters(batch_df, filters)),
            )
        finally:
            batch_df.unpersist()

    valid_lines = cleaning.with_parsed_date(
        cleaning.filter_valid_lines(source.read(spark, ORDER_LINES))
    )
    aggregates = totals.summarize(
        valid_lines.withColumn("year", F.year("order_date")), slices.grouping_keys()
    )
    return source.publish_batches(aggregates, store, write_batch, "complete")


def track_quality(
    spark: SparkSession, source: FileStreamSource, output_dir: str
) -> StreamingQuery:
    """Maintain counts of total, invalid and duplicate lines per order date."""
    lines = source.read(spark, ORDER_LINES)
    line_events = lines.select(
        "order_date",
        F.lit(1).alias("lines"),
        cleaning.first_failed_rule().isNotNull().cast("int").alias("invalid"),
    )
    digests = lines.select("order_date", cleaning.line_digest().alias("digest"))
    distinct_digests = pre_deduplicate(digests, "digest").dropDuplicates(["digest"])
    first_seen_events = distinct_digests.select("order_date", F.lit(1).alias("firsts"))
    events = cleaning.with_parsed_date(
        line_events.unionByName(first_seen_events, allowMissingColumns=True)
    )
    metrics = events.groupBy("order_date").agg(
        F.count("lines").alias("n_lines"),
        F.sum("invalid").alias("n_invalid"),
        (F.count("lines") - F.count("firsts")).alias("n_duplicates"),
    )
    store = TableStore(spark, output_dir)
    return source.publish_batches(
        metrics, store, partial(store.replace, DAILY_QUALITY), "complete"
    )


def answer_requests(
    spark: SparkSession, source: FileStreamSource, model_dir: str, output_dir: str
) -> StreamingQuery:
    """Append one prediction per request, using the forest model published as of job start."""
    model = load_model(spark, model_dir, FOREST)
    requests = pre_deduplicate(
        source.read(spark, REQUESTS).drop("requested_at"), "request_id"
    )
    return source.append_rows(
        scoring.answer(model, requests), output_dir, scoring.PREDICTIONS
    )
