"""Parse order lines from uploads that hold an entire CSV file in a string column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_fields import split_fields, split_lines, cast_field
from starmart.operators.cleaning import first_failed_rule
from starmart.schema import CSV_HEADERS, ORDER_LINES

RECORD_KEY = ("upload_id", "record_no")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse the records of each upload, deduplicating repeated deliveries.

    Deduplication is done per record, so the same shuffle also distributes a very large upload
    across tasks before it is parsed.
    """
    return parse_records(split_records(uploads).distinct())


def split_records(uploads: DataFrame) -> DataFrame:
    """Explode uploads into non-empty data lines, with the header's column positions in ``places``."""
    column_positions = F.array(
        *(F.array_position("header", name) for name in CSV_HEADERS.values())
    )
    return (
        uploads.select("upload_id", split_lines(F.col("csv_data")).alias("texts"))
        .withColumn("header", split_fields(F.get("texts", 0), len(CSV_HEADERS)))
        .withColumn("places", column_positions.cast("array<tinyint>"))
        .select("upload_id", "places", F.posexplode("texts").alias("record_no", "text"))
        .filter(F.col("record_no") > 0)
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed columns with a ``status`` of 'bad_header', 'malformed' or 'ok'."""
    has_bad_header = F.coalesce(F.array_min("places") == 0, F.lit(True))
    fields = F.when(~has_bad_header, split_fields(F.col("text"), len(CSV_HEADERS)))
    status = (
        F.when(has_bad_header, "bad_header")
        .when(F.isnull("fields"), "malformed")
        .otherwise("ok")
    )
    columns = (
        cast_field(F.get("fields", F.get("places", i) - 1), field.dataType).alias(
            field.name
        )
        for i, field in enumerate(ORDER_LINES.schema[name] for name in CSV_HEADERS)
    )
    with_fields = records.withColumn("fields", fields)
    return with_fields.select(*RECORD_KEY, status.alias("status"), *columns)


def with_quarantine_reason(parsed_df: DataFrame) -> DataFrame:
    """Replace ``status`` with a quarantine ``reason``, which is null for valid records."""
    parse_error = F.when(F.col("status") != "ok", F.col("status"))
    return parsed_df.withColumn(
        "reason", F.coalesce(parse_error, first_failed_rule())
    ).drop("status")
