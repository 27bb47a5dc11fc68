"""Date parsing and validation for order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import LoadRefused
from starmart.functions.dates import calendar_parts, is_invalid_date, parse_date
from starmart.operators.shaping import aggregate_rows
from starmart.schema import (
    DATES,
    FACTS,
    LOCATIONS,
    MEASURES,
    ORDER_LINES,
    ORDERS,
    LOCATION_COLUMNS,
    PRODUCTS,
)


def with_parsed_date(lines: DataFrame) -> DataFrame:
    """Parse the ``order_date`` string into a date, or null if it is invalid."""
    return lines.withColumn("order_date", parse_date(F.col("order_date")))


def with_calendar(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``order_date``, add its calendar parts and flag invalid dates as ``unreadable``.

    With ``strict``, invalid dates raise ``LoadRefused`` instead.
    """
    if strict:
        require_valid_dates(lines)
    flagged = lines.withColumn("unreadable", is_invalid_date(F.col("order_date")))
    return with_parsed_date(flagged).withColumns(calendar_parts(F.col("order_date")))


def require_valid_dates(lines: DataFrame) -> None:
    if n_invalid := lines.filter(is_invalid_date(F.col("order_date"))).count():
        raise LoadRefused({"unreadable_dates": n_invalid})


def unreadable_dates(lines: DataFrame) -> DataFrame:
    """Return each unparseable date string with its line count and first line id."""
    date_counts = lines.groupBy("order_date").agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )
    return date_counts.filter(is_invalid_date(F.col("order_date")))


def first_failed_rule() -> Column:
    """Return the first failed validation rule ('ids', 'sales' or 'discount'), or null if valid.

    A valid line has non-null order, product and customer ids, non-negative sales, and a discount
    from 0 to 1. A null sales or discount value fails its rule.
    """
    has_null_id = (
        F.isnull("order_id") | F.isnull("product_id") | F.isnull("customer_id")
    )
    return (
        F.when(has_null_id, "ids")
        .when(F.isnull("sales") | (F.col("sales") < 0), "sales")
        .when(F.isnull("discount") | ~F.col("discount").between(0, 1), "discount")
    )


def line_digest() -> Column:
    """Return a 32-byte SHA-256 hash of a line's data columns, which identifies exact duplicates."""
    # Adding zero normalizes -0.0 to 0.0.
    values = (
        (F.col(name) + 0).alias(name) if name in MEASURES else F.col(name)
        for name in ORDER_LINES.attributes
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(first_failed_rule().isNull())


def split_valid_and_rejected(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (null ``reason``) and rejected rows, which keep their ``reason``."""
    is_valid = F.col("reason").isNull()
    return validated_df.filter(is_valid).drop("reason"), validated_df.filter(~is_valid)


def audit(lines: DataFrame) -> DataFrame:
    """Count the raw lines that pass each successive rule and the rows each star table would get."""
    validated_df = with_parsed_date(lines).withColumn(
        "rule", F.coalesce(first_failed_rule(), F.lit("none"))
    )
    is_valid = F.col("rule") == "none"

    def count_distinct_valid(column: Column) -> Column:
        return F.count_distinct(F.when(is_valid, column))

    stage_counts = {
        "read": F.count("*"),
        "with_ids": F.count_if(F.col("rule") != "ids"),
        "valid_sales": F.count_if(~F.col("rule").isin("ids", "sales")),
        "cleaned": F.count_if(is_valid),
        DATES.name: count_distinct_valid(F.col("order_date")),
        PRODUCTS.name: count_distinct_valid(F.struct(*PRODUCTS.columns)),
        LOCATIONS.name: count_distinct_valid(F.struct(*LOCATION_COLUMNS)),
        ORDERS.name: count_distinct_valid(F.struct(*ORDERS.columns)),
        FACTS.name: F.count_if(is_valid & F.col("order_date").isNotNull()),
    }
    return aggregate_rows(
        validated_df, ({"stage": name, "n_rows": n} for name, n in stage_counts.items())
    )
