"""Customer cohort retention by month of first purchase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import percentage
from starmart.operators import totals


def retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention, sales and profit per cohort and month offset.

    A cohort is the customers whose first purchase falls in ``cohort_month``. Lines with a null
    customer or date are excluded, and months with no activity are omitted.

    Lines are pre-aggregated by customer and month, so even a skewed key such as a shared guest
    account contributes only one row per month to the window.
    """
    valid_lines = lines.dropna(subset=["customer_id", "order_date"])
    customer_months = totals.summarize(
        valid_lines.withColumn("month", F.trunc("order_date", "month")),
        ["customer_id", "month"],
    )
    months_since = _month_number("month") - _month_number("cohort_month")
    cohort_totals = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("total_sales").alias("total_sales"),
            F.sum("total_profit").alias("total_profit"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohort_totals.withColumn(
        "cohort_size", F.first("n_customers").over(cohort_window)
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "n_customers",
        percentage("n_customers", "cohort_size").alias("retention_pct"),
        "total_sales",
        "total_profit",
    )


def _month_number(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column)
