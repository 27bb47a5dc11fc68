"""The two analysis views over the star schema.

A dimension is broadcast if its measured size is small, and otherwise shuffled with its skewed
keys salted. The date and location dimensions stay small and are joined first, so that filters on
them reduce the facts before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import line_margin
from starmart.operators import totals
from starmart.operators.lookups import Lookups
from starmart.schema import StarSchema

LINE_VIEW = "v_sales_summary"
MONTHLY_VIEW = "v_monthly_summary"

LINE_VIEW_COLUMNS = (
    "row_id",
    "customer_id",
    "order_id",
    "ship_mode",
    "product_id",
    "category",
    "sub_category",
    "order_date",
    "year",
    "month_name",
    "quarter",
    "country",
    "city",
    "state",
    "region",
    "sales",
    "quantity",
    "discount",
    "profit",
    "profit_margin_pct",
)
MONTHLY_KEYS = ("year", "month", "month_name", "category", "region")


def described_facts(
    star: StarSchema, orders: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Inner-join facts to dates, locations and products, then join any ``orders`` using ``how``."""
    # Facts partitioned by year have their own year column; use it to allow partition pruning.
    dates = star.dates.drop("year") if "year" in star.facts.columns else star.dates
    dimensions = {
        "date_id": dates,
        "location_id": star.locations,
        "product_id": star.products,
    }
    if orders is not None:
        dimensions["order_id"] = orders
    enriched = star.facts
    lookups = Lookups(star.facts, "row_id").expecting(dimensions)
    for key, dim_df in dimensions.items():
        enriched = lookups.join(
            enriched, dim_df, key, how=how if dim_df is orders else "inner"
        )
    return enriched


def sales_lines(star: StarSchema) -> DataFrame:
    """Return the rows of the line view with all dimension columns, including the month number."""
    lines = described_facts(star, star.orders.drop("order_date"))
    return lines.withColumn("profit_margin_pct", line_margin())


def line_view(star: StarSchema) -> DataFrame:
    """Return facts that match all four dimensions, with dimension attributes and profit margin."""
    return sales_lines(star).select(*LINE_VIEW_COLUMNS)


def monthly_totals(star: StarSchema) -> DataFrame:
    """Return the additive totals behind the monthly view, which can be updated incrementally."""
    return totals.summarize(described_facts(star), MONTHLY_KEYS)


def to_monthly_view(monthly: DataFrame, *extra_cols: str) -> DataFrame:
    """Project monthly totals onto the view's columns. ``total_orders`` counts lines."""
    return monthly.select(
        *MONTHLY_KEYS,
        F.col("n_lines").alias("total_orders"),
        "total_sales",
        "total_quantity",
        "total_profit",
        totals.avg_profit(),
        totals.avg_profit_margin(),
        *extra_cols,
    )


def monthly_view(star: StarSchema) -> DataFrame:
    """Return counts, totals and averages per month, category and region."""
    return to_monthly_view(monthly_totals(star))
