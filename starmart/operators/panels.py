"""Dashboard panels, each computed for all saved filters at once.

Every panel takes ``slice_totals``: totals joined to filters, as returned by
``slices.sliced_totals``, grouped by at least the columns that the panel displays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_name
from starmart.functions.measures import rounded_percentage
from starmart.operators import reports, slices, totals
from starmart.operators.shaping import aggregate_grains, filter_by_grain, union_all
from starmart.runtime import materialize

FORM_OPTIONS = "form_options"
SUBCATEGORIES = "subcategories"
# Prediction form fields whose options come from the values in the slice.
FORM_FIELDS = ("category", "ship_mode", "region")
KPI_COLUMNS = (
    "total_sales",
    "total_profit",
    "total_orders",
    "avg_profit_margin",
    "loss_tx",
    "loss_pct",
)


def flag_empty_filters(slice_totals: DataFrame, filters: DataFrame) -> DataFrame:
    """Return every filter with an ``is_empty`` flag that is true if it matches no lines."""
    non_empty = slice_totals.select(
        "filter_id", F.lit(False).alias("is_empty")
    ).distinct()
    return filters.select("filter_id").join(non_empty, "filter_id", "left").fillna(True)


def compute_kpis(slice_totals: DataFrame) -> DataFrame:
    """Compute totals, mean margin and loss rate. ``total_orders`` counts lines, not orders."""
    return _aggregate_by_filter(slice_totals).select(
        "filter_id",
        "total_sales",
        "total_profit",
        F.col("n_lines").alias("total_orders"),
        totals.avg_profit_margin(),
        F.col("loss_lines").alias("loss_tx"),
        rounded_percentage(F.col("loss_lines"), F.col("n_lines")).alias("loss_pct"),
    )


def summarize_by_category(slice_totals: DataFrame) -> DataFrame:
    """Compute sales and mean line margin per category."""
    categories = _aggregate_by_filter(slice_totals, "category")
    return categories.select(
        "filter_id", "category", "total_sales", totals.avg_profit_margin()
    )


def monthly_trend(slice_totals: DataFrame) -> DataFrame:
    """Return 12 months of sales for the filter's first listed year, or its slice's earliest."""
    filter_year = F.get(F.array_compact("years"), 0).alias("listed")
    months = _aggregate_by_filter(
        slice_totals.select("*", filter_year), "listed", "year", "month"
    )
    display_year = F.coalesce(
        "listed", F.min("year").over(Window.partitionBy("filter_id"))
    )
    month_start = F.make_date("shown", "number", F.lit(1))
    in_month = (F.col("year") == F.col("shown")) & (F.col("month") == F.col("number"))
    sales = F.coalesce(F.sum(F.when(in_month, F.col("total_sales"))), F.lit(0.0))
    return (
        months.withColumn("shown", display_year)
        .filter(F.col("shown").between(1, 9999))
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumns(
            {"month_start": month_start, "month_name": month_name(F.col("number"))}
        )
        .groupBy("filter_id", "month_start", "month_name")
        .agg(sales.alias("sales"))
    )


def top_cities(slice_totals: DataFrame) -> DataFrame:
    return reports.rank_cities(
        _aggregate_by_filter(slice_totals, "city", "state"), per=["filter_id"]
    )


def losses_by(slice_totals: DataFrame, group_col: str) -> DataFrame:
    """Sum the profit of loss-making lines per group, omitting groups without losses."""
    loss_groups = _aggregate_by_filter(slice_totals, group_col).filter(
        F.col("loss_lines") > 0
    )
    return loss_groups.select("filter_id", group_col, "total_loss")


def profit_by_discount(slice_totals: DataFrame) -> DataFrame:
    """Compute mean profit per exact discount value, including loss-making lines."""
    return _aggregate_by_filter(slice_totals, "discount").select(
        "filter_id", "discount", totals.avg_profit()
    )


def form_options(slice_totals: DataFrame) -> DataFrame:
    """Return the distinct categories, ship modes and regions in each slice."""
    return slice_totals.unpivot(
        "filter_id", list(FORM_FIELDS), "field", "value"
    ).distinct()


def subcategories(slice_totals: DataFrame) -> DataFrame:
    """Return the distinct sub-categories per category in each slice."""
    categorized = slice_totals.filter(F.col("category").isNotNull())
    return categorized.select("filter_id", "category", "sub_category").distinct()


def materialize_slices(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Materialize totals for all charts and forms in one pass, giving a consistent snapshot."""
    grains = {
        "month": slices.grouping_keys("month"),
        "city": slices.grouping_keys("city", "state"),
        "discount": slices.grouping_keys("discount"),
        "form": slices.grouping_keys("sub_category", *FORM_FIELDS),
    }
    grain_totals = aggregate_grains(lines, grains, totals.total_exprs())
    return materialize(
        slices.match_filters(grain_totals, filters).drop("categories", "regions")
    )


def build_form_options(materialized: DataFrame) -> dict[str, DataFrame]:
    """Build each filter's prediction form options from ``materialize_slices``, keyed by name."""
    slice_totals = filter_by_grain(materialized, "form")
    return {
        FORM_OPTIONS: form_options(slice_totals),
        SUBCATEGORIES: subcategories(slice_totals),
    }


def build_panels(materialized: DataFrame) -> DataFrame:
    """Build all charts from the output of ``materialize_slices``.

    The result has the columns (filter_id, panel, label, detail, discount, value).
    """
    months, cities, discounts = (
        filter_by_grain(materialized, grain) for grain in ("month", "city", "discount")
    )
    kpis = compute_kpis(months).unpivot(
        "filter_id", list(KPI_COLUMNS), "figure", "amount"
    )
    categories = summarize_by_category(months)
    trend = monthly_trend(months).withColumns(
        {"year": F.year("month_start"), "month": F.month("month_start")}
    )
    return union_all(
        [
            _format_panel("kpi", kpis, "amount", "figure"),
            _format_panel("sales_by_category", categories, "total_sales", "category"),
            _format_panel(
                "top_cities", top_cities(cities), "total_sales", "city", "state"
            ),
            _format_panel("monthly_sales", trend, "sales", "year", "month"),
            _format_panel(
                "margin_by_category", categories, "avg_profit_margin", "category"
            ),
            _format_panel(
                "loss_by_category",
                losses_by(months, "category"),
                "total_loss",
                "category",
            ),
            _format_panel(
                "loss_by_region", losses_by(months, "region"), "total_loss", "region"
            ),
            _format_panel(
                "profit_by_discount", profit_by_discount(discounts), "avg_profit"
            ),
        ]
    )


def _aggregate_by_filter(slice_totals: DataFrame, *keys: str) -> DataFrame:
    return totals.combine(slice_totals, ["filter_id", *keys])


def _format_panel(
    name: str,
    df: DataFrame,
    value_col: str,
    label_col: str | None = None,
    detail_col: str | None = None,
) -> DataFrame:
    def col_or_null(column: str | None) -> Column:
        return F.col(column) if column in df.columns else F.lit(None)

    return df.select(
        "filter_id",
        F.lit(name).alias("panel"),
        col_or_null(label_col).cast("string").alias("label"),
        col_or_null(detail_col).cast("string").alias("detail"),
        col_or_null("discount").cast("double").alias("discount"),
        F.col(value_col).alias("value"),
    )
