"""The standard sales, margin and loss reports.

Reports that take ``lines`` accept either raw order lines or the warehouse's line view.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import line_margin, percentage
from starmart.operators import totals, views
from starmart.operators.lookups import Lookups
from starmart.operators.shaping import (
    aggregate_grains,
    aggregate_rows,
    ascending,
    filter_by_grain,
    ranking_order,
    union_and_sum,
    top_k_per_group,
    union_all,
)
from starmart.runtime import materialize
from starmart.schema import STAR_TABLES, StarSchema

TOP_CITIES = 5


def sales_by_category(lines: DataFrame) -> DataFrame:
    return _aggregate_and_sort(lines, "category", "total_sales", F.sum("sales"))


def profit_by_category(lines: DataFrame) -> DataFrame:
    return _aggregate_and_sort(lines, "category", "total_profit", F.sum("profit"))


def sales_by_region(lines: DataFrame) -> DataFrame:
    return _aggregate_and_sort(lines, "region", "total_sales", F.sum("sales"))


def quantity_by_subcategory(lines: DataFrame) -> DataFrame:
    return _aggregate_and_sort(
        lines, "sub_category", "total_quantity", F.sum("quantity")
    )


def weighted_margin_by_category(lines: DataFrame) -> DataFrame:
    """Return the sales-weighted margin (total profit / total sales) per category."""
    return _aggregate_and_sort(
        lines, "category", "margin_pct", percentage(F.sum("profit"), F.sum("sales"))
    )


def first_insights(lines: DataFrame) -> dict[str, DataFrame]:
    """Return the five reports above by name. They need only sums, so they share one aggregation."""
    grains = {key: [key] for key in ("category", "region", "sub_category")}
    sums = [F.sum(name).alias(name) for name in ("sales", "profit", "quantity")]
    subtotals = materialize(aggregate_grains(lines, grains, sums))
    categories, regions, subcategories = (
        filter_by_grain(subtotals, grain) for grain in grains
    )
    return {
        "sales_by_category": sales_by_category(categories),
        "profit_by_category": profit_by_category(categories),
        "margin_by_category": weighted_margin_by_category(categories),
        "sales_by_region": sales_by_region(regions),
        "quantity_by_subcategory": quantity_by_subcategory(subcategories),
    }


def avg_margin_by_category(lines: DataFrame) -> DataFrame:
    """Return the unweighted average of the line-level margins per category."""
    return _aggregate_and_sort(
        lines, "category", "avg_profit_margin", F.avg(line_margin())
    )


def monthly_sales(star: StarSchema) -> DataFrame:
    """Return sales per month in chronological order. Months without facts are omitted."""
    grouped = views.described_facts(star).groupBy("year", "month", "month_name")
    monthly_totals = grouped.agg(F.sum("sales").alias("monthly_sales"))
    return monthly_totals.orderBy(*ascending("year", "month", "month_name"))


def top_cities(lines: DataFrame, k: int = TOP_CITIES) -> DataFrame:
    return rank_cities(totals.summarize(lines, ["city", "state"]), k)


def rank_cities(
    city_totals: DataFrame, k: int = TOP_CITIES, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` (city, state) pairs by sales in each group, with a chart label."""
    ranked = top_k_per_group(
        city_totals, ranking_order("total_sales", "city", "state"), k, per
    )
    label = F.concat("city", F.lit(", "), "state").alias("city_state")
    return ranked.select(*per, "position", "city", "state", label, "total_sales")


def loss_drivers(lines: DataFrame) -> DataFrame:
    """Return losses, weighted margin and average margin per category, sub-category and discount."""
    keys = ["category", "sub_category", "discount"]
    group_totals = materialize(totals.summarize(lines, keys))
    loss = F.coalesce("total_loss", F.lit(0.0))
    overall_loss = group_totals.agg(F.sum("total_loss")).scalar()
    return group_totals.select(
        *keys,
        "n_lines",
        "loss_lines",
        loss.alias("total_loss"),
        F.abs(percentage(loss, overall_loss)).alias("loss_share_pct"),
        percentage("total_profit", "total_sales").alias("weighted_margin_pct"),
        totals.avg_profit_margin(),
    )


def order_profitability(star: StarSchema) -> DataFrame:
    """Roll the line view up to order level.

    Facts are pre-aggregated by order and product before joining the two large dimensions, so a
    bulk order joins the order dimension as a single row.
    """
    row_lookups = Lookups(star.facts, "row_id")
    order_lookups = Lookups(star.facts, "order_id")
    date_matched = row_lookups.join(star.facts, star.dates, "date_id", how="left_semi")
    matched_facts = row_lookups.join(
        date_matched, star.locations, "location_id", how="left_semi"
    )
    items = totals.summarize(matched_facts, ["order_id", "product_id"]).withColumn(
        "n_products", F.lit(1)
    )
    matched_items = order_lookups.join(
        items, star.products, "product_id", how="left_semi"
    )
    order_totals = union_and_sum([matched_items.drop("product_id")], "order_id")
    return star.orders.join(order_totals, "order_id").select(
        *star.orders.columns,
        "n_lines",
        "n_products",
        "loss_lines",
        "total_sales",
        "total_profit",
    )


def row_counts(star: StarSchema) -> DataFrame:
    rows = (
        {"table_name": t.name, "row_count": _count_tag(i)}
        for i, t in enumerate(STAR_TABLES)
    )
    return aggregate_rows(_union_table_tags(star), rows)


def growth(before: StarSchema, after: StarSchema) -> DataFrame:
    """Return each table's row count in two warehouse snapshots, and the difference."""
    rows = []
    for index, table in enumerate(STAR_TABLES):
        n_before = _count_tag(index)
        n_after = _count_tag(index + len(before))
        counts = {
            "rows_before": n_before,
            "rows_added": n_after - n_before,
            "rows_after": n_after,
        }
        rows.append({"table_name": table.name} | counts)
    return aggregate_rows(_union_table_tags([*before, *after]), rows)


def standard_reports(star: StarSchema) -> DataFrame:
    """Return the post-load reports, unioned as (report, label, detail, value).

    The facts are joined once. Orders are left-joined because the monthly trend also includes
    facts with no matching order.
    """
    orders = star.orders.select("order_id", F.lit(True).alias("has_order"))
    facts = views.described_facts(star, orders, how="left")
    grains = {
        "category": ["has_order", "category"],
        "city": ["has_order", "city", "state"],
        "month": ["year", "month"],
    }
    subtotals = materialize(aggregate_grains(facts, grains, totals.total_exprs()))
    categories, cities, months = (filter_by_grain(subtotals, grain) for grain in grains)
    categories = categories.filter("has_order")
    cities = cities.filter("has_order")
    return union_all(
        [
            _format_report(
                "sales_by_category", categories, F.col("total_sales"), "category"
            ),
            _format_report(
                "margin_by_category", categories, totals.avg_profit_margin(), "category"
            ),
            _format_report(
                "top_cities", rank_cities(cities), F.col("total_sales"), "city", "state"
            ),
            _format_report(
                "monthly_trend", months, F.col("total_sales"), "year", "month"
            ),
            _format_report(
                "row_count", row_counts(star), F.col("row_count"), "table_name"
            ),
        ]
    )


def sort_for_display(entries: DataFrame) -> DataFrame:
    """Sort unioned reports or panels by month or discount, else by largest value or loss first."""
    section = F.col(entries.columns[0])
    value = F.col("value")
    axes = [
        F.col(name)
        for name in ("label", "detail", "discount")
        if name in entries.columns
    ]
    numeric_order = (axis.try_cast("double").asc_nulls_last() for axis in axes)
    sort_value = F.when(section.startswith("loss_"), -value).otherwise(value)
    return entries.orderBy(
        section, *numeric_order, sort_value.desc_nulls_last(), "label"
    )


def rejected_load_report(spark: SparkSession) -> DataFrame:
    """Return the placeholder that replaces ``standard_reports`` after a rejected load."""
    placeholder = spark.range(1).select(F.lit(None).alias("nothing"))
    return _format_report("refused", placeholder, F.col("nothing"), "nothing")


def _aggregate_and_sort(
    lines: DataFrame, key: str, alias: str, measure: Column
) -> DataFrame:
    return (
        lines.groupBy(key).agg(measure.alias(alias)).orderBy(*ranking_order(alias, key))
    )


def _union_table_tags(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables, keeping only each row's table index as ``tag``. No data column is read."""
    return union_all(
        df.select(F.lit(tag).alias("tag")) for tag, df in enumerate(tables)
    )


def _count_tag(tag: int) -> Column:
    return F.count_if(F.col("tag") == tag)


def _format_report(
    report_name: str,
    df: DataFrame,
    value: Column,
    label_col: str,
    detail_col: str | None = None,
) -> DataFrame:
    return df.select(
        F.lit(report_name).alias("report"),
        F.col(label_col).cast("string").alias("label"),
        (F.col(detail_col) if detail_col else F.lit(None))
        .cast("string")
        .alias("detail"),
        value.cast("double").alias("value"),
    )
