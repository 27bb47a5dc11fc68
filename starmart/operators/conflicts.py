"""Detect product and order ids with conflicting attributes and measure the resulting join fan-out.

Dates are parsed upstream, so the same date in two formats is not a conflict.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookups import Lookups
from starmart.operators.shaping import union_all
from starmart.operators.star import Members, extract_members
from starmart.runtime import materialize
from starmart.schema import ORDERS, PRODUCTS

ENTITY_BY_DIMENSION = {PRODUCTS: "product", ORDERS: "order"}


def conflicting_descriptions(members: Members) -> DataFrame:
    """Return one row per attribute set of each conflicting id, with line count and first line."""
    descriptions = _stack_descriptions(members)
    return descriptions.join(
        _find_conflicting_ids(descriptions), ["dimension", "id"], "left_semi"
    )


def reconcile(lines: DataFrame) -> DataFrame:
    """Total the lines and sales that an unvalidated star schema would drop, keep or duplicate.

    The line view contains each line once per combination of matching order and product rows.
    This fan-out is computed from match counts, without producing the duplicate rows.
    """
    conflicts = _find_conflicting_ids(
        _stack_descriptions({t: extract_members(lines, t) for t in ENTITY_BY_DIMENSION})
    )
    lookups = Lookups(lines, "line_id")
    fan_out = F.lit(1)
    for table, dimension in ENTITY_BY_DIMENSION.items():
        counts = conflicts.filter(F.col("dimension") == dimension).select(
            F.col("id").alias(table.key), F.col("n_descriptions").alias(dimension)
        )
        lines = lookups.join(lines, counts, table.key, how="left")
        fan_out = fan_out * F.coalesce(dimension, F.lit(1))
    has_null_key = (
        F.isnull("order_id") | F.isnull("product_id") | F.isnull("order_date")
    )
    fan_out_df = lines.select(
        "sales", F.when(has_null_key, 0).otherwise(fan_out).alias("k")
    )
    outcome = (
        F.when(F.col("k") == 0, "lost")
        .when(F.col("k") == 1, "once")
        .otherwise("multiplied")
    )
    return fan_out_df.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("n_lines"),
        F.sum("k").alias("view_rows"),
        F.sum("sales").alias("line_sales"),
        F.sum(F.col("k") * F.col("sales")).alias("view_sales"),
    )


def _stack_descriptions(members: Members) -> DataFrame:
    descriptions = union_all(
        members[table].select(
            F.lit(dimension).alias("dimension"),
            F.col(table.key).alias("id"),
            F.col(table.attributes[0]).alias("value_1"),
            F.col(table.attributes[1]).cast("string").alias("value_2"),
            "n_lines",
            "first_line_id",
        )
        for table, dimension in ENTITY_BY_DIMENSION.items()
    )
    return descriptions.dropna(subset="id")


def _find_conflicting_ids(descriptions: DataFrame) -> DataFrame:
    """Return ids with conflicting attributes, materialized so Spark can broadcast them if few."""
    counts = descriptions.groupBy("dimension", "id").agg(
        F.count("*").alias("n_descriptions")
    )
    return materialize(counts.filter(F.col("n_descriptions") > 1))
