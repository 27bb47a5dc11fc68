"""Splitting flat order lines into dimensions and facts.

Input lines have a parsed ``order_date`` and a ``line_id`` that gives file order. Dimensions are
built in two steps: first extract the distinct *members*, the only step that scans the lines, then
assign surrogate keys or select attributes from those members.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_parts
from starmart.functions.text import format_row_id
from starmart.operators.lookups import Lookups, join_null_safe
from starmart.operators.numbering import with_position
from starmart.operators.shaping import aggregate_grains, filter_by_grain
from starmart.runtime import concurrently, materialize_by
from starmart.schema import (
    DATES,
    DIMENSIONS,
    FACTS,
    LOCATIONS,
    NATURAL_KEYS,
    ORDERS,
    PRODUCTS,
    StarSchema,
    Table,
)

Members = dict[Table, DataFrame]


def extract_members(lines: DataFrame, table: Table) -> DataFrame:
    """Return a dimension's distinct members, with ``n_lines`` and ``first_line_id``."""
    return lines.groupBy(*_member_columns(table)).agg(*_occurrence_aggregates())


def extract_all_members(
    lines: DataFrame, tables: tuple[Table, ...] = DIMENSIONS
) -> Members:
    """Like ``extract_members``, but for several dimensions in one pass, materialized by dimension."""
    grains = {table.name: _member_columns(table) for table in tables}
    all_members = materialize_by(
        aggregate_grains(lines, grains, _occurrence_aggregates()), "grain"
    )
    return {
        table: filter_by_grain(all_members, table.name).select(
            *grains[table.name], "n_lines", "first_line_id"
        )
        for table in tables
    }


def numbered(
    members: DataFrame, table: Table, stored: DataFrame | None = None
) -> DataFrame:
    """Build date or location rows with surrogate keys 1..n in order of first appearance.

    If the ``stored`` dimension is given, return only new rows, with keys starting after its
    maximum key. Locations may have null fields, but null dates are dropped.
    """
    if table is DATES:
        members = members.dropna().withColumns(calendar_parts(F.col("order_date")))
    max_key = None
    if stored is not None:
        natural_key = NATURAL_KEYS[table]
        members = join_null_safe(
            members, stored.select(*natural_key), natural_key, "left_anti"
        )
        max_key = stored.agg(F.max(table.key)).first()[0]
    start = 1 if max_key is None else max_key + 1
    return with_position(members, ["first_line_id"], table.key, start).select(
        *table.columns
    )


def first_descriptions(members: DataFrame, table: Table) -> DataFrame:
    """Return one row per product or order ID, with the attributes from its first line."""
    return _deduplicate_by_key(members, table, F.min_by, "first_line_id")


def get_latest_attributes(lines: DataFrame, table: Table) -> DataFrame:
    """Return one row per product or order ID, with the attributes from its last line."""
    members = lines.groupBy(*table.columns).agg(F.max("line_id").alias("last_line_id"))
    return _deduplicate_by_key(members, table, F.max_by, "last_line_id")


def with_warehouse_keys(
    lines: DataFrame, dates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add ``date_id`` and ``location_id``, null where the dimension has no match.

    If several dimension rows match, the lowest key is used to avoid join fan-out.
    """
    lookups = Lookups(lines, "line_id")
    for table, dimension in (
        (DATES, dates.dropna(subset="order_date")),
        (LOCATIONS, locations),
    ):
        keys = dimension.groupBy(*NATURAL_KEYS[table]).agg(
            F.min(table.key).alias(table.key)
        )
        lines = lookups.join(
            lines, keys, *NATURAL_KEYS[table], how="left", null_safe=True
        )
    return lines


def filter_resolved(keyed_lines: DataFrame) -> DataFrame:
    """Keep the rows where both the date and location lookups matched."""
    return keyed_lines.dropna(subset=["date_id", "location_id"])


def count_lookup_misses(keyed_lines: DataFrame) -> DataFrame:
    """Return one row with the total line count and the number of misses for each lookup."""
    return keyed_lines.agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.isnull("date_id")).alias("without_date"),
        F.count_if(F.isnull("location_id")).alias("without_location"),
    )


def facts_of(
    lines: DataFrame, dates: DataFrame, locations: DataFrame, row_id_digits: int = 5
) -> DataFrame:
    """Build one fact row per line, with ``row_id`` formatted from ``line_id``."""
    keyed_lines = with_warehouse_keys(lines, dates, locations)
    row_id = format_row_id(F.col("line_id"), row_id_digits)
    return keyed_lines.withColumn("row_id", row_id).select(*FACTS.columns)


def build_star(
    lines: DataFrame, members: Members | None = None, row_id_digits: int = 5
) -> StarSchema:
    """Build the star schema from the lines, without filtering or deduplicating them.

    An ID with conflicting attributes keeps every variant, so that a key check can detect it. Pass
    ``members`` if they have already been computed.
    """
    members = members or extract_all_members(lines)
    dates, locations = concurrently(
        lines.sparkSession,
        (partial(numbered, members[table], table) for table in NATURAL_KEYS),
    )
    return StarSchema(
        dates=dates,
        products=members[PRODUCTS].select(*PRODUCTS.columns),
        locations=locations,
        orders=members[ORDERS].select(*ORDERS.columns),
        facts=facts_of(lines, dates, locations, row_id_digits),
    )


def _member_columns(table: Table) -> list[str]:
    return list(NATURAL_KEYS.get(table, table.columns))


def _occurrence_aggregates() -> list[Column]:
    return [F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")]


def _deduplicate_by_key(
    members: DataFrame, table: Table, agg_func: Callable, by: str
) -> DataFrame:
    aggregates = (agg_func(name, by).alias(name) for name in table.attributes)
    return members.dropna(subset=table.key).groupBy(table.key).agg(*aggregates)
