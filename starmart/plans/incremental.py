"""Incremental append and upsert loads. Each publishes once and is safe to rerun."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.errors import LoadRefused
from starmart.functions.dates import parse_date
from starmart.functions.text import any_exceeds_max_length, row_id_number
from starmart.operators import cleaning, reports, staging, star
from starmart.operators.constraints import require_valid
from starmart.operators.numbering import with_position
from starmart.operators.shaping import fingerprint
from starmart.plans.clean import QUARANTINED_LINES
from starmart.runtime import concurrently, materialize, releasing_scratch
from starmart.schema import (
    DATES,
    FACTS,
    LOCATIONS,
    NATURAL_KEYS,
    PRODUCTS,
    StarSchema,
    Table,
)
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINED_FACTS = "quarantined_facts"


def append_star(incoming: StarSchema, warehouse_dir: str) -> None:
    """Append to all five tables, or raise ``LoadRefused`` if that would violate a constraint."""
    warehouse = Warehouse(incoming.facts.sparkSession, warehouse_dir)
    existing = (
        df.select(*table.columns) for table, df in warehouse.star().tables().items()
    )
    require_valid(StarSchema(*map(DataFrame.unionByName, existing, incoming)))
    for table, df in incoming.tables().items():
        warehouse.add_rows(table, df)
    warehouse.publish()


def append_facts(
    staged: DataFrame, warehouse_dir: str, strict: bool = False
) -> DataFrame:
    """Append the valid staged facts; return every staged row with its ``verdict``.

    Invalid rows are quarantined. With ``strict``, they fail the load with ``LoadRefused``.
    """
    warehouse = Warehouse(staged.sparkSession, warehouse_dir)
    verdicts = materialize(staging.validate_for_append(staged, warehouse.star()))
    rejected_counts = dict(verdicts.groupBy("verdict").count().collect())
    n_accepted = rejected_counts.pop(staging.ACCEPTED, 0)
    log.info("%d staged facts are acceptable; refused: %s", n_accepted, rejected_counts)
    if strict and rejected_counts:
        raise LoadRefused(rejected_counts)
    writes = [partial(_quarantine_facts, verdicts, warehouse, "append")]
    if n_accepted:
        writes.append(partial(warehouse.add_rows, FACTS, _filter_accepted(verdicts)))
    concurrently(warehouse.spark, writes)
    warehouse.publish()
    return verdicts


def upsert_facts(staged: DataFrame, warehouse_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected facts by ``row_id``; return inserted and updated rows."""
    warehouse = Warehouse(staged.sparkSession, warehouse_dir)
    verdicts = materialize(staging.validate_for_upsert(staged, warehouse.star()))
    writes = [
        partial(_upsert, _filter_accepted(verdicts), warehouse, FACTS),
        partial(_quarantine_facts, verdicts, warehouse, "upsert"),
    ]
    changes, _ = concurrently(warehouse.spark, writes)
    warehouse.publish()
    return changes


def upsert_products(lines: DataFrame, warehouse_dir: str) -> DataFrame:
    """Upsert each product with its latest line's attributes; return inserted and updated rows."""
    warehouse = Warehouse(lines.sparkSession, warehouse_dir)
    changes = _upsert(star.get_latest_attributes(lines, PRODUCTS), warehouse, PRODUCTS)
    warehouse.publish()
    return changes


def extend_dimension(lines: DataFrame, warehouse_dir: str, table: Table) -> DataFrame:
    """Insert new dates or locations from the lines; return the full dimension with ``is_new``."""
    warehouse = Warehouse(lines.sparkSession, warehouse_dir)
    new_rows = _insert_new_members(
        star.extract_members(cleaning.with_parsed_date(lines), table), warehouse, table
    )
    warehouse.publish()
    new_keys = new_rows.select(table.key, F.lit(True).alias("is_new"))
    return (
        warehouse.table(table)
        .join(new_keys, table.key, "left")
        .fillna({"is_new": False})
    )


@releasing_scratch()
def append_lines(lines: DataFrame, warehouse_dir: str) -> DataFrame:
    """Append an order file without changing existing rows or keys; return each table's growth.

    Valid lines with a parseable date and no overlong strings become facts; the rest are
    quarantined. A new product or order takes its attributes from its first loaded line. The file's
    content fingerprint is recorded in the warehouse, so reloading it is a no-op.
    """
    spark = lines.sparkSession
    load_marker = order_file_fingerprint(lines)
    warehouse = Warehouse(spark, warehouse_dir)
    before = warehouse.star()
    if load_marker in warehouse.marks:
        log.info(
            "these lines were loaded in version %s already",
            warehouse.marks[load_marker],
        )
        return reports.growth(before, before)
    valid, rejected = _split_valid_lines(lines)

    def assign_line_ids() -> DataFrame:
        max_row_id = before.facts.agg(F.max(row_id_number(F.col("row_id")))).first()[0]
        return with_position(valid, ["line_id"], "line_id", (max_row_id or 0) + 1)

    def extend_dimensions() -> None:
        members = star.extract_all_members(valid).items()
        concurrently(
            spark,
            (
                partial(_insert_new_members, df, warehouse, table)
                for table, df in members
            ),
        )

    quarantine = partial(warehouse.append, QUARANTINED_LINES, rejected)
    numbered_lines, *_ = concurrently(
        spark, [assign_line_ids, extend_dimensions, quarantine]
    )
    facts = star.facts_of(
        numbered_lines, warehouse.table(DATES), warehouse.table(LOCATIONS)
    )
    warehouse.add_rows(FACTS, facts)
    warehouse.marks[load_marker] = warehouse.version + 1
    warehouse.publish()
    return reports.growth(before, warehouse.star())


def order_file_fingerprint(lines: DataFrame) -> str:
    """Return the idempotency key that marks these lines as loaded into a warehouse."""
    return f"lines-{fingerprint(lines)}"


def _split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid lines with parsed dates and rejected lines with a reason."""
    reason = F.when(parse_date(F.col("order_date")).isNull(), "date")
    reason = reason.when(any_exceeds_max_length(lines.columns), "too_long")
    validated = lines.withColumn(
        "reason", F.coalesce(cleaning.first_failed_rule(), reason)
    )
    valid, rejected = cleaning.split_valid_and_rejected(validated)
    return cleaning.with_parsed_date(valid), rejected


def _insert_new_members(
    members: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Insert the members that are not yet in the dimension, and return the inserted rows."""
    existing = warehouse.table(table)
    if table in NATURAL_KEYS:
        new_rows = star.numbered(members, table, existing)
    else:
        new_rows = star.first_descriptions(members, table).join(
            existing, table.key, "left_anti"
        )
    warehouse.add_rows(table, new_rows)
    return new_rows


def _upsert(incoming: DataFrame, warehouse: Warehouse, table: Table) -> DataFrame:
    changes = materialize(
        staging.detect_changes(incoming, warehouse.table(table), table)
    )
    if not changes.isEmpty():
        warehouse.put_rows(table, changes)
    return changes


def _filter_accepted(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("verdict") == staging.ACCEPTED).drop("verdict")


def _quarantine_facts(verdicts: DataFrame, warehouse: Warehouse, load: str) -> None:
    """Quarantine the rejected rows, unless an earlier load of the same file already did."""
    load_marker = f"{load}-{fingerprint(verdicts.drop('verdict'))}"
    if load_marker not in warehouse.marks:
        warehouse.append(
            QUARANTINED_FACTS, verdicts.filter(F.col("verdict") != staging.ACCEPTED)
        )
        warehouse.marks[load_marker] = warehouse.version + 1
