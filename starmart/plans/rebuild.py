"""Rebuild and publish the warehouse from raw order lines in resumable stages."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.text import any_exceeds_max_length
from starmart.operators import star
from starmart.operators.cleaning import with_parsed_date
from starmart.operators.conflicts import conflicting_descriptions
from starmart.operators.constraints import require_valid
from starmart.operators.numbering import with_position
from starmart.plans.incremental import order_file_fingerprint
from starmart.runtime import concurrently, releasing_scratch
from starmart.schema import DATES, FACTS, LOCATIONS, NATURAL_KEYS, PRODUCTS, Table
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OVERLENGTH_LINES = "over_long_lines"
CONFLICTS = "conflicting_descriptions"


@releasing_scratch()
def rebuild_warehouse(
    lines: DataFrame, warehouse_dir: str, database: str | None = None
) -> Warehouse:
    """Fully rebuild the warehouse from the order lines and register its views in ``database``.

    Lines with text over the maximum length are quarantined. Each product and order takes its
    attributes from its first line, and conflicting values are recorded.

    Completed stages are checkpointed in a private version history keyed by the input fingerprint,
    so a restart on the same input resumes where the job stopped. Nothing is visible to readers
    until all tables are written and validated.
    """
    spark = lines.sparkSession
    warehouse = Warehouse(spark, warehouse_dir)
    fingerprint = order_file_fingerprint(lines)
    staging = Warehouse(spark, warehouse_dir, versions=f"_rebuilds/{fingerprint}")
    if not staging.is_intact():
        staging.clear()
    is_overlength = any_exceeds_max_length(lines.columns)
    valid_lines = with_parsed_date(lines.filter(~is_overlength))

    def write_dimensions() -> None:
        members = star.extract_all_members(valid_lines)

        def write_table(table: Table) -> None:
            build = star.numbered if table in NATURAL_KEYS else star.first_descriptions
            staging.write_table(table, build(members[table], table))

        def write_conflicts() -> None:
            staging.replace(CONFLICTS, conflicting_descriptions(members))

        concurrently(
            spark,
            [write_conflicts, *(partial(write_table, table) for table in members)],
        )

    def write_facts() -> None:
        # Prune unused columns first: row numbering sorts and materializes every input column.
        pruned = valid_lines.drop("ship_mode", *PRODUCTS.attributes)
        numbered = with_position(pruned, ["line_id"], "line_id")
        facts = star.facts_of(numbered, staging.table(DATES), staging.table(LOCATIONS))
        staging.write_table(FACTS, facts)

    write_quarantine = partial(
        staging.replace, OVERLENGTH_LINES, lines.filter(is_overlength)
    )
    _run_stage(staging, "dimensions", write_dimensions, write_quarantine)
    _run_stage(staging, "facts", write_facts)
    require_valid(staging.star())

    warehouse.clear()
    warehouse.entries, warehouse.marks[fingerprint] = (
        staging.entries,
        warehouse.version + 1,
    )
    warehouse.publish_with_views(database)
    return warehouse


def _run_stage(staging: Warehouse, stage: str, *writes: Callable[[], None]) -> None:
    if stage in staging.marks:
        log.info("an earlier run has finished the stage '%s'", stage)
        return
    concurrently(staging.spark, writes)
    staging.marks[stage] = "done"
    staging.publish()
