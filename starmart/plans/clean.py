"""Pre-load validation of incoming order lines."""

import logging

from pyspark.sql import DataFrame

from starmart.operators import cleaning, star
from starmart.sources.store import TableStore

log = logging.getLogger(__name__)

QUARANTINED_LINES = "quarantined_lines"


def quarantine_invalid(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Publish invalid lines with their first failed rule; return valid lines with dates parsed."""
    valid, invalid = cleaning.split_valid_and_rejected(
        lines.withColumn("reason", cleaning.first_failed_rule())
    )
    store = TableStore(lines.sparkSession, quarantine_dir)
    store.replace(QUARANTINED_LINES, invalid)
    store.publish()
    return cleaning.with_parsed_date(valid)


def resolve_keys(lines: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up date and location keys, log the miss counts and return the lines that match both."""
    keyed_lines = star.with_warehouse_keys(
        cleaning.with_parsed_date(lines), dates, locations
    )
    miss_counts = star.count_lookup_misses(keyed_lines).first()
    log.info("of %d lines, %d miss a stored date and %d a place", *miss_counts)
    return star.filter_resolved(keyed_lines)
