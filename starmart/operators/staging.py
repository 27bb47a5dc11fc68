"""Validation of staged facts against the warehouse, and change detection by key."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import any_exceeds_max_length
from starmart.operators.lookups import Lookups
from starmart.runtime import concurrently, materialize
from starmart.schema import DIMENSIONS, FACTS, STAR_TABLES, StarSchema, Table

ACCEPTED = "accepted"


def validate_for_append(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Label each staged row with its first rejection reason, or 'accepted'.

    The reasons, in order: 'null_key', 'stored_key', 'repeated_key', 'too_long', 'orphan'.
    """
    return _validate_rows(staged, star, refuse_stored_keys=True)


def validate_for_upsert(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Like ``validate_for_append``, but deduplicate identical rows and allow existing keys."""
    return _validate_rows(staged.distinct(), star, refuse_stored_keys=False)


def detect_changes(incoming: DataFrame, existing: DataFrame, table: Table) -> DataFrame:
    """Return new and modified incoming rows, with ``change`` set to 'inserted' or 'updated'."""
    attributes = F.struct(*table.attributes)
    # An outer join would shuffle the whole existing table even for a handful of incoming rows.
    matched = existing.join(incoming.select(table.key), table.key, "left_semi")
    before = matched.select(table.key, attributes.alias("_before"))
    change = F.when(F.isnull("_before"), "inserted").when(
        F.col("_before") != attributes, "updated"
    )
    joined = incoming.join(before, table.key, "left")
    return joined.select(*table.columns, change.alias("change")).dropna(subset="change")


def with_change_type(merged: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Label every row of a merged table with its ``change``, defaulting to 'unchanged'."""
    labelled = merged.join(changes.select(table.key, "change"), table.key, "left")
    return labelled.select(
        *table.columns, F.coalesce("change", F.lit("unchanged")).alias("change")
    )


def _validate_rows(
    df: DataFrame, star: StarSchema, refuse_stored_keys: bool
) -> DataFrame:
    # No staged column is guaranteed to be unique, so generate row IDs and materialize them.
    staged = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    lookups = Lookups(staged, "_row")

    def flag_matches(
        df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
    ) -> DataFrame:
        return lookups.join(
            df, lookup_df.select(key, F.lit(True).alias(flag_col)), key, how="left"
        )

    def get_referenced_keys(table: Table) -> DataFrame:
        """Return the existing keys the file references, so a small file never shuffles the rest."""
        keys = star.tables()[table].select(table.key)
        return materialize(
            keys.join(staged.select(table.key).distinct(), table.key, "left_semi")
        )

    tables = STAR_TABLES if refuse_stored_keys else DIMENSIONS
    key_dfs = concurrently(
        df.sparkSession, (partial(get_referenced_keys, table) for table in tables)
    )
    existing_keys = {table.key: keys for table, keys in zip(tables, key_dfs)}
    lookups.expecting(existing_keys)
    flagged = staged
    is_orphan = F.lit(False)
    key_exists = F.lit(False)
    for table in DIMENSIONS:
        flagged = flag_matches(
            flagged, existing_keys[table.key], table.key, f"_known_{table.key}"
        )
        is_orphan |= F.isnotnull(table.key) & F.isnull(f"_known_{table.key}")
    duplicate_keys = staged.groupBy(FACTS.key).count().filter(F.col("count") > 1)
    flagged = flag_matches(flagged, duplicate_keys, FACTS.key, "_repeated")
    if refuse_stored_keys:
        flagged = flag_matches(flagged, existing_keys[FACTS.key], FACTS.key, "_stored")
        key_exists = F.col("_stored")
    verdict = (
        F.when(F.isnull(FACTS.key), "null_key")
        .when(key_exists, "stored_key")
        .when(F.col("_repeated"), "repeated_key")
        .when(any_exceeds_max_length(FACTS.columns), "too_long")
        .when(is_orphan, "orphan")
        .otherwise(ACCEPTED)
    )
    return flagged.select(*FACTS.columns, verdict.alias("verdict"))
