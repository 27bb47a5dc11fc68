"""Key, foreign key and length constraint checks for the warehouse, since Parquet enforces none.

Keys are validated without joins. Key occurrences and fact references are counted in a single
aggregation, which combines equal keys before the shuffle. A skewed key shared by a third of the
facts therefore costs no more than any other.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import LoadRefused
from starmart.functions.text import (
    any_exceeds_max_length,
    length_limited_columns,
    stored_length,
)
from starmart.operators.shaping import constant_rows, named, struct_array, union_and_sum
from starmart.schema import (
    DIMENSIONS,
    NATURAL_KEYS,
    STAR_TABLES,
    MAX_TEXT_LENGTHS,
    StarSchema,
    Table,
)

# Shuffled values are tagged with their key's index in this list. Natural keys have no key name.
_KEYS = [(t.name, t.key) for t in STAR_TABLES] + [(t.name, None) for t in NATURAL_KEYS]


def key_violations(star: StarSchema) -> DataFrame:
    """Count primary key and uniqueness violations per table and rule, including zero counts.

    'null_key' counts rows. 'repeated_key' and 'unique' count duplicated values; natural keys
    (date or location) with a null component are exempt.
    """
    key_counts = _aggregate_key_counts(
        _table_keys(table, df) for table, df in star.tables().items()
    )
    rules = [
        (table, rule) for table in STAR_TABLES for rule in ("null_key", "repeated_key")
    ]
    rules += [(table, "unique") for table in NATURAL_KEYS]
    zero_rows = (
        {"table_name": table.name, "rule": rule, "n": 0} for table, rule in rules
    )
    violations_df = _evaluate_rules(key_counts, _key_rules())
    return union_and_sum(
        [violations_df, constant_rows(key_counts.sparkSession, zero_rows)],
        "table_name",
        "rule",
    )


def orphan_counts(star: StarSchema, fact_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned rows and distinct orphaned ids per fact table and foreign key."""
    dimension_keys = [_table_keys(table, df) for table, df in star.dimensions().items()]
    key_counts = _aggregate_key_counts(
        dimension_keys
        + [_referenced_keys(df, name) for name, df in fact_tables.items()]
    )
    orphans = (
        key_counts.filter(F.isnull("held"))
        .unpivot(F.col("key").alias("fk"), list(fact_tables), "table_name", "n")
        .dropna()
        .withColumn("n_values", F.lit(1))
    )
    zero_rows = (
        {"table_name": name, "fk": table.key, "n": 0, "n_values": 0}
        for name in fact_tables
        for table in DIMENSIONS
    )
    return union_and_sum(
        [orphans, constant_rows(key_counts.sparkSession, zero_rows)], "table_name", "fk"
    )


def length_violations(df: DataFrame) -> DataFrame:
    """Count rows and distinct values over each column's length limit, and report its max length."""
    limits = {
        name: MAX_TEXT_LENGTHS[name] for name in length_limited_columns(df.columns)
    }
    columns = [
        {"column_name": name, "max_allowed": limit} for name, limit in limits.items()
    ]
    text_values = df.select(
        F.inline(struct_array(c | {"text": F.col(c["column_name"])} for c in columns))
    )
    text_values = text_values.unionByName(
        constant_rows(df.sparkSession, columns), allowMissingColumns=True
    )
    # Values within the limit collapse into a single group where excess is null.
    oversized_value = F.when(F.col("length") > F.col("max_allowed"), F.col("text"))
    return (
        text_values.withColumn("length", stored_length("text"))
        .withColumn("excess", oversized_value)
        .groupBy("column_name", "max_allowed", "excess")
        .agg(F.count("excess").alias("n_lines"), F.max("length").alias("longest"))
        .groupBy("column_name", F.col("max_allowed").cast("int").alias("max_allowed"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("excess").alias("n_values"),
            F.max("longest").alias("longest"),
        )
    )


def violations(star: StarSchema) -> DataFrame:
    """Return the constraint violations in ``star`` as (table_name, rule, n).

    In addition to the key rules, 'missing_key' counts facts that reference an id missing from
    the table, and 'too_long' counts rows with text over the length limit.
    """
    table_keys = (
        _table_keys(
            table, df, too_long=F.when(any_exceeds_max_length(table.columns), 1)
        )
        for table, df in star.tables().items()
    )
    key_counts = _aggregate_key_counts(
        [*table_keys, _referenced_keys(star.facts, "used")]
    )
    rules = _key_rules() | {
        "missing_key": F.when(F.isnull("held"), F.col("used")),
        "too_long": F.when(F.isnotnull("key"), F.col("too_long")),
    }
    return union_and_sum([_evaluate_rules(key_counts, rules)], "table_name", "rule")


def require_valid(star: StarSchema) -> None:
    """Raise ``LoadRefused`` if the star schema violates any warehouse constraint."""
    if violation_rows := violations(star).collect():
        raise LoadRefused({f"{table}.{rule}": n for table, rule, n in violation_rows})


def _table_keys(table: Table, df: DataFrame, **counters: Column) -> DataFrame:
    """Emit each row's primary key and natural key (null if incomplete), counted in ``held``."""
    keys = [_tagged_primary_key(table)]
    if table in NATURAL_KEYS:
        key_parts = F.array(*NATURAL_KEYS[table])
        natural_key = F.when(F.forall(key_parts, F.isnotnull), F.to_json(key_parts))
        keys.append({"tag": _KEYS.index((table.name, None)), "value": natural_key})
    return df.select(F.inline(struct_array(keys)), *named({"held": 1, **counters}))


def _referenced_keys(facts: DataFrame, count_col: str) -> DataFrame:
    keys = F.inline(struct_array(map(_tagged_primary_key, DIMENSIONS)))
    return facts.select(keys, F.lit(1).alias(count_col)).dropna()


def _tagged_primary_key(table: Table) -> dict[str, object]:
    return {
        "tag": _KEYS.index((table.name, table.key)),
        "value": F.col(table.key).cast("string"),
    }


def _aggregate_key_counts(key_dfs: Iterable[DataFrame]) -> DataFrame:
    """Sum the counters per key ``value`` and resolve its tag to ``table_name`` and ``key``."""
    table_name, key_name = (F.get(F.lit(list(names)), "tag") for names in zip(*_KEYS))
    return union_and_sum(key_dfs, "tag", "value").withColumns(
        {"table_name": table_name, "key": key_name}
    )


def _key_rules() -> dict[str, Column]:
    is_primary = F.isnotnull("key")
    is_null = F.isnull("value")
    is_duplicate = ~is_null & (F.col("held") > 1)
    return {
        "null_key": F.when(is_primary & is_null, F.col("held")),
        "repeated_key": F.when(is_primary & is_duplicate, 1),
        "unique": F.when(~is_primary & is_duplicate, 1),
    }


def _evaluate_rules(key_counts: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    rule_results = key_counts.select("table_name", *named(rules))
    return rule_results.unpivot("table_name", list(rules), "rule", "n").dropna()
