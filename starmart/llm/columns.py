"""Column expressions on document text, shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.shaping import struct_array


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_struct() -> Column:
    """Wrap all input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return F.struct("*").alias("row")


def document_key() -> Column:
    """Build a key that distinguishes documents even when their ids are null or not unique.

    Duplicate rows have the same key.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def unwrap_with_text(wrapped: DataFrame, text: Column) -> DataFrame:
    """Unwrap ``row``, updating its text and any ``n_chars`` field where ``text`` is not null."""
    row = F.col("row")
    schema = wrapped.schema["row"].dataType
    updated = row.withField("text", F.coalesce("new_text", row["text"]))
    if "n_chars" in schema.names:
        n_chars = F.length("new_text").cast(schema["n_chars"].dataType)
        updated = updated.withField("n_chars", F.coalesce(n_chars, row["n_chars"]))
    return (
        wrapped.select(row, text.alias("new_text"))
        .select(updated.alias("row"))
        .select("row.*")
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def positions(count: Column) -> Column:
    """Return the indices 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` so Spark does not recompute it per lambda call."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def compute_once(**columns: Column) -> Column:
    """Select named columns whose expressions Spark will not inline into later filters or loops."""
    return F.inline(struct_array([columns]))
