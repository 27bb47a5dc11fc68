"""Column expressions for warehouse text length checks and fact key formatting."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import MAX_TEXT_LENGTHS

ROW_ID_PREFIX = "ROW_"


def stored_length(text: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces, which a column may truncate."""
    return F.length(F.rtrim(text))


def length_limited_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns that have a length limit in the warehouse."""
    return [name for name in columns if name in MAX_TEXT_LENGTHS]


def any_exceeds_max_length(columns: Iterable[str]) -> Column:
    """Check whether any column exceeds its length limit. The result is never null."""
    conditions = (
        stored_length(name) > MAX_TEXT_LENGTHS[name]
        for name in length_limited_columns(columns)
    )
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def format_row_id(number: Column, min_digits: int) -> Column:
    """Format a zero-padded fact key such as ``ROW_00042``. Longer numbers are never truncated."""
    digits = number.cast("string")
    padded = F.when(
        number < 10**min_digits, F.lpad(digits, min_digits, "0")
    ).otherwise(digits)
    return F.concat(F.lit(ROW_ID_PREFIX), padded)


def row_id_number(row_id: Column) -> Column:
    """Return the number in a fact key, or null if the key is not in ``format_row_id`` format."""
    max_digits = MAX_TEXT_LENGTHS["row_id"] - len(ROW_ID_PREFIX)
    digits = F.regexp_extract(row_id, rf"\A{ROW_ID_PREFIX}(\d{{1,{max_digits}}})\z", 1)
    return digits.try_cast("long")
