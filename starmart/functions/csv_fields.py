"""Parse a line of CSV text into typed fields.

Spark's ``from_csv`` silently accepts an unterminated quote, so it cannot distinguish a truncated
record from a complete one. These expressions detect that case.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starmart.schema import DOUBLE, INT, LONG

# Possessive quantifiers prevent a stack overflow when matching long fields.
QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"(.*)'
_NUMERIC_PATTERNS = {
    DOUBLE: r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    INT: r"\A[+-]?\d++\z",
    LONG: r"\A[+-]?\d++\z",
}


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(F.split(text, r"\r?\n"), "")


def split_fields(line: Column, num_fields: int | None = None) -> Column:
    """Split a CSV line into unquoted fields.

    Return null if a quote is unterminated or the field count differs from ``num_fields``, if given.
    A quote opens only at the start of a field. Anywhere else it is literal, as are backslashes.
    """
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(well_formed, F.transform(fields, _unquote))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends in an unterminated quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'
    )


def is_numeric(text: Column) -> Column:
    """Check whether a field is a decimal number with an optional sign, point and exponent."""
    return text.rlike(_NUMERIC_PATTERNS[DOUBLE])


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``. Empty fields and invalid or non-finite numbers become null."""
    if data_type in _NUMERIC_PATTERNS:
        number = F.regexp_extract(text, _NUMERIC_PATTERNS[data_type], 0).try_cast(
            data_type
        )
        return (
            F.when(~number.isin(-math.inf, math.inf), number)
            if data_type == DOUBLE
            else number
        )
    return F.when(text != "", text)


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)
