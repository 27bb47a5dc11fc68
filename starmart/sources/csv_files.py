"""Read CSV files by header name and write them without altering values."""

import csv
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from starmart.errors import InputError
from starmart.operators.numbering import with_file_row_number, with_position
from starmart.runtime import materialize
from starmart.schema import CSV_HEADERS, DOUBLE, INT, LONG, ORDER_LINES, TEXT, Table
from starmart.sources.csv_records import CsvText
from starmart.sources.parquet import nan_to_null

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORD_OPTIONS = {**_DIALECT, "mode": "FAILFAST"}
_FILE_OPTIONS = {"header": True, "encoding": "UTF-8", "maxRecordsPerFile": 1_000_000}
WRITE_OPTIONS = {**_DIALECT, **_FILE_OPTIONS, "emptyValue": ""}
INFERRED_TYPES = (INT, LONG, DOUBLE, TEXT)
_NAN_PATTERN = r"(?i)\A[ +-]*nan *\z"


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    headers: Mapping[str, str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder with the schema of ``table``, matching columns by header name.

    ``headers`` maps the columns to read to their CSV headers and defaults to the table's columns.
    Column order is arbitrary but must match across files; extra columns are ignored. ``position``
    prepends a 1-based row number column with that name, ordered by file name and record order.

    A missing input or column raises ``InputError``; a malformed record fails the job.
    """
    headers = headers or {name: name for name in table.columns}
    csv_text = CsvText.open(spark, path)
    fields = dict(_fields(csv_text))
    if missing := [header for header in headers.values() if header not in fields]:
        raise InputError(f"the header of {path} lacks {', '.join(missing)}")
    columns = [
        _cast_strict(fields[header], header, table.schema[name])
        for name, header in headers.items()
    ]
    records = _parse_fields(csv_text)
    if not position:
        return records.select(columns)
    if "position" in records.columns:
        return materialize(records.select(F.col("position").alias(position), *columns))
    return with_file_row_number(records.select(columns), position)


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read order lines from CSV, numbering them in file order as ``line_id``."""
    return read_csv(spark, path, ORDER_LINES, CSV_HEADERS, position=ORDER_LINES.key)


def read_unknown_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse a CSV once, converting its headers to snake_case and inferring the narrowest types."""
    csv_text = CsvText.open(spark, path)
    renamed_columns = (
        field.alias(re.sub(r"\W+", "_", header).lower())
        for header, field in _fields(csv_text)
    )
    raw_df = materialize(_parse_fields(csv_text).select(*renamed_columns))
    typed_columns = (
        F.col(name).cast(dtype)
        for name, dtype in zip(raw_df.columns, _infer_types(raw_df))
    )
    return nan_to_null(raw_df.select(*typed_columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with headers to a new folder. Nulls and empty strings become empty fields."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read all CSV files under ``path`` with Spark's built-in reader, one task per file.

    Intended for the output of ``write_csv``, which limits the number of records per file.
    """
    reader = spark.read.options(**_RECORD_OPTIONS, header=True, enforceSchema=False)
    df = reader.csv(
        path, table.schema, multiLine=True, lineSep="\n", recursiveFileLookup=True
    )
    return nan_to_null(df)


def _cast_strict(raw_value: Column, header: str, field: StructField) -> Column:
    """Cast a string column to its declared type, failing the job on invalid values.

    Unlike Spark's CSV conversion, this accepts what dataframe libraries write for columns with
    missing values: case-insensitive NaN, and integers formatted like ``2.0``.
    """
    if field.dataType == TEXT:
        return raw_value.alias(field.name)
    error_prefix = F.lit(
        f"{header} must be of type {field.dataType.simpleString()} but holds "
    )
    integer_value = F.regexp_replace(raw_value, r"\.0+\z", "").try_cast(field.dataType)
    fallback = F.coalesce(
        integer_value, F.raise_error(F.concat(error_prefix, raw_value))
    )
    value = F.coalesce(
        raw_value.try_cast(field.dataType),
        F.when(~raw_value.rlike(_NAN_PATTERN), fallback),
    )
    return (F.nanvl(value, F.lit(None)) if field.dataType == DOUBLE else value).alias(
        field.name
    )


def _fields(csv_text: CsvText) -> list[tuple[str, Column]]:
    """Pair each header with its column in the output of ``_parse_fields``.

    Empty or duplicate headers are suffixed with their column index.
    """
    headers = next(csv.reader([csv_text.header]))
    return [
        (
            header if header and header not in headers[:i] else f"{header}_{i}",
            F.col(f"fields.f{i}"),
        )
        for i, header in enumerate(headers)
    ]


def _parse_fields(csv_text: CsvText) -> DataFrame:
    schema_ddl = ", ".join(f"f{i} string" for i in range(len(_fields(csv_text))))
    return csv_text.records().withColumn(
        "fields", F.from_csv("value", schema_ddl, _RECORD_OPTIONS)
    )


def _infer_types(raw_df: DataFrame) -> list[DataType]:
    def infer_type_rank(name: str) -> Column:
        cast_checks = (
            F.isnotnull(F.col(name).try_cast(dtype)) for dtype in INFERRED_TYPES
        )
        return F.max(
            F.coalesce(
                *(F.when(can_cast, rank) for rank, can_cast in enumerate(cast_checks))
            )
        )

    ranks = raw_df.agg(*map(infer_type_rank, raw_df.columns)).first()
    return [TEXT if rank is None else INFERRED_TYPES[rank] for rank in ranks]
