"""Column type inference for CSV uploads with arbitrary headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_fields import (
    is_numeric,
    split_fields,
    split_lines,
    cast_field,
)
from starmart.operators.shaping import named
from starmart.schema import LONG

NULL_MARKERS = ("", "NaN")


def column_types(uploads: DataFrame) -> DataFrame:
    """Infer the ``dtype`` of each uploaded column and report its missing and non-numeric values.

    A column is 'string' if it has no records or any value is not a decimal number, 'int' if all
    its fields are 64-bit integers, and 'double' otherwise. Spaces around numbers are allowed.

    Rows sharing an ``upload_id`` must be exact duplicates. Counts are divided by the number of
    copies, so only a few aggregates per column are shuffled, never the CSV content.
    """
    value = F.col("value")
    is_header = F.col("record_no") == 0
    has_value = ~is_header & ~value.isin(*NULL_MARKERS)
    fields = _fields(uploads).withColumns(
        {
            "is_text": has_value & ~is_numeric(F.trim(value)),
            "is_integer": has_value & cast_field(F.trim(value), LONG).isNotNull(),
        }
    )
    count_conditions = {
        "non_null": has_value,
        "n_missing": ~is_header & ~has_value,
        "n_non_numeric": "is_text",
    }
    dtype = (
        F.when(F.bool_or("is_text") | F.bool_and(is_header), "string")
        .when(F.bool_and(is_header | F.col("is_integer")), "int")
        .otherwise("double")
    )
    agg_exprs = {
        "column_name": F.max(F.when(is_header, value)),
        "dtype": dtype,
        **{
            name: F.call_function("div", F.count_if(condition), F.count_if(is_header))
            for name, condition in count_conditions.items()
        },
        "first_non_numeric": F.min_by(
            value, F.when(F.col("is_text"), F.col("record_no"))
        ),
    }
    return fields.groupBy("upload_id", "position").agg(*named(agg_exprs))


def _fields(uploads: DataFrame) -> DataFrame:
    """Explode the header (record 0) and records with the same field count to one row per field."""
    return (
        uploads.select("upload_id", split_lines(F.col("csv_data")).alias("texts"))
        .withColumn("width", F.array_size(split_fields(F.get("texts", 0))))
        .select("upload_id", "width", F.posexplode("texts").alias("record_no", "text"))
        .withColumn("fields", split_fields(F.col("text")))
        .select(
            "upload_id",
            "record_no",
            F.posexplode(
                F.when(F.array_size("fields") == F.col("width"), F.col("fields"))
            ),
        )
        .withColumns({"position": F.col("pos") + 1, "value": F.col("col")})
    )
