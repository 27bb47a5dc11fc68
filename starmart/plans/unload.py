"""Unload the warehouse to CSV for external tools and compute control totals for the output."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starmart.operators.shaping import aggregate_rows, union_all
from starmart.runtime import concurrently
from starmart.schema import LONG, STAR_TABLES, TEXT, StarSchema, Table
from starmart.sources.csv_files import read_written_csv
from starmart.sources.csv_outputs import CsvOutputs

log = logging.getLogger(__name__)


def unload_star(star: StarSchema, output_dir: str) -> None:
    """Write each table as CSV to ``<output_dir>/<table>``, overwriting any previous output.

    Other files in the directory are preserved. ``load.read_star_csv`` can read the outputs back.
    """
    outputs = CsvOutputs(star.facts.sparkSession, output_dir)
    tables = (
        (table.name, df.select(*table.columns)) for table, df in star.tables().items()
    )
    concurrently(outputs.spark, (partial(outputs.write, *table) for table in tables))
    outputs.publish()
    log.info("unloaded the warehouse to %s", outputs.root)


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute per-column control totals by reading each unloaded table's path as plain CSV.

    Totals are the row, non-null and distinct counts and, for text, the total length in code points.
    """

    def compute_table_totals(table: Table) -> DataFrame:
        df = read_written_csv(spark, f"{output_dir}/{table.name}", table)
        aggregates = (
            {"table_name": table.name} | _column_totals(field) for field in table.schema
        )
        return aggregate_rows(df, aggregates)

    return union_all(map(compute_table_totals, STAR_TABLES))


def _column_totals(field: StructField) -> dict[str, Column]:
    n_chars = (
        F.zeroifnull(F.sum(F.length(field.name)))
        if field.dataType == TEXT
        else F.lit(None)
    )
    return {
        "column_name": F.lit(field.name),
        "n_rows": F.count("*"),
        "non_null": F.count(field.name),
        "n_distinct": F.count_distinct(field.name),
        "n_chars": n_chars.cast(LONG),
    }
