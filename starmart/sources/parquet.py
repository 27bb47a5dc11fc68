"""Read input tables from ``<folder>/<table name>.parquet``, either a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import DOUBLE, STAR_TABLES, StarSchema, Table


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, as Spark propagates NaN in sums and sorts it above every number."""
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    if not double_columns:
        return df
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in double_columns})


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of ``table``."""
    return nan_to_null(spark.read.schema(table.schema).parquet(path))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_parquet(spark, table_path(folder, table), table)


def read_star(spark: SparkSession, folder: str) -> StarSchema:
    return StarSchema(*(read_table(spark, folder, table) for table in STAR_TABLES))
