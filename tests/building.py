"""Builders for small test tables. All IDs, names and amounts are synthetic."""

from collections.abc import Iterable
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.schema import (
    CSV_HEADERS,
    DATES,
    FACTS,
    LOCATIONS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
    StarSchema,
    Table,
)
from starmart.sources.parquet import table_path, nan_to_null
from starmart.sources.warehouse import Warehouse

NAN = float("nan")
HEADER = ",".join(CSV_HEADERS.values())
ASHBY = {"country": "Norland", "city": "Ashby", "state": "Wold", "region": "North"}


def line(line_id: int, **overrides) -> dict:
    return {
        "line_id": line_id,
        "order_id": "O1",
        "order_date": "3/4/2024",
        "ship_mode": "Post",
        "customer_id": "C1",
        **ASHBY,
        "product_id": "P1",
        "category": "Hats",
        "sub_category": "Caps",
        "sales": 100.0,
        "quantity": 1,
        "discount": 0.0,
        "profit": 10.0,
    } | overrides


def make_csv_record(**overrides) -> str:
    """Return an order line as a CSV record matching ``HEADER``. Values are not quoted."""
    values = line(0, **overrides)
    return ",".join(str(values[name]) for name in CSV_HEADERS)


def make_fact(row_id: str | None, **overrides) -> dict:
    ids = {"row_id": row_id, "customer_id": "C1", "order_id": "O1", "product_id": "P1"}
    measures = {"sales": 100.0, "quantity": 1, "discount": 0.0, "profit": 10.0}
    return ids | {"date_id": 1, "location_id": 1} | measures | overrides


def make_star_rows(facts: Iterable[dict]) -> dict[Table, list]:
    return {
        DATES: [
            (1, date(2024, 3, 4), 4, 3, "March", 1, 2024),
            (2, date(2023, 11, 30), 30, 11, "November", 4, 2023),
            (7, date(2023, 2, 1), 1, 2, "February", 1, 2023),
        ],
        PRODUCTS: [("P1", "Hats", "Caps"), ("P2", "Shoes", "Boots")],
        LOCATIONS: [(1, *ASHBY.values()), (2, "Norland", "Ashby", "Wold", "South")],
        ORDERS: [("O1", "Post", date(2024, 3, 4)), ("O2", "Van", date(2023, 11, 30))],
        FACTS: list(facts),
    }


def make_arrow_table(table: Table, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[dict | tuple]
) -> DataFrame:
    return nan_to_null(spark.createDataFrame(make_arrow_table(table, rows)))


def make_lines_df(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build one order line per dict of overrides, with IDs 10, 20, 30 and so on."""
    rows = (
        line(10 * i, **overrides) for i, overrides in enumerate(row_overrides, start=1)
    )
    return make_df(spark, ORDER_LINES, rows)


def make_star(spark: SparkSession, *facts: dict) -> StarSchema:
    rows = make_star_rows(facts)
    return StarSchema(*(make_df(spark, table, rows[table]) for table in STAR_TABLES))


def write_rows(path: Path | str, table: Table, rows: Iterable[dict | tuple]) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_star(output_dir: Path, *facts: dict) -> str:
    for table, rows in make_star_rows(facts).items():
        write_rows(table_path(str(output_dir), table), table, rows)
    return str(output_dir)


def make_warehouse(spark: SparkSession, base_dir: Path, *facts: dict) -> Warehouse:
    tables_dir = write_star(base_dir / "tables", *facts)
    return Warehouse.starting_from(spark, tables_dir, str(base_dir / "warehouse"))


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by ``order_by`` or by the column itself, nulls first."""
    sort_col = order_by or name
    rows = df.select(*{name, sort_col}).collect()
    return [
        row[name]
        for row in sorted(
            rows, key=lambda row: (row[sort_col] is not None, row[sort_col])
        )
    ]
