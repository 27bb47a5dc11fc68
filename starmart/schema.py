"""Table schemas and warehouse constraints for the sales domain."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema. The first column is the key."""

    name: str
    schema: StructType

    @classmethod
    def of(cls, name: str, **columns: DataType) -> "Table":
        return cls(
            name, StructType([StructField(*column) for column in columns.items()])
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return self.columns[1:]


ORDER_LINES = Table.of(
    "order_lines",
    line_id=LONG,
    order_id=TEXT,
    order_date=TEXT,
    ship_mode=TEXT,
    customer_id=TEXT,
    country=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
    product_id=TEXT,
    category=TEXT,
    sub_category=TEXT,
    sales=DOUBLE,
    quantity=INT,
    discount=DOUBLE,
    profit=DOUBLE,
)
UPLOADS = Table.of("csv_uploads", upload_id=LONG, received_at=TIMESTAMP, csv_data=TEXT)
UPLOADED_RECORDS = Table.of(
    "uploaded_records",
    upload_id=LONG,
    record_no=INT,
    **{field.name: field.dataType for field in ORDER_LINES.schema[1:]}
    | {"order_date": DATE},
    reason=TEXT,
)

DATES = Table.of(
    "dimension_date",
    date_id=LONG,
    order_date=DATE,
    day=INT,
    month=INT,
    month_name=TEXT,
    quarter=INT,
    year=INT,
)
PRODUCTS = Table.of(
    "dimension_product", product_id=TEXT, category=TEXT, sub_category=TEXT
)
LOCATIONS = Table.of(
    "dimension_location",
    location_id=LONG,
    country=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
)
ORDERS = Table.of("dimension_order", order_id=TEXT, ship_mode=TEXT, order_date=DATE)
FACTS = Table.of(
    "fact_sales",
    row_id=TEXT,
    customer_id=TEXT,
    order_id=TEXT,
    product_id=TEXT,
    date_id=LONG,
    location_id=LONG,
    sales=DOUBLE,
    quantity=INT,
    discount=DOUBLE,
    profit=DOUBLE,
)
STAGED_FACTS = Table("staged_facts", FACTS.schema)

REQUESTS = Table.of(
    "prediction_requests",
    request_id=LONG,
    requested_at=TIMESTAMP,
    discount=DOUBLE,
    quantity=INT,
    sales=DOUBLE,
    category=TEXT,
    sub_category=TEXT,
    ship_mode=TEXT,
    region=TEXT,
)
FILTERS = Table.of(
    "dashboard_filters",
    filter_id=LONG,
    years=ArrayType(INT),
    categories=ArrayType(TEXT),
    regions=ArrayType(TEXT),
)

DIMENSIONS = (DATES, PRODUCTS, LOCATIONS, ORDERS)
STAR_TABLES = (*DIMENSIONS, FACTS)

MEASURES = ("sales", "quantity", "discount", "profit")
LOCATION_COLUMNS = ("country", "city", "state", "region")

# Natural keys of the dimensions that use surrogate keys. Each must be unique in its dimension.
NATURAL_KEYS = {DATES: ("order_date",), LOCATIONS: LOCATION_COLUMNS}

# Maximum character length of each warehouse string column, excluding trailing spaces.
MAX_TEXT_LENGTHS = {
    "row_id": 20,
    "order_id": 20,
    "ship_mode": 20,
    "customer_id": 20,
    "country": 50,
    "city": 100,
    "state": 50,
    "region": 20,
    "product_id": 20,
    "category": 50,
    "sub_category": 50,
    "month_name": 20,
}

# Maps each order line data column to its header in CSV input.
CSV_HEADERS = {
    "order_id": "Order ID",
    "order_date": "Order Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "country": "Country",
    "city": "City",
    "state": "State",
    "region": "Region",
    "product_id": "Product ID",
    "category": "Category",
    "sub_category": "Sub-Category",
    "sales": "Sales",
    "quantity": "Quantity",
    "discount": "Discount",
    "profit": "Profit",
}


class StarSchema(NamedTuple):
    """The four dimension tables and the fact table of a warehouse snapshot."""

    dates: DataFrame
    products: DataFrame
    locations: DataFrame
    orders: DataFrame
    facts: DataFrame

    def tables(self) -> dict[Table, DataFrame]:
        """Return the five DataFrames keyed by table definition, dimensions first."""
        return dict(zip(STAR_TABLES, self))

    def dimensions(self) -> dict[Table, DataFrame]:
        return dict(zip(DIMENSIONS, self))
