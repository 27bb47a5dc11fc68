"""Warehouse storage: five Parquet tables laid out for partition pruning and data skipping.

Facts are partitioned by year and sorted by date, location and order, so Parquet's min/max
statistics can skip most of a partition. Bloom filters do the same for point lookups by order,
product, customer or row. Dimensions are sorted by the columns that reports filter on.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookups import Lookups
from starmart.operators.shaping import ranking_order, named, top_k_per_group, union_all
from starmart.runtime import concurrently
from starmart.schema import (
    DATES,
    FACTS,
    LOCATIONS,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
    StarSchema,
    Table,
)
from starmart.sources import catalog
from starmart.sources.files import Folder
from starmart.sources.parquet import table_path, nan_to_null
from starmart.sources.store import TableEntry, TableStore

VIEWS = "views"
# Each sort order ends with the primary key, so Spark can partition heavily skewed values evenly.
SORT_ORDERS = {
    DATES: ("year", "month", "date_id"),
    PRODUCTS: ("category", "sub_category", "product_id"),
    LOCATIONS: ("region", "state", "location_id"),
    ORDERS: ("ship_mode", "order_id"),
    FACTS: ("date_id", "location_id", "order_id", "product_id", "row_id"),
}
FACT_BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#row_id": True,
    "parquet.bloom.filter.enabled#order_id": True,
    "parquet.bloom.filter.enabled#product_id": True,
    "parquet.bloom.filter.enabled#customer_id": True,
    # Each filter uses the smallest of nine candidate sizes, up to 4 MiB, that fits its row group.
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 4 * 2**20,
    "parquet.bloom.filter.candidates.number": 9,
}


class Warehouse(TableStore):
    """A table store that holds a star schema."""

    @classmethod
    def starting_from(
        cls,
        spark: SparkSession,
        tables_dir: str,
        root: str,
        tables: Sequence[Table] = STAR_TABLES,
    ) -> "Warehouse":
        """Publish existing Parquet tables as a warehouse at ``root``.

        The source files are referenced rather than copied, and later loads never modify them.
        """
        warehouse = cls(spark, root)
        warehouse.clear()
        for table in tables:
            warehouse.link(table.name, table_path(tables_dir, table), table.schema)
        warehouse.publish()
        return warehouse

    @classmethod
    def empty(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Publish a warehouse of five empty tables at ``root``."""
        warehouse = cls(spark, root)
        warehouse.clear()
        warehouse.entries = {
            t.name: TableEntry([], t.schema.jsonValue()) for t in STAR_TABLES
        }
        warehouse.publish()
        return warehouse

    def clear(self) -> None:
        """Start the next version with no tables, retaining only the view registrations."""
        self.entries = {}
        self.marks = {key: value for key, value in self.marks.items() if key == VIEWS}

    def publish(self) -> None:
        """Publish all staged changes and point every registered view at the new version."""
        super().publish()
        for database, view_names in self.marks.get(VIEWS, {}).items():
            paths = {table: self.paths(table.name) for table in STAR_TABLES}
            catalog.publish_views(self.star(), paths, database, view_names)

    def publish_with_views(
        self,
        database: str | None = None,
        view_names: Sequence[str] = catalog.ANALYSIS_VIEWS,
    ) -> None:
        """Register views in ``database`` to be refreshed with every new version, then publish.

        If no views are registered yet, ``database`` defaults to the session's current database.
        """
        views = self.marks.setdefault(VIEWS, {})
        if database or not views:
            database = database or self.spark.catalog.currentDatabase()
            views[database] = sorted({*views.get(database, ()), *view_names})
        self.publish()

    def table(self, table: Table) -> DataFrame:
        return nan_to_null(self.read(table.name))

    def star(self) -> StarSchema:
        return StarSchema(*map(self.table, STAR_TABLES))

    def write_star(self, star: StarSchema) -> None:
        """Replace all five tables, writing the dimensions first."""
        writes = (
            partial(self.write_table, *pair) for pair in star.dimensions().items()
        )
        concurrently(self.spark, writes)
        self.write_table(FACTS, star.facts)

    def write_table(
        self, table: Table, df: DataFrame, keep: Sequence[str] = ()
    ) -> None:
        """Write ``df`` in the table's storage layout, replacing all paths except those in ``keep``.

        Facts look up their year in the stored date dimension, so that must be written first. Facts
        appended to an unpartitioned table are also written unpartitioned.
        """
        df = df.select(*table.columns)
        sort_columns = SORT_ORDERS[table]
        if table is not FACTS:
            self.replace(table.name, df.sortWithinPartitions(*sort_columns), keep)
            return
        partition_by = self.entries[FACTS.name].partition_by if keep else "year"
        if partition_by:
            year_lookup = self.table(DATES).select("date_id", "year")
            with_year = Lookups(df, FACTS.key).join(
                df, year_lookup, "date_id", how="left"
            )
            df = with_year.select(*FACTS.columns, "year")
            sort_columns = ("year", *sort_columns)
        clustered_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        self.replace(FACTS.name, clustered_df, keep, partition_by, FACT_BLOOM_FILTERS)

    def add_rows(self, table: Table, df: DataFrame) -> None:
        self.write_table(table, df, keep=self.paths(table.name))

    def put_rows(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by primary key, rewriting only the affected files."""
        keys = df.select(table.key)
        file_path = F.col("_metadata.file_path").alias("file")
        matched_df = (
            self.read(table.name)
            .select(table.key, file_path)
            .join(keys, table.key, "left_semi")
        )
        affected_files = {
            unquote(row.file) for row in matched_df.select("file").distinct().collect()
        }
        unchanged_df = self.read(table.name, affected_files).join(
            keys, table.key, "left_anti"
        )
        merged_df = unchanged_df.select(*table.columns).unionByName(
            df.select(*table.columns)
        )
        self.write_table(
            table, merged_df, keep=self._without(self.paths(table.name), affected_files)
        )

    def compact(self) -> None:
        """Compact each table into a single write with the standard storage layout, then publish."""
        self.write_star(self.star())
        self.publish()

    def storage_sizes(self) -> DataFrame:
        return storage_sizes(
            self.spark, {t.name: self.paths(t.name) for t in STAR_TABLES}
        )

    def _without(self, paths: Sequence[str], excluded_files: set[str]) -> list[str]:
        """Return ``paths`` without ``excluded_files``, expanding any folder that contains one."""
        ancestor_folders = {
            file[:i]
            for file in excluded_files
            for i, char in enumerate(file)
            if char == "/"
        }
        pending_paths, retained_paths = list(paths), []
        while pending_paths:
            if (path := pending_paths.pop()) in ancestor_folders:
                pending_paths += (
                    f"{path}/{name}" for name in Folder(self.spark, path).names()
                )
            elif path not in excluded_files:
                retained_paths.append(path)
        return sorted(retained_paths)


def storage_sizes(
    spark: SparkSession, paths_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each table's data file count and total size in bytes, largest table first.

    The files are listed, not opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    size_aggs = {
        "n_files": F.count("*"),
        "size_bytes": F.coalesce(F.sum("length"), F.lit(0)),
    }
    sizes = union_all(
        reader.load(list(paths)).agg(*named({"table_name": name, **size_aggs}))
        for name, paths in paths_by_table.items()
    )
    return top_k_per_group(
        sizes, ranking_order("size_bytes", "table_name"), len(paths_by_table)
    )
