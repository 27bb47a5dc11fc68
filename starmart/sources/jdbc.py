"""Read and write the star schema in an external SQL database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import InputError, StarmartError
from starmart.runtime import concurrently
from starmart.schema import FACTS, STAR_TABLES, TEXT, StarSchema, Table
from starmart.sources.parquet import nan_to_null

SETTINGS_PREFIX = "spark.starmart.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"
DEFAULT_CONNECTIONS = 4
WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Spark's JDBC options for one database: ``url``, and ``user`` or ``password`` if needed.

    ``numPartitions`` sets the number of concurrent connections used to read or write each table.
    """

    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Load JDBC options from the session's ``spark.starmart.jdbc.<option>`` settings."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if not options.get("url"):
            raise InputError(f"set {URL_SETTING} to the address of the database")
        return cls(options)

    @property
    def connections(self) -> int:
        return int(self.options.get("numPartitions", DEFAULT_CONNECTIONS))

    def write_star(self, star: StarSchema) -> None:
        """Create or overwrite all five tables, writing the dimensions first."""
        writes = (partial(self._write, *pair) for pair in star.dimensions().items())
        concurrently(star.facts.sparkSession, writes)
        self._write(FACTS, star.facts)

    def read_star(self, spark: SparkSession) -> StarSchema:
        return StarSchema(*(self._read(spark, table) for table in STAR_TABLES))

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return spark.read.format("jdbc").options(**self.options).load(query=sql)

    def _write(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table, retrying if its row count does not match the source.

        Each task inserts in one transaction, so a failed task rolls back. However, if an executor
        is lost just after committing, Spark's task retry inserts duplicate rows.
        """
        partitioned_df = df.select(*table.columns).repartition(
            self.connections, table.key
        )
        writer = partitioned_df.write.format("jdbc").options(
            **self.options, dbtable=table.name
        )
        expected_count = df.count()
        count_sql = f"SELECT count(*) AS n FROM {table.name}"
        for _ in range(WRITE_ATTEMPTS):
            writer.save(mode="overwrite")
            if self.query(df.sparkSession, count_sql).first()[0] == expected_count:
                return
        raise StarmartError(
            f"the database's {table.name} does not have {expected_count} rows"
        )

    def _read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a table partitioned by primary key to avoid skew from frequent dates or locations."""
        url, key = self.options["url"], f'"{table.key}"'
        read_jdbc = partial(
            spark.read.jdbc, url, table.name, properties=dict(self.options)
        )
        if table.schema[table.key].dataType == TEXT:
            df = read_jdbc(
                predicates=_build_partition_predicates(key, self.connections)
            )
        else:
            bounds_sql = (
                f"SELECT min({key}) AS low, max({key}) AS high FROM {table.name}"
            )
            lower_bound, upper_bound = self.query(spark, bounds_sql).first()
            df = read_jdbc(
                table.key, lower_bound or 0, upper_bound or 0, self.connections
            )
        return nan_to_null(
            df.select(*(F.col(f.name).cast(f.dataType) for f in table.schema))
        )


def _build_partition_predicates(key: str, n_partitions: int) -> list[str]:
    """Build predicates that assign each string key to exactly one partition under any collation."""
    n_digits = len(str(n_partitions - 1))
    suffix_filters = [
        f"{key} LIKE '%{suffix:0{n_digits}d}'" for suffix in range(10**n_digits)
    ]
    predicates = [
        " OR ".join(suffix_filters[i::n_partitions]) for i in range(n_partitions - 1)
    ]
    return [*predicates, f"{key} IS NULL OR NOT ({' OR '.join(predicates) or '1 = 0'})"]
