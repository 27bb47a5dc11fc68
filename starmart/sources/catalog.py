"""Permanent views of the star schema in Spark's catalog, for SQL users in any session."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.lookups import Lookups
from starmart.operators.views import LINE_VIEW, MONTHLY_VIEW
from starmart.runtime import concurrently
from starmart.schema import (
    DATES,
    DOUBLE,
    FACTS,
    LOCATIONS,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
    StarSchema,
    Table,
)

ANALYSIS_VIEWS = (LINE_VIEW, MONTHLY_VIEW)
ALL_VIEWS = (*ANALYSIS_VIEWS, *(table.name for table in STAR_TABLES))

_MARGIN = "CASE WHEN sales > 0 THEN try_divide(profit, sales) * 100 ELSE 0 END"

# The catalog stores views as SQL text, so these duplicate the two views in ``operators.views``.
_VIEW_DEFINITIONS = {
    LINE_VIEW: f"""
        SELECT row_id, customer_id, order_id, ship_mode, product_id, category, sub_category,
               dimension_date.order_date, {{year}}, month_name, quarter, country, city, state,
               region, sales, quantity, discount, profit, {_MARGIN} AS profit_margin_pct
        FROM {{tables}}""",
    MONTHLY_VIEW: f"""
        SELECT {{year}}, month, month_name, category, region, count(*) AS total_orders,
               sum(sales) AS total_sales, sum(quantity) AS total_quantity,
               sum(profit) AS total_profit, avg(profit) AS avg_profit,
               avg({_MARGIN}) AS avg_profit_margin
        FROM {{tables}} GROUP BY ALL""",
}
_VIEW_DIMENSIONS = {
    LINE_VIEW: (DATES, LOCATIONS, PRODUCTS, ORDERS),
    MONTHLY_VIEW: (DATES, LOCATIONS, PRODUCTS),
}


def publish_views(
    star: StarSchema,
    paths: Mapping[Table, Sequence[str]],
    database: str,
    view_names: Sequence[str] = ANALYSIS_VIEWS,
) -> None:
    """Create or replace views in ``database`` over the Parquet ``paths`` that back ``star``.

    Each name refers to an analysis view or a table. Every view references the files of all its
    tables directly, so it switches between versions atomically.
    """
    spark = star.facts.sparkSession
    table_dfs = star.tables()
    table_queries = {
        t: _build_file_select_sql(t, paths[t], t is FACTS and _has_year(star))
        for t in table_dfs
    }
    dimensions_by_key = {
        table.key: table_dfs[table]
        for name in view_names
        for table in _VIEW_DIMENSIONS.get(name, ())
    }
    lookups = Lookups(star.facts, FACTS.key).expecting(dimensions_by_key)

    def build_view_sql(name: str) -> str:
        if name not in _VIEW_DEFINITIONS:
            return next(
                query for table, query in table_queries.items() if table.name == name
            )
        salt_counts = {
            table: lookups.salts(table_dfs[table], table.key)
            for table in _VIEW_DIMENSIONS[name]
        }
        year_column = f"{(FACTS if _has_year(star) else DATES).name}.year"
        return _VIEW_DEFINITIONS[name].format(
            year=year_column, tables=_build_star_join_sql(table_queries, salt_counts)
        )

    def create_view(name: str) -> None:
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {build_view_sql(name)}"
        )

    if not spark.catalog.databaseExists(_quote_identifier(database)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    concurrently(spark, (partial(create_view, name) for name in view_names))


def view_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return each analysis view's line count, sales and profit by year, category and region."""
    return spark.sql(
        f"""
        SELECT '{LINE_VIEW}' AS view_name, year, category, region,
               count(*) AS n_lines, sum(sales) AS total_sales, sum(profit) AS total_profit
        FROM {_quote_identifier(database)}.{LINE_VIEW} GROUP BY year, category, region
        UNION ALL
        SELECT '{MONTHLY_VIEW}', year, category, region,
               sum(total_orders), sum(total_sales), sum(total_profit)
        FROM {_quote_identifier(database)}.{MONTHLY_VIEW} GROUP BY year, category, region"""
    )


def _has_year(star: StarSchema) -> bool:
    return "year" in star.facts.columns


def _build_star_join_sql(
    table_queries: Mapping[Table, str], salt_counts: Mapping[Table, str | None]
) -> str:
    """Build the fact-to-dimension join clause, salting skewed keys according to ``salt_counts``."""
    fact_columns, joins = ["*"], []
    for table, n_salts in salt_counts.items():
        dimension_sql = table_queries[table]
        join_keys = table.key
        salt_column = f"{table.key}_salt"
        if n_salts:
            fact_columns.append(f"pmod(hash({FACTS.key}), {n_salts}) AS {salt_column}")
            dimension_sql = f"SELECT *, explode(sequence(0, {n_salts} - 1)) AS {salt_column} FROM ({dimension_sql})"
            join_keys = f"{join_keys}, {salt_column}"
        joins.append(f"JOIN ({dimension_sql}) {table.name} USING ({join_keys})")
    facts_sql = (
        f"(SELECT {', '.join(fact_columns)} FROM ({table_queries[FACTS]})) {FACTS.name}"
    )
    return " ".join([facts_sql, *joins])


def _build_file_select_sql(
    table: Table, paths: Sequence[str], partitioned_by_year: bool
) -> str:
    columns = [
        (
            f"nanvl({field.name}, NULL) AS {field.name}"
            if field.dataType == DOUBLE
            else field.name
        )
        for field in table.schema
    ]
    # Group the individual files left by an upsert so each folder is read with a single glob.
    files_by_folder = defaultdict(list)
    for path in paths:
        folder, _, name = path.rpartition("/")
        files_by_folder[folder if name.endswith(".parquet") else path].append(name)

    def build_folder_sql(folder: str, file_names: list[str]) -> str:
        pattern = folder if folder in paths else f"{folder}/{{{','.join(file_names)}}}"
        # A literal year lets Spark prune the folder from queries that filter on other years.
        year_columns = (
            [f"try_cast('{folder.rpartition('=')[2]}' AS INT) AS year"]
            if partitioned_by_year
            else []
        )
        return f"SELECT {', '.join(columns + year_columns)} FROM parquet.{_quote_identifier(pattern)}"

    null_columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in table.schema
    ]
    empty_sql = f"SELECT {', '.join(null_columns + ['CAST(NULL AS INT) AS year'] * partitioned_by_year)} LIMIT 0"
    return (
        " UNION ALL ".join(
            build_folder_sql(*entry) for entry in files_by_folder.items()
        )
        or empty_sql
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
