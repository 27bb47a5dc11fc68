"""Dashboard filters: lists of years, categories and regions that select a slice of the lines.

An empty or null list matches every line. Any other list matches the lines whose value it
contains, and never matches a null value.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import totals
from starmart.operators.numbering import with_position
from starmart.operators.shaping import union_all
from starmart.schema import FILTERS, StarSchema

# Maps each filterable column to the corresponding array column of a saved filter.
FILTER_LIST_COLUMNS = {"year": "years", "category": "categories", "region": "regions"}

_WILDCARD = "*"


@dataclass(frozen=True)
class FilterSelection:
    """The selected values for the year, category and region filters."""

    years: Sequence[int] = ()
    categories: Sequence[str] = ()
    regions: Sequence[str] = ()

    def narrow(self, star: StarSchema) -> StarSchema:
        """Filter each table so the line view has only the selected lines, with predicate pushdown."""
        return StarSchema(*map(self.apply, star))

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter on whichever of the year, category and region columns ``df`` has."""
        for column, list_col in FILTER_LIST_COLUMNS.items():
            if (selected := getattr(self, list_col)) and column in df.columns:
                df = df.filter(F.col(column).isin(list(selected)))
        return df

    def as_filter(self, spark: SparkSession, filter_id: int = 1) -> DataFrame:
        """Convert the selection to a single-row DataFrame with the saved filter schema."""
        values = (
            filter_id,
            list(self.years),
            list(self.categories),
            list(self.regions),
        )
        fields = zip(values, FILTERS.schema)
        return spark.range(1).select(
            *(F.lit(v).cast(f.dataType).alias(f.name) for v, f in fields)
        )


def filter_options(star: StarSchema) -> DataFrame:
    """Return the dimensions' distinct years, categories and regions, numbered in ascending order."""
    sources = {"year": star.dates, "category": star.products, "region": star.locations}
    values = union_all(
        df.select(
            F.lit(field).alias("field"), F.col(field).cast("string").alias("value")
        )
        for field, df in sources.items()
    )
    year = F.when(F.col("field") == "year", F.col("value").try_cast("int"))
    options = values.distinct().withColumns(
        {"is_null": F.isnull("value"), "year": year}
    )
    numbered = with_position(options, ["field", "is_null", "year", "value"])
    first_positions = numbered.groupBy("field").agg(F.min("position").alias("first"))
    position = (F.col("position") - F.col("first") + 1).cast("int").alias("position")
    return numbered.join(first_positions, "field").select("field", "value", position)


def grouping_keys(*extra_keys: str) -> list[str]:
    """Return the filterable columns followed by a report's ``extra_keys``, without duplicates."""
    return list(dict.fromkeys([*FILTER_LIST_COLUMNS, *extra_keys]))


def sliced_totals(lines: DataFrame, filters: DataFrame, *extra_keys: str) -> DataFrame:
    """Return totals by year, category, region and ``extra_keys``, once per matching filter.

    The lines are pre-aggregated, so they are scanned once regardless of the number of filters.
    """
    return match_filters(totals.summarize(lines, grouping_keys(*extra_keys)), filters)


def match_filters(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each row to the saved filters that match its year, category and region.

    A filter's join keys are the entries of its first non-empty list, or a wildcard if it has none.
    A row's join keys are its three values and the wildcard. This allows an equi-join instead of a
    cross join.
    """
    candidate_keys = (
        F.when(
            _has_filter_values(list_col), F.transform(list_col, partial(_tag, column))
        )
        for column, list_col in FILTER_LIST_COLUMNS.items()
    )
    filter_join_keys = F.array_distinct(
        F.coalesce(*candidate_keys, F.array(F.lit(_WILDCARD)))
    )
    row_join_keys = F.array(
        F.lit(_WILDCARD), *(_tag(name, F.col(name)) for name in FILTER_LIST_COLUMNS)
    )
    predicates = (
        ~_has_filter_values(list_col) | F.array_contains(list_col, F.col(column))
        for column, list_col in FILTER_LIST_COLUMNS.items()
    )
    return (
        df.withColumn("_tag", F.explode(row_join_keys))
        .join(filters.withColumn("_tag", F.explode(filter_join_keys)), "_tag")
        .filter(reduce(and_, predicates))
        .drop("_tag")
    )


def _has_filter_values(list_col: str) -> Column:
    return F.coalesce(F.array_size(list_col), F.lit(0)) > 0


def _tag(column: str, value: Column) -> Column:
    return F.concat(F.lit(f"{column}="), value.cast("string"))
