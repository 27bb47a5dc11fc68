"""Tests for physical plans at scale: skew handling, predicate pushdown and column pruning."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from starmart.operators import (
    conflicts,
    panels,
    reports,
    screening,
    staging,
    star,
    views,
)
from starmart.operators.cleaning import with_parsed_date
from starmart.operators.lookups import Lookups
from starmart.operators.slices import FilterSelection
from starmart.runtime import SHUFFLE_PARTITIONS, materialize, session_settings
from starmart.schema import ORDER_LINES, REQUESTS, STAGED_FACTS
from starmart.sources.parquet import read_star, read_table
from starmart.sources.warehouse import Warehouse
from tests.comparing import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_rows_equal,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def sample(spark, larger_data_dir):
    return read_star(spark, larger_data_dir)


@pytest.fixture(scope="module")
def lines(spark, larger_data_dir):
    return with_parsed_date(read_table(spark, larger_data_dir, ORDER_LINES))


def with_skew(df, *preserved_columns):
    """Overwrite a third of the rows with one row's values, except in ``preserved_columns``."""
    hot_row = df.dropna().first()
    is_hot = F.pmod(F.xxhash64(df.columns[0]), F.lit(3)) == 0
    skewed_columns = (name for name in df.columns if name not in preserved_columns)
    exprs = {
        name: F.when(is_hot, hot_row[name]).otherwise(F.col(name))
        for name in skewed_columns
    }
    return materialize(df.withColumns(exprs))


def check_salted_joins(spark, build_df):
    """Assert that salted and broadcast joins match; return the largest partition's row share."""
    expected = build_df()
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        rows = build_df().withColumn("task", F.spark_partition_id()).collect()
    assert_rows_equal(expected, (row[:-1] for row in rows))
    return max(Counter(row.task for row in rows).values()) / len(rows)


@pytest.fixture(scope="module")
def hot(sample):
    return sample._replace(facts=with_skew(sample.facts, "row_id"))


@pytest.mark.parametrize("view", [views.described_facts, views.line_view])
def test_hot_product_or_order_key_is_spread_across_partitions(spark, hot, view):
    assert check_salted_joins(spark, lambda: view(hot)) < 0.2


def test_hot_keys_are_salted_by_frequency_regardless_of_partitioning(spark):
    # One key has a third of the rows, 150 keys share another third, and the rest are unique.
    key = F.expr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 3 % 150 ELSE 1000 + id END"
    )
    df = spark.range(90_000).withColumn("key", key)
    with session_settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {SHUFFLE_PARTITIONS: "200"}
    ):
        layouts = (df, materialize(df.repartition(7, "key")))
        (salt_count_sql,) = {
            Lookups(layout, "id").salts(df, "key") for layout in layouts
        }
    salt_counts = dict(df.select("key", F.expr(salt_count_sql)).distinct().collect())
    assert salt_counts[-1] > 64 * min(salt_counts[key] for key in range(150)) > 64
    assert Counter(salt_counts.values())[1] > 29_900


def test_catalog_view_spreads_hot_keys_across_partitions(spark, hot, folder):
    warehouse = Warehouse(spark, folder)
    warehouse.write_star(hot)

    def publish_and_read_view():
        warehouse.publish_with_views("skewed", [views.LINE_VIEW])
        return spark.table(f"skewed.{views.LINE_VIEW}")

    assert check_salted_joins(spark, publish_and_read_view) < 0.2


def test_duplicate_staged_rows_are_spread_across_partitions(
    spark, sample, larger_data_dir
):
    staged = with_skew(read_table(spark, larger_data_dir, STAGED_FACTS))
    assert (
        check_salted_joins(spark, lambda: staging.validate_for_append(staged, sample))
        < 0.2
    )
    assert (
        check_salted_joins(spark, lambda: staging.validate_for_upsert(staged, sample))
        < 0.2
    )


def test_hot_location_is_spread_across_partitions(spark, sample, lines):
    add_keys = partial(star.with_warehouse_keys, with_skew(lines, "line_id"))
    assert (
        check_salted_joins(spark, lambda: add_keys(sample.dates, sample.locations))
        < 0.2
    )


def test_skewed_requests_for_one_filter_spread_across_partitions(
    spark, sample, larger_data_dir
):
    requests = with_skew(read_table(spark, larger_data_dir, REQUESTS), "request_id")
    slices = panels.materialize_slices(
        views.sales_lines(sample), FilterSelection().as_filter(spark)
    )
    form_options = panels.build_form_options(slices).values()
    assert (
        check_salted_joins(spark, lambda: screening.verdicts(requests, *form_options))
        < 0.2
    )


def test_salting_does_not_change_report_results(spark, hot, lines):
    check_salted_joins(spark, lambda: reports.order_profitability(hot))
    check_salted_joins(spark, lambda: reports.standard_reports(hot))
    check_salted_joins(spark, lambda: conflicts.reconcile(lines))


def test_scans_use_predicate_pushdown_and_column_pruning(sample):
    selection = FilterSelection(
        years=[2022, 2023], categories=["Nursery"], regions=["Uplands"]
    )
    plan = get_physical_plan(
        reports.sales_by_category(views.line_view(selection.narrow(sample)))
    )
    for predicate in (
        "In(year, [2022,2023])",
        "EqualTo(category,Nursery)",
        "EqualTo(region,Uplands)",
    ):
        assert predicate in plan
    read_columns = set(
        re.findall(r"(\w+):\w+[,>]", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    join_keys = {"order_id", "product_id", "date_id", "location_id"}
    assert read_columns == join_keys | {"sales", "year", "category", "region"}
