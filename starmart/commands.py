"""CLI commands. Each reads its inputs, runs one job and prints the result."""

import sys
from collections.abc import Mapping, Sequence
from csv import writer as csv_writer

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import InputError
from starmart.ml.models import FOREST, load_model
from starmart.ml.scoring import PREDICTIONS, sweep_discounts
from starmart.operators import constraints, reports, views
from starmart.operators.cleaning import with_parsed_date
from starmart.operators.cohorts import retention
from starmart.operators.drilldown import sales_cube
from starmart.operators.history import build_product_history
from starmart.operators.inference import column_types
from starmart.operators.profile import profile_table
from starmart.operators.slices import FilterSelection
from starmart.plans import incremental, modelling, summary
from starmart.plans.dashboard import (
    EMPTY_FILTERS,
    export_lines,
    build_page,
    refresh_panels,
    validate_requests,
)
from starmart.plans.load import (
    load_star,
    load_uploaded_lines,
    read_star_csv,
    read_star_database,
    store_star,
)
from starmart.plans.prepare import prepare_star_files
from starmart.plans.rebuild import rebuild_warehouse
from starmart.plans.unload import control_totals, unload_star
from starmart.schema import (
    FILTERS,
    ORDER_LINES,
    REQUESTS,
    STAGED_FACTS,
    STAR_TABLES,
    UPLOADS,
)
from starmart.sources import catalog
from starmart.sources.csv_files import read_order_csv, read_unknown_csv
from starmart.sources.jdbc import Database
from starmart.sources.parquet import read_parquet, read_star
from starmart.sources.store import TableStore
from starmart.sources.warehouse import Warehouse
from starmart.streaming import jobs
from starmart.streaming.feed import FileStreamSource


def profile(spark: SparkSession, any_csv: str, save: str | None = None) -> None:
    """Print the shape, missing values, cardinalities, distributions and outliers of any CSV."""
    _print_or_publish(spark, profile_table(read_unknown_csv(spark, any_csv)), save)


def profile_uploads(spark: SparkSession, uploads: str, save: str | None = None) -> None:
    """Print the inferred column types of each CSV upload."""
    _print_or_publish(
        spark,
        {"column_types": column_types(read_parquet(spark, uploads, UPLOADS))},
        save,
    )


def prepare(
    spark: SparkSession, orders: str, output: str, strict: bool = False
) -> None:
    """Profile an order CSV and transform it into five star-schema CSV outputs."""
    outputs = prepare_star_files(spark, orders, output, strict)
    for name in sorted(outputs.tables.keys() - {table.name for table in STAR_TABLES}):
        _print_dataframe(name, outputs.read(name))


def create(spark: SparkSession, warehouse: str) -> None:
    """Create a warehouse with five empty tables."""
    Warehouse.empty(spark, warehouse)


def attach(spark: SparkSession, tables: str, warehouse: str) -> None:
    """Publish five existing Parquet tables as the warehouse, without copying them."""
    Warehouse.starting_from(spark, tables, warehouse)


def load(
    spark: SparkSession, star_csv: str, warehouse: str, database: str | None = None
) -> None:
    """Validate five star-schema CSV files, publish them as the warehouse and print its reports."""
    load_star(read_star_csv(spark, star_csv), warehouse, database)
    report(spark, warehouse)


def load_tables(
    spark: SparkSession,
    tables: str,
    warehouse: str,
    database: str | None = None,
    strict: bool = False,
) -> None:
    """Copy five Parquet tables unchanged into the warehouse and publish its views."""
    publish = load_star if strict else store_star
    publish(read_star(spark, tables), warehouse, database)


def load_database(
    spark: SparkSession, warehouse: str, database: str | None = None
) -> None:
    """Load the five warehouse tables from the database configured in spark.starmart.jdbc.*."""
    load_star(
        read_star_database(spark, Database.from_settings(spark)), warehouse, database
    )


def load_uploads(
    spark: SparkSession, uploads: str, warehouse: str, strict: bool = False
) -> None:
    """Publish the valid records from CSV uploads as the warehouse."""
    load_uploaded_lines(read_parquet(spark, uploads, UPLOADS), warehouse, strict)


def rebuild(
    spark: SparkSession,
    lines: str,
    warehouse: str,
    csv: bool = False,
    database: str | None = None,
) -> None:
    """Build, validate and publish the warehouse from raw order lines. Resumes interrupted runs."""
    rebuild_warehouse(_read_order_lines(spark, lines, csv), warehouse, database)


def append_star(spark: SparkSession, star_csv: str, warehouse: str) -> None:
    """Append five star-schema CSV files to the warehouse unless that would violate a constraint."""
    incremental.append_star(read_star_csv(spark, star_csv), warehouse)


def append_lines(
    spark: SparkSession, lines: str, warehouse: str, csv: bool = False
) -> None:
    """Append an order file to the warehouse idempotently."""
    _print_dataframe(
        "growth",
        incremental.append_lines(_read_order_lines(spark, lines, csv), warehouse),
    )


def append_facts(
    spark: SparkSession, staged: str, warehouse: str, strict: bool = False
) -> None:
    """Append valid staged facts and quarantine invalid ones."""
    facts = read_parquet(spark, staged, STAGED_FACTS)
    incremental.append_facts(facts, warehouse, strict)


def upsert_facts(spark: SparkSession, staged: str, warehouse: str) -> None:
    """Upsert late-arriving and corrected facts into the warehouse by row_id."""
    facts = read_parquet(spark, staged, STAGED_FACTS)
    changes = incremental.upsert_facts(facts, warehouse)
    _print_dataframe("changes", changes.groupBy("change").count())


def upsert_products(
    spark: SparkSession, lines: str, warehouse: str, csv: bool = False
) -> None:
    """Upsert product attributes from an order file."""
    changes = incremental.upsert_products(
        _read_order_lines(spark, lines, csv), warehouse
    )
    _print_dataframe("changes", changes.groupBy("change").count())


def product_history(
    spark: SparkSession, lines: str, output: str, csv: bool = False
) -> None:
    """Publish every version of each product in an order file, with its validity period."""
    versions = build_product_history(
        with_parsed_date(_read_order_lines(spark, lines, csv))
    )
    _publish_results(spark, output, {"product_history": versions})


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact the files from previous loads into a layout optimized for selective reads."""
    Warehouse(spark, warehouse).compact()


def check(spark: SparkSession, warehouse: str) -> None:
    """Fail if the warehouse violates a key, foreign-key or length constraint."""
    constraints.require_valid(Warehouse(spark, warehouse).star())


def report(spark: SparkSession, warehouse: str, save: str | None = None) -> None:
    """Print the standard reports and the size of each table."""
    source = Warehouse(spark, warehouse)
    report_rows = reports.sort_for_display(reports.standard_reports(source.star()))
    _print_or_publish(
        spark, {"reports": report_rows, "storage": source.storage_sizes()}, save
    )


def drilldown(spark: SparkSession, warehouse: str, output: str) -> None:
    """Publish totals and subtotals at every level of time, product, location and ship mode."""
    lines = views.sales_lines(Warehouse(spark, warehouse).star())
    _publish_results(spark, output, {"sales_cube": sales_cube(lines)})


def cohorts(spark: SparkSession, warehouse: str, save: str | None = None) -> None:
    """Print customer retention and value by cohort and months since first order."""
    cohort_metrics = retention(views.sales_lines(Warehouse(spark, warehouse).star()))
    _print_or_publish(
        spark, {"cohorts": cohort_metrics.orderBy("cohort_month", "months_since")}, save
    )


def summarize(spark: SparkSession, warehouse: str, output: str) -> None:
    """Store the warehouse's monthly summary so late-arriving facts can be merged into it."""
    summary.publish_summary(Warehouse(spark, warehouse).star(), output)


def merge_summary(
    spark: SparkSession, staged: str, warehouse: str, output: str
) -> None:
    """Merge staged facts that are not in the warehouse into the stored monthly summary."""
    facts = read_parquet(spark, staged, STAGED_FACTS)
    summary.merge_late_facts(facts, Warehouse(spark, warehouse).star(), output)
    _print_dataframe("monthly summary", summary.read_summary(spark, output))


def dashboard(
    spark: SparkSession,
    warehouse: str,
    years: Sequence[int] = (),
    categories: Sequence[str] = (),
    regions: Sequence[str] = (),
    save: str | None = None,
) -> None:
    """Print all dashboard panels and form options for the selected filters."""
    star = Warehouse(spark, warehouse).star()
    selection = FilterSelection(years, categories, regions)
    if (page := build_page(star, selection)) is None:
        print("No line matches these filters.")
    else:
        _print_or_publish(spark, page, save)


def refresh_dashboard(
    spark: SparkSession, warehouse: str, filters: str, output: str
) -> None:
    """Publish the filter options, plus the panels and form options for every saved filter."""
    saved_filters = read_parquet(spark, filters, FILTERS)
    store = refresh_panels(Warehouse(spark, warehouse).star(), saved_filters, output)
    _print_dataframe("filters that match no line", store.read(EMPTY_FILTERS))


def screen(spark: SparkSession, choices: str, requests: str, output: str) -> None:
    """Validate each planned order line against the form options of every saved filter."""
    validation_results = validate_requests(
        read_parquet(spark, requests, REQUESTS), choices
    )
    _publish_results(spark, output, {"verdicts": validation_results})


def export(
    spark: SparkSession,
    warehouse: str,
    output: str,
    years: Sequence[int] = (),
    categories: Sequence[str] = (),
    regions: Sequence[str] = (),
) -> None:
    """Export the filtered order line view as CSV."""
    export_lines(
        Warehouse(spark, warehouse).star(),
        FilterSelection(years, categories, regions),
        output,
    )


def unload(spark: SparkSession, warehouse: str, output: str) -> None:
    """Write the five tables as CSV to fixed paths and print control totals for the output."""
    unload_star(Warehouse(spark, warehouse).star(), output)
    _print_dataframe("control totals", control_totals(spark, output))


def publish_views(spark: SparkSession, warehouse: str, database: str) -> None:
    """Create permanent SQL views of all tables and analyses, kept up to date by later loads."""
    Warehouse(spark, warehouse).publish_with_views(database, catalog.ALL_VIEWS)


def copy_to_database(spark: SparkSession, warehouse: str) -> None:
    """Copy the five tables to the SQL database configured in spark.starmart.jdbc.*."""
    Database.from_settings(spark).write_star(Warehouse(spark, warehouse).star())


def train(spark: SparkSession, warehouse: str, models: str) -> None:
    """Train the four profit classifiers, evaluate them on held-out order lines and publish them."""
    modelling.train_and_evaluate(
        views.line_view(Warehouse(spark, warehouse).star()), models
    )
    store = TableStore(spark, models)
    for name in (*modelling.REPORTS, modelling.EVALUATION):
        _print_dataframe(name, store.read(name))


def score(
    spark: SparkSession, models: str, requests: str, output: str, model: str = FOREST
) -> None:
    """Predict whether each planned order line will be profitable."""
    predictions = modelling.score_requests(
        read_parquet(spark, requests, REQUESTS), models, model
    )
    _publish_results(spark, output, {PREDICTIONS.name: predictions})


def what_if(spark: SparkSession, models: str, requests: str, output: str) -> None:
    """Score each planned order line at every discount from 0 to 90 percent."""
    predictions = sweep_discounts(
        load_model(spark, models), read_parquet(spark, requests, REQUESTS)
    )
    _publish_results(spark, output, {"what_if": predictions})


def monitor(
    spark: SparkSession,
    models: str,
    lines: str,
    csv: bool = False,
    model: str = FOREST,
    save: str | None = None,
) -> None:
    """Print a published model's monthly performance on an order file."""
    monthly_metrics = modelling.monitor_model(
        _read_order_lines(spark, lines, csv), models, model
    )
    _print_or_publish(
        spark, {"monthly_outcomes": monthly_metrics.orderBy("year", "month")}, save
    )


def stream_uploads(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> None:
    """Parse and validate a stream of uploads."""
    jobs.ingest_uploads(
        spark, FileStreamSource(feed, interval), output
    ).awaitTermination()


def stream_summary(
    spark: SparkSession,
    feed: str,
    warehouse: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Maintain the monthly summary from a stream of facts."""
    star = Warehouse(spark, warehouse).star()
    jobs.summarize_facts(
        spark, FileStreamSource(feed, interval), star, output
    ).awaitTermination()


def stream_slices(
    spark: SparkSession,
    feed: str,
    filters: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Maintain KPIs for every saved filter from a stream of order lines."""
    saved_filters = read_parquet(spark, filters, FILTERS)
    jobs.track_slices(
        spark, FileStreamSource(feed, interval), saved_filters, output
    ).awaitTermination()


def stream_quality(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> None:
    """Maintain daily counts of invalid and duplicate records in a stream of order lines."""
    jobs.track_quality(
        spark, FileStreamSource(feed, interval), output
    ).awaitTermination()


def stream_answers(
    spark: SparkSession,
    feed: str,
    models: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Score a stream of prediction requests with the published random forest."""
    jobs.answer_requests(
        spark, FileStreamSource(feed, interval), models, output
    ).awaitTermination()


def show(
    spark: SparkSession, output: str, table: str | None = None, rows: int = 20
) -> None:
    """List the current table paths and unused folders in a published output folder."""
    store = TableStore(spark, output)
    if not store.version:
        raise InputError(f"nothing is published in {output}")
    if table:
        _print_dataframe(table, store.read(table).limit(rows))
        return
    for name in store.entries:
        print(name, *store.paths(name), sep="\n  ")
    print("unused", *store.unused_folders(), sep="\n  ")


COMMANDS = (
    profile,
    profile_uploads,
    prepare,
    create,
    attach,
    load,
    load_tables,
    load_database,
    load_uploads,
    rebuild,
    append_star,
    append_lines,
    append_facts,
    upsert_facts,
    upsert_products,
    product_history,
    compact,
    check,
    report,
    drilldown,
    cohorts,
    summarize,
    merge_summary,
    dashboard,
    refresh_dashboard,
    screen,
    export,
    unload,
    publish_views,
    copy_to_database,
    train,
    score,
    what_if,
    monitor,
    stream_uploads,
    stream_summary,
    stream_slices,
    stream_quality,
    stream_answers,
    show,
)


def _read_order_lines(spark: SparkSession, path: str, csv: bool) -> DataFrame:
    return (
        read_order_csv(spark, path) if csv else read_parquet(spark, path, ORDER_LINES)
    )


def _publish_results(
    spark: SparkSession, output: str, results: Mapping[str, DataFrame]
) -> None:
    store = TableStore(spark, output)
    for name, df in results.items():
        store.replace(name, df)
    store.publish()


def _print_or_publish(
    spark: SparkSession, results: Mapping[str, DataFrame], save: str | None
) -> None:
    """Publish the results to the ``save`` folder if one is given; otherwise print them."""
    if save:
        _publish_results(spark, save, results)
    else:
        for name, df in results.items():
            _print_dataframe(name, df)


def _print_dataframe(title: str, df: DataFrame) -> None:
    """Print all rows without truncation, fetching one partition at a time."""
    print(f"\n{title}")
    writer = csv_writer(sys.stdout, delimiter="|", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
