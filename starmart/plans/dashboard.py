"""The data behind the sales dashboard: its panels, its forms and its CSV export."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from starmart.operators import panels, reports, screening, slices, views
from starmart.operators.slices import FilterSelection
from starmart.runtime import concurrently, releasing_scratch
from starmart.schema import StarSchema
from starmart.sources.csv_outputs import CsvOutputs
from starmart.sources.store import TableStore

log = logging.getLogger(__name__)

PANELS = "panels"
EMPTY_FILTERS = "empty_filters"
FILTER_OPTIONS = "filter_options"
EXPORTED_LINES = "sales_data"


@releasing_scratch()
def refresh_panels(star: StarSchema, filters: DataFrame, output_dir: str) -> TableStore:
    """Publish all dashboard tables in one step.

    These are the available filter options, the panels and form options for all saved filters, and
    the filters that match no lines.
    """
    store = TableStore(filters.sparkSession, output_dir)

    def write_slices() -> None:
        slices_df = panels.materialize_slices(views.sales_lines(star), filters)
        tables = {
            PANELS: panels.build_panels(slices_df),
            EMPTY_FILTERS: filters.join(slices_df, "filter_id", "left_anti"),
            **panels.build_form_options(slices_df),
        }
        concurrently(
            store.spark, (partial(store.replace, *table) for table in tables.items())
        )

    def write_filter_options() -> None:
        store.replace(FILTER_OPTIONS, slices.filter_options(star))

    concurrently(store.spark, [write_slices, write_filter_options])
    store.publish()
    log.info("published the dashboard in %s", store.root)
    return store


def validate_requests(requests: DataFrame, dashboard_dir: str) -> DataFrame:
    """Validate each request against the published form of each saved filter."""
    store = TableStore(requests.sparkSession, dashboard_dir)
    option_dfs = map(store.read, (panels.FORM_OPTIONS, panels.SUBCATEGORIES))
    return screening.verdicts(requests, *option_dfs)


def build_page(
    star: StarSchema, selection: FilterSelection
) -> dict[str, DataFrame] | None:
    """Return the panels and options for one selection by name, or None if it matches no lines.

    Only the selected lines are read.
    """
    lines = views.sales_lines(selection.narrow(star))
    slices_df = panels.materialize_slices(
        lines, selection.as_filter(lines.sparkSession)
    )
    if slices_df.isEmpty():
        return None
    return {
        PANELS: reports.sort_for_display(
            panels.build_panels(slices_df).drop("filter_id")
        ),
        FILTER_OPTIONS: slices.filter_options(star),
        **{
            name: df.drop("filter_id")
            for name, df in panels.build_form_options(slices_df).items()
        },
    }


def export_lines(
    star: StarSchema, selection: FilterSelection, output_dir: str
) -> CsvOutputs:
    """Write the selected lines to ``<output_dir>/sales_data``, overwriting any previous export."""
    outputs = CsvOutputs(star.facts.sparkSession, output_dir)
    outputs.write(EXPORTED_LINES, views.line_view(selection.narrow(star)))
    outputs.publish()
    log.info("exported the lines to %s", outputs.path(EXPORTED_LINES))
    return outputs
