"""Convert a flat order CSV into five star-schema CSVs, a data profile and exploratory reports."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import cleaning, profile, reports
from starmart.operators.shaping import collect_to_local_df
from starmart.operators.star import build_star
from starmart.runtime import concurrently, releasing_scratch
from starmart.sources.csv_files import read_order_csv
from starmart.sources.csv_outputs import CsvOutputs

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]


@releasing_scratch()
def prepare_star_files(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = False
) -> CsvOutputs:
    """Write the star tables and all reports to ``<output_dir>/<name>``, overwriting existing ones.

    The CSV is parsed once and no lines are dropped. With ``strict``, an unparseable date fails
    the job before it writes anything.
    """
    lines = read_order_csv(spark, input_path)
    if strict:
        cleaning.require_valid_dates(lines)
    outputs = CsvOutputs(spark, output_dir)

    def run_step(step: Callable[[DataFrame], Tables]) -> None:
        concurrently(
            spark, (partial(outputs.write, *table) for table in step(lines).items())
        )

    steps = (
        _build_star_tables,
        profile.spread_and_outliers,
        reports.first_insights,
        _profile_shape_and_completeness,
        _profile_values,
    )
    concurrently(spark, (partial(run_step, step) for step in steps))
    outputs.publish()
    log.info(
        "published the star files and reports of %s in %s", input_path, outputs.root
    )
    return outputs


def _build_star_tables(lines: DataFrame) -> Tables:
    star = build_star(cleaning.with_parsed_date(lines))
    return {table.name: df for table, df in star.tables().items()}


def _profile_shape_and_completeness(lines: DataFrame) -> Tables:
    df = lines.drop("line_id")
    counts = collect_to_local_df(profile.compute_profile_counts(df))
    return {
        "shape": profile.shape(df, counts),
        "completeness": profile.completeness(df, counts),
    }


def _profile_values(lines: DataFrame) -> Tables:
    # The CSV reader assigns consecutive line IDs from 1, so a filter avoids a top-N sort.
    preview_lines = lines.filter(F.col("line_id") <= profile.PREVIEW_LINES)
    return {
        "preview": profile.preview(preview_lines),
        "cardinalities": profile.cardinalities(lines.drop("line_id")),
        "unreadable_dates": cleaning.unreadable_dates(lines),
    }
