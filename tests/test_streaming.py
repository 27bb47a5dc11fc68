"""Test streaming recovery: each job restarts with new files and its last batch uncommitted."""

from datetime import date

import pytest

from starmart.operators import views
from starmart.plans.summary import read_summary
from starmart.schema import FACTS, FILTERS, ORDER_LINES, UPLOADS
from starmart.sources.store import TableStore
from starmart.streaming import jobs
from starmart.streaming.feed import FileStreamSource, pre_deduplicate
from tests.building import (
    HEADER,
    NAN,
    column,
    make_fact,
    make_df,
    line,
    make_csv_record,
    make_star,
    write_rows,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def run_with_a_crash(tmp_path):
    def run(start_query, table, first_batch, *later_batches):
        source = FileStreamSource(str(tmp_path / "feed"), files_per_batch=1)
        write_rows(tmp_path / "feed" / "0.parquet", table, first_batch)
        start_query(source).awaitTermination()
        for commit_file in (tmp_path / "out" / "_stream" / "commits").iterdir():
            commit_file.unlink()
        for batch_id, rows in enumerate(later_batches, start=1):
            write_rows(tmp_path / "feed" / f"{batch_id}.parquet", table, rows)
        restarted_query = start_query(source)
        restarted_query.awaitTermination()
        batch_ids = [progress.batchId for progress in restarted_query.recentProgress]
        assert batch_ids == list(range(len(later_batches) + 1))

    return run


def test_upload_is_ingested_once_despite_late_duplicates(
    spark, folder, run_with_a_crash
):
    # The short record is synthetic malformed input.
    first_upload = (
        1,
        None,
        "\n".join(
            [
                HEADER,
                make_csv_record(),
                "short",
                make_csv_record(),
                make_csv_record(discount=2),
            ]
        ),
    )
    second_upload = (2, None, "\n".join([HEADER, make_csv_record(order_date="soon")]))
    batches = [first_upload, first_upload], [second_upload, first_upload]
    run_with_a_crash(
        lambda source: jobs.ingest_uploads(spark, source, folder), UPLOADS, *batches
    )
    valid_df, quarantined_df = jobs.read_ingested(spark, folder)
    order_date = date(2024, 3, 4)
    actual_df = valid_df.select("upload_id", "record_no", "order_date")
    assert_rows_equal(actual_df, [(1, 1, order_date), (1, 3, order_date), (2, 1, None)])
    assert_rows_equal(
        quarantined_df.select("record_no", "reason"),
        [(2, "malformed"), (4, "discount")],
    )


def test_streaming_summary_matches_monthly_view(spark, folder, run_with_a_crash):
    first_batch = [
        make_fact("R1"),
        make_fact("R2", profit=None),
        make_fact("R3", date_id=99),
    ]
    second_batch = [
        make_fact("R4", profit=-80.0),
        make_fact("R5", date_id=2, sales=NAN),
    ]
    star = make_star(spark, *first_batch, *second_batch)
    run_with_a_crash(
        lambda source: jobs.summarize_facts(spark, source, star, folder),
        FACTS,
        first_batch,
        second_batch,
    )
    summary_df = read_summary(spark, folder).drop("new_lines")
    assert_rows_equal(summary_df, views.monthly_view(star).collect())


def test_slice_metrics_count_each_valid_line_once(spark, folder, run_with_a_crash):
    filters_df = make_df(spark, FILTERS, [(1, []), (2, [2024]), (3, [1999])])
    run_with_a_crash(
        lambda source: jobs.track_slices(spark, source, filters_df, folder),
        ORDER_LINES,
        [line(1), line(2, sales=-1.0)],
        [line(3, profit=-4.0), line(4, order_date="soon", profit=NAN)],
    )
    metrics_df = TableStore(spark, folder).read(jobs.SLICE_METRICS)
    actual_df = metrics_df.select(
        "filter_id", "total_orders", "loss_tx", "total_profit"
    )
    assert_rows_equal(actual_df, [(1, 3, 1, 6.0), (2, 2, 1, 6.0)])


def test_duplicates_are_detected_across_batches_and_restarts(
    spark, folder, run_with_a_crash
):
    run_with_a_crash(
        lambda source: jobs.track_quality(spark, source, folder),
        ORDER_LINES,
        [
            line(1, profit=None),
            line(2, profit=NAN),
            line(3, order_date=None, sales=None),
        ],
        [
            line(4, profit=None, discount=-0.0),
            line(5, profit=None, order_date="03/04/2024"),
        ],
        [line(6, order_date="soon", city=None), line(7, order_date="soon", state=None)],
    )
    quality_df = TableStore(spark, folder).read(jobs.DAILY_QUALITY)
    assert_rows_equal(quality_df, [(date(2024, 3, 4), 4, 0, 2), (None, 3, 1, 0)])


def test_pre_deduplicate_keeps_hot_key_once_per_block(spark):
    keys_df = spark.range(30_000, numPartitions=1).selectExpr(
        "if(id < 5, id, NULL) AS key"
    )
    assert column(pre_deduplicate(keys_df, "key"), "key") == [None] * 3 + [
        0,
        1,
        2,
        3,
        4,
    ]
