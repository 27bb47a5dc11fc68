import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pytest

from starmart.errors import ConcurrentPublishError, InputError, StarmartError
from starmart.operators import views
from starmart.runtime import (
    CHECKPOINT_DIR,
    concurrently,
    materialize,
    releasing_scratch,
    scratch_folder,
    session_settings,
)
from starmart.schema import FACTS, STAR_TABLES
from starmart.sources import catalog
from starmart.sources.store import TableStore
from starmart.sources.warehouse import Warehouse
from tests.building import column, make_fact, make_df, make_warehouse
from tests.comparing import assert_rows_equal, get_physical_plan


@pytest.fixture
def by_year(spark, tmp_path):
    facts = [
        make_fact("R1"),
        make_fact("R2", date_id=2),
        make_fact("R3", date_id=None),
        make_fact("R4", date_id=99),
    ]
    warehouse = make_warehouse(spark, tmp_path, *facts)
    warehouse.compact()
    return warehouse


def test_readers_see_isolated_snapshot_of_published_data(spark, folder):
    writer = TableStore(spark, folder)
    writer.replace("numbers", spark.range(2))
    with pytest.raises(InputError, match="no published numbers"):
        TableStore(spark, folder).read("numbers")
    writer.publish()
    snapshot_reader = TableStore(spark, folder)
    writer.replace("numbers", spark.range(5, 6))
    writer.append("numbers", spark.range(8, 9))
    writer.publish()
    assert column(snapshot_reader.read("numbers"), "id") == [0, 1]
    assert column(TableStore(spark, folder).read("numbers"), "id") == [5, 8]
    assert writer.unused_folders() == snapshot_reader.paths("numbers")


def test_concurrent_publish_is_rejected(spark, folder):
    first_writer = TableStore(spark, folder)
    second_writer = TableStore(spark, folder)
    first_writer.marks["by"] = "first"
    first_writer.publish()
    with pytest.raises(ConcurrentPublishError):
        second_writer.publish()
    assert TableStore(spark, folder).marks == {"by": "first"}


def test_store_is_relocatable(spark, by_year, tmp_path):
    shutil.copytree(tmp_path / "warehouse", tmp_path / "a copy")
    facts_df = Warehouse(spark, str(tmp_path / "a copy")).table(FACTS)
    assert all("copy" in path for path in facts_df.inputFiles())
    assert column(facts_df, "year", "row_id") == [2024, 2023, None, None]


def test_year_filter_prunes_partitions_and_ids_have_bloom_filters(by_year):
    filtered_df = views.line_view(by_year.star()).filter("year = 2023")
    assert column(filtered_df, "row_id") == ["R2"]
    assert re.search("PartitionFilters: .* = 2023", get_physical_plan(filtered_df))
    parquet_path = urlparse(by_year.table(FACTS).inputFiles()[0]).path
    bloom_filter_columns = duckdb.sql(
        f"SELECT path_in_schema FROM parquet_metadata('{parquet_path}') WHERE bloom_filter_offset > 0"
    )
    assert {name for (name,) in bloom_filter_columns.fetchall()} >= {
        "order_id",
        "product_id",
        "customer_id",
    }


def test_upsert_rewrites_only_affected_partitions(spark, by_year):
    paths_before = set(by_year.paths(FACTS.name))
    by_year.put_rows(
        FACTS, make_df(spark, FACTS, [make_fact("R2", date_id=1), make_fact("R5")])
    )
    assert [path[-9:] for path in paths_before - set(by_year.paths(FACTS.name))] == [
        "year=2023"
    ]
    assert column(by_year.table(FACTS), "year", "row_id") == [
        2024,
        2024,
        None,
        None,
        2024,
    ]


def test_upsert_preserves_unaffected_files_in_partition(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path / "a b", *(make_fact(f"R{n}") for n in range(3))
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        warehouse.compact()
    files_before = set(warehouse.table(FACTS).inputFiles())
    warehouse.put_rows(FACTS, make_df(spark, FACTS, [make_fact("R1", sales=7.0)]))
    assert (
        len(files_before & set(warehouse.table(FACTS).inputFiles()))
        == len(files_before) - 1
        == 2
    )
    warehouse.publish_with_views("corrected")
    for lines_df in (
        views.line_view(warehouse.star()),
        spark.table(f"corrected.{views.LINE_VIEW}"),
    ):
        assert column(lines_df.filter("year = 2024"), "sales", "row_id") == [
            100,
            7,
            100,
        ]


def test_storage_sizes_count_data_files_only(by_year, tmp_path):
    root = tmp_path / "warehouse"
    files = {
        table.name: list((root / table.name).rglob("*.parquet"))
        for table in STAR_TABLES
    }
    sizes = {
        name: sum(file.stat().st_size for file in table_files)
        for name, table_files in files.items()
    }
    ranked = enumerate(sorted(sizes, key=lambda name: (-sizes[name], name)), start=1)
    expected = [(name, len(files[name]), sizes[name], rank) for rank, name in ranked]
    assert_rows_equal(by_year.storage_sizes(), expected, ordered=True)


def test_catalog_views_match_dataframe_views_and_track_latest_version(spark, by_year):
    by_year.publish_with_views("sales", catalog.ALL_VIEWS)
    other_session = spark.newSession()
    star = by_year.star()
    view_builders = {
        views.LINE_VIEW: views.line_view,
        views.MONTHLY_VIEW: views.monthly_view,
    }
    for name, build_view in view_builders.items():
        published_df = other_session.table(f"sales.{name}")
        assert published_df.dtypes == build_view(star).dtypes
        assert_rows_equal(published_df, build_view(star).collect())
    filtered_df = other_session.table(f"sales.{views.LINE_VIEW}").filter("year = 2023")
    assert not any("year=2024" in path for path in filtered_df.inputFiles())
    assert other_session.table(f"sales.{FACTS.name}").count() == 4
    Warehouse.empty(spark, by_year.root)
    assert other_session.table(f"sales.{views.LINE_VIEW}").isEmpty()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(checkpoint_dir).path in materialize(spark.range(1)).inputFiles()[0]


def test_job_cleans_up_only_its_own_scratch_dirs(spark):
    def make_scratch_dir():
        return Path(urlparse(scratch_folder(spark, "table")).path)

    existing_dir = make_scratch_dir()
    with pytest.raises(InterruptedError), releasing_scratch():
        job_dirs = [make_scratch_dir(), *concurrently(spark, [make_scratch_dir])]
        assert all(map(Path.exists, job_dirs))
        raise InterruptedError
    assert [
        path.exists() for path in (existing_dir, *job_dirs, make_scratch_dir())
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StarmartError, match=CHECKPOINT_DIR):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "table")


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert concurrently(spark, [spark.range(3).count, lambda: "done"]) == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        concurrently(spark, [lambda: 1, lambda: 1 / 0])
