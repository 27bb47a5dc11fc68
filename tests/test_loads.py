"""Tests for full-refresh warehouse loads."""

import shutil
from urllib.parse import urlparse

import pytest
from starmart.operators import star, views
from starmart.plans import incremental, rebuild
from starmart.schema import DATES, FACTS, PRODUCTS
from starmart.sources.warehouse import Warehouse
from tests.building import (
    column,
    make_fact,
    make_lines_df,
    make_warehouse,
    make_star_rows,
)
from tests.comparing import assert_rows_equal


def write_star_csv(output_dir, *facts):
    output_dir.mkdir()
    for table, rows in make_star_rows(tuple(fact.values()) for fact in facts).items():
        records = (",".join(map(str, row)) for row in [table.columns, *rows])
        (output_dir / f"{table.name}.csv").write_text("\n".join(records))
    return str(output_dir)


def stop(*args):
    raise InterruptedError


def test_interrupted_rebuild_publishes_nothing_and_can_resume(
    spark, tmp_path, monkeypatch
):
    root = make_warehouse(spark, tmp_path, make_fact("OLD")).root
    lines_df = make_lines_df(
        spark,
        {"category": "Too long to count", "city": "x" * 101},
        {"category": None},
        {},
        {"product_id": None, "order_id": None, "order_date": "soon"},
    )
    for module, function_name in ((star, "facts_of"), (rebuild, "require_valid")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, function_name, stop)
            rebuild.rebuild_warehouse(lines_df, root)
        assert column(Warehouse(spark, root).table(FACTS), "row_id") == ["OLD"]

    resumed = rebuild.rebuild_warehouse(lines_df, root)
    assert resumed.unused_folders() == []
    assert column(resumed.table(FACTS), "row_id") == [
        "ROW_00001",
        "ROW_00002",
        "ROW_00003",
    ]
    assert column(resumed.table(FACTS), "product_id", "row_id") == ["P1", "P1", None]
    assert_rows_equal(resumed.table(PRODUCTS), [("P1", None, "Caps")])
    assert column(resumed.read(rebuild.OVERLENGTH_LINES), "line_id") == [10]
    assert column(resumed.read(rebuild.CONFLICTS), "first_line_id") == [20, 30]
    assert rebuild.rebuild_warehouse(lines_df, root).entries == resumed.entries
    assert column(incremental.append_lines(lines_df, root), "rows_added") == [0] * 5


def test_rebuild_does_not_reuse_stale_or_deleted_stages(spark, folder):
    rebuild.rebuild_warehouse(make_lines_df(spark, {}), folder)
    empty_warehouse = rebuild.rebuild_warehouse(make_lines_df(spark), folder)
    assert (
        empty_warehouse.table(FACTS).isEmpty()
        and empty_warehouse.table(DATES).isEmpty()
    )
    for unused_dir in empty_warehouse.unused_folders():
        shutil.rmtree(urlparse(unused_dir).path)
    rebuild.rebuild_warehouse(make_lines_df(spark, {}), folder, "rebuilt")
    assert spark.newSession().table(f"rebuilt.{views.LINE_VIEW}").count() == 1
