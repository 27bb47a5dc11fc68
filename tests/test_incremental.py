"""Tests for incremental warehouse loads: appends, upserts and merges."""

import pytest

from starmart.errors import LoadRefused
from starmart.operators import constraints, views
from starmart.plans import incremental, summary
from starmart.plans.clean import QUARANTINED_LINES
from starmart.schema import DATES, FACTS, LOCATIONS, LOCATION_COLUMNS, PRODUCTS
from starmart.sources.warehouse import Warehouse
from tests.building import (
    NAN,
    column,
    make_fact,
    make_df,
    make_lines_df,
    make_star,
    make_warehouse,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def warehouse(spark, tmp_path):
    facts = [
        make_fact("ROW_99999"),
        make_fact("ROW_100000", profit=None),
        make_fact("legacy"),
    ]
    return make_warehouse(spark, tmp_path, *facts)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_append_star_is_atomic_across_all_tables(spark, folder):
    Warehouse.empty(spark, folder)
    star = make_star(spark, make_fact("R1"))
    incremental.append_star(star, folder)
    with pytest.raises(LoadRefused, match="repeated_key"):
        incremental.append_star(star, folder)
    assert_rows_equal(
        views.line_view(Warehouse(spark, folder).star()),
        views.line_view(star).collect(),
    )


def test_append_facts_validates_every_row_and_inserts_no_duplicates(spark, warehouse):
    cases = [
        (
            make_fact("A", order_id=None, customer_id="C" * 20 + " ", sales=NAN),
            "accepted",
        ),
        (make_fact(None), "null_key"),
        (make_fact("legacy"), "stored_key"),
        (make_fact("legacy"), "stored_key"),
        (make_fact("B"), "repeated_key"),
        (make_fact("B", customer_id="C" * 21), "repeated_key"),
        (make_fact("C", product_id="P" * 21), "too_long"),
        (make_fact("D", product_id="P1 "), "orphan"),
    ]
    staged_df = make_df(spark, FACTS, (row for row, _ in cases))
    with pytest.raises(LoadRefused):
        incremental.append_facts(staged_df, warehouse.root, strict=True)
    assert (reopen_warehouse(warehouse).version, warehouse.unused_folders()) == (1, [])

    verdicts_df = incremental.append_facts(staged_df, warehouse.root)
    assert_rows_equal(
        verdicts_df.select("row_id", "verdict"), [(r["row_id"], v) for r, v in cases]
    )
    incremental.append_facts(staged_df, warehouse.root)
    reopened = reopen_warehouse(warehouse)
    assert column(reopened.table(FACTS), "row_id") == [
        "A",
        "ROW_100000",
        "ROW_99999",
        "legacy",
    ]
    assert reopened.read(incremental.QUARANTINED_FACTS).count() == 7


def test_upsert_facts_is_atomic_and_idempotent(spark, warehouse, monkeypatch):
    rows = [
        make_fact("ROW_99999", sales=None),
        make_fact("ROW_100000", profit=NAN, discount=-0.0),
    ]
    rows += [
        make_fact("A"),
        make_fact("A"),
        make_fact("legacy", sales=1.0),
        make_fact("legacy", date_id=99),
    ]
    staged_df = make_df(spark, FACTS, rows)
    original_rows = warehouse.table(FACTS).collect()
    with monkeypatch.context() as skip_publish_patch:
        skip_publish_patch.setattr(Warehouse, "publish", lambda self: None)
        incremental.upsert_facts(staged_df, warehouse.root)
    assert_rows_equal(reopen_warehouse(warehouse).table(FACTS), original_rows)

    changes_df = incremental.upsert_facts(staged_df, warehouse.root)
    assert_rows_equal(
        changes_df.select("row_id", "change"),
        [("A", "inserted"), ("ROW_99999", "updated")],
    )
    assert incremental.upsert_facts(staged_df, warehouse.root).isEmpty()
    reopened = reopen_warehouse(warehouse)
    assert column(reopened.table(FACTS), "sales", "row_id") == [
        100.0,
        100.0,
        None,
        100.0,
    ]
    assert (
        column(reopened.read(incremental.QUARANTINED_FACTS), "verdict")
        == ["repeated_key"] * 2
    )


def test_append_lines_assigns_new_keys_and_is_idempotent(spark, warehouse):
    lines_df = make_lines_df(
        spark,
        {"product_id": "P3", "category": "Rejected", "discount": 2.0},
        {"order_date": None},
        {"state": "x" * 51},
        {
            "product_id": "P3",
            "category": "First",
            "order_id": "O3",
            "order_date": "1/1/2025",
        },
        {"product_id": "P3", "category": "Second", "city": None},
        {"category": "Stored already"},
    )
    assert column(incremental.append_lines(lines_df, warehouse.root), "rows_added") == [
        1,
        1,
        1,
        1,
        3,
    ]
    rerun_df = incremental.append_lines(lines_df.repartition(3), warehouse.root)
    assert column(rerun_df, "rows_added") == [0] * 5
    reopened = reopen_warehouse(warehouse)
    assert column(reopened.table(PRODUCTS), "category", "product_id") == [
        "Hats",
        "Shoes",
        "First",
    ]
    new_facts_df = reopened.table(FACTS).exceptAll(warehouse.table(FACTS))
    assert column(new_facts_df, "row_id") == ["ROW_100001", "ROW_100002", "ROW_100003"]
    assert views.line_view(reopened.star()).count() == 6
    assert column(reopened.read(QUARANTINED_LINES), "reason") == [
        "date",
        "discount",
        "too_long",
    ]
    constraints.require_valid(reopened.star())


def test_append_lines_to_empty_warehouse_starts_keys_at_one(spark, folder):
    warehouse = Warehouse.empty(spark, folder)
    incremental.append_lines(make_lines_df(spark, {}), warehouse.root)
    keys_df = (
        reopen_warehouse(warehouse)
        .table(FACTS)
        .select("row_id", "date_id", "location_id", "year")
    )
    assert_rows_equal(keys_df, [("ROW_00001", 1, 1, 2024)])


@pytest.mark.parametrize(("table", "new_keys"), [(DATES, [8, 9]), (LOCATIONS, [3])])
def test_extend_dimension_continues_from_max_surrogate_key_and_is_idempotent(
    spark, warehouse, table, new_keys
):
    new_date_null_location = {
        "order_date": "5/5/2025",
        **dict.fromkeys(LOCATION_COLUMNS),
    }
    lines_df = make_lines_df(
        spark, {}, new_date_null_location, {"order_date": "1/1/2001"}
    )
    extended_df = incremental.extend_dimension(lines_df, warehouse.root, table)
    assert column(extended_df.filter("is_new"), table.key) == new_keys
    rerun_df = incremental.extend_dimension(lines_df, warehouse.root, table)
    assert column(rerun_df, "is_new") == [False] * extended_df.count()


def test_upsert_products_applies_latest_attributes_and_is_idempotent(spark, warehouse):
    lines_df = make_lines_df(spark, {}, {"category": None}, {"product_id": "P3"})
    changes_df = incremental.upsert_products(lines_df, warehouse.root)
    assert column(changes_df, "change", "product_id") == ["updated", "inserted"]
    assert incremental.upsert_products(lines_df, warehouse.root).isEmpty()
    products_df = reopen_warehouse(warehouse).table(PRODUCTS)
    assert column(products_df, "category", "product_id") == [None, "Shoes", "Hats"]


def test_merge_late_facts_matches_full_recompute_and_is_idempotent(spark, folder):
    existing_facts = [
        make_fact("R1"),
        make_fact("R2", profit=30.0),
        make_fact("R3", profit=None),
    ]
    late_facts = [
        make_fact("L1", profit=-70.0),
        make_fact("L1", date_id=2),
        make_fact("L2", sales=0.0, order_id="O9"),
    ]
    ignored_facts = [make_fact("R1", sales=5.0), make_fact(None), late_facts[0]]
    star = make_star(spark, *existing_facts)
    summary.publish_summary(star, folder)
    for _ in range(2):
        summary.merge_late_facts(
            make_df(spark, FACTS, late_facts + ignored_facts), star, folder
        )
    merged_df = summary.read_summary(spark, folder)
    recomputed_df = views.monthly_view(make_star(spark, *existing_facts, *late_facts))
    assert_rows_equal(merged_df.drop("new_lines"), recomputed_df.collect())
    assert column(merged_df, "new_lines", "year") == [1, 2]
