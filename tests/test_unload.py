"""Test exporting the warehouse to CSV for external tools and loading it back."""

import csv
from pathlib import Path

import pytest

from starmart.plans import unload
from starmart.schema import FACTS
from tests.building import NAN, make_fact, make_star
from tests.comparing import assert_rows_equal

# Synthetic customer IDs covering CSV quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    " a ",
    "a,b",
    '"a"',
    "a\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "#a",
    "\\N",
    "NaN",
    "é😀",
]


@pytest.fixture(scope="module")
def star(spark):
    facts = (
        make_fact(f"R{n}", customer_id=text, sales=0.1 * n)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    )
    return make_star(spark, *facts)


def get_fact_totals(spark, folder):
    rows = unload.control_totals(spark, folder).collect()
    assert len(rows) == 28
    return {row.column_name: row[2:] for row in rows if row.table_name == FACTS.name}


def test_rerun_overwrites_export_and_preserves_unrelated_files(spark, star, folder):
    unload.unload_star(make_star(spark, make_fact("earlier")), folder)
    Path(folder, "notes.txt").write_text("mine")
    unload.unload_star(star, folder)
    customer_ids = []
    for path in Path(folder, FACTS.name).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            customer_ids += (record["customer_id"] for record in csv.DictReader(file))
    assert sorted(customer_ids) == sorted(EDGE_CASE_STRINGS)
    assert Path(folder, "notes.txt").read_text() == "mine"
    n = len(EDGE_CASE_STRINGS)
    assert get_fact_totals(spark, folder)["customer_id"] == (
        n,
        n,
        n,
        sum(map(len, EDGE_CASE_STRINGS)),
    )


def test_control_totals_treat_empty_string_and_nan_as_null_and_signed_zeros_as_equal(
    spark, folder
):
    sales = {"R1": 0.0, "R2": -0.0, "R3": NAN}
    facts = (
        make_fact(row_id, customer_id="", sales=amount)
        for row_id, amount in sales.items()
    )
    unload.unload_star(make_star(spark, *facts), folder)
    totals = get_fact_totals(spark, folder)
    assert (totals["customer_id"], totals["sales"]) == ((3, 0, 0, 0), (3, 2, 1, None))


def test_empty_table_has_zero_control_totals(spark, folder):
    unload.unload_star(make_star(spark), folder)
    totals_df = unload.control_totals(spark, folder).filter(
        "column_name IN ('row_id', 'sales')"
    )
    assert_rows_equal(
        totals_df.drop("table_name"), [("row_id", 0, 0, 0, 0), ("sales", 0, 0, 0, None)]
    )
