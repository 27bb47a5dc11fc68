"""Tests that jobs avoid redundant scans and that sharing a scan does not change results."""

from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.operators import profile, star
from starmart.operators.cleaning import with_parsed_date
from starmart.operators.numbering import with_position
from starmart.plans import prepare, rebuild
from starmart.runtime import concurrently, materialize, materialize_by, session_settings
from starmart.schema import CSV_HEADERS, FACTS
from starmart.sources import csv_records
from starmart.sources.csv_files import read_order_csv
from starmart.sources.csv_records import CsvText
from tests.building import HEADER, make_lines_df, make_csv_record
from tests.comparing import assert_rows_equal, count_scanned_rows

# Synthetic order lines covering duplicates, all-null rows and unparseable values.
EDGE_CASE_LINES = [
    *[{}] * 3,
    *[dict.fromkeys(CSV_HEADERS)] * 2,
    {"city": "", "order_date": "soon", "sales": 1e6},
    {"category": None, "ship_mode": "Van", "profit": -0.0},
]
parametrize_edge_case_lines = pytest.mark.parametrize(
    "changes", [EDGE_CASE_LINES, []], ids=["odd", "none"]
)


@pytest.fixture(scope="module")
def lines(spark):
    """200 single-line orders, numbered from 1 and materialized with at most 20 rows per file."""
    df = make_lines_df(
        spark, *({"order_id": f"O{n}", "sales": float(n)} for n in range(200))
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        return materialize(df.withColumn("line_id", (df.line_id / 10).cast("long")))


def test_shared_scan_profiles_do_not_rescan_input(lines):
    for step in (profile.spread_and_outliers, prepare._profile_shape_and_completeness):
        assert [df.inputFiles() for df in step(lines).values()] == [[], []]


def test_preview_scans_only_file_with_first_lines(lines):
    preview = prepare._profile_values(lines)["preview"]
    assert count_scanned_rows(preview) <= 20
    assert_rows_equal(preview, profile.preview(lines).collect(), ordered=True)


@parametrize_edge_case_lines
def test_shared_scan_profiles_match_separate_profiles(spark, changes):
    lines = make_lines_df(spark, *changes)
    data_df = lines.drop("line_id")
    shared = prepare._profile_shape_and_completeness(
        lines
    ) | profile.spread_and_outliers(lines)
    separate = {
        "shape": profile.shape(data_df),
        "completeness": profile.completeness(data_df),
        "numeric_summary": profile.describe(lines),
        "outlier_counts": profile.outlier_counts(lines),
    }
    for name, expected in separate.items():
        assert shared[name].dtypes == expected.dtypes
        assert_rows_equal(shared[name], expected.collect(), ordered=True)
    assert_rows_equal(shared["shape"], [(7, 15, 3) if changes else (0, 15, 0)])
    category = shared["completeness"].filter("column_name = 'category'")
    assert_rows_equal(
        category.select("non_null", "n_missing"), [(4, 3) if changes else (0, 0)]
    )


def test_each_dimension_scans_only_its_own_members(lines):
    members = star.extract_all_members(with_parsed_date(lines))
    assert [count_scanned_rows(df) for df in members.values()] == [1, 1, 1, 200]


@parametrize_edge_case_lines
def test_extract_all_members_matches_per_dimension_extraction(spark, changes):
    lines = with_parsed_date(make_lines_df(spark, *changes))
    duplicated_df = lines.union(lines)
    for table, members in star.extract_all_members(duplicated_df).items():
        expected = star.extract_members(duplicated_df, table)
        assert members.dtypes == expected.dtypes
        assert_rows_equal(members, expected.collect())


def test_materialize_by_preserves_null_partition_values_and_session_conf(spark):
    df = spark.range(9).selectExpr("nullif(id % 3, 0) = 1 AS kind", "id")
    original_conf = spark.conf.getAll
    for materialized_df in concurrently(
        spark, [partial(materialize_by, df, "kind")] * 3
    ):
        assert_rows_equal(materialized_df, df.collect())
    assert spark.conf.getAll == original_conf


def test_rebuild_drops_descriptive_columns_before_numbering(spark, folder, monkeypatch):
    sorted_columns = set()

    def spy_with_position(df, *args):
        sorted_columns.update(df.columns)
        return with_position(df, *args)

    monkeypatch.setattr(rebuild, "with_position", spy_with_position)
    facts = rebuild.rebuild_warehouse(
        make_lines_df(spark, *EDGE_CASE_LINES), folder
    ).table(FACTS)
    assert set(CSV_HEADERS) - sorted_columns == {
        "ship_mode",
        "category",
        "sub_category",
    }
    keys = [(1, 1)] * 3 + [(None, 2)] * 2 + [(None, 3), (1, 1)]
    expected = [(f"ROW_{n:05d}", *pair) for n, pair in enumerate(keys, start=1)]
    assert_rows_equal(facts.select("row_id", "date_id", "location_id"), expected)


def write_orders(output_dir, multiline_file):
    """Write three CSVs of 40 synthetic records, with one multiline record in ``multiline_file``."""
    cities = []
    for name in ("a b%", "b", "c"):
        file_cities = ["Ash, by"] * 40
        file_cities[20] = "Ash\nby" if name == multiline_file else "Ashby"
        records = (make_csv_record(city=f'"{city}"') for city in file_cities)
        (output_dir / f"{name}.csv").write_text("\n".join([HEADER, *records]))
        cities += file_cities
    return cities


def test_record_reassembly_rescans_only_lines_at_split_boundaries(
    spark, tmp_path, monkeypatch
):
    write_orders(tmp_path, "b")
    scan_counts = []

    def spy_materialize(df):
        scan_counts.append(count_scanned_rows(df))
        return materialize(df)

    monkeypatch.setattr(csv_records, "materialize", spy_materialize)
    assert 120 < count_scanned_rows(CsvText.open(spark, str(tmp_path)).records()) < 150
    assert 0 < sum(scan_counts) < 15


@pytest.mark.parametrize(
    "broken_in, expected", [("a b%", [42]), ("c", [41, 83]), (None, [41, 82])]
)
def test_multiline_detection_scans_files_at_most_once_and_short_circuits(
    spark, tmp_path, monkeypatch, broken_in, expected
):
    cities = write_orders(tmp_path, broken_in)
    is_plain = CsvText._is_plain
    scan_counts = []

    def spy_is_plain(csv_text, file_filter):
        scan_counts.append(count_scanned_rows(csv_text.lines.filter(file_filter)))
        return is_plain(csv_text, file_filter)

    monkeypatch.setattr(CsvText, "_is_plain", spy_is_plain)
    actual = read_order_csv(spark, str(tmp_path)).select("line_id", "city")
    assert_rows_equal(actual, enumerate(cities, start=1))
    assert scan_counts == expected


def test_header_mismatch_raises_when_first_file_has_no_multiline_records(
    spark, tmp_path
):
    write_orders(tmp_path, None)
    (tmp_path / "d.csv").write_text(
        f"{HEADER.replace('Profit', 'Gain')}\n{make_csv_record()}"
    )
    with pytest.raises(PySparkException, match="same header"):
        read_order_csv(spark, str(tmp_path))


def test_each_task_numbers_at_most_one_input_split(spark, tmp_path):
    write_orders(tmp_path, "b")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = CsvText.open(spark, str(tmp_path))._placed(F.col("value"))
        leading_lines = csv_records._mark_boundaries_per_quote_state(lines_df).filter(
            "ended_0 = 0"
        )
        assignments = set(
            leading_lines.select(F.spark_partition_id(), "file", "split").collect()
        )
    assert (
        len({partition_id for partition_id, *_ in assignments}) == len(assignments) > 8
    )


@pytest.mark.parametrize("split_bytes", ["70", "1m"])
def test_duplicate_empty_and_multiline_records_keep_their_positions(
    spark, tmp_path, split_bytes
):
    # Synthetic records, one with a complete record embedded in a quoted field.
    nested = f"\n{make_csv_record()}\n\n"
    records = [
        make_csv_record(),
        make_csv_record(),
        "," * 14,
        "",
        make_csv_record(city=f'"{nested}"'),
    ]
    files = {
        "a": [],
        "b": [HEADER, *records],
        "c": [HEADER],
        "d": ["", HEADER, *records, "", ""],
    }
    for name, file_lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(file_lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = read_order_csv(spark, str(tmp_path)).select("line_id", "city")
    assert_rows_equal(actual, enumerate(["Ashby", "Ashby", None, nested] * 2, start=1))
