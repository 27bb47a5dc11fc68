import csv
import itertools
from datetime import date
from fractions import Fraction

from pyspark.sql import functions as F

from starmart.functions.csv_fields import split_fields, cast_field
from starmart.functions.dates import calendar_parts, parse_date
from starmart.functions.measures import line_margin, rounded_percentage
from starmart.functions.text import any_exceeds_max_length, format_row_id, row_id_number
from starmart.runtime import session_settings
from starmart.schema import DOUBLE, INT, LONG, TEXT, Table
from tests.building import NAN, make_df


def evaluate(spark, expression, values, data_type=TEXT):
    df = make_df(
        spark, Table.of("values", value=data_type), ((value,) for value in values)
    )
    return dict(df.select("value", expression).collect())


def test_parse_date_accepts_only_valid_dates_in_us_or_iso_format(spark):
    valid_dates = {
        "3/4/2025": date(2025, 3, 4),
        "03/04/2025": date(2025, 3, 4),
        "12/31/9999": date(9999, 12, 31),
        "2/29/2024": date(2024, 2, 29),
        "2025-03-04": date(2025, 3, 4),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
    }
    # Synthetic, deliberately invalid date strings.
    invalid_dates = [
        "2/29/2025",
        "13/1/2025",
        "0/1/2025",
        "3/4/25",
        " 3/4/2025",
        "3/4/2025\n",
        "2025-3-4",
    ]
    invalid_dates += [
        "2025-03-04 10:00",
        "1/1/0000",
        "0000-01-01",
        "٣/٤/٢٠٢٥",
        "pending",
        "",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    assert evaluate(spark, parse_date(F.col("value")), expected) == expected


def test_calendar_parts_ignore_time_zone_and_are_null_for_invalid_dates(spark):
    parts = F.struct(*calendar_parts(parse_date(F.col("value"))).values())
    # This time zone skipped the last day of 1994.
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        actual = evaluate(spark, parts, ["12/31/1994", "soon"])
    assert actual == {"12/31/1994": (1994, 12, "December", 4, 31), "soon": (None,) * 5}


def test_margin_is_zero_unless_sales_are_positive(spark):
    cases = [
        (200.0, -50.0),
        (200.0, None),
        (0.0, 5.0),
        (-10.0, 5.0),
        (None, 5.0),
        (NAN, 5.0),
    ]
    df = make_df(spark, Table.of("amounts", sales=DOUBLE, profit=DOUBLE), cases)
    assert [row[0] for row in df.select(line_margin()).collect()] == [
        -25,
        None,
        0,
        0,
        0,
        0,
    ]


def test_percentages_round_half_to_even(spark):
    cases = [
        (1, 32),
        (3, 32),
        (107, 4000),
        (1, 3),
        (0, 5),
        (5, 5),
        (10**12 + 1, 32 * 10**12),
    ]
    df = make_df(spark, Table.of("counts", part=LONG, whole=LONG), cases)
    actual = df.select(rounded_percentage(F.col("part"), F.col("whole"))).collect()
    assert [row[0] for row in actual] == [
        float(round(Fraction(100 * a, b), 2)) for a, b in cases
    ]


def test_row_ids_are_zero_padded_and_never_truncated(spark):
    expected_ids = {7: "ROW_00007", 99_999: "ROW_99999", 100_000: "ROW_100000"}
    assert (
        evaluate(spark, format_row_id(F.col("value"), 5), expected_ids, LONG)
        == expected_ids
    )
    expected_numbers = {
        "ROW_00007": 7,
        "ROW_7 ": None,
        "row_7": None,
        "ROW_" + "9" * 30: None,
    }
    assert (
        evaluate(spark, row_id_number(F.col("value")), expected_numbers)
        == expected_numbers
    )


def test_length_counts_code_points_without_trailing_spaces(spark):
    expected = {"x" * 20 + "   ": False, "😀" * 20: False, None: False}
    expected |= {" " + "x" * 20: True, "x" * 20 + "\t": True}
    df = make_df(spark, Table.of("places", region=TEXT), ((text,) for text in expected))
    assert (
        dict(df.select("region", any_exceeds_max_length(["region", "sales"])).collect())
        == expected
    )


def test_split_fields_matches_python_csv_reader_for_all_short_lines(spark):
    def parse_with_csv_reader(text):
        # An unclosed quote makes the reader consume the second line as part of the first record.
        records = list(csv.reader([f"{text}\n", "next\n"]))
        return records[0] if len(records) == 2 and len(records[0]) == 3 else None

    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"', repeat=n)
    ]
    lines += ['a\\,"b\\", é ', f'"{"x" * 50_000}","{"x" + chr(34) * 20_000}",']
    expected = {text: parse_with_csv_reader(text) for text in lines}
    assert evaluate(spark, split_fields(F.col("value"), 3), lines) == expected


def test_numeric_casts_accept_only_in_range_decimal_literals(spark):
    expected_doubles = {"12.50": 12.5, "-3": -3.0, ".5": 0.5, "1e3": 1000.0}
    expected_doubles |= dict.fromkeys(
        ["12,50", "NaN", "Infinity", "two", "1d", "0x10", ""]
    )
    expected_doubles |= dict.fromkeys(["1e999", "-1e999"])
    assert (
        evaluate(spark, cast_field(F.col("value"), DOUBLE), expected_doubles)
        == expected_doubles
    )
    expected_ints = {"3": 3, "-2147483648": -(2**31)} | dict.fromkeys(
        ["2147483648", "2.5", "two"]
    )
    assert (
        evaluate(spark, cast_field(F.col("value"), INT), expected_ints) == expected_ints
    )
