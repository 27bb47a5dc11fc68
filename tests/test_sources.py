import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from starmart.errors import InputError
from starmart.operators import views
from starmart.operators.slices import FilterSelection
from starmart.plans import dashboard
from starmart.runtime import session_settings
from starmart.schema import (
    CSV_HEADERS,
    DOUBLE,
    ORDER_LINES,
    PRODUCTS,
    TEXT,
    UPLOADS,
    Table,
)
from starmart.sources import csv_files, jdbc
from starmart.sources.uploads import parse_uploads, with_quarantine_reason
from tests.building import (
    HEADER,
    column,
    make_fact,
    make_df,
    make_csv_record,
    make_star,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def in_pieces(spark):
    """Split input files into partitions of a few hundred bytes."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        yield


@pytest.fixture(params=["whole files", "in pieces"])
def either_way(request):
    if request.param == "in pieces":
        request.getfixturevalue("in_pieces")


def test_csv_round_trip_preserves_text_and_precision(spark, folder, either_way):
    # Synthetic edge-case strings.
    texts = [
        " padded ",
        "a,b",
        '10" wide',
        '"',
        "back\\slash\\",
        '\\"',
        "#1",
        "é😀",
        "null",
    ]
    texts += ["two\nlines", "two\r\nlines", "\r", "\n\n", " "]
    table = Table.of("samples", first=TEXT, amount=DOUBLE, last=TEXT)
    rows = [(text, 0.1 + 0.2, text) for text in texts] + [
        ("x", 5e-324, "y"),
        (None, None, None),
    ]
    csv_files.write_csv(make_df(spark, table, [*rows, ("", 1.0, "")]), folder)
    assert_rows_equal(
        csv_files.read_csv(spark, folder, table), [*rows, (None, 1.0, None)]
    )


@pytest.mark.parametrize(
    "city", ["Ashby", "Ash\r\n\n" * 70 + 'b"y'], ids=["plain", "many lines"]
)
def test_line_ids_follow_file_name_order_regardless_of_size(
    spark, tmp_path, either_way, city
):
    quantities = iter(range(1, 100))
    quoted_city = '"' + city.replace('"', '""') + '"'
    for name, n_records in {"a b": 1, "a#": 0, "a$": 9, "a+": 2, "b": 5}.items():
        records = [
            make_csv_record(city=quoted_city, quantity=next(quantities))
            for _ in range(n_records)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join([HEADER, "", *records]))
    lines_df = csv_files.read_order_csv(spark, str(tmp_path))
    assert lines_df.columns == ORDER_LINES.columns
    assert_rows_equal(
        lines_df.select("line_id", "quantity", "city"),
        [(n, n, city) for n in range(1, 18)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"], ids=["LF", "CRLF", "CR"])
def test_unescaped_quotes_and_multiline_fields_match_python_csv(
    spark, tmp_path, either_way, line_end
):
    # Synthetic edge-case fields.
    fields = ['10" wide', 'a""b', "plain", '"x"', '","']
    fields += ['",\n,"', '"\r"', '"a""\r\n"",b"', '"\n\n"']
    rng = random.Random(line_end)
    records = [",".join(rng.choices(fields, k=3)) for _ in range(120)]
    text = line_end.join(["a,b,c", *records, "a,b,c", ""])
    (tmp_path / "odd.csv").write_bytes(text.encode())
    _, *expected = csv.reader(io.StringIO(text, newline=""))
    table = Table.of("odd", a=TEXT, b=TEXT, c=TEXT)
    actual_df = csv_files.read_csv(spark, str(tmp_path), table, position="n")
    assert_rows_equal(actual_df, [(n, *row) for n, row in enumerate(expected, start=1)])


def test_csv_schema_inference_handles_gzip_and_long_records(spark, tmp_path):
    long_field = "line\n" * 20_000
    text = (
        f'"Shelf\nNo.",Units,,Units\n"{long_field}",1,,0.5\n10" wide,3000000000,,NaN\n'
    )
    (tmp_path / "stock.csv.gz").write_bytes(gzip.compress(text.encode()))
    actual_df = csv_files.read_unknown_csv(spark, str(tmp_path))
    assert actual_df.schema.simpleString() == (
        "struct<shelf_no_:string,units:bigint,_2:string,units_3:double>"
    )
    assert_rows_equal(
        actual_df, [(long_field, 1, None, 0.5), ('10" wide', 3_000_000_000, None, None)]
    )


def test_unclosed_quote_raises_instead_of_consuming_next_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, make_csv_record(city='"cut off')])
    )
    (tmp_path / "b.csv").write_text(
        "\n".join([HEADER, make_csv_record(city='10" wide')])
    )
    with pytest.raises(PySparkException, match="a.csv never closes"):
        csv_files.read_order_csv(spark, str(tmp_path))


def test_csv_columns_bind_by_name(spark, tmp_path, either_way):
    path = tmp_path / "products.csv"
    text = 'sub_category,note,product_id,category\r\nCaps,"\n",P1,Hats\r\n'
    path.write_bytes(text.encode("utf-8-sig"))
    assert_rows_equal(
        csv_files.read_csv(spark, str(path), PRODUCTS), [("P1", "Hats", "Caps")]
    )


def test_numeric_parsing_accepts_nan_and_integral_floats_but_rejects_text(
    spark, tmp_path
):
    path = tmp_path / "orders.csv"
    records = [
        make_csv_record(sales="nan", quantity="2.0"),
        make_csv_record(sales="NaN", quantity="NAN"),
    ]
    path.write_text("\n".join([HEADER, *records]))
    lines_df = csv_files.read_order_csv(spark, str(path))
    assert_rows_equal(lines_df.select("sales", "quantity"), [(None, 2), (None, None)])
    path.write_text(f"{HEADER}\n{make_csv_record(quantity='two')}")
    with pytest.raises(
        PySparkException, match="Quantity must be of type int but holds two"
    ):
        csv_files.read_order_csv(spark, str(path))


def test_missing_input_or_column_raises(spark, tmp_path):
    with pytest.raises(InputError, match="no CSV input"):
        csv_files.read_order_csv(spark, str(tmp_path / "absent"))
    with pytest.raises(InputError, match="no CSV input"):
        csv_files.read_order_csv(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text(
        f"{HEADER.replace('Profit', 'Gain')}\n{make_csv_record()}"
    )
    with pytest.raises(InputError, match="lacks Profit"):
        csv_files.read_order_csv(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n{make_csv_record()}\n{make_csv_record()}"
    )
    with pytest.raises(PySparkException, match="same header"):
        csv_files.read_order_csv(spark, str(tmp_path))


def test_uploads_are_deduplicated_and_parsed_with_their_own_header(spark):
    reordered_lines = [
        ",".join(reversed(text.split(",")))
        for text in (HEADER, make_csv_record(city="York"))
    ]
    # Synthetic bad input: truncated records, too few or too many fields, and invalid headers.
    mixed_lines = [
        HEADER,
        make_csv_record(city='" A, ""B"""', sales="two"),
        "",
        make_csv_record(profit='"cut'),
        "a,b",
    ]
    csv_by_upload_id = {
        1: "\n"
        + "\r\n".join(
            [*mixed_lines, make_csv_record() + ",", make_csv_record(city='""')]
        )
        + "\r\n",
        2: "\n".join(reordered_lines),
        3: f"{HEADER.replace('City', 'State')}\n{make_csv_record()}",
        4: f"{HEADER},Note\n{make_csv_record()}",
        5: HEADER,
        6: "",
        7: None,
    }
    uploads_df = make_df(
        spark,
        UPLOADS,
        [(upload_id, None, text) for upload_id, text in csv_by_upload_id.items()] * 2,
    )
    parsed_df = parse_uploads(uploads_df)
    assert parsed_df.columns[3:] == list(CSV_HEADERS)
    assert_rows_equal(
        parsed_df.select("upload_id", "record_no", "status", "city", "sales"),
        [
            (1, 1, "ok", ' A, "B"', None),
            (1, 2, "malformed", None, None),
            (1, 3, "malformed", None, None),
            (1, 4, "malformed", None, None),
            (1, 5, "ok", None, 100.0),
            (2, 1, "ok", "York", 100.0),
            (3, 1, "bad_header", None, None),
            (4, 1, "bad_header", None, None),
        ],
    )
    reasons = column(
        with_quarantine_reason(parsed_df).filter("upload_id = 1"), "reason", "record_no"
    )
    assert reasons == ["sales", "malformed", "malformed", "malformed", None]


def test_export_overwrites_previous_export(spark, folder):
    star = make_star(spark, make_fact("R1"), make_fact("R2", date_id=2))
    dashboard.export_lines(star, FilterSelection(), folder)
    for years, expected in (([2023], [("R2", "2023-11-30")]), ([1999], [])):
        dashboard.export_lines(star, FilterSelection(years=years), folder)
        exported_df = spark.read.csv(
            f"{folder}/{dashboard.EXPORTED_LINES}", header=True
        )
        assert exported_df.columns == list(views.LINE_VIEW_COLUMNS)
        assert_rows_equal(exported_df.select("row_id", "order_date"), expected)


@pytest.fixture
def database(spark):
    """Yield an embedded database backed by Derby, which ships with Spark."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    with session_settings(
        spark, {jdbc.URL_SETTING: "jdbc:derby:memory:tests;create=true"}
    ):
        yield jdbc.Database.from_settings(spark)


def test_jdbc_read_partitions_and_casts_externally_written_tables(spark, database):
    star = make_star(
        spark,
        make_fact("R1"),
        make_fact("R2", date_id=7),
        make_fact("R3", date_id=None),
    )
    string_year_star = star._replace(
        dates=star.dates.withColumn("year", star.dates.year.cast("string"))
    )
    for table, df in string_year_star.tables().items():
        df.write.jdbc(database.options["url"], table.name, mode="overwrite")
    loaded_star = database.read_star(spark)
    assert loaded_star.facts.rdd.getNumPartitions() == database.connections
    for actual_df, expected_df in zip(loaded_star, star):
        assert_rows_equal(actual_df, expected_df.collect())


def test_jdbc_write_preserves_values_and_overwrites_existing_tables(spark, database):
    database.write_star(make_star(spark, make_fact("OLD")))
    star = make_star(
        spark,
        make_fact("R1", customer_id=None, sales=0.1 + 0.2),
        make_fact("R1 ", customer_id="é😀 "),
    )
    database.write_star(star)
    for actual_df, expected_df in zip(database.read_star(spark), star):
        assert_rows_equal(actual_df, expected_df.collect())
    assert_rows_equal(
        database.query(spark, "SELECT count(*) AS n FROM fact_sales"), [(2,)]
    )


def test_jdbc_write_leaves_no_duplicates_after_task_retry(spark, database, monkeypatch):
    original_save, retries = DataFrameWriter.save, []

    def save_with_simulated_retry(writer, **options):
        original_save(writer, **options)
        if not retries:
            retries.append(original_save(writer, mode="append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_with_simulated_retry)
    database.write_star(make_star(spark, make_fact("R1")))
    assert retries
    assert [df.count() for df in database.read_star(spark)] == [3, 2, 2, 2, 1]


def test_database_requires_url_and_omits_options_from_repr(spark):
    with pytest.raises(InputError, match=jdbc.URL_SETTING):
        jdbc.Database.from_settings(spark)
    # Dummy password, used only in this test.
    assert "made-up" not in repr(
        jdbc.Database({"url": "jdbc:none", "password": "made-up"})
    )
