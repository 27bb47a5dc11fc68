import pytest

from starmart import cli, commands
from starmart.plans.dashboard import EXPORTED_LINES
from starmart.schema import FACTS, FILTERS, ORDER_LINES, REQUESTS, UPLOADS
from starmart.sources.store import TableStore
from tests.building import (
    HEADER,
    column,
    make_fact,
    line,
    make_csv_record,
    write_rows,
    write_star,
)


@pytest.fixture
def run(tmp_path):
    """Provide a helper that runs a CLI command on paths under tmp_path and returns its exit code."""

    def run_command(command, *paths, options=()):
        return cli.main([command, *(str(tmp_path / path) for path in paths), *options])

    return run_command


@pytest.mark.parametrize(
    "command", commands.COMMANDS, ids=lambda command: command.__name__
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_profile_accepts_arbitrary_csv(spark, tmp_path, capsys):
    (tmp_path / "stock.csv").write_text("Shelf No.,Units\nA,1\nB,2\nB,3\n,10\n")
    assert cli.main(["profile", str(tmp_path / "stock.csv")]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "\nshelf_no_|string|3|1\n" in stdout
    assert "\nunits|1.75|4.75|-2.75|9.25|1\n" in stdout


def test_commands_share_warehouse_and_exit_nonzero_on_failure(
    spark, tmp_path, folder, capsys
):
    warehouse_dir = str(tmp_path / "warehouse")
    assert cli.main(["report", warehouse_dir]) == cli.EXIT_FAILURE
    assert (
        cli.main(
            ["attach", write_star(tmp_path / "tables", make_fact("R1")), warehouse_dir]
        )
        == 0
    )

    staged_path = write_rows(
        tmp_path / "staged.parquet",
        FACTS,
        [make_fact("R1"), make_fact("R2", date_id=2)],
    )
    assert (
        cli.main(["append-facts", staged_path, warehouse_dir, "--strict"])
        == cli.EXIT_REJECTED
    )
    assert cli.main(["append-facts", staged_path, warehouse_dir]) == 0

    assert cli.main(["report", warehouse_dir]) == 0
    assert "top_cities" in capsys.readouterr().out
    assert (
        cli.main(
            ["export", warehouse_dir, folder, "--years", "2023", "--categories", "Hats"]
        )
        == 0
    )
    assert column(
        spark.read.csv(f"{folder}/{EXPORTED_LINES}", header=True), "row_id"
    ) == ["R2"]
    assert cli.main(["show", warehouse_dir]) == 0
    assert f"{warehouse_dir}/{FACTS.name}/" in capsys.readouterr().out


def test_end_to_end_from_order_csv_to_reports_and_predictions(
    spark, run, tmp_path, capsys
):
    records = (
        make_csv_record(
            product_id=f"P{n}",
            category=f"Kind {n}",
            discount=n % 2 / 2,
            profit=1 - n % 2 * 2,
        )
        for n in range(240)
    )
    (tmp_path / "orders.csv").write_text("\n".join([HEADER, *records]))
    assert (
        run("prepare", "absent.csv", "star")
        == run("load", "star", "loaded")
        == cli.EXIT_FAILURE
    )
    assert run("prepare", "orders.csv", "star") == run("load", "star", "loaded") == 0
    stdout = capsys.readouterr().out
    assert (
        stdout.count("sales_by_category|Kind") == 240 and "top_cities|Ashby" in stdout
    )

    assert (
        run("rebuild", "orders.csv", "rebuilt", options=["--csv", "--database", "cli"])
        == 0
    )
    assert spark.newSession().table("cli.v_sales_summary").count() == 240
    assert (
        run("dashboard", "rebuilt", options=["--save", str(tmp_path / "panels")]) == 0
    )
    dashboard_store = TableStore(spark, str(tmp_path / "panels"))
    assert (
        dashboard_store.read("panels").filter("panel = 'loss_by_category'").count()
        == 120
    )
    assert dashboard_store.read("form_options").count() == 240 + 2

    requests = [line(0, request_id=n, discount=n / 2) for n in (0, 1)]
    write_rows(tmp_path / "requests.parquet", REQUESTS, requests)
    assert run("train", "rebuilt", "models") == 0
    assert run("score", "models", "requests.parquet", "answers") == 0
    predictions_df = TableStore(spark, str(tmp_path / "answers")).read("answers")
    assert column(predictions_df, "verdict", "request_id") == ["PROFITABLE", "LOSS"]
    assert run("monitor", "models", "orders.csv", options=["--csv"]) == 0
    assert "\n2024|3|240|120|0|120|0|0|120|1.0\n" in capsys.readouterr().out


def test_stored_tables_are_published_analysed_and_unloaded(
    spark, run, tmp_path, capsys
):
    def read_published_table(output_dir, table_name):
        return TableStore(spark, str(tmp_path / output_dir)).read(table_name)

    write_star(
        tmp_path / "tables", make_fact("R1"), make_fact("R2", product_id="unknown")
    )
    write_rows(tmp_path / "staged.parquet", FACTS, [make_fact("R1", sales=7.0)])
    assert (
        run("load-tables", "tables", "warehouse", options=["--strict"])
        == cli.EXIT_REJECTED
    )
    assert (
        run("load-tables", "tables", "warehouse", options=["--database", "stored"]) == 0
    )
    assert run("upsert-facts", "staged.parquet", "warehouse") == 0
    assert column(
        spark.newSession().table("stored.v_monthly_summary"), "total_sales"
    ) == [7.0]

    assert run("cohorts", "warehouse") == run("unload", "warehouse", "csv") == 0
    stdout = capsys.readouterr().out
    assert "\n2024-03-01|0|1|1|100.0|7.0|10.0\n" in stdout
    assert "\nfact_sales|row_id|2|2|2|4\n" in stdout
    assert run("drilldown", "warehouse", "cube") == 0
    assert read_published_table("cube", "sales_cube").count() == 72

    write_rows(tmp_path / "filters.parquet", FILTERS, [(1, [2024])])
    write_rows(
        tmp_path / "requests.parquet", REQUESTS, [line(0, request_id=1, region="South")]
    )
    assert run("refresh-dashboard", "warehouse", "filters.parquet", "dashboard") == 0
    assert run("screen", "dashboard", "requests.parquet", "screened") == 0
    assert column(read_published_table("screened", "verdicts"), "verdict") == ["region"]


def test_raw_inputs_are_analysed_without_a_warehouse(spark, run, tmp_path, capsys):
    write_rows(
        tmp_path / "uploads.parquet",
        UPLOADS,
        [{"upload_id": 1, "csv_data": "n\n1\ntwo"}],
    )
    assert run("profile-uploads", "uploads.parquet") == 0
    assert "\n1|1|n|string|2|0|1|two\n" in capsys.readouterr().out

    updated_line = line(2, order_date="3/5/2024", category="Headwear")
    write_rows(tmp_path / "lines.parquet", ORDER_LINES, [line(1), updated_line])
    assert run("product-history", "lines.parquet", "history") == 0
    history_df = TableStore(spark, str(tmp_path / "history")).read("product_history")
    assert column(history_df, "category", "version") == ["Hats", "Headwear"]
