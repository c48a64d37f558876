"""Test the CLI and its settings file. All addresses and credentials are dummy values."""

from pathlib import Path

import pytest

from salesloom.cli import main
from salesloom.commands import MARTS
from salesloom.schemas import CORE_TABLES
from salesloom.settings import Settings, SettingsError
from tests.rows import (
    make_catalogue,
    change,
    make_order_csv_line,
    lines,
    order,
    write_file_atomically,
    write_tables,
)

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"
FIRST_ORDER = order(1, "2013-05-01", 7, 10, modified_date="2013-05-01")


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Load a minimal dataset into the raw zone and return a CLI runner.

    The runner checks the exit status and returns stdout with spaces removed.
    """
    source = write_tables(
        tmp_path / "source",
        order_header=[FIRST_ORDER],
        order_detail=lines((1, 3, 10, 2)),
        **make_catalogue(Boats=[3]),
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f"[source]\nfolder = '{source}'\n[lake]\nroot = '{tmp_path}/lake'\n"
    )

    def run_command(*args, status=0):
        assert main(["--settings", str(settings_path), *map(str, args)]) == status
        return capsys.readouterr().out.replace(" ", "")

    run_command("snapshot")
    return run_command


def test_batch_commands(run):
    assert "|10.0000|1|1|10.0|1|1|1|" in run("run")
    assert "|top_products|1|10.000000|1|" in run("etl")
    assert "|2013|Boats|" in run("category-etl")
    assert "|10.0000|1|1|10.0|" in run("reports")
    assert "|Boats|10.000000|1.0|" in run("query", "category_share")
    assert "|Product3|" in run("sql", "SELECT name FROM product")
    assert "|Product3|" in run("export-csv", "product")
    for command in ("bucket-orders", "group-orders"):
        assert "|7|" in run(command)
    for mart in MARTS:
        assert "|1|" in run("publish", mart)


def test_failure_is_logged_and_sets_exit_status(run, caplog):
    run("validate", status=1)
    assert "Validation failed for sales_customer (empty)" in caplog.text


def test_incremental_commands(run, tmp_path):
    source_orders = [FIRST_ORDER, order(2, total=5, modified_date="2015-01-02")]
    write_file_atomically(
        tmp_path / "source/order_header.parquet", "order_header", source_orders
    )
    assert "|2|1|0|15.0000|" in run("load-modified", "2015-01-01")

    landing_dir = tmp_path / "landing"
    updated_order = change(1, "2015-01-03", "2015-01-04", date="2014-06-01", total=11)
    write_file_atomically(
        landing_dir / "0.parquet", "order_header_changes", [updated_order]
    )
    assert "|2|0|1|16.0000|" in run("load-extracts", landing_dir, "night-1")
    assert "|16.0000|" in run("sql", "SELECT sum(total_due) FROM order_header")
    assert "|2014|6|Boats|" in run("query", "sales_by_category_year")
    assert "|sales_by_year|2|16.000000|2|" in run("refresh")
    assert "|16.0000|2|" in run("reports")

    new_order = change(3, "2015-01-01", "2015-01-02", total=4)
    write_file_atomically(
        landing_dir / "1.parquet", "order_header_changes", [new_order]
    )
    assert "|sales_by_year|2|20.000000|3|" in run("nightly", landing_dir, "night-2")
    assert "|3|deleted|NULL|4.0000|NULL|" in run("reload-orders")
    assert "|15.0000|2|" in run("query", "summary_metrics")


def test_stream_commands(run, tmp_path):
    extracts_dir = tmp_path / "extracts"
    raw_dir = tmp_path / "lake/raw"
    updated_order = change(
        1, "2015-01-03", "2015-01-09", date="2014-06-01", total=20_000
    )
    write_file_atomically(
        extracts_dir / "0.parquet", "order_header_changes", [updated_order]
    )
    assert "|2014|6|1|20000.0000|" in run("stream-revenue", extracts_dir)
    assert "|2015-01-09|1|0|1|0|1|" in run("stream-quality", extracts_dir)
    for command in ("stream-alerts", "stream-orders"):
        assert "|20000.0000|" in run(command, extracts_dir)
    assert "|2014|6|Boats|" in run("stream-categories", raw_dir / "order_detail")
    assert "|0|1|3|2|" in run(
        "stream-lines", raw_dir / "order_header", raw_dir / "order_detail"
    )


def test_csv_commands(run, tmp_path):
    exports = {
        "orders": f"{make_order_csv_line()}\nnoise",
        "lines": "1,1,,4,3,,,,",
        "products": "3,Oar,,,,,",
    }
    for name, text in exports.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.csv").write_text(text)
    assert "|10.0000|" in run("stream-csv", tmp_path / "orders")
    assert "|bad_shape|1|" in run("ingest-csv", tmp_path / "orders")
    assert "|2013|10.0000|1|" in run("csv-revenue", tmp_path / "orders")
    assert "|0|NULL|1|10.0000|" in run(
        "csv-revenue", tmp_path / "orders", "--year", 2012
    )
    assert "|Oar|4|" in run("csv-units", tmp_path / "lines", tmp_path / "products")


def test_example_settings_read_password_from_environment(monkeypatch):
    monkeypatch.setenv("ORDERS_DB_PASSWORD", "made-up")
    settings = Settings.load(EXAMPLE_SETTINGS_PATH)
    assert settings.source.properties["password"] == "made-up"
    assert "made-up" not in repr(settings)
    assert settings.tables.keys() == set(CORE_TABLES)
    assert settings.lake.raw.root == "hdfs:///lake/sales/raw"

    monkeypatch.delenv("ORDERS_DB_PASSWORD")
    with pytest.raises(SettingsError, match="ORDERS_DB_PASSWORD"):
        Settings.load(EXAMPLE_SETTINGS_PATH)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "missing sections"),
        ("[source]", "either a folder or a url"),
        ("[source]\nfolder = 'a'\n[sparc]", "unknown sections"),
        ("[source]\nfolder = 'a'\n[tables.orders]\nsorce = 'b'", "sorce"),
        ("[source]\nfolder = 'a'\n[logging]\nlevle = 'INFO'", "levle"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(f"[lake]\nroot = 'lake'\n{text}")
    with pytest.raises(SettingsError, match=complaint):
        Settings.load(tmp_path / "settings.toml")
