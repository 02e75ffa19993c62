"""CLI tests against a lake loaded from API pages, flat files, a database and Parquet."""

import json

import pytest

from tests.awkward_data import write_rows
from tests.support import DEFAULT_ROWS, STOCK_HEADER, dataset, collect_sorted_rows
from tiermart.cli import main
from tiermart.sources.database import Database
from tiermart.storage.lake import Lake

CONNECTIONS = """
order_events = { type = "api_pages", path = "${INBOX}/pages/${LOAD_DATE}" }
inventory_snapshots = { type = "flat_files", path = "${INBOX}/stock" }
crm_customers = { type = "database", url = "${DATABASE_URL}", table = "customers" }
product_catalogue = { type = "parquet", path = "${INBOX}/product_catalogue" }
warehouse_sites = { type = "parquet", path = "${INBOX}/warehouse_sites" }
serving = { type = "database", url = "${DATABASE_URL}" }
"""
DATABASE_URL = "jdbc:derby:memory:command_line;create=true"


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def write_default_row(folder, name):
    folder.mkdir(parents=True)
    write_rows(folder / "part.parquet", name, [{**DEFAULT_ROWS[name], "record_id": 1}])


def run(folder, command, *options):
    return main([command, "--lake", str(folder / "lake"), *map(str, options)])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with the sources, `connections.toml` and the `lake` after one nightly load."""
    folder = tmp_path_factory.mktemp("command_line")
    order = {
        **DEFAULT_ROWS["order_events"],
        "event_id": 1,
        "order_updated_at": "2023-06-01T09:00Z",
    }
    write_text(
        folder / "pages/2024-01-01/1.json", json.dumps({"orders": [order]}, default=str)
    )
    write_text(folder / "pages/2024-01-01/2.json", "<html>")
    write_text(folder / "stock/w1.csv", f"{STOCK_HEADER}\nP1,W1,2023-12-31,8,5,0,4\n")
    Database(spark, DATABASE_URL).replace(
        "customers",
        dataset(spark, "crm_customers", {"updated_at": order["landed_at"]}).drop(
            "landed_at"
        ),
    )
    for name in ("product_catalogue", "warehouse_sites"):
        write_default_row(folder / name, name)
    write_text(folder / "connections.toml", CONNECTIONS)

    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("INBOX", str(folder))
        patch.setenv("DATABASE_URL", DATABASE_URL)
        options = [
            "--sources",
            folder / "connections.toml",
            "--load-date",
            "2024-01-01",
        ]
        assert run(folder, "nightly", *options, "--run-id", "night") == 0
        yield folder


def test_sql_command_queries_gold_tables(spark, folder, tmp_path):
    statement = """
        SELECT c.city, category, region, month_name, double(net_revenue), turnover_ratio
        FROM fact_sales JOIN dim_customer c USING (customer_sk) JOIN dim_product USING (product_sk)
        JOIN dim_warehouse USING (warehouse_sk) JOIN dim_date USING (date_key)
        JOIN kpi_inventory_turnover USING (category)"""
    assert (
        run(folder, "sql", "--statement", statement, "--output", tmp_path / "out") == 0
    )
    result = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(result) == [("A", "Toys", "North", "June", 12.7, 0.5)]


def test_publish_exports_gold_to_serving_database(spark, folder):
    connections = folder / "connections.toml"
    assert (
        run(folder, "publish", "--load-date", "2024-01-01", "--export", connections)
        == 0
    )
    sales = Database(spark, DATABASE_URL).read("fact_sales")
    assert dict(sales.dtypes)["net_revenue"] == "decimal(14,2)"
    assert collect_sorted_rows(sales, "order_id") == [("O1",)]


def test_ingestion_fails_for_new_source_without_connection(folder, capsys):
    assert (
        run(folder, "add-source", "--system", "returns", "--dataset", "return_cases")
        == 0
    )
    options = [
        "--sources",
        folder / "connections.toml",
        "--at",
        "2999-01-01",
        "--run-id",
        "later",
    ]
    assert run(folder, "ingest-due", *options) == 1
    assert run(folder, "watermarks") == 0
    stdout = capsys.readouterr().out
    assert "returns FAILED 0" in stdout and "inventory SUCCESS 1" in stdout
    assert "2023-06-01T09:00:00.000000Z" in stdout


def test_maintenance_appears_in_table_history(folder, capsys):
    table_args = ["--table", "silver/products"]
    assert run(folder, "compact", *table_args) == 0
    assert (
        run(folder, "recluster", *table_args, "--columns", "category", "product_id")
        == 0
    )
    assert run(folder, "expire", *table_args) == 0
    assert run(folder, "history", *table_args) == 0
    assert capsys.readouterr().out.count("OPTIMIZE") == 2


def test_user_errors_log_message_and_exit_nonzero(folder, caplog):
    assert run(folder, "history", "--table", "gold/nothing") == 1
    assert run(folder, "expire", "--table", "gold/fact_sales", "--retention", 1) == 1
    assert run(folder, "publish", "--load-date", "2042-01-01") == 1
    assert all(
        message in caplog.text
        for message in ("there is no table", "retention", "has no load")
    )


def test_files_are_backfilled_and_streamed(spark, tmp_path):
    partition_dir = tmp_path / "lake/landing/inventory/2023/06/01"
    write_default_row(partition_dir, "inventory_snapshots")
    source_args = ["--system", "inventory", "--dataset", "inventory_snapshots"]
    assert run(tmp_path, "backfill", *source_args) == 0
    assert (
        run(tmp_path, "stream", "--job", "bronze_inventory", "--inbox", partition_dir)
        == 0
    )
    assert Lake(spark, str(tmp_path / "lake")).bronze("inventory").read().count() == 2


def test_query_command_prints_named_query_result(spark, tiny_data, capsys):
    assert main(["query", "--name", "orders_quality_report", "--data", tiny_data]) == 0
    assert "missing_mandatory_field" in capsys.readouterr().out
