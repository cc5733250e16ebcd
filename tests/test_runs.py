"""End-to-end pipeline tests using the library API and the CLI."""

from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException

from feiralake.cli import main
from feiralake.entities import ENTITIES, LOADED_AT, ORDERS
from feiralake.plans import queries, sql
from feiralake.plans.derived import DERIVED_TABLES, build_tables
from feiralake.plans.predictions import MODELS
from feiralake.plans.run import control_totals, run_warehouse
from feiralake.session import map_concurrently
from feiralake.sources.snapshot import create_snapshot_warehouse
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.snapshots import SMALL_SHOP, load_day, make_rows, write_input_folder

SHOP_TOTALS = [
    ("bronze", "customers", 2, None),
    ("bronze", "orders", 8, None),
    ("bronze", "orders_items", 7, D("206.00")),
    ("bronze", "payments", 5, D("207.25")),
    ("bronze", "products", 2, None),
    ("bronze", "reviews", 6, None),
    ("bronze", "sellers", 2, None),
    ("silver", "orders_consolidated", 6, D("329.00")),
    ("silver", "payments_summary", 4, D("207.25")),
    ("gold", "customer_summary", 2, D("352.25")),
    ("gold", "product_summary", 2, D("352.25")),
    ("gold", "seller_summary", 2, D("682.25")),
]


@pytest.fixture
def inbox(tmp_path):
    return write_input_folder(tmp_path / "inbox", SMALL_SHOP)


@pytest.fixture
def exports(tmp_path):
    return tmp_path / "exports"


def read_exported_categories(export_dir):
    (csv_file,) = (export_dir / "gold_product_summary_export.csv").glob("*.csv")
    header, *rows = csv_file.read_text().splitlines()
    assert header == (
        "product_category_name,total_units_sold,total_revenue,total_orders,avg_freight_value"
    )
    return sorted(rows)


def test_second_run_appends_bronze_and_overwrites_downstream(
    any_warehouse, inbox, exports, tmp_path
):
    run_warehouse(any_warehouse, inbox, str(exports), load_time=load_day(0))
    assert_rows_equal(control_totals(any_warehouse), SHOP_TOTALS)
    assert read_exported_categories(exports) == [
        ",2,110.00,1,5.00",
        "toys,3,242.25,2,7.42",
    ]

    cancellation = {
        ORDERS: make_rows("order_id customer_id order_status", ("o1", "c1", "canceled"))
    }
    second_input_dir = write_input_folder(tmp_path / "later", cancellation)
    run_warehouse(any_warehouse, second_input_dir, str(exports), load_time=load_day(1))
    assert any_warehouse.bronze.orders.count() == 9
    assert read_exported_categories(exports) == ["toys,1,22.25,1,2.25"]
    assert (
        not replace(any_warehouse, env="dev").table("gold", "product_summary").exists()
    )


def test_resumed_run_matches_uninterrupted_run(warehouse, inbox, exports, interrupted):
    def run_pipeline(stop_after=None):
        run_id = "nightly/2024-01-01T03:00:00+00:00"
        run_warehouse(
            warehouse, inbox, str(exports), run_id=run_id, stop_after=stop_after
        )

    run_pipeline("bronze.orders")
    assert not warehouse.table("bronze", "payments").exists()
    for last_stage in (
        "bronze.sellers",
        "silver.payments_summary",
        "gold.seller_summary",
    ):
        with interrupted():
            run_pipeline()
        run_pipeline(last_stage)
    run_pipeline()
    files_before = sorted(exports.parent.rglob("*"))
    run_pipeline()
    assert sorted(exports.parent.rglob("*")) == files_before
    assert_rows_equal(control_totals(warehouse), SHOP_TOTALS)
    assert (
        warehouse.bronze.orders.first()[LOADED_AT]
        == warehouse.bronze.items.first()[LOADED_AT]
    )


def test_stage_failure_aborts_run(warehouse, tmp_path, exports):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_warehouse(warehouse, str(tmp_path / "missing"), str(exports))
    assert not exports.exists()
    with pytest.raises(ValueError, match="no stage"):
        run_warehouse(warehouse, None, str(exports), stop_after="bronze.orders")


def test_run_with_empty_input_reports_no_customers(spark, empty):
    assert_matches_sql(
        queries.warehouse_full_run(spark, empty), sql.FIRST_RUN_REPORT, empty
    )


def test_all_derived_tables_build_from_stored_tables(spark, awkward):
    warehouse = create_snapshot_warehouse(spark, awkward)
    upstream_count = DERIVED_TABLES.index("gold.seller_summary") + 1
    build_tables(warehouse, DERIVED_TABLES[:upstream_count])
    map_concurrently(
        spark,
        lambda table: build_tables(warehouse, [table]),
        DERIVED_TABLES[upstream_count:],
    )
    assert not [
        table for table in DERIVED_TABLES if warehouse.read(*table.split(".")).isEmpty()
    ]


@pytest.fixture
def command(warehouse, capsys):
    def run_cli(*args):
        main(["--root", warehouse.root, *args])
        return capsys.readouterr().out

    return run_cli


def test_cli_runs_archive_merge_and_model_commands(command, warehouse, awkward):
    archive_path = f"{awkward}/landing_records.parquet"
    assert "orders_empty.csv" in command("audit", archive_path)
    assert "too_few_fields" in command(
        "load-strict", archive_path, "--load-id", "first"
    )
    for entity in ("orders", "payments", "customers"):
        command("merge", entity, "first")
    with pytest.raises(LookupError):
        command("merge", "payments", "mistyped")
    command(
        "build",
        "silver.order_lines",
        "silver.orders_consolidated",
        "silver.payments_summary",
    )
    assert "insert" in command("merge-sellers", "monday")
    command("forecast", "2024-11-04")
    for model in MODELS:
        command("train", model)
        command("score", model)
    expected_tables = {
        "silver": ["current_orders", "payments_summary", "customer_address_history"],
        "quality": ["file_audit"],
        "gold": ["demand_forecast", *[f"{model}_predictions" for model in MODELS]],
    }
    for layer, tables in expected_tables.items():
        assert not [table for table in tables if warehouse.read(layer, table).isEmpty()]


def test_cli_run_accepts_per_entity_paths(command, warehouse, inbox, exports):
    run_args = ["run", "--exports", str(exports)]
    for name in ENTITIES.keys() - {"sellers"}:
        run_args += ["--path", name, f"{inbox}/{name}"]
    with pytest.raises(ValueError, match="sellers"):
        command(*run_args)
    command(*run_args, "--undelivered", "sellers")
    bronze_totals_df = control_totals(warehouse).where("layer = 'bronze'")
    assert_rows_equal(
        bronze_totals_df, [*SHOP_TOTALS[:6], ("bronze", "sellers", 0, None)]
    )


def test_cli_runs_pipeline_and_maintenance_commands(command, inbox, exports):
    assert "352.25" in command("run", "--input", inbox, "--exports", str(exports))
    assert "352.25" in command("run", "--exports", str(exports))
    assert "incremental" in command("load", "reviews", f"{inbox}/reviews")
    assert "files_after" in command("compact", "reviews")
    command("refresh")
    assert "724.50" in command("backfill", "2024-01")
    command("build", "gold.customer_summary")
    assert "704.50" in command("report")
    command("export", "--exports", str(exports), "--many-files")
    command("watch", "payments", f"{inbox}/payments")
    command("stream", "payments")
    assert "330.00" in command(
        "preview", "silver", "running_payments_summary", "--rows", "1"
    )
    assert "v00000001" in command("superseded", "bronze", "reviews")
    command("stream", "payment-match", "--days-per-batch", "7")
    command("settle")
    assert "o1" in command("preview", "silver", "order_payment_matches")
    command("sample", "--hash-prefix", "")
    assert "toys" in command("--env", "dev", "preview", "bronze", "products")
    command("star")
    assert "seller_key" in command("preview", "gold", "fact_sales")
    assert command("erase", "2999-01-01", "--exports", str(exports)) == ""
    command(
        "withdraw", "2000-01-01", "2999-01-01", "payments", "--exports", str(exports)
    )
    assert read_exported_categories(exports) == []
