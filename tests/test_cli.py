import pytest

from assaymill.cli import main
from tests.shop import customer, order, product
from tests.support import deliver_csv


def test_end_to_end_from_csv_to_report(spark, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    warehouse = str(tmp_path / "shop")
    report_path = str(tmp_path / "report")

    def run_cli(command, *options):
        exit_code = main([command, warehouse, *options], spark)
        return exit_code, capsys.readouterr().out

    deliver_csv(inbox, "raw_customers", 1, [customer(1, "1")[:-1]])
    deliver_csv(inbox, "raw_products", 1, [product(1, "1")[:-1]])
    deliver_csv(inbox, "raw_orders", 1, [order(1, "1", "2024-01-05")[:-1]])
    assert run_cli("land", str(inbox), "--set", "run_time=2024-02-01") == (
        0,
        "landed loads: 1\n",
    )

    exit_code, stdout = run_cli("load", "--gated")
    assert exit_code == 1
    assert (
        "error: silver_orders row_count" in stdout
        and "fct_order_items: skipped" in stdout
    )
    exit_code, stdout = run_cli("check")
    assert exit_code == 1 and stdout.splitlines()[1:] == [
        "  error: silver_orders row_count * (1)"
    ]
    assert run_cli("build", "--feeds", str(tmp_path / "nowhere"))[0] == 2

    assert run_cli("load", "--gated", "--set", "min_orders=1")[0] == 0
    assert run_cli("load") == (0, "all loads have finished already\n")
    assert run_cli("check", "--cross-table") == (0, "7 of 7 checks passed\n")

    assert run_cli("report", "star_sales_by_month", "--output", report_path)[0] == 0
    assert spark.read.parquet(report_path).first()[:4] == (2024, 1, "US", "Kitchen")

    deliver_csv(inbox, "raw_orders", 2, [order(2, "2", "2024-02-05")[:-1]])
    run_cli("land", str(inbox), "--set", "run_time=2024-03-01")
    stdout = "as of load 2\nbronze_orders: pass\n"
    assert run_cli("load", "--select", "bronze_orders", "--only") == (0, stdout)
    assert run_cli("report", "row_accounting", "--feeds", warehouse)[0] == 0
    assert run_cli("withdraw") == (0, "withdrawn: none\n")
    assert (
        run_cli("check", "--select", "silver", "--set", "keep_failures=*.row_count.*")[
            0
        ]
        == 1
    )
    assert (tmp_path / "shop/dq_failures/silver_orders__row_count___").exists()
    assert run_cli("publish", "--target", "trial", "--sandbox", "cli") == (0, "")
    assert spark.table("cli_bronze.bronze_orders").count() == 2


@pytest.mark.parametrize(
    "setting", ["colour=red", "min_orders=few", "partition_grain=hour"]
)
def test_rejects_invalid_setting_before_running(setting):
    with pytest.raises(SystemExit):
        main(["build", "nowhere", "--set", setting])
