"""The command line runs a catch-up and writes a report."""

from __future__ import annotations

from silverline.__main__ import main
from silverline.config import new_workspace
from tests.conftest import data_dir


def test_catch_up_and_report(spark, capsys):
    folder = data_dir("odd")
    lake = new_workspace(spark, "cli-lake")
    assert main(["catch-up", "--bronze", folder, "--lake", lake, "--tables", "products",
                 "--database", "cli_probe"]) == 0
    assert '"products"' in capsys.readouterr().out
    out = new_workspace(spark, "cli-out")
    assert main(["report", "sales_reports.daily_sales_usd", "--bronze", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
