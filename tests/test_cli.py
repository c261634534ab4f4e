"""End-to-end CLI tests covering warehouse setup and daily operations."""

import pytest

from forecourt.cli import main
from forecourt.plans.marts_sql import KEYS
from forecourt.sources.folders import Folder
from forecourt.sources.landing import LandingFolder
from forecourt.warehouse import Warehouse
from tests.support import write_landing_files, collect_sorted


def test_setup_and_daily_commands_end_to_end(spark, data_dir, tmp_path, capsys):
    def run_cli(*args):
        main([*args, "--warehouse", str(tmp_path), "--schema", "first_days"])
        return capsys.readouterr().out

    input_args = ("--input", data_dir)
    report = run_cli(
        "setup", *input_args, "--admin", "boss", "--calendar-end", "2026-12-31"
    )
    assert all(f"{mart}_synced" in report for mart in KEYS)
    assert spark.table("first_days.listings_detail").filter("year = 2026").count() > 0
    assert (
        0
        < spark.table("first_days.silver_listings").count()
        < spark.table("first_days.bronze_listings").count()
    )

    assert run_cli("export-next-day", *input_args) == "Exported 2026-01-19\n"
    assert run_cli("update") == "Read 0 lines and added 0 clean listings\n"
    assert run_cli("totals") == report
    assert "valid_photos" in run_cli("rule-counts")

    view_count_sql = "SELECT concat('seen=', count(*)) FROM v_listings_detail"
    total_rows = Warehouse(spark, tmp_path).read("listings_detail").count()
    assert f"seen={total_rows}|" in run_cli("sql", view_count_sql, "--caller", "boss")
    assert "seen=0|" in run_cli("sql", view_count_sql, "--caller", "nobody")
    assert "Jumeaux" in run_cli("ask", "Top 10 concessions par CA", "--caller", "boss")
    row_filter_sql = "SELECT concat('seen=', count(*)) FROM first_days.listings_detail WHERE may_see(group_id)"
    assert f"seen={total_rows}|" in run_cli("sql", row_filter_sql, "--caller", "boss")
    assert "total_visible" in run_cli(
        "page", "--role", "any", "--mart", "model_performance", "--columns", "brand"
    )
    assert "cost_daily_trend" in run_cli(
        "cost-report", *input_args, "--as-of", "2026-02-05"
    )
    assert "hourly_cost" in run_cli("monitor", *input_args)
    assert "audit_prices" in run_cli("audit")
    for month in spark.table("first_days.audit_revenue").collect():
        assert (
            month.revenue_models
            == month.revenue_silver
            == month.revenue_detail + month.revenue_no_dealer
        )
        assert month.revenue_kpis == month.revenue_scorecard == month.revenue_detail
    with pytest.raises(SystemExit, match="sauf"):
        run_cli("ask", "CA sauf occasion", "--caller", "boss")

    landing = LandingFolder(Folder(spark, tmp_path / "delivery"))
    write_landing_files(
        landing, {"sales/sale_date=2025-10-04/a.csv": "listing_id,price,km\nNEW,7,0"}
    )
    assert (
        run_cli("replace-days", "--delivery", landing.folder.path)
        == "Replaced or added 1 days\n"
    )
    assert collect_sorted(
        spark.table("first_days.silver_listings")
        .filter("sale_date = '2025-10-04'")
        .select("price")
    ) == [(7,)]
    assert "Clean, dated listings" in run_cli("tables")

    run_cli("export-history", *input_args)
    assert (
        spark.table("first_days.dim_date")
        .selectExpr("string(max(date_key))")
        .first()[0]
        == "2026-12-31"
    )
    assert "user_group_mapping/data-" in run_cli("superseded")


def test_setup_requires_admin_argument(tmp_path):
    with pytest.raises(SystemExit):
        main(["setup", "--warehouse", str(tmp_path), "--input", str(tmp_path)])
