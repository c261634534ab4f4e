"""Jobs are idempotent: a rerun replaces the previous output without creating duplicates."""

from datetime import date

from forecourt.jobs.corrections import current_listings, merge_corrections
from forecourt.jobs.cost_reports import write_cost_reports
from forecourt.plans.cost import CostScope
from forecourt.warehouse import Warehouse
from tests.support import make_input_df, make_listing, collect_sorted


def test_cost_reports_are_overwritten_by_date(spark, data_dir):
    warehouse = Warehouse.scratch(spark)
    first_summary = collect_sorted(write_cost_reports(warehouse, data_dir, CostScope()))
    no_usage_summary = collect_sorted(
        write_cost_reports(warehouse, data_dir, CostScope(date(2030, 1, 1)))
    )
    assert {row[1:] for row in no_usage_summary} == {(0, 0, 0)}
    assert [warehouse.read(name).count() for name, *_ in first_summary] == [
        num_rows for _, num_rows, *_ in first_summary
    ]
    assert (
        collect_sorted(write_cost_reports(warehouse, data_dir, CostScope()))
        == first_summary
    )


def test_merge_rewrites_only_affected_months_and_is_idempotent(spark, folder):
    history = [
        make_listing(listing_id="A", sale_date="2025-10-04"),
        make_listing(listing_id="B", sale_date="2025-11-04"),
    ]
    table = current_listings(folder, make_input_df(spark, "car_listings", history))
    version_before = table.current()
    content = "listing_id,price,km\nA,1,0\nA,2,0\nB,0,0\nC,3,0"
    files_df = make_input_df(
        spark,
        "landing_files",
        [{"file_path": "sales/sale_date=2026-01-02/a.csv", "content": content}],
    )

    assert collect_sorted(merge_corrections(table, files_df)) == [
        ("A", "updated"),
        ("C", "inserted"),
    ]
    merged_df = table.read()
    actual_df = merged_df.select("listing_id", "price", "brand")
    assert collect_sorted(actual_df) == [
        ("A", 2, None),
        ("B", 10000, "Veltrane"),
        ("C", 3, None),
    ]
    assert table.current().changed_since(version_before.periods) == [
        "2025-10",
        "2026-01",
    ]

    merge_corrections(table, files_df)
    assert collect_sorted(table.read()) == collect_sorted(merged_df)
