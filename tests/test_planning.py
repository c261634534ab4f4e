"""Test the randomized parts of planning and imputation, which have bounds rather than exact expected values."""

import math
from collections import Counter
from datetime import date

from forecourt.operators.keyed import number_duplicates
from forecourt.plans import planning, vehicles
from forecourt.plans.listings import read_clean_listings
from forecourt.sources.tables import literal_table, read_table
from tests.support import (
    make_arrow_table,
    make_clean_listings_df,
    make_dealer,
    append_input_file,
    make_input_df,
    make_listing,
    collect_sorted,
)


def assert_proportions(values, percentages):
    counts = Counter(values)
    assert counts.keys() == percentages.keys()
    for value, percentage in percentages.items():
        expected = counts.total() * percentage / 100
        assert abs(counts[value] - expected) <= 4 * math.sqrt(expected)


def test_missing_categories_are_imputed_by_age_and_segment(spark):
    excellent = "Occasion - Excellent"
    good = "Occasion - Bon"
    fair = "Occasion - Correct"
    shares_by_year = {
        None: {None: 100},
        **dict.fromkeys(["2026", "2025"], {"Neuf": 100}),
        **dict.fromkeys(["2024", "2023"], {excellent: 70, good: 30}),
        **dict.fromkeys(["2022", "2020"], {excellent: 40, good: 40, fair: 20}),
        "2019": {good: 20, fair: 80},
    }
    records = [
        make_listing(
            listing_id=f"L{i}", year_immat=year, segment=segment, etat=None, energy=None
        )
        for year in shares_by_year
        for segment in ("B-EV", "B-ev", None)
        for i in range(500)
    ]
    imputed = vehicles.impute_categories(
        make_clean_listings_df(spark, records)
    ).collect()
    for year, shares in shares_by_year.items():
        assert_proportions(
            [
                row.etat_filled
                for row in imputed
                if row.year_immat == (year and int(year))
            ],
            shares,
        )
    assert_proportions(
        [row.energy_filled for row in imputed if row.segment == "B-EV"],
        {"Électrique": 100},
    )
    non_ev_shares = {
        "Essence": 35,
        "Diesel": 25,
        "Hybride": 25,
        "GPL": 5,
        "Essence + GPL": 10,
    }
    assert_proportions(
        [row.energy_filled for row in imputed if row.segment != "B-EV"], non_ev_shares
    )


def test_duplicates_are_imputed_independently_regardless_of_partitioning(
    spark, tmp_path
):
    def impute_duplicates(num_files):
        for _ in range(num_files):
            duplicates = [make_listing(etat=None, energy=None)] * (10_000 // num_files)
            append_input_file(
                tmp_path / str(num_files),
                "car_listings",
                make_arrow_table("car_listings", duplicates),
            )
        result_df = vehicles.weighted_category(spark, str(tmp_path / str(num_files)))
        return collect_sorted(result_df.select("etat_filled", "energy_filled"))

    imputed = impute_duplicates(1)
    conditions, energies = zip(*imputed)
    assert_proportions(
        conditions,
        {"Occasion - Excellent": 40, "Occasion - Bon": 40, "Occasion - Correct": 20},
    )
    assert_proportions(
        energies,
        {"Essence": 35, "Diesel": 25, "Hybride": 25, "GPL": 5, "Essence + GPL": 10},
    )
    assert len(imputed) == 10_000 and impute_duplicates(5) == imputed


def test_duplicates_are_numbered_across_chunks(spark):
    duplicates_df = literal_table(spark, [("a",)] * 7 + [(None,)] * 3, "name string")
    numbered = collect_sorted(number_duplicates(duplicates_df, "copy", chunk=3))
    assert numbered == [(None, n) for n in (1, 2, 3)] + [("a", n) for n in range(1, 8)]


def test_volume_spine_reports_totals(spark, data_dir):
    messages = []
    plan_df = planning.volume_spine(spark, data_dir, messages.append)
    assert messages == [
        "The plan covers {} dealer-days and {} listings".format(
            *planning.plan_totals(plan_df)
        )
    ]


def test_imputation_preserves_existing_categories(spark, data_dir):
    imputed = vehicles.weighted_category(spark, data_dir).collect()
    assert len(imputed) == read_clean_listings(spark, data_dir).count()
    assert all(
        row.etat in (None, row.etat_filled) and row.energy in (None, row.energy_filled)
        for row in imputed
    )


def test_seeded_values_span_expected_ranges(spark):
    missing_values_df = spark.range(3000).selectExpr(
        "string(id) AS listing_id",
        "DATE '2025-10-04' AS sale_date",
        *[
            "2010 AS year_min",
            "2024 AS year_max",
            "10000 AS price_min",
            "20000 AS price_max",
            "string(NULL) AS etat",
        ],
        *[f"int(NULL) AS {name}" for name in ("year_immat", "km", "nb_photos")],
    )
    imputed = vehicles.with_book_price(
        vehicles.impute_and_clamp_numbers(missing_values_df, seed="s"), seed="s"
    ).collect()
    assert {row.year_immat for row in imputed} == set(range(2016, 2025))
    assert {row.nb_photos for row in imputed} == set(range(9, 22))
    yearly_km = [row.km / row.age for row in imputed]
    undepreciated_prices = [row.book_price / row.depreciation for row in imputed]
    assert 12000 <= min(yearly_km) < 12100 and 19900 < max(yearly_km) < 20000
    assert (
        8990 <= min(undepreciated_prices) < 9500
        and 21500 < max(undepreciated_prices) <= 22010
    )


def test_seeded_plan_varies_within_20_percent_and_is_deterministic(spark):
    dealers_df = make_input_df(
        spark, "dim_concession", [make_dealer(f"CON-{i}", "GRP-01") for i in range(300)]
    )
    tuesday = date(2025, 10, 7)
    plan_df = planning.plan_volume(dealers_df, tuesday, tuesday, seed="s")
    assert {row.nb_sales for row in plan_df.collect()} == {6, 7, 8, 9, 10}
    assert collect_sorted(plan_df) == collect_sorted(
        planning.plan_volume(dealers_df.repartition(5), tuesday, tuesday, seed="s")
    )
    assert planning.plan_totals(planning.plan_volume(dealers_df, tuesday, tuesday)) == (
        300,
        2400,
    )


def test_slot_ids_stay_unique_beyond_four_digits(spark):
    plan_rows = [(date(2025, 11, 4), "CON-012", "GRP-01", 12000)]
    plan_df = literal_table(
        spark,
        plan_rows,
        "sale_date date, concession_id string, group_id string, nb_sales int",
    )
    ids = {row.listing_id for row in planning.build_listing_slots(plan_df).collect()}
    assert ids == {f"CON-012-20251104-{serial:04d}" for serial in range(1, 12001)}


def test_each_listing_id_is_assigned_one_valid_model(spark, data_dir, duck):
    assignments = collect_sorted(planning.hash_assign(spark, data_dir))
    ids = duck.sql(
        "SELECT DISTINCT listing_id FROM car_listings WHERE listing_id IS NOT NULL ORDER BY 1"
    ).fetchall()
    assert [row[:1] for row in assignments] == ids
    models = duck.sql(
        "SELECT model_id, brand, model, version FROM dim_model"
    ).fetchall()
    assert {row[1:] for row in assignments} == set(models)


def test_each_dealer_is_assigned_a_covering_group_when_available(spark, data_dir):
    groups = read_table(spark, data_dir, "dim_concession_group").collect()
    assignments = planning.assign_by_coverage(spark, data_dir).collect()
    assert len(assignments) == read_table(spark, data_dir, "dim_concession").count()
    for row in assignments:
        covering_groups = [group for group in groups if row.region in group.regions]
        assert (row.covered, row.nb_candidates) == (
            bool(covering_groups),
            len(covering_groups or groups),
        )
        assert (row.group_id, row.group_name) in [
            group[:2] for group in covering_groups or groups
        ]
