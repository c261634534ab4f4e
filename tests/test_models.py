"""Test the models against simple baselines on holdout listings, and with little or no training data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.domain import CONDITIONS, HISTORY_END, HISTORY_START
from forecourt.models import condition, peers, pricing, volume
from forecourt.plans.listings import read_clean_listings
from forecourt.plans.listings_sql import CLEAN_LISTINGS
from forecourt.plans.planning_sql import DEALER_DAYS
from forecourt.sources.tables import literal_table, read_table
from tests.support import (
    assert_matches_sql,
    make_clean_listings_df,
    make_input_df,
    make_listing,
    open_duckdb,
    collect_sorted,
)

TRAINING_LISTINGS_SQL = f"FROM ({CLEAN_LISTINGS}) WHERE sale_date <= '2025-12-31'"
TRAINING_DAYS_SQL = f"""
    SELECT concession_id, size, sale_date, count(listing_id) AS listed
    FROM ({DEALER_DAYS}) LEFT JOIN ({CLEAN_LISTINGS}) USING (concession_id, sale_date)
    WHERE isodow(sale_date) < 7 GROUP BY ALL"""


@pytest.fixture(params=["odd rows and a flood of copies", "sf0.01"])
def tables(request, data_dir, samples):
    return str(samples / request.param) if request.param.startswith("sf") else data_dir


def test_price_model_beats_median_baseline(spark, tables):
    duck = open_duckdb(tables)
    medians = dict(
        duck.sql(
            f"SELECT model_id, median(price) {TRAINING_LISTINGS_SQL} GROUP BY 1"
        ).fetchall()
    )
    [(overall_median,)] = duck.sql(
        f"SELECT median(price) {TRAINING_LISTINGS_SQL}"
    ).fetchall()
    scored = pricing.price_model(spark, tables).toArrow()
    holdout_sql = f"SELECT listing_id, sale_date, model_id, price FROM ({CLEAN_LISTINGS}) WHERE sale_date > '2025-12-31'"
    assert_matches_sql(scored.drop_columns("predicted_price"), duck, holdout_sql)

    price = scored["price"].to_numpy()
    predicted = scored["predicted_price"].to_numpy()
    baseline = np.array(
        [
            medians.get(model_id, overall_median)
            for model_id in scored["model_id"].to_pylist()
        ]
    )
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    assert np.median(abs(predicted - price) / price) <= 0.6 * np.median(
        abs(baseline - price) / price
    )


def test_condition_model_beats_majority_class_baseline(spark, tables):
    duck = open_duckdb(tables)
    is_valid = f"etat IN {CONDITIONS}"
    [(majority_class,)] = duck.sql(
        f"SELECT mode(etat) {TRAINING_LISTINGS_SQL} AND {is_valid}"
    ).fetchall()
    scored = condition.condition_model(spark, tables).toArrow()
    scoring_sql = f"FROM ({CLEAN_LISTINGS}) WHERE sale_date > '2025-12-31' OR ({is_valid}) IS NOT TRUE"
    assert_matches_sql(
        scored.drop_columns("predicted_etat"),
        duck,
        f"SELECT listing_id, sale_date, etat {scoring_sql}",
    )

    labelled = scored.to_pandas().query(f"etat in {list(CONDITIONS)}")
    assert set(scored["predicted_etat"].to_pylist()) <= set(CONDITIONS)
    assert (labelled.etat != labelled.predicted_etat).sum() <= 0.5 * (
        labelled.etat != majority_class
    ).sum()


@pytest.mark.parametrize("nb_examples", [0, 1, 500])
def test_models_score_every_vehicle_without_target_leakage(
    spark, data_dir, nb_examples
):
    training_df = read_clean_listings(spark, data_dir).limit(nb_examples)
    edge_cases = [
        {},
        {"model_id": None},
        {"model_id": "new", "energy": "?"},
        {"year_immat": None, "km": "2147483647"},
    ]
    vehicles_df = make_clean_listings_df(
        spark, [make_listing(**overrides) for overrides in edge_cases]
    )

    price_model = pricing.PriceModel.fit(training_df)
    condition_model = condition.ConditionModel.fit(training_df)
    predicted_prices = collect_sorted(
        price_model.predict(vehicles_df).select("predicted_price")
    )
    assert len(predicted_prices) == 4 and all(
        0 < price < 1e6 for (price,) in predicted_prices
    )
    assert (
        collect_sorted(
            price_model.predict(vehicles_df.withColumn("price", F.lit(1))).select(
                "predicted_price"
            )
        )
        == predicted_prices
    )
    predicted_conditions = collect_sorted(
        condition_model.predict(vehicles_df).select("predicted_etat")
    )
    assert len(predicted_conditions) == 4 and all(
        etat in CONDITIONS for (etat,) in predicted_conditions
    )
    assert (
        collect_sorted(
            condition_model.predict(
                vehicles_df.withColumn("etat", F.lit("Neuf"))
            ).select("predicted_etat")
        )
        == predicted_conditions
    )


def test_depreciation_pools_increasing_medians_by_weight(spark):
    prices = {"2025": [100], "2024": [60, 60, 60], "2023": [80], "2000": [10]}
    records = [
        make_listing(year_immat=year, price=str(price))
        for year in prices
        for price in prices[year]
    ]
    models_df = make_input_df(
        spark,
        "dim_model",
        [{"model_id": "MOD-001", "segment": "B", "price_min": 50, "price_max": 150}],
    )
    curve = collect_sorted(
        pricing.fit_depreciation(
            make_clean_listings_df(spark, records), models_df
        ).select("age", "depreciation")
    )
    assert curve == [
        (0, 1.0),
        (1, pytest.approx(0.65)),
        (2, pytest.approx(0.65)),
        (10, 0.1),
    ]


def test_fitted_volumes_are_multiplicative_and_match_marginal_totals(spark, tables):
    fitted = volume.volume_factor_fit(spark, tables).toArrow()
    cells_sql = f"""SELECT size, month(sale_date)::INTEGER AS month, isodow(sale_date)::INTEGER AS day_of_week,
                       count(*) AS nb_dealer_days, sum(listed)::BIGINT AS nb_listings
                FROM ({TRAINING_DAYS_SQL}) GROUP BY ALL"""
    assert_matches_sql(
        fitted.drop_columns("fitted_per_day"), open_duckdb(tables), cells_sql
    )

    fitted_pdf = fitted.to_pandas().eval("expected = fitted_per_day * nb_dealer_days")
    for factor in (factors := {"size", "month", "day_of_week"}):
        marginals = fitted_pdf.groupby(factor)[["expected", "nb_listings"]].sum()
        np.testing.assert_allclose(
            marginals.expected, marginals.nb_listings, rtol=1e-10
        )
        rate_matrix = fitted_pdf.pivot(
            index=factor, columns=list(factors - {factor}), values="fitted_per_day"
        )
        assert np.linalg.matrix_rank(rate_matrix, rtol=1e-10) == 1


def test_forecast_beats_dealer_mean_baseline(spark, tables):
    duck = open_duckdb(tables)
    means = dict(
        duck.sql(
            f"SELECT concession_id, mean(listed) FROM ({TRAINING_DAYS_SQL}) GROUP BY 1"
        ).fetchall()
    )
    counts = duck.sql(
        f"SELECT concession_id, sale_date, count(*) FROM ({CLEAN_LISTINGS}) GROUP BY ALL"
    ).fetchall()
    actual = {(concession_id, day): count for concession_id, day, count in counts}
    days = [date(2026, 1, day) for day in range(1, 18) if day not in (4, 11)]

    forecasts = collect_sorted(volume.dealer_volume_forecast(spark, tables))
    assert [row[:3] for row in forecasts] == [
        (c, day, actual.get((c, day), 0)) for c in sorted(means) for day in days
    ]
    assert all(0 <= forecast < np.inf for *_, forecast in forecasts)
    squared_error = sum((count - forecast) ** 2 for _, _, count, forecast in forecasts)
    assert squared_error <= 0.9 * sum(
        (count - means[concession_id]) ** 2 for concession_id, _, count, _ in forecasts
    )


def test_forecast_ignores_listings_after_training_period(spark, data_dir):
    listings_df = read_clean_listings(spark, data_dir)
    dealers_df = read_table(spark, data_dir, "dim_concession")

    def collect_forecasts(df):
        return collect_sorted(
            volume.forecast_volume(
                df, dealers_df, HISTORY_START, HISTORY_END, date(2026, 1, 9)
            ).drop("actual")
        )

    assert collect_forecasts(listings_df) == collect_forecasts(
        listings_df.where("sale_date < '2026-01-01'")
    )
    assert {forecast for *_, forecast in collect_forecasts(listings_df.limit(0))} == {0}


def test_peer_sets_have_low_within_cluster_variance(spark, tables):
    segments = peers.dealer_segments(spark, tables).toArrow()
    features_sql = f"""SELECT concession_id, count(*) FILTER (etat = 'Neuf') / count(*) AS neuf_share,
                          count(*) FILTER (energy = 'Électrique') / count(*) AS ev_share,
                          median(price::DOUBLE) AS median_price, median(km::DOUBLE) AS median_km
                   FROM ({CLEAN_LISTINGS}) SEMI JOIN dim_concession USING (concession_id) GROUP BY 1"""
    assert_matches_sql(
        segments.drop_columns("peer_set"), open_duckdb(tables), features_sql
    )

    points, labels = (
        segments.select(peers.FEATURES).to_pandas().to_numpy(),
        segments["peer_set"].to_numpy(),
    )
    points = points / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            ((points - points[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (
        distances[labels, range(len(labels))].sum()
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("nb_kinds", [0, 1, 4, 5])
def test_peer_set_count_matches_distinct_feature_vectors_up_to_four(spark, nb_kinds):
    prices = [1000.0 * i**3 for i in range(nb_kinds)] + [0.0] * 200 * bool(nb_kinds)
    schema = ", ".join(f"{name} double" for name in peers.FEATURES)
    rows = peers.with_peer_sets(
        literal_table(spark, [(0.1, 0.3, price, 5.0) for price in prices], schema)
    ).collect()
    assert len(rows) == len(prices) and {row.peer_set for row in rows} == set(
        range(min(nb_kinds, 4))
    )


def test_volume_fit_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr(volume, "_MAX_SCALING_STEPS", 1)
    with pytest.raises(ArithmeticError, match="converge"):
        volume.volume_factor_fit(spark, data_dir)
