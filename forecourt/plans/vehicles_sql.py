"""Book prices and attribute imputation and clamping in DuckDB SQL."""

from forecourt.plans.listings_sql import (
    CLEAN_LISTINGS,
    RAW_LISTINGS,
    with_sale_date,
    cast_integer_columns,
)

# Residual value as a percentage of the original price, by vehicle age.
_RESIDUAL_VALUE_PCT = "CASE WHEN age <= 0 THEN 100 WHEN age >= 10 THEN 20 ELSE [80, 70, 60, 52, 45, 38, 32, 27, 23][age] END"

DEPRECIATED_PRICE = f"""
    SELECT listing_id, model_id, age, {_RESIDUAL_VALUE_PCT} / 100 AS depreciation,
           ((price_min + price_max) * {_RESIDUAL_VALUE_PCT} + 100) // 200 AS book_price, price, price - book_price AS price_gap
    FROM ({CLEAN_LISTINGS}) JOIN dim_model USING (model_id)"""

BOUNDED_ATTRIBUTES = f"""
    SELECT listing_id, model_id, repaired_year::INTEGER AS year_immat, age::INTEGER AS age,
           CASE WHEN etat = 'Neuf' THEN 0 WHEN km >= 0 THEN greatest(km, 1000)
                ELSE greatest(16000 * age, 1000) END::INTEGER AS km,
           list_median([1, coalesce(nb_photos, 13 + 5 * {_RESIDUAL_VALUE_PCT} // 100), 25])::INTEGER AS nb_photos
    FROM (SELECT *, least(year_max, greatest(year_min, coalesce(year_immat, year_max - 2))) AS repaired_year,
                 year(sale_date) - repaired_year AS age
          FROM ({with_sale_date(cast_integer_columns(RAW_LISTINGS))}) JOIN dim_model USING (model_id)
          WHERE sale_date IS NOT NULL)"""
