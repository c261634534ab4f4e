"""DuckDB reference SQL for the fitted depreciation curves."""

from forecourt.plans.listings_sql import CLEAN_LISTINGS

DEPRECIATION_CURVE_FIT = f"""
    WITH points AS (
        SELECT dim_model.segment, list_median([0, age, 10])::INTEGER AS age, count(*) AS nb_listings,
               median(price / ((price_min + price_max) / 2)) AS median_ratio
        FROM ({CLEAN_LISTINGS}) JOIN dim_model USING (model_id)
        WHERE age IS NOT NULL AND price_min + price_max > 0
        GROUP BY ALL),
    spans AS (
        SELECT segment, lo.age AS from_age, hi.age AS to_age,
               sum(inside.nb_listings * inside.median_ratio) / sum(inside.nb_listings) AS mean_ratio
        FROM points AS lo JOIN points AS hi USING (segment) JOIN points AS inside USING (segment)
        WHERE inside.age BETWEEN lo.age AND hi.age
        GROUP BY ALL)
    SELECT segment, age, nb_listings, median_ratio, max(least_mean) AS depreciation
    FROM (SELECT points.*, to_age, min(mean_ratio) AS least_mean
          FROM points JOIN spans USING (segment) WHERE age BETWEEN from_age AND to_age GROUP BY ALL)
    GROUP BY ALL"""
