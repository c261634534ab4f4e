"""The date dimension and daily trading weights in DuckDB SQL."""

from forecourt.plans.listings_sql import CLEAN_LISTINGS, RAW_LISTINGS, with_sale_date

SEASONALITY = "[1.3, 1, 1.2, 1, 1, 1.1, 1, 0.5, 1.25, 1, 1, 0.9][month(sale_date)]"
WEEKDAY_FACTOR = "[0.8, 1, 1, 1, 1.2, 1.8, 1][isodow(sale_date)]"


def days(first_day: str, last_day: str) -> str:
    return f"SELECT unnest(generate_series({first_day}, {last_day}, INTERVAL 1 DAY))::DATE AS date_key"


def _calendar_sql(first_day: str, last_day: str) -> str:
    return f"""
        SELECT date_key, isodow(date_key)::INTEGER AS day_of_week,
               ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][day_of_week] AS day_name,
               day_of_week > 5 AS is_weekend, week(date_key)::INTEGER AS week_iso, month(date_key)::INTEGER AS month,
               quarter(date_key)::INTEGER AS quarter, year(date_key)::INTEGER AS year
        FROM ({days(first_day, last_day)})"""


HISTORY_CALENDAR = _calendar_sql("DATE '2025-10-01'", "DATE '2025-12-31'")

DATE_DIMENSION = _calendar_sql(
    f"(SELECT least(min(sale_date), DATE '2025-10-01') FROM ({with_sale_date(RAW_LISTINGS)}))",
    f"(SELECT greatest(max(sale_date), DATE '2025-12-31') FROM ({with_sale_date(RAW_LISTINGS)}))",
)

CALENDAR_WEIGHTS = f"""
    SELECT sale_date, isodow(sale_date) < 7 AS is_open,
           {SEASONALITY}::DOUBLE AS seasonality, {WEEKDAY_FACTOR}::DOUBLE AS dow_mult, nb_listings,
           CASE WHEN is_open THEN nb_listings / seasonality / dow_mult END AS adjusted_listings
    FROM (SELECT sale_date, count(*) AS nb_listings FROM ({CLEAN_LISTINGS}) GROUP BY ALL)"""
