"""DuckDB SQL for the default glossary requests and the entity value index."""

from forecourt.plans.marts_sql import LISTINGS_DETAIL
from forecourt.plans.questions_sql import rounded_mean
from forecourt.security.grants_sql import visible_rows_sql

SALES_LEAD_LISTINGS = visible_rows_sql(
    LISTINGS_DETAIL, "SELECT 'lead@hq.example' AS caller"
)

NAMED_FILTERS = " UNION ALL ".join(
    f"""SELECT '{request}' AS request, listing_id, sale_date, concession_id, brand, model, energy, etat, price
        FROM ({LISTINGS_DETAIL}) WHERE {condition}"""
    for request, condition in (
        ("VN+EV", "etat = 'Neuf' AND energy = 'Électrique'"),
        ("occasions+Veltrane", "etat <> 'Neuf' AND brand = 'Veltrane'"),
        (
            "VO+électrique+Orsique",
            "etat <> 'Neuf' AND energy = 'Électrique' AND brand = 'Orsique'",
        ),
    )
)

NAMED_MEASURES = f"""
    SELECT region, energy, sum(price)::BIGINT AS ca_total, {rounded_mean("price")} AS prix_moyen
    FROM ({SALES_LEAD_LISTINGS}) WHERE etat <> 'Neuf' GROUP BY ALL"""

ENTITY_VALUE_INDEX = f"""
    SELECT *, arg_min(value_text, (-nb_listings, value_text)) OVER (PARTITION BY column_name, match_key) AS usual_value
    FROM (SELECT column_name, value_text, count(*) AS nb_listings,
                 trim(lower(strip_accents(value_text)), ' ') AS match_key
          FROM (UNPIVOT ({LISTINGS_DETAIL}) ON brand, concession_name, energy, etat, group_name, model, region, segment
                INTO NAME column_name VALUE value_text)
          GROUP BY ALL)"""
