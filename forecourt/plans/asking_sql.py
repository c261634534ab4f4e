"""The answer to the default French question in DuckDB SQL."""

from forecourt.plans.glossary_sql import SALES_LEAD_LISTINGS
from forecourt.plans.questions_sql import rounded_mean

NATURAL_LANGUAGE_QUESTION = f"""
    SELECT concession_name, concession_id, sum(price)::BIGINT AS ca_total, {rounded_mean("price")} AS prix_moyen
    FROM ({SALES_LEAD_LISTINGS})
    WHERE brand = 'Veltrane' AND etat <> 'Neuf'
    GROUP BY ALL ORDER BY ca_total DESC, 1, 2 LIMIT 5"""
