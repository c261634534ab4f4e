"""DuckDB SQL for the listing table after merging corrections."""

from forecourt.plans.deliveries_sql import LANDED_LINES
from forecourt.plans.listings_sql import DEDUPE_LISTINGS, clean

LISTING_CORRECTIONS_MERGE = f"""
    SELECT listing_id, sale_date, concession_id, model_id, km, price,
           CASE WHEN file_path IS NULL THEN 'kept'
                WHEN bool_or(file_path IS NULL) OVER (PARTITION BY listing_id) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM ({clean(DEDUPE_LISTINGS)} UNION ALL BY NAME {clean(LANDED_LINES)})
    QUALIFY row_number() OVER (PARTITION BY listing_id
                               ORDER BY arrived_at DESC NULLS LAST, file_path DESC, line_no DESC) = 1"""
