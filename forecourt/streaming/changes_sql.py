"""DuckDB SQL queries for the deduplicated listings and the current grants."""

from forecourt.plans.listings_sql import COLUMNS
from forecourt.security.mapping_sql import GRANT_COLUMNS, latest_changes_sql

STREAM_DEDUPE_LISTINGS = f"SELECT DISTINCT {COLUMNS} FROM car_listings"

STREAM_MAPPING_CHANGES = f"""
    WITH changes AS ({latest_changes_sql("upsert", "reassign", "revoke")})
    FROM user_group_mapping ANTI JOIN changes USING (user_or_group)
    UNION
    SELECT {GRANT_COLUMNS} FROM changes WHERE change_kind <> 'revoke'"""
