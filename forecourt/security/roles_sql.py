"""DuckDB SQL for the rows visible to service roles."""

from forecourt.plans.marts_sql import snapshot_queries

ROLE_SCOPED_VIEW = f"""
    SELECT sp_role, snapshot.*
    FROM sp_group_mapping JOIN ({snapshot_queries()["group_scorecard"]}) AS snapshot USING (group_id)"""

SCOPED_PAGE = f"""
    SELECT sp_role, row_number() OVER (PARTITION BY sp_role ORDER BY listing_id) AS row_no,
           listing_id, brand, model, price, etat, concession_name, group_id,
           count(*) OVER (PARTITION BY sp_role) AS total_visible
    FROM sp_group_mapping JOIN ({snapshot_queries()["listings_detail"]}) USING (group_id)
    QUALIFY row_no <= 5 OR row_no BETWEEN 101 AND 105"""
