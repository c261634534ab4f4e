"""DuckDB SQL for applying changes to the access mapping."""

GRANT_COLUMNS = "user_or_group, group_id, group_name, is_admin"


def latest_changes_sql(*kinds: str) -> str:
    return f"""
        FROM mapping_changes WHERE list_contains({list(kinds)}, change_kind)
        QUALIFY change_id = max(change_id) OVER (PARTITION BY user_or_group)"""


MAPPING_UPSERT = f"""
    WITH source AS (SELECT {GRANT_COLUMNS} FROM ({latest_changes_sql("upsert")}))
    FROM user_group_mapping ANTI JOIN source USING (user_or_group)
    UNION ALL
    SELECT source.* FROM source LEFT JOIN user_group_mapping USING (user_or_group)"""

MAPPING_REASSIGN = f"""
    WITH source AS (SELECT {GRANT_COLUMNS} FROM ({latest_changes_sql("reassign")}))
    FROM user_group_mapping ANTI JOIN source USING (user_or_group)
    UNION ALL
    FROM source"""
