"""DuckDB SQL for the operator's visible row and group counts at each access verification step."""

from forecourt.plans.marts_sql import LISTINGS_DETAIL

ACCESS_SETUP_JOB = f"""
    WITH detail AS ({LISTINGS_DETAIL}),
    source AS (
        SELECT 'dir-' || lower(group_id) AS user_or_group, group_id FROM dim_concession_group
        UNION ALL SELECT unnest(['admin@hq.example', 'setup@hq.example']), NULL),
    others AS (
        FROM (SELECT user_or_group, group_id FROM user_group_mapping ANTI JOIN source USING (user_or_group)
              UNION ALL SELECT source.* FROM source LEFT JOIN user_group_mapping USING (user_or_group))
        WHERE user_or_group IS DISTINCT FROM 'setup@hq.example'),
    inherited AS (
        SELECT group_id FROM others JOIN directory_members ON directory_group = user_or_group
        WHERE member_name = 'setup@hq.example')
""" + " UNION ALL ".join(
    f"""SELECT {step_no} AS step_no, count(*) AS nb_visible, count(DISTINCT group_id) AS nb_groups,
               (SELECT count(*) FROM detail) AS nb_mart_rows, (SELECT count(*) + 1 FROM others) AS nb_mapping_rows
        FROM detail WHERE {direct_grant_predicate} OR group_id IN (FROM inherited)"""
    for step_no, direct_grant_predicate in enumerate(
        ("true", "group_id = 'GRP-01'", "group_id = 'GRP-02'", "true"), start=1
    )
)
