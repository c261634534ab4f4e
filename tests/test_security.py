"""Row-level security through DataFrames and SQL views. All names are fictional."""

import pytest

from forecourt.jobs import access, extracts, serving
from forecourt.jobs.exports import publish_dimensions
from forecourt.jobs.refresh import write_marts
from forecourt.plans.calendar import build_calendar
from forecourt.plans.dashboard import dashboard_refresh
from forecourt.plans.marts import DAILY_KPIS
from forecourt.security import grants, views
from forecourt.security.mapping import add_grants, create_grants_df, reassign_grants
from forecourt.security.roles import get_page_after, paginate_per_role
from forecourt.sources.tables import literal_table
from forecourt.warehouse import Warehouse
from tests.support import (
    make_clean_listings_df,
    make_dealer,
    make_input_df,
    make_grant,
    make_listing,
    member,
    collect_sorted,
)

GROUPS = [None, "GRP-01", "GRP-02", "GRP-03"]
MAPPING = [
    make_grant("admin", "GRP-01", is_admin=True),
    make_grant("admin", "GRP-02"),
    make_grant("dir-admins", is_admin=True),
    *[make_grant(f"dir-{group}", group) for group in GROUPS[1:]],
    *[make_grant("overlapping", "GRP-01")] * 2,
    make_grant("o'brien", "GRP-02", is_admin=None),
    make_grant("no group"),
    make_grant(None, "GRP-03", is_admin=True),
]
MEMBERS = [
    member("overlapping", "dir-GRP-01"),
    member("two groups", "dir-GRP-02"),
    member("two groups", "dir-GRP-03"),
    member("deputy", "dir-admins"),
    member("nested", "team"),
    member("team", "dir-GRP-01", "group"),
]
EXPECTED_VISIBLE_GROUPS = {
    "admin": GROUPS,
    "overlapping": ["GRP-01"],
    "o'brien": ["GRP-02"],
    "two groups": ["GRP-02", "GRP-03"],
    **dict.fromkeys(
        ["Admin", "deputy", "nested", "no group", "stranger", "' OR true --"], []
    ),
}


@pytest.fixture(scope="module")
def warehouse(spark):
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    tables = {
        "dim_concession": [make_dealer("CON-000", "GRP-01")],
        "dim_concession_group": [{"group_id": "GRP-02", "group_name": "Deux"}],
        "user_group_mapping": MAPPING,
        "directory_members": MEMBERS,
    }
    for name, records in tables.items():
        warehouse.table(name).replace(make_input_df(spark, name, records))
    warehouse.table("dim_date").replace(build_calendar(spark))
    write_marts(
        warehouse,
        make_clean_listings_df(
            spark,
            [make_listing(listing_id=str(group), group_id=group) for group in GROUPS],
        ),
    )
    return warehouse


def collect_group_ids(df):
    return [group_id for (group_id,) in collect_sorted(df.select("group_id"))]


@pytest.mark.parametrize("grants_in_filter", [1000, 1])
def test_each_caller_sees_granted_groups_without_duplicates(
    warehouse, monkeypatch, grants_in_filter
):
    monkeypatch.setattr(grants, "MAX_GRANTS_IN_FILTER", grants_in_filter)
    rules = access.load_access_rules(warehouse)
    detail_df = warehouse.read("listings_detail")
    visible_df = rules.visible_to_each(
        detail_df, [*EXPECTED_VISIBLE_GROUPS, "admin"]
    ).select("caller", "group_id")
    assert collect_sorted(visible_df) == [
        (caller, group)
        for caller in sorted(EXPECTED_VISIBLE_GROUPS)
        for group in EXPECTED_VISIBLE_GROUPS[caller]
    ]
    assert collect_sorted(rules.visible_to(detail_df, "stranger")) == []


def test_sql_function_matches_access_rules_and_never_returns_null(spark, warehouse):
    caller_views = views.CallerViews(warehouse).with_rule()
    detail_table = warehouse.sql_name("listings_detail")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW verdicts AS SELECT group_id, may_see(group_id) AS shown FROM {detail_table}"
    )
    for caller in ("admin", "two groups", "deputy", None):
        assert collect_sorted(caller_views.read("verdicts", caller)) == [
            (group, group in EXPECTED_VISIBLE_GROUPS.get(caller, []))
            for group in GROUPS
        ]


def test_catalog_function_secures_view_for_session_user(spark):
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    warehouse.table("user_group_mapping").replace(
        make_input_df(spark, "user_group_mapping", MAPPING)
    )
    warehouse.table("directory_members").replace(
        make_input_df(spark, "directory_members", MEMBERS)
    )
    views.create_access_function(warehouse)
    view_name = warehouse.sql_name("own")
    access_function = warehouse.sql_name("may_see")
    groups_sql = "VALUES 'GRP-01', 'GRP-02', NULL AS t(group_id)"
    spark.sql(
        f"CREATE VIEW {view_name} AS SELECT * FROM {groups_sql} WHERE {access_function}(group_id)"
    )
    assert collect_group_ids(spark.table(view_name)) == []
    membership = member(spark.sql("SELECT current_user()").first()[0], "dir-GRP-02")
    warehouse.table("directory_members").replace(
        make_input_df(spark, "directory_members", [membership])
    )
    assert collect_group_ids(spark.table(view_name)) == ["GRP-02"]


def test_views_match_access_rules(spark, warehouse):
    caller_views = views.CallerViews(warehouse)
    assert {
        caller: collect_group_ids(caller_views.read("v_listings_detail", caller))
        for caller in EXPECTED_VISIBLE_GROUPS
    } == EXPECTED_VISIBLE_GROUPS
    assert (
        caller_views.read("v_listings_detail", "admin").columns
        == warehouse.read("listings_detail").columns
    )
    assert caller_views.read("v_model_performance", "stranger").count() == 1
    assert spark.table("v_listings_detail").count() == 0


def test_catalog_views_reflect_grant_changes_for_session_user(spark, warehouse):
    views.create_views(warehouse, views.build_secured_mart_views)
    reader_session = spark.newSession()
    mapping = warehouse.table("user_group_mapping")
    user = reader_session.sql("SELECT current_user()").first()[0]

    def get_visible_groups():
        return collect_group_ids(
            reader_session.table(warehouse.sql_name("v_group_scorecard"))
        )

    assert get_visible_groups() == []
    add_grants(
        mapping,
        create_grants_df(
            spark, (user, "GRP-01", None, False), (user, "GRP-02", None, False)
        ),
    )
    assert get_visible_groups() == ["GRP-01", "GRP-02"]
    reassign_grants(mapping, create_grants_df(spark, (user, "GRP-03", None, False)))
    assert get_visible_groups() == ["GRP-03"]


def test_role_views_filter_by_group_without_admin_bypass(spark, warehouse):
    serving.publish_snapshots(warehouse)
    serving.set_up_roles(
        warehouse,
        make_input_df(
            spark, "sp_group_mapping", [{"sp_role": "portal", "group_id": "GRP-02"}]
        ),
    )
    caller_views = views.CallerViews(warehouse, views.build_role_snapshot_views)
    assert collect_group_ids(
        caller_views.read("v_listings_detail_synced", "portal")
    ) == ["GRP-02"]
    assert (
        collect_group_ids(caller_views.read("v_listings_detail_synced", "admin")) == []
    )
    assert ("portal", "GRP-02", "Deux", False) in collect_sorted(
        warehouse.read("user_group_mapping")
    )


def test_leaking_view_fails_access_check_and_operator_remains_admin(
    warehouse, monkeypatch
):
    monkeypatch.setattr(
        views.CallerViews, "read", lambda *_: warehouse.read("listings_detail")
    )
    with pytest.raises(access.AccessCheckError, match="3 groups without a grant"):
        access.verify_access(warehouse, "operator", ["GRP-01"])
    operator_grants_df = warehouse.read("user_group_mapping").filter(
        "user_or_group = 'operator'"
    )
    assert collect_sorted(operator_grants_df) == [("operator", None, None, True)]


def test_pagination_has_no_overlaps_or_gaps(spark):
    snapshot_df = (
        spark.range(23)
        .selectExpr("id DIV 4 AS a", "id % 4 AS b", "'GRP-01' AS group_id")
        .repartition(3)
    )
    roles_df = literal_table(
        spark,
        [("portal", "GRP-01"), ("idle", "GRP-02")],
        "sp_role string, group_id string",
    )
    offset_pages_df = paginate_per_role(
        snapshot_df, roles_df, ["a", "b"], offsets=[0, 10, 20, 30], limit=10
    )
    assert collect_sorted(offset_pages_df) == [
        ("portal", row_no, *row, 23)
        for row_no, row in enumerate(collect_sorted(snapshot_df), start=1)
    ]

    keyset_rows = []
    while page := get_page_after(
        snapshot_df, ["a", "b"], keyset_rows[-1][:2] if keyset_rows else None, limit=10
    ).collect():
        keyset_rows += page
    assert keyset_rows == collect_sorted(snapshot_df)


@pytest.fixture(scope="module")
def sample_warehouse(spark, data_dir):
    warehouse = serving.create_warehouse_with_marts(spark, data_dir)
    publish_dimensions(
        warehouse,
        data_dir,
        ["user_group_mapping", "directory_members", "sp_group_mapping"],
    )
    return warehouse


def test_dashboard_totals_match_secured_view_for_each_viewer_type(
    spark, data_dir, duck, sample_warehouse
):
    [(non_directory_user,)] = duck.sql(
        """SELECT min(user_or_group) FROM user_group_mapping WHERE group_id = 'GRP-01' AND user_or_group LIKE '%@%'
           AND user_or_group NOT IN (SELECT member_name FROM directory_members)"""
    ).fetchall()
    months_by_viewer = (
        dashboard_refresh(spark, data_dir)
        .filter("dataset = 'months'")
        .groupBy("viewer")
    )
    dashboard_totals = {
        viewer: totals
        for viewer, *totals in months_by_viewer.sum(
            "nb_listings", "total_revenue"
        ).collect()
    }
    caller_views = views.CallerViews(sample_warehouse)
    for viewer in (grants.ADMIN, non_directory_user, grants.SALES_LEAD):
        view_totals_df = (
            caller_views.read("v_concession_daily_kpis", viewer)
            .groupBy()
            .sum("nb_listings", "total_revenue")
        )
        assert dashboard_totals[viewer] == list(view_totals_df.first())


def test_read_page_returns_rows_and_total_from_stored_role_view(sample_warehouse):
    serving.publish_snapshots(sample_warehouse)
    role = min(
        sample_warehouse.read("sp_group_mapping")
        .filter("group_id = 'GRP-01'")
        .collect()
    ).sp_role
    keys = collect_sorted(
        sample_warehouse.read(DAILY_KPIS.snapshot_name)
        .filter("group_id = 'GRP-01'")
        .select(*DAILY_KPIS.key)
    )
    for page_start in ({"page_no": 3}, {"after": list(map(str, keys[9]))}):
        options = {"page_size": 5, "columns": DAILY_KPIS.key, **page_start}
        page_df, total = extracts.read_page(
            sample_warehouse, role, DAILY_KPIS, **options
        )
        assert (page_df.collect(), total) == (keys[10:15], len(keys))
    assert extracts.read_page(sample_warehouse, "stranger", DAILY_KPIS)[1] == 0
