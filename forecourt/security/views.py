"""Dynamic SQL views that enforce row-level security for the caller.

`v_<mart>` applies the access rule to a mart, and `v_<mart>_synced` applies the role rule to its snapshot.
They look up the stored grants on every read, so changing grants does not require a rebuild. The SQL
function `may_see(group_id)` exposes the same access rule for securing custom views.

The catalog views take the caller from `current_user()`, for deployments where every user has their
own session. An application that reads on behalf of other users should use `CallerViews`, which has
the same definitions but stores the caller in a session variable.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.plans.marts import MARTS, Mart
from forecourt.session import map_concurrently
from forecourt.warehouse import Warehouse

# Takes a warehouse and a SQL expression for the caller, and returns each view's query keyed by view name.
ViewDefinitionBuilder = Callable[[Warehouse, str], dict[str, str]]

_CALLER_VARIABLE = "session.forecourt_caller"


def _permissions_sql(warehouse: Warehouse, caller: str) -> str:
    """Build a scalar subquery for the caller's permissions, so that securing a table needs a filter and no join."""
    return f"""
        SELECT struct(bool_or(is_own AND is_admin) AS sees_all, collect_set(granted.group_id) AS groups)
        FROM {warehouse.sql_name("user_group_mapping")} AS granted
        JOIN (SELECT {caller} AS user_or_group, true AS is_own
              UNION
              SELECT directory_group, false FROM {warehouse.sql_name("directory_members")} WHERE member_name = {caller})
        USING (user_or_group)"""


def _access_function_sql(warehouse: Warehouse, caller: str) -> str:
    """Build the signature and body of `may_see`, which returns true or false and never null."""
    permissions_sql = f"({_permissions_sql(warehouse, caller)})"
    return f"""(row_group_id string) RETURNS boolean COMMENT 'Whether the caller may see rows of this dealer group'
        RETURN coalesce({permissions_sql}.sees_all OR array_contains({permissions_sql}.groups, row_group_id), false)"""


def build_secured_mart_views(warehouse: Warehouse, caller: str) -> dict[str, str]:
    permissions_sql = _permissions_sql(warehouse, caller)

    def build_view_sql(mart: Mart) -> str:
        if not mart.secured:
            return f"SELECT * FROM {warehouse.sql_name(mart.name)}"
        return f"""
            SELECT * EXCEPT (rights)
            FROM (SELECT *, ({permissions_sql}) AS rights FROM {warehouse.sql_name(mart.name)})
            WHERE rights.sees_all OR array_contains(rights.groups, group_id)"""

    return {f"v_{mart.name}": build_view_sql(mart) for mart in MARTS}


def build_role_snapshot_views(warehouse: Warehouse, caller: str) -> dict[str, str]:
    """Build views that filter snapshots to the role's one group. The model snapshot has no groups and needs no view."""
    roles_table = warehouse.sql_name("sp_group_mapping")
    group_predicate = f"group_id = (SELECT roles.group_id FROM {roles_table} AS roles WHERE sp_role = {caller})"
    return {
        f"v_{mart.snapshot_name}": f"SELECT * FROM {warehouse.sql_name(mart.snapshot_name)} WHERE {group_predicate}"
        for mart in MARTS
        if mart.secured
    }


def create_views(
    warehouse: Warehouse, build_definitions: ViewDefinitionBuilder
) -> None:
    """Create or replace the views in the warehouse's schema."""
    queries = build_definitions(warehouse, "current_user()")
    statements = [
        f"CREATE OR REPLACE VIEW {warehouse.sql_name(name)} AS {query}"
        for name, query in queries.items()
    ]
    map_concurrently(warehouse.spark, warehouse.spark.sql, statements)


def create_access_function(warehouse: Warehouse) -> None:
    """Create or replace the function `may_see` in the warehouse's schema."""
    definition = _access_function_sql(warehouse, "current_user()")
    warehouse.spark.sql(
        f"CREATE OR REPLACE FUNCTION {warehouse.sql_name('may_see')}{definition}"
    )


class CallerViews:
    """Temporary views for reading as a given caller. Not thread-safe, since the caller is a session variable."""

    def __init__(
        self,
        warehouse: Warehouse,
        build_definitions: ViewDefinitionBuilder = build_secured_mart_views,
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.spark.sql(f"DECLARE OR REPLACE VARIABLE {_CALLER_VARIABLE} string")
        queries = build_definitions(warehouse, _CALLER_VARIABLE)
        statements = [
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}"
            for name, query in queries.items()
        ]
        map_concurrently(self.spark, self.spark.sql, statements)

    def with_rule(self) -> "CallerViews":
        """Register a temporary function so that the unqualified name `may_see` also uses the caller variable."""
        definition = _access_function_sql(self.warehouse, _CALLER_VARIABLE)
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION may_see{definition}")
        return self

    def act_as(self, caller: str | None) -> None:
        """Set the caller for subsequent SQL statements. If it is None, the secured views are empty."""
        self.spark.sql(f"SET VARIABLE {_CALLER_VARIABLE} = :caller", {"caller": caller})

    def read(self, view_name: str, caller: str) -> DataFrame:
        """Read the view as `caller`. Later changes to the caller or grants do not affect the result."""
        self.act_as(caller)
        try:
            return self.spark.table(view_name)
        finally:
            self.act_as(None)
