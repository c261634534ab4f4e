"""Command-line interface for running jobs from a scheduler or a terminal."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from forecourt.domain import HISTORY_END, LATEST_REGISTRATION_YEAR
from forecourt.jobs import (
    access,
    catalog,
    cost_reports,
    exports,
    extracts,
    lifecycle,
    monitoring,
    refresh,
    serving,
)
from forecourt.plans.asking import answer_question
from forecourt.plans.cost import CostScope
from forecourt.plans.dashboard import build_dashboard_datasets
from forecourt.plans.glossary import UnknownTermError
from forecourt.plans.listings import silver_rules
from forecourt.plans.marts import DAILY_KPIS, MARTS, MODEL_PERFORMANCE
from forecourt.security.views import CallerViews, build_role_snapshot_views
from forecourt.session import build_session
from forecourt.sources.folders import Folder
from forecourt.sources.landing import LandingFolder
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.changes import apply_mapping_changes
from forecourt.warehouse import Warehouse

Command = Callable[[Warehouse, argparse.Namespace], DataFrame | str]


def _setup(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Build the whole warehouse from the input tables. Overwrites the sales files in the landing folder."""
    warehouse.register_tables()
    lifecycle.set_up_warehouse(
        warehouse, options.input, options.calendar_end, options.admin
    )
    return lifecycle.compute_table_totals(warehouse)


def _update(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Load newly landed files and refresh the marts and snapshots."""
    layers = lifecycle.update_warehouse(warehouse, options.full_refresh)
    return f"Read {layers.bronze_counts.nb_checked} lines and added {layers.silver_counts.nb_added} clean listings"


def _replace_days(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Overwrite the dates covered by a delivery, in the landing folder and in every table."""
    delivery = LandingFolder(Folder(warehouse.spark, options.delivery)).read()
    return f"Replaced or added {len(lifecycle.replace_days(warehouse, delivery))} days"


def _show_totals(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Show row counts and total revenue for bronze, silver, the marts and the snapshots."""
    return lifecycle.compute_table_totals(warehouse)


def _export_history(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Publish the dimensions and overwrite the landing folder's sales files with the listing history."""
    return exports.publish_history(
        warehouse, options.input, options.calendar_end
    ).orderBy("sale_date")


def _export_next_day(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Export the next business day's listings to the landing folder."""
    raw_df = read_table(warehouse.spark, options.input, "car_listings")
    return f"Exported {exports.export_next_day(warehouse.landing, raw_df)}"


def _adopt_schema(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Infer the schema of the landed files so that later loads include newly added columns."""
    return refresh.adopt_landed_schema(warehouse).orderBy("column_name")


def _publish_dimensions(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Overwrite the dimensions and the calendar, then run an update to rebuild downstream tables."""
    exports.publish_dimensions(
        warehouse, options.input, calendar_end=options.calendar_end
    )
    lifecycle.update_warehouse(warehouse)
    return refresh.compute_group_totals(warehouse).orderBy(
        "mart", "group_id", "group_name"
    )


def _setup_serving(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Publish any missing snapshots, along with the service roles and their views."""
    warehouse.register_tables()
    return serving.set_up_serving(warehouse, options.input)


def _refresh_serving(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Refresh the snapshots whose source marts have changed."""
    return serving.refresh_snapshots(warehouse)


def _show_page(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show one page of a snapshot for a service role, with the exact count of rows visible to that role."""
    warehouse.register_tables()
    mart = next(mart for mart in MARTS if mart.name == options.mart)
    page_df, total_visible = extracts.read_page(
        warehouse,
        options.role,
        mart,
        options.page_no,
        options.show,
        options.columns,
        options.after,
    )
    return page_df.selectExpr("*", f"{total_visible} AS total_visible")


def _setup_access(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Upsert the grants, create the secured views, and verify them as the first admin."""
    warehouse.register_tables()
    access.set_up_access(warehouse, options.input, options.admin)
    return access.verify_access(warehouse, options.admin[0])


def _apply_grants(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Apply the access mapping change requests received since the last run."""
    mapping = warehouse.table("user_group_mapping")
    apply_mapping_changes(
        stream_table(warehouse.spark, options.input, "mapping_changes"), mapping
    )
    return f"The mapping has {mapping.read().count()} rows"


def _refresh_dashboard(warehouse: Warehouse, _: argparse.Namespace) -> str:
    """Write the dashboard datasets for every directory user and any other grantee."""
    kpis_df = warehouse.read(DAILY_KPIS.name)
    models_df = warehouse.read(MODEL_PERFORMANCE.name)
    table = warehouse.table("dashboard")
    rules = access.load_access_rules(warehouse)
    table.replace(build_dashboard_datasets(kpis_df, models_df, rules, rules.viewers()))
    return f"The dashboard has {table.read().count()} rows"


def _audit(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Audit the stored tables for missing revenue, broken references and keys, price outliers and inactive dealers."""
    return monitoring.write_audit_results(warehouse)


def _monitor(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Update the running dealer totals, feed quality and hourly cost from new input files."""
    return monitoring.update_running_totals(warehouse, options.input)


def _cost_report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Write the six cost reports for an as-of date."""
    scope = CostScope(
        options.as_of, options.lookback_days, options.project_tag, options.policy_tag
    )
    return cost_reports.write_cost_reports(warehouse, options.input, scope)


def _show_rule_counts(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Show failure counts for each data quality rule, latest batch first."""
    return (
        warehouse.layers()
        .rule_counts()
        .orderBy(["batch_id", "layer", "rule_name"], ascending=[False, True, True])
    )


def _show_tables(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Register bronze, silver and the marts in the catalog, and show their descriptions and sizes."""
    warehouse.register_tables()
    return catalog.describe_tables(warehouse)


def _publish_questions(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Publish the question catalog, and answer its example and benchmark questions as the given caller."""
    warehouse.register_tables()
    catalog.publish_questions(warehouse)
    return catalog.check_questions(warehouse, callers=[options.caller])


def _ask(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Answer a French-language business question with the caller's permissions."""
    rules = access.load_access_rules(warehouse)
    question_catalog = catalog.load_question_catalog(warehouse)
    return answer_question(
        options.text,
        lambda mart: rules.secured(mart, warehouse.read(mart.name), options.caller),
        *question_catalog,
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a SQL query with v_<mart>, v_<mart>_synced and may_see(group_id) scoped to the caller's permissions."""
    warehouse.register_tables()
    CallerViews(warehouse, build_role_snapshot_views)
    CallerViews(warehouse).with_rule().act_as(options.caller)
    return warehouse.spark.sql(options.text)


def _list_unused_folders(warehouse: Warehouse, _: argparse.Namespace) -> str:
    """List the folders that no current table uses."""
    return "\n".join(warehouse.superseded_folders())


_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--landing": {"help": "the landing folder (default: landing under the warehouse)"},
    "--schema": {
        "default": "dealer_sales",
        "help": "the catalog schema (default: %(default)s)",
    },
    "--latest-year": {
        "type": int,
        "default": LATEST_REGISTRATION_YEAR,
        "help": "newer registration years are warned",
    },
    "--show": {
        "type": int,
        "default": 100,
        "help": "how many rows of the result to print (default: %(default)s)",
    },
    "--input": {"required": True, "help": "the folder of input tables"},
    "--calendar-end": {
        "type": date.fromisoformat,
        "help": f"default: as before, at first {HISTORY_END}",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild everything from all landed files",
    },
    "--admin": {
        "action": "append",
        "required": True,
        "help": "a name that sees all rows; may be repeated",
    },
    "--as-of": {"type": date.fromisoformat, "required": True},
    "--lookback-days": {"type": int, "default": CostScope.lookback_days},
    "--project-tag": {"default": CostScope.project_tag},
    "--policy-tag": {"default": CostScope.policy_tag},
    "--caller": {"required": True},
    "--delivery": {
        "required": True,
        "help": "a folder of CSV files under sales/sale_date=<date>/",
    },
    "--role": {"required": True},
    "--mart": {"required": True, "choices": [mart.name for mart in MARTS]},
    "--page-no": {
        "type": int,
        "default": 1,
        "help": "pages have as many rows as --show",
    },
    "--after": {
        "nargs": "+",
        "help": "start after this key instead, which is as fast at any depth",
    },
    "--columns": {"nargs": "+", "default": ["*"]},
    "text": {},
}
_COMMON_OPTIONS = ("--warehouse", "--landing", "--schema", "--latest-year", "--show")
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "setup": (_setup, ("--input", "--admin", "--calendar-end")),
    "update": (_update, ("--full-refresh",)),
    "replace-days": (_replace_days, ("--delivery",)),
    "export-history": (_export_history, ("--input", "--calendar-end")),
    "export-next-day": (_export_next_day, ("--input",)),
    "adopt-schema": (_adopt_schema, ()),
    "publish-dimensions": (_publish_dimensions, ("--input", "--calendar-end")),
    "setup-serving": (_setup_serving, ("--input",)),
    "refresh-serving": (_refresh_serving, ()),
    "page": (_show_page, ("--role", "--mart", "--page-no", "--after", "--columns")),
    "setup-access": (_setup_access, ("--input", "--admin")),
    "apply-grants": (_apply_grants, ("--input",)),
    "refresh-dashboard": (_refresh_dashboard, ()),
    "audit": (_audit, ()),
    "monitor": (_monitor, ("--input",)),
    "cost-report": (
        _cost_report,
        ("--input", "--as-of", "--lookback-days", "--project-tag", "--policy-tag"),
    ),
    "totals": (_show_totals, ()),
    "rule-counts": (_show_rule_counts, ()),
    "tables": (_show_tables, ()),
    "publish-questions": (_publish_questions, ("--caller",)),
    "ask": (_ask, ("--caller", "text")),
    "sql": (_sql, ("--caller", "text")),
    "superseded": (_list_unused_folders, ()),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Build and maintain a dealer sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, command_options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*_COMMON_OPTIONS, *command_options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    rules = silver_rules(options.latest_year)
    warehouse = Warehouse(
        build_session(), options.warehouse, options.landing, options.schema, rules
    )
    try:
        result = options.command(warehouse, options)
    except (UnknownTermError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error
    if isinstance(result, DataFrame):
        result.show(options.show, truncate=60)
    else:
        print(result)
