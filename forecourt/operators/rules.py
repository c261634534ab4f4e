"""Named data quality rules. A row passes a rule only if its condition is true; null counts as a failure."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql_text import all_of, quote_literal

REPORT_SCHEMA = (
    "layer string, rule_name string, action string, nb_checked bigint, nb_failed bigint"
)


class Action(StrEnum):
    """How to handle a row that fails a rule: WARN only counts it, while DROP also removes it."""

    WARN = "warn"
    DROP = "drop"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should meet."""

    name: str
    condition: str
    action: Action

    @property
    def broken(self) -> str:
        return f"({self.condition}) IS NOT TRUE"


@dataclass(frozen=True)
class RuleSet:
    """The data quality rules for one pipeline layer."""

    layer: str
    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        if len({rule.name for rule in self.rules}) != len(self.rules):
            raise ValueError(f"Rule names repeat in layer {self.layer}")

    def passes(self, action: Action) -> str:
        """Return a SQL predicate matching rows that pass every rule with the given action."""
        return all_of(rule.condition for rule in self.rules if rule.action == action)

    def enforce(self, df: DataFrame) -> DataFrame:
        """Remove rows that fail any DROP rule."""
        return df.filter(self.passes(Action.DROP))

    def broken_rules(self, action: Action) -> Column:
        """Return an array column of each row's failed rule names for the given action, in declaration order."""
        names = [
            f"if({rule.broken}, {quote_literal(rule.name)}, NULL)"
            for rule in self.rules
            if rule.action == action
        ]
        return F.expr(
            f"array_compact(cast(array({', '.join(names)}) AS array<string>))"
        )

    def counters(self) -> list[Column]:
        """Return aggregates for `observe` that count rows checked, rows kept and failures per rule."""
        failures = [
            F.expr(f"count_if({rule.broken}) AS failed_{i}")
            for i, rule in enumerate(self.rules)
        ]
        return [
            F.expr("count(*) AS nb_checked"),
            F.expr(f"count_if({self.passes(Action.DROP)}) AS nb_kept"),
            *failures,
        ]

    def report_rows(self, metrics: Mapping[str, int]) -> list[dict]:
        """Convert the metrics observed with `counters` to report rows."""
        return [
            {
                "layer": self.layer,
                "rule_name": rule.name,
                "action": rule.action,
                "nb_checked": metrics["nb_checked"],
                "nb_failed": metrics[f"failed_{i}"],
            }
            for i, rule in enumerate(self.rules)
        ]


def build_rule_report(df: DataFrame, layers: Sequence[RuleSet]) -> DataFrame:
    """Return checked and failed row counts per rule, computed in a single pass over `df`.

    Each layer checks only the rows that pass the DROP rules of all upstream layers.
    """
    entries = []
    for i, layer in enumerate(layers):
        passes_upstream = all_of(
            upstream.passes(Action.DROP) for upstream in layers[:i]
        )
        entries += [
            f"""struct({quote_literal(layer.layer)} AS layer, {quote_literal(rule.name)} AS rule_name, '{rule.action}' AS action,
                       count_if({passes_upstream}) AS nb_checked, count_if({passes_upstream} AND {rule.broken}) AS nb_failed)"""
            for rule in layer.rules
        ]
    return df.selectExpr(f"array({', '.join(entries)}) AS report").selectExpr(
        "inline(report)"
    )
