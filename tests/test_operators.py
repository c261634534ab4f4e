"""Test the generic operators against brute-force reference results."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.errors import SparkRuntimeException

from forecourt.operators.aggregates import exact_median
from forecourt.operators.assignment import (
    assign_by_hash,
    assign_within_area,
    number_rows,
    repeat_rows,
)
from forecourt.operators.keyed import (
    key_violations,
    replace_by_key,
    split_by_violations,
    top_k_per_key,
    upsert,
    filter_valid_keys,
)
from forecourt.operators.reachability import inherit_labels
from forecourt.operators.rules import Action, Rule, RuleSet, build_rule_report
from forecourt.sources.tables import literal_table
from tests.support import collect_sorted


def assert_uniform_distribution(counts: Counter, num_members: int) -> None:
    expected_count = counts.total() / num_members
    assert len(counts) == num_members
    assert all(
        abs(count - expected_count) <= 4 * math.sqrt(expected_count)
        for count in counts.values()
    )


def test_median_is_exact_for_any_group(spark):
    rng = random.Random(2)
    groups = {
        f"g{size}": [rng.randint(-3000, 3000) * size for _ in range(size)]
        for size in range(1, 40)
    }
    groups |= {
        None: [1, 2],
        "far apart": [-(2**31), 2**31 - 1],
        "one band": [1_000_000 + i for i in range(100)],
        "copies": [7] * 3000 + [8] * 3000,
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = literal_table(
        spark, [*rows, ("only null", None)], "key string, value int"
    ).repartition(5)
    actual = exact_median(df, ["key"], "value", {"total": "sum(value)"}).collect()
    assert {key: tuple(aggregates) for key, *aggregates in actual} == {
        key: (len(values), sum(values), statistics.median(values))
        for key, values in groups.items()
    }
    non_null_values = [value for _, value in rows if value is not None]
    assert collect_sorted(exact_median(df, [], "value")) == [
        (len(non_null_values), statistics.median(non_null_values))
    ]


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_key_is_exact_for_any_k(spark, k):
    df = spark.range(6000, numPartitions=3).selectExpr(
        "if(id % 100 = 0, 'rare', NULL) AS key", "-id AS value"
    )
    expected = []
    for key in (None, "rare"):
        values = [value for row_key, value in collect_sorted(df) if row_key == key]
        expected += [
            (key, value, rank) for rank, value in enumerate(values[:k], start=1)
        ]
    assert collect_sorted(top_k_per_key(df, ["key"], ["value"], k, "place")) == expected


def test_upsert_overwrites_every_match_and_is_idempotent(spark):
    target_df = literal_table(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    source_df = literal_table(spark, [("a", None), ("c", 5)], "key string, value int")
    merged_df = upsert(target_df, source_df, ["key"])
    assert collect_sorted(merged_df) == [
        (None, 4),
        ("a", None),
        ("a", None),
        ("b", 3),
        ("c", 5),
    ]
    assert collect_sorted(upsert(merged_df, source_df, ["key"])) == collect_sorted(
        merged_df
    )
    assert collect_sorted(replace_by_key(target_df, source_df, ["key"])) == [
        (None, 4),
        ("a", None),
        ("b", 3),
        ("c", 5),
    ]
    with pytest.raises(SparkRuntimeException, match="Repeated key"):
        upsert(source_df, target_df, ["key"]).collect()


def test_rejects_all_rows_with_null_or_duplicate_keys(spark):
    df = literal_table(
        spark,
        [("a", 1, 0), ("a", 1, 0), ("a", 2, 0), ("b", None, 0)],
        "x string, y int, z int",
    )
    violations_df = key_violations(df, ["x", "y"])
    valid_df, rejected_df = split_by_violations(df, violations_df, ["x", "y"])
    assert collect_sorted(violations_df) == [("a", 1, 2, False), ("b", None, 1, True)]
    assert (
        collect_sorted(valid_df)
        == collect_sorted(filter_valid_keys(df, ["x", "y"]))
        == [("a", 2, 0)]
    )
    assert collect_sorted(rejected_df) == [("a", 1, 0), ("a", 1, 0), ("b", None, 0)]


def test_nulls_fail_rules_and_only_drop_rules_remove_rows(spark):
    first = RuleSet(
        "first",
        (
            Rule("it's positive", "n > 0", Action.DROP),
            Rule("even", "n % 2 = 0", Action.WARN),
        ),
    )
    second = RuleSet("second", (Rule("small", "n < 2", Action.WARN),))
    df = literal_table(spark, zip([None, 0, 1, 2]), "n int")
    assert collect_sorted(second.enforce(first.enforce(df))) == [(1,), (2,)]
    warnings_df = df.select("n", first.broken_rules(Action.WARN))
    assert collect_sorted(warnings_df) == [
        (None, ["even"]),
        (0, []),
        (1, ["even"]),
        (2, []),
    ]
    assert collect_sorted(build_rule_report(df, [first, second])) == [
        ("first", "even", "warn", 4, 2),
        ("first", "it's positive", "drop", 4, 2),
        ("second", "small", "warn", 2, 1),
    ]
    with pytest.raises(ValueError):
        RuleSet("twice", second.rules * 2)


def test_rows_are_numbered_without_gaps(spark):
    numbered_df, count = number_rows(spark.range(1000), "id", "number")
    assert count == 1000 and collect_sorted(numbered_df.select("number")) == list(
        zip(range(1000))
    )


def test_hash_assignment_is_uniform_and_depends_only_on_key(spark):
    members_df = literal_table(spark, zip("abcdefg"), "member string")
    assignments = dict(
        collect_sorted(assign_by_hash(spark.range(7000), "id", members_df, "member"))
    )
    subset_df = assign_by_hash(
        spark.range(50),
        "id",
        members_df.orderBy("member", ascending=False).repartition(3),
        "member",
    )
    assert_uniform_distribution(Counter(assignments.values()), 7)
    assert collect_sorted(subset_df) == [(key, assignments[key]) for key in range(50)]
    with pytest.raises(ValueError):
        assign_by_hash(spark.range(1), "id", members_df.limit(0), "member")


def test_area_assignment_uses_covering_members_or_falls_back_to_all(spark):
    coverage = [("a", ["north", "north", None]), ("b", ["north", "south"]), ("c", [])]
    members_df = literal_table(spark, coverage, "member string, areas array<string>")
    sites_df = spark.range(6000).selectExpr(
        "id", "elt(int(id % 3) + 1, 'north', 'south', 'North') AS area"
    )
    assignments = assign_within_area(
        sites_df, "id", "area", members_df, "member", "areas"
    ).collect()
    assert sorted(row.id for row in assignments) == list(range(6000))
    for area, covered, candidates in (
        ("north", True, "ab"),
        ("south", True, "b"),
        ("North", False, "abc"),
    ):
        area_rows = [row for row in assignments if row.area == area]
        assert {(row.covered, row.nb_candidates) for row in area_rows} == {
            (covered, len(candidates))
        }
        assert {row.member for row in area_rows} == set(candidates)
        assert_uniform_distribution(
            Counter(row.member for row in area_rows), len(candidates)
        )


def test_repeat_rows_drops_null_and_non_positive_counts(spark):
    df = literal_table(spark, zip([None, -1, 0, 2]), "n int")
    assert collect_sorted(repeat_rows(df, "n", "copy")) == [(2, 1), (2, 2)]


def test_labels_propagate_to_all_descendants_by_shortest_path(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(17)] + [(17, 5)]
    edges += [(rng.randrange(20, 60), rng.randrange(20, 70)) for _ in range(80)]
    seeds = [(0, "deep")] + [
        (rng.randrange(20, 75), rng.choice("xy")) for _ in range(10)
    ]

    expected = defaultdict(list)
    for origin, label in seeds:
        visited, frontier, hops = set(), {origin}, 0
        while frontier:
            for node in frontier:
                expected[node, label].append((hops, origin))
            visited |= frontier
            frontier, hops = {
                child for parent, child in edges if parent in frontier
            } - visited, hops + 1

    actual_df = inherit_labels(
        literal_table(spark, seeds, "node int, label string"),
        literal_table(spark, edges, "parent int, child int"),
    )
    assert collect_sorted(actual_df) == sorted(
        (*key, *min(paths)) for key, paths in expected.items()
    )
