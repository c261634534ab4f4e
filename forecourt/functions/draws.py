"""Deterministic pseudo-random sampling.

Each random value is a hash of the row's own columns, so it is stable across repartitioning and
task retries. `rand(seed)` guarantees neither.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.sql_text import quote_literal


def hash_uniform(salt: str, *key_cols: str) -> Column:
    """Hash `key_cols` to a uniform value in [0, 1). Different salts produce independent values."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({quote_literal(salt)}, {', '.join(key_cols)}), 11) / {2**53}D"
    )


def weighted_choice(rand_col: str, weights: Mapping[str, float]) -> Column:
    """Select a value with probability proportional to its weight, using the uniform value in `rand_col`."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(f"Weights must be at least 0 and not all 0: {dict(weights)}")
    branches = " ".join(
        f"WHEN {rand_col} < {cumulative_weight / total_weight}D THEN {quote_literal(value)}"
        for value, cumulative_weight in zip(weights, accumulate(weights.values()))
    )
    return F.expr(f"CASE {branches} END")


def uniform_or_midpoint(seed: str | None, salt: str, *key_cols: str) -> Column:
    """Return a seeded uniform value. If `seed` is None, return 0.5, which selects each distribution's median."""
    return F.lit(0.5) if seed is None else hash_uniform(f"{seed}/{salt}", *key_cols)
