"""Industry heuristics for estimating vehicle attributes by age.

Arguments are column names. `rand_col` holds a uniform value in [0, 1) used to sample from the
attribute's distribution; 0.5 selects the median.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.domain import CONDITIONS
from forecourt.functions.draws import weighted_choice

# Residual value as a fraction of the original price at ages 0, 1, ... 10 and over.
DEPRECIATION = (
    "1.00",
    "0.80",
    "0.70",
    "0.60",
    "0.52",
    "0.45",
    "0.38",
    "0.32",
    "0.27",
    "0.23",
    "0.20",
)
MAX_DEPRECIATION_AGE = len(DEPRECIATION) - 1
# Percentage of used vehicles in excellent, good and fair condition, keyed by minimum age.
USED_CONDITION_WEIGHTS = {1: (70, 30, 0), 3: (40, 40, 20), 6: (0, 20, 80)}
# Percentage of each fuel type in non-EV segments.
ENERGY_WEIGHTS = {
    "Essence": 35,
    "Diesel": 25,
    "Hybride": 25,
    "GPL": 5,
    "Essence + GPL": 10,
}


def depreciation(age_col: str) -> Column:
    """Return the residual value fraction as an exact decimal, or null if the age is null."""
    index = f"least(greatest({age_col}, 0), {MAX_DEPRECIATION_AGE})"
    return F.expr(
        f"CASE WHEN {age_col} IS NOT NULL THEN array({', '.join(DEPRECIATION)})[{index}] END"
    )


def sample_registration_year_offset(rand_col: str) -> Column:
    """Sample how many years before the model's final year a vehicle was registered: 0 to 8, skewed toward 0."""
    return F.expr(f"floor(9 * {rand_col} * {rand_col})")


def sample_km(age_col: str, rand_col: str) -> Column:
    """Sample total mileage at 12,000 to 20,000 km per year."""
    return F.expr(f"bigint({age_col} * (12000 + 8000 * {rand_col}))")


def sample_photo_count(age_col: str, rand_col: str) -> Column:
    """Sample a photo count from 9 to 22. Vehicles with a higher residual value get more photos."""
    return F.floor(depreciation(age_col) * 5 + F.expr(f"8 + 10 * {rand_col}"))


def sample_condition(age_col: str, rand_col: str) -> Column:
    """Sample a condition from `USED_CONDITION_WEIGHTS`. Age 0 or less is always new; a null age yields null."""
    new_condition, *used_conditions = CONDITIONS
    condition = F.when(F.expr(f"{age_col} <= 0"), new_condition)
    for min_age, weights in sorted(USED_CONDITION_WEIGHTS.items(), reverse=True):
        condition = condition.when(
            F.expr(f"{age_col} >= {min_age}"),
            weighted_choice(rand_col, dict(zip(used_conditions, weights))),
        )
    return condition


def sample_energy(segment_col: str, rand_col: str) -> Column:
    """Sample a fuel type from `ENERGY_WEIGHTS`. Segments ending in -EV are always electric."""
    return F.when(F.expr(f"{segment_col} LIKE '%-EV'"), "Électrique").otherwise(
        weighted_choice(rand_col, ENERGY_WEIGHTS)
    )
