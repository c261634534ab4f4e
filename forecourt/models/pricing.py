"""Vehicle price and depreciation models trained on asking prices."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import CONDITIONS, ENERGIES, HISTORY_END
from forecourt.functions.sql_text import in_predicate, quote_literal
from forecourt.functions.vehicles import MAX_DEPRECIATION_AGE
from forecourt.operators.aggregates import exact_median, summarize
from forecourt.operators.keyed import join_null_safe
from forecourt.plans.listings import read_clean_listings, sold_within
from forecourt.session import materialize
from forecourt.sources.tables import read_table

# Vehicle attributes used by the price model. Out-of-range and unknown values become null to bound cardinality.
_PROFILE_EXPRS = {
    "_age": "if(age BETWEEN 0 AND 40, age, NULL)",
    "_km": "if(km <= 500000, ((km + 2500) DIV 5000) / 20, NULL)",
    "_etat": f"if({in_predicate('etat', CONDITIONS)}, etat, NULL)",
    "_energy": f"if({in_predicate('energy', ENERGIES)}, energy, NULL)",
}
# The age effect is piecewise linear, with knots at these ages.
_AGE_KNOTS = (0, 1, 2, 4, 7, 10, 14)
_FEATURES = [
    f"coalesce(double({feature}), 0)"
    for feature in (
        *[f"greatest(_age - {age}, 0)" for age in _AGE_KNOTS],
        "_age IS NULL",
        "_km",
        "_km IS NULL",
        *[f"_etat = {quote_literal(condition)}" for condition in CONDITIONS],
        *[f"_energy = {quote_literal(energy)}" for energy in ENERGIES],
    )
]
# Used only when the training set is empty.
_FALLBACK_PRICE = 15000


def _with_profile(listings: DataFrame) -> DataFrame:
    return listings.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in _PROFILE_EXPRS.items()]
    )


def _center_by_model(value: str) -> str:
    """Return SQL that centers `value` on its weighted mean within each vehicle model."""
    model_window = "OVER (PARTITION BY model_id)"
    return (
        f"{value} - sum(weight * {value}) {model_window} / sum(weight) {model_window}"
    )


@dataclass(frozen=True)
class PriceModel:
    """log(price) = an intercept per vehicle model + linear effects of age, mileage, condition and energy type."""

    effect_sql: str
    levels: DataFrame
    usual_level: float

    @classmethod
    def fit(cls, listings: DataFrame) -> "PriceModel":
        """Fit a fixed-effects regression whose feature count is independent of the number of vehicle models.

        A single scan aggregates the listings by vehicle model and profile. Each group is weighted by the
        square root of its row count so that heavily duplicated listings do not dominate the fit.
        """
        measures = {"log_price": "avg(ln(price))", "weight": "sqrt(count(*))"}
        groups = materialize(
            summarize(
                _with_profile(listings), ["model_id", *_PROFILE_EXPRS], **measures
            )
        )
        if groups.isEmpty():
            return cls(
                "0D",
                groups.selectExpr("model_id", "log_price AS level"),
                math.log(_FALLBACK_PRICE),
            )

        features = f"array({', '.join(map(_center_by_model, _FEATURES))})"
        training_data = groups.selectExpr(
            f"{features} AS features",
            f"{_center_by_model('log_price')} AS label",
            "weight",
        )
        regression = LinearRegression(
            weightCol="weight", regParam=1e-5, solver="normal"
        )
        vectors = materialize(training_data).withColumn(
            "features", array_to_vector(F.col("features"))
        )
        coefficients = regression.fit(vectors).coefficients

        effect = " + ".join(
            f"{coef:.12f}D * {feature}"
            for coef, feature in zip(coefficients.toArray(), _FEATURES)
        )
        intercept_sql = f"sum(weight * (log_price - ({effect}))) / sum(weight)"
        intercepts = materialize(summarize(groups, ["model_id"], level=intercept_sql))
        return cls(
            effect, intercepts, usual_level=groups.selectExpr(intercept_sql).first()[0]
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_price`, rounded to whole currency units. The listing's existing price is not used."""
        price = (
            f"rint(exp(coalesce(level, {self.usual_level:.12f}D) + {self.effect_sql}))"
        )
        joined = join_null_safe(
            _with_profile(listings), self.levels, ["model_id"], "left"
        )
        return joined.selectExpr(
            *listings.columns,
            f"least(greatest({price}, 1D), {2**31 - 1}D) AS predicted_price",
        )


def fit_depreciation(listings: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the median ratio of asking price to new price per segment and age, and fit a non-increasing curve.

    The curve is the weighted isotonic regression of the medians, computed with the min-max formula: the value
    at index i is the minimum over lo <= i of the maximum over hi >= i of the weighted mean of points lo..hi.
    """
    midpoints = models.selectExpr(
        "model_id", "segment", "(double(price_min) + price_max) / 2 AS midpoint"
    )
    ratios = (
        listings.select("model_id", "age", "price")
        .join(midpoints, "model_id")
        .filter("age IS NOT NULL AND midpoint > 0")
        .selectExpr(
            "segment",
            f"least(greatest(age, 0), {MAX_DEPRECIATION_AGE}) AS age",
            "price / midpoint AS ratio",
        )
    )
    medians = exact_median(ratios, ["segment", "age"], "ratio", band_width=1 / 16)
    # The collected list is bounded: one point per age, so at most 11 per segment.
    curves = summarize(
        medians,
        ["segment"],
        points="sort_array(collect_list(struct(age, nb_values, median)))",
    )

    def sum_slice(expr: str) -> str:
        return f"aggregate(slice(points, lo + 1, hi - lo + 1), 0D, (so_far, p) -> so_far + {expr})"

    mean = f"points[lo].median + {sum_slice('p.nb_values * (p.median - points[lo].median)')} / {sum_slice('p.nb_values')}"
    max_mean = f"array_max(transform(sequence(i, size(points) - 1), hi -> {mean}))"
    return curves.selectExpr("*", "posexplode(points) AS (i, point)").selectExpr(
        "segment",
        "point.age",
        "point.nb_values AS nb_listings",
        "point.median AS median_ratio",
        f"array_min(transform(sequence(0, i), lo -> {max_mean})) AS depreciation",
    )


def price_model(
    spark: SparkSession, data_dir: str, trained_until: date = HISTORY_END
) -> DataFrame:
    """Train on listings up to `trained_until` and predict a price for every later listing."""
    training_filter = sold_within(last_day=trained_until)
    model = PriceModel.fit(read_clean_listings(spark, data_dir, training_filter))
    predictions = model.predict(
        read_clean_listings(spark, data_dir, f"NOT ({training_filter})")
    )
    return predictions.select(
        "listing_id", "sale_date", "model_id", "price", "predicted_price"
    )


def depreciation_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depreciation curve per segment, as an alternative to the fixed age lookup table."""
    return fit_depreciation(
        read_clean_listings(spark, data_dir), read_table(spark, data_dir, "dim_model")
    )
