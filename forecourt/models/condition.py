"""Vehicle condition prediction for listings with a missing or invalid condition."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import CONDITIONS, HISTORY_END
from forecourt.functions.sql_text import in_predicate, quote_literal
from forecourt.functions.vehicles import sample_condition
from forecourt.operators.aggregates import summarize
from forecourt.plans.listings import read_clean_listings, sold_within
from forecourt.session import materialize

# Features are binned so that the aggregated training set is bounded at any input size. Unknown values map to -1.
_FEATURES = {
    "age_in_years": "if(age BETWEEN 0 AND 40, least(age, 20), -1)",
    "km_in_5000s": "least(ceil(km / 5000), 60)",
    "photos_in_5s": "if(nb_photos BETWEEN 0 AND 30, nb_photos DIV 5, -1)",
}
_TREE_PARAMS = {
    "maxDepth": 7,
    "maxBins": 64,
    "minWeightFractionPerNode": 0.002,
    "seed": 0,
}
_CONDITION_LIST = f"array({', '.join(map(quote_literal, CONDITIONS))})"
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(CONDITIONS)}}


@dataclass(frozen=True)
class ConditionModel:
    """Decision tree on age, mileage and photo count. Falls back to an age-based heuristic without training data."""

    tree: DecisionTreeClassificationModel | None

    @classmethod
    def fit(cls, listings: DataFrame) -> "ConditionModel":
        """Train on listings with a valid condition, aggregated in one scan into counts used as sample weights."""
        labeled_features = listings.filter(in_predicate("etat", CONDITIONS)).selectExpr(
            "etat", *[f"double({sql}) AS {name}" for name, sql in _FEATURES.items()]
        )
        counts = materialize(
            summarize(labeled_features, labeled_features.columns, weight="count(*)")
        )
        if counts.isEmpty():
            return cls(None)
        training_data = counts.select(
            array_to_vector(F.array(*_FEATURES)).alias("features"),
            F.expr(f"double(array_position({_CONDITION_LIST}, etat) - 1)").alias(
                "label", metadata=_LABEL_METADATA
            ),
            "weight",
        )
        classifier = DecisionTreeClassifier(weightCol="weight", **_TREE_PARAMS)
        return cls(classifier.fit(training_data))

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_etat`, which is always a valid condition. The listing's existing condition is not used."""
        if self.tree is None:
            return listings.withColumn(
                "predicted_etat",
                sample_condition("coalesce(age, ceil(km / 16000))", "0.5D"),
            )
        features = array_to_vector(
            F.expr(f"cast(array({', '.join(_FEATURES.values())}) AS array<double>)")
        )
        prediction_only_params = {
            self.tree.rawPredictionCol: "",
            self.tree.probabilityCol: "",
        }
        predictions = self.tree.transform(
            listings.withColumn("features", features), prediction_only_params
        )
        return predictions.selectExpr(
            *listings.columns, f"{_CONDITION_LIST}[int(prediction)] AS predicted_etat"
        )


def condition_model(
    spark: SparkSession, data_dir: str, trained_until: date = HISTORY_END
) -> DataFrame:
    """Predict the condition of every listing dated after `trained_until` or lacking a valid condition."""
    training_filter = (
        f"{in_predicate('etat', CONDITIONS)} AND {sold_within(last_day=trained_until)}"
    )
    model = ConditionModel.fit(read_clean_listings(spark, data_dir, training_filter))
    predictions = model.predict(
        read_clean_listings(spark, data_dir, f"({training_filter}) IS NOT TRUE")
    )
    return predictions.select("listing_id", "sale_date", "etat", "predicted_etat")
