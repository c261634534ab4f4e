"""Clustering of dealers with similar inventory into peer sets, for fairer comparisons than by dealer group."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import IS_ELECTRIC, IS_NEW
from forecourt.operators.aggregates import exact_median, summarize
from forecourt.plans.listings import read_clean_listings
from forecourt.session import materialize, map_concurrently
from forecourt.sources.tables import read_table

FEATURES = ("neuf_share", "ev_share", "median_price", "median_km")
# k-means only finds a local optimum, so run this many initializations concurrently.
_KMEANS_NUM_INITS = 4


def build_dealer_features(listings: DataFrame, dealers: DataFrame) -> DataFrame:
    """Compute each known dealer's shares of new and electric vehicles and exact median price and mileage."""
    unpivoted = listings.selectExpr(
        "*", "stack(2, 'price', price, 'km', km) AS (measure, amount)"
    )
    count_exprs = {
        "nb_new": f"count_if({IS_NEW})",
        "nb_electric": f"count_if({IS_ELECTRIC})",
    }
    features = summarize(
        exact_median(unpivoted, ["concession_id", "measure"], "amount", count_exprs),
        ["concession_id"],
        neuf_share="max(nb_new / nb_values)",
        ev_share="max(nb_electric / nb_values)",
        median_price="max(median) FILTER (WHERE measure = 'price')",
        median_km="max(median) FILTER (WHERE measure = 'km')",
    )
    return features.join(dealers.select("concession_id"), "concession_id")


def with_peer_sets(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add `peer_set` using k-means on features scaled to unit variance. Clusters are numbered by ascending price."""
    features = materialize(features)
    *stddevs, num_distinct = features.selectExpr(
        *[f"if(min({name}) < max({name}), stddev_pop({name}), 1)" for name in FEATURES],
        f"count(DISTINCT {', '.join(FEATURES)})",
    ).first()
    if num_distinct <= num_clusters:
        distinct_rows = sorted(
            features.select(*FEATURES).distinct().collect(),
            key=lambda row: (row.median_price, row),
        )
        centers = F.lit([list(row) for row in distinct_rows]).cast(
            "array<array<double>>"
        )
        return features.withColumn(
            "peer_set", (F.array_position(centers, F.array(*FEATURES)) - 1).cast("int")
        )

    scaled = F.array(*[F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs)])
    points = features.withColumn("features", array_to_vector(scaled))

    def fit_kmeans(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, tol=1e-2
        ).fit(points)
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            model,
        )

    *_, best_model = min(
        map_concurrently(features.sparkSession, fit_kmeans, range(_KMEANS_NUM_INITS)),
        key=lambda fit: (-fit[0], fit[1]),
    )
    prices = [
        center[FEATURES.index("median_price")] for center in best_model.clusterCenters()
    ]
    clusters_by_price = F.lit(sorted(range(len(prices)), key=prices.__getitem__))
    peer_set = (F.array_position(clusters_by_price, F.col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(points).select(
        *features.columns, peer_set.alias("peer_set")
    )


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for every dealer with listings and assign each to one of four peer sets."""
    dealers = read_table(spark, data_dir, "dim_concession")
    return with_peer_sets(
        build_dealer_features(read_clean_listings(spark, data_dir), dealers)
    )
