"""Listing feature vectors and k-means segmentation by price, bookings, reviews and host response."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, struct

from staylens.functions.hosts import response_score
from staylens.operators.rows import repartition_deterministically
from staylens.operators.statistics import min_max_scale
from staylens.plans.signals import count_booked_days, join_signal, compute_review_rates
from staylens.plans.tables import Tables
from staylens.sources.stores import TableStore, publish
from staylens.workspace import checkpoint, checkpoint_with_metrics

# Maps each scaled feature to its source column, in feature vector order.
FEATURES = {
    "price_scaled": "price",
    "booked_scaled": "booked_days",
    "review_scaled": "Review_rate",
    "response_scaled": "response_score",
}
NUM_SEGMENTS = 5

_MAX_ITERATIONS = 500
_MAX_ATTEMPTS = 20


def scale_features(
    listings: DataFrame, booked_days: DataFrame, review_rates: DataFrame
) -> DataFrame:
    """Min-max scale :data:`FEATURES` to [0, 1] for listings that have all four."""
    base_features = listings.select(
        "id", "price", response_score().alias("response_score")
    ).dropna()
    features = checkpoint(
        join_signal(
            join_signal(base_features.dropDuplicates(["id"]), booked_days), review_rates
        )
    )
    return min_max_scale(features, **FEATURES).select("id", *FEATURES)


def with_vectors(points: DataFrame) -> DataFrame:
    """Assemble the scaled columns into an MLlib vector column, ``features``."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        points
    )


def unpack_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``id`` and one column per element of the ``features`` vector."""
    elements = (f"elements[{index}] AS {name}" for index, name in enumerate(FEATURES))
    return vectors.withColumn("elements", vector_to_array("features")).selectExpr(
        "id", *elements
    )


def segment_listings(
    points: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add each point's k-means ``segment`` and its ``distance`` from that segment's centroid.

    Segments are numbered from 1 in order of their lowest id.
    """
    clustered = checkpoint(_assign_clusters(points, num_segments, seed))
    centroids = (
        clustered.groupBy("cluster")
        .agg(
            expr("min(id) AS first_id"),
            *(expr(f"avg({f}) AS mean_{f}") for f in FEATURES),
        )
        .selectExpr(
            "sort_array(collect_list(struct(first_id, * EXCEPT (first_id)))) AS centres"
        )
        .selectExpr("posexplode(centres) AS (place, centre)")
        .selectExpr("place + 1 AS segment", "centre.*")
    )
    squared_distance = " + ".join(
        f"power({feature} - mean_{feature}, 2)" for feature in FEATURES
    )
    return clustered.join(broadcast(centroids), "cluster").selectExpr(
        *points.columns, "segment", f"sqrt({squared_distance}) AS distance"
    )


def _assign_clusters(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``cluster``, which takes ``k`` values, or one per distinct point if there are fewer."""
    distinct_points, metrics = checkpoint_with_metrics(
        points.groupBy(*FEATURES).count(), rows="count(*)"
    )
    if metrics["rows"] <= k:
        return points.withColumn("cluster", struct(*FEATURES))
    train_df = with_vectors(
        repartition_deterministically(distinct_points, list(FEATURES), metrics["rows"])
    )
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="cluster", maxIter=_MAX_ITERATIONS
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setParams(initSteps=2 + attempt, seed=seed + attempt).fit(
            train_df
        )
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} steps")
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(with_vectors(points)).drop("features")
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_ATTEMPTS} attempts"
    )


def _load_scaled_features(tables: Tables) -> DataFrame:
    booked_days = count_booked_days(tables.calendar)
    review_rates = compute_review_rates(tables.reviews)
    return scale_features(tables.listings, booked_days, review_rates)


def listing_feature_vectors(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Store one scaled feature vector per listing for training; return its elements as columns."""
    vectors = with_vectors(_load_scaled_features(Tables(spark, data_dir))).select(
        "id", "features"
    )
    return unpack_vectors(publish(vectors, "listing_features", store))


def listing_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster listings into five market segments by price, bookings, reviews and host response."""
    return segment_listings(_load_scaled_features(Tables(spark, data_dir)), seed=seed)
