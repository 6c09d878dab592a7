"""Customer segmentation based on the distribution of purchases across categories."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.domain import APPROVED, CATEGORIES
from swipelake.functions.conditions import has_status, present
from swipelake.session import checkpoint_and_measure, run_concurrently


def build_category_profiles(txns: DataFrame, min_txns: int = 10) -> DataFrame:
    """Return approval counts and category shares for customers with at least ``min_txns`` approvals."""
    category = F.col("merch_cat")
    approved = txns.filter(
        has_status(APPROVED) & present("person_name") & category.isin(*CATEGORIES)
    )
    profiles = approved.groupBy("person_name").agg(
        F.count("*").alias("txn_count"),
        *(
            (F.count_if(category == name) / F.count("*")).alias(name)
            for name in CATEGORIES
        ),
    )
    return profiles.filter(F.col("txn_count") >= min_txns)


def cluster_customers(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each customer to a cluster and compute their distance from its centroid.

    K-means can converge to a poor local optimum, so the best fit across several seeds is used.
    """
    shares = F.array(*CATEGORIES)
    points = profiles.withColumn("features", array_to_vector(shares))
    points, metrics = checkpoint_and_measure(
        points, differ=F.min(shares) != F.max(shares)
    )
    if not metrics["differ"]:
        assigned = points.withColumn("cluster_id", F.lit(0))
    else:
        estimators = [
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=50,
                tol=1e-3,
                predictionCol="cluster_id",
            )
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            points.sparkSession, (partial(kmeans.fit, points) for kmeans in estimators)
        )
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(
        assigned.groupBy("cluster_id").agg(
            F.array(*map(F.avg, CATEGORIES)).alias("mean")
        )
    )
    squared_diffs = (
        (F.col(name) - F.col("mean")[i]) ** 2 for i, name in enumerate(CATEGORIES)
    )
    return assigned.join(centroids, "cluster_id").select(
        "person_name",
        "txn_count",
        "cluster_id",
        F.sqrt(sum(squared_diffs)).alias("centre_distance"),
    )
