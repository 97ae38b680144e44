"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import defaults
from stallbook.analytics.loyalty import compute_rfm_metrics
from stallbook.session import shuffle_partitions, run_concurrently
from stallbook.storage.scratch import stage_and_measure
from stallbook.warehouse.star import Star

_RFM_COLUMNS = ("recency_days", "count_order", "customer_money")

_NUM_INITS = 3


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    report_date: date = defaults.REPORT_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with k-means on the standardised logarithms of recency, frequency and spend.

    Segments are numbered from 0 in ascending order of spend. If there are fewer distinct feature vectors than
    segments, each vector forms its own segment.
    """
    log_features = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    }
    customers, metrics = stage_and_measure(
        compute_rfm_metrics(Star.read(spark, data_dir), report_date),
        size=F.count("*"),
        **{
            f"{name}_mean": F.round(F.avg(value), 9)
            for name, value in log_features.items()
        },
        **{
            f"{name}_spread": F.round(F.stddev_pop(value), 9)
            for name, value in log_features.items()
        },
    )
    if not any(metrics[f"{name}_spread"] for name in log_features):
        return customers.withColumn("segment", F.lit(0))
    features = F.array(
        *(
            (value - metrics[f"{name}_mean"]) / (metrics[f"{name}_spread"] or 1)
            for name, value in log_features.items()
        )
    )

    # Deduplicate feature vectors into weighted points. Sorting makes the seeded initialisation deterministic.
    point_counts = customers.groupBy(features.alias("point")).count()
    point_counts = point_counts.repartition(
        shuffle_partitions(spark), "point"
    ).sortWithinPartitions("point")
    points = point_counts.select(
        array_to_vector("point").alias("features"), "count"
    ).persist()
    try:
        segments = min(segments, points.count())
        models = run_concurrently(
            spark,
            *(
                partial(_fit_kmeans, points, segments, seed)
                for seed in range(_NUM_INITS)
            ),
        )
        best_model = min(
            models, key=lambda model: _model_selection_key(model, metrics["size"])
        )
    finally:
        points.unpersist()

    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    assigned = best_model.transform(
        customers.withColumn("features", array_to_vector(features))
    )
    return assigned.select(
        *customers.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit weighted k-means.

    One initialisation step per segment finds enough distinct centroids even if the points form fewer, dense clusters.
    """
    return KMeans(
        k=segments,
        seed=seed,
        weightCol="count",
        initSteps=segments,
        tol=1e-3,
        maxIter=100,
    ).fit(points)


def _model_selection_key(model: KMeansModel, customers: int) -> tuple[int, float]:
    num_nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_nonempty_clusters, round(model.summary.trainingCost / customers, 9)
