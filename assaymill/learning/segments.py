"""Customer segmentation by recency, frequency and monetary value (RFM) using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from assaymill.functions.literals import constant, moment
from assaymill.functions.money import money_total
from assaymill.models.tables import Tables
from assaymill.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "order_count", "revenue")
SEED = 7
MAX_ITERATIONS = 60
# In standard deviations: centroids that move less than this have converged.
CONVERGENCE_TOLERANCE = 0.005


def _standardize_features(rows: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Apply log1p and scale each feature to mean 0 and variance 1; constant features become 0."""
    log_features = [log1p(name) for name in feature_cols]
    stat_exprs = [
        array(avg(x), stddev_pop(x), F.max(x) - F.min(x)) for x in log_features
    ]
    scaled_features = [
        (x - mean) / stddev if value_range else lit(0.0)
        for x, (mean, stddev, value_range) in zip(
            log_features, rows.agg(*stat_exprs).first()
        )
    ]
    return array(*scaled_features)


def _assign_clusters(
    points_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add each point's nearest centroid index (``centre``) and squared ``distance`` to it."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(point[{axis}] - {x!r}D, 2)" for axis, x in enumerate(centroid)
        )
        candidates.append(expr(f"struct({distance} AS distance, {index} AS centre)"))
    return points_df.withColumn("nearest", array_min(array(*candidates))).select(
        *points_df.columns, "nearest.*"
    )


def segment(
    rows: DataFrame, feature_cols: Sequence[str], k: int, order_by: str
) -> DataFrame:
    """Add a ``segment`` column for ``k`` clusters, numbered from 1 by ascending mean ``order_by``.

    There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct points.
    ``rows`` is evaluated multiple times.
    """
    if rows.isEmpty():
        return rows.withColumn("segment", lit(1))

    points_df = rows.withColumn("point", _standardize_features(rows, feature_cols))
    kmeans = KMeans(k=k, seed=SEED, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE)
    model = kmeans.fit(
        points_df.select(array_to_vector(col("point")).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # k-means can leave a cluster empty. Reseed it with the point farthest from its own centroid.
    while True:
        assigned_df = _assign_clusters(points_df, centroids)
        cluster_stats_df = assigned_df.groupBy("centre").agg(
            avg(order_by).alias("mean"),
            F.max(struct("distance", "point")).alias("worst"),
        )
        ranked_clusters = sorted(
            cluster_stats_df.collect(), key=lambda row: (row.mean, row.centre)
        )
        farthest = max(cluster.worst for cluster in ranked_clusters)
        if len(ranked_clusters) == k or farthest.distance == 0:
            break
        centroids = [
            *(centroids[cluster.centre] for cluster in ranked_clusters),
            farthest.point,
        ]

    ranked_cluster_ids = constant(
        [cluster.centre for cluster in ranked_clusters], "array<int>"
    )
    segment_number = array_position(ranked_cluster_ids, col("centre")).cast("int")
    return assigned_df.select(*rows.columns, segment_number.alias("segment"))


def customer_segments(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """Return each buyer's RFM metrics and segment; higher segments have higher mean revenue."""
    tables = Tables.open(spark, folder)
    days_since_last_order = datediff(moment(tables.today), F.max("order_date"))
    rfm_df = tables.fct_order_items.groupBy("customer_id").agg(
        greatest(days_since_last_order, lit(0)).alias("recency_days"),
        count_distinct("order_id").alias("order_count"),
        money_total("line_amount").alias("revenue"),
    )
    return segment(materialize(rfm_df), RFM_FEATURES, segments, order_by="revenue")
