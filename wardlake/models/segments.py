"""Segment patients by healthcare utilization."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, coalesce, lit, log1p

from wardlake.plans.records import RecordsLike, open_records
from wardlake.reports.patients import rows_per_patient
from wardlake.sources.feeds import CONDITIONS, ENCOUNTERS, MEDICATIONS, PROCEDURES
from wardlake.storage.scratch import materialize

USAGE_FEEDS = (ENCOUNTERS, CONDITIONS, MEDICATIONS, PROCEDURES)
USAGE_COLUMNS = tuple(feed.name for feed in USAGE_FEEDS)


def usage_segments(
    spark: SparkSession, source: RecordsLike, segments: int = 5
) -> DataFrame:
    """Return each patient's encounter, condition, medication and procedure counts, and their `segment`.

    Segments are k-means clusters of ln(1 + count), numbered from 0 in order of increasing utilization.
    Fewer segments are returned if there are too few distinct combinations of counts.
    """
    usage = materialize(
        rows_per_patient(open_records(spark, source), USAGE_FEEDS), "usage"
    )
    return usage.withColumn(
        "segment", _nearest_centroid(sorted(_fit_centroids(usage, segments), key=sum))
    )


def _fit_centroids(usage: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means and return the centroids.

    Patients with identical counts form one weighted point, so iteration cost barely grows with the data.
    """
    points = (
        usage.groupBy(*USAGE_COLUMNS)
        .count()
        .withColumn("features", array(*_log_usage_features()))
    )
    point_count = points.count()
    if min(point_count, segments) < 2:
        return [[0.0] * len(USAGE_COLUMNS)]
    # With very few points, k-means|| initialization can find fewer than k centroids and then fail.
    init_mode = "k-means||" if point_count > 10 * segments else "random"
    k_means = KMeans(
        k=min(point_count, segments),
        weightCol="count",
        initMode=init_mode,
        seed=1,
        maxIter=50,
        tol=0.01,
    )
    return [centroid.tolist() for centroid in k_means.fit(points).clusterCenters()]


def _log_usage_features() -> list[Column]:
    return [coalesce(log1p(name), lit(0.0)) for name in USAGE_COLUMNS]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    features = _log_usage_features()
    distances = array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
