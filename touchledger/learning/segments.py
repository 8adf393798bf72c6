"""K-means segmentation of journeys by channel mix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.journeys.mix import JOURNEY_KEY, compute_channel_mix, equal_share
from touchledger.journeys.timeline import Timeline
from touchledger.learning.vectors import ChannelVectorizer
from touchledger.operators.skew import salted_join
from touchledger.runtime.scratch import materialize
from touchledger.sources.schemas import Table

SEGMENT_PROFILES = Table(
    "segment_profiles",
    {"segment": "int", "channel_name": "string", "mean_share": "double"},
    key=("segment", "channel_name"),
)


@dataclass(frozen=True)
class Segmentation:
    """`journeys` holds each journey's segment and squared distance to its centroid; `profiles` holds the centroids."""

    journeys: DataFrame
    profiles: DataFrame


def segment_journeys(
    sessions: DataFrame, conversions: DataFrame, num_segments: int = 5, seed: int = 0
) -> Segmentation:
    """Cluster journeys with k-means on each channel's share of their sessions.

    Journeys with identical shares are clustered as one weighted point, so they always get the same segment.
    """
    shares = F.sort_array(F.collect_list(F.struct("channel_name", "share")))
    journeys = materialize(
        compute_channel_mix(Timeline.of(sessions, conversions))
        .withColumn("share", equal_share())
        .groupBy(*JOURNEY_KEY, "conv_id")
        .agg(F.sum("touches").alias("sessions"), shares.alias("shares"))
    )
    grouped_by_shares = journeys.groupBy("shares")
    points = materialize(
        grouped_by_shares.agg(
            F.min("conv_id").alias("point"), F.count("*").alias("journeys")
        )
    )
    k = min(num_segments, points.count())
    assignments = (
        _fit_kmeans(points, k, seed)
        if k > 1
        else points.withColumn("segment", F.lit(0))
    )

    # k-means can leave segments empty. Fill each one with the point farthest from its own centroid.
    used_segments = {
        row.segment for row in assignments.select("segment").distinct().collect()
    }
    for empty_segment in sorted(set(range(k)) - used_segments):
        outlier = (
            _compute_centroid_distances(assignments, _compute_centroids(assignments))
            .orderBy(F.desc("distance"), "point")
            .first()
            .point
        )
        assignments = assignments.withColumn(
            "segment",
            F.when(F.col("point") == outlier, empty_segment).otherwise(
                F.col("segment")
            ),
        )

    centroids = materialize(_compute_centroids(assignments))
    point_distances = _compute_centroid_distances(assignments, centroids).join(
        points, "point"
    )
    segmented_journeys = salted_join(journeys, point_distances, ["shares"])
    return Segmentation(
        segmented_journeys.select("conv_id", "sessions", "segment", "distance"),
        centroids,
    )


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> DataFrame:
    coordinates = points.select("*", F.inline("shares"))
    vectors = materialize(
        ChannelVectorizer(coordinates).vectors(
            coordinates, ["point", "journeys"], F.col("share")
        )
    )
    kmeans = KMeans(
        k=num_segments,
        weightCol="journeys",
        predictionCol="segment",
        seed=seed,
        maxIter=100,
        tol=1e-6,
    )
    model = kmeans.fit(vectors)
    return materialize(
        points.join(model.transform(vectors).select("point", "segment"), "point")
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    segment_sizes = assignments.groupBy("segment").agg(F.sum("journeys").alias("size"))
    return (
        assignments.select("segment", "journeys", F.inline("shares"))
        .groupBy("segment", "channel_name")
        .agg(F.sum(F.col("share") * F.col("journeys")).alias("shares"))
        .join(segment_sizes, "segment")
        .select(
            "segment",
            "channel_name",
            (F.col("shares") / F.col("size")).alias("mean_share"),
        )
    )


def _compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute squared distances as the centroid's squared norm plus a correction for the point's non-zero channels."""
    share = F.col("share")
    mean_share = F.col("mean_share")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean_share * mean_share).alias("norm")
    )
    return (
        assignments.select("*", F.inline("shares"))
        .join(centroids, ["segment", "channel_name"])
        .groupBy("point", "segment")
        .agg(F.sum(share * (share - 2 * mean_share)).alias("correction"))
        .join(squared_norms, "segment")
        .withColumn(
            "distance", F.greatest(F.col("norm") + F.col("correction"), F.lit(0.0))
        )
        .select("point", "segment", "distance")
    )
