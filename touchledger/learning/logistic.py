"""Attribution by channel odds ratios, from a logistic regression on converting and non-converting users."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.attribution.by_channel import (
    aggregate_by_channel_mix,
    allocate_proportional_credit,
)
from touchledger.functions.times import with_session_timestamp, filter_valid_timestamps
from touchledger.journeys.timeline import Timeline, has_journey
from touchledger.learning.vectors import ChannelVectorizer
from touchledger.operators.ordered import OVERALL
from touchledger.runtime.scratch import materialize


def compute_odds_ratio_credit(
    sessions: DataFrame, conversions: DataFrame, l2_penalty: float = 0.001
) -> DataFrame:
    """Return each channel's `odds_ratio`, and its credit when sessions are weighted by that ratio.

    The model minimizes the mean log loss plus `l2_penalty` times the sum of the squared coefficients.
    """
    vectorizer = ChannelVectorizer(
        filter_valid_timestamps(with_session_timestamp(sessions))
    )
    exposures = _count_exposures(sessions, conversions).withColumn(
        "channel_name", F.explode("channels")
    )
    examples = materialize(
        vectorizer.vectors(exposures, ["example", "label", "users"], F.lit(1))
    )

    coefficients = np.zeros(vectorizer.size)
    if examples.select("label").distinct().count() == 2:
        # MLlib halves the L2 penalty, and stops early unless the tolerance is tight.
        estimator = LogisticRegression(
            regParam=2 * l2_penalty,
            standardization=False,
            weightCol="users",
            tol=1e-15,
            maxIter=500,
        )
        coefficients = estimator.fit(examples).coefficients.toArray()
    odds_ratios = materialize(vectorizer.as_rows(np.exp(coefficients), "odds_ratio"))
    return allocate_proportional_credit(
        aggregate_by_channel_mix(sessions, conversions), odds_ratios, "odds_ratio"
    )


def _count_exposures(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count users by label (has a journey) and channel set (of their first journey, or else of all their sessions)."""
    first_order_at = OVERALL.min(F.when(has_journey(), F.col("at")))
    timeline = Timeline.of(sessions, conversions).with_journey_sizes()
    annotated_sessions = timeline.annotate(bought_at=first_order_at).sessions()
    return (
        annotated_sessions.where(
            F.col("bought_at").isNull() | (F.col("at") < F.col("bought_at"))
        )
        .groupBy(
            "user_id", F.col("bought_at").isNotNull().cast("double").alias("label")
        )
        .agg(F.sort_array(F.collect_set("channel_name")).alias("channels"))
        .groupBy("channels", "label")
        .agg(F.count("*").alias("users"), F.min("user_id").alias("example"))
    )
