"""Conversion propensity per session, predicted from the session and the user's strictly earlier events."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.metrics import or_zero
from touchledger.functions.times import SECONDS_PER_HOUR, SECONDS_PER_WEEK
from touchledger.journeys.build import ENGAGEMENT_FLAGS
from touchledger.journeys.timeline import Timeline, is_conversion
from touchledger.operators.ordered import EARLIER, LATER
from touchledger.runtime.scratch import materialize

# Counts are scaled as n / (n + k), which is monotonic but below 1, so shared ids and bots cannot dominate the fit.
_VISITS_HALF_SATURATION = 5
_ORDERS_HALF_SATURATION = 2


def _feature_columns() -> dict[str, Column]:
    past_sessions = F.col("past.sessions")
    past_orders = F.col("past.orders")
    features = {
        "is_new": past_sessions == 0,
        "has_ordered": past_orders > 0,
        "visits": past_sessions / (past_sessions + _VISITS_HALF_SATURATION),
        "orders": past_orders / (past_orders + _ORDERS_HALF_SATURATION),
        "time_away": or_zero(
            F.log1p((F.col("at") - F.col("past.previous_at")) / SECONDS_PER_HOUR)
        ),
        **{flag: F.col(flag) == 1 for flag in ENGAGEMENT_FLAGS},
    }
    return {name: value.cast("double") for name, value in features.items()}


def build_labelled_sessions(
    sessions: DataFrame, conversions: DataFrame, horizon: int = SECONDS_PER_WEEK
) -> DataFrame:
    """Materialize features and a `converted` label (order within `horizon` seconds) for sessions with valid times."""
    # Rows with the same timestamp share the first row's history, which prevents leakage from within that second.
    is_first_in_second = ~F.col("previous_at").eqNullSafe(F.col("at"))
    history = F.when(
        is_first_in_second, F.struct("at", "sessions", "orders", "previous_at")
    )
    annotated_sessions = (
        Timeline.of(sessions, conversions)
        .with_journey_sizes(
            orders=EARLIER.count(is_conversion()), previous_at=EARLIER.max("at")
        )
        .annotate(
            inherited=EARLIER.max(history),
            next_order_at=LATER.min(F.when(is_conversion(), F.col("at"))),
        )
        .sessions()
        .withColumn("past", F.coalesce(history, "inherited"))
    )
    converted = (F.col("next_order_at") - F.col("at") <= horizon).eqNullSafe(True)
    features = [value.alias(name) for name, value in _feature_columns().items()]
    return materialize(
        annotated_sessions.select(
            "session_id", "at", converted.alias("converted"), "channel_name", *features
        )
    )


def train(labelled_sessions: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to labelled sessions and save it to `model_path`, which must not exist yet."""
    feature_names = list(_feature_columns())
    examples = labelled_sessions.select(
        F.col("converted").cast("double").alias("label"), "channel_name", *feature_names
    )
    # One all-zero example per class acts as a prior, so the fit is defined even if a class is missing.
    prior = labelled_sessions.sparkSession.range(2, numPartitions=1).select(
        "id", F.lit(None), *[F.lit(0.0)] * len(feature_names)
    )
    stages = [
        # Add a prefix because categories need a non-empty name, which empty channel names and the prior rows lack.
        SQLTransformer(
            statement="SELECT *, concat_ws(':', 'channel', channel_name) AS category FROM __THIS__"
        ),
        StringIndexer(
            inputCol="category", outputCol="channel_no", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="channel_no", outputCol="channel"),
        VectorAssembler(inputCols=["channel", *feature_names], outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5),
    ]
    Pipeline(stages=stages).fit(examples.union(prior)).save(model_path)


def predict(labelled_sessions: DataFrame, model_path: str) -> DataFrame:
    """Return `session_id`, `converted` and the `probability` predicted by the saved model."""
    predictions = PipelineModel.load(model_path).transform(labelled_sessions)
    return predictions.select(
        "session_id",
        "converted",
        vector_to_array("probability")[1].alias("probability"),
    )
