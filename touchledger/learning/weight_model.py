"""A local surrogate model of the stored attribution weights, for journeys that cannot be sent to the external scorer.

A session's weight is modelled as proportional to a product of factors for its position, age and engagement.
A Poisson regression estimates those factors from features that are mean-centred within each journey.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import (
    SECONDS_PER_HOUR,
    with_conversion_timestamp,
    with_session_timestamp,
)
from touchledger.journeys.build import ENGAGEMENT_FLAGS
from touchledger.operators.ordered import EARLIER, OVERALL, OrderedGroups
from touchledger.operators.skew import SkewedGroups, salted_join
from touchledger.runtime.scratch import materialize


def _feature_columns() -> dict[str, Column]:
    is_first = F.col("earlier") == 0
    is_last = F.col("earlier") == F.col("sessions") - 1
    features = {
        "first": is_first,
        "final": is_last,
        "first_of_many": is_first.cast("int") * F.log("sessions"),
        "final_of_many": is_last.cast("int") * F.log("sessions"),
        "age": F.log1p(
            F.greatest(F.col("order_at") - F.col("at"), F.lit(0)) / SECONDS_PER_HOUR
        ),
        **{flag: F.col(flag) == 1 for flag in ENGAGEMENT_FLAGS},
    }
    return {name: value.cast("double") for name, value in features.items()}


def build_pair_features(
    pairs: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Add the model's features and `order_at` to (`conv_id`, `session_id`) pairs, and materialize the result.

    Pairs whose session or conversion is missing or has an invalid timestamp are dropped.
    """
    session_attributes = with_session_timestamp(sessions).select(
        "session_id", "at", *ENGAGEMENT_FLAGS
    )
    orders = with_conversion_timestamp(conversions).select(
        "conv_id", F.col("at").alias("order_at")
    )
    skewed_journeys = SkewedGroups.find(pairs, ["conv_id"])
    joined = salted_join(
        salted_join(pairs, session_attributes, ["session_id"]),
        orders,
        ["conv_id"],
        heavy=skewed_journeys,
    )
    valid_pairs = materialize(joined.dropna(subset=["at", "order_at"]))

    features = _feature_columns()
    annotated_pairs = (
        OrderedGroups.of(
            valid_pairs, ["conv_id"], ["at", "session_id"], skewed_journeys
        )
        .annotate(earlier=EARLIER.count(), sessions=OVERALL.count())
        .annotate(
            **{f"all_{name}": OVERALL.sum(value) for name, value in features.items()}
        )
        .rows
    )
    centred_features = [
        (value - F.col(f"all_{name}") / F.col("sessions")).alias(name)
        for name, value in features.items()
    ]
    return materialize(
        annotated_pairs.select(
            *pairs.columns,
            "order_at",
            (-F.log("sessions")).alias("equal_share"),
            *centred_features,
        )
    )


def train(pair_features: DataFrame, model_path: str) -> None:
    """Fit the model to pair features labelled with `ihc` and save it to `model_path`, which must not exist yet."""
    examples = pair_features.select(
        F.greatest("ihc", F.lit(0.0)).alias("label"), "equal_share", *_feature_columns()
    )
    # A single-session journey with full credit is consistent with any model, and lets the fit succeed on empty input.
    one_row = pair_features.sparkSession.range(1, numPartitions=1)
    dummy_example = one_row.select(
        *(F.lit(1.0 if name == "label" else 0.0) for name in examples.columns)
    )
    stages = [
        VectorAssembler(inputCols=list(_feature_columns()), outputCol="features"),
        GeneralizedLinearRegression(
            family="poisson", offsetCol="equal_share", regParam=1e-4, tol=1e-3
        ),
    ]
    Pipeline(stages=stages).fit(examples.union(dummy_example)).save(model_path)


def predict(pair_features: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_ihc` from the saved model, normalized to sum to 1 per conversion."""
    predictions = PipelineModel.load(model_path).transform(pair_features)
    with_totals = OrderedGroups.of(predictions, ["conv_id"], ["session_id"]).annotate(
        journey_score=OVERALL.sum("prediction")
    )
    return with_totals.rows.select(
        *pair_features.columns,
        (F.col("prediction") / F.col("journey_score")).alias("predicted_ihc"),
    )
