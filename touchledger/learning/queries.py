"""Model-based queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.times import parse_instant
from touchledger.learning import (
    holdouts,
    incrementality,
    logistic,
    propensity,
    segments,
    spend_models,
    weight_model,
)
from touchledger.reporting import daily
from touchledger.runtime.scratch import create_scratch_folder
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import HOLDOUTS
from touchledger.sources.store import TableStore


def logistic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's conversion odds ratio and the credit attributed from it."""
    source = SourceFolder(spark, data_dir)
    return logistic.compute_odds_ratio_credit(source.sessions, source.conversions)


def learn_stored_weights(
    spark: SparkSession,
    data_dir: str,
    split: str = "2025-02-15",
    model_path: str | None = None,
) -> DataFrame:
    """Train an attribution model on stored weights before `split`, and return later weights with its predictions."""
    source = SourceFolder(spark, data_dir)
    model_path = model_path or f"{create_scratch_folder(spark, 'model')}/weights"
    pair_features = weight_model.build_pair_features(
        source.weights, source.sessions, source.conversions
    )
    is_train = F.col("order_at") < parse_instant(split)
    weight_model.train(pair_features.where(is_train), model_path)
    predictions = weight_model.predict(pair_features.where(~is_train), model_path)
    return predictions.select("conv_id", "session_id", "ihc", "predicted_ihc")


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    train_before: str = "2025-02-22",
    predict_from: str = "2025-03-01",
    model_path: str | None = None,
) -> DataFrame:
    """Predict the seven-day conversion probability of each session from `predict_from` onward.

    The one-week gap after `train_before` lets the training labels mature.
    """
    source = SourceFolder(spark, data_dir)
    model_path = model_path or f"{create_scratch_folder(spark, 'model')}/propensity"
    labelled_sessions = propensity.build_labelled_sessions(
        source.sessions, source.conversions
    )
    propensity.train(
        labelled_sessions.where(F.col("at") < parse_instant(train_before)), model_path
    )
    return propensity.predict(
        labelled_sessions.where(F.col("at") >= parse_instant(predict_from)), model_path
    )


def media_mix_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's revenue per unit of spend from daily totals, to cross-check journey-based attribution."""
    source = SourceFolder(spark, data_dir)
    return spend_models.fit_media_mix(source.sessions, source.costs, source.conversions)


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve of equal-split revenue against daily spend for each channel."""
    source = SourceFolder(spark, data_dir)
    return spend_models.fit_response_curves(
        daily.equal_split_report(source.sessions, source.costs, source.conversions)
    )


def forecast_channel_spend(
    spark: SparkSession, data_dir: str, start: str = "2025-03-18", days: int = 14
) -> DataFrame:
    """Return each channel's forecast and actual daily spend from `start` onward."""
    source = SourceFolder(spark, data_dir)
    return spend_models.forecast_spend(
        daily.daily_spend(source.sessions, source.costs), start, days
    )


def journey_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster journeys into five segments by channel mix, and store each segment's centroid."""
    source = SourceFolder(spark, data_dir)
    segmentation = segments.segment_journeys(source.sessions, source.conversions)
    TableStore.temporary(spark).replace(
        segments.SEGMENT_PROFILES, segmentation.profiles
    )
    return segmentation.journeys


def channel_incrementality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an observational estimate of each channel's incremental orders, with a 95% confidence interval."""
    source = SourceFolder(spark, data_dir)
    return incrementality.incremental_orders(
        source.sessions, source.costs, source.conversions
    )


def audit_holdout_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validity checks for each holdout test: arm sizes, exposure versus assignment, and pre-test balance."""
    source = SourceFolder(spark, data_dir)
    return holdouts.audit_holdout_assignments(
        source.read(HOLDOUTS), source.sessions, source.conversions
    )


def holdout_test_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout test's lift in orders, with its standard error and the channel's equal-split credit."""
    source = SourceFolder(spark, data_dir)
    return holdouts.compute_holdout_lift(
        source.read(HOLDOUTS), source.sessions, source.conversions
    )


def calibrate_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily equal-split report with each channel's credit calibrated to the lift from its holdout tests."""
    source = SourceFolder(spark, data_dir)
    report = daily.equal_split_report(source.sessions, source.costs, source.conversions)
    return holdouts.calibrate_report(report, holdout_test_lift(spark, data_dir))
