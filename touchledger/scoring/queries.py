"""Scoring queries over a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.journeys.build import Journeys, compute_journey_sizes
from touchledger.runtime.scratch import materialize
from touchledger.runtime.session import allow_duplicate_json_keys
from touchledger.scoring import replies
from touchledger.sources.folder import SourceFolder
from touchledger.sources.store import TableStore


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the items of accepted scorer replies into weight rows."""
    return replies.explode_reply_items(_read_reply_log(spark, data_dir))


def attribution_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversion's latest valid result from the reply log, as rows of the weights table."""
    return replies.get_latest_weights(_read_reply_log(spark, data_dir))


def response_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed scorer replies in the log, each with its failure reason."""
    return replies.get_failed_replies(_read_reply_log(spark, data_dir))


def scorer_answer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit accepted replies for errors, including those that checking the stored weight sums cannot detect."""
    return replies.audit_replies(_read_reply_log(spark, data_dir))


def _read_reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceFolder(allow_duplicate_json_keys(spark), data_dir).replies
