"""SparkSession setup with default settings tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# When enabled, the last value of a duplicate JSON key is used, as in most JSON parsers.
ALLOW_DUPLICATE_JSON_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SETTINGS = {
    ALLOW_DUPLICATE_JSON_KEYS_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE use a shuffled hash join for id joins, avoiding a sort, when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has more distinct stages than the default codegen cache holds, so each rerun or micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Every AQE step renders its plan for listeners, which in the default explain mode can take longer than the step itself.
    "spark.sql.ui.explainMode": "simple",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def allow_duplicate_json_keys(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys so an external session can parse scorer replies, unless the option is already set."""
    if spark.conf.get(ALLOW_DUPLICATE_JSON_KEYS_SETTING, None) is None:
        spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS_SETTING, "true")
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the default settings, overridden by `settings`.

    Omit `master` when running under spark-submit. Sessions created elsewhere also work, but call
    `allow_duplicate_json_keys` on them before reading scorer replies.
    """
    builder = SparkSession.builder.appName("touchledger").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
