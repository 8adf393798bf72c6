"""Parse and validate the scorer's logged replies.

A valid reply is `{"statusCode": 200, "value": [{"conversion_id": ..., "session_id": ..., "ihc": ...}]}`.
Bodies are parsed as VARIANT, which, unlike a fixed schema, distinguishes the number 200 from the string "200". A body
with duplicate JSON keys is invalid, unless the session has `runtime.session.ALLOW_DUPLICATE_JSON_KEYS_SETTING` set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.evaluation import with_pushdown_barrier
from touchledger.functions.metrics import total
from touchledger.operators.skew import salted_join
from touchledger.quality.weights import misses_one
from touchledger.runtime.scratch import materialize
from touchledger.scoring.verdicts import MIN_ERROR_STATUS, SUCCESS_CODES

# JSON-encoded values of partialFailureErrors that mean no error.
EMPTY_ERROR_VALUES = ("null", "false", "[]", "{}", '""')


def _extract_json_number(document: Column, path: str) -> Column:
    """Return the value at `path` if it is a JSON number. Without the type check, strings and booleans would be cast too."""
    value_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(
        ~value_type.isin("STRING", "BOOLEAN"),
        F.try_variant_get(document, path, "double"),
    )


def _text(document: Column, path: str) -> Column:
    """Return the value at `path` if it is a JSON string, the only JSON type that can be cast to binary."""
    return F.try_variant_get(document, path, "binary").cast("string")


def deduplicate_replies(log_df: DataFrame) -> DataFrame:
    """Deduplicate the reply log by `response_id`."""
    return log_df.dropDuplicates(["response_id"])


def with_validation_result(replies_df: DataFrame) -> DataFrame:
    """Add `failure` (the first failed check, or null if the reply is valid) and `items` (its array of weights)."""
    # The parser ignores anything after the first JSON value. Append a sentinel to the body to detect trailing text.
    sentinel = F.xxhash64("body")
    wrapped_body = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    parsed = F.col("parsed")
    is_single_object = F.col("body").rlike(r"\A\s*\{") & F.try_variant_get(
        parsed, "$[1]", "bigint"
    ).eqNullSafe(sentinel)

    errors_json = F.to_json(
        F.try_variant_get(parsed, "$[0].partialFailureErrors", "variant")
    )
    has_errors = ~errors_json.isin(*EMPTY_ERROR_VALUES) & ~_extract_json_number(
        parsed, "$[0].partialFailureErrors"
    ).eqNullSafe(0)
    failure = (
        F.when(F.col("http_status").isNull(), "no_reply")
        .when(F.col("http_status") >= MIN_ERROR_STATUS, "http_error")
        .when(~is_single_object, "bad_body")
        .when(
            ~_extract_json_number(parsed, "$[0].statusCode")
            .isin(*SUCCESS_CODES)
            .eqNullSafe(True),
            "bad_status",
        )
        .when(has_errors, "partial_failure")
    )
    items = F.try_variant_get(parsed, "$[0].value", "array<variant>")
    parsed_df = replies_df.withColumn("parsed", with_pushdown_barrier(wrapped_body))
    return parsed_df.withColumns({"failure": failure, "items": items}).drop("parsed")


def get_failed_replies(log_df: DataFrame) -> DataFrame:
    """Return the failed attempts, each with its failure reason and whether it was the request's final attempt."""
    failed_df = with_validation_result(log_df).where(F.col("failure").isNotNull())
    attempts_df = failed_df.select(
        "response_id",
        "request_id",
        "attempt",
        "http_status",
        F.col("failure").alias("reason"),
    )
    attempts_df = materialize(attempts_df.distinct())
    last_attempts_df = log_df.groupBy("request_id").agg(
        F.max("attempt").alias("last_attempt")
    )
    is_final = F.col("attempt") == F.col("last_attempt")
    return salted_join(attempts_df, last_attempts_df, ["request_id"]).select(
        *attempts_df.columns, is_final.alias("is_final")
    )


def _get_accepted_replies(log_df: DataFrame) -> DataFrame:
    http_ok_df = deduplicate_replies(
        log_df.where(F.col("http_status") < MIN_ERROR_STATUS)
    )
    return with_validation_result(http_ok_df).where(F.col("failure").isNull())


def _extract_item_fields(item: Column) -> list[Column]:
    """Extract an item's three fields, each null if it is missing or has the wrong type. Other fields are dropped."""
    return [
        _text(item, "$.conversion_id").alias("conversion_id"),
        _text(item, "$.session_id").alias("session_id"),
        _extract_json_number(item, "$.ihc").alias("ihc"),
    ]


def explode_reply_items(log_df: DataFrame) -> DataFrame:
    """Explode the accepted replies into one row per item, numbered from 1, without further validation."""
    items_df = _get_accepted_replies(log_df).select(
        "response_id", "request_id", F.posexplode("items").alias("place", "item")
    )
    item_no = (F.col("place") + 1).alias("item_no")
    return items_df.select(
        "response_id", item_no, "request_id", *_extract_item_fields(F.col("item"))
    )


def items_to_weights(items_df: DataFrame) -> DataFrame:
    """Map reply items to the schema of the weights table."""
    return items_df.select(F.col("conversion_id").alias("conv_id"), "session_id", "ihc")


def get_latest_weights(log_df: DataFrame) -> DataFrame:
    """Return each conversion's weights from the latest accepted reply that has complete items for it.

    Duplicate items within a reply resolve to the last occurrence. Weight sums and IDs are not validated.
    """
    reply_weights_df = (
        explode_reply_items(log_df)
        .dropna()
        .groupBy("response_id", "conversion_id", "session_id")
        .agg(F.max_by("ihc", "item_no").alias("ihc"))
        .groupBy("response_id", "conversion_id")
        .agg(F.collect_list(F.struct("session_id", "ihc")).alias("weights"))
    )
    # Each collected array comes from a single reply, so its size is bounded by one log row.
    latest_df = reply_weights_df.groupBy("conversion_id").agg(
        F.max_by("weights", "response_id").alias("weights")
    )
    return items_to_weights(latest_df.select("conversion_id", F.inline("weights")))


def audit_replies(log_df: DataFrame) -> DataFrame:
    """Check each accepted reply against its request, returning one row per reply, conversion and finding."""
    requested = F.transform(
        "conversion_ids",
        lambda conv_id: _build_audit_entry(False, conv_id, F.lit(None), F.lit(None)),
    )
    returned = F.transform(
        "items", lambda item: _build_audit_entry(True, *_extract_item_fields(item))
    )
    entries_df = _get_accepted_replies(log_df).select(
        "response_id", F.inline(F.concat(requested, F.coalesce(returned, F.array())))
    )

    is_item = F.col("is_item")
    has_items = F.bool_or(is_item)
    checks = {
        "omitted": ~has_items,
        "unasked": F.bool_and(is_item),
        "incomplete": F.bool_or(
            is_item & (F.col("session_id").isNull() | F.col("ihc").isNull())
        ),
        "repeated_session": F.count("session_id") > F.count_distinct("session_id"),
        "negative_weight": F.bool_or(F.col("ihc") < 0),
        "wrong_sum": has_items & misses_one(total("ihc")),
    }
    return (
        entries_df.where(F.col("conversion_id").isNotNull())
        .groupBy("response_id", "conversion_id")
        .agg(
            F.array_compact(
                F.array(
                    *(F.when(condition, name) for name, condition in checks.items())
                )
            ).alias("findings")
        )
        .select("response_id", "conversion_id", F.explode("findings").alias("finding"))
    )


def _build_audit_entry(
    is_item: bool, conversion_id: Column, session_id: Column, ihc: Column
) -> Column:
    """Build a struct for one occurrence of a conversion, in either the request or a reply item."""
    return F.struct(
        F.lit(is_item).alias("is_item"),
        conversion_id.alias("conversion_id"),
        session_id.cast("string").alias("session_id"),
        ihc.cast("double").alias("ihc"),
    )
