"""Strict parsing of the date and time text in the source tables.

Instants are whole seconds since 1970 in UTC, kept in a column named `at`. Working with numbers keeps
every result independent of the session's time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.evaluation import with_pushdown_barrier

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def try_parse_date(date_column: str) -> Column:
    """The date, if the text is a real day written yyyy-MM-dd; else null."""
    text = F.col(date_column)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def try_parse_timestamp(date_column: str, time_column: str) -> Column:
    """The instant, if the date is valid and the time is HH:mm:ss from 00:00:00 to 23:59:59; else null."""
    text = F.concat(date_column, F.lit(" "), time_column, F.lit("Z"))
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}Z\z"),
        F.unix_seconds(text.try_cast("timestamp")),
    )


def with_session_timestamp(sessions: DataFrame) -> DataFrame:
    """Add `at` to session rows; it is null where the date or time is invalid."""
    return sessions.withColumn("at", try_parse_timestamp("event_date", "event_time"))


def with_conversion_timestamp(conversions: DataFrame) -> DataFrame:
    """Add `at` to conversion rows; it is null where the date or time is invalid."""
    return conversions.withColumn("at", try_parse_timestamp("conv_date", "conv_time"))


def filter_valid_timestamps(rows: DataFrame) -> DataFrame:
    """Keep the rows that have an `at`."""
    return rows.withColumn("at", with_pushdown_barrier("at")).where(
        F.col("at").isNotNull()
    )


def to_utc_date(seconds: Column) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def parse_iso_datetime(text: str) -> datetime:
    """Read a parameter that is an ISO date or timestamp. A date means midnight, and no offset means UTC."""
    moment = datetime.fromisoformat(text.strip())
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def parse_instant(text: str) -> int:
    """Like `parse_moment`, but as a value to compare `at` with."""
    return (parse_iso_datetime(text) - _EPOCH) // timedelta(seconds=1)
