"""Text and time feature expressions (built-in Spark functions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecast.functions.rules import (
    CODE_FENCE,
    TRACE_SERVING_PATTERN,
    TRACE_TRAINING_PATTERN,
    URL_PATTERN,
    WORD_PATTERN,
)

TRAINING = "training"
SERVING = "serving"


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def has_code_block(text: Column) -> Column:
    return _flag(F.coalesce(text, F.lit("")).contains(CODE_FENCE))


def has_stacktrace(text: Column, profile: str = TRAINING) -> Column:
    pattern = TRACE_TRAINING_PATTERN if profile == TRAINING else TRACE_SERVING_PATTERN
    return _flag(F.coalesce(text, F.lit("")).rlike(pattern))


def has_url(text: Column) -> Column:
    return _flag(F.coalesce(text, F.lit("")).rlike(URL_PATTERN))


def text_feature_columns(title: Column, body: Column, profile: str = TRAINING) -> dict[str, Column]:
    """The six text features; null text counts as ''."""
    t = F.coalesce(title, F.lit(""))
    b = F.coalesce(body, F.lit(""))
    return {
        "title_length": F.length(t).cast("long"),
        "body_length": F.length(b).cast("long"),
        "body_word_count": word_count(b),
        "body_has_code_block": has_code_block(b),
        "body_has_stacktrace": has_stacktrace(b, profile),
        "body_has_url": has_url(b),
    }


def time_feature_columns(ts: Column) -> dict[str, Column]:
    """Hour, weekday (Monday 0), weekend flag and month of a UTC instant."""
    dow = F.weekday(ts)
    return {
        "hour_of_day": F.hour(ts).cast("int"),
        "day_of_week": dow.cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "month": F.month(ts).cast("int"),
    }


def wall_clock_parts(text: Column) -> dict[str, Column]:
    """Hour and weekday read from the digits of ISO text as written, ignoring any offset."""
    local_date = F.substring(text, 1, 10).try_cast("date")
    return {
        "hour": F.substring(text, 12, 2).cast("int"),
        "day_of_week": F.weekday(local_date).cast("int"),
        "month": F.month(local_date).cast("int"),
    }
