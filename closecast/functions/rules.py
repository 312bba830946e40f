"""Column expressions for the rules shared by cleaning, features and scoring.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Login fragments that mark an automated author (compared on the lower-cased login).
BOT_LOGIN_SUFFIX = "[bot]"
BOT_LOGIN_FRAGMENTS = ("dependabot", "github-actions", "renovate", "pre-commit-ci")
BOT_USER_TYPE = "Bot"

COMPLETED = "completed"
DEFAULT_HORIZON_HOURS = 168

# Non-whitespace runs as Python's str.split() sees them: whitespace is the Unicode
# space separators, tab to carriage return, U+001C to U+001F and U+0085.
WORD_PATTERN = r"[^\p{Z}\t-\r\x1c-\x1f\x85]+"
# Stack-trace rule used when features are built for training and evaluation.
TRACE_TRAINING_PATTERN = r"Traceback|\.py:\p{Nd}+"
# Stack-trace rule used by the request-time (serving) feature path.
TRACE_SERVING_PATTERN = r'Traceback|Error:|Exception:|File "'
URL_PATTERN = r"https?://"
CODE_FENCE = "```"

MICROS_PER_HOUR = 3_600_000_000.0


def parse_instant(text: Column) -> Column:
    """ISO 8601 text to a UTC instant: 'T' or a space, optional fraction, 'Z' or an offset.

    Null and unparsable text give null, and so does a time or a year alone.
    """
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), text.try_cast("timestamp"))


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``; exact to the microsecond (168 h + 1 s stays above 168)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)


def login_is_bot_name(login: Column) -> Column:
    lowered = F.lower(login)
    cond = lowered.endswith(BOT_LOGIN_SUFFIX)
    for fragment in BOT_LOGIN_FRAGMENTS:
        cond = cond | lowered.contains(fragment)
    return F.coalesce(cond, F.lit(False))


def user_is_bot_type(user_type: Column) -> Column:
    return F.coalesce(user_type == F.lit(BOT_USER_TYPE), F.lit(False))


def is_bot(login: Column, user_type: Column) -> Column:
    """Automated author: type exactly 'Bot' or a bot-like login. Null user or login is never a bot."""
    return login.isNotNull() & (user_is_bot_type(user_type) | login_is_bot_name(login))


def horizon_target(state_reason: Column, hours_to_close: Column, horizon_hours) -> Column:
    """1 when completed within the horizon (negative durations included), else 0."""
    within = F.coalesce(hours_to_close <= F.lit(horizon_hours), F.lit(False))
    return F.when(F.coalesce(state_reason == F.lit(COMPLETED), F.lit(False)) & within, 1).otherwise(0).cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is zero."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def is_positive(probability: Column, threshold: float = 0.5) -> Column:
    """Predicted class: positive at or above the threshold (0.5 itself is positive)."""
    return probability >= F.lit(threshold)


def serving_band(p: Column) -> Column:
    """Serving preset: high outside [0.35, 0.65], low inside [0.45, 0.55], otherwise medium."""
    return (
        F.when((p >= 0.65) | (p <= 0.35), "high")
        .when((p >= 0.45) & (p <= 0.55), "low")
        .otherwise("medium")
    )


def golden_band(p: Column) -> Column:
    """Golden-set preset: high outside [0.25, 0.75], medium outside [0.4, 0.6], otherwise low."""
    return (
        F.when((p >= 0.75) | (p <= 0.25), "high")
        .when((p >= 0.6) | (p <= 0.4), "medium")
        .otherwise("low")
    )


def seeded_unit(seed: int, salt: str, *keys: Column) -> Column:
    """A uniform value in [0, 1) that depends only on (seed, salt, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def seeded_hash(seed: int, salt: str, *keys: Column) -> Column:
    """A 64-bit ordering key that depends only on (seed, salt, keys)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)


def round_half_away(col: Column, places: int) -> Column:
    """Round half away from zero on the binary value: ``x * 10^places`` to the nearest integer, ties outward.

    Spark's ``round`` rounds the shortest decimal text of a double, so 0.03575
    (stored as 0.0357499999...) would go up; this rounds the stored value.
    """
    scale = float(10 ** places)
    x = F.abs(col.cast("double")) * F.lit(scale)
    whole = F.floor(x)
    rounded = F.when(x - whole >= F.lit(0.5), whole + 1).otherwise(whole)
    return (F.signum(col.cast("double")) * rounded / F.lit(scale)).cast("double")
