"""Validation of raw scoring requests and the batch all-or-nothing rule.

Each payload is JSON text. It is parsed once into a VARIANT, whose per-field
type tells a missing key (SQL null), a JSON null (``VOID``) and a wrong type
(``BIGINT``, ``OBJECT`` ...) apart, which a typed ``from_json`` cannot. Every
check is a built-in expression, so validation is a map-only projection;
invalid rows keep their reasons in an ``errors`` array instead of failing the
job, and are written to a quarantine table by the job that owns the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.rules import TRACE_SERVING_PATTERN, TRACE_TRAINING_PATTERN, parse_instant
from closecast.functions.text import wall_clock_parts

REQUIRED = ["title", "repo", "author_association", "user_login", "created_at"]
FIELDS = ["title", "body", "repo", "author_association", "user_login", "created_at"]
# ISO 8601 date-time: 'T' or a space, optional fraction, optional 'Z' or numeric offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\z"

VALIDATED_COLUMNS = [
    "request_id", "is_valid", "title", "body", "repo", "author_association", "user_login", "created_at", "errors",
]


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _field_text(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "string")


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    The parser ignores text after a complete value, so the text must also parse as the only element of an array
    and as the value of a field; no text can follow it in both.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"payload":'), text, F.lit("}")))
    whole = element.isNotNull() & member.isNotNull() & F.variant_get(element, "$[1]", "variant").isNull()
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT") & whole, F.lit(False))


def parse_payload(requests: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``_obj`` (payload is a JSON object), per-field ``_t_*`` types and ``_s_*`` text."""
    v = F.try_parse_json(F.col(payload))
    cols = {"_obj": is_json_object(F.col(payload))}
    for f in FIELDS:
        cols[f"_t_{f}"] = _field_type(v, f)
        cols[f"_s_{f}"] = _field_text(v, f)
    return requests.withColumns(cols)


def _errors() -> Column:
    checks = []
    for f in FIELDS:
        t = F.col(f"_t_{f}")
        if f in REQUIRED:
            checks.append(F.when(t.isNull(), F.lit(f"{f}: missing")))
        checks.append(F.when(t.isNotNull() & (t != F.lit("STRING")), F.lit(f"{f}: not a string")))
    created = F.col("_s_created_at")
    bad_time = (F.col("_t_created_at") == F.lit("STRING")) & (
        ~created.rlike(ISO_DATETIME) | parse_instant(created).isNull()
    )
    checks.append(F.when(bad_time, F.lit("created_at: not an ISO 8601 date-time")))
    field_errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return F.when(~F.col("_obj"), F.array(F.lit("payload: not a JSON object"))).otherwise(field_errors)


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: validity, typed fields for valid rows (nulls otherwise) and errors."""
    parsed = parse_payload(requests).withColumn("errors", _errors())
    ok = F.size("errors") == 0
    values = {
        "title": F.col("_s_title"),
        "body": F.coalesce(F.col("_s_body"), F.lit("")),
        "repo": F.col("_s_repo"),
        "author_association": F.col("_s_author_association"),
        "user_login": F.col("_s_user_login"),
        "created_at": parse_instant(F.col("_s_created_at")),
    }
    extra = [c for c in requests.columns if c not in ("request_id", "payload")]
    return parsed.select(
        "request_id",
        ok.alias("is_valid"),
        *[F.when(ok, col).alias(name) for name, col in values.items()],
        "errors",
        F.when(ok, F.col("_s_created_at")).alias("created_at_text"),
        *extra,
    )


def batch_envelope(validated: DataFrame) -> DataFrame:
    """Per batch: size, invalid count, the all-or-nothing verdict and request ids in position order."""
    batched = validated.where(F.col("batch_id").isNotNull())
    agg = batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
        F.array_sort(F.collect_list(F.struct("pos", "request_id"))).alias("_members"),
    )
    return agg.select(
        "batch_id", "total", "invalid",
        ((F.col("invalid") == 0) & (F.col("total") >= 1)).alias("accepted"),
        F.transform("_members", lambda m: m["request_id"]).alias("request_ids"),
    )


def serving_feature_skew(validated: DataFrame) -> DataFrame:
    """Where the request-time feature rules differ from the training rules on valid requests."""
    valid = validated.where(F.col("is_valid"))
    body = F.coalesce(F.col("body"), F.lit(""))
    local = wall_clock_parts(F.col("created_at_text"))
    out = valid.select(
        "request_id",
        F.when(body.rlike(TRACE_TRAINING_PATTERN), 1).otherwise(0).cast("int").alias("trace_train"),
        F.when(body.rlike(TRACE_SERVING_PATTERN), 1).otherwise(0).cast("int").alias("trace_serve"),
        F.hour("created_at").cast("int").alias("hour_utc"),
        local["hour"].alias("hour_local"),
        F.weekday("created_at").cast("int").alias("dow_utc"),
        local["day_of_week"].alias("dow_local"),
    )
    differs = (
        (F.col("trace_train") != F.col("trace_serve"))
        | (F.col("hour_utc") != F.col("hour_local"))
        | (F.col("dow_utc") != F.col("dow_local"))
    )
    return out.withColumn("differs", differs)
