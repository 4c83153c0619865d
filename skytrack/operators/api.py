"""Raw API poll results: flatten, classify and turn into fix messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_codec import encode_fix, parse_object, whole_object

# Measurements the position API does not report, filled on accepted polls.
DEFAULT_ALTITUDE_KM = 408.0
DEFAULT_VELOCITY_KMH = 27600.0
DEFAULT_VISIBILITY = "daylight"

_BODY_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("position", T.StructType([
        T.StructField("latitude", T.VariantType()),
        T.StructField("longitude", T.VariantType()),
    ])),
])

# A decimal number written as text, optionally surrounded by white space.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _coordinate(prefix: str) -> Column:
    """A JSON number, or text holding a decimal number; NULL for anything else.

    Reads the ``<prefix>_kind``, ``<prefix>_text`` and ``<prefix>_num``
    columns of the parse step.
    """
    kind, text = F.col(f"{prefix}_kind"), F.col(f"{prefix}_text")
    return (F.when(kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL"), F.col(f"{prefix}_num"))
            .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), F.trim(text, F.lit(" \t\n\r\f\u000b")).cast("double")))


def normalize_api_payload(payloads: DataFrame, altitude: float = DEFAULT_ALTITUDE_KM,
                          velocity: float = DEFAULT_VELOCITY_KMH,
                          visibility: str = DEFAULT_VISIBILITY) -> DataFrame:
    """Flatten each poll body into a fix and mark it ``accepted``.

    Accepted: HTTP 200, a body that is one JSON object, numeric coordinates
    and an integer timestamp. Accepted rows get ``id = object_id`` and the
    default measurements; rejected rows get NULL there and nothing invented.
    """
    body = F.col("body")
    # One parse per body, behind a one-row generator so later filters are not
    # pushed down with the parse inlined into each of their terms.
    parse = F.struct(parse_object(body, _BODY_SCHEMA).alias("_all"))
    step = payloads.select("poll_id", "object_id", "polled_at", "http_status", F.inline(F.array(parse)))
    step = step.select("poll_id", "object_id", "polled_at", "http_status", whole_object(F.col("_all")).alias("_p"))
    step = step.withColumn("_ok", F.col("_p").isNotNull())
    step = step.select("poll_id", "object_id", "polled_at", "http_status", "_ok",
                       F.col("_p.position.latitude").alias("_lat"), F.col("_p.position.longitude").alias("_lon"),
                       F.col("_p.timestamp").alias("_ts"))
    step = step.select("poll_id", "object_id", "polled_at", "http_status", "_ok", "_ts",
                       F.schema_of_variant("_lat").alias("_lat_kind"), F.try_variant_get("_lat", "$", "string").alias("_lat_text"),
                       F.try_variant_get("_lat", "$", "double").alias("_lat_num"),
                       F.schema_of_variant("_lon").alias("_lon_kind"), F.try_variant_get("_lon", "$", "string").alias("_lon_text"),
                       F.try_variant_get("_lon", "$", "double").alias("_lon_num"))
    df = step.select("poll_id", "object_id", "polled_at", "http_status",
                     F.when(F.col("_ok"), _coordinate("_lat")).alias("latitude"),
                     F.when(F.col("_ok"), _coordinate("_lon")).alias("longitude"),
                     F.when(F.col("_ok"), F.col("_ts")).alias("timestamp"))
    accepted = ((F.col("http_status") == 200) & F.col("latitude").isNotNull()
                & F.col("longitude").isNotNull() & F.col("timestamp").isNotNull())
    df = df.withColumn("accepted", accepted)

    def on_accepted(c: Column) -> Column:
        return F.when(F.col("accepted"), c)

    return df.select(
        "poll_id", "object_id", "polled_at", "http_status",
        on_accepted(F.col("object_id")).alias("id"),
        "latitude", "longitude",
        on_accepted(F.lit(float(altitude))).alias("altitude"),
        on_accepted(F.lit(float(velocity))).alias("velocity"),
        "timestamp",
        on_accepted(F.lit(visibility)).alias("visibility"),
        "accepted")


def api_poll_outcomes(normalized: DataFrame) -> DataFrame:
    """Per polled object: polls, HTTP errors, unparseable bodies, accepted
    polls, stale repeats of an earlier accepted response, last good poll."""
    n = normalized
    per_ts = (n.filter("accepted").groupBy("object_id", "timestamp")
              .agg((F.count(F.lit(1)) - 1).alias("_repeats")))
    stale = per_ts.groupBy("object_id").agg(F.sum("_repeats").alias("stale"))
    per_obj = n.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("http_status") != 200).alias("http_errors"),
        F.count_if((F.col("http_status") == 200) & ~F.col("accepted")).alias("unparseable"),
        F.count_if("accepted").alias("accepted"),
        F.max(F.when(F.col("accepted"), F.col("polled_at"))).alias("last_ok_at"))
    return (per_obj.join(stale, "object_id", "left")
            .select("object_id", "polls", "http_errors", "unparseable", "accepted",
                    F.coalesce("stale", F.lit(0)).cast("long").alias("stale"), "last_ok_at"))


def api_outages(normalized: DataFrame) -> DataFrame:
    """Runs of failed polls of the API, over all objects, from the first failure to recovery.

    Polls are taken in the order of ``polled_at``, then ``poll_id``. A poll's
    number is how many accepted polls came before it, so the polls of an outage
    share a number with the accepted poll that ends it. They are counted within
    minutes, and a small table of minutes gives each its first number.
    ``recovered_at`` is NULL for an outage that still lasts.
    """
    micros = F.coalesce(F.unix_micros("polled_at"), F.lit(0))
    polls = normalized.select("poll_id", "object_id", "polled_at", "http_status", "accepted",
                              F.floor(micros / F.lit(60_000_000)).alias("_minute"))
    good = F.col("accepted").cast("long")
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = polls.groupBy("_minute").agg(F.sum(good).alias("_good"))
    minutes = minutes.select("_minute", F.coalesce(F.sum("_good").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("_minute").orderBy("polled_at", "poll_id").rowsBetween(Window.unboundedPreceding, -1)
    polls = polls.withColumn("_within", F.coalesce(F.sum(good).over(inside), F.lit(0))).join(minutes, "_minute")

    failed = ~F.col("accepted")
    first = F.min(F.when(failed, F.struct("polled_at", "poll_id"))).alias("_start")
    runs = polls.groupBy((F.col("_first") + F.col("_within")).alias("_number")).agg(
        first, F.max(F.when(failed, F.col("polled_at"))).alias("last_failed_at"),
        F.max(F.when(F.col("accepted"), F.col("polled_at"))).alias("recovered_at"),
        F.count_if(failed).alias("failed_polls"), F.count_if(failed & (F.col("http_status") != 200)).alias("http_errors"),
        F.count_distinct(F.when(failed, F.col("object_id"))).alias("objects"))
    return runs.filter("failed_polls > 0").select(
        F.col("_start.poll_id").alias("first_poll_id"), F.col("_start.polled_at").alias("started_at"), "last_failed_at",
        "recovered_at", "failed_polls", "http_errors", "objects")


def api_fixes(normalized: DataFrame, name: str | None = None) -> DataFrame:
    """Accepted polls as message rows: key text, the eight fields and the JSON value."""
    acc = normalized.filter("accepted")
    fields = [F.lit(name).cast("string").alias("name"), "id", "latitude", "longitude", "altitude",
              "velocity", "timestamp", "visibility"]
    rows = acc.select("poll_id", "polled_at", F.col("object_id").cast("string").alias("msg_key"), *fields)
    return rows.withColumn("msg_value", encode_fix(*[F.col(c) for c in
                                                     ("name", "id", "latitude", "longitude", "altitude",
                                                      "velocity", "timestamp", "visibility")]))
