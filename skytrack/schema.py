"""Fixed schemas of the message log, the decoded message and the positions table."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a fix message value, in their published order.
MESSAGE_FIELDS = [
    ("name", T.StringType()),
    ("id", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("altitude", T.DoubleType()),
    ("velocity", T.DoubleType()),
    ("timestamp", T.LongType()),
    ("visibility", T.StringType()),
]
MESSAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MESSAGE_FIELDS])
MESSAGE_COLUMNS = [n for n, _ in MESSAGE_FIELDS]

# One row per message of the log, as the log stores it.
LOG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("log_partition", T.IntegerType(), False),
    T.StructField("log_ts", T.TimestampType(), False),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("msg_value", T.BinaryType(), True),
])

# The stored positions table: ten columns, record_id unique, ts_unix never NULL.
POSITIONS_FIELDS = [
    ("record_id", T.StringType()),
    ("id", T.LongType()),
    ("ts_unix", T.LongType()),
    ("ts_utc", T.TimestampType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("altitude_km", T.DoubleType()),
    ("velocity_kmh", T.DoubleType()),
    ("visibility", T.StringType()),
    ("ingested_at", T.TimestampType()),
]
POSITIONS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POSITIONS_FIELDS])
POSITIONS_COLUMNS = [n for n, _ in POSITIONS_FIELDS]

# Raw results of polling the position API.
API_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType(), False),
    T.StructField("object_id", T.LongType(), False),
    T.StructField("polled_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("body", T.StringType(), True),
])

# The catalog of listed objects with their expected altitude and velocity ranges.
OBJECT_CATALOG_SCHEMA = T.StructType([
    T.StructField("object_id", T.LongType(), False),
    T.StructField("object_name", T.StringType(), True),
    T.StructField("object_kind", T.StringType(), True),
    T.StructField("operator_code", T.StringType(), True),
    T.StructField("launch_date", T.DateType(), True),
    T.StructField("alt_min_km", T.DoubleType(), True),
    T.StructField("alt_max_km", T.DoubleType(), True),
    T.StructField("vel_min_kmh", T.DoubleType(), True),
    T.StructField("vel_max_kmh", T.DoubleType(), True),
    T.StructField("listed_at", T.TimestampType(), True),
])

# A caller's grid of latitude/longitude boxes; NULL longitude bounds cover the whole band.
REGION_BOXES_SCHEMA = T.StructType([
    T.StructField("region_id", T.IntegerType(), False),
    T.StructField("region_name", T.StringType(), False),
    T.StructField("lat_lo", T.DoubleType(), False),
    T.StructField("lat_hi", T.DoubleType(), False),
    T.StructField("lon_lo", T.DoubleType(), True),
    T.StructField("lon_hi", T.DoubleType(), True),
])
