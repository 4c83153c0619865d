"""Fixes from messages that the ingest rejected, where their sense is clear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_codec import fix_fields, parse_fix, parse_object, text_only, whole_object
from ..schema import MESSAGE_FIELDS
from .quality import MAX_VISIBILITY_CHARS

JSON_SPACE = r"[ \t\n\r]*"
INTEGER = r"-?(?:0|[1-9][0-9]*)"
NUMBER = INTEGER + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NUMBERS = {name: dtype for name, dtype in MESSAGE_FIELDS if not isinstance(dtype, T.StringType)}


def number_in_text(text: Column, dtype: T.DataType) -> Column:
    """The JSON number that is all of ``text`` but white space around it; whole numbers only for whole-number types."""
    pattern = INTEGER if isinstance(dtype, T.LongType) else NUMBER
    return F.regexp_extract(text, f"^{JSON_SPACE}({pattern}){JSON_SPACE}$", 1).try_cast(dtype)


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Decode rejected log rows (with ``msg_key``) again, reading quoted numbers as numbers.

    A missing id is taken from the message key if that is a whole number, and
    visibility text that is too long is dropped. Returns the log columns, the
    eight message fields and ``malformed``.
    """
    log_columns = ["log_offset", "log_partition", "log_ts", "msg_key", "msg_value"]
    text = F.col("msg_value").cast("string")
    variants = T.StructType([T.StructField(name, T.VariantType()) for name in NUMBERS])
    # As in decoding, a one-row generator keeps each parse from being repeated for every field.
    both = F.inline(F.array(F.struct(parse_fix(text).alias("_all"), parse_object(text, variants).alias("_numbers"))))
    parsed = rejected.select(*log_columns, both)
    parsed = parsed.select(*log_columns, whole_object(F.col("_all")).alias("_parsed"), whole_object(F.col("_numbers")).alias("_texts"))
    decoded = parsed.select(*log_columns, "_texts", *fix_fields(ok=F.col("_parsed").isNotNull()))
    for name, dtype in NUMBERS.items():
        decoded = decoded.withColumn(name, F.coalesce(name, number_in_text(text_only(F.col("_texts").getField(name)), dtype)))
    key = F.regexp_extract(F.col("msg_key").cast("string"), "^(-?[0-9]+)$", 1).try_cast("bigint")
    short = F.when(F.char_length("visibility") <= MAX_VISIBILITY_CHARS, F.col("visibility"))
    return decoded.withColumns({"id": F.coalesce("id", F.when(~F.col("malformed"), key)), "visibility": short}).drop("_texts")
