"""Decoding and encoding of fix message values.

A value decodes with the fixed eight-field schema. The parser is strict
(standard JSON only: no single quotes, bare NaN or leading zeros) and types
are never coerced: an integer field given a fraction or text, a number field
given text, or a text field given a number, object or array is NULL while the
other fields keep their values. Text is kept exactly as sent.

Text fields are read as variants so their JSON type can be checked; numeric
fields use the parser's own strict typing. A value is malformed when it is
NULL, not UTF-8, or not one complete JSON object. The parser stops behind the
first JSON value, so a value is parsed as the first element of an array that
ends in a marker: anything else that follows the object breaks that shape.

That costs several times as much as a plain parse, which most messages can do
with: see :func:`is_plain`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import MESSAGE_FIELDS

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_TEXT_FIELDS = {name for name, dtype in MESSAGE_FIELDS if isinstance(dtype, T.StringType)}

# The field of the marker that ends the array around a value.
_END = "~end"
# The field that a plain parse fills if anything in the value did not fit.
_MISFIT = "~misfit"


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The fields of ``text``, which must be one complete UTF-8 JSON object; else NULL."""
    inside = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.BooleanType())]))
    wrapped = F.concat(F.lit("["), F.when(F.is_valid_utf8(text), text), F.lit(f', {{"{_END}": true}}]'))
    return F.from_json(wrapped, inside, JSON_OPTIONS)


def whole_object(parsed: Column) -> Column:
    """The element that :func:`parse_object` found, if it stood alone; else NULL."""
    alone = (F.size(parsed) == 2) & F.coalesce(F.get(parsed, F.lit(1)).getField(_END), F.lit(False))
    return F.when(alone, F.get(parsed, F.lit(0)))


_PARSE_SCHEMA = T.StructType([
    T.StructField(name, T.VariantType() if name in _TEXT_FIELDS else dtype, True)
    for name, dtype in MESSAGE_FIELDS
])


def text_only(v: Column) -> Column:
    """The text of a variant holding a JSON string; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def parse_fix(text: Column) -> Column:
    """The typed parse of a message value, to be read by :func:`whole_object` in a later projection."""
    return parse_object(text, _PARSE_SCHEMA)


_PLAIN_SCHEMA = T.StructType([*(T.StructField(name, dtype) for name, dtype in MESSAGE_FIELDS), T.StructField(_MISFIT, T.StringType())])


def parse_plain(value: Column) -> Column:
    """A fast parse of a message's bytes, right only where :func:`is_plain` holds."""
    return F.from_json(value.cast("string"), _PLAIN_SCHEMA, {**JSON_OPTIONS, "columnNameOfCorruptRecord": _MISFIT})


def is_plain(value: Column, plain: Column) -> Column:
    """Whether the fast parse of ``value`` is sure to equal the typed one.

    Every field must have fitted. The only closing brace is the last byte, so that
    nothing follows the object. A text field must not look like a number, a
    truth value or an array, since the fast parse turns these into text.
    """
    brace = F.lit(b"}")
    alone = value.startswith(F.lit(b"{")) & value.endswith(brace) & ~F.contains(F.substring(value, F.lit(1), F.octet_length(value) - 1), brace)
    sure = plain.getField(_MISFIT).isNull() & alone & F.is_valid_utf8(value.cast("string"))
    for name in sorted(_TEXT_FIELDS):
        text = plain.getField(name)
        sure &= text.isNull() | ((text >= "A") & ~text.startswith("[") & ~text.isin("true", "false"))
    return F.coalesce(sure, F.lit(False))


def fix_fields(parsed: Column | None = None, ok: Column | None = None) -> list[Column]:
    """The eight message fields plus ``malformed`` from the parse step's
    columns (``_parsed`` and ``_ok`` unless given)."""
    parsed = F.col("_parsed") if parsed is None else parsed
    ok = F.col("_ok") if ok is None else ok
    fields = []
    for name, _ in MESSAGE_FIELDS:
        raw = parsed.getField(name)
        value = text_only(raw) if name in _TEXT_FIELDS else raw
        fields.append(F.when(ok, value).alias(name))
    return fields + [(~ok).alias("malformed")]


def encode_fix(*cols: Column) -> Column:
    """UTF-8 JSON bytes of a struct of message fields; NULL fields are left out."""
    return F.encode(F.to_json(F.struct(*cols)), "UTF-8")


def encode_key(id_col: Column) -> Column:
    """Message key: the object id as decimal UTF-8 text, NULL for a NULL id."""
    return F.encode(id_col.cast("string"), "UTF-8")
