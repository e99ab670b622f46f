"""Parsing resident payloads.

A payload is parsed leniently, the way the streaming job always has: the text
after leading white space must begin with a complete JSON object; that object
is used and anything after it ignored. Fields are matched by exact name after
unescaping. Text fields accept strings, and the literal text of numbers and
booleans. The age must be a JSON integer within the 32-bit range. Anything
else yields nulls.

Everything here is a Spark expression, so parsing stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutely.functions.text import decode_utf8
from minutely.schemas import (
    PAYLOAD_SCHEMA,
    PAYLOAD_WIRE_FIELDS,
    WIRE_AGE,
    WIRE_CITY,
    WIRE_FIRST_NAME,
    WIRE_LAST_NAME,
)

# Variant type names that hold a JSON integer literal.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1

# JSON as its standard has it: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(text: Column) -> Column:
    """Parse payload text into a struct of the four wire fields."""
    return F.from_json(text, PAYLOAD_SCHEMA, STRICT_JSON)


def payload_keys(text: Column) -> Column:
    """The payload as a map of field name to raw text, or null if not an object.

    Null exactly when the text does not begin with a JSON object (null,
    empty, truncated, an array, a bare JSON null); ``{}`` gives an empty map.
    """
    return F.from_json(text, "map<string,string>", STRICT_JSON)


def payload_variants(text: Column) -> Column:
    """The payload as a map of field name to variant, or null if not an object.

    The variant keeps each value's JSON type, which payload quality checks
    need (a string ``"30"`` and a number ``30`` look alike as text).
    """
    return F.from_json(text, "map<string,variant>", STRICT_JSON)


def parse_once(df: DataFrame, keep: list[Column | str], **parsed: Column) -> DataFrame:
    """Select ``keep`` and each parsed expression as a column, evaluating each expression once per row.

    Taking several fields out of one ``from_json`` would otherwise let the
    optimizer split it into one parse per field, and a filter on a parsed
    field pushed below the projection would parse again. Emitting the parsed
    values from a one-row generator keeps a single parse whatever the later
    projections and filters are; filters on the kept columns still move
    below it.
    """
    row = F.struct(*[expr.alias(name) for name, expr in parsed.items()])
    return df.select(*keep, F.inline(F.array(row)))


def is_object(text: Column) -> Column:
    """True when the text yields a JSON object under the payload rule."""
    return payload_keys(text).isNotNull()


def parse_events(
    envelopes: DataFrame,
    value: str = "value",
    ts: str = "timestamp",
    keep: tuple[str, ...] = (),
    with_object: bool = False,
) -> DataFrame:
    """Parse topic records into resident events.

    One row per record, tombstones and malformed payloads included, with
    columns ``partition, offset, ts, first_name, last_name, age, city``. The
    event time is the record timestamp; the payload has no time of its own.
    ``keep`` carries further envelope columns along; ``with_object`` adds
    ``is_object``, telling whether the payload was a JSON object at all.
    """
    text = decode_utf8(value)
    parsed = {"_p": parse_payload(text), "_t": text}
    if with_object:
        parsed["is_object"] = is_object(text)
    base = ["partition", "offset", F.col(ts).alias("ts"), *keep]
    once = parse_once(envelopes, base, **parsed)
    p = F.col("_p")
    extra = [F.col(c) for c in keep] + ([F.col("is_object")] if with_object else [])
    return once.select(
        "partition",
        "offset",
        "ts",
        scalar_text(p[WIRE_FIRST_NAME], F.col("_t"), WIRE_FIRST_NAME).alias("first_name"),
        scalar_text(p[WIRE_LAST_NAME], F.col("_t"), WIRE_LAST_NAME).alias("last_name"),
        p[WIRE_AGE].alias("age"),
        scalar_text(p[WIRE_CITY], F.col("_t"), WIRE_CITY).alias("city"),
        *extra,
    )


# What the fixed-schema parser makes of a number with a fraction or an exponent
# (``7.10`` becomes ``7.1``), of one out of range, and of ``-0``.
_REWRITTEN_NUMBER = r'^(?:0|-?[0-9]+(?:\.[0-9]+(?:E-?[0-9]+)?|E-?[0-9]+)|"?-?Infinity"?)$'
# A number outside of strings, and all that stands between it and the one before.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\(?s:.))*+")*+)(-?[0-9][0-9.eE+-]*)'


def quote_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string that holds its literal text."""
    return F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')


def scalar_text(field: Column, text: Column, name: str) -> Column:
    """A parsed text field as it was sent, or null when the JSON value was an object or an array.

    The fixed-schema parser renders a nested value as its JSON text and
    rewrites some numbers. Only the rare rows that look like either are parsed
    again, with the value's JSON type kept and numbers as text. That expression
    is named once, so it is computed for those rows alone.
    """
    doubtful = field.startswith("{") | field.startswith("[") | field.rlike(_REWRITTEN_NUMBER)
    typed = F.array(F.from_json(quote_numbers(text), f"`{name}` variant", STRICT_JSON)[name])
    sent = F.transform(typed, lambda v: F.when(~F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)"), F.try_variant_get(v, "$", "string")))
    return F.when(doubtful, F.get(sent, F.lit(0))).otherwise(field)


def variant_kind(v: Column) -> Column:
    """The JSON type name of a variant value, e.g. ``STRING`` or ``BIGINT``."""
    return F.schema_of_variant(v)


def field_status(fields: Column, name: str) -> Column:
    """Classify one payload field as ``missing``, ``null``, ``wrong_type`` or ``valid``.

    ``fields`` is the variant map of :func:`payload_variants`. The age is valid
    only as a JSON integer in the signed 32-bit range; the text fields only as
    JSON strings.
    """
    present = F.map_contains_key(fields, F.lit(name))
    v = F.element_at(fields, F.lit(name))
    kind = variant_kind(v)
    if name == WIRE_AGE:
        as_long = F.try_variant_get(v, "$", "bigint")
        valid = kind.isin(*_INTEGER_KINDS) & as_long.between(_INT32_MIN, _INT32_MAX)
    else:
        valid = kind == F.lit("STRING")
    return (
        F.when(~present, F.lit("missing"))
        .when(kind == F.lit("VOID"), F.lit("null"))
        .when(valid, F.lit("valid"))
        .otherwise(F.lit("wrong_type"))
    )


def has_known_field(keys: Column) -> Column:
    """True when a payload map holds at least one of the four wire field names."""
    cond = F.lit(False)
    for name in PAYLOAD_WIRE_FIELDS:
        cond = cond | F.map_contains_key(keys, F.lit(name))
    return cond


__all__ = [
    "WIRE_AGE",
    "WIRE_CITY",
    "WIRE_FIRST_NAME",
    "WIRE_LAST_NAME",
    "field_status",
    "has_known_field",
    "is_object",
    "parse_events",
    "parse_payload",
    "payload_keys",
    "payload_variants",
]
