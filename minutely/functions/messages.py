"""Wire formats: changelog messages for window statistics and resident event payloads."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutely.functions.payload import STRICT_JSON, parse_once
from minutely.functions.text import decode_utf8
from minutely.functions.times import parse_instant
from minutely.schemas import (
    CHANGELOG_VALUE_SCHEMA,
    WIRE_AGE,
    WIRE_AVG_AGE,
    WIRE_CITY,
    WIRE_COUNT,
    WIRE_EVENT_TIME,
    WIRE_FIRST_NAME,
    WIRE_LAST_NAME,
)

# Text form of a window start used as the changelog message key.
KEY_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Text form of the window start inside a changelog value.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def message_key(window_start: Column | str) -> Column:
    """The changelog key: the window start as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    col = F.col(window_start) if isinstance(window_start, str) else window_start
    return F.date_format(F.to_utc_timestamp(col, F.current_timezone()), KEY_FORMAT)


def stats_value(
    window_start: str = "window_start",
    avg_age: str = "avg_age",
    event_count: str = "event_count",
    city: str = "city",
) -> Column:
    """The changelog value: one compact JSON object per window statistic.

    Fields in order ``eventTime, avg_wiek, count, miasto zamieszkania``; the
    time as ``YYYY-MM-DDTHH:MM:SS.000Z``; null fields omitted; non-ASCII
    written as UTF-8.
    """
    record = F.struct(
        F.col(window_start).alias(WIRE_EVENT_TIME),
        F.col(avg_age).alias(WIRE_AVG_AGE),
        F.col(event_count).alias(WIRE_COUNT),
        F.col(city).alias(WIRE_CITY),
    )
    return F.to_json(record, {"timestampFormat": EVENT_TIME_FORMAT, "timeZone": "UTC"})


def encode_stats(stats: DataFrame) -> DataFrame:
    """Render window statistics as changelog messages, carrying the key columns along."""
    return stats.select(
        "window_start",
        "city",
        message_key("window_start").alias("key"),
        stats_value().alias("value"),
    )


def decode_stats(records: DataFrame, value: str = "value", keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Decode changelog records into typed window statistics with their position.

    ``window_start`` needs an ISO-8601 instant with a zone; ``avg_age`` a JSON
    number; ``event_count`` a JSON integer; ``city`` a JSON string, taken
    exactly. A value that is not a JSON object gives nulls in all four. The
    message key is ignored. ``keep`` names record columns carried along.
    """
    kept = [c for c in keep if c in records.columns]
    once = parse_once(records, ["partition", "offset", *kept], _v=F.from_json(decode_utf8(value), CHANGELOG_VALUE_SCHEMA, STRICT_JSON))
    parsed = F.col("_v")
    city = parsed[WIRE_CITY]
    return once.select(
        "partition",
        "offset",
        parse_instant(parsed[WIRE_EVENT_TIME]).alias("window_start"),
        parsed[WIRE_AVG_AGE].alias("avg_age"),
        parsed[WIRE_COUNT].alias("event_count"),
        F.when(F.schema_of_variant(city) == "STRING", F.try_variant_get(city, "$", "string")).alias("city"),
        *kept,
    )


# Escapes the producer's JSON encoder writes for quote, backslash and these
# control characters; any other character below U+0020, U+007F and every
# character above it is written as \uXXXX (UTF-16 code units, lower-case hex).
_SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def _escape_char(c: Column) -> Column:
    code = F.ascii(c)
    unicode_escape = F.regexp_replace(F.lower(F.hex(F.encode(c, "UTF-16BE"))), "(.{4})", r"\\u$1")
    out = None
    for raw, escaped in _SHORT_ESCAPES.items():
        out = (F.when(c == F.lit(raw), F.lit(escaped)) if out is None else out.when(c == F.lit(raw), F.lit(escaped)))
    return out.when((code < 32) | (code > 126), unicode_escape).otherwise(c)


# Runs of characters the producer writes as they are (printable ASCII other
# than quote and backslash), or any single other character.
_TOKENS = r"[\x20-\x7e&&[^\"\\\\]]+|(?s:.)"


def ascii_json_string(text: Column) -> Column:
    """A JSON string literal for ``text`` with every non-ASCII character escaped, as the producer writes it.

    The text is cut into runs of plain printable ASCII and single other
    characters, so only the special characters go through the escape step.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKENS), 0)
    escaped = F.array_join(F.transform(tokens, lambda t: F.when(F.length(t) > 1, t).otherwise(_escape_char(t))), "")
    plain = ~text.rlike("[\\x00-\\x1f\"\\\\\\x7f-\\x{10FFFF}]")
    return F.concat(F.lit('"'), F.when(plain, text).otherwise(escaped), F.lit('"'))


def event_value(
    first_name: str = "first_name",
    last_name: str = "last_name",
    age: str = "age",
    city: str = "city",
) -> Column:
    """A resident event payload in the producer's wire format, as UTF-8 bytes.

    ``{"imi\\u0119": "...", "nazwisko": "...", "wiek": 30, "miasto zamieszkania": "..."}``:
    wire field names in producer order, ``", "`` and ``": "`` separators,
    null fields omitted, every non-ASCII character escaped. Built from
    Spark expressions only; strings without special characters pass through
    unchanged.
    """
    parts = [
        (WIRE_FIRST_NAME, ascii_json_string(F.col(first_name))),
        (WIRE_LAST_NAME, ascii_json_string(F.col(last_name))),
        (WIRE_AGE, F.col(age).cast("string")),
        (WIRE_CITY, ascii_json_string(F.col(city))),
    ]
    fields = [
        F.when(F.col(src).isNotNull(), F.concat(F.lit(json.dumps(name) + ": "), text))
        for (name, text), src in zip(parts, (first_name, last_name, age, city))
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *fields), F.lit("}")).cast("binary")
