"""A clean event table: one spelling per city, repaired fields, unusable records set apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutely.functions.payload import STRICT_JSON, parse_events, parse_once, quote_numbers
from minutely.functions.text import decode_utf8
from minutely.operators.quality import spelling_variants
from minutely.operators.windows import merge_window_sums
from minutely.schemas import WIRE_AGE, WIRE_CITY, WIRE_FIRST_NAME, WIRE_LAST_NAME

#: Ages that the producer sends.
AGES = (10, 99)
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_TEXT_FIELDS = {"first_name": WIRE_FIRST_NAME, "last_name": WIRE_LAST_NAME, "city": WIRE_CITY}


def canonical_cities(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each ``city`` by the most frequent of its spellings.

    ``counts`` holds how many ``records`` each exact ``city`` text has. Only
    spellings that change are looked up, so the lookup table is small wherever
    most records are spelled alike.
    """
    changed = spelling_variants(counts).where("city != canonical").select("city", "canonical")
    return rows.join(changed, "city", "left").withColumn("city", F.coalesce("canonical", "city")).select(*rows.columns)


def city_counts(events: DataFrame) -> DataFrame:
    """Records per exact city text."""
    return events.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("records"))


def canonical_stats(sums: DataFrame) -> DataFrame:
    """Merge additive window statistics of all spellings of a city under its most frequent one."""
    counts = sums.where(F.col("city").isNotNull()).groupBy("city").agg(F.sum("event_count").alias("records"))
    merged = merge_window_sums(canonical_cities(sums, counts))
    return merged.select("window_start", "city", "avg_age", "event_count")


def _field(fields: Column, name: str) -> Column:
    """The text of a payload field: of its exact name, else of the first that differs in letter case alone."""
    exact = F.try_element_at(F.filter(fields, lambda e: e.key == name), F.lit(-1))
    similar = F.try_element_at(F.filter(fields, lambda e: F.lower(e.key) == name), F.lit(1))
    value = F.coalesce(exact, similar)["value"]
    return F.when(~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), F.try_variant_get(value, "$", "string"))


def _whole_number(text: Column) -> Column:
    """The value of a JSON number, written in any way, if it is whole."""
    value = F.when(text.rlike(_JSON_NUMBER), text).try_cast("decimal(38, 30)")
    return F.when(value == F.floor(value), value.try_cast("int"))


def repaired_events(records: DataFrame) -> DataFrame:
    """Parse topic records into resident events, repairing what a plain parse loses.

    Field names match in any letter case; an age may be written with a
    fraction or an exponent or as a string, if its value is whole, and becomes
    null outside the producer's range. Returns the columns of ``parse_events``
    and ``value``. Only records that a plain parse leaves incomplete are parsed
    a second time.
    """
    events = parse_events(records, keep=("value",))
    complete = F.col("age").isNotNull()
    for column in _TEXT_FIELDS:
        complete = complete & F.col(column).isNotNull()
    # All numbers are read as text, so a number and a string that holds one look the same.
    fields = F.from_json(quote_numbers(decode_utf8("value")), "map<string,variant>", STRICT_JSON)
    twice = parse_once(events, events.columns, _fields=F.when(~complete, F.map_entries(fields)))
    age = F.coalesce("age", _whole_number(_field(F.col("_fields"), WIRE_AGE)))
    repaired = {c: F.coalesce(c, _field(F.col("_fields"), name)) for c, name in _TEXT_FIELDS.items()}
    return (
        twice.withColumns(repaired | {"age": age})
        .withColumn("age", F.when(F.col("age").between(*AGES), F.col("age")))
        .select(*events.columns)
    )


def is_usable() -> Column:
    """Whether an event has any field at all."""
    return F.coalesce(F.col("first_name"), F.col("last_name"), F.col("city"), F.col("age").cast("string")).isNotNull()
