"""Data-quality reports over the raw topic: payload fields, daily ingest, oversized
messages, city spellings and partition completeness."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from minutely.functions.payload import field_status, parse_events, parse_once, payload_variants
from minutely.functions.text import decode_utf8
from minutely.functions.times import utc_day
from minutely.operators.reports import rank_all
from minutely.schemas import PAYLOAD_WIRE_FIELDS

_STATUSES = ("valid", "null", "wrong_type", "missing")


def field_quality(envelopes: DataFrame, value: str = "value") -> DataFrame:
    """Per payload field: how many judged records hold it valid, null, mistyped or missing.

    Judged records are those whose text yields a JSON object; ``not_object``
    counts all others and repeats on every row. One pass with conditional
    sums, then four output rows.
    """
    once = parse_once(envelopes, [], _m=payload_variants(decode_utf8(value)))
    fields = F.col("_m")
    judged = once.select(
        fields.isNull().alias("not_object"),
        *[field_status(fields, name).alias(f"s{i}") for i, name in enumerate(PAYLOAD_WIRE_FIELDS)],
    )
    sums = [F.count(F.when(F.col("not_object"), 1)).alias("not_object")]
    for i, _ in enumerate(PAYLOAD_WIRE_FIELDS):
        for status in _STATUSES:
            hit = ~F.col("not_object") & (F.col(f"s{i}") == status)
            sums.append(F.count(F.when(hit, 1)).alias(f"f{i}_{status}"))
    totals = judged.agg(*sums)
    rows = [
        F.struct(
            F.lit(name).alias("field"),
            *[F.coalesce(F.col(f"f{i}_{s}"), F.lit(0)).cast("bigint").alias(s) for s in _STATUSES],
        )
        for i, name in enumerate(PAYLOAD_WIRE_FIELDS)
    ]
    exploded = totals.select(F.explode(F.array(*rows)).alias("r"), F.coalesce("not_object", F.lit(0)).cast("bigint").alias("not_object"))
    return exploded.select(
        F.col("r.field").alias("field"),
        F.col("r.valid").alias("valid"),
        F.col("r.null").alias("null_value"),
        F.col("r.wrong_type").alias("wrong_type"),
        F.col("r.missing").alias("missing"),
        "not_object",
    )


def daily_ingest(events: DataFrame) -> DataFrame:
    """Per UTC day: records, and how many lack an object payload, a city or an age, or have a negative age.

    ``events`` come from :func:`minutely.functions.payload.parse_events` with
    ``with_object=True``.
    """
    return events.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("is_object"), 1)).alias("not_object"),
        F.count(F.when(F.col("city").isNull(), 1)).alias("no_city"),
        F.count(F.when(F.col("age").isNull(), 1)).alias("no_age"),
        F.count(F.when(F.col("age") < 0, 1)).alias("negative_age"),
    )


def oversized(envelopes: DataFrame, limit: int = 1024) -> DataFrame:
    """Records whose payload has more than ``limit`` bytes, with the parsed city.

    The size filter runs before any parsing, so only large records are parsed.
    """
    big = envelopes.where(F.octet_length("value") > limit)
    events = parse_events(big, keep=("value",))
    return events.select(
        "partition",
        "offset",
        F.col("ts").alias("timestamp"),
        F.octet_length("value").cast("bigint").alias("bytes"),
        "city",
    )


@F.pandas_udf(StringType())
def fold_city(city: pd.Series) -> pd.Series:
    """Folded spelling of a city: outer white space removed, NFC, Unicode lower case."""
    return city.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())


def name_variants(events: DataFrame) -> DataFrame:
    """City texts that fold to the same spelling as another text, with the group's canonical text.

    Counting per exact text first shrinks the input to one row per spelling,
    so the Python folding step only sees distinct texts.
    """
    return spelling_variants(events.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("records")))


def spelling_variants(counts: DataFrame) -> DataFrame:
    """The variants among city texts, each with its number of ``records``."""
    folded = counts.withColumn("folded", fold_city("city"))
    by_fold = Window.partitionBy("folded")
    ranked = folded.withColumn("texts", F.count(F.lit(1)).over(by_fold)).withColumn(
        "canonical",
        F.first("city").over(by_fold.orderBy(F.col("records").desc(), F.col("city").asc())),
    )
    return ranked.where(F.col("texts") >= 2).select("city", "folded", "canonical", F.col("records").cast("bigint"))


def folded_population(events: DataFrame) -> DataFrame:
    """Events per folded city name, so one city spelled several ways counts once.

    Per folded form: the canonical spelling (most records, ties by smallest
    text), the number of distinct spellings, the population and its rank.
    Counting per exact text first leaves one row per spelling for the Python
    folding step.
    """
    counts = events.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("records"))
    folded = counts.withColumn("folded", fold_city("city"))
    grouped = folded.groupBy("folded").agg(
        F.min_by("city", F.struct((-F.col("records")).alias("neg_records"), F.col("city"))).alias("canonical"),
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("records").cast("bigint").alias("population"),
    )
    ranked = rank_all(grouped, key="folded", total="population")
    return ranked.select("folded", "canonical", "spellings", "population", "rank")


def partition_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): record count, offset and time ranges, and tombstones."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    )
