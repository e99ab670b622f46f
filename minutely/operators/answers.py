"""Both service answers as they stood at the end of each past hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutely.operators.reports import ratio, top_per_group
from minutely.operators.traffic import with_row

_HOUR = 3600
#: Spans of 1, 2, 4, ... hours; the longest is about 60 years.
_LEVELS = 20
_FIELDS = ("avg_age", "event_count")


def _hour() -> Column:
    """Hours from the Unix epoch to a record's ``timestamp``."""
    return F.floor(F.unix_seconds("timestamp") / _HOUR).alias("hour")


def _changes(decoded: DataFrame) -> DataFrame:
    """What each hour's updates add to a city's totals (``hour``, ``city``, ``product``, ``population``).

    An hour's updates of a key are first reduced to the last value of each
    field, so a key has at most one row for each hour.
    """
    keyed = decoded.where(F.col("window_start").isNotNull() & F.col("city").isNotNull())
    latest = keyed.groupBy("window_start", "city", _hour()).agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("offset", c))).alias(c) for c in _FIELDS]
    )
    by_key = Window.partitionBy("window_start", "city").orderBy("hour")
    so_far = latest.select("city", "hour", "window_start", *[F.max(c).over(by_key)[c].alias(c) for c in _FIELDS])
    totals = so_far.withColumns(
        {
            "product": F.coalesce(F.col("avg_age") * F.col("event_count"), F.lit(0.0)),
            "population": F.coalesce("event_count", F.lit(0)),
        }
    )
    added = [(F.col(c) - F.lag(c, 1, 0).over(by_key)).alias(c) for c in ("product", "population")]
    return totals.select("city", "hour", *added).groupBy("city", "hour").agg(
        F.sum("product").alias("product"), F.sum("population").alias("population")
    )


def _spans(first: str, end: str) -> Column:
    """The fewest aligned spans of 1, 2, 4, ... hours that make up the hours from ``first`` to before ``end``."""

    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level).cast("bigint")
        low, high = F.ceil(F.col(first) / size), F.floor(F.col(end) / size)
        span = lambda taken, number: F.when((low < high) & taken, F.struct(level.alias("level"), number.alias("number")))
        return F.array(span(low % 2 == 1, low), span(high % 2 == 1, high - 1))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_LEVELS - 1)), at_level)))


def answer_history(decoded: DataFrame, k: int = 10) -> DataFrame:
    """Average age and the ``k`` largest cities over the keyed table at the end of each hour with updates.

    ``decoded`` holds decoded changelog records with their ``timestamp``. A
    city's population holds until its next change. That period is cut into few
    aligned spans, each span keeps its ``k`` largest cities, and an hour looks
    only at the spans around it: the work follows the number of changes, not
    cities times hours.
    """
    hours = decoded.select(_hour()).distinct()
    changes = _changes(decoded)
    by_city = Window.partitionBy("city").orderBy("hour")
    held = changes.select(
        "city", "hour", F.sum("population").over(by_city).alias("population"), F.lead("hour").over(by_city).alias("next")
    )
    held = with_row(held, hours.agg((F.max("hour") + 1).alias("end"))).withColumn("end", F.coalesce("next", "end"))
    spans = held.select("city", "population", F.explode(_spans("hour", "end")).alias("span")).select("city", "population", "span.*")
    largest = top_per_group(spans, ["level", "number"], k, "city", "population").drop("rank")

    level = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level")
    around = hours.select("hour", level).withColumn("number", F.floor(F.col("hour") / F.pow(F.lit(2), F.col("level"))))
    ranked = top_per_group(around.join(largest, ["level", "number"]), ["hour"], k, "city", "population")

    # One row for each hour.
    per_hour = changes.groupBy("hour").agg(F.sum("product").alias("product"), F.sum("population").alias("population"))
    in_time = Window.orderBy("hour")
    totals = hours.join(per_hour, "hour", "left").select(
        "hour", ratio(F.sum("product").over(in_time), F.sum("population").over(in_time)).alias("average")
    )
    as_of = F.timestamp_seconds((F.col("hour") + 1) * _HOUR).alias("as_of")
    return ranked.join(totals, "hour").select(as_of, "rank", "city", "population", "average")
