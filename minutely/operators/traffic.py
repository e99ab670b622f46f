"""Traffic reports per city and hour: volume, activity span, anomalies and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutely.functions.times import utc_hour, utc_minute
from minutely.session import materialize

_HOUR_US = 3600 * 1_000_000


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row of ``df``.

    The one-row side is broadcast on a constant key; its size is one row by
    construction.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def hourly_volume(events: DataFrame) -> DataFrame:
    """Per UTC hour: records, distinct cities, and the busiest city with its record count.

    Counting per (hour, city) first leaves one small row per city and hour, so
    the busiest city is a cheap ``min_by`` over those rows.
    """
    per_city = events.groupBy(utc_hour("ts").alias("hour"), "city").agg(F.count(F.lit(1)).alias("n"))
    best = F.when(F.col("city").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("city")))
    return per_city.groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("city").cast("bigint").alias("cities"),
        F.min_by("city", best).alias("top_city"),
        F.coalesce(F.max(F.when(F.col("city").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("top_city_records"),
    )


def activity_span(events: DataFrame) -> DataFrame:
    """Per city: first and last event time, active one-minute windows, and events."""
    per_minute = (
        events.where(F.col("city").isNotNull())
        .groupBy("city", utc_minute("ts").alias("minute"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    )
    return per_minute.groupBy("city").agg(
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("active_minutes"),
        F.sum("n").cast("bigint").alias("events"),
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Records per (city, UTC hour), the null city included.

    Every hourly report starts from this one small table, so the raw topic is
    read and parsed once per report.
    """
    return events.groupBy("city", utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).cast("bigint").alias("events"))


def hour_range(counts: DataFrame) -> DataFrame:
    """One row: the first and last hour of the counts, and the number of hours between."""
    bounds = counts.agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    return bounds.select(
        "first_hour",
        "last_hour",
        ((F.unix_micros("last_hour") - F.unix_micros("first_hour")) / F.lit(_HOUR_US) + 1).cast("bigint").alias("hours"),
    )


def traffic_anomalies(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """(city, hour) pairs whose event count is at least ``threshold`` standard deviations above the city's mean.

    Mean and population standard deviation run over every hour of the
    table's hour range (records without a city count for the range), hours
    without records counting 0. Zero hours are never materialised: the sums
    of counts and squared counts over busy hours give both moments, and only
    busy hours can exceed a positive threshold.
    """
    all_counts = materialize(hourly_counts(events))
    counts = all_counts.where(F.col("city").isNotNull())
    moments = counts.groupBy("city").agg(
        F.sum(F.col("events").cast("decimal(38,0)")).alias("s1"),
        F.sum((F.col("events").cast("decimal(19,0)") * F.col("events").cast("decimal(19,0)"))).alias("s2"),
    )
    stats = with_row(moments, hour_range(all_counts).select("hours"))
    h = F.col("hours").cast("decimal(38,0)")
    variance = ((h * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")) / (F.col("hours").cast("double") ** 2)
    stats = stats.select(
        "city",
        (F.col("s1").cast("double") / F.col("hours").cast("double")).alias("mean"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("stddev"),
    )
    scored = counts.join(stats, "city").where(F.col("stddev") > 0)
    scored = scored.withColumn("z", (F.col("events") - F.col("mean")) / F.col("stddev"))
    return scored.where(F.col("z") >= threshold).select("city", "hour", "events", "mean", "stddev", "z")


def hourly_profile(all_counts: DataFrame) -> DataFrame:
    """Mean events per (city, hour of day), over the times that hour of day occurs in the counts' hour range."""
    counts = all_counts.where(F.col("city").isNotNull())
    profile = counts.groupBy("city", F.hour("hour").alias("hour_of_day")).agg(F.sum("events").alias("total"))
    since_first = F.pmod(F.col("hour_of_day") - F.hour("first_hour"), F.lit(24))
    times = F.floor((F.col("hours") - 1 - since_first) / 24) + 1
    return with_row(profile, hour_range(all_counts).select("first_hour", "hours")).select(
        "city", "hour_of_day", (F.col("total") / times).alias("rate")
    )


def forecast_hourly(events: DataFrame, horizon: int = 24) -> DataFrame:
    """Forecast events per city for the ``horizon`` hours after the last hour seen.

    Each city's forecast for an hour is its mean count at that hour of day
    over the observed days (a seasonal mean). Future hours are generated per
    city with ``sequence``, never as a product with another table.
    """
    all_counts = materialize(hourly_counts(events))
    profile = hourly_profile(all_counts)
    last = hour_range(all_counts).select("last_hour")
    cities = with_row(profile.select("city").distinct(), last)
    future = cities.select(
        "city",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        "last_hour",
    ).select(
        "city",
        F.col("step").cast("int").alias("step"),
        F.timestamp_micros(F.unix_micros("last_hour") + F.col("step") * F.lit(_HOUR_US)).alias("hour"),
    )
    future = future.withColumn("hour_of_day", F.hour("hour"))
    joined = future.join(profile, ["city", "hour_of_day"], "left")
    return joined.select("city", "hour", "step", F.coalesce(F.col("rate"), F.lit(0.0)).alias("forecast"))
