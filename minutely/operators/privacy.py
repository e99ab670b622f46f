"""Keeping residents private: coded names, coarse attributes, and erasure from an archive."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutely.functions.times import utc_day
from minutely.operators.quality import fold_city
from minutely.session import materialize

NAMES = ("first_name", "last_name")
_BLOCK = 64


def keyed_code(secret: str, *texts: str) -> Column:
    """HMAC-SHA256 of text columns as lower-case hex; null if any of them is null.

    Each text goes in with its length in front, so different lists of texts
    never make the same message. The plan holds the padded key: keep plans and
    event logs from those who may not learn the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(*[F.concat(F.octet_length(t).cast("string"), F.lit(":"), F.col(t)) for t in texts])
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def deidentify(events: DataFrame, secret: str, k: int) -> DataFrame:
    """Events with a code for the resident, and age band and city only where at least ``k`` residents share them.

    Each resident of a group is counted once before groups are counted, so a
    large city is spread over all tasks.
    """
    band = (F.floor(F.col("age") / 10) * 10).cast("bigint")
    coded = materialize(
        events.select(
            "partition", "offset", utc_day("ts").alias("day"), keyed_code(secret, *NAMES).alias("resident"), band.alias("age_from"), "city"
        )
    )
    residents = coded.where(F.col("resident").isNotNull()).groupBy("age_from", "city", "resident").agg(F.lit(1).alias("one"))
    shared = (
        residents.groupBy("age_from", "city")
        .agg(F.count("one").alias("residents"))
        .where(F.col("residents") >= k)
        .select(F.col("age_from").alias("shared_age"), F.col("city").alias("shared_city"), F.lit(True).alias("shared"))
    )
    same = F.col("age_from").eqNullSafe(F.col("shared_age")) & F.col("city").eqNullSafe(F.col("shared_city"))
    return coded.join(shared, same, "left").select(
        "partition", "offset", "day", "resident", *[F.when(F.col("shared"), F.col(c)).alias(c) for c in ("age_from", "city")]
    )


def spellings_of(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Every exact pair of names among ``events`` that spells a requested resident.

    Names match as city spellings do: without outer white space, letter case
    and Unicode form. Only distinct texts are folded, and only those of requested
    names go on, so the pairs are few.
    """
    pairs = requests.dropna(subset=list(NAMES)).select(*[fold_city(c).alias(f"{c}_folded") for c in NAMES]).distinct()
    for name in NAMES:
        texts = events.where(F.col(name).isNotNull()).select(name).distinct()
        pairs = pairs.join(texts.withColumn(f"{name}_folded", fold_city(name)), f"{name}_folded")
    return pairs.select(*NAMES)
