"""Properties of the keyed statistics table: batch splits and replays do not change it.

The update sequences are generated and made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from minutely.functions.messages import decode_stats, encode_stats
from minutely.session import run_dir
from minutely.streaming import table as stats_table
from tests.compare import assert_keyed_equal, rows_of

T0 = dt.datetime(2024, 1, 1)

updates = st.lists(
    st.tuples(
        st.integers(0, 2),  # window minute
        st.sampled_from(["A", "B", " A", "Ą"]),  # city spellings, kept apart
        st.one_of(st.none(), st.floats(10, 99, allow_nan=False)),  # mean age, maybe absent
        st.one_of(st.none(), st.integers(0, 50)),  # count, maybe absent
    ),
    min_size=1,
    max_size=25,
)


def _expected(items):
    table = {}
    for minute, city, avg, cnt in items:
        cur = table.setdefault((T0 + dt.timedelta(minutes=minute), city), [None, None])
        if avg is not None:
            cur[0] = avg
        if cnt is not None:
            cur[1] = cnt
    return [(k[0], k[1], v[0], v[1]) for k, v in table.items()]


def _items_df(spark, items, first_seq):
    rows = [
        (T0 + dt.timedelta(minutes=m), c, a, n, (1, "", first_seq + i))
        for i, (m, c, a, n) in enumerate(items)
    ]
    return spark.createDataFrame(
        rows,
        "window_start timestamp, city string, avg_age double, event_count bigint, "
        "seq struct<source:int,doc_id:string,offset:bigint>",
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=updates, cuts=st.lists(st.integers(0, 25), max_size=4), replay=st.booleans())
def test_any_batch_split_and_replay_give_the_same_table(spark, items, cuts, replay):
    folder = run_dir(spark, "upsert-property")
    bounds = sorted({0, len(items), *[c for c in cuts if c <= len(items)]})
    for b, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = _items_df(spark, items[lo:hi], lo)
        stats_table.write_items(part, folder, f"b{b:04d}")
        if replay:
            stats_table.write_items(part, folder, f"b{b:04d}")
    got = rows_of(stats_table.read_table(spark, folder).where(F.col("city").isNotNull()))
    assert_keyed_equal(got, _expected(items), 2)


stats_rows = st.lists(
    st.tuples(
        st.integers(0, 10**6),  # window number (minutes from the epoch start used below)
        st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)),
        st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
        st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=stats_rows)
def test_decoding_undoes_encoding(spark, rows):
    data = [(T0 + dt.timedelta(minutes=m), c, a, n) for m, c, a, n in rows]
    stats = spark.createDataFrame(data, "window_start timestamp, city string, avg_age double, event_count bigint")
    msgs = encode_stats(stats).select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.col("value").cast("binary").alias("value")
    )
    back = decode_stats(msgs, keep=()).select("window_start", "city", "avg_age", "event_count")
    assert sorted(map(repr, rows_of(back))) == sorted(map(repr, [tuple(r) for r in data]))
