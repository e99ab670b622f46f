"""Small handmade inputs with known answers: parsing, windows and late rows, upserts and answers.

All names, cities and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from minutely.functions.messages import decode_stats
from minutely.functions.payload import parse_events
from minutely.operators import reports, traffic
from minutely.operators.upsert import latest_per_field, split_keyed
from minutely.operators.windows import window_stats
from minutely.schemas import ENVELOPE_SCHEMA
from minutely.session import run_dir
from minutely.sources.topics import stream_topic
from minutely.streaming import jobs as streams
from tests.compare import assert_keyed_equal, assert_rows_equal, rows_of

T0 = dt.datetime(2024, 1, 1)


def _minute(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


BASE = '{"imię":"A","nazwisko":"B","wiek":30,"miasto zamieszkania":"X"}'

PARSE_CASES = [
    (BASE, ("A", "B", 30, "X")),
    ('{"imi\\u0119":"A","nazwisko":"B","wiek":30,"miasto zamieszkania":"X"}', ("A", "B", 30, "X")),
    (BASE.replace("30", "-5"), ("A", "B", -5, "X")),
    (BASE.replace("30", "null"), ("A", "B", None, "X")),
    (BASE.replace("30", '"30"'), ("A", "B", None, "X")),
    (BASE.replace("30", "30.0"), ("A", "B", None, "X")),
    (BASE.replace("30", "30.5"), ("A", "B", None, "X")),
    (BASE.replace("30", "true"), ("A", "B", None, "X")),
    (BASE.replace("30", "3000000000"), ("A", "B", None, "X")),
    ('{"wiek":30,"extra":1}', (None, None, 30, None)),
    ('{"WIEK":30,"miasto zamieszkania":"X"}', (None, None, None, "X")),
    ('{"wiek":30,"miasto zamieszkania":7}', (None, None, 30, "7")),
    ('{"wiek":30,', (None, None, None, None)),
    ("not json", (None, None, None, None)),
    ("{}", (None, None, None, None)),
    ("", (None, None, None, None)),
    (None, (None, None, None, None)),
    ("[" + BASE + "]", (None, None, None, None)),
    (" \n" + BASE + BASE.replace('"A"', '"Z"'), ("A", "B", 30, "X")),
    ('{"miasto zamieszkania":{"x":1},"imię":"{not nested"}', ("{not nested", None, None, None)),
    ('{"miasto zamieszkania":[1,2],"nazwisko":"[x]"}', (None, "[x]", None, None)),
    ('{"nazwisko":"7.5","x":{"nazwisko":9.9}}', (None, "7.5", None, None)),
    ('{"x":{"nazwisko":1.5},"nazwisko":7.10}', (None, "7.10", None, None)),
    ('{"nazwisko":1.50,"nazwisko":8.20}', (None, "8.20", None, None)),
    ('{"\\u006eazwisko":7.10}', (None, "7.10", None, None)),
    ('{"nazwisko":1E400,"imię":-0}', ("-0", "1E400", None, None)),
    ('{"miasto zamieszkania":"{\\"x\\":1}","nazwisko":true}', (None, "true", None, '{"x":1}')),
]


def _envelopes(spark, values, times=None):
    rows = [
        Row(key=None, value=None if v is None else v.encode("utf-8"), topic="raw_topic", partition=0, offset=i,
            timestamp=(times[i] if times else T0), timestampType=0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_payload_parsing_cases(spark):
    env = _envelopes(spark, [v for v, _ in PARSE_CASES])
    got = {r["offset"]: (r["first_name"], r["last_name"], r["age"], r["city"]) for r in parse_events(env).collect()}
    for i, (_, expected) in enumerate(PARSE_CASES):
        assert got[i] == expected, PARSE_CASES[i][0]


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Deliberately corrupted bytes, made up for the test.
    raw = b'{"nazwisko":"G\xc4\xff\xfe\x85bala","wiek":1}'
    env = spark.createDataFrame([Row(key=None, value=raw, topic="t", partition=0, offset=0, timestamp=T0, timestampType=0)], ENVELOPE_SCHEMA)
    row = parse_events(env).first()
    assert row["last_name"] == json.loads(raw.decode("utf-8", "replace"))["nazwisko"] == "G\ufffd\ufffd\ufffd\ufffdbala"
    assert row["age"] == 1


def _write_batch(spark, folder, i, rows):
    times = [T0 + dt.timedelta(seconds=s) for s, _, _ in rows]
    values = [f'{{"wiek":{a},"miasto zamieszkania":"{c}"}}' for _, c, a in rows]
    env = _envelopes(spark, values, times)
    env.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i}")
    time.sleep(0.05)


def test_windows_updates_and_late_rows(spark):
    folder = run_dir(spark, "golden-windows")
    batches = [
        [(10, "A", 20), (59.999, "A", 40), (60, "A", 60), (30, "B", 10)],
        [(20, "A", 90), (210, "B", 50)],
        [(40, "B", 30)],
        [(45, "A", 99), (70, "A", 20)],
    ]
    for i, b in enumerate(batches):
        _write_batch(spark, f"{folder}/topic", i, b)
    emitted = []

    def collect(batch, batch_id):
        emitted.extend((batch_id, r["window_start"], r["city"], r["avg_age"], r["event_count"]) for r in batch.collect())

    q = streams.start_window_job(
        stream_topic(spark, f"{folder}/topic/*", max_files_per_trigger=1), f"{folder}/checkpoint", on_batch=collect
    )
    streams.run(q)
    expected = [
        (0, _minute(0), "A", 30.0, 2), (0, _minute(0), "B", 10.0, 1), (0, _minute(1), "A", 60.0, 1),
        (1, _minute(0), "A", 50.0, 3), (1, _minute(3), "B", 50.0, 1),
        (2, _minute(0), "B", 20.0, 2),
        (3, _minute(1), "A", 40.0, 2),
    ]
    assert sorted(emitted, key=str) == sorted(expected, key=str)


UPSERTS = [
    # seq, window minute, city, avg_age, event_count (made-up values)
    (0, 0, "A", 30.0, 2),
    (1, 0, "B", 10.0, 1),
    (2, 0, "A", 50.0, 3),
    (3, 0, "A", 50.0, 3),
    (4, 1, "A", 60.0, 1),
    (5, 0, None, 70.0, 4),
    (6, 0, "C", None, 2),
    (7, 0, "B", None, 2),
    (8, None, "A", 20.0, 1),
]


def _changes(spark, rows):
    data = [
        (seq, None if w is None else T0 + dt.timedelta(minutes=w), c, a, n) for seq, w, c, a, n in rows
    ]
    return spark.createDataFrame(data, "seq bigint, window_start timestamp, city string, avg_age double, event_count bigint")


def _resolve(spark, rows):
    keyed, rejected = split_keyed(_changes(spark, rows), ("window_start", "city"))
    table = latest_per_field(keyed, ("window_start", "city"), ("avg_age", "event_count"), "seq")
    return table, rejected


def test_upsert_and_answers(spark):
    table, rejected = _resolve(spark, UPSERTS)
    assert_keyed_equal(
        rows_of(table),
        [(_minute(0), "A", 50.0, 3), (_minute(0), "B", 10.0, 2), (_minute(0), "C", None, 2), (_minute(1), "A", 60.0, 1)],
        2,
    )
    assert sorted(r["seq"] for r in rejected.collect()) == [5, 8]
    assert_rows_equal(rows_of(reports.top_keys(table).orderBy("rank")), [(1, "A", 4), (2, "B", 2), (3, "C", 2)])
    assert_rows_equal(rows_of(reports.weighted_mean(table)), [("avg_wiek", 28.75)])


def test_replay_changes_nothing(spark):
    once, _ = _resolve(spark, UPSERTS)
    twice, _ = _resolve(spark, UPSERTS + UPSERTS)
    assert sorted(map(str, rows_of(once))) == sorted(map(str, rows_of(twice)))


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(6, 0, "C", None, 2)], [("avg_wiek", 0.0)]),
        ([], []),
        ([(0, 0, "C", 40.0, None)], [("avg_wiek", None)]),
    ],
)
def test_average_age_edge_cases(spark, rows, expected):
    table, _ = _resolve(spark, rows)
    assert_rows_equal(rows_of(reports.weighted_mean(table)), expected)
    if not rows:
        assert rows_of(reports.top_keys(table)) == []


def test_window_stats_null_city_group_and_half_open_boundary(spark):
    env = _envelopes(
        spark,
        ['{"wiek":20}', '{"wiek":40,"miasto zamieszkania":"X"}', '{"miasto zamieszkania":"X"}'],
        [T0 + dt.timedelta(seconds=59, microseconds=999000), T0 + dt.timedelta(seconds=59), T0 + dt.timedelta(seconds=60)],
    )
    got = rows_of(window_stats(parse_events(env)))
    assert_keyed_equal(got, [(_minute(0), None, 20.0, 1), (_minute(0), "X", 40.0, 1), (_minute(1), "X", None, 1)], 2)
    assert rows_of(window_stats(parse_events(env)).where(F.col("city") == "nothing")) == []


def test_event_value_escapes_like_the_producer(spark):
    from minutely.functions.messages import event_value

    # Made-up strings with quotes, backslashes, control characters and astral characters.
    rows = [("a\"b\\c\n\x01\x7f", "Ż\U0001F600", 5, None), (None, None, None, None), ("plain", None, -3, "Łódź")]
    df = spark.createDataFrame(rows, "first_name string, last_name string, age int, city string")
    got = [bytes(r[0]) for r in df.select(event_value()).collect()]
    names = ("imię", "nazwisko", "wiek", "miasto zamieszkania")
    expected = [json.dumps({k: v for k, v in zip(names, r) if v is not None}).encode() for r in rows]
    assert got == expected


def test_rank_all_orders_across_range_partitions(spark):
    # Made-up totals with many ties, so equal totals straddle partition edges.
    rows = [(f"c{i:04d}", (i * 7919) % 23) for i in range(1000)]
    df = spark.createDataFrame(rows, "city string, population bigint")
    got = sorted(rows_of(reports.rank_all(df)), key=lambda r: r[2])
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(c, p) for c, p, _ in got] == expected
    assert [r[2] for r in got] == list(range(1, 1001))
    assert rows_of(reports.rank_all(df.limit(0))) == []


@pytest.mark.parametrize(
    ("payload", "is_object", "city"),
    [
        ("{'wiek':30,'miasto zamieszkania':'A'}", False, None),  # single quotes aren't JSON
        ('{"wiek":NaN,"miasto zamieszkania":"A"}', False, None),
        ('{"miasto zamieszkania":7.10}', True, "7.10"),
        ('{"miasto zamieszkania": 1e2}', True, "1e2"),
        ('{"miasto zamieszkania":"7.1"}', True, "7.1"),
        ('{"miasto zamieszkania":{"a":1,"a":2}}', True, None),
    ],
)
def test_only_standard_json_counts(spark, payload, is_object, city):
    """Payloads made up for the test, to hold what lenient parsers let through."""
    from minutely.session import use_utc

    use_utc(spark)
    row = (0, 0, payload.encode(), dt.datetime(2024, 1, 1))
    records = spark.createDataFrame([row], "partition int, offset long, value binary, timestamp timestamp")
    got = parse_events(records, with_object=True).first()
    assert (got["is_object"], got["city"], got["age"]) == (is_object, city, None)


def test_changelog_mean_must_be_a_number(spark):
    values = [b'{"avg_wiek":"NaN","count":1}', b'{"avg_wiek":"Infinity","count":1}']
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    assert [r["avg_age"] for r in decode_stats(records).collect()] == [None, None]


def test_forecast_counts_how_often_an_hour_occurs(spark):
    """One event in each of 36 hours means one event in every hour to come."""
    start = dt.datetime(2024, 1, 1)
    events = spark.createDataFrame([(start + dt.timedelta(hours=h), "A") for h in range(36)], "ts timestamp, city string")
    assert {r["forecast"] for r in traffic.forecast_hourly(events).collect()} == {1.0}
