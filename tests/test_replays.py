"""Streams over a topic that is replayed in parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from minutely.plans import jobs, replays
from minutely.plans.jobs import latest_published
from minutely.sources import tables
from minutely.streaming import jobs as streams
from tests import model as M


def _pairs(df):
    return {(r[0], r[1]): (r[2], r[3]) for r in df.collect()}


def _bounds(folder: str, pieces: int):
    """Per (minute, city): records that may not be dropped, and all records."""
    import datetime as dt
    import json

    import pyarrow.parquet as pq

    rows = pq.read_table(f"{folder}/raw_messages.parquet").to_pylist()
    step = max(r["offset"] for r in rows) // pieces + 1
    latest_before = {}
    for piece in range(pieces):
        earlier = [r["timestamp"] for r in rows if r["offset"] < piece * step]
        latest_before[piece] = max(earlier) if earlier else None
    must, total = {}, {}
    for r in rows:
        try:
            obj = json.JSONDecoder().raw_decode(r["value"].decode("utf-8", "replace").lstrip(" \t\n\r"))[0]
        except (AttributeError, ValueError):
            obj = None
        city = obj.get("miasto zamieszkania") if isinstance(obj, dict) else None
        city = city if isinstance(city, str) or city is None else str(city)
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        minute = ts.replace(second=0, microsecond=0)
        key = (minute, city)
        total[key] = total.get(key, 0) + 1
        seen = latest_before[r["offset"] // step]
        droppable = seen is not None and minute + dt.timedelta(minutes=1) <= seen.astimezone(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(minutes=2)
        must[key] = must.get(key, 0) + (0 if droppable else 1)
    return must, total


def test_restart_resume_loses_only_late_records(spark, data_root):
    folder = f"{data_root}/sf0.001"
    resumed = _pairs(replays.stream_restart_resume(spark, folder, pieces=4))
    must, total = _bounds(folder, 4)
    assert set(resumed) <= set(total)
    assert all(must[k] <= resumed.get(k, (None, 0))[1] <= total[k] for k in total if must[k] > 0)
    assert all(must[k] <= n <= total[k] for k, (_, n) in resumed.items())


def test_late_drop_only_loses_records(spark, data_root):
    folder = f"{data_root}/sf0.01"
    late = _pairs(replays.watermark_late_drop(spark, folder, pieces=8))
    full = _pairs(jobs.window_city_stats(spark, folder))
    assert set(late) <= set(full)
    assert all(late[k][1] <= full[k][1] for k in late)
    must, _ = _bounds(folder, 8)
    kept = sum(n for _, n in late.values())
    assert sum(must.values()) <= kept < sum(n for _, n in full.values())
    assert all(late[k][1] >= n for k, n in must.items() if n)


def test_update_batches_end_in_final_values(spark, data_root):
    folder = f"{data_root}/sf0.01"
    updates = replays.update_changelog_batches(spark, folder, pieces=4)
    assert updates.groupBy("batch_id", "window_start", "city").count().where(F.col("count") > 1).count() == 0
    last = updates.groupBy("window_start", "city").agg(
        F.max_by("event_count", "batch_id").alias("n"), F.max("event_count").alias("most")
    )
    assert last.where(F.col("n") != F.col("most")).count() == 0


def _expected_drops(rows: list[dict], slot_seconds: int) -> set[tuple]:
    latest, slots = {}, {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        latest[r["partition"]] = max(latest.get(r["partition"], r["timestamp"]), r["timestamp"])
        slots.setdefault(M.floor_ts(latest[r["partition"]], slot_seconds), []).append(r)
    seen, found = None, set()
    for slot in sorted(slots):
        if seen is not None:
            watermark = seen - dt.timedelta(minutes=2)
            watermark = watermark.replace(microsecond=watermark.microsecond // 1000 * 1000)
            for r in slots[slot]:
                start = M.floor_ts(r["timestamp"], 60)
                if start + dt.timedelta(minutes=1) <= watermark:
                    found.add((r["partition"], r["offset"], r["timestamp"], start, slot, watermark))
        seen = max([r["timestamp"] for r in slots[slot]] + ([seen] if seen else []))
    return found


def test_dropped_records_are_listed_with_their_watermark(spark, data_root):
    folder = f"{data_root}/sf0.001"
    dropped = [tuple(r) for r in replays.watermark_drop_report(spark, folder, slot_hours=12).collect()]
    rows = M.load(folder, "raw_messages")
    assert dropped and len(dropped) == len(set(dropped)) and set(dropped) == _expected_drops(rows, 12 * 3600)


def test_the_window_stream_counts_all_but_the_listed_records(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    replays.replay_by_arrival(
        spark,
        tables.raw_messages(spark, folder),
        str(tmp_path),
        12 * 3600,
        lambda topic: streams.start_window_job(topic, f"{tmp_path}/checkpoint", f"{tmp_path}/changelog"),
    )
    rows = M.load(folder, "raw_messages")
    counted = latest_published(spark, f"{tmp_path}/changelog").agg(F.sum("event_count")).first()[0]
    assert counted == len(rows) - len(_expected_drops(rows, 12 * 3600))
