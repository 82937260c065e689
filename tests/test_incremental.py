"""Keyed merges: any batching, order or repeat of the events gives the batch result; retries are no-ops."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_changes import _aware, _order, _random_events
from tributary.operators import changes
from tributary.session import scratch_dir
from tributary.streaming import merge as merges
from tributary.streaming.merge import KeyedMerge, LatestStateMerge, scd1_fold, scd2_fold
from tributary.streaming.row_changes import RowChanges

DDL = "k string, op string, s timestamp, t string, u string"


def _rows(events):
    return [(k, op, s, p[0], p[1]) for k, s, op, p in events]


def _batch_result(spark, events, kind):
    prep = changes.prepare_events(spark.createDataFrame(_rows(events), DDL), ["k"], "s", ["t", "u"])
    if kind in ("scd1", "state"):
        df = changes.latest_state(prep, ["k"], "s", ["t", "u"]).select("k", "s", "t", "u")
    else:
        df = changes.history(prep, ["k"], "s", ["t", "u"], ["t"]).select(
            "k", "t", "u", "s", "__START_AT", "__END_AT")
    return _order(tuple(_aware(v) for v in r) for r in df.collect())


def _merge(spark, kind, buckets=4):
    path = scratch_dir(spark, f"test_merge_{kind}")
    if kind == "state":
        return LatestStateMerge(spark, path, ["k"], "s", ["t", "u"], fold=None, buckets=buckets)
    if kind == "scd1":
        fold = scd1_fold(["k"], "s", ["t", "u"], ["k", "s", "t", "u"])
    else:
        fold = scd2_fold(["k"], "s", ["t", "u"], ["t"], ["k", "t", "u", "s", "__START_AT", "__END_AT"])
    return KeyedMerge(spark, path, ["k"], "s", ["t", "u"], fold, buckets)


def _read(merge):
    return _order(tuple(_aware(v) for v in r) for r in merge.read().collect())


@pytest.mark.parametrize("kind", ["scd1", "state", "scd2"])
def test_batches_in_any_order_equal_one_batch(spark, kind):
    events = _random_events(11, keys=60)
    rng = random.Random(3)
    rng.shuffle(events)
    batches = [events[i::4] for i in range(4)]
    # a late batch re-sends part of the first one
    batches.append(batches[0][: len(batches[0]) // 2])
    merge = _merge(spark, kind)
    seen = []
    for i, batch in enumerate(batches):
        merge.apply(spark.createDataFrame(_rows(batch), DDL), i)
        seen += batch
        if i in (1, len(batches) - 1):
            assert _read(merge) == _batch_result(spark, seen, kind)


@pytest.mark.parametrize("kind", ["scd1", "state", "scd2"])
def test_retried_batch_changes_nothing(spark, kind):
    events = _random_events(12, keys=40)
    merge = _merge(spark, kind)
    first, second = events[::2], events[1::2]
    merge.apply(spark.createDataFrame(_rows(first), DDL), 0)
    merge.apply(spark.createDataFrame(_rows(second), DDL), 1)
    before = _read(merge)
    merge.apply(spark.createDataFrame(_rows(second), DDL), 1)
    assert _read(merge) == before == _batch_result(spark, events, kind)


@pytest.mark.parametrize("kind", ["scd1", "state"])
def test_bucket_emptied_by_deletes_is_rewritten(spark, kind):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    merge = _merge(spark, kind, buckets=1)
    merge.apply(spark.createDataFrame([("K1", "c", base, "A", "x")], DDL), 0)
    assert len(_read(merge)) == 1
    merge.apply(spark.createDataFrame([("K1", "d", base + dt.timedelta(days=1), "A", "x")], DDL), 1)
    assert _read(merge) == []


@pytest.mark.parametrize("kind", ["scd1", "state"])
def test_late_update_never_overrides_newer_or_revives_deleted(spark, kind):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    merge = _merge(spark, kind, buckets=2)
    merge.apply(spark.createDataFrame(
        [("K1", "c", base + dt.timedelta(days=5), "new", "x"),
         ("K2", "d", base + dt.timedelta(days=5), "gone", "x")], DDL), 0)
    merge.apply(spark.createDataFrame(
        [("K1", "u", base + dt.timedelta(days=1), "old", "x"),
         ("K2", "u", base + dt.timedelta(days=1), "old", "x")], DDL), 1)
    assert [(r[0], r[2]) for r in _read(merge)] == [("K1", "new")]


def test_state_merge_rebuild_from_log_equals_incremental(spark):
    events = _random_events(13, keys=50)
    merge = _merge(spark, "state", buckets=3)
    for i in range(3):
        merge.apply(spark.createDataFrame(_rows(events[i::3]), DDL), i)
    incremental = _read(merge)
    merge.rebuild([0, 1, 2])
    assert _read(merge) == incremental == _batch_result(spark, events, "state")


@pytest.mark.parametrize("kind", ["state", "scd2"])
def test_hot_bucket_log_split_over_files(spark, kind):
    events = _random_events(14, keys=30)
    merge = _merge(spark, kind, buckets=2)
    merge.rows_per_file = 3
    for i in range(2):
        merge.apply(spark.createDataFrame(_rows(events[i::2]), DDL), i)
    files = spark.read.parquet(merge.log_path).select(F.input_file_name()).distinct().count()
    assert files > 4
    assert _read(merge) == _batch_result(spark, events, kind)


@pytest.mark.parametrize("stop_in", ["_write_part", "_write_whole"])
def test_stopped_batch_and_stopped_compaction_recover(spark, monkeypatch, stop_in):
    events = _random_events(15, keys=40)
    merge = _merge(spark, "scd2", buckets=3)
    merge.apply(spark.createDataFrame(_rows(events[::2]), DDL), 0)
    before = _read(merge)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(merge, stop_in, stopped)
        with pytest.raises(RuntimeError):
            merge.apply(spark.createDataFrame(_rows(events[1::2]), DDL), 1)
            merge.compact()
    if stop_in == "_write_part":
        assert _read(merge) == before
        again = replace(merge)
        again.apply(spark.createDataFrame(_rows(events[1::2]), DDL), 1)
    assert _read(merge) == _batch_result(spark, events, "scd2")


def _files(merge):
    return {str(p) for p in Path(merge.generation().folder).rglob("*.parquet")}


@pytest.mark.parametrize("kind", ["state", "scd2"])
def test_only_keys_of_the_batch_are_written(spark, kind):
    events = _random_events(19, keys=40)
    merge = _merge(spark, kind, buckets=2)
    merge.apply(spark.createDataFrame(_rows(events), DDL), 0)
    before = _files(merge)
    one = [e for e in events if e[0] == events[0][0]]
    late = [(k, s - dt.timedelta(seconds=1), op, p) for k, s, op, p in one]
    merge.apply(spark.createDataFrame(_rows(late), DDL), 1)
    after = _files(merge)
    assert before < after  # no file is replaced
    assert {k for f in after - before for k in pq.ParquetFile(f).read(["k"])["k"].to_pylist()} == {one[0][0]}
    assert _read(merge) == _batch_result(spark, events + late, kind)


@pytest.mark.parametrize("kind", ["scd1", "state", "scd2"])
def test_table_gets_more_buckets_as_it_grows(spark, monkeypatch, kind):
    monkeypatch.setattr(merges, "buckets_for", lambda rows: max(2, rows // 8))
    monkeypatch.setattr(merges, "FEW_BATCHES", 2)
    events = _random_events(29, keys=60)
    merge = _merge(spark, kind, buckets=None)
    merge.apply(spark.createDataFrame(_rows(events[:20]), DDL), 0)
    first = merge.generation()
    for i in range(1, 5):
        merge.apply(spark.createDataFrame(_rows(events[20 * i:20 * (i + 1)] if i < 4 else events[80:]), DDL), i)
    last = merge.generation()
    assert last.buckets > first.buckets and last.folder != first.folder
    assert _read(merge) == _batch_result(spark, events, kind)


@pytest.mark.parametrize("kind", ["scd1", "state", "scd2"])
def test_replaced_events_are_gone_for_good(spark, kind):
    events = _random_events(37, keys=20)
    merge = _merge(spark, kind)
    merge.apply(spark.createDataFrame(_rows(events), DDL), 0)
    names = sorted({e[0] for e in events if e[0]})
    keys = spark.createDataFrame([(k,) for k in names[:6]], "k string")
    stay = [e for e in events if e[0] not in names[:6] or e[0] in names[3:6] and e[1] and e[1].second % 2]
    merge.replace_events(keys, spark.createDataFrame(_rows([e for e in stay if e[0] in names[3:6]]), DDL))
    assert _read(merge) == _batch_result(spark, stay, kind)
    merge.remove_superseded()
    assert merge.made == [merge.generation().folder]
    merge.apply(spark.createDataFrame(_rows(events), DDL), 1)
    assert _read(merge) == _batch_result(spark, events, kind)


@pytest.mark.parametrize("kind", ["scd1", "state", "scd2"])
def test_reopening_with_another_bucket_count_changes_nothing(spark, kind):
    events = _random_events(17, keys=40)
    merge = _merge(spark, kind)
    merge.apply(spark.createDataFrame(_rows(events[::2]), DDL), 0)
    again = replace(merge, buckets=9)
    again.apply(spark.createDataFrame(_rows(events[1::2]), DDL), 1)
    assert again.buckets == 4 and _read(again) == _batch_result(spark, events, kind)


@pytest.mark.parametrize("kind", ["scd1", "state", "scd2"])
def test_compacting_between_batches_changes_nothing(spark, kind):
    events = _random_events(23, keys=40)
    random.Random(5).shuffle(events)
    merge = _merge(spark, kind)
    for i in range(4):
        merge.apply(spark.createDataFrame(_rows(events[i::4] + events[:10]), DDL), i)
        if i in (1, 2):
            merge.compact()
    assert _read(merge) == _batch_result(spark, events, kind)
    merge.compact()
    once = sorted(map(repr, merge.read_log().collect()))
    merge.compact()
    assert sorted(map(repr, merge.read_log().collect())) == once
    assert merge.spark.read.parquet(merge.log_path).select("_batch").distinct().count() == 1


@pytest.mark.parametrize("kind", ["scd1", "state", "scd2"])
def test_logged_batches_are_merged_by_the_next_compaction(spark, kind):
    events = _random_events(41, keys=20)
    merge = _merge(spark, kind)
    merge.log_batches(spark.createDataFrame(_rows(events), DDL).withColumn("wave", F.pmod(F.hash("k", "s"), F.lit(3))), "wave")
    merge.compact()
    assert _read(merge) == _batch_result(spark, events, kind)


def test_replayed_row_changes_give_the_table_after_every_batch(spark):
    events = _random_events(31, keys=40)
    random.Random(7).shuffle(events)
    merge = _merge(spark, "state")
    feed = RowChanges(merge, f"{merge.path}/changes")
    tables = []
    for i in range(4):
        batch = spark.createDataFrame(_rows(events[i::4] + events[:10]), DDL)
        feed.extend(batch, i)
        merge.apply(batch, i)
        feed.extend(batch, i)  # again, as after a stop: what is stored stays
        tables.append({tuple(r) for r in merge.read().collect()})
    found = feed.read().select("batch", "change", "k", "s", "t", "u").collect()
    table = set()
    for i in range(4):
        rows = [(r[1], tuple(r)[2:]) for r in found if r.batch == i]
        gone = {row for change, row in rows if change in ("delete", "update_before")}
        assert gone <= table
        table = table - gone | {row for change, row in rows if change in ("insert", "update_after")}
        assert table == tables[i]
        assert len(rows) == len(set(rows))


def test_folding_a_batch_takes_few_jobs(spark):
    events = _random_events(43, keys=40)
    merge = _merge(spark, "scd2")
    merge.apply(spark.createDataFrame(_rows(events[::2]), DDL), 0)
    spark.sparkContext.setJobGroup("one batch", "")
    try:
        merge.apply(spark.createDataFrame(_rows(events[1::2]), DDL), 1)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("one batch"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs <= 12
    assert _read(merge) == _batch_result(spark, events, "scd2")
