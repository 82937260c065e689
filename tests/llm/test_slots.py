"""Shards of near equal bytes, stable slots and small edits of the map."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import pytest

from tests.llm.rows import ODD_TEXTS, documents
from tributary.llm import slots
from tributary.llm.slots import SlotMap


def test_every_record_has_one_gapless_place(spark, tmp_path):
    texts = [*ODD_TEXTS, *("word " * (i % 97) for i in range(3000))]
    slotted = slots.with_slot(documents(spark, texts))
    sizes = {r.virtual_slot: r.bytes for r in slots.slot_sizes(slotted).collect()}
    rows = slots.assign_shards(slotted, SlotMap.dealt(5).rebalanced(sizes)).collect()
    places, held = defaultdict(list), defaultdict(int)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, crc32(data))
        places[r.shard].append(r.slot)
        held[r.shard] += r.size
    assert len(rows) == len(texts) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len(held) == 5 and max(held.values()) - min(held.values()) < 100


def test_edits_move_few_slots():
    sizes = {s: 100 + s % 50 for s in range(4096)}
    first = SlotMap.dealt(16).rebalanced(sizes)
    assert first.rebalanced(sizes, spare=0.01).shard_of == first.shard_of
    grown = first.rebalanced(sizes, 17)
    moved = [s for s in sizes if grown.shard_of[s] != first.shard_of[s]]
    assert grown.version == 2 and len(moved) < 2 * len(sizes) / 17
    held = [sum(sizes[s] for s in sizes if grown.shard_of[s] == k) for k in range(17)]
    assert max(held) - min(held) < 400
    fewer = grown.rebalanced(sizes, 3)
    assert set(fewer.shard_of) == {0, 1, 2}


def test_versions_are_kept(spark, tmp_path):
    one, folder = SlotMap.dealt(3, 10), str(tmp_path / "map")
    two = one.rebalanced({0: 9, 1: 1})
    slots.save_map(spark, one, folder)
    slots.save_map(spark, two, folder)
    assert slots.load_map(spark, folder) == two and slots.load_map(spark, folder, 0) == one
    with pytest.raises(Exception, match="exists"):
        slots.save_map(spark, one, folder)


def test_written_shards_hold_whole_records(spark, tmp_path):
    docs = documents(spark, [*ODD_TEXTS, "a", "b"]).unionByName(documents(spark, ["x"]).selectExpr(
        "CAST(NULL AS LONG) AS doc_id", "text", "lang", "source", "n_chars"))
    slot_map = SlotMap.dealt(4, 64)
    slots.write_shards(docs, slot_map, str(tmp_path / "out"), files_per_shard=2)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(str, back.drop("_shard").collect())) == sorted(map(str, docs.collect()))
    shard = {r.doc_id: r.shard for r in slots.assign_shards(slots.with_slot(docs, 64), slot_map).collect()}
    assert {r.doc_id: r._shard for r in back.collect()} == shard


def test_no_rows(spark):
    slotted = slots.with_slot(documents(spark, ["a"]).where("false"))
    assert slots.assign_shards(slotted, SlotMap.dealt(2).rebalanced({})).count() == 0
