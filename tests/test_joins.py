"""Point-in-time and current-version joins against a brute-force lookup."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tributary.model import CLAIMS
from tributary.operators.joins import join_current, join_valid_at, likely_matches
from tributary.plans import analysis
from tributary.streaming.row_changes import RowChanges
from tributary.streaming.silver_tables import StatusKpis, fact_claims_merge

UTC = dt.timezone.utc
BASE = dt.datetime(2023, 1, 1)


def _versions(rng):
    rows = []
    for k in range(30):
        key = f"K{k}"
        t = BASE + dt.timedelta(days=rng.randint(0, 60))
        for v in range(rng.randint(1, 6) if k else 40):   # K0 is a hot key with many versions
            end = t + dt.timedelta(days=rng.randint(1, 90), hours=rng.randint(0, 23))
            last = v == (rng.randint(1, 6) if k else 39)
            rows.append((key, f"{key}v{v}", t, None if last else end))
            if last:
                break
            # sometimes a gap (a delete) before the next version
            t = end + (dt.timedelta(days=rng.randint(1, 20)) if rng.random() < 0.2 else dt.timedelta(0))
    return rows


def _lookup(versions, key, at):
    if key is None or at is None:
        return None
    hits = [label for k, label, start, end in versions
            if k == key and start <= at and (end is None or at < end)]
    assert len(hits) <= 1
    return hits[0] if hits else None


def test_join_valid_at_matches_lookup(spark):
    rng = random.Random(5)
    versions = _versions(rng)
    facts = []
    for i in range(600):
        key = rng.choice([f"K{rng.randint(0, 34)}", "K0", "K0", None])
        at = None if i % 97 == 0 else BASE + dt.timedelta(days=rng.randint(-10, 900), hours=rng.randint(0, 23))
        facts.append((i, key, at))
    vdf = spark.createDataFrame(versions, "k string, label string, __START_AT timestamp, __END_AT timestamp")
    fdf = spark.createDataFrame(facts, "id int, k string, at timestamp")
    out = join_valid_at(fdf, vdf, "k", F.col("at"), ["label"]).collect()
    assert len(out) == len(facts)
    got = {r.id: r.label for r in out}
    assert got == {i: _lookup(versions, k, at) for i, k, at in facts}


def test_join_current_keeps_every_fact(spark):
    dim = spark.createDataFrame([("A", "a1", None), ("B", "b1", dt.datetime(2024, 1, 1))],
                                "k string, label string, __END_AT timestamp")
    facts = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "Z"), (5, "A")], "id int, k string")
    got = sorted((r.id, r.k, r.label) for r in join_current(facts, dim, "k", ["label"]).collect())
    assert got == [(1, "A", "a1"), (2, "B", None), (3, None, None), (4, "Z", None), (5, "A", "a1")]


def test_likely_matches_lose_none_and_leave_out_most_others(spark):
    rows, wanted = spark.range(20_000).withColumnRenamed("id", "k"), spark.range(0, 20_000, 100).withColumnRenamed("id", "k")
    found = {r.k for r in likely_matches(rows, wanted, ["k"]).collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 400


def test_sketches_of_patients_count_empty_ids_and_no_nulls(spark, tmp_path):
    rows = [("c", f"C{i}", p, "P") for i, p in enumerate(["", "A", "A", None])] + [("c", "C9", None, "Q")]
    feed = spark.createDataFrame(rows, "op string, claim_id string, patient_id string, provider_id string")
    have = {*feed.columns, CLAIMS.seq}
    feed = feed.withColumn(CLAIMS.seq, F.timestamp_seconds(F.lit(1)))
    for column in CLAIMS.hints.split(", "):
        name, kind = column.split(" ")
        if name not in have:
            feed = feed.withColumn(name, F.lit(None).cast(kind))
    feed.write.parquet(f"{tmp_path}/claims_cdc.parquet")
    found = analysis.approx_distinct_patients_by_provider(spark, str(tmp_path))
    assert {r.provider_id: r.patients for r in found.collect()} == {"P": 2, "Q": 0}
    assert "hll_sketch_agg" in found._jdf.queryExecution().toString()


def test_status_kpis_forget_amounts_that_are_corrected(spark, tmp_path):
    merge = fact_claims_merge(spark, f"{tmp_path}/claims", 2)
    feed = RowChanges(merge, f"{tmp_path}/changes")
    kpis = StatusKpis(feed, f"{tmp_path}/kpis")
    empty = [F.lit(None).cast(t).alias(c) for c, t in (h.split(" ") for h in CLAIMS.hints.split(", "))
             if c not in ("op", "event_ts", "claim_id", "billed_amount", "claim_status")]
    for i, rows in enumerate([[("A", float("inf")), ("B", 2.5)], [("A", 1.25)]]):
        batch = spark.createDataFrame(rows, "claim_id string, billed_amount double").select(
            "*", F.lit("u").alias("op"), F.timestamp_seconds(F.lit(i)).alias("event_ts"), F.lit("paid").alias("claim_status"), *empty)
        feed.extend(batch, i)
        merge.apply(batch, i)
        kpis.extend(i)
    assert [tuple(r) for r in kpis.kpis().collect()] == [("paid", 2, 3.75, None, 1.88)]
