"""Change application: edge cases, the sample waves, and random histories against a plain fold."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests import fold
from tributary.model import PATIENTS, PROVIDERS
from tributary.operators import changes
from tributary.plans import gold, silver

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)


def day(n: int) -> dt.datetime:
    return BASE + dt.timedelta(days=n)


def _aware(v):
    """Spark returns naive UTC datetimes (session and process run in UTC)."""
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=UTC)
    return v


def _row(values):
    return tuple(_aware(v) for v in values)


def _order(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def _events_df(spark, rows):
    return spark.createDataFrame(rows, "k string, op string, s timestamp, t string, u string")


def _history(df, width):
    prep = changes.prepare_events(df, ["k"], "s", ["t", "u"])
    hist = changes.history(prep, ["k"], "s", ["t", "u"], ["t"], segment_seconds=width)
    return _order(_row((r.k, r.t, r.u, r.s, r["__START_AT"], r["__END_AT"])) for r in hist.collect())


# One key; "A@1" is tracked value A at day 1, "/x" an untracked value; each case
# lists the events (arrival order does not matter) and the expected versions.
EDGE_CASES = {
    "untracked change": ([("c", 1, "A", "x"), ("u", 2, "A", "y")], [("A", "y", 2, 1, None)]),
    "null in tracked": ([("c", 1, "A", "x"), ("u", 2, None, "x"), ("u", 3, None, "x")],
                        [("A", "x", 1, 1, 2), (None, "x", 3, 2, None)]),
    "value returns": ([("c", 1, "A", "x"), ("u", 2, "B", "x"), ("u", 3, "A", "x")],
                      [("A", "x", 1, 1, 2), ("B", "x", 2, 2, 3), ("A", "x", 3, 3, None)]),
    "late event splits": ([("c", 1, "A", "x"), ("u", 4, "A", "x"), ("u", 5, "A", "x"),
                           ("u", 3, "B", "x")],
                          [("A", "x", 1, 1, 3), ("B", "x", 3, 3, 4), ("A", "x", 5, 4, None)]),
    "delete": ([("c", 1, "A", "x"), ("d", 2, "A", "x")], [("A", "x", 1, 1, 2)]),
    "re-insert": ([("c", 1, "A", "x"), ("d", 2, "A", "x"), ("c", 3, "A", "x")],
                  [("A", "x", 1, 1, 2), ("A", "x", 3, 3, None)]),
    "delete arrives first": ([("D", 2, "A", "x"), ("c", 1, "A", "x")], [("A", "x", 1, 1, 2)]),
    "repeated delete": ([("c", 1, "A", "x"), ("d", 2, "A", "x"), ("D", 3, "A", "x")],
                        [("A", "x", 1, 1, 2)]),
    "conflicting tie": ([("u", 1, "B", "x"), ("u", 1, "A", "x")], [("B", "x", 1, 1, None)]),
    "tie with a delete": ([("u", 1, "A", "x"), ("d", 1, "A", "x")], []),
    "null or unknown op": ([(None, 1, "A", "x"), ("r", 2, "A", "y")], [("A", "y", 2, 1, None)]),
}


@pytest.mark.parametrize("width", [1, 86_400 * 30])
def test_edge_cases(spark, width):
    rows = [(name, op, day(s), t, u) for name, (evs, _) in EDGE_CASES.items() for op, s, t, u in evs]
    rows += [(None, "c", day(1), "A", "x"), ("null seq", "c", None, "A", "x")]
    got = _history(_events_df(spark, rows), width)
    expected = _order((name, t, u, day(s), day(a), day(b) if b else None)
                      for name, (_, versions) in EDGE_CASES.items() for t, u, s, a, b in versions)
    assert got == expected


def test_latest_state_edge_cases(spark):
    rows = [(name, op, day(s), t, u) for name, (evs, _) in EDGE_CASES.items() for op, s, t, u in evs]
    prep = changes.prepare_events(_events_df(spark, rows), ["k"], "s", ["t", "u"])
    got = {r.k: (r.t, r.u) for r in changes.latest_state(prep, ["k"], "s", ["t", "u"]).collect()}
    open_versions = {name: (v[-1][0], v[-1][1]) for name, (_, v) in EDGE_CASES.items()
                     if v and v[-1][4] is None}
    assert got == open_versions


def _random_events(seed: int, keys: int = 120):
    rng = random.Random(seed)
    ops = ["c", "u", "u", "u", "d", "D", None, "r"]
    values = [None, "A", "B", "b", " a", "Ä"]
    events = []
    for k in range(keys):
        key = f"K{k:04d}"
        # a few keys are hot: many events spread over many days
        n = rng.randint(30, 80) if k % 40 == 0 else rng.randint(1, 8)
        for _ in range(n):
            seq = day(rng.randint(0, 40)) + dt.timedelta(hours=rng.choice([0, 0, 5]))
            events.append((key, seq, rng.choice(ops), (rng.choice(values), rng.choice(values))))
    # repeats and resends of some events, and events with missing key or sequence
    events += rng.sample(events, len(events) // 10)
    events += [(None, day(1), "c", ("A", "x")), ("K0001", None, "u", ("B", "y"))]
    rng.shuffle(events)
    return events


def _df(spark, events):
    rows = [(k, op, s, p[0], p[1]) for k, s, op, p in events]
    return _events_df(spark, rows)


@pytest.mark.parametrize("seed,width", [(1, 86_400), (2, 3_600), (3, 86_400 * 365)])
def test_history_matches_fold(spark, seed, width):
    events = _random_events(seed)
    got = _history(_df(spark, events), width)
    expected = _order((k, p[0], p[1], last, start, end)
                      for k, p, last, start, end in fold.scd2(events, tracked_idx=[0]))
    assert got == expected


def test_history_in_place_equals_history_without_a_shuffle(spark):
    events = changes.prepare_events(spark.createDataFrame(
        [("A", "u", 1, "x"), ("A", "u", 1, "y"), ("A", "u", 3, "y"), ("A", "d", 5, None), ("A", "u", 6, "y"), ("A", "u", 4, None), ("B", "d", 1, "x")],
        "k string, op string, s int, t string").withColumn("s", F.timestamp_seconds("s")), ["k"], "s", ["t"])
    dealt = events.repartition(2, "k")
    found = changes.history_in_place(dealt, ["k"], "s", ["t"], ["t"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(str, found.collect())) == sorted(map(str, changes.history(events, ["k"], "s", ["t"], ["t"]).select(found.columns).collect()))


@pytest.mark.parametrize("seed", [4, 5])
def test_latest_state_matches_fold(spark, seed):
    events = _random_events(seed)
    prep = changes.prepare_events(_df(spark, events), ["k"], "s", ["t", "u"])
    got = {r.k: (_aware(r.s), (r.t, r.u))
           for r in changes.latest_state(prep, ["k"], "s", ["t", "u"]).collect()}
    assert got == fold.scd1(events)


def test_open_versions_equal_latest_state(spark):
    events = _random_events(6)
    df = _df(spark, events)
    prep = changes.prepare_events(df, ["k"], "s", ["t", "u"])
    hist = changes.history(prep, ["k"], "s", ["t", "u"], ["t"])
    open_rows = {_row((r.k, r.s, r.t, r.u)) for r in hist.filter(F.col("__END_AT").isNull()).collect()}
    latest = {_row((r.k, r.s, r.t, r.u))
              for r in changes.latest_state(prep, ["k"], "s", ["t", "u"]).collect()}
    assert open_rows == latest


def test_versions_never_overlap(spark):
    events = _random_events(7)
    rows = _history(_df(spark, events), 86_400)
    by_key = {}
    for k, _, _, _, start, end in rows:
        by_key.setdefault(k, []).append((start, end))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for _, e in spans if e is None) <= 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and s1 < e1 <= s2


def test_transitions_follow_versions(spark):
    events = _random_events(8)
    df = _df(spark, events)
    prep = changes.prepare_events(df, ["k"], "s", ["t", "u"])
    moves = _order(_row((r.k, r.s, r.from_t, r.to_t))
                   for r in changes.transitions(prep, ["k"], "s", ["t", "u"], ["t"]).collect())
    versions = fold.scd2(events, tracked_idx=[0])
    expected = []
    for (k1, p1, _, _, e1), (k2, p2, _, s2, _) in zip(versions, versions[1:]):
        if k1 == k2 and e1 == s2:
            expected.append((k2, s2, p1[0], p2[0]))
    assert moves == _order(expected)


# The sample feed below is made up for the test: people, plans, codes and amounts are invented.
def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


ILSE, TOMO, WANDA = ("PA", "Ilse", "Brandt", "F"), ("PB", "Tomo", "Ito", "M"), ("PC", "Wanda", "Okafor", "F")
PATIENT_WAVES = {
    1: [("c", "2023-02-03 07:15", *ILSE, "20095", "Blue Basic", "active"),
        ("c", "2023-02-03 07:20", *TOMO, "55401", "Green Plus", "active"),
        ("u", "2023-04-09 10:00", *ILSE, "20095", "Red Care", "active"),
        ("d", "2023-06-30 18:00", *TOMO, "55401", "Green Plus", "inactive")],
    2: [("c", "2023-07-15 06:00", *WANDA, "33130", "Green Plus", "active"),
        ("u", "2023-08-20 09:30", *ILSE, "20097", "Red Care", "active"),
        ("c", "2023-09-02 12:00", *TOMO, "55401", "Blue Basic", "active")],
}
PROVIDER_WAVES = {
    1: [("c", "2023-01-02 08:00", "D1", "1000000011", "Dr. Lund", "Dermatology", "North Pier", "active"),
        ("c", "2023-01-02 08:05", "D2", "1000000022", "Dr. Abara", "Neurology", "Hill House", "active")],
    2: [("u", "2023-08-01 09:00", "D1", "1000000011", "Dr. Lund", "Dermatology", "South Pier", "active"),
        ("u", "2023-08-03 09:00", "D2", "1000000029", "Dr. Abara", "Neurology", "Hill House", "active")],
}
CLAIM_WAVES = {
    1: [("c", "2023-03-04 11:00", "K1", "PA", "D1", "2023-03-01", "L20.1", "11102", 90.5, 0.0, "submitted"),
        ("u", "2023-03-20 11:00", "K1", "PA", "D1", "2023-03-01", "L20.1", "11102", 90.5, 0.0, "denied"),
        ("c", "2023-05-06 12:00", "K2", "PB", "D2", "2023-05-05", "G43", "95816", 610.0, 480.0, "paid"),
        ("c", "2023-05-07 12:00", "K3", "PB", "D1", "2023-05-06", "L70", "17340", 75.25, 60.0, "paid"),
        ("d", "2023-06-01 12:00", "K3", "PB", "D1", "2023-05-06", "L70", "17340", 75.25, 60.0, "void")],
    2: [("u", "2023-07-30 12:00", "K1", "PA", "D1", "2023-03-01", "L20.1", "11102", 90.5, 70.5, "paid"),
        ("c", "2023-09-09 12:00", "K4", "PC", "D2", "2023-09-08", "G44", "95819", 200.0, 0.0, "submitted")],
}


def _sample(spark, waves, ddl, through):
    rows = []
    for wave in range(1, through + 1):
        # wave 3 and later resend wave 2
        source = waves.get(wave, waves.get(2) if wave >= 3 else [])
        for r in source:
            rows.append((r[0], _ts(r[1]), *r[2:]))
    df = spark.createDataFrame(rows, ddl)
    if "service_date" in df.columns:
        df = df.withColumn("service_date", F.col("service_date").cast("date"))
    return df


PATIENT_DDL = ("op string, event_ts timestamp, patient_id string, first_name string, last_name string, "
               "gender string, zip_code string, insurance_plan string, status string")
PROVIDER_DDL = ("op string, event_ts timestamp, provider_id string, npi string, full_name string, "
                "specialty string, facility string, status string")
CLAIM_DDL = ("op string, event_ts timestamp, claim_id string, patient_id string, provider_id string, "
             "service_date string, icd10_primary string, cpt_primary string, billed_amount double, "
             "paid_amount double, claim_status string")


@pytest.mark.parametrize("through,dims,current,providers,facts",
                         [(1, 3, 1, 2, 2), (2, 6, 3, 3, 3), (3, 6, 3, 3, 3)])
def test_sample_counts(spark, through, dims, current, providers, facts):
    patients = silver.dim_patients_from(_sample(spark, PATIENT_WAVES, PATIENT_DDL, through))
    assert patients.count() == dims
    assert gold.patients_current_from(patients).count() == current
    assert gold.patient_insurance_changes_from(patients).count() == dims
    assert silver.dim_providers_from(_sample(spark, PROVIDER_WAVES, PROVIDER_DDL, through)).count() == providers
    assert silver.fact_claims_from(_sample(spark, CLAIM_WAVES, CLAIM_DDL, through)).count() == facts


def test_sample_history_and_gold(spark):
    patients = silver.dim_patients_from(_sample(spark, PATIENT_WAVES, PATIENT_DDL, 2))
    changes_ = _order(_row((r.patient_id, r.insurance_plan, r.zip_code, r.valid_from, r.valid_to,
                            r.is_current)) for r in gold.patient_insurance_changes_from(patients).collect())
    assert changes_ == _order([
        ("PA", "Blue Basic", "20095", _ts("2023-02-03 07:15"), _ts("2023-04-09 10:00"), False),
        ("PA", "Red Care", "20095", _ts("2023-04-09 10:00"), _ts("2023-08-20 09:30"), False),
        ("PA", "Red Care", "20097", _ts("2023-08-20 09:30"), None, True),
        ("PB", "Green Plus", "55401", _ts("2023-02-03 07:20"), _ts("2023-06-30 18:00"), False),
        ("PB", "Blue Basic", "55401", _ts("2023-09-02 12:00"), None, True),
        ("PC", "Green Plus", "33130", _ts("2023-07-15 06:00"), None, True),
    ])
    providers = silver.dim_providers_from(_sample(spark, PROVIDER_WAVES, PROVIDER_DDL, 2))
    facts = silver.fact_claims_from(_sample(spark, CLAIM_WAVES, CLAIM_DDL, 2))
    kpis = _order(tuple(r) for r in gold.claim_kpis_from(facts).collect())
    assert kpis == [("paid", 2, 700.5, 550.5, 350.25), ("submitted", 1, 200.0, 0.0, 200.0)]
    by_provider = _order(tuple(r) for r in gold.claims_by_provider_from(facts, providers).collect())
    assert by_provider == [
        ("D1", "Dr. Lund", "Dermatology", "South Pier", 1, 90.5, 70.5),
        ("D2", "Dr. Abara", "Neurology", "Hill House", 2, 810.0, 480.0),
    ]


def test_feed_models_cover_their_tables():
    assert set(PATIENTS.tracked) <= set(PATIENTS.payload)
    assert set(PROVIDERS.tracked) <= set(PROVIDERS.payload)
