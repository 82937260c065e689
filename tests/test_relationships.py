"""Joint histories and patients by month range against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tributary.operators.joins import join_current
from tributary.operators.timelines import History, common_periods
from tributary.plans import relationships, silver

DAY = dt.datetime(2024, 1, 1)
VERSIONS = "id string, {} string, __START_AT timestamp, __END_AT timestamp"


def versions(rng: random.Random, ids: str) -> list[tuple]:
    """Made-up versions that follow each other, some after a gap, the last open or closed."""
    rows = []
    for key in ids:
        at = rng.randint(0, 5)
        for i in range(rng.randint(1, 5)):
            end = at + rng.randint(1, 6)
            rows.append((key, rng.choice([f"{key}{i}", None]), at, end))
            at = end + rng.choice([0, 0, 2])
        if rng.random() < 0.5:
            rows[-1] = (*rows[-1][:3], None)
    return rows


def test_every_instant_shows_what_both_histories_show(spark):
    rng = random.Random(4)
    left, right = versions(rng, "abcde"), versions(rng, "vwxyz")
    time = lambda day: None if day is None else DAY + dt.timedelta(days=day)
    table = lambda rows, key, value: spark.createDataFrame(
        [(k, v, time(a), time(b)) for k, v, a, b in rows], VERSIONS.format(value).replace("id", key, 1))
    pairs = [(a, b) for a in "abcde?" for b in "vwxyz?"]
    got = common_periods(spark.createDataFrame(pairs, "l string, r string"),
                         [History(table(left, "l", "plan"), "l", ["plan"]), History(table(right, "r", "place"), "r", ["place"])]).collect()
    for pair in pairs:
        own = [[v for v in rows if v[0] == key] for rows, key in zip((left, right), pair)]
        cuts = sorted({t for rows in own for v in rows for t in v[2:] if t is not None})
        want = set()
        for start, end in zip(cuts, [*cuts[1:], None]):
            held = [[v for v in rows if v[2] <= start and (v[3] is None or v[3] > start)] for rows in own]
            if any(held):
                want.add((time(start), time(end), *[h[0][1] if h else None for h in held]))
        found = [tuple(r)[2:] for r in got if (r.l, r.r) == pair]
        assert len(found) == len(set(found)) and set(found) == want, pair


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_patients_of_any_range_are_close_to_exact_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    claims = join_current(silver.fact_claims(spark, root), silver.current_providers(spark, root), "provider_id", ["specialty"])
    seen: dict = {}
    for r in claims.where("patient_id IS NOT NULL AND service_date IS NOT NULL").select("specialty", "patient_id", "service_date").collect():
        seen.setdefault(r.specialty, {}).setdefault(r.service_date.replace(day=1), set()).add(r.patient_id)
    months = sorted({m for by_month in seen.values() for m in by_month})
    want = {(s, a, b): len(set().union(*[p for m, p in by_month.items() if a <= m <= b]))
            for s, by_month in seen.items() for i, a in enumerate(months) for b in months[i:]}
    want = {k: n for k, n in want.items() if n}
    rows = relationships.distinct_patients_by_month_range(spark, root).collect()
    got = {(r.specialty, r.first_month, r.last_month): r.patients for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys() and want
    for k, n in want.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), k


def test_no_claims_give_no_ranges(spark):
    claims = spark.createDataFrame([("a", None, None)], "specialty string, patient_id string, service_date date")
    assert relationships.patients_by_month_range(relationships.monthly_patient_sketches(claims)).collect() == []
