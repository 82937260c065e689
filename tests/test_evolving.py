"""New fields become columns, whichever batches they arrive in."""

from __future__ import annotations

import json

from tributary.model import CLAIMS
from tributary.streaming.evolving import EvolvingFeed

LATER = "source_system string, payer_ref struct<id: string, seq: bigint>"


def _line(claim: str, second: int, **fields) -> str:
    """A made-up claim event."""
    return json.dumps({"op": "u", "event_ts": f"2024-05-01T00:00:{second:02}Z", "claim_id": claim, **fields})


FILES = [
    [_line("K1", 1, source_system="a"), _line("K2", 1), _line("K3", 1, source_system=7)],
    [_line("K1", 2), _line("K2", 2, payer_ref={"id": "x", "seq": 3}), _line("K4", 1, payer_ref={"id": 5, "seq": "3", "more": 1})],
    [_line("K5", 1, payer_ref={"id": "a", "seq": 9}), _line("K5", 1, payer_ref={"id": "b", "seq": 1}), _line("K5", 1, source_system="s"),
     _line("K6", 1, flag=True, Amount=1.5, amount=2)],
]


def _land(folder, n: int) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{n}.json").write_text("\n".join(FILES[n]) + "\n")


def test_one_run_equals_file_by_file(spark, tmp_path):
    results = []
    for name, runs in (("once", [range(3)]), ("singly", [[0], [1], [2]])):
        feed = EvolvingFeed(spark, str(tmp_path / name), str(tmp_path / f"{name}_tables"), CLAIMS, LATER)
        for run in runs:
            for n in run:
                _land(tmp_path / name / "claims", n)
            feed.run()
        feed.run()  # nothing new
        latest = {r.claim_id: r for r in feed.read_latest(["source_system", "payer_ref"]).collect()}
        assert {k: (r.source_system, r.payer_ref and tuple(r.payer_ref)) for k, r in latest.items()} == {
            "K1": (None, None), "K2": (None, ("x", 3)), "K3": (None, None), "K4": (None, (None, None)), "K5": ("s", None), "K6": (None, None)}
        raw = feed.read_raw().collect()
        assert len(raw) == sum(map(len, FILES)) and sum(r.source_system == "a" for r in raw) == 1
        rescued = {r.claim_id: json.loads(r["_rescued_data"]) for r in raw if r["_rescued_data"]}
        assert rescued["K3"] == {"source_system": "7"} and json.loads(rescued["K4"]["payer_ref"]) == {"id": 5, "seq": "3", "more": 1}
        assert [r.flag for r in raw if r.claim_id == "K6"] == [True]
        results.append(sorted(map(repr, latest.values())))
    assert results[0] == results[1]
