"""A plain event-by-event fold of change events: the brute-force statement of the rules.

Events are tuples ``(key, seq, op, payload_tuple)``.  This walks each key's
events one at a time in sequence order, exactly as the rules read, with no
windows, segments or aggregation tricks.
"""

from __future__ import annotations

from collections import defaultdict


def _is_delete(op) -> bool:
    return op in ("d", "D")


def _payload_key(payload):
    # Greatest payload wins a tie; nulls are lowest.
    return tuple((v is not None, v) for v in payload)


def one_per_sequence(events):
    """(key, seq) -> (is_delete, payload) after the tie rule."""
    best = {}
    for key, seq, op, payload in events:
        if key is None or seq is None:
            continue
        cand = (_is_delete(op), payload)
        cur = best.get((key, seq))
        if cur is None or (cand[0], _payload_key(cand[1])) > (cur[0], _payload_key(cur[1])):
            best[(key, seq)] = cand
    return best


def scd1(events):
    """key -> (seq, payload) of live keys."""
    per_key = defaultdict(list)
    for (key, seq), (dele, payload) in one_per_sequence(events).items():
        per_key[key].append((seq, dele, payload))
    out = {}
    for key, evs in per_key.items():
        seq, dele, payload = max(evs, key=lambda e: e[0])
        if not dele:
            out[key] = (seq, payload)
    return out


def scd2(events, tracked_idx):
    """Sorted list of (key, payload, last_seq, start, end) versions."""
    per_key = defaultdict(list)
    for (key, seq), (dele, payload) in one_per_sequence(events).items():
        per_key[key].append((seq, dele, payload))
    versions = []
    for key, evs in per_key.items():
        evs.sort(key=lambda e: e[0])
        open_v = None  # [payload, last_seq, start]
        prev = None
        for seq, dele, payload in evs:
            if dele:
                if open_v is not None:
                    versions.append((key, open_v[0], open_v[1], open_v[2], seq))
                    open_v = None
            else:
                tracked = tuple(payload[i] for i in tracked_idx)
                starts = (prev is None or prev[1]
                          or tracked != tuple(prev[2][i] for i in tracked_idx))
                if starts:
                    if open_v is not None:
                        versions.append((key, open_v[0], open_v[1], open_v[2], seq))
                    open_v = [payload, seq, seq]
                else:
                    open_v[0], open_v[1] = payload, seq
            prev = (seq, dele, payload)
        if open_v is not None:
            versions.append((key, open_v[0], open_v[1], open_v[2], None))
    return sorted(versions, key=lambda v: (v[0], v[3]))
