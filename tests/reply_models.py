"""Plain-Python statements of the three reply definitions, used as brute-force checks."""

from __future__ import annotations

import re
from collections import defaultdict


def thread_key(subject: str) -> str:
    return re.sub(r"^(?:[Rr][Ee]:\s*)+", "", subject)


def _edges(msgs):
    for m in msgs:
        if m["date"] is None:
            continue
        for r in m["recipients"]:
            yield dict(filename=m["filename"], sender=m["sender"], recipient=r, date=m["date"],
                       subject=m["subject"], thread=thread_key(m["subject"]))


def thread_pairs(msgs, cap=1_200_000):
    groups = defaultdict(list)
    for e in _edges(msgs):
        groups[(e["thread"], min(e["sender"], e["recipient"]), max(e["sender"], e["recipient"]))].append(e)
    out = set()
    for g in groups.values():
        g.sort(key=lambda e: (e["date"], e["filename"]))
        for p, e in zip(g, g[1:]):
            lag = e["date"] - p["date"]
            if p["sender"] == e["recipient"] and 0 < lag < cap:
                out.add((p["filename"], e["filename"], lag))
    return out


def candidate_pairs(msgs, cap=3_600_000):
    es = list(_edges(msgs))
    out = []
    for o in es:
        for r in es:
            lag = r["date"] - o["date"]
            if (o["thread"] == r["thread"] and r["sender"] == o["recipient"] and r["recipient"] == o["sender"]
                    and o["filename"] != r["filename"] and 0 < lag < cap):
                out.append((o, r, lag))
    return out


def first_pairs(msgs):
    cands = candidate_pairs(msgs)
    best = {}
    for o, r, lag in cands:
        k = (o["date"], o["subject"], o["sender"], r["sender"])
        best[k] = min(best.get(k, lag), lag)
    return {(o["filename"], r["filename"], lag) for o, r, lag in cands
            if lag == best[(o["date"], o["subject"], o["sender"], r["sender"])]}


def word_pairs(msgs, cap=1_800_000):
    dated = [m for m in msgs if m["date"] is not None]
    out = set()
    for m in dated:
        mw = set(m["subject"].split())
        found = [o for o in dated
                 if o["subject"].split()
                 and o["sender"] in m["recipients"] and m["sender"] in o["recipients"]
                 and set(o["subject"].split()) <= mw and 0 < m["date"] - o["date"] <= cap]
        if found:
            o = max(found, key=lambda o: (o["date"], o["filename"]))
            out.add((o["filename"], m["filename"], m["date"] - o["date"]))
    return out
