"""Plain-Python brute-force versions of the jobs, used to check the Spark plans.

They follow the documented semantics directly, row by row, on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json

FIELDS = ["category", "action", "label", "property", "value"]


def eval_action(node, a) -> bool:
    op = node["operator"]
    kids = node.get("ruleset") or []
    if op == "AND":
        return all(eval_action(k, a) for k in kids)
    if op == "OR":
        return any(eval_action(k, a) for k in kids)
    if op == "NOT":
        return not any(eval_action(k, a) for k in kids)
    v, x = node["value"], a.get(node["property"])
    if op == "EQUALS":
        if v is None:
            return x is None
        return isinstance(v, str) and x == v
    if x is None:
        return False
    return x < v if op == "LESS_THAN" else x > v


def eval_doc(node, uid, actions) -> bool:
    op = node["operator"]
    kids = node.get("ruleset") or []
    if op == "CONTAINS_ALL":
        return all(any(eval_action(k, a) for a in actions) for k in kids)
    if op == "CONTAINS_NONE":
        return not any(eval_action(k, a) for k in kids for a in actions)
    if op == "AND":
        return all(eval_doc(k, uid, actions) for k in kids)
    if op == "OR":
        return any(eval_doc(k, uid, actions) for k in kids)
    if op == "NOT":
        return not any(eval_doc(k, uid, actions) for k in kids)
    v = node["value"]
    if op == "EQUALS":
        return uid is None if v is None else (isinstance(v, str) and uid == v)
    return uid < v if op == "LESS_THAN" else uid > v


def utf8(b: bytes) -> str:
    return bytes(b).decode("utf-8", "replace")


def parse_line(b: bytes):
    parts = utf8(b).split("\t")
    if len(parts) != 7:
        return None
    vals = [p if p != "" else None for p in parts]
    if vals[1] is None:
        return None
    return vals


def line_actions(lines_pdf):
    """Tracker lines to action dicts with batch_id, seq and arrival day."""
    out = []
    for r in lines_pdf.itertuples():
        vals = parse_line(r.payload)
        if vals is None or vals[0] is None or vals[0] == "":
            continue
        micros = int(r.arrived_at.value // 1000)
        a = {"user_id": vals[0], "tstamp": vals[1], "batch_id": micros // 5_000_000, "seq": r.rec_seq,
             "hour": dt.datetime.fromtimestamp(micros // 3_600_000_000 * 3600, dt.timezone.utc),
             "day": (r.arrived_at.tz_convert("UTC") if r.arrived_at.tzinfo else r.arrived_at).date()}
        for f, v in zip(FIELDS, vals[2:]):
            a[f] = v if v is not None else "N/A"
        out.append(a)
    return out


def stored(hist_pdf):
    out = []
    for r in hist_pdf.itertuples():
        a = {"user_id": r.user_id, "tstamp": r.tstamp, "batch_id": r.batch_id, "seq": r.seq}
        for f in FIELDS:
            v = getattr(r, f)
            a[f] = "" if v is None else v
        out.append(a)
    return out


def last_write(rows):
    best = {}
    for a in rows:
        k = (a["user_id"], a["tstamp"])
        if k not in best or (a["batch_id"], a["seq"]) > (best[k]["batch_id"], best[k]["seq"]):
            best[k] = a
    return best


def daily_replay(hist_pdf, lines_pdf, rules: dict, key=lambda a: a["day"], acts=None):
    """{(batch, user, segment): (was_in, is_in)} by brute force; batches by ``key``."""
    base = stored(hist_pdf)
    acts = line_actions(lines_pdf) if acts is None else acts
    for a in acts:
        a["day_key"] = key(a)
    days = sorted({a["day_key"] for a in acts if a["day_key"] is not None})
    base = base + [a for a in acts if a["day_key"] is None]
    acts = [a for a in acts if a["day_key"] is not None]
    out = {}
    for d in days:
        persisted = last_write(base + [a for a in acts if a["day_key"] < d])
        by_user = {}
        for a in persisted.values():
            by_user.setdefault(a["user_id"], []).append(a)
        new_by_user = {}
        for a in acts:
            if a["day_key"] == d:
                new_by_user.setdefault(a["user_id"], []).append(a)
        for u, new in new_by_user.items():
            old = by_user.get(u, [])
            for name, rule in rules.items():
                out[(d, u, name)] = (eval_doc(rule, u, old), eval_doc(rule, u, old + new))
    return out


def valid_rules(defs_pdf, check):
    return {r.segment_name: json.loads(r.rule_json) for r in defs_pdf.itertuples() if check(r.rule_json)[0]}
