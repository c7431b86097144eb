"""JSON feed, commands, identity clusters and point-in-time history."""

import json

import pandas as pd
import pytest

from cohortflow.plans import history, json_feed
from tests import brute_force as ref

KEYS = ["domain_userid", "network_userid", "user_id", "collector_tstamp",
        "se_category", "se_action", "se_label", "se_property", "se_value"]


class Num(str):
    pass


def py_parse(body):
    try:
        v = json.loads(body, parse_float=Num, parse_int=Num, parse_constant=lambda s: 1 / 0)
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_event_json_parse(spark, base):
    ev = pd.read_parquet(f"{base}/event_json.parquet")
    want = []
    for r in ev.itertuples():
        obj = py_parse(r.body)
        if obj is None:
            want.append((r.doc_seq, *[None] * len(KEYS), "bad_json"))
            continue
        vals = [text(obj.get(k)) if not isinstance(obj.get(k), (dict, list)) else "<c>" for k in KEYS]
        want.append((r.doc_seq, *vals, "no_tstamp" if obj.get("collector_tstamp") is None else None))
    got = [(r["doc_seq"], *[r[k] if r[k] is None or not r[k][:1] in "[{" or k != "se_value" else r[k] for k in KEYS],
            r["error"]) for r in json_feed.event_json_parse(spark, base).collect()]
    got = [tuple(x if not (isinstance(x, str) and x[:1] in "[{" and w == "<c>") else "<c>"
                 for x, w in zip(g, wt)) for g, wt in zip(sorted(got, key=str), sorted(want, key=str))]
    assert sorted(got, key=str) == sorted(want, key=str)
    rej = json_feed.event_json_rejects(spark, base).count()
    assert rej + sum(1 for w in want if w[-1] is None) == len(ev)


def parsers(df):
    """How many times the plan parses each document."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")


def test_keying_parses_a_document_once(spark, sf001):
    assert parsers(json_feed.key_by_identifier(spark, sf001)) == 1


def test_actions_parse_a_document_once(spark, sf001):
    assert parsers(json_feed.json_events_to_actions(spark, sf001)) == 1


def test_json_actions(spark, base):
    ev = pd.read_parquet(f"{base}/event_json.parquet")
    want = []
    for r in ev.itertuples():
        obj = py_parse(r.body)
        if obj is None or obj.get("collector_tstamp") is None:
            continue
        uid = text(obj.get("domain_userid"))
        if uid is None or uid == "":
            continue
        want.append((r.doc_seq, uid, text(obj["collector_tstamp"]),
                     *[text(obj.get(k)) if obj.get(k) is not None else "N/A"
                       for k in ["se_category", "se_action", "se_label", "se_property", "se_value"]]))
    got = [(r["doc_seq"], r["user_id"], r["tstamp"], r["category"], r["action"], r["label"], r["property"],
            r["value"]) for r in json_feed.json_events_to_actions(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_command_parse(spark, base):
    cmds = pd.read_parquet(f"{base}/commands.parquet")
    for r, row in zip(sorted(json_feed.command_parse(spark, base).collect(), key=lambda r: r["cmd_seq"]),
                      cmds.sort_values("cmd_seq").itertuples()):
        obj = py_parse(ref.utf8(row.payload))
        assert r["is_object"] is (obj is not None)
        if obj is not None:
            assert r["keys"] == sorted(obj)
            cmd = obj.get("command")
            assert r["command"] == (cmd if isinstance(cmd, str) and not isinstance(cmd, Num) else None)


def test_identity_stitch_matches_union_find(spark, base):
    ev = pd.read_parquet(f"{base}/event_json.parquet")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in ev.itertuples():
        obj = py_parse(r.body)
        if obj is None or obj.get("collector_tstamp") is None:
            continue
        nodes = [p + text(obj.get(k)) for p, k in [("d:", "domain_userid"), ("n:", "network_userid"),
                                                   ("u:", "user_id")] if text(obj.get(k)) not in (None, "")]
        for n in nodes:
            parent.setdefault(n, n)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {(n[0], n[2:]): find(n) for n in parent}
    got = {(r["id_kind"], r["id_value"]): r["cluster"] for r in json_feed.identity_stitch(spark, base).collect()}
    assert got == want


def test_history_as_of_and_upsert(spark, data_root):
    base = f"{data_root}/sf0.001"
    hist = pd.read_parquet(f"{base}/action_history.parquet")
    lines = pd.read_parquet(f"{base}/tracker_lines.parquet")
    import datetime as dt
    acts = ref.line_actions(lines)

    def as_of(d):
        best = ref.last_write(ref.stored(hist) + [a for a in acts if a["day"] < d])
        return sorted((a["user_id"], a["tstamp"], *[a[f] for f in ref.FIELDS], a["batch_id"], a["seq"])
                      for a in best.values())
    cols = ["user_id", "tstamp", "category", "action", "label", "property", "value", "batch_id", "seq"]
    got = sorted(tuple(r[c] for c in cols) for r in history.history_as_of(spark, base, "2025-09-03").collect())
    assert got == as_of(dt.date(2025, 9, 3))
    up = sorted(tuple(r[c] for c in cols) for r in history.history_upsert(spark, base, "2025-09-03").collect())
    assert up == as_of(dt.date(2025, 9, 4))


def test_history_load_is_idempotent(spark, data_root):
    from cohortflow.operators.history import last_write, stored_actions
    from cohortflow.session import scratch_dir
    base = f"{data_root}/sf0.001"
    work = scratch_dir(spark, "load-test")
    table = f"{work}/h"
    history.write_history(stored_actions(history.history(spark, base)), table, "store")
    history.load_lines(history.lines(spark, base), table, f"{work}/rej")
    first = sorted(history.read_history(spark, table).collect())
    history.load_lines(history.lines(spark, base), table, f"{work}/rej")
    assert sorted(history.read_history(spark, table).collect()) == first
    cur = last_write(stored_actions(history.read_history(spark, table)))
    assert cur.count() == history.lines_to_history(spark, base).count()
