"""History views, ingest reports and segment reports against brute force."""

import datetime as dt
import json
import re

import pandas as pd
import pytest

from cohortflow.operators.rules import check_rule
from cohortflow.plans import history, ingest
from cohortflow.plans import segments as seg
from tests import brute_force as ref

DAY = dt.date(2025, 9, 3)


@pytest.fixture(scope="module")
def tables(sf001):
    hist = pd.read_parquet(f"{sf001}/action_history.parquet")
    lines = pd.read_parquet(f"{sf001}/tracker_lines.parquet")
    defs = pd.read_parquet(f"{sf001}/segment_defs.parquet")
    return hist, lines, ref.valid_rules(defs, check_rule)


def _day_inputs(hist, lines):
    acts = ref.line_actions(lines)
    persisted = ref.last_write(ref.stored(hist) + [a for a in acts if a["day"] < DAY])
    new = [a for a in acts if a["day"] == DAY]
    return persisted, new


def test_history_limit_small_n(spark, sf001, tables):
    hist, _, _ = tables
    cur = ref.last_write(ref.stored(hist))
    by_user = {}
    for a in cur.values():
        by_user.setdefault(a["user_id"], []).append(a["tstamp"])
    want = {(u, t) for u, ts in by_user.items() for t in sorted(ts)[:3]}
    got = {(r["user_id"], r["tstamp"]) for r in history.history_limit(spark, sf001, n=3).collect()}
    assert got == want


def test_lookup_profile_document(spark, sf001, tables):
    hist, lines, _ = tables
    persisted, new = _day_inputs(hist, lines)
    users = {a["user_id"] for a in new}
    latest = {}
    for a in persisted.values():
        if a["user_id"] in users and (a["user_id"] not in latest or a["tstamp"] > latest[a["user_id"]]):
            latest[a["user_id"]] = a["tstamp"]
    got = {r["user_id"]: r["tstamp"] for r in history.history_lookup(spark, sf001).collect()}
    assert got == latest
    n_old = {u: sum(1 for a in persisted.values() if a["user_id"] == u) for u in users}
    n_new = {u: sum(1 for a in new if a["user_id"] == u) for u in users}
    prof = {r["user_id"]: (r["n_persisted"], r["n_new"]) for r in history.user_profile(spark, sf001).collect()}
    assert prof == {u: (n_old[u], n_new[u]) for u in users}
    docs = {r["user_id"]: r["doc"] for r in history.user_document(spark, sf001).collect()}
    assert set(docs) == users
    for u, d in docs.items():
        old = sorted((a for a in persisted.values() if a["user_id"] == u), key=lambda a: a["tstamp"])
        fresh = sorted((a for a in new if a["user_id"] == u), key=lambda a: a["seq"])
        assert d["id"] == u
        assert [x["tstamp"] for x in d["actions"]] == [a["tstamp"] for a in old + fresh]
    enrich = {r["user_id"]: r["n_persisted"] for r in history.history_enrich(spark, sf001).collect()}
    assert enrich == n_old


def test_group_by_user_and_lag_matrix(spark, sf001, tables):
    _, lines, _ = tables
    acts = ref.line_actions(lines)
    groups = {}
    for a in acts:
        groups.setdefault((a["day"], a["user_id"]), []).append(a)
    got = {(r["arrival_date"], r["user_id"]): [x["tstamp"] for x in r["actions"]]
           for r in ingest.group_by_user(spark, sf001).collect()}
    assert got == {k: [a["tstamp"] for a in sorted(v, key=lambda a: (a["tstamp"], a["seq"]))]
                   for k, v in groups.items()}
    pat = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z")

    def event_date(t):
        if not pat.fullmatch(t):
            return None
        try:
            return dt.datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S").date()
        except ValueError:
            return None
    want = {}
    for a in acts:
        k = (a["day"], event_date(a["tstamp"]))
        want[k] = want.get(k, 0) + 1
    got = {(r["arrival_date"], r["event_date"]): r["actions"] for r in ingest.arrival_lag_matrix(spark, sf001).collect()}
    assert got == want


def test_churn_records_and_snapshot_as_of(spark, sf001, tables):
    hist, lines, rules = tables
    daily = ref.daily_replay(hist, lines, rules)
    churn = {(r["batch_date"], r["segment_name"]): (r["entered"], r["exited"])
             for r in seg.segment_churn_daily(spark, sf001).collect()}
    for (d, s), (e, x) in churn.items():
        assert e == sum(1 for (dd, u, ss), (w, i) in daily.items() if dd == d and ss == s and i and not w)
        assert x == sum(1 for (dd, u, ss), (w, i) in daily.items() if dd == d and ss == s and w and not i)
    recs = seg.transition_records(spark, sf001).collect()
    want = {(d, u, s, "entered" if i else "exited") for (d, u, s), (w, i) in daily.items() if w != i}
    assert {(r["batch_date"], r["key"], r["segment_name"], r["transition"]) for r in recs} == want
    for r in recs:
        body = json.loads(bytes(r["value"]).decode("utf-8"))
        assert body == {"type": "EnterSegmentEvent" if r["transition"] == "entered" else "ExitSegmentEvent",
                        "user_id": r["key"], "segment_name": r["segment_name"]}
    cut = dt.date(2025, 9, 5)
    persisted = ref.last_write(ref.stored(hist) + [a for a in ref.line_actions(lines) if a["day"] < cut])
    by_user = {}
    for a in persisted.values():
        by_user.setdefault(a["user_id"], []).append(a)
    want = {(u, s): ref.eval_doc(r, u, x) for u, x in by_user.items() for s, r in rules.items()}
    got = {(r["user_id"], r["segment_name"]): r["is_in"] for r in seg.segment_snapshot_as_of(spark, sf001).collect()}
    assert got == want
