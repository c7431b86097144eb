"""Audience jobs beyond single devices against plain Python."""

import json

import pandas as pd
import pytest

from cohortflow.operators.audiences import typed_audiences
from cohortflow.operators.catalogue import changed_catalogue, segment_commands
from cohortflow.operators.rules import ALL, AND, EQ, GT, LT, NONE, NOT, OR, RuleError, check_rule
from cohortflow.plans import audiences, history, ingest, json_feed, rules, segments
from cohortflow.plans.common import commands, segment_defs
from cohortflow.session import scratch_dir
from tests import brute_force as ref


@pytest.fixture(scope="module")
def now(sf001):
    """The users' current actions: last write per key over the store and all lines."""
    acts = ref.stored(pd.read_parquet(f"{sf001}/action_history.parquet"))
    acts += ref.line_actions(pd.read_parquet(f"{sf001}/tracker_lines.parquet"))
    return acts


@pytest.fixture(scope="module")
def trees(sf001):
    return ref.valid_rules(pd.read_parquet(f"{sf001}/segment_defs.parquet"), check_rule)


def by_user(acts):
    out = {}
    for a in ref.last_write(acts).values():
        out.setdefault(a["user_id"], []).append(a)
    return out


def test_customer_audiences(spark, sf001):
    customer, orders, lineitem, part = (pd.read_parquet(f"{sf001}/{t}.parquet")
                                        for t in ("customer", "orders", "lineitem", "part"))
    sizes, buyers, items = dict(zip(part.p_partkey, part.p_size)), dict(zip(orders.o_orderkey, orders.o_custkey)), {}
    for r in lineitem.itertuples():
        items.setdefault(buyers.get(r.l_orderkey), []).append((r.l_returnflag, sizes.get(r.l_partkey)))
    want = set()
    for c in customer.itertuples():
        mine = items.get(c.c_custkey, [])
        want.add((c.c_custkey, "BigReturn", any(f == "R" and s is not None and s > 45 for f, s in mine)))
        want.add((c.c_custkey, "NeverTiny", not any(s is not None and s < 2 for _, s in mine)))
        want.add((c.c_custkey, "MidNation", 4 < c.c_nationkey < 15 and c.c_mktsegment != "BUILDING"))
    assert {tuple(r) for r in audiences.customer_audiences(spark, sf001).collect()} == want


def test_typed_rules(spark):
    docs = spark.createDataFrame([("a", 10, "10", None), ("b", 9, "9", True)], "k string, n int, t string, f boolean")
    things = spark.createDataFrame([("a", 1), ("a", None), ("c", 3)], "k string, size int")

    def found(rule):
        rows = typed_audiences(docs, "k", {"things": things}, {"r": rule}).collect()
        assert all(r.is_in is not None for r in rows)
        return {r.k for r in rows if r.is_in}
    assert found(GT("n", 9)) == {"a"} and found(GT("t", "9")) == set() and found(LT("t", "9")) == {"a"}
    assert found(OR(EQ("n", "9"), EQ("t", 9), GT("f", False), EQ("n", True), EQ("f", None))) == set()
    assert found(EQ("f", True)) == {"b"} and found(NOT(EQ("f", True))) == {"a"}
    assert found(ALL("things")) == {"a", "b"} and found(ALL("things", EQ("size", 1))) == {"a"}
    assert found(NONE("things", EQ("size", 1), EQ("size", 3))) == {"b"}
    for rule in (GT("nope", 1), ALL("others", EQ("size", 1)), ALL("things", AND(EQ("n", 1)))):
        with pytest.raises(RuleError):
            found(rule)


def test_commands_change_audiences(spark, sf001, now, trees):
    catalogue = {name: (None, tree) for name, tree in trees.items()}
    sent = pd.read_parquet(f"{sf001}/commands.parquet").sort_values(["arrived_at", "cmd_seq"])
    for c in sent.itertuples():
        try:
            body = json.loads(c.payload)
        except ValueError:
            continue
        if (isinstance(body, dict) and body.get("command") == "add_segment" and isinstance(body.get("segment_name"), str)
                and check_rule(json.dumps(body.get("rule")))[0]):
            catalogue[body["segment_name"]] = (c.cmd_seq, body["rule"])
    users = by_user(now)
    want = {(name, seq, sum(ref.eval_doc(tree, u, acts) for u, acts in users.items()))
            for name, (seq, tree) in catalogue.items()}
    assert {tuple(r) for r in audiences.apply_segment_commands(spark, sf001).collect()} == want


def test_refused_and_repeated_commands(spark, sf001):
    """Commands made up for the test."""
    rule = '{"operator": "CONTAINS_ALL", "property": "actions", "ruleset": []}'
    ask = '{"command": "add_segment", "segment_name": %s, "rule": %s}'
    payloads = [ask % ('"a"', '{"operator": "AND"}'), ask % ('"a"', rule), ask % ("7", rule), ask % ('"b"', '"x"'),
                '{"command": "add_segment", "segment_name": "c"}', ask % ('"d"', '{"operator": "XOR"}'),
                '{"command": "ping", "command": "add_segment", "segment_name": "SignedUp", "rule": %s}' % rule, "[1]", None]
    sent = spark.createDataFrame([(i, None, p and p.encode()) for i, p in enumerate(payloads)], commands(spark, sf001).schema)
    asked = segment_commands(sent)
    assert {r.cmd_seq: r.reason is None for r in asked.collect()} == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False, 6: True}
    defs = segment_defs(spark, sf001)
    got = {r.segment_name: r.cmd_seq for r in changed_catalogue(defs, asked.where("reason IS NULL")).collect()}
    assert got["a"] == 1 and got["SignedUp"] == 6 and set(got.values()) == {None, 1, 6}


def test_people_are_judged_over_all_their_devices(spark, sf001, now, trees):
    clusters = {r.id_value: r.cluster for r in json_feed.identity_stitch(spark, sf001).where("id_kind = 'd'").collect()}
    people = {}
    for user, acts in by_user(now).items():
        people.setdefault(clusters.get(user, f"d:{user}"), []).append(acts)
    want = {(p, name, len(devices), ref.eval_doc(tree, p, [a for acts in devices for a in acts]))
            for p, devices in people.items() for name, tree in trees.items()}
    got = {tuple(r) for r in audiences.person_segments(spark, sf001).collect()}
    assert got == want and any(len(d) > 1 for d in people.values())


def test_sync_brings_an_old_export_up_to_date(spark, sf001):
    def pairs(df):
        return {(r.segment_name, r.user_id) for r in df.collect()}
    old = pairs(segments.segment_snapshot_as_of(spark, sf001).where("is_in"))
    delta = audiences.audience_sync_delta(spark, sf001)
    add, remove = (pairs(delta.where(f"change = '{c}'")) for c in ("add", "remove"))
    assert remove <= old and not add & old and add and remove
    assert old - remove | add == pairs(segments.audience_export(spark, sf001))


def test_a_day_written_again_changes_nothing(spark, sf001):
    lines = history.lines(spark, sf001)
    table = f"{scratch_dir(spark, 'test-upsert')}/history"
    history.write_history(history.op.history_as_of(history.history(spark, sf001), lines, "2025-09-03"), table, "before")
    morning = "hour(arrived_at) < 12"

    def rows():
        return sorted(map(repr, history.read_history(spark, table).collect()))
    history.upsert_day(lines.where(morning), table, "2025-09-03")
    history.upsert_day(lines, table, "2025-09-03")
    full = rows()
    for part in (lines.where(morning), lines):
        history.upsert_day(part, table, "2025-09-03")
        assert rows() == full
    view = history.op.history_current(history.read_history(spark, table))
    want = history.op.history_as_of(history.history(spark, sf001), lines, "2025-09-04")
    assert view.exceptAll(want).count() == want.exceptAll(view).count() == 0


def test_one_day_batch(spark, sf001, trees):
    """Enters, exits, status lines and histories of one day's users."""
    hist, lines = (pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("action_history", "tracker_lines"))
    states = {(u, n): s for (d, u, n), s in ref.daily_replay(hist, lines, trees).items() if str(d) == "2025-09-03"}
    pick = lambda state: {k for k, s in states.items() if s == state}
    assert {tuple(r) for r in segments.enter_events(spark, sf001).collect()} == pick((False, True)) != set()
    assert {tuple(r) for r in segments.exit_events(spark, sf001).collect()} == pick((True, False)) != set()
    words = {(False, True): "is now in segment", (True, False): "is no longer in", (True, True): "is still in",
             (False, False): "is not in"}
    assert {r.line for r in segments.status_log(spark, sf001).collect()} == {f"{u} {words[s]} {n}" for (u, n), s in states.items()}
    before = ref.last_write(ref.stored(hist) + [a for a in ref.line_actions(lines) if str(a["day"]) < "2025-09-03"])
    mine = {u: [] for u, _ in states}
    for (u, _), a in sorted(before.items()):
        if u in mine:
            mine[u].append((a["tstamp"], a["label"], a["value"]))
    got = {r.user_id: [(a.tstamp, a.label, a.value) for a in r.persisted] for r in history.history_enrich(spark, sf001).collect()}
    assert got == mine


def test_other_identifiers_and_own_predicates(spark, sf001):
    keyed = {r.doc_seq: r.user_id for r in json_feed.key_by_identifier(spark, sf001).collect()}
    events = pd.read_parquet(f"{sf001}/event_json.parquet")
    for seq, body in zip(events.doc_seq, events.body):
        try:
            event = json.loads(body)
        except ValueError:
            event = None
        usable = isinstance(event, dict) and event.get("collector_tstamp") is not None
        assert (seq in keyed) == usable and (not usable or keyed[seq] == event.get("network_userid"))
    users = by_user(ref.stored(pd.read_parquet(f"{sf001}/action_history.parquet")))

    def number(text):
        try:
            return float(text) if text.strip() == text and "n" not in text.lower() else 0
        except ValueError:
            return 0
    want = {u: any(a["action"] == "purchase" and number(a["value"]) >= 100 for a in acts) for u, acts in users.items()}
    assert {r.user_id: r.is_in for r in rules.rule_custom(spark, sf001).collect()} == want
    assert any(want.values()) and ingest.event_to_action(spark, sf001).count()
