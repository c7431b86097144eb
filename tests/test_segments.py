"""Segment jobs against a brute-force replay of the same tables."""

import datetime as dt
import random

import pandas as pd
import pytest

from cohortflow.operators.rules import check_rule
from cohortflow.plans import segments as seg
from cohortflow.plans.rules import rule_tree_eval
from tests import brute_force as ref


@pytest.fixture(scope="module")
def tables(sf001):
    hist = pd.read_parquet(f"{sf001}/action_history.parquet")
    lines = pd.read_parquet(f"{sf001}/tracker_lines.parquet")
    defs = pd.read_parquet(f"{sf001}/segment_defs.parquet")
    return hist, lines, ref.valid_rules(defs, check_rule)


@pytest.fixture(scope="module")
def brute_daily(tables):
    hist, lines, rules = tables
    return ref.daily_replay(hist, lines, rules)


def _as_dict(df, key_cols):
    return {tuple(r[c] for c in key_cols): (r["was_in"], r["is_in"]) for r in df.collect()}


def test_daily_replay_matches_brute_force(spark, sf001, brute_daily):
    got = _as_dict(seg.daily_replay_transitions(spark, sf001), ["batch_date", "user_id", "segment_name"])
    assert got == brute_daily


def test_transition_labels(spark, sf001):
    rows = seg.daily_replay_transitions(spark, sf001).collect()
    names = {(False, True): "entered", (True, False): "exited", (True, True): "still_in", (False, False): "not_in"}
    assert all(r["transition"] == names[(r["was_in"], r["is_in"])] for r in rows)


def test_day_batch_equals_replay_day(spark, sf001, brute_daily):
    got = _as_dict(seg.segment_transitions(spark, sf001, "2025-09-03"), ["user_id", "segment_name"])
    want = {(u, s): v for (d, u, s), v in brute_daily.items() if d == dt.date(2025, 9, 3)}
    assert got == want


@pytest.mark.parametrize("n", [1, 5, 40])
def test_replay_with_small_limit(spark, sf001, tables, n):
    hist, lines, rules = tables
    base = ref.stored(hist)
    acts = ref.line_actions(lines)
    want = {}
    for d in sorted({a["day"] for a in acts}):
        persisted = ref.last_write(base + [a for a in acts if a["day"] < d])
        by_user = {}
        for a in persisted.values():
            by_user.setdefault(a["user_id"], []).append(a)
        for u, new in {a["user_id"]: None for a in acts if a["day"] == d}.items():
            old = sorted(by_user.get(u, []), key=lambda a: a["tstamp"])[:n]
            new_rows = [a for a in acts if a["day"] == d and a["user_id"] == u]
            for name, rule in rules.items():
                want[(d, u, name)] = (ref.eval_doc(rule, u, old), ref.eval_doc(rule, u, old + new_rows))
    got = _as_dict(seg.daily_replay(spark, sf001, limit=n), ["batch_date", "user_id", "segment_name"])
    assert got == want


def test_cuts_fall_as_earlier_keys_arrive(spark):
    from cohortflow.operators.history import limit_cuts
    rng = random.Random(5)
    for stored in (0.0, 0.5):
        keys = {}
        for user, size in (("a", 300), ("b", 40), ("c", 4), ("d", 5)):
            for _ in range(size):
                stamp = f"2025-09-0{rng.randint(1, 9)}T0{rng.randint(0, 2)}:{rng.randint(10, 59)}:{rng.randint(10, 59)}Z"
                keys[user, stamp] = None if rng.random() < stored else rng.randint(1, 9)
        df = spark.createDataFrame([(*k, t) for k, t in keys.items()], "user_id string, tstamp string, _t int")
        cuts = {r.user_id: r.cuts for r in limit_cuts(df, 4).collect()}
        assert "c" not in cuts
        for user in "abd":
            for at in range(10):
                known = sorted(s for (u, s), t in keys.items() if u == user and (t is None or t <= at))
                last = [c["last"] for c in cuts[user] if not c["later"] or c["_t"] <= at]
                assert last[-1:] == known[3:4], (user, at)


def test_snapshot_matches_brute_force(spark, sf001, tables):
    hist, lines, rules = tables
    current = ref.last_write(ref.stored(hist) + ref.line_actions(lines))
    by_user = {}
    for a in current.values():
        by_user.setdefault(a["user_id"], []).append(a)
    want = {(u, s): ref.eval_doc(r, u, acts) for u, acts in by_user.items() for s, r in rules.items()}
    got = {(r["user_id"], r["segment_name"]): r["is_in"] for r in seg.segment_snapshot(spark, sf001).collect()}
    assert got == want


def test_rules_hold_for_stored_actions_as_by_brute_force(spark, sf001, tables):
    hist, _, rules = tables
    by_user = {}
    for a in ref.last_write(ref.stored(hist)).values():
        by_user.setdefault(a["user_id"], []).append(a)
    want = {(u, s): ref.eval_doc(r, u, acts) for u, acts in by_user.items() for s, r in rules.items()}
    got = {(r["user_id"], r["segment_name"]): r["is_in"] for r in rule_tree_eval(spark, sf001).collect()}
    assert got == want


def test_sizes_daily_matches_brute_force(spark, sf001, tables):
    hist, lines, rules = tables
    base, acts = ref.stored(hist), ref.line_actions(lines)
    got = {(r["as_of_date"], r["segment_name"]): r["members"] for r in seg.segment_sizes_daily(spark, sf001).collect()}
    for i in range(7):
        d = dt.date(2025, 9, 1) + dt.timedelta(days=i)
        persisted = ref.last_write(base + [a for a in acts if a["day"] <= d])
        by_user = {}
        for a in persisted.values():
            by_user.setdefault(a["user_id"], []).append(a)
        for s, r in rules.items():
            assert got[(d, s)] == sum(ref.eval_doc(r, u, x) for u, x in by_user.items()), (d, s)


def test_churn_law_and_intervals(spark, sf001, brute_daily):
    churn = seg.segment_churn_daily(spark, sf001).toPandas()
    assert len(churn) == 7 * len({s for (_, _, s) in brute_daily})
    periods = seg.membership_intervals(spark, sf001).collect()
    for p in periods:
        assert p["start_date"] is None or p["end_date"] is None or p["start_date"] < p["end_date"]
    firsts = seg.first_entry_day(spark, sf001).collect()
    entered = {(u, s) for (d, u, s), (w, i) in brute_daily.items() if i and not w}
    assert {(r["user_id"], r["segment_name"]) for r in firsts} == entered


def _event_day(a):
    import re
    t = a["tstamp"]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z", t):
        return "drop"
    try:
        d = dt.datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S").date()
    except ValueError:
        return "drop"
    return d if d >= dt.date(2025, 9, 1) else None


def test_event_time_replay_matches_brute_force(spark, sf001, tables):
    hist, lines, rules = tables
    acts = [a for a in ref.line_actions(lines) if _event_day(a) != "drop"]
    want = ref.daily_replay(hist, lines, rules, key=_event_day, acts=acts)
    got = _as_dict(seg.event_time_replay(spark, sf001), ["event_date", "user_id", "segment_name"])
    assert got == want


def test_hourly_replay_matches_brute_force(spark, sf001, tables):
    hist, lines, rules = tables
    want = ref.daily_replay(hist, lines, rules, key=lambda a: a["hour"])
    got = {(r["batch_hour"].replace(tzinfo=dt.timezone.utc) if r["batch_hour"].tzinfo is None else r["batch_hour"],
            r["user_id"], r["segment_name"]): (r["was_in"], r["is_in"])
           for r in seg.hourly_replay_transitions(spark, sf001).collect()}
    assert got == want


def test_snapshot_reports(spark, sf001):
    snap = seg.snapshot_membership(spark, sf001).toPandas()
    members = snap[snap.is_in]
    by_user = members.groupby("user_id").segment_name.apply(lambda s: sorted(s)).to_dict()
    got = {r["user_id"]: (r["n_segments"], list(r["segments"])) for r in seg.user_segments(spark, sf001).collect()}
    assert got == {u: (len(s), s) for u, s in by_user.items()}
    sets = members.groupby("segment_name").user_id.apply(set).to_dict()
    names = sorted(snap.segment_name.unique())
    overlap = {(r["segment_a"], r["segment_b"]): r["both"] for r in seg.segment_overlap(spark, sf001).collect()}
    assert len(overlap) == len(names) * (len(names) - 1) // 2
    for (a, b), n in overlap.items():
        assert a < b and n == len(sets.get(a, set()) & sets.get(b, set()))
    for r in seg.approx_segment_reach(spark, sf001).collect():
        exact = len(sets.get(r["segment_name"], set()))
        assert abs(r["approx_members"] - exact) <= max(0.05 * exact, 2)
    exported = {(r["segment_name"], r["user_id"]) for r in seg.audience_export(spark, sf001).collect()}
    assert exported == {(s, u) for s, us in sets.items() for u in us}


def test_membership_periods_follow_states(spark, sf001, brute_daily):
    rows = {}
    for (d, u, s), (w, i) in brute_daily.items():
        rows.setdefault((u, s), []).append((d, w, i))
    want = set()
    for (u, s), rs in rows.items():
        rs.sort()
        state, start = rs[0][1], None
        open_ = state
        for d, w, i in rs:
            if not state and i:
                start, open_ = d, True
            elif state and not i:
                want.add((u, s, start, d))
                start, open_ = None, False
            state = i
        if open_:
            want.add((u, s, start, None))
    got = {(r["user_id"], r["segment_name"], r["start_date"], r["end_date"])
           for r in seg.membership_intervals(spark, sf001).collect()}
    assert got == want


def test_change_json_escaping(spark):
    import json
    # Made-up ids and names with characters JSON must escape.
    rows = [("u\"1\\x", "Seg\né\u0001", "entered"), ("☃ id", "plain", "exited")]
    df = spark.createDataFrame(rows, "user_id string, segment_name string, transition string")
    out = df.select(seg.change_json(df.transition, df.user_id, df.segment_name).alias("j")).collect()
    for (u, s, t), r in zip(rows, out):
        tag = "EnterSegmentEvent" if t == "entered" else "ExitSegmentEvent"
        want = json.dumps({"type": tag, "user_id": u, "segment_name": s}, ensure_ascii=False, separators=(",", ":"))
        assert r["j"] == want


@pytest.mark.parametrize("query", [
    seg.enter_events,
    seg.prior_membership,
    seg.transition_json,
    lambda *a: seg.day_batch(*a).select("transition"),
    seg.segment_transitions,
    seg.segment_membership,
    seg.exit_events,
])
def test_day_batch_joins_no_histories(spark, sf001, query):
    """A join would sort all rows of a heavy user in one task."""
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Join" not in plan and "SortAggregate" not in plan


def test_membership_periods_sort_only_steps(spark, sf001):
    """States that stay as they are must be dropped before rows are sorted by segment."""
    import re
    plan = seg.membership_intervals(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Window [^\n]*segment_name[\s\S]*Filter [^\n]*prev_in[\s\S]*Generate", plan)


@pytest.mark.parametrize("query", [
    seg.hourly_replay_transitions,
    seg.segment_sizes_daily,
    seg.first_entry_day,
    seg.daily_replay_with_limit,
    seg.event_time_replay,
    lambda *a: seg.daily_replay(*a, changed=True),
    seg.segment_churn_daily,
    seg.segment_reach_by_day,
    seg.daily_replay_transitions,
])
def test_replays_sort_packed_flags(spark, sf001, query):
    """A column per flag would make every row of a user's timeline as wide as the catalogue."""
    import re
    plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" in plan and not re.search(r"Window [^\n]*more fields", plan)


def test_a_flag_lasts_until_its_last_key_loses_it(spark):
    """Made-up writes (tstamp, batch, version, flags): two keys set flag 1, lose it and get it back."""
    from cohortflow.operators.rules import ALL, EQ, SegmentSet
    from cohortflow.operators.segments import flag_timeline
    segs = SegmentSet([(x, ALL("actions", EQ("label", x))) for x in "ab"])
    writes = [("1", None, 1, 1), ("2", 1, 2, 3), ("1", 2, 3, 0), ("2", 3, 4, 2), ("1", 4, 5, 1), ("2", 5, 3, 1)]
    df = spark.createDataFrame([("u", *w) for w in writes], "user_id string, tstamp string, _t int, _ver long, _m0 long")
    rows = flag_timeline(df, segs).orderBy("_t").collect()
    assert [(r._t, r.w0, r.n0, r.s0) for r in rows] == [
        (None, 0, 1, 1), (1, 1, 3, 3), (2, 3, 0, 3), (3, 3, 2, 2), (4, 2, 1, 3), (5, 3, 1, 3)]
