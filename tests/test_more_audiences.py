"""Large catalogues, recent behaviour, outcomes and erasure against plain Python."""

import datetime as dt
import json
import random

import pandas as pd
import pytest

from cohortflow.functions.columns import HISTORY_COLUMNS
from cohortflow.operators.rule_index import catalogue_members, index_rules
from cohortflow.operators.rules import check_rule
from cohortflow.plans import audiences, history, segments
from cohortflow.session import scratch_dir
from tests import brute_force as ref

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(data_root, request):
    return f"{data_root}/{request.param}"


def arrivals(folder):
    return ref.line_actions(pd.read_parquet(f"{folder}/tracker_lines.parquet"))


def current(folder):
    acts = ref.stored(pd.read_parquet(f"{folder}/action_history.parquet")) + arrivals(folder)
    return list(ref.last_write(acts).values())


def by_user(acts):
    out = {}
    for a in acts:
        out.setdefault(a["user_id"], []).append(a)
    return out


def last_day(folder):
    return pd.read_parquet(f"{folder}/tracker_lines.parquet").arrived_at.max().date()


def test_product_audiences(spark, folder):
    carts, bought = set(), set()
    for a in current(folder):
        pair = (a["label"], a["user_id"])
        if a["action"] == "add_to_cart" and a["label"] not in ("", "N/A"):
            carts.add(pair)
        elif a["action"] == "purchase":
            bought.add(pair)
    got = audiences.product_audiences(spark, folder).collect()
    assert {tuple(r) for r in got} == carts - bought != set() and len(got) == len(carts - bought)


def random_rule(rng, values, depth, inside):
    """A rule made up for the test, mostly of the kinds that an index can hold."""
    if inside and (depth == 0 or rng.random() < 0.3):
        field = rng.choice(["action", "label", "category", "value"])
        op = "EQUALS" if rng.random() < 0.98 else rng.choice(["LESS_THAN", "GREATER_THAN"])
        value = rng.choice(values[field]) if op != "EQUALS" or rng.random() < 0.95 else rng.choice([None, 7, True])
        return {"operator": op, "property": field, "value": value}
    if not inside and (depth == 0 or rng.random() < 0.6):
        return {"operator": rng.choice(["CONTAINS_ALL", "CONTAINS_ALL", "CONTAINS_NONE"]), "property": "actions",
                "ruleset": [random_rule(rng, values, 2, True) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))]}
    op = rng.choice(["AND"] * 6 + ["OR"] * 5 + ["NOT"] if inside else ["AND"] * 8 + ["OR", "NOT"])
    return {"operator": op, "ruleset": [random_rule(rng, values, depth - 1, inside) for _ in range(rng.randint(0, 3))]}


def test_a_large_catalogue_equals_its_rules_one_by_one(spark, sf001):
    rng = random.Random(5)
    users = dict(sorted(by_user(current(sf001)).items())[:60])
    acts = [a for mine in users.values() for a in mine]
    values = {f: sorted({a[f] for a in acts}) for f in ("action", "label", "category", "value")}
    rules = {f"s{i}": random_rule(rng, values, 2, False) for i in range(500)}
    assert all(check_rule(json.dumps(r))[0] for r in rules.values())
    catalogue = spark.createDataFrame([(n, json.dumps(r)) for n, r in rules.items()] + [("broken", "{"), ("none", None)],
                                      "segment_name string, rule_json string")
    fields = HISTORY_COLUMNS[:7]
    table = spark.createDataFrame([tuple(a[f] for f in fields) for a in acts], ", ".join(f"{f} string" for f in fields))
    want = {(n, u) for n, r in rules.items() for u, mine in users.items() if ref.eval_doc(r, u, mine)}
    got = catalogue_members(table, catalogue).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    indexed = index_rules(catalogue).where("fields IS NOT NULL").select("segment_name").distinct().count()
    assert 100 < indexed < 500


def test_expiring_audiences(spark, folder):
    today, days = last_day(folder), {}
    for a in current(folder):
        try:
            date = dt.datetime.strptime(a["tstamp"][:19], "%Y-%m-%dT%H:%M:%S").date()
        except ValueError:
            continue
        if a["tstamp"].endswith("Z") and date <= today:
            days.setdefault(a["user_id"], []).append((date, a["action"]))
    want = set()
    for name, action, times, width in (("RepeatBuyer", "purchase", 2, 28), ("Active", None, 5, 7), ("Trouble", "error", 1, 3)):
        for user, acts in days.items():
            mine = [d for d, a in acts if action in (None, a)]
            judged = sorted({d + dt.timedelta(k) for d in mine for k in range(width + 1)} | {today})
            start = None
            for date in judged:
                if date > today:
                    break
                is_in = sum(0 <= (date - d).days < width for d in mine) >= times
                if is_in and start is None:
                    start = date
                elif not is_in and start is not None:
                    want.add((name, user, start, date))
                    start = None
            if start is not None:
                want.add((name, user, start, None))
    got = audiences.expiring_audiences(spark, folder).collect()
    assert {tuple(r) for r in got} == want != set() and len(got) == len(want)


def test_segment_outcomes(spark, sf001):
    hist, lines = (pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("action_history", "tracker_lines"))
    trees = ref.valid_rules(pd.read_parquet(f"{sf001}/segment_defs.parquet"), check_rule)
    bought = {(a["user_id"], a["day"]) for a in arrivals(sf001) if a["action"] == "purchase"}
    names = {(False, True): "entered", (True, False): "exited", (True, True): "still_in", (False, False): "not_in"}
    want = {}
    for (day, user, segment), state in ref.daily_replay(hist, lines, trees).items():
        counts = want.setdefault((day, segment, names[state]), [0, 0])
        counts[0] += 1
        counts[1] += any((user, day + dt.timedelta(k)) in bought for k in (1, 2, 3))
    rows = segments.segment_outcomes(spark, sf001).collect()
    assert {tuple(r[:3]): [r.users, r.buyers] for r in rows} == want
    for r in rows:
        assert r.buyer_share == r.buyers / r.users and r.complete == (r.batch_date + dt.timedelta(3) <= last_day(sf001))
    assert {r.complete for r in rows} == {True, False} and any(r.buyers for r in rows)


def test_erased_people_stay_away(spark, folder):
    lines, work = history.lines(spark, folder), scratch_dir(spark, "test-erasure")
    table, rejects, erased = f"{work}/history", f"{work}/rejects", f"{work}/erased"
    history.load_lines(lines, table, rejects)
    users = sorted({a["user_id"] for a in arrivals(folder)})
    gone = set(users[::3])

    def rows():
        return sorted(map(repr, history.read_history(spark, table).collect()))
    before = history.read_history(spark, table).collect()
    want = sorted(repr(r) for r in before if r.user_id not in gone)
    assert 0 < len(want) < len(before)
    history.erase_devices(spark.createDataFrame([(u,) for u in users[::6]], "user_id string"), table, erased)
    for _ in range(2):
        history.erase_devices(spark.createDataFrame([(u,) for u in sorted(gone) * 2], "user_id string"), table, erased)
        assert rows() == want
    history.load_lines(lines, table, rejects, erased)
    assert rows() == want
    history.upsert_day(lines, table, "2025-09-03", erased)
    assert rows() == want


def test_people_are_erased_with_all_their_devices(spark, folder):
    events, devices = pd.read_parquet(f"{folder}/event_json.parquet"), {}
    for body in events.body:
        try:
            event = json.loads(body)
        except (TypeError, ValueError):
            continue
        if isinstance(event, dict) and event.get("collector_tstamp") is not None and event.get("domain_userid"):
            devices.setdefault(event.get("user_id"), set()).add(event["domain_userid"])
    logins = sorted(k for k in devices if isinstance(k, str) and k)[::4]
    gone = set().union(*(devices[k] for k in logins))
    want = {(a["user_id"], a["tstamp"], a["batch_id"], a["seq"]) for a in current(folder) if a["user_id"] not in gone}
    got = history.erase_people(spark, folder, spark.createDataFrame([(k,) for k in logins], "login string")).collect()
    assert {(r.user_id, r.tstamp, r.batch_id, r.seq) for r in got} == want and len(got) == len(want) < len(current(folder))
