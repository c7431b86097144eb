"""Loads, exports and rules that must not lose, revive or change data."""

import json

from pyspark.sql import functions as F

from cohortflow.functions.columns import utc_date
from cohortflow.operators.rules import check_rule, sql_string
from cohortflow.plans import history, ingest, segments
from cohortflow.session import scratch_dir


def test_loads_in_parts_equal_one_load(spark, sf001):
    lines = history.lines(spark, sf001)
    work = scratch_dir(spark, "test-parts")
    morning = F.hour("arrived_at") < 12
    for part in (lines.where(morning), lines.where(~morning), lines.where(morning)):
        history.load_lines(part, f"{work}/parts", f"{work}/part-rejects")
    history.load_lines(lines, f"{work}/whole", f"{work}/whole-rejects")
    rows = lambda name: sorted(map(repr, history.read_history(spark, f"{work}/{name}").collect()))
    assert rows("parts") == rows("whole")
    rejects = lambda name: spark.read.parquet(f"{work}/{name}").drop("source")
    assert rejects("part-rejects").exceptAll(rejects("whole-rejects")).count() == 0
    assert rejects("part-rejects").count() == rejects("whole-rejects").count() > 0


def test_a_compacted_table_takes_loads(spark, sf001):
    """Compaction between two loads, and a load repeated after it, leave the view of a single load."""
    lines = history.lines(spark, sf001)
    work = scratch_dir(spark, "test-compaction")
    morning = F.hour("arrived_at") < 12
    table = f"{work}/parts"
    history.load_lines(lines.where(morning), table, f"{work}/part-rejects")
    history.compact_history(spark, table)
    keys = history.read_history(spark, table).select("user_id", "tstamp")
    assert keys.count() == keys.distinct().count() > 0
    for part in (lines.where(~morning), lines.where(morning)):
        history.load_lines(part, table, f"{work}/part-rejects")
    history.load_lines(lines, f"{work}/whole", f"{work}/whole-rejects")
    view = lambda name: sorted(map(repr, history.op.history_current(
        history.read_history(spark, f"{work}/{name}")).collect()))
    assert view("parts") == view("whole")
    history.compact_history(spark, table)
    assert sorted(map(repr, history.read_history(spark, table).collect())) == view("whole")


def test_an_emptied_audience_has_no_members(spark):
    path = f"{scratch_dir(spark, 'test-export')}/audiences"
    names = spark.createDataFrame([("a",), ("10",)], "segment_name string")
    members = spark.createDataFrame([("a", "u1"), ("10", " ")], "segment_name string, user_id string")
    segments.export_audiences(members, names, path)
    assert {tuple(r) for r in segments.read_audiences(spark, path).collect()} == {("a", "u1"), ("10", " ")}
    segments.export_audiences(members.where("segment_name = '10'"), names, path)
    assert {tuple(r) for r in segments.read_audiences(spark, path).collect()} == {("10", " ")}


def test_literals_are_taken_as_written(spark):
    for text in ("${spark.app.name}", "a$b", "it's \\ $1", "\\u0024"):
        assert spark.sql(f"SELECT {sql_string(text)}").first()[0] == text


def test_a_line_break_ends_no_number_or_time(spark):
    from cohortflow.functions.columns import DECIMAL_TEXT, STRICT_TSTAMP
    df = spark.createDataFrame([("150", "2025-09-01T00:00:00Z")], "value string, tstamp string")
    for c, pattern in (("value", DECIMAL_TEXT), ("tstamp", STRICT_TSTAMP)):
        assert df.select(F.col(c).rlike(pattern), F.concat(c, F.lit("\n")).rlike(pattern)).first()[:] == (True, False)


def test_a_very_deep_rule_is_reported():
    leaf = '{"operator": "EQUALS", "property": "label", "value": "x"}'
    deep = '{"operator": "AND", "ruleset": [' * 3000 + leaf + "]}" * 3000
    valid, reason = check_rule(deep)
    assert not valid and reason
    assert json.loads(leaf)["operator"] == "EQUALS"


def test_hot_users(spark, sf001):
    rows = ingest.event_to_action(spark, sf001).select(utc_date(F.col("arrived_at")), "user_id").collect()
    days, users = {}, {}
    for day, user in rows:
        days[day] = days.get(day, 0) + 1
        users[day, user] = users.get((day, user), 0) + 1
    want = {(d, u, n, days[d]) for (d, u), n in users.items() if 100 * n > days[d]}
    assert {tuple(r)[:4] for r in ingest.hot_user_report(spark, sf001).collect()} == want


def test_reach_grows_from_members(spark, sf001):
    seen, want = {}, {}
    states = segments.daily_replay_transitions(spark, sf001).select("batch_date", "segment_name", "user_id", "is_in")
    for day, name, user, is_in in sorted(states.collect()):
        members = want.setdefault((day, name), [0, 0])
        members[0] += is_in
        if is_in:
            seen.setdefault(name, set()).add(user)
        members[1] = len(seen.get(name, ()))
    assert {(r[0], r[1]): [r[2], r[3]] for r in segments.segment_reach_by_day(spark, sf001).collect()} == want
