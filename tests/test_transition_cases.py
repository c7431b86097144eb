"""Hand-built batches that pin the transition semantics (made-up users and actions)."""

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.rules import ALL, AND, EQ, NONE, SegmentSet
from cohortflow.operators.segments import replay_states

SIGNED_UP = ALL("actions", EQ("action", "Signed up"))
SEGMENTS = SegmentSet([
    ("SignedUp", SIGNED_UP),
    ("Prospect", AND(SIGNED_UP, NONE("actions", EQ("action", "purchase")))),
    ("ErrorFree", NONE("actions", EQ("action", "error"))),
])
SCHEMA = ("user_id string, tstamp string, category string, action string, label string, property string, "
          "value string, batch_id bigint, seq bigint, b int")


def run(spark, batches):
    """``batches``: list of batches, each a list of (tstamp, action); one made-up user."""
    rows, seq = [], 0
    for b, items in enumerate(batches):
        for tstamp, action in items:
            seq += 1
            rows.append(("u1", tstamp, "web", action, "", "", "", 1000 + b, seq, b))
    timed = spark.createDataFrame(rows, SCHEMA)
    base = spark.createDataFrame([], SCHEMA).drop("b")
    out = replay_states(base, timed, SEGMENTS, F.col("b"), "b").collect()
    res = {}
    for r in out:
        res.setdefault(r["segment_name"], {})[r["b"]] = r["transition"]
    return res


CASES = [
    ("SignedUp", [[("t1", "view")], [("t2", "Signed up")], [("t3", "Signed up")]],
     {0: "not_in", 1: "entered", 2: "still_in"}),
    ("SignedUp", [[("t1", "Signed up")], []], {0: "entered"}),
    ("SignedUp", [[("t9", "view")], [("t1", "Signed up")]], {0: "not_in", 1: "entered"}),
    # The later write of key t1 (a view) replaces the sign-up, so it enters again.
    ("SignedUp", [[("t1", "Signed up"), ("t1", "view")], [("t2", "Signed up")]], {0: "entered", 1: "entered"}),
    ("Prospect", [[("t1", "Signed up")], [("t2", "purchase")], [("t3", "view")]],
     {0: "entered", 1: "exited", 2: "not_in"}),
    ("Prospect", [[("t1", "Signed up"), ("t2", "purchase")]], {0: "not_in"}),
    ("ErrorFree", [[("t1", "view")], [("t2", "error")]], {0: "still_in", 1: "exited"}),
]


@pytest.mark.parametrize("segment,batches,expected", CASES)
def test_transition_case(spark, segment, batches, expected):
    assert run(spark, batches)[segment] == expected
