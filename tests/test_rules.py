"""Rule semantics: hand cases, validation, and array form against flat form."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.operators.rules import (
    ALL, AND, EQ, GT, LT, NONE, NOT, OR, RuleError, SegmentSet, check_rule, parse_rule,
    rule_on_document,
)
from cohortflow.operators.segments import membership
from tests.brute_force import eval_doc

ACTIONS = [{"action": "view", "label": "a"}, {"action": "purchase", "label": "b"}]

CASES = [
    (ALL("actions", EQ("action", "purchase"), EQ("label", "a")), ACTIONS, True),
    (ALL("actions", AND(EQ("action", "purchase"), EQ("label", "a"))), ACTIONS, False),
    (ALL("actions", EQ("action", "view"), EQ("action", "error")), ACTIONS, False),
    (NONE("actions", EQ("action", "view"), EQ("action", "error")), ACTIONS, False),
    (ALL("actions"), [], True),
    (ALL("actions", EQ("action", "view")), [], False),
    (NONE("actions", EQ("action", "view")), [], True),
    (AND(), ACTIONS, True),
    (OR(), ACTIONS, False),
    (NOT(), ACTIONS, True),
    (ALL("actions", EQ("label", 7)), [{"action": "x", "label": "7"}], False),
    (ALL("actions", LT("label", "5")), [{"action": "x", "label": "10"}], True),
    (ALL("actions", GT("label", "5")), [{"action": "x", "label": "10"}], False),
    (ALL("actions", LT("label", "5")), [{"action": "x", "label": None}], False),
    (ALL("actions", EQ("label", None)), [{"action": "x", "label": None}], True),
    (NOT(ALL("actions", EQ("label", "x"))), [{"action": "x", "label": None}], True),
    (EQ("id", "u1"), [], True),
    (EQ("id", 1), [], False),
]


def _doc_df(spark, uid, actions):
    rows = [(uid, [{"user_id": uid, "category": None, "action": a.get("action"), "label": a.get("label"),
                    "property": None, "value": None, "tstamp": str(i)} for i, a in enumerate(actions)])]
    schema = ("id string, actions array<struct<user_id:string,category:string,action:string,label:string,"
              "property:string,value:string,tstamp:string>>")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("rule,actions,expected", CASES)
def test_rule_cases_both_forms(spark, rule, actions, expected):
    df = _doc_df(spark, "u1", actions)
    array_form = df.select(rule_on_document(rule, F.struct("id", "actions")).alias("r")).first()["r"]
    assert array_form is expected
    flat = df.select("id", F.explode_outer("actions").alias("a")).select(
        F.col("id").alias("user_id"), *[F.col(f"a.{c}").alias(c) for c in
                                        ["category", "action", "label", "property", "value", "tstamp"]])
    if actions:
        got = membership(flat, SegmentSet([("s", rule)])).first()["is_in"]
        assert got is expected


def test_validation_cases():
    ok = {"operator": "CONTAINS_ALL", "property": "actions",
          "ruleset": [{"operator": "EQUALS", "property": "label", "value": None}]}
    assert check_rule(json.dumps(ok)) == (True, None)
    bad = [
        '{"operator": "AND", "ruleset": [',
        '[1]',
        '{"operator": "MATCHES", "property": "action", "value": "x"}',
        '{"operator": "EQUALS", "value": "x"}',
        '{"operator": "EQUALS", "property": "action", "value": "x"}',
        '{"operator": "CONTAINS_ALL", "property": "id", "ruleset": []}',
        '{"operator": "CONTAINS_ALL", "property": "actions", "ruleset": [{"operator": "LESS_THAN", "property": "label", "value": 5}]}',
        '{"operator": "CONTAINS_ALL", "property": "actions", "ruleset": [{"operator": "CONTAINS_NONE", "property": "actions"}]}',
        '{"operator": "AND", "ruleset": {"a": 1}}',
        '{"operator": "CONTAINS_ALL", "property": "actions", "ruleset": [{"operator": "EQUALS", "property": "label"}]}',
        '{"operator": "equals", "property": "id", "value": "x"}',
        '{"operator": "EQUALS", "property": "id", "value": NaN}',
    ]
    for text in bad:
        valid, reason = check_rule(text)
        assert not valid and reason, text
    with pytest.raises(RuleError):
        parse_rule("[]")


def test_rule_validation_job(spark, sf001):
    from cohortflow.plans.rules import rule_validation
    rows = {r["segment_name"]: r for r in rule_validation(spark, sf001).collect()}
    assert len(rows) == 50
    for name in ["BadLiteral", "BadOperator", "BadProperty", "BadArray", "NoProperty", "BrokenJson"]:
        assert rows[name]["valid"] is False and rows[name]["reason"]
    for name in ["SignedUp", "Everyone", "Nobody", "NumberEquals", "NullEquals", "HotDevice"]:
        assert rows[name]["valid"] is True and rows[name]["reason"] is None


# Random rule trees over a small vocabulary; array and flat forms must agree
# with each other and with the plain-Python brute force.
FIELDS = ["action", "label"]
VALUES = ["a", "b", "", "B", None]

leaf = st.builds(lambda op, f, v: {"operator": op, "property": f, "value": v},
                 st.sampled_from(["EQUALS", "LESS_THAN", "GREATER_THAN"]), st.sampled_from(FIELDS),
                 st.sampled_from(["a", "b", "", "B"]))
eq_null = st.builds(lambda f: {"operator": "EQUALS", "property": f, "value": None}, st.sampled_from(FIELDS))
action_rule = st.recursive(leaf | eq_null, lambda kids: st.builds(
    lambda op, ks: {"operator": op, "ruleset": ks}, st.sampled_from(["AND", "OR", "NOT"]),
    st.lists(kids, max_size=3)), max_leaves=6)
quant = st.builds(lambda op, ks: {"operator": op, "property": "actions", "ruleset": ks},
                  st.sampled_from(["CONTAINS_ALL", "CONTAINS_NONE"]), st.lists(action_rule, max_size=3))
doc_rule = st.recursive(quant, lambda kids: st.builds(
    lambda op, ks: {"operator": op, "ruleset": ks}, st.sampled_from(["AND", "OR", "NOT"]),
    st.lists(kids, max_size=3)), max_leaves=4)
action = st.fixed_dictionaries({"action": st.sampled_from(VALUES), "label": st.sampled_from(VALUES)})


@settings(max_examples=25, deadline=None)
@given(rule=doc_rule, actions=st.lists(action, min_size=1, max_size=4))
def test_array_and_flat_forms_agree(spark, rule, actions):
    parsed = parse_rule(json.dumps(rule))
    expected = eval_doc(rule, "u1", actions)
    df = _doc_df(spark, "u1", actions)
    array_form = df.select(rule_on_document(parsed, F.struct("id", "actions")).alias("r")).first()["r"]
    flat = df.select("id", F.explode("actions").alias("a")).select(
        F.col("id").alias("user_id"), *[F.col(f"a.{c}").alias(c) for c in
                                        ["category", "action", "label", "property", "value", "tstamp"]])
    flat_form = membership(flat, SegmentSet([("s", parsed)])).first()["is_in"]
    assert array_form is expected
    assert flat_form is expected
