"""Rule jobs: validation, whole-tree evaluation and single-operator examples.

The single-operator jobs run one rule over every current stored action (or
every user) and exist to pin each operator's semantics on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.columns import decimal_at_least
from cohortflow.operators import history as hist_op
from cohortflow.operators.rules import ALL, AND, EQ, GT, LT, NONE, NOT, OR, Rule, action_predicate, custom
from cohortflow.operators.segments import current_membership, rule_validation as validate, rules_per_user
from cohortflow.plans.common import history, segment_defs, segments


def rule_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which segment definitions are usable, and why not."""
    return validate(segment_defs(spark, base_dir))


def rule_tree_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid segment evaluated on every user's current stored actions."""
    writes = hist_op.stored_actions(history(spark, base_dir))
    return current_membership(writes, segments(spark, base_dir))


def matching_actions(current: DataFrame, rule: Rule) -> DataFrame:
    """The (user_id, tstamp) of current actions that satisfy an action-level rule."""
    return current.where(action_predicate(rule)).select("user_id", "tstamp")


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist_op.history_current(history(spark, base_dir))


def rule_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions whose label is exactly '7'."""
    return matching_actions(_current(spark, base_dir), EQ("label", "7"))


def rule_less_than(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions whose label sorts before '5' as text."""
    return matching_actions(_current(spark, base_dir), LT("label", "5"))


def rule_greater_than(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions whose value sorts after '500' as text."""
    return matching_actions(_current(spark, base_dir), GT("value", "500"))


def rule_and(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases whose value sorts after '500'."""
    return matching_actions(_current(spark, base_dir), AND(EQ("action", "purchase"), GT("value", "500")))


def rule_or(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views or clicks."""
    return matching_actions(_current(spark, base_dir), OR(EQ("action", "view"), EQ("action", "click")))


def rule_not(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions that are neither views nor clicks."""
    return matching_actions(_current(spark, base_dir), NOT(EQ("action", "view"), EQ("action", "click")))


def rule_contains_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: a purchase and a label '7' (any actions), and both on one action."""
    return rules_per_user(_current(spark, base_dir), {
        "is_in": ALL("actions", EQ("action", "purchase"), EQ("label", "7")),
        "same_action": ALL("actions", AND(EQ("action", "purchase"), EQ("label", "7"))),
    })


def rule_contains_none(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: no error and no refund among the actions."""
    return rules_per_user(_current(spark, base_dir), {
        "is_in": NONE("actions", EQ("action", "error"), EQ("action", "refund")),
    })


# A user-supplied predicate: the action's value, read as a decimal number, is
# at least 100. It is built from Spark expressions, so it runs in the JVM.
BIG_VALUE = custom("big_value", lambda field: decimal_at_least(field("value"), 100))


def rule_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: some purchase whose value is a number of at least 100."""
    return rules_per_user(_current(spark, base_dir), {
        "is_in": ALL("actions", AND(EQ("action", "purchase"), BIG_VALUE)),
    })


# SQL (DuckDB dialect) stating the result of the single-operator rule queries, each
# over the current history (last write per key, NULL read as '').
_CURRENT = """(SELECT user_id, tstamp, coalesce(action, '') AS action, coalesce(label, '') AS label,
                      coalesce(value, '') AS value
               FROM (SELECT *, row_number() OVER (PARTITION BY user_id, tstamp
                                                  ORDER BY batch_id DESC, seq DESC) AS rn
                     FROM action_history) AS w WHERE rn = 1) AS cur"""
RULE_EQUALS_SQL = f"SELECT user_id, tstamp FROM {_CURRENT} WHERE label = '7'"
RULE_LESS_THAN_SQL = f"SELECT user_id, tstamp FROM {_CURRENT} WHERE label < '5'"
RULE_GREATER_THAN_SQL = f"SELECT user_id, tstamp FROM {_CURRENT} WHERE value > '500'"
RULE_AND_SQL = f"SELECT user_id, tstamp FROM {_CURRENT} WHERE action = 'purchase' AND value > '500'"
RULE_OR_SQL = f"SELECT user_id, tstamp FROM {_CURRENT} WHERE action = 'view' OR action = 'click'"
RULE_NOT_SQL = f"SELECT user_id, tstamp FROM {_CURRENT} WHERE NOT (action = 'view' OR action = 'click')"
RULE_CONTAINS_ALL_SQL = f"""
SELECT user_id,
       bool_or(action = 'purchase') AND bool_or(label = '7') AS is_in,
       bool_or(action = 'purchase' AND label = '7') AS same_action
FROM {_CURRENT} GROUP BY user_id
"""
RULE_CONTAINS_NONE_SQL = f"""
SELECT user_id, NOT bool_or(action = 'error') AND NOT bool_or(action = 'refund') AS is_in
FROM {_CURRENT} GROUP BY user_id
"""
