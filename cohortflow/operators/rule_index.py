"""Membership in large catalogues: an index from literals to segments.

One Boolean expression per rule is fine for dozens of segments, but not for
thousands. Most rules of a large catalogue only ask for actions with certain
field values. Such a rule is stored as index rows, one per combination of
values, and an action finds the rules that name its values by a join. So the
work follows the number of matches, not actions times rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.rules import Rule, RuleError, parse_rule
from cohortflow.operators.segments import load_segments, membership
from cohortflow.session import checkpoint_root

# Rules with more quantifier children than bits in a BIGINT, or whose ANDs of
# ORs multiply to more combinations than this, are evaluated as expressions.
MAX_CHILDREN = 62
MAX_COMBINATIONS = 64

_INDEX = "segment_name string, rule_json string, fields string, vals array<string>, bit bigint, wanted bigint"


def _combinations(rule: Rule) -> list[dict[str, str]] | None:
    """The field values that meet an action-level rule, or None if values alone cannot tell."""
    if rule.operator == "EQUALS" and rule.value is not None:
        return [{rule.property: rule.value}] if isinstance(rule.value, str) else []
    if rule.operator not in ("AND", "OR"):
        return None
    found = [{}] if rule.operator == "AND" else []
    for child in rule.ruleset:
        more = _combinations(child)
        if more is None:
            return None
        if rule.operator == "OR":
            found = found + more
        else:
            found = [a | b for a in found for b in more if all(a[k] == b[k] for k in a.keys() & b.keys())]
        if len(found) > MAX_COMBINATIONS:
            return None
    return found


def _children(rule: Rule) -> list[tuple[Rule, bool]] | None:
    """The quantifier children of a conjunction, each with whether some action must meet it."""
    if rule.operator in ("CONTAINS_ALL", "CONTAINS_NONE"):
        return [(child, rule.operator == "CONTAINS_ALL") for child in rule.ruleset]
    parts = [_children(child) for child in rule.ruleset] if rule.operator == "AND" else [None]
    return None if None in parts else [pair for part in parts for pair in part]


def _index_rows(name: str, text: str | None) -> list[tuple]:
    try:
        rule = parse_rule(text)
    except RuleError:
        return []
    children = _children(rule) or []
    values = [_combinations(child) for child, _ in children]
    # A rule that asks for no action at all holds for users that no join finds.
    if None in values or len(children) > MAX_CHILDREN or not any(needed for _, needed in children):
        return [(name, text, None, None, 0, 0)]
    wanted = sum(1 << i for i, (_, needed) in enumerate(children) if needed)
    return [(name, None, ",".join(sorted(v)), [v[k] for k in sorted(v)], 1 << i, wanted)
            for i, found in enumerate(values) for v in found]


def index_rules(catalogue: DataFrame) -> DataFrame:
    """The index of a catalogue ``(segment_name, rule_json)``.

    A row says that an action whose ``fields`` have the values ``vals`` sets
    ``bit`` for the segment; a user is in it when the bits of all their actions
    are exactly ``wanted``. Rules that need an expression keep their
    ``rule_json`` and have no fields. Invalid rules have no rows.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for name, text in zip(batch.segment_name, batch.rule_json)
                                for row in _index_rows(name, text)],
                               columns=["segment_name", "rule_json", "fields", "vals", "bit", "wanted"])
    return catalogue.select("segment_name", "rule_json").mapInPandas(rows, _INDEX)


def catalogue_members(actions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(segment_name, user_id)`` for every user with an action and every valid rule that holds.

    ``actions`` has one row per action, without NULLs; segment names are unique.
    """
    checkpoint_root(actions.sparkSession)
    index = index_rules(catalogue).checkpoint()
    others = load_segments(index.where("fields IS NULL"))
    members = membership(actions, others).where("is_in").select("segment_name", "user_id")
    # At most one entry per set of action fields, whatever the number of rules.
    shapes = [r.fields for r in index.where("fields IS NOT NULL").select("fields").distinct().collect()]
    if not shapes:
        return members
    keys = [F.struct(F.lit(s).alias("fields"),
                     F.array(*[F.col(c) for c in s.split(",") if c]).cast("array<string>").alias("vals"))
            for s in shapes]
    hits = actions.select("user_id", F.explode(F.array(*keys)).alias("key")).select("user_id", "key.*").distinct()
    found = (hits.join(index.drop("rule_json"), ["fields", "vals"])
             .groupBy("segment_name", "user_id", "wanted").agg(F.bit_or("bit").alias("bits"))
             .where("bits = wanted").select("segment_name", "user_id"))
    return found if not len(others) else found.unionByName(members)
