"""Audiences over any tables: rules on documents with typed fields and nested items.

A document is a row with a key; its items are rows of other tables with the same
key. As with users and their actions, a quantifier only asks whether some item
meets a condition, so items are reduced to one flag per condition and document
before they meet the documents, and no list of items is ever built.

Text is compared exactly and integers by value. A comparison between text and a
number is false, and so is any comparison of a NULL field or with a null literal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.operators.rules import COMPARISONS, CONNECTIVES, QUANTIFIERS, Rule, RuleError, quantifier_children


def _kind(field: T.StructField) -> type | None:
    if isinstance(field.dataType, T.StringType):
        return str
    if isinstance(field.dataType, T.IntegralType):
        return int
    return bool if isinstance(field.dataType, T.BooleanType) else None


def _comparison(rule: Rule, fields: dict[str, T.StructField]) -> Column:
    if rule.property not in fields:
        raise RuleError(f"the table has no property {rule.property!r}")
    if rule.value is None or type(rule.value) is not _kind(fields[rule.property]):
        return F.lit(False)
    column, value = F.col(f"`{rule.property}`"), F.lit(rule.value)
    if rule.operator == "EQUALS":
        found = column == value
    elif type(rule.value) is bool:
        return F.lit(False)
    else:
        found = column < value if rule.operator == "LESS_THAN" else column > value
    return F.coalesce(found, F.lit(False))


def _connected(operator: str, children: list[Column]) -> Column:
    if operator == "AND":
        return reduce(lambda a, b: a & b, children, F.lit(True))
    some = reduce(lambda a, b: a | b, children, F.lit(False))
    return some if operator == "OR" else ~some


def item_condition(rule: Rule, fields: dict[str, T.StructField]) -> Column:
    """A rule inside a quantifier as a Boolean over the columns of an item."""
    if rule.operator in COMPARISONS:
        return _comparison(rule, fields)
    if rule.operator not in CONNECTIVES:
        raise RuleError(f"{rule.operator} cannot stand inside a quantifier")
    return _connected(rule.operator, [item_condition(r, fields) for r in rule.ruleset])


def _document_condition(rule: Rule, fields: dict[str, T.StructField], flags: dict[tuple[str, str], str]) -> Column:
    if rule.operator in COMPARISONS:
        return _comparison(rule, fields)
    if rule.operator in QUANTIFIERS:
        met = [F.coalesce(F.col(flags[rule.property, r.key()]), F.lit(False)) for r in rule.ruleset]
        return _connected("AND" if rule.operator == "CONTAINS_ALL" else "NOT", met)
    return _connected(rule.operator, [_document_condition(r, fields, flags) for r in rule.ruleset])


def _quantifiers(rule: Rule) -> list[Rule]:
    return [rule] if rule.operator in QUANTIFIERS else [q for r in rule.ruleset for q in _quantifiers(r)]


def typed_audiences(documents: DataFrame, key: str, items: dict[str, DataFrame], rules: dict[str, Rule]) -> DataFrame:
    """``(key, segment_name, is_in)`` for every document and rule; ``is_in`` is never NULL.

    ``items`` names the collections that quantifiers range over; each is a frame
    with the documents' ``key`` and the items' fields. A document without items has
    an empty collection. A rule on a property or collection that the tables lack is
    refused with a :class:`RuleError` before any job runs.
    """
    fields = {f.name: f for f in documents.schema.fields}
    asked: dict[str, dict[str, Rule]] = {}
    for quantifier in [q for rule in rules.values() for q in _quantifiers(rule)]:
        if quantifier.property not in items:
            raise RuleError(f"the document has no collection {quantifier.property!r}")
        asked.setdefault(quantifier.property, {}).update({r.key(): r for r in quantifier_children(quantifier)})
    flags: dict[tuple[str, str], str] = {}
    joined = documents
    for collection, conditions in asked.items():
        table = items[collection]
        of_item = {f.name: f for f in table.schema.fields if f.name != key}
        names = [f"_{collection}_{i}" for i in range(len(conditions))]
        flags.update({(collection, k): n for k, n in zip(conditions, names)})
        met = [F.bool_or(item_condition(r, of_item)).alias(n) for r, n in zip(conditions.values(), names)]
        if met:
            joined = joined.join(table.groupBy(key).agg(*met), key, "left")
    results = [F.struct(F.lit(name).alias("segment_name"), _document_condition(rule, fields, flags).alias("is_in"))
               for name, rule in rules.items()]
    return joined.select(key, F.inline(F.array(*results)))
