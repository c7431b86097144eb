"""The rule algebra: JSON rule trees compiled to Spark Boolean Columns.

A rule is a tree of nodes ``{"operator", "property", "ruleset", "value"}``.
Leaves compare one property with a literal; ``AND``, ``OR`` and ``NOT``
combine children; ``CONTAINS_ALL`` and ``CONTAINS_NONE`` quantify over a
user's actions. Semantics, all two-valued (a rule is never NULL):

* ``EQUALS``: exact text equality (code points, no trimming or folding). A
  number or Boolean literal never equals text; a null literal equals only
  NULL.
* ``LESS_THAN`` / ``GREATER_THAN``: strict comparison with a text literal in
  code point order (Spark's binary string order); NULL compares false.
* ``AND``: every child holds, true with none. ``OR``: some child holds,
  false with none. ``NOT``: no child holds (a NOR), true with none.
* ``CONTAINS_ALL``: each child is met by some action, not necessarily the
  same one; true with no children. ``CONTAINS_NONE``: no action meets any
  child; true with no children or no actions.

Because a quantifier only asks whether *some* action meets a child, a
segment is a Boolean function of the user id and one flag per quantifier
child, each flag being ``bool_or(child)`` over the user's action rows. This
is the *flat form*: it aggregates with partial (map-side) aggregation and
needs no per-user list. The *array form* evaluates the same tree with
``exists`` over an ``ARRAY<STRUCT>`` document column.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight rule operators, spelled exactly as rule definitions use them.
OPERATORS = ("EQUALS", "LESS_THAN", "GREATER_THAN", "AND", "OR", "NOT",
             "CONTAINS_ALL", "CONTAINS_NONE")
COMPARISONS = ("EQUALS", "LESS_THAN", "GREATER_THAN")
CONNECTIVES = ("AND", "OR", "NOT")
QUANTIFIERS = ("CONTAINS_ALL", "CONTAINS_NONE")
# Operator of a user-supplied predicate (never parsed from JSON).
CUSTOM = "CUSTOM"

# Properties a rule may name outside a quantifier, and inside one.
DOCUMENT_PROPERTIES = ("id",)
ACTION_PROPERTIES = ("user_id", "category", "action", "label", "property", "value", "tstamp")
# The only collection a quantifier can range over.
COLLECTION = "actions"

_ABSENT = object()


@dataclass(frozen=True)
class Rule:
    """One node of a rule tree. Build with the helpers below or :func:`parse_rule`."""

    operator: str
    property: str | None = None
    ruleset: tuple["Rule", ...] = ()
    value: Any = None
    has_value: bool = False
    # For CUSTOM nodes: a function from a field getter to a Boolean Column.
    predicate: Callable[[Callable[[str], Column]], Column] | None = field(default=None, compare=False)
    name: str | None = None

    def key(self) -> str:
        """Canonical text of the node, used to share flags between segments."""
        if self.operator == CUSTOM:
            return f"CUSTOM:{self.name or id(self.predicate)}"
        body = {"op": self.operator, "p": self.property,
                "r": [c.key() for c in self.ruleset]}
        if self.has_value:
            body["v"] = [type(self.value).__name__, self.value]
        return json.dumps(body, sort_keys=True, ensure_ascii=False)


# Constructors for rules written in code.
def EQ(prop: str, value: Any) -> Rule:
    return Rule("EQUALS", prop, (), value, True)


def LT(prop: str, value: Any) -> Rule:
    return Rule("LESS_THAN", prop, (), value, True)


def GT(prop: str, value: Any) -> Rule:
    return Rule("GREATER_THAN", prop, (), value, True)


def AND(*rules: Rule) -> Rule:
    return Rule("AND", None, tuple(rules))


def OR(*rules: Rule) -> Rule:
    return Rule("OR", None, tuple(rules))


def NOT(*rules: Rule) -> Rule:
    return Rule("NOT", None, tuple(rules))


def ALL(prop: str, *rules: Rule) -> Rule:
    return Rule("CONTAINS_ALL", prop, tuple(rules))


def NONE(prop: str, *rules: Rule) -> Rule:
    return Rule("CONTAINS_NONE", prop, tuple(rules))


def custom(name: str, predicate: Callable[[Callable[[str], Column]], Column]) -> Rule:
    """A user-defined action predicate that composes with the built-in rules.

    ``predicate`` receives a getter ``field(name) -> Column`` for the action
    fields and returns a Boolean Column; a NULL answer counts as false.
    Prefer built-in functions; a ``pandas_udf`` also works in the flat form.
    """
    return Rule(CUSTOM, None, (), None, False, predicate, name)


class RuleError(ValueError):
    """A rule definition that cannot be evaluated."""


def _reject_constant(text: str):
    raise ValueError(f"not a JSON number: {text}")


def loads_strict(text: str) -> Any:
    """Parse JSON text strictly (no NaN or Infinity); JSON white space around it is allowed."""
    return json.loads(text, parse_constant=_reject_constant)


def _is_scalar(v: Any) -> bool:
    return v is None or isinstance(v, (str, bool, int, float))


def _build(node: Any, in_quantifier: bool, path: str) -> Rule:
    if not isinstance(node, dict):
        raise RuleError(f"{path}: node is not an object")
    op = node.get("operator", _ABSENT)
    if op is _ABSENT:
        raise RuleError(f"{path}: missing operator")
    if op not in OPERATORS:
        raise RuleError(f"{path}: unknown operator {op!r}")
    raw_children = node.get("ruleset", _ABSENT)
    if raw_children is _ABSENT:
        raw_children = []
    elif not isinstance(raw_children, list):
        raise RuleError(f"{path}: ruleset is not a list")
    prop = node.get("property", _ABSENT)
    scope = ACTION_PROPERTIES if in_quantifier else DOCUMENT_PROPERTIES
    if op in QUANTIFIERS:
        if in_quantifier:
            raise RuleError(f"{path}: {op} inside a quantifier")
        if prop != COLLECTION:
            raise RuleError(f"{path}: {op} needs property 'actions', got {prop if prop is not _ABSENT else None!r}")
        children = tuple(_build(c, True, f"{path}.{i}") for i, c in enumerate(raw_children))
        return Rule(op, COLLECTION, children)
    children = tuple(_build(c, in_quantifier, f"{path}.{i}") for i, c in enumerate(raw_children))
    if op in CONNECTIVES:
        return Rule(op, None, children)
    # Comparisons.
    if prop is _ABSENT or prop is None:
        raise RuleError(f"{path}: {op} has no property")
    if not isinstance(prop, str) or prop not in scope:
        raise RuleError(f"{path}: property {prop!r} is not in scope")
    value = node.get("value", _ABSENT)
    if value is _ABSENT:
        raise RuleError(f"{path}: {op} has no value")
    if op == "EQUALS":
        if not _is_scalar(value):
            raise RuleError(f"{path}: EQUALS value is not a scalar")
    elif not isinstance(value, str):
        raise RuleError(f"{path}: {op} needs a text value")
    return Rule(op, prop, children, value, True)


def parse_rule(text: str | None) -> Rule:
    """Parse and check a rule definition; raise :class:`RuleError` when unusable."""
    if text is None:
        raise RuleError("rule is missing")
    try:
        tree = loads_strict(text)
    except (ValueError, RecursionError) as exc:
        raise RuleError(f"broken JSON: {exc}") from None
    if not isinstance(tree, dict):
        raise RuleError("rule is not a JSON object")
    try:
        return _build(tree, False, "$")
    except RecursionError:
        raise RuleError("rule is nested too deeply") from None


def check_rule(text: str | None) -> tuple[bool, str | None]:
    """``(valid, reason)`` for one rule definition; reason is NULL when valid."""
    try:
        parse_rule(text)
        return True, None
    except RuleError as exc:
        return False, str(exc)


# ---------------------------------------------------------------------------
# Compilation to Columns.

def _literal_compare(op: str, col: Column, value: Any) -> Column:
    if op == "EQUALS":
        if value is None:
            return col.isNull()
        if isinstance(value, str):
            return F.coalesce(col == F.lit(value), F.lit(False))
        # Every field is text: a number or Boolean literal never equals it.
        return F.lit(False)
    if not isinstance(value, str):
        raise RuleError(f"{op} needs a text literal")
    cmp = col < F.lit(value) if op == "LESS_THAN" else col > F.lit(value)
    return F.coalesce(cmp, F.lit(False))


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols, F.lit(True))


def action_predicate(rule: Rule, get: Callable[[str], Column] = F.col) -> Column:
    """Compile a rule that lives inside a quantifier, over one action's fields."""
    op = rule.operator
    if op == CUSTOM:
        return F.coalesce(rule.predicate(get), F.lit(False))
    if op in COMPARISONS:
        if rule.property not in ACTION_PROPERTIES:
            raise RuleError(f"property {rule.property!r} is not an action field")
        return _literal_compare(op, get(rule.property), rule.value)
    kids = [action_predicate(c, get) for c in rule.ruleset]
    if op == "AND":
        return _all(kids)
    if op == "OR":
        return _any(kids)
    if op == "NOT":
        return ~_any(kids)
    raise RuleError(f"{op} cannot appear inside a quantifier")


def document_predicate(rule: Rule, id_col: Column, flag: Callable[[Rule], Column]) -> Column:
    """Compile a top-level rule given the user id and a flag per quantifier child.

    ``flag(child)`` must return a non-null Boolean: whether some action of
    the user meets ``child``.
    """
    op = rule.operator
    if op in COMPARISONS:
        if rule.property != "id":
            raise RuleError(f"property {rule.property!r} is not in scope")
        return _literal_compare(op, id_col, rule.value)
    if op in QUANTIFIERS:
        flags = [flag(c) for c in rule.ruleset]
        return _all(flags) if op == "CONTAINS_ALL" else _all([~f for f in flags])
    kids = [document_predicate(c, id_col, flag) for c in rule.ruleset]
    if op == "AND":
        return _all(kids)
    if op == "OR":
        return _any(kids)
    if op == "NOT":
        return ~_any(kids)
    raise RuleError(f"{op} cannot appear outside a quantifier")


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``.

    Backslash and quote are escaped, and ``$``, too: Spark would put a
    setting's value in place of ``${name}``.
    """
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024") + "'"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _has_custom(rule: Rule) -> bool:
    return rule.operator == CUSTOM or any(_has_custom(c) for c in rule.ruleset)


def _compare_sql(op: str, col: str, value: Any) -> str:
    if op == "EQUALS":
        if value is None:
            return f"({col} IS NULL)"
        if isinstance(value, str):
            return f"coalesce({col} = {sql_string(value)}, false)"
        return "false"
    if not isinstance(value, str):
        raise RuleError(f"{op} needs a text literal")
    sym = "<" if op == "LESS_THAN" else ">"
    return f"coalesce({col} {sym} {sql_string(value)}, false)"


def _join_sql(parts: list[str], op: str, empty: str) -> str:
    return "(" + f" {op} ".join(parts) + ")" if parts else empty


def action_sql(rule: Rule, get: Callable[[str], str] = sql_name) -> str:
    """SQL text of an action-level rule (no custom nodes) over action columns."""
    op = rule.operator
    if op in COMPARISONS:
        if rule.property not in ACTION_PROPERTIES:
            raise RuleError(f"property {rule.property!r} is not an action field")
        return _compare_sql(op, get(rule.property), rule.value)
    kids = [action_sql(c, get) for c in rule.ruleset]
    if op == "AND":
        return _join_sql(kids, "AND", "true")
    if op == "OR":
        return _join_sql(kids, "OR", "false")
    if op == "NOT":
        return f"(NOT {_join_sql(kids, 'OR', 'false')})"
    raise RuleError(f"{op} cannot appear inside a quantifier")


def document_sql(rule: Rule, id_sql: str, flag: Callable[[Rule], str]) -> str:
    """SQL text of a top-level rule given the id and SQL for each quantifier flag."""
    op = rule.operator
    if op in COMPARISONS:
        if rule.property != "id":
            raise RuleError(f"property {rule.property!r} is not in scope")
        return _compare_sql(op, id_sql, rule.value)
    if op in QUANTIFIERS:
        flags = [flag(c) for c in rule.ruleset]
        if op == "CONTAINS_NONE":
            flags = [f"(NOT {f})" for f in flags]
        return _join_sql(flags, "AND", "true")
    kids = [document_sql(c, id_sql, flag) for c in rule.ruleset]
    if op == "AND":
        return _join_sql(kids, "AND", "true")
    if op == "OR":
        return _join_sql(kids, "OR", "false")
    if op == "NOT":
        return f"(NOT {_join_sql(kids, 'OR', 'false')})"
    raise RuleError(f"{op} cannot appear outside a quantifier")


def rule_on_document(rule: Rule, doc: Column) -> Column:
    """Array form: evaluate a rule on a ``STRUCT<id, actions ARRAY<STRUCT>>`` column.

    A NULL list counts as empty.
    """
    actions = F.coalesce(doc["actions"], F.array())

    def flag(child: Rule) -> Column:
        return F.coalesce(F.exists(actions, lambda a: action_predicate(child, lambda p: a[p])), F.lit(False))
    return document_predicate(rule, doc["id"], flag)


def quantifier_children(rule: Rule) -> list[Rule]:
    """The quantifier children of a top-level rule, in tree order."""
    if rule.operator in QUANTIFIERS:
        return list(rule.ruleset)
    out: list[Rule] = []
    for c in rule.ruleset:
        out.extend(quantifier_children(c))
    return out


class SegmentSet:
    """A list of named segments compiled once into shared action flags.

    ``predicates`` are the distinct quantifier children of all segments;
    flag ``k`` is ``bool_or(predicates[k])`` over a user's actions. Two
    segments that test the same child share its flag.
    """

    def __init__(self, segments: list[tuple[str, Rule]]):
        names = [n for n, _ in segments]
        if len(set(names)) != len(names):
            raise RuleError("segment names must be unique")
        self.segments = list(segments)
        self.names = names
        self.predicates: list[Rule] = []
        self._index: dict[str, int] = {}
        for _, rule in segments:
            for child in quantifier_children(rule):
                k = child.key()
                if k not in self._index:
                    self._index[k] = len(self.predicates)
                    self.predicates.append(child)

    def __len__(self) -> int:
        return len(self.segments)

    @property
    def n_flags(self) -> int:
        return len(self.predicates)

    def flag_index(self, child: Rule) -> int:
        return self._index[child.key()]

    def predicate_columns(self, get: Callable[[str], Column] | None = None) -> list[Column]:
        """One non-null Boolean per flag, over the columns of an action row.

        Rules without custom nodes are compiled to SQL text and parsed once
        on the JVM; custom nodes are composed with the Column API.
        """
        if get is not None:
            return [action_predicate(p, get) for p in self.predicates]
        return [action_predicate(p) if _has_custom(p) else F.expr(action_sql(p)) for p in self.predicates]

    def predicate_sql(self) -> list[str] | None:
        """SQL text of each flag's predicate, or None when a custom node needs the Column API."""
        if any(_has_custom(p) for p in self.predicates):
            return None
        return [action_sql(p) for p in self.predicates]

    def membership_sql(self, id_sql: str, flags: list[str]) -> list[str]:
        """SQL text of each segment given SQL for the id and for each flag."""
        return [document_sql(rule, id_sql, lambda c: flags[self.flag_index(c)])
                for _, rule in self.segments]

    def memberships(self, id_col: Column, flags: list[Column]) -> list[Column]:
        """One Boolean per segment, given the user id and the flag values."""
        return [document_predicate(rule, id_col, lambda c: flags[self.flag_index(c)])
                for _, rule in self.segments]

    def fingerprint(self) -> str:
        """Identifies the compiled segments (names and trees)."""
        import hashlib
        text = json.dumps([[n, r.key()] for n, r in self.segments], ensure_ascii=False)
        return hashlib.sha256(text.encode()).hexdigest()[:16]
