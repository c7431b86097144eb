"""SQL stating the result of the queries whose answer plain SQL can state, by query name."""

from cohortflow.plans import history, ingest, rules

ORACLE_SQL = {
    "history_current": history.HISTORY_CURRENT_SQL,
    "history_compaction": history.HISTORY_CURRENT_SQL,
    "history_key_overwrites": history.HISTORY_KEY_OVERWRITES_SQL,
    "history_limit": history.HISTORY_LIMIT_SQL,
    "duplicate_deliveries": ingest.DUPLICATE_DELIVERIES_SQL,
    "rule_equals": rules.RULE_EQUALS_SQL,
    "rule_less_than": rules.RULE_LESS_THAN_SQL,
    "rule_greater_than": rules.RULE_GREATER_THAN_SQL,
    "rule_and": rules.RULE_AND_SQL,
    "rule_or": rules.RULE_OR_SQL,
    "rule_not": rules.RULE_NOT_SQL,
    "rule_contains_all": rules.RULE_CONTAINS_ALL_SQL,
    "rule_contains_none": rules.RULE_CONTAINS_NONE_SQL,
}
