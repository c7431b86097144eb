"""Queries that plain SQL can state, compared with DuckDB over the same tables."""

import duckdb
import pytest

from cohortflow.plans import history, ingest, rules
from cohortflow.plans.oracle import ORACLE_SQL

QUERIES = {
    "history_current": history.history_current,
    "history_compaction": history.history_compaction,
    "history_key_overwrites": history.history_key_overwrites,
    "history_limit": history.history_limit,
    "duplicate_deliveries": ingest.duplicate_deliveries,
    "rule_equals": rules.rule_equals,
    "rule_less_than": rules.rule_less_than,
    "rule_greater_than": rules.rule_greater_than,
    "rule_and": rules.rule_and,
    "rule_or": rules.rule_or,
    "rule_not": rules.rule_not,
    "rule_contains_all": rules.rule_contains_all,
    "rule_contains_none": rules.rule_contains_none,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def con(request, data_root):
    base = f"{data_root}/{request.param}"
    c = duckdb.connect()
    for t in ["action_history", "tracker_lines"]:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, c


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, con, name):
    base, c = con
    df = QUERIES[name](spark, base)
    cols = df.columns
    got = sorted(tuple(r[x] for x in cols) for r in df.collect())
    res = c.execute(ORACLE_SQL[name])
    names = [d[0] for d in res.description]
    want = sorted(tuple(row[names.index(x)] for x in cols) for row in res.fetchall())
    assert got == want
