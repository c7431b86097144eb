"""Tracker-line ingest against plain-Python decoding and splitting."""

import pandas as pd
import pytest

from cohortflow.plans import ingest
from tests import brute_force as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_decode_and_parse(spark, base):
    lines = pd.read_parquet(f"{base}/tracker_lines.parquet")
    want = sorted((int(r.rec_seq), ref.utf8(r.payload)) for r in lines.itertuples())
    got = sorted((r["rec_seq"], r["line"]) for r in ingest.payload_decode(spark, base).collect())
    assert got == want
    parsed = ingest.enriched_parse(spark, base).collect()
    assert len(parsed) == len(lines)
    want_err = {}
    for r in lines.itertuples():
        parts = ref.utf8(r.payload).split("\t")
        err = "field_count" if len(parts) != 7 else ("no_tstamp" if parts[1] == "" else None)
        want_err[int(r.rec_seq)] = err
    assert {r["rec_seq"]: r["error"] for r in parsed} == want_err


def test_laws(spark, base):
    total = pd.read_parquet(f"{base}/tracker_lines.parquet").shape[0]
    assert ingest.drop_invalid(spark, base).count() + ingest.line_rejects(spark, base).count() == total
    acc = ingest.ingest_accounting(spark, base).toPandas()
    assert (acc.lines == acc.rejected + acc.anonymous + acc.actions).all()
    assert acc.lines.sum() == total
    assert acc.actions.sum() == ingest.event_to_action(spark, base).count()


def test_actions_match_brute_force(spark, base):
    lines = pd.read_parquet(f"{base}/tracker_lines.parquet")
    want = sorted((a["seq"], a["user_id"], a["tstamp"], *[a[f] for f in ref.FIELDS]) for a in ref.line_actions(lines))
    got = sorted((r["rec_seq"], r["user_id"], r["tstamp"], r["category"], r["action"], r["label"], r["property"],
                  r["value"]) for r in ingest.event_to_action(spark, base).collect())
    assert got == want


def test_approx_daily_users_within_bound(spark, base):
    lines = pd.read_parquet(f"{base}/tracker_lines.parquet")
    exact = {}
    for a in ref.line_actions(lines):
        exact.setdefault(a["day"], set()).add(a["user_id"])
    got = {r["arrival_date"]: r["approx_users"] for r in ingest.approx_daily_active_users(spark, base).collect()}
    assert set(got) == set(exact)
    for d, users in exact.items():
        assert abs(got[d] - len(users)) <= max(0.05 * len(users), 2)
