"""Tracker-line ingest jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import utc_date
from cohortflow.operators import ingest as op
from cohortflow.plans.common import lines


def payload_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record decoded to text, with whether it was valid UTF-8."""
    return op.payload_decode(lines(spark, base_dir))


def enriched_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record split into the seven event fields, with an error when unusable."""
    return op.enriched_parse(lines(spark, base_dir))


def drop_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usable records: seven fields and a collector time."""
    return op.drop_invalid(op.enriched_parse(lines(spark, base_dir)))


def line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantined records with decoded text and reason."""
    return op.line_rejects(op.enriched_parse(lines(spark, base_dir), with_line=True))


def drop_anonymous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable records with a device id (blank ids kept), keyed by that id."""
    valid = op.drop_invalid(op.enriched_parse(lines(spark, base_dir), keep=("rec_seq",)))
    return op.drop_anonymous(valid).select("rec_seq", F.col("domain_userid").alias("user_id"))


def event_to_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable, identified record as a seven-field action."""
    return op.line_actions(lines(spark, base_dir))


def ingest_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: received, rejected, anonymous and action lines."""
    return op.ingest_accounting(lines(spark, base_dir))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return op.duplicate_deliveries(lines(spark, base_dir))


def arrival_lag_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions by arrival day and collector-time day."""
    return op.arrival_lag_matrix(lines(spark, base_dir))


def group_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each arrival day's actions collected per user."""
    return op.group_by_user(lines(spark, base_dir))


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct identified users per arrival day."""
    return op.approx_daily_active_users(lines(spark, base_dir))


def hot_user_report(spark: SparkSession, base_dir: str, percent: int = 1) -> DataFrame:
    """Users with more than ``percent`` of a day's actions, repeats included."""
    actions = op.to_actions(op.drop_invalid(op.enriched_parse(lines(spark, base_dir))))
    per_user = (actions.groupBy(utc_date(F.col("arrived_at")).alias("arrival_date"), "user_id")
                .agg(F.count("*").alias("actions")))
    per_day = per_user.groupBy("arrival_date").agg(F.sum("actions").alias("day_actions"))
    return (per_user.join(per_day, "arrival_date").where(F.col("actions") * 100 > F.col("day_actions") * percent)
            .select("arrival_date", "user_id", "actions", "day_actions",
                    (F.col("actions") / F.col("day_actions")).alias("share")))


# SQL (DuckDB dialect) stating the result of the payload duplicate report.
DUPLICATE_DELIVERIES_SQL = """
SELECT min(rec_seq) AS first_rec_seq, count(*) AS deliveries, count(DISTINCT rec_seq) AS distinct_seq
FROM tracker_lines GROUP BY payload HAVING count(*) >= 2
"""
