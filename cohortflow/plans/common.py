"""Inputs shared by the query functions: tables, segments and parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import utc_date
from cohortflow.operators.rules import SegmentSet
from cohortflow.operators.segments import load_segments
from cohortflow.sources.tables import read_table

# The day batch examined by the single-batch queries, and the day of the
# point-in-time snapshot used for audience backtests.
DEFAULT_DAY = "2025-09-03"
DEFAULT_SNAPSHOT_DAY = "2025-09-05"
# First and last arrival day reported by the daily size and churn series.
DEFAULT_FIRST_DAY = "2025-09-01"
DEFAULT_LAST_DAY = "2025-09-07"
# The store's per-user read limit.
HISTORY_READ_LIMIT = 10_000


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tracker_lines")


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "action_history")


def event_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "event_json")


def commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "commands")


def segment_defs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "segment_defs")


def segments(spark: SparkSession, base_dir: str) -> SegmentSet:
    return load_segments(segment_defs(spark, base_dir))


def latest_arrival_day(lines: DataFrame) -> dt.date | None:
    """The UTC date of the newest tracker line, None without lines."""
    return lines.agg(utc_date(F.max("arrived_at"))).first()[0]
