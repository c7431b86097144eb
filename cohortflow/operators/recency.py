"""Audiences by recent behaviour, which users also leave by doing nothing."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.rules import Rule, action_predicate


@dataclass(frozen=True)
class Recent:
    """At least ``times`` actions that meet ``rule`` within ``days`` dates."""

    rule: Rule
    times: int
    days: int


def recent_periods(actions: DataFrame, audiences: dict[str, Recent], today: dt.date | None) -> DataFrame:
    """``(segment_name, user_id, start_date, end_date)``: when each user was in each audience.

    ``actions`` has a column ``date``; rows without one, or after ``today``, do
    not count. On a date, the last ``days`` dates up to it are judged.
    ``end_date`` is the first date out again, NULL for a user who is in today.

    Each date's count is added on that date and taken away ``days`` later, so a
    running sum gives the count in the window, and a user's timeline has at most
    two rows per active date.
    """
    rules = F.array(*[F.when(action_predicate(a.rule), F.struct(
        F.lit(name).alias("segment_name"), F.lit(a.times).alias("times"), F.lit(a.days).alias("days")))
        for name, a in audiences.items()])
    until = F.lit(today).cast("date")
    key = ["segment_name", "user_id"]
    counts = (actions.where(F.col("date") <= until).select("user_id", "date", F.inline(F.array_compact(rules)))
              .groupBy(*key, "times", "days", "date").agg(F.count("*").alias("n")))
    steps = F.array(F.struct("date", "n"), F.struct(F.date_add("date", F.col("days")).alias("date"), (-F.col("n")).alias("n")))
    changes = (counts.select(*key, "times", F.inline(steps)).where(F.col("date") <= until)
               .groupBy(*key, "times", "date").agg(F.sum("n").alias("n")))
    timeline = Window.partitionBy(*key).orderBy("date")
    is_in = changes.select(*key, "date", (F.sum("n").over(timeline) >= F.col("times")).alias("is_in"))
    turns = (is_in.withColumn("was_in", F.lag("is_in", 1, False).over(timeline)).where("is_in != was_in")
             .withColumn("end_date", F.lead("date").over(timeline)))
    return turns.where("is_in").select(*key, F.col("date").alias("start_date"), "end_date")
