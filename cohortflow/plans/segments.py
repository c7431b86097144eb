"""Segment jobs: one day batch, full replays, snapshots and audience reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.columns import strict_event_date, utc_date, utc_hour
from cohortflow.operators import history as hist_op
from cohortflow.operators.ingest import versioned_line_actions
from cohortflow.operators.rules import SegmentSet
from cohortflow.operators.segments import (
    ENTERED, EXITED, active_timeline, current_membership, day_batch_states, membership_changes,
    replay_states, segment_names, state_steps,
)
from cohortflow.plans.common import (
    DEFAULT_DAY, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, DEFAULT_SNAPSHOT_DAY,
    HISTORY_READ_LIMIT, history, latest_arrival_day, lines, segments,
)
from cohortflow.session import scratch_dir
from cohortflow.sources.sinks import current_version, overwrite_partitions, read_current, swap_table

# Type tags of the published change records.
ENTER_TAG, EXIT_TAG = "EnterSegmentEvent", "ExitSegmentEvent"
# Status log wording per transition.
STATUS_WORDS = {"entered": " is now in segment ", "exited": " is no longer in ",
                "still_in": " is still in ", "not_in": " is not in "}


# ---------------------------------------------------------------------------
# One day batch.

def day_batch(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Was/is/transition of every user active on ``day`` in every valid segment.

    Writes visible before the day (stored history and earlier lines) are
    persisted; the day's lines are the batch.
    """
    hist, ln = history(spark, base_dir), lines(spark, base_dir)
    new = hist_op.new_actions_on(ln, day).withColumnRenamed("rec_seq", "seq")
    before = hist_op.stored_actions(hist).unionByName(hist_op.line_candidates(ln, before=day))
    return day_batch_states(before, new, segments(spark, base_dir))


def segment_membership(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Membership of the day's active users after the batch."""
    return day_batch(spark, base_dir, day).select("user_id", "segment_name", "is_in")


def prior_membership(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Membership of the day's active users before the batch."""
    return day_batch(spark, base_dir, day).select("user_id", "segment_name", "was_in")


def segment_transitions(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Entered / exited / still in / not in, per active user and segment."""
    return day_batch(spark, base_dir, day)


def enter_events(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Who entered each segment in the day batch."""
    return (day_batch(spark, base_dir, day).where(F.col("transition") == ENTERED)
            .select("user_id", "segment_name"))


def exit_events(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Who left each segment in the day batch."""
    return (day_batch(spark, base_dir, day).where(F.col("transition") == EXITED)
            .select("user_id", "segment_name"))


def change_json(transition: Column, user_id: Column, segment_name: Column) -> Column:
    """``{"type":T,"user_id":U,"segment_name":N}`` as compact JSON text."""
    tag = F.when(transition == ENTERED, F.lit(ENTER_TAG)).otherwise(F.lit(EXIT_TAG))
    return F.to_json(F.struct(tag.alias("type"), user_id.alias("user_id"),
                              segment_name.alias("segment_name")))


def transition_json(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Each enter or exit of the day batch as typed JSON text."""
    changes = day_batch(spark, base_dir, day).where(F.col("transition").isin(ENTERED, EXITED))
    return changes.select("user_id", "segment_name",
                          change_json(F.col("transition"), F.col("user_id"), F.col("segment_name")).alias("json"))


def status_lines(states: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One readable line per evaluated (user, segment)."""
    words = F.create_map(*[x for k, v in STATUS_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return states.select(*keep, "user_id", "segment_name",
                         F.concat(F.col("user_id"), words[F.col("transition")], F.col("segment_name")).alias("line"))


def write_status_log(lines_df: DataFrame, path: str, partition: str | None = None) -> None:
    """Append status lines to a log table (a batch written again is replaced)."""
    if partition:
        overwrite_partitions(lines_df, path, [partition])
    else:
        lines_df.write.mode("append").parquet(path)


def status_log(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Status lines of the day batch, written to a log table and read back."""
    out = status_lines(day_batch(spark, base_dir, day)).withColumn("batch_date", F.to_date(F.lit(day)))
    path = f"{scratch_dir(spark, 'status-log')}/log"
    write_status_log(out, path, "batch_date")
    return spark.read.parquet(path).select("user_id", "segment_name", "line")


# ---------------------------------------------------------------------------
# Replays.

def _replay_inputs(spark: SparkSession, base_dir: str):
    # Raw stored writes: the replay itself keeps the last write of each key.
    base = hist_op.stored_actions(history(spark, base_dir))
    timed = versioned_line_actions(lines(spark, base_dir))
    return base, timed


def daily_replay(spark: SparkSession, base_dir: str, limit: int | None = None,
                 segs: SegmentSet | None = None, changed: bool = False) -> DataFrame:
    base, timed = _replay_inputs(spark, base_dir)
    segs = segs or segments(spark, base_dir)
    return replay_states(base, timed, segs, utc_date(F.col("arrived_at")), "batch_date", limit, changed)


def daily_replay_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay by arrival day: each active user's state in each segment per day."""
    return daily_replay(spark, base_dir)


def daily_replay_with_limit(spark: SparkSession, base_dir: str, n: int = HISTORY_READ_LIMIT) -> DataFrame:
    """The daily replay with persisted actions capped at each user's earliest ``n``."""
    return daily_replay(spark, base_dir, limit=n)


def hourly_replay_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay by arrival hour: finer batches, different cancellations."""
    base, timed = _replay_inputs(spark, base_dir)
    return replay_states(base, timed, segments(spark, base_dir), utc_hour(F.col("arrived_at")), "batch_hour")


def event_time_replay(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY) -> DataFrame:
    """Replay by the collector-time day of each action instead of its arrival.

    Actions with an unparsable collector time are left out; those dated
    before ``first_day`` count as persisted from the start.
    """
    base, timed = _replay_inputs(spark, base_dir)
    dated = timed.withColumn("_ed", strict_event_date(F.col("tstamp"))).where(F.col("_ed").isNotNull())
    start = F.to_date(F.lit(first_day))
    early = dated.where(F.col("_ed") < start).drop("_ed")
    later = dated.where(F.col("_ed") >= start)
    return replay_states(base.unionByName(early.select(*base.columns)), later, segments(spark, base_dir),
                         F.col("_ed"), "event_date")


def transition_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily enters and exits as keyed JSON messages, written to an append-only sink."""
    changes = daily_replay(spark, base_dir, changed=True)
    records = changes.select(
        "batch_date", "segment_name", "transition", F.col("user_id").alias("key"),
        F.encode(change_json(F.col("transition"), F.col("user_id"), F.col("segment_name")), "UTF-8").alias("value"))
    path = f"{scratch_dir(spark, 'transition-records')}/records"
    overwrite_partitions(records, path, ["batch_date"])
    return spark.read.parquet(path).select("batch_date", "segment_name", "transition", "key", "value")


def _grid(spark: SparkSession, segs: SegmentSet, first: str, last: str, name: str) -> DataFrame:
    """Every (day, segment) of a date range, generated per segment row."""
    days = F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    return segment_names(spark, segs).select(days.alias(name), "segment_name")


def segment_churn_daily(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                        last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Entries and exits per segment and arrival day, zero counts included."""
    segs = segments(spark, base_dir)
    counts = (daily_replay(spark, base_dir, segs=segs, changed=True)
              .select("batch_date", "segment_name",
                      (F.col("transition") == ENTERED).cast("bigint").alias("entered"),
                      (F.col("transition") == EXITED).cast("bigint").alias("exited")))
    grid = _grid(spark, segs, first_day, last_day, "batch_date").select(
        "batch_date", "segment_name", F.lit(0).cast("bigint").alias("entered"),
        F.lit(0).cast("bigint").alias("exited"))
    in_range = F.col("batch_date").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    both = grid.unionByName(counts.where(in_range))
    return both.groupBy("batch_date", "segment_name").agg(F.sum("entered").alias("entered"),
                                                           F.sum("exited").alias("exited"))


def segment_sizes_daily(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                        last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Audience size of each segment at the end of each arrival day.

    Sizes come from per-segment running sums of membership changes, so no
    user is evaluated for a day on which their state did not change.
    """
    segs = segments(spark, base_dir)
    base, timed = _replay_inputs(spark, base_dir)
    deltas = membership_changes(base, timed, segs, utc_date(F.col("arrived_at")))
    grid = _grid(spark, segs, first_day, last_day, "_t")
    rows = (deltas.select("segment_name", "_t", F.lit(0).alias("_g"), "delta")
            .unionByName(grid.select("segment_name", "_t", F.lit(1).alias("_g"), F.lit(0).cast("bigint").alias("delta"))))
    w = (Window.partitionBy("segment_name").orderBy(F.col("_t").asc_nulls_first(), "_g")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("members", F.sum("delta").over(w)).where(F.col("_g") == 1)
            .select(F.col("_t").alias("as_of_date"), "segment_name", F.col("members").cast("bigint")))


def first_entry_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """First replay day on which each user entered each segment, and how often."""
    return (daily_replay(spark, base_dir, changed=True).where(F.col("transition") == ENTERED)
            .groupBy("user_id", "segment_name")
            .agg(F.min("batch_date").alias("first_entered"), F.count(F.lit(1)).alias("entries")))


def membership_periods(active: DataFrame, segs: SegmentSet) -> DataFrame:
    """Turn a replay's active timeline into membership periods (a slowly changing history).

    The state before a user's first batch is that batch's ``was_in``; after each
    batch it is its ``is_in``. A period opens on a false-to-true step (NULL
    start when already in before the first batch) and closes on the next
    true-to-false step (NULL end when still in).
    """
    # Only steps are sorted by segment; most states stay as they are.
    steps = state_steps(active, segs, "_t").where("prev_in != is_in OR first AND was_in")
    following = F.lead("_t").over(Window.partitionBy("user_id", "segment_name").orderBy("_t"))
    begun = F.col("first") & F.col("was_in")
    return (steps.select("user_id", "segment_name", F.when(~begun, F.col("_t")).alias("start_date"),
                         F.when(begun & ~F.col("is_in"), F.col("_t")).otherwise(following).alias("end_date"),
                         (begun | F.col("is_in")).alias("_opens"))
            .where("_opens").drop("_opens"))


def membership_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership periods per user and segment from the daily replay."""
    base, timed = _replay_inputs(spark, base_dir)
    segs = segments(spark, base_dir)
    return membership_periods(active_timeline(base, timed, segs, utc_date(F.col("arrived_at"))), segs)


# ---------------------------------------------------------------------------
# Snapshots and audience reports.

def current_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current history after loading every tracker line (last write per key)."""
    base = hist_op.stored_actions(history(spark, base_dir))
    cand = base.unionByName(hist_op.line_candidates(lines(spark, base_dir)))
    return hist_op.last_write(cand)


def snapshot_membership(spark: SparkSession, base_dir: str, segs: SegmentSet | None = None) -> DataFrame:
    """``(user_id, segment_name, is_in)`` over the current history (store plus all lines)."""
    writes = hist_op.stored_actions(history(spark, base_dir)).unionByName(
        hist_op.line_candidates(lines(spark, base_dir)))
    return current_membership(writes, segs or segments(spark, base_dir))


def segment_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who is in each segment now; written as a table version and read back."""
    table = f"{scratch_dir(spark, 'segment-snapshot')}/snapshot"
    swap_table(spark, snapshot_membership(spark, base_dir), table, cluster_by=["user_id"])
    return read_current(spark, table)


def segment_snapshot_as_of(spark: SparkSession, base_dir: str, day: str = DEFAULT_SNAPSHOT_DAY) -> DataFrame:
    """Who was in each segment at the start of ``day`` (for backtests)."""
    writes = hist_op.stored_actions(history(spark, base_dir)).unionByName(
        hist_op.line_candidates(lines(spark, base_dir), before=day))
    return current_membership(writes, segments(spark, base_dir))


def user_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current segments, sorted, with their number."""
    snap = snapshot_membership(spark, base_dir).where(F.col("is_in"))
    return (snap.groupBy("user_id").agg(F.sort_array(F.collect_list("segment_name")).alias("segments"))
            .select("user_id", F.size("segments").cast("bigint").alias("n_segments"), "segments"))


def segment_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users shared by every pair of segments in the current snapshot.

    Users are first reduced to distinct sets of segments with counts, so work
    grows with the sets that occur, never with pairs of users. Pairs that share
    nobody are listed with 0.
    """
    segs = segments(spark, base_dir)
    later = "explode(filter(names, x -> x > segment_a)) AS segment_b"
    sets = (snapshot_membership(spark, base_dir, segs).where("is_in")
            .groupBy("user_id").agg(F.array_sort(F.collect_set("segment_name")).alias("names"))
            .groupBy("names").agg(F.count("*").alias("users")))
    shared = (sets.select("names", "users", F.explode("names").alias("segment_a"))
              .selectExpr("segment_a", later, "users").groupBy("segment_a", "segment_b").agg(F.sum("users").alias("both")))
    every = (segment_names(spark, segs).select(F.col("segment_name").alias("segment_a"),
                                               F.array(*map(F.lit, segs.names)).cast("array<string>").alias("names"))
             .selectExpr("segment_a", later))
    return (every.join(shared, ["segment_a", "segment_b"], "left")
            .select("segment_a", "segment_b", F.coalesce("both", F.lit(0)).alias("both")))


def export_audiences(members: DataFrame, names: DataFrame, path: str) -> None:
    """Publish ``(segment_name, user_id)`` as a new version with one folder per segment.

    ``names`` lists all segments. Each folder also has a row without a user,
    so a segment that lost its members has a folder, too, and none of its old
    members. Readers see the earlier export until this one is complete.
    """
    marks = names.select("segment_name", F.lit(None).cast("string").alias("user_id"))
    swap_table(members.sparkSession, members.select("segment_name", "user_id").unionByName(marks), path,
               partition_cols=["segment_name"])


def read_audiences(spark: SparkSession, path: str) -> DataFrame:
    """The members in the newest complete export."""
    return (spark.read.schema("user_id string, segment_name string").parquet(current_version(spark, path))
            .where(F.col("user_id").isNotNull()).select("segment_name", "user_id"))


def audience_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current members of every segment, exported per segment and read back."""
    members = snapshot_membership(spark, base_dir).where(F.col("is_in")).select("segment_name", "user_id")
    path = f"{scratch_dir(spark, 'audience-export')}/audiences"
    export_audiences(members, segment_names(spark, segments(spark, base_dir)), path)
    return read_audiences(spark, path)


def approx_segment_reach(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated members per segment (HyperLogLog++), without an exact distinct count."""
    snap = snapshot_membership(spark, base_dir)
    return (snap.groupBy("segment_name")
            .agg(F.approx_count_distinct(F.when(F.col("is_in"), F.col("user_id")), rsd)
                 .cast("double").alias("approx_members")))


def segment_reach_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of each segment seen per arrival day, and all members seen up to that day."""
    states = daily_replay_transitions(spark, base_dir).select("batch_date", "segment_name", "user_id", "is_in")
    members = F.sum(F.col("is_in").cast("long"))
    per_day = states.groupBy("batch_date", "segment_name").agg(members.alias("members"))
    new = (states.where("is_in").groupBy("segment_name", "user_id").agg(F.min("batch_date").alias("batch_date"))
           .groupBy("batch_date", "segment_name").agg(F.count("*").alias("new")))
    so_far = Window.partitionBy("segment_name").orderBy("batch_date")   # a row per day
    return (per_day.join(new, ["batch_date", "segment_name"], "left")
            .select("batch_date", "segment_name", "members",
                    F.sum(F.coalesce("new", F.lit(0))).over(so_far).alias("reach")))


def segment_outcomes(spark: SparkSession, base_dir: str, days: int = 3) -> DataFrame:
    """How many users of each daily transition bought something in the ``days`` dates after it.

    ``complete`` is false while some of these dates are still to come.
    """
    arrived = lines(spark, base_dir)
    after = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("after")
    buyers = (versioned_line_actions(arrived).where(F.col("action") == "purchase")
              .select("user_id", utc_date(F.col("arrived_at")).alias("date"), after)
              .select("user_id", F.date_sub("date", F.col("after")).alias("batch_date")).distinct()
              .withColumn("bought", F.lit(1)))
    known = F.lit(latest_arrival_day(arrived)).cast("date")
    return (daily_replay_transitions(spark, base_dir).join(buyers, ["user_id", "batch_date"], "left")
            .groupBy("batch_date", "segment_name", "transition")
            .agg(F.count("*").alias("users"), F.count("bought").alias("buyers"))
            .select("*", (F.col("buyers") / F.col("users")).alias("buyer_share"),
                    (F.date_add("batch_date", days) <= known).alias("complete")))
