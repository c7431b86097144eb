"""The action history: last write per key, point-in-time views, lookups.

The store's key is ``(user_id, tstamp)`` compared exactly as text. Of several
writes of one key the one with the highest ``(batch_id, seq)`` survives and
exact copies count once. Every view here is a hash aggregate on the key with
``max_by``: Spark combines partial results before the shuffle, so neither a
hot device nor a key written many times puts its rows into one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.columns import (
    ACTION_FIELDS, ACTION_STRUCT_FIELDS, HISTORY_COLUMNS,
)
from cohortflow.operators.ingest import versioned_line_actions
from cohortflow.session import checkpoint_root

KEY = ["user_id", "tstamp"]


def stored_actions(history: DataFrame) -> DataFrame:
    """Stored rows as actions: NULL attributes read back as ''."""
    return history.select(
        "user_id", "tstamp",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ACTION_FIELDS],
        "batch_id", "seq",
    )


def version(batch_id: Column | str = "batch_id", seq: Column | str = "seq") -> Column:
    return F.struct(F.col(batch_id) if isinstance(batch_id, str) else batch_id,
                    F.col(seq) if isinstance(seq, str) else seq)


def last_write(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per key: the write with the highest (batch_id, seq)."""
    payload = [*ACTION_FIELDS, "batch_id", "seq", *(extra or [])]
    best = F.max_by(F.struct(*payload), version())
    return (rows.groupBy(*KEY).agg(best.alias("_w"))
            .select(*KEY, *[F.col("_w")[c].alias(c) for c in payload]))


def history_current(history: DataFrame) -> DataFrame:
    """The store's current view: the last write of each (user_id, tstamp)."""
    return last_write(stored_actions(history)).select(*HISTORY_COLUMNS)


def line_candidates(lines: DataFrame, before=None, on_day=None) -> DataFrame:
    """Tracker-line actions as history writes, optionally cut by arrival time.

    ``before`` keeps lines that arrived before that UTC day (a date string or
    date); ``on_day`` keeps those that arrived on it. The cut is a filter on
    ``arrived_at`` itself, so it reaches the Parquet scan.
    """
    acts = versioned_line_actions(_arrival_cut(lines, before, on_day))
    return acts.select(*HISTORY_COLUMNS)


def day_start(day) -> Column:
    """Midnight UTC of ``day`` (a date or 'YYYY-MM-DD') as a timestamp literal."""
    d = day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))
    return F.lit(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc))


def _arrival_cut(lines: DataFrame, before=None, on_day=None) -> DataFrame:
    out = lines
    if before is not None:
        out = out.where(F.col("arrived_at") < day_start(before))
    if on_day is not None:
        d = _dt.date.fromisoformat(str(on_day))
        out = out.where((F.col("arrived_at") >= day_start(d))
                        & (F.col("arrived_at") < day_start(d + _dt.timedelta(days=1))))
    return out


def history_as_of(history: DataFrame, lines: DataFrame, day) -> DataFrame:
    """Persisted actions at the start of arrival day ``day``.

    Stored history plus the actions of tracker lines that arrived before it,
    last write per key.
    """
    candidates = stored_actions(history).unionByName(line_candidates(lines, before=day))
    return last_write(candidates).select(*HISTORY_COLUMNS)


def new_actions_on(lines: DataFrame, day) -> DataFrame:
    """Actions of tracker lines that arrived on ``day`` (repeats kept)."""
    return versioned_line_actions(_arrival_cut(lines, on_day=day)).withColumnRenamed("seq", "rec_seq")


def active_users(new_actions: DataFrame) -> DataFrame:
    return new_actions.select("user_id").distinct()


def history_for_users(persisted: DataFrame, users: DataFrame) -> DataFrame:
    """Persisted rows of exactly the given users (a semi join).

    AQE picks a broadcast of the user list when its measured size allows,
    else a sort-merge semi join whose skewed partitions it splits.
    """
    return persisted.join(users, "user_id", "left_semi")


def history_lookup(persisted: DataFrame, users: DataFrame) -> DataFrame:
    """Each given user's single latest action (greatest tstamp)."""
    rows = history_for_users(persisted, users)
    payload = ["tstamp", *ACTION_FIELDS, "batch_id", "seq"]
    return (rows.groupBy("user_id")
            .agg(F.max_by(F.struct(*payload), F.col("tstamp")).alias("_w"))
            .select("user_id", *[F.col("_w")[c].alias(c) for c in payload]))


def action_struct(prefix: str | None = None) -> Column:
    return F.struct(*[F.col(c) for c in ACTION_STRUCT_FIELDS])


def history_enrich(persisted: DataFrame, users: DataFrame) -> DataFrame:
    """Attach to each user their persisted actions as a tstamp-ordered list.

    Unknown users get an empty list. The list is the output itself, so each
    user's history is materialised as one value; segment evaluation uses the
    flat form instead and never builds it.
    """
    rows = history_for_users(persisted, users)
    lists = (rows.groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct(F.col("tstamp").alias("_k"),
                                                        action_struct().alias("a")))).alias("_l")))
    joined = users.join(lists, "user_id", "left")
    persisted_list = F.coalesce(F.transform("_l", lambda x: x["a"]),
                                F.array().cast("array<struct<user_id:string,category:string,action:string,"
                                               "label:string,property:string,value:string,tstamp:string>>"))
    return joined.select("user_id", F.size(persisted_list).cast("bigint").alias("n_persisted"),
                         persisted_list.alias("persisted"))


def user_document(persisted: DataFrame, new_actions: DataFrame) -> DataFrame:
    """The nested ``{id, actions}`` document rules see, for each active user.

    Persisted actions come first in tstamp order, then the batch's new
    actions in arrival (``rec_seq``) order, repeats kept.
    """
    users = active_users(new_actions)
    old = history_for_users(persisted, users).select(
        "user_id", F.lit(0).alias("_o"), F.col("tstamp").alias("_k1"), F.lit(0).cast("bigint").alias("_k2"),
        action_struct().alias("a"))
    new = new_actions.select(
        "user_id", F.lit(1).alias("_o"), F.lit("").alias("_k1"), F.col("rec_seq").alias("_k2"),
        action_struct().alias("a"))
    docs = (old.unionByName(new).groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("_o", "_k1", "_k2", "a"))).alias("_l")))
    return docs.select("user_id", F.struct(F.col("user_id").alias("id"),
                                           F.transform("_l", lambda x: x["a"]).alias("actions")).alias("doc"))


def actions_union(persisted: DataFrame, new_actions: DataFrame) -> DataFrame:
    """Persisted plus new actions of the active users, flagged by origin, repeats kept."""
    users = active_users(new_actions)
    old = history_for_users(persisted, users).select(
        "user_id", "tstamp", *ACTION_FIELDS, F.lit(False).alias("is_new"), "seq")
    new = new_actions.select("user_id", "tstamp", *ACTION_FIELDS, F.lit(True).alias("is_new"),
                             F.col("rec_seq").alias("seq"))
    return old.unionByName(new)


def user_profile(persisted: DataFrame, new_actions: DataFrame) -> DataFrame:
    """Per active user: how many persisted and how many new actions they have."""
    union = actions_union(persisted, new_actions)
    return (union.groupBy("user_id")
            .agg(F.count_if(~F.col("is_new")).alias("n_persisted"),
                 F.count_if(F.col("is_new")).alias("n_new")))


def history_key_overwrites(history: DataFrame) -> DataFrame:
    """Keys written more than once (distinct seq), with the surviving write."""
    return (history.groupBy(*KEY)
            .agg(F.count_distinct("seq").alias("writes"),
                 F.max(version()).alias("_v"))
            .where(F.col("writes") >= 2)
            .select(*KEY, "writes", F.col("_v.batch_id").alias("kept_batch_id"),
                    F.col("_v.seq").alias("kept_seq")))


PREFIX = 13   # characters of a tstamp that make a bucket: an hour


def earliest_per_user(rows: DataFrame, n: int, order: str = "tstamp", prefix_len: int = PREFIX) -> DataFrame:
    """Each user's ``n`` rows with the smallest ``order`` text (unique per user).

    A plain per-user window would sort a heavy user's whole history in one
    task. Instead rows are first counted per (user, text prefix of
    ``order``); a prefix orders consistently with the full text, so a
    running count over a user's prefixes tells which buckets lie wholly
    inside the first ``n``, which lie wholly outside and which single bucket
    straddles the cut. Only that bucket is sorted, split by (user, bucket).
    """
    keyed = rows.withColumn("_b", F.substring(F.col(order), 1, prefix_len))
    counts = keyed.groupBy("user_id", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
              .where(F.col("_before") < n))
    tagged = keyed.join(counts, ["user_id", "_b"])
    inside = tagged.where(F.col("_before") + F.col("_c") <= n)
    cut = tagged.where(F.col("_before") + F.col("_c") > n)
    wb = Window.partitionBy("user_id", "_b").orderBy(order)
    cut = cut.withColumn("_r", F.row_number().over(wb)).where(F.col("_r") <= F.lit(n) - F.col("_before"))
    cols = rows.columns
    return inside.select(*cols).unionByName(cut.select(*cols))


def limit_cuts(keys: DataFrame, n: int) -> DataFrame:
    """``(user_id, cuts)``: how the tstamp of a user's ``n``-th earliest key falls as batches add keys.

    ``keys`` holds each key's ``user_id``, ``tstamp`` and first batch ``_t``, NULL
    for keys that were there before. Only users with more than ``n`` keys have a
    row. ``cuts`` lists ``(later, _t, last)`` by rising batch: from the end of
    ``_t`` on, keys after ``last`` are outside (``later`` is false where ``_t`` is NULL).

    Keys are counted per bucket of tstamps. Once a user has ``n`` keys, later
    buckets can never matter again, nor batches that add nothing before them;
    only the buckets in which a cut falls are sorted. The heavy users' keys and
    the cuts are checkpointed, as several steps read them.
    """
    checkpoint_root(keys.sparkSession)
    heavy = keys.groupBy("user_id").agg(F.count("*").alias("_k")).where(F.col("_k") > n).select("user_id")
    keys = keys.join(heavy, "user_id", "left_semi").withColumn("_b", F.substring("tstamp", 1, PREFIX)).checkpoint()
    counts = keys.groupBy("user_id", "_b", "_t").agg(F.count("*").alias("_c"))
    known = "(c._t IS NULL OR c._t <= s._t)"

    def reached(rows: DataFrame, group: list[str], order: str) -> DataFrame:
        """The first row of each group at which the running count comes to ``n``, with the count before it."""
        run = Window.partitionBy(*group).orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
        return (rows.withColumn("_run", F.sum("_c").over(run)).withColumn("_before", F.col("_run") - F.col("_c"))
                .where((F.col("_run") >= n) & (F.col("_before") < n)).drop("_run", "_c"))

    full = reached(counts.groupBy("user_id", "_t").agg(F.sum("_c").alias("_c")), ["user_id"], "_t").drop("_before")
    first = counts.alias("c").join(full.alias("s"), F.expr(f"c.user_id = s.user_id AND {known}"))
    bound = reached(first.groupBy("c.user_id", "c._b", "s._t").agg(F.sum("_c").alias("_c")), ["user_id"], "_b")
    bound = bound.select("user_id", F.col("_b").alias("_most"), F.col("_t").alias("_from"))
    counts = counts.join(bound, "user_id").where("_b <= _most")
    times = (counts.where("_from IS NULL OR _t > _from").where("_t IS NOT NULL").select("user_id", "_t")
             .unionByName(full).distinct())
    at = counts.alias("c").join(times.alias("s"), F.expr(f"c.user_id = s.user_id AND {known}"))
    at = reached(at.groupBy("c.user_id", "s._t", "c._b").agg(F.sum("_c").alias("_c")), ["user_id", "_t"], "_b")
    place = F.row_number().over(Window.partitionBy("s.user_id", "s._t").orderBy("tstamp"))
    cuts = (keys.alias("c").join(at.alias("s"), F.expr(f"c.user_id = s.user_id AND c._b = s._b AND {known}"))
            .select("s.user_id", "s._t", "tstamp", "_before", place.alias("_r")).where(F.col("_r") == n - F.col("_before")))
    return cuts.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("_t").isNotNull().alias("later"), "_t", F.col("tstamp").alias("last")))).alias("cuts")).checkpoint()


def history_limit(current: DataFrame, n: int = 10_000) -> DataFrame:
    """Each user's ``n`` earliest actions by tstamp, as the store's read limit."""
    return earliest_per_user(current, n)
