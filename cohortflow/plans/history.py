"""History jobs: current view, point-in-time views, loads and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import HISTORY_COLUMNS
from cohortflow.operators import history as op
from cohortflow.operators.ingest import enriched_parse, line_rejects, versioned_line_actions
from cohortflow.operators.json_events import devices_of_logins, event_json_parse
from cohortflow.plans.common import DEFAULT_DAY, HISTORY_READ_LIMIT, event_json, history, lines
from cohortflow.session import new_folder_name, scratch_dir
from cohortflow.sources.sinks import (
    batch_date_of, current_version, overwrite_partitions, read_current, swap_table,
)
from cohortflow.functions.columns import utc_date

# History table layout: one folder per (UTC day of the write interval, load).
# ``source`` names the load that wrote the rows, so a load written again
# replaces only its own rows and never another load's rows of the same day.
# These folders lie in the table's current version; compaction makes a new one.
HISTORY_PARTITIONS = ["batch_date", "source"]


def history_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store's current view: last write of each (user_id, tstamp)."""
    return op.history_current(history(spark, base_dir))


def history_key_overwrites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys written more than once, with the surviving write."""
    return op.history_key_overwrites(history(spark, base_dir))


def history_limit(spark: SparkSession, base_dir: str, n: int = HISTORY_READ_LIMIT) -> DataFrame:
    """Each user's earliest ``n`` current actions."""
    return op.history_limit(op.history_current(history(spark, base_dir)), n)


def history_as_of(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Persisted actions at the start of arrival day ``day``."""
    return op.history_as_of(history(spark, base_dir), lines(spark, base_dir), day)


def _day_inputs(spark: SparkSession, base_dir: str, day: str):
    hist, ln = history(spark, base_dir), lines(spark, base_dir)
    return op.history_as_of(hist, ln, day), op.new_actions_on(ln, day)


def history_for_users(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Persisted actions of exactly the users active on ``day``."""
    persisted, new = _day_inputs(spark, base_dir, day)
    return op.history_for_users(persisted, op.active_users(new))


def history_lookup(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The latest persisted action of each user active on ``day``."""
    persisted, new = _day_inputs(spark, base_dir, day)
    return op.history_lookup(persisted, op.active_users(new))


def history_enrich(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Each active user's persisted actions as a list."""
    persisted, new = _day_inputs(spark, base_dir, day)
    return op.history_enrich(persisted, op.active_users(new))


def user_document(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The ``{id, actions}`` document of each active user."""
    persisted, new = _day_inputs(spark, base_dir, day)
    return op.user_document(persisted, new)


def user_profile(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Persisted and new action counts of each active user."""
    persisted, new = _day_inputs(spark, base_dir, day)
    return op.user_profile(persisted, new)


def actions_union(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Persisted plus new actions of the active users, flagged by origin."""
    persisted, new = _day_inputs(spark, base_dir, day)
    return op.actions_union(persisted, new)


# ---------------------------------------------------------------------------
# Writing the history table.

def history_rows(df: DataFrame, source: str) -> DataFrame:
    """History columns plus the table's partition columns."""
    return df.select(*HISTORY_COLUMNS, batch_date_of().alias("batch_date"),
                     F.lit(source).alias("source"))


def _current_folder(spark: SparkSession, table: str) -> str:
    return current_version(spark, table) or f"{table.rstrip('/')}/v-first"


def write_history(df: DataFrame, table: str, source: str) -> None:
    """Write history rows as their own ``(batch_date, source)`` partitions.

    Writing the same load again replaces its partitions instead of adding
    rows, so a retried or repeated load leaves the table unchanged.
    """
    overwrite_partitions(history_rows(df, source), _current_folder(df.sparkSession, table), HISTORY_PARTITIONS,
                         cluster_by=["user_id"])


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The raw writes of a history table (every version of every key since the last compaction)."""
    return spark.read.parquet(_current_folder(spark, table)).select(*HISTORY_COLUMNS)


def _load_name(lines_df: DataFrame) -> str:
    """A name that is equal only for loads of the same records."""
    record = F.xxhash64("rec_seq", "arrived_at")
    n, bits, total = lines_df.agg(F.count("*"), F.bit_xor(record), F.sum(record.cast("decimal(38,0)"))).first()
    return f"lines-{n}-{(bits or 0) & (1 << 64) - 1:016x}-{int(total or 0) & (1 << 64) - 1:016x}"


def _without_erased(actions: DataFrame, erased: str | None) -> DataFrame:
    """Actions of all devices but those on the list ``erased``, if there is one."""
    if erased is None or current_version(actions.sparkSession, erased) is None:
        return actions
    return actions.join(read_current(actions.sparkSession, erased), "user_id", "left_anti")


def load_lines(lines_df: DataFrame, table: str, rejects: str, erased: str | None = None) -> None:
    """Store accepted, identified tracker lines as history writes.

    Each action is written with ``batch_id`` (arrival interval) and ``seq``
    (record number); rejected lines go to ``rejects`` with their reason. A
    load of the same lines again replaces what it wrote before, and leaves the
    rows of all other loads, of the same day too. So lines may come in parts,
    in any order; a line that is in two different loads is stored twice and
    counts once, as the last write of a key does. Devices on the list
    ``erased`` (see :func:`erase_devices`) are left out.
    """
    source = _load_name(lines_df)
    parsed = enriched_parse(lines_df, with_line=True)
    rej = line_rejects(parsed).withColumns(
        {"arrival_date": utc_date(F.col("arrived_at")), "source": F.lit(source)})
    overwrite_partitions(rej, rejects, ["arrival_date", "source"])
    write_history(_without_erased(versioned_line_actions(lines_df), erased), table, source)


def lines_to_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch load of all tracker lines into a history table seeded with the store.

    Returns the table's current view after the load (last write per key).
    """
    work = scratch_dir(spark, "history-load")
    table, rejects = f"{work}/history", f"{work}/line_rejects"
    write_history(op.stored_actions(history(spark, base_dir)), table, "store")
    load_lines(lines(spark, base_dir), table, rejects)
    return op.last_write(op.stored_actions(read_history(spark, table))).select(*HISTORY_COLUMNS)


def upsert_day(lines_df: DataFrame, table: str, day, erased: str | None = None) -> None:
    """Write the actions of lines that arrived on ``day`` which the table does not hold yet.

    Only the day's part of the table is read, and nothing in it is rewritten. So
    the day may come again, in full, in part or after a failed attempt. Devices
    on the list ``erased`` are left out.
    """
    spark, write = lines_df.sparkSession, ["user_id", "tstamp", "batch_id", "seq"]
    acts = _without_erased(versioned_line_actions(op._arrival_cut(lines_df, on_day=day)), erased).dropDuplicates(write)
    held = spark.read.parquet(_current_folder(spark, table)).where(F.col("batch_date") == F.to_date(F.lit(str(day))))
    new = history_rows(acts.join(held.select(*write), write, "left_anti"), new_folder_name("arrivals"))
    (new.hint("rebalance", *HISTORY_PARTITIONS).sortWithinPartitions("user_id").write.mode("append")
     .partitionBy(*HISTORY_PARTITIONS).parquet(_current_folder(spark, table)))


def history_upsert(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Write one arrival day into a history table that holds the state before it.

    The table starts as the persisted state at ``day``; the day's actions go
    in as their own partitions, and the result read with last write winning
    is the persisted state at the next day.
    """
    work = scratch_dir(spark, "history-upsert")
    table = f"{work}/history"
    hist, ln = history(spark, base_dir), lines(spark, base_dir)
    write_history(op.history_as_of(hist, ln, day), table, "before")
    upsert_day(ln, table, day)
    return op.last_write(op.stored_actions(read_history(spark, table))).select(*HISTORY_COLUMNS)


def compact_history(spark: SparkSession, table: str) -> None:
    """Rewrite a history table to one row per key, and make that its current version.

    Overwritten writes and repeated copies are dropped; each survivor keeps its
    ``batch_id`` and ``seq``, so later writes still win over it, and a load
    written again changes nothing. Readers see the table before or after,
    never in between. Run it while nothing loads into the table: a load that
    is under way would go to the old version.
    """
    current = op.history_current(read_history(spark, table))
    swap_table(spark, history_rows(current, "compacted"), table, HISTORY_PARTITIONS, ["user_id", "tstamp"])


def history_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored history as a table of its own, after compaction."""
    table = f"{scratch_dir(spark, 'history-compact')}/history"
    write_history(history(spark, base_dir), table, "store")
    compact_history(spark, table)
    return read_history(spark, table)


def erase_devices(devices: DataFrame, table: str, erased: str) -> None:
    """Remove all writes of ``devices (user_id)`` from a history table for good.

    The devices join the list ``erased`` first; loads that are given this list
    leave them out. Then the table gets a new version without any of their
    writes, overwritten ones included. Its earlier version stays for readers that
    still use it and holds the erased rows: delete that folder once they are done.
    Erasing again changes nothing. Run it while nothing loads into the table.
    """
    spark = devices.sparkSession
    if current_version(spark, erased) is not None:
        devices = devices.unionByName(read_current(spark, erased))
    swap_table(spark, devices.select("user_id").distinct(), erased)
    rows = spark.read.parquet(_current_folder(spark, table)).select(*HISTORY_COLUMNS, *HISTORY_PARTITIONS)
    swap_table(spark, _without_erased(rows, erased), table, HISTORY_PARTITIONS, ["user_id", "tstamp"])


def erase_people(spark: SparkSession, base_dir: str, logins: DataFrame) -> DataFrame:
    """The history after all tracker lines are loaded and people who asked for it are erased.

    ``logins`` has the ``login`` of each person. Every device that one of them
    used in a JSON event is erased, also where others used it too.
    """
    work = scratch_dir(spark, "erasure")
    table, rejects = f"{work}/history", f"{work}/line_rejects"
    write_history(op.stored_actions(history(spark, base_dir)), table, "store")
    load_lines(lines(spark, base_dir), table, rejects)
    erase_devices(devices_of_logins(event_json_parse(event_json(spark, base_dir)), logins), table, f"{work}/erased")
    return op.history_current(read_history(spark, table))


# SQL (DuckDB dialect, tables registered as views under their names)
# stating what the history queries return.
HISTORY_CURRENT_SQL = """
SELECT user_id, tstamp,
       coalesce(category, '') AS category, coalesce(action, '') AS action,
       coalesce(label, '') AS label, coalesce(property, '') AS property,
       coalesce(value, '') AS value, batch_id, seq
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, tstamp
                                   ORDER BY batch_id DESC, seq DESC) AS rn
      FROM action_history) AS w
WHERE rn = 1
"""

HISTORY_KEY_OVERWRITES_SQL = """
SELECT k.user_id, k.tstamp, k.writes, s.batch_id AS kept_batch_id, s.seq AS kept_seq
FROM (SELECT user_id, tstamp, count(DISTINCT seq) AS writes
      FROM action_history GROUP BY user_id, tstamp HAVING count(DISTINCT seq) >= 2) AS k
JOIN (SELECT user_id, tstamp, batch_id, seq,
             row_number() OVER (PARTITION BY user_id, tstamp ORDER BY batch_id DESC, seq DESC) AS rn
      FROM action_history) AS s
  ON s.user_id = k.user_id AND s.tstamp = k.tstamp AND s.rn = 1
"""

HISTORY_LIMIT_SQL = f"""
SELECT user_id, tstamp, category, action, label, property, value, batch_id, seq
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tstamp) AS r
      FROM ({HISTORY_CURRENT_SQL}) AS c) AS w
WHERE r <= 10000
"""
