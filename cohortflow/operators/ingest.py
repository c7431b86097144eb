"""Tracker-line ingest: decode, split, quarantine, key and turn into actions.

A tracker line is UTF-8 text with seven TAB-separated fields:
``domain_userid, collector_tstamp, se_category, se_action, se_label,
se_property, se_value``. Everything here is a narrow projection or filter,
so the whole ingest of a batch runs in one pipelined stage with no shuffle;
the Parquet scan reads only the columns that each step needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import (
    ACTION_FIELDS, batch_id_of, decode_utf8, is_valid_utf8, utc_date,
)

# Field order of a tracker line.
LINE_FIELDS = ["domain_userid", "collector_tstamp", "se_category", "se_action",
               "se_label", "se_property", "se_value"]
# Event field that fills each action attribute.
EVENT_TO_ACTION = dict(zip(ACTION_FIELDS, ["se_category", "se_action", "se_label",
                                           "se_property", "se_value"]))
# Text stored for an attribute the event did not carry.
MISSING = "N/A"

FIELD_COUNT = "field_count"
NO_TSTAMP = "no_tstamp"


def payload_decode(lines: DataFrame) -> DataFrame:
    """Decode each raw record to text, repairing invalid UTF-8 with U+FFFD."""
    return lines.select(
        "rec_seq",
        decode_utf8(F.col("payload")).alias("line"),
        is_valid_utf8(F.col("payload")).alias("valid_utf8"),
    )


def tab_fields(line: Column, names: list[str]) -> Column:
    """A generator splitting TAB-separated text into named fields, evaluated once per row.

    ``inline(transform(array(split(line)), p -> named_struct(...)))`` binds
    the split pieces to a lambda variable, so the line is split once, and
    the generated columns are materialised before any later filter reads
    them (Spark does not push filters below a generator). Emits ``_ok``
    (exactly ``len(names)`` pieces) and one column per name, an empty piece
    being NULL and all NULL when ``_ok`` is false.
    """
    n = len(names)

    def build(p: Column) -> Column:
        ok = F.size(p) == F.lit(n)
        return F.struct(ok.alias("_ok"),
                        *[F.when(ok, F.nullif(F.get(p, i), F.lit(""))).alias(name) for i, name in enumerate(names)])
    return F.inline(F.transform(F.array(F.split(line, "\t", -1)), build))


def enriched_parse(lines: DataFrame, keep: tuple[str, ...] = ("rec_seq", "arrived_at"),
                   with_line: bool = False) -> DataFrame:
    """Split each decoded line into the seven event fields, or say why not.

    ``error`` is NULL for a usable line, ``field_count`` when the line does
    not have exactly seven TAB-separated pieces (all fields NULL then) and
    ``no_tstamp`` when the collector time is empty. Empty pieces are NULL;
    nothing is trimmed or case-folded.
    """
    staged = lines.select(*keep, decode_utf8(F.col("payload")).alias("line"))
    parsed = staged.select(*keep, "line", tab_fields(F.col("line"), LINE_FIELDS))
    error = (F.when(~F.col("_ok"), F.lit(FIELD_COUNT))
              .when(F.col("collector_tstamp").isNull(), F.lit(NO_TSTAMP)))
    out = [*keep, *LINE_FIELDS, error.alias("error")]
    if with_line:
        out.insert(len(keep), "line")
    return parsed.select(*out)


def drop_invalid(parsed: DataFrame) -> DataFrame:
    """The usable lines: seven fields and a collector time."""
    return parsed.where(F.col("error").isNull()).drop("error", "line")


def line_rejects(parsed_with_line: DataFrame) -> DataFrame:
    """The quarantined lines with their decoded text and the reason."""
    return (parsed_with_line.where(F.col("error").isNotNull())
            .select("rec_seq", "arrived_at", "line", F.col("error").alias("reason")))


def identified(col: Column) -> Column:
    """An id is usable when it is neither NULL nor empty; ' ' is kept."""
    return col.isNotNull() & (col != F.lit(""))


def drop_anonymous(valid: DataFrame, id_col: str = "domain_userid") -> DataFrame:
    """Keep lines with a device id; ids are not trimmed or folded."""
    return valid.where(identified(F.col(id_col)))


def to_actions(valid: DataFrame, id_col: str = "domain_userid",
               keep: tuple[str, ...] = ("rec_seq", "arrived_at"),
               missing: str | None = MISSING) -> DataFrame:
    """Turn identified event rows into seven-field actions.

    Missing attributes become ``missing`` ('N/A'); pass ``missing=None`` to
    keep NULLs. No event kind is filtered out and no text is changed.
    """
    def fill(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(missing)) if missing is not None else F.col(c)
    return drop_anonymous(valid, id_col).select(
        *keep,
        F.col(id_col).alias("user_id"),
        F.col("collector_tstamp").alias("tstamp"),
        *[fill(src).alias(dst) for dst, src in EVENT_TO_ACTION.items()],
    )


def line_actions(lines: DataFrame) -> DataFrame:
    """Tracker lines straight to actions (parse, drop invalid and anonymous)."""
    return to_actions(drop_invalid(enriched_parse(lines)))


def versioned_line_actions(lines: DataFrame) -> DataFrame:
    """Actions of tracker lines with the version they are stored under.

    ``batch_id`` is the arrival's 5-second interval and ``seq`` the record's
    sequence number, so the last write of a key is the one with the highest
    ``(batch_id, seq)``.
    """
    return line_actions(lines).select(
        "user_id", "tstamp", *ACTION_FIELDS,
        batch_id_of(F.col("arrived_at")).alias("batch_id"),
        F.col("rec_seq").alias("seq"),
        "arrived_at",
    )


def ingest_accounting(lines: DataFrame) -> DataFrame:
    """Per UTC arrival day: lines received, rejected, anonymous, turned into actions.

    One pass and one small aggregate; ``lines = rejected + anonymous + actions``.
    """
    parsed = enriched_parse(lines, keep=("arrived_at",))
    bad = F.col("error").isNotNull()
    anon = ~bad & ~identified(F.col("domain_userid"))
    return (parsed
            .groupBy(utc_date(F.col("arrived_at")).alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(bad).alias("rejected"),
                 F.count_if(anon).alias("anonymous"),
                 F.count_if(~bad & ~anon).alias("actions")))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Payloads delivered more than once, compared byte for byte.

    Grouping by a hash of the payload keeps the shuffle keys small; the
    payload itself stays in the grouping key so hash collisions cannot merge
    different payloads.
    """
    return (lines
            .groupBy(F.xxhash64("payload").alias("_h"), "payload")
            .agg(F.min("rec_seq").alias("first_rec_seq"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("rec_seq").alias("distinct_seq"))
            .where(F.col("deliveries") >= 2)
            .select("first_rec_seq", "deliveries", "distinct_seq"))


def arrival_lag_matrix(lines: DataFrame) -> DataFrame:
    """Actions counted by arrival day and collector-time day (NULL when unparsable)."""
    from cohortflow.functions.columns import strict_event_date
    acts = line_actions(lines)
    return (acts.groupBy(utc_date(F.col("arrived_at")).alias("arrival_date"),
                         strict_event_date(F.col("tstamp")).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("actions")))


def group_by_user(lines: DataFrame) -> DataFrame:
    """Each arrival day's actions per user, repeats kept, in (tstamp, rec_seq) order.

    This materialises one array per (day, user); it exists for consumers
    that need the list itself. Segment evaluation never builds it.
    """
    acts = line_actions(lines)
    item = F.struct(F.col("tstamp").alias("_t"), F.col("rec_seq").alias("_s"),
                    F.struct(*[F.col(c) for c in ["user_id", *ACTION_FIELDS, "tstamp"]]).alias("a"))
    return (acts.groupBy(utc_date(F.col("arrived_at")).alias("arrival_date"), "user_id")
            .agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .select("arrival_date", "user_id",
                    F.size("_items").cast("bigint").alias("n_actions"),
                    F.transform("_items", lambda x: x["a"]).alias("actions")))


def approx_daily_active_users(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct identified users per UTC arrival day (HyperLogLog++)."""
    acts = line_actions(lines)
    return (acts.groupBy(utc_date(F.col("arrived_at")).alias("arrival_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))
