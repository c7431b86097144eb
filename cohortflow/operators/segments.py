"""Segment membership, prior membership, transitions and replays.

Everything is computed in the flat form (see :mod:`cohortflow.operators.rules`):
each action row gets one Boolean per quantifier child, a user's flag is the
``bool_or`` of those, and a segment is a Boolean over the id and the flags.

Replays ("what changed in each batch") never rebuild a user's history per
batch. Persisted state at a batch is the last write per (user_id, tstamp)
among the writes available before it, and a key's effective write only
changes when a newer write becomes available. So every key tells which flags
it switches on or off at the batch where a write takes over. Those are combined
per (user, batch) with partial aggregation, in packed form, and run along each
user's timeline. It has one row per batch, however many actions the
user has, so a hot device never becomes a hot task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.columns import ACTION_FIELDS
from cohortflow.operators.history import limit_cuts
from cohortflow.operators.rules import Rule, RuleError, SegmentSet, check_rule, parse_rule, sql_name, sql_string

ENTERED, EXITED, STILL_IN, NOT_IN = "entered", "exited", "still_in", "not_in"

_VALIDATION = T.StructType([T.StructField("valid", T.BooleanType()),
                            T.StructField("reason", T.StringType())])


def rule_validation(defs: DataFrame) -> DataFrame:
    """Check every segment definition: ``(segment_name, valid, reason)``.

    Each definition is checked by a small Python helper in an Arrow batch;
    a rule tree is recursive, which Spark expressions cannot walk.
    """
    @F.pandas_udf(_VALIDATION)
    def check(texts: pd.Series) -> pd.DataFrame:
        res = [check_rule(t) for t in texts]
        return pd.DataFrame({"valid": [r[0] for r in res], "reason": [r[1] for r in res]})

    return defs.select("segment_name", check(F.col("rule_json")).alias("_c")).select(
        "segment_name", F.col("_c.valid").alias("valid"), F.col("_c.reason").alias("reason"))


def load_segments(defs: DataFrame) -> SegmentSet:
    """Compile the valid definitions of a segment table into a :class:`SegmentSet`.

    Invalid definitions are skipped (see :func:`rule_validation` for why).
    The definitions are the query itself, so they are read on the driver.
    """
    rows = defs.select("segment_name", "rule_json").collect()
    segments = []
    for r in sorted(rows, key=lambda r: r["segment_name"]):
        ok, _ = check_rule(r["rule_json"])
        if ok:
            segments.append((r["segment_name"], parse_rule(r["rule_json"])))
    return SegmentSet(segments)


def transition(was_in: Column, is_in: Column) -> Column:
    return (F.when(is_in & ~was_in, F.lit(ENTERED))
             .when(was_in & ~is_in, F.lit(EXITED))
             .when(was_in & is_in, F.lit(STILL_IN))
             .otherwise(F.lit(NOT_IN)))


# Always 0, by way of a lambda. Spark merges the steps of a stage into one method, and the
# JVM never optimises a method as long as some dozens of rules make it. A projection with a
# lambda stays outside and is compiled in small methods, many times faster per row.
_ZERO = "transform(array(user_id), x -> 0L)[0]"


def _pack(flags: list[str]) -> str:
    """SQL for up to ``_BITS`` Booleans as the bits of one number."""
    bits = [f"CASE WHEN {f} THEN {1 << b}L ELSE 0L END" for b, f in enumerate(flags)]
    return f"({' | '.join([*bits, _ZERO])})"


def _flag_names(segs: SegmentSet, prefix: str) -> list[str]:
    return [f"{prefix}{k}" for k in range(segs.n_flags)]


def _explode(df: DataFrame, segs: SegmentSet, keep: list[str], states: dict[str, list[str]]) -> DataFrame:
    """One row per (input row, segment) with a Boolean column per entry of ``states``.

    ``states`` maps an output column to one SQL Boolean per segment. These are
    packed into numbers first, so the fan-out only reads a bit per segment.
    """
    if len(segs) == 0:
        return df.where(F.lit(False)).select(
            *keep, F.lit(None).cast("string").alias("segment_name"),
            *[F.lit(None).cast("boolean").alias(k) for k in states])
    words = range(-(-len(segs) // _BITS))
    packed = [f"{_pack(cols[j * _BITS:(j + 1) * _BITS])} AS {sql_name(f'_{k}{j}')}" for k, cols in states.items() for j in words]
    places = ", ".join(f"struct({sql_string(name)} AS segment_name, {_bit(i)[0]} AS _j, {_bit(i)[1]} AS _b)"
                       for i, name in enumerate(segs.names))
    rows = df.selectExpr(*[sql_name(c) for c in keep], *packed).selectExpr("*", f"inline(array({places}))")
    return rows.selectExpr(*[sql_name(c) for c in keep], "segment_name", *[
        f"(shiftright(CASE {' '.join(f'WHEN _j = {j} THEN {sql_name(f"_{k}{j}")}' for j in words)} END, _b) & 1) = 1 AS {sql_name(k)}"
        for k in states])


def _explode_flags(df: DataFrame, segs: SegmentSet, keep: list[str], flags: dict[str, list[str]]) -> DataFrame:
    """Like :func:`_explode`, from one SQL Boolean per flag for each output column."""
    return _explode(df, segs, keep, {name: segs.membership_sql("`user_id`", exprs) for name, exprs in flags.items()})


def _flag_sql(names: list[str]) -> list[str]:
    return [sql_name(n) for n in names]


def user_flags(actions: DataFrame, segs: SegmentSet) -> DataFrame:
    """Per user: one ``bool_or`` flag per quantifier child over their action rows."""
    names = _flag_names(segs, "_f")
    sql = segs.predicate_sql()
    if sql is not None:
        aggs = [F.expr(f"bool_or({e})").alias(n) for e, n in zip(sql, names)]
    else:
        aggs = [F.bool_or(p).alias(n) for p, n in zip(segs.predicate_columns(), names)]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    return actions.groupBy("user_id").agg(*aggs)


def membership(actions: DataFrame, segs: SegmentSet) -> DataFrame:
    """``(user_id, segment_name, is_in)`` for every user with an action row."""
    flags = user_flags(actions, segs)
    cols = segs.membership_sql("`user_id`", _flag_sql(_flag_names(segs, "_f")))
    return _explode(flags, segs, ["user_id"], {"is_in": cols})


def day_batch_states(persisted_writes: DataFrame, new_actions: DataFrame, segs: SegmentSet) -> DataFrame:
    """Was/is membership of the users active in one batch.

    ``persisted_writes`` are the raw writes visible before the batch (copies
    and overwritten writes included); ``was_in`` is the rule over their last
    write per key, ``is_in`` over those plus all of the batch's actions
    (repeats included). A user with no persisted action is judged on an empty
    list. Stored and new actions go through the same two hash aggregates: each
    key keeps its latest write's flag bits, then each user ORs them. As partial
    results are combined before each shuffle, no task holds a heavy user's rows.
    """
    W = _words(segs.n_flags)
    both = _with_preds(persisted_writes, segs, F.lit(False)).unionByName(_with_preds(new_actions, segs, F.lit(True)))
    keyed = both.groupBy("user_id", "tstamp").agg(
        F.expr("bool_or(_t)").alias("_t"),
        *[F.expr(f"coalesce(max_by(_m{j}, _ver) FILTER (WHERE NOT _t), 0)").alias(f"_w{j}") for j in range(W)],
        *[F.expr(f"coalesce(bit_or(_m{j}) FILTER (WHERE _t), 0)").alias(f"_n{j}") for j in range(W)])
    both = (keyed.groupBy("user_id")
            .agg(F.expr("bool_or(_t)").alias("_active"),
                 *[F.expr(f"bit_or(_{c}{j})").alias(f"_{c}{j}") for c in "wn" for j in range(W)])
            .where("_active"))
    K = segs.n_flags
    was_f = [f"({_unpack('_w', k)} = 1)" for k in range(K)]
    is_f = [f"(({_unpack('_w', k)} | {_unpack('_n', k)}) = 1)" for k in range(K)]
    out = _explode_flags(both, segs, ["user_id"], {"was_in": was_f, "is_in": is_f})
    return out.withColumn("transition", transition(F.col("was_in"), F.col("is_in")))


# ---------------------------------------------------------------------------
# Replays.

# A write's version (batch_id, seq) as one number that sorts the same way, so
# "latest write" is a plain max that hash aggregation can keep per key.
# Exact for every seq and for |batch_id| < 5e18; beyond that the cast fails
# loudly under ANSI mode rather than misorder.
VERSION_SQL = "CAST(batch_id AS DECIMAL(38,0)) * CAST(20000000000000000000 AS DECIMAL(38,0)) + seq"
_BITS = 62


def _words(n_flags: int) -> int:
    return max(1, -(-n_flags // _BITS))


def _bit(k: int) -> tuple[int, int]:
    return k // _BITS, k % _BITS


def _with_preds(df: DataFrame, segs: SegmentSet, t: Column) -> DataFrame:
    """Key, batch, version and the flag predicates packed into BIGINT bitmasks."""
    staged = df.select("user_id", "tstamp", *ACTION_FIELDS, "batch_id", "seq", t.alias("_t"))
    sql = segs.predicate_sql()
    K = segs.n_flags
    if sql is None:
        cols = segs.predicate_columns()
        staged = staged.select("*", *[c.alias(f"_q{k}") for k, c in enumerate(cols)])
        sql = [f"`_q{k}`" for k in range(K)]
    words = [f"{_pack(sql[j * _BITS:(j + 1) * _BITS])} AS _m{j}" for j in range(_words(K))]
    return staged.selectExpr("user_id", "tstamp", "_t", f"{VERSION_SQL} AS _ver", *words)


def _unpack(mask: str, k: int) -> str:
    j, b = _bit(k)
    return f"(shiftright({mask}{j}, {b}) & 1)"


def flag_words(segs: SegmentSet) -> tuple[list[str], int]:
    """SQL for the flags of an action, packed into numbers, and how many flags each number holds."""
    sql = segs.predicate_sql()
    if sql is None:
        raise RuleError("rules with predicates in code have no SQL form")
    return [_pack(sql[j * _BITS:(j + 1) * _BITS]) for j in range(_words(segs.n_flags))], _BITS


def latest_flags(writes: DataFrame, segs: SegmentSet) -> DataFrame:
    """``(user_id, tstamp, batch_id, seq, f0..)``: the version and packed flags of each key's last write."""
    words, _ = flag_words(segs)
    packed = writes.select("user_id", "tstamp", "batch_id", "seq", *[F.expr(w).alias(f"f{j}") for j, w in enumerate(words)])
    payload = F.struct("batch_id", "seq", *[f"f{j}" for j in range(len(words))])
    return packed.groupBy("user_id", "tstamp").agg(F.max(payload).alias("w")).select("user_id", "tstamp", "w.*")


def states_of_flags(flags: DataFrame, segs: SegmentSet, keep: list[str], was: str, new: str) -> DataFrame:
    """Each segment's ``was_in``, ``is_in`` and ``transition`` from packed flags of stored and of new actions."""
    ks = range(segs.n_flags)
    out = _explode_flags(flags, segs, keep, {
        "was_in": [f"({_unpack(was, k)} = 1)" for k in ks],
        "is_in": [f"(({_unpack(was, k)} | {_unpack(new, k)}) = 1)" for k in ks]})
    return out.withColumn("transition", transition(F.col("was_in"), F.col("is_in")))


def changes_of_flags(flags: DataFrame, segs: SegmentSet, keep: list[str], was: str, new: str) -> DataFrame:
    """Only the enters and exits of :func:`states_of_flags`.

    New actions that set no further flag change no segment, so those rows are never expanded.
    """
    further = _any_bit(*[f"({new}{j} & ~{was}{j})" for j in range(_words(segs.n_flags))])
    return states_of_flags(flags.where(further), segs, keep, was, new).where(F.col("was_in") != F.col("is_in"))


_KEY = "PARTITION BY user_id, tstamp"
_BY_BATCH = "ORDER BY _t ASC NULLS FIRST"
_EARLIER = f"{_BY_BATCH} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _any_bit(*masks: str) -> str:
    return f"({' | '.join(masks)}) != 0"


def timeline(base: DataFrame, timed: DataFrame, segs: SegmentSet, batch: Column, limit: int | None = None) -> DataFrame:
    """Per-user timeline of the flags that persisted actions set, the core of every replay.

    ``base`` rows are persisted from the start; each ``timed`` row is new in
    batch ``batch`` and persisted for every later batch. Both carry
    ``user_id, tstamp``, the five attributes and their version
    ``batch_id, seq`` (raw writes: copies and overwritten writes are
    resolved here). See :func:`flag_timeline` for the result.

    With ``limit``, only each user's ``limit`` persisted keys with the smallest
    tstamp count at any time. A key that earlier ones push out takes its flags
    back in that batch, once, so the work does not grow with the batches after it.
    """
    timed_p = _with_preds(timed, segs, batch)
    base_p = _with_preds(base, segs, F.lit(None).cast(timed_p.schema["_t"].dataType))
    return flag_timeline(base_p.unionByName(timed_p), segs, limit)


def flag_timeline(writes: DataFrame, segs: SegmentSet, limit: int | None = None) -> DataFrame:
    """One row per user and batch: ``(user_id, _t, _active, _first, w0.., n0.., s0..)``, flags packed.

    ``writes`` holds ``(user_id, tstamp, _t, _ver, _m0..)``: key, batch (NULL if
    persisted from the start), version and packed flags. ``w`` are the flags that
    the user's persisted actions set before batch ``_t``, ``n`` those of its new
    actions and ``s`` the persisted ones after it. ``_first`` marks a user's first row.

    Steps: (1) one hash aggregate per (key, batch) keeps the latest write's
    flags and the OR of all its writes' (copies collapse map-side); (2) per key, a
    write that takes over switches flags on and off; (3) a flag that its key
    never loses is ORed into the user's batch. Only the others are counted one
    by one, and become switches of the user's flag; (4) a running OR of the
    lasting flags and XOR of the switches give the state before each batch.
    """
    js = range(_words(segs.n_flags))
    best = (writes.groupBy("user_id", "tstamp", "_t")
            .agg(F.expr("max(_ver)").alias("_v"),
                 *[F.expr(f"max_by(_m{j}, _ver)").alias(f"_b{j}") for j in js],
                 *[F.expr(f"bit_or(_m{j})").alias(f"_o{j}") for j in js]))
    written = best if limit is None else _with_exits(best, limit)
    ranked = written.selectExpr(
        "*", f"max(_v) OVER ({_KEY} {_EARLIER}) AS _pv",
        *[f"coalesce(max_by(_b{j}, _v) OVER ({_KEY} {_EARLIER}), 0) AS _r{j}" for j in js],
        *[f"lead(_t) OVER ({_KEY} {_BY_BATCH}) AS _next" for _ in ([] if limit is None else [0])])
    takes = "(_pv IS NULL OR _v > _pv)"
    switched = ranked.selectExpr("*", *[f"CASE WHEN {takes} THEN _b{j} & ~_r{j} ELSE 0 END AS _on{j}" for j in js],
                                 *[f"CASE WHEN {takes} THEN _r{j} & ~_b{j} ELSE 0 END AS _off{j}" for j in js])
    switched = switched.selectExpr("*", *[f"bit_or(_off{j}) OVER ({_KEY}) AS _gone{j}" for j in js])
    if limit is not None:
        switched = _until_exit(switched, js)
    return _running_flags(switched.selectExpr(
        "user_id", "_t", *[f"_o{j}" for j in js], *[f"_on{j} & ~_gone{j} AS _p{j}" for j in js],
        *[f"_on{j} & _gone{j} AS _u{j}" for j in js], *[f"_off{j} AS _d{j}" for j in js]), segs)


def _running_flags(switched: DataFrame, segs: SegmentSet) -> DataFrame:
    """Steps 3 and 4 of :func:`flag_timeline`, from flags that last (``_p``), come (``_u``) and go (``_d``)."""
    K, js = segs.n_flags, range(_words(segs.n_flags))
    flags = ", ".join(str(k) for k in range(-1, K))            # -1 stands for the batch itself
    each = switched.selectExpr("*", f"""explode(CASE WHEN {_any_bit(*[f"_{c}{j}" for c in "ud" for j in js])}
                                                THEN array({flags}) ELSE array(-1) END) AS _k""")

    def bit(mask: str) -> str:
        word = " ".join(f"WHEN _k < {(j + 1) * _BITS} THEN {mask}{j}" for j in js)
        return f"(shiftright(CASE {word} END, _k % {_BITS}) & 1)"
    counted = (each.selectExpr("user_id", "_t", "_k", f"CASE WHEN _k < 0 THEN 0 ELSE {bit('_u')} - {bit('_d')} END AS _n",
                               *[f"CASE WHEN _k < 0 THEN _{c}{j} ELSE 0 END AS _{c}{j}" for c in "po" for j in js])
               .where("_k < 0 OR _n != 0").groupBy("user_id", "_k", "_t")
               .agg(F.sum("_n").alias("_n"), *[F.expr(f"bit_or(_{c}{j})").alias(f"_{c}{j}") for c in "po" for j in js]))
    # From here on a user has few rows, at most one per batch and flag.
    runs = counted.repartition("user_id").selectExpr(
        "*", f"sum(_n) OVER (PARTITION BY user_id, _k {_BY_BATCH} ROWS UNBOUNDED PRECEDING) AS _c")
    turns = "_k >= 0 AND (_c > 0) != (_c - _n > 0)"
    batches = runs.selectExpr("*", *[f"""CASE WHEN {turns} AND _k div {_BITS} = {j} THEN shiftleft(1L, _k % {_BITS})
                                         ELSE 0 END AS _x{j}""" for j in js]).groupBy("user_id", "_t").agg(
        *[F.expr(f"bit_or(_{c}{j})").alias(f"_{c}{j}") for c in "pox" for j in js])
    before = f"OVER (PARTITION BY user_id {_EARLIER})"
    run = batches.selectExpr(
        "*", f"row_number() OVER (PARTITION BY user_id {_BY_BATCH}) = 1 AS _first",
        *[f"coalesce(bit_or(_p{j}) {before}, 0) AS _pb{j}" for j in js],
        *[f"coalesce(bit_xor(_x{j}) {before}, 0) AS _xb{j}" for j in js])
    return run.selectExpr("user_id", "_t", "_t IS NOT NULL AS _active", "_first", *[f"_pb{j} | _xb{j} AS w{j}" for j in js],
                          *[f"_o{j} AS n{j}" for j in js], *[f"_pb{j} | _p{j} | (_xb{j} ^ _x{j}) AS s{j}" for j in js])


def _with_exits(best: DataFrame, limit: int) -> DataFrame:
    """Adds ``_x``, the batch after which a key is no longer among its user's ``limit`` earliest ones.

    ``_out`` marks keys that are outside from the start, by ``base`` alone.
    """
    keys = (best.groupBy("user_id", "tstamp").agg(F.expr("bool_or(_t IS NULL)").alias("_stored"), F.min("_t").alias("_t"))
            .select("user_id", "tstamp", F.expr("CASE WHEN NOT _stored THEN _t END").alias("_t")))
    marked = best.join(limit_cuts(keys, limit), "user_id", "left").withColumn(
        "_cut", F.expr("get(filter(cuts, x -> x.last < tstamp), 0)"))
    return marked.selectExpr("*", "_cut._t AS _x", "_cut IS NOT NULL AND NOT _cut.later AS _out").drop("cuts", "_cut")


def _until_exit(switched: DataFrame, words: range) -> DataFrame:
    """A key's switches before its exit ``_x``, and one that takes the last flags back; new actions all stay."""
    within = "(NOT _out AND (_x IS NULL OR _t IS NULL OR _t < _x))"
    own = ", ".join(["_t AS t", *[f"_o{j} AS o{j}, CASE WHEN {within} THEN _on{j} ELSE 0 END AS on{j}, "
                                  f"CASE WHEN {within} THEN _off{j} ELSE 0 END AS off{j}" for j in words]])
    back = ", ".join(["_x AS t", *[f"0L AS o{j}, 0L AS on{j}, (_r{j} | _on{j}) & ~_off{j} AS off{j}" for j in words]])
    return (switched.selectExpr("user_id", *[f"CASE WHEN _x IS NULL THEN _gone{j} ELSE -1L END AS _gone{j}" for j in words],
                                f"""explode(CASE WHEN _x IS NOT NULL AND {within} AND (_next IS NULL OR _next >= _x)
                                    THEN array(struct({own}), struct({back})) ELSE array(struct({own})) END) AS c""")
            .selectExpr("user_id", "c.t AS _t", *[f"_gone{j}" for j in words],
                        *[f"c.{c}{j} AS _{c}{j}" for c in ("o", "on", "off") for j in words]))


def replay_states(base: DataFrame, timed: DataFrame, segs: SegmentSet, batch: Column,
                  batch_name: str, limit: int | None = None, changed: bool = False) -> DataFrame:
    """Was/is/transition per (batch, active user, segment) over a whole replay.

    With ``limit``, a user's persisted actions at each batch are only the
    ``limit`` keys with the smallest tstamp, as a capped store read returns
    them; new actions are never capped. With ``changed``, only enters and exits.
    """
    return active_states(active_timeline(base, timed, segs, batch, limit), segs, batch_name, changed)


def active_timeline(base: DataFrame, timed: DataFrame, segs: SegmentSet, batch: Column,
                    limit: int | None = None) -> DataFrame:
    """The timeline rows of active (user, batch) pairs: one compact row each."""
    return timeline(base, timed, segs, batch, limit).where("_active")


def active_states(active: DataFrame, segs: SegmentSet, batch_name: str, changed: bool = False) -> DataFrame:
    """Expand active timeline rows into (batch, user, segment) states, with ``changed`` only enters and exits."""
    rows = active.withColumnRenamed("_t", batch_name)
    return (changes_of_flags if changed else states_of_flags)(rows, segs, [batch_name, "user_id"], "w", "n")


def state_steps(active: DataFrame, segs: SegmentSet, batch_name: str) -> DataFrame:
    """States with ``prev_in``, the state after the user's batch before, where a batch may have changed it.

    In a user's ``first`` batch it is ``was_in``. The batch before is looked up in
    the user's timeline, before each of its rows becomes one per segment.
    """
    ks, js = range(segs.n_flags), range(_words(segs.n_flags))
    order = "OVER (PARTITION BY user_id ORDER BY _t)"
    rows = active.selectExpr("*", f"row_number() {order} = 1 AS first",
                             *[f"coalesce(lag(w{j} | n{j}) {order}, w{j}) AS p{j}" for j in js])
    rows = rows.where(f"first OR {_any_bit(*[f'((w{j} | n{j}) ^ p{j})' for j in js])}")
    return _explode_flags(rows.withColumnRenamed("_t", batch_name), segs, [batch_name, "user_id", "first"], {
        "was_in": _met("w", segs), "is_in": [f"(({_unpack('w', k)} | {_unpack('n', k)}) = 1)" for k in ks],
        "prev_in": _met("p", segs)})


def membership_changes(base: DataFrame, timed: DataFrame, segs: SegmentSet, batch: Column) -> DataFrame:
    """``(segment_name, _t, delta)``: change in member count once batch ``_t`` is persisted.

    ``_t`` is NULL for the state of ``base`` alone. Only users with at least
    one persisted action count. Per segment, the running sum of ``delta`` over
    ``_t`` is its audience size after that batch.
    """
    js = range(_words(segs.n_flags))
    rows = timeline(base, timed, segs, batch).where(f"_first OR {_any_bit(*[f'(w{j} ^ s{j})' for j in js])}")
    states = _explode_flags(rows, segs, ["user_id", "_t", "_first"], {"was_in": _met("w", segs), "is_in": _met("s", segs)})
    d = F.col("is_in").cast("int") - (F.col("was_in") & ~F.col("_first")).cast("int")
    return (states.select("segment_name", "_t", d.alias("_d")).where(F.col("_d") != 0)
            .groupBy("segment_name", "_t").agg(F.sum("_d").alias("delta")))


def segment_names(spark: SparkSession, segs: SegmentSet) -> DataFrame:
    """The compiled segment names as a one-column DataFrame."""
    return spark.createDataFrame([(n,) for n in segs.names], "segment_name string")


def _user_bits(writes: DataFrame, segs: SegmentSet) -> DataFrame:
    """Per user, the packed flags ``_f0..`` over the last write of each key.

    Each key keeps the flag bits of its latest write in a hash aggregate, then
    each user ORs its keys' bits; no string values pass through an aggregation
    buffer and copies collapse before the shuffle.
    """
    W = _words(segs.n_flags)
    keyed = (_with_preds(writes, segs, F.lit(None).cast("int"))
             .groupBy("user_id", "tstamp")
             .agg(*[F.expr(f"max_by(_m{j}, _ver)").alias(f"_b{j}") for j in range(W)]))
    return keyed.groupBy("user_id").agg(*[F.expr(f"bit_or(_b{j})").alias(f"_f{j}") for j in range(W)])


def _met(prefix: str, segs: SegmentSet) -> list[str]:
    return [f"({_unpack(prefix, k)} = 1)" for k in range(segs.n_flags)]


def current_membership(writes: DataFrame, segs: SegmentSet) -> DataFrame:
    """``(user_id, segment_name, is_in)`` over the last write of each key.

    ``writes`` are raw history writes (copies and overwritten writes included).
    """
    return _explode_flags(_user_bits(writes, segs), segs, ["user_id"], {"is_in": _met("_f", segs)})


def membership_of_groups(writes: DataFrame, segs: SegmentSet, groups: DataFrame, alone: Column) -> DataFrame:
    """``(person, segment_name, devices, is_in)``: membership over the joint actions of grouped users.

    ``groups`` holds ``(user_id, person)``; a user without a row there is the
    person ``alone``. ``devices`` counts the person's users with actions.
    """
    users = _user_bits(writes, segs).join(groups, "user_id", "left").withColumn("person", F.coalesce("person", alone))
    joint = users.groupBy("person").agg(
        F.count("*").alias("devices"), *[F.expr(f"bit_or(_f{j})").alias(f"_f{j}") for j in range(_words(segs.n_flags))])
    return (_explode_flags(joint.withColumnRenamed("person", "user_id"), segs, ["user_id", "devices"],
                           {"is_in": _met("_f", segs)}).withColumnRenamed("user_id", "person"))


def membership_then_and_now(writes: DataFrame, segs: SegmentSet) -> DataFrame:
    """``(user_id, segment_name, was_in, is_in)`` at two points in time, from one pass over the writes.

    ``then`` marks the writes that were there at the earlier time. A user without
    any was in no segment then, whatever an empty history satisfies.
    """
    W = _words(segs.n_flags)
    packed = _with_preds(writes, segs, F.col("then"))
    keyed = packed.groupBy("user_id", "tstamp").agg(
        F.expr("bool_or(_t)").alias("_t"),
        *[F.expr(f"coalesce(max_by(_m{j}, _ver) FILTER (WHERE _t), 0)").alias(f"_b{j}") for j in range(W)],
        *[F.expr(f"max_by(_m{j}, _ver)").alias(f"_c{j}") for j in range(W)])
    users = keyed.groupBy("user_id").agg(
        F.expr("bool_or(_t)").alias("_known"), *[F.expr(f"bit_or(_{c}{j})").alias(f"_{c}{j}") for c in "bc" for j in range(W)])
    out = _explode_flags(users, segs, ["user_id", "_known"], {"was_in": _met("_b", segs), "is_in": _met("_c", segs)})
    return out.select("user_id", "segment_name", (F.col("was_in") & F.col("_known")).alias("was_in"), "is_in")


def rules_per_user(actions: DataFrame, named: dict[str, "Rule"]) -> DataFrame:
    """Evaluate several rules per user, one Boolean column each, in one aggregate."""
    segs = SegmentSet(list(named.items()))
    flags = user_flags(actions, segs)
    cols = segs.membership_sql("`user_id`", _flag_sql(_flag_names(segs, "_f")))
    return flags.select("user_id", *[F.expr(c).alias(n) for c, n in zip(cols, segs.names)])
