"""Audience jobs beyond single devices: customers, people, commands and syncs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import strict_event_date
from cohortflow.operators import history as hist_op
from cohortflow.operators.audiences import typed_audiences
from cohortflow.operators.catalogue import changed_catalogue, segment_commands
from cohortflow.operators.recency import Recent, recent_periods
from cohortflow.operators.rule_index import catalogue_members
from cohortflow.operators.rules import ALL, AND, EQ, GT, LT, NONE, NOT
from cohortflow.operators.segments import current_membership, load_segments, membership_of_groups, membership_then_and_now
from cohortflow.plans.common import DEFAULT_SNAPSHOT_DAY, commands, history, latest_arrival_day, lines, segment_defs, segments
from cohortflow.plans.json_feed import identity_stitch
from cohortflow.plans.segments import current_actions
from cohortflow.session import scratch_dir
from cohortflow.sources.sinks import read_current, swap_table

# Customers who returned a large part, who never bought a tiny one, and those of
# ten nations outside the building trade.
CUSTOMER_RULES = {
    "BigReturn": ALL("items", AND(EQ("l_returnflag", "R"), GT("p_size", 45))),
    "NeverTiny": NONE("items", LT("p_size", 2)),
    "MidNation": AND(GT("c_nationkey", 4), LT("c_nationkey", 15), NOT(EQ("c_mktsegment", "BUILDING"))),
}

# Who bought twice in four weeks, was active in the last week, or met errors lately.
RECENT_AUDIENCES = {
    "RepeatBuyer": Recent(EQ("action", "purchase"), times=2, days=28),
    "Active": Recent(AND(), times=5, days=7),
    "Trouble": Recent(EQ("action", "error"), times=1, days=3),
}


def customer_audiences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by nation, market segment and bought parts."""
    customer, orders, lineitem, part = (spark.read.parquet(f"{base_dir.rstrip('/')}/{t}.parquet")
                                        for t in ("customer", "orders", "lineitem", "part"))
    items = (lineitem.join(part, F.col("l_partkey") == F.col("p_partkey"), "left")
             .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
             .select(F.col("o_custkey").alias("c_custkey"), "l_returnflag", "p_size"))
    documents = customer.select("c_custkey", "c_nationkey", "c_mktsegment")
    return (typed_audiences(documents, "c_custkey", {"items": items}, CUSTOMER_RULES)
            .select(F.col("c_custkey").cast("long"), "segment_name", "is_in"))


def _current_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All writes of the store and of the tracker lines; the last one of a key counts."""
    return hist_op.stored_actions(history(spark, base_dir)).unionByName(hist_op.line_candidates(lines(spark, base_dir)))


def apply_segment_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each audience's size after the command stream has added and changed segments.

    The new catalogue is written as a table in the form of the segment
    definitions, which other jobs can load; refused commands go to a table of
    their own with the reason.
    """
    work = scratch_dir(spark, "segment-commands")
    asked = segment_commands(commands(spark, base_dir))
    asked.where("reason IS NOT NULL").write.parquet(f"{work}/refused")
    swap_table(spark, changed_catalogue(segment_defs(spark, base_dir), asked.where("reason IS NULL")), f"{work}/catalogue")
    catalogue = read_current(spark, f"{work}/catalogue")
    members = (current_membership(_current_writes(spark, base_dir), load_segments(catalogue)).where("is_in")
               .groupBy("segment_name").agg(F.count("*").alias("members")))
    return (catalogue.join(members, "segment_name", "left")
            .select("segment_name", "cmd_seq", F.coalesce("members", F.lit(0)).alias("members")))


def person_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every segment per person, over the actions of all devices that belong to them.

    A person is the identity cluster of a device, or the device alone where no
    event links it. In rules, ``id`` is the person.
    """
    people = (identity_stitch(spark, base_dir).where("id_kind = 'd'")
              .select(F.col("id_value").alias("user_id"), F.col("cluster").alias("person")))
    return membership_of_groups(_current_writes(spark, base_dir), segments(spark, base_dir), people,
                                F.concat(F.lit("d:"), "user_id")).select("person", "segment_name", "devices", "is_in")


def audience_sync_delta(spark: SparkSession, base_dir: str, day: str = DEFAULT_SNAPSHOT_DAY) -> DataFrame:
    """Whom to add to and remove from each audience exported at the start of ``day``."""
    stored = hist_op.stored_actions(history(spark, base_dir)).withColumn("then", F.lit(True))
    arrived = hist_op.versioned_line_actions(lines(spark, base_dir))
    arrived = arrived.withColumn("then", F.col("arrived_at") < hist_op.day_start(day)).select(*stored.columns)
    states = membership_then_and_now(stored.unionByName(arrived), segments(spark, base_dir))
    return (states.where("was_in != is_in")
            .select("segment_name", "user_id", F.when(F.col("is_in"), "add").otherwise("remove").alias("change")))


def cart_abandoner_catalogue(labels: DataFrame) -> DataFrame:
    """A segment per ``label``: users who put it in the cart and never bought it."""
    def equals(field: str, value: Column) -> Column:
        return F.struct(F.lit("EQUALS").alias("operator"), F.lit(field).alias("property"), value.alias("value"))

    def users(quantifier: str, action: str) -> Column:
        did = F.struct(F.lit("AND").alias("operator"),
                       F.array(equals("action", F.lit(action)), equals("label", F.col("label"))).alias("ruleset"))
        return F.struct(F.lit(quantifier).alias("operator"), F.lit("actions").alias("property"), F.array(did).alias("ruleset"))
    rule = F.struct(F.lit("AND").alias("operator"),
                    F.array(users("CONTAINS_ALL", "add_to_cart"), users("CONTAINS_NONE", "purchase")).alias("ruleset"))
    return labels.select(F.col("label").alias("segment_name"), F.to_json(rule).alias("rule_json"))


def product_audiences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who abandoned which product: a generated segment per label that was ever put in a cart.

    The catalogue is written as a table in the form of the segment definitions.
    """
    actions = current_actions(spark, base_dir)
    labels = actions.where("action = 'add_to_cart' AND label NOT IN ('', 'N/A')").select("label").distinct()
    path = f"{scratch_dir(spark, 'product-audiences')}/catalogue"
    swap_table(spark, cart_abandoner_catalogue(labels), path)
    return catalogue_members(actions, read_current(spark, path))


def expiring_audiences(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each user was in each audience of recent behaviour, up to the day of the newest tracker line."""
    dated = current_actions(spark, base_dir).withColumn("date", strict_event_date(F.col("tstamp")))
    return recent_periods(dated, RECENT_AUDIENCES, latest_arrival_day(lines(spark, base_dir)))
