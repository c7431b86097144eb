"""JSON event feed and command jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import utc_date
from cohortflow.operators import json_events as op
from cohortflow.operators.graph import connected_components
from cohortflow.plans.common import commands, event_json
from cohortflow.session import scratch_dir
from cohortflow.sources.sinks import overwrite_partitions


def event_json_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every JSON event's named fields as text, with an error when unusable."""
    return op.event_json_parse(event_json(spark, base_dir))


def event_json_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unusable JSON events with the reason."""
    return op.event_json_rejects(event_json(spark, base_dir))


def key_by_identifier(spark: SparkSession, base_dir: str, identifier: str = "network_userid") -> DataFrame:
    """Usable JSON events keyed by a configurable identifier field."""
    parsed = op.event_json_parse(event_json(spark, base_dir), extra_keys=(identifier,))
    return op.key_by_identifier(parsed, identifier)


def ingest_json_events(events: DataFrame, rejects_path: str, identifier: str = "domain_userid") -> DataFrame:
    """Parse the feed, quarantine bad documents to ``rejects_path``, return actions."""
    parsed = op.event_json_parse(events, extra_keys=(identifier,), keep=("doc_seq", "arrived_at", "body"))
    rejects = (parsed.where(F.col("error").isNotNull())
               .select("doc_seq", "body", F.col("error").alias("reason"),
                       utc_date(F.col("arrived_at")).alias("arrival_date")))
    overwrite_partitions(rejects, rejects_path, ["arrival_date"])
    return op.json_actions(parsed, identifier)


def json_events_to_actions(spark: SparkSession, base_dir: str, identifier: str = "domain_userid") -> DataFrame:
    """The JSON feed as actions, with rejected documents quarantined."""
    rejects = f"{scratch_dir(spark, 'json-rejects')}/rejects"
    return ingest_json_events(event_json(spark, base_dir), rejects, identifier)


def command_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each command's object check, sorted top-level keys and command name."""
    return op.command_parse(commands(spark, base_dir))


def identity_stitch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device, cookie and login ids linked into clusters by shared events."""
    parsed = op.event_json_parse(event_json(spark, base_dir))
    rows = op.identity_nodes(parsed)
    nodes = rows.select(F.explode("nodes").alias("node"))
    # Each document links its nodes as a star around its first node; a star
    # connects the same nodes as every pair would.
    edges = (rows.where(F.size("nodes") >= 2)
             .select(F.col("nodes")[0].alias("u"), F.explode(F.slice("nodes", 2, 2)).alias("v")))
    comp = connected_components(spark, nodes, edges)
    return comp.select(F.substring("node", 1, 1).alias("id_kind"), F.expr("substring(node, 3)").alias("id_value"),
                       F.col("component").alias("cluster"))
