"""The catalogue of segments, and the commands that change it while jobs run."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.columns import decode_utf8
from cohortflow.functions.json_text import JsonNumber, json_text, load_object, value_text
from cohortflow.operators.rules import check_rule
from cohortflow.operators.segments import rule_validation

ADD_SEGMENT = "add_segment"


_COMMAND = T.StructType([T.StructField(c, T.StringType()) for c in ("command", "segment_name", "rule_json", "reason")])


@F.pandas_udf(_COMMAND)
def _segment_command(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        body = load_object(text) or {}
        command, name = body.get("command"), body.get("segment_name")
        if not isinstance(command, str) or isinstance(command, JsonNumber) or command != ADD_SEGMENT:
            rows.append((None, None, None, None))
            continue
        rule = json_text(body["rule"]) if "rule" in body else None
        if not isinstance(name, str) or isinstance(name, JsonNumber):
            rows.append((ADD_SEGMENT, None, rule, "segment_name is not text"))
        else:
            rows.append((ADD_SEGMENT, value_text(name), rule, check_rule(rule)[1]))
    return pd.DataFrame(rows, columns=_COMMAND.names)


def segment_commands(commands: DataFrame) -> DataFrame:
    """The commands that ask for a segment: ``(cmd_seq, arrived_at, segment_name, rule_json, reason)``.

    ``reason`` says why a command is refused, and is NULL for an accepted one. A
    command names the segment and holds its rule as a JSON object. Of a repeated
    key the last value counts.
    """
    asked = commands.select("cmd_seq", "arrived_at", _segment_command(decode_utf8(F.col("payload"))).alias("c"))
    return (asked.where(F.col("c.command").isNotNull())
            .select("cmd_seq", "arrived_at", "c.segment_name", "c.rule_json", "c.reason"))


def changed_catalogue(defs: DataFrame, accepted: DataFrame) -> DataFrame:
    """The valid segments of ``defs`` after the accepted commands: ``(segment_name, rule_json, cmd_seq)``.

    The last command for a name, by arrival and then number, gives its rule;
    ``cmd_seq`` is NULL where the rule is from ``defs``.
    """
    valid = rule_validation(defs).where("valid").select("segment_name")
    before = defs.join(valid, "segment_name", "left_semi").select(
        "segment_name", "rule_json", F.lit(None).cast("timestamp").alias("arrived_at"),
        F.lit(None).cast("long").alias("cmd_seq"))
    order = F.struct(F.col("cmd_seq").isNotNull(), "arrived_at", "cmd_seq")
    return (before.unionByName(accepted.select(*before.columns)).groupBy("segment_name")
            .agg(F.max_by(F.struct("rule_json", "cmd_seq"), order).alias("last")).select("segment_name", "last.*"))
