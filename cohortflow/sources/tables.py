"""Declared schemas and readers for the input tables.

Reading with a declared schema (never inference) keeps batch and streaming
reads identical and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRACKER_LINES = T.StructType([
    T.StructField("rec_seq", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

EVENT_JSON = T.StructType([
    T.StructField("doc_seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# The stored action history: (user_id, tstamp) is the store's key, batch_id
# the write's 5-second interval and seq the source sequence number.
ACTION_HISTORY = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("tstamp", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("property", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

COMMANDS = T.StructType([
    T.StructField("cmd_seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

SEGMENT_DEFS = T.StructType([
    T.StructField("segment_name", T.StringType()),
    T.StructField("rule_json", T.StringType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS = {
    "tracker_lines": TRACKER_LINES,
    "event_json": EVENT_JSON,
    "action_history": ACTION_HISTORY,
    "commands": COMMANDS,
    "segment_defs": SEGMENT_DEFS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a Parquet folder (or file glob) as a stream with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if path.endswith(".parquet"):
        # The stream source lists folders or globs, not single files: open
        # one file through a glob that matches exactly it.
        path = path[:-1] + "[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
