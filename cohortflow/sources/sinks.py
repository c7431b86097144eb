"""Table writers: idempotent partition rewrites and atomic folder swaps.

Parquet folders have no transactions, so two patterns keep writes safe:

* **Dynamic partition overwrite** for append-style tables (history,
  transitions, logs): a batch always writes the same partition values, and
  writing it again replaces exactly those partitions, so retries and replays
  never duplicate rows.
* **Write-then-swap** for whole-table rewrites (compaction, exports): the new
  version goes to a fresh folder and a small pointer file names the current
  version; readers follow the pointer. The swap is a single rename.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import BATCH_MICROS, DAY_MICROS

_POINTER = "_CURRENT"


def batch_date_of(batch_id_col: str = "batch_id"):
    """UTC day of a 5-second write interval: the history table's partition."""
    return F.date_from_unix_date(
        F.floor(F.col(batch_id_col) * F.lit(BATCH_MICROS) / F.lit(DAY_MICROS)).cast("int"))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str],
                         cluster_by: list[str] | None = None) -> None:
    """Write ``df`` into ``path``, replacing only the partitions it contains.

    Rows are rebalanced by the partition columns: small partition values share
    a task and large ones are split over several, so the number of files
    follows the amount of data. Rows are sorted by the partition columns and
    then ``cluster_by`` within each file.
    """
    out = df.hint("rebalance", *partition_cols)
    if cluster_by:
        out = out.sortWithinPartitions(*partition_cols, *cluster_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols).parquet(path))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _publish(spark: SparkSession, table_dir: str, version: str) -> None:
    """Record ``version`` as current with a new, never-overwritten pointer file.

    Pointer names sort by time, so the newest complete one wins; nothing is
    deleted or replaced in place, and a crash leaves at most a stray temp file.
    """
    import time
    jvm = spark.sparkContext._jvm
    final = f"{table_dir}/{_POINTER}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    fs, jfinal = _hadoop_fs(spark, final)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{_POINTER}/.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    fs.rename(tmp, jfinal)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest published version of a swapped table, or None."""
    fs, jdir = _hadoop_fs(spark, f"{table_dir.rstrip('/')}/{_POINTER}")
    if not fs.exists(jdir):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(jdir)
                   if not st.getPath().getName().startswith("."))
    if not names:
        return None
    fs2, jptr = _hadoop_fs(spark, f"{table_dir.rstrip('/')}/{_POINTER}/{names[-1]}")
    stream = fs2.open(jptr)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    version = reader.readLine()
    reader.close()
    return f"{table_dir.rstrip('/')}/{version}"


def swap_table(spark: SparkSession, df: DataFrame, table_dir: str,
               partition_cols: list[str] | None = None,
               cluster_by: list[str] | None = None) -> str:
    """Write a new version of a whole table and make it current atomically.

    Returns the version folder. Readers use :func:`read_current`, which only
    ever sees a complete version.
    """
    version = f"v-{uuid.uuid4().hex[:12]}"
    target = f"{table_dir.rstrip('/')}/{version}"
    out = df
    if cluster_by:
        # Range partitioning keeps each key's rows together and in order while
        # still splitting a very large key over several files.
        order = [*(partition_cols or []), *cluster_by]
        out = out.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    writer = out.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(target)
    _publish(spark, table_dir.rstrip("/"), version)
    return target


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no current version under {table_dir}")
    return spark.read.parquet(path)
