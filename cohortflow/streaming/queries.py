"""Streaming jobs run to completion over the input folder, returning their output.

Each call starts the job with a fresh checkpoint and history folder under
the session's checkpoint root, processes everything available, and reads
back the job's table output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.common import history, segments
from cohortflow.session import scratch_dir
from cohortflow.sources.tables import read_stream, table_path
