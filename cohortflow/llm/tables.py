"""Input tables of the corpus jobs, and tables kept between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import checkpoint_root, new_folder_name


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    Later steps read the table instead of computing it again, also after an
    executor is lost. The table stays until the folder is cleaned: the frame
    that a job returns may still read it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{new_folder_name(name)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
