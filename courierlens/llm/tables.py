"""Intermediate tables on the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from courierlens.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A unique path under the shared checkpoint folder; Spark creates it on the first write."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs one file read instead of a recomputation, and lets
    several later steps scan only the columns they need.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
