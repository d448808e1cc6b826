"""Shared pieces of the text operators: reading documents, staging tables, column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridframe.session import fresh_work_dir
from gridframe.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts lineage: a lost executor costs a reread of the written files, not a new
    computation of everything before them.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
