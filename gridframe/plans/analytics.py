"""Exploratory jobs: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import analytics as A
from gridframe.plans.publish import staged_rows_in_force, typed_rows
from gridframe.session import fresh_work_dir
from gridframe.sources.tables import read_table


def enduse_load_build(spark: SparkSession, root: str) -> DataFrame:
    """Hourly load by end-use category and year from the delivered package in force.

    The rows in force are written once as a table partitioned by resource and
    the four inputs read their own partitions from it.
    """
    rows, manifest = staged_rows_in_force(spark, root, fresh_work_dir(spark, "enduse"))

    def table(name: str) -> DataFrame:
        return typed_rows(rows, manifest[name])

    return A.enduse_load_build(
        table("endusebaseshares"), table("endusescalar"), table("enduseshapes"), table("baseload")
    )


def load_shape_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Representative daily load shapes of all regions and packages."""
    return A.load_shape_clusters(read_table(spark, root, "base_load"), fresh_work_dir(spark, "load-shapes"))


def cf_anomaly_hours(spark: SparkSession, root: str) -> DataFrame:
    """Capacity-factor hours far from the profile of their region and technology."""
    return A.cf_anomaly_hours(read_table(spark, root, "vre_factors"))
