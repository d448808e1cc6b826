"""A load projection that is kept up to date as deliveries arrive.

The projection is a written table, and beside it lies, for each package, which deliveries it was
computed from.  A refresh compares these with the deliveries now in force, and reads and computes
only packages for which they differ.  Every refresh writes files of its own, the record last, so one
that stops part-way changes nothing, and readers take each package from its latest refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators import restatements as R
from gridframe.operators import validation as V
from gridframe.operators.load import load_projection
from gridframe.session import fresh_work_dir
from gridframe.sources import deliveries as lines_source
from gridframe.sources.manifest import Manifest, load_manifest
from gridframe.sources.tables import read_table

INPUTS = ("baseload", "loadscalar", "reservemargin")
RECORD_SCHEMA = "package_id bigint, inputs array<struct<resource: string, delivery_id: bigint, received_at: timestamp>>, refresh int"
PROJECTION_SCHEMA = "package_id bigint, region bigint, year bigint, energy double, peak double, required double, refresh int"

# Up to so many deliveries are named to the scan, which can then skip files and row groups.
NAMED_DELIVERIES = 1_000


def inputs_in_force(csv_lines: DataFrame, manifest: Manifest) -> DataFrame:
    """Per package, the current deliveries of the projection's inputs and when they arrived."""
    files = [manifest[name].file_name for name in INPUTS]
    arrived = lines_source.arrivals(csv_lines.where(F.col("file_name").isin(*files)))
    headers = lines_source.delivery_headers(arrived, manifest)
    current = R.current_deliveries(headers).join(headers.select("delivery_id", "received_at"), "delivery_id")
    inputs = F.array_sort(F.collect_list(F.struct("resource", "delivery_id", "received_at")))
    return current.groupBy("package_id").agg(inputs.alias("inputs"))


def latest_inputs(spark: SparkSession, out: str, refresh: int) -> DataFrame:
    """What each package was last computed from, before a refresh."""
    if not refresh:
        return spark.createDataFrame([], RECORD_SCHEMA)
    record = spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/inputs").where(F.col("refresh") < refresh)
    return record.groupBy("package_id").agg(F.max_by("inputs", "refresh").alias("inputs"), F.max("refresh").alias("refresh"))


def refresh_projection(csv_lines: DataFrame, manifest: Manifest, out: str, refresh: int) -> int:
    """Bring the projection under ``out`` up to date with all lines that have arrived.

    ``refresh`` numbers the calls from 0; a call that failed is repeated under its number.  Returns
    how many packages were computed.
    """
    spark = csv_lines.sparkSession
    before = latest_inputs(spark, out, refresh).drop("refresh")
    changed = inputs_in_force(csv_lines, manifest).join(before, ["package_id", "inputs"], "left_anti")
    # The record is written last, but computed once: it says what is read below.
    listed = fresh_work_dir(spark, "changed-packages")
    changed.write.parquet(listed)
    changed = spark.read.schema(changed.schema).parquet(listed)
    deliveries = changed.select(F.inline("inputs"))
    some = [row.delivery_id for row in deliveries.select("delivery_id").limit(NAMED_DELIVERIES + 1).collect()]
    if len(some) <= NAMED_DELIVERIES:
        csv_lines = csv_lines.where(F.col("delivery_id").isin(*some))
    checked = lines_source.checked_lines(csv_lines, deliveries, manifest)

    def rows(name: str, *key: str) -> DataFrame:
        typed = V.read_resource(checked, manifest[name])
        return typed.select("package_id", *manifest[name].names).dropna(subset=list(key))

    projection = load_projection(rows("baseload", "region", "hour"), rows("loadscalar", "year"), rows("reservemargin", "region"))
    projection.write.mode("overwrite").parquet(f"{out}/projection/refresh={refresh}")
    changed.write.mode("overwrite").parquet(f"{out}/inputs/refresh={refresh}")
    return changed.count()


def current_projection(spark: SparkSession, out: str, refresh: int) -> DataFrame:
    """The projection after refresh number ``refresh``; ``changed_at`` is when its last input arrived."""
    latest = latest_inputs(spark, out, refresh + 1).withColumn("changed_at", F.array_max("inputs.received_at")).drop("inputs")
    rows = spark.read.schema(PROJECTION_SCHEMA).parquet(f"{out}/projection")
    return rows.join(latest, ["package_id", "refresh"]).drop("refresh")


def refresh_after_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the projection as the stored deliveries arrive: first the earlier half, then all."""
    csv_lines = read_table(spark, root, "csv_lines")
    manifest = load_manifest(read_table(spark, root, "package_fields"))
    out = fresh_work_dir(spark, "projection")
    received = F.unix_micros("received_at").cast("double")
    halfway = csv_lines.select(received.alias("at")).approxQuantile("at", [0.5], 0.01)
    arrived = lines_source.arrivals(csv_lines).where(received <= (halfway[0] if halfway else 0)).select("delivery_id")
    refresh_projection(csv_lines.join(lines_source.sent_if_few(arrived), "delivery_id", "left_semi"), manifest, out, 0)
    refresh_projection(csv_lines, manifest, out, 1)
    return current_projection(spark, out, 1).select("package_id", "region", "year", "energy", "peak", "required", "changed_at")
