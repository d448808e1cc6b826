"""Bookkeeping over deliveries: which file is in force, lateness, header drift,
unknown files and missing resources.

These reports read one row per delivery (its header line, or its distinct
send and receive times), so they stay small however many lines a file has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.cells import trim_space
from gridframe.sources.manifest import Manifest

LATE_AFTER_SECONDS = 3600


def latest_delivery_per_file(csv_lines: DataFrame) -> DataFrame:
    """The delivery in force per (package_id, file_name) and how many it superseded.

    The latest sent_at wins, ties to the greater delivery_id.
    """
    deliveries = csv_lines.select("package_id", "file_name", "delivery_id", "sent_at").distinct()
    return (
        deliveries.groupBy("package_id", "file_name")
        .agg(
            F.max(F.struct("sent_at", "delivery_id")).alias("_cur"),
            F.count_distinct("delivery_id").alias("_n"),
        )
        .select(
            "package_id",
            "file_name",
            F.col("_cur.delivery_id").alias("current_delivery_id"),
            F.col("_cur.sent_at").alias("current_sent_at"),
            (F.col("_n") - 1).cast("bigint").alias("n_superseded"),
        )
    )


def delivery_lateness(csv_lines: DataFrame) -> DataFrame:
    """Seconds between sending and receiving, per file name."""
    deliveries = csv_lines.select("file_name", "delivery_id", "sent_at", "received_at").distinct()
    micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
    seconds = F.floor(micros / 1_000_000).cast("bigint")
    return deliveries.groupBy("file_name").agg(
        F.count_distinct("delivery_id").alias("n_deliveries"),
        F.max(seconds).alias("max_lateness_s"),
        F.count_distinct(F.when(micros > LATE_AFTER_SECONDS * 1_000_000, F.col("delivery_id"))).alias("n_late"),
    )


def schema_drift_by_file(headers: DataFrame) -> DataFrame:
    """Each distinct header per file name, with its deliveries and first and last receipt."""
    return headers.where(F.col("header").isNotNull()).groupBy("file_name", "header").agg(
        F.count_distinct("delivery_id").alias("n_deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def unknown_files(csv_lines: DataFrame, manifest: Manifest) -> DataFrame:
    """Deliveries whose file name matches no manifest file exactly.

    guess is the resource whose file name matches ignoring case.  The list of
    manifest file names is a literal, so the filter reaches the scan.
    """
    files = sorted(manifest.by_file)
    by_lower = F.create_map(
        *[x for f in files for x in (F.lit(f.lower()), F.lit(manifest.by_file[f].name))]
    )
    return (
        csv_lines.where(~F.col("file_name").isin(files))
        .groupBy("delivery_id", "package_id", "file_name")
        .agg(F.count_distinct("line_no").alias("n_lines"))
        .select(
            "delivery_id",
            "package_id",
            "file_name",
            by_lower[F.lower(F.col("file_name"))].alias("guess"),
            "n_lines",
        )
    )


def package_completeness(headers: DataFrame, manifest: Manifest) -> DataFrame:
    """Manifest resources without an accepted delivery, per delivered package.

    Each package's delivered file names and accepted resources are gathered
    into sets (bounded by the manifest's size), and the manifest's resources
    are checked against them; no package is paired with the whole manifest by
    a join.
    """
    wanted = F.array(
        *[F.struct(F.lit(r.name).alias("resource"), F.lit(r.file_name).alias("file_name"))
          for r in manifest.resources.values()]
    )
    per_package = headers.groupBy("package_id").agg(
        F.collect_set("file_name").alias("files"),
        F.collect_set(F.when(F.col("accepted"), F.col("resource"))).alias("covered"),
    )
    missing = per_package.select(
        "package_id",
        F.explode(
            F.transform(
                F.filter(wanted, lambda r: ~F.array_contains(F.col("covered"), r["resource"])),
                lambda r: F.struct(
                    r["resource"].alias("resource"),
                    F.when(F.array_contains(F.col("files"), r["file_name"]), F.lit("bad_header"))
                    .otherwise(F.lit("no_file"))
                    .alias("reason"),
                ),
            )
        ).alias("m"),
    )
    return missing.select("package_id", F.col("m.resource").alias("resource"), F.col("m.reason").alias("reason"))


def suggest_names(headers: DataFrame, unknown_files: DataFrame, manifest: Manifest, max_edits: int = 2) -> DataFrame:
    """The declared name that was probably meant by each undeclared file or header name.

    ``unknown_files`` (delivery_id, file_name) are compared with the manifest's file names, and the
    names of a header with the fields that it lacks.  Distinct names are compared only once, each
    with the few names that the manifest declares for it.
    """
    every_file = F.array(*[F.lit(name) for name in sorted(manifest.by_file)])
    files = unknown_files.select("delivery_id", F.lit("file").alias("kind"), F.col("file_name").alias("name"), every_file.alias("declared"))
    fields = F.create_map(
        *[part for r in manifest.resources.values() for part in (F.lit(r.name), F.array(*[F.lit(name) for name in r.names]))]
    )[F.col("resource")]
    names = headers.where(F.col("resource").isNotNull()).select(
        "delivery_id",
        F.lit("field").alias("kind"),
        F.explode(F.array_except("header_names", fields)).alias("name"),
        F.array_sort(F.array_except(fields, F.col("header_names"))).alias("declared"),
    )
    undeclared = files.unionByName(names)

    def plain(name: Column) -> Column:
        return F.lower(trim_space(name))

    near = F.filter(
        F.transform("declared", lambda d: F.struct(F.levenshtein(plain(F.col("name")), plain(d), max_edits).alias("edits"), d.alias("suggestion"))),
        lambda found: found["edits"] >= 0,
    )
    nearest = undeclared.select("name", "declared").distinct().withColumn("best", F.array_min(near))
    return undeclared.join(nearest, ["name", "declared"]).select(
        "delivery_id", "kind", "name", "best.suggestion", F.col("best.edits").cast("bigint").alias("edits")
    )
