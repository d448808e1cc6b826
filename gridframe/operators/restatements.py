"""Restated deliveries: the rows in force, what a restatement changed, and a
per-technology parameter sheet built from the rows in force.

A package's file can be delivered again later with revised values.  For each
(package, resource) the accepted delivery with the latest ``sent_at`` (ties to
the greater delivery_id) is in force; this rule does not depend on the order
deliveries arrive in, so applying them one at a time in any order converges to
the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.cells import INTEGER, NUMBER, integer_value, number_value, typed_cell
from gridframe.sources.manifest import Manifest

# Per-technology parameter resources gathered by tech_parameter_sheet, in column order.
TECH_PARAMETER_RESOURCES = (
    "batteryefficiency",
    "hourstobuy",
    "learningrate",
    "rampdowncost",
    "ramprate",
    "rampupcost",
    "regreservescost",
    "supplycurvelearning",
)


def current_deliveries(headers: DataFrame) -> DataFrame:
    """The accepted delivery in force per (package_id, resource)."""
    return (
        headers.where(F.col("accepted"))
        .groupBy("package_id", "resource")
        .agg(F.max(F.struct("sent_at", "delivery_id")).alias("_cur"))
        .select("package_id", "resource", "_cur.delivery_id", "_cur.sent_at")
    )


def good_rows(checked: DataFrame) -> DataFrame:
    """Good data lines as cleaned cell text.

    Columns: package_id, resource, delivery_id, line_no, cells (quotes removed,
    numeric cells trimmed, empty as null, in declared order).
    """
    cells = F.col("clean_cells").alias("cells")
    return checked.where(~F.col("bad")).select("package_id", "resource", "delivery_id", "line_no", cells)


def _key_count(manifest: Manifest) -> Column:
    """Number of key fields of the line's resource."""
    counts = F.create_map(
        *[x for r in manifest.resources.values() for x in (F.lit(r.name), F.lit(len(r.key_fields)))]
    )
    return counts[F.col("resource")]


def _typed_text(cell: Column, declared: Column) -> Column:
    """A canonical text of the typed value, to compare cells by value."""
    return (
        F.when(declared == INTEGER, integer_value(cell).cast("string"))
        .when(declared == NUMBER, number_value(cell).cast("string"))
        .otherwise(cell)
    )


def latest_two(headers: DataFrame) -> DataFrame:
    """The two latest accepted deliveries per (package_id, resource) that has two; ``newest`` marks the last."""
    key = ["package_id", "resource"]
    order = Window.partitionBy(*key).orderBy(F.col("sent_at").desc(), F.col("delivery_id").desc())
    ranked = headers.where("accepted").withColumn("rank", F.row_number().over(order)).where("rank <= 2")
    both = ranked.withColumn("both", F.max("rank").over(Window.partitionBy(*key)) == 2)
    return both.where("both").select(*key, "delivery_id", (F.col("rank") == 1).alias("newest"))


def restatement_diff(checked: DataFrame, pairs: DataFrame, manifest: Manifest) -> DataFrame:
    """Keys added, removed or changed by the delivery in force against the one before it.

    ``pairs`` are the deliveries to compare (see :func:`latest_two`) and ``checked`` their lines.
    Good lines are matched on the typed key fields; keys seen twice in either delivery are
    skipped.  old_value and new_value are the last field's cleaned text.
    """
    order = F.when(F.col("newest"), 1).otherwise(2).alias("_rn")
    good = checked.where(~F.col("bad")).join(pairs.select("delivery_id", order), "delivery_id")
    n_keys = _key_count(manifest)
    positions = F.sequence(F.lit(1), n_keys)
    rows = good.select(
        "package_id",
        "resource",
        "_rn",
        F.concat_ws(
            "\u0001",
            F.transform(
                positions,
                lambda p: F.coalesce(
                    _typed_text(F.element_at("cells", p), F.element_at("field_types", p)), F.lit("\u0000")
                ),
            ),
        ).alias("_key"),
        F.concat_ws(",", F.transform(positions, lambda p: F.coalesce(F.element_at("clean_cells", p), F.lit(""))))
        .alias("key_text"),
        F.element_at("clean_cells", -1).alias("_text"),
        _typed_text(F.element_at("cells", -1), F.element_at("field_types", -1)).alias("_value"),
    )
    single = rows.groupBy("package_id", "resource", "_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_rn") == 1, 1)).alias("_n_new"),
        F.count(F.when(F.col("_rn") == 2, 1)).alias("_n_old"),
        F.max(F.when(F.col("_rn") == 1, F.struct("key_text", "_text", "_value"))).alias("_new"),
        F.max(F.when(F.col("_rn") == 2, F.struct("key_text", "_text", "_value"))).alias("_old"),
    ).where((F.col("_n_new") <= 1) & (F.col("_n_old") <= 1))
    change = (
        F.when(F.col("_n_old") == 0, F.lit("added"))
        .when(F.col("_n_new") == 0, F.lit("removed"))
        .when(~F.col("_new._value").eqNullSafe(F.col("_old._value")), F.lit("changed"))
    )
    return (
        single.select(
            "package_id",
            "resource",
            F.coalesce(F.col("_new.key_text"), F.col("_old.key_text")).alias("key_text"),
            change.alias("change"),
            F.col("_old._text").alias("old_value"),
            F.col("_new._text").alias("new_value"),
        )
        .where(F.col("change").isNotNull())
    )


def tech_parameter_sheet(rows_in_force: DataFrame, manifest: Manifest) -> DataFrame:
    """One row per (package_id, tech) with every per-technology parameter side by side.

    Columns are named by each resource's measure field; a tech listed twice in
    a resource takes the greatest value.
    """
    resources = [manifest[r] for r in TECH_PARAMETER_RESOURCES if r in manifest.resources]
    # Spark may type cells before it drops bad lines, so any text must pass, and short lines too.
    tech, value = (F.try_element_at("cells", F.lit(at)) for at in (1, 2))
    long = rows_in_force.where(F.col("resource").isin([r.name for r in resources])).select(
        "package_id",
        F.coalesce(typed_cell(tech, INTEGER), typed_cell(tech, NUMBER, integral=True)).alias("tech"),
        "resource",
        typed_cell(value, NUMBER).alias("value"),
    ).where(F.col("tech").isNotNull())
    wide = long.groupBy("package_id", "tech").pivot("resource", [r.name for r in resources]).agg(F.max("value"))
    return wide.select(
        "package_id", "tech", *[F.col(r.name).cast("double").alias(r.measure.name) for r in resources]
    )
