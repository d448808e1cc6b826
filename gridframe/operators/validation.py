"""Validation of delivered CSV files: headers, cells, reports and quarantine.

Inputs are the outputs of :mod:`gridframe.sources.deliveries`: the
per-delivery header table and the checked data lines.  Line-level work is
per-row; per-delivery and per-file numbers come from aggregations whose
partial (map-side) step runs before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.cells import INTEGER, NUMBER, STRING, integer_value, number_value, trim_space
from gridframe.sources.deliveries import RAGGED_ROW, TYPE_ERROR, typed_columns
from gridframe.sources.manifest import Resource

REPORT_COLUMNS = [
    "delivery_id",
    "package_id",
    "file_name",
    "resource",
    "n_rows",
    "n_bad_rows",
    "n_bad_cells",
    "valid",
]


def check_header(headers: DataFrame) -> DataFrame:
    """One row per (delivery_id, column, problem) of a header that differs from
    its declared field list; deliveries of unknown files are skipped."""
    return (
        headers.where(F.col("resource").isNotNull())
        .select("delivery_id", "file_name", F.explode("problems").alias("p"))
        .select("delivery_id", "file_name", F.col("p.column").alias("column"), F.col("p.problem").alias("problem"))
        .distinct()
    )


def check_cells(accepted: DataFrame) -> DataFrame:
    """One row per bad cell, and one per line with the wrong number of cells.

    A single pass: each bad line yields an array of problems that is exploded.
    """
    problem = "struct<column:string,value:string,problem:string>"
    problems = F.when(
        F.col("ragged"),
        F.array(
            F.struct(
                F.lit(None).cast("string").alias("column"),
                F.lit(None).cast("string").alias("value"),
                F.lit(RAGGED_ROW).alias("problem"),
            )
        ),
    ).otherwise(
        F.transform(
            "bad_cells",
            lambda c: F.struct(c["column"].alias("column"), c["value"].alias("value"), F.lit(TYPE_ERROR).alias("problem")),
        )
    ).cast(f"array<{problem}>")
    return (
        accepted.where(F.col("bad"))
        .select("delivery_id", "line_no", F.explode(problems).alias("p"))
        .select("delivery_id", "line_no", "p.column", "p.value", "p.problem")
    )


def delivery_report(headers: DataFrame, accepted: DataFrame) -> DataFrame:
    """The outcome of each delivery: line counts, bad rows and cells, validity.

    ``accepted`` holds the checked lines of the accepted deliveries.

    Counts are null for a rejected delivery (unknown file or bad header).
    """
    stats = accepted.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("bad"), 1)).alias("_bad_rows"),
        F.sum(F.when(~F.col("ragged"), F.col("n_bad_cells")).otherwise(0)).alias("_bad_cells"),
    )
    passed = F.col("accepted")

    def count(c: str):
        return F.when(passed, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))

    return headers.join(stats, "delivery_id", "left").select(
        "delivery_id",
        "package_id",
        "file_name",
        "resource",
        count("_rows").alias("n_rows"),
        count("_bad_rows").alias("n_bad_rows"),
        count("_bad_cells").alias("n_bad_cells"),
        (passed & (F.coalesce(F.col("_bad_rows"), F.lit(0)) == 0)).alias("valid"),
    )


def validation_report(report: DataFrame) -> DataFrame:
    """Per delivered file name: deliveries, rejections and bad lines of accepted ones."""
    rejected = F.col("n_rows").isNull()
    return (
        report.groupBy("file_name")
        .agg(
            F.max("resource").alias("resource"),
            F.count_distinct("delivery_id").alias("n_deliveries"),
            F.count(F.when(rejected, 1)).alias("n_rejected"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("n_bad_rows"), F.lit(0)).cast("bigint").alias("n_bad_rows"),
            F.coalesce(F.sum("n_bad_cells"), F.lit(0)).cast("bigint").alias("n_bad_cells"),
        )
        .withColumn("valid", (F.col("n_rejected") == 0) & (F.col("n_bad_rows") == 0))
    )


def quarantine(accepted: DataFrame) -> DataFrame:
    """Rejected data lines of accepted deliveries with their first problem."""
    return accepted.where(F.col("bad")).select(
        "delivery_id",
        "package_id",
        "resource",
        "line_no",
        "line",
        F.when(F.col("ragged"), F.lit(RAGGED_ROW)).otherwise(F.lit(TYPE_ERROR)).alias("problem"),
        F.col("n_bad_cells"),
    )


def read_resource(accepted: DataFrame, resource: Resource, narrow_keys: bool = False) -> DataFrame:
    """Good lines of accepted deliveries of one resource as typed rows.

    Columns: delivery_id, package_id, line_no and the declared fields in
    declared order and types.  With ``narrow_keys`` number-typed keys become
    bigint.  A delivery whose header is misordered, miscased, short or long is
    rejected as a whole, never bound by position.
    """
    lines = accepted.where((F.col("resource") == resource.name) & ~F.col("bad"))
    typed = typed_columns(resource, F.col("cells"), narrow_keys)
    return lines.select("delivery_id", "package_id", "line_no", *typed)


def describe_table(data: DataFrame, known: DataFrame) -> DataFrame:
    """Narrowest declared type of each column of the ``known`` deliveries, of which ``data`` are the lines.

    Header names come from the delivery's own first line.  Lines whose cell
    count differs from the header's are ignored.  A column is integer when
    every non-empty cell is an integer, else number when every one is a
    number, else string (also when it has no non-empty cell).  n_null counts
    empty cells; cells of white space alone are empty in numeric columns only,
    as strings are kept verbatim.
    """
    width = F.size("header_names").alias("_width")
    fitting = data.join(known.select("delivery_id", width), "delivery_id").where(F.size("cells") == F.col("_width"))
    cells = fitting.select("delivery_id", F.posexplode("cells").alias("pos", "cell"))
    empty = trim_space(F.col("cell")) == ""
    stats = cells.groupBy("delivery_id", "pos").agg(
        F.count(F.when(empty, 1)).alias("_blank"),
        F.count(F.when(F.col("cell") == "", 1)).alias("_empty"),
        F.count(F.when(~empty, 1)).alias("_filled"),
        F.bool_and(empty | integer_value(F.col("cell")).isNotNull()).alias("_int"),
        F.bool_and(empty | number_value(F.col("cell")).isNotNull()).alias("_num"),
    )
    columns = known.select("delivery_id", F.posexplode("header_names").alias("pos", "column"))
    kind = (
        F.when(F.coalesce(F.col("_filled"), F.lit(0)) == 0, F.lit("string"))
        .when(F.col("_int"), F.lit("integer"))
        .when(F.col("_num"), F.lit("number"))
        .otherwise(F.lit("string"))
    )
    return columns.join(stats, ["delivery_id", "pos"], "left").select(
        "delivery_id",
        (F.col("pos") + 1).cast("bigint").alias("position"),
        "column",
        kind.alias("type"),
        F.coalesce(F.when(kind == "string", F.col("_empty")).otherwise(F.col("_blank")), F.lit(0)).alias("n_null"),
    )


def typed_cells(accepted: DataFrame) -> DataFrame:
    """One row per cell of the good lines, its value in the column of its declared type."""
    cells = accepted.where(~F.col("bad")).select(
        "resource", "delivery_id", "package_id", "line_no", "field_names", "field_types", F.posexplode("cells").alias("at", "cell")
    )
    declared, cell = F.element_at("field_types", F.col("at") + 1), F.col("cell")
    return cells.select(
        "resource",
        "delivery_id",
        "package_id",
        "line_no",
        (F.col("at") + 1).cast("bigint").alias("position"),
        F.element_at("field_names", F.col("at") + 1).alias("field"),
        F.when(declared == INTEGER, integer_value(cell)).alias("integer_value"),
        F.when(declared == NUMBER, number_value(cell)).alias("number_value"),
        F.when((declared == STRING) & (cell != ""), cell).alias("string_value"),
    )
