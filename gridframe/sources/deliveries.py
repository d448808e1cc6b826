"""Delivered CSV files, stored one text line per row, read as checked cells.

``csv_lines`` holds every line of every delivered file: ``delivery_id``
(one file of one package), ``package_id``, ``file_name``, ``sent_at``,
``received_at``, ``line_no`` (1 is the header) and the raw ``line``.  A
delivery loaded twice repeats its rows; they count once.

The functions here turn those rows into

* one row per delivery with its header check (:func:`delivery_headers`), and
* the data lines of wanted deliveries with their cells and problems
  (:func:`checked_lines`).

Headers come from first lines alone, which the scan picks out.  Data lines are
scanned once: lines of other deliveries are dropped first, then repeated ones,
and what is left is checked.  The shuffle that finds repeated lines also
spreads them evenly, so neither a delivery with a large share of all lines nor
a well-compressed file keeps one task busy for long.  It has the more tasks the
more lines there are, which bounds what each of them holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.cells import (
    clean_line,
    cleaned_cells,
    split_cells,
    trim_space,
    trimmed_is_valid,
)
from gridframe.sources.manifest import Manifest, Resource
from gridframe.sources.tables import spread

RAGGED_ROW = "ragged_row"
TYPE_ERROR = "type_error"


# So many deliveries, of some dozen bytes each, may be sent to all executors.
BROADCAST_DELIVERIES = 250_000


def sent_if_few(deliveries: DataFrame) -> DataFrame:
    """Deliveries to join lines with: sent to all executors if they are few, else left to the planner."""
    few = deliveries.limit(BROADCAST_DELIVERIES + 1).count() <= BROADCAST_DELIVERIES
    return F.broadcast(deliveries) if few else deliveries


def header_problems(header: Column) -> Column:
    """Array of (column, problem) structs comparing a header with its declared names.

    * ``missing``: a declared name absent from the header;
    * ``extra``: a header name that is not declared;
    * ``wrong_case``: a header name equal to a declared one only ignoring case,
      reported once under the declared name and not as missing or extra;
    * ``misordered``: a declared name present at another position.
    """
    declared = F.col("field_names")

    def item(column: Column, problem: str) -> Column:
        return F.struct(column.alias("column"), F.lit(problem).alias("problem"))

    def case_match(names: Column, name: Column) -> Column:
        return F.exists(names, lambda n: (F.lower(n) == F.lower(name)) & (n != name))

    missing = F.transform(
        F.filter(declared, lambda d: ~F.array_contains(header, d) & ~case_match(header, d)),
        lambda d: item(d, "missing"),
    )
    wrong_case = F.transform(
        F.filter(declared, lambda d: ~F.array_contains(header, d) & case_match(header, d)),
        lambda d: item(d, "wrong_case"),
    )
    extra = F.transform(
        F.filter(
            header,
            lambda h: ~F.array_contains(declared, h)
            & ~F.exists(declared, lambda d: F.lower(d) == F.lower(h)),
        ),
        lambda h: item(h, "extra"),
    )
    misordered = F.transform(
        F.filter(
            F.sequence(F.lit(1), F.size(declared)),
            lambda p: (F.array_position(header, F.element_at(declared, p)) > 0)
            & (F.array_position(header, F.element_at(declared, p)) != p),
        ),
        lambda p: item(F.element_at(declared, p), "misordered"),
    )
    return F.concat(missing, wrong_case, extra, misordered)


def first_lines(csv_lines: DataFrame) -> DataFrame:
    """One row per delivery that has a line 1: what is known of the delivery, and that line."""
    return (
        csv_lines.where(F.col("line_no") == 1)
        .select("delivery_id", "package_id", "file_name", "sent_at", "received_at", "line")
        .distinct()
    )


def arrivals(csv_lines: DataFrame) -> DataFrame:
    """One row per delivery, also without a line 1, received with the latest of its lines."""
    times = [F.max(name).alias(name) for name in ("sent_at", "received_at")]
    deliveries = csv_lines.groupBy("delivery_id", "package_id", "file_name").agg(*times)
    return deliveries.join(first_lines(csv_lines).select("delivery_id", "line"), "delivery_id", "left")


def delivery_headers(deliveries: DataFrame, manifest: Manifest) -> DataFrame:
    """Deliveries (of :func:`first_lines` or :func:`arrivals`) with the check of their line 1.

    Columns: delivery_id, package_id, file_name, sent_at, received_at,
    resource (null when the file name matches no manifest file exactly),
    header (cleaned text), header_names, problems, accepted.  A delivery
    without a header line is rejected, with every declared name missing.
    """
    header = clean_line(F.col("line"), F.lit(1))
    names = F.coalesce(F.col("header_names"), F.array().cast("array<string>"))
    known = F.col("resource").isNotNull()
    return (
        deliveries.withColumn("header", header)
        .withColumn("header_names", split_cells(F.col("header")))
        .join(manifest.frame(deliveries.sparkSession), "file_name", "left")
        .select(
            "delivery_id",
            "package_id",
            "file_name",
            "sent_at",
            "received_at",
            "resource",
            "header",
            "header_names",
            F.when(known, header_problems(names)).alias("problems"),
            (known & F.coalesce(F.col("header_names") == F.col("field_names"), F.lit(False))).alias("accepted"),
        )
    )


def _cell_checks() -> Column:
    """Array of (column, value, ok) for each declared position of a line.

    Each cell is trimmed once, and the trimmed text is what the checks read.
    """
    return F.transform(
        F.transform("cells", trim_space),
        lambda trimmed, at: F.struct(
            F.get("field_names", at).alias("column"),
            F.get("cells", at).alias("value"),
            trimmed_is_valid(trimmed, F.get("field_types", at), F.get("field_integral", at)).alias("ok"),
        ),
    )


def data_lines(csv_lines: DataFrame, deliveries: DataFrame, manifest: Manifest) -> DataFrame:
    """Data lines (line_no > 1) of ``deliveries`` (delivery_id, resource) with their cells.

    Adds the cleaned ``text``, its unquoted ``cells`` and the resource's declared layout.  Lines of
    a delivery that was loaded twice come once.
    """
    wanted = sent_if_few(deliveries.select("delivery_id", "resource"))
    lines = csv_lines.where(F.col("line_no") > 1).select("delivery_id", "package_id", "line_no", "line")
    return (
        spread(lines.join(wanted, "delivery_id"), "delivery_id", "line_no", n_rows=csv_lines.count())
        .distinct()
        .withColumn("text", clean_line(F.col("line"), F.col("line_no")))
        .withColumn("cells", split_cells(F.col("text")))
        .join(manifest.frame(csv_lines.sparkSession).drop("file_name"), "resource")
    )


def checked_lines(csv_lines: DataFrame, deliveries: DataFrame, manifest: Manifest) -> DataFrame:
    """The data lines of ``deliveries`` (see :func:`data_lines`) with their problems.

    Adds: ragged (cell count differs from the field count), bad_cells
    (array of (column, value) that break their type; empty for ragged lines),
    n_bad_cells, bad (ragged or any bad cell), and clean_cells (the cells as
    typed readers see them, aligned with the declared fields).

    A line that matches its resource's clean-line pattern is known good in one
    match; only the others are checked cell by cell, which is what names the
    bad cells.
    """
    data = data_lines(csv_lines, deliveries, manifest)
    ragged = F.size(F.col("cells")) != F.size(F.col("field_names"))
    no_problem = F.array().cast("array<struct<column:string,value:string>>")
    known_good = manifest.clean_line_check(F.col("text"), F.col("resource"))
    bad_cells = F.when(ragged | known_good, no_problem).otherwise(
        F.transform(
            F.filter(_cell_checks(), lambda c: ~c["ok"]),
            lambda c: F.struct(c["column"].alias("column"), c["value"].alias("value")),
        )
    )
    clean = cleaned_cells(F.col("text"), F.col("cells"), F.col("field_types"))
    return (
        data.withColumn("ragged", ragged)
        .withColumn("bad_cells", bad_cells)
        .withColumn("n_bad_cells", F.size("bad_cells").cast("bigint"))
        .withColumn("bad", F.col("ragged") | (F.col("n_bad_cells") > 0))
        .withColumn("clean_cells", F.when(~F.col("ragged"), clean))
    )


def typed_columns(resource: Resource, cells: Column, narrow_keys: bool = False) -> list[Column]:
    """Declared columns of ``resource`` typed from an aligned array of cells.

    A cell that a short line lacks is null: Spark may type cells before it drops bad lines.
    """
    from gridframe.functions.cells import typed_cell

    out = []
    for i, field in enumerate(resource.fields):
        integral = narrow_keys and resource.integral(field)
        out.append(typed_cell(F.try_element_at(cells, F.lit(i + 1)), field.declared, integral).alias(field.name))
    return out
