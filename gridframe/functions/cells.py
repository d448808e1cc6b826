"""Column expressions that read one CSV line of a delivery and type its cells.

The dialect of a delivered file: comma separated, ``"`` quoting with a doubled
quote standing for one quote inside a quoted cell, no line breaks inside a
cell.  A line may end with one carriage return, and the first line of a file
may start with a byte-order mark; both are dropped.

Typing rules for a cell, by declared type:

* ``integer``: the cell with surrounding white space removed matches an
  optional sign and ASCII digits, and fits a signed 64-bit integer;
* ``number``: the trimmed cell is decimal or exponent text (``7``, ``7.``,
  ``.5``, ``1e3``) and the value is finite;
* ``string``: the cell is kept verbatim;
* an empty cell (after trimming, for the numeric types) is null and valid.

Everything is a built-in expression, so the work stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell with the comma before it: text without quotes or commas, and quoted stretches.  A quote
# that is never closed reaches to the end of the line.
CELL_AFTER_COMMA = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
NUMBER_TEXT = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
QUOTED_CELL = r'(?s)\A"(.*)"\z'
WHITE_SPACE = " \t\n\v\f\r"
MAX_DOUBLE = 1.7976931348623157e308
# Whole numbers in [-2^63, 2^63) narrow to a 64-bit key.
LONG_LOW = -9.223372036854775808e18
LONG_HIGH = 9.223372036854775808e18

INTEGER = "integer"
NUMBER = "number"
STRING = "string"
DECLARED_TYPES = (INTEGER, NUMBER, STRING)
SPARK_TYPES = {INTEGER: "bigint", NUMBER: "double", STRING: "string"}


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)
    return F.when(line_no == 1, F.regexp_replace(no_cr, r"\A\x{FEFF}", "")).otherwise(no_cr)


def unquote(cell: Column) -> Column:
    """Remove the quotes around a quoted cell and undouble the inner quotes."""
    inner = F.regexp_replace(F.regexp_extract(cell, QUOTED_CELL, 1), '""', '"')
    return F.when(cell.rlike(QUOTED_CELL), inner).otherwise(cell)


def split_cells(text: Column) -> Column:
    """Split a cleaned line into its unquoted cells (array<string>).

    Lines without a quote character, nearly all of them, take a plain split
    on the comma; only quoted lines need the quote-aware pattern.
    """
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(
        F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL_AFTER_COMMA), F.lit(1)), unquote)
    )


def trim_space(cell: Column) -> Column:
    """Remove surrounding white space, as numeric cells are read."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def integer_value(cell: Column) -> Column:
    """The 64-bit value of an integer cell; null when empty or invalid."""
    text = trim_space(cell)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def number_value(cell: Column) -> Column:
    """The double value of a number cell; null when empty, invalid or infinite."""
    text = trim_space(cell)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_TEXT) & (F.abs(value) <= F.lit(MAX_DOUBLE)), value)


def is_blank_numeric(cell: Column) -> Column:
    return trim_space(cell) == ""


def is_whole_long(value: Column) -> Column:
    """A double holding a whole number that fits a 64-bit integer."""
    return (value == F.floor(value)) & (value >= F.lit(LONG_LOW)) & (value < F.lit(LONG_HIGH))


def trimmed_is_valid(text: Column, declared: Column, integral: Column) -> Column:
    """True when an already trimmed numeric cell ``text`` fits its declared type.

    ``integral`` marks number-typed key columns, whose values must be whole
    and fit a 64-bit integer.
    """
    number = text.try_cast("double")
    return (
        F.when(declared == STRING, F.lit(True))
        .when(text == "", F.lit(True))
        .when(declared == INTEGER, text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull())
        .when(
            declared == NUMBER,
            text.rlike(NUMBER_TEXT)
            & (F.abs(number) <= F.lit(MAX_DOUBLE))
            & (~integral | is_whole_long(number)),
        )
        .otherwise(F.lit(False))
    )


def cell_is_valid(cell: Column, declared: Column, integral: Column) -> Column:
    """True when ``cell`` fits its declared type (see :func:`trimmed_is_valid`)."""
    return trimmed_is_valid(trim_space(cell), declared, integral)


def cleaned_text(cell: Column, declared: Column) -> Column:
    """The cell as a typed reader sees it: numeric cells trimmed, empty is null."""
    trimmed = trim_space(cell)
    return (
        F.when(declared == STRING, F.when(cell != "", cell))
        .otherwise(F.when(trimmed != "", trimmed))
    )


def cleaned_cells(text: Column, cells: Column, types: Column) -> Column:
    """The :func:`cleaned_text` of all ``cells`` of a line's ``text``; only lines with white space need trimming."""
    return F.when(
        text.rlike(r"\s"), F.transform(cells, lambda cell, at: cleaned_text(cell, F.get(types, at)))
    ).otherwise(F.transform(cells, lambda cell: F.nullif(cell, F.lit(""))))


def typed_cell(cell: Column, declared: str, integral: bool = False) -> Column:
    """Convert one cell of a known declared type to its Spark type.

    With ``integral`` a number-typed key is narrowed to bigint.
    """
    if declared == INTEGER:
        return integer_value(cell)
    if declared == NUMBER:
        value = number_value(cell)
        if integral:
            return F.when(is_whole_long(value), value.cast("bigint"))
        return value
    if declared == STRING:
        return F.when(cell != "", cell)
    raise ValueError(f"unknown declared type {declared!r}")
