"""Key helpers: integrality of double-typed keys and printable key text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Doubles with a magnitude below this print as a whole number plus ".0".
_PLAIN_LIMIT = 1e15


def is_integral(col: Column) -> Column:
    """True when a double key holds a whole number (null stays null)."""
    return col == F.floor(col)


def narrow_key(col: Column) -> Column:
    """A double key as bigint when whole, else null."""
    return F.when(is_integral(col), col.cast("bigint"))


def value_text(col: Column, data_type: DataType) -> Column:
    """Text of a key value: integers in decimal, doubles in shortest round-trip
    form with ``.0`` when whole (``7.0``, ``2.5``)."""
    if isinstance(data_type, (DoubleType, FloatType)):
        whole = (col == F.floor(col)) & (F.abs(col) < F.lit(_PLAIN_LIMIT))
        return F.when(whole, F.concat(col.cast("bigint").cast("string"), F.lit(".0"))).otherwise(
            col.cast("string")
        )
    return col.cast("string")


def key_text(df_schema, columns: list[str]) -> Column:
    """Key values in column order, as text joined by commas."""
    types = {f.name: f.dataType for f in df_schema.fields}
    return F.concat_ws(",", *[F.coalesce(value_text(F.col(c), types[c]), F.lit("")) for c in columns])
