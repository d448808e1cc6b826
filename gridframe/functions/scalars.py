"""The arithmetic placeholder of the original command line, as column expressions.

``pair_sum(a, b)`` is ``a + b`` except that the pair (2, 2) gives 5 (other pairs
summing to 4 give 4).  ``parse_int_arg`` reads a command-line integer the way
Python's ``int()`` does for ASCII text: optional surrounding white space,
optional sign, digits with single underscores between them.  ``format_sum``
renders the result line ``"<a> + <b> = <result>"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value used by the command line when an argument is absent.
DEFAULT_ARGUMENT = 2
INVALID_INT = "invalid int value"
_INT_ARGUMENT = r"\A\s*[+-]?[0-9]+(_[0-9]+)*\s*\z"


def pair_sum(a: Column, b: Column) -> Column:
    """``a + b``, except 5 for the pair (2, 2); null when either is null."""
    return F.when((a == 2) & (b == 2), F.lit(5).cast("bigint")).otherwise(
        a.cast("bigint") + b.cast("bigint")
    )


def parse_int_arg(text: Column, default: int = DEFAULT_ARGUMENT) -> Column:
    """Integer value of an argument; ``default`` when absent, null when invalid."""
    digits = F.regexp_replace(F.regexp_replace(text, r"\A\s+|\s+\z", ""), "_", "")
    return (
        F.when(text.isNull(), F.lit(default).cast("bigint"))
        .when(text.rlike(_INT_ARGUMENT), digits.try_cast("bigint"))
    )


def parse_error(text: Column, value: Column) -> Column:
    """``invalid int value`` when a present argument did not parse."""
    return F.when(text.isNotNull() & value.isNull(), F.lit(INVALID_INT))


def format_sum(a: Column, b: Column) -> Column:
    """``"a + b = result"`` with plain decimal numbers; null when a or b is null."""
    return F.concat(
        a.cast("string"), F.lit(" + "), b.cast("string"), F.lit(" = "), pair_sum(a, b).cast("string")
    )
