"""The original command line's placeholder arithmetic, run over a table of pairs.

Pairs come from ``lineitem``: a = l_linenumber, b = l_suppkey mod 5.  The text
arguments are l_linenumber and, for lines flagged N, l_suppkey between two
spaces; other lines give their flag, which is no number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions import scalars as S
from gridframe.sources.tables import read_table


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    li = read_table(spark, root, "lineitem")
    return li.select(
        F.col("l_linenumber").cast("bigint").alias("a"),
        F.pmod(F.col("l_suppkey"), F.lit(5)).cast("bigint").alias("b"),
    )


def pair_sum(spark: SparkSession, root: str) -> DataFrame:
    """a + b for every pair, except 5 for (2, 2)."""
    p = _pairs(spark, root)
    return p.select("a", "b", S.pair_sum(F.col("a"), F.col("b")).alias("result"))


PAIR_SUM_SQL = """
SELECT CAST(l_linenumber AS BIGINT) AS a, CAST(l_suppkey % 5 AS BIGINT) AS b,
       CASE WHEN l_linenumber = 2 AND l_suppkey % 5 = 2 THEN 5 ELSE l_linenumber + l_suppkey % 5 END AS result
FROM lineitem
"""


def format_sum(spark: SparkSession, root: str) -> DataFrame:
    """The result line ``a + b = result`` for every pair."""
    p = _pairs(spark, root)
    return p.select("a", "b", S.format_sum(F.col("a"), F.col("b")).alias("line"))


FORMAT_SUM_SQL = """
SELECT CAST(l_linenumber AS BIGINT) AS a, CAST(l_suppkey % 5 AS BIGINT) AS b,
       CAST(l_linenumber AS VARCHAR) || ' + ' || CAST(l_suppkey % 5 AS VARCHAR) || ' = ' ||
       CAST(CASE WHEN l_linenumber = 2 AND l_suppkey % 5 = 2 THEN 5 ELSE l_linenumber + l_suppkey % 5 END AS VARCHAR)
       AS line
FROM lineitem
"""


def parse_int_args(spark: SparkSession, root: str) -> DataFrame:
    """Two text arguments parsed into integers, missing ones defaulting to 2."""
    li = read_table(spark, root, "lineitem")
    padded = F.concat(F.lit(" "), F.col("l_suppkey").cast("string"), F.lit(" "))
    beta = F.when(F.col("l_returnflag") == "N", padded).otherwise(F.col("l_returnflag"))
    args = li.select(F.col("l_linenumber").cast("string").alias("alpha"), beta.alias("beta"))
    a = S.parse_int_arg(F.col("alpha"))
    b = S.parse_int_arg(F.col("beta"))
    return args.select(
        "alpha",
        "beta",
        a.alias("a"),
        b.alias("b"),
        F.coalesce(S.parse_error(F.col("alpha"), a), S.parse_error(F.col("beta"), b)).alias("error"),
    )


PARSE_INT_ARGS_SQL = """
WITH t AS (SELECT CAST(l_linenumber AS VARCHAR) AS alpha,
                  CASE WHEN l_returnflag = 'N' THEN ' ' || l_suppkey || ' ' ELSE l_returnflag END AS beta FROM lineitem),
v AS (SELECT alpha, beta,
        CASE WHEN alpha IS NULL THEN 2 WHEN regexp_full_match(alpha, '\\s*[+-]?[0-9]+(_[0-9]+)*\\s*')
             THEN TRY_CAST(replace(trim(alpha), '_', '') AS BIGINT) END AS a,
        CASE WHEN beta IS NULL THEN 2 WHEN regexp_full_match(beta, '\\s*[+-]?[0-9]+(_[0-9]+)*\\s*')
             THEN TRY_CAST(replace(trim(beta), '_', '') AS BIGINT) END AS b
      FROM t)
SELECT alpha, beta, a, b, CASE WHEN a IS NULL OR b IS NULL THEN 'invalid int value' END AS error FROM v
"""
