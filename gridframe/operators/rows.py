"""Row-level cleaning shared by the analyses: repeats, conflicts and key narrowing.

Typed tables hold exact repeated rows and, for some keys, a second row with
another measure.  Every helper here is one hash aggregation, so repeats are
collapsed by the map-side partial aggregate before anything is shuffled, and a
key that holds many rows never lands whole in one task.  Only capacity factors are
spread first: they are so many that a scanning task could not hold its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.keys import is_integral
from gridframe.sources.tables import spread


def n_values(value: Column) -> Column:
    """Distinct values of a column in a group, null counted as one value."""
    return F.count_distinct(value) + F.max(F.when(value.isNull(), 1).otherwise(0))


def unique_key_rows(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct rows whose key has exactly one distinct row.

    Equivalent to ``distinct()`` followed by dropping keys seen twice, written
    as one aggregation: a key keeps its row when all its values are null, or
    none is null and the smallest equals the largest.
    """
    v = F.col(value)
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(v).alias("_nv"),
            F.min(v).alias("_lo"),
            F.max(v).alias("_hi"),
        )
        .where((F.col("_nv") == 0) | ((F.col("_nv") == F.col("_n")) & (F.col("_lo") == F.col("_hi"))))
        .select(*keys, F.col("_lo").alias(value))
    )


def resolved_load(base_load: DataFrame) -> DataFrame:
    """One load per (package_id, region, hour): the greatest non-null Load.

    ``n_versions`` counts the distinct Load values of the key, null included.
    """
    load = F.col("Load")
    return base_load.groupBy("package_id", "region", "hour").agg(
        F.max(load).alias("Load"), n_values(load).alias("n_versions")
    )


def known_load(base_load: DataFrame) -> DataFrame:
    """Resolved hourly loads with the null ones dropped."""
    return resolved_load(base_load).where(F.col("Load").isNotNull()).select(
        "package_id", "region", "hour", "Load"
    )


def integral_vre(vre_factors: DataFrame) -> DataFrame:
    """Distinct capacity-factor rows with whole tech, step and hour (as bigint)
    and a known factor.

    This is the largest table, so its rows are spread before repeated ones are found.  All rows of a
    region's hour go to one task, which can then add them up without another shuffle.
    """
    whole = (
        vre_factors.where(
            is_integral(F.col("tech"))
            & is_integral(F.col("step"))
            & is_integral(F.col("hour"))
            & F.col("CapFactorVRE").isNotNull()
        )
        .select(
            "package_id",
            "region",
            F.col("tech").cast("bigint").alias("tech"),
            F.col("step").cast("bigint").alias("step"),
            F.col("hour").cast("bigint").alias("hour"),
            "CapFactorVRE",
        )
    )
    return spread(whole, "package_id", "region", "hour", n_rows=vre_factors.count()).distinct()


def integral_links(transfer_limits: DataFrame) -> DataFrame:
    """Transfer rows with whole region, region1 and season, cast to bigint."""
    return transfer_limits.where(
        is_integral(F.col("region")) & is_integral(F.col("region1")) & is_integral(F.col("season"))
    ).select(
        "package_id",
        F.col("region").cast("bigint").alias("region"),
        F.col("region1").cast("bigint").alias("region1"),
        F.col("season").cast("bigint").alias("season"),
        "year",
        "TranLimit",
    )


def normalize_keys(vre_factors: DataFrame) -> DataFrame:
    """Narrow tech, step and hour to bigint; flag rows with a fractional key.

    Every row is kept, repeats included.  When any of the three keys is
    fractional, ``key_ok`` is false and all three are null.
    """
    ok = is_integral(F.col("tech")) & is_integral(F.col("step")) & is_integral(F.col("hour"))

    def narrow(c: str) -> Column:
        return F.when(ok, F.col(c).cast("bigint")).alias(c)

    return vre_factors.select(
        "package_id",
        narrow("tech"),
        "region",
        narrow("step"),
        narrow("hour"),
        "CapFactorVRE",
        ok.alias("key_ok"),
    )
