"""Analyses of hourly demand.

Hourly loads are first settled to one value per (package, region, hour) by
:func:`gridframe.operators.rows.resolved_load`; windows then run per
(package, region), whose size is bounded by the hours of a year no matter how
many packages the store holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.operators.rows import known_load


def load_projection(base_load: DataFrame, load_scalars: DataFrame, reserve_margins: DataFrame) -> DataFrame:
    """Energy, peak and required capacity per (package_id, region, year).

    Each base-load row pairs with every growth scalar of its package and the
    reserve margin of its region.  energy = sum(Load * scalar), peak =
    max(Load * scalar), required = peak * (1 + ReserveMargin).

    The hourly rows are reduced to per-region sums and extremes before they
    meet the scalars, so the join handles one row per region instead of one
    per hour and year: sum(Load * s) = s * sum(Load), and the largest product
    is s * max(Load) for s >= 0 or s * min(Load) for s < 0.
    """
    per_region = (
        base_load.distinct()
        .groupBy("package_id", "region")
        .agg(
            F.sum("Load").alias("sum_load"),
            F.max("Load").alias("max_load"),
            F.min("Load").alias("min_load"),
        )
    )
    scalars = load_scalars.distinct()
    margins = reserve_margins.distinct()
    s = F.col("scalar")
    peak = F.when(s >= 0, F.col("max_load") * s).otherwise(F.col("min_load") * s)
    return (
        per_region.join(scalars, "package_id")
        .join(margins, ["package_id", "region"], "left")
        .select(
            "package_id",
            "region",
            "year",
            (F.col("sum_load") * s).alias("energy_part"),
            peak.alias("peak_part"),
            (peak * (1 + F.col("ReserveMargin"))).alias("required_part"),
        )
        .groupBy("package_id", "region", "year")
        .agg(
            F.sum("energy_part").alias("energy"),
            F.max("peak_part").alias("peak"),
            F.max("required_part").alias("required"),
        )
    )


def _by_load_desc():
    return Window.partitionBy("package_id", "region").orderBy(F.col("Load").desc(), F.col("hour").asc())


def peak_hours_topk(base_load: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-load hours per (package_id, region), ties to the earlier hour.

    The filter on ``row_number`` lets Spark keep only the top rows of each
    group before the shuffle (a window group limit).
    """
    ranked = known_load(base_load).withColumn("rank", F.row_number().over(_by_load_desc()).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("package_id", "region", "rank", "hour", "Load")


def load_duration_curve(base_load: DataFrame) -> DataFrame:
    """Hourly loads ranked from highest with exceedance fraction and share of peak."""
    load = known_load(base_load)
    group = Window.partitionBy("package_id", "region")
    return (
        load.withColumn("rank", F.row_number().over(_by_load_desc()).cast("bigint"))
        .withColumn("_n", F.count(F.lit(1)).over(group))
        .withColumn("_peak", F.max("Load").over(group))
        .select(
            "package_id",
            "region",
            "hour",
            "Load",
            "rank",
            (F.col("rank") / F.col("_n")).alias("exceedance"),
            F.when(F.col("_peak") != 0, F.col("Load") / F.col("_peak")).alias("share_of_peak"),
        )
    )


def load_ramps(base_load: DataFrame) -> DataFrame:
    """Largest hour-to-hour rise and fall per (package_id, region).

    A ramp is Load(h) - Load(h-1) when both hours are present.  The previous
    hour is found with an equi-join on hour - 1, so no group is sorted.
    """
    load = known_load(base_load)
    prev = load.select(
        "package_id", "region", (F.col("hour") + 1).alias("hour"), F.col("Load").alias("prev_load")
    )
    ramps = load.join(prev, ["package_id", "region", "hour"]).select(
        "package_id", "region", (F.col("Load") - F.col("prev_load")).alias("ramp")
    )
    return ramps.groupBy("package_id", "region").agg(
        F.max("ramp").alias("max_up"),
        F.min("ramp").alias("max_down"),
        F.count(F.lit(1)).alias("n_ramps"),
    )


def hourly_profile_average(base_load: DataFrame) -> DataFrame:
    """Mean load per hour of the day (hod = (hour - 1) mod 24)."""
    hod = F.pmod(F.col("hour") - 1, F.lit(24)).cast("bigint")
    return (
        known_load(base_load)
        .groupBy("package_id", "region", hod.alias("hod"))
        .agg(F.avg("Load").alias("avg_load"), F.count(F.lit(1)).alias("n_days"))
    )


def system_peak_coincidence(base_load: DataFrame) -> DataFrame:
    """Each package's system peak hour and every region's load and share at it.

    System load of an hour sums the regions; the peak hour is the one with the
    greatest system load, ties to the smallest hour.
    """
    load = known_load(base_load)
    system = load.groupBy("package_id", "hour").agg(F.sum("Load").alias("system_load"))
    peak = system.groupBy("package_id").agg(
        F.max(F.struct(F.col("system_load"), (-F.col("hour")).alias("neg_hour"))).alias("_best")
    ).select(
        "package_id",
        (-F.col("_best.neg_hour")).alias("peak_hour"),
        F.col("_best.system_load").alias("system_load"),
    )
    return load.join(peak.withColumnRenamed("peak_hour", "hour"), ["package_id", "hour"]).select(
        "package_id",
        "region",
        F.col("hour").alias("peak_hour"),
        "Load",
        "system_load",
        F.try_divide("Load", "system_load").alias("share"),
    )


def scalar_growth(load_scalars: DataFrame) -> DataFrame:
    """Year-over-year growth of the load scalar per package.

    Years with several distinct non-null scalars are left out; growth is
    scalar / previous present year's scalar - 1, null for the first year or a
    zero previous scalar.
    """
    s = F.col("scalar")
    years = (
        load_scalars.where(s.isNotNull())
        .groupBy("package_id", "year")
        .agg(F.min(s).alias("lo"), F.max(s).alias("scalar"))
        .where(F.col("lo") == F.col("scalar"))
        .drop("lo")
    )
    prev = F.lag("scalar").over(Window.partitionBy("package_id").orderBy("year"))
    return years.select(
        "package_id",
        "year",
        "scalar",
        F.when(prev != 0, s / prev - 1).alias("growth"),
    )
