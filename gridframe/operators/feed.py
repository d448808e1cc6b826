"""The hourly feed of a model run: series without gaps for every hour of a package."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_series(wanted: DataFrame, series: DataFrame, keys: list[str], value: str, time: str = "hour") -> DataFrame:
    """``wanted`` (keys, time) with ``value`` from ``series``, and ``<value>_filled``.

    A missing value lies on the straight line between the nearest times that have one; before the
    first and after the last of these it is theirs.  A series without any value stays null.  A
    window holds one series, so at most the hours of a year or the years of a model.
    """
    known = series.groupBy(*keys, time).agg(F.max(value).alias("v")).where("v IS NOT NULL")
    points = wanted.withColumn("wanted", F.lit(True)).join(known, [*keys, time], "full")
    point = F.when(F.col("v").isNotNull(), F.struct(F.col(time).cast("double").alias("t"), "v"))
    # Two running windows: a frame that looks ahead would read the rest of the series for every row.
    rising = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    falling = Window.partitionBy(*keys).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, 0)
    near = points.withColumn("a", F.last(point, True).over(rising)).withColumn("b", F.last(point, True).over(falling))
    share = (F.col(time).cast("double") - F.col("a.t")) / F.nullif(F.col("b.t") - F.col("a.t"), F.lit(0.0))
    line = F.col("a.v") + (F.col("b.v") - F.col("a.v")) * share
    return near.where("wanted").select(
        *keys, time, F.coalesce("v", line, "a.v", "b.v").alias(value), F.col("v").isNull().alias(f"{value}_filled")
    )


def hourly_model_inputs(base_load: DataFrame, elec_prices: DataFrame, load_scalars: DataFrame) -> DataFrame:
    """Projected load and price per (package_id, region, year) of the prices and hour of the loads.

    A repeated key takes its greatest known value.  Load is the base load times the year's scalar,
    and null without one.
    """
    region = ["package_id", "region"]
    years = elec_prices.select(*region, "year").distinct()
    hours = base_load.select("package_id", "hour").distinct()
    load = fill_series(years.select(*region).distinct().join(hours, "package_id"), base_load, region, "Load")
    price = fill_series(years.join(hours, "package_id"), elec_prices, [*region, "year"], "price_wt")
    scalar = load_scalars.groupBy("package_id", "year").agg(F.max("scalar").alias("scalar"))
    return price.join(load, [*region, "hour"]).join(scalar, ["package_id", "year"], "left").select(
        *region,
        "year",
        "hour",
        (F.col("Load") * F.col("scalar")).alias("load"),
        F.col("Load_filled").alias("load_filled"),
        F.col("price_wt").alias("price"),
        F.col("price_wt_filled").alias("price_filled"),
    )
