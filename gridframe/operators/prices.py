"""Electricity-price analyses over the hourly base and test-solve prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.operators.rows import known_load, unique_key_rows

PRICE_KEYS = ["package_id", "region", "year", "hour"]

# Quantiles reported by approx_price_quantiles, and the sketch accuracy:
# percentile_approx keeps the rank error under 1/accuracy of the group size.
PRICE_QUANTILES = (0.25, 0.5, 0.75, 0.99)
QUANTILE_ACCURACY = 10_000


def _hod(hour):
    return F.pmod(hour - 1, F.lit(24)).cast("bigint")


def known_prices(elec_prices: DataFrame) -> DataFrame:
    """Distinct price rows with a non-null price."""
    return elec_prices.where(F.col("price_wt").isNotNull()).distinct()


def load_weighted_price(elec_prices: DataFrame, base_load: DataFrame) -> DataFrame:
    """Load-weighted and plain mean price per (package_id, region, year)."""
    prices = unique_key_rows(elec_prices, PRICE_KEYS, "price_wt").where(F.col("price_wt").isNotNull())
    pairs = prices.join(known_load(base_load), ["package_id", "region", "hour"])
    load_sum = F.sum("Load")
    return pairs.groupBy("package_id", "region", "year").agg(
        F.when(load_sum != 0, F.sum(F.col("price_wt") * F.col("Load")) / load_sum).alias("avg_price"),
        F.avg("price_wt").alias("simple_avg"),
        F.count(F.lit(1)).alias("n_hours"),
    )


def negative_price_hours(elec_prices: DataFrame) -> DataFrame:
    """Hours with a negative price per (package_id, region, year), and the lowest price."""
    return (
        elec_prices.where(F.col("price_wt") < 0)
        .groupBy("package_id", "region", "year")
        .agg(F.count_distinct("hour").alias("n_hours"), F.min("price_wt").alias("min_price"))
    )


def approx_price_quantiles(elec_prices: DataFrame) -> DataFrame:
    """Approximate quartiles and 99th percentile of price per (region, year).

    One pass with a mergeable quantile sketch per group; the rank error is at
    most 1/QUANTILE_ACCURACY of the group's rows.
    """
    q = F.percentile_approx("price_wt", list(PRICE_QUANTILES), QUANTILE_ACCURACY)
    return (
        known_prices(elec_prices)
        .groupBy("region", "year")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select(
            "region",
            "year",
            "n_rows",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
        )
    )


def daily_price_spread(elec_prices: DataFrame) -> DataFrame:
    """Daily high, low and spread per (package_id, region, year, day)."""
    day = (F.floor((F.col("hour") - 1) / 24) + 1).cast("bigint")
    return (
        known_prices(elec_prices)
        .groupBy("package_id", "region", "year", day.alias("day"))
        .agg(
            F.max("price_wt").alias("max_price"),
            F.min("price_wt").alias("min_price"),
            F.count_distinct("hour").alias("n_hours"),
        )
        .select(
            "package_id",
            "region",
            "year",
            "day",
            "max_price",
            "min_price",
            (F.col("max_price") - F.col("min_price")).alias("spread"),
            "n_hours",
        )
    )


def price_rollup_cube(elec_prices: DataFrame) -> DataFrame:
    """Mean price over every grouping of (region, year, hour of day), with totals."""
    return (
        known_prices(elec_prices)
        .select("region", "year", _hod(F.col("hour")).alias("hod"), "price_wt")
        .cube("region", "year", "hod")
        .agg(F.avg("price_wt").alias("avg_price"), F.count(F.lit(1)).alias("n_rows"))
    )


def dual_price_deviation(elec_prices: DataFrame, dual_prices: DataFrame) -> DataFrame:
    """Test-solve price minus base price, hour by hour, per (package_id, region, year).

    Both sides keep only keys with one distinct row.  n_only_base counts hours
    with a base price and no test-price row.
    """
    base = unique_key_rows(elec_prices, PRICE_KEYS, "price_wt")
    test = unique_key_rows(dual_prices, PRICE_KEYS, "Dual").withColumn("_test_row", F.lit(True))
    joined = base.join(test, PRICE_KEYS, "left")
    paired = F.col("price_wt").isNotNull() & F.col("Dual").isNotNull()
    diff = F.when(paired, F.col("Dual") - F.col("price_wt"))
    only_base = F.col("price_wt").isNotNull() & F.col("_test_row").isNull()
    return (
        joined.groupBy("package_id", "region", "year")
        .agg(
            F.count(diff).alias("n_hours"),
            F.avg(diff).alias("mean_diff"),
            F.max(F.abs(diff)).alias("max_abs_diff"),
            F.count(F.when(only_base, 1)).alias("n_only_base"),
        )
        .where(F.col("n_hours") > 0)
    )


def coverage_gaps(elec_prices: DataFrame, base_load: DataFrame) -> DataFrame:
    """Hours missing from each (package_id, region, year) price series.

    Expected hours of a package are the distinct hours of its load.  The
    expected grid is built per package with an equi-join on package_id, whose
    size is bounded by the regions, years and hours of one package, and the
    present hours are removed with an anti-join.
    """
    expected_hours = base_load.select("package_id", "hour").distinct()
    series = elec_prices.select("package_id", "region", "year").distinct()
    present = elec_prices.select(*PRICE_KEYS).distinct()
    return series.join(expected_hours, "package_id").join(present, PRICE_KEYS, "left_anti").select(
        *PRICE_KEYS
    )
