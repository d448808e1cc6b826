"""Supply-side analyses: technology sets, merit order and renewable output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.operators.rows import integral_vre, known_load, unique_key_rows

SUBSET_PREFIX = "T_"


def tech_subset_membership(tech_subsets: DataFrame) -> DataFrame:
    """One row per (tech, subset) the technology belongs to.

    A cell of column ``T_x`` with at least one non-space character marks
    membership of set ``x`` (lower-cased, prefix removed), whatever its case.
    """
    set_columns = [c for c in tech_subsets.columns if c.startswith(SUBSET_PREFIX)]
    long = tech_subsets.unpivot("tech", set_columns, "set_column", "mark")
    return long.where(F.length(F.regexp_replace(F.col("mark"), " ", "")) > 0).select(
        "tech",
        F.lower(F.regexp_replace("set_column", f"^{SUBSET_PREFIX}", "")).alias("subset"),
    ).distinct()


def capacity_by_subset(supply_curve: DataFrame, tech_subsets: DataFrame) -> DataFrame:
    """Supply capacity per (package_id, subset, region, year); sets overlap."""
    members = tech_subset_membership(tech_subsets)
    return (
        supply_curve.distinct()
        .join(members, "tech")
        .groupBy("package_id", "subset", "region", "year")
        .agg(
            F.sum("SupplyCurve").alias("capacity"),
            F.count_distinct("tech").alias("n_techs"),
        )
    )


def priced_steps(supply_curve: DataFrame, supply_price: DataFrame) -> DataFrame:
    """Supply steps with one capacity and one price per season.

    Keys with several distinct rows in either table are left out, as are
    steps with a null price or capacity.
    """
    curve = unique_key_rows(
        supply_curve, ["package_id", "region", "tech", "step", "year"], "SupplyCurve"
    ).where(F.col("SupplyCurve").isNotNull())
    price = unique_key_rows(
        supply_price, ["package_id", "region", "season", "tech", "step", "year"], "SupplyPrice"
    ).where(F.col("SupplyPrice").isNotNull())
    return price.join(curve, ["package_id", "region", "tech", "step", "year"])


def merit_order(supply_curve: DataFrame, supply_price: DataFrame) -> DataFrame:
    """Steps stacked by price within (package_id, region, year, season).

    rank counts from 1 by SupplyPrice, tech, step; cumulative_mw sums
    SupplyCurve over this and all cheaper steps.  A stack holds at most the
    steps of one region, so each window partition stays small.
    """
    order = Window.partitionBy("package_id", "region", "year", "season").orderBy(
        "SupplyPrice", "tech", "step"
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return priced_steps(supply_curve, supply_price).select(
        "package_id",
        "region",
        "year",
        "season",
        "tech",
        "step",
        "SupplyPrice",
        "SupplyCurve",
        F.row_number().over(order).cast("bigint").alias("rank"),
        F.sum("SupplyCurve").over(running).alias("cumulative_mw"),
    )


def supply_price_by_subset(
    supply_curve: DataFrame, supply_price: DataFrame, tech_subsets: DataFrame
) -> DataFrame:
    """Capacity-weighted supply price per (package_id, subset, region, season, year)."""
    steps = priced_steps(supply_curve, supply_price).join(tech_subset_membership(tech_subsets), "tech")
    weighted = F.sum(F.col("SupplyPrice") * F.col("SupplyCurve"))
    capacity = F.sum("SupplyCurve")
    return steps.groupBy("package_id", "subset", "region", "season", "year").agg(
        F.when(capacity != 0, weighted / capacity).alias("avg_price"),
        capacity.alias("capacity"),
    )


def _known_curve(supply_curve: DataFrame) -> DataFrame:
    return supply_curve.where(F.col("SupplyCurve").isNotNull()).distinct()


def vre_potential(vre_factors: DataFrame, supply_curve: DataFrame) -> DataFrame:
    """Expected renewable output per (package_id, region, tech, year).

    energy_mwh = sum of SupplyCurve * CapFactorVRE over capacity-factor hours
    joined to supply steps on (package_id, region, tech, step); n_hours counts
    the distinct hours joined.

    The capacity-factor table is the largest input.  Rather than pairing every
    hourly row with every year, it is reduced first: per step, the sum of its
    hourly factors (energy is SupplyCurve times that sum), and per hour, the
    set of steps that have it, grouped into step-set patterns with their hour
    counts.  Only these small tables meet the supply curve.
    """
    cf = integral_vre(vre_factors)
    curve = _known_curve(supply_curve)
    keys = ["package_id", "region", "tech"]

    per_step = cf.groupBy(*keys, "step").agg(F.sum("CapFactorVRE").alias("cf_sum"))
    energy = (
        per_step.join(curve, [*keys, "step"])
        .groupBy(*keys, "year")
        .agg(F.sum(F.col("SupplyCurve") * F.col("cf_sum")).alias("energy_mwh"))
    )

    patterns = (
        cf.groupBy(*keys, "hour")
        .agg(F.array_sort(F.collect_set("step")).alias("steps"))
        .groupBy(*keys, "steps")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    year_steps = curve.groupBy(*keys, "year").agg(F.collect_set("step").alias("year_steps"))
    hours = (
        patterns.join(year_steps, keys)
        .where(F.arrays_overlap("steps", "year_steps"))
        .groupBy(*keys, "year")
        .agg(F.sum("n").alias("n_hours"))
    )
    return energy.join(hours, [*keys, "year"]).select(*keys, "year", "energy_mwh", "n_hours")


def net_load(base_load: DataFrame, vre_factors: DataFrame, supply_curve: DataFrame) -> DataFrame:
    """Hourly load minus expected renewable output per (package_id, region, year, hour).

    Every hour with a known load is repeated for each year found in the
    package's supply curve; vre_mw is 0 when no renewable output is joined.
    """
    cf = integral_vre(vre_factors)
    curve = _known_curve(supply_curve)
    vre = (
        cf.join(curve, ["package_id", "region", "tech", "step"])
        .groupBy("package_id", "region", "year", "hour")
        .agg(F.sum(F.col("SupplyCurve") * F.col("CapFactorVRE")).alias("vre_mw"))
    )
    years = supply_curve.select("package_id", "year").distinct()
    load = known_load(base_load)
    return (
        load.join(years, "package_id")
        .join(vre, ["package_id", "region", "year", "hour"], "left")
        .select(
            "package_id",
            "region",
            "year",
            "hour",
            "Load",
            F.coalesce(F.col("vre_mw"), F.lit(0.0)).alias("vre_mw"),
            (F.col("Load") - F.coalesce(F.col("vre_mw"), F.lit(0.0))).alias("net_mw"),
        )
    )


def cf_profile_stats(vre_factors: DataFrame) -> DataFrame:
    """Capacity-factor summary per (package_id, region, tech)."""
    cf = F.col("CapFactorVRE")
    return integral_vre(vre_factors).groupBy("package_id", "region", "tech").agg(
        F.count_distinct("hour").alias("n_hours"),
        F.avg(cf).alias("mean_cf"),
        F.min(cf).alias("min_cf"),
        F.max(cf).alias("max_cf"),
        F.avg(F.when(cf == 0, 1.0).otherwise(0.0)).alias("zero_share"),
    )


HOURS_PER_SEASON = 2190
# Added-up capacities this close to the net load, in MW, cover it.
TOLERANCE_MW = 1e-6


def supply_stack_price(net: DataFrame, supply_curve: DataFrame, supply_price: DataFrame, tech_subsets: DataFrame) -> DataFrame:
    """The marginal supply step of each row of :func:`net_load`, and the load that none covers.

    Variable renewables are no part of the stack, because the net load already deducts their
    output.  The stack of a region and season is one short array, so each hour meets one row and
    not every step.  Without a load to cover, no step is marginal and nothing is short.
    """
    stack_of = ["package_id", "region", "year", "season"]
    variable = tech_subset_membership(tech_subsets).where("subset = 'vre'")
    running = Window.partitionBy(*stack_of).orderBy("SupplyPrice", "tech", "step").rowsBetween(Window.unboundedPreceding, 0)
    stacks = (
        priced_steps(supply_curve, supply_price)
        .join(variable, "tech", "left_anti")
        .withColumn("covered", F.sum("SupplyCurve").over(running))
        .groupBy(*stack_of)
        .agg(
            F.array_sort(F.collect_list(F.struct("SupplyPrice", "tech", "step", "covered"))).alias("stack"),
            F.sum("SupplyCurve").alias("capacity"),
        )
    )
    season = F.floor((F.col("hour") - 1) / HOURS_PER_SEASON) + 1
    needed = F.col("net_mw") > 0
    covering = F.filter("stack", lambda step: step["covered"] >= F.col("net_mw") - TOLERANCE_MW)
    priced = net.withColumn("season", season).join(stacks, stack_of, "left").withColumn(
        "marginal", F.when(needed, F.get(covering, F.lit(0)))
    )
    short = needed & F.col("marginal").isNull()
    return priced.select(
        "package_id",
        "region",
        "year",
        "hour",
        "net_mw",
        "marginal.tech",
        "marginal.step",
        F.col("marginal.SupplyPrice").alias("price"),
        F.when(short, F.col("net_mw") - F.coalesce("capacity", F.lit(0.0))).otherwise(0.0).alias("shortfall_mw"),
    )
