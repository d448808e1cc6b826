"""Fewer, larger regions for a faster model run, with all inputs that are given by region.

A region joins the neighbour to which it has the strongest link, and regions that are joined
directly or through others become one, named by its smallest number.  So at most half of the linked
regions remain, and power moves freely only where the strongest links are.

Loads, capacities and transfer limits add up.  Prices, costs, factors and margins become means:
weighted by capacity where the resource is given by technology, else by energy demand.  Links
inside a merged region are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.operators.network import region_network_components
from gridframe.sources.manifest import Manifest

LOADS, CAPACITIES, LINKS = "baseload", "supplycurve", "tranlimit"
ADDED_UP = (LOADS, CAPACITIES, LINKS, "tranlimitcapint", "tranlimitgenint")
REGION_FIELDS = ("region", "region1")


def key_part(manifest: Manifest, field: str) -> Column:
    """The part of ``key`` that holds a field, null for resources without it in their key."""
    places = [(r.name, r.names.index(field)) for r in manifest.resources.values() if field in r.names[:-1]]
    part = F.lit(None).cast("string")
    for resource, at in places:
        part = F.when(F.col("resource") == resource, F.get("key", F.lit(at))).otherwise(part)
    return part


def merged_regions(limits: DataFrame) -> DataFrame:
    """The region (``merged``) that each linked ``region`` of a package becomes part of.

    ``limits`` holds package_id, region, region1 and TranLimit.  A link's strength is the sum of its
    limits over both directions and all times; of equally strong ones that to the smaller region counts.
    """
    pair = F.array("region", "region1")
    strength = (
        limits.where((F.col("region") != F.col("region1")) & (F.col("TranLimit") > 0))
        .groupBy("package_id", F.array_min(pair).alias("a"), F.array_max(pair).alias("b"))
        .agg(F.sum("TranLimit").alias("strength"))
    )
    both = strength.selectExpr("package_id", "a AS region", "b AS other", "strength").unionAll(
        strength.selectExpr("package_id", "b", "a", "strength")
    )
    strongest = both.groupBy("package_id", "region").agg(F.max(F.struct("strength", -F.col("other"))).alias("link"))
    links = strongest.selectExpr(
        "package_id", "region", "-link.col2 AS region1", "1L AS season", "1L AS year", "link.strength AS TranLimit"
    )
    return region_network_components(links).selectExpr("package_id", "region", "component AS merged")


def aggregate_regions(values: DataFrame, regions: DataFrame, manifest: Manifest) -> DataFrame:
    """All values given by region, for the merged ``regions`` (package_id, region, merged).

    ``values`` holds one row per package_id, resource and ``key``, the texts of all fields but the
    last.  Regions that aren't listed stay as they are.  ``n_merged`` counts the values behind one;
    it is null if none of them is known.
    """
    region = F.coalesce(*[key_part(manifest, name) for name in REGION_FIELDS])
    tech = F.coalesce(key_part(manifest, "tech"), F.lit(""))
    parts = values.withColumns({"region": region, "tech": tech}).where("region IS NOT NULL")
    weights = (
        parts.where(F.col("resource").isin(LOADS, CAPACITIES))
        .groupBy("package_id", "region", "tech")
        .agg(F.sum(F.greatest("value", F.lit(0.0))).alias("weight"))
    )
    # A package has few regions, so its whole renaming fits into one row.
    renaming = regions.groupBy("package_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("region").cast("string"), F.col("merged").cast("string")))).alias("names")
    )
    in_key = F.create_map(
        *[
            part
            for r in manifest.resources.values()
            for part in (F.lit(r.name), F.array(*[F.lit(name in REGION_FIELDS) for name in r.names[:-1]]).cast("array<boolean>"))
        ]
    )[F.col("resource")]
    renamed = F.zip_with("key", in_key, lambda text, is_region: F.when(is_region, F.coalesce(F.col("names")[text], text)).otherwise(text))
    ends = [key_part(manifest, name) for name in REGION_FIELDS]
    weight = F.when(F.col("value").isNotNull(), F.coalesce("weight", F.lit(0.0)))
    mean = F.coalesce(F.try_divide(F.sum(F.col("value") * weight), F.sum(weight)), F.avg("value"))
    return (
        parts.join(renaming, "package_id", "left")
        .join(weights, ["package_id", "region", "tech"], "left")
        .withColumn("key", renamed)
        .where(~F.coalesce(ends[0] == ends[1], F.lit(False)))
        .groupBy("package_id", "resource", "key")
        .agg(F.sum("value").alias("total"), mean.alias("mean"), F.count("*").alias("n_merged"))
        .select(
            "package_id",
            "resource",
            F.array_join("key", ",").alias("key_text"),
            F.when(F.col("resource").isin(*ADDED_UP), F.col("total")).otherwise(F.col("mean")).alias("value"),
            "n_merged",
        )
    )
