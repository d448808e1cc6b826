"""Transmission-network analyses over the directed transfer limits.

Links are rows of ``transfer_limits`` (package_id, region -> region1, season,
year, TranLimit).  Graph questions are answered per network, one network being
a (package, season, year) or (package, year).  Paths are found by repeated
squaring of the path relation with joins: after round k it holds the best
paths of up to 2^k links, so a network of n regions needs about log2(n)
rounds, each one join and one aggregation.  Each round is checkpointed to the
shared checkpoint folder so that its lineage stays short and a lost executor
recomputes one round, not the whole chain.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from gridframe.operators.rows import integral_links
from gridframe.session import checkpoint_root

LINK_KEYS = ["package_id", "region", "region1", "season", "year"]
NETWORK = ["package_id", "season", "year"]
N_DESTINATIONS = 25
# Flows from the origins of so many links take a few seconds.
LINKS_PER_TASK = 500


def link_asymmetry(transfer_limits: DataFrame) -> DataFrame:
    """Limit of each link minus that of its reverse in the same season and year.

    Keys are narrowed to bigint; fractional keys, self links and keys with
    several distinct rows are left out.  asymmetry is null when the reverse is
    missing or either limit is null.
    """
    from gridframe.operators.rows import unique_key_rows

    links = unique_key_rows(
        integral_links(transfer_limits).where(F.col("region") != F.col("region1")),
        LINK_KEYS,
        "TranLimit",
    )
    reverse = links.select(
        "package_id",
        F.col("region1").alias("region"),
        F.col("region").alias("region1"),
        "season",
        "year",
        F.col("TranLimit").alias("reverse_limit"),
    )
    return links.join(reverse, LINK_KEYS, "left").select(
        *LINK_KEYS, "TranLimit", (F.col("TranLimit") - F.col("reverse_limit")).alias("asymmetry")
    )


def missing_reverse_links(transfer_limits: DataFrame) -> DataFrame:
    """Self links, and links whose reverse is absent in the same package, season and year."""
    links = transfer_limits.select(*LINK_KEYS).distinct()
    reverse = links.select(
        "package_id",
        F.col("region1").alias("region"),
        F.col("region").alias("region1"),
        "season",
        "year",
    )
    self_links = links.where(F.col("region") == F.col("region1")).withColumn("problem", F.lit("self_link"))
    orphans = (
        links.where(F.col("region") != F.col("region1"))
        .join(reverse, LINK_KEYS, "left_anti")
        .withColumn("problem", F.lit("no_reverse"))
    )
    return self_links.unionByName(orphans)


def transfer_limit_matrix(transfer_limits: DataFrame, n_regions: int = N_DESTINATIONS) -> DataFrame:
    """From-region rows by to-region columns ``to_1 .. to_n`` per (package, season, year).

    The destination list is fixed, so the pivot needs no extra pass to find
    its values; each cell is the greatest limit of that link.
    """
    links = integral_links(transfer_limits).where(F.col("region") != F.col("region1"))
    wide = (
        links.groupBy("package_id", "season", "year", "region")
        .pivot("region1", list(range(1, n_regions + 1)))
        .agg(F.max("TranLimit"))
    )
    return wide.select(
        "package_id",
        "season",
        "year",
        "region",
        *[F.col(str(n)).cast("double").alias(f"to_{n}") for n in range(1, n_regions + 1)],
    )


def directed_edges(transfer_limits: DataFrame) -> DataFrame:
    """Usable directed links: whole keys, no self link, positive limit.

    Columns: package_id, season, year, src, dst, width (greatest limit).
    """
    return (
        integral_links(transfer_limits)
        .where((F.col("region") != F.col("region1")) & (F.col("TranLimit") > 0))
        .groupBy("package_id", "season", "year", F.col("region").alias("src"), F.col("region1").alias("dst"))
        .agg(F.max("TranLimit").alias("width"))
    )


def _close(
    paths: DataFrame,
    group: list[str],
    value: str,
    combine: Callable[[Column, Column], Column],
    best: Callable[[Column], Column],
) -> DataFrame:
    """Squaring closure of a path relation (group..., src, dst, value).

    Each round joins the relation with itself on the middle node, combines the
    two values and keeps the best per pair, remembering the previous best.  The
    loop stops when a round adds no pair and improves no value.
    """
    checkpoint_root(paths.sparkSession)
    value_type = paths.schema[value].dataType
    current = paths.checkpoint()
    while True:
        left = current.select(*group, "src", F.col("dst").alias("mid"), F.col(value).alias("v1"))
        right = current.select(*group, F.col("src").alias("mid"), "dst", F.col(value).alias("v2"))
        longer = (
            left.join(right, [*group, "mid"])
            .where(F.col("src") != F.col("dst"))
            .select(
                *group,
                "src",
                "dst",
                combine(F.col("v1"), F.col("v2")).cast(value_type).alias(value),
                F.lit(None).cast(value_type).alias("_old"),
            )
        )
        merged = (
            current.withColumn("_old", F.col(value))
            .unionByName(longer)
            .groupBy(*group, "src", "dst")
            .agg(best(F.col(value)).alias(value), best(F.col("_old")).alias("_old"))
            .checkpoint()
        )
        changed = merged.where(F.col("_old").isNull() | (F.col("_old") != F.col(value))).limit(1).count()
        current = merged.drop("_old")
        if changed == 0:
            return current


def transfer_reach_hops(transfer_limits: DataFrame) -> DataFrame:
    """Fewest directed links from each region to each other reachable region."""
    edges = directed_edges(transfer_limits).select(*NETWORK, "src", "dst", F.lit(1).cast("bigint").alias("hops"))
    closed = _close(edges, NETWORK, "hops", lambda a, b: a + b, F.min)
    return closed.select(*NETWORK, F.col("src").alias("origin"), F.col("dst").alias("destination"), "hops")


def widest_transfer_path(transfer_limits: DataFrame) -> DataFrame:
    """Greatest bottleneck limit over all directed paths between two regions."""
    edges = directed_edges(transfer_limits).select(*NETWORK, "src", "dst", "width")
    closed = _close(edges, NETWORK, "width", F.least, F.max)
    return closed.select(*NETWORK, F.col("src").alias("origin"), F.col("dst").alias("destination"), "width")


def region_network_components(transfer_limits: DataFrame) -> DataFrame:
    """Islands of regions joined by links with a positive limit, per (package, year).

    Links of any season count and are taken as undirected.  A region's
    component is the smallest region number it can reach.
    """
    links = integral_links(transfer_limits).where(
        (F.col("region") != F.col("region1")) & (F.col("TranLimit") > 0)
    )
    group = ["package_id", "year"]
    forward = links.select(*group, F.col("region").alias("src"), F.col("region1").alias("dst"))
    backward = links.select(*group, F.col("region1").alias("src"), F.col("region").alias("dst"))
    checkpoint_root(transfer_limits.sparkSession)
    edges = forward.unionByName(backward).distinct().checkpoint()
    labels = edges.groupBy(*group, F.col("src").alias("region")).agg(F.least("region", F.min("dst")).alias("component"))
    labels = labels.checkpoint()
    while True:
        # A region takes the smallest label among its own, its neighbours' and that of the region its label names.
        near = edges.join(labels.withColumnRenamed("region", "dst"), [*group, "dst"]).select(
            *group, F.col("src").alias("region"), "component"
        )
        named = labels.select(*group, F.col("region").alias("component"), F.col("component").alias("further"))
        jumped = labels.join(named, [*group, "component"]).select(*group, "region", F.col("further").alias("component"))
        smallest = (
            near.unionByName(jumped)
            .withColumn("before", F.lit(None).cast("bigint"))
            .unionByName(labels.withColumn("before", F.col("component")))
            .groupBy(*group, "region")
            .agg(F.min("component").alias("component"), F.min("before").alias("before"))
            .checkpoint()
        )
        labels = smallest.drop("before")
        if smallest.where(F.col("component") != F.col("before")).isEmpty():
            return labels


def greatest_flow(left: np.ndarray, origin: int, destination: int) -> float:
    """The most that can flow through a matrix of link limits, which is changed to what is left of them.

    Shortest ways with room to spare are filled one after another; a way may undo earlier flow.
    """
    total = 0.0
    while True:
        came_from = np.full(len(left), -1)
        came_from[origin] = origin
        reached = np.array([origin])
        while came_from[destination] < 0 and len(reached):
            open_links = (left[reached] > 0) & (came_from < 0)
            new = np.flatnonzero(open_links.any(axis=0))
            came_from[new] = reached[open_links[:, new].argmax(axis=0)]
            reached = new
        if came_from[destination] < 0:
            return total
        way = [destination]
        while way[-1] != origin:
            way.append(came_from[way[-1]])
        ends, starts = np.array(way[:-1]), np.array(way[1:])
        room = left[starts, ends].min()
        left[starts, ends] -= room
        left[ends, starts] += room
        total += room


@F.pandas_udf(ArrayType(StructType().add("destination", LongType()).add("capacity", DoubleType())))
def capacities(origins: pd.Series, sources: pd.Series, targets: pd.Series, widths: pd.Series) -> pd.Series:
    """What can flow from an origin to every region that it reaches, by a network's links."""
    found = []
    for origin, source, target, width in zip(origins, sources, targets, widths, strict=True):
        regions, at = np.unique(np.concatenate([source, target]), return_inverse=True)
        limits = np.zeros((len(regions), len(regions)))
        limits[at[: len(source)], at[len(source) :]] = width
        start = int(np.searchsorted(regions, origin))
        flows = [(int(regions[end]), greatest_flow(limits.copy(), start, end)) for end in range(len(regions)) if end != start]
        found.append([{"destination": region, "capacity": flow} for region, flow in flows if flow > 0])
    return pd.Series(found, dtype=object)


def max_transfer_capacity(transfer_limits: DataFrame) -> DataFrame:
    """Greatest total power that can flow from each region to each other one, over all paths at once.

    A network has at most one link per pair of regions, so its links fit into one row.  Each of its
    origins is a row of its own, which spreads the work.  These rows are small but take long, so their
    number decides on the number of tasks.
    """
    networks = directed_edges(transfer_limits).groupBy(*NETWORK).agg(F.collect_list(F.struct("src", "dst", "width")).alias("links"))
    origins = networks.select("*", F.explode(F.array_distinct("links.src")).alias("origin"))
    origins = origins.repartition(1 + transfer_limits.count() // LINKS_PER_TASK, *NETWORK, "origin")
    reached = capacities("origin", "links.src", "links.dst", "links.width")
    return origins.select(*NETWORK, "origin", F.inline(reached))
