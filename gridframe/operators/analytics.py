"""Exploratory analyses: end-use load build-up, representative load days and
capacity-factor anomalies.

None of these has a single right answer; the definitions are stated in each
docstring.  All run as Spark jobs: MLlib's k-means for clustering, grouped
statistics and joins for profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.operators.rows import integral_vre, known_load

HOURS_PER_DAY = 24
# Number of representative days and the seed of the clustering.
N_SHAPE_CLUSTERS = 4
CLUSTER_SEED = 7
# A capacity factor this many standard deviations from its profile is flagged.
ANOMALY_Z = 3.0


def enduse_load_build(
    shares: DataFrame, increments: DataFrame, shapes: DataFrame, base_load: DataFrame
) -> DataFrame:
    """Hourly load by end-use category and year.

    Inputs (all with package_id): ``shares`` (enduse_cat, base_year_share),
    ``increments`` (year, enduse_cat, increment_annual), ``shapes`` (hour,
    enduse_cat, share) and ``base_load`` (region, hour, Load).  Category codes
    are compared trimmed and lower-cased.  For a category c, year y and hour h:

        growth(c, y) = product of (1 + increment_annual) over years <= y
        load_mw(c, y, h) = system_load(h) * base_year_share(c) * growth(c, y) * share(c, h)

    where system_load(h) sums the base load of all regions at hour h.  A key
    delivered twice takes its greatest value.
    """
    cat = F.lower(F.trim(F.col("enduse_cat")))
    s = shares.groupBy("package_id", cat.alias("enduse_cat")).agg(F.max("base_year_share").alias("base_year_share"))
    inc = increments.groupBy("package_id", "year", cat.alias("enduse_cat")).agg(
        F.max("increment_annual").alias("increment_annual")
    )
    running = Window.partitionBy("package_id", "enduse_cat").orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    growth = inc.where(F.col("year").isNotNull()).select(
        "package_id",
        "enduse_cat",
        "year",
        F.exp(F.sum(F.log1p(F.col("increment_annual"))).over(running)).alias("growth"),
    )
    shape = shapes.groupBy("package_id", "hour", cat.alias("enduse_cat")).agg(F.max("share").alias("share"))
    system = (
        base_load.groupBy("package_id", "region", "hour").agg(F.max("Load").alias("Load"))
        .groupBy("package_id", "hour")
        .agg(F.sum("Load").alias("system_load"))
    )
    return (
        shape.join(s, ["package_id", "enduse_cat"])
        .join(growth, ["package_id", "enduse_cat"])
        .join(system, ["package_id", "hour"])
        .select(
            "package_id",
            "enduse_cat",
            "year",
            "hour",
            (F.col("system_load") * F.col("base_year_share") * F.col("growth") * F.col("share")).alias("load_mw"),
        )
    )


def daily_shapes(base_load: DataFrame) -> DataFrame:
    """Complete days of hourly load as 24 values scaled by the day's mean.

    One row per (package_id, region, day) with all 24 hours known and a
    positive mean: day, mean_load and h0 .. h23.
    """
    load = known_load(base_load).select(
        "package_id",
        "region",
        (F.floor((F.col("hour") - 1) / HOURS_PER_DAY) + 1).cast("bigint").alias("day"),
        F.pmod(F.col("hour") - 1, F.lit(HOURS_PER_DAY)).cast("int").alias("hod"),
        "Load",
    )
    wide = load.groupBy("package_id", "region", "day").pivot("hod", list(range(HOURS_PER_DAY))).agg(F.max("Load"))
    hours = [F.col(str(h)) for h in range(HOURS_PER_DAY)]
    complete = F.lit(True)
    for h in hours:
        complete = complete & h.isNotNull()
    mean = sum(hours[1:], hours[0]) / HOURS_PER_DAY
    return (
        wide.where(complete)
        .withColumn("mean_load", mean)
        .where(F.col("mean_load") > 0)
        .select(
            "package_id",
            "region",
            "day",
            "mean_load",
            *[(F.col(str(h)) / F.col("mean_load")).alias(f"h{h}") for h in range(HOURS_PER_DAY)],
        )
    )


def load_shape_clusters(
    base_load: DataFrame, work_dir: str, k: int = N_SHAPE_CLUSTERS, seed: int = CLUSTER_SEED
) -> DataFrame:
    """Cluster normalized daily load shapes of all regions and packages.

    Returns one row per complete day: package_id, region, day, mean_load,
    cluster, distance (Euclidean, to the cluster's centre), and is_medoid,
    true for the day closest to its centre (the representative day; ties to
    the smallest package, region and day).  k-means runs distributed with
    MLlib (k-means|| initialisation) over the day vectors, which are first
    written to ``work_dir`` (a shared folder) so that the iterations read a
    table instead of recomputing the pivot; the representative of each
    cluster is found with an aggregate, never by sorting a whole cluster in
    one task.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = base_load.sparkSession
    hours = [f"h{h}" for h in range(HOURS_PER_DAY)]
    path = f"{work_dir.rstrip('/')}/daily_shapes"
    daily_shapes(base_load).write.mode("errorifexists").parquet(path)
    features = VectorAssembler(inputCols=hours, outputCol="features").transform(spark.read.parquet(path))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centre_df = features.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>",
    )
    squared = [
        (F.col(h) - F.element_at(F.col("centre"), i + 1)) * (F.col(h) - F.element_at(F.col("centre"), i + 1))
        for i, h in enumerate(hours)
    ]
    scored = (
        model.transform(features)
        .join(F.broadcast(centre_df), "cluster")
        .select(
            "package_id",
            "region",
            "day",
            "mean_load",
            F.col("cluster").cast("bigint").alias("cluster"),
            F.sqrt(sum(squared[1:], squared[0])).alias("distance"),
        )
    )
    medoids = scored.groupBy("cluster").agg(
        F.min(F.struct("distance", "package_id", "region", "day")).alias("_m")
    ).select(
        "cluster",
        F.col("_m.package_id").alias("package_id"),
        F.col("_m.region").alias("region"),
        F.col("_m.day").alias("day"),
        F.lit(True).alias("is_medoid"),
    )
    return scored.join(medoids, ["cluster", "package_id", "region", "day"], "left").select(
        "package_id",
        "region",
        "day",
        "mean_load",
        "cluster",
        "distance",
        F.coalesce(F.col("is_medoid"), F.lit(False)).alias("is_medoid"),
    )


def cf_anomaly_hours(vre_factors: DataFrame, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Capacity-factor hours far from the learned profile of their region and technology.

    The profile of (region, tech, hour of day) is the mean and standard
    deviation of the factor over all packages, steps and days.  An hour is
    flagged when |factor - mean| exceeds ``z_limit`` standard deviations.
    Columns: package_id, region, tech, step, hour, CapFactorVRE, expected_cf,
    z.
    """
    cf = integral_vre(vre_factors).withColumn("hod", F.pmod(F.col("hour") - 1, F.lit(HOURS_PER_DAY)))
    profile = cf.groupBy("region", "tech", "hod").agg(
        F.avg("CapFactorVRE").alias("expected_cf"), F.stddev_samp("CapFactorVRE").alias("sd")
    )
    z = (F.col("CapFactorVRE") - F.col("expected_cf")) / F.col("sd")
    return (
        cf.join(profile, ["region", "tech", "hod"])
        .where((F.col("sd") > 0) & (F.abs(z) > z_limit))
        .select("package_id", "region", "tech", "step", "hour", "CapFactorVRE", "expected_cf", z.alias("z"))
    )
