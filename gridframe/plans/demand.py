"""Jobs over demand and price tables of a store: ``job(spark, root) -> DataFrame``.

Each job reads the tables it needs from ``root`` and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names; the test suite checks the jobs against
them with DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators.feed import hourly_model_inputs as feed_of_a_run
from gridframe.operators import load as L
from gridframe.operators import prices as P
from gridframe.operators.rows import resolved_load
from gridframe.session import fresh_work_dir
from gridframe.sources.tables import read_table


def load_projection(spark: SparkSession, root: str) -> DataFrame:
    """Energy, peak load and required capacity per package, region and year."""
    return L.load_projection(
        read_table(spark, root, "base_load"),
        read_table(spark, root, "load_scalars"),
        read_table(spark, root, "reserve_margins"),
    )


LOAD_PROJECTION_SQL = """
WITH b AS (SELECT DISTINCT * FROM base_load),
     s AS (SELECT DISTINCT * FROM load_scalars),
     r AS (SELECT DISTINCT * FROM reserve_margins)
SELECT b.package_id, b.region, s.year,
       sum(b.Load * s.scalar) AS energy,
       max(b.Load * s.scalar) AS peak,
       max(b.Load * s.scalar * (1 + r.ReserveMargin)) AS required
FROM b JOIN s ON b.package_id = s.package_id
LEFT JOIN r ON b.package_id = r.package_id AND b.region = r.region
GROUP BY b.package_id, b.region, s.year
"""


def key_conflicts_resolved(spark: SparkSession, root: str) -> DataFrame:
    """One load per package, region and hour: the greatest non-null value."""
    return resolved_load(read_table(spark, root, "base_load"))


KEY_CONFLICTS_RESOLVED_SQL = """
SELECT package_id, region, hour, max(Load) AS Load,
       count(DISTINCT Load) + max(CASE WHEN Load IS NULL THEN 1 ELSE 0 END) AS n_versions
FROM base_load GROUP BY package_id, region, hour
"""

# Settled hourly loads shared by the load analyses below.
_KNOWN_LOAD_SQL = """
kl AS (SELECT package_id, region, hour, max(Load) AS Load FROM base_load
       GROUP BY package_id, region, hour HAVING max(Load) IS NOT NULL)
"""


def peak_hours_topk(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-load hours per package and region."""
    return L.peak_hours_topk(read_table(spark, root, "base_load"))


PEAK_HOURS_TOPK_SQL = f"""
WITH {_KNOWN_LOAD_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY package_id, region ORDER BY Load DESC, hour) AS rank FROM kl)
SELECT package_id, region, rank, hour, Load FROM ranked WHERE rank <= 10
"""


def load_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Hourly loads sorted from highest, with exceedance fraction and share of peak."""
    return L.load_duration_curve(read_table(spark, root, "base_load"))


LOAD_DURATION_CURVE_SQL = f"""
WITH {_KNOWN_LOAD_SQL}
SELECT package_id, region, hour, Load,
       row_number() OVER (PARTITION BY package_id, region ORDER BY Load DESC, hour) AS rank,
       row_number() OVER (PARTITION BY package_id, region ORDER BY Load DESC, hour)
         / count(*) OVER (PARTITION BY package_id, region) AS exceedance,
       Load / NULLIF(max(Load) OVER (PARTITION BY package_id, region), 0) AS share_of_peak
FROM kl
"""


def load_ramps(spark: SparkSession, root: str) -> DataFrame:
    """Largest hour-to-hour rise and fall of load per package and region."""
    return L.load_ramps(read_table(spark, root, "base_load"))


LOAD_RAMPS_SQL = f"""
WITH {_KNOWN_LOAD_SQL},
r AS (SELECT a.package_id, a.region, a.Load - b.Load AS ramp
      FROM kl a JOIN kl b ON a.package_id = b.package_id AND a.region = b.region AND a.hour = b.hour + 1)
SELECT package_id, region, max(ramp) AS max_up, min(ramp) AS max_down, count(*) AS n_ramps
FROM r GROUP BY package_id, region
"""


def hourly_profile_average(spark: SparkSession, root: str) -> DataFrame:
    """Average load for each hour of the day per package and region."""
    return L.hourly_profile_average(read_table(spark, root, "base_load"))


HOURLY_PROFILE_AVERAGE_SQL = f"""
WITH {_KNOWN_LOAD_SQL}
SELECT package_id, region, (hour - 1) % 24 AS hod, avg(Load) AS avg_load, count(*) AS n_days
FROM kl GROUP BY package_id, region, (hour - 1) % 24
"""


def system_peak_coincidence(spark: SparkSession, root: str) -> DataFrame:
    """Each package's system peak hour with every region's load and share at it."""
    return L.system_peak_coincidence(read_table(spark, root, "base_load"))


SYSTEM_PEAK_COINCIDENCE_SQL = f"""
WITH {_KNOWN_LOAD_SQL},
sys AS (SELECT package_id, hour, sum(Load) AS system_load FROM kl GROUP BY package_id, hour),
pk AS (SELECT package_id, hour AS peak_hour, system_load FROM (
         SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY system_load DESC, hour) AS rn FROM sys)
       WHERE rn = 1)
SELECT kl.package_id, kl.region, pk.peak_hour, kl.Load, pk.system_load, kl.Load / pk.system_load AS share
FROM kl JOIN pk ON kl.package_id = pk.package_id AND kl.hour = pk.peak_hour
"""


def scalar_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth of the load scalar in each package."""
    return L.scalar_growth(read_table(spark, root, "load_scalars"))


SCALAR_GROWTH_SQL = """
WITH y AS (SELECT package_id, year, max(scalar) AS scalar FROM load_scalars WHERE scalar IS NOT NULL
           GROUP BY package_id, year HAVING count(DISTINCT scalar) = 1)
SELECT package_id, year, scalar,
       scalar / NULLIF(lag(scalar) OVER (PARTITION BY package_id ORDER BY year), 0) - 1 AS growth
FROM y
"""


def load_weighted_price(spark: SparkSession, root: str) -> DataFrame:
    """Load-weighted average electricity price per package, region and year."""
    return P.load_weighted_price(read_table(spark, root, "elec_prices"), read_table(spark, root, "base_load"))


LOAD_WEIGHTED_PRICE_SQL = f"""
WITH {_KNOWN_LOAD_SQL},
p AS (SELECT package_id, region, year, hour, max(price_wt) AS price_wt FROM (SELECT DISTINCT * FROM elec_prices)
      GROUP BY package_id, region, year, hour HAVING count(*) = 1),
j AS (SELECT p.*, kl.Load FROM p JOIN kl USING (package_id, region, hour) WHERE p.price_wt IS NOT NULL)
SELECT package_id, region, year,
       sum(price_wt * Load) / NULLIF(sum(Load), 0) AS avg_price,
       avg(price_wt) AS simple_avg, count(*) AS n_hours
FROM j GROUP BY package_id, region, year
"""


def negative_price_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours with negative electricity prices per package, region and year."""
    return P.negative_price_hours(read_table(spark, root, "elec_prices"))


NEGATIVE_PRICE_HOURS_SQL = """
SELECT package_id, region, year,
       count(DISTINCT CASE WHEN price_wt < 0 THEN hour END) AS n_hours, min(price_wt) AS min_price
FROM elec_prices GROUP BY package_id, region, year
HAVING count(DISTINCT CASE WHEN price_wt < 0 THEN hour END) > 0
"""


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles and 99th percentile per region and year."""
    return P.approx_price_quantiles(read_table(spark, root, "elec_prices"))


def daily_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Daily high-low price spread per package, region and year."""
    return P.daily_price_spread(read_table(spark, root, "elec_prices"))


DAILY_PRICE_SPREAD_SQL = """
WITH p AS (SELECT DISTINCT * FROM elec_prices WHERE price_wt IS NOT NULL)
SELECT package_id, region, year, (hour - 1) // 24 + 1 AS day,
       max(price_wt) AS max_price, min(price_wt) AS min_price,
       max(price_wt) - min(price_wt) AS spread, count(DISTINCT hour) AS n_hours
FROM p GROUP BY package_id, region, year, (hour - 1) // 24 + 1
"""


def price_rollup_cube(spark: SparkSession, root: str) -> DataFrame:
    """Average price over every combination of region, year and hour of day."""
    return P.price_rollup_cube(read_table(spark, root, "elec_prices"))


PRICE_ROLLUP_CUBE_SQL = """
WITH p AS (SELECT DISTINCT * FROM elec_prices WHERE price_wt IS NOT NULL)
SELECT region, year, (hour - 1) % 24 AS hod, avg(price_wt) AS avg_price, count(*) AS n_rows
FROM p GROUP BY CUBE (region, year, (hour - 1) % 24)
"""


def dual_price_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Test-solve prices against base prices, hour by hour."""
    return P.dual_price_deviation(read_table(spark, root, "elec_prices"), read_table(spark, root, "dual_prices"))


DUAL_PRICE_DEVIATION_SQL = """
WITH b AS (SELECT package_id, region, year, hour, max(price_wt) AS price_wt FROM (SELECT DISTINCT * FROM elec_prices)
           GROUP BY package_id, region, year, hour HAVING count(*) = 1),
     t AS (SELECT package_id, region, year, hour, max(Dual) AS Dual FROM (SELECT DISTINCT * FROM dual_prices)
           GROUP BY package_id, region, year, hour HAVING count(*) = 1),
     j AS (SELECT b.*, t.Dual, t.hour IS NOT NULL AS has_test FROM b LEFT JOIN t USING (package_id, region, year, hour)),
     g AS (SELECT package_id, region, year,
                  count(CASE WHEN price_wt IS NOT NULL AND Dual IS NOT NULL THEN 1 END) AS n_hours,
                  avg(CASE WHEN price_wt IS NOT NULL AND Dual IS NOT NULL THEN Dual - price_wt END) AS mean_diff,
                  max(CASE WHEN price_wt IS NOT NULL AND Dual IS NOT NULL THEN abs(Dual - price_wt) END) AS max_abs_diff,
                  count(CASE WHEN price_wt IS NOT NULL AND NOT has_test THEN 1 END) AS n_only_base
           FROM j GROUP BY package_id, region, year)
SELECT * FROM g WHERE n_hours > 0
"""


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours missing from each package's price series, against the hours its load covers."""
    return P.coverage_gaps(read_table(spark, root, "elec_prices"), read_table(spark, root, "base_load"))


COVERAGE_GAPS_SQL = """
WITH h AS (SELECT DISTINCT package_id, hour FROM base_load),
     s AS (SELECT DISTINCT package_id, region, year FROM elec_prices)
SELECT s.package_id, s.region, s.year, h.hour
FROM s JOIN h ON s.package_id = h.package_id
WHERE NOT EXISTS (SELECT 1 FROM elec_prices e WHERE e.package_id = s.package_id AND e.region = s.region
                  AND e.year = s.year AND e.hour = h.hour)
"""


def hourly_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Write the gap-free hourly feed of a model run as a typed table, and read it."""
    tables = [read_table(spark, root, name) for name in ("base_load", "elec_prices", "load_scalars")]
    feed = feed_of_a_run(*tables)
    path = fresh_work_dir(spark, "model-inputs")
    feed.write.parquet(path)
    return spark.read.schema(feed.schema).parquet(path)
