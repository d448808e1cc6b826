"""Jobs over supply, renewable and transmission tables: ``job(spark, root) -> DataFrame``.

``*_SQL`` constants state the expected results in plain SQL over tables
registered under their names; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import network as N
from gridframe.operators import supply as S
from gridframe.operators.rows import normalize_keys as _normalize_keys
from gridframe.sources.tables import read_table

# Technology-set membership from the wide set table, shared by several queries.
_MEMBERS_SQL = """
members AS (
  SELECT DISTINCT tech, lower(substr(set_column, 3)) AS subset FROM (
    UNPIVOT tech_subsets ON T_conv, T_re, T_hydro, T_stor, T_vre, T_wind, T_solar, T_h2, T_disp, T_gen
    INTO NAME set_column VALUE mark)
  WHERE length(replace(mark, ' ', '')) > 0)
"""

# Supply steps with one capacity and one price, shared by the merit-order queries.
_STEPS_SQL = """
c AS (SELECT package_id, region, tech, step, year, max(SupplyCurve) AS SupplyCurve
      FROM (SELECT DISTINCT * FROM supply_curve) GROUP BY ALL HAVING count(*) = 1),
p AS (SELECT package_id, region, season, tech, step, year, max(SupplyPrice) AS SupplyPrice
      FROM (SELECT DISTINCT * FROM supply_price) GROUP BY ALL HAVING count(*) = 1),
steps AS (SELECT p.package_id, p.region, p.year, p.season, p.tech, p.step, p.SupplyPrice, c.SupplyCurve
          FROM p JOIN c USING (package_id, region, tech, step, year)
          WHERE p.SupplyPrice IS NOT NULL AND c.SupplyCurve IS NOT NULL)
"""

# Capacity factors with whole keys, shared by the renewable queries.
_VRE_SQL = """
cf AS (SELECT DISTINCT package_id, region, CAST(tech AS BIGINT) AS tech, CAST(step AS BIGINT) AS step,
              CAST(hour AS BIGINT) AS hour, CapFactorVRE
       FROM vre_factors WHERE tech = floor(tech) AND step = floor(step) AND hour = floor(hour)
       AND CapFactorVRE IS NOT NULL),
sc AS (SELECT DISTINCT * FROM supply_curve WHERE SupplyCurve IS NOT NULL)
"""

# Transfer links with whole keys, shared by the network queries.
_LINKS_SQL = """
links AS (SELECT package_id, CAST(region AS BIGINT) AS region, CAST(region1 AS BIGINT) AS region1,
                 CAST(season AS BIGINT) AS season, year, TranLimit
          FROM transfer_limits
          WHERE region = floor(region) AND region1 = floor(region1) AND season = floor(season))
"""


def tech_subset_membership(spark: SparkSession, root: str) -> DataFrame:
    """The wide technology set table as one row per technology and set."""
    return S.tech_subset_membership(read_table(spark, root, "tech_subsets"))


TECH_SUBSET_MEMBERSHIP_SQL = f"WITH {_MEMBERS_SQL} SELECT tech, subset FROM members"


def capacity_by_subset(spark: SparkSession, root: str) -> DataFrame:
    """Total supply capacity per technology set, region and year."""
    return S.capacity_by_subset(read_table(spark, root, "supply_curve"), read_table(spark, root, "tech_subsets"))


CAPACITY_BY_SUBSET_SQL = f"""
WITH {_MEMBERS_SQL}
SELECT c.package_id, m.subset, c.region, c.year, sum(c.SupplyCurve) AS capacity, count(DISTINCT c.tech) AS n_techs
FROM (SELECT DISTINCT * FROM supply_curve) c JOIN members m ON c.tech = m.tech
GROUP BY c.package_id, m.subset, c.region, c.year
"""


def merit_order(spark: SparkSession, root: str) -> DataFrame:
    """Supply steps stacked by price with cumulative capacity."""
    return S.merit_order(read_table(spark, root, "supply_curve"), read_table(spark, root, "supply_price"))


MERIT_ORDER_SQL = f"""
WITH {_STEPS_SQL}
SELECT package_id, region, year, season, tech, step, SupplyPrice, SupplyCurve,
       row_number() OVER w AS rank,
       sum(SupplyCurve) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_mw
FROM steps
WINDOW w AS (PARTITION BY package_id, region, year, season ORDER BY SupplyPrice, tech, step)
"""


def supply_price_by_subset(spark: SparkSession, root: str) -> DataFrame:
    """Capacity-weighted average supply price per technology set, region, season and year."""
    return S.supply_price_by_subset(
        read_table(spark, root, "supply_curve"),
        read_table(spark, root, "supply_price"),
        read_table(spark, root, "tech_subsets"),
    )


SUPPLY_PRICE_BY_SUBSET_SQL = f"""
WITH {_MEMBERS_SQL}, {_STEPS_SQL}
SELECT s.package_id, m.subset, s.region, s.season, s.year,
       sum(s.SupplyPrice * s.SupplyCurve) / NULLIF(sum(s.SupplyCurve), 0) AS avg_price,
       sum(s.SupplyCurve) AS capacity
FROM steps s JOIN members m ON s.tech = m.tech
GROUP BY s.package_id, m.subset, s.region, s.season, s.year
"""


def vre_potential(spark: SparkSession, root: str) -> DataFrame:
    """Expected renewable output per package, region, technology and year."""
    return S.vre_potential(read_table(spark, root, "vre_factors"), read_table(spark, root, "supply_curve"))


VRE_POTENTIAL_SQL = f"""
WITH {_VRE_SQL}
SELECT cf.package_id, cf.region, cf.tech, sc.year,
       sum(sc.SupplyCurve * cf.CapFactorVRE) AS energy_mwh, count(DISTINCT cf.hour) AS n_hours
FROM cf JOIN sc ON cf.package_id = sc.package_id AND cf.region = sc.region AND cf.tech = sc.tech AND cf.step = sc.step
GROUP BY cf.package_id, cf.region, cf.tech, sc.year
"""


def net_load(spark: SparkSession, root: str) -> DataFrame:
    """Hourly load minus expected renewable output."""
    return S.net_load(
        read_table(spark, root, "base_load"),
        read_table(spark, root, "vre_factors"),
        read_table(spark, root, "supply_curve"),
    )


NET_LOAD_SQL = f"""
WITH {_VRE_SQL},
vre AS (SELECT cf.package_id, cf.region, sc.year, cf.hour, sum(sc.SupplyCurve * cf.CapFactorVRE) AS vre_mw
        FROM cf JOIN sc ON cf.package_id = sc.package_id AND cf.region = sc.region AND cf.tech = sc.tech
        AND cf.step = sc.step GROUP BY ALL),
kl AS (SELECT package_id, region, hour, max(Load) AS Load FROM base_load GROUP BY ALL HAVING max(Load) IS NOT NULL),
yrs AS (SELECT DISTINCT package_id, year FROM supply_curve)
SELECT kl.package_id, kl.region, yrs.year, kl.hour, kl.Load,
       coalesce(vre.vre_mw, 0) AS vre_mw, kl.Load - coalesce(vre.vre_mw, 0) AS net_mw
FROM kl JOIN yrs ON kl.package_id = yrs.package_id
LEFT JOIN vre ON vre.package_id = kl.package_id AND vre.region = kl.region AND vre.year = yrs.year AND vre.hour = kl.hour
"""


def cf_profile_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary of hourly capacity factors per package, region and technology."""
    return S.cf_profile_stats(read_table(spark, root, "vre_factors"))


CF_PROFILE_STATS_SQL = f"""
WITH {_VRE_SQL}
SELECT package_id, region, tech, count(DISTINCT hour) AS n_hours, avg(CapFactorVRE) AS mean_cf,
       min(CapFactorVRE) AS min_cf, max(CapFactorVRE) AS max_cf,
       avg(CASE WHEN CapFactorVRE = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
FROM cf GROUP BY package_id, region, tech
"""


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Capacity-factor keys narrowed to integers, fractional ones flagged."""
    return _normalize_keys(read_table(spark, root, "vre_factors"))


NORMALIZE_KEYS_SQL = """
WITH f AS (SELECT *, tech = floor(tech) AND step = floor(step) AND hour = floor(hour) AS key_ok FROM vre_factors)
SELECT package_id,
       CASE WHEN key_ok THEN CAST(tech AS BIGINT) END AS tech, region,
       CASE WHEN key_ok THEN CAST(step AS BIGINT) END AS step,
       CASE WHEN key_ok THEN CAST(hour AS BIGINT) END AS hour, CapFactorVRE, key_ok
FROM f
"""


def link_asymmetry(spark: SparkSession, root: str) -> DataFrame:
    """Transfer limit of each link minus that of its reverse."""
    return N.link_asymmetry(read_table(spark, root, "transfer_limits"))


LINK_ASYMMETRY_SQL = f"""
WITH {_LINKS_SQL},
u AS (SELECT package_id, region, region1, season, year, max(TranLimit) AS TranLimit
      FROM (SELECT DISTINCT * FROM links WHERE region <> region1) GROUP BY ALL HAVING count(*) = 1)
SELECT a.package_id, a.region, a.region1, a.season, a.year, a.TranLimit, a.TranLimit - b.TranLimit AS asymmetry
FROM u a LEFT JOIN u b ON a.package_id = b.package_id AND a.region = b.region1 AND a.region1 = b.region
AND a.season = b.season AND a.year = b.year
"""


def missing_reverse_links(spark: SparkSession, root: str) -> DataFrame:
    """Transfer links without a reverse direction, and self links."""
    return N.missing_reverse_links(read_table(spark, root, "transfer_limits"))


MISSING_REVERSE_LINKS_SQL = """
WITH l AS (SELECT DISTINCT package_id, region, region1, season, year FROM transfer_limits)
SELECT *, 'self_link' AS problem FROM l WHERE region = region1
UNION ALL
SELECT a.*, 'no_reverse' AS problem FROM l a WHERE a.region <> a.region1 AND NOT EXISTS (
  SELECT 1 FROM l b WHERE b.package_id = a.package_id AND b.region = a.region1 AND b.region1 = a.region
  AND b.season = a.season AND b.year = a.year)
"""


def transfer_limit_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Transfer limits as a from-region by to-region matrix."""
    return N.transfer_limit_matrix(read_table(spark, root, "transfer_limits"))


TRANSFER_LIMIT_MATRIX_SQL = f"""
WITH {_LINKS_SQL},
l AS (SELECT DISTINCT * FROM links WHERE region <> region1)
SELECT package_id, season, year, region,
{", ".join(f"max(CASE WHEN region1 = {n} THEN TranLimit END) AS to_{n}" for n in range(1, 26))}
FROM l GROUP BY package_id, season, year, region
"""


def region_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Islands of regions connected by links with a positive transfer limit."""
    return N.region_network_components(read_table(spark, root, "transfer_limits"))


REGION_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS_SQL},
e AS (SELECT DISTINCT package_id, year, region AS a, region1 AS b FROM links WHERE region <> region1 AND TranLimit > 0
      UNION SELECT DISTINCT package_id, year, region1, region FROM links WHERE region <> region1 AND TranLimit > 0),
r(package_id, year, src, dst) AS (
  SELECT DISTINCT package_id, year, a, a FROM e
  UNION
  SELECT r.package_id, r.year, r.src, e.b FROM r JOIN e ON r.package_id = e.package_id AND r.year = e.year AND r.dst = e.a)
SELECT package_id, year, src AS region, min(dst) AS component FROM r GROUP BY package_id, year, src
"""


def transfer_reach_hops(spark: SparkSession, root: str) -> DataFrame:
    """Fewest directed links between every pair of regions that connect."""
    return N.transfer_reach_hops(read_table(spark, root, "transfer_limits"))


TRANSFER_REACH_HOPS_SQL = f"""
WITH RECURSIVE {_LINKS_SQL},
e AS (SELECT DISTINCT package_id, season, year, region AS a, region1 AS b FROM links
      WHERE region <> region1 AND TranLimit > 0),
r(package_id, season, year, origin, destination, hops) AS (
  SELECT package_id, season, year, a, b, 1 FROM e
  UNION
  SELECT r.package_id, r.season, r.year, r.origin, e.b, r.hops + 1 FROM r JOIN e
  ON r.package_id = e.package_id AND r.season = e.season AND r.year = e.year AND r.destination = e.a
  WHERE r.hops < (SELECT count(DISTINCT region) FROM links))
SELECT package_id, season, year, origin, destination, min(hops) AS hops FROM r
WHERE origin <> destination GROUP BY package_id, season, year, origin, destination
"""


def widest_transfer_path(spark: SparkSession, root: str) -> DataFrame:
    """Largest power that can flow between two regions along a single path."""
    return N.widest_transfer_path(read_table(spark, root, "transfer_limits"))


WIDEST_TRANSFER_PATH_SQL = f"""
WITH RECURSIVE {_LINKS_SQL},
e AS (SELECT package_id, season, year, region AS a, region1 AS b, max(TranLimit) AS w FROM links
      WHERE region <> region1 AND TranLimit > 0 GROUP BY ALL),
r(package_id, season, year, origin, destination, width) AS (
  SELECT package_id, season, year, a, b, w FROM e
  UNION
  SELECT r.package_id, r.season, r.year, r.origin, e.b, least(r.width, e.w) FROM r JOIN e
  ON r.package_id = e.package_id AND r.season = e.season AND r.year = e.year AND r.destination = e.a)
SELECT package_id, season, year, origin, destination, max(width) AS width FROM r
WHERE origin <> destination GROUP BY package_id, season, year, origin, destination
"""


def supply_stack_price(spark: SparkSession, root: str) -> DataFrame:
    """Each hour's marginal price from the supply stack, and the load that the stack can't cover."""
    curve = read_table(spark, root, "supply_curve")
    net = S.net_load(read_table(spark, root, "base_load"), read_table(spark, root, "vre_factors"), curve)
    return S.supply_stack_price(net, curve, read_table(spark, root, "supply_price"), read_table(spark, root, "tech_subsets"))


def max_transfer_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Largest power that can flow between two regions over all paths together."""
    return N.max_transfer_capacity(read_table(spark, root, "transfer_limits"))
