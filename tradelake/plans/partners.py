"""Partner-country queries: totals, shares, rankings, growth and market changes.

Each starts from the fact summed by the keys it needs (year and partner code,
or year, product and partner), aggregated from the raw rows directly; country
names come from the conformed country lookup (alias name aligned, a code
listed twice counting twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import metrics
from tradelake.plans.inputs import Landing
from tradelake.plans.star import COUNTRY_SQL, FACT_SQL


def _latest_year(fact: DataFrame) -> int:
    return int(fact.agg(F.max("co_ano")).first()[0])


_LATEST_YEAR_SQL = f"(SELECT max(co_ano) FROM ({FACT_SQL}) ly)"


def partner_totals_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports and imports per year and partner code."""
    return metrics.partner_totals_by_code(Landing(spark, source_dir).fact_by("co_ano", "cod_pais"))


PARTNER_TOTALS_BY_CODE_SQL = f"""
SELECT co_ano, cod_pais, CAST(SUM(vl_fob_expo) AS DECIMAL(18,2)) AS expo,
  CAST(SUM(vl_fob_impo) AS DECIMAL(18,2)) AS impo FROM ({FACT_SQL}) f GROUP BY ALL"""


def partner_totals_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports and imports per year and partner name (codes sharing a name merge)."""
    land = Landing(spark, source_dir)
    return metrics.partner_totals_by_name(land.fact_by("co_ano", "cod_pais"), land.countries())


_BY_NAME_SQL = f"""
SELECT f.co_ano, c.no_pais, SUM(f.vl_fob_expo) AS expo, SUM(f.vl_fob_impo) AS impo
FROM ({FACT_SQL}) f LEFT JOIN ({COUNTRY_SQL}) c ON f.cod_pais = c.co_pais GROUP BY ALL"""

PARTNER_TOTALS_BY_NAME_SQL = f"""
SELECT co_ano, no_pais, CAST(expo AS DECIMAL(18,2)) AS expo, CAST(impo AS DECIMAL(18,2)) AS impo
FROM ({_BY_NAME_SQL}) b"""

_SHARES_SQL = f"""
SELECT co_ano, no_pais, CAST(expo AS DECIMAL(18,2)) AS expo,
  CAST(expo AS DOUBLE) / NULLIF(CAST(SUM(expo) OVER (PARTITION BY co_ano) AS DOUBLE), 0) AS share
FROM ({_BY_NAME_SQL}) b"""


def partner_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each partner name's share of its year's exports."""
    land = Landing(spark, source_dir)
    return metrics.partner_shares(land.fact_by("co_ano", "cod_pais"), land.countries())


PARTNER_SHARES_SQL = _SHARES_SQL


def partner_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export partner name ranked within its year, with a fixed tie-break."""
    land = Landing(spark, source_dir)
    return metrics.partner_ranking(land.fact_by("co_ano", "cod_pais"), land.countries())


PARTNER_RANKING_SQL = f"""
SELECT co_ano, CAST(ROW_NUMBER() OVER (PARTITION BY co_ano ORDER BY expo DESC, no_pais ASC NULLS LAST) AS INTEGER)
  AS rank, no_pais, CAST(expo AS DECIMAL(18,2)) AS expo FROM ({_BY_NAME_SQL}) b"""


def top_partner_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest export partner name of each year with its exports and share."""
    land = Landing(spark, source_dir)
    return metrics.top_partner_by_year(land.fact_by("co_ano", "cod_pais"), land.countries())


TOP_PARTNER_BY_YEAR_SQL = f"""
SELECT co_ano, no_pais, expo, share FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY co_ano ORDER BY expo DESC, no_pais ASC NULLS LAST) AS rk
  FROM ({_SHARES_SQL}) s) r WHERE rk = 1"""


def trade_balance_by_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports, imports and balance per partner code and year, marked by sign."""
    return metrics.trade_balance_by_partner(Landing(spark, source_dir).fact_by("co_ano", "cod_pais"))


TRADE_BALANCE_BY_PARTNER_SQL = f"""
SELECT co_ano, cod_pais, expo, impo, CAST(expo - impo AS DECIMAL(19,2)) AS balance,
  CASE WHEN expo > impo THEN 'surplus' WHEN expo < impo THEN 'deficit' ELSE 'even' END AS status
FROM ({PARTNER_TOTALS_BY_CODE_SQL}) t"""


def partner_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of exports to each partner code."""
    return metrics.partner_yoy_growth(Landing(spark, source_dir).fact_by("co_ano", "cod_pais"))


PARTNER_YOY_GROWTH_SQL = f"""
WITH t AS (SELECT co_ano, cod_pais, CAST(SUM(vl_fob_expo) AS DECIMAL(18,2)) AS expo FROM ({FACT_SQL}) f GROUP BY ALL)
SELECT a.co_ano, a.cod_pais, a.expo, b.expo AS prev_expo, CAST(a.expo - b.expo AS DECIMAL(19,2)) AS change,
  CAST(a.expo - b.expo AS DOUBLE) / NULLIF(CAST(b.expo AS DOUBLE), 0) AS growth
FROM t a LEFT JOIN t b ON a.cod_pais = b.cod_pais AND b.co_ano = a.co_ano - 1"""


def market_share_shift(spark: SparkSession, source_dir: str, year_a: int | None = None, year_b: int | None = None) -> DataFrame:
    """How each partner name's export share moved between two years.

    Defaults: the latest year against the one before it.
    """
    land = Landing(spark, source_dir)
    fact = land.fact_by("co_ano", "cod_pais")
    if year_b is None:
        year_b = _latest_year(fact)
    if year_a is None:
        year_a = int(year_b) - 1
    return metrics.market_share_shift(fact, land.countries(), year_a, year_b)


MARKET_SHARE_SHIFT_SQL = f"""
WITH s AS ({_SHARES_SQL}),
yb AS (SELECT {_LATEST_YEAR_SQL} AS y),
t AS (SELECT co_ano, SUM(expo) AS t FROM s GROUP BY co_ano),
ta AS (SELECT (SELECT t FROM t WHERE co_ano = (SELECT y - 1 FROM yb)) AS t),
tb AS (SELECT (SELECT t FROM t WHERE co_ano = (SELECT y FROM yb)) AS t),
n AS (SELECT no_pais,
   max(share) FILTER (WHERE co_ano = (SELECT y - 1 FROM yb)) AS s_a,
   max(share) FILTER (WHERE co_ano = (SELECT y FROM yb)) AS s_b
  FROM s WHERE co_ano IN ((SELECT y - 1 FROM yb), (SELECT y FROM yb)) GROUP BY no_pais)
SELECT no_pais,
  CASE WHEN COALESCE((SELECT t FROM ta), 0) = 0 THEN NULL ELSE COALESCE(s_a, 0.0) END AS share_a,
  CASE WHEN COALESCE((SELECT t FROM tb), 0) = 0 THEN NULL ELSE COALESCE(s_b, 0.0) END AS share_b,
  (CASE WHEN COALESCE((SELECT t FROM tb), 0) = 0 THEN NULL ELSE COALESCE(s_b, 0.0) END)
  - (CASE WHEN COALESCE((SELECT t FROM ta), 0) = 0 THEN NULL ELSE COALESCE(s_a, 0.0) END) AS shift
FROM n"""


def new_and_lost_markets(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Product-partner pairs that started or stopped buying in ``year`` (default: latest)."""
    land = Landing(spark, source_dir)
    if year is None:
        year = _latest_year(land.fact_by("co_ano"))
    return metrics.new_and_lost_markets(land.fact_by("co_ano", "co_ncm", "cod_pais"), int(year))


NEW_AND_LOST_MARKETS_SQL = f"""
WITH y AS (SELECT {_LATEST_YEAR_SQL} AS y),
p AS (SELECT co_ncm, cod_pais,
   SUM(vl_fob_expo) FILTER (WHERE co_ano = (SELECT y FROM y)) AS cur,
   SUM(vl_fob_expo) FILTER (WHERE co_ano = (SELECT y - 1 FROM y)) AS prev
  FROM ({FACT_SQL}) f WHERE co_ano IN ((SELECT y FROM y), (SELECT y - 1 FROM y)) GROUP BY ALL)
SELECT co_ncm, cod_pais, CASE WHEN COALESCE(cur, 0) > 0 THEN 'new' ELSE 'lost' END AS status,
  CAST(CASE WHEN COALESCE(cur, 0) > 0 THEN cur ELSE prev END AS DECIMAL(18,2)) AS expo
FROM p WHERE (COALESCE(cur, 0) > 0) <> (COALESCE(prev, 0) > 0)"""


def pareto_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the leading products that together make up 80% of exports."""
    return metrics.pareto_products(Landing(spark, source_dir).fact_by("co_ano", "co_ncm"))


PARETO_PRODUCTS_SQL = f"""
WITH p AS (SELECT co_ano, co_ncm, SUM(vl_fob_expo) AS expo FROM ({FACT_SQL}) f GROUP BY ALL HAVING SUM(vl_fob_expo) > 0),
r AS (SELECT co_ano, co_ncm, expo,
   ROW_NUMBER() OVER (PARTITION BY co_ano ORDER BY expo DESC, co_ncm) AS rank,
   SUM(expo) OVER (PARTITION BY co_ano ORDER BY expo DESC, co_ncm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
   SUM(expo) OVER (PARTITION BY co_ano) AS total FROM p)
SELECT co_ano, CAST(rank AS INTEGER) AS rank, co_ncm, CAST(expo AS DECIMAL(18,2)) AS expo,
  CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share
FROM r WHERE CAST(run - expo AS DOUBLE) / CAST(total AS DOUBLE) < 0.8"""


def export_diversification(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many products and partners each state exports to, per year."""
    return metrics.export_diversification(Landing(spark, source_dir).fact())


EXPORT_DIVERSIFICATION_SQL = f"""
SELECT co_ano, sg_uf_ncm, COUNT(DISTINCT co_ncm) AS products, COUNT(DISTINCT cod_pais) AS partners,
  CAST(SUM(vl_fob_expo) AS DECIMAL(18,2)) AS expo
FROM ({FACT_SQL}) f WHERE vl_fob_expo > 0 GROUP BY ALL"""


def approx_distinct_products_by_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct products exported to each partner code per year."""
    return metrics.approx_distinct_products_by_partner(Landing(spark, source_dir).fact())
