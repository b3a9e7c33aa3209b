"""Product-hierarchy queries: rollups, chapter leaders, advantage and complexity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import products
from tradelake.operators.enrich import product_chapters
from tradelake.plans.inputs import Landing
from tradelake.plans.star import FACT_CHAPTER_SQL, FACT_SQL


def _chaptered(land: Landing, *keys: str, levels: bool = False) -> DataFrame:
    """The fact summed by year, product and ``keys``, with the product's heading codes."""
    return product_chapters(land.fact_by("co_ano", "co_ncm", *keys), land.products(), land.hierarchy(), levels=levels)


def hierarchy_rollup(spark: SparkSession, source_dir: str, level: int | None = None) -> DataFrame:
    """Exports and imports per year at the SH6, SH4 and chapter levels.

    ``level`` picks one level (6, 4 or 2); by default all three are returned.
    """
    land = Landing(spark, source_dir)
    return products.hierarchy_rollup(_chaptered(land, levels=True), level)


_LEVELS_SQL = f"""
SELECT f.*, n.CO_SH6 AS co_sh6, sh.CO_SH4 AS co_sh4, sh.CO_SH2 AS co_sh2 FROM ({FACT_SQL}) f
LEFT JOIN ncm n ON f.co_ncm = n.CO_NCM LEFT JOIN ncm_sh sh ON n.CO_SH6 = sh.CO_SH6"""

HIERARCHY_ROLLUP_SQL = " UNION ALL ".join(
    f"""SELECT CAST({lv} AS INTEGER) AS level, co_ano, co_sh{lv} AS code,
  CAST(SUM(vl_fob_expo) AS DECIMAL(28,2)) AS expo, CAST(SUM(vl_fob_impo) AS DECIMAL(28,2)) AS impo
FROM ({_LEVELS_SQL}) x GROUP BY co_ano, co_sh{lv}"""
    for lv in (6, 4, 2)
)


def top_partners_by_product(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The five largest partner codes for each product chapter and year."""
    return products.top_partners_by_product(_chaptered(Landing(spark, source_dir), "cod_pais"), k)


TOP_PARTNERS_BY_PRODUCT_SQL = f"""
SELECT co_ano, co_sh2, CAST(rank AS INTEGER) AS rank, cod_pais, CAST(expo AS DECIMAL(18,2)) AS expo FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY co_ano, co_sh2 ORDER BY expo DESC, cod_pais) AS rank FROM (
    SELECT co_ano, co_sh2, cod_pais, SUM(vl_fob_expo) AS expo FROM ({FACT_CHAPTER_SQL}) f GROUP BY ALL
    HAVING SUM(vl_fob_expo) > 0) g) r WHERE rank <= 5"""


def top_products_by_state(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The five largest export chapters of each state and year."""
    return products.top_products_by_state(_chaptered(Landing(spark, source_dir), "sg_uf_ncm"), k)


TOP_PRODUCTS_BY_STATE_SQL = f"""
SELECT co_ano, sg_uf_ncm, CAST(rank AS INTEGER) AS rank, co_sh2, CAST(expo AS DECIMAL(18,2)) AS expo FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY co_ano, sg_uf_ncm ORDER BY expo DESC, co_sh2 ASC NULLS LAST) AS rank FROM (
    SELECT co_ano, sg_uf_ncm, co_sh2, SUM(vl_fob_expo) AS expo FROM ({FACT_CHAPTER_SQL}) f GROUP BY ALL
    HAVING SUM(vl_fob_expo) > 0) g) r WHERE rank <= 5"""


def state_chapter_advantage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revealed comparative advantage of each state in each chapter per year."""
    return products.state_chapter_advantage(_chaptered(Landing(spark, source_dir), "sg_uf_ncm"))


STATE_CHAPTER_ADVANTAGE_SQL = f"""
WITH sc AS (SELECT co_ano, sg_uf_ncm, co_sh2, SUM(vl_fob_expo) AS x_sc FROM ({FACT_CHAPTER_SQL}) f
  WHERE co_sh2 IS NOT NULL GROUP BY ALL),
t AS (SELECT *, SUM(x_sc) OVER (PARTITION BY co_ano, sg_uf_ncm) AS x_s, SUM(x_sc) OVER (PARTITION BY co_ano, co_sh2) AS x_c,
  SUM(x_sc) OVER (PARTITION BY co_ano) AS x FROM sc)
SELECT co_ano, sg_uf_ncm, co_sh2, CAST(x_sc AS DECIMAL(18,2)) AS expo,
  (CAST(x_sc AS DOUBLE) / CAST(x_s AS DOUBLE)) / (CAST(x_c AS DOUBLE) / CAST(x AS DOUBLE)) AS rca
FROM t WHERE x_sc > 0"""


def state_product_complexity(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Economic complexity index of each state for a year (default: the latest)."""
    land = Landing(spark, source_dir)
    chaptered = _chaptered(land, "sg_uf_ncm")
    if year is None:
        year = int(chaptered.agg(F.max("co_ano")).first()[0])
    advantage = products.state_chapter_advantage(chaptered.where(F.col("co_ano") == int(year)))
    return products.state_product_complexity(advantage, year).drop("co_ano")


def state_export_opportunities(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Headings each state could turn to next, for a year (default: the latest): near what it already does well."""
    land = Landing(spark, source_dir)
    if year is None:
        year = land.fact_by("co_ano").agg(F.max("co_ano")).first()[0]
    rows = _chaptered(land, "sg_uf_ncm", levels=True).where(F.col("co_ano") == year)
    return products.export_opportunities(rows.select("sg_uf_ncm", "co_sh4", F.col("vl_fob_expo").alias("expo")))


STATE_EXPORT_OPPORTUNITIES_SQL = f"""
WITH x AS (SELECT sg_uf_ncm, co_sh4, SUM(vl_fob_expo) AS x FROM ({_LEVELS_SQL}) f
  WHERE co_sh4 IS NOT NULL AND co_ano = (SELECT max(co_ano) FROM ({FACT_SQL}) g) GROUP BY ALL),
s AS (SELECT sg_uf_ncm, SUM(x) AS x_s FROM x GROUP BY ALL HAVING SUM(x) > 0),
h AS (SELECT co_sh4, SUM(x) AS x_h FROM x GROUP BY ALL HAVING SUM(x) > 0),
r AS (SELECT s.sg_uf_ncm, h.co_sh4, (COALESCE(x, 0)::DOUBLE / x_s::DOUBLE) / (x_h::DOUBLE / (SELECT SUM(x) FROM x)::DOUBLE) AS rca
  FROM s CROSS JOIN h LEFT JOIN x ON x.sg_uf_ncm = s.sg_uf_ncm AND x.co_sh4 = h.co_sh4),
sp AS (SELECT *, COUNT(*) OVER (PARTITION BY co_sh4) AS n FROM r WHERE rca >= 1),
phi AS (SELECT a.co_sh4 AS a, b.co_sh4 AS b, COUNT(*) / max(greatest(a.n, b.n)) AS phi
  FROM sp a JOIN sp b ON a.sg_uf_ncm = b.sg_uf_ncm AND a.co_sh4 <> b.co_sh4 GROUP BY ALL),
every AS (SELECT a, SUM(phi) AS every FROM phi GROUP BY a),
near AS (SELECT a, sg_uf_ncm, SUM(phi) AS near FROM phi JOIN sp ON sp.co_sh4 = b GROUP BY ALL)
SELECT r.sg_uf_ncm, co_sh4, rca, CASE WHEN every > 0 THEN COALESCE(near, 0) / every END AS density
FROM r LEFT JOIN every ON every.a = co_sh4 LEFT JOIN near ON near.a = co_sh4 AND near.sg_uf_ncm = r.sg_uf_ncm WHERE rca < 1"""


def export_relationship_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long products keep selling to a partner once they start, per chapter."""
    land = Landing(spark, source_dir)
    first, last = land.fact_by("co_ano").agg(F.min("co_ano"), F.max("co_ano")).first()
    spells = products.export_spells(land.fact_by("co_ano", "co_ncm", "cod_pais"))
    chaptered = product_chapters(spells, land.products(), land.hierarchy())
    return products.relationship_survival(chaptered, first or 0, last or 0)


EXPORT_RELATIONSHIP_SURVIVAL_SQL = f"""
WITH sold AS (SELECT co_sh2, co_ncm, cod_pais, co_ano FROM ({FACT_CHAPTER_SQL}) f GROUP BY ALL HAVING SUM(vl_fob_expo) > 0),
starts AS (SELECT * FROM sold s WHERE NOT EXISTS (FROM sold p WHERE p.co_ncm = s.co_ncm AND p.cod_pais = s.cod_pais AND p.co_ano = s.co_ano - 1)),
ends AS (SELECT * FROM sold s WHERE NOT EXISTS (FROM sold p WHERE p.co_ncm = s.co_ncm AND p.cod_pais = s.cod_pais AND p.co_ano = s.co_ano + 1)),
spells AS (SELECT s.co_sh2, s.co_ano AS a, MIN(e.co_ano) AS b FROM starts s JOIN ends e
  ON s.co_ncm = e.co_ncm AND s.cod_pais = e.cod_pais AND e.co_ano >= s.co_ano GROUP BY s.co_sh2, s.co_ncm, s.cod_pais, s.co_ano),
y AS (SELECT MIN(co_ano) AS first, MAX(co_ano) AS last FROM ({FACT_SQL}) g),
k AS (SELECT co_sh2, b - a + 1 AS n, b < last AS over FROM spells, y WHERE a > first),
c AS (SELECT co_sh2, UNNEST(range(1, MAX(n) + 1)) AS years FROM k GROUP BY co_sh2),
r AS (SELECT c.co_sh2, years, COUNT(*) FILTER (WHERE n >= years) AS at_risk, COUNT(*) FILTER (WHERE n = years AND over) AS ended
  FROM c JOIN k ON c.co_sh2 IS NOT DISTINCT FROM k.co_sh2 GROUP BY ALL)
SELECT co_sh2, CAST(years AS INTEGER) AS years, at_risk, ended,
  PRODUCT(1 - ended / at_risk) OVER (PARTITION BY co_sh2 ORDER BY years) AS survival FROM r"""


def state_growth_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's yearly export growth: the country's, that of its product mix, and its own."""
    return products.state_growth_sources(_chaptered(Landing(spark, source_dir), "sg_uf_ncm"))


STATE_GROWTH_SOURCES_SQL = f"""
WITH x AS (SELECT co_ano, sg_uf_ncm, COALESCE(co_sh2, -1) AS ch, SUM(vl_fob_expo)::DOUBLE AS v FROM ({FACT_CHAPTER_SQL}) f GROUP BY ALL),
s AS (SELECT co_ano, sg_uf_ncm, SUM(v) AS v FROM x GROUP BY ALL),
h AS (SELECT co_ano, ch, SUM(v) AS v FROM x GROUP BY ALL),
c AS (SELECT co_ano, SUM(v) AS v FROM x GROUP BY ALL),
g AS (SELECT n.co_ano, n.v / b.v - 1 AS g FROM c n JOIN c b ON b.co_ano = n.co_ano - 1 WHERE b.v > 0),
m AS (SELECT g.co_ano, x.sg_uf_ncm, SUM(x.v * (COALESCE(n.v, 0) / b.v - 1 - g.g)) AS m
  FROM g JOIN x ON x.co_ano = g.co_ano - 1 JOIN h b ON b.co_ano = x.co_ano AND b.ch = x.ch AND b.v <> 0
  LEFT JOIN h n ON n.co_ano = g.co_ano AND n.ch = x.ch GROUP BY ALL),
r AS (SELECT g.co_ano, b.sg_uf_ncm, COALESCE(n.v, 0) / b.v - 1 AS growth, g.g, COALESCE(m.m, 0) / b.v AS mix
  FROM g JOIN s b ON b.co_ano = g.co_ano - 1 AND b.v > 0
  LEFT JOIN s n ON n.co_ano = g.co_ano AND n.sg_uf_ncm = b.sg_uf_ncm
  LEFT JOIN m ON m.co_ano = g.co_ano AND m.sg_uf_ncm = b.sg_uf_ncm)
SELECT co_ano, sg_uf_ncm, round(growth, 6) AS growth, round(g, 6) AS country_growth, round(mix, 6) AS mix_effect,
  round(growth - g - mix, 6) AS own_effect FROM r"""
