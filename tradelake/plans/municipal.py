"""Trade by municipality: its monthly load, and where goods come from against where companies sit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import safe_ratio, sum_money
from tradelake.model import EXPORT, MUNICIPALITY, TRADE_BY_MUNICIPALITY
from tradelake.operators.enrich import product_chapters
from tradelake.operators.fact import fact_rollup
from tradelake.operators.joins import bounded_broadcast
from tradelake.plans import jobs
from tradelake.plans.inputs import Landing
from tradelake.plans.star import fact_sql
from tradelake.session import run_folder


def municipal_trade_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the municipal dataset, every landed year and its lookup; read the fact back with municipality names.

    The lookup is replaced in full and the fact year by year, so a rerun changes
    nothing. The state is the flow's own text, also where the lookup names
    another; a municipality that the lookup lacks has a NULL name.
    """
    wh = warehouse or run_folder(spark, "warehouse")
    landing = Landing(spark, source_dir, TRADE_BY_MUNICIPALITY)
    jobs.refresh_dimensions(spark, landing, wh)
    jobs.backfill(spark, landing, wh)
    fact = jobs.read_fact(spark, wh, TRADE_BY_MUNICIPALITY)
    names = bounded_broadcast(jobs.read_dimension(spark, wh, MUNICIPALITY).select("co_mun", "no_mun"))
    keys = TRADE_BY_MUNICIPALITY.fact_keys
    return fact.join(names, "co_mun", "left").select(*keys, "no_mun", "vl_fob_expo", "vl_fob_impo")


def company_and_origin_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports per year, heading and state: by where the goods come from and by where the company sits.

    Both datasets are summed from raw rows by their own keys first, so the
    product lookups join a few rows per product. Their totals differ, so each also
    has its share of the year and heading; NULL when that total is 0.
    """
    origin_land, company_land = Landing(spark, source_dir), Landing(spark, source_dir, TRADE_BY_MUNICIPALITY)
    exports = {EXPORT: origin_land.flows()[EXPORT]}
    by_product = fact_rollup(exports, ["co_ano", "co_ncm", "sg_uf_ncm"], origin_land.spec)
    origin = product_chapters(by_product, origin_land.products(), origin_land.hierarchy(), levels=True)
    exports = {EXPORT: company_land.flows()[EXPORT]}
    company = fact_rollup(exports, ["co_ano", "co_sh4", "sg_uf_mun"], company_land.spec)

    none = F.lit(None).cast("decimal(18,2)")
    both = origin.select(
        "co_ano", "co_sh4", F.col("sg_uf_ncm").alias("sg_uf"), F.col("vl_fob_expo").alias("o"), none.alias("c")
    ).unionByName(
        company.select("co_ano", "co_sh4", F.col("sg_uf_mun").alias("sg_uf"), none.alias("o"), F.col("vl_fob_expo").alias("c"))
    )
    sums = both.groupBy("co_ano", "co_sh4", "sg_uf").agg(sum_money("o").alias("origin_fob"), sum_money("c").alias("company_fob"))
    heading = Window.partitionBy("co_ano", "co_sh4")  # at most one row per state
    return sums.withColumns(
        {f"{side}_share": safe_ratio(F.col(f"{side}_fob"), F.sum(f"{side}_fob").over(heading)) for side in ("origin", "company")}
    )


def _municipal_sql(flow_table: str, flow: str) -> str:
    tokens = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None')"
    return f"""SELECT '{flow}' AS flow, CO_ANO, CO_SH4, CASE WHEN SG_UF_MUN NOT IN {tokens} THEN SG_UF_MUN END AS uf, CO_MUN,
  CO_PAIS, CAST(CASE WHEN VL_FOB NOT IN {tokens} THEN VL_FOB END AS DECIMAL(18,2)) AS v FROM {flow_table}"""


# Rows of the municipal flows that have every key.
MUNICIPAL_ROWS_SQL = f"""
SELECT * FROM ({_municipal_sql("exp_mun", "EXP")} UNION ALL {_municipal_sql("imp_mun", "IMP")})
WHERE CO_ANO IS NOT NULL AND CO_SH4 IS NOT NULL AND uf IS NOT NULL AND CO_MUN IS NOT NULL AND CO_PAIS IS NOT NULL"""

# The municipal fact with each municipality's name.
MUNICIPAL_TRADE_REFRESH_SQL = f"""
SELECT CO_ANO AS co_ano, CO_SH4 AS co_sh4, uf AS sg_uf_mun, r.CO_MUN AS co_mun, CO_PAIS AS cod_pais, NO_MUN AS no_mun,
  CAST(COALESCE(SUM(v) FILTER (WHERE flow = 'EXP'), 0) AS DECIMAL(18,2)) AS vl_fob_expo,
  CAST(COALESCE(SUM(v) FILTER (WHERE flow = 'IMP'), 0) AS DECIMAL(18,2)) AS vl_fob_impo
FROM ({MUNICIPAL_ROWS_SQL}) r LEFT JOIN mun ON mun.CO_MUN = r.CO_MUN GROUP BY ALL"""

# Exports by the goods' state and by the company's state, with shares of the year and heading.
COMPANY_AND_ORIGIN_STATES_SQL = f"""
WITH sides AS (
  SELECT co_ano, sh.CO_SH4 AS co_sh4, sg_uf_ncm AS sg_uf, vl_fob_expo AS o, 0 AS c FROM ({fact_sql("flow = 'EXP'")}) f
  LEFT JOIN ncm n ON f.co_ncm = n.CO_NCM LEFT JOIN ncm_sh sh ON n.CO_SH6 = sh.CO_SH6
  UNION ALL SELECT CO_ANO, CO_SH4, uf, 0, COALESCE(v, 0) FROM ({MUNICIPAL_ROWS_SQL}) WHERE flow = 'EXP'),
sums AS (SELECT co_ano, co_sh4, sg_uf, SUM(o) AS o, SUM(c) AS c FROM sides GROUP BY ALL),
totals AS (SELECT co_ano, co_sh4, SUM(o) AS o_all, SUM(c) AS c_all FROM sums GROUP BY ALL)
SELECT s.co_ano, s.co_sh4, sg_uf, CAST(o AS DECIMAL(18,2)) AS origin_fob, CAST(c AS DECIMAL(18,2)) AS company_fob,
  CAST(o AS DOUBLE) / NULLIF(CAST(o_all AS DOUBLE), 0) AS origin_share,
  CAST(c AS DOUBLE) / NULLIF(CAST(c_all AS DOUBLE), 0) AS company_share
FROM sums s JOIN totals t ON s.co_ano = t.co_ano AND s.co_sh4 IS NOT DISTINCT FROM t.co_sh4"""
