"""Dashboard queries: headline figures, filters, top lists, maps and trends.

Each reads the enriched report built from the landing folder; totals sum its
rows straight from the raw flows, without building the fact. Parameters that
the dashboard chooses at run time have defaults taken from the data (the
latest year, the largest exporting state) so each query can run unattended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import reports
from tradelake.plans.inputs import Landing
from tradelake.plans.star import ENRICHED_SQL, FACT_SQL


def _sum3_sql(by: str, where: str = "TRUE") -> str:
    return f"""
SELECT {by}, CAST(COALESCE(SUM(vl_fob_expo), 0) AS DECIMAL(28,2)) AS expo,
  CAST(COALESCE(SUM(vl_fob_impo), 0) AS DECIMAL(28,2)) AS impo,
  CAST(COALESCE(SUM(vl_fob_expo), 0) - COALESCE(SUM(vl_fob_impo), 0) AS DECIMAL(29,2)) AS saldo
FROM ({ENRICHED_SQL}) e WHERE {where} GROUP BY {by}"""


def kpi_totals(
    spark: SparkSession, source_dir: str, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Total exports, imports and balance over a range of years (default all)."""
    return reports.kpi_totals(Landing(spark, source_dir).enriched_rows(), first_year, last_year)


KPI_TOTALS_SQL = f"""
SELECT CAST(COALESCE(SUM(vl_fob_expo), 0) AS DECIMAL(28,2)) AS total_expo,
  CAST(COALESCE(SUM(vl_fob_impo), 0) AS DECIMAL(28,2)) AS total_impo,
  CAST(COALESCE(SUM(vl_fob_expo), 0) - COALESCE(SUM(vl_fob_impo), 0) AS DECIMAL(29,2)) AS balance
FROM ({ENRICHED_SQL}) e"""


def state_filter(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """The enriched report for one state code, or every row when none is chosen."""
    return reports.state_filter(Landing(spark, source_dir).enriched(), state)


STATE_FILTER_SQL = ENRICHED_SQL


def top_partners(
    spark: SparkSession,
    source_dir: str,
    measure: str = "vl_fob_expo",
    n: int = 10,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """The N largest partner names by a measure of the enriched report."""
    return reports.top_partners(Landing(spark, source_dir).enriched_rows(), measure, n, first_year, last_year)


TOP_PARTNERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value DESC, no_pais ASC NULLS LAST) AS INTEGER) AS rank, no_pais, value
FROM (SELECT no_pais, CAST(COALESCE(SUM(vl_fob_expo), 0) AS DECIMAL(29,2)) AS value FROM ({ENRICHED_SQL}) e
  GROUP BY no_pais) s
ORDER BY value DESC, no_pais ASC NULLS LAST LIMIT 10"""


def top_products(
    spark: SparkSession,
    source_dir: str,
    label: str = "no_sh2_por",
    measure: str = "vl_fob_expo",
    n: int = 10,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """The N largest product labels (chapter or heading) by a measure."""
    return reports.top_products(Landing(spark, source_dir).enriched_rows(), label, measure, n, first_year, last_year)


TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value DESC, label ASC NULLS LAST) AS INTEGER) AS rank, label, value
FROM (SELECT no_sh2_por AS label, CAST(COALESCE(SUM(vl_fob_expo), 0) AS DECIMAL(29,2)) AS value
  FROM ({ENRICHED_SQL}) e GROUP BY no_sh2_por) s
ORDER BY value DESC, label ASC NULLS LAST LIMIT 10"""


def state_map_totals(
    spark: SparkSession, source_dir: str, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Totals per ISO state code and name, for the dashboard map."""
    return reports.state_map_totals(Landing(spark, source_dir).enriched_rows(), first_year, last_year)


STATE_MAP_TOTALS_SQL = _sum3_sql("geo_uf, no_uf")


def largest_exporting_state(land: Landing) -> str:
    """The state code with the largest exports over the fact (ties: first code)."""
    fact = land.fact_by("sg_uf_ncm")
    row = (
        fact.groupBy("sg_uf_ncm")
        .agg(F.sum("vl_fob_expo").alias("e"))
        .orderBy(F.col("e").desc(), F.col("sg_uf_ncm").asc())
        .first()
    )
    return row["sg_uf_ncm"]


_LARGEST_STATE_SQL = f"""(SELECT sg_uf_ncm FROM ({FACT_SQL}) f GROUP BY sg_uf_ncm
  ORDER BY SUM(vl_fob_expo) DESC, sg_uf_ncm LIMIT 1)"""


def state_drilldown(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """One state's trade by year, partner and chapter (default: largest exporter)."""
    land = Landing(spark, source_dir)
    if state is None:
        state = largest_exporting_state(land)
    return reports.state_drilldown(land.enriched_rows(), state)


STATE_DRILLDOWN_SQL = _sum3_sql("co_ano, no_pais, co_sh2, no_sh2_por", f"sg_uf = {_LARGEST_STATE_SQL}")


def _latest_year(land: Landing) -> int:
    return int(land.fact_by("co_ano").agg(F.max("co_ano")).first()[0])


def period_comparison(
    spark: SparkSession, source_dir: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Partner exports in start..end against the preceding span of equal length.

    Default: the latest five years against the five before them.
    """
    land = Landing(spark, source_dir)
    if end is None:
        end = _latest_year(land)
    if start is None:
        start = int(end) - 4
    return reports.period_comparison(land.enriched_rows(), start, end)


PERIOD_COMPARISON_SQL = f"""
WITH y AS (SELECT max(co_ano) AS e FROM ({FACT_SQL}) f),
s AS (SELECT no_pais,
   CAST(COALESCE(SUM(vl_fob_expo) FILTER (WHERE co_ano >= (SELECT e - 4 FROM y)), 0) AS DECIMAL(28,2)) AS current_expo,
   CAST(COALESCE(SUM(vl_fob_expo) FILTER (WHERE co_ano < (SELECT e - 4 FROM y)), 0) AS DECIMAL(28,2)) AS previous_expo
  FROM ({ENRICHED_SQL}) e WHERE co_ano BETWEEN (SELECT e - 9 FROM y) AND (SELECT e FROM y) GROUP BY no_pais)
SELECT no_pais, current_expo, previous_expo, CAST(current_expo - previous_expo AS DECIMAL(29,2)) AS change,
  CAST(current_expo - previous_expo AS DOUBLE) / NULLIF(CAST(previous_expo AS DOUBLE), 0) AS change_ratio
FROM s"""


def yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports, imports and balance per year, for the history chart."""
    return reports.yearly_trend(Landing(spark, source_dir).enriched_rows())


YEARLY_TREND_SQL = f"""
SELECT co_ano, make_date(CAST(co_ano AS INTEGER), 1, 1) AS dt_ano, expo, impo, saldo
FROM ({_sum3_sql('co_ano')}) t"""


def balance_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports, imports and balance per region of the state, per year."""
    return reports.balance_by_region(Landing(spark, source_dir).enriched_rows())


BALANCE_BY_REGION_SQL = _sum3_sql("co_ano, no_regiao")
