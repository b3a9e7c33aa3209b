"""Queries over raw flow rows: monthly series, modes, unit values, repeats, lateness.

These read columns the fact drops (month, weight, transport mode, freight,
load time). Defaults for cutoffs come from the data's load times.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.model import EXPORT, IMPORT
from tradelake.operators import rows
from tradelake.operators.joins import bounded_broadcasts
from tradelake.operators.fact import counted_flow_rows
from tradelake.plans.inputs import Landing
from tradelake.plans.star import COUNTED_ROWS_SQL, RAW_ROWS_SQL, _clean, fact_sql


def _counted(land: Landing, *extra: str) -> DataFrame:
    return land.counted(extra=extra)


def _monthly(land: Landing) -> DataFrame:
    return rows.monthly_totals(_counted(land, "CO_MES"))


_MONTHLY_SQL = f"""
SELECT CO_ANO AS co_ano, CO_MES AS co_mes,
  CAST(COALESCE(SUM(v) FILTER (WHERE flow = 'EXP'), 0) AS DECIMAL(18,2)) AS expo,
  CAST(COALESCE(SUM(v) FILTER (WHERE flow = 'IMP'), 0) AS DECIMAL(18,2)) AS impo
FROM ({COUNTED_ROWS_SQL}) c GROUP BY CO_ANO, CO_MES"""


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports and imports per month from counted raw rows."""
    return _monthly(Landing(spark, source_dir))


MONTHLY_TREND_SQL = _MONTHLY_SQL


def year_to_date_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running year-to-date exports and imports through each month 1..12."""
    return rows.year_to_date(_monthly(Landing(spark, source_dir)))


YEAR_TO_DATE_TOTALS_SQL = f"""
WITH m AS ({_MONTHLY_SQL}), g AS (SELECT DISTINCT co_ano, CAST(t AS BIGINT) AS co_mes FROM m, range(1, 13) r(t))
SELECT g.co_ano, g.co_mes,
  CAST(COALESCE(SUM(m.expo), 0) AS DECIMAL(18,2)) AS ytd_expo, CAST(COALESCE(SUM(m.impo), 0) AS DECIMAL(18,2)) AS ytd_impo
FROM g LEFT JOIN m ON m.co_ano = g.co_ano AND m.co_mes <= g.co_mes GROUP BY g.co_ano, g.co_mes"""


def rolling_12_month_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports over the trailing twelve calendar months at each month present."""
    return rows.rolling_months(_monthly(Landing(spark, source_dir)), "expo", 12)


ROLLING_12_MONTH_EXPORTS_SQL = f"""
WITH m AS (SELECT *, co_ano * 12 + co_mes - 1 AS idx FROM ({_MONTHLY_SQL}) x)
SELECT a.co_ano, a.co_mes, CAST(SUM(b.expo) AS DECIMAL(18,2)) AS expo_12m, CAST(COUNT(*) AS INTEGER) AS months_with_data
FROM m a JOIN m b ON b.idx BETWEEN a.idx - 11 AND a.idx GROUP BY a.co_ano, a.co_mes"""


def transport_mode_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """FOB per transport mode, flow and year, with each mode's share."""
    return rows.transport_mode_split(_counted(Landing(spark, source_dir), "CO_VIA"))


TRANSPORT_MODE_SPLIT_SQL = f"""
WITH g AS (SELECT flow, CO_ANO AS co_ano, CO_VIA AS co_via, CAST(COALESCE(SUM(v), 0) AS DECIMAL(18,2)) AS fob
  FROM ({COUNTED_ROWS_SQL}) c GROUP BY ALL)
SELECT *, CAST(fob AS DOUBLE) / NULLIF(CAST(SUM(fob) OVER (PARTITION BY flow, co_ano) AS DOUBLE), 0) AS share FROM g"""


def import_cif_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import cost with freight and insurance per partner code and year."""
    land = Landing(spark, source_dir)
    imports = counted_flow_rows({IMPORT: land.flows()[IMPORT]}, land.spec, extra=("VL_FRETE", "VL_SEGURO"))
    return rows.import_cif_value(imports)


IMPORT_CIF_VALUE_SQL = f"""
WITH r AS (SELECT CO_ANO, CO_PAIS, CAST({_clean('VL_FOB')} AS DECIMAL(18,2)) AS fob,
    CAST({_clean('VL_FRETE')} AS DECIMAL(18,2)) AS fr, CAST({_clean('VL_SEGURO')} AS DECIMAL(18,2)) AS ins
  FROM imp_ncm WHERE CO_ANO IS NOT NULL AND CO_NCM IS NOT NULL AND CO_PAIS IS NOT NULL
    AND {_clean('SG_UF_NCM')} IS NOT NULL),
g AS (SELECT CO_ANO AS co_ano, CO_PAIS AS cod_pais, CAST(COALESCE(SUM(fob), 0) AS DECIMAL(18,2)) AS fob,
  CAST(COALESCE(SUM(fr), 0) AS DECIMAL(18,2)) AS freight, CAST(COALESCE(SUM(ins), 0) AS DECIMAL(18,2)) AS insurance
  FROM r GROUP BY ALL)
SELECT *, CAST(fob + freight + insurance AS DECIMAL(18,2)) AS cif FROM g"""


def _priced(land: Landing) -> DataFrame:
    exports = counted_flow_rows({EXPORT: land.flows()[EXPORT]}, land.spec, extra=("CO_MES", "KG_LIQUIDO"))
    return rows.priced_rows(exports)


_PRICED_SQL = f"""
SELECT *, CAST(v AS DOUBLE) / CAST(KG_LIQUIDO AS DOUBLE) AS usd_per_kg FROM ({COUNTED_ROWS_SQL}) c
WHERE flow = 'EXP' AND v IS NOT NULL AND KG_LIQUIDO > 0"""


def unit_value_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export value per kilogram for each product and year."""
    return rows.unit_value_by_product(_priced(Landing(spark, source_dir)))


UNIT_VALUE_BY_PRODUCT_SQL = f"""
SELECT CO_ANO AS co_ano, CO_NCM AS co_ncm, CAST(SUM(v) AS DECIMAL(18,2)) AS fob, CAST(SUM(KG_LIQUIDO) AS BIGINT) AS kg,
  CAST(SUM(v) AS DOUBLE) / CAST(SUM(KG_LIQUIDO) AS DOUBLE) AS usd_per_kg, COUNT(*) AS shipments_rows
FROM ({_PRICED_SQL}) p GROUP BY ALL"""


def unit_value_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export rows priced over ten times (or under a tenth of) their product-year median."""
    return rows.unit_value_outliers(_priced(Landing(spark, source_dir)))


UNIT_VALUE_OUTLIERS_SQL = f"""
WITH p AS ({_PRICED_SQL}),
s AS (SELECT CO_ANO, CO_NCM, median(usd_per_kg) AS m FROM p GROUP BY ALL HAVING COUNT(*) >= 5 AND median(usd_per_kg) > 0)
SELECT p.CO_ANO AS co_ano, p.CO_MES AS co_mes, p.CO_NCM AS co_ncm, p.CO_PAIS AS co_pais, p.SG_UF_NCM AS sg_uf_ncm,
  p.usd_per_kg, s.m AS group_median, p.usd_per_kg / s.m AS ratio
FROM p JOIN s USING (CO_ANO, CO_NCM) WHERE p.usd_per_kg > s.m * 10 OR p.usd_per_kg < s.m / 10"""


def approx_unit_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of export value per kilogram per chapter and year."""
    land = Landing(spark, source_dir)
    priced = _priced(land)
    n, h = bounded_broadcasts(
        land.products().select(F.col("co_ncm").alias("_ncm"), F.col("co_sh6").alias("_sh6")),
        land.hierarchy().select(F.col("co_sh6").alias("_h6"), "co_sh2"),
    )
    chaptered = priced.join(n, priced.CO_NCM == n._ncm, "left").join(h, F.col("_sh6") == F.col("_h6"), "left")
    return rows.approx_unit_value_quantiles(chaptered)


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats among landed flow rows per flow and year, with their surplus FOB."""
    return rows.duplicate_raw_rows(Landing(spark, source_dir).flows())


def _dup_sql(flow: str, table: str) -> str:
    return f"""SELECT '{flow}' AS flow, CO_ANO AS co_ano, CAST(SUM(n) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows,
  CAST(COALESCE(SUM(CAST({_clean('VL_FOB')} AS DECIMAL(18,2)) * (n - 1)), 0) AS DECIMAL(18,2)) AS repeated_fob
FROM (SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL) d GROUP BY CO_ANO"""


DUPLICATE_RAW_ROWS_SQL = f"{_dup_sql('EXP', 'exp_ncm')} UNION ALL {_dup_sql('IMP', 'imp_ncm')}"


def late_rows_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each year's trade landed late, as revisions after the regular load."""
    return rows.late_rows_by_year(Landing(spark, source_dir).flows())


LATE_ROWS_BY_YEAR_SQL = f"""
SELECT flow, CO_ANO AS co_ano, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE lag >= 2) AS late_rows,
  CAST(COALESCE(SUM(v) FILTER (WHERE lag >= 2), 0) AS DECIMAL(18,2)) AS late_fob, CAST(max(lag) AS INTEGER) AS max_lag_months
FROM (SELECT *, (year(DT_CARGA) * 12 + month(DT_CARGA)) - (CO_ANO * 12 + CO_MES) AS lag FROM ({RAW_ROWS_SQL}) r) x
GROUP BY flow, CO_ANO"""


def year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flow and year: months landed, latest load, and whether the year is complete."""
    return rows.year_coverage(Landing(spark, source_dir).flows())


YEAR_COVERAGE_SQL = f"""
SELECT flow, CO_ANO AS co_ano, CAST(COUNT(DISTINCT CO_MES) AS INTEGER) AS months_present, min(CO_MES) AS first_month,
  max(CO_MES) AS last_month, COUNT(DISTINCT CO_MES) = 12 AS complete, COUNT(*) AS rows, max(DT_CARGA) AS last_load
FROM ({RAW_ROWS_SQL}) r GROUP BY flow, CO_ANO"""


def default_cutoffs(land: Landing) -> tuple[datetime.datetime, datetime.datetime]:
    """1 January of the latest load year, and the latest load time."""
    latest = None
    for df in land.flows().values():
        t = df.agg(F.max("DT_CARGA")).first()[0]
        if t is not None and (latest is None or t > latest):
            latest = t
    return datetime.datetime(latest.year, 1, 1), latest


_C2_SQL = "(SELECT max(t) FROM (SELECT DT_CARGA AS t FROM exp_ncm UNION ALL SELECT DT_CARGA FROM imp_ncm))"
_C1_SQL = f"(SELECT make_timestamp(year({_C2_SQL}), 1, 1, 0, 0, 0))"


def refresh_delta(spark: SparkSession, source_dir: str, c1=None, c2=None) -> DataFrame:
    """Fact keys inserted or updated between two load cutoffs.

    Default: from 1 January of the latest load year to the latest load.
    """
    land = Landing(spark, source_dir)
    if c1 is None or c2 is None:
        d1, d2 = default_cutoffs(land)
        c1 = d1 if c1 is None else c1
        c2 = d2 if c2 is None else c2
    return rows.refresh_delta(land.counted(extra=("DT_CARGA",)), c1, c2)


REFRESH_DELTA_SQL = f"""
WITH o AS ({fact_sql(f"DT_CARGA <= {_C1_SQL}")}), n AS ({fact_sql(f"DT_CARGA <= {_C2_SQL}")})
SELECT n.co_ano, n.co_ncm, n.sg_uf_ncm, n.cod_pais, CASE WHEN o.co_ano IS NULL THEN 'insert' ELSE 'update' END AS change,
  o.vl_fob_expo AS old_expo, o.vl_fob_impo AS old_impo, n.vl_fob_expo AS new_expo, n.vl_fob_impo AS new_impo
FROM n LEFT JOIN o USING (co_ano, co_ncm, sg_uf_ncm, cod_pais)
WHERE o.co_ano IS NULL OR o.vl_fob_expo <> n.vl_fob_expo OR o.vl_fob_impo <> n.vl_fob_impo"""


def terms_of_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly price indices of exports and imports and their ratio, apart from changes in volume."""
    return rows.terms_of_trade(_counted(Landing(spark, source_dir), "KG_LIQUIDO"))


# The running product restarts nowhere: a year without a change ends its flow's index.
TERMS_OF_TRADE_SQL = f"""
WITH p AS (SELECT flow, CO_ANO AS y, CO_NCM, SUM(v)::DOUBLE AS v, SUM(KG_LIQUIDO)::DOUBLE AS q FROM ({COUNTED_ROWS_SQL})
  WHERE v > 0 AND KG_LIQUIDO > 0 GROUP BY ALL),
c AS (SELECT flow, y, sqrt(SUM(a.v / a.q * b.q) / SUM(b.v) * SUM(a.v) / SUM(b.v / b.q * a.q)) AS change
  FROM p a JOIN (SELECT flow, y + 1 AS y, CO_NCM, v, q FROM p) b USING (flow, y, CO_NCM) GROUP BY ALL),
base AS (SELECT min(y) AS base FROM (SELECT y FROM p GROUP BY y HAVING COUNT(DISTINCT flow) = 2)),
spine AS (SELECT DISTINCT y, f.flow, base FROM p, base, (VALUES ('EXP'), ('IMP')) f(flow) WHERE y >= base),
i AS (SELECT s.y, s.flow, CASE WHEN COUNT(*) FILTER (WHERE t.y > base AND change IS NULL) = 0
    THEN 100 * COALESCE(product(change) FILTER (WHERE t.y > base), 1) END AS price
  FROM spine s JOIN (SELECT spine.y, spine.flow, change FROM spine LEFT JOIN c ON c.flow = spine.flow AND c.y = spine.y) t
    ON t.flow = s.flow AND t.y <= s.y GROUP BY s.y, s.flow)
SELECT y AS co_ano, max(price) FILTER (WHERE flow = 'EXP') AS export_price, max(price) FILTER (WHERE flow = 'IMP') AS import_price,
  100 * max(price) FILTER (WHERE flow = 'EXP') / max(price) FILTER (WHERE flow = 'IMP') AS terms_of_trade FROM i GROUP BY y"""
