"""The star as named catalog tables, with report views that resolve them by name.

The tables and views are set up once. Every later load goes through the catalog,
so any session that shares it sees the new rows at once, without repairing
partitions or publishing the views again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.model import CHAPTER_LABELS, GEO_PREFIX, TRADE_BY_PRODUCT
from tradelake.operators import dimensions as dims
from tradelake.plans.inputs import Landing
from tradelake.plans.jobs import NullKeyError, create_star_schema, enforce_not_null
from tradelake.plans.partners import TOP_PARTNER_BY_YEAR_SQL
from tradelake.plans.star import COUNTRY_CONCENTRATION_SQL, ENRICHED_SQL, FACT_SQL
from tradelake.session import run_folder

_SHORT = r"regexp_replace(substring_index({0}, ',', 1), r'(?U)^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '')"

# Product labels are worked out once per heading, then hung on the fact rows.
ENRICHED_VIEW = f"""
WITH headings AS (
  SELECT h.co_sh6, h.co_sh2, ifnull(no_sh2_curto_por, no_sh2_por) AS chapter, ifnull(no_sh2_curto_ing, no_sh2_ing) AS chapter_ing,
    no_sh2_por AS chapter_official, no_sh6_por AS official,
    {_SHORT.format("no_sh6_por")} AS heading, {_SHORT.format("no_sh6_ing")} AS heading_ing
  FROM {{db}}.d_sh h LEFT JOIN {{db}}.sh2_labels l ON l.co_sh2 = h.co_sh2),
products AS (SELECT co_ncm, headings.* FROM {{db}}.d_ncm n LEFT JOIN headings ON headings.co_sh6 = n.co_sh6)
SELECT co_ano, make_date(CAST(co_ano AS INT), 1, 1) AS dt_ano, sg_uf, concat('{GEO_PREFIX}', sg_uf) AS geo_uf, no_uf, no_regiao,
  no_pais, no_pais_ing, co_sh2, chapter AS no_sh2_por, chapter_ing AS no_sh2_ing, chapter_official AS no_sh2_por_oficial,
  heading AS no_sh6_por, heading_ing AS no_sh6_ing, official AS no_sh6_por_oficial,
  vl_fob_expo, vl_fob_impo, vl_fob_expo - vl_fob_impo AS vl_saldo
FROM {{db}}.f_trading f LEFT JOIN products USING (co_ncm)
  LEFT JOIN {{db}}.d_country c ON c.co_pais = f.cod_pais LEFT JOIN {{db}}.d_state s ON s.sg_uf = f.sg_uf_ncm"""

# Sums of whole cents, so that the squares and the index are exact.
CONCENTRATION_VIEW = """
WITH partners AS (SELECT co_ano, cod_pais, CAST(SUM(vl_fob_expo) * 100 AS DECIMAL(38,0)) AS e FROM {db}.f_trading GROUP BY co_ano, cod_pais),
years AS (SELECT co_ano, CAST(SUM(e * e) AS DECIMAL(38,0)) AS squares, CAST(SUM(e) AS DECIMAL(38,0)) AS total FROM partners GROUP BY co_ano)
SELECT co_ano, {index} AS hhi FROM years"""

TOP_PARTNER_VIEW = """
WITH codes AS (SELECT co_ano, cod_pais, SUM(vl_fob_expo) AS expo FROM {db}.f_trading GROUP BY co_ano, cod_pais),
names AS (SELECT co_ano, no_pais, SUM(expo) AS expo FROM codes LEFT JOIN {db}.d_country ON co_pais = cod_pais GROUP BY co_ano, no_pais),
ranked AS (SELECT *, SUM(expo) OVER (PARTITION BY co_ano) AS total,
  row_number() OVER (PARTITION BY co_ano ORDER BY expo DESC, no_pais ASC NULLS LAST) AS place FROM names)
SELECT co_ano, no_pais, CAST(expo AS DECIMAL(18,2)) AS expo, try_divide(CAST(expo AS DOUBLE), CAST(total AS DOUBLE)) AS share
FROM ranked WHERE place = 1"""


def _index(squares: str, total: str) -> str:
    """The concentration index as SQL: four digits of a long division, then half up."""
    whole, rest, digits = f"({total} * {total})", squares, []
    for k in range(3, -1, -1):
        digits.append(f"CAST({rest} * 10 AS DECIMAL(38,0)) div {whole} * {10**k}")
        rest = f"(CAST({rest} * 10 AS DECIMAL(38,0)) % {whole})"
    rounded = f"{' + '.join(digits)} + if({rest} * 2 >= {whole}, 1, 0)"
    return f"CASE WHEN {total} <> 0 THEN CAST({rounded} AS BIGINT) END"


def publish_views(spark: SparkSession, database: str) -> None:
    """Create or replace the three report views; each names the star's tables."""
    views = {
        "v_trading_enriched": ENRICHED_VIEW,
        "v_country_concentration": CONCENTRATION_VIEW.replace("{index}", _index("squares", "total")),
        "v_top_partner_by_year": TOP_PARTNER_VIEW,
    }
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql.replace('{db}', database)}")


def load_lookup(df: DataFrame, table: str, key: str) -> None:
    """Replace a named lookup. Keys are read first, as an overwrite drops the old rows before it writes."""
    if not df.where(F.col(key).isNull()).isEmpty():
        raise NullKeyError(f"{key} has NULL values; {table} left unchanged")
    names = df.sparkSession.table(table).columns
    df.select(*names).write.insertInto(table, overwrite=True)


def load_years(landing: Landing, database: str, years: Iterable[int]) -> None:
    """Replace the given years of the named fact; years left without rows are removed."""
    spark, table, years = landing.spark, f"{database}.{landing.spec.fact_table}", sorted(set(years))
    rows = enforce_not_null(landing.fact(years), landing.spec.fact_keys)
    for year in years:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (co_ano = {int(year)})")
    rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def live_star_reports(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Set up tables and views by name, load the latest year last, and read every year's reports by name."""
    warehouse = warehouse or run_folder(spark, "warehouse")
    database = database or f"trade_{warehouse[-12:]}"
    land = Landing(spark, source_dir)
    create_star_schema(spark, warehouse, database)
    for dim in land.spec.dimensions:
        load_lookup(dims.conform(land.table(dim.source), dim, land.spec.renames.get(dim.table, {})), f"{database}.{dim.table}", dim.key)
    load_lookup(land.labels(), f"{database}.{CHAPTER_LABELS.table}", CHAPTER_LABELS.key)
    years = sorted(r[0] for r in land.fact_by("co_ano").select("co_ano").collect())
    load_years(land, database, years[:-1])
    publish_views(spark, database)
    load_years(land, database, years[-1:])

    def per_year(table: str, out: str) -> DataFrame:
        return spark.table(f"{database}.{table}").groupBy("co_ano").agg(F.count("*").alias(out))

    return (
        per_year(TRADE_BY_PRODUCT.fact_table, "fact_rows")
        .join(per_year("v_trading_enriched", "enriched_rows"), "co_ano")
        .join(spark.table(f"{database}.v_country_concentration"), "co_ano")
        .join(spark.table(f"{database}.v_top_partner_by_year"), "co_ano")
    )


LIVE_STAR_REPORTS_SQL = f"""
SELECT co_ano, fact_rows, enriched_rows, hhi, no_pais, expo, share
FROM (SELECT co_ano, COUNT(*) AS fact_rows FROM ({FACT_SQL}) GROUP BY co_ano)
JOIN (SELECT co_ano, COUNT(*) AS enriched_rows FROM ({ENRICHED_SQL}) GROUP BY co_ano) USING (co_ano)
JOIN ({COUNTRY_CONCENTRATION_SQL}) USING (co_ano) JOIN ({TOP_PARTNER_BY_YEAR_SQL}) USING (co_ano)"""
