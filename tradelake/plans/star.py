"""Star-schema queries over a landing folder: the fact, the lookups, the report.

Each function takes ``(spark, source_dir, ...)`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the landing tables (registered as views under their names); the test suite
runs them on DuckDB and compares.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.model import NULL_TOKENS
from tradelake.operators import dimensions as dims
from tradelake.operators import metrics
from tradelake.operators.enrich import product_chapters
from tradelake.operators.fact import fact_as_of
from tradelake.operators.fact import flow_match_summary as _flow_match_summary
from tradelake.plans.inputs import Landing

# ---------------------------------------------------------------- SQL pieces

_TOKENS = "(" + ", ".join("'" + t + "'" for t in NULL_TOKENS) + ")"


def _clean(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END"


def _raw_flow(flow: str, table: str) -> str:
    return (
        f"SELECT '{flow}' AS flow, CO_ANO, CO_MES, CO_NCM, {_clean('SG_UF_NCM')} AS SG_UF_NCM, "
        f"CO_PAIS, CO_VIA, KG_LIQUIDO, DT_CARGA, "
        f"CAST({_clean('VL_FOB')} AS DECIMAL(18,2)) AS v FROM {table}"
    )


# Every raw row of both flows, null tokens read as NULL, money as decimal.
RAW_ROWS_SQL = f"{_raw_flow('EXP', 'exp_ncm')} UNION ALL {_raw_flow('IMP', 'imp_ncm')}"

# Raw rows that count toward the fact: all four keys present.
COUNTED_ROWS_SQL = (
    f"SELECT * FROM ({RAW_ROWS_SQL}) r WHERE CO_ANO IS NOT NULL AND CO_NCM IS NOT NULL "
    "AND SG_UF_NCM IS NOT NULL AND CO_PAIS IS NOT NULL"
)


def fact_sql(where: str = "TRUE") -> str:
    """SQL of the fact over counted rows that satisfy ``where``."""
    return f"""
SELECT CO_ANO AS co_ano, CO_NCM AS co_ncm, SG_UF_NCM AS sg_uf_ncm, CO_PAIS AS cod_pais,
  CAST(COALESCE(SUM(CASE WHEN flow = 'EXP' THEN v END), 0) AS DECIMAL(18,2)) AS vl_fob_expo,
  CAST(COALESCE(SUM(CASE WHEN flow = 'IMP' THEN v END), 0) AS DECIMAL(18,2)) AS vl_fob_impo
FROM ({COUNTED_ROWS_SQL}) c WHERE {where}
GROUP BY CO_ANO, CO_NCM, SG_UF_NCM, CO_PAIS"""


# The yearly trade fact.
FACT_SQL = fact_sql()

# Country lookup with the alias name aligned.
COUNTRY_SQL = (
    "SELECT CO_PAIS AS co_pais, CASE WHEN NO_PAIS = 'Países Baixos (Holanda)' THEN 'Holanda' "
    "ELSE NO_PAIS END AS no_pais, NO_PAIS_ING AS no_pais_ing FROM pais"
)


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _short(col: str) -> str:
    return _trim(f"split_part({col}, ',', 1)")


# One report row per fact row and lookup match: every key's labels first, then one lookup per key.
ENRICHED_SQL = f"""
WITH headings AS (
  SELECT CO_SH6, ncm_sh.CO_SH2 AS chapter, NO_SH2_POR AS no_sh2_por_oficial, NO_SH6_POR AS no_sh6_por_oficial,
    {_short('NO_SH6_POR')} AS heading_por, {_short('NO_SH6_ING')} AS heading_ing,
    ifnull(no_sh2_curto_por, NO_SH2_POR) AS chapter_por, ifnull(no_sh2_curto_ing, NO_SH2_ING) AS chapter_ing
  FROM ncm_sh LEFT JOIN sh2_labels ON sh2_labels.co_sh2 = ncm_sh.CO_SH2),
product_labels AS (SELECT CO_NCM AS co_ncm, headings.* FROM ncm LEFT JOIN headings ON headings.CO_SH6 = ncm.CO_SH6),
state_labels AS (SELECT SG_UF AS sg_uf_ncm, SG_UF AS sg_uf, 'BR-' || SG_UF AS geo_uf, NO_UF, NO_REGIAO FROM uf),
country_labels AS (SELECT co_pais AS cod_pais, no_pais, no_pais_ing FROM ({COUNTRY_SQL}))
SELECT co_ano, strptime(co_ano || '-01-01', '%Y-%m-%d')::DATE AS dt_ano, vl_fob_expo, vl_fob_impo,
  CAST(vl_fob_expo - vl_fob_impo AS DECIMAL(19,2)) AS vl_saldo,
  sg_uf, geo_uf, NO_UF AS no_uf, NO_REGIAO AS no_regiao, no_pais, no_pais_ing,
  chapter AS co_sh2, chapter_por AS no_sh2_por, chapter_ing AS no_sh2_ing, no_sh2_por_oficial,
  heading_por AS no_sh6_por, heading_ing AS no_sh6_ing, no_sh6_por_oficial
FROM ({FACT_SQL}) LEFT JOIN product_labels USING (co_ncm) LEFT JOIN country_labels USING (cod_pais)
  LEFT JOIN state_labels USING (sg_uf_ncm)"""

# Fact rows with their chapter (NULL when a hop misses).
FACT_CHAPTER_SQL = f"""
SELECT f.*, sh.CO_SH2 AS co_sh2 FROM ({FACT_SQL}) f
LEFT JOIN ncm n ON f.co_ncm = n.CO_NCM LEFT JOIN ncm_sh sh ON n.CO_SH6 = sh.CO_SH6"""


def hhi_sql(source: str, by: str, entity: str, value: str) -> str:
    """HHI of ``value`` across ``entity`` per ``by``, exact rounding half up."""
    return f"""
WITH e AS (SELECT {by}, {entity}, SUM({value}) AS e FROM ({source}) x GROUP BY {by}, {entity}),
g AS (SELECT {by}, SUM(CAST(e * 100 AS HUGEINT) * CAST(e * 100 AS HUGEINT)) AS s2,
        SUM(CAST(e * 100 AS HUGEINT)) AS t FROM e GROUP BY {by})
SELECT {by}, CASE WHEN t <> 0 THEN CAST((s2 * 20000 + t * t) // (2 * t * t) AS BIGINT) END AS hhi
FROM g"""


# -------------------------------------------------------------- fact queries


def build_fact(spark: SparkSession, source_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    """The yearly trade fact from raw export and import rows.

    One row per (co_ano, co_ncm, sg_uf_ncm, cod_pais) with the summed export
    and import FOB values; rows with a missing key are dropped, repeats count.
    """
    return Landing(spark, source_dir).fact(years)


BUILD_FACT_SQL = FACT_SQL


def fact_as_of_load_date(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """The fact built only from raw rows landed by ``cutoff``.

    Without a cutoff, the start of the latest load year is used.
    """
    land = Landing(spark, source_dir)
    if cutoff is None:
        cutoff = default_cutoff(land)
    return fact_as_of(land.flows(), cutoff)


def default_cutoff(land: Landing) -> datetime.datetime:
    """1 January of the latest year in which rows landed."""
    years = [df.agg(F.max(F.year("DT_CARGA"))).first()[0] for df in land.flows().values()]
    return datetime.datetime(int(max(y for y in years if y is not None)), 1, 1)


_DEFAULT_CUTOFF_SQL = (
    "(SELECT make_timestamp(CAST(max(y) AS BIGINT), 1, 1, 0, 0, 0) FROM "
    "(SELECT year(DT_CARGA) AS y FROM exp_ncm UNION ALL SELECT year(DT_CARGA) FROM imp_ncm))"
)
FACT_AS_OF_LOAD_DATE_SQL = fact_sql(f"DT_CARGA <= {_DEFAULT_CUTOFF_SQL}")


def flow_match_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, fact rows from exports only, imports only, or both flows."""
    land = Landing(spark, source_dir)
    return _flow_match_summary(land.flows())


FLOW_MATCH_SUMMARY_SQL = f"""
WITH k AS (SELECT CO_ANO, CO_NCM, SG_UF_NCM, CO_PAIS,
    COUNT(*) FILTER (WHERE flow = 'EXP') AS ne, COUNT(*) FILTER (WHERE flow = 'IMP') AS ni
  FROM ({COUNTED_ROWS_SQL}) c GROUP BY ALL)
SELECT CO_ANO AS co_ano, COUNT(*) AS fact_rows,
  COUNT(*) FILTER (WHERE ne > 0 AND ni = 0) AS export_only,
  COUNT(*) FILTER (WHERE ni > 0 AND ne = 0) AS import_only,
  COUNT(*) FILTER (WHERE ne > 0 AND ni > 0) AS both
FROM k GROUP BY CO_ANO"""


# --------------------------------------------------------------- dimensions


def conform_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country dimension as stored: codes and names, alias name aligned."""
    return Landing(spark, source_dir).countries()


CONFORM_COUNTRY_SQL = COUNTRY_SQL


def conform_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state dimension as stored: code, name and region."""
    return Landing(spark, source_dir).states()


CONFORM_STATE_SQL = "SELECT SG_UF AS sg_uf, NO_UF AS no_uf, NO_REGIAO AS no_regiao FROM uf"


def conform_ncm(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension as stored: code, six-digit heading and names."""
    return Landing(spark, source_dir).products()


CONFORM_NCM_SQL = (
    "SELECT CO_NCM AS co_ncm, CO_SH6 AS co_sh6, NO_NCM_POR AS no_ncm_por, NO_NCM_ING AS no_ncm_ing FROM ncm"
)


def conform_sh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product-hierarchy dimension as stored."""
    return Landing(spark, source_dir).hierarchy()


CONFORM_SH_SQL = (
    "SELECT CO_SH6 AS co_sh6, NO_SH6_POR AS no_sh6_por, NO_SH6_ING AS no_sh6_ing, CO_SH4 AS co_sh4, "
    "NO_SH4_POR AS no_sh4_por, NO_SH4_ING AS no_sh4_ing, CO_SH2 AS co_sh2, NO_SH2_POR AS no_sh2_por, "
    "NO_SH2_ING AS no_sh2_ing FROM ncm_sh"
)


def sh6_short_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short six-digit heading names: the official name up to its first comma."""
    return dims.sh6_short_labels(Landing(spark, source_dir).hierarchy())


SH6_SHORT_LABELS_SQL = (
    f"SELECT CO_SH6 AS co_sh6, {_short('NO_SH6_POR')} AS no_sh6_por, {_short('NO_SH6_ING')} AS no_sh6_ing, "
    "NO_SH6_POR AS no_sh6_por_oficial FROM ncm_sh"
)


def chapter_labels_resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every chapter with its report label: curated short label, else official name."""
    land = Landing(spark, source_dir)
    return dims.chapter_labels_resolved(land.hierarchy(), land.labels())


CHAPTER_LABELS_RESOLVED_SQL = """
WITH ch AS (SELECT CO_SH2, min(NO_SH2_POR) AS por, min(NO_SH2_ING) AS ing FROM ncm_sh GROUP BY CO_SH2)
SELECT ch.CO_SH2 AS co_sh2, COALESCE(l.no_sh2_curto_por, ch.por) AS no_sh2_por,
  COALESCE(l.no_sh2_curto_ing, ch.ing) AS no_sh2_ing, ch.por AS no_sh2_por_oficial,
  l.co_sh2 IS NOT NULL AS has_label
FROM ch LEFT JOIN sh2_labels l ON ch.CO_SH2 = l.co_sh2"""


def dimension_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup codes listed more than once, and whether their rows are identical."""
    land = Landing(spark, source_dir)
    return dims.dimension_key_duplicates(
        {
            "pais": (land.table("pais"), "CO_PAIS"),
            "uf": (land.table("uf"), "SG_UF"),
            "ncm": (land.table("ncm"), "CO_NCM"),
            "ncm_sh": (land.table("ncm_sh"), "CO_SH6"),
            "sh2_labels": (land.table("sh2_labels"), "co_sh2"),
        }
    )


DIMENSION_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, CAST(SUM(n) AS BIGINT) AS copies,
  COUNT(*) = 1 AS identical
FROM (SELECT *, COUNT(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY ALL) x
GROUP BY {k} HAVING SUM(n) > 1"""
    for t, k in (
        ("pais", "CO_PAIS"),
        ("uf", "SG_UF"),
        ("ncm", "CO_NCM"),
        ("ncm_sh", "CO_SH6"),
        ("sh2_labels", "co_sh2"),
    )
)


# --------------------------------------------------------------- the report


def trading_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report's flat row per fact row, with readable labels and balance."""
    return Landing(spark, source_dir).enriched()


TRADING_ENRICHED_SQL = ENRICHED_SQL


def country_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """HHI of export-partner concentration per year, by country code."""
    return metrics.concentration(Landing(spark, source_dir).fact_by("co_ano", "cod_pais"), "co_ano", "cod_pais", "vl_fob_expo")


COUNTRY_CONCENTRATION_SQL = hhi_sql(FACT_SQL, "co_ano", "cod_pais", "vl_fob_expo")


def import_partner_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """HHI of import-partner concentration per year, by country code."""
    return metrics.concentration(Landing(spark, source_dir).fact_by("co_ano", "cod_pais"), "co_ano", "cod_pais", "vl_fob_impo")


IMPORT_PARTNER_CONCENTRATION_SQL = hhi_sql(FACT_SQL, "co_ano", "cod_pais", "vl_fob_impo")


def product_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """HHI of export concentration across product chapters per year."""
    land = Landing(spark, source_dir)
    chaptered = product_chapters(land.fact_by("co_ano", "co_ncm"), land.products(), land.hierarchy())
    return metrics.concentration(chaptered, "co_ano", "co_sh2", "vl_fob_expo")


PRODUCT_CONCENTRATION_SQL = hhi_sql(FACT_CHAPTER_SQL, "co_ano", "co_sh2", "vl_fob_expo")


def state_partner_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """HHI of export-partner concentration per state and year, with partner count."""
    fact = Landing(spark, source_dir).fact_by("co_ano", "sg_uf_ncm", "cod_pais")
    return metrics.concentration(fact, ["co_ano", "sg_uf_ncm"], "cod_pais", "vl_fob_expo", positive_count="partners")


STATE_PARTNER_CONCENTRATION_SQL = f"""
WITH e AS (SELECT co_ano, sg_uf_ncm, cod_pais, SUM(vl_fob_expo) AS e FROM ({FACT_SQL}) f GROUP BY ALL),
g AS (SELECT co_ano, sg_uf_ncm, SUM(CAST(e * 100 AS HUGEINT) * CAST(e * 100 AS HUGEINT)) AS s2,
  SUM(CAST(e * 100 AS HUGEINT)) AS t, COUNT(*) FILTER (WHERE e > 0) AS partners FROM e GROUP BY ALL)
SELECT co_ano, sg_uf_ncm, CASE WHEN t <> 0 THEN CAST((s2 * 20000 + t * t) // (2 * t * t) AS BIGINT) END AS hhi,
  CAST(partners AS BIGINT) AS partners FROM g"""


def country_alias_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country codes that probably name the same country, by how little their names differ."""
    names = Landing(spark, source_dir).table("pais").select(F.col("CO_PAIS").alias("co_pais"), F.col("NO_PAIS").alias("no_pais"))
    return dims.country_alias_candidates(names)


COUNTRY_ALIAS_CANDIDATES_SQL = """
WITH e AS (SELECT DISTINCT CO_PAIS AS code, NO_PAIS AS name, strip_accents(lower(NO_PAIS)) AS bare FROM pais),
p AS (SELECT code, name, split_part(bare, '(', 1) AS part FROM e
  UNION ALL SELECT code, name, regexp_extract(bare, '\\(([^)]*)', 1) FROM e),
f AS (SELECT code, name, trim(regexp_replace(part, '[^\\pL\\pN]+', ' ', 'g')) AS form FROM p)
SELECT a.code AS code_a, a.name AS name_a, b.code AS code_b, b.name AS name_b,
  CAST(MIN(levenshtein(a.form, b.form)) AS INTEGER) AS distance
FROM f a JOIN f b ON a.code < b.code AND a.form <> '' AND b.form <> ''
  AND 5 * levenshtein(a.form, b.form) <= greatest(length(a.form), length(b.form)) GROUP BY ALL"""
