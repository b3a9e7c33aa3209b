"""Load checks over a landing folder, run before (or after) a load writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.model import EXPORT, IMPORT
from tradelake.operators import quality
from tradelake.plans.inputs import Landing
from tradelake.plans.star import COUNTED_ROWS_SQL, FACT_SQL, RAW_ROWS_SQL, _clean
from tradelake.session import run_folder


def validate_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every declared not-null key column of the star's inputs."""
    land = Landing(spark, source_dir)
    flows = land.flows()
    return quality.validate_not_null(
        {land.spec.flows[EXPORT]: flows[EXPORT], land.spec.flows[IMPORT]: flows[IMPORT]},
        {
            "pais": (land.table("pais"), "CO_PAIS"),
            "uf": (land.table("uf"), "SG_UF"),
            "ncm": (land.table("ncm"), "CO_NCM"),
            "ncm_sh": (land.table("ncm_sh"), "CO_SH6"),
            "sh2_labels": (land.table("sh2_labels"), "co_sh2"),
        },
    )


def _nn_flow_sql(table: str) -> str:
    cols = {
        "CO_ANO": "CO_ANO IS NULL",
        "CO_NCM": "CO_NCM IS NULL",
        "SG_UF_NCM": f"{_clean('SG_UF_NCM')} IS NULL",
        "CO_PAIS": "CO_PAIS IS NULL",
    }
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {cond}) AS null_rows, "
        f"COUNT(*) AS total_rows FROM {table}"
        for c, cond in cols.items()
    )


VALIDATE_NOT_NULL_SQL = " UNION ALL ".join(
    [_nn_flow_sql("exp_ncm"), _nn_flow_sql("imp_ncm")]
    + [
        f"SELECT '{t}' AS table_name, '{k}' AS column_name, COUNT(*) FILTER (WHERE {k} IS NULL) AS null_rows, "
        f"COUNT(*) AS total_rows FROM {t}"
        for t, k in (("pais", "CO_PAIS"), ("uf", "SG_UF"), ("ncm", "CO_NCM"), ("ncm_sh", "CO_SH6"), ("sh2_labels", "co_sh2"))
    ]
)


def null_key_rows(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine the raw rows the fact drops for a missing key, and count them.

    The dropped rows are written to a quarantine table (under the session's
    checkpoint folder unless a path is given); the summary is read from it.
    """
    land = Landing(spark, source_dir)
    path = quarantine_path or run_folder(spark, "quarantine")
    quality.null_key_rows(land.flows()).write.mode("overwrite").partitionBy("flow").parquet(path)
    return quality.null_key_summary(spark.read.parquet(path))


NULL_KEY_ROWS_SQL = f"""
SELECT flow, CO_ANO AS co_ano,
  concat_ws(',', CASE WHEN CO_NCM IS NULL THEN 'CO_NCM' END, CASE WHEN CO_PAIS IS NULL THEN 'CO_PAIS' END,
    CASE WHEN SG_UF_NCM IS NULL THEN 'SG_UF_NCM' END) AS missing,
  COUNT(*) AS dropped_rows, CAST(SUM(v) AS DECIMAL(18,2)) AS dropped_fob
FROM ({RAW_ROWS_SQL}) r WHERE CO_NCM IS NULL OR CO_PAIS IS NULL OR SG_UF_NCM IS NULL GROUP BY ALL"""


def validate_flow_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flow and year: unknown product, country and state codes and unusable values."""
    land = Landing(spark, source_dir)
    return quality.validate_flow_rows(land.flows(), land.table("ncm"), land.table("pais"), land.table("uf"))


def _vfr_sql(flow: str, table: str) -> str:
    val = _clean("VL_FOB")
    return f"""SELECT '{flow}' AS flow, CO_ANO AS co_ano, COUNT(*) AS total_rows,
  COUNT(*) FILTER (WHERE CO_NCM IS NOT NULL AND CO_NCM NOT IN (SELECT CO_NCM FROM ncm WHERE CO_NCM IS NOT NULL)) AS unknown_ncm,
  COUNT(*) FILTER (WHERE CO_PAIS IS NOT NULL AND CO_PAIS NOT IN (SELECT CO_PAIS FROM pais WHERE CO_PAIS IS NOT NULL)) AS unknown_pais,
  COUNT(*) FILTER (WHERE {_clean('SG_UF_NCM')} IS NOT NULL
    AND {_clean('SG_UF_NCM')} NOT IN (SELECT SG_UF FROM uf WHERE SG_UF IS NOT NULL)) AS unknown_uf,
  COUNT(*) FILTER (WHERE {val} IS NULL) AS null_value,
  COUNT(*) FILTER (WHERE {val} IS NOT NULL AND TRY_CAST({val} AS DECIMAL(38,18)) IS NULL) AS bad_value,
  COUNT(*) FILTER (WHERE TRY_CAST({val} AS DECIMAL(38,18)) = 0) AS zero_value
FROM {table} GROUP BY CO_ANO"""


VALIDATE_FLOW_ROWS_SQL = f"{_vfr_sql('EXP', 'exp_ncm')} UNION ALL {_vfr_sql('IMP', 'imp_ncm')}"


def reconcile_fact_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw totals over complete-key rows against fact totals, per year and flow."""
    land = Landing(spark, source_dir)
    return quality.reconcile_fact_totals(land.counted(), land.fact())


RECONCILE_FACT_TOTALS_SQL = f"""
WITH f AS (SELECT co_ano, SUM(vl_fob_expo) AS e, SUM(vl_fob_impo) AS i FROM ({FACT_SQL}) x GROUP BY co_ano),
fs AS (SELECT co_ano, 'EXP' AS flow, e AS fact_fob FROM f UNION ALL SELECT co_ano, 'IMP', i FROM f),
r AS (SELECT CO_ANO AS co_ano, flow, COUNT(*) AS n, SUM(v) AS s FROM ({COUNTED_ROWS_SQL}) c GROUP BY ALL)
SELECT fs.co_ano, fs.flow, COALESCE(r.n, 0) AS raw_rows, CAST(COALESCE(r.s, 0) AS DECIMAL(18,2)) AS raw_fob,
  CAST(fs.fact_fob AS DECIMAL(18,2)) AS fact_fob, CAST(fs.fact_fob - COALESCE(r.s, 0) AS DECIMAL(18,2)) AS difference
FROM fs LEFT JOIN r USING (co_ano, flow)"""


def unmatched_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys that find no lookup row at each join of the enriched report."""
    land = Landing(spark, source_dir)
    return quality.unmatched_dimension_keys(
        land.fact(), land.table("uf"), land.table("pais"), land.table("ncm"), land.table("ncm_sh"), land.table("sh2_labels")
    )


UNMATCHED_DIMENSION_KEYS_SQL = f"""
WITH f AS ({FACT_SQL}),
j AS (SELECT f.*, n.CO_NCM AS n_code, n.CO_SH6 AS sh6, h.CO_SH6 AS h6, h.CO_SH2 AS sh2
  FROM f LEFT JOIN ncm n ON f.co_ncm = n.CO_NCM LEFT JOIN ncm_sh h ON n.CO_SH6 = h.CO_SH6),
m AS (
  SELECT 'uf' AS dimension, sg_uf_ncm AS key_value, vl_fob_expo, vl_fob_impo FROM j
    WHERE sg_uf_ncm NOT IN (SELECT SG_UF FROM uf WHERE SG_UF IS NOT NULL)
  UNION ALL SELECT 'pais', CAST(cod_pais AS VARCHAR), vl_fob_expo, vl_fob_impo FROM j
    WHERE cod_pais NOT IN (SELECT CO_PAIS FROM pais WHERE CO_PAIS IS NOT NULL)
  UNION ALL SELECT 'ncm', CAST(co_ncm AS VARCHAR), vl_fob_expo, vl_fob_impo FROM j WHERE n_code IS NULL
  UNION ALL SELECT 'ncm_sh', CAST(co_ncm AS VARCHAR), vl_fob_expo, vl_fob_impo FROM j WHERE n_code IS NOT NULL AND h6 IS NULL
  UNION ALL SELECT 'sh2_labels', CAST(sh2 AS VARCHAR), vl_fob_expo, vl_fob_impo FROM j
    WHERE h6 IS NOT NULL AND sh2 IS NOT NULL AND sh2 NOT IN (SELECT co_sh2 FROM sh2_labels WHERE co_sh2 IS NOT NULL))
SELECT dimension, key_value, COUNT(*) AS fact_rows, CAST(SUM(vl_fob_expo) AS DECIMAL(18,2)) AS expo,
  CAST(SUM(vl_fob_impo) AS DECIMAL(18,2)) AS impo FROM m GROUP BY ALL"""
