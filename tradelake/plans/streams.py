"""Streaming queries over a landing folder, run until every landed row is processed.

Each runs its stream with an ``availableNow`` trigger into a fresh table and
checkpoint under the session's checkpoint folder, then reads the table back.
Run with the same checkpoint and table again to pick up newly landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.model import EXPORT, IMPORT
from tradelake.plans.rows import MONTHLY_TREND_SQL
from tradelake.plans.star import COUNTED_ROWS_SQL, FACT_SQL
from tradelake.session import run_folder
from tradelake.sources.landing import table_path
from tradelake.sources.tables import read_stored
from tradelake.streaming import ingest


def _flow_paths(spark: SparkSession, source_dir: str) -> dict[str, str]:
    return {EXPORT: table_path(source_dir, "exp_ncm", spark), IMPORT: table_path(source_dir, "imp_ncm", spark)}


def stream_fact_ingest(
    spark: SparkSession, source_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep the fact current from landed rows read as a stream; read the fact back."""
    base = run_folder(spark, "stream-fact")
    table = table or f"{base}/f_trading"
    ingest.ingest_fact(spark, _flow_paths(spark, source_dir), table, checkpoint or f"{base}/_checkpoint")
    return ingest.read_stream_fact(spark, table)


STREAM_FACT_INGEST_SQL = FACT_SQL


def stream_monthly_totals(
    spark: SparkSession, source_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Monthly export and import totals maintained from the rows read as a stream."""
    base = run_folder(spark, "stream-monthly")
    table = table or f"{base}/monthly_totals"
    ingest.monthly_totals_stream(spark, _flow_paths(spark, source_dir), table, checkpoint or f"{base}/_checkpoint")
    return read_stored(spark, table, ingest.MONTHLY_SCHEMA).select(*ingest.MONTHLY_SCHEMA.names)


STREAM_MONTHLY_TOTALS_SQL = MONTHLY_TREND_SQL


def stream_dedup_raw_rows(
    spark: SparkSession, source_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Export rows landed as a stream, one copy per exactly repeated row, with copies."""
    base = run_folder(spark, "stream-dedup")
    table = table or f"{base}/exp_ncm_distinct"
    ingest.dedup_rows_stream(spark, table_path(source_dir, "exp_ncm", spark), table, checkpoint or f"{base}/_checkpoint")
    return read_stored(spark, table, ingest.DEDUP_SCHEMA).select(*ingest.DEDUP_SCHEMA.names)


STREAM_DEDUP_RAW_ROWS_SQL = "SELECT *, COUNT(*) AS copies FROM exp_ncm GROUP BY ALL"


def stream_late_revision_alerts(
    spark: SparkSession,
    source_dir: str,
    threshold: float = 0.05,
    table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Months whose late revisions moved their totals beyond a threshold, kept while streaming."""
    base = run_folder(spark, "stream-revisions")
    table = table or f"{base}/revised_months"
    ingest.revised_months_stream(spark, _flow_paths(spark, source_dir), table, checkpoint or f"{base}/_checkpoint")
    return ingest.read_revision_alerts(spark, table, threshold)


STREAM_LATE_REVISION_ALERTS_SQL = f"""
WITH c AS (SELECT *, (year(DT_CARGA) * 12 + month(DT_CARGA)) - (CO_ANO * 12 + CO_MES) AS lag FROM ({COUNTED_ROWS_SQL}) x),
m AS (SELECT flow, CO_ANO AS co_ano, CO_MES AS co_mes,
    CAST(COALESCE(SUM(v) FILTER (WHERE lag < 2), 0) AS DECIMAL(18,2)) AS regular_fob,
    CAST(COALESCE(SUM(v) FILTER (WHERE lag >= 2), 0) AS DECIMAL(18,2)) AS revision_fob,
    COUNT(*) FILTER (WHERE lag < 2) AS regular_rows, COUNT(*) FILTER (WHERE lag >= 2) AS revision_rows,
    max(DT_CARGA) FILTER (WHERE lag >= 2) AS last_revision_load
  FROM c GROUP BY ALL)
SELECT flow, co_ano, co_mes, regular_fob, revision_fob, revision_rows,
  CAST(revision_fob AS DOUBLE) / NULLIF(CAST(regular_fob AS DOUBLE), 0) AS revision_share, last_revision_load
FROM m WHERE regular_rows > 0 AND abs(revision_fob) > abs(regular_fob) * 0.05"""
