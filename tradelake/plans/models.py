"""Model queries over a landing folder: partner forecasts, market clusters, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.columns import wall_time
from tradelake.model import EXPORT
from tradelake.operators import models
from tradelake.operators.enrich import product_chapters
from tradelake.operators.fact import counted_flow_rows
from tradelake.operators.metrics import totals_by
from tradelake.operators.rows import priced_rows
from tradelake.plans.inputs import Landing
from tradelake.plans.rows import default_cutoffs


def export_forecast_by_partner(spark: SparkSession, source_dir: str, history_years: int | None = None) -> DataFrame:
    """Next year's exports to each partner code from a linear trend of its yearly history.

    The trend is fitted over every year of the data, or the last
    ``history_years`` of them, a missing year counting as 0.
    """
    yearly = totals_by(
        Landing(spark, source_dir).fact_by("co_ano", "cod_pais"), ["co_ano", "cod_pais"], {"expo": "vl_fob_expo"}
    )
    first, last = yearly.agg(F.min("co_ano"), F.max("co_ano")).first()
    start = int(first) if history_years is None else max(int(first), int(last) - history_years + 1)
    return models.linear_trend_forecast(yearly, "cod_pais", int(last), start)


def partner_clusters(spark: SparkSession, source_dir: str, k: int = 8, years: int | None = None) -> DataFrame:
    """Partner codes grouped by the chapter mix of their purchases, over all years or the latest ``years``."""
    land = Landing(spark, source_dir)
    by_product = land.fact_by("co_ano", "co_ncm", "cod_pais")
    if years is not None:
        last = int(by_product.agg(F.max("co_ano")).first()[0])
        by_product = by_product.where(F.col("co_ano") > last - int(years))
    chaptered = product_chapters(by_product, land.products(), land.hierarchy())
    return models.cluster_by_mix(models.chapter_mix(chaptered), "cod_pais", k)


def unit_value_anomaly_model(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Score export rows landed after ``cutoff`` against unit-value profiles learned before it.

    Default cutoff: 1 January of the latest load year.
    """
    land = Landing(spark, source_dir)
    if cutoff is None:
        cutoff = default_cutoffs(land)[0]
    exports = counted_flow_rows(
        {EXPORT: land.flows()[EXPORT]}, land.spec, extra=("CO_MES", "KG_LIQUIDO", "CO_VIA", "DT_CARGA")
    )
    priced = priced_rows(exports).where(F.col("v") > 0)
    train = priced.where(F.col("DT_CARGA") <= wall_time(cutoff))
    new = priced.where(F.col("DT_CARGA") > wall_time(cutoff))
    return models.score_unit_values(train, new)
