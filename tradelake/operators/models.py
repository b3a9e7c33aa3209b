"""Models over the trade data: partner forecasts, market clusters, unit-value anomalies.

Each is fitted with Spark: closed-form least squares from aggregated sums,
MLlib k-means over chapter-mix vectors, and robust per-group statistics from
mergeable quantile sketches. No model step collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.metrics import totals_by


def linear_trend_forecast(yearly: DataFrame, entity: str, as_of: int, first_year: int) -> DataFrame:
    """Next year's value per entity from a least-squares line over ``first_year..as_of``.

    ``yearly`` holds (co_ano, entity, expo). A year in the window without a
    row for the entity counts as 0. With x = year - as_of, the window alone
    fixes n, sum(x) and sum(x^2), and absent years add nothing to sum(y) or
    sum(xy), so the fit needs only one aggregation over the rows present, with
    no grid of entities by years. Forecasts are floored at 0; entities without
    a row in the window get none.
    """
    n = int(as_of) - int(first_year) + 1
    sx = -n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    window = yearly.where((F.col("co_ano") >= int(first_year)) & (F.col("co_ano") <= int(as_of)))
    x = (F.col("co_ano") - F.lit(int(as_of))).cast("double")
    y = F.col("expo").cast("double")
    sums = window.groupBy(entity).agg(
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.count(F.lit(1)).alias("present"),
        F.coalesce(F.max(F.when(x == 0, y)), F.lit(0.0)).alias("last_expo"),
    )
    den = n * sxx - sx * sx
    if den != 0:
        slope = (F.lit(float(n)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(den)
    else:
        slope = F.lit(0.0)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(float(n))
    return sums.select(
        entity,
        F.lit(int(as_of)).cast("long").alias("last_year"),
        F.lit(int(as_of) + 1).cast("long").alias("forecast_year"),
        F.lit(n).cast("int").alias("years_used"),
        F.col("present").cast("int").alias("years_present"),
        "last_expo",
        slope.alias("trend_per_year"),
        F.greatest(intercept + slope, F.lit(0.0)).alias("forecast_expo"),
    )


def chapter_mix(fact_by_chapter: DataFrame, entity: str = "cod_pais") -> DataFrame:
    """Each entity's share of its exports in every chapter, one row per pair."""
    per = totals_by(fact_by_chapter.where(F.col("co_sh2").isNotNull()), [entity, "co_sh2"], {"expo": "vl_fob_expo"})
    per = per.where(F.col("expo") > 0)
    total = F.sum("expo").over(Window.partitionBy(entity))
    return per.select(entity, "co_sh2", "expo", (F.col("expo").cast("double") / total.cast("double")).alias("share"))


def cluster_by_mix(mix: DataFrame, entity: str = "cod_pais", k: int = 8, seed: int = 7) -> DataFrame:
    """k-means groups of entities by their chapter-share vectors (MLlib, distributed).

    Each entity's vector holds its share in every chapter present in the
    data (0 where it buys none); the chapter index is bounded by the
    nomenclature (under a hundred chapters), so vectors stay small.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    chapters = sorted(r[0] for r in mix.select("co_sh2").distinct().collect())
    pos = {c: i for i, c in enumerate(chapters)}
    index = mix.sparkSession.createDataFrame([(c, i) for c, i in pos.items()], "co_sh2 long, _i int")
    dense = (
        mix.join(F.broadcast(index), "co_sh2")
        .groupBy(entity)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_i", "share"))).alias("_m"),
            F.sum("expo").alias("expo"),
        )
        .select(
            entity,
            "expo",
            array_to_vector(
                F.transform(F.sequence(F.lit(0), F.lit(len(chapters) - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
            ).alias("features"),
        )
    )
    n = dense.count()
    model = KMeans(k=max(1, min(int(k), int(n))), seed=seed, featuresCol="features", predictionCol="cluster").fit(dense)
    return model.transform(dense).select(entity, F.col("cluster").cast("int"), F.col("expo").cast("decimal(28,2)"))


def unit_value_profile(priced: DataFrame, keys: list[str], accuracy: int = 10000) -> DataFrame:
    """Robust centre and spread of log value-per-kilogram per group.

    Quartiles come from mergeable quantile sketches, so a hot group never
    gathers its rows in one task; spread is the interquartile range scaled to
    a normal standard deviation.
    """
    lv = F.log(F.col("usd_per_kg"))
    q = F.percentile_approx(lv, [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        *keys,
        "rows",
        F.col("_q")[1].alias("centre"),
        ((F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349)).alias("spread"),
    )


def score_unit_values(
    train: DataFrame, new: DataFrame, prior_rows: int = 5, min_spread: float = 0.05
) -> DataFrame:
    """Score new priced rows by how far their log unit value sits from their group's.

    Groups are (product, partner, mode). Profiles are blended by their training
    rows: a product's n rows count n against ``prior_rows`` of the overall
    profile, and a group's n rows n against ``prior_rows`` of its product's
    blend, so rare and new products are scored too. ``profile`` names the finest
    level with training rows. The score is the robust z-distance
    |log v - centre| / spread (spread floored at ``min_spread``), NULL only
    without any training row.
    """
    levels = {"product_partner_mode": ["CO_NCM", "CO_PAIS", "CO_VIA"], "product": ["CO_NCM"], "overall": []}
    j = new
    for name, keys in levels.items():
        profile = unit_value_profile(train, keys).select(*keys, F.struct("rows", "centre", "spread").alias(name))
        j = j.join(profile, keys, "left") if keys else j.crossJoin(F.broadcast(profile))

    def blended(part: str) -> Column:
        value = F.col("overall")[part]
        for name in ("product", "product_partner_mode"):
            n = F.coalesce(F.col(name)["rows"], F.lit(0))
            value = (n * F.coalesce(F.col(name)[part], F.lit(0.0)) + F.lit(prior_rows) * value) / (n + F.lit(prior_rows))
        return value

    centre = blended("centre")
    spread = F.greatest(blended("spread"), F.lit(min_spread))
    level = F.coalesce(*(F.when(F.col(name)["rows"] > 0, name) for name in levels))
    return j.select(
        F.col("CO_ANO").alias("co_ano"),
        F.col("CO_MES").alias("co_mes"),
        F.col("CO_NCM").alias("co_ncm"),
        F.col("CO_PAIS").alias("co_pais"),
        F.col("CO_VIA").alias("co_via"),
        F.col("SG_UF_NCM").alias("sg_uf_ncm"),
        "DT_CARGA",
        "usd_per_kg",
        F.exp(centre).alias("typical_usd_per_kg"),
        (F.abs(F.log("usd_per_kg") - centre) / spread).alias("score"),
        level.alias("profile"),
    ).withColumnRenamed("DT_CARGA", "dt_carga")
