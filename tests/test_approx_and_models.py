"""Queries without a fixed SQL result, checked against exact computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tests.helpers import data_dir, duck
from tradelake.plans import partners, products, rows, star


def test_approx_distinct_products_within_five_percent(spark):
    src = data_dir("sf0.01")
    got = {(r["co_ano"], r["cod_pais"]): r for r in partners.approx_distinct_products_by_partner(spark, src).collect()}
    exact = duck(src).sql(
        f"""SELECT co_ano, cod_pais, COUNT(DISTINCT co_ncm) AS n, CAST(SUM(vl_fob_expo) AS DECIMAL(18,2)) AS expo
        FROM ({star.FACT_SQL}) f WHERE vl_fob_expo > 0 GROUP BY ALL"""
    ).fetchall()
    assert set(got) == {(y, c) for y, c, _, _ in exact}
    for y, c, n, expo in exact:
        r = got[(y, c)]
        assert abs(r["products_approx"] - n) <= 0.05 * n
        assert r["expo"] == expo


def test_approx_quantiles_rank_within_one_percent(spark):
    src = data_dir("sf0.01")
    got = {(r["co_ano"], r["co_sh2"]): r for r in rows.approx_unit_value_quantiles(spark, src).collect()}
    con = duck(src)
    priced = con.sql(
        f"""SELECT p.CO_ANO, sh.CO_SH2 AS co_sh2, p.usd_per_kg FROM ({rows._PRICED_SQL}) p
        LEFT JOIN ncm n ON p.CO_NCM = n.CO_NCM LEFT JOIN ncm_sh sh ON n.CO_SH6 = sh.CO_SH6"""
    ).df()
    groups = priced.groupby(["CO_ANO", "co_sh2"], dropna=False)
    assert len(got) == groups.ngroups
    for (y, c), g in groups:
        key = (int(y), None if pd.isna(c) else int(c))
        r = got[key]
        vals = np.sort(g["usd_per_kg"].to_numpy())
        n = len(vals)
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo = np.searchsorted(vals, r[col], side="left") + 1
            hi = np.searchsorted(vals, r[col], side="right")
            assert lo - 0.01 * n <= target + 1e-9 or hi >= target - 0.01 * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def _eci_brute(flags: pd.DataFrame):
    m = flags[flags["m"] == 1]
    states = sorted(m["sg_uf_ncm"].unique())
    chapters = sorted(m["co_sh2"].unique())
    mat = np.array([[1.0 if ((m["sg_uf_ncm"] == s) & (m["co_sh2"] == c)).any() else 0.0 for c in chapters] for s in states])
    ks, kc = mat.sum(1), mat.sum(0)
    w = np.array(
        [[sum(mat[s, c] * mat[t, c] / (ks[s] * kc[c]) for c in range(len(chapters))) for t in range(len(states))] for s in range(len(states))]
    )
    vals, vecs = np.linalg.eig(w)
    order = np.argsort(-vals.real)
    v = vecs[:, order[1]].real
    eci = (v - v.mean()) / v.std()
    if np.corrcoef(eci, ks)[0, 1] < 0:
        eci = -eci
    return dict(zip(states, eci)), dict(zip(states, ks))


def test_state_product_complexity_matches_eigenvector(spark):
    src = data_dir("sf0.01")
    year = 2020
    got = {r["sg_uf_ncm"]: r for r in products.state_product_complexity(spark, src, year).collect()}
    adv = [r.asDict() for r in products.state_chapter_advantage(spark, src).where(f"co_ano = {year}").collect()]
    flags = pd.DataFrame(adv)
    flags["m"] = (flags["rca"] >= 1).astype(int)
    eci, ks = _eci_brute(flags)
    assert set(got) == set(eci)
    for s, v in eci.items():
        assert got[s]["diversity"] == int(ks[s])
        assert abs(got[s]["eci"] - v) < 1e-6


def test_state_product_complexity_needs_three_states(spark):
    from tradelake.operators.products import _eci_of_year

    # Made-up advantage flags of two states only.
    pdf = pd.DataFrame({"co_ano": [2020] * 3, "sg_uf_ncm": ["AA", "AA", "BB"], "co_sh2": [1, 2, 1], "m": [1, 1, 1]})
    assert _eci_of_year(pdf).empty


def test_ratio_laws_hold(spark):
    src = data_dir("sf0.01")
    shares = partners.partner_shares(spark, src).groupBy("co_ano").sum("share").collect()
    for r in shares:
        if r[1] is not None:
            assert abs(r[1] - 1.0) < 1e-9
    hhi = {r["co_ano"]: r["hhi"] for r in star.country_concentration(spark, src).collect()}
    n = dict(
        duck(src)
        .sql(f"SELECT co_ano, COUNT(DISTINCT cod_pais) FILTER (WHERE e > 0) FROM (SELECT co_ano, cod_pais, SUM(vl_fob_expo) AS e FROM ({star.FACT_SQL}) f GROUP BY ALL) x GROUP BY co_ano")
        .fetchall()
    )
    for y, h in hhi.items():
        if h is not None:
            assert 10000 / n[y] - 1 <= h <= 10000


def test_forecast_matches_least_squares_with_missing_years_as_zero(spark):
    from tradelake.plans import models as model_plans

    src = data_dir("sf0.01")
    got = {r["cod_pais"]: r for r in model_plans.export_forecast_by_partner(spark, src, history_years=5).collect()}
    yearly = duck(src).sql(
        f"SELECT co_ano, cod_pais, SUM(vl_fob_expo) AS e FROM ({star.FACT_SQL}) f GROUP BY ALL"
    ).df()
    last = int(yearly["co_ano"].max())
    window = list(range(last - 4, last + 1))
    recent = yearly[yearly["co_ano"] >= last - 4]
    assert set(got) == set(recent["cod_pais"].unique())
    for code, g in recent.groupby("cod_pais"):
        by_year = dict(zip(g["co_ano"], g["e"].astype(float)))
        x = np.array([y - last for y in window], float)
        y = np.array([by_year.get(yr, 0.0) for yr in window])
        slope, icpt = np.polyfit(x, y, 1)
        r = got[code]
        assert r["forecast_year"] == last + 1 and r["years_used"] == 5
        assert math.isclose(r["forecast_expo"], max(icpt + slope, 0.0), rel_tol=1e-6, abs_tol=1e-3)


def test_partner_clusters_cover_each_buyer_once(spark):
    from tradelake.plans import models as model_plans

    src = data_dir("sf0.01")
    out = model_plans.partner_clusters(spark, src, k=5).collect()
    codes = [r["cod_pais"] for r in out]
    assert len(codes) == len(set(codes)) > 5
    assert {r["cluster"] for r in out} <= set(range(5))


def test_anomaly_scores_rank_injected_outliers_first(spark):
    from pyspark.sql import functions as F

    from tradelake.model import EXPORT
    from tradelake.operators import models
    from tradelake.operators.fact import counted_flow_rows
    from tradelake.operators.rows import priced_rows
    from tradelake.plans.inputs import Landing
    from tradelake.plans.rows import default_cutoffs

    src = data_dir("sf0.01")
    land = Landing(spark, src)
    cutoff = default_cutoffs(land)[0]
    exports = counted_flow_rows(
        {EXPORT: land.flows()[EXPORT]}, land.spec, extra=("CO_MES", "KG_LIQUIDO", "CO_VIA", "DT_CARGA")
    )
    priced = priced_rows(exports).where(F.col("v") > 0)
    train = priced.where(F.col("DT_CARGA") <= F.lit(cutoff))
    held = priced.where(F.col("DT_CARGA") > F.lit(cutoff)).withColumn("_id", F.monotonically_increasing_id())
    # Made-up keying errors: every third held-out row priced 1000 times too high.
    injected = held.withColumn(
        "usd_per_kg", F.when(F.col("_id") % 3 == 0, F.col("usd_per_kg") * 1000).otherwise(F.col("usd_per_kg"))
    ).withColumn("_bad", F.col("_id") % 3 == 0)
    scored = models.score_unit_values(train, injected.drop("_id"))
    pdf = scored.join(
        injected.select("CO_ANO", "CO_MES", "CO_NCM", "CO_PAIS", "CO_VIA", "usd_per_kg", "_bad").withColumnRenamed("CO_ANO", "co_ano")
        .withColumnRenamed("CO_MES", "co_mes").withColumnRenamed("CO_NCM", "co_ncm").withColumnRenamed("CO_PAIS", "co_pais")
        .withColumnRenamed("CO_VIA", "co_via"),
        ["co_ano", "co_mes", "co_ncm", "co_pais", "co_via", "usd_per_kg"],
    ).where(F.col("profile").isNotNull()).select("score", "_bad").toPandas()
    bad, good = pdf[pdf["_bad"]]["score"].to_numpy(), pdf[~pdf["_bad"]]["score"].to_numpy()
    assert len(bad) > 10 and len(good) > 10
    auc = (bad[:, None] > good[None, :]).mean()
    assert auc > 0.95


def test_rare_and_new_products_get_anomaly_scores(spark):
    from tradelake.operators import models

    # Made-up rows: product 1 is common, 2 has two earlier rows, 3 has none.
    columns = "CO_ANO long, CO_MES long, CO_NCM long, CO_PAIS long, CO_VIA long, SG_UF_NCM string, DT_CARGA string, usd_per_kg double"
    train = [(2020, 1, 1, 9, 1, "SP", "d", 1.0 + i % 5) for i in range(50)] + [(2020, 1, 2, 9, 1, "SP", "d", 40.0)] * 2
    new = [(2021, 1, product, 9, 1, "SP", "d", price) for product in (1, 2, 3) for price in (3.0, 3000.0)]
    scored = models.score_unit_values(spark.createDataFrame(train, columns), spark.createDataFrame(new, columns)).collect()
    got = {(r["co_ncm"], r["usd_per_kg"]): (r["score"], r["profile"]) for r in scored}
    assert len(got) == 6 and all(score is not None for score, _ in got.values())
    assert all(got[product, 3000.0][0] > 5 > got[product, 3.0][0] for product in (1, 2, 3))
    assert [got[product, 3.0][1] for product in (1, 2, 3)] == ["product_partner_mode", "product_partner_mode", "overall"]


def test_exact_group_median_splits_a_hot_group(spark):
    from tradelake.operators.rows import exact_group_median

    # Made-up values: one hot group of 2001 rows, a small even group, a single row.
    data = [("hot", float(i % 997) + i / 10000.0) for i in range(2001)]
    data += [("even", 1.0), ("even", 4.0), ("even", 2.0), ("even", 3.0), ("one", 7.5)]
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    got = {r["g"]: (r["n"], r["median"]) for r in exact_group_median(df, ["g"], "v", partitions=16).collect()}
    hot = sorted(v for g, v in data if g == "hot")
    assert got["hot"] == (2001, hot[1000])
    assert got["even"] == (4, 2.5)
    assert got["one"] == (1, 7.5)
