"""Product-chapter metrics: rollups, per-group leaders, comparative advantage, complexity."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.columns import safe_ratio
from tradelake.model import MONEY_SQL
from tradelake.operators.metrics import top_k_within, totals_by


def hierarchy_rollup(chaptered: DataFrame, level: int | None = None) -> DataFrame:
    """Exports and imports per year at the six-digit, four-digit or chapter level.

    ``chaptered`` is the fact with ``co_sh6``, ``co_sh4`` and ``co_sh2``. With
    ``level`` None all three levels are returned, each row tagged with its
    level; one aggregation over the union of the three codes serves them all.
    """
    levels = [6, 4, 2] if level is None else [int(level)]
    stacked = chaptered.select(
        "co_ano",
        F.explode(
            F.array(*[F.struct(F.lit(lv).alias("level"), F.col(f"co_sh{lv}").alias("code")) for lv in levels])
        ).alias("_l"),
        "vl_fob_expo",
        "vl_fob_impo",
    ).select(F.col("_l.level").alias("level"), "co_ano", F.col("_l.code").alias("code"), "vl_fob_expo", "vl_fob_impo")
    return totals_by(
        stacked,
        ["level", "co_ano", "code"],
        {"expo": "vl_fob_expo", "impo": "vl_fob_impo"},
        "decimal(28,2)",
    ).withColumn("level", F.col("level").cast("int"))


def top_partners_by_product(chaptered: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest partner codes of each chapter and year."""
    pairs = totals_by(chaptered, ["co_ano", "co_sh2", "cod_pais"], {"expo": "vl_fob_expo"}).where(F.col("expo") > 0)
    top = top_k_within(pairs, ["co_ano", "co_sh2"], [F.col("expo").desc(), F.col("cod_pais").asc()], k)
    return top.select("co_ano", "co_sh2", "rank", "cod_pais", "expo")


def top_products_by_state(chaptered: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest export chapters of each state and year."""
    groups = totals_by(chaptered, ["co_ano", "sg_uf_ncm", "co_sh2"], {"expo": "vl_fob_expo"}).where(F.col("expo") > 0)
    top = top_k_within(
        groups, ["co_ano", "sg_uf_ncm"], [F.col("expo").desc(), F.col("co_sh2").asc_nulls_last()], k
    )
    return top.select("co_ano", "sg_uf_ncm", "rank", "co_sh2", "expo")


def state_chapter_advantage(chaptered: DataFrame) -> DataFrame:
    """Revealed comparative advantage of each state in each chapter per year.

    rca = (x_sc / x_s) / (x_c / x). The state, chapter and year totals are
    window sums over the (year, state, chapter) rows, a few thousand per year.
    """
    known = chaptered.where(F.col("co_sh2").isNotNull())
    x_sc = known.groupBy("co_ano", "sg_uf_ncm", "co_sh2").agg(F.sum("vl_fob_expo").alias("x_sc"))
    x_s = F.sum("x_sc").over(Window.partitionBy("co_ano", "sg_uf_ncm"))
    x_c = F.sum("x_sc").over(Window.partitionBy("co_ano", "co_sh2"))
    x = F.sum("x_sc").over(Window.partitionBy("co_ano"))
    with_tot = x_sc.select("co_ano", "sg_uf_ncm", "co_sh2", "x_sc", x_s.alias("x_s"), x_c.alias("x_c"), x.alias("x"))
    rca = safe_ratio(F.col("x_sc"), F.col("x_s")) / safe_ratio(F.col("x_c"), F.col("x"))
    return with_tot.where(F.col("x_sc") > 0).select(
        "co_ano", "sg_uf_ncm", "co_sh2", F.col("x_sc").cast(MONEY_SQL).alias("expo"), rca.alias("rca")
    )


ECI_SCHEMA = T.StructType(
    [
        T.StructField("co_ano", T.LongType()),
        T.StructField("sg_uf_ncm", T.StringType()),
        T.StructField("diversity", T.LongType()),
        T.StructField("eci", T.DoubleType()),
    ]
)


def _eci_of_year(pdf: pd.DataFrame) -> pd.DataFrame:
    """Economic complexity index from one year's (state, chapter) advantage flags."""
    empty = pd.DataFrame({f.name: pd.Series(dtype="object") for f in ECI_SCHEMA.fields})
    m = pdf[pdf["m"] == 1]
    if m.empty:
        return empty
    states = sorted(m["sg_uf_ncm"].unique())
    chapters = sorted(m["co_sh2"].unique())
    if len(states) < 3:
        return empty
    si = {s: i for i, s in enumerate(states)}
    ci = {c: i for i, c in enumerate(chapters)}
    mat = np.zeros((len(states), len(chapters)))
    mat[m["sg_uf_ncm"].map(si).to_numpy(), m["co_sh2"].map(ci).to_numpy()] = 1.0
    k_s = mat.sum(axis=1)
    k_c = mat.sum(axis=0)
    w = (mat / k_s[:, None]) @ (mat / k_c[None, :]).T
    # W = D_s^-1 M D_c^-1 M^T is similar to a symmetric matrix, so its
    # eigenvalues are real; work with the symmetric form for stability.
    d = np.sqrt(k_s)
    sym = (d[:, None] * w) / d[None, :]
    vals, vecs = np.linalg.eigh((sym + sym.T) / 2)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    tol = 1e-9 * max(1.0, abs(vals[0]))
    if abs(vals[1] - vals[0]) <= tol or (len(vals) > 2 and abs(vals[1] - vals[2]) <= tol):
        return empty
    v = vecs[:, 1] / d
    sd = v.std()
    if sd == 0:
        return empty
    eci = (v - v.mean()) / sd
    if np.corrcoef(eci, k_s)[0, 1] < 0:
        eci = -eci
    year = int(pdf["co_ano"].iloc[0])
    return pd.DataFrame(
        {
            "co_ano": [year] * len(states),
            "sg_uf_ncm": states,
            "diversity": k_s.astype("int64"),
            "eci": eci.astype("float64"),
        }
    )


def state_product_complexity(advantage: DataFrame, year: int | None = None) -> DataFrame:
    """Economic complexity index of each state, per year (or one year).

    The eigenvector step runs per year in a pandas group on an executor; a
    year's group holds one flag per (state, chapter) pair, so it is bounded by
    the nomenclature (states times chapters), not by the trade volume.
    """
    flags = advantage
    if year is not None:
        flags = flags.where(F.col("co_ano") == int(year))
    flags = flags.select("co_ano", "sg_uf_ncm", "co_sh2", (F.col("rca") >= 1).cast("int").alias("m"))
    return flags.groupBy("co_ano").applyInPandas(_eci_of_year, ECI_SCHEMA)


def export_opportunities(by_heading: DataFrame) -> DataFrame:
    """Headings each state doesn't specialise in, scored by how related they are to those it does.

    ``by_heading`` holds one year's exports ``expo`` per ``sg_uf_ncm`` and
    ``co_sh4``. Two headings are related by the share of states that specialise
    in both. Only pairs that some state has in common are formed, so the matrix
    stays sparse; states and headings are bounded by the nomenclature.
    """
    sums = by_heading.where("co_sh4 IS NOT NULL").groupBy("sg_uf_ncm", "co_sh4").agg(F.sum("expo").alias("x_sh"))
    x_s, x_h = (sums.groupBy(c).agg(F.sum("x_sh").alias(x)).where(f"{x} > 0") for c, x in (("sg_uf_ncm", "x_s"), ("co_sh4", "x_h")))
    # Each heading meets every state, also those that don't export it.
    states = x_s.agg(F.sum("x_s").alias("x"), F.collect_list(F.struct("sg_uf_ncm", "x_s")).alias("states"))
    pairs = x_h.join(F.broadcast(states)).select("co_sh4", "x_h", "x", F.inline("states"))
    share = lambda part, whole: F.col(part).cast("double") / F.col(whole).cast("double")
    rca = F.coalesce(share("x_sh", "x_s"), F.lit(0.0)) / share("x_h", "x")
    scored = pairs.join(sums, ["sg_uf_ncm", "co_sh4"], "left").select("sg_uf_ncm", "co_sh4", rca.alias("rca"))

    special = scored.where("rca >= 1").select("sg_uf_ncm", "co_sh4")
    spread = special.groupBy("co_sh4").agg(F.count("*").alias("states"))
    one, other = special.toDF("sg_uf_ncm", "a").join(spread.toDF("a", "n_a"), "a"), special.toDF("sg_uf_ncm", "b").join(spread.toDF("b", "n_b"), "b")
    related = (
        one.join(other, "sg_uf_ncm").where("a <> b").groupBy("a", "b")
        .agg((F.count("*") / F.max(F.greatest("n_a", "n_b"))).alias("related"))
    )
    every = related.groupBy("a").agg(F.sum("related").alias("every"))
    near = related.join(special.toDF("near_state", "b"), "b").groupBy("a", "near_state").agg(F.sum("related").alias("near"))
    rest = scored.where("rca < 1").join(every, F.col("co_sh4") == F.col("a"), "left").drop("a")
    met = rest.join(near, (F.col("co_sh4") == F.col("a")) & (F.col("sg_uf_ncm") == F.col("near_state")), "left")
    density = F.when(F.col("every") > 0, F.coalesce("near", F.lit(0.0)) / F.col("every"))
    return met.select("sg_uf_ncm", "co_sh4", "rca", density.alias("density"))


def export_spells(fact: DataFrame) -> DataFrame:
    """Longest runs of consecutive years in which a product sold to a partner.

    ``fact`` is summed by year, product and partner. Columns: ``co_ncm``,
    ``cod_pais``, ``start``, ``end``.
    """
    sold = fact.where(F.col("vl_fob_expo") > 0)
    years = Window.partitionBy("co_ncm", "cod_pais").orderBy("co_ano")
    run = F.col("co_ano") - F.row_number().over(years)  # the same for all years of a run
    spells = sold.withColumn("_run", run).groupBy("co_ncm", "cod_pais", "_run")
    return spells.agg(F.min("co_ano").alias("start"), F.max("co_ano").alias("end")).drop("_run")


def relationship_survival(spells: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per chapter, the share of sales relationships that outlive each number of years (Kaplan-Meier).

    ``spells`` has ``co_sh2``, ``start`` and ``end``. Spells that begin in
    ``first_year`` are left out, as they may be older; those that reach
    ``last_year`` haven't ended and only count as at risk.
    """
    length = (F.col("end") - F.col("start") + 1).cast("int")
    known = spells.where(F.col("start") > first_year)
    by_length = known.groupBy("co_sh2", length.alias("years")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("end") < last_year).alias("ended")
    )
    # One row per chapter and length from here on. Lengths that no spell has still get their row.
    longest = by_length.groupBy("co_sh2").agg(F.max("years").alias("longest"))
    every = longest.select("co_sh2", F.explode(F.sequence(F.lit(1), "longest")).alias("years"))
    filled = every.withColumns({"n": F.lit(0).cast("long"), "ended": F.lit(0).cast("long")}).unionByName(by_length)
    lengths = filled.groupBy("co_sh2", "years").agg(F.sum("n").alias("n"), F.sum("ended").alias("ended"))
    chapter = Window.partitionBy("co_sh2")
    at_risk = F.sum("n").over(chapter.orderBy(F.desc("years")))
    # A product of factors as a sum of logarithms; once every spell at risk has ended the share is 0.
    left = F.when(F.col("ended") < F.col("at_risk"), F.log(1 - F.col("ended") / F.col("at_risk")))
    until = chapter.orderBy("years")
    gone = F.count_if(F.col("ended") == F.col("at_risk")).over(until) > 0
    return lengths.withColumn("at_risk", at_risk).select(
        "co_sh2", "years", "at_risk", "ended", F.when(gone, 0.0).otherwise(F.exp(F.sum(left).over(until))).alias("survival")
    )


def state_growth_sources(chaptered: DataFrame) -> DataFrame:
    """Each state's export growth over the year before, split in three (shift-share analysis).

    ``country_growth`` is what the state had gained by growing like the country,
    ``mix_effect`` what its chapters add by growing unlike the rest, and
    ``own_effect`` what is left. ``chaptered`` is the fact by year, state and
    chapter; products without a chapter form one of their own.
    """
    keys = ["co_ano", "sg_uf_ncm", "co_sh2"]
    year = chaptered.groupBy(*keys).agg(F.sum("vl_fob_expo").alias("now"), F.lit(1).alias("present"))
    before = year.select((F.col("co_ano") + 1).alias("co_ano"), *keys[1:], F.col("now").alias("before"))
    both = year.unionByName(before, allowMissingColumns=True).groupBy(*keys).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("now", "before")), F.max("present").alias("present")
    )

    def growth(*by: str) -> Column:
        """That of all rows with equal values in ``by``; NULL without exports the year before."""
        group = Window.partitionBy(*by)  # at most one row per state and chapter
        return F.sum("now").over(group) / F.nullif(F.sum("before").over(group), F.lit(0.0)) - 1

    rows = both.select(
        "*", growth("co_ano").alias("country_growth"), growth("co_ano", "co_sh2").alias("chapter_growth"),
        F.max("present").over(Window.partitionBy("co_ano")).alias("stored_year"),
    )
    unlike = F.coalesce(F.sum(F.col("before") * (F.col("chapter_growth") - F.col("country_growth"))), F.lit(0.0))
    states = rows.where("stored_year = 1").groupBy("co_ano", "sg_uf_ncm", "country_growth").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"), unlike.alias("unlike")
    )
    parts = states.where("before > 0 AND country_growth IS NOT NULL").select(
        "co_ano", "sg_uf_ncm", (F.col("now") / F.col("before") - 1).alias("growth"), "country_growth",
        (F.col("unlike") / F.col("before")).alias("mix_effect"),
    )
    own = F.col("growth") - F.col("country_growth") - F.col("mix_effect")
    effects = ("growth", "country_growth", "mix_effect", "own_effect")
    return parts.withColumn("own_effect", own).select("co_ano", "sg_uf_ncm", *(F.round(c, 6).alias(c) for c in effects))
