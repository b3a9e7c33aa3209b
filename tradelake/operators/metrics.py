"""Shares, rankings and concentration over the trade fact.

Every metric first reduces the fact to one row per (group, entity) with a
map-side partial aggregation, so the shuffles that follow move a few rows per
group, whatever the fact's size or skew. Windows only ever run over those
reduced rows (partners of a year, chapters of a state), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import cents, hhi_from_sums, safe_ratio, sum_money
from tradelake.model import MONEY_SQL
from tradelake.operators.joins import bounded_broadcast


def _cols(xs: str | Sequence[str]) -> list[str]:
    return [xs] if isinstance(xs, str) else list(xs)


def totals_by(
    df: DataFrame,
    by: str | Sequence[str],
    measures: dict[str, str],
    type_sql: str = MONEY_SQL,
) -> DataFrame:
    """Sum each measure (output name -> input column) per group, 0 when none."""
    return df.groupBy(*_cols(by)).agg(
        *[sum_money(src, type_sql).alias(out) for out, src in measures.items()]
    )


def concentration(
    df: DataFrame,
    by: str | Sequence[str],
    entity: str | Sequence[str],
    value: str,
    positive_count: str | None = None,
) -> DataFrame:
    """Herfindahl-Hirschman Index of ``value`` across entities within each group.

    Entities are summed first; then per group HHI = sum((100 * e / T)^2),
    rounded half away from zero, NULL when T = 0. The index is computed from
    the exact sums of e and e^2, so no second pass or join back to the group
    total is needed: two small aggregations, no window.
    """
    by = _cols(by)
    per_entity = df.groupBy(*by, *_cols(entity)).agg(F.sum(value).alias("_e"))
    aggs = [
        F.sum(cents("_e") * cents("_e")).alias("_s2"),
        F.sum(cents("_e")).alias("_t"),
    ]
    if positive_count:
        aggs.append(F.count(F.when(F.col("_e") > 0, 1)).alias(positive_count))
    out = per_entity.groupBy(*by).agg(*aggs)
    cols = [*by, hhi_from_sums("_s2", "_t").alias("hhi")]
    if positive_count:
        cols.append(F.col(positive_count).cast("long"))
    return out.select(*cols)


def with_group_share(df: DataFrame, by: str | Sequence[str], value: str, out: str = "share") -> DataFrame:
    """Add ``value`` / (sum of ``value`` over its group) as a double.

    Meant for already-reduced rows (one per entity of a group), where the
    window's single partition per group holds only a few rows.
    """
    total = F.sum(value).over(Window.partitionBy(*_cols(by)))
    return df.withColumn(out, safe_ratio(F.col(value), total))


def rank_within(
    df: DataFrame,
    by: str | Sequence[str],
    order: Sequence[Column],
    out: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*_cols(by)).orderBy(*order)))


def top_k_within(
    df: DataFrame,
    by: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    out: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, with their rank.

    ``row_number() <= k`` is planned as a group limit below the window, so each
    task keeps at most ``k`` rows per group before the exchange.
    """
    return rank_within(df, by, order, out).where(F.col(out) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """The overall first ``k`` rows with a 1-based rank (a take-ordered plan)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)))


def partner_totals_by_code(fact: DataFrame) -> DataFrame:
    """Exports and imports per year and partner code."""
    return totals_by(fact, ["co_ano", "cod_pais"], {"expo": "vl_fob_expo", "impo": "vl_fob_impo"})


def partner_totals_by_name(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Exports and imports per year and partner name.

    The fact is first reduced to (year, code); only those rows meet the
    country lookup, so a code listed twice counts twice, exactly as a row-level
    join would, while the join sees a few hundred rows per year.
    """
    by_code = partner_totals_by_code(fact)
    names = bounded_broadcast(countries.select("co_pais", "no_pais"))
    named = by_code.join(names, by_code.cod_pais == names.co_pais, "left")
    return totals_by(named, ["co_ano", "no_pais"], {"expo": "expo", "impo": "impo"})


def partner_shares(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Each partner name's share of its year's exports."""
    named = partner_totals_by_name(fact, countries).select("co_ano", "no_pais", "expo")
    return with_group_share(named, "co_ano", "expo")


def _name_order() -> list[Column]:
    # Largest exports first; ties by name in binary order, the NULL name last.
    return [F.col("expo").desc(), F.col("no_pais").asc_nulls_last()]


def partner_ranking(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Every partner name ranked within its year, largest exports first.

    Ties go to the name first in binary order; the NULL name comes last.
    """
    named = partner_totals_by_name(fact, countries).select("co_ano", "no_pais", "expo")
    ranked = rank_within(named, "co_ano", _name_order())
    return ranked.select("co_ano", "rank", "no_pais", "expo")


def top_partner_by_year(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """The largest export partner name of each year, its exports and share."""
    shares = partner_shares(fact, countries)
    top = top_k_within(shares, "co_ano", _name_order(), 1)
    return top.select("co_ano", "no_pais", "expo", "share")


def market_share_shift(fact: DataFrame, countries: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Each partner name's export share in two years and how it moved.

    A name absent from a year with positive exports has share 0 there; a year
    with zero exports (or no fact rows) gives NULL shares. The two yearly
    totals are two scalars, fetched with one small aggregation.
    """
    year_a, year_b = int(year_a), int(year_b)
    two = fact.where(F.col("co_ano").isin(year_a, year_b))
    totals = {
        r["co_ano"]: r["t"]
        for r in two.groupBy("co_ano").agg(F.sum("vl_fob_expo").alias("t")).collect()
    }
    shares = partner_shares(two, countries)
    per_name = shares.groupBy("no_pais").agg(
        F.max(F.when(F.col("co_ano") == year_a, F.col("share"))).alias("s_a"),
        F.max(F.when(F.col("co_ano") == year_b, F.col("share"))).alias("s_b"),
    )

    def share(s: str, year: int) -> Column:
        if not totals.get(year):
            return F.lit(None).cast("double")
        return F.coalesce(F.col(s), F.lit(0.0))

    return per_name.select(
        "no_pais",
        share("s_a", year_a).alias("share_a"),
        share("s_b", year_b).alias("share_b"),
    ).withColumn("shift", F.col("share_b") - F.col("share_a"))


def trade_balance_by_partner(fact: DataFrame) -> DataFrame:
    """Exports, imports and balance per year and partner code, with a status."""
    t = partner_totals_by_code(fact)
    balance = (F.col("expo") - F.col("impo")).cast("decimal(19,2)")
    status = F.when(balance > 0, "surplus").when(balance < 0, "deficit").otherwise("even")
    return t.select("co_ano", "cod_pais", "expo", "impo", balance.alias("balance"), status.alias("status"))


def partner_yoy_growth(fact: DataFrame) -> DataFrame:
    """Year-over-year change of exports per partner code.

    The previous year is found with ``lag`` over each code's years, kept only
    when it is exactly the year before (gaps are not bridged). Rows are one per
    (year, code), so a code's window partition holds at most one row per year.
    """
    by_code = totals_by(fact, ["co_ano", "cod_pais"], {"expo": "vl_fob_expo"})
    w = Window.partitionBy("cod_pais").orderBy("co_ano")
    prev_year = F.lag("co_ano").over(w)
    prev_expo = F.lag("expo").over(w)
    with_prev = by_code.withColumn(
        "prev_expo", F.when(prev_year == F.col("co_ano") - 1, prev_expo).cast(MONEY_SQL)
    )
    change = (F.col("expo") - F.col("prev_expo")).cast("decimal(19,2)")
    return with_prev.select(
        "co_ano",
        "cod_pais",
        "expo",
        "prev_expo",
        change.alias("change"),
        safe_ratio(change, F.col("prev_expo")).alias("growth"),
    )


def pareto_products(fact: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per year, the leading products that together reach ``threshold`` of exports.

    Products are ordered by exports descending, then code; the set ends with
    the first product whose running share reaches the threshold.
    """
    per_product = totals_by(fact, ["co_ano", "co_ncm"], {"expo": "vl_fob_expo"}).where(F.col("expo") > 0)
    w = Window.partitionBy("co_ano").orderBy(F.col("expo").desc(), F.col("co_ncm").asc())
    total = F.sum("expo").over(Window.partitionBy("co_ano"))
    running = F.sum("expo").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = per_product.select(
        "co_ano",
        F.row_number().over(w).alias("rank"),
        "co_ncm",
        "expo",
        running.alias("_run"),
        total.alias("_total"),
    )
    prev_share = (F.col("_run") - F.col("expo")).cast("double") / F.col("_total").cast("double")
    return ranked.where(prev_share < threshold).select(
        "co_ano",
        "rank",
        "co_ncm",
        "expo",
        (F.col("_run").cast("double") / F.col("_total").cast("double")).alias("cum_share"),
    )


def new_and_lost_markets(fact: DataFrame, year: int) -> DataFrame:
    """(product, partner) pairs that started or stopped buying in ``year``."""
    two = fact.where(F.col("co_ano").isin(int(year) - 1, int(year)))
    pairs = two.groupBy("co_ncm", "cod_pais").agg(
        F.sum(F.when(F.col("co_ano") == year, F.col("vl_fob_expo"))).alias("cur"),
        F.sum(F.when(F.col("co_ano") == year - 1, F.col("vl_fob_expo"))).alias("prev"),
    )
    active_now = F.coalesce(F.col("cur"), F.lit(0)) > 0
    active_before = F.coalesce(F.col("prev"), F.lit(0)) > 0
    return pairs.where(active_now != active_before).select(
        "co_ncm",
        "cod_pais",
        F.when(active_now, "new").otherwise("lost").alias("status"),
        F.when(active_now, F.col("cur")).otherwise(F.col("prev")).cast(MONEY_SQL).alias("expo"),
    )


def export_diversification(fact: DataFrame) -> DataFrame:
    """Distinct products and partners each state exports to, per year.

    Rows are reduced to distinct pairs before they are counted; both counts share the fact's shuffle.
    """
    exported = fact.where(F.col("vl_fob_expo") > 0)
    group = ["co_ano", "sg_uf_ncm"]

    def per(column: str) -> DataFrame:
        return exported.groupBy(*group, column).agg(F.sum("vl_fob_expo").alias("_e")).groupBy(*group)

    products = per("co_ncm").agg(F.count(F.lit(1)).alias("products"), sum_money("_e").alias("expo"))
    partners = per("cod_pais").agg(F.count(F.lit(1)).alias("partners"))
    return products.join(partners, group).select(*group, "products", "partners", "expo")


def approx_distinct_products_by_partner(fact: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct products exported to each partner per year, for dashboard counts.

    By default the count is exact: rows are first reduced to distinct
    (year, partner, product) with a map-side partial aggregation, then counted;
    the product codes per group are bounded by the nomenclature, so this costs
    one small extra shuffle. With ``rsd`` set, HyperLogLog++ sketches with that
    relative standard deviation are merged instead, for key spaces with no such
    bound (small groups can then be off by a collision).
    """
    exported = fact.where(F.col("vl_fob_expo") > 0)
    if rsd is not None:
        return exported.groupBy("co_ano", "cod_pais").agg(
            F.approx_count_distinct("co_ncm", rsd).cast("double").alias("products_approx"),
            sum_money("vl_fob_expo").alias("expo"),
        )
    per_product = exported.groupBy("co_ano", "cod_pais", "co_ncm").agg(F.sum("vl_fob_expo").alias("_e"))
    return per_product.groupBy("co_ano", "cod_pais").agg(
        F.count(F.lit(1)).cast("double").alias("products_approx"),
        sum_money("_e").alias("expo"),
    )
