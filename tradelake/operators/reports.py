"""Dashboard queries over the enriched report rows.

They aggregate the enriched rows directly, so a lookup code listed twice counts
its rows twice, exactly as the dashboard reading the report would. Global
top-N lists are planned as a take-ordered (per-task top-N, then a merge), never
a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import safe_ratio, sum_money, year_start_date
from tradelake.operators.metrics import top_k, totals_by

MEASURES = ("vl_fob_expo", "vl_fob_impo", "vl_saldo")
LABELS = ("no_sh2_por", "no_sh2_ing", "no_sh6_por", "no_sh6_ing")

_SUMS = {"expo": "vl_fob_expo", "impo": "vl_fob_impo"}


def _with_saldo(df: DataFrame) -> DataFrame:
    return df.withColumn("saldo", (F.col("expo") - F.col("impo")).cast("decimal(29,2)"))


def _sum3(df: DataFrame, by: list[str]) -> DataFrame:
    return _with_saldo(totals_by(df, by, _SUMS, "decimal(28,2)"))


def in_years(df: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Rows with ``co_ano`` in the inclusive range; an open end is unbounded."""
    if first_year is not None:
        df = df.where(F.col("co_ano") >= int(first_year))
    if last_year is not None:
        df = df.where(F.col("co_ano") <= int(last_year))
    return df


def kpi_totals(enriched: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """One row: total exports, total imports and the balance over the years."""
    rows = in_years(enriched, first_year, last_year)
    out = rows.agg(
        sum_money("vl_fob_expo", "decimal(28,2)").alias("total_expo"),
        sum_money("vl_fob_impo", "decimal(28,2)").alias("total_impo"),
    )
    return out.withColumn("balance", (F.col("total_expo") - F.col("total_impo")).cast("decimal(29,2)"))


def state_filter(enriched: DataFrame, state: str | None = None) -> DataFrame:
    """The report restricted to one state code (exact match), or all rows."""
    if state is None:
        return enriched
    return enriched.where(F.col("sg_uf") == F.lit(state))


def _measure(measure: str) -> str:
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    return measure


def top_partners(
    enriched: DataFrame,
    measure: str = "vl_fob_expo",
    n: int = 10,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """The ``n`` partner names with the largest sums of the measure."""
    rows = in_years(enriched, first_year, last_year)
    sums = rows.groupBy("no_pais").agg(sum_money(_measure(measure), "decimal(29,2)").alias("value"))
    order: list[Column] = [F.col("value").desc(), F.col("no_pais").asc_nulls_last()]
    return top_k(sums, order, int(n)).select(F.col("rank").cast("int"), "no_pais", "value")


def top_products(
    enriched: DataFrame,
    label: str = "no_sh2_por",
    measure: str = "vl_fob_expo",
    n: int = 10,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """The ``n`` product labels (chapter or heading) with the largest sums."""
    if label not in LABELS:
        raise ValueError(f"label must be one of {LABELS}")
    rows = in_years(enriched, first_year, last_year)
    sums = rows.groupBy(F.col(label).alias("label")).agg(
        sum_money(_measure(measure), "decimal(29,2)").alias("value")
    )
    order = [F.col("value").desc(), F.col("label").asc_nulls_last()]
    return top_k(sums, order, int(n)).select(F.col("rank").cast("int"), "label", "value")


def state_map_totals(enriched: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Totals per ISO state code and name: the data behind the state map."""
    return _sum3(in_years(enriched, first_year, last_year), ["geo_uf", "no_uf"])


def state_drilldown(enriched: DataFrame, state: str) -> DataFrame:
    """One state's totals by year, partner name and chapter."""
    rows = state_filter(enriched, state)
    return _sum3(rows, ["co_ano", "no_pais", "co_sh2", "no_sh2_por"])


def period_comparison(enriched: DataFrame, start: int, end: int) -> DataFrame:
    """Each partner name's exports in start..end against the equal span before it."""
    start, end = int(start), int(end)
    if start > end:
        raise ValueError("start must not be after end")
    span = end - start + 1
    prev_start = start - span
    rows = enriched.where((F.col("co_ano") >= prev_start) & (F.col("co_ano") <= end))
    current = F.col("co_ano") >= start
    sums = rows.groupBy("no_pais").agg(
        sum_money(F.when(current, F.col("vl_fob_expo")), "decimal(28,2)").alias("current_expo"),
        sum_money(F.when(~current, F.col("vl_fob_expo")), "decimal(28,2)").alias("previous_expo"),
    )
    change = (F.col("current_expo") - F.col("previous_expo")).cast("decimal(29,2)")
    return sums.select(
        "no_pais",
        "current_expo",
        "previous_expo",
        change.alias("change"),
        safe_ratio(change, F.col("previous_expo")).alias("change_ratio"),
    )


def yearly_trend(enriched: DataFrame) -> DataFrame:
    """Exports, imports and balance per year, with the year-start date."""
    out = _sum3(enriched, ["co_ano"])
    return out.select("co_ano", year_start_date("co_ano").alias("dt_ano"), "expo", "impo", "saldo")


def balance_by_region(enriched: DataFrame) -> DataFrame:
    """Exports, imports and balance per region of the state, per year."""
    return _sum3(enriched, ["co_ano", "no_regiao"])
