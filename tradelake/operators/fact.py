"""The yearly trade fact: one row per (year, product, state, partner).

Both flows are unioned and summed in one aggregation, instead of summing each
flow and full-outer-joining the results. That gives the same rows with a
single shuffle (map-side partial sums shrink hot keys before it) and works for
any number of flows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import sum_money, wall_time
from tradelake.model import EXPORT, IMPORT, MONEY_SQL, TRADE_BY_PRODUCT, DatasetSpec
from tradelake.sources.landing import counted_rows, tagged_values


def counted_flow_rows(
    flows: dict[str, DataFrame],
    spec: DatasetSpec = TRADE_BY_PRODUCT,
    years: Iterable[int] | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Raw rows of every flow that count toward the fact.

    Columns: ``flow``, the raw keys, ``extra`` columns, and ``v`` (the money
    value as decimal). Null tokens in the state read as NULL; rows with a NULL
    key are dropped. ``years`` restricts the rows to those years; the filter
    is pushed into the Parquet scan.
    """
    if years is not None:
        years = [int(y) for y in years]
        flows = {f: df.where(F.col(spec.keys[0]).isin(years)) for f, df in flows.items()}
    tagged = tagged_values(
        flows,
        list(spec.keys) + [c for c in extra if c not in spec.keys],
        value=spec.value,
        tokens=spec.null_tokens,
        token_columns=spec.token_columns,
    )
    return counted_rows(tagged, spec.keys)


def flow_value(flow: str, value: str = "v") -> Column:
    """``value`` on rows of one flow, NULL on the others (for conditional sums)."""
    return F.when(F.col("flow") == flow, F.col(value))


def flow_rows(counted: DataFrame, spec: DatasetSpec = TRADE_BY_PRODUCT) -> DataFrame:
    """Counted rows with the fact's columns, not yet summed: each row's value in its flow's measure, 0 in the others.

    Any sum over them equals the sum over the fact, and joins multiply both
    alike, so totals by other columns need no shuffle on the fact's keys.
    """
    keys = [F.col(raw).alias(stored) for raw, stored in zip(spec.keys, spec.fact_keys)]
    measures = [F.coalesce(flow_value(f), F.lit(0)).cast(MONEY_SQL).alias(spec.measures[f]) for f in spec.flows]
    return counted.select(*keys, *measures)


def aggregate_flows(
    counted: DataFrame,
    spec: DatasetSpec = TRADE_BY_PRODUCT,
    with_presence: bool = False,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Sum counted rows per fact key, one measure per flow, 0 when absent.

    With ``with_presence`` the result also carries ``rows_<flow>``, the number
    of counted rows of each flow behind the key. ``by`` picks a subset of the
    fact keys (stored names): the result is then the fact already summed by
    those keys, built straight from the raw rows.
    """
    aggs = [sum_money(flow_value(flow)).alias(spec.measures[flow]) for flow in spec.flows]
    if with_presence:
        aggs += [
            F.count(F.when(F.col("flow") == flow, F.lit(1))).alias(f"rows_{flow}")
            for flow in spec.flows
        ]
    keyed = counted.select(
        *[F.col(raw).alias(stored) for raw, stored in zip(spec.keys, spec.fact_keys)],
        "flow",
        "v",
    )
    return keyed.groupBy(*(by or spec.fact_keys)).agg(*aggs)


def fact_rollup(
    flows: dict[str, DataFrame],
    by: Sequence[str],
    spec: DatasetSpec = TRADE_BY_PRODUCT,
) -> DataFrame:
    """The fact summed by a subset of its keys, aggregated from the raw rows directly.

    Summing counted raw rows by (say) year and partner gives the same groups
    and sums as building the fact and summing its rows, since a fact row
    exists exactly where a counted raw row does. Skipping the full-key
    aggregation matters at scale: fact keys are nearly unique, so that
    shuffle moves almost every raw row, while the partial aggregation by a few
    keys moves one row per group per task.
    """
    return aggregate_flows(counted_flow_rows(flows, spec), spec, by=list(by))


def fact_from_flows(
    flows: dict[str, DataFrame],
    spec: DatasetSpec = TRADE_BY_PRODUCT,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """The fact table from raw flow rows: keys plus one summed measure per flow."""
    return aggregate_flows(counted_flow_rows(flows, spec, years), spec)


def fact_as_of(
    flows: dict[str, DataFrame],
    cutoff,
    spec: DatasetSpec = TRADE_BY_PRODUCT,
    load_time: str = "DT_CARGA",
) -> DataFrame:
    """The fact as it stood at ``cutoff``: only rows landed by then count."""
    landed = {f: df.where(F.col(load_time) <= wall_time(cutoff)) for f, df in flows.items()}
    return fact_from_flows(landed, spec)


def landed_after(flows: dict[str, DataFrame], cutoff, load_time: str = "DT_CARGA") -> dict[str, DataFrame]:
    """Each flow's raw rows landed after ``cutoff``; rows without a load time are among them."""
    landed = F.col(load_time)
    return {f: df.where((landed > wall_time(cutoff)) | landed.isNull()) for f, df in flows.items()}


def flow_match_summary(
    flows: dict[str, DataFrame],
    spec: DatasetSpec = TRADE_BY_PRODUCT,
) -> DataFrame:
    """Per year, fact rows coming from exports only, imports only, or both."""
    keyed = aggregate_flows(counted_flow_rows(flows, spec), spec, with_presence=True)
    in_exp = F.col(f"rows_{EXPORT}") > 0
    in_imp = F.col(f"rows_{IMPORT}") > 0
    return keyed.groupBy(spec.year_key).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count(F.when(in_exp & ~in_imp, 1)).alias("export_only"),
        F.count(F.when(in_imp & ~in_exp, 1)).alias("import_only"),
        F.count(F.when(in_exp & in_imp, 1)).alias("both"),
    )


def year_partition_totals(fact: DataFrame) -> DataFrame:
    """Per stored year: fact rows and summed export and import values."""
    return fact.groupBy("co_ano").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        sum_money("vl_fob_expo").alias("expo"),
        sum_money("vl_fob_impo").alias("impo"),
    )
