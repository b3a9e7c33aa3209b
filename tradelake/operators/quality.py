"""Load checks: NULL keys, unknown codes, unreadable values and reconciliation.

Checks against lookups join the raw rows (or fact rows) to the distinct codes
of each lookup, so a code listed twice never multiplies the counted rows; the
lookups are bounded by the nomenclature and are broadcast by the planner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import is_number, is_zero, null_if_token, sum_money
from tradelake.model import EXPORT, IMPORT, MONEY_SQL
from tradelake.operators.joins import bounded_broadcasts


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _stack_counts(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One aggregation of NULL counts per column, stacked into one row per column."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(cond, 1)).alias(f"_n{i}") for i, cond in enumerate(checks.values())],
    )
    pairs = ", ".join(f"'{name}', _n{i}" for i, name in enumerate(checks))
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) AS (column_name, null_rows)"),
        F.col("_total").alias("total_rows"),
    ).select("table_name", "column_name", F.col("null_rows").cast("long"), F.col("total_rows").cast("long"))


def validate_not_null(flow_tables: dict[str, DataFrame], lookups: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """NULL counts of every declared not-null key column, per table and column.

    ``flow_tables`` maps a raw flow table's name to its rows; ``lookups`` maps
    a lookup's name to (rows, key column). In flow tables the state also counts
    as NULL when it is a null token. One aggregation per table.
    """
    out = []
    for name, df in flow_tables.items():
        checks = {
            "CO_ANO": F.col("CO_ANO").isNull(),
            "CO_NCM": F.col("CO_NCM").isNull(),
            "SG_UF_NCM": null_if_token("SG_UF_NCM").isNull(),
            "CO_PAIS": F.col("CO_PAIS").isNull(),
        }
        out.append(_stack_counts(df, name, checks))
    for name, (df, key) in lookups.items():
        out.append(_stack_counts(df, name, {key: F.col(key).isNull()}))
    return _union(out)


def null_key_rows(flows: dict[str, DataFrame]) -> DataFrame:
    """Raw rows the fact drops for a missing product, country or state.

    Returns the rows themselves (every column, with ``flow`` and ``missing``),
    for a quarantine table from which they can be repaired and loaded again;
    ``missing`` lists the NULL keys in a fixed order. A column that only one flow
    has is NULL in the other's rows.
    """
    parts = []
    for flow, df in flows.items():
        state = null_if_token("SG_UF_NCM")
        missing = F.concat_ws(
            ",",
            F.when(F.col("CO_NCM").isNull(), F.lit("CO_NCM")),
            F.when(F.col("CO_PAIS").isNull(), F.lit("CO_PAIS")),
            F.when(state.isNull(), F.lit("SG_UF_NCM")),
        )
        dropped = df.where(F.col("CO_NCM").isNull() | F.col("CO_PAIS").isNull() | state.isNull())
        parts.append(
            dropped.select(F.lit(flow).alias("flow"), missing.alias("missing"), "*")
        )
    return _union(parts)


def null_key_summary(quarantine: DataFrame) -> DataFrame:
    """Dropped rows and their FOB per flow, year and set of missing keys."""
    return quarantine.groupBy("flow", F.col("CO_ANO").alias("co_ano"), "missing").agg(
        F.count(F.lit(1)).alias("dropped_rows"),
        F.sum(null_if_token("VL_FOB").cast(MONEY_SQL)).cast(MONEY_SQL).alias("dropped_fob"),
    )


def _known(codes: DataFrame, key: str, flag: str) -> DataFrame:
    return codes.select(F.col(key).alias(f"_{flag}")).where(F.col(f"_{flag}").isNotNull()).distinct().withColumn(
        flag, F.lit(True)
    )


def validate_flow_rows(
    flows: dict[str, DataFrame], ncm: DataFrame, pais: DataFrame, uf: DataFrame
) -> DataFrame:
    """Per flow and year: rows with unknown codes and unusable values.

    Values are judged as written: 0.004 is not 0, and a number too large for the money type is still a number.
    """
    kn, kp, ku = bounded_broadcasts(
        _known(ncm, "CO_NCM", "ncm_ok"), _known(pais, "CO_PAIS", "pais_ok"), _known(uf, "SG_UF", "uf_ok")
    )
    parts = []
    for flow, df in flows.items():
        rows = df.select(
            "CO_ANO", "CO_NCM", "CO_PAIS", null_if_token("SG_UF_NCM").alias("uf"), null_if_token("VL_FOB").alias("val")
        )
        j = (
            rows.join(kn, rows.CO_NCM == kn._ncm_ok, "left")
            .join(kp, rows.CO_PAIS == kp._pais_ok, "left")
            .join(ku, F.col("uf") == ku._uf_ok, "left")
        )
        parts.append(
            j.groupBy(F.col("CO_ANO").alias("co_ano")).agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count(F.when(F.col("CO_NCM").isNotNull() & F.col("ncm_ok").isNull(), 1)).alias("unknown_ncm"),
                F.count(F.when(F.col("CO_PAIS").isNotNull() & F.col("pais_ok").isNull(), 1)).alias("unknown_pais"),
                F.count(F.when(F.col("uf").isNotNull() & F.col("uf_ok").isNull(), 1)).alias("unknown_uf"),
                F.count(F.when(F.col("val").isNull(), 1)).alias("null_value"),
                F.count(F.when(~is_number("val"), 1)).alias("bad_value"),
                F.count(F.when(is_zero("val"), 1)).alias("zero_value"),
            ).select(F.lit(flow).alias("flow"), "*")
        )
    return _union(parts)


def reconcile_fact_totals(counted: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw totals over complete-key rows against fact totals, per year and flow.

    Both sides are reduced to (year, flow) before they meet, so the join is
    over a few dozen rows.
    """
    raw = counted.groupBy(F.col("CO_ANO").alias("co_ano"), "flow").agg(
        F.count(F.lit(1)).alias("raw_rows"), sum_money("v").alias("raw_fob")
    )
    per_year = fact.groupBy("co_ano").agg(
        sum_money("vl_fob_expo").alias(EXPORT), sum_money("vl_fob_impo").alias(IMPORT)
    )
    fact_side = per_year.select(
        "co_ano", F.expr(f"stack(2, '{EXPORT}', `{EXPORT}`, '{IMPORT}', `{IMPORT}`) AS (flow, fact_fob)")
    )
    j = fact_side.join(raw, ["co_ano", "flow"], "left")
    raw_fob = F.coalesce(F.col("raw_fob"), F.lit(0)).cast(MONEY_SQL)
    return j.select(
        "co_ano",
        "flow",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        raw_fob.alias("raw_fob"),
        F.col("fact_fob").cast(MONEY_SQL).alias("fact_fob"),
        (F.col("fact_fob") - raw_fob).cast(MONEY_SQL).alias("difference"),
    )


def unmatched_dimension_keys(
    fact: DataFrame, uf: DataFrame, pais: DataFrame, ncm: DataFrame, ncm_sh: DataFrame, labels: DataFrame
) -> DataFrame:
    """Fact keys with no lookup row at each join of the enriched report, with their trade."""
    ku, kp, n, h, kl = bounded_broadcasts(
        _known(uf, "SG_UF", "uf_ok"),
        _known(pais, "CO_PAIS", "pais_ok"),
        ncm.select(F.col("CO_NCM").alias("_n"), F.col("CO_SH6").alias("_sh6")).where(F.col("_n").isNotNull()),
        ncm_sh.select(F.col("CO_SH6").alias("_h6"), F.col("CO_SH2").alias("_sh2")).where(F.col("_h6").isNotNull()),
        _known(labels, "co_sh2", "lab_ok"),
    )
    j = (
        fact.join(ku, fact.sg_uf_ncm == ku._uf_ok, "left")
        .join(kp, fact.cod_pais == kp._pais_ok, "left")
        .join(n, fact.co_ncm == n._n, "left")
        .join(h, F.col("_sh6") == F.col("_h6"), "left")
        .join(kl, F.col("_sh2") == kl._lab_ok, "left")
    )
    misses = F.array(
        F.when(F.col("uf_ok").isNull(), F.struct(F.lit("uf").alias("d"), F.col("sg_uf_ncm").alias("k"))),
        F.when(
            F.col("pais_ok").isNull(), F.struct(F.lit("pais").alias("d"), F.col("cod_pais").cast("string").alias("k"))
        ),
        F.when(F.col("_n").isNull(), F.struct(F.lit("ncm").alias("d"), F.col("co_ncm").cast("string").alias("k"))),
        F.when(
            F.col("_n").isNotNull() & F.col("_h6").isNull(),
            F.struct(F.lit("ncm_sh").alias("d"), F.col("co_ncm").cast("string").alias("k")),
        ),
        F.when(
            F.col("_h6").isNotNull() & F.col("_sh2").isNotNull() & F.col("lab_ok").isNull(),
            F.struct(F.lit("sh2_labels").alias("d"), F.col("_sh2").cast("string").alias("k")),
        ),
    )
    exploded = j.select(F.explode(misses).alias("_m"), "vl_fob_expo", "vl_fob_impo").where(F.col("_m").isNotNull())
    return exploded.groupBy(F.col("_m.d").alias("dimension"), F.col("_m.k").alias("key_value")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        sum_money("vl_fob_expo").alias("expo"),
        sum_money("vl_fob_impo").alias("impo"),
    )
