"""Landing tables: the raw flow rows and lookups as the monthly load receives them.

A landing folder holds one Parquet table per name (``exp_ncm``, ``imp_ncm``,
``pais``, ``uf``, ``ncm``, ``ncm_sh``, ``sh2_labels``); each can be a single
file ``<name>.parquet`` or a folder of that name. Reads are lazy, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.columns import money, null_if_token
from tradelake.model import NULL_TOKENS, TRADE_BY_PRODUCT, DatasetSpec
from tradelake.sources.tables import path_exists


def table_path(source_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of a landing table inside a landing folder.

    ``<name>.parquet`` (a file or a folder) when it exists, else ``<name>``.
    With a session, existence is checked on the folder's own file system
    (HDFS, object stores); without one, on the local file system.
    """
    base = source_dir.rstrip("/")
    parquet = f"{base}/{name}.parquet"
    if spark is not None:
        return parquet if path_exists(spark, parquet) else f"{base}/{name}"
    if "://" in base or os.path.exists(parquet):
        return parquet
    return f"{base}/{name}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landing table as a lazy DataFrame."""
    return spark.read.parquet(table_path(source_dir, name, spark))


def read_flow(
    spark: SparkSession,
    source_dir: str,
    flow: str,
    spec: DatasetSpec = TRADE_BY_PRODUCT,
) -> DataFrame:
    """Raw rows of one flow (``EXP`` or ``IMP``) exactly as landed."""
    return read_table(spark, source_dir, spec.flows[flow])


def read_flows(
    spark: SparkSession,
    source_dir: str,
    spec: DatasetSpec = TRADE_BY_PRODUCT,
) -> dict[str, DataFrame]:
    """Raw rows of every flow of the dataset, keyed by flow tag."""
    return {flow: read_flow(spark, source_dir, flow, spec) for flow in spec.flows}


def clean_tokens(
    df: DataFrame,
    columns: Iterable[str],
    tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace null tokens by NULL in the given text columns."""
    tokens = list(tokens)
    return df.withColumns({c: null_if_token(c, tokens) for c in columns})


def tagged_values(
    flows: dict[str, DataFrame],
    columns: Iterable[str],
    value: str = "VL_FOB",
    tokens: Iterable[str] = NULL_TOKENS,
    token_columns: Iterable[str] = ("SG_UF_NCM",),
) -> DataFrame:
    """All flows as one DataFrame: ``flow`` tag, chosen columns and ``v``.

    ``v`` is the money value read exactly (null tokens give NULL, other text
    that is no number fails). Token columns have their null tokens replaced.
    The flows are unioned by name, so one aggregation can serve every flow
    with a single shuffle.
    """
    columns = list(columns)
    token_columns = [c for c in token_columns if c in columns]
    parts = []
    for flow, df in flows.items():
        part = df.select(
            F.lit(flow).alias("flow"),
            *[null_if_token(c, tokens).alias(c) if c in token_columns else F.col(c) for c in columns],
            money(value, tokens).alias("v"),
        )
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def counted_rows(tagged: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows that count toward the fact: every key column non-NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return tagged.where(cond)


__all__ = [
    "clean_tokens",
    "counted_rows",
    "read_flow",
    "read_flows",
    "read_table",
    "table_path",
    "tagged_values",
]
