"""Broadcast joins for lookups, behind a checked size bound.

The planner only broadcasts a side whose *estimated* size is under its
threshold, and without table statistics a join of two lookups is estimated as
the product of their sizes, so a pre-joined lookup of ten thousand rows would
make the fact shuffle for a sort-merge join. Here the lookups' actual row
counts are checked, all in one small job (each count stops after the bound
plus one row), and only lookups proven to be under the bound get the
broadcast hint; a larger one is left to the planner, which then uses a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at or under this many rows are broadcast. The nomenclature lookups
# hold hundreds to tens of thousands of rows.
MAX_BROADCAST_ROWS = 500_000


def bounded_broadcasts(*lookups: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list[DataFrame]:
    """Each lookup with a broadcast hint when its row count is at most ``max_rows``."""
    if not lookups:
        return []
    counts = None
    for i, df in enumerate(lookups):
        c = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counts = c if counts is None else counts.unionByName(c)
    sizes = {r["i"]: r["n"] for r in counts.collect()}
    return [F.broadcast(df) if sizes[i] <= max_rows else df for i, df in enumerate(lookups)]


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One lookup with a broadcast hint when its row count is at most ``max_rows``."""
    return bounded_broadcasts(lookup, max_rows=max_rows)[0]


def lookup_sizes(lookups: dict[str, tuple[DataFrame, str | None]]) -> dict[str, tuple[int, int]]:
    """Rows and the most rows sharing one key, per lookup, in one small job.

    ``lookups`` maps a name to (rows, key column or None). The largest key
    multiplicity bounds how much a join on that key can multiply the other
    side, which proves the size of a chain of lookup joins before it is built;
    with no key only the rows are counted (multiplicity reported as 1).
    """
    parts = None
    for i, (name, (df, key)) in enumerate(lookups.items()):
        if key is None:
            part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i).alias("i"), "rows", F.lit(1).alias("dup"))
        else:
            per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
            part = per_key.agg(F.sum("_k").alias("rows"), F.max("_k").alias("dup")).select(
                F.lit(i).alias("i"), "rows", "dup"
            )
        parts = part if parts is None else parts.unionByName(part)
    names = list(lookups)
    out = {}
    for r in parts.collect():
        out[names[r["i"]]] = (int(r["rows"] or 0), int(r["dup"] or 0))
    return out


def hint_if(df: DataFrame, rows_bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint when a proven row bound is within ``max_rows``."""
    return F.broadcast(df) if rows_bound <= max_rows else df
