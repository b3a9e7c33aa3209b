"""Mixes sources to target weights by repeating and sampling whole documents.

Tokens are summed per source; sources weigh 1, 2, 3, repeating in name order,
and share all tokens by weight. A source is repeated three times at most: what
it cannot take is shared again among the others. A source's rate is its target
over its size, and each document is taken floor(rate) times plus once more with
probability equal to the fraction, decided by a hash of its id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Hash seeds tried for each source; the one whose sample comes nearest the target is used.
SEEDS = 32


def _numbered(sources: DataFrame) -> DataFrame:
    """``n``, each source's place in code-point order (NULL last), without one task holding them all."""
    pieces = stored(
        sources.repartitionByRange(F.asc_nulls_last("_source")).withColumn("_piece", F.spark_partition_id()),
        "source-pieces",
    )
    before = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)  # one row per range piece
    offsets = pieces.groupBy("_piece").count().select(
        "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("_piece").orderBy(F.asc_nulls_last("_source"))
    return pieces.join(offsets, "_piece").withColumn("n", F.col("_before") + F.row_number().over(inside) - 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``_source``, ``source_size`` and ``target`` from rows of ``_source`` and ``_size``.

    The common level is found by repeated sums over the per-source rows: a
    source takes ``weight * level`` tokens, or ``max_repeats`` times its size if
    that is less, and the level rises until the targets add up to all tokens.
    """
    totals = sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int"))
    sources = stored(_numbered(totals).select("_source", "source_size", weight.alias("_weight")), "source-sizes")
    most = F.col("source_size") * max_repeats
    level, capped = 0.0, -1
    while True:
        full = most <= F.col("_weight") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.count_if(full).alias("capped"),
            F.sum(F.when(full, most).otherwise(0)).alias("taken"),
            F.sum(F.when(full, 0).otherwise(F.col("_weight"))).alias("weight"),
        ).first()
        if row["capped"] == capped or not row["weight"]:
            break
        capped, level = row["capped"], (row["all"] - row["taken"]) / row["weight"]
    target = F.least(most.cast("double"), F.col("_weight") * F.lit(level))
    return sources.select("_source", "source_size", target.alias("target"))


def _extra_copy(doc_id: Column, seed: Column, fraction: Column) -> Column:
    return F.pmod(F.xxhash64(seed, doc_id), F.lit(1 << 40)) < fraction * float(1 << 40)


def mix_sources(
    docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source",
    weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``size`` is the row's number of tokens. Rows without a source form a source
    of their own, numbered last. Rows repeating an id are taken equally often.
    Sources of size 0 have target 0 and their rows 0 copies. An empty table
    gives an empty result; other columns pass through, those with the names
    above are replaced.
    """
    sizes = stored(
        docs.select(F.col(source).alias("_source"), F.col(doc_id).alias("_doc"), size.cast("long").alias("_size")),
        "document-sizes",
    )
    rate = F.col("target") / F.nullif(F.col("source_size"), F.lit(0))
    targets = source_targets(sizes, weights, max_repeats).withColumn("_rate", F.coalesce(rate, F.lit(0.0)))
    fraction = F.col("_rate") - F.floor("_rate")
    # Every seed's sample is summed in one pass; per source, the seed nearest its target is chosen.
    by_seed = [
        F.sum(F.when(_extra_copy(F.col("_doc"), F.lit(s), fraction), F.col("_size")).otherwise(0)).alias(f"_s{s}")
        for s in range(SEEDS)
    ]
    named = targets.withColumnRenamed("_source", "_name")
    sampled = (
        sizes.join(named, F.col("_source").eqNullSafe(F.col("_name")))
        .groupBy("_name", "source_size", "target", "_rate")
        .agg(*by_seed)
    )
    miss = [
        F.struct(F.abs(F.col(f"_s{s}") - fraction * F.col("source_size")).alias("miss"), F.lit(s).alias("seed"))
        for s in range(SEEDS)
    ]
    best = reduce(lambda a, b: F.least(a, b), miss) if len(miss) > 1 else miss[0]
    plan = stored(sampled.select("_name", "source_size", "target", "_rate", best["seed"].alias("_seed")), "source-rates")
    clean = docs.drop("size", "source_size", "target", "copies")
    copies = F.floor("_rate") + _extra_copy(F.col(doc_id), F.col("_seed"), fraction).cast("int")
    return (
        clean.withColumn("size", size.cast("long"))
        .join(plan, F.col(source).eqNullSafe(F.col("_name")))
        .withColumn("copies", copies.cast("int"))
        .drop("_name", "_rate", "_seed")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as its ``copies`` say."""
    copy = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.withColumn("_copy", copy).drop("_copy", "size", "source_size", "target", "copies")
