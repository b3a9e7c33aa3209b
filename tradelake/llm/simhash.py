"""SimHash near-duplicate groups found through one-wildcard segment variants.

Two fingerprints that differ in at most 3 bits differ in at most 1 bit in one of
their two 32-bit halves. So each distinct fingerprint is indexed, for each half,
under the half itself and under the half with each bit in turn left out. An
equality join on these keys finds every pair, and the bits are then counted.
Exact copies share a fingerprint and meet as one row; groups follow from the
links by passing on the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import stored

SEED = 42
HALF_BITS = 32


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words stand between ASCII white space. Each shingle's
    XXH64 votes on every bit; a bit is 1 if set in over half of them. A text of
    fewer words is one shingle, one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-shingle] + 1]).tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of ``text`` as a long."""

    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return docs.withColumn("fingerprint", F.arrow_udf(column, "long")(F.col(text)))


def _variants(nodes: DataFrame) -> DataFrame:
    """Rows of ``key``, ``bit``, ``fp``, ``node``: ``bit`` is the value of the bit left out, NULL if none is."""
    halves = [F.col("fp").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fp", HALF_BITS)]

    def keys(half, place):
        return F.transform(
            F.sequence(F.lit(0), F.lit(HALF_BITS)),  # HALF_BITS stands for the whole half
            lambda i: F.struct(
                (F.when(i < HALF_BITS, half.bitwiseAND(F.bitwise_not(F.expr("1L") * F.pow(F.lit(2), i).cast("long"))))
                 .otherwise(half) + (i + 64 * place).cast("long") * F.lit(1 << HALF_BITS)).alias("key"),
                F.when(i < HALF_BITS, F.floor(half / F.pow(F.lit(2), i)).cast("long") % 2).alias("bit"),
            ),
        )

    return nodes.select("node", "fp", F.inline(F.concat(*(keys(h, p) for p, h in enumerate(halves)))))


def near_links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``node`` whose ``fp`` differ in 1 to ``max_bits`` bits (at most 3).

    ``fp`` must be distinct. With a bit left out only rows that differ in it
    meet, so a pair is found once or twice, not once for every shared variant.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments prove links of at most 3 differing bits")
    variants = _variants(nodes)
    left = variants.where("bit IS NULL OR bit = 0").toDF("node_l", "fp_l", "key", "bit_l")
    right = variants.where("bit IS NULL OR bit = 1").toDF("node_r", "fp_r", "key", "bit_r")
    near = F.bit_count(F.col("fp_l").bitwiseXOR(F.col("fp_r"))) <= max_bits
    once = F.col("bit_l").isNotNull() | (F.col("fp_l") < F.col("fp_r"))
    # Spark takes the variants to be as small as the fingerprints they come from, so it must not broadcast them.
    return (
        left.join(right.withColumnRenamed("key", "key_r").hint("merge"), (F.col("key") == F.col("key_r")) & once & near)
        .select(F.least("node_l", "node_r").alias("a"), F.greatest("node_l", "node_r").alias("b"))
        .where("a < b")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over pairs ``a``, ``b``.

    Each round a node takes the smallest label around it, then its label's
    label, so long chains shorten by half; every round is a stored table.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).toDF("node", "label"), "labels")
    while True:
        around = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        nearest = labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jump = labels.toDF("via", "further")
        after = stored(
            nearest.join(jump, F.col("label") == F.col("via")).select("node", "old", F.least("label", "further").alias("label")),
            "labels",
        )
        labels = after.select("node", "label")
        if after.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own included. NULL and empty texts
    have fingerprint 0. Rows repeating an id are one document and link what
    their texts link; rows without an id take their group's id, NULL if it has
    none. An empty table gives an empty result.
    """
    prints = stored(with_fingerprints(docs.select(F.col(doc_id), F.col(text)), text, shingle).drop(text), "fingerprints")
    nodes = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(doc_id).alias("node")), "distinct-fingerprints")
    groups = components(near_links(nodes.where("node IS NOT NULL"), max_bits))
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("fp")).select(
        doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
