"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector and a text's fingerprint is the sum of
its paragraphs' vectors modulo 2**16. So the order of paragraphs does not matter,
and a paragraph is inserted or deleted by adding or subtracting its vector,
without reading the rest of the text.

A vector has two parts. 32 lanes come from the paragraph's 512-bit digest and
tell unequal texts apart. 256 lanes hold a signed count for each pair of
neighbouring words; the squared length of their difference estimates how many
pairs two texts don't share, which gives their likeness.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import whole_text

DIGEST_LANES, PAIR_LANES = 32, 256
MIX = np.uint64(0x9E3779B97F4A7C15)


def paragraph_sum(text: str) -> np.ndarray:
    """The summed vectors of the text's paragraphs (its lines), as unsigned 16-bit lanes."""
    data = text.encode("utf-8", "surrogatepass")
    digests = b"".join(hashlib.blake2b(p).digest() for p in data.split(b"\n"))
    lanes = np.frombuffer(digests, "<u2").reshape(-1, DIGEST_LANES).sum(axis=0, dtype=np.uint64)
    # \n stands between paragraphs as a word of its own, so no pair crosses it unmarked.
    words = data.replace(b"\n", b" \x00 ").split()
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    first = np.uint64(xxhash.xxh3_64_intdigest(b"\x00"))
    before = np.concatenate([[first], own[:-1]]) if len(own) else own
    pair = ((before * MIX) ^ own)[own != first] * MIX
    pair ^= pair >> np.uint64(29)
    pair *= MIX
    signs = 1.0 - 2.0 * (pair >> np.uint64(63)).astype(np.float64)
    counts = np.bincount((pair >> np.uint64(40)).astype(np.int64) % PAIR_LANES, weights=signs, minlength=PAIR_LANES)
    return np.concatenate([lanes.astype(np.uint16), counts.astype(np.int64).astype(np.uint16)])


def edited_sum(before: np.ndarray, text: str, edited: str, at: int) -> np.ndarray:
    """The fingerprint of ``edited``, which equals ``text`` up to ``at``, from that of ``text``.

    Subtracts the paragraphs from the edit on and adds the new ones.
    """
    start = text.rfind("\n", 0, at) + 1
    return before - paragraph_sum(text[start:]) + paragraph_sum(edited[start:])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of word pairs that two fingerprints have in common, 0 to 1; 1 if they are equal.

    The standard error is about 0.09. Texts in which one pair stands more than
    32,767 times wrap around and are only compared for equality reliably.
    """
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[DIGEST_LANES:].astype(np.int16).astype(np.float64) for v in (a, b))
    total = x @ x + y @ y
    return float(min(1.0, max(0.0, 2.0 * (x @ y) / total))) if total else 0.0


def encoded(lanes: np.ndarray) -> str:
    return base64.b64encode(lanes.astype("<u2").tobytes()).decode()


def with_successors(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The texts in id order, each part of the order followed by a copy of the document after it.

    Columns ``part``, ``is_copy``, ``id``, ``text``; sorted inside the
    partitions, so a task reads a text and its successor one after the other.
    The document after the last is the first. Texts are shuffled once.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    # A few range bounds for each shuffle partition, whatever the number of documents.
    starts = sorted(
        r["start"]
        for r in docs.select(key.alias("k")).repartitionByRange(4 * tasks, "k")
        .groupBy(F.spark_partition_id()).agg(F.min("k").alias("start")).collect()
    )
    bounds = F.array(*map(F.lit, starts)) if starts else F.array(F.lit(0))
    own = F.size(F.filter(bounds, lambda s: s <= F.col("_key"))) - 1
    last = max(0, len(starts) - 1)
    before = F.when(F.array_contains(bounds, F.col("_key")), F.when(F.col("_part") == 0, last).otherwise(F.col("_part") - 1))
    places = F.array_compact(
        F.array(F.struct(F.col("_part").alias("part"), F.lit(False).alias("is_copy")),
                F.when(before.isNotNull(), F.struct(before.alias("part"), F.lit(True).alias("is_copy"))))
    )
    return (
        docs.select(F.col(doc_id).alias("id"), whole_text(text).alias("text"), key.alias("_key"))
        .withColumn("_part", own)
        .withColumn("_place", F.explode(places))
        .select("_place.part", "_place.is_copy", "id", "text")
        .repartition(tasks, "part")
        .sortWithinPartitions("part", "is_copy", "id", F.xxhash64("text"))
    )


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's fingerprint against that of an edited copy and of the next document.

    The edit replaces the last quarter of a text by the start of the next
    document's; its fingerprint is derived from the text's own. NULL texts are
    empty. Rows repeating an id follow each other in an order fixed by their
    texts. An empty table gives an empty result.
    """
    id_type = docs.schema[doc_id].dataType
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                part, is_copy, key, now = (batch.column(c)[i].as_py() for c in range(4))
                lanes = paragraph_sum(now)
                if last is not None and last[0] == part:
                    _, old_key, old, old_lanes = last
                    cut = len(old) - len(old) // 4
                    edited = old[:cut] + now[: len(old) // 4]
                    new = edited_sum(old_lanes, old, edited, cut)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append((old_key, len(old), digest, encoded(old_lanes), encoded(new),
                                 likeness(old_lanes, new), likeness(old_lanes, lanes)))
                last = None if is_copy else (part, key, now, lanes)
                if len(rows) >= 1000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
              " near_edited double, near_next double")
    out = with_successors(docs, doc_id, text).mapInArrow(compare, schema)
    return out.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", doc_id)
