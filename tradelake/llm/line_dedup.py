"""Drops lines that many documents share, keeping one document's copy.

Every text is split at line feeds. A line's key is the line without the white
space at its ends, A-Z lower-cased. Long keys found in many documents are
boilerplate: all their lines go, except in the document with the largest id
that holds the key. The rest is joined again in its old order.

The texts are shuffled once, to meet the few line positions that go; the counts
only move 128-bit key hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import WHITESPACE, ascii_lower, stored, whole_text


def _line_keys(lines: Column, min_chars: int) -> Column:
    """(position, two independent 64-bit hashes) of each line whose key is long enough."""
    keys = F.transform(lines, lambda x: ascii_lower(F.btrim(x, F.lit(WHITESPACE))))
    hashed = F.transform(
        keys,
        lambda k, i: F.when(
            F.length(k) >= min_chars,
            F.struct(i.alias("pos"), F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2")),
        ),
    )
    return F.filter(hashed, lambda h: h.isNotNull())


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A key counts as repeated from ``min_chars`` code points and ``min_docs``
    documents. NULL and empty texts are one empty line. Rows that repeat a
    document id count as one document; rows without an id count as one document
    together. An empty table gives an empty result; other columns pass through,
    those named ``n_lines`` and ``n_dropped`` are replaced.
    """
    lines = F.split(whole_text(text), "\n", -1)
    # A row is found again by its id and its text's hash, so rows repeating an id stay apart.
    row = {"_row_id": F.col(doc_id), "_row_text": F.xxhash64(whole_text(text))}
    long_lines = stored(
        docs.select(*(c.alias(n) for n, c in row.items()), F.explode(_line_keys(lines, min_chars)).alias("_line"))
        .select("_row_id", "_row_text", "_line.pos", "_line.h1", "_line.h2"),
        "long-lines",
    )
    repeated = (
        long_lines.select("h1", "h2", "_row_id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("_row_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    # Read back, the keys are broadcast if they are few; else the join can split the lines of a very common key.
    repeated = stored(repeated.select("h1", "h2", "keeper"), "repeated-lines")
    dropped = (
        long_lines.join(repeated, ["h1", "h2"])
        .where(~F.col("_row_id").eqNullSafe(F.col("keeper")))
        .groupBy("_row_id", "_row_text")
        .agg(F.collect_set("pos").alias("_gone"))
        .withColumnsRenamed({"_row_id": "_gone_id", "_row_text": "_gone_text"})
        .hint("shuffle_hash")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    joined = docs.withColumns(row).join(
        dropped, F.col("_row_id").eqNullSafe(F.col("_gone_id")) & (F.col("_row_text") == F.col("_gone_text")), "left"
    )
    return (
        joined.withColumn("_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
        .withColumn(
            text,
            F.when(F.col("_gone").isNull(), whole_text(text)).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
            ),
        )
        .drop("_row_id", "_row_text", "_gone_id", "_gone_text", "_gone", "_lines")
    )
