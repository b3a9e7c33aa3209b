"""From raw documents to training tokens: filter, deduplicate, mix and encode.

``STAGES`` lists the steps in order. Each takes the session, the documents the
step before left and the folder of the input tables, and returns the documents
it keeps; the last returns tokens. ``run`` applies them to a folder's
``documents``, with every step's result stored as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import bpe, line_dedup, mixing, quality, queries, simhash
from tradelake.llm.common import WORD, stored, whole_text


def _changed(docs: DataFrame, used: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to the ``used`` columns; the others go along packed, so no name can clash with its results."""
    others = F.struct(*(c for c in docs.columns if c not in used)).alias("_others")
    result = change(docs.select(*used, others))
    return result.select(*(F.col(c) if c in used else F.col("_others").getField(c).alias(c) for c in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from ``labels``, don't reject.

    NULL and empty texts are scored like any other; each row is judged by its own text.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return _changed(docs, ["doc_id", "text"], lambda d: quality.score_quality(d, labels).where("predicted = 1"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that five or more of them share; ``n_chars`` follows the text.

    A NULL text becomes an empty one. Rows repeating an id count as one document.
    """
    shorter = _changed(docs, ["doc_id", "text"], line_dedup.drop_repeated_lines)
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of every group of near duplicates the row with the smallest id.

    Rows are grouped by a key of their own, as ids may be missing or repeated;
    rows without an id come after those with one. NULL, empty and blank texts
    are one group.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed-documents")
    groups = simhash.near_duplicate_groups(rows.select("row", "doc.text"), "row")
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    kept = rows.join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights.

    Rows without a source are a source of their own; texts without words add nothing to a source's size.
    """
    words = F.regexp_count(whole_text(), F.lit(WORD))
    return _changed(docs, ["doc_id", "text", "source"], lambda d: mixing.repeated(mixing.mix_sources(d, words)))


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row per document of the mix, copies included: its token ids, their number and digests.

    A NULL or empty text has no tokens.
    """
    return queries.with_digests(bpe.encode(docs.select("doc_id", "text"), queries.word_vocabulary()))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_by_weight),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tokens of a folder's documents after every stage."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
