"""The corpus operators applied to the tables of one folder.

Each function takes the session and a folder holding ``documents``, ``pages``,
``embeddings`` and ``labels`` as Parquet, works on the whole table and returns
one row per document, page or query with digests of the operator's output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import bpe, fingerprints, infill, jaccard, line_dedup, mixing, pii, quality, simhash, topk_search, toxicity, warc
from tradelake.llm.common import WORD, stored, whole_text
from tradelake.session import run_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to compressed web archives and read the records back."""
    pages = _table(spark, source_dir, "pages")
    path = run_folder(spark, "archives")
    warc.write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines shared by five or more documents; digest what stays of each text."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each text, an edited copy and the next document, with their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, source_dir, "documents"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = _table(spark, source_dir, "documents")
    sized = mixing.stored(docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).alias("words")), "word-counts")
    mixed = mixing.mix_sources(sized, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicate_groups(_table(spark, source_dir, "documents"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each text's quality with rules learned from a part of the labels."""
    docs, labels = _table(spark, source_dir, "documents").select("doc_id", "text"), _table(spark, source_dir, "labels")
    held_out = _held_out(4, 2)
    scored = quality.score_quality(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each text's toxicity with a classifier trained on the votes of word lists and patterns."""
    docs, labels = _table(spark, source_dir, "documents").select("doc_id", "text"), _table(spark, source_dir, "labels")
    held_out = _held_out(5, 0)
    scored = toxicity.score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The definition of the word-level vocabulary in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def with_digests(coded: DataFrame) -> DataFrame:
    """``doc_id``, the number of tokens, digests of the ids and the decoded text, and the ids."""
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), *digests, "ids")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every text with the word-level vocabulary."""
    return with_digests(bpe.encode(_table(spark, source_dir, "documents"), word_vocabulary())).drop("ids")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    table = _table(spark, source_dir, "embeddings").where(topk_search.usable(F.col("embedding")))
    vectors = table.select(F.col("vec_id").alias("id"), topk_search.scaled(F.col("embedding")).alias("vector"))
    return topk_search.top_k(vectors, vectors.where(F.col("id") % 20 == 0))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and locate personal data in every text."""
    found = pii.find_personal_data(_table(spark, source_dir, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{n}") for k, n in enumerate(pii.KINDS)]
    every = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *counts, F.sha2(pii.written(F.col("base")), 256).alias("base_sha256"), pii.written(every).alias("spans"))


def infilled_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut every text in three for fill-in-the-middle training; digest the output and the text rebuilt from it."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    framed = stored(infill.with_frames(docs), "text-frames")
    cut = infill.fill_in_middle(framed, seed=7, percent=100, suffix_first_percent=50, texts=False)
    return cut.select("doc_id", F.col("infill.n_units").alias("n"), *(
        f"infill.{c}" for c in ("form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
    ))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.similar_groups(_table(spark, source_dir, "documents"))
