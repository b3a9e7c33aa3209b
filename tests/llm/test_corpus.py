"""The corpus operators against plain versions of the same rules, on small made-up rows with odd cases."""

import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tradelake.llm import bpe, fingerprints, line_dedup, mixing, pii, quality, simhash, topk_search, toxicity, warc

DOCS = "doc_id long, text string, source string, n_lines string"
SHARED = "This made-up line is shared by many documents of the test."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"Own words {i} stand here.\n  {SHARED.upper() if i % 2 else SHARED} \nend {i}", "ab"[i % 2], "x") for i in range(8)]
    rows += [(20, None, None, None), (21, "", "c", "x"), (22, "", "c", "x"), (22, "", "c", "x"), (23, "long " * 30_000, "c", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_repeated_lines_stay_in_the_last_document_only(docs):
    out = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert out[3]["text"] == "Own words 3 stand here.\nend 3" and (out[3]["n_lines"], out[3]["n_dropped"]) == (3, 1)
    assert SHARED.upper() in out[7]["text"] and out[7]["n_dropped"] == 0
    assert (out[20]["text"], out[20]["n_lines"]) == ("", 1)
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()


def test_mix_meets_its_targets_within_one_document_and_repeats_exactly(docs, spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"))
    mixed = mixing.mix_sources(rows, F.lit(10))
    got = {r[0]: (r[1], r[2], r[3]) for r in mixed.groupBy("source").agg(F.first("source_size"), F.first("target"), F.sum(F.col("size") * F.col("copies"))).collect()}
    assert [round(got[s][1]) for s in ("s1", "s2", None)] == [5000, 10000, 15000]
    assert all(abs(taken - target) <= 0.02 * target for _, target, taken in got.values())
    assert mixing.repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    empty = mixing.mix_sources(docs.where("text = ''"), F.lit(0))
    assert {r["copies"] for r in empty.collect()} == {0}


def test_archives_return_every_payload_and_name_the_first_copy(spark, tmp_path):
    rows = [(3, "u\r\nX: y", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "u", None), (5, "u", ""), (9, "u", "é" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/a")
    got = {int(r["record_id"]): r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: None, 3: "1", 2: None, 5: "2", 9: None}
    assert bytes(got[9]["payload"]).decode() == "é" * 50_000 and got[3]["payload_bytes"] == 11


def test_archive_with_dictionary_round_trips_and_damage_is_reported():
    records = [warc._record(str(i), "u", None, "", f"<html>made-up page {i} {'text ' * (i % 50)}</html>".encode(), "d") for i in range(2000)]
    data = warc._archive(records, 4096)
    assert data[:4] == b"\x5d\x2a\x4d\x18" and list(warc.frames(data)) == records
    with pytest.raises(ValueError):
        list(warc.frames(data[:-9]))
    with pytest.raises(ValueError, match="Content-Length"):
        warc.parse_record(records[5][:-6] + b"\r\n\r\n")


def test_tokens_equal_the_tokenizer_library(docs, spark):
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["It's <|endoftext|> DON'T", "ΑΣ İstanbul ½ ② x\x85y\x1cz", "é 中文 😀!!", "'street ..'s", "\n\t "]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for row in rows.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        expected.append((row["doc_id"], ids, tokenizer.decode(ids, skip_special_tokens=False)))
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in bpe.encode(rows, path.read_text()).collect()]
    assert sorted(got) == sorted(expected)


def test_formats_and_identifiers_found_by_context(spark):
    # All numbers and addresses are made up for the test.
    texts = [f"x{i} client number +1 (555) 010-{1000 + i} end" for i in range(12)] + ["my client number 77-1234 end", "other words 77-9999 end"]
    texts += ["a.b@c.de_x@y.z é 1.2.3.4 1.2.3.999 or 4111 1111 1111 1111", "", None, "9" * 50_000]
    texts += ["1.2.3.999 4111 1111 1111 1111"]  # one run of 19 digits that fails its checksum, so no card
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in pii.find_personal_data(rows).select("doc_id", pii.written(F.col("base")).alias("base"), pii.written(F.col("added")).alias("added")).collect()}
    assert got[0]["base"] == "phone:17:34" and got[12]["added"] == "phone:17:24"
    assert not got[13]["added"] and not got[15]["base"] and not got[16]["base"] and not got[17]["base"]
    assert got[14]["base"] == "email:0:8,email:8:14,ip:17:24,card:38:57" and not got[18]["base"]


def test_addresses_with_parts_of_zero(spark):
    # Made-up texts.
    values = ["10.0.0.1", "0.0.0.0", "192.168.000.010", "1.2.0.256"]
    rows = spark.createDataFrame([(i, f"host {v} up") for i, v in enumerate(values)], "doc_id long, text string")
    got = {r[0]: r[1] for r in pii.find_personal_data(rows).select("doc_id", pii.written(F.col("base"))).collect()}
    assert got == {0: "ip:5:13", 1: "ip:5:12", 2: "ip:5:20", 3: ""}


def test_found_identifiers_lead_to_further_contexts(spark):
    # Made-up texts: phone numbers and C-numbers share one context, C-numbers alone have another.
    texts = [f"my client number +1 (555) 010-{1000 + i} end" for i in range(200)]
    texts += [f"my {context} C{i}X end" for i in range(10) for context in ("client number", "passport code")] + ["my passport code Q77 end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: r[1] for r in pii.find_personal_data(rows).select("doc_id", pii.written(F.col("added"))).collect()}
    assert got[len(texts) - 1] == "phone:17:20"


def test_a_chain_of_contexts_is_followed_to_its_end(spark):
    # Made-up texts: each context shares its numbers with the next one only.
    names = ["client number", "passport code", "member key", "badge tag", "ticket mark", "locker sign"]
    texts = [f"my {names[0]} +1 (555) 010-{1000 + i} end" for i in range(5 * 3**5)]
    texts += [f"my {context} {chr(65 + k)}{i}X end" for k in range(5) for i in range(5 * 3 ** (4 - k)) for context in names[k : k + 2]]
    texts += [f"my {names[5]} Q77 end", "my " + "very" * 40 + "long name Q78 end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: r[1] for r in pii.find_personal_data(rows, trust=0.15).select("doc_id", pii.written(F.col("added"))).collect()}
    assert got[len(texts) - 2] == "phone:15:18" and not got[len(texts) - 1]


def test_positions_in_texts_with_very_many_numbers(spark):
    # Made-up numbers and addresses.
    text = ",".join(f"{i}" for i in range(30_000)) + " a@b.de " + "x 1.2.3.4 " * 1500
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = pii.find_personal_data(rows).select(pii.written(F.col("base"))).first()[0].split(",")
    spans = [f"{'email' if '@' in m[0] else 'ip'}:{m.start()}:{m.end()}" for m in re.finditer(r"a@b\.de|1\.2\.3\.4", text)]
    assert [g for g in got if not g.startswith(("phone", "card"))] == spans


def test_contexts_in_dense_records_and_addresses_without_digits(spark):
    # All numbers and addresses are made up for the test.
    texts = [f"tel +1 (555) 010-{1000 + i}, fax +1 (555) 020-{1000 + i}" for i in range(12)] + ["tel +1 (555) 010-9999, fax C01X00T47"]
    texts += [f"contact {name}.doe@example.com" for name in ("jane", "joan", "june", "jean", "john", "jill")] + ["contact jane (at) example"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: r[1] for r in pii.find_personal_data(rows).select("doc_id", pii.written(F.col("added"))).collect()}
    assert {k: v for k, v in got.items() if v} == {12: "phone:27:36", 19: "email:8:25"}


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_links_equal_all_pairs_and_groups_are_whole(spark, docs):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40)
    prints = sorted({int(b) ^ sum(1 << int(k) for k in rng.integers(0, 63, n)) for b in base for n in (0, 1, 2, 3, 4, 5)})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fp long")
    expected = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 3}
    assert {tuple(r) for r in simhash.near_links(nodes).collect()} == expected
    chain = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(1, 2)], "a long, b long")
    assert {r["component"] for r in simhash.components(chain).collect()} == {1, 10}
    for row in docs.join(simhash.near_duplicate_groups(docs), "doc_id").collect():
        assert int(row["fingerprint"], 16) == _simhash(row["text"])


def test_variants_of_fingerprints_are_never_broadcast(spark):
    links = simhash.near_links(spark.range(50).selectExpr("id AS node", "xxhash64(id) AS fp"))
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_removal_keeps_every_unique_text(spark):
    # Made-up texts: some without an id, and one id with two texts of which one is also another document's.
    texts = [" ".join(hashlib.sha256(f"{i}-{k}".encode()).hexdigest()[:6] for k in range(60)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (4, texts[3]), (7, texts[4]), (None, texts[4]), (8, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()}
    assert got == {(None, texts[0]), (None, texts[1]), (5, texts[2]), (4, texts[3]), (7, texts[4]), (8, texts[5])}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-40, 40, (300, 8))
    vectors[200:] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = topk_search.top_k(table, table.where("id % 20 = 0"), k=7, block_rows=64, query_rows=4).collect()
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == [(i, -s) for s, i in best]
    assert topk_search.top_k(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [40, 10**6, 10**8])
def test_best_vectors_are_carried_from_slice_to_slice(largest):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-largest, largest, (3000, 16))
    best = topk_search.Best(np.arange(0, 3000, 100), vectors[::100], 5)
    for start in range(0, 3000, 500):
        ids, part, rest, width = (c[0].as_py() for c in topk_search._block(list(range(start, start + 500)), vectors[start : start + 500].tolist()))
        best.add(*topk_search._unpacked(ids, part, width), np.frombuffer(rest).reshape(-1, 500))
    got = list(zip(best.row.tolist(), best.score.tolist(), best.vector.tolist()))
    expected = [sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5] for q in range(0, 3000, 100)]
    assert got == [(r, -s, i) for r, found in enumerate(expected) for s, i in found]


def test_search_does_not_shuffle_blocks_of_vectors(spark):
    table = spark.range(200).selectExpr("id", "array(id % 7, id % 5) AS vector")
    plan = topk_search.top_k(table, table.where("id % 20 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and plan.count("Exchange") == 1  # that of the ranks


def test_fingerprints_ignore_order_and_follow_edits(docs):
    a, b = "one two three\nfour five\nsix", "six\none two three\nfour five"
    assert np.array_equal(fingerprints.paragraph_sum(a), fingerprints.paragraph_sum(b))
    edited = a[:20] + "new\nend"
    assert np.array_equal(fingerprints.edited_sum(fingerprints.paragraph_sum(a), a, edited, 20), fingerprints.paragraph_sum(edited))
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()))
    got = sorted((r["doc_id"], r["edited_sha256"]) for r in fingerprints.fingerprint_edits(docs).collect())
    expected = [(i, t[: len(t) - len(t) // 4] + rows[(k + 1) % len(rows)][1][: len(t) // 4]) for k, (i, t) in enumerate(rows)]
    assert got == sorted((i, hashlib.sha256(t.encode()).hexdigest()) for i, t in expected)


def test_classifiers_on_held_out_rows(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    for scored, label in ((quality.score_quality(docs, labels.where(~held)), "quality"), (toxicity.score_toxicity(docs, labels.where(~held)), "toxic")):
        hits = scored.join(labels, "doc_id").where(held).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert hits > 0.93, label
    assert quality.score_quality(docs.limit(0), labels.limit(0)).count() == 0
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0


def test_words_vote_only_when_they_are_whole(spark):
    # Made-up sentences: names and words that begin like a listed one are no abuse.
    texts = ["Frau Müller laughing at the putative result", "you are such an idiot"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("_words", toxicity.distinct_words(F.col("text")))
    found, bits = toxicity.votes(F.col("_words"), F.col("text"), [], [])
    got = [r[0] for r in rows.withColumn("_found", found).select(bits).collect()]
    assert got[0] == 0 and got[1] > 0


def test_line_removal_equals_a_plain_version(spark):
    # Made-up lines; some documents repeat an id, a line or both, and one line stands in every text.
    rng = np.random.default_rng(11)
    lines = [f"{'  ' * (k % 2)}Line {k} of the test, {'long enough to count as shared' if k % 4 else 'short'}" for k in range(40)]
    lines += ["", "x", "É" * 40, "é" * 39]
    rows = [(int(i % 90), "\n".join([lines[1], *(lines[int(k) ** 2 // 44] for k in rng.integers(0, 44, rng.integers(0, 9)))])) for i in range(100)]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\x0b\f\r"))

    holders = {}
    for i, text in rows:
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(i)
    gone = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    expected = [(i, "\n".join(x for x in text.split("\n") if gone.get(key(x), i) == i)) for i, text in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = [(r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert gone and sorted(got) == sorted(expected)


def test_joins_to_repeated_lines_and_pages_can_split_a_hot_key(spark):
    # Made-up texts: nearly every document holds the same line, nearly every page the same payload.
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    rows = spark.range(0, 20_000, 1, 8).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, SHARED).otherwise(F.concat(F.lit(SHARED), F.col("id") % 500)).alias("text")
    )
    try:
        for name, value in low.items():
            spark.conf.set(name, value)
        for result in (line_dedup.drop_repeated_lines(rows), warc.with_revisits(rows, "doc_id", "text")):
            result.collect()
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_revisits_equal_a_plain_version_also_without_ids(spark, tmp_path):
    # Made-up pages.
    rng = np.random.default_rng(4)
    rows = [(int(i), "u", [None, "", *"abcdef"][int(rng.integers(0, 8))]) for i in rng.permutation(60)] + [(None, "u", "a"), (None, "u", "only here"), (7, "u", "g")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{tmp_path}/a")
    first = {}
    for i, _, html in rows:
        first[html or ""] = min(first.get(html or "", i), i, key=lambda x: (x is None, x))
    expected = [(str(i), html or "", None if first[html or ""] == i else str(first[html or ""])) for i, _, html in rows if i is not None]
    got = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert len(got) == len(rows)
    payloads = {r["payload_digest"]: bytes(r["payload"]).decode() for r in got if r["payload"] is not None}
    seen = [(r["record_id"], payloads[r["payload_digest"]], r["refers_to"]) for r in got if r["record_id"] is not None]
    assert sorted(seen, key=str) == sorted(expected, key=str)
    assert sorted(payloads[r["payload_digest"]] for r in got if r["record_id"] is None) == ["a", "only here"]


def test_pipeline_keeps_columns_named_like_its_own_results(spark, tmp_path):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    names = ["size", "score", "predicted", "n_lines", "n_dropped", "target", "copies", "source_size", "row", "_others"]
    docs = spark.read.parquet(f"{source}/documents.parquet")
    docs = docs.union(docs.limit(3)).union(docs.limit(4).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.union(docs.limit(2).withColumn("text", F.lit(None).cast("string")))
    docs = docs.select("*", *(F.concat(F.lit(f"{n} "), F.coalesce("doc_id", F.lit(-1))).alias(n) for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), "stage-of-test")
        assert kept.columns == docs.columns and kept.count() > 0, name
        for n in names:
            assert kept.where(F.col(n) != F.concat(F.lit(f"{n} "), F.coalesce("doc_id", F.lit(-1)))).isEmpty(), (name, n)
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == kept.count()
