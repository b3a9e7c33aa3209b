"""Fill-in-the-middle texts against a plain version of the same rules, on small made-up texts."""

import hashlib
import re

from tradelake.llm import infill


def _plain_version(doc_id, text, seed, percent, suffix_first):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, len(units))))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_equals_the_plain_version_and_is_rebuilt(spark):
    texts = [None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb\r\nc", "has <S> inside\nx", "é中😀\n" * 50, "ends in <\nP>\n<", "<\nP><"]
    texts += ["".join(f"line {i} é{'x' * (i * k % 37)}\n" for i in range(200)) + "end" * (k % 2) for k in range(20)]
    texts += ["long " * 40_000 + "\n" + "é" * 30_000]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no id\nat all", None), (5, "one line\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infill string").repartition(3)
    for frame_bytes, percent in ((7, 100), (1000, 60), (64 << 10, 100)):
        cut = infill.fill_in_middle(infill.with_frames(docs, frame_bytes=frame_bytes), seed=3, percent=percent)
        got = []
        for doc_id, r in cut.select("doc_id", "infill").collect():
            assert r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest()
            got.append((doc_id, r["restored_sha256"], r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]))
        expected = [(i, hashlib.sha256((t or "").encode()).hexdigest(), *_plain_version(i, t, 3, percent, 50)) for i, t, _ in rows]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r[3] for r in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(infill.with_frames(docs.limit(0))).count() == 0


def test_only_the_cut_frames_are_opened_to_find_a_cut(monkeypatch):
    frames = infill.pack(b"".join(b"line %d\n" % i for i in range(5000)), 512)
    opened = []

    class Reader:
        def decompress(self, data):
            opened.append(data)
            return reader.decompress(data)

    reader = infill.zstandard.ZstdDecompressor()
    monkeypatch.setattr(infill.zstandard, "ZstdDecompressor", Reader)
    k, at, chars = infill._find(frames, 3210)
    assert opened == [frames["data"][k]]
    assert chars == sum(len(b"line %d\n" % i) for i in range(3210)) == 512 * k + at
