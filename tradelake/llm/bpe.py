"""Byte-pair encoding of a corpus through a table of its distinct words.

A text's tokens are those of its words, so each distinct word is encoded once for
the whole corpus. Documents are read in chunks: a chunk keeps its texts as word
numbers and sends out its list of words, spread over tasks by a hash of the word.
There every distinct word is encoded, the ids go back to the chunks that hold it,
and each text's ids are joined together by word position.

Numbers, words and ids travel as compressed columns, several times smaller than
one row per word of text.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import stored, whole_text

ROWS = "chunk long, bucket int, words binary, numbers binary, sizes array<int>, ids array<{id}>"


def _lowercase(text: str) -> str:
    return text.replace("Σ", "σ").lower()  # character by character, so no final sigma


def word_splitter(definition: str) -> Callable[[str], list[str]]:
    """A function from a text to its normalised words, as the tokenizer's definition (JSON) splits it.

    Handles definitions that compose Unicode, replace white space and lower-case,
    then split by a pattern; raises ``ValueError`` for others.
    """
    spec = json.loads(definition)
    steps = spec["normalizer"]["normalizers"] if spec["normalizer"] else []
    split, *rest = spec["pre_tokenizer"]["pretokenizers"]
    known = {"NFC": lambda t: unicodedata.normalize("NFC", t), "Lowercase": _lowercase, "Replace": lambda t: regex.sub(r"\p{White_Space}+", " ", t)}
    white_space = all(s["pattern"] == {"Regex": r"\s+"} and s["content"] == " " for s in steps if s["type"] == "Replace")
    if not white_space or any(s["type"] not in known for s in steps) or split["type"] != "Split" or not split["invert"] or any(
        r["type"] != "ByteLevel" or r["use_regex"] or r["add_prefix_space"] for r in rest
    ):
        raise ValueError("this tokenizer's normalizer or pre-tokenizer is not supported")
    words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
    special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
    apart = regex.compile(f"({'|'.join(special)})").split if special else lambda t: [t]
    # White space separates words whatever its kind, so replacing it changes nothing here.
    change = [known[s["type"]] for s in steps if s["type"] != "Replace"]

    def split_words(text: str) -> list[str]:
        out = []
        for i, part in enumerate(apart(text)):
            if i % 2:
                out.append(part)
                continue
            for step in change:
                part = step(part)
            out += words(part)
        return out

    return split_words


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their bytes in planes, compressed."""
    return zstandard.ZstdCompressor(level=3).compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def encode(
    docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", chunk_chars: int = 32 << 20
) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs``.

    ``definition`` is the JSON of a tokenizer of the ``tokenizers`` library.
    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, without
    added special tokens; ``decoded`` is the text they decode to, special tokens
    kept. NULL texts are empty: no ids, empty ``decoded``. Rows repeating an id
    stay apart. An empty table gives an empty result.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[doc_id].dataType
    schema = ROWS.format(id=id_type.simpleString())
    names = ["chunk", "bucket", "words", "numbers", "sizes", "ids"]
    word_splitter(definition)  # fails here, not in a task

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Word lists by bucket, then the texts as word numbers, for each chunk of a partition."""
        split = word_splitter(definition)

        def rows(number: int, table: dict, keys: list, texts: list[np.ndarray], id_array) -> Iterator[pa.RecordBatch]:
            # Frequent words get small numbers, which compress best.
            words = list(table)
            every = np.concatenate(texts) if texts else np.zeros(0, np.uint32)
            order = np.argsort(-np.bincount(every, minlength=len(words)), kind="stable")
            rank = np.empty(len(words), np.uint32)
            rank[order] = np.arange(len(words), dtype=np.uint32)
            buckets = defaultdict(list)
            for place, i in enumerate(order.tolist()):
                buckets[zlib.crc32(words[i].encode("utf-8", "surrogatepass")) % tasks].append(place)
            packer = zstandard.ZstdCompressor(level=3)
            for bucket, places in buckets.items():
                listed = "\n".join(words[order[p]] for p in places).encode("utf-8", "surrogatepass")
                yield row(number, bucket, packer.compress(listed), _packed(np.diff(places, prepend=0)), [], id_array([]))
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= 1 << 20):
                    size += len(texts[end])
                    end += 1
                numbers = rank[np.concatenate(texts[start:end])] if size else np.zeros(0, np.uint32)
                yield row(number, tasks, b"", _packed(numbers), [len(t) for t in texts[start:end]], id_array(keys[start:end]))
                start = end

        def row(number, bucket, words, numbers, sizes, ids) -> pa.RecordBatch:
            columns = [pa.array([number], pa.int64()), pa.array([bucket], pa.int32()), pa.array([words], pa.binary()),
                       pa.array([numbers], pa.binary()), pa.array([sizes], pa.list_(pa.int32())),
                       pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
            return pa.record_batch(columns, names)

        def fresh() -> defaultdict:
            table = defaultdict()
            table.default_factory = table.__len__
            return table

        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 24
        table, keys, texts, size, id_array = fresh(), [], [], 0, None
        for batch in batches:
            id_array = lambda values, kind=batch.column(0).type: pa.array(values, kind)
            for i in range(batch.num_rows):
                value = batch.column(1)[i].as_py()
                keys.append(batch.column(0)[i].as_py())
                texts.append(np.fromiter(map(table.__getitem__, split(value)), np.uint32))
                size += len(value)
                if size >= chunk_chars:
                    yield from rows(number, table, keys, texts, id_array)
                    number, table, keys, texts, size = number + 1, fresh(), [], [], 0
        if keys:
            yield from rows(number, table, keys, texts, id_array)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each listed word; a distinct word reaches one task only and is encoded once."""
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.normalizer = normalizers.Sequence([])  # the words are normalised and split already
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                words = zstandard.ZstdDecompressor().decompress(batch.column(2)[i].as_py()).split(b"\n")
                new = [w for w in words if w not in known]
                for a in range(0, len(new), 10_000):
                    part = new[a : a + 10_000]
                    texts = [w.decode("utf-8", "surrogatepass") for w in part]
                    for word, code in zip(part, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                        known[word] = np.array(code.ids, "<u4").tobytes()
                codes = [known[w] for w in words]
                flat = np.frombuffer(b"".join(codes), "<u4")
                columns = [batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), pa.array([_packed(flat)], pa.binary()),
                           batch.column(3).slice(i, 1), pa.array([[len(c) // 4 for c in codes]], pa.list_(pa.int32())),
                           batch.column(5).slice(i, 1)]
                yield pa.record_batch(columns, names)

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's ids by word position; a chunk's encoded words come before its texts."""
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_str(definition)
        pieces = [vocabulary.id_to_token(i) for i in range(vocabulary.get_vocab_size())]
        chunk, codes, decoded = None, {}, {}
        for batch in batches:
            for i in range(batch.num_rows):
                number, bucket, words, numbers, sizes = (batch.column(c)[i].as_py() for c in range(5))
                if number != chunk:
                    chunk, codes, decoded = number, {}, {}
                if bucket < tasks:
                    flat = _unpacked(words)
                    ends = np.cumsum(sizes).tolist()
                    for place, a, b in zip(np.cumsum(_unpacked(numbers)).tolist(), [0, *ends], ends):
                        codes[place] = flat[a:b].tobytes()
                        decoded[place] = " ".join([pieces[x] for x in flat[a:b].tolist()])
                    continue
                places, at, out, size = _unpacked(numbers).tolist(), 0, ([], []), 0
                keys = batch.column(5)[i].values
                first = 0
                for k, n in enumerate(sizes):
                    text = places[at : at + n]
                    at += n
                    out[0].append(b"".join([codes[p] for p in text]))
                    out[1].append(" ".join([decoded[p] for p in text if codes[p]]))
                    size += len(out[0][-1])
                    if size > 4 << 20 or k == len(sizes) - 1:
                        yield pa.record_batch(
                            [keys.slice(first, k + 1 - first), pa.array(out[0], pa.binary()), pa.array(out[1], pa.string())],
                            ["id", "ids", "decoded"],
                        )
                        first, out, size = k + 1, ([], []), 0

    texts = docs.select(F.col(doc_id), whole_text(text))
    chunks = stored(texts.mapInArrow(number_words, schema), "word-numbers")
    listed = chunks.where(F.col("bucket") < tasks).repartition(tasks, "bucket").mapInArrow(encode_words, schema)
    meeting = listed.unionByName(chunks.where(F.col("bucket") == tasks)).repartition(tasks, "chunk")
    out = meeting.sortWithinPartitions("chunk", "bucket").mapInArrow(
        join_ids, f"id {id_type.simpleString()}, ids binary, decoded string"
    )
    return out.withColumnRenamed("id", doc_id)
