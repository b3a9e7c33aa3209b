"""Web archives of Zstandard-compressed WARC records.

An archive is a series of Zstandard frames, one per record, after a leading
skippable frame that holds the dictionary they were compressed with. Records
whose payload equals that of an earlier page are stored as revisits: headers
only, naming the record that holds the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import stored, whole_text

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
# An empty skippable frame. Readers pass over it, so it can stand between rows of a text file.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a text or binary column."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    sha = F.sha1(payload)
    # 5 hex digits are 20 bits, 4 digits of base 32.
    parts = [F.lpad(F.conv(F.substring(sha, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), digits, letters)


def with_revisits(pages: DataFrame, record_id: str, payload: str) -> DataFrame:
    """Adds ``payload_digest`` and ``refers_to``, the smallest id with an equal payload if that is another row's."""
    digest = pages.withColumn("payload_digest", payload_digest(whole_text(payload)))
    copies = digest.groupBy("payload_digest").agg(F.min(record_id).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # Read back, the digests are broadcast if they are few; else the join can split the copies of a very common page.
    first = stored(copies.where("_rows > 1").select("payload_digest", "_first"), "repeated-payloads")
    return (
        digest.join(first, "payload_digest", "left")
        .withColumn("refers_to", F.when(F.col("_first") != F.col(record_id), F.col("_first")))
        .drop("_first")
    )


def _record(page_id: str, url: str | None, refers_to: str | None, digest: str, payload: bytes, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "") or "urn:unknown"
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
        "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archive(records: list[bytes], dictionary_bytes: int) -> bytes:
    """One archive file. Few or odd records may not yield a dictionary; then the leading frame is left out."""
    step = max(1, len(records) // 200)
    try:
        words = zstandard.train_dictionary(dictionary_bytes, [r[:8192] for r in records[::step]], k=200, d=8)
    except zstandard.ZstdError:
        words = None
    packer = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
    lead = b""
    if words is not None:
        raw = zstandard.ZstdCompressor(level=3).compress(words.as_bytes())
        lead = struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw
    return lead + b"".join(map(packer.compress, records))


def write_archives(
    pages: DataFrame, path: str, record_id: str = "page_id", url: str = "url", payload: str = "html",
    date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 16 << 20, dictionary_bytes: int = 32 << 10,
) -> None:
    """Writes one record per row to archive files of about ``archive_bytes`` before compression.

    A NULL payload is an empty one. Of equal payloads the row with the smallest
    id is the response; rows repeating that id are responses too, as are rows
    without an id, whose records name no page and read back with a NULL id.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                page, uri, first, digest, html = (batch.column(c)[i].as_py() for c in range(5))
                records.append(_record(page, uri, first, digest, html, date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield pa.record_batch([pa.array([_archive(records, dictionary_bytes)])], ["archive"])
                    records, size = [], 0
        if records:
            yield pa.record_batch([pa.array([_archive(records, dictionary_bytes)])], ["archive"])

    rows = with_revisits(pages, record_id, payload).select(
        F.coalesce(F.col(record_id).cast("string"), F.lit("")), F.col(url).cast("string"),
        F.col("refers_to").cast("string"), "payload_digest", whole_text(payload).cast("binary"),
    ).toDF("id", "url", "refers_to", "digest", "payload")
    # Spark's own text writer commits the files on any storage: one row, so one archive, per file.
    rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string")).write.option(
        "lineSep", EMPTY_FRAME
    ).option("maxRecordsPerFile", 1).text(path)


def frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive; the leading skippable frame gives the dictionary."""
    at, dictionary = 0, None
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError(f"cut off at byte {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(data):
                raise ValueError(f"skippable frame at byte {at} is cut off")
            if at == 0 and magic == DICTIONARY_MAGIC:
                raw = data[8 : 8 + size]
                if raw[:4] == FRAME_MAGIC:
                    raw = zstandard.ZstdDecompressor().decompress(raw)
                dictionary = zstandard.ZstdCompressionDict(raw)
            at += 8 + size
            continue
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        out = io.BytesIO()
        start = at
        while not reader.eof:
            piece = data[at : at + 65536]
            if not piece:
                raise ValueError(f"frame at byte {start} is cut off")
            try:
                out.write(reader.decompress(piece))
            except zstandard.ZstdError as e:
                raise ValueError(f"frame at byte {start}: {e}") from e
            at += len(piece)
        at -= len(reader.unused_data)
        yield out.getvalue()


def parse_record(record: bytes) -> dict:
    """The fields of one record; raises ``ValueError`` if its headers or lengths don't hold."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"malformed header line {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if not fields.get(name):
            raise ValueError(f"missing header {name}")
    if not fields["content-length"].isdigit():
        raise ValueError("Content-Length is no number")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes, Content-Length says {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
    full = int(length[1]) if length else len(payload)
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if not revisit:
        if full != len(payload):
            raise ValueError(f"the payload has {len(payload)} bytes, its header says {full}")
        if digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError("the payload does not match its digest")
    name = lambda x: x and x.removeprefix("<urn:page:").removesuffix(">") or None
    return {
        "record_id": name(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"], "refers_to": name(fields.get("warc-refers-to")),
        "payload_digest": digest, "payload_bytes": full, "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``.

    Broken frames, headers, lengths and digests fail the read and name the file
    and record. ``payloads=False`` checks the payloads but does not return them.
    An empty folder gives an empty result.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                try:
                    for k, record in enumerate(frames(data.as_py())):
                        rows.append(parse_record(record))
                        if not payloads:
                            rows[-1]["payload"] = None
                        size += len(rows[-1]["payload"] or b"")
                        if len(rows) >= 1000 or size > 8 << 20:
                            yield pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)
                            rows, size = [], 0
                except ValueError as e:
                    raise ValueError(f"{name}, near record {k if rows else 0}: {e}") from e
                if rows:
                    yield pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(unpack, RECORD_SCHEMA)
