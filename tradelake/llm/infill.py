"""Fill-in-the-middle training texts, cut from seekable compressed frames.

A text is stored once as independent Zstandard frames, each with the number of
lines and code points before it. Cutting it at two line ends then decompresses
only the frame that holds each cut, and the rearranged text is read frame by
frame, so a text can be cut anew for every seed without splitting it again.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import whole_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FRAMES = "struct<n_units long, n_chars long, units array<long>, chars array<long>, data array<binary>>"


def _n_chars(data: bytes) -> int:
    """Code points in UTF-8 bytes; a piece that starts or ends inside one counts it where it begins."""
    if data.isascii():
        return len(data)
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def pack(data: bytes, frame_bytes: int) -> dict:
    """A text's frames with the line ends and code points before each."""
    out = {"units": [], "chars": [], "data": []}
    ends = chars = 0
    packer = zstandard.ZstdCompressor(level=3)
    for at in range(0, len(data), frame_bytes):
        part = data[at : at + frame_bytes]
        out["units"].append(ends)
        out["chars"].append(chars)
        out["data"].append(packer.compress(part))
        ends += part.count(b"\n")
        chars += _n_chars(part)
    # The last line counts with or without its line feed.
    return out | {"n_units": ends + (data[-1:] not in (b"", b"\n")), "n_chars": chars}


def _find(frames: dict, units: int) -> tuple[int, int, int]:
    """Frame, byte in it and code points before the place after the first ``units`` lines."""
    if units == 0:
        return 0, 0, 0
    if units == frames["n_units"]:
        return len(frames["data"]), 0, frames["n_chars"]
    k = bisect_left(frames["units"], units) - 1  # the last frame with fewer line ends before it
    part = zstandard.ZstdDecompressor().decompress(frames["data"][k])
    ends = np.flatnonzero(np.frombuffer(part, np.uint8) == 10)
    at = int(ends[units - frames["units"][k] - 1]) + 1
    return k, at, frames["chars"][k] + _n_chars(part[:at])


def _read(data: list[bytes], start: tuple[int, int], end: tuple[int, int]) -> Iterator[bytes]:
    """The bytes between two places, one frame at a time."""
    for k in range(start[0], min(end[0] + 1, len(data))):
        part = zstandard.ZstdDecompressor().decompress(data[k])
        yield part[start[1] if k == start[0] else 0 : end[1] if k == end[0] else len(part)]


def rearrange(frames: dict, form: str, cuts: tuple[tuple[int, int], tuple[int, int]]) -> Iterator[bytes]:
    """The text in the order of its form, each part after its marker; ``plain`` texts as they are."""
    first, last = (0, 0), (len(frames["data"]), 0)
    if form == "plain":
        yield from _read(frames["data"], first, last)
        return
    spans = {PREFIX: (first, cuts[0]), MIDDLE: cuts, SUFFIX: (cuts[1], last)}
    for marker in ORDERS[form]:
        yield marker
        yield from _read(frames["data"], *spans[marker])


def restore(output: Iterator[bytes], form: str) -> Iterator[bytes]:
    """The original text from a rearranged one. Parts wait compressed until their turn."""
    if form == "plain":
        yield from output
        return
    parts: dict[bytes, list[bytes]] = {}
    rest, marker = b"", b""
    packer, reader = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
    for piece in output:
        *whole, rest = re.split(b"(<[PSM]>)", rest + piece)
        for k, data in enumerate(whole):
            if k % 2:
                marker = data
            elif data:
                parts.setdefault(marker, []).append(packer.compress(data))
        if len(rest) > 2:  # its last two bytes may begin a marker
            parts.setdefault(marker, []).append(packer.compress(rest[:-2]))
            rest = rest[-2:]
    parts.setdefault(marker, []).append(packer.compress(rest))
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from map(reader.decompress, parts.get(marker, []))


def with_frames(docs: DataFrame, text: str = "text", frame_bytes: int = 64 << 10) -> DataFrame:
    """``docs`` with ``frames`` in place of ``text``, and ``marked``: whether the text holds a marker.

    ``frame_bytes`` is a frame's size before compression. NULL is the empty
    text, which has no frame. Columns named ``frames`` and ``marked`` are replaced.
    """

    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_units", pa.int64()), ("n_chars", pa.int64()), ("units", pa.list_(pa.int64())),
                          ("chars", pa.list_(pa.int64())), ("data", pa.list_(pa.binary()))])
        for texts in batches:
            yield pa.array((pack(t.as_py(), frame_bytes) for t in texts), kind)

    whole = whole_text(text)
    marked = F.contains(whole, F.lit("<P>")) | F.contains(whole, F.lit("<S>")) | F.contains(whole, F.lit("<M>"))
    frames = F.arrow_udf(column, FRAMES)(whole.cast("binary"))
    return docs.withColumns({"frames": frames, "marked": marked}).drop(*({text} - {"frames", "marked"}))


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 drawn from the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    framed: DataFrame, doc_id: str = "doc_id", seed: int = 0, percent: int = 50, suffix_first_percent: int = 50,
    texts: bool = True,
) -> DataFrame:
    """``framed`` with ``infill`` in place of its frames: the text cut in three at two line ends.

    ``percent`` of the texts are rearranged, of these ``suffix_first_percent`` in
    suffix-prefix-middle order (``spm``), the others in prefix-suffix-middle
    order (``psm``). Empty texts and texts that hold a marker stay ``plain``,
    with NULL part lengths. Draws depend on the seed and the id alone, so rows
    repeating an id with equal texts get equal results; rows without an id draw
    as if it were empty. ``infill`` holds n_units, form, prefix_chars,
    middle_chars, output_sha256, restored_sha256 (of the text rebuilt from the
    output) and, with ``texts``, the output itself. A column named ``infill`` is
    replaced.
    """

    fields = [("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output_sha256", pa.string()),
              ("restored_sha256", pa.string())] + [("output", pa.string())] * texts

    def digested(pieces: Iterator[bytes], digest) -> Iterator[bytes]:
        for piece in pieces:
            digest.update(piece)
            yield piece

    def column(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for frames, form, first, second in zip(*batch):
                frames, form = frames.as_py(), form.as_py()
                (*start, before), (*end, until) = (_find(frames, c.as_py()) for c in (first, second))
                written, rebuilt = hashlib.sha256(), hashlib.sha256()
                kept: list[bytes] = []
                pieces = digested(rearrange(frames, form, (tuple(start), tuple(end))), written)
                for piece in restore((kept.append(p) or p for p in pieces) if texts else pieces, form):
                    rebuilt.update(piece)
                plain = form == "plain"
                row = {"prefix_chars": None if plain else before, "middle_chars": None if plain else until - before,
                       "output_sha256": written.hexdigest(), "restored_sha256": rebuilt.hexdigest()}
                rows.append(row | ({"output": b"".join(kept).decode("utf-8", "replace")} if texts else {}))
            yield pa.array(rows, pa.struct(fields))

    one, two, chosen, order = _draws(doc_id, seed)
    n_units = F.col("frames.n_units")
    places = [one % (n_units + 1), two % (n_units + 1)]
    plain = (n_units == 0) | F.col("marked") | (chosen % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    kind = "prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    parts = F.arrow_udf(column, f"struct<{kind}{', output string' * texts}>")(
        "frames", form, F.least(*places), F.greatest(*places)
    )
    result = framed.withColumn("_parts", parts)
    names = ["prefix_chars", "middle_chars", "output_sha256", "restored_sha256"] + ["output"] * texts
    infill = F.struct(n_units.alias("n_units"), form.alias("form"), *(F.col(f"_parts.{n}").alias(n) for n in names))
    return result.withColumn("infill", infill).drop("frames", "marked", "_parts")
