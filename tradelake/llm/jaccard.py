"""Groups of documents whose word shingles overlap, found in size-banded tiles.

Texts with a Jaccard similarity of at least t share a shingle among the rarest
(1 - t) of each, so sets meet in buckets by those shingles. A bucket's rows are
sorted by set size and compared tile by tile, only where the sizes allow a link.
Each set carries a hashed bitmap; the bits in which two differ bound their
overlap from above, and only pairs within the bound have their sorted shingles
intersected.

Near copies fill their buckets, so each row is first tried with one leader of its
tiles and then with the nearest row of another group. Only rows that are still in
different groups after that are compared in all pairs. This last step misses no
link, and the others keep it small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from tradelake.llm.common import stored, whole_text
from tradelake.llm.simhash import components

BITS = 512
SLOT_SHIFT = 46
SLOTS = 1 << 64 - SLOT_SHIFT
PIECES = 256
SLICES = 8
MOST_MARKS = 1 << 28


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct XXH64 of a text's word shingles; a shorter text is one shingle, none without words."""
    parts = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not parts:
        return np.empty(0, "<u8")
    joined = b" ".join(parts)
    if len(parts) <= words:
        return np.array([xxhash.xxh64_intdigest(joined)], "<u8")
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-words] + 1]).tolist()
    return np.unique(np.array([xxhash.xxh64_intdigest(joined[a:b]) for a, b in zip(starts, ends[words - 1 :].tolist())], "<u8"))


def bitmap(hashes: np.ndarray) -> bytes:
    """One bit per slot, two or more slots a shingle: whether an odd number falls there, so that shared ones cancel out."""
    slots = max(BITS, 1 << (2 * len(hashes)).bit_length())
    return np.packbits(np.bincount((hashes % slots).astype(np.int64), minlength=slots).astype(np.uint8) & 1).tobytes()


def folded(bits: bytes, slots: int = BITS) -> np.ndarray:
    """The same bitmap with fewer slots."""
    words = np.frombuffer(bits, "<u8")
    while len(words) * 64 > slots:
        words = words[: len(words) // 2] ^ words[len(words) // 2 :]
    return words


def _similar(size: np.ndarray, others: np.ndarray, overlap: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (size + others - overlap)


def _may_link(sizes: np.ndarray, bits: np.ndarray, one: int, others: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``others`` sizes and bitmaps don't rule out, and in how many bits they differ.

    Sets differ in at least as many shingles as their bitmaps do in bits.
    """
    differing = np.bitwise_count(bits[others] ^ bits[one]).sum(axis=1, dtype=np.int64)
    overlap = np.minimum((sizes[one] + sizes[others] - differing) // 2, np.minimum(sizes[one], sizes[others]))
    return _similar(sizes[one], sizes[others], overlap, percent), differing


def _overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles that a set of each size shares with any set it links to."""
    return -(-percent * sizes // 100)


def _spare(overlap: np.ndarray) -> np.ndarray:
    """How many of its shared shingles a set must have among its keys."""
    return 1 + np.maximum(overlap - 1, 0) // 24


def _rarity(texts: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each of ``SLOTS`` hash slots occur in all texts, on a logarithmic scale.

    Any order of the shingles finds every link; the rarest first keeps buckets
    small. The table has a fixed size, so it can go to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, (shingles(text.as_py(), words) >> SLOT_SHIFT).astype(np.int64), 1)
        pieces = [piece.tobytes() for piece in total.astype("<u4").reshape(PIECES, -1)]
        yield pa.record_batch([pa.array(range(PIECES), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "counts"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), "<u4").astype("<i8") for c in table["counts"])
        return pa.table({"piece": table["piece"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "piece int, counts binary"
    sums = texts.select("text").mapInArrow(count, kind).groupBy("piece").applyInArrow(added, kind).toArrow()
    rank = np.zeros((PIECES, SLOTS // PIECES), np.uint8)
    for piece, counts in zip(sums["piece"].to_pylist(), sums["counts"].to_pylist()):
        rank[piece] = np.minimum(255, 6 * np.log2(1 + np.frombuffer(counts, "<i8")))
    return rank.ravel()


def _sets(texts: DataFrame, rank: np.ndarray, words: int, percent: int) -> DataFrame:
    """``row``, ``id``, ``n``, ``set`` (a digest of the shingle set), ``name`` (a hash of the text) and ``keys`` of each text.

    The keys are the set's rarest shingles, so many that it has ``_spare`` of
    them in common with any set it links to.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # copies met in one task need no further keys
        for batch in batches:
            sizes, sets, names, keys = [], [], [], []
            for text in batch.column(2):
                data = text.as_py()
                hashes = shingles(data, words)
                sizes.append(len(hashes))
                sets.append(xxhash.xxh3_128_digest(hashes))
                names.append(xxhash.xxh3_64_intdigest(data))
                overlap = _overlap(len(hashes), percent)
                needed = 0 if sets[-1] in seen or not len(hashes) else len(hashes) - overlap + _spare(overlap)
                seen.add(sets[-1])
                keys.append(hashes[np.argsort(rank[hashes >> SLOT_SHIFT], kind="stable")[:needed]].view("<i8") if needed else [])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                                   pa.array(np.array(names, "<u8").view("<i8")), pa.array(keys, pa.list_(pa.int64()))],
                                  ["row", "id", "n", "set", "name", "keys"])

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    kind = numbered.drop("text").schema
    for name, of in (("n", LongType()), ("set", BinaryType()), ("name", LongType()), ("keys", ArrayType(LongType()))):
        kind = kind.add(name, of)
    return stored(numbered.mapInArrow(digest, kind), "shingle-sets")


def _marks(hashes: DataFrame) -> np.ndarray:
    """A bitmap with a bit set for each ``hash``; at most ``MOST_MARKS`` bits, so it can go to every task.

    Hashes that were not given may fall on a set bit too.
    """
    size = min(MOST_MARKS, max(1 << 15, 1 << (16 * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(size - 1) + 1  # Spark numbers the bits of its bitmaps from 1
    placed = hashes.select(F.bitmap_bucket_number(place).alias("piece"), F.bitmap_bit_position(place).alias("bit"))
    pieces = placed.repartition("piece").groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    marks = np.zeros((size >> 15, 1 << 12), np.uint8)
    for piece, bits in zip(pieces["piece"].to_pylist(), pieces["bits"].to_pylist()):
        marks[piece - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & (8 * len(marks) - 1)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _near_sets(counted: DataFrame, percent: int) -> DataFrame:
    """``node``, ``n``, ``set``, ``name`` and ``keys`` of each distinct set that has enough keys in common with others to link."""
    keys = counted.select(F.explode("keys").alias("hash"))
    marks = _marks(stored(keys.groupBy("hash").count().where("count > 1").select("hash"), "shared-keys"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lists = batch.column(1).to_numpy(), batch.column(4)
            lengths = lists.value_lengths().to_numpy()
            flat = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), lengths)
            place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            met = _marked(marks, flat)
            overlap = _overlap(sizes, percent)
            near = np.bincount(owner[met], minlength=len(sizes)) >= _spare(_overlap(overlap, percent))
            # One common key is enough to meet, so the spare ones are left out from here on.
            kept = met & near[owner] & (place < (sizes - overlap + 1)[owner])
            ends = np.cumsum(np.bincount(owner[kept], minlength=len(sizes)))
            left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(flat[kept]))
            rows = pa.record_batch([*(batch.column(c) for c in range(4)), left], ["node", "n", "set", "name", "keys"])
            yield rows.filter(pa.array(np.diff(ends, prepend=0) > 0))

    kind = "node long, n long, set binary, name long, keys array<long>"
    near = stored(counted.select("row", "n", "set", "name", "keys").mapInArrow(shared, kind), "near-sets")
    return stored(near.join(near.groupBy("set").agg(F.min("node").alias("node")).select("node"), "node"), "distinct-sets")


def _with_texts(nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``node``, ``n``, ``short`` and ``bits`` (bitmaps of the set) and ``text`` of each of ``nodes``."""
    marks = _marks(nodes.select(F.col("name").alias("hash")))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            data = batch.column(0).to_pylist()
            names = np.fromiter(map(xxhash.xxh3_64_intdigest, data), "<u8", len(data)).view("<i8")
            rows = []
            for k in np.flatnonzero(_marked(marks, names)).tolist():
                name = xxhash.xxh3_128_digest(data[k])
                if name not in seen:
                    seen.add(name)
                    hashes = shingles(data[k], words)
                    bits = bitmap(hashes)
                    rows.append((xxhash.xxh3_128_digest(hashes), len(hashes), folded(bits).tobytes(), bits, data[k]))
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64() if k == 1 else pa.binary()) for k, c in enumerate(zip(*rows))],
                                      ["set", "n", "short", "bits", "text"])

    kind = "set binary, n long, short binary, bits binary, text binary"
    one_each = texts.select("text").mapInArrow(found, kind).dropDuplicates(["set"])
    return stored(one_each.join(nodes.select("set", "node"), "set").drop("set"), "near-texts")


def _tiles(members: DataFrame, tile_rows: int, salt: int, every_pair: bool) -> DataFrame:
    """Deals each bucket's rows into tiles of about ``tile_rows``; for ``every_pair``, any two rows meet in one."""
    counts = members.groupBy("key").count().where(F.col("count") > tile_rows)
    parts = stored(counts.select("key", F.ceil(F.col("count") / tile_rows).alias("parts")), "large-buckets")
    dealt = members.join(parts, "key", "left").fillna(1, "parts")
    part = F.pmod(F.xxhash64(F.lit(salt), "node"), "parts")
    if not every_pair:
        return dealt.withColumns({"i": part, "j": part}).drop("parts")
    meeting = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: F.struct(F.least(k, part).alias("i"), F.greatest(k, part).alias("j")))
    return dealt.select("*", F.inline(meeting)).drop("parts")


def _candidates(tiles: DataFrame, percent: int, tried: str) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes in different groups that sizes and bitmaps allow to link.

    ``tried`` is ``leader`` for each row with the first of its tile that may link,
    ``nearest`` for each row with the row that differs in the fewest bits, or ``all``.
    """

    def led(sizes, labels, bits) -> Iterator[tuple]:
        left = np.arange(len(sizes))
        while len(left) > 1:
            one, left = left[0], left[1:]
            near, differing = _may_link(sizes, bits, one, left, percent)
            new = near & (labels[left] != labels[one])
            yield left[new], np.full(new.sum(), one), differing[new]
            left = left[~near]

    def paired(sizes, labels, bits) -> Iterator[tuple]:
        ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
        for one, end in enumerate(ends.tolist()):
            others = np.arange(one + 1, end)
            others = others[labels[others] != labels[one]]
            if len(others):
                near, differing = _may_link(sizes, bits, one, others, percent)
                others, differing = others[near], differing[near]
                if tried == "nearest" and len(others):
                    best = differing.argmin(keepdims=True)
                    others, differing = others[best], differing[best]
                yield np.full(len(others), one), others, differing

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                new = [batch.column(c).to_numpy() for c in range(6)]
                new.append(np.frombuffer(b"".join(batch.column(6).to_pylist()), "<u8").reshape(-1, BITS // 64))
                rest = new if rest is None else [np.concatenate(pair) for pair in zip(rest, new)]
            if rest is None:
                continue
            key, i, j, node, sizes, labels, bits = rest
            starts = np.flatnonzero((key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])) + 1
            bounds = [0, *starts.tolist()] + ([len(key)] if batch is None else [])
            found = []
            for a, b in zip(bounds, bounds[1:]):
                for one, other, differing in (led if tried == "leader" else paired)(sizes[a:b], labels[a:b], bits[a:b]):
                    found.append((node[a + one], node[a + other], differing))
            rest = [c[bounds[-1] :] for c in rest]
            if found:
                yield pa.record_batch([pa.array(np.concatenate(f)) for f in zip(*found)], ["a", "b", "bits"])

    sorted_tiles = tiles.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "n", "node")
    pairs = sorted_tiles.select("key", "i", "j", "node", "n", "label", "short").mapInArrow(compare, "a long, b long, bits long")
    if tried == "all":
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    # One partner for each row keeps the links of a large group as few as its rows.
    return pairs.groupBy("a").agg(F.min(F.struct("bits", "b")).alias("best")).select("a", "best.b")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _links(pairs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole bitmaps and then shingles, met with each other, overlap enough."""

    def differing(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            pairs = ((x.as_py(), y.as_py()) for x, y in zip(left, right))
            slots = ((x, y, 8 * min(len(x), len(y))) for x, y in pairs)
            yield pa.array((int(np.bitwise_count(folded(x, n) ^ folded(y, n)).sum()) for x, y, n in slots), pa.int64())

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for data in batches:
            yield pa.array((shingles(t.as_py(), words).tobytes() for t in data), pa.binary())

    def common(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            pairs = ((np.frombuffer(x.as_py(), "<u8"), np.frombuffer(y.as_py(), "<u8")) for x, y in zip(left, right))
            yield pa.array((len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs), pa.int64())

    def enough(overlap: Column) -> Column:
        return 100 * overlap >= percent * (F.col("n") - overlap)

    one, other = (sets.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab")
    both = stored(pairs, "pairs").join(one, "a").join(other, "b").select(
        "a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), F.arrow_udf(differing, "long")("bits_a", "bits_b").alias("bits")
    )
    close = stored(both.where(enough(F.floor((F.col("n") - F.col("bits")) / 2))).drop("bits"), "candidates")
    needed = stored(close.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "sets-in-pairs")
    sorted_sets = stored(sets.join(needed, "node").select("node", F.arrow_udf(hashed, "binary")("text").alias("s")), "sorted-shingles")
    one, other = (sorted_sets.select(F.col("node").alias(c), F.col("s").alias(f"s_{c}")) for c in "ab")
    met = close.join(one, "a").join(other, "b").select("a", "b", "n", F.arrow_udf(common, "long")("s_a", "s_b").alias("common"))
    return stored(met.where(enough(F.col("common"))).select("a", "b"), "links")


def similar_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85, tile_rows: int = 1 << 14
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    A-Z are lower-cased and words stand between ASCII white space. Two rows link
    when 100 * common shingles >= ``percent`` * all distinct shingles of both;
    ``component_id`` is the smallest id reachable over links, the row's own
    included. NULL, empty and blank texts have no shingle and link with nothing.
    Each row counts by its own text, also where an id repeats; rows without an id
    take their group's id, NULL if it has none. An empty table gives an empty
    result; other columns are ignored. ``docs`` is read three times and not stored,
    so its texts must be the same each time.
    """
    texts = docs.select(F.col(doc_id).alias("id"), whole_text(text).cast("binary").alias("text"))
    counted = _sets(texts, _rarity(texts, words), words, percent)
    nodes = _near_sets(counted, percent)
    sets = _with_texts(nodes, texts, words)
    short = sets.select("node", "n", "short")
    postings = nodes.select(F.explode("keys").alias("key"), "node", "n")
    met = postings.groupBy("key").agg(F.count("*").alias("rows"), F.min("n").alias("least")).where("rows > 1")
    # Long near copies share many buckets, so one slice of those finds most of their links; small sets have few.
    part = F.when(F.col("least") < 128, -1).otherwise(F.pmod("key", F.lit(SLICES))).cast("int")
    members = stored(postings.drop("n").join(stored(met.select("key", part.alias("slice")), "bucket-keys"), "key"), "bucket-members")
    labels = stored(sets.select("node", F.col("node").alias("label")), "labels")
    tried, step = "leader", 0
    while tried:
        # Only buckets that still hold rows of different groups can add a link.
        grouped = stored(short.join(labels, "node"), "labelled-sets")
        within = (members if tried == "all" else members.where(F.col("slice").isin(-1, step % SLICES))).drop("slice")
        mixed = within.join(labels, "node").groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b"))
        apart = within.join(stored(mixed.where("a < b").select("key"), "mixed-buckets"), "key").join(grouped, "node")
        links = _links(_candidates(_tiles(apart, tile_rows, step, tried == "all"), percent, tried), sets, words, percent)
        labels = _merged(labels, links)
        rare = links.count() * 100 < sets.count() + 10_000  # then few rows are left to compare in pairs
        tried, step = {"leader": "nearest", "nearest": "all" if rare else "nearest", "all": None}[tried], step + 1

    groups = labels.join(nodes, "node").select("set", "label")
    by_row = counted.select("id", "n", "set")
    by_set = by_row.where("n > 0").groupBy("set").agg(F.min("id").alias("first"), F.count("*").alias("copies")).join(groups, "set", "left")
    firsts = by_set.where("label IS NOT NULL").groupBy("label").agg(F.min("first").alias("group_first"))
    named = stored(
        by_set.join(firsts, "label", "left").where("copies > 1 OR label IS NOT NULL")
        .select(F.col("set"), F.coalesce("group_first", "first").alias("component_id"), F.lit(True).alias("known")),
        "named-sets",
    )
    return by_row.join(named, "set", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
        F.when(F.col("known"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` with the groups that ``links`` join as one."""
    one, other = (labels.toDF(c, f"label_{c}") for c in "ab")
    joined = links.join(one, "a").join(other, "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct()
    groups = components(joined).toDF("label", "component")
    return stored(labels.join(groups, "label", "left").select("node", F.coalesce("component", "label").alias("label")), "labels")
