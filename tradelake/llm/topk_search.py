"""Exact top-k search by inner product over an impact-ordered index.

The index holds blocks of vectors. In a block every component is a posting of its
dimension, and postings fall into segments of equal quantised impact, the bit
length of their weight. A search adds up segments from the highest impact down
until the rest can change a score only little. What the rest can still add is
bounded by its stored length, and only vectors that may then reach the best k
found so far are scored exactly. These bounds come from matrix products, and the
best k of a query are carried from block to block, so few vectors are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import stored

SLICE = 8192  # vectors compared at once with a block of queries


def scaled(vector: Column, factor: int = 64) -> Column:
    """Each component times ``factor``, rounded down, as whole numbers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are present and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def _block(ids: list, vectors: list) -> pa.RecordBatch:
    """One row: ids in ascending order, their vectors in the fewest bytes, and for each bit length the
    Euclidean length of each vector's components of at most so many bits."""
    width = max(map(len, vectors), default=0)
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    order = np.argsort(np.array(ids, np.int64), kind="stable")  # so ties fall to the smaller id
    matrix = matrix[order]
    largest = int(np.abs(matrix).max(initial=0))
    squares = matrix.astype(np.float64) ** 2
    rest = [np.sqrt(np.where(np.abs(matrix) < 1 << bits, squares, 0).sum(axis=1)) for bits in range(min(62, largest.bit_length()) + 1)]
    small = next(t for t in (np.int8, np.int16, np.int32, np.int64) if largest <= np.iinfo(t).max)
    data = np.array(ids, np.int64)[order], matrix.astype(small), np.array(rest)
    return pa.record_batch([*(pa.array([d.tobytes()], pa.binary()) for d in data), pa.array([width], pa.int32())], ["ids", "vectors", "rest", "width"])


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of ``id`` and ``vector`` (whole numbers) packed into blocks of at most ``rows``, stored."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            held += batch.column(1).to_pylist()
            while len(ids) >= rows:
                yield _block(ids[:rows], held[:rows])
                ids, held = ids[rows:], held[rows:]
        if ids:
            yield _block(ids, held)

    parts = max(1, -(-vectors.count() // rows))
    packed = vectors.select("id", "vector").repartition(parts).mapInArrow(pack, "ids binary, vectors binary, rest binary, width int")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _unpacked(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    size = len(vectors) // (len(numbers) * width) if width else 1
    return numbers, np.frombuffer(vectors, f"i{size}").reshape(len(numbers), width)


class Best:
    """The best ``k`` vectors found so far for each query of a block; a query's own id doesn't count."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries.astype(np.int64), k
        self.lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        self.bar = np.full(len(ids), -np.inf)  # the k-th best score
        self.row = self.vector = self.score = np.empty(0, np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray, rest: np.ndarray) -> None:
        """Take in vectors; ``rest[b]`` is the length of each one's components of at most ``b`` bits."""
        width = min(vectors.shape[1], self.queries.shape[1])  # further components meet zeros
        queries, vectors = self.queries[:, :width], vectors[:, :width]
        reach = self.lengths.max(initial=0) * rest[-1].max(initial=0)
        kind = np.float32 if reach < 2**23 else np.float64
        error = 4 * (width + 2) * np.finfo(kind).eps * (reach + 1)
        # Segments are read until the rest could change a usual score by at most a quarter of the bar.
        small = 4 * self.lengths.mean() * rest.mean(axis=1) <= self.bar.mean()
        bits = int(np.flatnonzero(small).max(initial=0))
        read = np.where(np.abs(vectors) < 1 << bits, 0, vectors) if bits else vectors
        # The last column adds the most that the rest can: the product of the lengths.
        most = np.column_stack([queries, self.lengths]).astype(kind) @ np.column_stack([read, rest[bits]]).astype(kind).T
        bar = self.bar
        if len(ids) > self.k and np.isinf(bar).any():
            most[self.ids[:, None] == ids[None, :]] = -np.inf
            bar = np.maximum(bar, np.partition(most, len(ids) - self.k, axis=1)[:, len(ids) - self.k] - error)
        row, column = np.divmod(np.flatnonzero(most >= (bar - error).astype(kind)[:, None]), len(ids))
        for start in range(0, len(row), 1 << 16):
            r, c = row[start : start + (1 << 16)], column[start : start + (1 << 16)]
            score = np.einsum("ij,ij->i", queries[r], vectors[c].astype(np.int64))
            good = (score >= self.bar[r]) & (self.ids[r] != ids[c])
            self._keep(r[good], ids[c[good]], score[good])

    def _keep(self, row: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        found = [np.concatenate(pair) for pair in ((self.row, row), (self.vector, vector), (self.score, score))]
        order = np.lexsort((found[1], -found[2], found[0]))
        row = found[0][order]
        place = np.arange(len(row)) - np.searchsorted(row, row, side="left")
        self.row, self.vector, self.score = (f[order][place < self.k] for f in found)
        last = place == self.k - 1
        self.bar[row[last]] = found[2][order][last]

    def rows(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array(self.ids[self.row]), pa.array(self.vector), pa.array(self.score)], ["query_id", "vec_id", "score"])


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 8192, query_rows: int = 512
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of the ``k`` highest inner products of each query.

    Both tables have a long ``id`` and a ``vector`` of whole numbers; a shorter
    vector counts as padded with zeros. A query's own id is no candidate. Equal
    scores go to the smaller id. With fewer candidates all are returned; an empty
    table gives an empty result. Rows repeating an id are ranked each by itself.
    """
    index, asked = blocks(vectors, block_rows), blocks(queries, query_rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                number, q_ids, q_data, q_width, v_ids, v_data, rest, v_width = (batch.column(c)[i].as_py() for c in range(8))
                if number != block:
                    if best:
                        yield best.rows()
                    block, best = number, Best(*_unpacked(q_ids, q_data, q_width), k)
                ids, members = _unpacked(v_ids, v_data, v_width)
                lengths = np.frombuffer(rest).reshape(-1, len(ids))
                for a in range(0, len(ids), SLICE):
                    best.add(ids[a : a + SLICE], members[a : a + SLICE], lengths[:, a : a + SLICE])
        if best:
            yield best.rows()

    # Every block of queries meets every block of the index once, a task's blocks of the index one after the other.
    asked = asked.select("block", F.col("ids").alias("q_ids"), F.col("vectors").alias("q"), F.col("width").alias("q_width"))
    pairs = asked.crossJoin(index.select("ids", "vectors", "rest", "width").hint("shuffle_replicate_nl"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
