"""Trie of shared conversation openings, built from vertical bitmaps.

Conversations are dealt into shards of consecutive ids. In a shard every
(position, turn) has a bitset of the conversations that hold it; walking down
from the root, a node's bitset met with those of the next position gives its
children, the number of set bits its size, and the conversations that end in it
its end list. Only the nodes of the shards are then merged, so an opening that
very many conversations share is one row per shard.

Counts over a subtree must count a node once, though several shards hold it: the
shard with its smallest conversation does, as it holds all nodes above it too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import stored

NODES = pa.schema([
    ("shard", pa.int64()), ("place", pa.int32()), ("parent", pa.int32()), ("depth", pa.int64()), ("node", pa.binary()),
    ("first", pa.int64()), ("n", pa.int64()), ("text_bytes", pa.int64()), ("inner", pa.bool_()), ("ends", pa.string()),
])
NODE_COLUMNS = (
    "shard long, place int, parent int, depth long, node binary, first long, n long, text_bytes long, inner boolean, ends string"
)


def _numbers(bits: int) -> Iterator[int]:
    """The places of the set bits, ascending."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> pa.RecordBatch:
    """The trie of one shard, parents before children. ``turns`` are (digest, text bytes), ``ids`` ascend."""
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for k, sequence in enumerate(turns):
        ended[len(sequence)] = ended.get(len(sequence), 0) | 1 << k
        for depth, (turn, _) in enumerate(sequence):
            postings[depth, turn] = postings.get((depth, turn), 0) | 1 << k
    rows: list[tuple] = []
    waiting = [(-1, 0, b"", (1 << len(ids)) - 1, 0)]
    while waiting:
        parent, depth, path, members, text_bytes = waiting.pop()
        place = len(rows)
        first = ids[(members & -members).bit_length() - 1]
        ends = members & ended.get(depth, 0)
        rest = members ^ ends
        written = ",".join(str(ids[k]) for k in _numbers(ends)) if ends else None
        rows.append((ids[0], place, parent, depth, path, first, members.bit_count(), text_bytes, rest > 0, written))
        while rest:
            turn, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            waiting.append((place, depth + 1, hashlib.blake2b(path + turn, digest_size=16).digest(), child, size))
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), NODES.types)], schema=NODES)


def _subtree_sums(nodes: pa.Table) -> pa.Table:
    """One shard's nodes with their parent's conversation and this shard's part of the subtree counts."""
    nodes = nodes.sort_by("place")
    parent, depth, n, size, first, conv_id = (
        nodes.column(c).to_numpy() for c in ("parent", "depth", "n", "text_bytes", "first", "conv_id")
    )
    counted = (first == conv_id).astype(np.int64)  # shards have no conversation in common
    leaves = counted * ~nodes.column("has_children").to_numpy(zero_copy_only=False)
    saved = (n - counted) * size
    children = np.zeros_like(n)
    np.add.at(children, parent[1:], counted[1:])
    for level in range(int(depth.max()), 0, -1):
        at = np.flatnonzero(depth == level)
        np.add.at(leaves, parent[at], leaves[at])
        np.add.at(saved, parent[at], saved[at])
    above = pa.array(conv_id[parent], pa.int64(), mask=parent < 0)
    return pa.table([nodes.column("node"), nodes.column("depth"), nodes.column("conv_id"), above, nodes.column("n"),
                     pa.array(children), pa.array(leaves), pa.array(saved)],
                    ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's end list, whose parts follow each other in order of their ids."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for key, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(part.encode())
        yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["ending", "sha"])
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["ending", "sha"])


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text", shard_size: int = 4096,
) -> DataFrame:
    """One row per distinct opening, from the empty root to whole conversations.

    ``turns`` are ordered by ``turn``, NULL first, equal ones by a digest of role
    and text; a NULL role or text is empty, a repeated row is one more turn.
    ``conversations`` may list ids that have no turn and so end at the root. Ids
    are whole numbers; rows without one belong to no conversation and are left
    out. Without conversations the result is empty. Other columns are ignored.

    Columns: ``conv_id``, the smallest conversation that starts so; ``depth`` in
    turns; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, ends of
    branches below or here; ``saved_tokens``, text bytes that needn't be processed
    again when openings are shared; ``ends_sha256``, of the ascending,
    comma-joined ids of the conversations that end here. An end list is hashed
    part by part, but in one task, as its digest depends on the order.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        sequences: list[list[tuple[bytes, int]]] = []
        for batch in batches:
            for conv, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "text_bytes"))):
                if not ids or conv != ids[-1]:
                    if len(ids) == shard_size:
                        yield shard_nodes(ids, sequences)
                        ids, sequences = [], []
                    ids.append(conv)
                    sequences.append([])
                if digest is not None:
                    sequences[-1].append((digest, size))
        if ids:
            yield shard_nodes(ids, sequences)

    said, by = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text, role))
    content = F.unhex(F.md5(F.concat(F.length(by).cast("string"), F.lit(":"), by, said)))
    known = F.col(conv_id).isNotNull()
    rows = turns.where(known).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("at"), content.alias("turn"),
        F.octet_length(said).cast("long").alias("text_bytes"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.where(known).select(F.col(conv_id).cast("long").alias("conv")), True)
    dealt = rows.repartitionByRange("conv").sortWithinPartitions("conv", F.col("at").asc_nulls_first(), "turn")
    nodes = stored(dealt.select("conv", "turn", "text_bytes").mapInArrow(walk, NODE_COLUMNS), "shard-nodes")

    merged = nodes.groupBy("node").agg(F.min("first").alias("conv_id"), F.max("inner").alias("has_children"))
    counts = (
        nodes.drop("ends", "inner").join(merged, "node").groupBy("shard").applyInArrow(
            _subtree_sums,
            "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long",
        )
        .groupBy("node", "depth", "conv_id", "parent_conv_id")
        .agg(*(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    )
    lists = nodes.where("ends IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
    digests = lists.select("node", "ends").mapInArrow(_end_digests, "ending binary, sha string")
    return counts.join(digests, F.col("node") == F.col("ending"), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
