"""The trie of conversation openings against a plain version, on small made-up conversations."""

import hashlib
import random

from tradelake.llm import prefix_trie


def _plain_version(conversations):
    """One row per distinct prefix, each worked out from the whole list of conversations."""
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    rows = []
    for node in nodes:
        d = len(node)
        members = [c for c, turns in conversations.items() if tuple(turns[:d]) == node]
        below = [x for x in nodes if x[:d] == node]
        size = lambda x: sum(tuple(turns[: len(x)]) == x for turns in conversations.values())
        parent = min((c for c, turns in conversations.items() if tuple(turns[: d - 1]) == node[:-1]), default=None) if d else None
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == d)
        rows.append((
            min(members), d, parent, len(members), sum(len(x) == d + 1 for x in below),
            sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in nodes) for x in below),
            sum((size(x) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_every_node_equals_the_plain_version_for_any_shard_size(spark):
    rng = random.Random(4)
    # Made-up chat turns: few distinct ones, so that openings are shared across shards.
    conversations = {c: [(rng.choice("ab"), rng.choice(["hi", "é", "", "what?"])) for _ in range(rng.choice([0, 1, 2, 3, 5]))] for c in range(3, 90, 2)}
    conversations |= {c: [("user", "same"), ("bot", "end")] for c in range(200, 260)}
    conversations[300] = [("user", "long " * 3000)] * 400
    rows = [(c, t, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rows += [(None, 1, "user", "belongs nowhere", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    expected = _plain_version({c: t if c < 300 else t[:6] for c, t in conversations.items()})
    for shard_size in (7, 4096):
        got = prefix_trie.prefix_trie(turns.where("conv_id < 300 OR turn < 6"), ids, shard_size=shard_size)
        assert _rows(got) == expected
    deep = prefix_trie.prefix_trie(turns.where("conv_id = 300")).agg({"depth": "max", "n_leaves": "max", "conv_id": "count"})
    assert deep.first().asDict() == {"max(depth)": 400, "max(n_leaves)": 1, "count(conv_id)": 401}


def test_missing_values_and_repeated_rows_have_a_place(spark):
    # Made-up turns: no turn number comes first, a missing role or text is empty, a repeated row is another turn.
    rows = [(1, 2, "u", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "u", "b"), (2, 1, "u", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert _rows(prefix_trie.prefix_trie(turns)) == _plain_version({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b"), ("u", "b")]})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
