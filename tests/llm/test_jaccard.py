"""Groups by shingle overlap against all pairs, on small made-up texts."""

import random

import numpy as np

from tradelake.llm import jaccard


def _plain_version(rows, words=4, percent=85):
    """Distinct shingles and the smallest id reachable, from every pair of rows."""
    sets = []
    for _, text in rows:
        parts = (text or "").encode().lower().split()
        sets.append({tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    firsts = [min((r[0] for r, g in zip(rows, group) if g == mine and r[0] is not None), default=None) for mine in group]
    return sorted(((r[0], len(s), f) for r, s, f in zip(rows, sets, firsts)), key=str)


def _made_up_rows():
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randint(1, 2) + str(rng.randint(0, 30))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "one two", "ONE\ttwo", "one two three four", "é two three four five", "same " * 500, "same " * 20]
    for size in (3, 6, 12, 30, 80, 300):
        for _ in range(4):
            base = [word() for _ in range(size)] + (passage if size > 20 else [])
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits * size // 80 + (edits > 0)):
                    copy[rng.randrange(len(copy))] = word()
                texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(None, "one two"), (None, "no id and no copy of this one"), (12, texts[40])]


def test_groups_equal_all_pairs_also_with_small_tiles(spark):
    rows = _made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(4)
    for tile_rows in (1 << 14, 3):
        got = jaccard.similar_groups(docs, tile_rows=tile_rows).collect()
        assert sorted(map(tuple, got), key=str) == _plain_version(rows)
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


def test_bitmaps_never_rule_out_a_link():
    rng = np.random.default_rng(2)
    for _ in range(300):
        base = np.unique(rng.integers(0, 2**63, rng.integers(5, 900)).astype("<u8"))
        other = np.unique(np.concatenate([base[rng.random(len(base)) > 0.08], rng.integers(0, 2**63, 5).astype("<u8")]))
        bits = np.array([jaccard.folded(jaccard.bitmap(s)) for s in (base, other)])
        common = len(np.intersect1d(base, other))
        if 100 * common >= 85 * (len(base) + len(other) - common):
            assert jaccard._may_link(np.array([len(base), len(other)]), bits, 0, np.array([1]), 85)[0].all()
