"""The trie of conversations against sets of beginnings. All turns are made up."""

import hashlib
import random

from scorewright.llm.prefix_trie import find_prefixes, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path int"


def plain(conversations):
    """``conversations``: id to its list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(x) == len(node) + 1 for x in below)
        out.add((min(own), len(node), parent, len(own), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(turns, conversations=None, **options):
    nodes = prefix_trie(find_prefixes(turns, conversations, **options))
    rows = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def test_trie_matches_sets_of_beginnings(spark):
    rng = random.Random(9)
    talks = {k: [("user", "hello"), *[(rng.choice(["user", "bot", ""]), rng.choice(["yes", "nö", ""])) for _ in range(rng.randint(0, 4))]] for k in range(90)}
    talks |= {k: talks[3] for k in range(150, 260)}  # many equal ones
    talks[300] = [("user", "again")] * 60  # a long one
    rows = [(c, t, r or None, x or None, "d", 1) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    silent = spark.createDataFrame([(3,), (301,), (302,), (None,)], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "d", 1)], SCHEMA).repartition(7)
    expected = plain(talks | {301: [], 302: []})
    assert found(turns, silent, shard_ids=16) == expected
    assert found(turns, silent) == expected


def test_turns_without_number_come_first_and_nothing_gives_nothing(spark):
    turns = spark.createDataFrame([(1, 5, "a", "late", "", 0), (1, None, "a", "first", "", 0), (1, 5, "a", "late", "", 0)], SCHEMA)
    assert found(turns) == plain({1: [("a", "first"), ("a", "late"), ("a", "late")]})
    assert found(turns.limit(0)) == set()
