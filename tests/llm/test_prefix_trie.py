"""The prefix tree against one built in memory."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from hierstat.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth double"


@pytest.fixture(params=["true", "false"])
def parts(request, spark):
    """Few and many tasks; with many, conversations go over the end of a task's part."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def tree(convs):
    """Rows of the tree of ``{id: [(role, text), ...]}`` by smallest member and depth."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        leaves, saved = zip(*map(below, children[node])) if children[node] else ((1,), (0,))
        return sum(leaves), sum(saved) + (len(members[node]) - 1) * len(node[-1][1] if node else "")

    found = {}
    for node, who in members.items():
        ends = ",".join(str(c) for c in sorted(who) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(who), len(node)] = (parent, len(who), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest())
    return found


def rows_of(nodes):
    rows = nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


def test_tree_matches_one_built_in_memory(spark, parts):
    rng = np.random.default_rng(4)
    # Made-up turns from a few short texts, so that many conversations share their openings.
    convs = {c: [("user" if k % 2 else "bot", str(rng.choice(["a", "bé", "ccc"]))) for k in range(rng.integers(1, 7))] for c in range(200)}
    convs[500] = convs[501] = [("user", f"turn {k}") for k in range(150)]
    convs[502] = convs[500][:100]
    rows = [(c, k, role, text, 0.5) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    assert rows_of(prefix_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5))) == tree(convs)


def test_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", 1 << 5)  # nearly every cell counts several digests
    convs = {c: [("u", str(c % 7)), ("b", str(c % 21)), ("u", str(c))] for c in range(60)}
    rows = [(c, k, role, text, 0.5) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    assert rows_of(prefix_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA))) == tree(convs)


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "first", None), (1, 0, None, "x", 1.0), (1, 0, None, "x", 1.0), (None, 1, "user", "nobody's", None),
        (2, 5, "user", "first", None), (2, 6, "", "x", None), (3, 1, None, None, None), (4, 1, "", "", None),
    ]
    convs = {1: [("user", "first"), ("", "x"), ("", "x")], 2: [("user", "first"), ("", "x")], 3: [("", "")], 4: [("", "")], 7: []}
    turns = prefix_trie.turn_digests(spark.createDataFrame(rows, SCHEMA))
    assert rows_of(prefix_trie.prefix_nodes(turns, spark.createDataFrame([(7,), (None,)], "conv_id long"))) == tree(convs)


def test_no_conversations(spark):
    assert prefix_trie.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
