"""The trie of shared beginnings against one built turn by turn. All turns are made up for the tests."""

import random
from collections import defaultdict

import pytest

from tallyline.llm import prefix_trie
from tallyline.llm.prefix_trie import BLOCK_TURNS

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, place int"


def built_by_turn(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             tuple(sorted(c for c in m if len(conversations[c]) == len(n)))) for n, m in members.items()}


def built_by_spark(turns, conversations=None):
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    at = defaultdict(list)
    for r in ends.collect():
        at[r["node_a"], r["node_b"]].append(r["conv_id"])
    rows = nodes.collect()
    found = {(r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"],
              tuple(sorted(at[r["node_a"], r["node_b"]]))) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("chapter", [1, 4096])
def test_nodes_equal_those_built_turn_by_turn(spark, monkeypatch, chapter):
    """Conversations of up to five rows that part anywhere, copies and beginnings of others among them."""
    monkeypatch.setattr(prefix_trie, "CHAPTER_BLOCKS", chapter)
    rng = random.Random(7)
    conversations = {}
    for conv in rng.sample(range(1000), 60):
        base = rng.choice(list(conversations.values()) or [()])
        kept = base[:rng.choice([len(base), rng.randrange(len(base) + 1), 5])]
        own = tuple((rng.choice(["user", "assistant"]), "é" * rng.randrange(4)) for _ in range(rng.choice([0, 1, 3, 4 * BLOCK_TURNS])))
        conversations[conv] = (kept + own)[:5 * BLOCK_TURNS]
    rows = [(conv, 3 * i - 5, *turn, "x", 1) for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    every = spark.createDataFrame([(conv,) for conv in conversations], "conv_id bigint")
    assert built_by_spark(spark.createDataFrame(rows, SCHEMA), every) == built_by_turn(conversations)


def test_nulls_repeated_rows_and_missing_turns(spark):
    rows = [(4, None, None, None), (4, 1, "user", "hi"), (5, None, "", ""), (5, 1, "user", "hi"), (5, 1, "user", "hi"), (None, 1, "user", "lost")]
    found = built_by_spark(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA),
                           spark.createDataFrame([(2,), (4,), (None,), (2,)], "conv_id bigint"))
    empty, hi = ("", ""), ("user", "hi")
    assert found == built_by_turn({2: (), 4: (empty, hi), 5: (empty, hi, hi)})


def test_without_conversations_there_is_no_node(spark):
    assert built_by_spark(spark.createDataFrame([], SCHEMA)) == set()
