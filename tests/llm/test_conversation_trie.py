"""The prefix trie against one built in memory. All conversations are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

from marquee.llm.conversation_trie import HEIGHT, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def _trie(told):
    members = defaultdict(list)
    for conv_id, turns in told.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return Counter(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(told[i]) == len(node)).encode()).hexdigest())
        for node, ids in members.items())


def _rows(told):
    return [(conv_id, place, role, text, "x", 1) for conv_id, turns in told.items() for place, (role, text) in enumerate(turns)]


def test_trie_of_many_bands_equals_one_built_in_memory(spark):
    source = random.Random(5)
    told = {}
    for conv_id in range(80):
        length, shared = source.choice([0, 1, 5, HEIGHT, 3 * HEIGHT + 1, HEIGHT ** 2 + 3]), source.randrange(HEIGHT ** 2)
        told[conv_id] = [("user" if i % 2 else "assistant", "é" * (i % 5) if i < shared else f"{conv_id % 9} {i}")
                         for i in range(length)]
    ids = spark.createDataFrame([(i,) for i in told], "conv_id long")
    turns = spark.createDataFrame(_rows(told), TURNS).repartition(7)
    assert Counter(tuple(r) for r in prefix_trie(turns, ids).collect()) == _trie(told)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 3, None, None), (1, 3, None, None), (2, 0, "user", "first"), (2, 1, "", ""),
            (None, 0, "user", "left out"), (2, 2, "", "")]
    told = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", ""), ("", "")]}
    got = prefix_trie(spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS))
    assert Counter(tuple(r) for r in got.collect()) == _trie(told)
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
