"""The trie of conversation beginnings against a dictionary version.  All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm.conversation_trie import prefix_trie


def plain(said):
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def below(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), *below(node),
                   hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(said[i]) == len(node)).encode()).hexdigest())
                  for node, ids in list(members.items()))


@pytest.mark.parametrize("shard_turns", [40, 500_000])
def test_equals_a_dictionary_of_prefixes(spark, shard_turns):
    draw = random.Random(3)
    said = {i: [(draw.choice(["user", "bot"]), draw.choice(["hello", "one more word", ""])) for _ in range(draw.randrange(7))] for i in range(300)}
    said |= {1000 + i: [("user", "hello"), ("bot", "the same answer for all")] for i in range(1200)}
    said[7000] = [("user", "again and again")] * 400
    rows = [(i, None if t == 0 else t, role or None, text or None, "x") for i, turns in said.items() for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    got = prefix_trie(frame, spark.createDataFrame([(i,) for i in said], "conv_id long"), shard_turns).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == plain(said)


def test_without_conversations_there_is_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
