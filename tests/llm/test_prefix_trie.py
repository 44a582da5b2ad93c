"""The trie of conversations against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, more=()):
    turns = defaultdict(list, {i: [] for i in more})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv_id in sorted(turns):
        sequence = [t[2:] for t in sorted(turns[conv_id])]
        for d in range(len(sequence) + 1):
            members[tuple(sequence[:d])].append((conv_id, len(sequence)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, result = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].encode().split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(i) for i, n in members[node] if n == len(node))
        above = members[node[:-1]][0][0] if node else None
        result.add(
            (members[node][0][0], len(node), above, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
        )
    return result


def made_up_turns(seed, conversations):
    """Made-up chats of a few short texts, so that beginnings repeat; some are copies of others."""
    rng = random.Random(seed)
    rows = []
    for i in range(conversations):
        if i % 3 == 0:
            rows += [(i, t, "user", f"same {t}", "x") for t in range(5)]
        else:
            rows += [(i, t, rng.choice(["user", None]), rng.choice(["a b", "", None, "c\x1cd e"]), "x") for t in range(rng.randrange(1, 7))]
    return rows


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_trie_equals_one_built_turn_by_turn(spark, parts):
    rows = made_up_turns(parts, 120)
    rows += [(500, None, "user", "first", "x"), (500, 0, "user", "later", "x"), (None, 0, "user", "lost", "x"), (501, 0, "user", "same 0", "x")]
    rows += [(502, t, "user", f"same {min(t, 40)}", "x") for t in range(300)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        more = spark.createDataFrame([(600,), (601,), (3,)], "conv_id long")
        result = prefix_trie(spark.createDataFrame(rows, SCHEMA), more).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = plain_trie(rows, (600, 601, 3))
    assert len(result) == len(expected)
    assert {tuple(r) for r in result} == expected


def test_no_turns_give_no_nodes_and_turnless_conversations_the_root(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    rows = prefix_trie(empty, spark.createDataFrame([(9,), (8,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in rows] == [(8, 0, None, 2, 0, 1, 0)]
    assert rows[0]["ends_sha256"] == hashlib.sha256(b"8,9").hexdigest()
