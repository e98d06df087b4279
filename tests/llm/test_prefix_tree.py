"""The tree of shared beginnings, against plain Python over made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from vidpulse.llm import prefix_tree
from vidpulse.llm.prefix_tree import WIDTH, ZFastTrie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for turns in members:
        if turns:
            children[turns[:-1]] += 1
    leaves, saved, rows = defaultdict(int), defaultdict(int), []
    for turns in sorted(members, key=len, reverse=True):
        names = members[turns]
        leaves[turns] += not children[turns]
        saved[turns] += (len(names) - 1) * len(turns[-1][1].encode()) if turns else 0
        if turns:
            leaves[turns[:-1]] += leaves[turns]
            saved[turns[:-1]] += saved[turns]
        ends = ",".join(str(name) for name in sorted(names) if len(conversations[name]) == len(turns))
        rows.append((min(names), len(turns), min(members[turns[:-1]]) if turns else None, len(names), children[turns], leaves[turns], saved[turns],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations):
    rows = [(name, i, *turn, "mine") for name, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    tree = prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(name,) for name in conversations], "conv_id long"))
    return sorted(map(tuple, tree.collect()), key=str)


@pytest.mark.parametrize("small", [False, True])
def test_equal_to_plain_python(spark, monkeypatch, small):
    if small:
        # Conversations of several segments, tries of few strings and ids in many blocks.
        for name, value in (("SEGMENT", 3), ("KEPT", 40), ("BLOCK_BITS", 1)):
            monkeypatch.setattr(prefix_tree, name, value)
    dice = random.Random(11)
    turns = [("user", "hé"), ("user", "no"), ("assistant", "hé"), ("", "")]
    conversations = {name: [dice.choice(turns) for _ in range(dice.choice([0, 1, 3, 4, 9, 14]))] for name in range(-20, 60)}
    long = [dice.choice(turns) for _ in range(30)]
    conversations |= {100 + i: long[:dice.randrange(31)] + [turns[i % 4]] * (i % 3) for i in range(40)}
    assert found(spark, conversations) == plain_tree(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 3, "user", "a", "x"), (1, 3, "user", "a", "x"), (2, 0, "", "", None), (None, 1, "user", "lost", "x"), (3, 1, "user", "long " * 500_000, "x")]
    turns = spark.createDataFrame(rows, TURNS)
    ids = turns.select("conv_id").distinct()
    expected = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")], 3: [("user", "long " * 500_000)]}
    assert sorted(map(tuple, prefix_tree.prefix_tree(turns, ids).collect()), key=str) == plain_tree(expected)
    assert prefix_tree.prefix_tree(turns.limit(0), ids.limit(0)).count() == 0


def test_exit_of_a_string():
    """The search by handles ends where a comparison with all strings ends."""
    dice = random.Random(2)
    code = lambda text: b"".join(hashlib.md5(text[:i].encode()).digest() for i in range(len(text) + 1))
    for _ in range(60):
        trie, known = ZFastTrie(1), [""]
        for name in range(40):
            text = "".join(dice.choice("ab") for _ in range(dice.randrange(1, 40)))
            if known[1:] and dice.random() < 0.7:
                text = dice.choice(known[1:])[:dice.randrange(1, 40)] + text
            shared = max(len([1 for i in range(1, len(text) + 1) if other[:i] == text[:i]]) for other in known)
            node, depth = trie.locate(code(text))
            assert depth == shared and trie.start[node] <= depth <= trie.end[node]
            assert trie.path[node][:WIDTH * (depth + 1)] == code(text)[:WIDTH * (depth + 1)] or node == 0
            trie.insert(code(text), None, name, [1])
            known.append(text)
        counted = {path[WIDTH * i:WIDTH * (i + 1)]: (least, sums[0]) for path, _, start, end, least, sums in trie.edges() for i in range(start + 1, end + 1)}
        for text in known[1:]:
            same = [name for name, other in enumerate(known[1:]) if other.startswith(text)]
            assert counted[code(text)[-WIDTH:]] == (min(same), len(same))
