"""The conversation trie against plain lists of turns."""

import random
from collections import defaultdict
from hashlib import sha256

from sprintlens.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, a string"


def expected(conversations):
    """Every node of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def made_up(count, seed):
    """Conversations over few words, so that many begin alike."""
    draw = random.Random(seed)
    return {c: [(draw.choice("ua"), draw.choice(["", "é", "yes", "no way"])) for _ in range(draw.randint(1, 6))] for c in range(count)}


def found(spark, conversations, silent=()):
    rows = [(c, k, role, text, "x", "y") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    names = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    return sorted((tuple(r) for r in trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), names).collect()), key=str)


def test_lengths_that_are_tried():
    for low in range(40):
        for high in range(low + 1, 41):
            power = max(p for p in (1, 2, 4, 8, 16, 32) if high // p * p > low)
            assert trie.fattest(low, high) == high // power * power


def test_a_trie_counts_every_prefix():
    for seed in range(20):
        filed, counts = trie.ZFastTrie(), defaultdict(list)
        for c, turns in made_up(60, seed).items():
            path = [(), *(tuple(turns[: d + 1]) for d in range(len(turns)))]
            filed.insert(path, c)
            for prefix in path[1:]:
                counts[prefix].append(c)
        rows = list(filed.expanded())
        assert {at: (n, low) for at, _, n, low in rows} == {p: (len(c), min(c)) for p, c in counts.items()}
        assert len(rows) == len(counts) and all(above == at[:-1] for at, above, _, _ in rows)


def test_nodes_equal_a_plain_version(spark, monkeypatch):
    conversations = made_up(150, 3)
    conversations |= {c: [("user", "same"), ("assistant", "again")] for c in range(1000, 9000, 40)}  # one group of copies
    conversations[500] = [("user", "long " * 20_000)] * 300
    conversations[501] = conversations[500][:200] + [("user", "other")]
    want = expected(conversations | {700: [], 701: []})
    assert found(spark, conversations, [700, 701, 3]) == want
    monkeypatch.setattr(trie, "BATCH", 5)
    assert found(spark, conversations, [700, 701, 3]) == want


def test_null_turns_and_texts_and_repeated_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (None, 1, "user", "x")]
    table = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    want = expected({1: [("", ""), ("user", "b"), ("user", "b")]})
    assert sorted((tuple(r) for r in trie.conversation_trie(table).collect()), key=str) == want
    assert trie.conversation_trie(table.where("false")).collect() == []
