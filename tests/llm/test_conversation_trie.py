import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from lodestone.llm import places
from lodestone.llm.conversation_trie import conversation_trie
from lodestone.llm.queries import conversation_nodes

SCHEMA = "conv_id long, turn long, role string, text string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node's figures by walking all beginnings of all conversations."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _nodes(spark, rows, extra=()):
    df = spark.createDataFrame(rows, SCHEMA)
    conversations = spark.createDataFrame([(c,) for c in extra], "conv_id long")
    return {tuple(r) for r in conversation_nodes(df, conversations).collect()}


def test_nodes_match_a_walk_over_all_beginnings(spark):
    """Invented chats with shared beginnings, exact copies, very long ones and one without turns."""
    rng = random.Random(5)
    chats = {c: [(rng.choice(["user", "assistant"]), rng.choice("ab") * rng.randint(0, 2)) for _ in range(rng.randint(0, 5))]
             for c in range(60)}
    long = [("user", str(i % 7)) for i in range(300)]
    chats |= {100: long, 101: long[:290], 102: long[:33] + [("user", "other")], 103: long, 104: []}
    rows = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert _nodes(spark, rows, chats) == _expected(chats)


def test_conversations_that_span_ranges(spark, monkeypatch):
    """Ranges of a few rows, so that one conversation is dealt to many."""
    def dealt(rows, group, order):
        return places.checkpointed(rows.repartitionByRange(23, group, *order).withColumn("part", F.spark_partition_id()))

    monkeypatch.setattr("lodestone.llm.conversation_trie.in_ranges", dealt)
    chats = {1: [("user", str(i % 5)) for i in range(70)], 2: [("user", str(i % 5)) for i in range(20)], 3: [("user", "0")]}
    rows = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    assert _nodes(spark, rows) == _expected(chats)


def test_odd_rows(spark):
    """Nulls count as empty, a null turn comes first, repeated rows are turns, other columns are ignored."""
    rows = [(1, None, None, "x"), (1, 0, "user", None), (2, 3, "", "x"), (2, 4, "user", ""), (3, 0, "user", "a"), (3, 0, "user", "a")]
    expected = _expected({1: [("", "x"), ("user", "")], 2: [("", "x"), ("user", "")], 3: [("user", "a"), ("user", "a")]})
    assert _nodes(spark, rows) == expected
    extra = spark.createDataFrame([(*r, 7, 8) for r in rows], SCHEMA + ", depth long, node long")
    assert conversation_trie(extra).nodes.count() == len(expected)


def test_no_conversations(spark):
    trie = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
