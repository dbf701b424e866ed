import hashlib
import random
from collections import defaultdict

import pytest

from ashpanel.llm.conversation_trie import SpillingQueue, conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def plain_trie(rows):
    """The same nodes, by a dictionary of all prefixes."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in rows:
        if conv_id is None:
            continue
        said = tuple(((t or (None, None))[0] or "", (t or (None, None))[1] or "") for t in turns or [])
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
        ends[said].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(
        (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


@pytest.fixture()
def many_shards(spark):
    """Small tables too are spread over all partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


# made-up conversations with a third of them equal, long ones, and nulls
def test_nodes_equal_those_of_a_plain_trie(spark, scratch, many_shards):
    draw = random.Random(3)
    rows = [(i, [(draw.choice("ua"), draw.choice(["", "hi", "héllo", "no"])) for _ in range(draw.randrange(7))]) for i in range(900)]
    rows += [(i, [("u", "hi"), ("a", "same"), ("u", "again")]) for i in range(2000, 3400)]
    rows += [(5000 + i, [("u", "hi")] * (300 + i)) for i in range(3)]
    rows += [(6000, None), (6001, [None, (None, None)]), (6002, [("", "")]), (None, [("u", "hi")]), (7, [("u", "hi")]), (6003, [("uh", "i")])]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS path", "1 AS depth").repartition(6)
    found = conversation_trie(frame, scratch).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_trie(rows), key=repr)


def test_few_rows(spark, scratch):
    frame = spark.createDataFrame([(3, []), (4, None)], SCHEMA)
    assert list(map(tuple, conversation_trie(frame, scratch).collect())) == plain_trie([(3, []), (4, None)])
    assert conversation_trie(frame.limit(0), scratch).count() == 0


def test_queue_spills_and_keeps_the_order():
    draw, queue, kept = random.Random(1), SpillingQueue(limit=8), []
    for _ in range(3000):
        if kept and draw.random() < 0.45:
            assert queue.first() == min(kept)
            item = queue.pop()
            assert item == min(kept)
            kept.remove(item)
        else:
            item = (draw.randrange(50), draw.randrange(10**9))
            queue.push(item)
            kept.append(item)
    assert queue.runs and [queue.pop() for _ in range(len(kept))] == sorted(kept)
    assert queue.first() is None
