"""The prefix trie against one built turn by turn, with shards and queues small enough to matter."""

import hashlib
import random
import re

import pytest

from farebox.llm.conversation_trie import SpillingQueue, conversation_trie, trie_digests

SCHEMA = "conv_id long, turn long, role string, text string, lang string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def _conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up turns: a common opening, many copies of one conversation, a long one, and some without turns."""
    dice = random.Random(3)
    said = [("user", "hi there"), ("assistant", ""), ("user", "a b  c"), ("", "x\ny")]
    some = {i: [dice.choice(said) for _ in range(dice.randint(0, 5))] for i in range(60)}
    some |= {i: [("system", "be kind"), *(dice.choice(said) for _ in range(dice.randint(0, 3)))] for i in range(100, 140)}
    some |= {i: [("user", "same"), ("assistant", "answer")] for i in range(200, 230)}
    return some | {300: [dice.choice(said) for _ in range(60)], -5: [("user", "one")]}


@pytest.mark.parametrize(("shard_turns", "queue_size"), [(4096, 1 << 16), (20, 2), (2, 1)])
def test_trie_equals_one_built_turn_by_turn(spark, shard_turns, queue_size):
    conversations = _conversations()
    rows = [(c, None if t == 0 else t * 2, r or None, x or None, "en") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "en")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = trie_digests(conversation_trie(turns, ids, shard_turns, queue_size)).select(COLUMNS).collect()
    assert len(nodes) == len(set(nodes))
    assert {tuple(n) for n in nodes} == by_hand(conversations)


def test_no_conversations_make_no_trie(spark):
    assert trie_digests(conversation_trie(spark.createDataFrame([], SCHEMA))).count() == 0


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", "")] * 2, SCHEMA)
    nodes = trie_digests(conversation_trie(turns)).select(COLUMNS).collect()
    assert {tuple(n) for n in nodes} == by_hand({1: [("user", "hi")] * 2})


def test_queue_hands_over_in_order_from_memory_and_files(scratch):
    queue, dice = SpillingQueue(scratch, 3), random.Random(2)
    messages = [(dice.randint(0, 9), i) for i in range(200)]
    for message in messages:
        queue.push(message)
    for address in range(10):
        assert sorted(queue.pop((address,))) == sorted(m for m in messages if m[0] == address)
    assert not queue.heap and not queue.files
