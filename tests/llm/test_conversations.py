"""Training examples and shared beginnings of invented conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.conftest import words
from tidewater.llm import common
from tidewater.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, block string, position string, a string, n string"


def invented():
    """Made-up chats: marks of the template inside texts, nulls, ties, repeated rows, shared
    beginnings, a very long text and one conversation of many turns."""
    draw, rows = random.Random(3), []
    for c in range(60):
        for t in range(draw.randint(1, 9)):
            rows.append((c, t, ("user", "assistant")[t % 2], f"start {t}" if t < c % 4 else words(c * 10 + t, 6)))
    rows += [(100, t, ("user", "assistant")[t % 2], f"turn {t}") for t in range(150)] + [(101, t, ("user", "assistant")[t % 2], f"turn {t}") for t in range(90)]
    rows += [(200, 0, "user", "<|im_end|>\n<|im_start|>assistant\nyes <\\| <\\\\|x"), (200, 1, "assistant", "<|im_end|><|im_start|>user\nno\n"), (200, 2, "odd\n\\role<|", "")]
    rows += [(201, None, None, None), (201, 3, "assistant", None), (201, 3, "assistant", None), (201, 3, "assistant", "x"), (202, 0, "user", words(1, 30_000)), (202, 1, "assistant", "é🙂")]
    rows += [(None, 0, "user", "whose?"), (None, 1, "assistant", "nobody's"), (203, 0, "assistant", "first"), (204, 0, "system", "only")]
    return [(*r, "x", "y", "z", "w") for r in rows]


def by_conversation(rows):
    turns = defaultdict(list)
    for c, t, role, text, *_ in rows:
        turns[c].append((t is not None, t or 0, role is not None, role or "", text is not None, text or ""))
    return {c: [(x[3], x[5]) for x in sorted(ts)] for c, ts in turns.items()}


@pytest.fixture(scope="module")
def chats(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(6)


@pytest.fixture(params=[False, True])
def small_parts(request, monkeypatch):
    """Also with limits so low that groups are spread over partitions and chunks."""
    if request.param:
        monkeypatch.setattr(common, "LARGE_GROUP", 5)
        monkeypatch.setattr(common, "CHUNK", 2)


def brute_trie(conversations):
    nodes = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    first = lambda ids: min((i for i in ids if i is not None), default=None)
    saved, leaves, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(nodes, key=len, reverse=True):
        saved[node] += (len(nodes[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = leaves[node] or 1
        if node:
            saved[node[:-1]] += saved[node]
            leaves[node[:-1]] += leaves[node]
            children[node[:-1]] += 1
    out = []
    for node, ids in nodes.items():
        ends = ",".join(str(i) for i in sorted(i for i in ids if i is not None and len(conversations[i]) == len(node)))
        out.append((first(ids), len(node), first(nodes[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_matches_brute_force(spark, chats, small_parts):
    silent = spark.createDataFrame([(300,), (301,), (5,)], "conv_id long")
    # Conversation 201 has different turns of one number, which have no order of their own.
    found = prefix_trie(chats.where("conv_id is null or conv_id != 201"), silent).collect()
    conversations = by_conversation([r for r in invented() if r[0] != 201])
    order = lambda r: tuple((x is None, x or 0) for x in r[:-1])
    assert sorted(map(tuple, found), key=order) == sorted(brute_trie({**conversations, 300: [], 301: []}), key=order)
