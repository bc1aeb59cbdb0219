"""Prefix tries of small invented conversations against a plain dictionary of prefixes."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cadenza.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def invented(n):
    """Made-up chat turns: few different texts, so that many conversations share their first turns."""
    rng = random.Random(2)
    rows = []
    for c in range(n):
        for turn in range(rng.randint(1, 7)):
            rows.append((c * 3, turn or None, rng.choice(["user", "system", None]), rng.choice(["hi", "", None, "où 語"])))
    # One long conversation, one that repeats another, and rows of no conversation.
    rows += [(1, k, "user", f"turn {k}") for k in range(60)] + [(2, t, r, x) for c, t, r, x in rows if c == 0]
    return rows + [(None, 0, "user", "hi")]


def expected(rows, turnless=()):
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple((r, x) for _, _, r, x in sorted(v)) for c, v in turns.items()} | {c: () for c in turnless}
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, v in sorted(turns.items()):
        ends[v].append(str(c))
        for d in range(len(v) + 1):
            members[v[:d]].append(c)
            if d:
                children[v[: d - 1]].add(v[:d])
    leaves, saved = {}, {}
    for v in sorted(members, key=len, reverse=True):
        leaves[v] = sum(leaves[c] for c in children[v]) or 1
        saved[v] = sum(saved[c] for c in children[v]) + ((len(members[v]) - 1) * len(v[-1][1]) if v else 0)
    return {
        (m[0], len(v), members[v[:-1]][0] if v else None, len(m), len(children[v]), leaves[v], saved[v],
         hashlib.sha256(",".join(ends[v]).encode()).hexdigest())
        for v, m in members.items()
    }


@pytest.mark.parametrize("task_arcs", [7, 50_000])
def test_nodes_match_a_dictionary_of_prefixes(spark, monkeypatch, task_arcs):
    monkeypatch.setattr(prefix_trie, "TASK_ARCS", task_arcs)
    rows = invented(40)
    turns = prefix_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(5, 0, "user", "hi"), (6, 0, "user", "hi")]
    turns = prefix_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA))
    everyone = spark.createDataFrame([(5,), (6,), (4,), (11,), (None,)], "conv_id bigint")
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns, everyone).collect()} == expected(rows, (4, 11))
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_runs_of_arcs_sum_what_stands_before():
    # The chain 10 -> 30 -> 20 -> 99 (elsewhere), and 40 alone.
    arcs, following = np.array([20, 10, 40, 30]), np.array([99, 30, 77, 20])
    first, before, last = prefix_trie.join_runs(arcs, following, np.array([[1], [2], [4], [8]]))
    assert first.tolist() == [10, 10, 40, 10] and before.ravel().tolist() == [10, 0, 0, 2] and last.tolist() == [True, False, True, False]
