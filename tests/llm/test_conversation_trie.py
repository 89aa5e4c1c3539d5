"""The prefix trie against one built from all prefixes of made-up conversations."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from leakaudit.llm import conversation_trie as trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, depth string"  # the last name clashes with a result's


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: shared openings, copies of whole conversations, a long one, repeated and NULL turns."""
    rng = np.random.default_rng(4)
    out = []
    for conv_id in range(90):
        if conv_id == 40:  # its family has no first conversation
            continue
        turns = ["hello  there", "a b c"] * 2 if conv_id % 3 == 0 else [f"say {x}" for x in rng.integers(0, 3, rng.integers(1, 7))]
        out += [(conv_id, i, "user" if i % 2 == 0 else "assistant", text, "x") for i, text in enumerate(turns)]
    out += [(200, i, "user", f"part {i}", "x") for i in range(150)]
    out += [(201, None, None, None, "x"), (201, 0, "user", "b", "x"), (201, 0, "user", "b", "x"), (201, 0, "user", "a", "x"), (None, 0, "user", "lost", "x")]
    return out


def _plain(rows) -> list[tuple]:
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [turn[2:] for turn in sorted(turns)] for c, turns in own.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        taken = zlib.crc32(str(c).encode()) % 4
        path = tuple(own.get(c - c % 20, [])[:taken] + turns[taken:])
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * len(WORD.findall(path[-1][1]) if path else [])
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], digest(p)) for p, m in members.items())


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_trie(spark, rows, batch):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        sequences = trie.turn_sequences(spark.createDataFrame(rows, SCHEMA).repartition(3))
        got = trie.prefix_trie(trie.continued_sequences(sequences)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == _plain(rows)


def test_ids_of_many_copies_are_hashed_in_parts(monkeypatch):
    monkeypatch.setattr(trie, "IDS_TOGETHER", 4)
    copies = pa.RecordBatch.from_pylist([{"key": "k", "conv_id": i, "path": "p", "words": [1]} for i in range(10)])
    packed = list(trie._packed_ids([copies]))
    assert [r["ids"] for batch in packed for r in batch.to_pylist()] == ["0,1,2,3", "4,5,6,7", "8,9"]
    (row,) = [r for batch in trie._one_for_each_path(packed) for r in batch.to_pylist()]
    assert (row["n_convs"], row["ends_sha256"]) == (10, hashlib.sha256(b"0,1,2,3,4,5,6,7,8,9").hexdigest())


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(trie.turn_sequences(empty)).count() == 0
