"""A prefix trie over conversations, built by truncation peeling.

Conversations that begin with the same turns share the nodes of those turns, and what a model
has computed for them. The trie is peeled from its deepest turns: at each depth the
conversations that end there join the nodes left over from below, then all lose their last turn and equal
prefixes are grouped again. Every node is complete, with the totals of its subtree, when it is found.

Spark sorts the distinct conversations by their turns, so prefixes are neighbours, and peels them batch by
batch. Only the nodes on the first and the last path of a batch can go on in another one. These
two paths, with the totals that hang on them, are peeled once more together: two rows for each
batch of thousands of conversations. A prefix that a third of all conversations share is thus spread over many tasks,
and depth costs no further jobs.

Turns are compared by role and text through 128-bit digests. NULL role or text counts as empty. Turns are
ordered by ``turn`` (NULL first), equal ones by role and text, and repeated rows are turns of their own. Rows
without ``conv_id`` are left out; an empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakaudit.llm.tables import settled

WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids that are written to one string on the way to a node's digest.
IDS_TOGETHER = 50_000

_DIGEST = 32  # characters of a turn's digest
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PART = "depth:int,conv_id:long,n_convs:long,n_children:long,n_leaves:long,saved_tokens:long,ends_sha256:string"
_PEELED = f"{_NODE}, edge string, path string, words array<int>, parts array<struct<{_PART}>>, conv_ids array<long>"
_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
_PEELED_ARROW = pa.schema([
    *((name, _ARROW[kind]) for name, kind in (column.split() for column in _NODE.split(", "))),
    ("edge", pa.string()), ("path", pa.string()), ("words", pa.list_(pa.int32())),
    ("parts", pa.list_(pa.struct([(name, _ARROW[kind]) for name, kind in (part.split(":") for part in _PART.split(","))]))),
    ("conv_ids", pa.list_(pa.int64())),
])


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id and turns, an array of (digest, words) in order, for each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    digest = F.md5(F.concat(F.char_length("role"), F.lit(":"), "role", "text").cast("binary"))
    described = turns.select("conv_id", F.struct(place.alias("place"), digest.alias("digest"), F.regexp_count("text", F.lit(WORD)).alias("words")).alias("turn"))
    return described.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))


def _packed_ids(batches):
    """Runs of conversations with equal turns, sorted by id, as one row with their ids as text."""
    for batch in batches:
        runs: list[dict] = []
        for row in batch.to_pylist():
            if not runs or runs[-1]["path"] != row["path"] or len(runs[-1]["ids"]) == IDS_TOGETHER:
                runs.append({**row, "ids": []})
            runs[-1]["ids"].append(row["conv_id"])
        for run in runs:
            run |= {"n_convs": len(run["ids"]), "ids": ",".join(map(str, run["ids"]))}
        yield pa.RecordBatch.from_pylist(runs, schema=pa.schema([("key", pa.string()), ("conv_id", pa.int64()), ("path", pa.string()), ("words", pa.list_(pa.int32())), ("n_convs", pa.int64()), ("ids", pa.string())]))


def _one_for_each_path(batches):
    """Equal paths come one after the other; their ids are hashed as they pass."""
    schema = pa.schema([("path", pa.string()), ("words", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
    path, digest = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if path and path["path"] == row["path"]:
                path["n_convs"] += row["n_convs"]
                digest.update(b"," + row["ids"].encode())
            else:
                if path:
                    out.append({**path, "ends_sha256": digest.hexdigest()})
                path, digest = row, hashlib.sha256(row["ids"].encode())
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if path:
        yield pa.RecordBatch.from_pylist([{**path, "ends_sha256": digest.hexdigest()}], schema=schema)


def distinct_paths(sequences: DataFrame) -> DataFrame:
    """One row for each distinct sequence of turns: path, words, its least conv_id, its conversations and a digest of their ids."""
    path = F.array_join(F.transform("turns", lambda t: t["digest"]), "")
    rows = sequences.select(F.md5(path.cast("binary")).alias("key"), "conv_id", path.alias("path"), F.transform("turns", lambda t: t["words"]).alias("words"))
    # A group of copies may be any part of the table: ranges of ids split it, and only strings of ids meet again.
    packed = rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        _packed_ids, "key string, conv_id long, path string, words array<int>, n_convs long, ids string"
    )
    return packed.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        _one_for_each_path, "path string, words array<int>, conv_id long, n_convs long, ends_sha256 string"
    )


class _Part(NamedTuple):
    """What is known of the node above the sorted paths ``first`` to ``last`` at the depth that is being peeled."""

    first: int
    last: int
    conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ends_sha256: str | None
    waiting: tuple[int, ...] = ()  # nodes whose parent this is


def _regrouped(parts: list[_Part], shared: list[int], depth: int):
    """Sorted parts by node: neighbouring paths belong together if they share ``depth`` turns."""
    group, end = [parts[0]], parts[0].last
    for part in parts[1:]:
        if part.first > end and not (part.first == end + 1 and shared[part.first] >= depth):
            yield group
            group = []
        group.append(part)
        end = max(end, part.last)
    yield group


def peel(paths: list[str], words: list[list[int]], parts: list[list[dict]], open_ends: bool) -> tuple[list[dict], list[list[dict]], list[list[int]]]:
    """All nodes of sorted distinct paths, from the deepest up.

    ``parts`` holds, for each path, what is known from elsewhere at its nodes, its end among them. With ``open_ends``
    the nodes on the first and the last path aren't returned but come back as new parts of these two. The
    third result has, for each path and depth, the conv_id of its node.
    """
    last = len(paths) - 1
    shared = [0, *(len(commonprefix([a, b])) // _DIGEST for a, b in zip(paths, paths[1:]))]
    arriving: dict[int, list[_Part]] = defaultdict(list)
    for i, own in enumerate(parts):
        for part in own:
            arriving[part["depth"]].append(_Part(i, i, *(part[name] for name in _Part._fields[2:8])))
    nodes: list[dict] = []
    edges: list[list[dict]] = [[], []]
    conv_ids: list[list[int]] = [[] for _ in paths]
    level: list[_Part] = []
    for depth in range(max(arriving), -1, -1):
        if depth in arriving:
            level = sorted(level + arriving[depth], key=lambda part: part[:2])
        stripped = []
        for group in _regrouped(level, shared, depth):
            first, end = group[0].first, max(part.last for part in group)
            n_convs, n_children, n_leaves, saved = (sum(values) for values in list(zip(*group))[3:7])
            node = {
                "depth": depth, "conv_id": min((part.conv_id for part in group if part.conv_id is not None), default=None), "n_convs": n_convs,
                "n_children": n_children, "n_leaves": n_leaves, "saved_tokens": saved, "ends_sha256": next((part.ends_sha256 for part in group if part.ends_sha256), None),
            }
            waiting = [nodes[i] for part in group for i in part.waiting]
            if open_ends and (first == 0 or end == last):
                side = int(first > 0)
                edges[side].append(node)
                for child in waiting:
                    child["edge"] = side
                stripped.append(_Part(first, end, None, 0, 0, 0, 0, None))
                continue
            node["n_leaves"] = n_leaves or 1
            node["ends_sha256"] = node["ends_sha256"] or _NO_ENDS
            if depth:
                node["saved_tokens"] += (n_convs - 1) * words[first][depth - 1]
            for child in waiting:
                child["parent_conv_id"] = node["conv_id"]
            if not open_ends:
                for ids in conv_ids[first : end + 1]:
                    ids.append(node["conv_id"])
            stripped.append(_Part(first, end, node["conv_id"], n_convs, 1, node["n_leaves"], node["saved_tokens"], None, (len(nodes),)))
            nodes.append(node)
        level = stripped
    return nodes, edges, [ids[::-1] for ids in conv_ids]


def _peel_batches(batches):
    """Complete nodes, and the first and the last path of each batch with all that is known of their nodes."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        rows = batch.to_pylist()
        if not rows:
            continue
        ends = [[row | {"depth": len(row["words"]), "n_children": 0, "n_leaves": 0, "saved_tokens": 0}] for row in rows]
        nodes, edges, _ = peel([r["path"] for r in rows], [r["words"] for r in rows], ends, open_ends=True)
        for node in nodes:
            if "edge" in node:
                node["edge"] = f"{task}.{number}.{node['edge']}"
        for side, (row, parts) in enumerate(zip((rows[0], rows[-1]), edges)):
            if parts:
                nodes.append({"edge": f"{task}.{number}.{side}", "path": row["path"], "words": row["words"], "parts": parts})
        yield pa.RecordBatch.from_pylist(nodes, schema=_PEELED_ARROW)


def _peel_edges(batches):
    """The nodes on the paths between batches, and for each such path the conv_id of its nodes."""
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["path"])
    if rows:
        nodes, _, conv_ids = peel([r["path"] for r in rows], [r["words"] for r in rows], [r["parts"] for r in rows], open_ends=False)
        nodes += [{"edge": row["edge"], "conv_ids": ids} for row, ids in zip(rows, conv_ids)]
        yield pa.RecordBatch.from_pylist(nodes, schema=_PEELED_ARROW)


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the sequences of turns, from the root, which has none.

    ``conv_id`` is the least of the ``n_convs`` conversations that begin with the prefix, ``ends_sha256`` a digest of
    the ids of those that end there. ``n_leaves`` and ``saved_tokens`` (words that needn't be computed again) cover
    the whole subtree.
    """
    # Long conversations are told apart by their first turns; the order within a task uses all of them.
    paths = distinct_paths(sequences).repartitionByRange(F.substring("path", 1, 64 * _DIGEST)).sortWithinPartitions("path")
    peeled = settled(paths.mapInArrow(_peel_batches, _PEELED), "peeled")
    edges = settled(peeled.where("path IS NOT NULL").coalesce(1).mapInArrow(_peel_edges, _PEELED), "edges")
    inner = peeled.where("path IS NULL")
    met = inner.where("edge IS NOT NULL").drop("parent_conv_id", "conv_ids").join(edges.where("conv_ids IS NOT NULL").select("edge", "conv_ids"), "edge")
    met = met.withColumn("parent_conv_id", F.get("conv_ids", F.col("depth").cast("int") - 1))
    columns = [column.split()[0] for column in _NODE.split(", ")]
    return inner.where("edge IS NULL").select(columns).unionAll(met.select(columns)).unionAll(edges.where("edge IS NULL").select(columns))


def continued_sequences(sequences: DataFrame, family: int = 20, most: int = 3) -> DataFrame:
    """Conversations that take up the first turns of the first one of their family.

    The ids from one multiple of ``family`` to the next form a family. Its first conversation, if there is one,
    lends 0 to ``most`` turns (by a checksum of the id), which replace as many of the other's own.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    rows = sequences.select("conv_id", taken.alias("taken"), (F.col("conv_id") - F.pmod("conv_id", F.lit(family))).alias("leader"), "turns")
    heads = sequences.where(F.pmod("conv_id", F.lit(family)) == 0).select(F.col("conv_id").alias("leader"), F.slice("turns", 1, most).alias("head"))
    none = F.slice("turns", 1, 0)
    own = F.slice("turns", F.col("taken") + 1, F.size("turns"))
    return rows.join(heads, "leader", "left").select("conv_id", F.concat(F.slice(F.coalesce("head", none), F.lit(1), F.col("taken")), own).alias("turns"))


def conversation_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prefix trie of all conversations of a folder, each continued from the first one of its family."""
    conversations = spark.read.parquet(f"{source_dir.rstrip('/')}/conversations.parquet")
    return prefix_trie(continued_sequences(turn_sequences(conversations)))
