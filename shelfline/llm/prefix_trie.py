"""The trie of conversations: every distinct beginning, who shares it, and what sharing saves.

Conversations are sorted by their turns, so those with a common beginning stand side by side.
The turns that neighbours have in common are edges between them. A union-find joins
neighbours along these edges, the longest first: every merge makes a branching node, and the
depths in between are nodes without branches. This runs in each part of the sorted
conversations alone. Only nodes that reach into the next part are left open; they are
contracted to sums under a digest of their turns and merged across parts.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.llm.tables import small_side, stored, stores_result

DIGEST_BYTES = 16
TURNS_A_PART = 300_000
NODE_SCHEMA = pa.schema(
    [("part", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64())]
    + [("node", pa.binary()), ("parent", pa.binary())]
    + [(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.string())]
)


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two conversations begin with in common; -1 if there is no other one."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // DIGEST_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * DIGEST_BYTES] == b[: middle * DIGEST_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def beginnings(key: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    digest = hashlib.md5(usedforsecurity=False)
    names = [digest.digest()]
    for i in range(0, depth * DIGEST_BYTES, DIGEST_BYTES):
        digest.update(key[i : i + DIGEST_BYTES])
        names.append(digest.digest())
    return names


class Forest:
    """The nodes of one part of the sorted conversations.

    ``before`` and ``after`` are the last conversation of the part before and the first one
    after. Sums count what this part adds to a node, so those of all parts add up.
    """

    def __init__(self, keys: list[bytes], ids: list[int], words: list[list[int]], before: bytes | None, after: bytes | None):
        starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        distinct = [keys[i] for i in starts]
        self.ids, self.bounds = ids, [*starts, len(keys)]
        self.length = [len(key) // DIGEST_BYTES for key in distinct]
        self.words = [[0, *accumulate(words[i])] for i in starts]
        self.common = [shared_turns(a, b) for a, b in zip([before, *distinct], [*distinct, after])]
        size = [b - a for a, b in zip(self.bounds, self.bounds[1:])]
        self.all_words = [0, *accumulate(n * w[-1] for n, w in zip(size, self.words))]
        self.new_words = [0, *accumulate(w[-1] - w[max(0, c)] for w, c in zip(self.words, self.common))]
        self.leaves = [0, *accumulate(n != c for n, c in zip(self.length, self.common[1:]))]
        self.names = beginnings(distinct[0], self.common[0]), beginnings(distinct[-1], self.common[-1])
        self.nodes: list[dict] = []
        n = len(distinct)
        self.root = list(range(n))
        self.first, self.last = list(range(n)), list(range(n))
        self.depth, self.branches = list(self.length), [0] * n
        self.smallest = [ids[i] for i in starts]
        self.children: list[list[int]] = [[] for _ in range(n)]

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def build(self) -> list[dict]:
        edges = self.common[1:-1]
        for right in sorted(range(1, len(self.length)), key=lambda i: -edges[i - 1]):
            self.merge(self.find(right - 1), self.find(right), edges[right - 1])
        self.close(self.find(0), -1)
        return self.nodes

    def merge(self, a: int, b: int, depth: int) -> None:
        """Join two neighbouring groups in the node of the turns that they share."""
        self.close(a, depth)
        self.close(b, depth)
        into, other = (a, b) if len(self.children[a]) >= len(self.children[b]) else (b, a)
        self.root[other] = into
        self.children[into] += self.children[other]
        self.children[other] = []
        self.first[into], self.last[into] = self.first[a], self.last[b]
        self.branches[into] = self.branches[a] + self.branches[b] + 1
        self.smallest[into] = min(self.smallest[a], self.smallest[b])

    def close(self, group: int, above: int) -> None:
        """Write a group's nodes, from its deepest common one up to the one below depth ``above``."""
        for depth in range(self.depth[group], above, -1):
            for child in self.children[group]:
                self.nodes[child]["parent"] = len(self.nodes)
            self.children[group] = [len(self.nodes)]
            self.nodes.append(self.node(group, depth))
            self.branches[group] = 0
        self.depth[group] = above

    def node(self, group: int, depth: int) -> dict:
        a, b = self.first[group], self.last[group]
        n = self.bounds[b + 1] - self.bounds[a]
        words, known = self.words[a], self.common[0] if a == 0 else -1
        if known >= depth:
            name = self.names[0][depth]
        else:
            name = self.names[1][depth] if b == len(self.length) - 1 and self.common[-1] >= depth else None
        ending = self.ids[self.bounds[a] : self.bounds[a + 1]] if self.length[a] == depth else []
        ends = ",".join(map(str, ending))
        in_all = self.all_words[b + 1] - self.all_words[a] - n * words[max(0, depth - 1)]
        in_nodes = words[-1] - words[max(0, depth - 1, known)] + self.new_words[b + 1] - self.new_words[a + 1]
        return {
            "conv_id": self.smallest[group],
            "depth": depth,
            "parent": None,
            "node": name,
            "n_convs": n,
            "n_children": (self.length[a] > depth >= known) + self.branches[group],
            "n_leaves": self.leaves[b + 1] - self.leaves[a],
            "saved_tokens": in_all - in_nodes,
            "ends": ends if name is not None else hashlib.sha256(ends.encode()).hexdigest(),
        }


def part_nodes(rows: pa.Table, neighbours: pa.Table) -> pa.Table:
    rows = rows.sort_by([("key", "ascending"), ("conv_id", "ascending")])
    columns = [rows.column(c).to_pylist() for c in ("key", "conv_id", "words")]
    nodes = Forest(*columns, *(neighbours.column(c)[0].as_py() for c in ("before", "after"))).build()
    for node in nodes:
        above = nodes[node["parent"]] if node["parent"] is not None else {"node": None, "conv_id": None}
        node["above"] = above["node"]
        node["parent_conv_id"] = above["conv_id"] if above["node"] is None else None
    part = rows.column("part")[0].as_py()
    out = [n | {"parent": n["above"], "part": part} for n in nodes]
    return pa.Table.from_pylist(out, NODE_SCHEMA)


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, key, words``: a conversation's turns as digests in a row, and their numbers of words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn"),
        F.md5(F.concat(F.md5(role), text)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    by_conversation = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        every = conversations.select("conv_id").where("conv_id is not null").distinct()
        by_conversation = every.join(by_conversation, "conv_id", "full")
    digests = F.coalesce(F.array_join(F.transform("turns", lambda t: t["digest"]), ""), F.lit(""))
    words = F.coalesce(F.transform("turns", lambda t: t["words"]), F.array().cast("array<int>"))
    return by_conversation.select(F.col("conv_id").cast("long"), F.unhex(digests).alias("key"), words.alias("words"))


def digest_lists(rows: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of lists of ids (``ends``) that lie in several parts.

    Lists are hashed while they stream through a task, so none has to fit in memory.
    """
    schema = "node binary, ends_sha256 string"

    def digest(batches):
        node, running = None, hashlib.sha256()
        for batch in batches:
            found = []
            for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if name == node:
                    running.update(b",")
                elif node is not None:
                    found.append((node, running.hexdigest()))
                if name != node:
                    node, running = name, hashlib.sha256()
                running.update(ends.encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])

    parts = rows.where("ends <> ''").select("node", "part", "ends")
    return parts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digest, schema)


@stores_result
def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversations, the textless root included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further ``conv_id``
    that have no turns and end at the root. Turns are taken in order of ``turn``, null first, ties by a
    digest of the turn; null roles and texts count as empty, repeated rows as further turns. Rows
    without ``conv_id`` are left out, other columns are ignored. No conversation, no row.

    A node of depth d is a distinct sequence of d first turns, and has as members the conversations that
    begin with it. Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below or at the node),
    ``saved_tokens`` (words that need not be processed again in its subtree when members share a node's
    work), ``ends_sha256`` (digest of the ids of conversations that end there).

    One conversation must fit a row, with about 20 bytes a turn.
    """
    spark = turns.sparkSession
    found = stored(sequences(turns, conversations), "turn-digests")
    n_turns = found.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // TURNS_A_PART)
    parts = stored(found.repartitionByRange(n_parts, "key", "conv_id").withColumn("part", F.spark_partition_id()), "sorted-turns")
    in_order = Window.orderBy("part")
    neighbours = parts.groupBy("part").agg(F.min("key").alias("least"), F.max("key").alias("most")).select(
        "part", F.lag("most").over(in_order).alias("before"), F.lead("least").over(in_order).alias("after")
    )
    nodes = stored(parts.groupBy("part").cogroup(neighbours.groupBy("part")).applyInArrow(part_nodes, from_arrow_schema(NODE_SCHEMA)), "part-nodes")

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    reaching = nodes.where("node is not null")
    merged = reaching.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), *(F.sum(c).alias(c) for c in sums)
    )
    merged = stored(
        merged.join(digest_lists(reaching), "node", "left").withColumn("ends", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "shared-nodes"
    )
    columns = ["conv_id", "depth", "parent_conv_id", *sums, F.col("ends").alias("ends_sha256")]
    names = small_side(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    inside = nodes.where("node is null")
    below = inside.where("parent is not null").drop("parent_conv_id", "part").unionByName(merged.drop("ends_sha256"))
    return inside.where("parent is null").select(*columns).unionByName(below.join(names, "parent", "left").select(*columns))
