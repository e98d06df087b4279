"""The tree of shared beginnings of conversations, built with z-fast tries.

A conversation is a string of turns, and a prefix of it is known by a hash. A
task keeps a compacted trie of the strings it has read: a node stands for a
whole edge and is found by the hash of the prefix whose length, within the edge,
divides by the highest power of two. A binary search over such lengths finds
where a new string leaves the trie in a few lookups, however long it is. Batches
of strings are added, and at the end each edge is expanded to its prefixes.
Prefixes that conversations share leave a task as one row, so that even a first
turn that all conversations share is a small group when the tasks' rows meet.

Conversations of very many turns are cut into segments, whose hashes carry on
from the segment before, and never meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import small, stored
from vidpulse.llm.words import mix, powers
from vidpulse.operators.ordered import numbered

# Turns of a segment.
SEGMENT = 4096
# Bytes of a prefix hash.
WIDTH = 16
# Prefixes that a task keeps before it hands over what it has counted.
KEPT = 1_000_000
# Ids that are equal but for this many last bits become one text when conversations that end alike are listed.
BLOCK_BITS = 12
_LANES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _fattest(low: int, high: int) -> int:
    """The number in (low, high] that divides by the highest power of two."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """Strings given by the hashes of their prefixes, with sums over all strings that begin alike.

    ``path`` holds a hash for the empty string and one for each longer prefix.
    Node 0 is the empty string; the edge to any other node covers the prefixes
    longer than ``start`` and up to ``end``.
    """

    def __init__(self, n_values: int):
        self.path: list[bytes] = [b""]
        self.text: list[object] = [None]
        self.start, self.end, self.parent = [0], [0], [0]
        self.least: list[int] = [0]
        self.sums = [[0] * n_values]
        self.handles: dict[bytes, int] = {}
        self.first: dict[bytes, int] = {}

    @staticmethod
    def _hash(path: bytes, length: int) -> bytes:
        return path[WIDTH * length:WIDTH * (length + 1)]

    def _shared(self, node: int, path: bytes, low: int, high: int) -> int:
        """How long a prefix ``path`` shares with the edge of ``node``: at least ``low``, at most ``high``."""
        while low < high:
            middle = (low + high + 1) // 2
            if self._hash(path, middle) == self._hash(self.path[node], middle):
                low = middle
            else:
                high = middle - 1
        return low

    def locate(self, path: bytes) -> tuple[int, int]:
        """The node at which, or on whose edge, the string leaves the trie, and the length of the prefix up to there."""
        length = len(path) // WIDTH - 1
        node, low, high = 0, 0, length
        while low < high:
            at = _fattest(low, high)
            found = self.handles.get(self._hash(path, at))
            if found is None:
                high = at - 1
                continue
            end = min(length, self.end[found])
            shared = self._shared(found, path, at, end) if self._hash(path, end) != self._hash(self.path[found], end) else end
            if shared < self.end[found]:
                return found, shared
            node, low = found, shared
        following = self.first.get(self._hash(path, low + 1)) if low < length else None
        if following is None:
            return node, low
        return following, self._shared(following, path, low + 1, min(length, self.end[following]))

    def _join(self, node: int) -> None:
        """Enter the edge of ``node`` under its handle and its first prefix."""
        self.handles[self._hash(self.path[node], _fattest(self.start[node], self.end[node]))] = node
        self.first[self._hash(self.path[node], self.start[node] + 1)] = node

    def _add(self, path: bytes, text: object, start: int, end: int, parent: int, least: int) -> int:
        for column, value in ((self.path, path), (self.text, text), (self.start, start), (self.end, end), (self.parent, parent),
                              (self.least, least), (self.sums, [0] * len(self.sums[0]))):
            column.append(value)
        self._join(len(self.path) - 1)
        return len(self.path) - 1

    def insert(self, path: bytes, text: object, name: int, values: list[int]) -> None:
        """Add a string with its number and what it counts; ``text`` is kept for the edges it opens."""
        node, depth = self.locate(path)
        if depth < self.end[node]:
            del self.handles[self._hash(self.path[node], _fattest(self.start[node], self.end[node]))]
            upper = self._add(self.path[node], self.text[node], self.start[node], depth, self.parent[node], self.least[node])
            self.start[node], self.parent[node] = depth, upper
            self._join(node)
            node = upper
        length = len(path) // WIDTH - 1
        if depth < length:
            node = self._add(path, text, depth, length, node, name)
        self.least[node] = min(self.least[node], name)
        self.sums[node] = [a + b for a, b in zip(self.sums[node], values, strict=True)]

    def edges(self) -> Iterator[tuple[bytes, object, int, int, int, list[int]]]:
        """Each edge: path, text, start, end, and the least number and the sums of all strings that go through it."""
        for node in sorted(range(1, len(self.path)), key=self.end.__getitem__, reverse=True):
            above = self.parent[node]
            self.least[above] = min(self.least[above], self.least[node])
            self.sums[above] = [a + b for a, b in zip(self.sums[above], self.sums[node], strict=True)]
            yield self.path[node], self.text[node], self.start[node], self.end[node], self.least[node], self.sums[node]


def _prefix_hashes(before: str, keys: list[bytes], after: str) -> bytes:
    """Hashes of the prefix before a segment and of each longer one; ``after`` names the end of a full segment."""
    lead, last = (hashlib.blake2b(name.encode(), digest_size=WIDTH).digest() for name in (before, after))
    values = np.frombuffer(b"".join([lead, *keys]), dtype=np.uint64).reshape(-1, 2)
    sums = np.stack([mix(np.cumsum(mix(values[:, lane]) * powers(base, len(values)), dtype=np.uint64)) for lane, base in enumerate(_LANES)], axis=1)
    sums[0] = values[0]
    if after:
        sums[-1] = np.frombuffer(last, dtype=np.uint64)
    return sums.tobytes()


def _strings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Segments of conversations: conv_id, segment, the hashes of its prefixes and the bytes of its texts; the first prefix is the empty one."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256), 1, 2 * WIDTH))
    rows = numbered(rows.select("conv_id", "turn", "role", key.alias("key"), F.octet_length("text").cast("long").alias("size")), "conv_id", ["turn", "role", "key"])
    roots = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).union(rows.where("position = 0").select("conv_id")).distinct()
             .select("conv_id", F.lit(0).cast("long").alias("depth"), F.unhex(F.lit("00" * WIDTH)).alias("key"), F.lit(0).cast("long").alias("size")))
    rows = rows.select("conv_id", (F.col("position") + 1).alias("depth"), "key", "size").union(roots)
    turn = F.struct("depth", "key", "size")
    segments = stored(rows.groupBy("conv_id", F.expr(f"depth div {SEGMENT}").alias("segment")).agg(F.array_sort(F.collect_list(turn)).alias("turns")), "segments")
    # What comes before a segment is known by sums over the hashes of the full segments there.
    lanes = [F.xxhash64(F.lit(lane), "segment", "turns").cast("decimal(38,0)").alias(f"own{lane}") for lane in range(2)]
    so_far = Window.partitionBy("conv_id").orderBy("segment")
    full = segments.where(F.size("turns") == SEGMENT).select("conv_id", "segment", *lanes).select(
        "conv_id", "segment", F.concat_ws(",", "segment", *(F.sum(f"own{lane}").over(so_far) for lane in range(2))).alias("name"))
    full = stored(full, "segment-names")
    segments = (segments.join(small(full.withColumnRenamed("name", "after")), ["conv_id", "segment"], "left")
                .join(small(full.select("conv_id", F.col("segment") + 1, F.col("name").alias("before")).toDF("conv_id", "segment", "before")), ["conv_id", "segment"], "left"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [_prefix_hashes(before or "", keys, after or "") for keys, before, after in zip(*(batch.column(i).to_pylist() for i in (2, 4, 5)), strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(paths, pa.binary()), batch.column(3)], names=["conv_id", "segment", "path", "sizes"])

    return stored(segments.select("conv_id", "segment", "turns.key", "turns.size", "before", "after")
                  .mapInArrow(hashes, "conv_id long, segment long, path binary, sizes array<long>"), "strings")


def _prefix_sums(strings: DataFrame, *values: str) -> DataFrame:
    """Per prefix: parent, depth, size of its last text, the least conv_id, and the sums of ``values`` over its conversations."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kept = ZFastTrie(len(values)), 0
        for batch in batches:
            for name, segment, path, sizes, *counted in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                trie.insert(path, (segment, sizes), name, counted)
                kept += len(sizes)
                if kept > KEPT:
                    yield from expanded(trie)
                    trie, kept = ZFastTrie(len(values)), 0
        yield from expanded(trie)

    def expanded(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        found = list(trie.edges())
        for at in range(0, len(found), 10_000):
            paths, texts, starts, ends, least, sums = zip(*found[at:at + 10_000], strict=True)
            n = np.subtract(ends, starts)
            hashes = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), int(n.sum()), [None, pa.py_buffer(b"".join(
                path[WIDTH * (start + k):WIDTH * (end + k)] for path, start, end in zip(paths, starts, ends, strict=True)))]).cast(pa.binary()) for k in (1, 0)]
            depths = np.concatenate([np.arange(start, end) + SEGMENT * text[0] for text, start, end in zip(texts, starts, ends, strict=True)])
            sizes = np.concatenate([text[1][start:end] for text, start, end in zip(texts, starts, ends, strict=True)]).astype(np.int64)
            columns = [*hashes, *map(pa.array, (depths, sizes, np.repeat(least, n), *(np.repeat(column, n) for column in zip(*sums, strict=True))))]
            yield pa.record_batch(columns, names=["node", "parent", "depth", "size", "conv_id", *values])

    columns = ", ".join(f"{name} long" for name in ("depth", "size", "conv_id", *values))
    return (strings.select("conv_id", "segment", "path", "sizes", *values).mapInArrow(count, f"node binary, parent binary, {columns}")
            .groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in values)))


def _endings(strings: DataFrame) -> DataFrame:
    """Per prefix that is a whole conversation: the SHA-256 of the ids of these conversations, in order, joined by commas."""
    ends = strings.groupBy("conv_id").agg(F.max_by(F.expr(f"substring(path, -{WIDTH}, {WIDTH})"), "segment").alias("node"))
    # Many conversations may end alike, so their ids come to the last step in blocks.
    blocks = (ends.groupBy("node", F.shiftright("conv_id", BLOCK_BITS).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for following, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if following == node:
                    sha.update(b",")
                else:
                    if sha is not None:
                        done.append((node, sha.hexdigest()))
                    node, sha = following, hashlib.sha256()
                sha.update(ids.encode())
            yield pa.record_batch([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], names=["node", "ends_sha256"])
        if sha is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([sha.hexdigest()])], names=["node", "ends_sha256"])

    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one at depth 0.

    ``turns`` has conv_id, turn, role and text, ``conversations`` the conv_id of
    those that may have no turns. Turns are ordered by ``turn``, nulls first,
    then by role and a hash of the text; repeated rows are turns of their own.
    Null roles and texts count as empty. Rows without conv_id belong to no
    conversation. Without conversations there are no rows.

    Columns: conv_id, the smallest among the conversations that begin so;
    depth, in turns; parent_conv_id, the conv_id of the beginning without the
    last turn; n_convs; n_children; n_leaves, the beginnings below that nothing
    continues; saved_tokens, the bytes of text that storing shared turns once
    saves below; ends_sha256, a digest of the ids of conversations that end here.
    """
    strings = _strings(turns, conversations)
    nodes = stored(_prefix_sums(strings.withColumn("n_convs", F.lit(1).cast("long")), "n_convs"), "prefixes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "prefixes")
    # Each prefix belongs to its smallest conversation. What a conversation owns lies at the end of it, so that the sum over a
    # subtree is that over all conversations in it, less what the owner of its top owns above the top.
    saved = (F.col("n_convs") - 1) * F.col("size")
    owned = nodes.groupBy("conv_id").agg(F.sum(saved).alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("n_leaves"))
    sums = _prefix_sums(strings.join(owned, "conv_id", "left").fillna(0, ["saved", "n_leaves"]), "saved", "n_leaves").select("node", "saved", "n_leaves")
    shared = nodes.where("n_convs > 1").select("node", "conv_id", "depth", F.expr(f"depth div {SEGMENT}").alias("segment"), saved.alias("own"))
    above = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    segments = (shared.groupBy("conv_id", "segment").agg(F.sum("own").alias("own"))
                .select("conv_id", "segment", F.sum("own").over(above("conv_id", "segment")).alias("earlier")).where("earlier is not null"))
    shared = (shared.withColumn("inside", F.sum("own").over(above("conv_id", "segment", "depth"))).join(segments, ["conv_id", "segment"], "left")
              .select("node", (F.coalesce("inside", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("above")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(_endings(strings), "node", "left").join(shared, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.when(F.col("n_convs") > 1, F.col("saved") - F.coalesce("above", F.lit(0))).otherwise(0).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
