"""Join documents whose sets of word shingles are nearly equal.

Candidates are found under many global token orders: each order is a hash of
the shingles, and the first shingle of a set under it is the set's prefix. A
key joins the prefixes of several orders, so that two documents become
candidates only where they pass the filters of all of them together. Two sets
of Jaccard similarity s share one key with probability s ** ORDERS_PER_KEY; all
KEYS keys miss a pair of similarity 0.85 once in about 10 ** 10 pairs.

Equal sets are joined first and go on as one. Documents that share a key,
directly or through others, form a group; inside a group all pairs are
verified exactly on the whole sets, in blocks, and only enough links to connect
its parts leave the task. No pairs are written out, so that a large group of
near copies costs no more than its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.components import connected_components
from vidpulse.llm.tables import small, stored
from vidpulse.llm.words import BASE, SPACED_FOLDED, as_bytes, hash_texts, mix, powers, rolling, slices
from vidpulse.sources.tables import read_table

SHINGLE = 4
PERCENT = 85
ORDERS_PER_KEY = 5
KEYS = 40
BLOCK = 512
_ORDERS = mix(np.arange(1, KEYS * ORDERS_PER_KEY + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes; fewer words than a shingle has are one shingle."""
    words, offsets = hash_texts(texts, SPACED_FOLDED)
    shingles = rolling(words, width)
    sets = []
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if first < last < first + width:
            sets.append(rolling(words[first:last], last - first) ^ np.uint64(last - first))
        else:
            sets.append(np.unique(shingles[first:max(first, last - width + 1)]))
    return sets


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """Of sets that aren't empty, a row of KEYS candidate keys each."""
    shingles = np.concatenate(sets)
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets[:-1]])]).astype(np.int64)
    first = np.stack([np.minimum.reduceat(shingles * order, offsets) for order in _ORDERS])
    first = first.reshape(KEYS, ORDERS_PER_KEY, len(sets))
    factors = powers(BASE, ORDERS_PER_KEY + 1)[1:]
    return mix((first * factors[None, :, None]).sum(axis=1, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64)[:, None]).T


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n (size of the set), set_id (two hashes of the whole set) and keys of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(as_bytes(batch.column(1)), width)
            full = [s for s in sets if len(s)]
            keys = iter(_keys(full).view(np.int64).tolist() if full else [])
            ids = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64).view(np.int64)
            yield pa.record_batch(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids[:, 0]), pa.array(ids[:, 1]),
                 pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n", "set_a", "set_b", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n long, set_a long, set_b long, keys array<long>")


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity: 100 * intersection >= percent * union."""
    tokens, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, [start, start + 4096])
        there = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), dtype=np.float32)
        there[row[i:j], column[i:j] - start] = 1
        common += (there @ there.T).astype(np.int64)
    n = np.array([len(s) for s in sets])
    np.fill_diagonal(common, n)
    return 100 * common >= percent * (n[:, None] + n[None, :] - common)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            reached = linked[i].copy()
            while True:
                more = reached | linked[reached].any(axis=0)
                if (more == reached).all():
                    break
                reached = more
            root[reached] = i
    return root


def _verified_links(docs: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (doc_id, other) that connect what is similar among the members of each candidate group."""
    sizes = candidates.groupBy("component").count().select("component", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    # A member of block k meets every other block once: the pair is named by its smaller and its larger block.
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                 lambda other: F.struct(F.least(other, block).alias("i"), F.greatest(other, block).alias("j"))))
    members = stored(candidates.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "blocks"), "members")
    texts = (docs.select(F.col("doc_id").cast("long"), "text").join(small(members), "doc_id")
             .withColumnRenamed("doc_id", "node").select("node", "text", "component", pair.alias("pair"))
             .select("node", "text", "component", "pair.i", "pair.j"))

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids = table.column("node").to_pylist()
        sets = [s for column in table.column("text").chunks for s in shingle_sets(as_bytes(column), width)]
        root = _roots(_linked(sets, percent))
        links = [(ids[i], ids[r]) for i, r in enumerate(root.tolist()) if ids[i] != ids[r]]
        return pa.table({"doc_id": pa.array([x for x, _ in links], pa.int64()),
                         "other": pa.array([x for _, x in links], pa.int64())})

    return texts.groupBy("component", "i", "j").applyInArrow(verify, "doc_id long, other long")


def similar_groups(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, the smallest doc_id reachable by links.

    Texts that are null, empty or blank have no shingles and are linked with
    nothing. Repeated rows of one doc_id are one document with several texts.
    A row without doc_id is linked with nothing; its component_id is null.
    """
    sketches = stored(_sketches(docs, width), "sketches")
    sets = stored(sketches.where("n > 0 and doc_id is not null").groupBy("set_a", "set_b", "n")
                  .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.first("keys").alias("keys")), "sets")
    keys = sets.select("doc_id", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    candidates = connected_components(keys.join(first, "key").where("doc_id > first").select("doc_id", "first"))
    links = _verified_links(docs, stored(candidates, "candidates"), width, percent)
    copies = (sketches.where("n > 0").join(sets.where("doc_id < last").select("set_a", "set_b", "n", F.col("doc_id").alias("other")),
                                           ["set_a", "set_b", "n"]).select("doc_id", "other"))
    components = connected_components(links.union(copies))
    return (sketches.join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents with the smallest doc_id of their group, all columns kept; repeated rows stay."""
    dropped = stored(similar_groups(docs, width, percent).where("component_id < doc_id")
                     .select(F.col("doc_id").alias("_dropped")).distinct(), "dropped")
    return docs.join(small(dropped), docs["doc_id"] == F.col("_dropped"), "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other: 4-word shingles, similarity of 0.85 or more."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
