"""Find and remove passages of a benchmark in training documents.

The benchmark's word windows are hashed and broadcast; documents are scanned
once, where they lie, and each hit is verified word by word. Words are lower
case (A-Z only), made of digits, letters and characters beyond ASCII.

An item with fewer words than a window is one window of its own length; an
item without words or text matches nothing. A null document text has no
words. Repeated items count once under their id, items without an id mark
words but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.words import ALNUM_FOLDED, as_bytes, hash_words, rolling, slices
from vidpulse.sources.tables import read_table

WINDOW = 10
# Text of the benchmark that one broadcast may hold; a larger benchmark is scanned for in several.
BROADCAST_BYTES = 16_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class Windows:
    """The windows of a part of the benchmark: by length, sorted hashes, and who has which words."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.items: dict[int, dict[int, list[tuple[tuple[bytes, ...], str | None]]]] = {}
        for item_id, text in items:
            data = text.encode()
            hashes, starts, ends = hash_words(data, ALNUM_FOLDED)
            if not len(hashes):
                continue
            n = min(width, len(hashes))
            words = [data[a:b].translate(_LOWER) for a, b in zip(starts, ends, strict=True)]
            known = self.items.setdefault(n, {})
            for i, key in enumerate(rolling(hashes, n).tolist()):
                known.setdefault(key, []).append((tuple(words[i:i + n]), item_id))
        self.hashes = {n: np.array(sorted(known), dtype=np.uint64) for n, known in self.items.items()}

    def find(self, data: bytes, words: tuple[np.ndarray, np.ndarray, np.ndarray], first: int, last: int,
             hits: np.ndarray) -> set[str]:
        """Mark the hit words among first..last in ``hits``; return the ids of the items found there."""
        hashes, starts, ends = words
        found = set()
        for n, known in self.hashes.items():
            keys = rolling(hashes[first:last], n)
            at = np.searchsorted(known, keys)
            for i in np.flatnonzero(known[np.minimum(at, len(known) - 1)] == keys).tolist():
                here = tuple(data[a:b].translate(_LOWER)
                             for a, b in zip(starts[first + i:first + i + n], ends[first + i:first + i + n], strict=True))
                ids = [item_id for same, item_id in self.items[n][int(keys[i])] if same == here]
                if ids:
                    hits[first + i:first + i + n] = True
                    found.update(x for x in ids if x is not None)
        return found


def _parts(benchmark: DataFrame, width: int) -> list:
    """The benchmark's windows as broadcasts of bounded size."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BROADCAST_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [spark.sparkContext.broadcast(Windows([tuple(row) for row in items.where(part == k).collect()], width))
            for k in range(n)]


def _scan(column: pa.Array, parts: list) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, set[str]]]:
    """For each text: its bytes, where its words start and end, which are hit, and the items found."""
    texts = as_bytes(column)
    data = b"\n".join(texts)
    words = hash_words(data, ALNUM_FOLDED)
    hits, begin, first = np.zeros(len(words[0]), dtype=bool), 0, 0
    for text in texts:
        last = int(np.searchsorted(words[1], begin + len(text)))
        found = set()
        for part in parts:
            found |= part.value.find(data, words, first, last, hits)
        yield text, words[1][first:last] - begin, words[2][first:last] - begin, hits[first:last], found
        begin, first = begin + len(text) + 1, last


def spans(starts: np.ndarray, ends: np.ndarray, hits: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of the runs of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hits.astype(np.int8), [0]])))
    return [(int(starts[a]), int(ends[b - 1])) for a, b in edges.reshape(-1, 2)]


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (sorted ids) and spans (byte ranges) of benchmark passages."""
    parts = _parts(benchmark, width)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(len(hits), int(hits.sum()), sorted(found),
                     [{"start": a, "end": b} for a, b in (spans(starts, ends, hits) if hits.any() else [])])
                    for _, starts, ends, hits, found in _scan(batch.column(1), parts)]
            columns = [[row[k] for row in rows] for k in range(4)]
            yield pa.record_batch(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.list_(pa.string())),
                 pa.array(columns[3], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "n_words", "n_hit", "items", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>")


def remove_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The documents without their benchmark passages, all columns kept.

    Clean documents stay as they are. A document that holds nothing but
    benchmark passages is dropped.
    """
    parts = _parts(benchmark, width)
    at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            kept, texts = [], []
            for (text, starts, ends, hits, _), old in zip(_scan(batch.column(at), parts), batch.column(at), strict=True):
                kept.append(not len(hits) or not hits.all())
                if not hits.any():
                    texts.append(old.as_py())
                    continue
                pieces, end = [], 0
                for a, b in spans(starts, ends, hits):
                    pieces.append(text[end:a])
                    end = b
                texts.append(b"".join([*pieces, text[end:]]).decode())
            columns = batch.columns
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.record_batch(columns, schema=batch.schema).filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(cut, docs.schema)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words are part of one."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
