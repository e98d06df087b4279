"""Remove long passages that an earlier document already holds.

A window is WINDOW consecutive words. Of each window, the least hash of its
short word runs is its anchor: equal windows have equal anchors wherever they
stand, and neighbouring windows mostly share theirs. Documents exchange their
few anchors first; only windows whose anchor stands in several documents are
then compared, by a 64-bit hash of all their words. A word goes if any window
over it also starts in a document with a smaller doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import small, stored
from vidpulse.llm.words import SPACED, as_bytes, hash_texts, rolling, slices
from vidpulse.sources.tables import read_table

WINDOW = 50
RUN = 10


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by doubling."""
    n, held = len(values) - width + 1, 1
    while 2 * held <= width:
        values, held = np.minimum(values[:-held], values[held:]), 2 * held
    return np.minimum(values[:n], values[width - held:width - held + n])


def _anchors(words: np.ndarray, width: int) -> np.ndarray:
    """The anchor of each window."""
    run = min(RUN, width)
    return least(rolling(words, run), width - run + 1) if len(words) >= width else np.empty(0, dtype=np.uint64)


def _document_words(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The word hashes of each document."""
    words, offsets = hash_texts(as_bytes(batch.column(1)), SPACED)
    return np.split(words, offsets[1:-1])


def _anchor_lists(docs: DataFrame, width: int) -> DataFrame:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(_anchors(words, width)).view(np.int64) for words in _document_words(batch)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "anchors"])

    return docs.mapInArrow(anchors, "doc_id long, anchors array<long>")


def _shared_windows(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, starts and hashes of the windows whose anchor is in ``anchors``."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            starts, hashes = [], []
            for k, words in enumerate(_document_words(batch)):
                shared = batch.column(2)[k].values.to_numpy(zero_copy_only=False).view(np.uint64)
                at = np.flatnonzero(np.isin(_anchors(words, width), shared))
                starts.append(at.astype(np.int32))
                hashes.append(rolling(words, width)[at].view(np.int64))
            yield pa.record_batch([batch.column(0), pa.array(starts, pa.list_(pa.int32())),
                                   pa.array(hashes, pa.list_(pa.int64()))], names=["doc_id", "starts", "hashes"])

    return docs.mapInArrow(windows, "doc_id long, starts array<int>, hashes array<long>")


def _covered(starts: np.ndarray, width: int) -> list[int]:
    """The word ranges that windows cover together: start, end, start, end and so on."""
    starts = np.unique(starts)
    breaks = np.flatnonzero(np.diff(starts) > width)
    return np.stack([starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, len(starts) - 1]] + width], axis=1).ravel().tolist()


def repeated_spans(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per document with passages to remove: doc_id and spans, the start and end (in words) of each, one after another."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")

    def shared(rows: DataFrame, key: str) -> DataFrame:
        """The keys that stand in several documents, with the first of these."""
        return rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")

    anchors = stored(_anchor_lists(docs, width), "anchors").select("doc_id", F.explode("anchors").alias("anchor"))
    lists = stored(anchors.join(shared(anchors, "anchor"), "anchor").groupBy("doc_id")
                   .agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")
    texts = docs.join(small(lists, "anchors"), "doc_id").select("doc_id", "text", "anchors")
    windows = (stored(_shared_windows(texts, width), "windows").select("doc_id", F.explode(F.arrays_zip("starts", "hashes")).alias("w"))
               .select("doc_id", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash")))
    starts = (windows.join(shared(windows, "hash"), "hash").where("doc_id > first")
              .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_covered(row.values.to_numpy(), width) for row in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(pa.int32()))], names=["doc_id", "spans"])

    return starts.mapInArrow(cover, "doc_id long, spans array<int>")


def remove_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept, the words that stay, joined by single spaces.

    A null, empty or blank text has no words. Repeated rows of one doc_id are
    one document: their windows don't count against each other, but a span to
    remove in one text goes at the same place in the others. Rows without
    doc_id are kept whole.
    """
    repeats = stored(repeated_spans(docs, width), "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marked = docs.join(small(repeats, "spans"), "doc_id", "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, texts = [], []
            for text, spans in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                edges = [0, *(spans or []), len(words)]
                kept = [word for start, end in zip(edges[::2], edges[1::2], strict=True) for word in words[start:end]]
                counts.append((len(words), len(words) - len(kept)))
                texts.append(b" ".join(kept).decode())
            yield pa.record_batch([batch.column(0), pa.array([n for n, _ in counts], pa.int64()),
                                   pa.array([n for _, n in counts], pa.int64()), pa.array(texts, pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
