"""Find periodic runs of words in a text: passages that repeat with a period, at least twice.

Suffixes of a text that start alike form the intervals of an LCP tree, which is
walked from the deepest intervals up. Where two intervals meet under a common
prefix of some length, their positions pair up. A pair of different left words
cannot be extended to the left, and the prefix ends where it cannot be extended
to the right. If the distance of such a pair is no longer than the prefix, it is
a run already: the distance is the period.

Only positions next to each other in text order can pair to a run with its
smallest period (a position between them would give a smaller one), so an
interval holds its positions in text order, each classed by its left word, and
no other pairs are formed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.words import as_bytes, mix, rolling, slices

# Words of the shortest run.
MIN_LENGTH = 12


def _suffixes(ids: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``some`` in the order of their suffixes, and the length of the prefix that each shares with the next."""
    ranks, width, n = [ids.astype(np.int32)], 1, len(ids)
    while len(np.unique(ranks[-1][some])) < len(some):
        ahead = np.zeros(n, dtype=np.int64)
        ahead[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1].astype(np.int64) * (n + 1) + ahead, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = some[np.argsort(ranks[-1][some])]
    shared = np.zeros(len(order) - 1, dtype=np.int64)
    for level in reversed(range(len(ranks))):
        first, second = order[:-1] + shared, order[1:] + shared
        inside = np.maximum(first, second) < n
        rank = ranks[level]
        shared += (inside & (rank[np.where(inside, first, 0)] == rank[np.where(inside, second, 0)])).astype(np.int64) << level
    return order, shared


def find_runs(ids: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text given by word numbers 0, 1, ..., by start, then period.

    A run has its smallest period, holds it at least twice, has ``min_length``
    words or more and cannot be extended.
    """
    # The shared prefix of a run's pair is at least half as long as the run.
    least = max(1, -(-min_length // 2))
    windows = rolling(mix(ids.astype(np.uint64) + np.uint64(1)), least)
    order = np.argsort(windows, kind="stable")
    alike = np.diff(windows[order]) == 0
    some = np.sort(order[np.r_[False, alike] | np.r_[alike, False]]) if len(order) else order
    if not len(some):
        return []
    order, shared = (x.tolist() for x in _suffixes(ids, some))
    left = [-1, *ids[:-1].tolist()]
    periods: dict[tuple[int, int], int] = {}

    def meet(one: list[int], other: list[int], prefix: int) -> list[int]:
        """Join two intervals whose suffixes share just ``prefix`` words."""
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for position in few:
            at = bisect(many, position)
            for start, second in ((many[at - 1], position) if at else (0, 0), (position, many[at]) if at < len(many) else (0, 0)):
                period = second - start
                if 0 < period <= prefix and prefix + period >= min_length and left[start] != left[second]:
                    run = start, prefix + period
                    periods[run] = min(period, periods.get(run, period))
        if len(few) == 1:
            many.insert(bisect(many, few[0]), few[0])
        else:
            many += few
            many.sort()
        return many

    # Intervals that are still open, each with the prefix that it shares with what follows.
    opened, current = [], [order[0]]
    for position, prefix in zip([*order[1:], None], [*shared, 0], strict=True):
        while opened and opened[-1][0] >= prefix:
            depth, before = opened.pop()
            current = meet(before, current, depth)
        if prefix >= least:
            opened.append((prefix, current))
        current = [position]
        if prefix < least:
            opened = []
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapse(words: list[bytes], min_length: int = MIN_LENGTH) -> tuple[list[tuple[int, int, int]], list[bytes]]:
    """The runs of a text, and its words without those that only repeat a run's first period."""
    if len(words) < min_length:
        return [], words
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_length)
    if not runs:
        return runs, words
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return runs, [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per document: doc_id, ``runs`` (start, length, period; in words, from 0) and ``kept``, the text without the repeats.

    Words are what ASCII white space separates, and ``kept`` joins them by one
    blank. Null texts count as empty: no runs, nothing kept. Repeated rows each
    give a row, and so do rows without doc_id. A text is held by one task as a
    whole, with up to a hundred bytes for each of its words.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [collapse(text.split(), min_length) for text in as_bytes(batch.column(1))]
            runs = pa.array([[dict(zip(("start", "length", "period"), x, strict=True)) for x in runs] for runs, _ in found], pa.list_(run))
            kept = pa.array([b" ".join(words) for _, words in found], pa.binary()).cast(pa.string())
            yield pa.record_batch([batch.column(0), runs, kept], names=["doc_id", "runs", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, kept string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest one, and digests of all runs and of the text without the repeats."""
    found = collapse_runs(docs)
    longest = F.try_element_at(F.array_sort(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period")))), F.lit(1))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period").alias("period"), F.expr("(-1000 * longest.shorter) div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
